"""Numeric features derived from episode columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported season and episode formats: S01E02 anywhere in the string, or 1.2 as the entire string.
SEASON_EPISODE_PATTERN = r"S([0-9]+)E([0-9]+)"
DOTTED_EPISODE_PATTERN = r"\A([0-9]+)\.([0-9]+)\z"

NUMBER_FORMATS = ("strict", "any")


def int_or_zero(text: Column) -> Column:
    """Cast a string to bigint, returning 0 if it is null, not an integer, or out of range."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0))


def parse_season_and_episode(
    episode_number: Column, number_format: str = "strict"
) -> dict[str, Column]:
    """Parse ``season`` and ``episode`` from the first ``S01E02``-style match, defaulting both to 0.

    The ``any`` format also accepts the dotted form used in listings (``1.2``), which must match the entire string.
    """
    if number_format not in NUMBER_FORMATS:
        raise ValueError(
            f"number_format must be one of {NUMBER_FORMATS}, not {number_format!r}"
        )

    def extract_number(group: int, dotted_index: int) -> Column:
        # At most one format matches. The "0" prefix and default avoid slow failed casts on non-matching rows.
        strict_digits = F.concat(
            F.lit("0"), F.regexp_extract(episode_number, SEASON_EPISODE_PATTERN, group)
        )
        digits = F.when(episode_number.contains("S"), strict_digits)
        if number_format == "any":
            dotted_digits = F.substring_index(episode_number, ".", dotted_index)
            digits = digits.when(
                episode_number.rlike(DOTTED_EPISODE_PATTERN), dotted_digits
            )
        return int_or_zero(digits.otherwise("0"))

    return {"season": extract_number(1, 1), "episode": extract_number(2, -1)}


def age_at_airing(episode_year: Column, movie_year: Column) -> Column:
    """Return the years from the movie's release to the episode, or 0 if the difference is negative or null."""
    zero = F.lit(0).cast("bigint")
    return F.greatest(episode_year + zero - movie_year, zero)


def decimal_or_zero(text: Column) -> Column:
    """Cast a string of the form digits or digits.digits to double. Other strings become 0; nulls are preserved."""
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.cast("double")).when(
        text.isNotNull(), 0.0
    )
