"""Constraints for the movies and episodes tables."""

from reelmill.operators.constraints import Check, Constraints, ForeignKey

# Maximum column lengths in the catalogue, in Unicode code points.
MAX_TITLE_LENGTH = 255
MAX_NUMBER_LENGTH = 10

MOVIE_RULES = Constraints(
    key="movie_id",
    checks=(
        Check("title_null", "null_title", "title IS NULL"),
        Check("title_too_long", "too_long", f"length(title) > {MAX_TITLE_LENGTH}"),
    ),
)

EPISODE_RULES = Constraints(
    key="episode_id",
    checks=(
        Check(
            "number_too_long",
            "too_long",
            f"length(episode_number) > {MAX_NUMBER_LENGTH}",
        ),
    ),
    foreign_key=ForeignKey("movie_missing", "missing_movie", "movie_id"),
)
