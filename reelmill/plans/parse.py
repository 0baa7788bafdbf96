"""Stage 1: parse listing lines into movies and episodes with sequential ids.

Every line that matches the grammar is an *entry* and produces one movie, even if it also contains an episode. The
episode references the movie from the same line.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import write_parquet
from reelmill.functions import listing as grammar
from reelmill.functions.expressions import evaluate_once
from reelmill.operators.numbering import (
    RowCounter,
    number_rows_across_blocks,
    sort_into_blocks,
)
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.listing_files import Listing, read_listing_folder

log = logging.getLogger(__name__)

ENTRY_COLUMNS = (*schemas.MOVIES.names, "episode_id", "episode_title", "episode_number")
LINE_KINDS = ("noise", "rejected", "movie_only", "episode")


def _strip_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", evaluate_once(grammar.strip(F.col("line"))))


def _extract_title(lines: DataFrame) -> DataFrame:
    """Strip each line and add its ``title`` (empty for non-entries) and ``tail`` (the text after the title)."""
    line = F.col("line")
    lines_with_title = _strip_lines(lines).withColumn(
        "title", evaluate_once(grammar.extract_title(line))
    )
    return lines_with_title.withColumn(
        "tail", grammar.extract_tail(line, F.col("title"))
    )


def drop_noise_lines(lines: DataFrame) -> DataFrame:
    """Strip each ``line`` and drop blank, banner and separator lines."""
    return _strip_lines(lines).filter(~grammar.is_noise(F.col("line")))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed fields and drop non-entries. Also supports streaming DataFrames."""
    return (
        _extract_title(lines)
        .filter("title != ''")
        .withColumns(grammar.parse_tail_fields(F.col("tail")))
        .withColumns(
            {
                name: F.expr(f"if({name} = '', NULL, {name})")
                for name in ("episode_title", "episode_number")
            }
        )
        .drop("line", "tail")
    )


def partition_by_line_order(lines: DataFrame) -> DataFrame:
    """Sort lines by ``line_no`` into blocks, matching the layout of a ``Listing``.

    Sorting happens before parsing so that the sort's sampling pass does not run the parser.
    """
    return sort_into_blocks(lines.select("line_no", "line"), "line_no")


def parse_entries_with_ids(
    lines: DataFrame,
    movie_id_offset: int = 0,
    episode_id_offset: int = 0,
    only: Column | None = None,
) -> DataFrame:
    """Parse lines already arranged in blocks and assign consecutive ``movie_id`` and ``episode_id`` values.

    Ids start after the given offsets. Entries that do not match the ``only`` predicate are kept without ids.
    """
    has_episode = F.col("episode_number").isNotNull()
    return number_rows_across_blocks(
        parse_entries(lines),
        RowCounter("movie_id", only, movie_id_offset),
        RowCounter(
            "episode_id",
            has_episode if only is None else only & has_episode,
            episode_id_offset,
        ),
    )


def parse_movies_with_ids(lines: DataFrame) -> DataFrame:
    """Return the same movies as ``parse_entries_with_ids`` without the cost of parsing episodes."""
    return number_rows_across_blocks(
        parse_entries(lines).drop("episode_title", "episode_number"),
        RowCounter("movie_id"),
    )


def select_movies(entries: DataFrame) -> DataFrame:
    """Select the movies table columns from entries with ids."""
    return entries.select(*schemas.MOVIES.names)


def select_episodes(entries: DataFrame) -> DataFrame:
    """Select the episodes table columns from entries with ids, keeping only those that contain an episode."""
    return entries.filter("episode_number IS NOT NULL").select(*schemas.EPISODES.names)


def parse_listing(listing: Listing, folder: str) -> DataFrame:
    """Parse a listing, overwrite the CSV folders ``movies``, ``episodes`` and ``encodings``, and return the entries.

    Ids depend only on the listing, so reruns are idempotent.
    """
    entries = parse_entries_with_ids(listing.lines).select(*ENTRY_COLUMNS)
    outputs = {
        "movies": select_movies(entries),
        "episodes": select_episodes(entries),
        "encodings": listing.encodings,
    }
    write_jobs = (
        partial(write_csv, df, f"{folder}/{name}") for name, df in outputs.items()
    )
    run_concurrently(entries.sparkSession, *write_jobs)
    log.info("wrote movies, episodes and each file's charset under %s", folder)
    return entries


def parse_listing_folder(
    spark: SparkSession, listing_folder: str, output_folder: str
) -> DataFrame:
    """Run the parse job on a folder of raw listing files."""
    return parse_listing(read_listing_folder(spark, listing_folder), output_folder)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the stripped lines that are neither noise nor entries, each with a rejection ``reason``."""
    line = F.col("line")
    rejected = drop_noise_lines(lines).filter(grammar.extract_title(line) == "")
    return rejected.withColumn("reason", grammar.rejection_reason(line))


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet folder ``rejected_lines`` and return its rows."""
    return write_parquet(get_rejected_lines(lines), f"{folder}/rejected_lines")


def count_line_kinds(lines: DataFrame, source_column: str) -> DataFrame:
    """Count the noise, rejected, movie-only and episode lines, grouped by ``source_column``."""
    line_kind = (
        F.when(
            F.col("title") == "",
            F.when(grammar.is_noise(F.col("line")), "noise").otherwise("rejected"),
        )
        .when(
            grammar.parse_tail_fields(F.col("tail"))["episode_number"] == "",
            "movie_only",
        )
        .otherwise("episode")
    )
    count_exprs = (
        F.expr(f"count_if(kind = '{name}') AS {name}_lines") for name in LINE_KINDS
    )
    classified_lines = _extract_title(lines).select(
        source_column, line_kind.alias("kind")
    )
    return classified_lines.groupBy(source_column).agg(
        F.expr("count(*) AS line_count"), *count_exprs
    )


def aggregate_series(entries: DataFrame) -> DataFrame:
    """Compute line, distinct episode and season counts and the first and last year aired per title and release year."""
    aired_year = F.when(
        F.col("episode_number").isNotNull(),
        grammar.extract_aired_year(F.col("additional_info")),
    )
    series_keys = ("title", "release_year")
    rollup_exprs = [
        F.expr("sum(lines) AS lines"),
        F.expr("min(first) AS first"),
        F.expr("max(last) AS last"),
    ]
    return (
        entries.select(*series_keys, "episode_number", aired_year.alias("aired"))
        .groupBy(*series_keys, "episode_number")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(aired) AS first"),
            F.expr("max(aired) AS last"),
        )
        .groupBy(
            *series_keys, F.substring_index("episode_number", ".", 1).alias("season")
        )
        .agg(*rollup_exprs, F.expr("count(episode_number) AS episodes"))
        .groupBy(*series_keys)
        .agg(
            *rollup_exprs,
            F.expr("sum(episodes) AS episode_count"),
            F.expr("count(season) AS season_count"),
        )
        .withColumnsRenamed(
            {"lines": "line_count", "first": "first_aired", "last": "last_aired"}
        )
        .select(
            *series_keys,
            "line_count",
            "episode_count",
            "season_count",
            "first_aired",
            "last_aired",
        )
    )
