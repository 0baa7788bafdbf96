"""Stage 2: validate incoming movies and episodes, load them into the catalog, and verify the stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import freeing_intermediates, materialize
from reelmill.operators.constraints import (
    LOADED,
    count_violations,
    expand_copies,
    assign_row_outcomes,
)
from reelmill.operators.keys import find_duplicate_keys
from reelmill.operators.stacking import union_with_labels
from reelmill.plans.rules import EPISODE_RULES, MOVIE_RULES
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.strict_csv import read_strict_csv
from reelmill.sources.tables import TableSet, open_catalog

STAGING_TABLE_NAMES = ("staged_movies", "staged_episodes")
SAMPLE_ROWS = 5


class LoadRefused(Exception):
    """The input violates catalog constraints; no table was changed. Takes each table's ``count_violations`` row."""

    def __init__(self, movies: Row, episodes: Row):
        self.bad_movies = movies.bad_rows
        self.bad_episodes = episodes.bad_rows
        violations = (
            {rule: count for rule, count in counts.asDict().items() if count}
            for counts in (movies, episodes)
        )
        super().__init__(
            "the offer breaks constraints; movies: {}, episodes: {}".format(*violations)
        )


def find_duplicate_ids(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return ``table_name``, ``row_no``, ``id`` and ``occurrences`` for every staged row with a duplicate primary key."""
    id_dfs = (
        movies.selectExpr("row_no", "movie_id AS id"),
        episodes.selectExpr("row_no", "episode_id AS id"),
    )
    return union_with_labels(
        {
            name: find_duplicate_keys(df, "id")
            for name, df in zip(STAGING_TABLE_NAMES, id_dfs)
        },
        "table_name",
    )


def count_violations_by_rule(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the number of violating rows for each staging table and rule."""
    violation_counts = (
        count_violations(movies, MOVIE_RULES),
        count_violations(episodes, EPISODE_RULES, movies),
    )
    counts_by_rule = (
        df.drop("bad_rows").unpivot([], None, "rule", "violations")
        for df in violation_counts
    )
    return union_with_labels(
        dict(zip(STAGING_TABLE_NAMES, counts_by_rule)), "table_name"
    )


def store_catalog(catalog: TableSet, movies: DataFrame, episodes: DataFrame) -> None:
    """Drop, recreate and load both tables, parent table first, without validation. The change is atomic for readers."""
    with catalog.publishing():
        catalog.notes.clear()
        catalog.recreate("episodes", "movies")
        catalog.append("movies", movies)
        catalog.append("episodes", episodes)


@freeing_intermediates()
def replace_catalog(catalog: TableSet, movies: DataFrame, episodes: DataFrame) -> None:
    """Replace both tables if no input row violates a constraint; otherwise raise ``LoadRefused``."""
    violations = run_concurrently(
        catalog.spark,
        lambda: count_violations(movies, MOVIE_RULES).first(),
        lambda: count_violations(episodes, EPISODE_RULES, movies).first(),
    )
    if any(counts.bad_rows for counts in violations):
        raise LoadRefused(*violations)
    store_catalog(catalog, movies, episodes)


@freeing_intermediates()
def load_csv_files(
    spark: SparkSession, movies_csv: str, episodes_csv: str, folder: str
) -> DataFrame:
    """Load one pair of CSV files or folders and return the result of ``build_verification_report``.

    Raises ``MalformedCsv`` for a malformed record and ``LoadRefused`` for a constraint violation;
    neither changes a table. Before raising the latter, writes rows with duplicate ids as CSV under ``last_refusal``.
    """
    catalog = open_catalog(spark, folder)
    movies, episodes = run_concurrently(
        spark,
        lambda: read_strict_csv(spark, movies_csv, schemas.MOVIES),
        lambda: read_strict_csv(spark, episodes_csv, schemas.EPISODES),
    )
    try:
        replace_catalog(catalog, movies, episodes)
    except LoadRefused:
        write_csv(
            find_duplicate_keys(movies, "movie_id"),
            f"{folder}/last_refusal/repeated_movies",
        )
        write_csv(
            find_duplicate_keys(episodes, "episode_id"),
            f"{folder}/last_refusal/repeated_episodes",
        )
        raise
    return build_verification_report(catalog.read("movies"), catalog.read("episodes"))


def build_verification_report(
    movies: DataFrame, episodes: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Report the row count and first rows of both loaded tables, and each orphaned ``movie_id``.

    ``scope_columns`` names the columns that scope the ids when the tables hold multiple catalogs.
    """

    def select_sample(df: DataFrame, key: str, title_column: str) -> DataFrame:
        return (
            df.selectExpr(*scope_columns, f"{key} AS id", f"{title_column} AS title")
            .orderBy(*scope_columns, "id")
            .limit(SAMPLE_ROWS)
        )

    row_count = F.count("*").alias("row_count")
    join_keys = [*scope_columns, "movie_id"]
    findings = {
        "movie_count": movies.agg(row_count),
        "episode_count": episodes.agg(row_count),
        "movie_sample": select_sample(movies, "movie_id", "title"),
        "episode_sample": select_sample(episodes, "episode_id", "episode_title"),
        "orphan_key": episodes.groupBy(*join_keys)
        .agg(row_count)
        .join(movies, join_keys, "anti")
        .withColumnRenamed("movie_id", "id"),
    }
    return union_with_labels(findings, "finding").select(
        "finding", *scope_columns, "id", "title", "row_count"
    )


@freeing_intermediates()
def load_with_quarantine(
    movies: DataFrame, episodes: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the catalog with the staged rows that satisfy its constraints, and quarantine the rest.

    Rejected rows are stored unchanged, with their ``outcome``, in ``quarantined_movies`` and ``quarantined_episodes``.
    Returns ``table_name``, ``row_no``, ``id`` and ``outcome`` for every row, read back from its destination table.
    """
    tables = open_catalog_with_quarantine(movies.sparkSession, folder)

    def route_by_outcome(table_name: str, key: str, classified: DataFrame) -> DataFrame:
        classified = materialize(classified)
        loaded, quarantined = run_concurrently(
            tables.spark,
            lambda: tables.append(
                table_name,
                classified.filter(F.col("outcome") == LOADED),
                also=("row_no", "outcome"),
            ),
            lambda: tables.append(
                f"quarantined_{table_name}",
                expand_copies(classified.filter(F.col("outcome") != LOADED)),
            ),
        )
        columns = ("row_no", f"{key} AS id", "outcome")
        return loaded.selectExpr(*columns).union(quarantined.selectExpr(*columns))

    with tables.publishing():
        tables.notes.clear()
        tables.recreate(*tables.schemas)
        movie_outcomes = route_by_outcome(
            "movies", "movie_id", assign_row_outcomes(movies, MOVIE_RULES, "row_no")
        )
        classified_episodes = assign_row_outcomes(
            episodes, EPISODE_RULES, "row_no", parents=tables.read("movies")
        )
        episode_outcomes = route_by_outcome(
            "episodes", "episode_id", classified_episodes
        )
    return union_with_labels(
        dict(zip(STAGING_TABLE_NAMES, (movie_outcomes, episode_outcomes))), "table_name"
    )


def open_catalog_with_quarantine(spark: SparkSession, folder: str) -> TableSet:
    """Open a catalog folder together with its two quarantine tables."""
    table_schemas = {"movies": schemas.MOVIES, "episodes": schemas.EPISODES}
    for name, staging_schema in (
        ("movies", schemas.STAGED_MOVIES),
        ("episodes", schemas.STAGED_EPISODES),
    ):
        table_schemas[f"quarantined_{name}"] = schemas.struct(
            **schemas.get_column_types(staging_schema), outcome=schemas.STRING
        )
    return TableSet(spark, folder, table_schemas)
