"""Stage 3: build the seven catalogue reports and run ad hoc SQL.

Episodes are pre-aggregated per movie to avoid join skew: even a series with a third of all episodes is a single row
in the join. Titles are compared exactly, and movies with the same title are grouped together.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.operators.numbering import (
    sort_key_nulls_highest,
    top_n_rows,
    number_rows_in_one_task,
    number_rows,
)
from reelmill.operators.stacking import create_small_dataframe, union_with_labels
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import clear_csv, write_csv

log = logging.getLogger(__name__)

TOP_TITLES = 10


def total(df: DataFrame, output_column: str) -> DataFrame:
    """Return the row count as a single-row report."""
    return df.agg(F.count("*").alias(output_column))


def count_by_release_year(
    df: DataFrame, output_column: str, weight: str | None = None
) -> DataFrame:
    """Count rows, or sum ``weight``, per ``release_year`` and number the results by ascending year, nulls last."""
    counts = df.groupBy("release_year").agg(
        (F.sum(weight) if weight else F.count("*")).alias(output_column)
    )
    return number_rows_in_one_task(counts, [sort_key_nulls_highest("release_year")])


def count_by_movie(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each movie with its ``episode_count`` and a ``movie_count`` of 1."""
    episode_counts = episodes.groupBy("movie_id").count()
    return movies.join(episode_counts, "movie_id", "left").selectExpr(
        *movies.columns, "1L AS movie_count", "coalesce(count, 0) AS episode_count"
    )


def count_by_title(counts: DataFrame) -> DataFrame:
    """Sum ``movie_count`` and ``episode_count`` per title."""
    return counts.groupBy("title").agg(
        *(F.sum(name).alias(name) for name in ("movie_count", "episode_count"))
    )


def rank_titles(title_counts: DataFrame) -> DataFrame:
    """Sort and rank all titles by descending ``episode_count``, breaking ties by title."""
    return number_rows(
        title_counts, [F.desc("episode_count"), "title"], keep_order=True
    )


def top_titles(title_counts: DataFrame, limit: int = TOP_TITLES) -> DataFrame:
    """Return the titles with the most episodes, breaking ties by title. Titles without episodes are excluded."""
    titles_with_episodes = title_counts.filter("episode_count > 0").select(
        "title", "episode_count"
    )
    return top_n_rows(titles_with_episodes, [F.desc("episode_count"), "title"], limit)


def average_episodes(counts: DataFrame) -> DataFrame:
    """Compute the average number of matched episodes per movie, or null if there are no movies."""
    return counts.selectExpr(
        "try_divide(sum(episode_count), sum(movie_count)) AS average_episodes"
    )


def catalog_reports(movies: DataFrame, episodes: DataFrame) -> dict[str, DataFrame]:
    """Build the seven reports for a catalogue, keyed by name."""
    return _build_reports(
        count_by_title(count_by_movie(movies, episodes)),
        count_by_release_year(movies, "movie_count"),
        count_by_release_year(episodes, "episode_count"),
    )


def listing_reports(entries: DataFrame) -> dict[str, DataFrame]:
    """Build the seven reports from parsed entries. An episode shares its movie's row, so no ids or join are needed."""
    counts = materialize(
        entries.groupBy("title", "release_year").agg(
            F.expr("count(*) AS movie_count"),
            F.expr("count(episode_number) AS episode_count"),
        )
    )
    return _build_reports(
        count_by_title(counts),
        count_by_release_year(counts, "movie_count", weight="movie_count"),
        count_by_release_year(
            counts.filter("episode_count > 0"), "episode_count", weight="episode_count"
        ),
    )


def _build_reports(
    title_counts: DataFrame, movies_by_year: DataFrame, episodes_by_year: DataFrame
) -> dict[str, DataFrame]:
    """Compute three aggregates once and derive every report from them. A report's last column is its metric."""
    spark = title_counts.sparkSession

    def build_title_reports() -> tuple[DataFrame, DataFrame, DataFrame]:
        ranked = rank_titles(title_counts)
        top_ranked = ranked.filter(f"position <= {TOP_TITLES} AND episode_count > 0")
        return ranked, *run_concurrently(
            spark,
            lambda: _materialize_report(top_ranked),
            lambda: _materialize_report(average_episodes(ranked)),
        )

    (ranked, top_ranked, average), movies_by_year, episodes_by_year = run_concurrently(
        spark,
        build_title_reports,
        lambda: materialize(movies_by_year),
        lambda: materialize(episodes_by_year),
    )
    return {
        "total_movies": movies_by_year.coalesce(1).selectExpr(
            "coalesce(sum(movie_count), 0) AS total_movies"
        ),
        "total_episodes": episodes_by_year.coalesce(1).selectExpr(
            "coalesce(sum(episode_count), 0) AS total_episodes"
        ),
        "episodes_per_movie": ranked.select("position", "title", "episode_count"),
        "movies_by_release_year": movies_by_year.select(
            "position", "release_year", "movie_count"
        ),
        "episodes_by_release_year": episodes_by_year.select(
            "position", "release_year", "episode_count"
        ),
        "top_movies_with_most_episodes": top_ranked.select(
            "position", "title", "episode_count"
        ),
        "average_episodes_per_movie": average,
    }


def _materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report of at most ``TOP_TITLES`` rows into a local DataFrame so it is computed only once."""
    return create_small_dataframe(report.sparkSession, report.collect(), report.schema)


def export_reports(
    reports: Mapping[str, DataFrame], folder: str, on_error: str = "raise"
) -> list[str]:
    """Overwrite the CSV folder ``<folder>/<name>`` for each non-empty report and return the exported names.

    Row order is preserved and the ``position`` column is dropped. An empty report writes no file and clears any
    previous export. If a report fails, the error is raised unless ``on_error`` is ``skip``, in which case it is
    logged and the report is skipped.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError(f"on_error must be 'raise' or 'skip', not {on_error!r}")

    def export_report(name: str, report: DataFrame) -> bool:
        path = f"{folder}/{name}"
        try:
            has_rows = not report.isEmpty()
            if has_rows:
                write_csv(report.drop("position"), path)
            else:
                clear_csv(report.sparkSession, path)
            return has_rows
        except Exception:
            if on_error == "raise":
                raise
            log.exception("report %s failed and is left out", name)
            return False

    if not reports:
        return []
    spark = next(iter(reports.values())).sparkSession
    exported = run_concurrently(
        spark,
        *(partial(export_report, name, report) for name, report in reports.items()),
    )
    return [name for name, has_rows in zip(reports, exported) if has_rows]


def flatten_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one table: ``report``, ``position``, ``title``, ``release_year`` and metric ``value``."""
    reports_with_value = {
        name: report.withColumn("value", report[-1].cast("double"))
        for name, report in reports.items()
    }
    return union_with_labels(reports_with_value, "report").selectExpr(
        "report", "coalesce(position, 1) AS position", "title", "release_year", "value"
    )


def run_reports(movies: DataFrame, episodes: DataFrame, folder: str) -> DataFrame:
    """Run the report job: export the seven reports and return them as one table."""
    reports = catalog_reports(movies, episodes)
    log.info("exported %s to %s", ", ".join(export_reports(reports, folder)), folder)
    return flatten_reports(reports)


def report_findings(
    spark: SparkSession, metrics: Mapping[str, float | None], folder: str
) -> None:
    """Log a job's metrics and write them to the CSV folder ``findings``."""
    for name, value in metrics.items():
        log.info("%s: %s", name, value)
    rows = [
        (name, None if value is None else str(value)) for name, value in metrics.items()
    ]
    write_csv(
        create_small_dataframe(spark, rows, "finding string, value string"),
        f"{folder}/findings",
    )


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register each table as a temporary view under its name and run a Spark SQL query.

    ``:name`` parameters are bound as values, never interpolated. Raises on an invalid query or a missing parameter.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
