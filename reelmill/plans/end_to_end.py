"""End-to-end pipeline that runs all five stages in order, from a raw listing to an evaluated model.

Stages exchange data only through their output folders, and each writes a completion marker, so an interrupted run
resumes at the unfinished stage. An output folder is tied to one listing; any other listing is rejected.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import folders, schemas
from reelmill.operators.keys import fingerprint
from reelmill.operators.split import SPLITS, TEST
from reelmill.plans.learn import train_from_csv
from reelmill.plans.load import replace_catalog, build_verification_report
from reelmill.plans.parse import parse_listing
from reelmill.plans.prepare import prepare_features
from reelmill.plans.report import run_reports
from reelmill.plans.rules import EPISODE_RULES, MOVIE_RULES
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import read_csv, write_csv
from reelmill.sources.listing_files import Listing
from reelmill.sources.tables import open_catalog

log = logging.getLogger(__name__)


def run_pipeline(
    source: DataFrame, read_listing: Callable[[], Listing], folder: str
) -> DataFrame:
    """Run the stages that have not finished under ``folder`` and return a one-row summary of the whole run.

    ``source`` is fingerprinted, so it must change whenever the listing does (e.g. file contents, or names, sizes and
    timestamps). ``read_listing`` is called only if the listing has not been parsed yet. With fewer than three episodes
    no network can be trained, and the error metrics are null.
    """
    spark = source.sparkSession
    _register_or_verify_listing(
        spark, f"{folder}/_finished/listing", fingerprint(source).encode()
    )

    def read_tables() -> tuple[DataFrame, DataFrame]:
        catalog = open_catalog(spark, f"{folder}/catalog")
        return catalog.read("movies"), catalog.read("episodes")

    stages = {
        "parse": lambda: parse_listing(read_listing(), f"{folder}/parsed"),
        "load": lambda: _load_within_length_limits(
            spark, f"{folder}/parsed", f"{folder}/catalog"
        ),
        "report": lambda: run_reports(*read_tables(), f"{folder}/reports"),
        "prepare": lambda: prepare_features(
            *read_tables(),
            f"{folder}/prepared",
            episode_year="aired",
            number_format="any",
        ),
        "learn": lambda: train_from_csv(
            spark, f"{folder}/prepared/features", f"{folder}/learned"
        ),
    }
    for name, run_stage in stages.items():
        marker_path = f"{folder}/_finished/{name}"
        if folders.exists(spark, marker_path):
            log.info("stage %s had already finished", name)
        else:
            with folders.freeing_intermediates():
                run_stage()
            folders.create_file_atomically(spark, marker_path, b"")
    return _build_summary(spark, *read_tables(), folder)


def _register_or_verify_listing(spark: SparkSession, path: str, listing: bytes) -> None:
    if not folders.exists(spark, path):
        folders.create_file_atomically(spark, path, listing)
    elif folders.read_file(spark, path) != listing:
        raise ValueError(f"{path} records another listing; use a new output folder")


def _load_within_length_limits(spark: SparkSession, parsed: str, folder: str) -> None:
    """Load parsed CSV files. If a line exceeds either table's length limits, quarantine both its movie and episode."""
    movies, episodes = run_concurrently(
        spark,
        lambda: folders.materialize(
            read_csv(spark, f"{parsed}/movies", schemas.MOVIES)
        ),
        lambda: folders.materialize(
            read_csv(spark, f"{parsed}/episodes", schemas.EPISODES)
        ),
    )
    long_title_ids = movies.filter(~MOVIE_RULES.passes_checks()).select("movie_id")
    rejected_ids = folders.materialize(
        long_title_ids.union(
            episodes.filter(~EPISODE_RULES.passes_checks()).select("movie_id")
        )
    )

    def load_and_verify() -> None:
        catalog = open_catalog(spark, folder)
        replace_catalog(
            catalog,
            movies.join(rejected_ids, "movie_id", "anti"),
            episodes.join(rejected_ids, "movie_id", "anti"),
        )
        write_csv(
            build_verification_report(catalog.read("movies"), catalog.read("episodes")),
            f"{folder}/verification",
        )

    run_concurrently(
        spark,
        load_and_verify,
        lambda: folders.write_parquet(
            movies.join(rejected_ids, "movie_id", "semi"), f"{folder}/set_aside/movies"
        ),
        lambda: folders.write_parquet(
            episodes.join(rejected_ids, "movie_id", "semi"),
            f"{folder}/set_aside/episodes",
        ),
    )


def _build_summary(
    spark: SparkSession, movies: DataFrame, episodes: DataFrame, folder: str
) -> DataFrame:
    # Parsed rows have no nulls, so the predictions cover every feature row.
    predictions = spark.read.parquet(f"{folder}/learned/predictions")
    summary_stats = {
        "set_aside_lines": spark.read.parquet(f"{folder}/catalog/set_aside/movies").agg(
            F.count("*")
        ),
        "movie_count": movies.agg(F.count("*")),
        "episode_count": episodes.agg(F.count("*")),
        "title_count": movies.agg(F.count_distinct("title")),
        "mean_age": predictions.agg(F.avg(schemas.LABEL)),
        **{
            f"{name}_rows": predictions.agg(F.count_if(F.col("split") == name))
            for name in SPLITS
        },
    }
    return spark.read.parquet(f"{folder}/learned/metrics").select(
        *(stat.scalar().alias(name) for name, stat in summary_stats.items()),
        "mse",
        "mae",
        "rmse",
        predictions.filter(F.col("split") == TEST)
        .agg(F.var_pop(schemas.LABEL))
        .scalar()
        .alias("test_variance"),
    )
