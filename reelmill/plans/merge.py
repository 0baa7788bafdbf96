"""Merge deliveries with overlapping ids into a single catalogue for the report and preparation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import freeing_intermediates, materialize
from reelmill.operators.joins import lookup_join
from reelmill.operators.numbering import number_rows
from reelmill.operators.stacking import union_with_labels
from reelmill.plans.deliveries import Deliveries
from reelmill.plans.load import build_verification_report
from reelmill.schemas import BIGINT, STRING
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.tables import TableSet

ID_MAPPING_SCHEMA = schemas.struct(
    table_name=STRING, id=BIGINT, delivery_id=BIGINT, delivered_id=BIGINT
)


def open_merged_catalog(spark: SparkSession, folder: str) -> TableSet:
    """Open a catalogue folder, including the ``new_ids`` table that maps delivered ids to catalogue ids."""
    return TableSet(
        spark,
        folder,
        {
            "movies": schemas.MOVIES,
            "episodes": schemas.EPISODES,
            "new_ids": ID_MAPPING_SCHEMA,
        },
    )


@freeing_intermediates()
def merge_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the catalogue under ``folder`` with the records of all valid deliveries, assigning surrogate keys.

    Movies and episodes are each numbered from 1, ordered by delivery and delivered id, so reruns produce the same ids.
    Each episode's movie reference is resolved within its own delivery. The tables are published only after they have
    been read back and their row counts and foreign keys validated. The CSV folders ``refused`` and ``verification``
    are overwritten.

    Returns every written row with its ``table_name``, new ``id``, ``delivery_id`` and ``delivered_id``.
    """
    spark = lines.sparkSession
    tables = open_merged_catalog(spark, folder)
    deliveries = Deliveries.judge(lines)
    valid_movies, valid_episodes = deliveries.sound_tables()
    movies, episodes, _ = run_concurrently(
        spark,
        lambda: _assign_surrogate_keys(valid_movies, *schemas.MOVIES.names),
        lambda: _assign_surrogate_keys(valid_episodes, *schemas.EPISODES.names),
        lambda: write_csv(deliveries.refused, f"{folder}/refused"),
    )
    movie_lookup = movies.selectExpr(
        "delivery_id", "delivered_id AS named_movie", "movie_id"
    )
    linked_episodes = lookup_join(
        episodes.withColumnRenamed("movie_id", "named_movie"),
        movie_lookup,
        ["delivery_id", "named_movie"],
    )
    with tables.publishing():
        tables.notes.clear()
        written_tables = tables.replace("movies", movies), tables.replace(
            "episodes", linked_episodes
        )
        id_mapping = tables.replace("new_ids", _union_catalog_tables(movies, episodes))
        verification_report = materialize(build_verification_report(*written_tables))
        write_csv(verification_report, f"{folder}/verification")
        _validate_merge_counts(verification_report, movies, episodes)
    merged = id_mapping.join(
        _union_catalog_tables(*written_tables), ["table_name", "id"]
    )
    return merged.select(
        *ID_MAPPING_SCHEMA.names, *schemas.MOVIES.names, "episode_number"
    )


def _assign_surrogate_keys(
    df: DataFrame, key_column: str, *other_columns: str
) -> DataFrame:
    source_df = df.select(
        "delivery_id", F.col(key_column).alias("delivered_id"), *other_columns
    )
    return number_rows(source_df, ["delivery_id", "delivered_id"], key_column)


def _union_catalog_tables(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    renamed_episodes = episodes.withColumnsRenamed(
        {"episode_id": "id", "episode_title": "title"}
    )
    return union_with_labels(
        {
            "movies": movies.withColumn("id", F.col("movie_id")),
            "episodes": renamed_episodes,
        },
        "table_name",
    )


def _validate_merge_counts(
    verification_report: DataFrame, movies: DataFrame, episodes: DataFrame
) -> None:
    """Raise unless all rows were written and the only orphan episodes are those delivered with a null ``movie_id``."""
    episode_count, null_key_count = episodes.agg(
        F.count("*"), F.count_if(F.isnull("movie_id"))
    ).first()
    expected_count_sql = f"""
        CASE finding WHEN 'movie_count' THEN {movies.count()} WHEN 'episode_count' THEN {episode_count}
                     WHEN 'orphan_key' THEN if(id IS NULL, {null_key_count}, 0) END"""
    if mismatch := verification_report.filter(
        f"row_count != {expected_count_sql}"
    ).first():
        raise RuntimeError(
            f"the merged tables were not published, as reading them back gave {mismatch}"
        )
