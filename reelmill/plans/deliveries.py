"""Batch load job for multiple deliveries. Each delivery is a pair of CSV files with its own id namespace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import materialize, release_materialized
from reelmill.operators.joins import lookup_join
from reelmill.operators.keys import find_duplicate_keys
from reelmill.operators.sizing import repartition_small_input
from reelmill.operators.stacking import union_with_labels
from reelmill.plans.load import store_catalog, build_verification_report
from reelmill.plans.rules import EPISODE_RULES, MOVIE_RULES
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.deliveries import (
    EPISODES_FILE,
    MOVIES_FILE,
    parse_delivery_records,
)
from reelmill.sources.tables import TableSet

_ID_SCOPE = ("delivery_id", "file_name", "id")


def open_deliveries(spark: SparkSession, folder: str) -> TableSet:
    """Open the two catalog tables, each with a leading ``delivery_id`` column."""
    movies_schema = schemas.struct(
        delivery_id=schemas.BIGINT, **schemas.get_column_types(schemas.MOVIES)
    )
    episodes_schema = schemas.struct(
        delivery_id=schemas.BIGINT, **schemas.get_column_types(schemas.EPISODES)
    )
    return TableSet(
        spark, folder, {"movies": movies_schema, "episodes": episodes_schema}
    )


def _filter_file_records(records: DataFrame, file_name: str) -> DataFrame:
    return records.filter(f"file_name = '{file_name}' AND NOT malformed")


@dataclass(frozen=True)
class Deliveries:
    """Parsed ``records``, their duplicate or orphaned ids (``faulty_ids``), and the per-delivery ``statuses``.

    ``status`` is, in order of precedence, ``missing_file``, ``malformed``, ``duplicate_key``, ``constraint`` or
    ``loaded``.
    """

    records: DataFrame
    faulty_ids: DataFrame
    statuses: DataFrame

    @classmethod
    def judge(cls, lines: DataFrame) -> "Deliveries":
        """Parse and validate a DataFrame with one row per CSV line, without modifying any table."""
        records = materialize(parse_delivery_records(repartition_small_input(lines)))
        invalid_ids = materialize(_count_ids(records).filter("occurrences != 1"))
        return cls(
            records,
            invalid_ids,
            materialize(_compute_delivery_statuses(lines, records, invalid_ids)),
        )

    @property
    def refused(self) -> DataFrame:
        return self.statuses.filter("status != 'loaded'")

    def sound_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the movies and episodes of the deliveries that passed validation."""
        valid_records = lookup_join(self.records, self.refused, "delivery_id", "anti")
        return _filter_file_records(valid_records, MOVIES_FILE), _filter_file_records(
            valid_records, EPISODES_FILE
        )

    def repeated_records(self) -> DataFrame:
        """Return the same result as the module-level ``repeated_records``, reusing the id counts from validation."""
        return lookup_join(
            _with_primary_id(self.records),
            self.faulty_ids,
            _ID_SCOPE,
            "inner",
            match_nulls=True,
        )


def _with_primary_id(records: DataFrame) -> DataFrame:
    primary_id = F.expr(f"if(file_name = '{MOVIES_FILE}', movie_id, episode_id)")
    return (
        records.filter("NOT malformed").drop("malformed").withColumn("id", primary_id)
    )


def _count_ids(records: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each id in its file. A missing movie that episodes reference has a count of 0.

    This checks both primary keys and the foreign key in one aggregation, avoiding a skewed join on hot movie ids.
    """
    stack_expr = f"stack(2, file_name, id, 1L, '{MOVIES_FILE}', movie_id, 0L) AS (file_name, id, occurrences)"
    stacked_ids = (
        _with_primary_id(records)
        .selectExpr("delivery_id", stack_expr)
        .filter("occurrences = 1 OR id IS NOT NULL")
    )
    return stacked_ids.groupBy(*_ID_SCOPE).agg(
        F.sum("occurrences").alias("occurrences")
    )


def _compute_delivery_statuses(
    lines: DataFrame, records: DataFrame, invalid_ids: DataFrame
) -> DataFrame:
    invalid_movie, invalid_episode = (
        F.isnull(rules.key) | ~rules.passes_checks()
        for rules in (MOVIE_RULES, EPISODE_RULES)
    )
    violates_rule = (
        F.when(F.col("file_name") == MOVIES_FILE, invalid_movie)
        .otherwise(invalid_episode)
        .alias("breaks_rule")
    )
    status_inputs = {
        "files": lines.select("delivery_id", "file_name"),
        "records": records.select("delivery_id", "malformed", violates_rule).filter(
            "malformed OR breaks_rule"
        ),
        "ids": invalid_ids.select("delivery_id", "occurrences"),
    }
    status_expr = f"""
        CASE WHEN NOT (any(file_name = '{MOVIES_FILE}') AND any(file_name = '{EPISODES_FILE}')) THEN 'missing_file'
             WHEN any(malformed) THEN 'malformed'
             WHEN any(occurrences > 1) THEN 'duplicate_key'
             WHEN any(breaks_rule) OR any(occurrences = 0) THEN 'constraint'
             ELSE 'loaded' END"""
    return (
        union_with_labels(status_inputs, "source")
        .groupBy("delivery_id")
        .agg(F.expr(status_expr).alias("status"))
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Return every well-formed record whose primary ``id`` is duplicated in its file, with its ``occurrences`` count."""
    return find_duplicate_keys(_with_primary_id(records), *_ID_SCOPE)


def load_deliveries(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the tables under ``folder`` with the valid deliveries. Each delivery is loaded or rejected in full.

    ``lines`` has one row per CSV line. Also writes records with duplicate ids to ``repeated_ids``, and post-load
    counts, samples and orphan keys to ``verification``. Returns each delivery's status and loaded row counts.
    """
    spark = lines.sparkSession
    tables = open_deliveries(spark, folder)
    deliveries = Deliveries.judge(lines)

    def load_and_verify() -> None:
        store_catalog(tables, *deliveries.sound_tables())
        report = build_verification_report(
            tables.read("movies"), tables.read("episodes"), ["delivery_id"]
        )
        write_csv(report, f"{folder}/verification")

    run_concurrently(
        spark,
        load_and_verify,
        lambda: write_csv(deliveries.repeated_records(), f"{folder}/repeated_ids"),
    )
    release_materialized(deliveries.records)
    release_materialized(deliveries.faulty_ids)
    loaded_tables = {
        name: tables.read(name).select("delivery_id", "movie_id")
        for name in ("movies", "episodes")
    }
    return (
        union_with_labels({"status": deliveries.statuses, **loaded_tables}, "source")
        .groupBy("delivery_id")
        .agg(
            F.expr("max(status) AS status"),
            F.expr("count_if(source = 'movies') AS movie_count"),
            F.expr("count_if(source = 'episodes') AS episode_count"),
            F.expr(
                "count_if(source = 'episodes' AND movie_id IS NULL) AS unlinked_episodes"
            ),
        )
    )
