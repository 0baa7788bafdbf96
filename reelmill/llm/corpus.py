"""Shared helpers for corpus operators: reading tables, accessing the text column and applying deduplication results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import input_bytes

# Spark does not split files below this size, so small inputs leave cores idle.
MIN_SPLIT_BYTES = 4 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. Results are unaffected.

    Each task holds several batches off-heap, which dominates its memory usage at Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def repartition_for_text_processing(df: DataFrame) -> DataFrame:
    """Prepare for expensive text processing: cap the Arrow batch size and repartition small inputs across all cores."""
    limit_arrow_batch_size(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if not df.isStreaming and input_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, replacing any existing columns of those names. The struct is evaluated once."""
    temp_name = field_names[0]
    return df.withColumn(temp_name, struct_col).withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    )


def filter_retained_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained by deduplication, with all their columns.

    ``dedup_results`` has one row per row of ``docs``: ``doc_id``, ``text_hash`` and ``kept``. The hash distinguishes
    rows with duplicate or null ids. Among rows with the same id and text, the smallest by its other columns is kept.
    The join uses only keys with rows to drop, so text is not shuffled as long as those keys can be broadcast.
    """
    join_keys = ["doc_id", "text_hash"]
    key_stats = dedup_results.groupBy(*join_keys).agg(
        F.count("*").alias("rows"), F.max("kept").alias("stays")
    )
    affected_keys = materialize(key_stats.filter("rows > 1 OR NOT stays").drop("rows"))
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        doc_id(),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    retained_df = lookup_join(
        keyed_df, affected_keys, join_keys, "anti", match_nulls=True
    ).select("row")
    duplicate_keys = affected_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        duplicates_df = lookup_join(
            keyed_df, duplicate_keys, join_keys, "semi", match_nulls=True
        )
        deduplicated_df = duplicates_df.groupBy(*join_keys).agg(
            F.min_by("row", F.col("row").cast("string")).alias("row")
        )
        retained_df = retained_df.union(deduplicated_df.select("row"))
    return retained_df.select("row.*")
