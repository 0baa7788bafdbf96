"""Approximate column profiling whose memory use and shuffle size do not grow with cardinality."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error within 0.04% at 99% confidence, and is exact for up to KLL_SIZE values.
KLL_SIZE = 8192
# Sketches are first merged into this many groups, so that no task receives one from every input partition.
MERGE_GROUPS = 256
COUNT_BUCKETS = 1 << 16


def _hash(column: str) -> Column:
    """Return a null-preserving 64-bit hash. Hashing ensures that sketches count empty strings instead of skipping them."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_merge_group")


def estimate_distinct_counts(
    df: DataFrame, by: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts, per value of ``by`` and ``overall``.

    ``columns`` maps output names to input columns. The overall row merges the groups' HyperLogLog sketches instead of
    rescanning the data.
    """
    merge_aggs = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *(F.hll_union_agg(n).alias(n) for n in columns),
    ]
    sketch_aggs = (
        F.hll_sketch_agg(_hash(column), HLL_LOG_REGISTERS).alias(name)
        for name, column in columns.items()
    )
    grouped = df.select("*", _merge_group()).groupBy(by, "_merge_group")
    group_sketches = (
        grouped.agg(F.expr("count(*) AS row_count"), *sketch_aggs)
        .groupBy(by)
        .agg(*merge_aggs)
    )
    all_sketches = group_sketches.withColumn("overall", F.lit(False)).unionByName(
        group_sketches.agg(*merge_aggs).withColumn("overall", F.lit(True)),
        allowMissingColumns=True,
    )
    return all_sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find values in at least a ``min_support`` fraction of non-null rows, using a single-pass frequent-items sketch.

    Values below half that threshold are never returned, and each ``estimated_count`` is off by less than an eighth
    of the threshold. ``value_count`` is the exact number of non-null rows.
    """
    # A sketch with m counters has a maximum error of 3.5 / m of the row count.
    num_counters = math.ceil(28 / min_support)
    num_candidates = math.ceil(2 / min_support)
    return (
        df.select(F.col(column).alias("value"), _merge_group())
        .filter("value IS NOT NULL")
        .groupBy("_merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.expr("count(*) AS size"),
        )
        # Combining zero sketches raises an error. Grouping by a constant makes empty input yield no rows instead.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(size) AS value_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates}))", "value_count"
        )
        .filter(f"count >= {0.75 * min_support}D * value_count")
        .toDF(column, "estimated_count", "value_count")
    )


def estimate_frequencies(
    df: DataFrame, column: str, max_error: float = 0.0001
) -> DataFrame:
    """Replace a column with ``<column>_freq_enc``, each value's relative frequency to within ``max_error``.

    Values are counted in a fixed number of hash buckets. If a bucket's count is within the error bound, it is the
    estimate for all of its values. Values in other buckets are counted individually: those above the bound get their
    exact frequency, and the rest are treated as occurring once. The input rows are not shuffled: the two broadcast
    tables have at most ``COUNT_BUCKETS`` and ``1 / max_error`` rows.
    """
    total = max(df.count(), 1)
    error_bound = max_error * total
    hashed = df.withColumn("_hash", _hash(column)).withColumn(
        "_bucket", F.pmod("_hash", F.lit(COUNT_BUCKETS))
    )
    non_null_df = hashed.filter(F.col(column).isNotNull())
    bucket_counts = F.broadcast(
        non_null_df.groupBy("_bucket").agg(F.expr("count(*) AS _in_bucket"))
    )
    bucket_estimate = F.when(F.col("_in_bucket") <= error_bound, F.col("_in_bucket"))
    heavy_hitters = (
        non_null_df.join(bucket_counts, "_bucket", "left")
        .filter(bucket_estimate.isNull())
        .groupBy("_hash")
        .agg(F.expr("count(*) AS _exact"))
        .filter(F.col("_exact") > error_bound)
    )
    estimate = F.when(
        F.col("_hash").isNotNull(),
        F.coalesce("_exact", bucket_estimate, F.lit(1)) / total,
    )
    joined = hashed.join(bucket_counts, "_bucket", "left").join(
        F.broadcast(heavy_hitters), "_hash", "left"
    )
    return joined.select(
        *(name for name in df.columns if name != column),
        estimate.alias(f"{column}_freq_enc"),
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``value_count`` and an ``estimate`` of each quartile, using a KLL sketch."""

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(F.col(name).cast("double"), KLL_SIZE).alias(name)

    quartiles_sql = "if(value_count > 0, kll_sketch_get_quantile_double(sketch, array(0.25D, 0.5D, 0.75D)), NULL)"
    return (
        df.select(*columns, _merge_group())
        .groupBy("_merge_group")
        .agg(*map(build_sketch, columns))
        .agg(*(F.kll_merge_agg_double(name, KLL_SIZE).alias(name) for name in columns))
        .unpivot([], list(columns), "column_name", "sketch")
        .selectExpr(
            "*",
            "kll_sketch_get_n_double(sketch) AS value_count",
            "explode(array(1, 2, 3)) AS quartile",
        )
        .selectExpr(
            "column_name",
            "quartile",
            "value_count",
            f"{quartiles_sql}[quartile - 1] AS estimate",
        )
    )
