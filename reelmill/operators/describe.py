"""Exact summary statistics per group, for any number of rows, groups and distinct values.

Spark's ``percentile`` collects a group's distinct values in one task's memory, and ``summary`` is approximate.
This module aggregates rows into value counts and derives quartiles from the cumulative counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.functions.expressions import build_aliased_columns
from reelmill.operators.numbering import number_rows
from reelmill.operators.sizing import is_small

STATISTICS = ("mean", "std", "minimum", "q1", "median", "q3", "maximum")

# Groups with more distinct values than this are split into blocks that are summed in parallel.
VALUES_PER_TASK = 500_000

_KNOWN = "if(value IS NULL, 0, weight)"


def describe(
    rows: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics for a numeric column, overall or per group.

    Returns ``by``, the counts ``null_count``, ``value_count``, ``negative_count``, ``zero_count`` and
    ``positive_count``, the ``zero_percent`` of all rows, and ``STATISTICS``. ``std`` is the sample standard
    deviation, and quartiles are linearly interpolated. NaN is treated as null.

    ``weight`` names a column of frequency weights. ``groups`` lists values of the single ``by`` column that get an
    output row even if they have no data. Without ``by``, the result always has one row.
    """
    numeric_col = F.nanvl(
        (F.col(value) if isinstance(value, str) else value).cast("double"), F.lit(None)
    )
    values = rows.select(
        *by,
        numeric_col.alias("value"),
        F.expr(f"bigint({weight or 1})").alias("weight"),
    )
    if groups or not by:
        group_cols = [F.explode(F.lit(list(groups))).alias(*by)] if by else []
        placeholders = rows.sparkSession.range(1, numPartitions=1).select(
            *group_cols, F.expr("0L AS weight")
        )
        values = values.unionByName(placeholders, allowMissingColumns=True)
    counts = values.groupBy(*by, "value").agg(F.expr("sum(weight) AS weight"))

    def count_where_sql(condition: str) -> str:
        return f"sum(if({condition}, weight, 0))"

    def quantile_sql(probability: float) -> str:
        lower, upper = (
            f"max(if({round_fn}({probability}D * (total - 1)) BETWEEN earlier AND earlier + weight - 1, value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return (
            f"{lower} + ({upper} - {lower}) * ({probability}D * (max(total) - 1) % 1)"
        )

    statistics = {
        "null_count": count_where_sql("value IS NULL"),
        "value_count": "max(total)",
        "negative_count": count_where_sql("value < 0"),
        "zero_count": count_where_sql("value = 0"),
        "positive_count": count_where_sql("value > 0"),
        "zero_percent": f"try_divide(100D * {count_where_sql('value = 0')}, sum(weight))",
        "mean": "if(min(value) = max(value), min(value), max(centre))",
        "std": """CASE WHEN max(total) < 2 THEN NULL WHEN min(value) = max(value) THEN 0D
                  ELSE sqrt(sum(weight * pow(value - centre, 2)) / (max(total) - 1)) END""",
        "minimum": "min(value)",
        "q1": quantile_sql(0.25),
        "median": quantile_sql(0.5),
        "q3": quantile_sql(0.75),
        "maximum": "max(value)",
    }
    return (
        _add_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(*build_aliased_columns(statistics))
    )


def _add_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's non-null count (``total``), its mean (``centre``) and the count of lower values (``earlier``)."""
    if is_small(counts):
        return _add_cumulative_counts_in_one_task(counts, by, "value")
    counts = materialize(counts)
    max_cardinality = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    if max_cardinality <= VALUES_PER_TASK:
        return _add_cumulative_counts_in_one_task(counts, by, "value")

    # A block size near the square root of the group size keeps both the blocks and the block count small.
    block_index = F.expr(f"position DIV {math.isqrt(max_cardinality)}")
    counts = number_rows(counts, [*by, "value"]).withColumn(
        "_block", F.struct(block_index.alias("_index"), *by)
    )
    blocks = counts.groupBy("_block", *by).agg(
        F.expr(f"try_divide(sum(value * weight), sum({_KNOWN})) AS value"),
        F.expr(f"sum({_KNOWN}) AS weight"),
    )
    blocks = _add_cumulative_counts_in_one_task(blocks, by, "_block").select(
        "_block", "total", "centre", "earlier"
    )
    return counts.join(blocks, "_block").withColumn(
        "earlier", F.col("earlier") + _preceding_count(["_block"], "value")
    )


def _add_cumulative_counts_in_one_task(
    counts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    total = F.expr(f"sum({_KNOWN})").over(window)
    mean = F.try_divide(F.expr("sum(value * weight)").over(window), total)
    return counts.withColumns(
        {"total": total, "centre": mean, "earlier": _preceding_count(by, order)}
    )


def _preceding_count(by: Sequence[str], order: str) -> Column:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.expr(f"sum({_KNOWN})").over(running_window) - F.expr(_KNOWN)


def describe_columns(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Run ``describe`` on several columns in one pass, returning one row per ``column_name``."""
    values = rows.unpivot(
        [weight] if weight else [], list(columns), "column_name", "value"
    )
    return describe(values, "value", ["column_name"], weight=weight, groups=columns)


def fill_with_median(rows: DataFrame, column: str) -> DataFrame:
    """Fill a column's nulls with its exact median. Casts to double, since the median may be fractional."""
    return fill_nulls(rows, column, describe(rows, column).select("median").first()[0])


def fill_nulls(rows: DataFrame, column: str, value: float | None) -> DataFrame:
    """Cast a column to double and fill nulls and NaNs with ``value``. ``na.fill`` would truncate 2000.5 to 2000."""
    numeric_col = F.nanvl(F.col(column).cast("double"), F.lit(None))
    return rows.withColumn(column, F.coalesce(numeric_col, F.lit(value)))
