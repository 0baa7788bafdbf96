"""Distribution tables for a numeric column: histogram, kernel density estimate and first distinct values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.expressions import build_aliased_columns
from reelmill.operators.numbering import top_n_rows


def explode_scopes(
    df: DataFrame, column: str, scopes: Mapping[str, Column], *keep_cols: str
) -> DataFrame:
    """Return ``scope``, ``value`` and ``keep_cols`` once for each named condition that an input row matches."""
    scope_names = F.array(
        *(F.when(condition, name) for name, condition in scopes.items())
    )
    scoped = df.select(
        F.explode(scope_names).alias("scope"),
        F.col(column).cast("double").alias("value"),
        *keep_cols,
    )
    return scoped.filter("scope IS NOT NULL")


def _value_counts(
    df: DataFrame, column: str, scopes: Mapping[str, Column], weight: str | None
) -> DataFrame:
    """Return the ``count`` of each value per scope. ``weight`` names a column of frequency weights."""
    weighted = df.withColumn("_weight", F.expr(f"bigint({weight or 1})"))
    values = explode_scopes(weighted, column, scopes, "_weight").dropna()
    return values.groupBy("scope", "value").agg(F.sum("_weight").alias("count"))


def histogram(
    df: DataFrame,
    column: str,
    scopes: Mapping[str, Column],
    bins: int = 50,
    weight: str | None = None,
) -> DataFrame:
    """Count each scope's values in equal-width bins between its minimum and maximum, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. The range of a constant column is
    padded by 0.5 on each side.
    """
    counts = _value_counts(df, column, scopes, weight)
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    bounds = {
        "low": f"min(value) - {margin}",
        "high": f"max(value) + {margin}",
        "constant": "min(value) = max(value)",
    }
    ranges = counts.groupBy("scope").agg(*build_aliased_columns(bounds))
    # Multiply before dividing so that rounding cannot move a value on an edge into the lower bin. A constant always
    # goes in the middle bin, regardless of rounding error in its margins.
    bin_sql = f"int(if(constant, {bins // 2 + 1}, least(floor((value - low) * {bins} / (high - low)) + 1, {bins})))"
    binned = counts.join(_broadcast_scope_stats(ranges), "scope").selectExpr(
        "scope", "low", "high", f"{bin_sql} AS bin", "count"
    )
    empty_bins = ranges.selectExpr(
        "scope", "low", "high", f"explode(sequence(1, {bins})) AS bin", "0L AS count"
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy("scope", "bin")
        .agg(
            F.expr(f"min(low + (high - low) * (bin - 1) / {bins}) AS lower_edge"),
            F.expr(
                f"min(if(bin = {bins}, high, low + (high - low) * bin / {bins})) AS upper_edge"
            ),
            F.expr("sum(count) AS row_count"),
        )
    )


def density_curve(
    df: DataFrame,
    column: str,
    scopes: Mapping[str, Column],
    points: int = 200,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate each scope's Gaussian kernel density at evenly spaced points, using Scott's rule for the bandwidth.

    Equal values share one kernel, weighted by their count. A scope with a single distinct value has no curve.
    """
    counts = _value_counts(df, column, scopes, weight)
    means = counts.groupBy("scope").agg(
        F.expr("sum(count * value) / sum(count) AS mean")
    )
    stddev = "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1))"
    aggs = {"low": "min(value)", "high": "max(value)", "size": "sum(count)"}
    aggs["bandwidth"] = f"{stddev} * pow(sum(count), -0.2D)"
    kde_params = (
        counts.join(_broadcast_scope_stats(means), "scope")
        .groupBy("scope")
        .agg(*build_aliased_columns(aggs))
    )
    kernel = f"exp(-0.5D * pow((x - value) / bandwidth, 2)) / (bandwidth * {math.sqrt(math.tau)}D)"
    return (
        counts.join(_broadcast_scope_stats(kde_params.filter("low < high")), "scope")
        .selectExpr("*", f"explode(sequence(1, {points})) AS point")
        .selectExpr(
            "*",
            f"if(point = {points}, high, low + (high - low) * (point - 1) / {points - 1}) AS x",
        )
        .groupBy("scope", "point")
        .agg(
            F.expr("min(x) AS x"),
            F.expr(f"sum(count * {kernel}) / min(size) AS density"),
        )
    )


def _broadcast_scope_stats(scope_stats: DataFrame) -> DataFrame:
    """Broadcast per-scope statistics. Always safe, since scopes are caller-defined and do not grow with the data."""
    return F.broadcast(scope_stats)


def first_distinct(
    df: DataFrame, column: str, order: str, count: int = 10
) -> DataFrame:
    """Return the first distinct values in order of appearance, with ``first_<order>`` and a ``has_more`` flag."""
    first_seen_col = f"first_{order}"
    first_values = top_n_rows(
        df.groupBy(column).agg(F.min(order).alias(first_seen_col)),
        [first_seen_col],
        count + 1,
    )
    flagged = first_values.select(
        "position",
        column,
        first_seen_col,
        F.expr(f"count(*) OVER () > {count} AS has_more"),
    )
    return flagged.filter(f"position <= {count}")
