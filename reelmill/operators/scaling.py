"""Z-score scaling with the population standard deviation.

MLlib's StandardScaler uses the sample standard deviation and rejects nulls.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


class Scale(NamedTuple):
    """A column's mean and population standard deviation. Both are None if it has no non-null values."""

    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, stats: Row) -> "Scale":
        """Build a scale from a ``describe`` row, converting from sample to population standard deviation."""
        count = stats.value_count
        return cls(
            stats.mean,
            (stats.std or 0.0) * math.sqrt((count - 1) / count) if count else None,
        )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit each column's scale on its non-null values in one pass."""
    return dict(
        zip(columns, map(_scale_from_moments, df.agg(*map(moments, columns)).first()))
    )


def moments(column: str) -> Column:
    """Aggregate the statistics needed to fit a scale. Per-group results can be merged with ``pool_scales``."""
    aggs = {
        "least": F.min,
        "greatest": F.max,
        "mean": F.avg,
        "variance": F.var_pop,
        "size": F.count,
    }
    return F.struct(
        *(agg_fn(column).alias(name) for name, agg_fn in aggs.items())
    ).alias(column)


def pool_scales(moments_df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Merge per-group ``moments`` into an overall scale for each column."""

    def weighted_mean_sql(column: str, expr: str) -> str:
        return f"try_divide(sum({column}.size * ({expr})), sum({column}.size))"

    def pooled_moments_sql(column: str, mean: float | None) -> str:
        variance = weighted_mean_sql(
            column, f"{column}.variance + pow({column}.mean - {mean or 0.0!r}D, 2)"
        )
        return f"struct(min({column}.least), max({column}.greatest), {weighted_mean_sql(column, f'{column}.mean')}, {variance})"

    means = moments_df.selectExpr(
        *(weighted_mean_sql(column, f"{column}.mean") for column in columns)
    ).first()
    return dict(
        zip(
            columns,
            map(
                _scale_from_moments,
                moments_df.selectExpr(*map(pooled_moments_sql, columns, means)).first(),
            ),
        )
    )


def _scale_from_moments(found: Row) -> Scale:
    """Build a scale from a ``moments`` row.

    Constant columns are detected by min == max, since merging partitions adds rounding error to the mean and variance.
    """
    min_value, max_value, mean, variance = found[:4]
    if min_value is None:
        return Scale(None, None)
    return (
        Scale(float(min_value), 0.0)
        if min_value == max_value
        else Scale(mean, math.sqrt(variance))
    )


def apply_scales(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace columns with their z-scores, preserving nulls. A standard deviation of 0 is treated as 1."""

    def z_score(name: str, scale: Scale) -> Column:
        return (F.col(name).cast("double") - F.lit(scale.mean)) / (
            scale.deviation or 1.0
        )

    return df.withColumns(
        {name: z_score(name, scale) for name, scale in scales.items()}
    )


def standard_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Standardize columns using their own statistics or those of ``fit_on``, such as the training set."""
    return apply_scales(df, fit_scales(df if fit_on is None else fit_on, columns))
