"""Frequency encoding: replace each categorical value with its relative frequency."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import materialize_for_join


@dataclass(frozen=True)
class Shares:
    """A lookup table of each value's relative frequency (``share``). Values not in the table default to ``unlisted``.

    ``counts`` optionally holds the value counts of the data to be encoded.
    """

    column: str
    table: DataFrame
    unlisted: float = 0.0
    counts: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, total: int, weight: str | None = None
    ) -> "Shares":
        """Compute each non-null value's frequency as its row count, or summed ``weight``, divided by ``total``."""
        count = F.count("*") if weight is None else F.sum(weight)
        non_null_df = df.filter(F.col(column).isNotNull())
        return cls(
            column,
            non_null_df.groupBy(column).agg((count / max(total, 1)).alias("share")),
        )

    def for_fitted_rows(self, total: int) -> "Shares":
        """Shrink the lookup table by dropping values that occur once, as most do.

        Only valid for encoding the fitted data, where any unlisted value must have occurred exactly once.
        """
        singleton_freq = 1 / max(total, 1)
        repeated = materialize_for_join(
            self.table.filter(F.col("share") > singleton_freq)
        )
        return Shares(
            self.column,
            repeated,
            singleton_freq,
            repeated.withColumn("count", F.col("share") * total),
        )

    def encode(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Replace the column with ``<column>_freq_enc``, preserving nulls."""
        frequency = F.when(
            F.col(self.column).isNotNull(), F.coalesce("_share", F.lit(self.unlisted))
        )
        lookup = self.table.withColumnRenamed("share", "_share")
        joined = lookup_join(
            df, lookup, self.column, keys_like=keys_like, key_counts=self.counts
        )
        return joined.withColumn(f"{self.column}_freq_enc", frequency).drop(
            self.column, "_share"
        )


def frequency_encode(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Frequency-encode the given columns, skipping any that are missing from ``df``.

    Frequencies are fitted on ``fit_on`` if given, otherwise on ``df``. Unseen values are encoded as 0.
    """
    fit_df = df if fit_on is None else fit_on
    total, encoded = fit_df.count(), df
    for column in columns:
        if column in df.columns:
            encoder = Shares.fit(fit_df, column, total)
            encoded = (
                encoder.for_fitted_rows(total) if fit_on is None else encoder
            ).encode(encoded, keys_like=df)
    return encoded
