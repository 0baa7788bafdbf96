"""Data cleaning: deduplicate by id, drop rows missing required text columns, then impute missing years with the median.

The order matters: an id whose first row is incomplete is dropped entirely, and medians use only the remaining rows.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.functions.expressions import build_aliased_columns
from reelmill.operators.describe import describe, fill_with_median
from reelmill.operators.keys import first_per_key
from reelmill.operators.stacking import union_with_labels


@dataclass(frozen=True)
class Cleaning:
    """A table's input rows (``given``), deduplicated rows (``unique``) and required non-null columns (``essential``)."""

    given: DataFrame
    unique: DataFrame
    essential: tuple[str, ...]

    @classmethod
    def of_movies(cls, df: DataFrame, order_by: str | None = None) -> "Cleaning":
        """Keep the first row per id by ``order_by``. If omitted, ids must already be unique, as in a loaded table."""
        return cls(
            df, first_per_key(df, "movie_id", order_by) if order_by else df, ("title",)
        )

    @classmethod
    def of_episodes(cls, df: DataFrame, order_by: str | None = None) -> "Cleaning":
        """Deduplicate episodes by id; see ``of_movies``."""
        deduplicated = first_per_key(df, "episode_id", order_by) if order_by else df
        return cls(df, deduplicated, ("episode_title", "episode_number"))

    def reusable(self) -> "Cleaning":
        """Materialize the deduplicated rows if computing them requires a shuffle."""
        return (
            self
            if self.unique is self.given
            else replace(self, unique=materialize(self.unique))
        )

    def is_complete(self) -> Column:
        return reduce(and_, map(F.isnotnull, self.essential))

    @property
    def kept(self) -> DataFrame:
        """The deduplicated, complete rows before year imputation."""
        return self.unique.filter(self.is_complete())

    def cleaned(self) -> DataFrame:
        """Return the deduplicated, complete rows with missing years imputed with their median."""
        return fill_with_median(self.reusable().kept, "release_year")


def audit_cleaning(**tables: Cleaning) -> DataFrame:
    """Count the rows each step drops or imputes per ``table_name``, and report the median used for missing years."""
    deduplicated = {
        name: table.unique.select(table.is_complete().alias("kept"), "release_year")
        for name, table in tables.items()
    }
    year_stats = describe(
        union_with_labels(deduplicated, "table_name"),
        "release_year",
        ["table_name", "kept"],
    )
    input_counts = union_with_labels(
        {
            name: table.given.selectExpr("count(*) AS given")
            for name, table in tables.items()
        },
        "table_name",
    )

    def sum_if(column: str, condition: str) -> str:
        return f"sum(if({condition}, {column}, 0))"

    aggregations = {
        "input_rows": "max(given)",
        "repeated_rows": f"max(given) - {sum_if('size', 'kept IS NOT NULL')}",
        "incomplete_rows": sum_if("size", "NOT kept"),
        "kept_rows": sum_if("size", "kept"),
        "missing_years": sum_if("null_count", "kept"),
        "median_year": "max(if(kept, median, NULL))",
    }
    return (
        year_stats.selectExpr(
            "table_name",
            "kept",
            "null_count + value_count AS size",
            "null_count",
            "median",
        )
        .unionByName(input_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*build_aliased_columns(aggregations))
    )
