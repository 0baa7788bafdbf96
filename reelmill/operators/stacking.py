"""Helpers for creating and unioning DataFrames."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, with their mapping keys in a leading ``label_col``. Missing columns become null."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows of numbers and strings as one query plan literal, for jobs that use only built-in expressions."""
    names = StructType.fromDDL(schema).names
    row_array = F.from_json(
        F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_array))
