"""Helpers for building test tables and comparing results."""

import csv
import math
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.schemas import INPUT_TABLES

csv.field_size_limit(10**7)


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def column(spark, values, data_type):
    """Create a DataFrame with a single column named ``v``."""
    return create_df(spark, [(value,) for value in values], f"v {data_type}")


def write_input(input_dir, name, rows, files=1, prefix="part"):
    """Write rows as an input table, distributed round-robin across ``files`` Parquet files."""
    table_dir = Path(input_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for index in range(files):
        pq.write_table(
            create_arrow_table(rows[index::files], INPUT_TABLES[name]),
            table_dir / f"{prefix}-{index}.parquet",
        )


def read_input_rows(input_dir, name):
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def run_duckdb(input_dir, sql, tables=INPUT_TABLES):
    with duckdb.connect() as connection:
        for name in tables:
            if Path(f"{input_dir}/{name}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{input_dir}/{name}.parquet")
                ).create(name)
        return pa.table(connection.sql(sql))


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(values.to_pylist() for values in table.columns)))


def read_csv_rows(csv_dir):
    """Return the distinct headers and all records in a CSV directory, parsed with Python's ``csv`` module."""
    headers, records = set(), []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += map(tuple, rows)
    return headers, records


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Execute a DataFrame with a single file scan and return the scan's output row count."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def simulate_shuffle_loss(spark):
    """Unregister the first map output of every shuffle to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        with suppress(Py4JJavaError, PySparkException):
            tracker.unregisterMapOutput(int(shuffle_id), 0, block_manager_id)


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows) if isinstance(rows, list) else collect_tuples(rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), (
        len(actual),
        len(expected),
        actual[:5],
        expected[:5],
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row, tolerance), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(df, input_dir, sql, tables=INPUT_TABLES):
    """Assert that a DataFrame's columns, types and rows match the DuckDB result for the same input tables."""
    actual = df.toArrow()
    expected = run_duckdb(input_dir, sql, tables)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows_equal(actual, expected)
