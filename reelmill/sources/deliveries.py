"""Read deliveries of movie and episode CSV files line by line, so a malformed record cannot corrupt others."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmill import schemas
from reelmill.functions.csv_text import unquote_field, matches_schema, split_fields
from reelmill.functions.expressions import build_aliased_columns, evaluate_once

MOVIES_FILE = "movies.csv"
EPISODES_FILE = "episodes.csv"
FILE_SCHEMAS = {MOVIES_FILE: schemas.MOVIES, EPISODES_FILE: schemas.EPISODES}

_VALUE_COLUMN_TYPES = schemas.get_column_types(
    schemas.MOVIES
) | schemas.get_column_types(schemas.EPISODES)


def read_delivery_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``<folder>/delivery_id=<n>/<file>``. ``line_id`` is unique but not consecutive."""
    return spark.read.text(folder).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "bigint(delivery_id) AS delivery_id",
        "_metadata.file_name",
        "make_valid_utf8(value) AS line",
    )


def parse_delivery_records(lines: DataFrame) -> DataFrame:
    """Type each line of ``movies.csv`` and ``episodes.csv`` that is neither empty nor a header.

    A record is ``malformed``, and has no values, if it breaks the quoting, has the wrong number of fields, or has
    an id or year that is not an integer of its type. Only an empty field is null.
    """

    def case_by_file(value_fn: Callable[[StructType], object]) -> Column:
        return F.coalesce(
            *(
                F.when(is_file[name], value_fn(schema))
                for name, schema in FILE_SCHEMAS.items()
            )
        )

    def extract_field(column: str) -> Column:
        field_index = case_by_file(
            lambda schema: (
                schema.names.index(column) if column in schema.names else None
            )
        )
        return unquote_field(F.get("fields", field_index)).alias(column)

    line = F.col("line")
    source_cols = ("line_id", "delivery_id", "file_name")
    is_file = {name: F.col("file_name") == name for name in FILE_SCHEMAS}
    fields = F.when(
        case_by_file(lambda schema: matches_schema(line, schema)), split_fields(line)
    )
    casts = {
        name: f"try_cast({name} AS {data_type.simpleString()})"
        for name, data_type in _VALUE_COLUMN_TYPES.items()
    }
    has_overflow = " OR ".join(
        f"{name} IS NOT NULL AND {sql} IS NULL" for name, sql in casts.items()
    )
    return (
        lines.filter(
            (line != "") & (line != case_by_file(lambda schema: ",".join(schema.names)))
        )
        .select(*source_cols, evaluate_once(fields).alias("fields"))
        .select(
            *source_cols,
            F.isnull("fields").alias("misshapen"),
            *map(extract_field, _VALUE_COLUMN_TYPES),
        )
        .selectExpr("*", f"misshapen OR {has_overflow} AS malformed")
        .select(
            *source_cols,
            "malformed",
            *build_aliased_columns(
                {name: f"if(malformed, NULL, {sql})" for name, sql in casts.items()}
            ),
        )
    )
