"""Strict RFC 4180 reader that processes external CSV files of any size in parallel splits.

Spark's built-in reader silently repairs invalid quoting and cannot split multiline CSV files across tasks.
This module reads files line by line. Lines with an odd number of quotes alternately open and close a multiline
record, so counting them identifies record boundaries. Only lines that belong to multiline records are merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from reelmill.folders import materialize, materialize_result, require_no_hidden_files
from reelmill.functions.csv_text import unquote_field, matches_schema, split_fields
from reelmill.functions.expressions import evaluate_once
from reelmill.operators.numbering import RowCounter, number_rows_across_blocks

# A quoted field spanning more lines than this is treated as an unclosed quote.
MAX_RECORD_LINES = 100_000


class MalformedCsv(ValueError):
    """Raised when a CSV file is empty or contains a record that cannot be parsed."""


def read_strict_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Parse and materialize a UTF-8 CSV file or folder, raising ``MalformedCsv`` for the first malformed record.

    A record is malformed if it has invalid quoting, the wrong number of fields, or a value that does not match its
    column type. Empty lines and headers matching the schema are skipped anywhere in the file; other headers are
    treated as data. Empty fields are read as null; with ``keep_empty_text``, ``""`` is read as an empty string.
    """
    require_no_hidden_files(spark, path)
    parsed_df = materialize_result(
        lambda: _parse_records(_read_records(spark, path), schema, keep_empty_text)
    )
    _raise_if_malformed(
        parsed_df.filter("fault IS NOT NULL").select("fault.*"), "a malformed record"
    )
    return parsed_df.select("row.*")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record into a ``line`` column, with ``line_no`` as its sort key.

    Lines are materialized and numbered only if there are multiline records to merge.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start) AS block",
        "_metadata.file_path",
        "make_valid_utf8(value) AS line",
    )
    odd_quotes = F.expr(
        """contains(line, '"') AND (octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    has_multiline_records = text_df.agg(F.bool_or(odd_quotes)).first()[0]
    if has_multiline_records is None:
        raise MalformedCsv(f"{path} has no line, not even a header")
    if has_multiline_records:
        return _merge_multiline_records(
            number_rows_across_blocks(
                text_df, RowCounter("line_no"), RowCounter("odd_no", odd_quotes)
            )
        )
    # One task reads each split sequentially, so this ID preserves line order within a split, even on retry.
    return text_df.select(
        F.struct("block", F.monotonically_increasing_id()).alias("line_no"),
        "file_path",
        "line",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row. ``odd_no`` numbers the opening and closing lines."""
    spans = materialize(
        lines.filter("odd_no IS NOT NULL")
        .groupBy(F.expr("(odd_no + 1) DIV 2"))
        .agg(
            F.expr(
                "min(struct(line_no, file_path, left(line, 200) AS line)) AS opening"
            ),
            F.expr("max(line_no) AS closing_no"),
            F.expr("count(*) = 2 AND min(file_path) = max(file_path) AS closed"),
        )
    )
    unclosed_spans = spans.filter(
        f"NOT closed OR closing_no - opening.line_no >= {MAX_RECORD_LINES}"
    )
    _raise_if_malformed(unclosed_spans.select("opening.*"), "a stray or unclosed quote")
    line_no_expr = "explode(sequence(opening.line_no, closing_no)) AS line_no"
    span_lines = materialize(
        spans.selectExpr("opening.line_no AS opening_no", line_no_expr)
    )
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    merged_records = (
        lines.join(span_lines, "line_no").groupBy("opening_no", "file_path").agg(record)
    )
    return (
        lines.join(span_lines, "line_no", "anti")
        .select("line_no", "file_path", "line")
        .union(merged_records)
    )


def _parse_records(
    records: DataFrame, schema: StructType, keep_empty_text: bool
) -> DataFrame:
    """Parse each record into a ``row`` struct. For malformed records, ``fault`` holds the location and an excerpt."""
    line = F.col("line")
    raw_values = []
    typed_values = []
    for field_index, column in enumerate(schema):
        field = F.get("fields", field_index)
        preserve_empty = keep_empty_text and isinstance(column.dataType, StringType)
        raw_values.append(
            F.when(F.lit(preserve_empty) & (field == '""'), "").otherwise(
                unquote_field(field)
            )
        )
        typed_values.append(raw_values[-1].try_cast(column.dataType).alias(column.name))
    is_malformed = F.isnull("fields") | (F.size("fields") != len(schema))
    for raw_value, typed_value in zip(raw_values, typed_values):
        is_malformed |= raw_value.isNotNull() & typed_value.isNull()
    error_details = F.when(
        is_malformed, F.expr("struct(line_no, file_path, left(line, 200) AS line)")
    )
    return (
        records.withColumn(
            "line",
            evaluate_once(
                F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
            ),
        )
        .filter(
            ~line.isin(
                "",
                ",".join(schema.names),
                ",".join(f'"{name}"' for name in schema.names),
            )
        )
        .withColumn(
            "fields",
            evaluate_once(F.when(_is_well_formed(line, schema), split_fields(line))),
        )
        .select(F.struct(*typed_values).alias("row"), error_details.alias("fault"))
    )


def _is_well_formed(line: Column, schema: StructType) -> Column:
    """Validate a record's quoting and integer fields. Unquoted records are matched only through the last integer."""
    int_positions = [
        position
        for position, column in enumerate(schema, 1)
        if isinstance(column.dataType, IntegralType)
    ]
    prefix_length = max(int_positions, default=1)
    prefix_matches = matches_schema(
        F.substring_index(line, ",", prefix_length), schema[:prefix_length]
    )
    return F.when(line.contains('"'), matches_schema(line, schema)).otherwise(
        prefix_matches
    )


def _raise_if_malformed(errors: DataFrame, reason: str) -> None:
    if first_error := errors.orderBy("line_no").first():
        raise MalformedCsv(
            f"{first_error.file_path} has {reason}: {first_error.line!r}"
        )
