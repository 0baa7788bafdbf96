"""Strict RFC 4180 parsing of single lines. ``from_csv`` silently repairs malformed quoting, so it cannot flag it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

# Patterns for text and nullable integer fields, quoted or unquoted. Neither backtracks, regardless of line length.
_TEXT_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER_FIELD_PATTERN = r'"(?:[+-]?[0-9]++)?"|(?:[+-]?[0-9]++)?'


def matches_schema(line: Column, schema: StructType) -> Column:
    """Return whether a line has valid quoting, the schema's field count, and well-formed or empty integer fields."""
    field_patterns = (
        f"(?:{_INTEGER_FIELD_PATTERN if isinstance(field.dataType, IntegralType) else _TEXT_FIELD_PATTERN})"
        for field in schema
    )
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_TEXT_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
