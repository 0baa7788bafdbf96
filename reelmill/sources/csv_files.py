"""Read and write RFC 4180 CSV. Spark's defaults trim whitespace, escape with backslashes and split multiline fields."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.folders import exists, require_safe_to_overwrite

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, folder: str, keep_empty_text: bool = False) -> None:
    """Overwrite a folder with UTF-8 CSV files, each with a header.

    Nulls and empty strings are written as empty fields. With ``keep_empty_text``, empty strings are written as ``""``.
    """
    require_safe_to_overwrite(rows.sparkSession, folder)
    if len(rows.columns) == 1:
        # In a single-column file, an empty field would be a blank line, which readers skip.
        rows = rows.select(rows[0].cast("string")).fillna("")
        keep_empty_text = True
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue='""' if keep_empty_text else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def clear_csv(spark: SparkSession, folder: str) -> None:
    """Clear any existing output by overwriting it with an empty dataset that has no data files."""
    if exists(spark, folder):
        require_safe_to_overwrite(spark, folder)
        # Without partition columns, Spark would write one file even for an empty DataFrame.
        empty_writer = (
            spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        )
        empty_writer.option("partitionOverwriteMode", "static").csv(
            folder, mode="overwrite"
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read ``write_csv`` output with an explicit schema, so strings like ``1.10`` are preserved.

    Assumes valid quoting and bounded file sizes; use ``read_strict_csv`` for other files. A missing path raises
    immediately, while an invalid header or value fails the job that reads it. Empty fields are read as null; with
    ``keep_empty_text``, ``""`` is read as an empty string.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
        # Spark reads any field equal to nullValue as null, so use a sentinel that appears in no file.
        nullValue=uuid.uuid4().hex if keep_empty_text else "",
    )
