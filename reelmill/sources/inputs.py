"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.schemas import INPUT_TABLES

BYTES_PER_BATCH = 1 << 40
# By default, the file source skips files over a week older than the latest seen, and moved files keep their mtime.
MAX_FILE_AGE = "100000d"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the loaded movies and episodes tables."""
    return read_input(spark, data_dir, "movies"), read_input(
        spark, data_dir, "episodes"
    )


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged movies and episodes awaiting validation and loading."""
    return read_input(spark, data_dir, "staged_movies"), read_input(
        spark, data_dir, "staged_episodes"
    )


def read_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feature rows with an inferred schema, since an explicit one would mask a missing label column."""
    return spark.read.parquet(f"{data_dir}/feature_rows.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        maxFileAge=MAX_FILE_AGE, **limit
    )
    # The file source requires a plain path to be a directory; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
