"""Read and write the feature CSV, produced by data preparation and consumed by the ML jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelmill import schemas
from reelmill.sources.csv_files import read_csv, write_csv
from reelmill.sources.strict_csv import read_strict_csv


def write_feature_file(features: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``features`` CSV folder and read it back. Empty episode numbers remain distinct from null."""
    write_csv(features, f"{folder}/features", keep_empty_text=True)
    return read_csv(
        features.sparkSession,
        f"{folder}/features",
        schemas.FEATURES,
        keep_empty_text=True,
    )


def load_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse and materialize an untrusted feature file. Raise on a missing file or label, or a malformed record."""
    schemas.require_label(spark.read.csv(path, header=True).columns)
    return read_strict_csv(spark, path, schemas.FEATURES, keep_empty_text=True)
