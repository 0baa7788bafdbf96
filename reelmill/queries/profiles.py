"""Queries that profile the label and features."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import distribution, sketches
from reelmill.operators.describe import STATISTICS, describe_columns
from reelmill.operators.split import random_split
from reelmill.plans import profile
from reelmill.schemas import LABEL
from reelmill.sources.inputs import read_catalog, read_input


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "feature_rows")


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the percentage of zeros, for all labels and for positive labels."""
    return profile.label_profile(_read_features(spark, data_dir))


def target_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label statistics for the training, validation and test splits, which should be similar."""
    features = _read_features(spark, data_dir)
    return profile.label_by_split(
        features.withColumn("split", random_split(features, "episode_id").column)
    )


def first_distinct_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct labels in episode ID order, and flag whether more exist."""
    return distribution.first_distinct(
        _read_features(spark, data_dir), LABEL, "episode_id"
    )


def distinct_ages_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct labels per split, to detect splits with a near-constant label."""
    features = _read_features(spark, data_dir)
    return profile.distinct_labels_by_split(
        features, random_split(features, "episode_id")
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins, for all labels and for positive labels."""
    return distribution.histogram(
        _read_features(spark, data_dir), LABEL, profile.label_scopes()
    )


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate at 200 points, for all labels and for positive labels."""
    return distribution.density_curve(
        _read_features(spark, data_dir), LABEL, profile.label_scopes()
    )


def positive_age_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows with a positive label, including their movie and episode release years."""
    return profile.positive_label_sample(_read_features(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, counts by sign, summary statistics and exact quartiles for each numeric feature."""
    stats = describe_columns(_read_features(spark, data_dir), profile.NUMERIC_FEATURES)
    return stats.select(
        "column_name",
        "null_count",
        "negative_count",
        "zero_count",
        "positive_count",
        *STATISTICS
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles for each numeric feature in a single pass that shuffles only sketches."""
    return sketches.estimate_quartiles(
        _read_features(spark, data_dir), profile.NUMERIC_FEATURES
    )


def age_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize age at airing by title to identify the series in the label's long tail."""
    return profile.age_by_title(*read_catalog(spark, data_dir))
