"""Queries that read and parse listing files."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import new_temp_path
from reelmill.operators.sizing import repartition_small_input
from reelmill.plans import end_to_end, parse, prepare, report
from reelmill.plans.features import build_listing_features
from reelmill.sources.feature_file import write_feature_file
from reelmill.sources.inputs import read_input
from reelmill.sources.listing_files import (
    detect_file_encodings,
    read_listing_table,
    decode_numbered_lines,
)


def _read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_files")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listing_lines")


def _read_entries_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_entries_with_ids(
        parse.partition_by_line_order(_lines(spark, data_dir))
    )


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each listing file with its detected encoding and return its lines with per-file line numbers."""
    return decode_numbered_lines(_read_listing_files(spark, data_dir))


def encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing file's detected encoding and the supporting evidence."""
    return detect_file_encodings(_read_listing_files(spark, data_dir))


def parse_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing files into movie and episode CSV files; return one row per movie, joined to its episode."""
    return parse.parse_listing(
        read_listing_table(_read_listing_files(spark, data_dir)),
        new_temp_path(spark, "parsed"),
    )


def filter_noise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim listing lines and drop blank, banner and separator lines."""
    return parse.drop_noise_lines(_lines(spark, data_dir).select("line_no", "line"))


def extract_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one movie per accepted line, with consecutive IDs in line order."""
    movies = parse.parse_movies_with_ids(
        parse.partition_by_line_order(_lines(spark, data_dir))
    )
    return movies.select(
        "movie_id", "line_no", "title", "release_year", "additional_info"
    )


def extract_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per episode line, with consecutive IDs and the movie ID from the same line."""
    return parse.select_episodes(_read_entries_with_ids(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that parsing would drop silently, each with a rejection reason."""
    return parse.quarantine_lines(
        _lines(spark, data_dir), new_temp_path(spark, "quarantine")
    )


def parse_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count noise, rejected, movie-only and episode lines per feed."""
    return parse.count_line_kinds(
        repartition_small_input(_lines(spark, data_dir)), "feed"
    )


def listing_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the listing by series, with episode and season counts and first and last air years."""
    return parse.aggregate_series(
        parse.parse_entries(repartition_small_input(_lines(spark, data_dir)))
    )


def listing_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven catalog reports directly from listing lines."""
    reports = report.listing_reports(
        parse.parse_entries(repartition_small_input(_lines(spark, data_dir)))
    )
    report.export_reports(reports, new_temp_path(spark, "reports"))
    return report.flatten_reports(reports)


def listing_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature file directly from listing lines, using air years and ``season.episode`` numbers."""
    features = build_listing_features(_read_entries_with_ids(spark, data_dir))
    return write_feature_file(features, new_temp_path(spark, "prepared"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing and build features with default settings, which leave label, season and episode all zero."""
    entries = _read_entries_with_ids(spark, data_dir)
    return prepare.fit_catalog(
        parse.select_movies(entries), parse.select_episodes(entries)
    ).features()


def listing_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five pipeline stages on the listing files and return one row of counts and test error metrics."""
    files = _read_listing_files(spark, data_dir)
    return end_to_end.run_pipeline(
        files, lambda: read_listing_table(files), new_temp_path(spark, "stages")
    )
