"""Streaming queries. Each runs until all available files in the data directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import new_temp_path
from reelmill.streaming.from_folder import FolderStreams


def _create_streams(spark: SparkSession, data_dir: str) -> FolderStreams:
    return FolderStreams(spark, data_dir, new_temp_path(spark, "stream"))


def stream_parse_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of listing lines into one record per accepted line."""
    return _create_streams(spark, data_dir).parse_listing().catch_up()


def stream_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running movie and episode counts per release year."""
    return _create_streams(spark, data_dir).year_counts().catch_up()


def stream_episodes_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running episode count per title."""
    return _create_streams(spark, data_dir).episodes_per_title().catch_up()


def stream_dedupe_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of resent and revised rows, keeping the first version of each episode."""
    return _create_streams(spark, data_dir).dedupe_episodes().catch_up()


def stream_link_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming episodes to their movies, including late-arriving movies, and retain unmatched episodes."""
    links = _create_streams(spark, data_dir).link_episodes().catch_up()
    return links.select(
        "row_no", "episode_id", "movie_id", "linked", "title", "movie_age"
    )


def stream_daily_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episode data quality violations per export day. Late rows count toward their original export day."""
    return _create_streams(spark, data_dir).daily_violations().catch_up()


def stream_upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the movies table. A late-arriving older version never overwrites a newer one."""
    return (
        _create_streams(spark, data_dir).upsert_movies().catch_up().drop("exported_at")
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows with the saved deep network as they arrive."""
    return _create_streams(spark, data_dir).score().catch_up()
