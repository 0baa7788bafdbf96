"""Queries that clean the catalog and prepare features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import new_temp_path
from reelmill.functions.episodes import parse_season_and_episode
from reelmill.operators import sketches
from reelmill.operators.describe import fill_with_median
from reelmill.plans import features, link, prepare
from reelmill.plans.clean import Cleaning, audit_cleaning
from reelmill.sources.inputs import read_catalog, read_input, read_staged


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged movies by ID, keeping the first row even if incomplete (cleaning step 1 only)."""
    return Cleaning.of_movies(
        read_input(spark, data_dir, "staged_movies").drop("exported_at"), "row_no"
    ).unique


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loaded episodes with a null title or episode number (cleaning step 2 only)."""
    return Cleaning.of_episodes(read_input(spark, data_dir, "episodes")).kept


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing release years in the loaded movies with the median (cleaning step 3 only)."""
    return fill_with_median(read_input(spark, data_dir, "movies"), "release_year")


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first staged movie per ID, drop null titles and impute missing years with the median."""
    staged = read_input(spark, data_dir, "staged_movies").drop("exported_at")
    return Cleaning.of_movies(staged, "row_no").cleaned().select(*schemas.MOVIES.names)


def clean_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first staged episode per ID, drop null titles or numbers and impute missing years with the median."""
    staged = read_input(spark, data_dir, "staged_episodes").drop("exported_at")
    return (
        Cleaning.of_episodes(staged, "row_no").cleaned().select(*schemas.EPISODES.names)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped or imputed by each cleaning step, per staged table."""
    movies, episodes = read_staged(spark, data_dir)
    return audit_cleaning(
        staged_movies=Cleaning.of_movies(
            movies.drop("additional_info", "exported_at"), "row_no"
        ),
        staged_episodes=Cleaning.of_episodes(
            episodes.drop("movie_id", "exported_at"), "row_no"
        ),
    )


def negative_age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes dated before their movie; the label hides these by clipping negative ages to 0."""
    return prepare.audit_early_episodes(*read_catalog(spark, data_dir))


def enrich_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each episode with its movie's title, release year and age at airing."""
    movies, episodes = read_catalog(spark, data_dir)
    return link.with_age(link.with_movie(episodes, movies))


def season_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse season and episode numbers in both strict mode (``S1E2``) and lenient mode (also accepts ``1.2``)."""
    episode_number = F.col("episode_number")
    lenient_cols = {
        f"any_{name}": column
        for name, column in parse_season_and_episode(episode_number, "any").items()
    }
    parsed_cols = parse_season_and_episode(episode_number) | lenient_cols
    return (
        read_input(spark, data_dir, "episodes")
        .withColumns(parsed_cols)
        .select("episode_id", *parsed_cols)
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each episode's movie title and episode title as their relative frequencies across episodes."""
    return features.encode_titles(*read_catalog(spark, data_dir))


def approx_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each episode title as its approximate relative frequency, without shuffling the episodes."""
    episodes = read_input(spark, data_dir, "episodes").select(
        "episode_id", "episode_title"
    )
    return sketches.estimate_frequencies(episodes, "episode_title")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each episode's release year, movie release year, season and episode number to z-scores."""
    return features.scale_numeric_features(*read_catalog(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature file for the loaded catalog."""
    return prepare.prepare_features(
        *read_catalog(spark, data_dir), new_temp_path(spark, "prepared")
    )


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature file and return the run report: samples, label statistics and positive age distribution."""
    output_dir = new_temp_path(spark, "prepared")
    prepare.prepare_features(*read_catalog(spark, data_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/report")


def staged_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature file from unvalidated staged rows."""
    return prepare.prepare_features(
        *read_staged(spark, data_dir), new_temp_path(spark, "prepared"), order="row_no"
    )


def encode_new_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the loaded catalog and save it, then reload it to encode the staged episodes."""
    (movies, episodes), encoder_dir = read_catalog(spark, data_dir), new_temp_path(
        spark, "encoder"
    )
    prepare.fit_catalog(movies, episodes).encoder.save(encoder_dir)
    return prepare.encode_staged(
        features.FeatureEncoder.load(spark, encoder_dir),
        movies,
        *read_staged(spark, data_dir),
    )
