"""Feature engineering: build a feature row from each episode and its movie, with ``movie_age`` as the label.

Movie titles are encoded before the two tables are joined, so episodes are shuffled at most twice: once by episode
title and once by movie id.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.functions.episodes import parse_season_and_episode
from reelmill.functions.listing import extract_aired_year
from reelmill.operators.describe import describe_columns, fill_nulls
from reelmill.operators.encoding import Shares, frequency_encode
from reelmill.operators.joins import lookup_join
from reelmill.operators.scaling import Scale, apply_scales, fit_scales
from reelmill.plans.link import count_airings, with_age, with_movie
from reelmill.session import run_concurrently
from reelmill.sources.tables import TableSet

YEAR_COLUMNS = ("release_year_episode", "release_year_movie")
EPISODE_NUMBER_COLUMNS = ("season", "episode")
TITLE_COLUMNS = ("title", "episode_title")

Medians = Mapping[str, float | None]


def with_season_and_episode(
    episodes: DataFrame, number_format: str = "strict"
) -> DataFrame:
    """Add ``season`` and ``episode``; both are 0 for all rows if there is no ``episode_number`` column."""
    episode_number = (
        F.col("episode_number") if "episode_number" in episodes.columns else F.lit("")
    )
    return episodes.withColumns(parse_season_and_episode(episode_number, number_format))


def impute_years(
    df: DataFrame, medians: Medians, from_movie: str = "title"
) -> DataFrame:
    """Impute both year columns. A null in column ``from_movie`` means no movie matched, so the movie year stays null."""
    for column, median in medians.items():
        df = fill_nulls(df, column, median)
    return df.withColumn(
        "release_year_movie",
        F.expr(f"if({from_movie} IS NULL, NULL, release_year_movie)"),
    )


def _with_title_frequencies(
    movies: DataFrame,
    episodes: DataFrame,
    title_encoder: Shares,
    episode_title_encoder: Shares,
    episode_counts: DataFrame | None = None,
) -> DataFrame:
    """Join episodes to their movies, with both title columns frequency-encoded."""
    encoded = episode_title_encoder.encode(episodes)
    return lookup_join(
        encoded,
        title_encoder.encode(movies),
        "movie_id",
        keys_like=episodes,
        key_counts=episode_counts,
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Imputation, scaling and encoding parameters fitted on a catalog, applicable to that catalog or to new data."""

    medians: Medians
    scales: Mapping[str, Scale]
    number_format: str
    titles: Shares
    episode_titles: Shares

    def encode(
        self,
        movies: DataFrame,
        episodes: DataFrame,
        include_title: bool = False,
        episode_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Build feature rows from cleaned tables, optionally with the movie's ``title`` as the last column.

        ``episode_counts`` holds the episode ``count`` per ``movie_id``, if already available.
        """
        joined = _with_title_frequencies(
            movies.selectExpr(
                "movie_id",
                "title",
                "release_year AS release_year_movie",
                "title AS plain_title",
            ),
            episodes.select(*schemas.EPISODES.names).withColumnRenamed(
                "release_year", "release_year_episode"
            ),
            self.titles,
            self.episode_titles,
            episode_counts,
        )
        imputed = impute_years(joined, self.medians, from_movie="title_freq_enc")
        scaled = apply_scales(
            with_season_and_episode(with_age(imputed), self.number_format), self.scales
        )
        return scaled.selectExpr(
            *schemas.FEATURES.names,
            *(["plain_title AS title"] if include_title else []),
        )

    def save(self, folder: str) -> None:
        """Publish both frequency tables under ``folder``, together with the medians and scales."""
        tables = _open_encoder_tables(self.titles.table.sparkSession, folder)
        with tables.publishing():
            tables.notes.update(
                medians=self.medians,
                scales=self.scales,
                number_format=self.number_format,
            )
            encoders = (self.titles, self.episode_titles)
            run_concurrently(
                tables.spark,
                *(
                    partial(tables.replace, encoder.column, encoder.table)
                    for encoder in encoders
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        """Load the encoder most recently saved under ``folder``."""
        tables = _open_encoder_tables(spark, folder)
        if not tables.version:
            raise FileNotFoundError(f"no encoder was saved under {folder}")
        scales = {
            column: Scale(*scale) for column, scale in tables.notes["scales"].items()
        }
        encoders = (Shares(column, tables.read(column)) for column in TITLE_COLUMNS)
        return cls(
            tables.notes["medians"], scales, tables.notes["number_format"], *encoders
        )


def _open_encoder_tables(spark: SparkSession, folder: str) -> TableSet:
    table_schemas = {
        column: schemas.struct(**{column: schemas.STRING}, share=schemas.DOUBLE)
        for column in TITLE_COLUMNS
    }
    return TableSet(spark, folder, table_schemas)


def build_listing_features(entries: DataFrame) -> DataFrame:
    """Build feature rows from listing entries with ids, using the aired year and dotted episode number.

    Each entry already contains its movie's columns.
    """
    episodes = entries.filter("episode_number IS NOT NULL").select(
        "episode_id",
        "movie_id",
        "episode_number",
        *TITLE_COLUMNS,
        extract_aired_year(F.col("additional_info")).alias("release_year_episode"),
        F.col("release_year").alias("release_year_movie"),
    )
    encoded, scales = run_concurrently(
        entries.sparkSession,
        lambda: frequency_encode(episodes, TITLE_COLUMNS),
        lambda: fit_scales(
            with_season_and_episode(episodes, "any"),
            [*YEAR_COLUMNS, *EPISODE_NUMBER_COLUMNS],
        ),
    )
    return apply_scales(
        with_season_and_episode(with_age(encoded), "any"), scales
    ).select(*schemas.FEATURES.names)


def encode_titles(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each episode's id with its movie and episode titles frequency-encoded over all episodes, without cleaning."""
    total_episodes = episodes.count()
    movies = movies.select("movie_id", "title")
    episode_counts = episodes.groupBy("movie_id").count().join(movies, "movie_id")
    title_encoder, episode_title_encoder = run_concurrently(
        movies.sparkSession,
        lambda: Shares.fit(
            episode_counts, "title", total_episodes, weight="count"
        ).for_fitted_rows(total_episodes),
        lambda: Shares.fit(episodes, "episode_title", total_episodes).for_fitted_rows(
            total_episodes
        ),
    )
    episode_titles = episodes.select("episode_id", "movie_id", "episode_title")
    encoded = _with_title_frequencies(
        movies, episode_titles, title_encoder, episode_title_encoder
    )
    return encoded.select("episode_id", "title_freq_enc", "episode_title_freq_enc")


def scale_numeric_features(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each episode's id and the z-scores of both years, season and episode over all episodes, without cleaning."""
    parsed_episodes = with_season_and_episode(episodes).select(
        "episode_id", "movie_id", "release_year", *EPISODE_NUMBER_COLUMNS
    )
    year_stats, scales = run_concurrently(
        movies.sparkSession,
        lambda: describe_columns(
            count_airings(movies, episodes), YEAR_COLUMNS, "episodes"
        ).collect(),
        lambda: fit_scales(parsed_episodes, EPISODE_NUMBER_COLUMNS),
    )
    scales |= {row.column_name: Scale.of(row) for row in year_stats}
    return apply_scales(with_movie(parsed_episodes, movies), scales).select(
        "episode_id", *YEAR_COLUMNS, *EPISODE_NUMBER_COLUMNS
    )
