"""Stage 4: clean a catalogue, fit its encoder and write the feature file.

A single aggregation of the episodes by movie and year provides every statistic except the episode title frequencies,
so the episodes are joined to the movies only once, for the output.
"""

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmill.folders import freeing_intermediates, materialize, write_parquet
from reelmill.operators.describe import STATISTICS, describe, describe_columns
from reelmill.operators.encoding import Shares
from reelmill.operators.numbering import top_n_rows
from reelmill.operators.scaling import Scale, moments, pool_scales
from reelmill.operators.sizing import (
    materialize_summary,
    repartition_small_input,
    materialize_for_join,
)
from reelmill.operators.stacking import create_small_dataframe, union_with_labels
from reelmill.plans.clean import Cleaning
from reelmill.plans.features import (
    EPISODE_NUMBER_COLUMNS,
    YEAR_COLUMNS,
    FeatureEncoder,
    Medians,
    impute_years,
    with_season_and_episode,
)
from reelmill.plans.link import count_airings, with_age, with_aired_year
from reelmill.plans.profile import distribution_sections
from reelmill.plans.report import report_findings
from reelmill.schemas import LABEL, PREPARATION_REPORT
from reelmill.session import run_concurrently
from reelmill.sources.feature_file import write_feature_file

EPISODE_YEARS = ("listed", "aired")
SAMPLE_ROWS = 5


@dataclass(frozen=True)
class PreparedCatalog:
    """A cleaned catalogue with its fitted encoder and summary statistics.

    ``airings`` counts the cleaned episodes by movie and year; ``years`` counts them by movie year and episode year.
    """

    parents: Cleaning
    children: Cleaning
    encoder: FeatureEncoder
    airings: DataFrame
    years: DataFrame
    label: Row

    @property
    def movies(self) -> DataFrame:
        return self.parents.kept

    @property
    def episodes(self) -> DataFrame:
        return self.children.kept

    def features(self, with_title: bool = False) -> DataFrame:
        """Return the feature rows for the catalogue the encoder was fitted on."""
        row_count = self.label.value_count
        title_frequencies, episode_title_frequencies = run_concurrently(
            self.movies.sparkSession,
            lambda: self.encoder.titles.for_fitted_rows(row_count),
            lambda: self.encoder.episode_titles.for_fitted_rows(row_count),
        )
        encoder = replace(
            self.encoder,
            titles=title_frequencies,
            episode_titles=episode_title_frequencies,
        )
        # These counts are only used to handle join skew, and single-episode years cannot make a movie a hot key.
        key_counts = self.airings.filter("episodes > 1").selectExpr(
            "movie_id", "episodes AS count"
        )
        return encoder.encode(
            self.movies, repartition_small_input(self.episodes), with_title, key_counts
        )

    def findings(self) -> dict[str, float | None]:
        """Return counts of dropped rows and of episodes that predate their movie, plus label statistics."""
        tables = {"movies": self.parents, "episodes": self.children}
        metrics = {}
        dfs_to_count = {
            f"{name} unique": table.unique for name, table in tables.items()
        } | {"movies kept": self.movies}
        dfs_to_count |= {
            f"{name} given": table.given
            for name, table in tables.items()
            if table.given is not table.unique
        }
        row_counts = (
            union_with_labels(
                {name: df.select() for name, df in dfs_to_count.items()}, "name"
            )
            .groupBy("name")
            .count()
        )
        row_counts = Counter(
            dict(row_counts.collect()) | {"episodes kept": self.label.value_count}
        )
        for name in tables:
            unique_count = row_counts[f"{name} unique"]
            metrics[f"{name}_repeated_rows"] = (
                row_counts.get(f"{name} given", unique_count) - unique_count
            )
            metrics[f"{name}_incomplete_rows"] = (
                unique_count - row_counts[f"{name} kept"]
            )
        metrics["episodes_before_their_movie"] = (
            _count_early_episodes(self.years).first().negative_count
        )
        return metrics | {
            f"{LABEL}_{name}": self.label[name] for name in ("value_count", *STATISTICS)
        }

    def report(self) -> DataFrame:
        """Build the preparation report, keyed by ``section`` and ``position``.

        Four samples contain the first rows by id of the input movies, the input episodes, the cleaned episodes joined
        to their movies, and the joined rows with a positive age. ``summary`` has the label's count and ``STATISTICS``;
        ``histogram`` and ``density`` describe the distribution of positive ages.
        """
        spark = self.movies.sparkSession
        is_positive = F.col(LABEL) > 0
        movies = self.parents.given.selectExpr(
            "movie_id", "title", "release_year AS release_year_movie"
        )
        episodes = self.children.given.withColumnRenamed(
            "release_year", "release_year_episode"
        )
        airings = self.airings.drop(*EPISODE_NUMBER_COLUMNS).withColumn(
            "given_year", F.col("release_year_episode")
        )
        airings_with_age = with_age(impute_years(airings, self.encoder.medians))
        distributions = distribution_sections(
            self.years, {"positive": is_positive}, LABEL, weight="episodes"
        )
        # Safe to collect: each section has a fixed number of rows, 200 at most.
        jobs = {
            "movie_sample": top_n_rows(
                movies, [F.asc_nulls_last("movie_id")], SAMPLE_ROWS
            ).collect,
            "episode_sample": top_n_rows(
                episodes, [F.asc_nulls_last("episode_id")], SAMPLE_ROWS
            ).collect,
            "merged_sample": lambda: self._first_episodes(airings_with_age).collect(),
            "positive_sample": lambda: self._first_episodes(
                airings_with_age.filter(is_positive)
            ).collect(),
            **{name: df.collect for name, df in distributions.items()},
        }
        sections = dict(zip(jobs, run_concurrently(spark, *jobs.values())))
        indexed_stats = enumerate(("value_count", *STATISTICS), 1)
        sections["summary"] = [
            Row(position=position, value=self.label[name])
            for position, name in indexed_stats
        ]
        rows = [
            {"section": name, **row.asDict()}
            for name, section_rows in sections.items()
            for row in section_rows
        ]
        return create_small_dataframe(
            spark,
            [list(map(row.get, PREPARATION_REPORT.names)) for row in rows],
            PREPARATION_REPORT,
        )

    def _first_episodes(self, airings: DataFrame) -> DataFrame:
        """Return the first ``SAMPLE_ROWS`` episodes by id for the given airings.

        They must belong to the airings with the lowest ``first_id``, which gives an upper bound on ``episode_id``.
        """
        first_airings = (
            airings.dropna(subset="first_id")
            .orderBy("first_id")
            .limit(SAMPLE_ROWS)
            .collect()
        )
        episodes = self.episodes.withColumnRenamed("movie_id", "own_movie_id")
        if len(first_airings) == SAMPLE_ROWS:
            episodes = episodes.filter(
                F.col("episode_id") <= first_airings[-1].first_id
            )
        join_condition = F.expr(
            "own_movie_id <=> movie_id AND release_year <=> given_year"
        )
        joined = episodes.join(
            F.broadcast(
                create_small_dataframe(
                    airings.sparkSession, first_airings, airings.schema
                )
            ),
            join_condition,
        )
        return top_n_rows(joined, [F.asc_nulls_last("episode_id")], SAMPLE_ROWS)


@freeing_intermediates()
def prepare_features(
    movies: DataFrame, episodes: DataFrame, folder: str, **options: str
) -> DataFrame:
    """Run the preparation job and return the features. ``options`` are passed to ``fit_catalog``.

    Overwrites the CSV folders ``features`` and ``findings`` and the Parquet table ``report``.
    """
    spark = movies.sparkSession
    catalog = fit_catalog(movies, episodes, **options)
    features, *_ = run_concurrently(
        spark,
        lambda: write_feature_file(catalog.features(), folder),
        lambda: report_findings(spark, catalog.findings(), folder),
        lambda: write_parquet(catalog.report(), f"{folder}/report"),
    )
    return features


def fit_catalog(
    movies: DataFrame,
    episodes: DataFrame,
    *,
    order: str | None = None,
    number_format: str = "strict",
    episode_year: str = "listed",
) -> PreparedCatalog:
    """Clean both tables, then fit medians, title frequencies and scaling parameters on the cleaned rows.

    ``order`` names the arrival-order column for tables that may contain duplicate ids. For a catalogue produced by the
    parser, ``episode_year="aired"`` and ``number_format="any"`` keep the label, season and episode from being all zero.
    """
    if episode_year not in EPISODE_YEARS:
        raise ValueError(
            f"episode_year must be one of {EPISODE_YEARS}, not {episode_year!r}"
        )
    spark = movies.sparkSession
    movie_cleaning, episode_cleaning = run_concurrently(
        spark,
        Cleaning.of_movies(movies, order).reusable,
        Cleaning.of_episodes(episodes, order).reusable,
    )
    if episode_year == "aired":
        episode_cleaning = replace(
            episode_cleaning,
            unique=materialize(
                with_aired_year(episode_cleaning.unique, movie_cleaning.kept)
            ),
        )

    agg_exprs = (
        F.min("episode_id").alias("first_id"),
        *map(moments, EPISODE_NUMBER_COLUMNS),
    )
    airings = materialize(
        count_airings(
            movie_cleaning.kept,
            with_season_and_episode(episode_cleaning.kept, number_format),
            *agg_exprs,
        )
    )

    def fit_year_stats() -> tuple[Medians, DataFrame, dict[str, Row]]:
        medians, year_counts = _impute_years(movie_cleaning.kept, airings)
        stats_rows = describe_columns(
            year_counts, [*YEAR_COLUMNS, LABEL], "episodes"
        ).collect()
        return medians, year_counts, {row.column_name: row for row in stats_rows}

    (medians, year_counts, column_stats), number_scales = run_concurrently(
        spark, fit_year_stats, lambda: pool_scales(airings, EPISODE_NUMBER_COLUMNS)
    )
    row_count = column_stats[LABEL].value_count
    encoder = FeatureEncoder(
        medians,
        {column: Scale.of(column_stats[column]) for column in YEAR_COLUMNS}
        | number_scales,
        number_format,
        Shares.fit(airings, "title", row_count, weight="episodes"),
        Shares.fit(episode_cleaning.kept, "episode_title", row_count),
    )
    return PreparedCatalog(
        movie_cleaning,
        episode_cleaning,
        encoder,
        airings,
        year_counts,
        column_stats[LABEL],
    )


def encode_staged(
    encoder: FeatureEncoder,
    existing_movies: DataFrame,
    movies: DataFrame,
    episodes: DataFrame,
) -> DataFrame:
    """Encode staged episodes without refitting the encoder. A staged movie takes precedence over an existing one."""
    columns = ("movie_id", "title", "release_year")
    staged_movies = materialize_for_join(
        Cleaning.of_movies(movies.select("row_no", *columns), "row_no").kept.select(
            *columns
        )
    )
    merged_movies = staged_movies.union(
        existing_movies.select(*columns).join(staged_movies, "movie_id", "anti")
    )
    return encoder.encode(
        merged_movies,
        materialize_for_join(Cleaning.of_episodes(episodes, "row_no").kept),
    )


def audit_early_episodes(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Count the cleaned episodes that predate their movie. The label clips their negative ages to 0."""
    movie_cleaning = Cleaning.of_movies(movies)
    episode_cleaning = Cleaning.of_episodes(episodes)
    _, year_counts = _impute_years(
        movie_cleaning.kept, count_airings(movie_cleaning.kept, episode_cleaning.kept)
    )
    return _count_early_episodes(year_counts)


def _impute_years(movies: DataFrame, airings: DataFrame) -> tuple[Medians, DataFrame]:
    """Return each table's median year and the ``episodes`` count per (movie year, episode year) pair.

    Each pair includes its age and a ``filled`` flag marking whether either year needed imputation.
    """
    has_movie = F.expr("if(title IS NULL, NULL, true) AS has_movie")
    year_counts = materialize_summary(
        airings.groupBy(*YEAR_COLUMNS, has_movie).agg(
            F.sum("episodes").alias("episodes")
        )
    )
    weighted_years = {
        "release_year_episode": year_counts.selectExpr(
            "release_year_episode AS year", "episodes AS weight"
        ),
        "release_year_movie": movies.selectExpr("release_year AS year", "1L AS weight"),
    }
    stats = describe(
        union_with_labels(weighted_years, "column_name"),
        "year",
        ["column_name"],
        weight="weight",
        groups=YEAR_COLUMNS,
    )
    medians = dict(stats.select("column_name", "median").collect())
    flagged_counts = year_counts.withColumn(
        "filled", F.expr("release_year_episode IS NULL OR release_year_movie IS NULL")
    )
    return medians, with_age(
        impute_years(flagged_counts, medians, from_movie="has_movie")
    )


def _count_early_episodes(year_counts: DataFrame) -> DataFrame:
    year_diffs = year_counts.selectExpr(
        "episodes", "filled", "release_year_episode - release_year_movie AS difference"
    )
    conditions = {
        "episode_count": "true",
        "negative_count": "difference < 0",
        "negative_filled_count": "difference < 0 AND filled",
        "unknown_count": "difference IS NULL",
    }
    count_exprs = (
        f"coalesce(sum(episodes) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in conditions.items()
    )
    return year_diffs.selectExpr(*count_exprs, "min(difference) AS lowest_difference")
