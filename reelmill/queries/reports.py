"""Queries that report on the loaded catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import new_temp_path
from reelmill.operators import sketches
from reelmill.operators.numbering import sort_key_nulls_highest, number_rows
from reelmill.plans import link, report
from reelmill.sources.inputs import read_catalog, read_input

TITLES_ON_AIR = """
    SELECT title, sum(episodes) AS episode_count, min(first_year) AS first_aired, max(last_year) AS last_aired
    FROM (
        SELECT movie_id, count(*) AS episodes, min(release_year) AS first_year, max(release_year) AS last_year
        FROM episodes
        WHERE release_year BETWEEN :first_year AND :last_year
        GROUP BY movie_id
    ) JOIN movies USING (movie_id)
    WHERE contains(title, :fragment)
    GROUP BY title
"""


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven reports as CSV and return their rows in a single DataFrame."""
    return report.run_reports(
        *read_catalog(spark, data_dir), new_temp_path(spark, "reports")
    )


def total_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all movies."""
    return report.total(read_input(spark, data_dir, "movies"), "total_movies")


def total_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all episodes."""
    return report.total(read_input(spark, data_dir, "episodes"), "total_episodes")


def episodes_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles by descending episode count, including titles with no episodes."""
    title_counts = report.count_by_title(
        report.count_by_movie(*read_catalog(spark, data_dir))
    )
    return report.rank_titles(title_counts.select("title", "episode_count"))


def movies_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per release year, ordered by year."""
    return report.count_by_release_year(
        read_input(spark, data_dir, "movies"), "movie_count"
    )


def episodes_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episodes per release year, ordered by year."""
    return report.count_by_release_year(
        read_input(spark, data_dir, "episodes"), "episode_count"
    )


def top_movies_with_most_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the most episodes."""
    title_counts = report.count_by_title(
        report.count_by_movie(*read_catalog(spark, data_dir))
    )
    return report.top_titles(title_counts).select("position", "title", "episode_count")


def average_episodes_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of episodes per movie."""
    return report.average_episodes(
        report.count_by_movie(*read_catalog(spark, data_dir))
    )


def movies_with_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the catalog by left-joining movies to their episodes."""
    return link.movies_with_episodes(*read_catalog(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join episodes to movies, adding the movie's title and release year."""
    movies, episodes = read_catalog(spark, data_dir)
    return link.with_movie(episodes, movies, "inner")


def sort_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to episodes by descending release year (nulls first), breaking ties by ID."""
    episodes = read_input(spark, data_dir, "episodes").select(
        "episode_id", "episode_title", "release_year"
    )
    return number_rows(
        episodes,
        [sort_key_nulls_highest("release_year", descending=True), "episode_id"],
    )


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query for titles that contain ``'s`` and aired between 1990 and 2010."""
    tables = dict(zip(("movies", "episodes"), read_catalog(spark, data_dir)))
    return report.run_sql(
        spark,
        TITLES_ON_AIR,
        tables,
        {"first_year": 1990, "last_year": 2010, "fragment": "'s"},
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct episode titles and movie IDs among episodes, per year and overall."""
    columns = {"distinct_titles": "episode_title", "distinct_movies": "movie_id"}
    estimates = sketches.estimate_distinct_counts(
        read_input(spark, data_dir, "episodes"), "release_year", columns
    )
    scope_expr = "if(overall, 'all', 'year') AS scope"
    return estimates.selectExpr(
        scope_expr, "release_year", "row_count AS episode_count", *columns
    )


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episode titles that occur in at least 1 in 500 episodes, with approximate counts."""
    frequent_titles = sketches.find_frequent_values(
        read_input(spark, data_dir, "episodes"), "episode_title", 1 / 500
    )
    return frequent_titles.withColumnRenamed("value_count", "titled_episodes")
