"""DuckDB SQL for data cleaning and feature preparation."""

from reelmill.queries.profiles_sql import SUMMARY_STATS, density_sql, histogram_sql


def deduplicate_sql(table: str, key: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1"


def extract_number_part_sql(group: int, pattern: str = "S([0-9]+)E([0-9]+)") -> str:
    return f"coalesce(try_cast(regexp_extract(episode_number, '{pattern}', {group}) AS BIGINT), 0)"


def z_score_sql(column: str) -> str:
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1) AS {column}"


def frequency_encode_sql(column: str) -> str:
    frequency = f"count(*) OVER (PARTITION BY {column}) / count(*) OVER ()"
    return f"CASE WHEN {column} IS NOT NULL THEN {frequency} END AS {column}_freq_enc"


def impute_median_sql(source_sql: str) -> str:
    imputed_year = "coalesce(release_year, median(release_year) OVER ())::DOUBLE"
    return f"SELECT * REPLACE ({imputed_year} AS release_year) FROM ({source_sql})"


def unscaled_features_sql(
    movies_sql: str, episodes_sql: str, pattern: str = "S([0-9]+)E([0-9]+)"
) -> str:
    """Build SQL that left-joins episodes to movies and derives season, episode and movie age."""
    return f"""
    SELECT episode_id, e.movie_id, e.release_year AS release_year_episode, episode_number, episode_title, title,
           m.release_year AS release_year_movie,
           {extract_number_part_sql(1, pattern)} AS season, {extract_number_part_sql(2, pattern)} AS episode,
           coalesce(greatest(e.release_year::DOUBLE - m.release_year, 0), 0) AS movie_age
    FROM ({episodes_sql}) e LEFT JOIN ({movies_sql}) m USING (movie_id)"""


def feature_table_sql(source_sql: str) -> str:
    """Build SQL that computes the ten feature columns from an ``unscaled_features_sql`` query."""
    return f"""
    SELECT episode_id, movie_id, {z_score_sql("release_year_episode")}, episode_number, {z_score_sql("release_year_movie")},
           {z_score_sql("season")}, {z_score_sql("episode")}, movie_age, {frequency_encode_sql("title")}, {frequency_encode_sql("episode_title")}
    FROM ({source_sql})"""


DOTTED_NUMBER_PATTERN = r"^([0-9]+)\.([0-9]+)$"
COMPLETE_EPISODE_PREDICATE = "episode_title IS NOT NULL AND episode_number IS NOT NULL"
COMPLETE_EPISODES = f"SELECT * FROM episodes WHERE {COMPLETE_EPISODE_PREDICATE}"
DEDUPED_MOVIES = deduplicate_sql("staged_movies", "movie_id")
DEDUPED_EPISODES = deduplicate_sql("staged_episodes", "episode_id")
VALID_MOVIES = f"SELECT * EXCLUDE (row_no, exported_at) FROM ({DEDUPED_MOVIES}) WHERE title IS NOT NULL"
VALID_EPISODES = f"SELECT * EXCLUDE (row_no, exported_at) FROM ({DEDUPED_EPISODES}) WHERE {COMPLETE_EPISODE_PREDICATE}"
UNSCALED_CATALOG = unscaled_features_sql(
    impute_median_sql("FROM movies"), impute_median_sql(COMPLETE_EPISODES)
)

DEDUPE_BY_KEY = f"SELECT * EXCLUDE (exported_at) FROM ({DEDUPED_MOVIES})"

DROP_NULL_ROWS = COMPLETE_EPISODES

IMPUTE_MEDIAN = impute_median_sql("FROM movies")

CLEAN_MOVIES = impute_median_sql(VALID_MOVIES)

CLEAN_EPISODES = impute_median_sql(VALID_EPISODES)

CLEANING_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS input_rows,
           (SELECT count(*) FROM {table}) - count(*) AS repeated_rows,
           count(*) FILTER (NOT ({is_complete})) AS incomplete_rows, count(*) FILTER ({is_complete}) AS kept_rows,
           count(*) FILTER ({is_complete} AND release_year IS NULL) AS missing_years,
           median(release_year::DOUBLE) FILTER ({is_complete}) AS median_year
    FROM ({deduped_sql})"""
    for table, deduped_sql, is_complete in (
        ("staged_movies", DEDUPED_MOVIES, "title IS NOT NULL"),
        ("staged_episodes", DEDUPED_EPISODES, COMPLETE_EPISODE_PREDICATE),
    )
)

NEGATIVE_AGE_AUDIT = f"""
    SELECT count(*) AS episode_count, count(*) FILTER (difference < 0) AS negative_count,
           count(*) FILTER (difference < 0 AND filled) AS negative_filled_count,
           count(*) - count(difference) AS unknown_count, min(difference) AS lowest_difference
    FROM (
        SELECT e.release_year - m.release_year AS difference, e.gap OR m.gap AS filled
        FROM ({impute_median_sql(f"SELECT *, release_year IS NULL AS gap FROM ({COMPLETE_EPISODES})")}) e
        LEFT JOIN ({impute_median_sql("SELECT *, release_year IS NULL AS gap FROM movies")}) m USING (movie_id)
    )"""

ENRICH_EPISODES = f"""
    SELECT episode_id, movie_id, episode_title, episode_number, release_year_episode, title, release_year_movie,
           movie_age::BIGINT AS movie_age
    FROM ({unscaled_features_sql("FROM movies", "FROM episodes")})"""

SEASON_EPISODE = f"""
    SELECT episode_id, {extract_number_part_sql(1)} AS season, {extract_number_part_sql(2)} AS episode,
           if(regexp_matches(episode_number, '{DOTTED_NUMBER_PATTERN}'), {extract_number_part_sql(1, DOTTED_NUMBER_PATTERN)}, season) AS any_season,
           if(regexp_matches(episode_number, '{DOTTED_NUMBER_PATTERN}'), {extract_number_part_sql(2, DOTTED_NUMBER_PATTERN)}, episode) AS any_episode
    FROM episodes"""

FREQUENCY_ENCODE = f"""
    SELECT episode_id, {frequency_encode_sql("title")}, {frequency_encode_sql("episode_title")} FROM episodes LEFT JOIN movies USING (movie_id)"""

STANDARD_SCALE = f"""
    SELECT episode_id, {z_score_sql("release_year_episode")}, {z_score_sql("release_year_movie")},
           {z_score_sql("season")}, {z_score_sql("episode")}
    FROM ({unscaled_features_sql("FROM movies", "FROM episodes")})"""

PREPARE_FEATURES = feature_table_sql(UNSCALED_CATALOG)

MERGED_COLUMNS = """
    movie_id, episode_id, title, episode_title, episode_number, release_year_movie, release_year_episode, movie_age"""
POSITIVE_AGES = (
    "SELECT 'positive' AS scope, movie_age AS v FROM merged WHERE movie_age > 0"
)

PREPARATION_REPORT = f"""
    WITH merged AS MATERIALIZED ({UNSCALED_CATALOG})
    SELECT 'merged_sample' AS section, row_number() OVER (ORDER BY episode_id) AS position, {MERGED_COLUMNS}
    FROM merged QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'positive_sample' AS section, row_number() OVER (ORDER BY episode_id) AS position, {MERGED_COLUMNS}
    FROM merged WHERE movie_age > 0 QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'movie_sample' AS section, row_number() OVER (ORDER BY movie_id) AS position, movie_id, title,
           release_year AS release_year_movie
    FROM movies QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'episode_sample' AS section, row_number() OVER (ORDER BY episode_id) AS position,
           * RENAME (release_year AS release_year_episode)
    FROM episodes QUALIFY position <= 5
    UNION ALL BY NAME
    SELECT 'summary' AS section, unnest(range(1, 9)) AS position,
           unnest([value_count, mean, std, minimum, q1, median, q3, maximum]) AS value
    FROM (SELECT count(v) AS value_count, {SUMMARY_STATS} FROM (SELECT movie_age AS v FROM merged))
    UNION ALL BY NAME
    SELECT 'histogram' AS section, bin AS position, lower_edge AS movie_age, row_count AS value
    FROM ({histogram_sql(POSITIVE_AGES)})
    UNION ALL BY NAME
    SELECT 'density' AS section, point AS position, x AS movie_age, density AS value FROM ({density_sql(POSITIVE_AGES)})"""

STAGED_TO_FEATURES = feature_table_sql(
    unscaled_features_sql(CLEAN_MOVIES, CLEAN_EPISODES)
)


def _impute_fitted_median_sql(source_sql: str, training_sql: str) -> str:
    median = f"(SELECT median(release_year::DOUBLE) FROM ({training_sql}))"
    return f"SELECT * REPLACE (coalesce(release_year, {median}) AS release_year) FROM ({source_sql})"


def _fitted_z_score_sql(column: str) -> str:
    stddev = f"(SELECT coalesce(nullif(stddev_pop({column}), 0), 1) FROM fitted)"
    return f"({column} - (SELECT avg({column}) FROM fitted)) / {stddev} AS {column}"


def _fitted_frequency_encode_sql(column: str) -> str:
    match_count = (
        f"(SELECT count(*) FROM fitted WHERE fitted.{column} = staged.{column})"
    )
    frequency = f"{match_count} / (SELECT greatest(count(*), 1) FROM fitted)"
    return f"CASE WHEN {column} IS NOT NULL THEN {frequency} END AS {column}_freq_enc"


ENCODE_NEW_EPISODES = f"""
    WITH fitted AS ({UNSCALED_CATALOG}),
    kept AS ({VALID_MOVIES}),
    parents AS (FROM kept UNION ALL FROM movies ANTI JOIN kept USING (movie_id)),
    staged AS ({unscaled_features_sql(_impute_fitted_median_sql("FROM parents", "FROM movies"), _impute_fitted_median_sql(VALID_EPISODES, COMPLETE_EPISODES))})
    SELECT episode_id, movie_id, {_fitted_z_score_sql("release_year_episode")}, episode_number,
           {_fitted_z_score_sql("release_year_movie")}, {_fitted_z_score_sql("season")}, {_fitted_z_score_sql("episode")},
           movie_age, {_fitted_frequency_encode_sql("title")}, {_fitted_frequency_encode_sql("episode_title")}
    FROM staged"""
