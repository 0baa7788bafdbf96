"""DuckDB SQL for validating, loading and updating the catalog."""

from reelmill.queries.listing_sql import ENTRIES, assign_ids_sql
from reelmill.queries.preparation_sql import DEDUPED_EPISODES, DEDUPED_MOVIES

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _extract_field_sql(position: int) -> str:
    raw_field = f"regexp_extract(line, '^{','.join([CSV_FIELD_PATTERN] * position)}(?:,|$)', {position})"
    return f"""nullif(if(starts_with({raw_field}, '"'), replace({raw_field}[2:-2], '""', '"'), {raw_field}), '')"""


def _is_valid_integer_sql(column: str, sql_type: str) -> str:
    return f"({column} IS NULL OR (regexp_full_match({column}, '[+-]?[0-9]+') AND try_cast({column} AS {sql_type}) IS NOT NULL))"


SCAN_CSV = f"""
    WITH fields AS (
        SELECT *, file_name = 'movies.csv' AS movie, {", ".join(f"{_extract_field_sql(n)} AS f{n}" for n in range(1, 6))}
        FROM csv_lines
        WHERE line <> '' AND (
            (file_name = 'movies.csv' AND line <> 'movie_id,title,release_year,additional_info')
            OR (file_name = 'episodes.csv' AND line <> 'episode_id,movie_id,episode_title,episode_number,release_year')
        )
    ),
    checked AS (
        SELECT *, {_is_valid_integer_sql("f1", "BIGINT")} AND if(
            movie,
            regexp_full_match(line, '{",".join([CSV_FIELD_PATTERN] * 4)}') AND {_is_valid_integer_sql("f3", "INTEGER")},
            regexp_full_match(line, '{",".join([CSV_FIELD_PATTERN] * 5)}') AND {_is_valid_integer_sql("f2", "BIGINT")} AND {_is_valid_integer_sql("f5", "INTEGER")}
        ) AS sound
        FROM fields
    )
    SELECT line_id, delivery_id, file_name, NOT sound AS malformed,
           CASE WHEN sound THEN try_cast(if(movie, f1, f2) AS BIGINT) END AS movie_id,
           CASE WHEN sound AND movie THEN f2 END AS title,
           CASE WHEN sound THEN try_cast(if(movie, f3, f5) AS INTEGER) END AS release_year,
           CASE WHEN sound AND movie THEN f4 END AS additional_info,
           CASE WHEN sound AND NOT movie THEN try_cast(f1 AS BIGINT) END AS episode_id,
           CASE WHEN sound AND NOT movie THEN f3 END AS episode_title,
           CASE WHEN sound AND NOT movie THEN f4 END AS episode_number
    FROM checked"""

LOAD_CATALOG = f"""
    WITH records AS MATERIALIZED (
        SELECT *, file_name = 'movies.csv' AS movie, if(movie, movie_id, episode_id) AS id FROM ({SCAN_CSV})
    ),
    judged AS (
        SELECT delivery_id, CASE
            WHEN delivery_id NOT IN (SELECT delivery_id FROM csv_lines WHERE file_name = 'movies.csv')
              OR delivery_id NOT IN (SELECT delivery_id FROM csv_lines WHERE file_name = 'episodes.csv')
                THEN 'missing_file'
            WHEN delivery_id IN (SELECT delivery_id FROM records WHERE malformed) THEN 'malformed'
            WHEN delivery_id IN (SELECT delivery_id FROM records GROUP BY delivery_id, movie, id HAVING count(*) > 1)
                THEN 'duplicate_key'
            WHEN delivery_id IN (
                SELECT delivery_id FROM records
                WHERE id IS NULL OR (movie AND title IS NULL) OR length(title) > 255 OR length(episode_number) > 10
                UNION ALL
                SELECT delivery_id FROM (FROM records WHERE NOT movie AND movie_id IS NOT NULL)
                ANTI JOIN (FROM records WHERE movie) USING (delivery_id, movie_id)
            ) THEN 'constraint'
            ELSE 'loaded' END AS status
        FROM (SELECT DISTINCT delivery_id FROM csv_lines)
    )
    SELECT j.delivery_id, status, count(*) FILTER (movie) AS movie_count, count(*) FILTER (NOT movie) AS episode_count,
           count(*) FILTER (NOT movie AND movie_id IS NULL) AS unlinked_episodes
    FROM judged j LEFT JOIN (FROM records SEMI JOIN (FROM judged WHERE status = 'loaded') USING (delivery_id))
         USING (delivery_id)
    GROUP BY ALL"""

MERGE_DELIVERIES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY delivery_id, delivered_id) AS id
        FROM (
            SELECT *, file_name[:-5] AS table_name, coalesce(episode_id, movie_id) AS delivered_id
            FROM ({SCAN_CSV}) SEMI JOIN (FROM ({LOAD_CATALOG}) WHERE status = 'loaded') USING (delivery_id)
        )
    )
    SELECT r.table_name, r.id, r.delivery_id, r.delivered_id, m.id AS movie_id,
           coalesce(r.title, r.episode_title) AS title, r.release_year, r.additional_info, r.episode_number
    FROM numbered r
    LEFT JOIN (FROM numbered WHERE table_name = 'movies') m
        ON m.delivery_id = r.delivery_id AND m.delivered_id = r.movie_id"""

DELIVERED_DUPLICATE_KEYS = f"""
    SELECT line_id, delivery_id, file_name, if(file_name = 'movies.csv', movie_id, episode_id) AS id,
           count(*) OVER (PARTITION BY delivery_id, file_name, id) AS occurrences
    FROM ({SCAN_CSV})
    WHERE NOT malformed
    QUALIFY occurrences > 1"""

FLAGGED_MOVIES = (
    "SELECT *, count(*) OVER (PARTITION BY movie_id) AS occurrences FROM {0}movies"
)
FLAGGED_EPISODES = """
    SELECT *, count(*) OVER (PARTITION BY episode_id) AS occurrences,
           movie_id IS NOT NULL AND NOT EXISTS (FROM {0}movies m WHERE m.movie_id = e.movie_id) AS movie_missing
    FROM {0}episodes e"""

DUPLICATE_KEYS = f"""
    SELECT 'staged_movies' AS table_name, row_no, movie_id AS id, occurrences
    FROM ({FLAGGED_MOVIES.format("staged_")}) WHERE occurrences > 1
    UNION ALL
    SELECT 'staged_episodes', row_no, episode_id, occurrences
    FROM ({FLAGGED_EPISODES.format("staged_")}) WHERE occurrences > 1"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT 'staged_{table}' AS table_name, '{rule}' AS rule, count(*) AS violations
    FROM ({flagged_template.format("staged_")}) WHERE {violation_predicate}"""
    for table, flagged_template, rule, violation_predicate in (
        ("movies", FLAGGED_MOVIES, "id_null", "movie_id IS NULL"),
        (
            "movies",
            FLAGGED_MOVIES,
            "id_repeated",
            "movie_id IS NOT NULL AND occurrences > 1",
        ),
        ("movies", FLAGGED_MOVIES, "title_null", "title IS NULL"),
        ("movies", FLAGGED_MOVIES, "title_too_long", "length(title) > 255"),
        ("episodes", FLAGGED_EPISODES, "id_null", "episode_id IS NULL"),
        (
            "episodes",
            FLAGGED_EPISODES,
            "id_repeated",
            "episode_id IS NOT NULL AND occurrences > 1",
        ),
        (
            "episodes",
            FLAGGED_EPISODES,
            "number_too_long",
            "length(episode_number) > 10",
        ),
        ("episodes", FLAGGED_EPISODES, "movie_missing", "movie_missing"),
    )
)

ORPHAN_KEYS = "SELECT row_no, episode_id, movie_id FROM staged_episodes ANTI JOIN staged_movies USING (movie_id)"


def _load_attempt_sql(attempt: int, table_prefix: str) -> str:
    return f"""
    SELECT {attempt} AS attempt,
           (SELECT count(*) FROM ({FLAGGED_MOVIES.format(table_prefix)})
            WHERE movie_id IS NULL OR occurrences > 1 OR title IS NULL OR length(title) > 255) AS bad_movies,
           (SELECT count(*) FROM ({FLAGGED_EPISODES.format(table_prefix)})
            WHERE episode_id IS NULL OR occurrences > 1 OR length(episode_number) > 10 OR movie_missing)
           AS bad_episodes,
           (SELECT count(*) FROM {table_prefix}movies) AS offered_movies,
           (SELECT count(*) FROM {table_prefix}episodes) AS offered_episodes"""


REPLACE_CATALOG = f"""
    SELECT attempt, loaded, bad_movies, bad_episodes,
           coalesce(arg_max(offered_movies, attempt) FILTER (loaded) OVER (ORDER BY attempt), 0) AS movie_count,
           coalesce(arg_max(offered_episodes, attempt) FILTER (loaded) OVER (ORDER BY attempt), 0) AS episode_count
    FROM (SELECT *, bad_movies + bad_episodes = 0 AS loaded FROM ({_load_attempt_sql(1, "")} UNION ALL {_load_attempt_sql(2, "staged_")}))"""

VERIFY_LOAD = """
    SELECT 'movie_count' AS finding, NULL::BIGINT AS id, NULL::VARCHAR AS title, count(*) AS row_count FROM movies
    UNION ALL SELECT 'episode_count', NULL, NULL, count(*) FROM episodes
    UNION ALL (SELECT 'movie_sample', movie_id, title, NULL FROM movies ORDER BY movie_id LIMIT 5)
    UNION ALL (SELECT 'episode_sample', episode_id, episode_title, NULL FROM episodes ORDER BY episode_id LIMIT 5)
    UNION ALL SELECT 'orphan_key', movie_id, NULL, count(*)
              FROM episodes ANTI JOIN movies USING (movie_id) GROUP BY movie_id"""

LOAD_WITH_QUARANTINE = """
    WITH judged_movies AS MATERIALIZED (
        SELECT 'staged_movies' AS table_name, row_no, movie_id AS id, CASE
            WHEN movie_id IS NULL THEN 'null_id'
            WHEN row_number() OVER (PARTITION BY movie_id ORDER BY row_no) > 1 THEN 'repeated_id'
            WHEN title IS NULL THEN 'null_title'
            WHEN length(title) > 255 THEN 'too_long'
            ELSE 'loaded' END AS outcome
        FROM staged_movies
    )
    FROM judged_movies
    UNION ALL
    SELECT 'staged_episodes', row_no, episode_id, CASE
        WHEN episode_id IS NULL THEN 'null_id'
        WHEN row_number() OVER (PARTITION BY episode_id ORDER BY row_no) > 1 THEN 'repeated_id'
        WHEN length(episode_number) > 10 THEN 'too_long'
        WHEN movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM judged_movies WHERE outcome = 'loaded')
            THEN 'missing_movie'
        ELSE 'loaded' END
    FROM staged_episodes"""

APPEND_NEW_ROWS = f"""
    WITH all_movies AS (
        SELECT 'movies' AS table_name, movie_id AS id, movie_id, title, release_year, false AS appended FROM movies
        UNION ALL
        SELECT 'movies', movie_id, movie_id, title, release_year, true
        FROM ({DEDUPED_MOVIES}) ANTI JOIN movies USING (movie_id)
        WHERE movie_id IS NOT NULL AND length(title) <= 255
    )
    FROM all_movies
    UNION ALL
    SELECT 'episodes', episode_id, movie_id, episode_title, release_year, false FROM episodes
    UNION ALL
    SELECT 'episodes', episode_id, movie_id, episode_title, release_year, true
    FROM ({DEDUPED_EPISODES}) ANTI JOIN episodes USING (episode_id)
    WHERE episode_id IS NOT NULL AND coalesce(length(episode_number), 0) <= 10
      AND (movie_id IS NULL OR movie_id IN (SELECT id FROM all_movies))"""

APPEND_LISTING = f"""
    SELECT movie_id + (SELECT coalesce(max(movie_id), 0) FROM movies) AS movie_id, title, release_year, additional_info,
           episode_id + (SELECT coalesce(max(episode_id), 0) FROM episodes) AS episode_id, episode_title, episode_number
    FROM ({assign_ids_sql(f"FROM ({ENTRIES}) WHERE length(title) <= 255 AND coalesce(length(episode_number), 0) <= 10")})"""

UPSERT_EPISODES = """
    WITH winners AS (
        SELECT episode_id, movie_id, episode_title, episode_number, release_year
        FROM staged_episodes
        WHERE episode_id IS NOT NULL AND coalesce(length(episode_number), 0) <= 10
        QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY exported_at DESC, row_no DESC) = 1
    )
    SELECT *, 'inserted' AS change FROM winners ANTI JOIN episodes USING (episode_id)
    UNION ALL SELECT *, 'updated' FROM (FROM winners EXCEPT FROM episodes) SEMI JOIN episodes USING (episode_id)
    UNION ALL SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM episodes)
    UNION ALL SELECT *, 'unchanged' FROM episodes ANTI JOIN winners USING (episode_id)"""

DATABASE_ROUND_TRIP = """
    SELECT episode_id, e.movie_id, episode_title, episode_number, e.release_year AS release_year_episode,
           title, m.release_year AS release_year_movie
    FROM episodes e LEFT JOIN movies m USING (movie_id)
    WHERE e.movie_id IS NULL OR m.movie_id IS NOT NULL"""
