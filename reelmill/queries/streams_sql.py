"""DuckDB SQL for the expected results of the streaming jobs once all input is processed."""

from reelmill.queries.listing_sql import ENTRIES
from reelmill.queries.preparation_sql import DEDUPED_EPISODES, DEDUPED_MOVIES

STREAM_PARSE_LISTING = ENTRIES

STREAM_YEAR_COUNTS = """
    SELECT release_year, count(*) FILTER (movie) AS movie_count, count(*) FILTER (NOT movie) AS episode_count
    FROM (SELECT release_year, true AS movie FROM movies UNION ALL SELECT release_year, false FROM episodes)
    GROUP BY release_year"""

STREAM_EPISODES_PER_TITLE = """
    SELECT title, count(*) AS episode_count FROM episodes JOIN movies USING (movie_id) GROUP BY title"""

STREAM_DEDUPE_EPISODES = f"""
    SELECT episode_id, movie_id, episode_title, episode_number, release_year, row_no FROM ({DEDUPED_EPISODES})"""

STREAM_LINK_EPISODES = f"""
    SELECT DISTINCT e.row_no, episode_id, e.movie_id, m.movie_id IS NOT NULL AS linked, title,
           coalesce(greatest(e.release_year::BIGINT - m.release_year, 0), 0) AS movie_age
    FROM staged_episodes e LEFT JOIN ({DEDUPED_MOVIES}) m USING (movie_id)"""

STREAM_DAILY_VIOLATIONS = """
    SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, count(*) AS row_count,
           count(*) FILTER (episode_id IS NULL) AS null_id_rows,
           count(*) FILTER (episode_title IS NULL OR episode_number IS NULL) AS incomplete_rows,
           count(*) FILTER (length(episode_number) > 10) AS too_long_rows,
           count(*) FILTER (e.movie_id IS NOT NULL AND known.movie_id IS NULL) AS missing_movie_rows
    FROM (SELECT DISTINCT * FROM staged_episodes) e
    LEFT JOIN (SELECT movie_id FROM movies UNION SELECT movie_id FROM staged_movies) known USING (movie_id)
    GROUP BY export_day"""

STREAM_UPSERT_MOVIES = """
    WITH winners AS (
        SELECT movie_id, title, release_year, additional_info, row_no AS source_row_no
        FROM staged_movies
        WHERE movie_id IS NOT NULL AND length(title) <= 255
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY exported_at DESC, row_no DESC) = 1
    )
    FROM winners UNION ALL SELECT *, NULL FROM movies ANTI JOIN winners USING (movie_id)"""
