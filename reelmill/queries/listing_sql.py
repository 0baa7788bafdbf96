"""DuckDB SQL for parsing listing lines. Uses decoded lines because DuckDB cannot decode the raw files."""

from reelmill.queries.preparation_sql import (
    DOTTED_NUMBER_PATTERN,
    feature_table_sql,
    unscaled_features_sql,
)
from reelmill.queries.reports_sql import all_reports_sql

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\pZ]"
ENTRY_PATTERN = rf'(?s)^"(.+?)"{WHITESPACE_PATTERN}+\(([0-9]{{4}})\)(?:{WHITESPACE_PATTERN}+\{{(.+?)\}})?{WHITESPACE_PATTERN}+([0-9]{{4}}(?:-\?{{4}})?)$'
EPISODE_PATTERN = rf"(?s)^(.+?){WHITESPACE_PATTERN}+\(#([0-9]+\.[0-9]+)\)"

CLASSIFIED_LINES = f"""
    SELECT *, regexp_matches(line, '^($|CRC|Copyright|http|MOVIES LIST|=|-)') AS noise,
           regexp_matches(line, '{ENTRY_PATTERN}') AS accepted,
           regexp_extract(line, '{ENTRY_PATTERN}', 1) AS title,
           try_cast(regexp_extract(line, '{ENTRY_PATTERN}', 2) AS INTEGER) AS release_year,
           regexp_extract(line, '{ENTRY_PATTERN}', 3) AS braces,
           regexp_extract(line, '{ENTRY_PATTERN}', 4) AS additional_info,
           nullif(regexp_extract(braces, '{EPISODE_PATTERN}', 1), '') AS episode_title,
           nullif(regexp_extract(braces, '{EPISODE_PATTERN}', 2), '') AS episode_number
    FROM (SELECT line_no, feed, regexp_replace(line, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS line FROM listing_lines)"""

ENTRIES = f"""
    SELECT line_no, title, release_year, additional_info, episode_title, episode_number
    FROM ({CLASSIFIED_LINES})
    WHERE accepted"""


def assign_ids_sql(entries_sql: str) -> str:
    """Build SQL that assigns consecutive movie and episode IDs to entries in line order."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY line_no) AS movie_id,
           if(episode_number IS NULL, NULL, count(episode_number) OVER (ORDER BY line_no)) AS episode_id
    FROM ({entries_sql})"""


FILTER_NOISE_LINES = f"SELECT line_no, line FROM ({CLASSIFIED_LINES}) WHERE NOT noise"

EXTRACT_MOVIES = f"SELECT movie_id, line_no, title, release_year, additional_info FROM ({assign_ids_sql(ENTRIES)})"

EXTRACT_EPISODES = f"""
    SELECT episode_id, movie_id, episode_title, episode_number, release_year
    FROM ({assign_ids_sql(ENTRIES)})
    WHERE episode_id IS NOT NULL"""

REJECTED_LINES = rf"""
    SELECT line_no, feed, line,
           CASE WHEN NOT starts_with(line, '"') THEN 'unquoted'
                WHEN NOT regexp_matches(line, '{WHITESPACE_PATTERN}[0-9]{{4}}(-\?{{4}})?$') THEN 'trailing_year'
                ELSE 'other' END AS reason
    FROM ({CLASSIFIED_LINES})
    WHERE NOT noise AND NOT accepted"""

PARSE_YIELD = f"""
    SELECT feed, count(*) AS line_count, count(*) FILTER (noise) AS noise_lines,
           count(*) FILTER (NOT noise AND NOT accepted) AS rejected_lines,
           count(*) FILTER (accepted AND episode_number IS NULL) AS movie_only_lines,
           count(episode_number) AS episode_lines
    FROM ({CLASSIFIED_LINES})
    GROUP BY feed"""

LISTING_TO_SERIES = f"""
    SELECT title, release_year, count(*) AS line_count, count(DISTINCT episode_number) AS episode_count,
           count(DISTINCT string_split(episode_number, '.')[1]) AS season_count,
           min(additional_info[:4]::INTEGER) FILTER (episode_number IS NOT NULL) AS first_aired,
           max(additional_info[:4]::INTEGER) FILTER (episode_number IS NOT NULL) AS last_aired
    FROM ({ENTRIES})
    GROUP BY title, release_year"""

LISTING_TO_REPORTS = f"""
    WITH parsed_movies AS MATERIALIZED ({EXTRACT_MOVIES}), parsed_episodes AS MATERIALIZED ({EXTRACT_EPISODES})
    {all_reports_sql("parsed_movies", "parsed_episodes")}"""

FEATURE_TABLE = feature_table_sql(
    unscaled_features_sql(EXTRACT_MOVIES, EXTRACT_EPISODES)
)

LISTING_TO_FEATURES = f"""
    WITH entries AS MATERIALIZED ({assign_ids_sql(ENTRIES)}),
    aired AS (
        SELECT episode_id, movie_id, episode_title, episode_number, additional_info[:4]::INTEGER AS release_year
        FROM entries
        WHERE episode_id IS NOT NULL
    )
    {feature_table_sql(unscaled_features_sql("SELECT movie_id, title, release_year FROM entries", "FROM aired", DOTTED_NUMBER_PATTERN))}"""
