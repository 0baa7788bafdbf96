"""DuckDB SQL for the catalog reports."""


def title_counts_sql(movies: str = "movies", episodes: str = "episodes") -> str:
    return f"""
    SELECT m.title, count(e.episode_id) AS episode_count,
           row_number() OVER (ORDER BY count(e.episode_id) DESC, m.title) AS position
    FROM {movies} m LEFT JOIN {episodes} e USING (movie_id)
    GROUP BY m.title"""


def year_counts(table: str, count_alias: str) -> str:
    return f"""
    SELECT release_year, count(*) AS {count_alias}, row_number() OVER (ORDER BY release_year NULLS LAST) AS position
    FROM {table}
    GROUP BY release_year"""


def average_episodes_sql(movies: str = "movies", episodes: str = "episodes") -> str:
    return f"""
    SELECT (SELECT count(*) FROM {episodes} SEMI JOIN {movies} USING (movie_id)) / nullif(count(*), 0)
           AS average_episodes
    FROM {movies}"""


def all_reports_sql(movies: str = "movies", episodes: str = "episodes") -> str:
    """Build SQL that unions all seven reports for the given movie and episode tables."""
    return f"""
    SELECT 'total_movies' AS report, 1::BIGINT AS position, NULL::VARCHAR AS title, NULL::INTEGER AS release_year,
           count(*)::DOUBLE AS value
    FROM {movies}
    UNION ALL SELECT 'total_episodes', 1, NULL, NULL, count(*) FROM {episodes}
    UNION ALL SELECT 'episodes_per_movie', position, title, NULL, episode_count FROM ({title_counts_sql(movies, episodes)})
    UNION ALL SELECT 'movies_by_release_year', position, NULL, release_year, n FROM ({year_counts(movies, "n")})
    UNION ALL SELECT 'episodes_by_release_year', position, NULL, release_year, n FROM ({year_counts(episodes, "n")})
    UNION ALL SELECT 'top_movies_with_most_episodes', position, title, NULL, episode_count
              FROM ({title_counts_sql(movies, episodes)}) WHERE position <= 10 AND episode_count > 0
    UNION ALL SELECT 'average_episodes_per_movie', 1, NULL, NULL, * FROM ({average_episodes_sql(movies, episodes)})"""


REPORT_SUITE = all_reports_sql()

TOTAL_MOVIES = "SELECT count(movie_id) AS total_movies FROM movies"

TOTAL_EPISODES = "SELECT count(episode_id) AS total_episodes FROM episodes"

EPISODES_PER_MOVIE = title_counts_sql()

MOVIES_BY_RELEASE_YEAR = year_counts("movies", "movie_count")

EPISODES_BY_RELEASE_YEAR = year_counts("episodes", "episode_count")

TOP_MOVIES_WITH_MOST_EPISODES = f"""
    SELECT position, title, episode_count FROM ({title_counts_sql()}) WHERE position <= 10 AND episode_count > 0"""

AVERAGE_EPISODES_PER_MOVIE = average_episodes_sql()

MOVIES_WITH_EPISODES = """
    SELECT m.movie_id, title, m.release_year AS release_year_movie,
           episode_id, episode_title, episode_number, e.release_year AS release_year_episode
    FROM movies m LEFT JOIN episodes e USING (movie_id)"""

JOIN_INNER = """
    SELECT episode_id, movie_id, episode_title, episode_number, e.release_year AS release_year_episode,
           title, m.release_year AS release_year_movie
    FROM episodes e JOIN movies m USING (movie_id)"""

SORT_EPISODES = """
    SELECT episode_id, episode_title, release_year,
           row_number() OVER (ORDER BY release_year DESC NULLS FIRST, episode_id) AS position
    FROM episodes"""

SQL_QUERY = """
    SELECT title, count(*) AS episode_count, min(e.release_year) AS first_aired, max(e.release_year) AS last_aired
    FROM episodes e JOIN movies USING (movie_id)
    WHERE e.release_year BETWEEN 1990 AND 2010 AND contains(title, '''s')
    GROUP BY title"""
