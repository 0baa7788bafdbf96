"""DuckDB SQL for profiling the label and features."""

from reelmill.plans.profile import NUMERIC_FEATURES

SUMMARY_STATS = """
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum"""
ZERO_PERCENT = "100 * count(*) FILTER (v = 0) / nullif(count(*), 0) AS zero_percent"

SCOPED_AGES = """
    SELECT 'all' AS scope, movie_age AS v FROM feature_rows
    UNION ALL SELECT 'positive', movie_age FROM feature_rows WHERE movie_age > 0"""

TARGET_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{scope}' AS scope, count(v) AS value_count, {SUMMARY_STATS}, {ZERO_PERCENT}
    FROM (SELECT v FROM ({SCOPED_AGES}) WHERE scope = '{scope}')"""
    for scope in ("all", "positive")
)

FIRST_DISTINCT_AGES = """
    SELECT row_number() OVER (ORDER BY min(episode_id)) AS position, movie_age, min(episode_id) AS first_episode_id,
           count(*) OVER () > 10 AS has_more
    FROM feature_rows
    GROUP BY movie_age
    QUALIFY position <= 10"""


def histogram_sql(scoped_ages_sql: str) -> str:
    return f"""
    WITH ages AS ({scoped_ages_sql}),
    ranges AS (
        SELECT scope, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low, max(v) + margin AS high
        FROM ages GROUP BY scope
    ),
    bins AS (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM ranges)
    SELECT scope, bin, low + (high - low) * (bin - 1) / 50 AS lower_edge, low + (high - low) * bin / 50 AS upper_edge,
           count(*) FILTER (
               (v - low) * 50 >= (high - low) * (bin - 1) AND ((v - low) * 50 < (high - low) * bin OR bin = 50)
           ) AS row_count
    FROM bins JOIN ages USING (scope)
    GROUP BY scope, bin, low, high"""


def density_sql(scoped_ages_sql: str) -> str:
    return f"""
    WITH ages AS ({scoped_ages_sql}),
    curves AS (
        SELECT scope, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM ages GROUP BY scope HAVING low < high
    ),
    points AS (
        SELECT *, low + (high - low) * (point - 1) / 199 AS x
        FROM (SELECT *, unnest(range(1, 201))::INTEGER AS point FROM curves)
    )
    SELECT scope, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN ages USING (scope)
    GROUP BY ALL"""


AGE_HISTOGRAM = histogram_sql(SCOPED_AGES)

AGE_DENSITY = density_sql(SCOPED_AGES)

POSITIVE_AGE_SAMPLE = """
    SELECT row_number() OVER (ORDER BY episode_id) AS position, episode_id, release_year_movie, release_year_episode,
           movie_age
    FROM feature_rows
    WHERE movie_age > 0
    QUALIFY position <= 10"""

FEATURE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(v) AS null_count, count(*) FILTER (v < 0) AS negative_count,
           count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v > 0) AS positive_count, {SUMMARY_STATS}
    FROM (SELECT {column} AS v FROM feature_rows)""" for column in NUMERIC_FEATURES)

AGE_BY_TITLE = f"""
    SELECT title, count(*) AS episode_count, {ZERO_PERCENT}, {SUMMARY_STATS}
    FROM (
        SELECT title, coalesce(greatest(e.release_year::DOUBLE - m.release_year, 0), 0) AS v
        FROM episodes e JOIN movies m USING (movie_id)
    )
    GROUP BY title"""
