"""Streaming job definitions. Each takes streaming DataFrames and an output directory and returns a ``StreamJob``.

No job uses a watermark: late rows are never dropped, and results do not depend on batch boundaries or arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from reelmill import schemas
from reelmill.functions.episodes import age_at_airing
from reelmill.learning.network import Network
from reelmill.learning.scoring import score
from reelmill.operators.joins import lookup_join
from reelmill.operators.pruning import near_keys
from reelmill.operators.stacking import union_with_labels
from reelmill.plans.parse import parse_entries
from reelmill.plans.rules import EPISODE_RULES, MOVIE_RULES
from reelmill.schemas import BIGINT, INT, LABEL, STRING
from reelmill.sources.tables import TableSet
from reelmill.streaming.sinks import (
    MergedTable,
    StreamJob,
    append_to_files,
    merge_into_tables,
)


def parse_lines(lines: DataFrame, output_dir: str) -> StreamJob:
    """Parse listing lines and append one entry per accepted line, identified by its ``line_no``."""
    return append_to_files(parse_entries(lines.select("line_no", "line")), output_dir)


def score_rows(features: DataFrame, network: Network, output_dir: str) -> StreamJob:
    """Score each feature row and append its prediction and absolute error."""
    scored = score(features, network).select("episode_id", LABEL, "prediction")
    return append_to_files(
        scored.withColumn("absolute_error", F.abs(F.col("prediction") - F.col(LABEL))),
        output_dir,
    )


def count_years(movies: DataFrame, episodes: DataFrame, output_dir: str) -> StreamJob:
    """Maintain movie and episode counts per release year. The state store holds one row per year."""
    years = union_with_labels(
        {
            "movie": movies.select("release_year"),
            "episode": episodes.select("release_year"),
        },
        "kind",
    )
    counts = years.groupBy("release_year").agg(
        F.expr("count_if(kind = 'movie') AS movie_count"),
        F.expr("count_if(kind = 'episode') AS episode_count"),
    )
    table = MergedTable.of_counts("year_counts", counts.schema)

    def overwrite_counts(table_set: TableSet, latest_counts: DataFrame) -> None:
        table_set.replace(table.name, latest_counts)

    return merge_into_tables(
        counts, output_dir, [table], overwrite_counts, output_mode="complete"
    )


def count_titles(episodes: DataFrame, movies: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the episode count per title in the static ``movies`` table.

    Each batch is pre-aggregated by movie before the join. A stream-static join would send all rows for a hot key to
    one task and scan all movies in every batch.
    """
    counts_table = MergedTable.of_counts(
        "title_counts", schemas.struct(title=STRING, episode_count=BIGINT)
    )
    movies = movies.select("movie_id", "title")
    titles = MergedTable.of_distinct("titles", movies.schema, "movie_id")

    def apply_batch(table_set: TableSet, batch: DataFrame) -> None:
        episode_counts = batch.groupBy("movie_id").agg(
            F.count("*").alias("episode_count")
        )
        counts_table.merge(
            table_set, episode_counts.join(titles.look_up(table_set, batch), "movie_id")
        )

    return merge_into_tables(
        episodes.select("movie_id"),
        output_dir,
        [counts_table, titles],
        apply_batch,
        fixed={titles.name: movies},
    )


def deduplicate_episodes(staged_episodes: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate by ``episode_id``, keeping the row with the lowest ``row_no`` regardless of arrival order."""
    episodes = staged_episodes.select(*schemas.EPISODES.names, "row_no")
    table = MergedTable.of_first("episodes", episodes.schema, "episode_id", "row_no")
    return merge_into_tables(episodes, output_dir, [table], table.merge)


def upsert_movies(
    staged_movies: DataFrame, movies: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert the latest loadable staged version of each movie into a table initialized from ``movies``.

    Each row stores its ``exported_at`` and ``source_row_no``, so a late-arriving older version cannot overwrite it.
    """
    updates = MOVIE_RULES.loadable(staged_movies).selectExpr(
        *schemas.MOVIES.names, "row_no AS source_row_no", "exported_at"
    )
    version_cols = ("exported_at", "source_row_no")
    table = MergedTable.of_last("movies", updates.schema, "movie_id", *version_cols)
    initial_movies = movies.withColumns(dict.fromkeys(version_cols, F.lit(None)))
    return merge_into_tables(
        updates, output_dir, [table], table.merge, starts_as=initial_movies
    )


def link_episodes(
    staged_movies: DataFrame, staged_episodes: DataFrame, output_dir: str
) -> StreamJob:
    """Left join each staged episode row to the earliest version of its movie, regardless of arrival order.

    A stream-stream join would hold all episodes for a hot key in one task's state, and cannot emit unmatched rows
    without a watermark. Instead, unmatched episodes are written to the output with a null ``movie_row_no``. Rows are
    upserted when their movie, or an earlier version of it, arrives.
    """
    episode_cols = {
        "row_no": BIGINT,
        "episode_id": BIGINT,
        "movie_id": BIGINT,
        "release_year": INT,
    }
    movie_cols = {"movie_row_no": BIGINT, "title": STRING, "release_year_movie": INT}
    streams = {
        "movie": staged_movies.dropna(subset="movie_id").selectExpr(
            "movie_id",
            "row_no AS movie_row_no",
            "title",
            "release_year AS release_year_movie",
        ),
        "episode": staged_episodes.select(*episode_cols),
    }
    movie_schema = streams["movie"].schema
    movies = MergedTable.of_first(
        "movies", movie_schema, "movie_id", "movie_row_no", sorted_by=("movie_id",)
    )
    link_schema = schemas.struct(
        **episode_cols, **movie_cols, linked=schemas.BOOLEAN, movie_age=BIGINT
    )
    sort_cols = (
        "movie_row_no",
        "movie_id",
    )  # Nulls sort first, so unmatched episodes come first.
    links = MergedTable.of_first(
        "links",
        link_schema,
        "row_no",
        ~F.col("linked"),
        "movie_row_no",
        sorted_by=sort_cols,
    )

    def relink_episodes(new_movies: DataFrame, existing_links: DataFrame) -> DataFrame:
        # Row numbers increase over time, so the scan skips nearly all links except the unmatched ones for these movies.
        min_row_no = new_movies.agg(F.min("movie_row_no")).first()[0]
        candidates = existing_links.filter(
            F.isnull("movie_row_no") | (F.col("movie_row_no") > F.lit(min_row_no))
        )
        candidates = near_keys(
            candidates.dropna(subset="movie_id"), new_movies, "movie_id"
        )
        matched = lookup_join(
            candidates.selectExpr(*episode_cols, "movie_row_no AS linked_row_no"),
            new_movies,
            "movie_id",
            "inner",
        )
        return matched.filter(
            "linked_row_no IS NULL OR movie_row_no < linked_row_no"
        ).drop("linked_row_no")

    def apply_batch(table_set: TableSet, batch: DataFrame) -> None:
        new_movies = movies.merge(
            table_set, batch.filter("kind = 'movie'").select("movie_id", *movie_cols)
        )
        episodes = batch.filter("kind = 'episode'").select(*episode_cols)
        changes = lookup_join(episodes, movies.look_up(table_set, episodes), "movie_id")
        if table_set.parts[links.name]:
            changes = changes.unionByName(
                relink_episodes(new_movies, table_set.read(links.name))
            )
        age = age_at_airing(F.col("release_year"), F.col("release_year_movie"))
        links.merge(
            table_set,
            changes.withColumns({"linked": F.isnotnull("movie_row_no"), LABEL: age}),
        )

    return merge_into_tables(
        union_with_labels(streams, "kind"), output_dir, [links, movies], apply_batch
    )


def count_daily_violations(
    staged_episodes: DataFrame, known_movies: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain staged episode row counts and data quality violation counts per UTC export day.

    ``known_movies`` is a static table of every ``movie_id``. Redelivered rows are deduplicated by ``row_no`` against a
    table of already counted rows; a streaming ``dropDuplicates`` would send all duplicates of a row to one task.
    """
    flags = {
        "null_id_rows": F.expr("episode_id IS NULL"),
        "incomplete_rows": F.expr("episode_title IS NULL OR episode_number IS NULL"),
        "too_long_rows": ~EPISODE_RULES.passes_checks(),
    }
    export_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400))) AS export_day"
    )
    flagged = staged_episodes.withColumns(flags).select(
        "row_no", "movie_id", export_day, *flags
    )
    movie_ids = known_movies.selectExpr("movie_id", "true AS known")
    lookup = MergedTable.of_distinct("known_movies", movie_ids.schema, "movie_id")
    processed = MergedTable.of_distinct("counted", flagged.schema, "row_no")
    count_cols = dict.fromkeys(["row_count", *flags, "missing_movie_rows"], BIGINT)
    daily_counts = MergedTable.of_counts(
        "days", schemas.struct(export_day=DateType(), **count_cols)
    )

    def apply_batch(table_set: TableSet, batch: DataFrame) -> None:
        new_rows = batch
        if table_set.parts[processed.name]:
            new_rows = lookup_join(
                batch,
                near_keys(table_set.read(processed.name), batch, "row_no"),
                "row_no",
                "anti",
            )
        grouped = processed.merge(table_set, new_rows).groupBy("export_day", "movie_id")
        counts = grouped.agg(
            F.expr("count(*) AS row_count"),
            *(F.count_if(name).alias(name) for name in flags)
        )
        orphan_count = F.expr(
            "if(movie_id IS NOT NULL AND known IS NULL, row_count, 0)"
        )
        joined = counts.join(lookup.look_up(table_set, batch), "movie_id", "left")
        daily_counts.merge(
            table_set, joined.withColumn("missing_movie_rows", orphan_count)
        )

    return merge_into_tables(
        flagged,
        output_dir,
        [daily_counts, processed, lookup],
        apply_batch,
        fixed={lookup.name: movie_ids},
    )
