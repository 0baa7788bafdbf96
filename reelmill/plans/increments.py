"""Incremental updates to a loaded catalog. Every job here is safe to interrupt and rerun."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import materialize
from reelmill.operators.constraints import filter_valid_rows
from reelmill.operators.joins import lookup_join
from reelmill.operators.keys import fingerprint, first_per_key, last_per_key
from reelmill.operators.sizing import will_be_broadcast, materialize_for_join
from reelmill.plans.parse import (
    ENTRY_COLUMNS,
    select_episodes,
    select_movies,
    parse_entries_with_ids,
    parse_entries,
)
from reelmill.plans.rules import EPISODE_RULES, MOVIE_RULES
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.tables import TableSet


def append_new_rows(
    catalog: TableSet, movies: DataFrame, episodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the first staged row for each id not yet in the catalog, if it satisfies the constraints.

    Movies are appended first so that an episode can reference a movie from the same batch. Returns the appended rows.
    """

    def find_new_rows(table_name: str, key: str, staged: DataFrame) -> DataFrame:
        deduplicated = materialize_for_join(
            first_per_key(staged.drop("exported_at").dropna(subset=key), key, "row_no")
        )
        return lookup_join(deduplicated, catalog.read(table_name), key, "anti")

    with catalog.publishing():
        new_movies = catalog.append(
            "movies",
            filter_valid_rows(find_new_rows("movies", "movie_id", movies), MOVIE_RULES),
        )
        candidate_episodes = materialize_for_join(
            find_new_rows("episodes", "episode_id", episodes)
        )
        new_episodes = catalog.append(
            "episodes",
            filter_valid_rows(
                candidate_episodes, EPISODE_RULES, catalog.read("movies")
            ),
        )
    return new_movies, new_episodes


def append_listing(catalog: TableSet, lines: DataFrame, name: str) -> DataFrame:
    """Parse and append a listing to the catalog, continuing both id sequences, and return its stored entries.

    Entries that exceed the length limits go to the CSV folder ``set_aside/<name>``. The catalog records ``name`` until
    the next full reload and never appends the same name twice; reusing a name with different entries raises an error.
    See ``parse_entries_with_ids`` for the format of ``lines``.
    """
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(
            f"a listing's name becomes a folder name, which {name!r} cannot be"
        )
    metadata_key = f"listing {name}"
    content_columns = [
        column for column in ENTRY_COLUMNS if column not in ("movie_id", "episode_id")
    ]
    if metadata_key in catalog.notes:
        if catalog.notes[metadata_key]["fingerprint"] != fingerprint(
            parse_entries(lines).select(*content_columns)
        ):
            raise ValueError(
                f"another listing has already been appended under the name {name!r}"
            )
    else:
        max_movie_id, max_episode_id = run_concurrently(
            catalog.spark,
            lambda: _get_max_id(catalog.read("movies"), "movie_id"),
            lambda: _get_max_id(catalog.read("episodes"), "episode_id"),
        )
        is_valid = MOVIE_RULES.passes_checks() & EPISODE_RULES.passes_checks()
        entries = parse_entries_with_ids(
            lines, max_movie_id, max_episode_id, only=is_valid
        )

        def append_valid_entries() -> list[list[int]]:
            movies = catalog.append("movies", select_movies(entries.filter(is_valid)))
            episodes = catalog.append(
                "episodes", select_episodes(entries.filter(is_valid))
            )
            row_counts = run_concurrently(catalog.spark, movies.count, episodes.count)
            return [
                [max_id + 1, max_id + count]
                for max_id, count in zip((max_movie_id, max_episode_id), row_counts)
            ]

        def write_rejected_entries() -> None:
            write_csv(
                entries.filter(~is_valid).drop("movie_id", "episode_id"),
                f"{catalog.folder}/set_aside/{name}",
            )

        with catalog.publishing():
            id_ranges, content_hash, _ = run_concurrently(
                catalog.spark,
                append_valid_entries,
                lambda: fingerprint(entries.select(*content_columns)),
                write_rejected_entries,
            )
            catalog.notes[metadata_key] = {
                "ids": id_ranges,
                "fingerprint": content_hash,
            }

    movie_id_range, episode_id_range = catalog.notes[metadata_key]["ids"]
    movies = catalog.read("movies").filter(F.col("movie_id").between(*movie_id_range))
    episodes = catalog.read("episodes").filter(
        F.col("episode_id").between(*episode_id_range)
    )
    return movies.join(episodes.drop("release_year"), "movie_id", "left").select(
        *ENTRY_COLUMNS
    )


def _get_max_id(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def upsert_episodes(catalog: TableSet, staged: DataFrame) -> DataFrame:
    """Upsert the latest valid staged row for each id into the episodes table, and return the written table.

    The ``change`` column marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    key, *value_columns = schemas.EPISODES.names
    latest = last_per_key(EPISODE_RULES.loadable(staged), key, "exported_at", "row_no")
    updates = materialize(latest.select(key, F.struct(*value_columns).alias("new")))
    current = catalog.read("episodes").select(
        key, F.struct(*value_columns).alias("old")
    )
    if will_be_broadcast(updates):
        # A full outer join cannot broadcast, and would shuffle the whole table for a few changes.
        inserted = lookup_join(updates, current, key, "anti")
        joined = current.join(updates, key, "left").unionByName(
            inserted, allowMissingColumns=True
        )
    else:
        joined = current.join(updates, key, "full")
    change_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END AS change"
    merged = joined.selectExpr(key, "coalesce(new, old) AS latest", change_expr).select(
        key, "latest.*", "change"
    )
    with catalog.publishing():
        return catalog.replace("episodes", merged, also=("change",))
