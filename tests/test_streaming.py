"""Streaming jobs produce the same results regardless of batching, input order, restarts and replays."""

import os
import random
import shutil
import time
from datetime import datetime

import pytest

from reelmill.operators.pruning import near_keys
from reelmill.queries import streams, streams_sql
from reelmill.sources.tables import TableSet
from reelmill.streaming import from_folder, jobs, sinks
from reelmill.streaming.from_folder import FolderStreams
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    read_input_rows,
    count_scanned_rows,
    run_duckdb,
    write_input,
)

# Streaming source tables for each job. All other inputs are static.
STREAMING_INPUTS = {
    "parse_listing": ["listing_lines"],
    "year_counts": ["movies", "episodes"],
    "episodes_per_title": ["episodes"],
    "dedupe_episodes": ["staged_episodes"],
    "upsert_movies": ["staged_movies"],
    "link_episodes": ["staged_movies", "staged_episodes"],
    "daily_violations": ["staged_episodes"],
    "score": ["feature_rows"],
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "_checkpoint/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_output_is_invariant_to_batching_order_file_age_restart_and_replay(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sinks, "MAX_PARTS", 3)
    ignore_streaming_inputs = shutil.ignore_patterns(
        *(f"{table}.parquet" for table in STREAMING_INPUTS[name])
    )
    shutil.copytree(odd_tables, tmp_path / "in", ignore=ignore_streaming_inputs)

    def write_and_process(chunk_index):
        for table in STREAMING_INPUTS[name]:
            rows = [tuple(row.values()) for row in read_input_rows(odd_tables, table)]
            random.Random(4).shuffle(rows)
            write_input(
                tmp_path / "in",
                table,
                rows[chunk_index::2],
                files=3,
                prefix=f"wave{chunk_index}",
            )
        for late_file in tmp_path.glob("in/*/wave1-*"):
            os.utime(late_file, (time.time() - 30 * 86_400,) * 2)
        builder = FolderStreams(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1
        )
        return getattr(builder, name)().catch_up()

    assert not write_and_process(0).isEmpty()
    delete_last_commit(tmp_path / "out")
    result_df = write_and_process(1)

    if name == "score":
        expected = streams.stream_score(spark, odd_tables).toArrow()
    else:
        expected = run_duckdb(
            odd_tables, getattr(streams_sql, f"STREAM_{name.upper()}")
        )
    assert_rows_equal(result_df.select(*expected.column_names), expected)
    assert all(
        len(parts) <= 3
        for parts in TableSet(spark, f"{tmp_path}/out", {}).parts.values()
    )


def test_small_updates_merge_without_shuffling_base_table(spark, tmp_path, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    base_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "1L AS count")
    table = sinks.MergedTable.of_counts("counts", base_df.schema)
    table_set = TableSet(spark, str(tmp_path), {table.name: table.schema})
    table.merge(table_set, base_df)
    for _ in range(2):
        table.merge(
            table_set, create_df(spark, [(None, 1), (7, 2), (-1, 3)], base_df.schema)
        )

    assert "BroadcastHashJoin" in get_executed_plan(table.read(table_set))
    assert_rows_equal(
        table.read(table_set).filter("count != 1"), [(None, 3), (7, 5), (-1, 6)]
    )
    assert table.read(table_set).count() == 50_001

    large_part = table_set.parts[table.name][0]
    table_set.compact(table.name, table.fold)
    assert (
        len(table_set.parts[table.name]) == 2
        and table_set.parts[table.name][0] == large_part
    )


def test_unmatched_episodes_are_linked_to_late_arriving_movies(spark, tmp_path):
    def write_and_process(batch_prefix, movies, episodes):
        write_input(
            tmp_path,
            "staged_movies",
            [(*row, None, datetime(2025, 3, 1)) for row in movies],
            prefix=batch_prefix,
        )
        write_input(
            tmp_path,
            "staged_episodes",
            [(*row, datetime(2025, 3, 1)) for row in episodes],
            prefix=batch_prefix,
        )
        links_df = (
            FolderStreams(spark, str(tmp_path), f"{tmp_path}/out")
            .link_episodes()
            .catch_up()
        )
        return links_df.select("linked", "title", "movie_age")

    assert_rows_equal(
        write_and_process("a", [], [(1, 1, 7, None, None, 2005)]), [(False, None, 0)]
    )
    assert_rows_equal(write_and_process("b", [], []), [(False, None, 0)])
    assert_rows_equal(
        write_and_process("c", [(5, 7, "Second", 2001)], []), [(True, "Second", 4)]
    )
    assert_rows_equal(
        write_and_process("d", [(2, 7, "First", 2000), (9, 7, "Third", 2002)], []),
        [(True, "First", 5)],
    )


def test_year_counts_limits_state_partitions_and_preserves_session_config(
    spark, tiny_tables, tmp_path
):
    original_conf = spark.conf.getAll
    FolderStreams(spark, tiny_tables, str(tmp_path)).year_counts().catch_up()
    assert (
        len(list((tmp_path / "_checkpoint/state/0").glob("[0-9]*")))
        == from_folder.YEAR_STATE_PARTITIONS
    )
    assert spark.conf.getAll == original_conf


def test_running_query_updates_output_as_rows_arrive(spark, tmp_path):
    write_input(tmp_path, "movies", [(1, "Harbor", 2001, None)])
    write_input(tmp_path, "episodes", [])
    job = FolderStreams(spark, str(tmp_path), f"{tmp_path}/out").episodes_per_title()
    query = job.keep_running("100 milliseconds")
    try:
        for count in (1, 2):
            # Spark ignores underscore-prefixed files, so writing and then renaming prevents partial reads.
            write_input(
                tmp_path, "episodes", [(count, 1, None, None, None)], prefix="_draft"
            )
            temp_file = tmp_path / "episodes.parquet/_draft-0.parquet"
            temp_file.rename(temp_file.with_name(f"arrived-{count}.parquet"))
            query.processAllAvailable()
            assert_rows_equal(job.result(), [("Harbor", count)])
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name", ["episodes_per_title", "link_episodes", "daily_violations"]
)
def test_small_batch_prunes_scans_of_large_tables(
    spark, tmp_path, settings, monkeypatch, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", "10k")
    settings("parquet.page.row.count.limit", "100")
    num_rows = 30_000
    timestamp = datetime(2025, 3, 1)
    pruned_dfs = []

    def write_and_process(batch_prefix, movie_ids, episodes):
        write_input(
            tmp_path,
            "staged_movies",
            [(n, n, f"T{n}", 2000, None, timestamp) for n in movie_ids],
            prefix=batch_prefix,
        )
        write_input(
            tmp_path,
            "episodes",
            [(n, movie_id, "a", "1", 2001) for n, movie_id in episodes],
            prefix=batch_prefix,
        )
        staged_rows = [
            (n, n, movie_id, "a", "1", 2001, timestamp) for n, movie_id in episodes
        ]
        write_input(tmp_path, "staged_episodes", staged_rows, prefix=batch_prefix)
        return getattr(
            FolderStreams(spark, str(tmp_path), f"{tmp_path}/out"), name
        )().catch_up()

    def prune_spy(*args):
        pruned_dfs.append(near_keys(*args))
        return pruned_dfs[-1]

    write_input(
        tmp_path, "movies", [(n, f"T{n}", 2000, None) for n in range(2 * num_rows)]
    )
    write_and_process(
        "a", range(num_rows), [(n, 2 * n if n % 3 else None) for n in range(num_rows)]
    )
    for module in (jobs, sinks):
        monkeypatch.setattr(module, "near_keys", prune_spy)
    result_df = write_and_process(
        "b",
        [num_rows + 2],
        [(1, 2), (num_rows, 5), (num_rows + 1, num_rows - 1), (num_rows + 2, None)],
    )

    assert pruned_dfs and all(
        0 < count_scanned_rows(df) < num_rows / 10 for df in pruned_dfs
    )
    expected = run_duckdb(tmp_path, getattr(streams_sql, f"STREAM_{name.upper()}"))
    assert_rows_equal(result_df.select(*expected.column_names), expected)
