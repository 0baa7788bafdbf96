"""Tests for the state persisted by load jobs, including rejected, interrupted and repeated runs."""

from collections import Counter
from contextlib import contextmanager

import pytest

from reelmill import schemas
from reelmill.plans import deliveries, increments, load, merge, parse
from reelmill.sources.deliveries import read_delivery_folders
from reelmill.sources.inputs import read_catalog, read_input, read_staged
from reelmill.sources.strict_csv import MalformedCsv
from reelmill.sources.tables import TableSet, open_catalog
from tests.sample_listing import create_lines_df
from tests.support import assert_rows_equal, read_csv_rows, create_df, collect_tuples

MOVIES = [(1, "Harbor", 2001, "2001-????"), (5, "NA", None, None)]
EPISODES = [(1, 1, "Pilot", "1.10", 2001), (7, None, None, None, None)]


def read_catalog_rows(spark, catalog_dir):
    catalog = open_catalog(spark, str(catalog_dir))
    return [
        Counter(collect_tuples(catalog.read(name))) for name in ("movies", "episodes")
    ]


def create_input_dataframes(spark, movies=MOVIES, episodes=EPISODES):
    return create_df(spark, movies, schemas.MOVIES), create_df(
        spark, episodes, schemas.EPISODES
    )


@contextmanager
def stopped_after_writing(table):
    """Interrupt the job in the ``with`` block immediately after it writes files for ``table``."""
    original_append = TableSet.append

    def append_and_interrupt(self, name, *args, **kwargs):
        result = original_append(self, name, *args, **kwargs)
        if name == table:
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableSet, "append", append_and_interrupt)
        yield


@pytest.fixture
def catalog(spark, tmp_path):
    """Load a small catalog and return a callable that reopens it, simulating a job restart."""
    load.replace_catalog(
        open_catalog(spark, str(tmp_path)), *create_input_dataframes(spark)
    )
    return lambda: open_catalog(spark, str(tmp_path))


def test_constraint_violation_raises_and_leaves_catalog_unchanged(
    spark, tmp_path, catalog
):
    invalid_dfs = create_input_dataframes(
        spark,
        [(2, "A", None, None), (2, None, None, None)],
        [(3, 404, None, "12345678901", None)],
    )
    with pytest.raises(load.LoadRefused) as exc_info:
        load.replace_catalog(catalog(), *invalid_dfs)
    assert (exc_info.value.bad_movies, exc_info.value.bad_episodes) == (2, 1)
    assert read_catalog_rows(spark, tmp_path) == [Counter(MOVIES), Counter(EPISODES)]


def test_rejected_csv_load_reports_violated_rules_and_duplicate_ids(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        f"{','.join(schemas.MOVIES.names)}\n1,First,,\n1,Second,,\n2,Third,,"
    )
    (tmp_path / "episodes.csv").write_text(
        f"{','.join(schemas.EPISODES.names)}\n1,404,,,"
    )
    with pytest.raises(load.LoadRefused, match="'id_repeated': 2.*'movie_missing': 1"):
        load.load_csv_files(
            spark,
            f"{tmp_path}/movies.csv",
            f"{tmp_path}/episodes.csv",
            f"{tmp_path}/out",
        )
    assert sorted(
        row[1]
        for row in read_csv_rows(tmp_path / "out/last_refusal/repeated_movies")[1]
    ) == ["First", "Second"]
    assert read_catalog_rows(spark, tmp_path / "out") == [Counter(), Counter()]


@pytest.mark.parametrize("record", ['1,a"b,2001,', '2,"a"b,2001,', '3,ok,2001,"open'])
def test_load_rejects_malformed_csv_quoting(spark, tmp_path, catalog, record):
    (tmp_path / "movies.csv").write_text(
        f"{','.join(schemas.MOVIES.names)}\n{record}\n4,Fourth,,\n5,Fifth,,\n"
    )
    (tmp_path / "episodes.csv").write_text(",".join(schemas.EPISODES.names))
    with pytest.raises(MalformedCsv, match=record):
        load.load_csv_files(
            spark, f"{tmp_path}/movies.csv", f"{tmp_path}/episodes.csv", str(tmp_path)
        )
    assert read_catalog_rows(spark, tmp_path) == [Counter(MOVIES), Counter(EPISODES)]


def test_delivery_merge_is_atomic_and_retry_produces_valid_catalog(
    spark, tmp_path, catalog, odd_tables
):
    lines_df = read_input(spark, odd_tables, "csv_lines")
    with stopped_after_writing("episodes"):
        merge.merge_deliveries(lines_df, str(tmp_path))
    assert read_catalog_rows(spark, tmp_path) == [Counter(MOVIES), Counter(EPISODES)]
    merged_df = merge.merge_deliveries(lines_df, str(tmp_path))
    assert (
        sum(row_counts.total() for row_counts in read_catalog_rows(spark, tmp_path))
        == merged_df.count()
        > 0
    )
    violations_df = load.count_violations_by_rule(
        catalog().read("movies"), catalog().read("episodes")
    )
    assert violations_df.filter("violations > 0").isEmpty()
    rejected_ids = {
        int(delivery_id) for delivery_id, _ in read_csv_rows(tmp_path / "refused")[1]
    }
    assert rejected_ids == {
        row.delivery_id
        for row in lines_df.join(merged_df, "delivery_id", "anti").collect()
    }


def test_load_interrupted_between_writes_is_atomic_and_retryable(
    spark, tmp_path, catalog
):
    replacement_dfs = create_input_dataframes(spark, MOVIES[1:], EPISODES[1:])
    with stopped_after_writing("movies"):
        load.replace_catalog(catalog(), *replacement_dfs)
    assert read_catalog_rows(spark, tmp_path) == [Counter(MOVIES), Counter(EPISODES)]
    load.replace_catalog(catalog(), *replacement_dfs)
    assert read_catalog_rows(spark, tmp_path) == [
        Counter(MOVIES[1:]),
        Counter(EPISODES[1:]),
    ]


def test_each_staged_row_is_either_loaded_or_quarantined_unchanged(
    spark, tmp_path, odd_tables
):
    staged_dfs = read_staged(spark, odd_tables)
    for _ in range(2):
        load.load_with_quarantine(*staged_dfs, str(tmp_path))
    tables = load.open_catalog_with_quarantine(spark, str(tmp_path))
    for name, staged_df in zip(("movies", "episodes"), staged_dfs):
        loaded_df = tables.read(name)
        assert_rows_equal(
            staged_df.exceptAll(
                tables.read(f"quarantined_{name}").drop("outcome")
            ).select(*loaded_df.columns),
            loaded_df,
        )
        assert (
            loaded_df.count() + tables.read(f"quarantined_{name}").count()
            == staged_df.count()
        )
    violations_df = load.count_violations_by_rule(
        tables.read("movies"), tables.read("episodes")
    )
    assert violations_df.filter("violations > 0").isEmpty()


def test_appending_staged_rows_is_idempotent(spark, tmp_path, catalog, odd_tables):
    staged_dfs = read_staged(spark, odd_tables)
    with stopped_after_writing("episodes"):
        increments.append_new_rows(catalog(), *staged_dfs)
    appended_dfs = increments.append_new_rows(catalog(), *staged_dfs)
    expected = [
        Counter(existing_rows) + Counter(collect_tuples(df))
        for existing_rows, df in zip((MOVIES, EPISODES), appended_dfs)
    ]
    assert all(df.count() for df in appended_dfs)
    assert all(
        df.isEmpty() for df in increments.append_new_rows(catalog(), *staged_dfs)
    )
    assert read_catalog_rows(spark, tmp_path) == expected


def test_append_listing_is_idempotent_per_listing_name(spark, tmp_path, catalog):
    lines = ['"New" (1999) {Start (#1.1)} 2000']
    lines += [f'"{"x" * 256}" (1999) 1999', '"New" (1999) {Long (#123456.7890)} 2000']
    lines_df = parse.partition_by_line_order(create_lines_df(spark, lines))
    with stopped_after_writing("movies"):
        increments.append_listing(catalog(), lines_df, "monday")
    for name, expected_ids in (
        ("monday", (6, 8)),
        ("tuesday", (7, 9)),
        ("monday", (6, 8)),
    ):
        entries_df = increments.append_listing(catalog(), lines_df, name)
        assert collect_tuples(entries_df) == [
            (expected_ids[0], "New", 1999, "2000", expected_ids[1], "Start", "1.1")
        ]
    assert [
        row_counts.total() for row_counts in read_catalog_rows(spark, tmp_path)
    ] == [4, 4]
    assert sorted(
        record[0] for record in read_csv_rows(tmp_path / "set_aside/monday")[1]
    ) == ["2", "3"]

    with pytest.raises(ValueError):
        increments.append_listing(catalog(), lines_df, "../movies")
    with pytest.raises(ValueError, match="another listing"):
        increments.append_listing(
            catalog(),
            parse.partition_by_line_order(create_lines_df(spark, lines[:1])),
            "monday",
        )
    load.replace_catalog(catalog(), *create_input_dataframes(spark, [], []))
    assert (
        increments.append_listing(catalog(), lines_df, "monday").first().movie_id == 1
    )


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, odd_tables):
    load.store_catalog(
        open_catalog(spark, str(tmp_path)), *read_catalog(spark, odd_tables)
    )
    original_rows = read_catalog_rows(spark, tmp_path)
    staged_df = read_input(spark, odd_tables, "staged_episodes")
    with stopped_after_writing("episodes"):
        increments.upsert_episodes(open_catalog(spark, str(tmp_path)), staged_df)
    assert read_catalog_rows(spark, tmp_path) == original_rows

    increments.upsert_episodes(open_catalog(spark, str(tmp_path)), staged_df)
    merged_rows = read_catalog_rows(spark, tmp_path)
    rerun_df = increments.upsert_episodes(open_catalog(spark, str(tmp_path)), staged_df)
    assert set(collect_tuples(rerun_df.select("change"))) == {("unchanged",)}
    assert read_catalog_rows(spark, tmp_path) == merged_rows != original_rows
    assert merged_rows[0] == original_rows[0]


def test_each_delivery_is_loaded_atomically(spark, tmp_path):
    movie_header, episode_header = (
        ",".join(schema.names) for schema in (schemas.MOVIES, schemas.EPISODES)
    )
    files_by_delivery = {
        1: {
            "movies": f'{movie_header}\r\n1,"A, B",2001,\r\n',
            "episodes": f"{episode_header}\n1,1,NA,1.10,\n2,,,,",
        },
        2: {
            "movies": f"{movie_header}\n1,First,,\n1,Second,,\n2,Third,,",
            "episodes": episode_header,
        },
        3: {"movies": f"{movie_header}\n1,Alone,,"},
        4: {"movies": movie_header, "episodes": episode_header},
    }
    for delivery_id, files in files_by_delivery.items():
        delivery_dir = tmp_path / f"in/delivery_id={delivery_id}"
        delivery_dir.mkdir(parents=True)
        for name, text in files.items():
            (delivery_dir / f"{name}.csv").write_bytes(text.encode())

    for _ in range(2):
        result_df = deliveries.load_deliveries(
            read_delivery_folders(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        )

    expected_rejections = [(2, "duplicate_key", 0, 0, 0), (3, "missing_file", 0, 0, 0)]
    assert_rows_equal(
        result_df,
        [(1, "loaded", 1, 2, 1), *expected_rejections, (4, "loaded", 0, 0, 0)],
    )
    tables = deliveries.open_deliveries(spark, f"{tmp_path}/out")
    assert_rows_equal(tables.read("movies"), [(1, 1, "A, B", 2001, None)])
    assert_rows_equal(
        tables.read("episodes"),
        [(1, 1, 1, "NA", "1.10", None), (1, 2, None, None, None, None)],
    )
    duplicates_df = spark.read.csv(f"{tmp_path}/out/repeated_ids", header=True)
    assert_rows_equal(
        duplicates_df.select("delivery_id", "title"), [("2", "First"), ("2", "Second")]
    )
    finding_counts = Counter(
        record[0] for record in read_csv_rows(tmp_path / "out/verification")[1]
    )
    assert finding_counts == {
        "movie_count": 1,
        "episode_count": 1,
        "movie_sample": 1,
        "episode_sample": 2,
        "orphan_key": 1,
    }
