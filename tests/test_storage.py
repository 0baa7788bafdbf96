"""Test CSV I/O, table publishing, the shared checkpoint directory and database configuration."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from reelmill import cli, folders, schemas
from reelmill.queries import preparation
from reelmill.session import run_concurrently
from reelmill.sources import database as databases
from reelmill.sources.csv_files import read_csv, write_csv
from reelmill.sources.database import Database, embedded_database
from reelmill.sources.deliveries import parse_delivery_records
from reelmill.sources.strict_csv import MalformedCsv, read_strict_csv
from reelmill.sources.tables import TableSet
from tests.support import (
    assert_rows_equal,
    column,
    read_csv_rows,
    create_df,
    collect_tuples,
)

# Synthetic strings covering every short combination of characters that CSV parsers often mishandle.
CHARACTERS = [
    "a",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    " ",
    "\0",
    "#",
    "\ufeff",
    "\u2028",
    "\U0001f3ac",
]
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in itertools.product(CHARACTERS, repeat=length)
]
TEXTS += [None, "NA", "null", "1.10", 'long "text", ' * 20_000]
KEY_VALUE_SCHEMA = schemas.struct(k=schemas.BIGINT, v=schemas.STRING)


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_csv_round_trips_text_with_spark_and_standard_reader(
    spark, tmp_path, keep_empty_text
):
    df = create_df(
        spark,
        [(text, n, text) for n, text in enumerate(TEXTS)],
        "first string, n int, last string",
    )
    write_csv(df, str(tmp_path), keep_empty_text)
    expected = [text if keep_empty_text else text or None for text in TEXTS]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), df.schema, keep_empty_text),
        [(t, n, t) for n, t in enumerate(expected)],
    )
    headers, records = read_csv_rows(tmp_path)
    assert headers == {("first", "n", "last")}
    assert_rows_equal(
        records, [(text or "", str(n), text or "") for n, text in enumerate(TEXTS)]
    )


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_strict_reader_splits_single_file_across_tasks(
    spark, tmp_path, settings, at_both_sizes, keep_empty_text
):
    texts = [*TEXTS, 'line,"\r\nk,v\n\n' * 1_000]
    write_csv(
        create_df(spark, list(enumerate(texts)), KEY_VALUE_SCHEMA).coalesce(1),
        str(tmp_path),
        keep_empty_text,
    )
    settings("spark.sql.files.maxPartitionBytes", "10k")
    df = read_strict_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, keep_empty_text)
    assert len(df.inputFiles()) > 2
    assert_rows_equal(
        df,
        [
            (n, text if keep_empty_text else text or None)
            for n, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "content",
    ["", "v,k\n1,1", '1,a"b\n2,c"d', '1,"a\nb"c', "1.0,a", f"{2**63},a", "1,a,b"],
)
def test_strict_reader_rejects_malformed_csv_that_spark_tolerates(
    spark, tmp_path, content
):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(MalformedCsv, match="rows.csv"):
        read_strict_csv(spark, f"{tmp_path}/rows.csv", KEY_VALUE_SCHEMA)


def test_quoted_field_cannot_span_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,"a')
    (tmp_path / "b.csv").write_text('b"')
    with pytest.raises(MalformedCsv, match="a.csv has a stray or unclosed quote"):
        read_strict_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)


def test_strict_reader_handles_bom_crlf_blank_lines_and_repeated_headers(
    spark, tmp_path
):
    (tmp_path / "rows.csv").write_bytes(
        b'\xef\xbb\xbfk,v\r\n1,"a\r\nb"\r\n\r\n"k","v"\r\n"+2",\r\n'
    )
    assert_rows_equal(
        read_strict_csv(spark, f"{tmp_path}/rows.csv", KEY_VALUE_SCHEMA),
        [(1, "a\r\nb"), (2, None)],
    )


@pytest.mark.parametrize("text", ["plain", 'with "quotes", and a comma'])
def test_single_line_records_are_materialized_once(spark, tmp_path, monkeypatch, text):
    write_csv(create_df(spark, [(1, text), (2, None)], KEY_VALUE_SCHEMA), str(tmp_path))
    written_columns = []
    original_write = folders.write_fresh

    def write_spy(df, parent_dir):
        written_columns.append(df.columns)
        return original_write(df, parent_dir)

    monkeypatch.setattr(folders, "write_fresh", write_spy)
    assert_rows_equal(
        read_strict_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA), [(1, text), (2, None)]
    )
    assert written_columns == [["row", "fault"]]


@pytest.mark.parametrize("record", ["1,a", '1,"a\nb"'])
def test_strict_reader_reports_first_malformed_record_across_partitions(
    spark, tmp_path, settings, record
):
    # The malformed records are synthetic.
    (tmp_path / "a.csv").write_text(
        "\n".join([record] * 700 + ["z,first"] + ["a,later"] * 700)
    )
    (tmp_path / "b.csv").write_text("\n".join(["a,later"] * 2_000))
    settings("spark.sql.files.maxPartitionBytes", "2k")
    with pytest.raises(MalformedCsv, match="a.csv has a malformed record: 'z,first'"):
        read_strict_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("record", ["a", "a,1", "a,1,b,", "a, 1,b", "a,1 ,b", "a,+,b"])
def test_unquoted_records_require_exact_field_count_and_valid_integers(
    spark, tmp_path, record
):
    # The malformed records are synthetic.
    (tmp_path / "rows.csv").write_text(f"a,-1,b\n,,\n{record}")
    with pytest.raises(MalformedCsv) as exc_info:
        read_strict_csv(
            spark,
            str(tmp_path),
            schemas.struct(a=schemas.STRING, n=schemas.BIGINT, b=schemas.STRING),
        )
    assert str(exc_info.value).endswith(repr(record))


def test_single_column_null_row_is_not_dropped_as_blank_line(spark, tmp_path):
    df = column(spark, [None], "double")
    write_csv(df, str(tmp_path))
    assert read_csv_rows(tmp_path)[1] == [("",)]
    assert collect_tuples(read_csv(spark, str(tmp_path), df.schema)) == [(None,)]


def test_write_csv_fully_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=5), str(tmp_path))
    write_csv(spark.range(1), str(tmp_path))
    assert read_csv_rows(tmp_path)[1] == [("0",)]


@pytest.mark.parametrize("write", [write_csv, folders.write_parquet])
@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("content", ["v,k\n1,1\n", "k,v\none,a\n", "k,v\n1,a,b\n"])
def test_read_csv_raises_on_invalid_header_or_record(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/rows.csv", KEY_VALUE_SCHEMA).collect()


def test_read_csv_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{tmp_path}/absent.csv", KEY_VALUE_SCHEMA)


def test_parse_delivery_records_handles_many_escaped_quotes(spark):
    lines_df = create_df(
        spark,
        [(1, 1, "movies.csv", '1,"' + 'a""' * 100_000 + '",,')],
        schemas.CSV_LINES,
    )
    assert parse_delivery_records(lines_df).first().title == 'a"' * 100_000


def test_multi_table_writes_are_atomic_and_resolve_columns_by_name(spark, tmp_path):
    def open_tables():
        return TableSet(
            spark, str(tmp_path), {"left": KEY_VALUE_SCHEMA, "right": KEY_VALUE_SCHEMA}
        )

    tables = open_tables()
    df = create_df(spark, [("a", "ignored", 1)], "v string, other string, k int")
    assert (
        tables.read("left").isEmpty() and tables.read("left").schema == KEY_VALUE_SCHEMA
    )
    with tables.publishing():
        tables.append("left", df)
        assert open_tables().read("left").isEmpty()
        tables.append("right", df)
    snapshot_df = open_tables().read("left")

    with pytest.raises(InterruptedError), tables.publishing():
        tables.recreate("left")
        tables.append("right", df)
        raise InterruptedError
    for table_set in (tables, open_tables()):
        assert (
            collect_tuples(table_set.read("left"))
            == collect_tuples(table_set.read("right"))
            == [(1, "a")]
        )

    with tables.publishing():
        tables.replace("left", tables.read("left").selectExpr("k + 1 AS k", "v"))
        tables.recreate("right")
    assert (
        collect_tuples(open_tables().read("left")),
        collect_tuples(open_tables().read("right")),
    ) == ([(2, "a")], [])
    assert collect_tuples(snapshot_df) == [(1, "a")]


def test_stale_writer_cannot_overwrite_committed_changes(spark, tmp_path):
    first_writer, second_writer = (
        TableSet(spark, str(tmp_path), {"rows": KEY_VALUE_SCHEMA}) for _ in range(2)
    )
    with first_writer.publishing():
        first_writer.append("rows", create_df(spark, [(1, "first")], KEY_VALUE_SCHEMA))
    with pytest.raises(FileExistsError), second_writer.publishing():
        second_writer.append(
            "rows", create_df(spark, [(2, "second")], KEY_VALUE_SCHEMA)
        )
    assert collect_tuples(second_writer.read("rows")) == [(1, "first")]


def test_writer_reclaims_only_its_own_superseded_parts(spark, tmp_path):
    def overwrite_table(tables, key):
        with tables.publishing():
            tables.replace("rows", create_df(spark, [(key, "a")], KEY_VALUE_SCHEMA))
        return tmp_path / tables.parts["rows"][0]

    previous_run_part = overwrite_table(
        TableSet(spark, str(tmp_path), {"rows": KEY_VALUE_SCHEMA}), -1
    )
    (tmp_path / "rows/notes.txt").write_text("keep")
    tables = TableSet(spark, str(tmp_path), {"rows": KEY_VALUE_SCHEMA})
    parts = [overwrite_table(tables, key) for key in range(10)]
    tables.reclaim(keep_versions=2)
    assert set((tmp_path / "rows").iterdir()) == {
        previous_run_part,
        tmp_path / "rows/notes.txt",
        *parts[-2:],
    }
    assert collect_tuples(tables.read("rows")) == [(9, "a")]
    assert collect_tuples(cli.superseded_command(spark, str(tmp_path))) == [
        (str(previous_run_part),)
    ]


def test_release_materialized_deletes_only_intermediate_results(spark, tmp_path):
    output_df = folders.write_parquet(spark.range(3), str(tmp_path))
    intermediate_df = folders.materialize(spark.range(3))
    for df in (output_df, intermediate_df):
        folders.release_materialized(df)
    assert [
        folders.exists(spark, df.inputFiles()[0]) for df in (output_df, intermediate_df)
    ] == [True, False]


def list_work_folders(spark):
    return set(
        Path(folders.get_checkpoint_dir(spark).removeprefix("file:")).glob(
            "reelmill/work/*"
        )
    )


def test_failed_job_cleans_up_only_its_own_intermediate_results(spark, tmp_path):
    def create_intermediate():
        return folders.materialize(spark.range(3))

    existing_df = create_intermediate()
    with pytest.raises(
        InterruptedError
    ), folders.freeing_intermediates(), ThreadPoolExecutor() as pool:
        other_dfs = [
            existing_df,
            pool.submit(create_intermediate).result(),
            folders.write_fresh(existing_df, str(tmp_path))[0],
        ]
        job_dfs = [
            *run_concurrently(spark, create_intermediate, create_intermediate),
            folders.materialize_result(create_intermediate),
        ]
        assert job_dfs[-1].count() == 3
        raise InterruptedError
    assert all(folders.exists(spark, df.inputFiles()[0]) for df in other_dfs)
    assert not any(folders.exists(spark, df.inputFiles()[0]) for df in job_dfs)


@pytest.mark.parametrize(
    ("job", "behind_result"),
    [
        (preparation.prepare_features, 0),
    ],
)
def test_job_cleans_up_unreferenced_intermediate_results(
    spark, tiny_tables, job, behind_result
):
    folders.get_checkpoint_dir(spark)
    initial_folders = list_work_folders(spark)
    assert collect_tuples(job(spark, tiny_tables))
    assert len(list_work_folders(spark) - initial_folders) == behind_result


def test_find_last_file_orders_by_name_and_ignores_temp_files(spark, tmp_path):
    assert folders.find_last_file(spark, f"{tmp_path}/absent", "*.json") is None
    for name in ("07.json", "31.json", "12.json", "32.json.1a2b.draft", "02.json"):
        (tmp_path / name).write_text(name)
    assert (
        folders.read_file(spark, folders.find_last_file(spark, str(tmp_path), "*.json"))
        == b"31.json"
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = folders.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in folders.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(cluster_session)
    with pytest.raises(ValueError, match="jdbc.url"), embedded_database(
        cluster_session
    ):
        pass


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def movies(spark, movie_ids):
    return create_df(
        spark,
        [(movie_id, f"Title {movie_id}", None, None) for movie_id in movie_ids],
        schemas.MOVIES,
    )


def test_database_is_configured_from_session(spark, settings):
    assert Database.from_session(spark) is None
    # The URL and user are placeholders; no connection is opened.
    for name, value in {
        "url": "jdbc:postgresql://db.invalid/films",
        "user": "someone",
        "connections": "3",
    }.items():
        settings(databases.SETTINGS_PREFIX + name, value)
    db = Database.from_session(spark)
    assert (db.properties, db.connections, db.text_type) == (
        {"user": "someone"},
        3,
        "TEXT",
    )
