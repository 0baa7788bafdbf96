"""Tests for decoding and parsing listings. All listing data, including the corrupt bytes, is synthetic."""

import itertools
import random
import time

import pytest

from reelmill import schemas
from reelmill.functions import charset
from reelmill.functions import listing as grammar
from reelmill.plans import parse
from reelmill.queries import listing
from reelmill.sources import listing_files
from tests import brute_force
from tests.awkward import generate_listing_file, generate_listing_line
from tests.sample_listing import ENTRIES, LINES, create_lines_df
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    get_executed_plan,
    create_df,
    read_input_rows,
    collect_tuples,
)


def get_numbered_lines(files):
    return [
        (file_id, *line)
        for file_id, content in files
        for line in enumerate(brute_force.decode_lines(content), 1)
    ]


def read_listing_files(input_dir):
    return sorted(
        (row["file_id"], row["content"])
        for row in read_input_rows(input_dir, "listing_files")
    )


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["whole files", "cut files"])
def whole_or_cut(request, monkeypatch):
    if request.param == "cut files":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(listing_files, "LARGE_FILE_BYTES", 2)
        monkeypatch.setattr(charset, "_USUAL_LINE_BYTES", 2)


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1"])
def test_parse_job_writes_movies_episodes_and_encodings(spark, tmp_path, encoding):
    (tmp_path / "titles.list").write_bytes("\n".join(LINES).encode(encoding))
    for _ in range(2):
        entries_df = parse.parse_listing_folder(
            spark, f"{tmp_path}/titles.list", f"{tmp_path}/out"
        )
        assert_rows_equal(entries_df, ENTRIES)
    headers, movies = read_csv_rows(tmp_path / "out/movies")
    assert headers == {tuple(schemas.MOVIES.names)}
    assert sorted(movies) == [tuple(map(str, entry[:4])) for entry in ENTRIES]
    assert sorted(read_csv_rows(tmp_path / "out/episodes")[1])[1] == (
        "2",
        "3",
        'Ebb, "Flow"',
        "1.10",
        "2001",
    )
    assert [report[1] for report in read_csv_rows(tmp_path / "out/encodings")[1]] == [
        encoding
    ]


def test_rejected_lines_are_quarantined_with_reasons(spark, tmp_path):
    parse.quarantine_lines(create_lines_df(spark, LINES), str(tmp_path))
    reasons = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/rejected_lines").select("line_no", "reason")
        )
    )
    assert reasons == {
        8: "trailing_year",
        9: "trailing_year",
        10: "trailing_year",
        11: "other",
        12: "unquoted",
    }


@pytest.mark.parametrize("long_line_bytes", [0, grammar._LONG_LINE_BYTES])
def test_fields_extracted_from_line_suffix_match_regex_groups(
    spark, monkeypatch, long_line_bytes
):
    monkeypatch.setattr(grammar, "_LONG_LINE_BYTES", long_line_bytes)
    rng = random.Random(1)
    tokens = [
        '"',
        " ",
        "\t",
        "\u3000",
        "(2001)",
        "{",
        "}",
        "(#1.2)",
        " (#3.45)",
        "é",
        "1999",
        "-????",
        '" (1987) {',
        ")",
    ]

    def generate_noise():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    lines = [
        f'{generate_noise()[:1]}"{generate_noise()}" (2001) {{{generate_noise()}}} 2002{generate_noise()[:5]}'
        for _ in range(20_000)
    ]
    lines += [f'"{generate_noise()}" (2001)\xa02002-????' for _ in range(2_000)]
    lines += [f'"{"long " * 50_000}" (2001) {{{"name " * 50_000}(#1.2)}} 2002']
    lines += [generate_listing_line(rng) for _ in range(10_000)]
    expected = [
        (line_no, *fields)
        for line_no, line in enumerate(lines, 1)
        if (fields := brute_force.parse_entry_fields(line))
    ]
    assert len(expected) > 3_000
    assert_rows_equal(
        parse.parse_entries(create_lines_df(spark, lines).drop("feed")), expected
    )


def test_missing_line_endings_do_not_stall_parsing(spark):
    concatenated, padding = (
        '"Harbor" (2001) {Pilot (#1.1)} 2001' * 20_000,
        " " * 200_000,
    )
    lines = [
        concatenated + "cut",
        concatenated + '"Last" (1999) 1999',
        f'"Gap" (2001) {{a{padding}b (#1.2)}} 2002',
    ]
    start_time = time.monotonic()
    parsed_rows = collect_tuples(
        parse.parse_entries(create_lines_df(spark, lines)).select(
            "line_no", "title", "episode_title"
        )
    )
    assert time.monotonic() - start_time < 30
    assert sorted(parsed_rows) == [
        (2, concatenated[1:] + '"Last', None),
        (3, "Gap", f"a{padding}b"),
    ]


def test_drop_noise_lines_matches_python_strip_and_is_idempotent(spark):
    lines = [
        f"{chr(code_point)}x{chr(code_point)}"
        for code_point in [*range(0x3100), 0xFEFF]
        if chr(code_point) not in "=-"
    ]
    filtered_df = parse.drop_noise_lines(create_lines_df(spark, lines))
    assert_rows_equal(
        filtered_df.select("line_no", "line"),
        [(line_no, line.strip()) for line_no, line in enumerate(lines, 1)],
    )
    assert_rows_equal(parse.drop_noise_lines(filtered_df), filtered_df)


def test_decoding_matches_python_for_short_byte_sequences(spark, whole_or_cut):
    alphabet = [
        b"a",
        b"\n",
        b"\r",
        b"\xc3",
        b"\xa9",
        b"\xed",
        b"\xf0",
        b"\x85",
        b"\xef\xbb\xbf",
    ]
    contents = [
        b"".join(parts)
        for size in range(5)
        for parts in itertools.product(alphabet, repeat=size)
    ]
    files_df = create_df(
        spark,
        [(file_id, "", content) for file_id, content in enumerate(contents)],
        schemas.LISTING_FILES,
    )
    expected = get_numbered_lines(enumerate(contents))
    assert_rows_equal(listing_files.decode_numbered_lines(files_df), expected)


def test_scan_text_lines(spark, tables, whole_or_cut):
    expected = get_numbered_lines(read_listing_files(tables))
    assert_rows_equal(listing.scan_text_lines(spark, tables), expected)


def test_encoding_profile(spark, tables, whole_or_cut):
    expected = [
        (file_id, *brute_force.charset_report(content))
        for file_id, content in read_listing_files(tables)
    ]
    assert {row[1] for row in expected} == {"ascii", "utf-8", "iso-8859-1"}
    assert_rows_equal(listing.encoding_profile(spark, tables), expected)


def test_parse_listing(spark, tables, whole_or_cut):
    expected = brute_force.parse_numbered_entries(
        [content for _, content in read_listing_files(tables)]
    )
    assert_rows_equal(listing.parse_listing(spark, tables), expected)


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_parse_listing_folder_is_independent_of_split_size(
    spark, tmp_path, settings, monkeypatch, at_both_sizes, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(
        listing_files, "WHOLE_FILE_BYTES", 2 if split_bytes == "700" else 10**6
    )
    rng = random.Random(3)
    contents = [generate_listing_file(rng) for _ in range(40)] + [
        brute_force.UTF8_BOM + b'"Caf\xe9" (2001) 2001',
        brute_force.UTF8_BOM,
    ]
    (tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / f"in/{index:02} café 100%.list").write_bytes(content)

    entries_df = parse.parse_listing_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_rows_equal(entries_df, brute_force.parse_numbered_entries(contents))
    reports = map(brute_force.charset_report, contents)
    expected = [(encoding, str(line_count)) for encoding, line_count, *_ in reports]
    assert [
        report[1:3] for report in sorted(read_csv_rows(tmp_path / "out/encodings")[1])
    ] == expected


def test_large_file_with_cr_line_endings_is_split_across_partitions(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    monkeypatch.setattr(listing_files, "WHOLE_FILE_BYTES", 1000)
    (tmp_path / "old.list").write_bytes(b'"Harbor" (2001) 2001\r' * 400)
    lines_df = listing_files.read_listing_folder(spark, str(tmp_path)).lines
    partition_sizes = [
        size
        for _, size in collect_tuples(
            lines_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 60


@pytest.mark.parametrize("name", ["_b.list", ".b.list", "more/_b.list", "_more/b.list"])
def test_file_ignored_by_spark_raises_error_with_its_name(spark, tmp_path, name):
    for allowed_name in ("a.list", "_SUCCESS"):
        (tmp_path / allowed_name).write_text("line")
    assert listing_files.read_listing_folder(spark, str(tmp_path)).lines.count() == 1
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("line")
    with pytest.raises(ValueError, match=name.removesuffix("/b.list")):
        listing_files.read_listing_folder(spark, str(tmp_path))


def test_full_entry_regex_appears_once_in_plan(spark, tiny_tables):
    entries_df = parse.parse_entries(
        spark.read.parquet(f"{tiny_tables}/listing_lines.parquet")
    )
    assert (
        get_executed_plan(entries_df.filter("title != 'x'")).count(grammar._WHOLE_ENTRY)
        == 1
    )
