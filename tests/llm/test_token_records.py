"""Tests for binary token records: round trips, on-disk format, shuffled reads and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from reelmill.llm import token_records
from reelmill.llm.token_records import (
    fetch_records,
    read_index,
    read_records,
    write_records,
)
from reelmill.llm.tokenizing import vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, generate_edge_case_rows
from tests.support import assert_rows_equal, collect_tuples

VOCABULARY_FILE = "word_bpe_49k.json"


def write(docs, folder):
    return write_records(docs, vocabulary_path(VOCABULARY_FILE), 2, str(folder))


def masked_crc(data):
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15) + (crc << 17) % 2**32 + 0xA282EAD8) % 2**32)


def scan_files(folder):
    """Yield (doc_id, token_ids) by reading the record files sequentially, without the index."""
    data = b"".join(
        path.read_bytes() for path in sorted((folder / "records").iterdir())
    )
    while data:
        [length] = struct.unpack_from("<Q", data)
        payload = data[12 : 12 + length]
        assert (data[8:12], data[12 + length : 16 + length]) == (
            masked_crc(data[:8]),
            masked_crc(payload),
        )
        width, has_doc_id, doc_id = struct.unpack_from("<BBq", payload)
        yield doc_id if has_doc_id else None, np.frombuffer(
            payload[10:], f"<u{width}"
        ).tolist()
        data = data[16 + length :]


def test_records_are_sorted_by_doc_id_and_support_random_access(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(token_records, "READ_BYTES", 2_000)
    rows = generate_edge_case_rows()
    folder = tmp_path / "tokens 100%"
    write(create_documents_df(spark, rows, "start", "file", "origin", "ids"), folder)

    scanned = list(scan_files(folder))
    assert len(list((folder / "records").iterdir())) > 1
    assert [doc_id for doc_id, _ in scanned] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    encoded = [
        (doc_id, [*brute_force.token_ids(VOCABULARY_FILE, text), 2])
        for doc_id, text in rows
    ]
    assert sorted(scanned, key=repr) == sorted(encoded, key=repr)

    starts = accumulate((len(ids) for _, ids in scanned), initial=0)
    expected = [
        (doc_id, start, brute_force.pack_token_ids(ids))
        for (doc_id, ids), start in zip(scanned, starts)
    ]
    assert_rows_equal(read_records(spark, str(folder)), expected)
    shuffled = collect_tuples(read_records(spark, str(folder), shuffle_seed=1))
    assert_rows_equal(shuffled, expected)
    assert (
        expected
        != shuffled
        == collect_tuples(read_records(spark, str(folder), shuffle_seed=1))
    )
    fetched = fetch_records(
        read_index(spark, str(folder)).filter("doc_id = 20"), str(folder)
    )
    assert collect_tuples(fetched) == [record for record in expected if record[0] == 20]


def test_detects_every_bit_flip_and_truncation():
    record = token_records.frame_record(
        token_records.serialize(5, np.array([1, 70_000]))
    )
    doc_id, ids = token_records.deserialize(token_records.unframe_record(record))
    assert (doc_id, ids.tolist()) == (5, [1, 70_000])
    # Simulate corruption.
    record_bits = int.from_bytes(record, "big")
    flipped = [
        (record_bits ^ 1 << bit).to_bytes(len(record), "big")
        for bit in range(8 * len(record))
    ]
    for corrupted in [*flipped, *(record[:size] for size in range(len(record)))]:
        with pytest.raises(ValueError):
            token_records.unframe_record(corrupted)


def test_rejects_existing_output_and_corrupted_files(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "some words")])
    write(docs, tmp_path / "out")
    with pytest.raises(FileExistsError):
        write(docs, tmp_path / "out")
    [file] = (tmp_path / "out/records").iterdir()
    # Simulate corruption.
    file.write_bytes(file.read_bytes()[:-5] + b"\xff" * 5)
    with pytest.raises(Exception, match="checksum"):
        read_records(spark, f"{tmp_path}/out").collect()


def test_skewed_doc_id_is_written_by_multiple_tasks(spark, tmp_path, as_if_large):
    index = write(
        spark.range(200, numPartitions=4).selectExpr(
            "id DIV 200 AS doc_id", "'a' AS text"
        ),
        tmp_path / "out",
    )
    assert index.select("file").distinct().count() == 4
    assert sorted(row.start for row in index.collect()) == list(range(0, 400, 2))
