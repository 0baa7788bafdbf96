"""Tests for sequence packing: each token is packed once, pieces are contiguous, and placement is first-fit."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmill.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from reelmill.llm.tokenizing import vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_equal

VOCABULARY_FILE = "byte_bpe_50k.json"


def pack(docs, capacity=64, **options):
    return pack_documents(
        docs, vocabulary_path(VOCABULARY_FILE), capacity, end_id=0, **options
    )


@pytest.mark.parametrize("items", [0, 1, 2, 7, 64, 300])
def test_first_fit_decreasing_matches_linear_scan(items):
    lengths = np.random.default_rng(items).integers(1, 21, items)
    bin_loads, expected = [0] * items, {}
    for item in sorted(range(items), key=lambda item: -lengths[item]):
        target_bin = next(
            index for index, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (target_bin, bin_loads[target_bin])
        bin_loads[target_bin] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


def test_packs_each_token_once_into_contiguous_sequences(spark, at_both_sizes):
    rows = generate_edge_case_rows() + [
        (100 + key, f"{key}{' one two three' * 12}") for key in range(300)
    ]
    packed = pack(
        create_documents_df(spark, rows, "ids", "start", "group", "draw", "offset"),
        group_bytes=50_000,
    )
    pieces = packed.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*brute_force.token_ids(VOCABULARY_FILE, text), 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    assert actual == expected

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 64
    padded = [
        (sequence_id, ids + brute_force.pack_token_ids([7] * (64 - len(ids) // 4)))
        for sequence_id, ids in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed, 64, pad_id=7).select("sequence_id", "ids"), padded
    )


def test_packing_has_low_padding_and_is_deterministic_per_seed(spark, settings):
    rng = random.Random(3)
    docs = create_documents_df(
        spark,
        [(doc_id, generate_prose(rng, rng.randint(1, 60))) for doc_id in range(1_500)],
    )
    pieces = pack(docs, group_bytes=150_000).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    assert sum(piece.length for piece in pieces) > 0.98 * 64 * len(
        {piece.sequence_id for piece in pieces}
    )
    settings("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(pack(docs.repartition(2), group_bytes=150_000), pieces)
    assert sorted(pack(docs, group_bytes=150_000, seed=1).collect()) != sorted(pieces)


def test_splits_documents_only_as_needed_to_meet_max_padding(spark):
    docs = create_documents_df(spark, [(doc_id, " word" * 39) for doc_id in range(160)])
    unsplit_pieces, unpadded_pieces = (
        pack(docs, max_padding=ratio).collect() for ratio in (0.5, 0.0)
    )
    assert (
        len(unsplit_pieces)
        == len({piece.sequence_id for piece in unsplit_pieces})
        == 160
    )
    assert len({piece.sequence_id for piece in unpadded_pieces}) == 160 * 40 / 64


def test_duplicate_rows_are_distributed_across_groups(spark, as_if_large):
    duplicates = spark.range(400, numPartitions=8).selectExpr(
        "id DIV 400 AS doc_id", "'the same row' AS text"
    )
    group_sizes = Counter(
        piece.sequence_id >> 32
        for piece in pack(duplicates, group_bytes=1_000).collect()
    )
    assert group_sizes.total() == 400 and max(group_sizes.values()) <= 150
