"""Tests comparing byte-level BPE with tiktoken, and cached per-word encoding with whole-text encoding."""

import itertools
import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from reelmill.llm import byte_bpe, tokenizing
from reelmill.llm.tokenizing import WordEncoder, vocabulary_path
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, generate_edge_case_rows
from tests.support import assert_rows_equal, get_executed_plan, create_df

BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    ranks = byte_bpe.read_ranks(spark, vocabulary_path(name))
    rows = generate_edge_case_rows()
    result = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, rows, "ids", "decoded"), ranks),
        ranks,
    )
    encode = brute_force.bpe_encoder(brute_force.ranks(name))
    expected = [
        (doc_id, text, encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "text", "ids", "decoded"), expected)


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_rank_order(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token)
        for size in (2, 3, 4)
        for token in itertools.product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(rng.sample(tokens, 18))
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(300)]
    expected = list(map(brute_force.bpe_encoder(ranks), words))
    assert (
        byte_bpe.apply_bpe_merges([word.encode() for word in words], ranks) == expected
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    """Each merge reveals whether the preceding character was classified as a letter or a digit."""
    ranks = BYTE_RANKS | {
        bytes(pair): 256 + i
        for i, pair in enumerate(itertools.product(range(256), b"a1"))
    }
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x40000, 7))
    texts = [f"{chr(cp)}a {chr(cp)}1" for cp in code_points] + [
        "é" * 200_000 + "\u2003" * 1_000 + "a"
    ]
    expected = list(map(brute_force.bpe_encoder(ranks), texts))
    assert byte_bpe.replay_encoder(ranks)(pa.array(texts)).to_pylist() == expected


def test_merges_very_long_word_without_splitting():
    ranks = BYTE_RANKS | {b"aa": 256, b"aaaa": 257}
    assert byte_bpe.apply_bpe_merges([b"a" * 400_003], ranks) == [
        [257] * 100_000 + [256, ord("a")]
    ]


def test_invalid_token_ids_decode_to_null(spark):
    cases = [
        ([104, 105], b"hi"),
        ([], b""),
        (None, b""),
        ([104, None], None),
        ([-1], None),
        ([256], None),
    ]
    df = create_df(
        spark,
        [(i, ids) for i, (ids, _) in enumerate(cases)],
        "n int, ids array<bigint>",
    )
    assert_rows_equal(
        byte_bpe.decode(df, BYTE_RANKS).drop("ids"),
        [(i, text) for i, (_, text) in enumerate(cases)],
    )


def test_invalid_utf8_encodes_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT string(X'61FF') AS text")
    assert byte_bpe.encode(invalid_df, BYTE_RANKS).first().ids == list("a�".encode())


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        byte_bpe.encode(create_documents_df(spark, []), {b"a": 0})


def test_filter_on_ids_does_not_encode_twice(spark):
    encoded = byte_bpe.encode(
        create_documents_df(spark, [(1, "a")]), BYTE_RANKS
    ).filter("size(ids) > 0")
    assert get_executed_plan(encoded).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"]
)
def test_per_word_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 50)
    if name.endswith(".json"):
        encoder = tokenizing.build_word_encoder(
            Path(vocabulary_path(name)).read_bytes()
        )
        reference_encoder = partial(brute_force.token_ids, name)
    else:
        encoder = byte_bpe.replay_encoder(brute_force.ranks())
        reference_encoder = brute_force.bpe_encoder(brute_force.ranks())
    assert encoder._cuts_words
    rng = random.Random(0)
    characters = "   \n\n\t\r\x1c\x85\xa0\u2003\u3000\u0301''sstaaΣé東1.,!~"
    for _ in range(300):
        texts = [
            "".join(rng.choices(characters, k=rng.randrange(30)))
            for _ in range(rng.randrange(40))
        ]
        assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encoder, texts)
        )


def test_ids_unchanged_with_full_cache_or_cross_word_tokenizer(monkeypatch):
    def encode_bytes(strings):
        return [list(string.encode()) for string in strings]

    def encode_whole_text(strings):
        return [[len(string)] if string else [] for string in strings]

    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 10)
    texts = ["one two", "", "two three one"]
    for encode in (encode_bytes, encode_whole_text):
        encoder = WordEncoder(encode)
        assert [encoder(pa.array(texts)).to_pylist() for _ in range(2)] == [
            encode(texts)
        ] * 2
