"""Tests for the named corpus queries and the pipeline on sample, empty and edge-case tables."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.folders import materialize
from reelmill.llm import queries, queries_sql
from reelmill.llm.corpus import read_table
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, generate_prose, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_input_rows,
    simulate_shuffle_loss,
    collect_tuples,
)

TABLES = ("documents", "labels", "pages", "conversations")


def chat_digests(spark, folder):
    return queries.compute_chat_digests(read_table(spark, folder, "conversations"))


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_input_rows(tiny_tables, "documents")
        )
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, tiny_tables):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{tiny_tables}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.url_verdicts, chat_digests]
)
def test_query_matches_reference_sql(spark, small_tables, query):
    assert_matches_sql(
        query(spark, small_tables),
        small_tables,
        getattr(queries_sql, query.__name__.upper()),
        TABLES,
    )


def test_bpe_round_trip(spark, tiny_tables, texts):
    encode = brute_force.bpe_encoder(brute_force.ranks())
    digest = brute_force.sha256
    ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            digest(" ".join(map(str, ids[doc_id]))),
            digest(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, tiny_tables), expected)


def test_packed_pieces(spark, tiny_tables, texts):
    ids = {
        doc_id: [*brute_force.token_ids("byte_bpe_50k.json", text), 0]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, tiny_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == brute_force.ids_crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 1024


def test_quality_verdicts(spark, tiny_tables, texts):
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.quality_verdicts(spark, tiny_tables).drop("kept", "content_share"),
        expected,
    )


def test_personal_data(spark, tiny_tables, texts):
    actual = queries.personal_data(spark, tiny_tables).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = brute_force.base_spans(texts[row.doc_id])
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(kind for kind, _, _ in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in brute_force.PII_PATTERNS),
            brute_force.sha256(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_token_record_round_trip(spark, tiny_tables, texts):
    ids = [
        [*brute_force.token_ids("word_bpe_49k.json", text), 2]
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(brute_force.ids_crc32, ids),
    )
    assert_rows_equal(
        queries.token_record_round_trip(spark, tiny_tables), list(expected)
    )


def test_near_copies(spark, tiny_tables, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.near_duplicate_components(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
    assert_rows_equal(queries.near_copies(spark, tiny_tables), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        chat_digests,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.exact_copies,
        queries.personal_data,
        queries.token_record_round_trip,
        queries.language_predictions,
        queries.near_copies,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.exact_copies, queries.url_verdicts]
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, tiny_tables, as_if_large, settings, query
):
    settings("spark.sql.adaptive.enabled", "false")
    result = query(spark, tiny_tables)
    expected = Counter(result.collect())
    simulate_shuffle_loss(spark)
    assert Counter(result.collect()) == expected


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    duplicate_text, near_duplicate_text, pii_prefix, clean_text = (
        generate_prose(rng, 400) for _ in range(4)
    )
    # The email address is synthetic.
    texts = [
        None,
        "12 34",
        duplicate_text,
        duplicate_text,
        near_duplicate_text,
        near_duplicate_text.upper(),
        f"{pii_prefix} kim@example.com",
        clean_text,
    ]
    rows = [
        (doc_id, text, "ka" if doc_id % 2 else None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[-1]], f"{DOCS_SCHEMA}, lang string, n_chars int"),
        "score",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    doc_ids_by_stage, stage_df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)))
        assert stage_df.dtypes == docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in stage_df.collect()))
    assert doc_ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 7],
        [3, 4, 5, 6, 7],
        [3, 4, 6, 7],
        [3, 4, 6, 7],
    ]
    expected_texts = {
        3: duplicate_text,
        4: near_duplicate_text,
        6: f"{pii_prefix} [EMAIL]",
        7: clean_text,
    }
    assert_rows_equal(
        stage_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )

    packed = dict.fromkeys(expected_texts, b"")
    for doc_id, _, ids in sorted(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "ids")
        )
    ):
        packed[doc_id] += ids
    for doc_id, text in expected_texts.items():
        assert packed[doc_id] == brute_force.pack_token_ids(
            [*brute_force.token_ids("byte_bpe_50k.json", text), 0]
        )
