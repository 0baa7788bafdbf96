"""Tests for quality filtering: exact counts, CRF math and held-out accuracy. The boilerplate text is synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.corpus import read_table
from reelmill.llm.line_crf import LineCrf, likelihood_gradient, viterbi
from reelmill.llm.quality import PRIOR, fit_line_model, evaluate_quality
from reelmill.llm.text_profile import COUNTS, profile_lines
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def total_score(labels, scores, transitions):
    return np.dot(labels, scores) + sum(
        transitions[int(a), int(b)] for a, b in itertools.pairwise(labels)
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(5)
    rows = generate_edge_case_rows() + [
        (100 + size, " ".join(rng.choices("abcde", k=size)))
        for size in (49, 50, 51, 70, 90, 300)
    ]
    evaluated = evaluate_quality(
        create_documents_df(
            spark, rows, "n_words", "kept", "base_failed", "content_share"
        )
    )
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_rows_equal(evaluated.select("doc_id", *COUNTS, "base_failed"), expected)
    assert evaluated.filter("(base_failed AND kept) IS NOT FALSE").isEmpty()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"a é#\n\n \r\x0b\xa0\x1c", "a b ", "a\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_do_not_leak_across_texts_in_a_batch(texts):
    lines = profile_lines(pa.array(texts))
    actual = [
        tuple(lines.counts[name][lines.text == index].sum() for name in COUNTS)
        for index in range(len(texts))
    ]
    assert actual == [brute_force.quality_counts(text)[:5] for text in texts]


@pytest.mark.parametrize("lines", range(8))
def test_viterbi_matches_exhaustive_search(lines):
    rng = np.random.default_rng(lines)
    for _ in range(20):
        scores, transitions = rng.normal(size=lines).tolist(), rng.normal(size=(2, 2))
        labellings = itertools.product([False, True], repeat=lines)
        best_labels = max(
            labellings, key=lambda labels: total_score(labels, scores, transitions)
        )
        assert viterbi(scores, transitions) == list(best_labels)
    assert viterbi([0.0] * lines, np.zeros((2, 2))) == [True] * lines


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5, 1, 3))
    labels = rng.integers(0, 2, (5, 1))
    params = rng.normal(size=7)

    def log_likelihood(params):
        scores = features[:, 0] @ params[:3]
        transitions = params[3:].reshape(2, 2)
        path_scores = [
            total_score(path, scores, transitions)
            for path in itertools.product([0, 1], repeat=5)
        ]
        return total_score(labels[:, 0], scores, transitions) - np.logaddexp.reduce(
            path_scores
        )

    gradient = likelihood_gradient(
        LineCrf(params[:3], params[3:].reshape(2, 2)), features, labels
    )
    expected = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert [*gradient.weights, *gradient.transitions.ravel()] == pytest.approx(
        expected, abs=1e-6
    )


def test_labels_ambiguous_lines_by_context_and_keeps_documents_by_content_share(spark):
    rng = random.Random(6)
    content = [generate_prose(rng, 30).replace("\n", " ") for _ in range(2)]
    boilerplate = [
        " | ".join(generate_prose(rng, 30).upper().split()) for _ in range(2)
    ]
    texts = map(
        "\n".join,
        [
            [content[0], "Next Part", content[1], "", boilerplate[0]],
            [boilerplate[0], "Next Part", boilerplate[1], content[0]],
        ],
    )
    evaluated = evaluate_quality(
        create_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    expected = [
        ([True, True, True, False], False, True),
        ([False, False, False, True], False, False),
    ]
    assert (
        collect_tuples(evaluated.select("content_lines", "base_failed", "kept"))
        == expected
    )


def test_held_out_recall_is_high_for_both_classes(spark, small_tables):
    docs, labels = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, PRIOR.weights)
    held_out = (
        evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
    )
    predictions = collect_tuples(held_out.select("quality", "kept"))
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            > 0.95
        )


def test_falls_back_to_prior_without_valid_labels_for_both_classes(spark):
    labels = [
        (20, 1),
        (20, 1),
        (21, 0),
        (21, 1),
        (22, None),
        (None, 0),
        (0, 0),
        (404, 0),
        (23, 7),
    ]
    docs = create_documents_df(
        spark, generate_edge_case_rows(10), "label", "draw", "quality"
    )
    assert (
        fit_line_model(
            docs,
            with_conflicting_columns(
                create_df(spark, labels, "doc_id bigint, quality int"), "label"
            ),
        )
        is PRIOR
    )
