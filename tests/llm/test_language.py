"""Tests for language identification against an unhashed naive Bayes reference and on held-out data."""

import math
from collections import Counter

import pytest

from reelmill.llm import language, queries
from reelmill.llm.corpus import read_table
from reelmill.llm.language import (
    BUCKETS,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.samples import (
    create_documents_df,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_tuples

# Two synthetic languages.
LABELLED_ROWS = [
    ("ka", "Kalo mika lo"),
    ("ka", "loka"),
    ("ka", "loka"),
    ("zu", "Zuré ré ka"),
    ("zu", None),
    (None, "zu zu"),
]


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "lang string, text string"), "cell"
    )


def ngrams(text):
    letters = f" {''.join(character.lower()[0] if character.isalpha() else ' ' for character in text or '')} "
    positions = [i for i, character in enumerate(letters) if character != " "]
    return [
        gram
        for i in positions
        for gram in (letters[i], letters[i - 1 : i + 1], letters[i - 1 : i + 2])
    ]


def test_predictions_match_naive_bayes_reference(spark, monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 5)

    def ngram_likelihoods(label, text):
        counts = Counter(
            gram
            for lang, train_text in LABELLED_ROWS
            if lang == label
            for gram in ngrams(train_text)
        )
        return [
            (counts[gram] + 0.5) / (counts.total() + 0.5 * BUCKETS)
            for gram in ngrams(text)
        ]

    texts = ["ka", "KALO, ré!", "ZURÉ", "q"]
    expected = []
    for text in texts:
        joint_scores = {
            label: doc_count * math.prod(ngram_likelihoods(label, text))
            for label, doc_count in (("ka", 3), ("zu", 2))
        }
        predicted = max(joint_scores, key=joint_scores.get)
        coverage = sum(
            likelihood > 1 / BUCKETS
            for likelihood in ngram_likelihoods(predicted, text)
        ) / len(ngrams(text))
        expected.append(
            (
                text,
                predicted,
                coverage * joint_scores[predicted] / sum(joint_scores.values()),
            )
        )
    model = fit_language_model(create_labelled_df(spark, LABELLED_ROWS), smoothing=0.5)
    predictions = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    assert_rows_equal(predictions.select("text", "lang_pred", "score"), expected, 1e-5)


def test_only_texts_without_letters_are_undetermined(spark):
    rows = [*generate_edge_case_rows(), (90, "12 ٣ 🎬 \u0301")]
    model = fit_language_model(create_labelled_df(spark, LABELLED_ROWS))
    docs = create_documents_df(spark, rows, "lang_pred", "score")
    for row in identify_languages(docs, model).collect():
        if ngrams(row.text):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0.0)
    filtered = filter_by_language(docs, model, min_score=0)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(
        filtered.select("doc_id", "text"), [row for row in rows if ngrams(row[1])]
    )


def test_filter_drops_unknown_and_unselected_languages(spark):
    model = fit_language_model(create_labelled_df(spark, LABELLED_ROWS))
    docs = create_documents_df(spark, [(1, "kalo"), (2, "zuré"), (3, "жуб вэщ " * 50)])
    assert_rows_equal(filter_by_language(docs, model).select("doc_id"), [(1,), (2,)])
    assert_rows_equal(filter_by_language(docs, model, ["zu"]).select("doc_id"), [(2,)])


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, "same")])
    tied_model = fit_language_model(
        create_labelled_df(
            spark, [("c", "same"), ("b", "same"), ("d", "same"), ("e", "same")]
        )
    )
    assert collect_tuples(
        identify_languages(docs, tied_model).select("lang_pred", "score")
    ) == [("b", 0.25)]
    assert filter_by_language(docs, tied_model).isEmpty()
    empty_model = fit_language_model(create_labelled_df(spark, [(None, "same")]))
    assert collect_tuples(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == [("und", 0.0)]
    filtered = filter_by_language(
        create_documents_df(spark, [(1, "é"), (2, "2"), (3, None)]), empty_model
    )
    assert collect_tuples(filtered.select("doc_id")) == [(1,)]


def test_fit_raises_when_max_languages_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(create_labelled_df(spark, LABELLED_ROWS))


def test_held_out_accuracy_without_label_leakage(spark, small_tables, tmp_path):
    docs = read_table(spark, small_tables, "documents")
    masked_docs = docs.selectExpr(
        "doc_id",
        "text",
        "if(crc32(binary(string(doc_id))) % 3 = 1, 'xx', lang) AS lang",
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out = (
        queries.language_predictions(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 300
    assert sum(row.lang == row.lang_pred for row in held_out) > 0.98 * len(held_out)
