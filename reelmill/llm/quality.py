"""Quality filtering: a CRF labels each line as content or boilerplate, and documents are scored by content share."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import BlockFunction, iter_block_slices, map_blocks
from reelmill.llm.corpus import (
    doc_id,
    repartition_for_text_processing,
    sanitized_text,
    with_struct_fields,
)
from reelmill.llm.line_crf import LineCrf, fit_crf, viterbi
from reelmill.llm.text_profile import COUNTS, FEATURES, profile_lines

RUN_LINES, CHAIN_LINES = 6, 16

# The prior assumes that plain prose is content and that adjacent lines tend to share a label.
_PRIOR_WEIGHTS = {
    "bias": 3.0,
    "short": -1.0,
    "at_edge": -0.5,
    "no_sentence_end": -1.0,
    "symbols": -6.0,
    "exclamations": -3.0,
    "capitals": -5.0,
    "digits": -4.0,
    "punctuation": -5.0,
    "repeated_line": -3.0,
    "repeated_phrases": -2.0,
    "stutter": -5.0,
}
PRIOR = LineCrf(
    np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
    np.array([[0.5, -0.5], [-0.5, 0.5]]),
)

_METRIC_TYPES = dict.fromkeys(COUNTS, "bigint") | {
    "content_lines": "array<boolean>",
    "content_share": "double",
}


def evaluate_quality(
    docs: DataFrame,
    model: LineCrf = PRIOR,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics, line labels and a keep flag for each full ``text``. Add or replace these columns:

    - ``n_words``, ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated word trigrams, including first occurrences.
    - ``content_lines``: for each non-blank line, whether its Viterbi label is content; ties resolve to content.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and a content share of at least ``min_content_share``.

    A null or blank text has zero counts and share. Rows are processed independently, so duplicates are preserved and
    empty input produces empty output.
    """

    def make_scorer() -> BlockFunction:
        return lambda texts: _compute_quality_metrics(texts, model)

    metrics = map_blocks(
        sanitized_text(),
        make_scorer,
        ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items()),
    )
    n_words = F.col("n_words")
    return (
        with_struct_fields(
            repartition_for_text_processing(docs), metrics, list(_METRIC_TYPES)
        )
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
    )


def _compute_quality_metrics(texts: pa.Array, model: LineCrf) -> pa.StructArray:
    lines = profile_lines(texts)
    offsets = np.searchsorted(lines.text, np.arange(len(texts) + 1))
    scores = (lines.features * model.weights).sum(1).tolist()
    is_content = np.array(
        [
            label
            for a, b in pairwise(offsets)
            for label in viterbi(scores[a:b], model.transitions)
        ],
        bool,
    )
    totals = {
        name: np.bincount(lines.text, count, len(texts)).astype(np.int64)
        for name, count in lines.counts.items()
    }
    content_chars = np.bincount(
        lines.text, is_content * lines.counts["word_chars"], len(texts)
    )
    labels = pa.ListArray.from_arrays(offsets.astype(np.int32), is_content)
    content_share = content_chars / np.maximum(totals["word_chars"], 1)
    return pa.StructArray.from_arrays(
        [*totals.values(), labels, content_share], list(_METRIC_TYPES)
    )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4_000, seed: int = 0
) -> LineCrf:
    """Fit the line CRF on documents that ``labels`` marks with ``quality`` 1 (good) or 0 (bad).

    Each document in a seeded sample of at most ``max_documents`` contributes up to ``RUN_LINES`` consecutive lines,
    which inherit its label. These runs are concatenated in random order, so the chains contain label transitions as
    real pages do. Only these lines' features are collected to the driver: at most 600 bytes per sampled document.

    Null, conflicting and unmatched labels are ignored, as are null ids, blank texts and other columns. Returns
    ``PRIOR`` unless both classes remain.
    """
    sample = (
        labels.groupBy(doc_id())
        .agg(
            F.expr("min(int(quality)) AS label"), F.expr("max(int(quality)) AS highest")
        )
        .filter("doc_id IS NOT NULL AND label = highest AND label IN (0, 1)")
        .select("doc_id", "label", F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    runs = (
        repartition_for_text_processing(
            docs.select(doc_id(), "text").join(F.broadcast(sample), "doc_id")
        )
        .select("draw", "label", sanitized_text())
        .mapInArrow(_sample_line_runs, "draw bigint, label int, features binary")
        .orderBy("draw", "features")
        .limit(max_documents)
        .collect()
    )
    features = np.frombuffer(b"".join(run.features for run in runs)).reshape(
        -1, len(FEATURES)
    )
    line_labels = np.array(
        [
            run.label
            for run in runs
            for _ in range(len(run.features) // (8 * len(FEATURES)))
        ]
    )
    if len(set(line_labels)) < 2:
        return PRIOR
    chains = np.resize(
        np.arange(len(features)), (-(-len(features) // CHAIN_LINES), CHAIN_LINES)
    ).T
    return fit_crf(PRIOR, features[chains], line_labels[chains])


def _sample_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        lines, runs = profile_lines(block["text"]), []
        offsets = np.searchsorted(lines.text, np.arange(len(block) + 1)).tolist()
        for sample_hash, (start, stop) in zip(
            block["draw"].to_pylist(), pairwise(offsets)
        ):
            start += sample_hash % max(stop - start - RUN_LINES + 1, 1)
            runs.append(lines.features[start : min(start + RUN_LINES, stop)].tobytes())
        yield block.select(["draw", "label"]).append_column(
            "features", pa.array(runs, pa.binary())
        )
