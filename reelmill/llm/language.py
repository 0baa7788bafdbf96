"""Language identification using multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and all other characters are treated as spaces. Each letter yields three n-grams: a unigram, a
bigram with the preceding character, and a trigram with both neighbours.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import BlockFunction, iter_block_slices, map_blocks
from reelmill.llm.corpus import (
    repartition_for_text_processing,
    sanitized_text,
    with_struct_fields,
)

UNDETERMINED = "und"
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# Limits the size of the collected and broadcast matrix, which takes 0.5 MB per language.
MAX_LANGUAGES = 256

_LETTERS_AT_ONCE = 1 << 18
# The 32-bit golden-ratio multiplier for Fibonacci hashing.
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language has a log prior and a row of log probabilities, one per n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit a model on n-gram counts from the full ``text`` of each labelled row. Each task emits only its totals.

    Rows with a null ``lang`` are skipped, null text is treated as empty, duplicate rows are all counted, and other
    columns are ignored. With no labelled rows, the model has no languages. Exceeding ``MAX_LANGUAGES`` raises an error.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            labels = np.array(
                [languages.index(name) for name in batch["lang"].to_pylist()]
            )
            for block_slice in iter_block_slices(batch["text"]):
                for lang_idx, bucket, count in count_ngrams(
                    batch["text"][block_slice], labels[block_slice]
                ):
                    totals[lang_idx * BUCKETS + bucket] += count
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_idx.astype(np.int32), "count": totals[flat_idx]}
        )

    partial_counts = repartition_for_text_processing(labelled_df).mapInArrow(
        count_partition_ngrams, "cell int, count bigint"
    )
    observed_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), BUCKETS), float(smoothing))
    counts.reshape(-1)[observed_counts["cell"].to_numpy()] += observed_counts[
        "count"
    ].to_numpy()
    priors = np.array(
        [doc_counts[name] / sum(doc_counts.values()) for name in languages]
    )
    return LanguageModel(
        languages,
        np.log(priors),
        np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language as ``lang_pred`` and a ``score`` from 0 to 1, replacing columns of those names.

    The score is the language's posterior probability times the fraction of the text's n-grams that are more likely in
    that language than under a uniform distribution. The posterior alone would be near 1 even for an unseen language.

    Each row is classified independently, using only its full ``text``. Text that is null or has no letters gets ``und``
    and 0, as does all text if the model has no languages. Ties go to the first language by name. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def make_predictor() -> BlockFunction:
        def predict(texts: pa.Array) -> pa.Array:
            best_idx, score = _classify(texts, log_priors, broadcast_log_probs.value)
            return pa.StructArray.from_arrays(
                [labels.take(best_idx), score], ["lang_pred", "score"]
            )

        return predict

    prediction = map_blocks(
        sanitized_text(), make_predictor, "lang_pred string, score double"
    )
    return with_struct_fields(
        repartition_for_text_processing(docs), prediction, ["lang_pred", "score"]
    )


def _classify(
    texts: pa.Array, log_priors: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index (``len(log_probs)`` if undetermined) and its score."""
    num_texts = len(texts)
    num_languages = len(log_probs)
    if not num_languages:
        return np.full(num_texts, num_languages), np.zeros(num_texts)
    ngram_counts = list(count_ngrams(texts, np.arange(num_texts)))
    log_joint = np.tile(log_priors[:, None], num_texts)
    for row, bucket, count in ngram_counts:
        for lang_idx, lang_log_probs in enumerate(log_probs):
            log_joint[lang_idx] += np.bincount(
                row, count * lang_log_probs[bucket], num_texts
            )
    best_idx = log_joint.argmax(0)
    posterior = 1 / np.exp(log_joint - log_joint.max(0)).sum(0)
    total, above_chance = np.zeros((2, num_texts))
    for row, bucket, count in ngram_counts:
        total += np.bincount(row, count, num_texts)
        above_chance += np.bincount(
            row,
            count * (log_probs[best_idx[row], bucket] > -np.log(BUCKETS)),
            num_texts,
        )
    return np.where(
        total > 0, best_idx, num_languages
    ), posterior * above_chance / np.maximum(total, 1)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows whose text is in one of ``languages`` (default: all model languages), with all their columns.

    Rows with an undetermined language or a score below ``min_score`` are dropped. If the model has no languages and
    ``languages`` is not given, only texts without letters are dropped.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    ).select("row.*")


def count_ngrams(
    texts: pa.Array, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of a sparse count matrix as (row, bucket, count) arrays. ``rows`` maps each text to a matrix row."""
    strings = texts.to_pylist()
    code_points = _normalize_letters(
        np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    )
    char_row_offsets = np.repeat(
        rows.astype(np.uint32) << BUCKET_BITS, [len(string) + 1 for string in strings]
    )
    for start in range(0, len(code_points), _LETTERS_AT_ONCE):
        letter_idx = start + np.flatnonzero(
            code_points[start : start + _LETTERS_AT_ONCE]
        )
        hashes = np.zeros(len(letter_idx), np.uint32)
        flat_idx = []
        row_offsets = char_row_offsets[letter_idx]
        for neighbour_offset in (0, -1, 1):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[letter_idx + neighbour_offset]
            ) * _MIX
            flat_idx.append(row_offsets | hashes >> (32 - BUCKET_BITS))
        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        flat_idx = flat_idx.astype(np.intp)
        yield flat_idx >> BUCKET_BITS, flat_idx & (BUCKETS - 1), counts


def _normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points of letters and map all others to 0."""
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(character.lower()[0]) if character.isalpha() else 0
        for character in map(chr, present)
    ]
    return lookup[code_points]
