"""Per-line counts and features for a block of texts.

Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are skipped.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.blocks import get_bytes_and_offsets

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "bias",
    "short",
    "at_edge",
    "no_sentence_end",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "punctuation",
    "repeated_line",
    "repeated_phrases",
    "stutter",
)

# Later classes override earlier ones. A non-ASCII character counts as a letter plus UTF-8 continuation ("tail") bytes.
_BYTE_CLASSES = {
    "letter": range(256),
    "tail": range(0x80, 0xC0),
    "space": string.whitespace.encode(),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": string.punctuation.encode(),
    "symbol": SYMBOLS.encode(),
    "exclamation": b"!",
}
_SENTENCE_ENDS = list(".!?\"'”»。！？।")


class LineProfiles(NamedTuple):
    """Each line's source text index, contribution to each of ``COUNTS``, and ``FEATURES`` in the range [0, 1]."""

    text: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def profile_lines(texts: pa.Array) -> LineProfiles:
    lines, text_idx = _flatten(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(lines)
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = lines.filter(non_blank)
    trimmed = trimmed.filter(non_blank)
    text_idx = text_idx[non_blank]
    words, line_idx = _flatten(pc.ascii_split_whitespace(trimmed))
    word_ids = _dictionary_encode(words)

    n_words = np.bincount(line_idx, minlength=len(lines))
    repeated_words = np.bincount(
        line_idx[_in_repeated_window(word_ids, text_idx[line_idx], len(texts))],
        minlength=len(lines),
    )
    adjacent_repeats = np.bincount(
        line_idx[1:][(word_ids[1:] == word_ids[:-1]) & (line_idx[1:] == line_idx[:-1])],
        minlength=len(lines),
    )
    is_duplicate_line = np.ones(len(lines), np.int64)
    is_duplicate_line[
        np.unique(_dictionary_encode(lines) * len(texts) + text_idx, return_index=True)[
            1
        ]
    ] = 0
    class_counts = _count_byte_classes(trimmed)
    n_chars = sum(
        count for name, count in class_counts.items() if name not in ("space", "tail")
    )
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(trimmed, -1), pa.array(_SENTENCE_ENDS)
    )

    features = {
        "bias": np.ones(len(lines)),
        "short": 1 / n_words,
        "at_edge": (np.diff(text_idx, prepend=-1) != 0)
        ^ (np.diff(text_idx, append=-1) != 0),
        "no_sentence_end": ~ends_sentence.to_numpy(zero_copy_only=False),
        "symbols": class_counts["symbol"] / n_words,
        "exclamations": class_counts["exclamation"] / n_words,
        "capitals": (class_counts["capital"] - 1) / n_chars,
        "digits": class_counts["digit"] / n_chars,
        "punctuation": (class_counts["punctuation"] - 1) / n_chars,
        "repeated_line": is_duplicate_line,
        "repeated_phrases": repeated_words / n_words,
        "stutter": adjacent_repeats / n_words,
    }
    counts = dict(
        zip(
            COUNTS,
            [
                n_words,
                n_chars,
                class_counts["symbol"],
                is_duplicate_line,
                repeated_words,
            ],
        )
    )
    return LineProfiles(
        text_idx,
        counts,
        np.column_stack([features[name] for name in FEATURES]).clip(0, 1),
    )


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy()


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(
    word_ids: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    bigrams = _dictionary_encode(
        pa.array(word_ids[starts] * len(word_ids) + word_ids[starts + 1])
    )
    trigrams = _dictionary_encode(
        pa.array(
            (bigrams * len(word_ids) + word_ids[starts + 2]) * n_texts
            + text_idx[starts]
        )
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _count_byte_classes(lines: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    data, offsets = get_bytes_and_offsets(lines)
    bins = np.repeat(np.arange(len(lines)) * len(_BYTE_CLASSES), np.diff(offsets))
    bins += byte_to_class[data]
    return dict(
        zip(
            _BYTE_CLASSES,
            np.bincount(bins, minlength=len(lines) * len(_BYTE_CLASSES))
            .reshape(-1, len(_BYTE_CLASSES))
            .T,
        )
    )
