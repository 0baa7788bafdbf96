"""Batch tokenization that encodes each distinct word once.

Texts are pre-tokenized into *words* at boundaries that common tokenizers already use: before a word's leading space,
around a line feed that precedes a word, and between a letter and punctuation. A text's token ids are the concatenation
of its words' ids.
"""

import os
import string
import zlib
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmill.folders import read_file
from reelmill.llm.blocks import (
    BlockFunction,
    iter_block_slices,
    build_binary_array,
    get_bytes_and_offsets,
)

TEXT_PER_BLOCK = 2 << 20
CACHE_BYTES = 48 << 20
CACHE_SLOTS = 1 << 22

# Sample text for detecting tokenizers that do not split at these boundaries or that special-case the start of a text.
_PROBE = "It's 12345 o'clock,  isn't it?\n\nΟΔΟΣ é \t of the New-York (U.S.)\r\n    東京   ... end.\nThe end "
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_VISIBLE = np.array(
    [value > ord(" ") and value not in _SPACE_LEADS for value in range(256)]
)
_LETTER = np.array([chr(value) in string.ascii_letters for value in range(256)])
_SEPARATOR = " ~"
_WORDS_PER_CALL = 64

EncodeFunction = Callable[[list[str]], list[list[int]]]
Vocabulary = TypeVar("Vocabulary")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a URL or the driver's local disk. Executors do not need access to it."""
    return read_file(spark, path) if "://" in path else Path(path).read_bytes()


def broadcast_cached_encoder(
    spark: SparkSession,
    vocabulary: Vocabulary,
    build: Callable[[Vocabulary], BlockFunction],
) -> Callable[[], BlockFunction]:
    """Broadcast a vocabulary and return a factory that tasks call to get ``build(vocabulary)``.

    The encoder is stored in the worker's copy of the broadcast variable, so later tasks on that worker reuse its cache.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> BlockFunction:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["vocabulary"])
        return broadcast.value["built"]

    return get_encoder


def broadcast_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], BlockFunction]:
    """Broadcast a ``tokenizers`` file and return a factory for an encoder that tokenizes texts and appends ``end_id``.

    Truncation, padding and automatic special tokens are disabled. Special token strings are encoded as ordinary text.
    """

    def build_encoder(tokenizer_json: bytes) -> BlockFunction:
        encoder = build_word_encoder(tokenizer_json)
        return lambda texts: _append_end_id(encoder(texts), end_id)

    return broadcast_cached_encoder(
        spark, read_vocabulary(spark, tokenizer_path), build_encoder
    )


def build_word_encoder(tokenizer_json: bytes) -> "WordEncoder":
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return WordEncoder(encode, lambda words: _encode_concatenated(encode, words))


def _encode_concatenated(encode: EncodeFunction, words: list[str]) -> list[list[int]]:
    """Encode words, concatenating space-prefixed ones because the per-text overhead exceeds the cost of a word.

    A space-prefixed separator delimits each word's ids. If that fails, the words are encoded individually.
    """
    [separator_ids], ids_by_word = encode([_SEPARATOR]), {}
    prefixed = (
        [word for word in words if word[0] == " " and word[1:2].isalnum()]
        if len(separator_ids) == 1
        else []
    )
    batches = [
        prefixed[start : start + _WORDS_PER_CALL]
        for start in range(0, len(prefixed), _WORDS_PER_CALL)
    ]
    for batch, ids in zip(
        batches, encode([_SEPARATOR.join([*batch, ""]) for batch in batches])
    ):
        if ids.count(separator_ids[0]) == len(batch):
            start = 0
            for word in batch:
                end = ids.index(separator_ids[0], start)
                ids_by_word[word], start = ids[start:end], end + 1
    remaining = [word for word in words if word not in ids_by_word]
    ids_by_word.update(zip(remaining, encode(remaining)))
    return [ids_by_word[word] for word in words]


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), values
    )


class WordEncoder:
    """Encodes blocks of texts as lists of token ids, caching up to ``CACHE_BYTES`` of words across blocks.

    ``encode_words`` is an optional fast path for encoding words. If word-level and full-text encoding disagree on the
    probe text, word splitting is disabled.
    """

    def __init__(
        self, encode: EncodeFunction, encode_words: EncodeFunction | None = None
    ):
        self._encode = encode_words or encode
        self._cuts_words = True
        self._forget()
        if self(pa.array([_PROBE])).to_pylist() != encode([_PROBE]):
            self._encode, self._cuts_words = encode, False
            self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        word_offsets = (
            _find_word_starts(data, offsets) if self._cuts_words else np.unique(offsets)
        )
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        values, id_offsets = get_bytes_and_offsets(ids)
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
            values.view(np.int32),
        )

    def _forget(self) -> None:
        """Reset the cache. Every slot initially points to the empty word, a sentinel that never occurs in a text."""
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._places = np.zeros(CACHE_SLOTS, np.int32)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes. The cache is direct-mapped, so a hash collision causes re-encoding."""
        if self._words.size + self._ids.size > CACHE_BYTES:
            self._forget()
        slots = (
            np.fromiter(
                map(zlib.crc32, words.to_numpy(zero_copy_only=False)),
                np.int64,
                len(words),
            )
            % CACHE_SLOTS
        )
        indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        uncached = words.filter(is_miss)
        indices[is_miss] = self._words.count + np.arange(len(uncached))
        strings = uncached.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for rows in iter_block_slices(uncached, 1 << 18):
            ids = pa.array(
                self._encode(strings[rows].tolist()), pa.large_list(pa.int32())
            )
            self._words.extend(*get_bytes_and_offsets(uncached[rows]))
            self._ids.extend(ids.values.to_numpy(), 4 * ids.offsets.to_numpy())
        self._places[slots] = indices
        return self._ids.take(indices)


class _ByteStringBuffer:
    """A contiguous buffer of byte strings whose first entry is empty. Unlike an Arrow array, it grows in place."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(2 * 8)
        self.count = 1

    @property
    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (len(self._data) + offsets[1:]).tobytes()
        self._data += data.tobytes()
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return build_binary_array(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int64)
        ).take(indices)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    is_start = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] < ord("0"))
    byte = data[candidates]
    precedes_word = _VISIBLE[data[candidates + 1]]
    line_feeds = candidates[(byte == ord("\n")) & precedes_word]
    is_start[candidates[(byte == ord(" ")) & precedes_word]] = is_start[line_feeds] = (
        is_start[line_feeds + 1]
    ) = True
    punctuation = candidates[byte > ord(" ")]
    is_start[punctuation[_LETTER[data[punctuation - 1]]]] = True
    # Do not split at a text's last byte, because the lookahead byte belongs to the next text.
    is_start[offsets - 1], is_start[offsets] = False, True
    return np.flatnonzero(is_start)
