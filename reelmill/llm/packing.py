"""Sequence packing for training data, using first-fit decreasing independently within random groups."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.blocks import (
    ROW_OVERHEAD,
    iter_block_slices,
    build_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_run_lengths,
)
from reelmill.llm.corpus import (
    doc_id,
    repartition_for_text_processing,
    text_bytes,
    sanitized_text,
)
from reelmill.llm.tokenizing import TEXT_PER_BLOCK, broadcast_document_encoder
from reelmill.operators.joins import find_hot_keys, with_salt_counts
from reelmill.session import task_count

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    max_padding: float = 0.01,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack all tokens into sequences of at most ``capacity`` tokens.

    Each document is split into full-length pieces and a remainder. A seeded hash assigns the pieces to groups of about
    ``group_bytes`` of text, regardless of corpus size, and each group is packed independently. Only if a group's
    padding ratio exceeds ``max_padding`` are the pieces of its least-filled sequences split to fill gaps in the others.
    The result depends on the rows and the seed, not on the cluster, unless a ``doc_id`` is a hot key and needs salting.

    Returns one row per piece: ``doc_id``; ``start``, the token offset in the document; ``length``; ``doc_tokens``;
    ``ids`` as little-endian unsigned 32-bit integers; ``sequence_id``, unique but not consecutive; and ``offset`` in
    the sequence, contiguous from 0. A null or empty text yields only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Pieces of equal length are placed in hash order. Other columns are ignored, and
    empty input produces empty output.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "a sequence must hold at least one token, and max_padding must be a share below 1"
        )
    spark = docs.sparkSession
    make_encoder = broadcast_document_encoder(spark, tokenizer_path, end_id)
    total_bytes = docs.agg(
        F.sum(F.length(text_bytes()).cast("bigint") + ROW_OVERHEAD)
    ).first()[0]
    num_groups = math.ceil((total_bytes or 1) / group_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for batch in batches:
            for rows in iter_block_slices(batch["text"], TEXT_PER_BLOCK):
                yield _split_documents(
                    batch["doc_id"][rows], encode(batch["text"][rows]), capacity
                )

    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        sequence_ids, offsets = first_fit_decreasing(
            pieces["length"].to_numpy(), capacity
        )
        sequence_ids += pieces["group"][0].as_py() << 32
        packed = pieces.drop_columns(["draw", "group"])
        packed = packed.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return _reduce_padding(packed, capacity, max_padding)

    texts = docs.select(doc_id(), sanitized_text())
    pieces = repartition_for_text_processing(texts).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    salt = F.when(F.col("_pieces") > 1, F.spark_partition_id())
    return (
        with_salt_counts(pieces, ["doc_id"], find_hot_keys(texts.select("doc_id")))
        .select(
            *pieces.columns,
            F.xxhash64(F.lit(seed), *pieces.columns, salt).alias("draw"),
        )
        .withColumn("group", F.pmod("draw", F.lit(num_groups)).cast("int"))
        .repartitionById(min(num_groups, task_count(spark)), "group")
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``ids`` padded to ``capacity``, and ``piece_lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _split_documents(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
    doc_idx, piece_idx = expand_run_lengths(-(-doc_lengths // capacity))
    start = piece_idx * capacity
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    token_bytes = build_binary_array(
        token_ids.values.to_numpy().astype(TOKEN_ID_DTYPE),
        lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize,
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_lengths[doc_idx],
    }
    return pa.record_batch({**columns, "ids": token_bytes.cast(pa.binary())})


def _reduce_padding(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    """Remove as few least-filled sequences as ``max_padding`` requires, moving their tokens into the largest gaps."""
    sequence_ids, sequence_idx = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    token_counts = np.bincount(sequence_idx, pieces["length"].to_numpy()).astype(
        np.int64
    )
    num_excess = len(sequence_ids) - math.ceil(
        token_counts.sum() / (capacity * (1 - max_padding))
    )
    if num_excess <= 0:
        return pieces
    removed, retained = np.split(token_counts.argsort(kind="stable"), [num_excess])
    move_mask = np.isin(sequence_idx, removed)
    moved = pieces.filter(move_mask)
    # Concatenate the moved tokens, align them with the concatenated gaps, and split at every piece or gap boundary.
    piece_offsets = lengths_to_offsets(moved["length"].to_numpy())
    gap_offsets = lengths_to_offsets(capacity - token_counts[retained])
    splits = np.union1d(piece_offsets, gap_offsets[gap_offsets < piece_offsets[-1]])
    piece_idx, gap_idx = (
        np.searchsorted(offsets, splits[:-1], "right") - 1
        for offsets in (piece_offsets, gap_offsets)
    )
    repacked = {
        "doc_id": moved["doc_id"].take(piece_idx),
        "start": moved["start"].to_numpy()[piece_idx]
        + splits[:-1]
        - piece_offsets[piece_idx],
        "length": np.diff(splits),
        "doc_tokens": moved["doc_tokens"].take(piece_idx),
        "ids": build_binary_array(
            get_bytes_and_offsets(moved["ids"].combine_chunks())[0],
            splits * TOKEN_ID_DTYPE.itemsize,
        ),
        "sequence_id": sequence_ids[retained[gap_idx]],
        "offset": token_counts[retained[gap_idx]] + splits[:-1] - gap_offsets[gap_idx],
    }
    return pa.concat_tables(
        [pieces.filter(~move_mask), pa.table(repacked).cast(pieces.schema)]
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin with enough capacity. Return each item's bin and offset in it."""
    tree = CapacityTree(len(lengths), capacity)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        bins[item], offsets[item] = tree.place(int(lengths[item]))
    return bins, offsets


class CapacityTree:
    """A tournament tree over bins. Each node stores its subtree's maximum free capacity, so first fit is O(log n)."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Allocate ``length`` in the first bin with enough capacity. Return the bin index and the offset in it."""
        max_free, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node if max_free[2 * node] >= length else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - max_free[node]
        max_free[node] -= length
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return placement
