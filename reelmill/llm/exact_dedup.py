"""Exact deduplication: partition texts by length and hash, then compare their full bytes using Patricia tries.

The same trie merge runs up to three times. Before the shuffle, it combines duplicates within each batch into one row.
After the shuffle, it selects each text's canonical document (its owner). Hot keys are salted in that shuffle, so their
partial groups are merged again, one row each, and the result is joined back. No task ever holds all duplicates of a hot
key or all of their ids.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.folders import materialize, new_temp_path, qualify_path
from reelmill.llm.blocks import BLOCK_SIZE, ROW_OVERHEAD, iter_block_slices
from reelmill.llm.corpus import (
    doc_id,
    filter_retained_documents,
    text_bytes,
    limit_arrow_batch_size,
)
from reelmill.llm.patricia import Entry, Owners, merge_duplicates
from reelmill.operators.joins import find_hot_keys, with_salt_counts

MAX_TRIE_BYTES = 256 << 20

KeepStrategy = Literal["smallest", "largest"]
_GROUP_SCHEMA = "text binary, smallest bigint, copies bigint, members array<bigint>"
_GROUP_TYPES = {
    "text": pa.binary(),
    "smallest": pa.int64(),
    "copies": pa.int64(),
    "members": pa.list_(pa.int64()),
}


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Group rows with byte-identical ``text`` and mark the smallest or largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``. Null text is treated
    as empty. Exactly one row per group is ``kept``, even if the selected id is duplicated. A null id is selected only
    if all ids in the group are null. Other columns are ignored, and empty input returns an empty DataFrame.

    Each task's trie holds about ``max_trie_bytes`` before spilling subtrees to the shared directory.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    spill_dir = qualify_path(spark, new_temp_path(spark, "spill"))
    # Tries keep the smallest id. Flipping all bits reverses the order of ids, and flipping again restores them.
    xor_mask = 0 if keep == "smallest" else -1

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _entries_to_batches(
            merge_duplicates(
                chain.from_iterable(map(_batch_to_entries, batches)),
                max_trie_bytes,
                spill_dir,
            )
        )

    def merge_each_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(merge_partition([batch]) for batch in batches)

    entries_df = docs.select(text_bytes().alias("text"), doc_id()).selectExpr(
        "text",
        f"doc_id ^ {xor_mask} AS smallest",
        "1L AS copies",
        "array(doc_id) AS members",
    )
    hot_keys = find_hot_keys(entries_df.select("text"))
    groups_df = (
        with_salt_counts(
            entries_df.mapInArrow(merge_each_batch, _GROUP_SCHEMA), ["text"], hot_keys
        )
        .withColumn("salt", F.pmod(F.spark_partition_id(), "_pieces"))
        .repartition(F.length("text"), F.xxhash64("text"), "salt")
        .mapInArrow(merge_partition, _GROUP_SCHEMA)
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "text_hash": F.xxhash64("text"),
                "has_owner": F.lit(True),
            }
        )
    )
    if hot_keys is not None:
        groups_df = _merge_salted_groups(
            with_salt_counts(groups_df, ["text"], hot_keys), merge_partition
        )
    return groups_df.selectExpr(
        "*", "posexplode(members) AS (place, doc_id)"
    ).selectExpr(
        "doc_id",
        f"smallest ^ {xor_mask} AS keep_id",
        "copies AS group_size",
        "has_owner AND place = 0 AS kept",
        "text_sha256",
        "text_hash",
    )


def _merge_salted_groups(groups_df: DataFrame, merge_partition: Callable) -> DataFrame:
    """Give each salted partial group the full group's canonical id and size. Only one of them keeps ``has_owner``."""
    # Only salted groups retain their text. Materializing makes the generated ids stable for use as join keys.
    partial_group_cols = {
        "text": F.expr("if(_pieces > 1, text, NULL)"),
        "piece": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(groups_df.withColumns(partial_group_cols))
    salted_df = materialized_df.filter("_pieces > 1")
    merged_df = (
        salted_df.selectExpr("text", "smallest", "copies", "array(piece) AS members")
        .repartition(F.length("text"), F.xxhash64("text"))
        .mapInArrow(merge_partition, _GROUP_SCHEMA)
        .selectExpr("smallest", "copies", "posexplode(members) AS (place, piece)")
        .selectExpr("piece", "smallest", "copies", "place = 0 AS has_owner")
    )
    resolved_df = salted_df.drop("smallest", "copies", "has_owner").join(
        merged_df, "piece"
    )
    return materialized_df.filter("_pieces = 1").unionByName(resolved_df)


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each distinct text, with all its columns."""
    return filter_retained_documents(docs, find_exact_duplicates(docs, keep))


def _batch_to_entries(batch: pa.RecordBatch) -> Iterator[Entry]:
    for block_slice in iter_block_slices(batch["text"]):
        for text, *owner_fields in zip(
            *(batch[name][block_slice].to_pylist() for name in _GROUP_TYPES)
        ):
            yield text, Owners(*owner_fields)


def _entries_to_batches(entries: Iterator[Entry]) -> Iterator[pa.RecordBatch]:
    for first_entry in entries:
        rows, batch_bytes = [], 0
        for text, owners in chain([first_entry], entries):
            rows.append((text, owners.smallest, owners.copies, owners.members))
            batch_bytes += len(text) + ROW_OVERHEAD * len(owners.members)
            if batch_bytes >= BLOCK_SIZE:
                break
        yield pa.record_batch(list(zip(*rows)), schema=pa.schema(_GROUP_TYPES))
