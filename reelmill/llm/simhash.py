"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reelmill.folders import materialize
from reelmill.llm.bk_trees import BITS, TREE_SIZE, find_near_duplicate_edges
from reelmill.llm.blocks import BlockFunction, map_blocks
from reelmill.llm.components import find_connected_components
from reelmill.llm.corpus import (
    doc_id,
    filter_retained_documents,
    repartition_for_text_processing,
    text_bytes,
)
from reelmill.operators.joins import lookup_join

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest ``doc_id``),
    ``kept`` and ``text_hash``. Null or blank texts get fingerprint 0, which is matched like any other. ``component_id``
    is null only if all ids in the component are null. ``kept`` flags the row with the component's id; if that id is
    duplicated, it flags the rows with one of its texts. Other columns are ignored, and empty input gives empty output.

    Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    texts = repartition_for_text_processing(
        docs.select(doc_id(), text_bytes().alias("text"))
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed = materialize(
        texts.select("doc_id", fingerprint, F.xxhash64("text").alias("text_hash"))
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    ).alias("first")
    distinct = materialize(hashed.groupBy("fingerprint").agg(first_doc))

    components = find_connected_components(
        find_near_duplicate_edges(distinct, max_distance, tree_size)
    )
    members = components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )
    linked = distinct.join(
        members.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    canonical_docs = linked.groupBy("root").agg(F.min("first").alias("leader"))
    mapping = lookup_join(
        linked.drop("first"), canonical_docs, "root", keys_like=components
    )
    groups = distinct.join(mapping, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return lookup_join(hashed, groups, "fingerprint").selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicates`` component, with all its columns."""
    return filter_retained_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of a non-null binary column as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def build_hasher() -> BlockFunction:
        return lambda texts: pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in texts.to_pylist()],
            pa.int64(),
        )

    return map_blocks(text, build_hasher, "bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint in which each bit is set if it is set in more than half of the shingle hashes.

    A text with fewer than ``shingle_words`` words forms a single shingle. On bytes, ``lower`` only affects A-Z and
    ``split`` only splits on ASCII whitespace.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)
