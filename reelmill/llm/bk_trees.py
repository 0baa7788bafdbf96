"""Find all edges between 64-bit fingerprints within a Hamming radius, using sharded BK-trees.

If the bits are split into r + 1 blocks, fingerprints within radius r match exactly on at least one block, so only those
in the same *bucket* (sharing a block) need comparing. Oversized buckets are split recursively on their remaining bits.
This preserves every edge, bounds the size of each tree, and limits each fingerprint's search to its own buckets.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.llm.blocks import expand_run_lengths
from reelmill.llm.components import EDGE_SCHEMA, contract_edges, edges_to_record_batch
from reelmill.operators.joins import lookup_join
from reelmill.session import task_count

BITS = 64
TREE_SIZE = 1_024
SHARD_SIZE = 32_768
# Together with TREE_SIZE, this bounds the number of (probe, node) pairs a search holds in memory.
_PROBES_AT_ONCE = 2_048


class BKForest(NamedTuple):
    """A shard's BK-trees, one per bucket, stored as flat arrays. A node is an index into ``fingerprints``.

    ``buckets`` is sorted and aligned with ``roots``. ``edges`` is sorted and aligned with ``children``. The edge from a
    node to its child at Hamming distance d is ``node * (BITS + 1) + d``, so a distance range maps to an edge range.
    """

    fingerprints: np.ndarray
    buckets: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges connecting exactly those distinct ``fingerprint`` values that are transitively within ``radius``.

    Buckets of at most ``tree_size`` are assigned to shards, whose trees are built in tasks and stored as one row per
    shard. The join broadcasts the trees if their stored size is within the session's threshold, and otherwise sends
    each shard only to its own probes. Each task returns a spanning forest of its matches rather than all pairs.
    """
    if radius < 0 or tree_size < 1 << radius:
        raise ValueError("the radius must be from 0 to log2 of the tree size")
    spark = fingerprints.sparkSession
    bucketed_df, row_count = _assign_buckets(fingerprints, radius, tree_size)
    num_shards = math.ceil(max(row_count, 1) / SHARD_SIZE)
    by_shard = (
        bucketed_df.withColumn("shard", F.pmod("bucket", F.lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, task_count(spark)), "shard")
        .groupBy("shard")
    )

    def build_shard(table: pa.Table) -> pa.Table:
        forest = build_forest(
            table["bucket"].to_numpy(), table["fingerprint"].to_numpy()
        )
        return pa.table(
            {
                "shard": table["shard"][:1],
                **{name: [array] for name, array in forest._asdict().items()},
            }
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                forest = BKForest(
                    *(
                        batch[name][row_idx].values.to_numpy()
                        for name in BKForest._fields
                    )
                )
                buckets, probes = (
                    array.to_numpy()
                    for array in batch["probes"][row_idx].values.flatten()
                )
                yield edges_to_record_batch(
                    _find_spanning_edges(forest, buckets, probes, radius)
                )

    forest_schema = ", ".join(f"{name} array<bigint>" for name in BKForest._fields)
    trees_df = materialize(
        by_shard.applyInArrow(build_shard, f"shard int, {forest_schema}")
    )
    probes_df = by_shard.agg(
        F.collect_list(F.struct("bucket", "fingerprint")).alias("probes")
    )
    return probes_df.join(trees_df, "shard", "left").mapInArrow(
        search_shards, EDGE_SCHEMA
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Return ``bucket, fingerprint`` rows in which any two near duplicates share a bucket, along with the row count.

    A bucket whose members differ in only b bits has at most 2^b members, so splitting terminates after a few levels.
    """
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    )
    mask_counts, assigned_dfs, row_count = {0: fingerprints.count()}, [], 0
    while mask_counts:
        mask_map_sql = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, refine_masks(mask, radius)))}L)"
            for mask in mask_counts
        )
        df = pending_df.selectExpr(
            "fingerprint", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        df = df.withColumn("bucket", F.expr("xxhash64(mask, fingerprint & mask)"))
        oversized_df = materialize(
            df.groupBy("mask", "bucket").count().filter(F.col("count") > tree_size)
        )
        row_count += (radius + 1) * sum(mask_counts.values())
        mask_counts = dict(oversized_df.groupBy("mask").sum("count").collect())
        if mask_counts:
            row_count -= sum(mask_counts.values())
            pending_df = materialize(
                lookup_join(df, oversized_df, ["mask", "bucket"], "semi").drop("bucket")
            )
            df = lookup_join(df, oversized_df, ["mask", "bucket"], "anti")
        assigned_dfs.append(df.select("bucket", "fingerprint"))
    return reduce(DataFrame.union, assigned_dfs), row_count


def refine_masks(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by each of ``radius + 1`` blocks of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        1 << bit if bit < BITS - 1 else -(1 << bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build all trees level by level. The first fingerprint at each distance from a node becomes its child."""
    order = np.lexsort([fingerprints, buckets])
    fingerprints = fingerprints[order]
    buckets, roots, tree_idx = np.unique(
        buckets[order], return_index=True, return_inverse=True
    )
    pending = np.arange(len(order))
    parents = roots[tree_idx]
    edges, children = [], []
    while len(pending):
        pending, parents = pending[pending != parents], parents[pending != parents]
        edge_keys = parents * (BITS + 1) + distance(
            fingerprints[pending], fingerprints[parents]
        )
        new_edges, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(pending[first_idx])
        parents = pending[first_idx][edge_idx]
    edges = np.concatenate(edges)
    children = np.concatenate(children)
    order = edges.argsort()
    return BKForest(fingerprints, buckets, roots, edges[order], children[order])


def search_forest(
    forest: BKForest, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array pairing each probe with every smaller fingerprint within ``radius`` in its bucket's tree.

    By the triangle inequality, only edges within ``radius`` of the probe-to-node distance can lead to a match.
    """
    nodes = forest.roots[np.searchsorted(forest.buckets, buckets)]
    matches = []
    while len(nodes):
        candidates = forest.fingerprints[nodes]
        distances = distance(probes, candidates)
        matches.append(
            np.stack([probes, candidates])[
                :, (distances <= radius) & (candidates < probes)
            ]
        )
        starts = np.searchsorted(
            forest.edges, nodes * (BITS + 1) + np.maximum(distances - radius, 0)
        )
        stops = np.searchsorted(
            forest.edges,
            nodes * (BITS + 1) + np.minimum(distances + radius, BITS),
            "right",
        )
        pair_idx, edge_offsets = expand_run_lengths(stops - starts)
        probes = probes[pair_idx]
        nodes = forest.children[starts[pair_idx] + edge_offsets]
    return np.hstack(matches)


def _find_spanning_edges(
    forest: BKForest, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    edges = np.empty((2, 0), np.int64)
    for start in range(0, len(probes), _PROBES_AT_ONCE):
        chunk = slice(start, start + _PROBES_AT_ONCE)
        edges = contract_edges(
            np.hstack(
                [edges, search_forest(forest, buckets[chunk], probes[chunk], radius)]
            )
        )
    return edges
