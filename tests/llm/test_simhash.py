"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from reelmill.llm import bk_trees
from reelmill.llm.bk_trees import build_forest, find_near_duplicate_edges, search_forest
from reelmill.llm.components import EDGE_SCHEMA, find_connected_components
from reelmill.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    generate_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def generate_clustered_fingerprints(rng, num_clusters, cluster_size, num_variable_bits):
    """Generate signed 64-bit fingerprints by randomly flipping some of each cluster centre's variable bits."""
    fingerprints = set()
    for _ in range(num_clusters):
        centre, bits = rng.getrandbits(64), rng.sample(range(64), num_variable_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
            for _ in range(cluster_size)
        }
    return [value - (value >> 63 << 64) for value in sorted(fingerprints)]


@pytest.mark.parametrize("radius", [0, 1, 3, 64])
def test_bk_tree_search_matches_brute_force_within_each_bucket(radius):
    values = generate_clustered_fingerprints(random.Random(radius), 4, 60, 16)
    buckets = np.array([value % 2 for value in values])
    fingerprints = np.array(values)
    actual = search_forest(
        build_forest(buckets, fingerprints), buckets, fingerprints, radius
    )
    pairs = [[a, b] for a in values for b in values if a > b and a % 2 == b % 2]
    assert sorted(actual.T.tolist()) == sorted(
        [a, b] for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    )


def test_bk_tree_search_prunes_most_comparisons(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 1_000)
    buckets = np.zeros(1_000, np.int64)
    forest = build_forest(buckets, fingerprints)
    distance = bk_trees.distance
    comparison_counts = []
    monkeypatch.setattr(
        bk_trees,
        "distance",
        lambda left, right: comparison_counts.append(len(left))
        or distance(left, right),
    )
    search_forest(forest, buckets, fingerprints, 3)
    assert sum(comparison_counts) < 0.2 * 1_000**2


def test_splitting_oversized_buckets_preserves_components(
    spark, at_both_sizes, monkeypatch
):
    monkeypatch.setattr(bk_trees, "SHARD_SIZE", 2_000)
    rng = random.Random(8)
    values = generate_clustered_fingerprints(
        rng, 1, 200, 24
    ) + generate_clustered_fingerprints(rng, 30, 10, 10)
    fingerprints = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    expected = brute_force.near_duplicate_components(dict(zip(values, values)), 3)
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, 3, tree_size=32)
    )
    assert_rows_equal(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_bucket_sizes_do_not_exceed_tree_size(spark):
    assignments, count = bk_trees._assign_buckets(
        spark.range(512).toDF("fingerprint"), 3, 40
    )
    sizes = [size for _, size in collect_tuples(assignments.groupBy("bucket").count())]
    assert max(sizes) <= 40 and sum(sizes) == count


def test_connects_chain_and_star_graphs_across_tasks_and_batches(
    spark, as_if_large, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    chain = random.Random(9).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 550) if leaf != 500),
        (901, 900),
        (901, 900),
    ]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = find_connected_components(
        create_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    )
    assert_rows_equal(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_finds_and_drops_near_duplicates_in_edge_case_rows(spark, at_both_sizes):
    rng = random.Random(10)
    rows, words = generate_edge_case_rows(35_000), generate_prose(rng, 1_500).split()
    for doc_id in range(500, 520):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, rng.choice([" ", "\n\t"]).join(words)))
    rows += [(doc_id, "A Hot  text") for doc_id in range(600, 640)] + [
        (None, "a hot text"),
        (600, "a hot TEXT"),
    ]
    fingerprints = {
        index: brute_force.simhash(text) for index, (_, text) in enumerate(rows)
    }
    components = brute_force.near_duplicate_components(fingerprints, 3)
    min_doc_ids = {}
    for index in sorted(
        components, key=lambda index: (rows[index][0] is None, rows[index][0] or 0)
    ):
        min_doc_ids.setdefault(components[index], rows[index][0])
    assert len(min_doc_ids) < len(set(fingerprints.values()))

    docs = create_documents_df(
        spark, rows, "fingerprint", "component_id", "kept", "first", "root"
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicates(docs).collect()
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, fingerprints[index], min_doc_ids[components[index]])
            for index, (doc_id, _) in enumerate(rows)
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id"), [(doc_id,) for doc_id in min_doc_ids.values()]
    )
