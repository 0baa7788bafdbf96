"""Connected components using alternating star contractions, based on Kiveris et al. (SoCC 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.folders import materialize, release_materialized
from reelmill.operators.joins import lookup_join

EDGE_SCHEMA = "node bigint, root bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map each node to the smallest node in its component.

    The smallest node itself gets no row. Each iteration contracts edges locally within tasks, then points every edge at
    its root's root (pointer jumping), so a chain takes O(log n) iterations and the edge count never grows. Edges are
    partitioned by their larger endpoint and high-degree nodes are salted in the join, so no component is collected
    into a single task.
    """
    previous_edges = None
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions(
            "node", "root"
        )
        edges = materialize(
            partitioned_edges.mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        if previous_edges is not None:
            release_materialized(previous_edges)
        endpoints_df = edges.selectExpr(
            "stack(2, node, true, root, false) AS (node, points)"
        )
        if (
            endpoints_df.groupBy("node")
            .agg(F.expr("max(points) AND count(*) > 1 AS open"))
            .filter("open")
            .isEmpty()
        ):
            return edges
        next_roots_df = (
            edges.groupBy("node")
            .agg(F.min("root").alias("next_root"))
            .withColumnRenamed("node", "root")
        )
        previous_edges = edges
        edges = lookup_join(edges, next_roots_df, "root").selectExpr(
            "node", "coalesce(next_root, root) AS root"
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch, carrying over the last node's edge because that node may continue in the next batch."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        contracted = contract_edges(
            np.hstack([carryover, [batch["node"].to_numpy(), batch["root"].to_numpy()]])
        )
        yield edges_to_record_batch(contracted[:, :-1])
        carryover = contracted[:, -1:]
    yield edges_to_record_batch(carryover)


def edges_to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "root": edges[1]})


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each node to the smallest in its component, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
