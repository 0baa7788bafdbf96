"""Partition labelled rows into shards once, for reuse across training passes."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import checkpoint
from reelmill.learning.inputs import KEY_COLUMN, cast_to_doubles
from reelmill.schemas import LABEL

# Maximum number of partial results that a task or the driver holds at one level of the tree aggregation.
FAN_IN = 16
# A task processes at most FAN_IN ** MAX_LEVELS_IN_TASK shards, so the task count scales with the row count.
MAX_LEVELS_IN_TASK = 2
# A task may exceed an even share by this factor if it then holds whole aggregation groups, which saves a shuffle.
MAX_STRETCH = 1.125
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Sums = dict[str, np.ndarray]
# Shard ID, training rows and held-out rows.
Shard = tuple[int, np.ndarray, np.ndarray]


class MultiShardMeasure(NamedTuple):
    """A measure function that takes up to ``count`` of a task's shards per call and returns their sums in order."""

    count: int
    measure: Callable[[list[Shard]], list[Sums]]


def task_count(spark: SparkSession) -> int:
    """Return the number of concurrent tasks. Ignores shuffle partitions, as task overhead can exceed a shard's work."""
    return spark.sparkContext.defaultParallelism


def _shards_per_task(num_shards: int, num_cores: int) -> int:
    """Return the shard count per task that loads all cores evenly, in as few waves as the per-task limit allows."""
    waves = math.ceil(num_shards / (num_cores * FAN_IN**MAX_LEVELS_IN_TASK))
    even_share = math.ceil(num_shards / (num_cores * waves))
    aligned_share = FAN_IN * math.ceil(even_share / FAN_IN)
    return aligned_share if aligned_share <= even_share * MAX_STRETCH else even_share


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a size. Does not affect results.

    With Spark's 64 MB default, every task in every pass reads about a hundred shards before it processes the first.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


class Shards:
    """Rows hash-partitioned by key and packed as matrices, with the label last. Use as a context manager.

    Each shard gets about ``shard_rows`` of the ``size`` rows and the last gets the remainder, so adding a row does not
    resize the other shards and results do not depend on the cluster. Each task reads a contiguous range of shards from
    a checkpoint. Shards are not cached: a pass has about one task per core, and none should wait for executor locality.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        size: int,
        shard_rows: int,
        held_out: Column | None = None,
    ):
        self.count = math.ceil(size / shard_rows)
        self.shard_rows = shard_rows
        self.width = len(inputs) + 1
        shards_per_task = _shards_per_task(self.count, task_count(rows.sparkSession))
        self._levels = sum(
            shards_per_task % FAN_IN**level == 0
            for level in range(1, MAX_LEVELS_IN_TASK + 1)
        )
        self.tasks = math.ceil(self.count / shards_per_task)
        shard_expr = f"pmod(xxhash64({KEY_COLUMN}), {size}) DIV {shard_rows}"
        numeric_df = rows.select(
            F.expr(f"int({shard_expr} DIV {shards_per_task}) AS task"),
            F.expr(f"int({shard_expr}) AS shard"),
            F.col(KEY_COLUMN).alias("key"),
            (F.lit(False) if held_out is None else held_out).alias("held_out"),
            *(
                column.alias(f"number_{index}")
                for index, column in enumerate(cast_to_doubles(rows, [*inputs, LABEL]))
            ),
        )

        def pack_shard(table: pa.Table) -> pa.Table:
            _, shard_ids, _, is_held_out, *columns = (
                column.to_numpy() for column in table.sort_by("key").columns
            )
            matrix = np.column_stack(columns)
            blobs = {
                "fitted": [matrix[~is_held_out].tobytes()],
                "held_out": [matrix[is_held_out].tobytes()],
            }
            return pa.table({"shard": shard_ids[:1], **blobs})

        shard_groups = numeric_df.repartitionById(self.tasks, "task").groupBy(
            "task", "shard"
        )
        self._packed = checkpoint(
            shard_groups.applyInArrow(
                pack_shard, "shard int, fitted binary, held_out binary"
            )
        )
        _limit_arrow_batch_size(rows.sparkSession)

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *exc_info) -> None:
        # Spark's ContextCleaner can only remove a checkpoint once nothing references it.
        del self._packed

    def total(
        self, measure: Callable[[int, np.ndarray, np.ndarray], Sums] | MultiShardMeasure
    ) -> Sums:
        """Sum ``measure(shard ID, training rows, held-out rows)`` over all shards in one Spark job.

        The aggregation tree is fixed by the shard IDs, so the result is bitwise identical across clusters and reruns.
        Its lowest levels are combined map-side when a task holds several consecutive shards.
        """
        width = self.width
        levels = self._levels
        fan_in = FAN_IN
        schema = "shard int, sums binary"
        chunk_size, measure_chunk = (
            measure
            if isinstance(measure, MultiShardMeasure)
            else (1, lambda chunk: [measure(*chunk[0])])
        )

        def merge_sums(parts: Sequence[Sums]) -> Sums:
            return (
                {name: sum(part[name] for part in parts) for name in parts[0]}
                if parts
                else {}
            )

        def merge_local_groups(
            results: Iterable[tuple[int, Sums]],
        ) -> Iterator[tuple[int, Sums]]:
            """Sum each group that starts in this task. Pass other results through to preserve summation order."""
            for _, group in groupby(results, lambda result: result[0] // fan_in):
                node_ids, parts = zip(*group)
                yield from (
                    zip(node_ids, parts)
                    if node_ids[0] % fan_in
                    else [(node_ids[0], merge_sums(parts))]
                )

        def as_matrix(blob: pa.BinaryScalar) -> np.ndarray:
            return np.frombuffer(memoryview(blob.as_buffer()).toreadonly()).reshape(
                -1, width
            )

        def iter_shard_sums(shards: Iterator[Shard]) -> Iterator[tuple[int, Sums]]:
            while chunk := list(islice(shards, chunk_size)):
                yield from zip(
                    [shard_id for shard_id, _, _ in chunk],
                    measure_chunk(chunk),
                    strict=True,
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = iter_shard_sums(
                (shard_id, *map(as_matrix, blobs))
                for batch in batches
                for shard_id, *blobs in zip(
                    batch["shard"].to_pylist(), *batch.columns[1:]
                )
            )
            for _ in range(levels):
                results = (
                    (node_id // fan_in, sums)
                    for node_id, sums in merge_local_groups(results)
                )
            for node_id, sums in merge_local_groups(results):
                yield pa.record_batch(
                    {
                        "shard": pa.array([node_id], pa.int32()),
                        "sums": [pickle.dumps(sums)],
                    }
                )

        def merge_table(table: pa.Table) -> Sums:
            return merge_sums(
                [
                    pickle.loads(blob.as_buffer())
                    for blob in table.sort_by("shard")["sums"]
                ]
            )

        def merge_group(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "shard": table["group"][:1],
                    "sums": [pickle.dumps(merge_table(table))],
                }
            )

        partials_df = self._packed.mapInArrow(aggregate_partition, schema)
        num_partials = math.ceil(self.count / FAN_IN**levels)
        while num_partials > FAN_IN:
            groups = partials_df.withColumn(
                "group", F.expr(f"int(shard DIV {FAN_IN})")
            ).groupBy("group")
            partials_df = groups.applyInArrow(merge_group, schema)
            num_partials = math.ceil(num_partials / FAN_IN)
        return merge_table(partials_df.toArrow())
