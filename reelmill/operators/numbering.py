"""Consecutive row numbers across a whole table, without moving the data to a single partition.

Rows are numbered in *blocks*. A block is a contiguous, ordered run of rows within one partition, such as a sorted
partition or a text file split. The ``block`` column defines the order of the blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.folders import checkpoint, materialize
from reelmill.functions.expressions import build_aliased_columns
from reelmill.session import task_count

BLOCKS_PER_BROADCAST = 200_000
# monotonically_increasing_id stores the partition ID in its upper bits and a row counter in the lower 33.
_COUNT_BITS = (1 << 33) - 1


@dataclass(frozen=True)
class RowCounter:
    """A row number column starting at ``after + 1``. If ``where`` is set, non-matching rows are skipped and get null."""

    name: str
    where: Column | None = None
    after: int = 0


def sort_key_nulls_highest(column: str | Column, descending: bool = False) -> Column:
    """Return a sort key that ranks nulls highest: last when ascending, first when descending."""
    return F.desc_nulls_first(column) if descending else F.asc_nulls_last(column)


def number_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    keep_order: bool = False,
) -> DataFrame:
    """Number rows from 1 by ``order``, which must have no ties. ``keep_order`` also keeps the output sorted."""
    return number_rows_across_blocks(
        sort_into_blocks(rows, *order), RowCounter(name), keep_order=keep_order
    )


def sort_into_blocks(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Sort rows into evenly sized blocks. Subsequent row-wise transformations preserve the blocks."""
    return rows.orderBy(*order).withColumn("block", F.spark_partition_id())


def number_rows_across_blocks(
    rows: DataFrame, *counters: RowCounter, keep_order: bool = False
) -> DataFrame:
    """Replace ``block`` with row numbers that are consecutive across all blocks.

    Rows are indexed within each partition, and the result is materialized so that the indices cannot change. Each
    block's indices are then offset to continue from the previous block. No rows are shuffled unless the block count
    exceeds both ``BLOCKS_PER_BROADCAST`` and the session's parallelism. ``keep_order`` uses a checkpoint instead of
    Parquet; the checkpoint is slower to read but preserves partition order.
    """

    def index_within_partition(counter: RowCounter) -> Column:
        index = F.monotonically_increasing_id().bitwiseAND(_COUNT_BITS)
        # The index increments only when evaluated, so a condition makes it skip non-matching rows.
        return index if counter.where is None else F.when(counter.where, index)

    def validated_size_sql(name: str) -> str:
        has_gaps = f"max(`{name}`) - min(`{name}`) + 1 != count(`{name}`)"
        return f"if({has_gaps}, raise_error('a block was not counted in one unbroken run'), count(`{name}`))"

    names = [counter.name for counter in counters]
    indexed = rows.withColumns(dict(zip(names, map(index_within_partition, counters))))
    materialized = checkpoint(indexed) if keep_order else materialize(indexed)
    block_aggs = {f"size_{name}": validated_size_sql(name) for name in names}
    block_aggs |= {
        f"shift_{c.name}": f"{c.after}L + 1 - coalesce(min(`{c.name}`), 0)"
        for c in counters
    }
    offsets = _add_block_offsets(
        materialized.groupBy("block").agg(*build_aliased_columns(block_aggs)), names
    )
    numbered = materialized.join(offsets, "block").withColumns(
        {name: F.col(name) + offsets[f"shift_{name}"] for name in names}
    )
    return numbered.drop(*offsets.columns)


def _add_block_offsets(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Increase each block's ``shift_<name>`` by the total ``size_<name>`` of all preceding blocks."""
    spark = blocks.sparkSession
    max_blocks = max(BLOCKS_PER_BROADCAST, task_count(spark))
    collected = blocks.limit(max_blocks + 1).toArrow().sort_by("block")
    if len(collected) <= max_blocks:
        offsets = {"block": collected["block"]}
        for name in names:
            sizes = collected[f"size_{name}"].to_numpy()
            offsets[f"shift_{name}"] = (
                collected[f"shift_{name}"].to_numpy() + sizes.cumsum() - sizes
            )
        return F.broadcast(spark.createDataFrame(pa.table(offsets)))

    # Too many blocks to collect: range-partition them and recurse on the much smaller set of partition totals.
    sorted_blocks = materialize(
        blocks.orderBy("block").withColumn("stretch", F.spark_partition_id())
    )
    totals = {f"size_{name}": f"sum(size_{name})" for name in names} | {
        f"shift_{name}": "0L" for name in names
    }
    partition_offsets = _add_block_offsets(
        sorted_blocks.groupBy(F.col("stretch").alias("block")).agg(
            *build_aliased_columns(totals)
        ),
        names,
    )
    base_offsets = partition_offsets.toDF(
        "stretch", *(f"before_{name}" for name in names)
    )
    offset_template = "shift_{0} + before_{0} + sum(size_{0}) OVER (PARTITION BY stretch ORDER BY block) - size_{0}"
    offsets = {f"shift_{name}": offset_template.format(name) for name in names}
    return sorted_blocks.join(base_offsets, "stretch").select(
        "block", *build_aliased_columns(offsets)
    )


def top_n_rows(
    rows: DataFrame, order: Sequence[str | Column], count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, numbered from 1. Each task emits only its local top rows."""
    return number_rows_in_one_task(rows.orderBy(*order).limit(count), order, name)


def number_rows_in_one_task(
    rows: DataFrame, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Number rows in a single task. Use only for results of bounded size, such as a top ten or one row per year."""
    return rows.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )
