"""Streaming sinks that write each micro-batch exactly once, even across restarts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelmill.folders import freeing_intermediates
from reelmill.operators.joins import lookup_join
from reelmill.operators.keys import first_per_key, last_per_key
from reelmill.operators.pruning import near_keys
from reelmill.operators.sizing import is_small, will_be_broadcast
from reelmill.sources.tables import TableSet

# A merged table is compacted when it has this many parts.
MAX_PARTS = 16


@dataclass(frozen=True)
class StreamJob:
    """A stream configured with its sink and checkpoint. ``result`` reads the current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def keep_running(self, interval: str = "1 minute") -> StreamingQuery:
        """Start or resume the query, polling for new input at the trigger ``interval`` until it is stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the output."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def append_to_files(rows: DataFrame, output_dir: str) -> StreamJob:
    """Append a stream to the Parquet table ``<output_dir>/rows``."""
    spark = rows.sparkSession
    path = f"{output_dir}/rows"
    writer = rows.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{output_dir}/_checkpoint"
    )
    return StreamJob(writer, lambda: spark.read.schema(rows.schema).parquet(path))


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table whose write cost scales with the changes rather than the table size.

    Changes are appended, and ``fold`` reduces them to one row per ``key`` on read and during compaction. Sum, first
    and last are commutative and associative, so the result does not depend on batch boundaries. Files can be sorted
    on the ``sorted_by`` columns, so that filters on those columns skip most Parquet pages.
    """

    name: str
    schema: StructType
    key: str
    fold: Callable[[DataFrame], DataFrame]
    sorted_by: tuple[str, ...] = ()

    @classmethod
    def of_counts(cls, name: str, schema: StructType) -> "MergedTable":
        """Create a table that is keyed by its first column and sums the remaining columns."""
        key, *count_cols = schema.names
        return cls(
            name,
            schema,
            key,
            lambda rows: rows.groupBy(key).agg(
                *(F.sum(col).alias(col) for col in count_cols)
            ),
        )

    @classmethod
    def of_first(
        cls, name: str, schema: StructType, key: str, *order: str | Column, **options
    ) -> "MergedTable":
        """Create a table that keeps the first row per key, sorted by ``order``."""
        return cls(
            name, schema, key, lambda rows: first_per_key(rows, key, *order), **options
        )

    @classmethod
    def of_distinct(cls, name: str, schema: StructType, key: str) -> "MergedTable":
        """Create a deduplicated table for ``look_up``. Rows with the same key must be exact duplicates."""
        return cls(name, schema, key, lambda rows: rows.distinct(), sorted_by=(key,))

    @classmethod
    def of_last(
        cls, name: str, schema: StructType, key: str, *order: str | Column
    ) -> "MergedTable":
        """Create a table that keeps the last row per key, sorted by ``order``."""
        return cls(name, schema, key, lambda rows: last_per_key(rows, key, *order))

    def look_up(self, table_set: TableSet, lookup_keys: DataFrame) -> DataFrame:
        """Return one row per stored key in ``lookup_keys``, and possibly others. Skips unrelated pages if sorted by key."""
        rows = near_keys(table_set.read(self.name), lookup_keys, self.key)
        return self.fold(rows) if len(table_set.parts[self.name]) > 1 else rows

    def read(self, table_set: TableSet) -> DataFrame:
        """Return one row per key. While the changes are small, unchanged rows in the oldest part are not shuffled."""
        if len(table_set.parts[self.name]) < 2:
            return table_set.read(self.name)
        base = table_set.read(self.name, slice(1))
        changes = table_set.read(self.name, slice(1, None))
        changed_keys = changes.select(self.key)
        if is_small(base) or not will_be_broadcast(changed_keys):
            return self.fold(table_set.read(self.name))
        unchanged, matched = (
            lookup_join(base, changed_keys, self.key, how, match_nulls=True)
            for how in ("anti", "semi")
        )
        return unchanged.union(self.fold(matched.union(changes)))

    def merge(self, table_set: TableSet, changes: DataFrame) -> DataFrame:
        """Append ``changes``, compacting the table first if needed, and return the written rows, one per key."""
        if len(table_set.parts[self.name]) >= MAX_PARTS:
            table_set.compact(self.name, self._for_writing)
        return table_set.append(self.name, self._for_writing(changes))

    def _for_writing(self, rows: DataFrame) -> DataFrame:
        return (
            self.fold(rows).sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else self.fold(rows)
        )


def merge_into_tables(
    rows: DataFrame,
    output_dir: str,
    tables: Sequence[MergedTable],
    apply_batch: Callable[[TableSet, DataFrame], object],
    *,
    starts_as: DataFrame | None = None,
    fixed: Mapping[str, DataFrame] | None = None,
    output_mode: str = "append",
) -> StreamJob:
    """Apply each micro-batch to ``tables`` under ``output_dir``. The first is the output, initialized from ``starts_as``.

    ``fixed`` provides the rows of static lookup tables, which are written once. Each batch's changes are committed
    together with its batch ID, making replays idempotent. Parts written by a running stream are cleaned up once they
    have been superseded for long enough.
    """
    output_table = tables[0]

    def open_tables() -> TableSet:
        return TableSet(
            rows.sparkSession,
            output_dir,
            {table.name: table.schema for table in tables},
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table_set.notes.get("batch", -1):
            # Upstream stateful operators still need to process the replayed rows.
            batch.write.format("noop").mode("overwrite").save()
            return
        with freeing_intermediates(), table_set.publishing():
            apply_batch(table_set, batch)
            table_set.notes["batch"] = batch_id
        table_set.reclaim()

    table_set = open_tables()
    if starts_as is not None and not table_set.version:
        with table_set.publishing():
            table_set.append(output_table.name, starts_as)
    for table in tables:
        if table.name in (fixed or {}) and not table_set.parts[table.name]:
            with table_set.publishing():
                table.merge(table_set, fixed[table.name])
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return StreamJob(
        writer.foreachBatch(process_batch), lambda: output_table.read(open_tables())
    )
