"""Size checks that let operators skip skew handling for small inputs."""

from pyspark.sql import DataFrame

from reelmill.folders import materialize

SINGLE_TASK_MAX_BYTES = 1 << 20


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df``, or the total size of its inputs, is within the broadcast threshold.

    Inputs are checked too because Spark estimates any join, even a many-to-one join, as the product of its sides.
    """
    return will_be_broadcast(df) or input_bytes(df) <= _get_broadcast_threshold(df)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame reduced from a large input, so that joins are planned using its actual size."""
    return df if is_small(df) else materialize(df)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a reused aggregate. Tiny results are coalesced to one partition to avoid downstream shuffles."""
    materialized = materialize(df)
    return (
        materialized.coalesce(1)
        if input_bytes(materialized) <= SINGLE_TASK_MAX_BYTES
        else materialized
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would read in one task, to parallelize expensive per-row work."""
    if df.isStreaming or not is_small(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
