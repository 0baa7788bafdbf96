"""A many-to-one join that handles data skew by salting hot keys, including the null key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.sizing import is_small, will_be_broadcast
from reelmill.operators.stacking import create_literal_dataframe
from reelmill.session import task_count

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
# Salt buckets target an eighth of an average partition, but are no smaller than the sample can resolve.
PIECES_PER_PARTITION = 8
MIN_PIECE_ROWS = 400
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join ``rows`` to a ``lookup`` table that has one row per join key.

    A small lookup table is left for Spark to broadcast. If only ``rows`` is small, the lookup table is first
    filtered to its keys to avoid shuffling the whole table. If both sides are large, hot keys are salted and their
    lookup rows are replicated once per salt bucket; all other keys join as usual.

    ``match_nulls`` enables null-safe equality. ``keys_like`` is a DataFrame with the same keys as ``rows`` that is
    cheaper to read, such as the table that ``rows`` was joined from. ``key_counts`` provides a precomputed row
    ``count`` per key, which avoids sampling.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    value_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup.columns if name not in keys]
    )
    output_cols = rows.columns + value_cols
    lookup = lookup.select(
        *(F.col(key).alias(f"_table_{key}") for key in keys), *value_cols
    )
    equality_op = "<=>" if match_nulls else "="
    condition = [F.expr(f"`{key}` {equality_op} `_table_{key}`") for key in keys]

    key_source = rows if keys_like is None else keys_like
    row_keys = key_source.select(*keys)
    if not will_be_broadcast(lookup):
        if not is_small(key_source):
            hot_keys = (
                find_hot_keys(row_keys)
                if key_counts is None
                else _collect_hot_keys(key_counts, keys, F.sum("count"))
            )
            if hot_keys is not None:
                rows, lookup = _salt_join_inputs(rows, lookup, keys, hot_keys)
                condition.append(F.expr("_piece = _table_piece"))
        elif will_be_broadcast(row_keys) and not is_small(lookup):
            lookup = lookup.join(row_keys, condition, "semi")
    return rows.join(lookup, condition, how).select(*output_cols)


def _salt_join_inputs(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a salt (``_piece``) to ``rows`` and replicate each lookup row per salt of its key (``_table_piece``)."""
    lookup_keys = [
        F.col(f"_table_{key}").try_cast(rows.schema[key].dataType) for key in keys
    ]
    all_salts = F.expr("explode(sequence(0L, _pieces - 1))")
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Include the input partition ID in the hash so that identical rows are also spread across buckets. A retried task
    # reads the same rows as the failed attempt, so each row keeps its salt.
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salt = F.when(F.expr("_pieces > 1"), F.pmod(row_hash, "_pieces")).otherwise(0)
    return (
        with_salt_counts(rows, keys, hot_keys).select(
            *rows.columns, salt.alias("_piece")
        ),
        with_salt_counts(lookup, lookup_keys, hot_keys).select(
            *lookup.columns, all_salts.alias("_table_piece")
        ),
    )


def find_hot_keys(keys: DataFrame) -> DataFrame | None:
    """Sample the keys and return each hot key's hash and salt bucket count, or None if there are no hot keys."""
    return _collect_hot_keys(
        keys.sample(SAMPLE_FRACTION, seed=0),
        keys.columns,
        F.count("*") / SAMPLE_FRACTION,
    )


def _collect_hot_keys(
    rows: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame | None:
    spark = rows.sparkSession
    key_sizes = rows.rollup(F.xxhash64(*keys).alias("_hot_key")).agg(size.alias("size"))
    # The rollup's grand total has a null key and sorts first.
    candidates = key_sizes.filter(F.col("size") >= 2 * MIN_PIECE_ROWS).orderBy(
        F.desc("size"), "_hot_key"
    )
    if not (top_keys := candidates.limit(1 + MAX_HOT_KEYS).collect()):
        return None
    bucket_size = max(
        MIN_PIECE_ROWS, top_keys[0].size / (PIECES_PER_PARTITION * task_count(spark))
    )
    hot_keys = [
        (key, int(size / bucket_size))
        for key, size in top_keys[1:]
        if size >= 2 * bucket_size
    ]
    return (
        create_literal_dataframe(spark, hot_keys, "_hot_key bigint, _pieces bigint")
        if hot_keys
        else None
    )


def with_salt_counts(
    rows: DataFrame, keys: Sequence[str | Column], hot_keys: DataFrame | None
) -> DataFrame:
    """Add ``_pieces``: the key's salt bucket count from ``find_hot_keys``, or 1 if the key is not hot."""
    if hot_keys is None:
        return rows.withColumn("_pieces", F.lit(1))
    joined = rows.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot_key"), "left"
    )
    return joined.select(*rows.columns, F.expr("coalesce(_pieces, 1)").alias("_pieces"))
