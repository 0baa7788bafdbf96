"""Deduplication and key integrity checks. Null keys form one group, and groups are pre-aggregated before shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import materialize_for_join


def first_per_key(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. Nulls sort first."""
    return _deduplicate_by_key(df, key, F.min_by, order)


def last_per_key(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``. Nulls sort first."""
    return _deduplicate_by_key(df, key, F.max_by, order)


def _deduplicate_by_key(df: DataFrame, key: str, agg_fn, order) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name != key))
    deduplicated = df.groupBy(key).agg(
        agg_fn(value_struct, F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(key, "_picked.*").select(*df.columns)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return every row with a duplicated key, including the first, along with the key's number of ``occurrences``."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return lookup_join(
        df, materialize_for_join(duplicate_keys), keys, "inner", match_nulls=True
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, *keys: str) -> DataFrame:
    """Return child rows with no matching parent key. Null keys never match."""
    return lookup_join(child_df, parent_df.select(*keys).distinct(), keys, "anti")


def fingerprint(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order and partitioning."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum or 0}"
