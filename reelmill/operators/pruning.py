"""Key range pruning for looking up a few keys in a large sorted table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.sizing import is_small

RANGE_BITS = 6


def near_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a superset of the rows whose integer key is in ``keys_df``. Nulls in ``keys_df`` are ignored.

    The keys are covered by at most 2^RANGE_BITS + 1 tight ranges. These predicates are pushed down to the Parquet
    scan, which skips all other pages in files sorted by the key. An outlier adds one range instead of forcing a scan
    of all keys in between.
    """
    if is_small(df):
        return df
    keys = keys_df.select(key).dropna()
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    bucket = F.shiftright(
        F.col(key).cast("bigint"), max((max_key - min_key).bit_length() - RANGE_BITS, 0)
    )
    ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return df.filter(
        " OR ".join(
            f"(`{key}` >= {lower} AND `{key}` <= {upper})" for _, lower, upper in ranges
        )
    )
