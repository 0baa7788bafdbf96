"""A reproducible random train/validation/test split with exact sizes that does not shuffle the input rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Threshold bits resolved by the first radix selection pass and by each later pass, using one count per hash prefix.
FIRST_BITS, BITS_PER_PASS = 8, 14


@dataclass(frozen=True)
class Split:
    """``column`` assigns each row to a split based only on its key; ``sizes`` holds each split's row count."""

    column: Column
    sizes: dict[str, int]


def random_split(
    df: DataFrame,
    key: str,
    seed: int = 42,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
) -> Split:
    """Hold out a fraction of the rows for testing and a fraction of the remainder for validation, both rounded up.

    Rows are ranked by a seeded hash of their unique ``key``; xxhash64 is collision-free for bigints. Only the two
    hash thresholds between the splits are computed, so the assignment depends only on the seed and the keys.
    """
    if not (0 <= test_fraction <= 1 and 0 <= validation_fraction <= 1):
        raise ValueError("shares must lie between 0 and 1")
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), key)
    hashes = df.select(key_hash.alias("draw"))
    top_counts = _count_by_prefix(hashes, 64 - FIRST_BITS)
    total = int(top_counts[1].sum())
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    validation_size = math.ceil(
        (total - test_size) * Fraction(str(validation_fraction))
    )

    end_ranks = {
        name: rank
        for name, rank in ((VALIDATION, test_size + validation_size), (TEST, test_size))
        if rank
    }
    split_col = F.lit(TRAIN)
    for name, threshold in zip(
        end_ranks, _find_rank_thresholds(hashes, list(end_ranks.values()), top_counts)
    ):
        split_col = F.when(key_hash <= threshold, name).otherwise(split_col)
    return Split(
        split_col,
        {
            TRAIN: total - test_size - validation_size,
            VALIDATION: validation_size,
            TEST: test_size,
        },
    )


def _count_by_prefix(
    hashes: DataFrame, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = (
        hashes.groupBy(F.shiftright("draw", suffix_bits).alias("prefix"))
        .count()
        .toArrow()
        .sort_by("prefix")
    )
    return counts["prefix"].to_numpy(), counts["count"].to_numpy()


def _find_rank_thresholds(
    hashes: DataFrame, ranks: Sequence[int], top_counts: tuple[np.ndarray, np.ndarray]
) -> list[int]:
    """For each rank, use radix selection to find a threshold with exactly that many hashes at or below it."""

    def locate_rank(
        rank: int, prefixes: np.ndarray, counts: np.ndarray
    ) -> tuple[int, int, int]:
        """Return the prefix containing a rank, the rank within that prefix, and the prefix's row count."""
        cumulative_counts = counts.cumsum()
        index = np.searchsorted(cumulative_counts, rank)
        return (
            int(prefixes[index]),
            int(rank - cumulative_counts[index] + counts[index]),
            int(counts[index]),
        )

    suffix_bits, cutoffs = 64 - FIRST_BITS, [
        locate_rank(rank, *top_counts) for rank in ranks
    ]
    while suffix_bits and any(rank < size for _, rank, size in cutoffs):
        candidates = hashes.filter(
            F.shiftright("draw", suffix_bits).isin([prefix for prefix, _, _ in cutoffs])
        )
        suffix_bits -= BITS_PER_PASS
        prefixes, counts = _count_by_prefix(candidates, suffix_bits)
        parents = prefixes >> BITS_PER_PASS
        cutoffs = [
            locate_rank(rank, prefixes[parents == prefix], counts[parents == prefix])
            for prefix, rank, _ in cutoffs
        ]
    return [((prefix + 1) << suffix_bits) - 1 for prefix, _, _ in cutoffs]
