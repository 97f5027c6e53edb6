"""Summarize any number of integer keys as a few ranges for Parquet data skipping."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, shiftright

MAX_KEY_RANGES = 64
# Keys are grouped into about 2**CELL_BITS buckets; only bucket bounds are collected to the driver.
CELL_BITS = 12

KeyRange = tuple[int, int]


def compute_covering_ranges(
    keys_df: DataFrame, column: str, bounds: KeyRange, limit: int = MAX_KEY_RANGES
) -> list[KeyRange]:
    """Cover all non-null keys with inclusive ranges by splitting ``bounds`` at the largest gaps.

    Gaps smaller than a bucket are ignored, so uniformly distributed keys produce a single range.
    """
    min_key, max_key = bounds
    shift = max(0, (max_key - min_key).bit_length() - CELL_BITS)
    buckets = keys_df.where(isnotnull(column)).groupBy(shiftright(column, shift))
    bucket_bounds = sorted(
        buckets.agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
    )
    gaps = [
        (a.high, b.low) for a, b in pairwise(bucket_bounds) if b.low - a.high > 2**shift
    ]
    largest_gaps = sorted(nlargest(limit - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    endpoints = [
        min_key,
        *(endpoint for gap in largest_gaps for endpoint in gap),
        max_key,
    ]
    return list(zip(endpoints[0::2], endpoints[1::2]))


def within(column: str, ranges: list[KeyRange]) -> Column:
    """Return a predicate that is true when ``column`` falls in any of the inclusive ranges."""
    return expr(
        " OR ".join(
            f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges
        )
    )
