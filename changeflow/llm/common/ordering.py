"""Range bucketing and row numbering without shuffling a whole group into one task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, from_json, lit

from changeflow.functions.search import count_leading
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats

MIN_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value from 0 to 1, preserving order."""
    return hash_value / 2.0**64 + 0.5


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build a bigint array literal, sent to the JVM as one string rather than per element."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""
    return count_leading(
        bigint_array_literal(bounds), len(bounds), lambda bound: bound < value
    )


def number_rows(df: DataFrame, key: str, hash_col: str, output_col: str) -> DataFrame:
    """Assign consecutive zero-based row numbers per non-null ``key``, ordered by ``hash_col``.

    ``hash_col`` holds a 64-bit hash. Its range is split into buckets that are numbered
    independently, each offset by the row count of the preceding buckets. The other columns break
    ties. ``df`` should be materialized.
    """
    max_group_size = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    num_buckets = max(MIN_BUCKETS, max_group_size // ROWS_PER_BUCKET)
    bucketed_df = df.withColumn(
        "_lane", floor(hash_to_fraction(col(hash_col)) * num_buckets)
    )
    bucket_sizes = bucketed_df.groupBy(key, "_lane").agg(count("*").alias("_rows"))
    offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_lane")) - col(
        "_rows"
    )
    offsets = materialize_with_stats(
        bucket_sizes.select(key, "_lane", offset.alias("_start"))
    )
    bucket_window = Window.partitionBy(key, "_lane").orderBy(hash_col, *df.columns)
    row_number = col("_start") + F.row_number().over(bucket_window) - 1
    joined_df = join_many_to_one(bucketed_df, offsets, [key, "_lane"], "inner")
    return joined_df.select(*df.columns, row_number.alias(output_col))
