"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from changeflow.operators.timeline import Timeline, sum_after, sum_before


def median_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median as ``output_col``, omitting groups with only null values.

    Spark's built-in ``median`` holds a group's values in one task's memory, so this counts and
    ranks the distinct values instead. ``df`` should be materialized or cached.
    """
    weight = col("_weight")
    count_below = col("_below")
    count_above = col("_above")
    non_null_df = df.where(col(value_col).isNotNull())
    value_counts = non_null_df.groupBy(*keys, value_col).agg(
        count("*").alias("_weight")
    )
    ranked = (
        Timeline.of(value_counts, keys, [value_col], sized_by=non_null_df)
        .measure(_below=sum_before(weight), _above=sum_after(weight))
        .rows
    )
    median_rows = ranked.where(F.abs(count_below - count_above) <= weight)
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))
