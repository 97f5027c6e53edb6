"""Approximate aggregations using mergeable sketches. Only the sketches are shuffled."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    unix_millis,
    when,
)

from changeflow.functions.times import utc_day
from changeflow.operators.changes import (
    CREATE,
    DELETE,
    UPDATE,
    has_op,
    filter_keyed_changes,
)
from changeflow.runtime.settings import SHUFFLE_PARTITIONS

# 2**15 HyperLogLog registers give a 0.6% standard error using at most 32 KB per day.
DISTINCT_SKETCH_BITS = 15
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A frequent key's count error is at most 3.5 / FREQUENT_KEYS_TRACKED of the total row count.
FREQUENT_KEYS_TRACKED = 4000


def build_daily_key_sketches(log: DataFrame, key: str) -> DataFrame:
    """Return the change count and a HyperLogLog sketch of the changed keys for each day."""
    return (
        filter_keyed_changes(log, [key])
        .groupBy(utc_day("captured_at").alias("captured_day"))
        .agg(
            count("*").alias("change_rows"),
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate from daily sketches how many distinct keys changed in an inclusive date range."""
    sketches_in_range = sketches.where(
        col("captured_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def estimate_rolling_distinct(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct keys for each day with a sketch and its trailing window of ``days``."""
    is_window_end = col("days_ahead") == 0
    return (
        sketches.withColumn("days_ahead", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("captured_day", "days_ahead").alias("captured_day"))
        .agg(
            F.max(when(is_window_end, col("change_rows"))).alias("change_rows"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "keys_in_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_in_period"),
        )
        .where(col("change_rows").isNotNull())
    )


def estimate_capture_lag(changes: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the lag between a source change and its message timestamp.

    Snapshot reads are excluded because they do not represent changes.
    """
    lag_ms = unix_millis("msg_timestamp") - col("ts_ms")
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        lag_ms, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        changes.where(has_op(CREATE, UPDATE, DELETE) & (col("ts_ms") >= 0))
        .groupBy(utc_day("msg_timestamp").alias("message_day"))
        .agg(
            count("*").alias("messages"),
            F.max(lag_ms).alias("max_lag_ms"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys whose estimated share of the rows with a non-null key is at least ``min_share``.

    Partial sketches from the scan tasks are merged in two stages, so no task merges them all.
    """
    top_k = int(1 / min_share) + 1
    max_tracked = max(top_k, FREQUENT_KEYS_TRACKED)
    summary = (
        df.select(col(key).alias("key"))
        .where(isnotnull("key"))
        .groupBy(spark_partition_id() % SHUFFLE_PARTITIONS.of(df.sparkSession))
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_tracked}) AS part"),
            count("*").alias("rows"),
        )
        # Group by a constant: on empty input, a global aggregate fails with no sketches to merge.
        .groupBy(lit(key))
        .agg(
            expr(f"approx_top_k_combine(part, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return (
        summary.select(inline("top"), "total_rows")
        .where(col("count") >= min_share * col("total_rows"))
        .select(
            col("item").cast("string").alias("key_value"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
