"""Reports on the rejected table. Duplicate rows from replays are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
)

from changeflow.functions.hashes import row_hash
from changeflow.functions.numbers import zero_if_null
from changeflow.functions.times import elapsed, utc_day


def compute_resolution_times(rejected: DataFrame, silver: DataFrame) -> DataFrame:
    """Report whether each rejected order later reached Silver and how long that took."""
    # The minimum struct is the latest rejection, with ties broken by ascending reason.
    latest_first = struct((-unix_micros("ingested_at")).alias("age"), "reject_reason")
    order_stats = (
        rejected.where(col("id").isNotNull())
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("rejections"),
            F.min("ingested_at").alias("first_rejected_at"),
            F.max("ingested_at").alias("last_rejected_at"),
            F.min(latest_first)["reject_reason"].alias("last_reason"),
        )
    )
    silver_ingested_at = col("ingested_at")
    is_resolved = silver_ingested_at > col("last_rejected_at")
    elapsed_seconds = elapsed(
        col("first_rejected_at"), silver_ingested_at, timedelta(seconds=1)
    )
    return order_stats.join(silver.select("id", "ingested_at"), "id", "left").select(
        *order_stats.columns,
        when(is_resolved, "resolved")
        .when(silver_ingested_at.isNotNull(), "older_version_in_silver")
        .otherwise("not_in_silver")
        .alias("resolution"),
        when(is_resolved, elapsed_seconds).alias("seconds_to_resolve"),
    )


def compute_daily_trend(rejected: DataFrame) -> DataFrame:
    """Count rejections per day and reason, with their daily share and prior 7-day average."""
    daily_counts = (
        rejected.distinct()
        .groupBy(utc_day("ingested_at").alias("ingested_day"), "reject_reason")
        .agg(
            count("*").alias("rejections"),
            count_distinct("id").alias("distinct_orders"),
        )
    )
    day_window = Window.partitionBy("ingested_day")
    reason_window = Window.partitionBy("reject_reason").orderBy(
        unix_date("ingested_day")
    )
    prior_week_window = reason_window.rangeBetween(-7, -1)
    return daily_counts.withColumns(
        {
            "day_share": col("rejections") / F.sum("rejections").over(day_window),
            "prior_week_mean": zero_if_null(F.sum("rejections").over(prior_week_window))
            / 7,
        }
    )


def sample_by_reason(rejected: DataFrame, rows_per_reason: int, seed: int) -> DataFrame:
    """Sample rows uniformly for each reason, adding the reason's row count as ``reason_rows``.

    Rows are selected by a seeded hash of their content, so the sample does not depend on row
    order or partitioning.
    """
    deduplicated = rejected.distinct()
    sort_key = row_hash(deduplicated.columns, seed)
    reason_window = Window.partitionBy("reject_reason").orderBy(
        sort_key, *deduplicated.columns
    )
    sample = deduplicated.withColumn("draw", row_number().over(reason_window)).where(
        col("draw") <= rows_per_reason
    )
    reason_counts = (
        deduplicated.groupBy("reject_reason").count().toDF("reason", "reason_rows")
    )
    join_condition = col("reject_reason").eqNullSafe(col("reason"))
    return sample.join(reason_counts, join_condition).select(
        *deduplicated.columns, "reason_rows"
    )
