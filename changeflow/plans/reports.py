"""Reports on revenue, rejections and traffic."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import rejections, revenue, sketches
from changeflow.operators.envelope import parse_envelopes
from changeflow.operators.stacking import union_with_label
from changeflow.sources.datasets import read, read_topic
from changeflow.sources.workspace import Workspace


def revenue_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate order counts, customer counts and amounts by day and status.

    ``grain`` distinguishes detail rows, day and status subtotals, and the grand total.
    Writes the ``revenue_rollup`` reporting table and returns it.
    """
    summary = revenue.revenue_rollup(read(spark, data_dir, "silver_orders"))
    return Workspace.at(spark, output).publish("revenue_rollup", summary)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Silver orders per customer: order counts, completed amount and latest order."""
    return revenue.summarize_customers(read(spark, data_dir, "silver_orders"))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected orders later reached Silver and which are still unresolved.

    Returns one row per rejected order, with its latest reject reason and, if ``resolved``, the
    seconds from first rejection to resolution.
    """
    rejected_df = read(spark, data_dir, "rejected_orders")
    return rejections.compute_resolution_times(
        rejected_df, read(spark, data_dir, "silver_orders")
    )


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per day and reason to detect growing data quality issues.

    Each row includes its share of the day's rejections and the reason's daily mean over the
    previous seven days.
    """
    return rejections.compute_daily_trend(read(spark, data_dir, "rejected_orders"))


def reject_review_sample(
    spark: SparkSession, data_dir: str, per_reason: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a random sample of rejected rows for manual review, stratified by reject reason.

    The same sample size applies to rare and common reasons, and ``reason_rows`` holds each reason's
    total row count. The sample is deterministic for a given ``seed``.
    """
    return rejections.sample_by_reason(
        read(spark, data_dir, "rejected_orders"), per_reason, seed
    )


def approx_active_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct orders changed per day and per trailing seven-day window.

    Writes one HyperLogLog sketch per day to ``daily_order_sketches``, from which
    ``sketches.estimate_distinct_between`` can estimate any other period without rescanning the log.
    """
    daily_sketches = sketches.build_daily_key_sketches(
        read(spark, data_dir, "order_change_log"), "id"
    )
    stored_sketches = Workspace.at(spark, output).publish(
        "daily_order_sketches", daily_sketches
    )
    return sketches.estimate_rolling_distinct(
        stored_sketches, days=7
    ).withColumnsRenamed({"keys_in_day": "orders_day", "keys_in_period": "orders_week"})


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source change and its CDC message.

    Increasing lag means the connector is falling behind the database. The message count and the
    maximum lag are exact.
    """
    return sketches.estimate_capture_lag(
        parse_envelopes(read_topic(spark, data_dir, "order_messages"))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the orders, customers and contacts that account for at least ``share`` of the traffic.

    These hot keys can cause task skew. They are estimated from sketches without shuffling the
    rows, so keys slightly below ``share`` may also be returned.
    """
    change_log = read(spark, data_dir, "order_change_log")
    events = read(spark, data_dir, "bronze_webhooks")
    # The margin exceeds the sketch's error, so no key at or above the requested share is missed.
    threshold = 0.75 * share
    return union_with_label(
        "key_kind",
        order=sketches.find_frequent_keys(change_log, "id", threshold),
        customer=sketches.find_frequent_keys(change_log, "customer_name", threshold),
        contact=sketches.find_frequent_keys(events, "object_id", threshold),
    )
