"""Order lifecycle analytics derived from the change log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    sequence,
    stack,
    struct,
    trim,
    unix_micros,
    when,
)

from changeflow import orders
from changeflow.functions.times import microseconds, utc_day
from changeflow.operators.changes import (
    CREATE,
    LOG_POSITION,
    has_op,
    is_upsert,
    filter_keyed_changes,
)
from changeflow.operators.keyed import get_max_row_per_group, get_min_row_per_group
from changeflow.operators.medians import median_by
from changeflow.operators.timeline import (
    Timeline,
    following,
    max_before,
    min_after,
    previous,
    sum_before,
)
from changeflow.runtime.scratch import materialize


def get_first_creates(log: DataFrame) -> DataFrame:
    """Return the first create event for each order."""
    return get_min_row_per_group(_filter_creates(log), orders.KEYS, LOG_POSITION)


def find_resubmitted_orders(log: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find orders with the same customer and amount as one created at most ``max_gap`` earlier.

    Consecutive matches form a run. Every order after the first is returned with the run's
    ``original_id`` and ``run_size``. Only orders adjacent in time are compared, not all pairs.
    """

    def select_candidates(df: DataFrame) -> DataFrame:
        return df.select(
            "id",
            trim("customer_name").alias("customer_name"),
            "amount",
            micros.alias("micros"),
        ).where(col("amount").isNotNull() & (col("customer_name") != ""))

    micros = unix_micros("captured_at")
    max_gap_micros = microseconds(max_gap)
    has_previous = (col("micros") - col("prior.micros") <= max_gap_micros).eqNullSafe(
        True
    )
    has_next = (col("next.micros") - col("micros") <= max_gap_micros).eqNullSafe(True)
    run_end = when(~has_next, col("index"))
    runs = (
        Timeline.of(
            select_candidates(get_first_creates(log)),
            ["customer_name", "amount"],
            ["micros", "id"],
            sized_by=select_candidates(_filter_creates(log)),
        )
        .measure(
            prior=previous("micros"), next=following("micros"), index=sum_before(lit(1))
        )
        .where(has_previous | has_next)
        .measure(
            first=max_before(when(~has_previous, struct("index", "id"))),
            end=min_after(run_end),
        )
    )
    return runs.rows.where(has_previous).select(
        "id",
        "customer_name",
        "amount",
        col("first.id").alias("original_id"),
        (coalesce(run_end, "end") - col("first.index") + 1).alias("run_size"),
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Count transitions between valid statuses, with the mean and median seconds to transition."""
    status_events = (
        log.where(is_upsert() & col("id").isNotNull())
        .select("id", "seq", trim("status").alias("status"), "captured_at")
        .where(col("status").isin(*orders.STATUSES))
    )
    status_periods = (
        Timeline.with_copies(status_events, orders.KEYS, LOG_POSITION)
        .measure(prior=previous("status"))
        .where(~col("status").eqNullSafe(col("prior.status")))
        .measure(next=following("status", "captured_at"))
    )
    duration_micros = unix_micros("next.captured_at") - unix_micros("captured_at")
    transitions = materialize(
        status_periods.rows.where(col("next").isNotNull()).select(
            "id",
            col("status").alias("from_status"),
            col("next.status").alias("to_status"),
            (duration_micros / 1e6).alias("stay"),
        )
    )
    group_keys = ["from_status", "to_status"]
    summary = transitions.groupBy(*group_keys).agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("distinct_orders"),
        avg("stay").alias("mean_seconds"),
    )
    return summary.join(
        median_by(transitions, group_keys, "stay", "median_seconds"), group_keys
    )


def compute_daily_status_counts(log: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of every day in the log's date range.

    To avoid exploding each order into one row per day, emit +1 when it enters a status and -1
    when it leaves, then take a running sum of these deltas by date.
    """
    changes = filter_keyed_changes(log, orders.KEYS).select(
        "id",
        utc_day("captured_at").alias("snapshot_day"),
        "seq",
        when(is_upsert(), orders.status_group()).alias("status"),
    )
    # Deduplicate to one row per order per day, which bounds the window size for hot keys.
    daily = get_max_row_per_group(changes, ["id", "snapshot_day"], LOG_POSITION)
    order_window = Window.partitionBy("id").orderBy("snapshot_day")
    states = daily.withColumn(
        "entered", F.max(struct("seq", "status")).over(order_window)["status"]
    )
    deltas = (
        states.withColumn("left", lag("entered").over(order_window))
        .select(
            "snapshot_day",
            stack(lit(2), "entered", lit(1), "left", lit(-1)).alias("status", "step"),
        )
        .where(col("status").isNotNull())
    )
    days = sequence(utc_day(F.min("captured_at")), utc_day(F.max("captured_at")))
    date_spine = (
        log.agg(days.alias("days"))
        .select(explode("days").alias("snapshot_day"), lit(0).alias("step"))
        .withColumn("status", explode(lit([*orders.STATUSES, orders.OTHER_STATUS])))
    )
    grouped = deltas.unionByName(date_spine).groupBy("snapshot_day", "status")
    running_total = F.sum("net_change").over(
        Window.partitionBy("status").orderBy("snapshot_day")
    )
    return grouped.agg(F.sum("step").alias("net_change")).select(
        "snapshot_day", "status", running_total.alias("order_count"), "net_change"
    )


def _filter_creates(log: DataFrame) -> DataFrame:
    return log.where(has_op(CREATE) & col("id").isNotNull())
