"""Streaming jobs that monitor orders and their CDC feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.sources.datasets import (
    read,
    read_stream,
    stream_change_log_batches,
    stream_topic,
)
from changeflow.sources.workspace import Workspace
from changeflow.streaming.flows import OrderPipeline
from changeflow.streaming.freshness import FreshnessMonitor
from changeflow.streaming.job import DEFAULT_TRIGGER, running
from changeflow.streaming.order_views import StatusTotals, StuckOrders
from changeflow.streaming.traffic import (
    ChangeRate,
    DeadLetterQueue,
    LateDataQuarantine,
    RejectAlerts,
)


def stream_change_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of CDC messages by type.

    Late messages are counted in their event-time window. Writes and returns ``change_rate``.
    """
    job = ChangeRate(Workspace.at(spark, output))
    job.drain(stream_topic(spark, data_dir, "order_messages"))
    return job.report()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unusable CDC messages as they arrive, before the broker expires them.

    Writes full messages to ``order_dead_letters`` and returns the count and time range per reason.
    """
    job = DeadLetterQueue(Workspace.at(spark, output))
    job.drain(stream_topic(spark, data_dir, "order_messages"))
    return job.report()


def stream_reject_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: timedelta = timedelta(hours=2),
    slide: timedelta = timedelta(minutes=30),
    min_checked: int = 20,
    max_invalid_share: float = 0.25,
) -> DataFrame:
    """Monitor the invalid row rate over sliding windows and alert when it spikes.

    A window of length ``period`` starts every ``slide``. Its ``alert`` flag is set if it has at
    least ``min_checked`` upserts and more than ``max_invalid_share`` of them fail validation.
    Writes and returns ``reject_alerts``.
    """
    job = RejectAlerts(
        Workspace.at(spark, output), period, slide, min_checked, max_invalid_share
    )
    job.drain(read_stream(spark, data_dir, "order_change_log"))
    return job.report()


def stream_late_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowed_lateness: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Quarantine late-arriving changes and count them per batch.

    A row is late if it was captured before the watermark: the latest capture time in previous
    batches minus ``allowed_lateness``. Writes each row to ``on_time_changes`` or ``late_changes``.
    """
    job = LateDataQuarantine(Workspace.at(spark, output), allowed_lateness)
    job.drain(stream_change_log_batches(spark, data_dir))
    return job.report()


def stream_status_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain order counts and total amounts per status.

    Totals are seeded from Bronze. Each change retracts the order's previous contribution and adds
    the new one. Writes ``status_totals`` after every micro-batch and returns it.
    """
    job = StatusTotals(Workspace.at(spark, output))
    job.seed(read(spark, data_dir, "bronze_orders"))
    job.drain(read_stream(spark, data_dir, "order_change_log"))
    return job.report()


def stream_stuck_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_idle: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Track open orders that have not changed for more than ``max_idle``.

    Idle time is measured against the latest event time in the log, so replays are deterministic.
    Writes and returns ``stuck_orders``, with each order's idle time in hours.
    """
    job = StuckOrders(Workspace.at(spark, output), max_idle)
    job.drain(read_stream(spark, data_dir, "order_change_log"))
    return job.report()


def stream_freshness_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
) -> DataFrame:
    """Measure backlog, throughput and latency for each trigger of the Bronze and Silver streams.

    Both streams run until all available messages are processed. Latency is a change's capture lag
    plus the time from its arrival in the pipeline to the commit.
    """
    workspace = Workspace.at(spark, output)
    monitor = FreshnessMonitor(workspace)
    pipeline = OrderPipeline(workspace, monitor.observe)
    messages = stream_topic(spark, data_dir, "order_messages")
    with (
        running(pipeline.start_bronze(messages, trigger)) as bronze_query,
        running(pipeline.start_silver(trigger)) as silver_query,
    ):
        bronze_query.processAllAvailable()
        silver_query.processAllAvailable()
    return monitor.report(read(spark, data_dir, "order_messages"))
