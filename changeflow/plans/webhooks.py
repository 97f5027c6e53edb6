"""Plans for ingesting webhook requests and maintaining the event tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.times import instant
from changeflow.jobs import webhooks as loads
from changeflow.operators import webhooks
from changeflow.operators.envelope import MESSAGE_ID
from changeflow.sources.datasets import (
    get_dataset_path,
    read,
    read_stream,
    read_topic,
    stream_topic,
)
from changeflow.sources.layers import WebhookTables
from changeflow.sources.workspace import Workspace
from changeflow.streaming.contact_views import EventDeduplicator
from changeflow.streaming.flows import WebhookPipeline, process_available_messages

PROCESSED_AT = datetime(2025, 3, 31, tzinfo=UTC)


def webhook_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archived webhook requests into one typed row per event.

    A valid body is an event object or an array of them. Any other body produces no rows.
    """
    return webhooks.explode_requests(read_topic(spark, data_dir, "webhook_messages"))


def webhook_project(
    spark: SparkSession, data_dir: str, processed_at: datetime = PROCESSED_AT
) -> DataFrame:
    """Project the Bronze events to the Silver schema and add the processing timestamp."""
    events_df = webhooks.project_events(read(spark, data_dir, "bronze_webhooks"))
    return events_df.withColumn("processed_at", instant(processed_at))


def webhook_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected events with null property names and values filled with ``N/A``."""
    return webhooks.fill_defaults(webhook_project(spark, data_dir))


def webhook_bronze_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the webhook requests into a new Bronze table.

    Each request is exploded into events, with the request timestamp as ``received_at``. The table
    records every delivery, so retries are not deduplicated. Writes and returns ``bronze_webhooks``.
    """
    pipeline = WebhookPipeline(Workspace.at(spark, output))
    pipeline.start_bronze(
        stream_topic(spark, data_dir, "webhook_messages"), None
    ).awaitTermination()
    return pipeline.tables.raw.read()


def webhook_bronze_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the webhook requests and append their events to the existing Bronze table."""
    pipeline = _create_flow_with_history(Workspace.at(spark, output), data_dir)
    pipeline.start_bronze(
        stream_topic(spark, data_dir, "webhook_messages"), None
    ).awaitTermination()
    return pipeline.tables.raw.read()


def webhook_silver_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    processed_at: datetime = PROCESSED_AT,
) -> DataFrame:
    """Load the Bronze events into a new Silver table, then rerun the load to show it is idempotent.

    Each file is loaded once, so a scheduler can rerun the load as files arrive. Writes and returns
    ``silver_webhooks``, which has one row per Bronze row.
    """
    silver = WebhookTables.within(Workspace.at(spark, output)).silver
    for _ in range(2):
        loads.load_silver(
            silver, get_dataset_path(data_dir, "bronze_webhooks"), instant(processed_at)
        )
    return silver.read()


def webhook_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the webhook pipeline end to end, from the requests through Bronze to Silver.

    Silver streams from Bronze with its own checkpoint. It first processes the existing rows, then
    resumes to process those appended from the new requests. Returns the Silver table.
    """
    pipeline = _create_flow_with_history(Workspace.at(spark, output), data_dir)
    pipeline.start_silver(None).awaitTermination()
    process_available_messages(
        pipeline, stream_topic(spark, data_dir, "webhook_messages")
    )
    return pipeline.tables.silver.read().drop("processed_at")


def webhook_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine requests that contain no events, or contain events missing identifying fields.

    The full requests are written to ``webhook_quarantine``. Returns each request's message
    position, timestamp, ``reason``, and counts of total and incomplete events.
    """
    dead_letters_df = webhooks.dead_letters(
        read_topic(spark, data_dir, "webhook_messages")
    )
    quarantine_df = Workspace.at(spark, output).publish(
        "webhook_quarantine", dead_letters_df
    )
    return quarantine_df.select(
        *MESSAGE_ID, "msg_timestamp", "reason", "event_count", "incomplete_count"
    )


def webhook_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append only the events that are not already in Bronze, and return them.

    Senders reuse event ids, so the deduplication key is every event field except the attempt
    number. Only the first delivery of an event is appended, and reruns are idempotent.
    """
    tables = _create_flow_with_history(Workspace.at(spark, output), data_dir).tables
    return loads.load_new_events(tables, webhook_explode(spark, data_dir))


def stream_webhook_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, regardless of how often or how late events are redelivered.

    The ``unique_events`` table serves as the deduplication state, so no watermark bounds it.
    Deliveries without an event id go to ``unidentified_events``. Returns the unique events.
    """
    job = EventDeduplicator(Workspace.at(spark, output))
    job.drain(read_stream(spark, data_dir, "bronze_webhooks"))
    return job.report()


def webhook_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts and delivery latency per account and day.

    An event is counted on the day of its first delivery. Its latency is measured from the event
    time to that delivery.
    """
    return webhooks.build_delivery_report(read(spark, data_dir, "bronze_webhooks"))


def _create_flow_with_history(workspace: Workspace, data_dir: str) -> WebhookPipeline:
    workspace.seeded(
        "bronze_webhooks", read(workspace.spark, data_dir, "bronze_webhooks")
    )
    return WebhookPipeline(workspace)
