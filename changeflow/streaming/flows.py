"""End-to-end pipelines from a topic to Silver.

Each pipeline has two streams with separate checkpoints. The Silver stream reads only what the Bronze
stream has written, so either can be stopped, resumed or run in a separate application.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from changeflow import schemas
from changeflow.jobs.silver import load_imported_orders
from changeflow.jobs.webhooks import apply_erasures
from changeflow.operators.envelope import parse_changes
from changeflow.operators.webhooks import build_silver_events, explode_requests
from changeflow.sources.layers import OrderTables, WebhookTables
from changeflow.sources.workspace import Workspace
from changeflow.streaming.bronze import BronzeJob
from changeflow.streaming.job import DEFAULT_TRIGGER, AppendJob, MicroBatch, Observer
from changeflow.streaming.silver import LiveSilverJob, WeeklySilverJob


class OrderPipeline:
    """Ingests CDC messages into Bronze, then loads its changes into the Silver and rejected tables.

    Silver validates changes on every trigger or, if ``weekly``, each order's last change per week.
    """

    def __init__(
        self, workspace: Workspace, observer: Observer = nullcontext, weekly=False
    ):
        self.tables = tables = OrderTables.within(workspace)
        self.observer = observer
        self.bronze_job = BronzeJob(
            tables.bronze, workspace.checkpoint("bronze"), tables.changes
        )
        self.silver_job = (
            WeeklySilverJob(workspace, tables.silver)
            if weekly
            else LiveSilverJob(
                tables.silver, tables.rejected, workspace.checkpoint("silver")
            )
        )

    def start_bronze(
        self, messages: DataFrame, trigger: str | None = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the Bronze stream."""
        changes = parse_changes(messages, schemas.RAW_ORDER)
        timestamped_changes = changes.withColumn("read_at", current_timestamp())
        return self.bronze_job.start(timestamped_changes, trigger, self.observer)

    def start_silver(self, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start or resume the Silver stream, backfilling imported Bronze rows on the first run."""
        job = self.silver_job
        changes = job.following(self.tables.changes)
        if job.is_new():
            load_imported_orders(self.tables.bronze, job.silver, job.rejected)
        return job.start(changes, trigger, self.observer)


class RawEventsJob(AppendJob):
    """Appends webhook deliveries, redacting the values of erased contacts."""

    def __init__(self, tables: WebhookTables, checkpoint: str):
        super().__init__("bronze", tables.raw, checkpoint)
        self.erasures = tables.erasures

    def process(self, batch: MicroBatch) -> None:
        self.table.append(apply_erasures(batch.rows, self.erasures), batch.tag)


class WebhookPipeline:
    """Ingests webhook requests into a raw events table and then Silver, without dropping rows."""

    def __init__(self, workspace: Workspace):
        self.tables = tables = WebhookTables.within(workspace)
        self.bronze_job = RawEventsJob(tables, workspace.checkpoint("webhook_bronze"))
        self.silver_job = AppendJob(
            "silver", tables.silver, workspace.checkpoint("webhook_silver")
        )

    def start_bronze(
        self, messages: DataFrame, trigger: str | None = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the Bronze stream."""
        return self.bronze_job.start(explode_requests(messages), trigger)

    def start_silver(self, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start or resume the Silver stream."""
        deliveries = self.silver_job.following(self.tables.raw)
        return self.silver_job.start(
            build_silver_events(deliveries, current_timestamp()), trigger
        )


def process_available_messages(
    pipeline: OrderPipeline | WebhookPipeline, messages: DataFrame
) -> None:
    """Process all available messages through Bronze and Silver, then stop."""
    pipeline.start_bronze(messages, None).awaitTermination()
    pipeline.start_silver(None).awaitTermination()
