"""Streaming jobs that maintain a raw current-state table from CDC records."""

from collections.abc import Sequence

from pyspark.sql.functions import col, lit, when

from changeflow.jobs.bronze import apply_batch
from changeflow.operators.changes import (
    LOG_POSITION,
    MESSAGE_POSITION,
    filter_applicable_changes,
    is_upsert,
    get_net_changes,
    with_change_type,
)
from changeflow.operators.keyed import get_latest_per_key
from changeflow.runtime.scratch import cached, materialize
from changeflow.schemas import LONG, TEXT, build_schema
from changeflow.sources.catalog import merge_changes
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, StreamJob
from changeflow.streaming.ranges import ChangeLogJob


class BronzeJob(StreamJob):
    """Merges a CDC stream into a table, creating the table from the first upserts.

    The job never reads the table, so the cost of a batch is independent of the table size.
    If ``change_log`` is set, applied changes are also appended to it for downstream jobs.
    """

    def __init__(
        self,
        bronze: Table,
        checkpoint: str,
        change_log: Table | None = None,
        position: Sequence[str] = MESSAGE_POSITION,
    ):
        super().__init__(
            "bronze", checkpoint, bronze, *([change_log] if change_log else [])
        )
        self.bronze = bronze
        self.change_log = change_log
        self.position = position

    def process(self, batch: MicroBatch) -> None:
        if self.change_log is None:
            apply_batch(self.bronze, batch.rows, self.position, batch.tag)
            return
        with cached(batch.rows) as changes:
            counts = apply_batch(self.bronze, changes, self.position, batch.tag)
            if counts is None or counts.upserts or counts.deletes:
                self.change_log.append(
                    filter_applicable_changes(changes, self.bronze.keys), batch.tag
                )


class CatalogJob(StreamJob):
    """Merges a CDC stream into a catalog table that supports ``MERGE INTO``.

    Replaying a micro-batch after a failure inserts duplicates of its null-key rows.
    """

    def __init__(
        self,
        table: str,
        keys: Sequence[str],
        checkpoint: str,
        position: Sequence[str] = MESSAGE_POSITION,
    ):
        super().__init__("merge", checkpoint)
        self.table = table
        self.keys = keys
        self.position = position

    def process(self, batch: MicroBatch) -> None:
        merge_changes(self.table, batch.rows, self.keys, self.position)


class ChangeFeedJob(ChangeLogJob):
    """Applies a change log to Bronze and writes a change data feed for downstream consumers.

    The ``feed`` starts with Bronze's rows labeled ``snapshot``, followed by each batch's net
    ``insert``, ``update`` and ``delete`` rows.
    """

    def __init__(self, workspace: Workspace, bronze: Table):
        self.bronze = bronze
        self.feed = workspace.table(
            "bronze_feed",
            build_schema(build_schema(batch_id=LONG, change_type=TEXT), bronze.schema),
        )
        super().__init__("feed", workspace.checkpoint("feed"), self.feed, bronze)

    def open_feed(self) -> None:
        """Initialize the feed with a snapshot of Bronze, unless the feed already exists."""
        if not self.feed.exists():
            snapshot_cols = {"batch_id": lit(None), "change_type": lit("snapshot")}
            self.feed.append(self.bronze.read().withColumns(snapshot_cols))

    def apply(self, batch: MicroBatch) -> None:
        keys = self.bronze.keys
        value_cols = [name for name in self.bronze.schema.names if name not in keys]
        net_changes = materialize(
            get_net_changes(batch.rows, keys, LOG_POSITION, per=["batch_id"])
        )
        feed_df = (
            with_change_type(
                net_changes, self.bronze.lookup(net_changes.select(*keys)), keys
            )
            .where(col("change_type").isNotNull())
            .withColumns({name: when(is_upsert(), col(name)) for name in value_cols})
        )
        self.feed.append(feed_df, batch.tag)
        latest_changes = get_latest_per_key(
            self.feed.written(batch.tag), keys, ["batch_id"]
        )
        self.bronze.merge(
            latest_changes, batch.tag, deleted=col("change_type") == "delete"
        )
