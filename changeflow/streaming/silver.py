"""Streaming jobs that cleanse changes into a Silver table and a rejected-records table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    when,
)

from changeflow import orders, schemas
from changeflow.functions.times import utc_week
from changeflow.jobs.silver import load_batches
from changeflow.operators.changes import (
    DELETE,
    LOG_POSITION,
    MESSAGE_POSITION,
    UPDATE,
    is_delete,
    is_upsert,
)
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.quality import Cleanser, last_versions, newest_versions
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.scratch import materialize
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, StreamJob
from changeflow.streaming.ranges import ChangeLogJob

Reducer = Callable[[DataFrame, Cleanser, Sequence[str]], DataFrame]

logger = logging.getLogger(__name__)

# Sentinel batch_id for rows that were already in a table before its stream started.
_FIRST_BATCH = -(2**63)


class SilverJob(ChangeLogJob):
    """Cleanses change rows batch by batch.

    Batches are identified by ``batch_id`` and must arrive complete and in ascending order. The
    result is then independent of the number of batches per trigger. Without that column, each
    micro-batch is treated as one batch. ``reduce`` deduplicates rows by key within a batch.
    If ``propagate_deletes`` is false, Silver retains rows that were deleted at the source.
    """

    def __init__(
        self,
        silver: Table,
        rejected: Table,
        checkpoint: str,
        cleanser: Cleanser = orders.CLEANSER,
        position: Sequence[str] = LOG_POSITION,
        reduce: Reducer = newest_versions,
        propagate_deletes: bool = True,
    ):
        super().__init__("silver", checkpoint, silver, rejected)
        self.silver = silver
        self.rejected = rejected
        self.cleanser = cleanser
        self.position = position
        self.reduce = reduce
        self.propagate_deletes = propagate_deletes

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes_df = stream if self.propagate_deletes else stream.where(is_upsert())
        # In a stream this is the checkpointed micro-batch timestamp, so it is stable on replay.
        return changes_df.withColumn("ingested_at", current_timestamp())

    def process(self, batch: MicroBatch) -> None:
        if "batch_id" in batch.rows.columns:
            super().process(batch)
        else:
            self.apply(
                replace(
                    batch, rows=batch.rows.withColumn("batch_id", lit(batch.number))
                )
            )

    def apply(self, batch: MicroBatch) -> None:
        validated_df = self.reduce(batch.rows, self.cleanser, self.position)
        load_batches(self.silver, self.rejected, validated_df, self.position, batch.tag)


class LiveSilverJob(SilverJob):
    """Validates each order's latest change message per trigger, splitting a backlog by week."""

    batches_recur = True

    def __init__(self, silver: Table, rejected: Table, checkpoint: str):
        super().__init__(
            silver,
            rejected,
            checkpoint,
            position=MESSAGE_POSITION,
            reduce=last_versions,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream).withColumn("batch_id", utc_week("msg_timestamp"))


class FeedSilverJob(SilverJob):
    """Consumes the Bronze change feed: the initial snapshot as one batch, then each change batch.

    Adds a ``source_batch`` column with each row's originating batch, or null for snapshot rows.
    """

    def __init__(self, silver: Table, rejected: Table, checkpoint: str):
        super().__init__(silver, rejected, checkpoint, position=(), reduce=self._judged)

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = {
            "op": when(col("change_type") == "delete", DELETE).otherwise(UPDATE),
            "source_batch": col("batch_id"),
            "batch_id": coalesce("batch_id", lit(_FIRST_BATCH)),
        }
        return super().prepare(stream.withColumns(columns))

    @staticmethod
    def _judged(
        feed_df: DataFrame, cleanser: Cleanser, position: Sequence[str]
    ) -> DataFrame:
        df = cleanser.standardize(feed_df)
        is_snapshot = isnull("source_batch")
        snapshot_df = cleanser.deduplicate(df.where(is_snapshot), orders.TIE_BREAKERS)
        reason = when(is_upsert(), cleanser.reject_reason())
        return snapshot_df.unionByName(df.where(~is_snapshot)).withColumn(
            "reject_reason", reason
        )


class WeeklySilverJob(StreamJob):
    """Validates each order's latest change message per week, regardless of micro-batch boundaries.

    Validation results are persisted. When more messages arrive for a week, the affected orders are
    recomputed from those results, and any superseded version, delete or rejection is retracted.
    """

    def __init__(self, workspace: Workspace, silver: Table):
        keys = [*orders.KEYS, "batch_id"]
        rejected_schema = schemas.build_schema(
            schemas.REJECTED_ORDER, batch_id=schemas.LONG
        )
        result_schema = schemas.build_schema(
            schemas.BRONZE_ORDER, rejected_schema, op=schemas.TEXT
        )
        self.silver = silver
        self.rejected = workspace.table("weekly_rejected_orders", rejected_schema, keys)
        self.verdicts = workspace.table(
            "weekly_verdicts", result_schema, keys, MESSAGE_POSITION
        )
        checkpoint = workspace.checkpoint("weekly_silver")
        super().__init__("silver", checkpoint, silver, self.rejected, self.verdicts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        week = utc_week("msg_timestamp")
        now = current_timestamp()
        return stream.withColumns({"batch_id": week, "ingested_at": now})

    def process(self, batch: MicroBatch) -> None:
        self._keep_starting_rows()
        self.verdicts.merge(
            last_versions(batch.rows, orders.CLEANSER, MESSAGE_POSITION), batch.tag
        )
        incoming_df = self.verdicts.written(batch.tag)
        is_valid = isnull("reject_reason")
        current_df = incoming_df.where(is_valid)
        reject_changes_df = incoming_df.where(~is_valid)
        if batch.number:
            current_df = materialize(
                self.verdicts.lookup(incoming_df.select(*orders.KEYS))
            )
            reject_changes_df = self._revisions(incoming_df, current_df)
        # Use each order's latest valid week. An order with no valid week has no Silver row.
        keyed_df = current_df.where(isnotnull("id")).withColumn("passes", is_valid)
        latest_df = get_max_row_per_group(keyed_df, orders.KEYS, ["passes", "batch_id"])
        num_merged, num_rejected = in_parallel(
            self.silver.spark,
            partial(
                self.silver.merge, latest_df, batch.tag, deleted=is_delete() | ~is_valid
            ),
            partial(
                self.rejected.merge, reject_changes_df, batch.tag, deleted=is_valid
            ),
        )
        logger.info(
            "%s: %d orders settled, %d rejected", batch.tag, num_merged, num_rejected
        )

    def _keep_starting_rows(self) -> None:
        """Store Silver's pre-existing rows as the oldest validation results, as a fallback."""
        if not self.verdicts.exists() and self.silver.exists():
            metadata = {"batch_id": lit(_FIRST_BATCH), "op": lit(UPDATE)}
            self.verdicts.create(
                self.silver.read().withColumns(metadata).to(self.verdicts.schema)
            )

    def _revisions(self, incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Return the results that add or retract a rejection for the affected orders and weeks."""
        keys = list(self.rejected.keys)
        is_valid = isnull("reject_reason")
        affected_df = current_df.join(incoming_df, keys, "left_semi")
        existing_df = self.rejected.lookup(incoming_df.select(*keys))
        invalid_df = affected_df.unionByName(incoming_df.where(isnull("id"))).where(
            ~is_valid
        )
        return invalid_df.unionByName(
            affected_df.where(is_valid).join(existing_df, keys, "left_semi")
        )
