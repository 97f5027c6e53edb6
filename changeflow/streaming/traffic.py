"""Streaming jobs that monitor the volume, data quality and lateness of the change feed.

They set no watermark, so a late row is counted in its event-time window however late it arrives.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from changeflow import orders
from changeflow.functions.times import microseconds
from changeflow.operators.changes import (
    CREATE,
    DELETE,
    SNAPSHOT_READ,
    UPDATE,
    has_op,
    is_change,
    is_upsert,
)
from changeflow.operators.envelope import dead_letters, parse_envelopes
from changeflow.operators.quality import Cleanser
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.scratch import materialize_with_stats
from changeflow.runtime.settings import SHUFFLE_PARTITIONS
from changeflow.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    MESSAGE,
    ORDER_CHANGE,
    RAW_ORDER,
    TEXT,
    TIME,
    build_schema,
)
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, MaterializedView
from changeflow.streaming.ranges import ChangeLogJob


class ChangeRate(MaterializedView):
    """Hourly counts of change messages by type. The state store holds one row per hour."""

    output_mode = "update"
    # Every state store partition writes files on each trigger, so use few for this small state.
    settings = {SHUFFLE_PARTITIONS.key: "2"}
    _COUNTED_OPS = {
        "creates": CREATE,
        "updates": UPDATE,
        "deletes": DELETE,
        "snapshot_reads": SNAPSHOT_READ,
    }

    def __init__(self, workspace: Workspace):
        count_fields = dict.fromkeys(
            [*self._COUNTED_OPS, "tombstones", "unusable"], LONG
        )
        self.hours = workspace.table(
            "change_rate",
            build_schema(window_start=TIME, **count_fields),
            ["window_start"],
        )
        super().__init__("rate", workspace.checkpoint("change_rate"), self.hours)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_envelopes(stream)
            .groupBy(F.window("msg_timestamp", "1 hour"))
            .agg(
                *(
                    count_if(has_op(op)).alias(name)
                    for name, op in self._COUNTED_OPS.items()
                ),
                count_if(isnull("msg_value")).alias("tombstones"),
                (count("msg_value") - count_if(is_change())).alias("unusable"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def process(self, batch: MicroBatch) -> None:
        if self.hours.has_write(batch.tag):
            # A replay has nothing to write, but Spark only commits state if the batch is evaluated.
            batch.rows.count()
        else:
            self.hours.merge(batch.rows, batch.tag)

    def report(self) -> DataFrame:
        """Return the counts for each hour with at least one message."""
        return self.hours.read()


class DeadLetterQueue(MaterializedView):
    """Stores the raw messages that the Bronze stream skips, for repair and replay.

    Tombstones are excluded because they have no payload to repair.
    """

    def __init__(self, workspace: Workspace):
        self.quarantine = workspace.table(
            "order_dead_letters", build_schema(MESSAGE, reason=TEXT)
        )
        super().__init__(
            "letters", workspace.checkpoint("dead_letters"), self.quarantine
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dead_letters(
            stream.where(isnotnull("msg_value")), RAW_ORDER, orders.KEYS
        )

    def process(self, batch: MicroBatch) -> None:
        self.quarantine.append(batch.rows.hint("rebalance"), batch.tag)

    def report(self) -> DataFrame:
        """Return the message count and the first and last timestamps for each failure reason."""
        dead_letters_df = self.quarantine.read()
        return dead_letters_df.groupBy("reason").agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )


class RejectAlerts(MaterializedView):
    """Tracks the invalid upsert rate over sliding windows and flags those above a threshold.

    Each row's validation result is stored in a table so that duplicate log rows are counted once.
    Unlike streaming state, this stays cheap without a watermark: each batch looks up only its own
    ``seq`` range, and the scan skips all older files.
    """

    def __init__(
        self,
        workspace: Workspace,
        period: timedelta = timedelta(hours=2),
        slide: timedelta = timedelta(minutes=30),
        min_checked: int = 20,
        max_invalid_share: float = 0.25,
        cleanser: Cleanser = orders.CLEANSER,
    ):
        self.verdicts = workspace.table(
            "checked_changes",
            build_schema(seq=LONG, captured_at=TIME, is_invalid=BOOLEAN),
        )
        schema = build_schema(
            window_start=TIME,
            checked=LONG,
            invalid=LONG,
            invalid_share=DOUBLE,
            alert=BOOLEAN,
        )
        self.periods = workspace.table("reject_alerts", schema, ["window_start"])
        checkpoint = workspace.checkpoint("reject_alerts")
        super().__init__("alerts", checkpoint, self.verdicts, self.periods)
        self.period = period
        self.slide = slide
        self.min_checked = min_checked
        self.max_invalid_share = max_invalid_share
        self.cleanser = cleanser

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_invalid = isnotnull(self.cleanser.reject_reason())
        upserts_df = self.cleanser.standardize(stream.where(is_upsert()))
        return upserts_df.select("seq", "captured_at", is_invalid.alias("is_invalid"))

    def process(self, batch: MicroBatch) -> None:
        seen_df = self.verdicts.lookup(batch.rows.select("seq"))
        self.verdicts.append(
            batch.rows.distinct().join(seen_df, "seq", "anti"), batch.tag
        )

        window = F.window(
            "captured_at", _format_interval(self.period), _format_interval(self.slide)
        )
        counts_df = (
            self.verdicts.written(batch.tag)
            .groupBy(window["start"].alias("window_start"))
            .agg(count("*").alias("checked"), count_if("is_invalid").alias("invalid"))
        )
        existing_df = self.periods.lookup(counts_df.select("window_start")).select(
            *counts_df.columns
        )
        num_checked = F.sum("checked")
        num_invalid = F.sum("invalid")
        alert = (num_checked >= self.min_checked) & (
            num_invalid > self.max_invalid_share * num_checked
        )
        updated_df = (
            counts_df.unionByName(existing_df)
            .groupBy("window_start")
            .agg(
                num_checked.alias("checked"),
                num_invalid.alias("invalid"),
                (num_invalid / num_checked).alias("invalid_share"),
                alert.alias("alert"),
            )
        )
        self.periods.merge(updated_df, batch.tag)

    def report(self) -> DataFrame:
        """Return the metrics for each window with at least one upsert."""
        return self.periods.read()


class LateDataQuarantine(ChangeLogJob, MaterializedView):
    """Quarantines log rows that lag too far behind the latest event time of earlier batches.

    A watermark would drop these rows silently, and would advance per trigger rather than per
    ``batch_id``. The cutoff is derived from the persisted ledger table, so it survives restarts.
    """

    def __init__(
        self, workspace: Workspace, allowed_lateness: timedelta = timedelta(minutes=10)
    ):
        self.on_time = workspace.table("on_time_changes", ORDER_CHANGE)
        self.late = workspace.table("late_changes", ORDER_CHANGE)
        self.ledger = workspace.table(
            "lateness_ledger",
            build_schema(
                batch_id=LONG,
                cutoff=TIME,
                on_time_rows=LONG,
                late_rows=LONG,
                oldest_late=TIME,
                newest=TIME,
            ),
        )
        checkpoint = workspace.checkpoint("late_quarantine")
        super().__init__("lateness", checkpoint, self.on_time, self.late, self.ledger)
        self.allowed_lateness = allowed_lateness

    def apply(self, batch: MicroBatch) -> None:
        cutoffs_df = materialize_with_stats(self._cutoffs(batch.rows))
        is_late = (col("captured_at") < col("cutoff")).eqNullSafe(True)
        joined_df = join_many_to_one(batch.rows, cutoffs_df, ["batch_id"])
        in_parallel(
            self.ledger.spark,
            partial(
                self.on_time.append, joined_df.where(~is_late).distinct(), batch.tag
            ),
            partial(self.late.append, joined_df.where(is_late).distinct(), batch.tag),
        )
        written_df = self.on_time.written(batch.tag).unionByName(
            self.late.written(batch.tag)
        )
        batch_stats_df = (
            join_many_to_one(written_df, cutoffs_df, ["batch_id"])
            .groupBy("batch_id", "cutoff")
            .agg(
                count_if(~is_late).alias("on_time_rows"),
                count_if(is_late).alias("late_rows"),
                F.min(when(is_late, col("captured_at"))).alias("oldest_late"),
                F.max("captured_at").alias("newest"),
            )
        )
        self.ledger.append(batch_stats_df, batch.tag)

    def report(self) -> DataFrame:
        """Return each batch's cutoff and its on-time and late row counts."""
        return self.ledger.read().drop("newest")

    def _cutoffs(self, df: DataFrame) -> DataFrame:
        """Compute the lateness ``cutoff`` for each ``batch_id`` in ``df``."""
        batches_df = df.groupBy("batch_id").agg(F.max("captured_at").alias("newest"))
        # An unpartitioned window is safe: there is one row per batch, and ranges are bounded.
        preceding = Window.orderBy("batch_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        stored_max = self.ledger.read().agg(F.max("newest")).scalar()
        max_event_micros = unix_micros(
            greatest(F.max("newest").over(preceding), stored_max)
        )
        cutoff = timestamp_micros(
            max_event_micros - microseconds(self.allowed_lateness)
        )
        return batches_df.select("batch_id", cutoff.alias("cutoff"))


def _format_interval(duration: timedelta) -> str:
    return f"{microseconds(duration)} microseconds"
