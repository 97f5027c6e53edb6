"""Per-trigger latency and backlog metrics for the order streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    timestamp_seconds,
    try_divide,
    try_subtract,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from changeflow import orders
from changeflow.functions.times import instant
from changeflow.jobs.maintenance import tidy
from changeflow.operators.changes import SNAPSHOT_READ, has_op, is_applicable
from changeflow.operators.timeline import Timeline, sum_before
from changeflow.runtime.scratch import cached
from changeflow.schemas import LONG, TEXT, TIME, build_schema
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch

Clock = Callable[[], datetime]

_TRIGGER_METRICS_SCHEMA = build_schema(
    stage=TEXT,
    trigger_no=LONG,
    started_at=TIME,
    committed_at=TIME,
    input_rows=LONG,
    applied_rows=LONG,
    min_delay_ms=LONG,
    median_delay_ms=LONG,
    max_delay_ms=LONG,
    median_capture_ms=LONG,
    max_flow_ms=LONG,
)


class FreshnessMonitor:
    """Records trigger metrics for an ``OrderPipeline`` that uses :meth:`observe` as its observer.

    A change's *delay* is the sum of two latencies, which are also recorded: *capture* (source
    change to message send) and *flow* (Bronze read to trigger commit). Time spent in the queue is
    reflected in the backlog instead, so replaying an old archive does not inflate the delay.
    """

    def __init__(self, workspace: Workspace, clock: Clock = partial(datetime.now, UTC)):
        self.clock = clock
        self.logs = {
            stage: workspace.table(f"{stage}_triggers", _TRIGGER_METRICS_SCHEMA)
            for stage in ("bronze", "silver")
        }

    @contextmanager
    def observe(self, batch: MicroBatch) -> Iterator[None]:
        """Time a micro-batch and record its source-to-commit latency metrics."""
        started_at = self.clock()
        is_applied = is_applicable(orders.KEYS)
        source_ts_ms = when(is_applied & ~has_op(SNAPSHOT_READ), col("ts_ms"))
        lag_ms = try_subtract(unix_millis("msg_timestamp"), source_ts_ms)
        # Clamp to zero because the source clock may be ahead of the producer's.
        capture_ms = when(lag_ms < 0, 0).otherwise(lag_ms)
        # Shift the source timestamp forward to exclude the time spent in the queue.
        adjusted_ts_ms = try_subtract(unix_millis("read_at"), capture_ms)
        with cached(batch.rows) as changes:
            stats = changes.agg(
                count("*").alias("input_rows"),
                count_if(is_applied).alias("applied_rows"),
                F.max(adjusted_ts_ms).alias("newest"),
                percentile_approx(adjusted_ts_ms, 0.5).alias("median"),
                F.min(adjusted_ts_ms).alias("oldest"),
                percentile_approx(capture_ms, 0.5).alias("capture_ms"),
                F.min(unix_millis("read_at")).alias("first_read"),
            ).first()
            yield
        committed_at = instant(self.clock())

        def compute_latency_ms(epoch_ms: int | None) -> Column:
            return try_subtract(unix_millis(committed_at), lit(epoch_ms))

        metrics_table = self.logs[batch.job_name]
        metrics_df = metrics_table.row(
            *(batch.job_name, batch.number, instant(started_at), committed_at),
            *(stats.input_rows, stats.applied_rows),
            *(
                compute_latency_ms(stats.newest),
                compute_latency_ms(stats.median),
                compute_latency_ms(stats.oldest),
            ),
            *(stats.capture_ms, compute_latency_ms(stats.first_read)),
        )
        metrics_table.append(metrics_df, batch.tag)
        tidy(metrics_table)

    def report(self, messages: DataFrame) -> DataFrame:
        """Return each trigger's metrics with its throughput and ``backlog_rows`` at commit time.

        Bronze's backlog grows with each row of ``messages``, a batch read of its source, and
        Silver's with each Bronze commit, so the streams never need to count their own sources.
        """
        bronze_metrics, silver_metrics = (table.read() for table in self.logs.values())
        triggers = bronze_metrics.unionByName(silver_metrics)

        def select_deltas(
            df: DataFrame, stage: Column, timestamp: Column, delta: Column
        ) -> DataFrame:
            return df.select(
                stage.alias("stage"), timestamp.alias("at"), delta.alias("change")
            )

        committed_at = col("committed_at")
        message_second = timestamp_seconds(unix_seconds("msg_timestamp"))
        backlog_deltas = (
            select_deltas(messages, lit("bronze"), message_second, lit(1))
            .unionByName(
                select_deltas(
                    bronze_metrics, lit("silver"), committed_at, col("applied_rows")
                )
            )
            .unionByName(
                select_deltas(triggers, col("stage"), committed_at, -col("input_rows"))
            )
        )
        net_deltas = backlog_deltas.groupBy("stage", "at").agg(
            F.sum("change").alias("change")
        )
        timeline = Timeline.of(
            net_deltas, ["stage"], ["at"], sized_by=backlog_deltas
        ).measure(waiting=sum_before(col("change")))
        backlog = timeline.rows.select(
            "stage",
            col("at").alias("committed_at"),
            # Clamp to zero because a producer's clock may be ahead of ours.
            greatest(col("waiting") + col("change"), lit(0)).alias("backlog_rows"),
        )
        duration_seconds = (unix_micros(committed_at) - unix_micros("started_at")) / 1e6
        return triggers.join(backlog, ["stage", "committed_at"]).select(
            *_TRIGGER_METRICS_SCHEMA.names,
            try_divide("input_rows", duration_seconds).alias("rows_per_second"),
            "backlog_rows",
        )
