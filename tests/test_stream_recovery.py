"""Test that streams produce the same tables regardless of input batching or failure point.

Each test delivers an edge-case table in chunks. A crash is injected once after every write of every
micro-batch, and the stream is then restarted from its checkpoint. Each test runs a second time
with its tables compacted after every batch, to exercise compaction as a long-running job would.
"""

from functools import partial
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_seconds,
)

from changeflow import orders
from changeflow.functions.times import utc_week
from changeflow.jobs.maintenance import MAX_SEGMENTS, tidy
from changeflow.operators.envelope import parse_changes
from changeflow.operators.stacking import union_with_label
from changeflow.operators.webhooks import explode_requests
from changeflow.plans.replay import split_into_chunks
from changeflow.schemas import LONG, RAW_ORDER
from changeflow.sources.datasets import read
from changeflow.sources.layers import OrderTables
from changeflow.sources.tables import Table
from changeflow.streaming import contact_views, order_views, traffic
from changeflow.streaming.bronze import BronzeJob, ChangeFeedJob
from changeflow.streaming.flows import (
    OrderPipeline,
    WebhookPipeline,
    process_available_messages,
)
from changeflow.streaming.job import AppendJob
from changeflow.streaming.silver import SilverJob
from tests.support import SQL_CHECKS, assert_same_rows, collect_sorted_rows, run_sql

CRASH_MESSAGE = "simulated crash"


def at_random(rows):
    """Split rows into three pseudorandom chunks, spreading duplicates across them."""
    bucketed_df = rows.withColumn(
        "part", pmod(F.hash(monotonically_increasing_id()), lit(3))
    )
    return [bucketed_df.where(col("part") == part).drop("part") for part in range(3)]


def by_batch(rows):
    return split_into_chunks(rows, col("batch_id"), 3)


@pytest.fixture(params=[MAX_SEGMENTS, 1], ids=["unfolded", "folded"])
def deliver(request, spark, workspace, odd_dir, monkeypatch):
    """Feed an input table in chunks to ``run``, which drains a stream, while injecting crashes."""
    monkeypatch.setattr(
        "changeflow.streaming.job.tidy", partial(tidy, max_segments=request.param)
    )
    original_publish = Table._publish

    def publish_and_crash(table, *args):
        original_publish(table, *args)
        raise OSError(CRASH_MESSAGE)

    def deliver_all(table_name, split, run):
        df = read(spark, str(odd_dir), table_name)
        input_table = workspace.table("inbox", df.schema)
        crash_count = 0
        for chunk in split(df):
            input_table.append(chunk)
            with monkeypatch.context() as patch:
                patch.setattr(Table, "_publish", publish_and_crash)
                while not runs_without_crash(run, input_table.follow()):
                    crash_count += 1
                    assert crash_count < 30, "a write is being repeated"
        assert crash_count >= 3

    return deliver_all


def runs_without_crash(run, stream) -> bool:
    try:
        run(stream)
    except StreamingQueryException as exc:
        if CRASH_MESSAGE not in str(exc):
            raise
        return False
    return True


@pytest.fixture
def check(odd_dir):
    def assert_matches_sql(result, query_name):
        expected = run_sql(odd_dir, SQL_CHECKS[query_name])
        assert_same_rows(result.select(*expected.column_names), expected)

    return assert_matches_sql


def test_bronze(workspace, deliver, check):
    job = BronzeJob(
        OrderTables.within(workspace).bronze, workspace.checkpoint("bronze")
    )
    deliver(
        "order_messages",
        at_random,
        lambda stream: job.drain(parse_changes(stream, RAW_ORDER)),
    )
    check(job.bronze.read(), "bronze_stream")


def test_silver(workspace, deliver, check):
    tables = OrderTables.within(workspace)
    silver = tables.silver.widened(seq=LONG, batch_id=LONG)
    rejected = tables.rejected.widened(seq=LONG, batch_id=LONG)
    job = SilverJob(silver, rejected, workspace.checkpoint("silver"))
    deliver("order_change_log", by_batch, job.drain)
    combined_df = union_with_label(silver=silver.read(), rejected=rejected.read())
    check(combined_df, "silver_stream")
    timestamp_counts = combined_df.groupBy("batch_id").agg(
        count_distinct("ingested_at").alias("stamps")
    )
    assert set(collect_sorted_rows(timestamp_counts, "stamps")) == {(1,)}


@pytest.mark.parametrize("weekly", [False, True], ids=["live", "weekly"])
def test_order_pipeline(workspace, deliver, check, weekly):
    pipeline = OrderPipeline(workspace, weekly=weekly)
    deliver(
        "order_messages",
        (
            at_random
            if weekly
            else lambda rows: split_into_chunks(rows, utc_week("msg_timestamp"), 2)
        ),
        lambda stream: process_available_messages(pipeline, stream),
    )
    bronze = pipeline.tables.bronze.read().withColumnRenamed(
        "updated_at", "updated_at_text"
    )
    silver = pipeline.tables.silver.read()
    rejected = pipeline.silver_job.rejected.read()
    check(
        union_with_label(bronze=bronze, silver=silver, rejected=rejected),
        "medallion_flow",
    )


def test_change_feed(spark, workspace, odd_dir, deliver, check):
    bronze = workspace.seeded(
        "bronze", read(spark, str(odd_dir), "bronze_orders"), orders.KEYS
    )
    job = ChangeFeedJob(workspace, bronze)
    job.open_feed()
    sink = workspace.table("received", job.feed.schema)
    consumer = AppendJob("follower", sink, workspace.checkpoint("follower"))

    def run(stream):
        job.drain(stream)
        consumer.drain(consumer.following(job.feed))

    deliver("order_change_log", by_batch, run)
    check(sink.read(), "bronze_change_feed")


def test_webhook_pipeline(spark, workspace, odd_dir, deliver, check):
    pipeline = WebhookPipeline(workspace)
    pipeline.tables.raw.append(read(spark, str(odd_dir), "bronze_webhooks"))
    deliver(
        "webhook_messages",
        at_random,
        lambda stream: process_available_messages(pipeline, stream),
    )
    check(pipeline.tables.silver.read(), "webhook_flow")
    assert pipeline.tables.silver.read().where(isnull("processed_at")).isEmpty()


def test_change_rate(workspace, deliver, check):
    job = traffic.ChangeRate(workspace)
    deliver("order_messages", at_random, job.drain)
    check(job.hours.read(), "stream_change_rate")


def test_dead_letters(workspace, deliver, check):
    job = traffic.DeadLetterQueue(workspace)
    deliver("order_messages", at_random, job.drain)
    check(job.report(), "stream_dead_letters")


def test_reject_alerts(workspace, deliver, check):
    job = traffic.RejectAlerts(workspace)
    deliver("order_change_log", at_random, job.drain)
    check(job.periods.read(), "stream_reject_alerts")


def test_late_quarantine(spark, workspace, odd_dir, deliver, check):
    job = traffic.LateDataQuarantine(workspace)
    deliver("order_change_log", by_batch, job.drain)
    check(job.report(), "stream_late_quarantine")
    change_log = read(spark, str(odd_dir), "order_change_log").distinct()
    assert_same_rows(job.on_time.read().union(job.late.read()), change_log)
    assert job.late.read().count() == job.report().agg(F.sum("late_rows")).first()[0]


def test_status_totals(spark, workspace, odd_dir, deliver, check):
    job = order_views.StatusTotals(workspace)
    job.seed(read(spark, str(odd_dir), "bronze_orders"))
    deliver("order_change_log", at_random, job.drain)
    check(job.report(), "stream_status_totals")


@pytest.mark.parametrize(
    "cut",
    [at_random, lambda rows: split_into_chunks(rows, unix_seconds("captured_at"), 3)],
    ids=["at random", "as the clock advances"],
)
def test_stuck_orders(workspace, deliver, check, cut):
    job = order_views.StuckOrders(workspace)
    deliver("order_change_log", cut, job.drain)
    check(job.report(), "stream_stuck_orders")


def test_order_history(workspace, deliver, check):
    def split_in_order_with_replays(rows):
        return accumulate(
            split_into_chunks(rows, col("seq"), 3), lambda acc, chunk: acc.union(chunk)
        )

    job = order_views.OrderHistory(workspace)
    deliver("order_change_log", split_in_order_with_replays, job.drain)
    check(job.report(), "order_history_scd2")


def test_event_deduplication(spark, workspace, odd_dir, deliver, check):
    job = contact_views.EventDeduplicator(workspace)
    deliver("bronze_webhooks", at_random, job.drain)
    check(job.events.read(), "stream_webhook_dedup")
    missing_id_df = read(spark, str(odd_dir), "bronze_webhooks").where(
        isnull("event_id")
    )
    assert_same_rows(job.quarantine.read(), missing_id_df)


def test_contact_properties(workspace, deliver, check):
    job = contact_views.ContactProperties(workspace)
    deliver(
        "webhook_messages",
        at_random,
        lambda stream: job.drain(explode_requests(stream)),
    )
    check(job.properties.read(), "stream_contact_properties")


def test_edit_sessions(workspace, deliver, check):
    job = contact_views.ContactSessions(workspace)
    deliver("bronze_webhooks", at_random, job.drain)
    check(job.report(), "stream_edit_sessions")


def test_creation_followups(workspace, deliver, check):
    job = contact_views.CreationFollowups(workspace)
    deliver("bronze_webhooks", at_random, job.drain)
    check(job.followups.read(), "stream_creation_followup")
