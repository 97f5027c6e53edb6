"""Scenario tests for the streaming jobs. All orders and contacts are synthetic."""

import logging
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from changeflow import orders, schemas
from changeflow.jobs import maintenance
from changeflow.plans import monitors
from changeflow.plans.catalog import QUERIES
from changeflow.runtime.settings import MAX_BATCH_BYTES, overridden
from changeflow.sources.datasets import read
from changeflow.sources.layers import OrderTables
from changeflow.streaming.contact_views import ContactSessions
from changeflow.streaming.flows import OrderPipeline, process_available_messages
from changeflow.streaming.job import AppendJob
from changeflow.streaming.order_views import StatusTotals, StuckOrders
from changeflow.streaming.silver import SilverJob
from changeflow.streaming.traffic import RejectAlerts
from tests.support import (
    SQL_CHECKS,
    assert_same_rows,
    at,
    change,
    envelope,
    event,
    make_df,
    make_message,
    order,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def arriving(spark, workspace):
    """Provide a function that appends rows to the input table and returns a stream of all its rows."""

    def append_and_stream(*rows, schema=schemas.ORDER_CHANGE):
        input_table = workspace.table("inbox", schema)
        input_table.append(make_df(spark, schema, list(rows)))
        return input_table.follow()

    return append_and_stream


@pytest.fixture
def silver_job(workspace):
    tables = OrderTables.within(workspace)
    return SilverJob(tables.silver, tables.rejected, workspace.checkpoint("silver"))


def topic(append_and_stream, *values):
    return append_and_stream(
        *(make_message(*record) for record in enumerate(values)), schema=schemas.MESSAGE
    )


def test_orders_are_split_into_valid_and_rejected(workspace, arriving, caplog):
    created_orders = [
        *(
            order(order_id, status=status)
            for order_id, status in enumerate(orders.STATUSES)
        ),
        order(10, name=None, amount=None),
        order(11, amount=None),
        order(12, amount=0),
        order(13, amount=-1),
        order(14, status="LOST"),
        order(20),
        order(21, name="  Bo  "),
        order(22),
    ]
    later_changes = [
        envelope("u", after=order(20, status=status))
        for status in ("PENDING", "COMPLETED")
    ]
    later_changes += [envelope("d", order(22)), None]
    values = [envelope("c", after=row) for row in created_orders] + later_changes
    pipeline = OrderPipeline(workspace)
    with caplog.at_level(logging.INFO, "changeflow"):
        process_available_messages(pipeline, topic(arriving, *values))

    assert pipeline.tables.bronze.read().count() == 11
    assert collect_sorted_rows(
        pipeline.tables.silver.read(), "id", "customer_name", "status"
    ) == [
        *((order_id, "Ada", status) for order_id, status in enumerate(orders.STATUSES)),
        (20, "Ada", "COMPLETED"),
        (21, "Bo", "NEW"),
    ]
    assert collect_sorted_rows(
        pipeline.tables.rejected.read(), "id", "reject_reason"
    ) == [
        (10, "Missing customer_name"),
        (11, "Missing amount"),
        (12, "Invalid amount — must be > 0"),
        (13, "Invalid amount — must be > 0"),
        (14, "Invalid status value"),
    ]
    assert "14 upserts, 1 deletes, 1 ignored" in caplog.text
    assert "6 valid, 5 rejected" in caplog.text


def test_messages_without_changes_create_no_table(workspace, arriving):
    pipeline = OrderPipeline(workspace)
    process_available_messages(pipeline, topic(arriving, None, "ping", envelope("t")))
    assert not any(
        Path(table.path).exists() for table in vars(pipeline.tables).values()
    )


def test_delete_only_batch_creates_no_table(workspace, arriving):
    pipeline = OrderPipeline(workspace)
    process_available_messages(pipeline, topic(arriving, envelope("d", order(1))))
    assert not any(table.exists() for table, _ in pipeline.tables.layouts())


def test_run_without_new_messages_writes_nothing(workspace, arriving):
    pipeline = OrderPipeline(workspace)
    stream = topic(arriving, envelope("c", after=order(None)))
    process_available_messages(pipeline, stream)
    histories = [table.history() for table in vars(pipeline.tables).values()]
    process_available_messages(pipeline, stream)
    assert [table.history() for table in vars(pipeline.tables).values()] == histories


@pytest.mark.parametrize("name", ["bronze_stream", "medallion_flow"])
def test_large_archive_is_streamed_in_multiple_batches(
    spark, odd_dir, workspace, tmp_path, name
):
    archive = read(spark, str(odd_dir), "order_messages")
    archive.repartition(3).write.parquet(str(tmp_path / "order_messages.parquet"))
    with overridden(spark, {MAX_BATCH_BYTES.key: "1"}):
        result = QUERIES[name](spark, str(tmp_path), workspace.root)
    assert len(OrderTables.within(workspace).bronze.history()) == 3
    assert_same_rows(result, run_sql(odd_dir, SQL_CHECKS[name]))


def test_new_checkpoint_is_rejected_for_tables_with_committed_batches(
    workspace, arriving, silver_job
):
    stream = arriving(change(1, "c", 1))
    silver_job.drain(stream)
    with pytest.raises(ValueError, match="another checkpoint"):
        SilverJob(
            silver_job.silver, silver_job.rejected, workspace.checkpoint("new")
        ).drain(stream)


def test_invalid_version_supersedes_valid_version_only_within_same_batch(
    arriving, silver_job
):
    change_log = [change(1, "c", 1), change(2, "c", 2), change(3, "u", 2, amount=0)]
    silver_job.drain(arriving(*change_log, change(4, "u", 1, batch_id=1, amount=0)))
    assert collect_sorted_rows(silver_job.silver.read(), "id", "amount") == [(1, 10.0)]
    assert collect_sorted_rows(silver_job.rejected.read(), "id") == [(1,), (2,)]


def test_without_batch_ids_each_trigger_is_a_batch(arriving, silver_job):
    silver_job.drain(arriving(change(1, "c", 1)).drop("batch_id"))
    assert not silver_job.rejected.exists()
    silver_job.drain(arriving(change(2, "u", 1, amount=0)).drop("batch_id"))
    assert collect_sorted_rows(silver_job.silver.read(), "id", "amount") == [(1, 10.0)]


def test_silver_can_keep_deleted_orders(workspace, arriving):
    tables = OrderTables.within(workspace)
    checkpoint = workspace.checkpoint("silver")
    job = SilverJob(tables.silver, tables.rejected, checkpoint, propagate_deletes=False)
    job.drain(arriving(change(1, "c", 1), change(2, "d", 1, batch_id=1)))
    assert collect_sorted_rows(tables.silver.read(), "id") == [(1,)]


def test_consumer_reads_each_row_exactly_once_across_compactions(workspace):
    source, sink = (
        workspace.table(name, schemas.build_schema(n=schemas.LONG)) for name in "ab"
    )
    job = AppendJob("copy", sink, workspace.checkpoint("copy"))
    query = job.start(job.following(source), "10 milliseconds")
    try:
        for number in range(maintenance.MAX_SEGMENTS + 2):
            source.append(source.row(number))
            maintenance.tidy(source, max_segments=5)
            query.processAllAvailable()
    finally:
        query.stop()
    job.drain(job.following(source))
    assert collect_sorted_rows(sink.read()) == [
        (number,) for number in range(maintenance.MAX_SEGMENTS + 2)
    ]
    assert len(sink.segments()) <= maintenance.MAX_SEGMENTS


def test_new_consumer_is_rejected_when_source_cannot_be_fully_streamed(workspace):
    source, sink = (
        workspace.table(name, schemas.build_schema(n=schemas.LONG)) for name in "ab"
    )
    source.overwrite(source.row(1))
    with pytest.raises(ValueError, match="cannot be followed"):
        AppendJob("copy", sink, workspace.checkpoint("copy")).following(source)


def test_retracting_large_amount_preserves_total_precision(workspace, arriving):
    job = StatusTotals(workspace)
    job.drain(arriving(change(1, "c", 1, amount=0.1), change(2, "c", 2, amount=1e300)))
    job.drain(arriving(change(3, "d", 2)))
    assert collect_sorted_rows(job.report()) == [("NEW", 1, 0.1)]


def test_advancing_event_time_marks_idle_order_as_stuck(workspace, arriving):
    job = StuckOrders(workspace)
    job.drain(
        arriving(change(1, "c", 1), change(2, None, None, captured_at=at(hours=72)))
    )
    assert collect_sorted_rows(job.report()) == []
    job.drain(arriving(change(3, None, None, captured_at=at(hours=73))))
    assert collect_sorted_rows(job.report(), "id", "idle_hours") == [(1, 73)]
    job.drain(arriving(change(4, "u", 1, status="COMPLETED")))
    assert collect_sorted_rows(job.report()) == []


def test_alerts_count_late_rows_but_not_late_duplicates(workspace, arriving):
    hour = timedelta(hours=1)
    job = RejectAlerts(workspace, period=hour, slide=hour, min_checked=1)
    invalid_change = change(1, "c", None)
    job.drain(arriving(invalid_change, change(2, "c", 2, captured_at=at(days=1))))
    job.drain(arriving(invalid_change, change(3, "c", 3)))
    expected = [(at(), 2, 1, True), (at(days=1), 1, 0, False)]
    assert (
        collect_sorted_rows(job.report(), "window_start", "checked", "invalid", "alert")
        == expected
    )


def test_late_event_merges_two_sessions(workspace, arriving):
    job = ContactSessions(workspace, max_gap=timedelta(milliseconds=10))
    deliver = partial(arriving, schema=schemas.WEBHOOK_DELIVERY)
    job.drain(deliver(event(1, 0, "email"), event(1, 20, "phone")))
    assert collect_sorted_rows(job.report()) == [(1, 0, 0, 1, 1), (1, 20, 20, 1, 1)]
    job.drain(deliver(event(1, 10, "email"), event(1, 0, "notes")))
    assert collect_sorted_rows(job.report()) == [(1, 0, 20, 3, 3)]


def test_freshness_accounts_for_every_message(spark, odd_dir, tmp_path):
    archive = read(spark, str(odd_dir), "order_messages")
    archive.repartition(3).write.parquet(str(tmp_path / "order_messages.parquet"))
    with overridden(spark, {MAX_BATCH_BYTES.key: "1"}):
        report = monitors.stream_freshness_monitor(
            spark, str(tmp_path), trigger="100 milliseconds"
        )
    triggers = report.orderBy("committed_at").collect()
    backlog = {
        "bronze": read(spark, str(odd_dir), "order_messages").count(),
        "silver": 0,
    }
    for trigger in triggers:
        backlog[trigger.stage] -= trigger.input_rows
        if trigger.stage == "bronze":
            backlog["silver"] += trigger.applied_rows
        assert trigger.backlog_rows == backlog[trigger.stage]
        assert trigger.started_at < trigger.committed_at and trigger.rows_per_second > 0
        assert (
            0 < trigger.min_delay_ms <= trigger.median_delay_ms <= trigger.max_delay_ms
        )
        duration = trigger.committed_at - trigger.started_at
        assert (
            duration <= timedelta(milliseconds=trigger.max_flow_ms) < timedelta(hours=1)
        )
    assert backlog == {"bronze": 0, "silver": 0}
    assert sum(trigger.stage == "bronze" for trigger in triggers) > 1
