"""Tests for reruns with new, late, redelivered or modified input. All data is synthetic."""

import os
import shutil
import time
from contextlib import nullcontext, suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from changeflow import orders, schemas
from changeflow.jobs import maintenance
from changeflow.jobs.loads import load_once
from changeflow.jobs.webhooks import IncompleteErasure
from changeflow.operators.quality import Rule
from changeflow.plans.catalog import QUERIES
from changeflow.plans.silver import LINE_ITEM_CLEANSER
from changeflow.runtime.settings import MAX_BATCH_BYTES, overridden
from changeflow.sources.datasets import read
from changeflow.streaming.flows import OrderPipeline, process_available_messages
from changeflow.streaming.job import AppendJob
from changeflow.streaming.ranges import BYTES_PER_ROW
from tests.support import (
    SQL_CHECKS,
    make_arrow_table,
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

ID_SCHEMA = schemas.build_schema(id=schemas.LONG)
EMAIL_CHANGE_EVENT = """{"eventId": 5, "objectId": 1, "occurredAt": 10, "propertyName": "email",
    "subscriptionType": "contact.propertyChange", "propertyValue": "new@example.test"}"""
DELETION_EVENT = '{"eventId": 6, "objectId": 1, "occurredAt": 20, "subscriptionType": "contact.deletion"}'


def test_resumed_stream_reads_file_with_month_old_mtime(add, query):
    add("order_messages", make_message(0, envelope("c", after=order(1))))
    assert query("bronze_stream", "id") == [(1,)]
    late_file = add("order_messages", make_message(1, envelope("c", after=order(2))))
    os.utime(late_file, (0, time.time() - 30 * 86400))
    assert query("bronze_stream", "id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("name", "first", "second"),
    [
        ("cdc_apply_batch", [None, 1, 2], [None, 2, 3]),
        ("table_bootstrap", [None, 1, 2], [None, 2, 3]),
        ("silver_batch", [None, 1, 2], [None, 2, 3]),
        ("stream_resume", [None, 1, 2], [None, 2, 3]),
        ("rejected_append", [None], [None, 3]),
    ],
)
def test_new_change_log_rows_are_applied_exactly_once(add, query, name, first, second):
    log = [change(1, "c", 1), change(2, "c", 2), change(3, "c", None)]
    add("order_change_log", *log, file="log")
    assert query(name, "id") == list(zip(first))
    add(
        "order_change_log",
        *log,
        change(4, "d", 1, 1),
        change(5, "c", 3, 1, amount=0),
        file="log",
    )
    assert query(name, "id") == query(name, "id") == list(zip(second))


@pytest.mark.parametrize(
    "name", ["bronze_schema_evolution", "dead_letter_replay", "bronze_stream_resume"]
)
def test_new_archive_messages_are_applied_exactly_once(add, query, name):
    add(
        "order_messages",
        *(make_message(n, envelope("c", after=order(n or None))) for n in range(2)),
    )
    assert query(name, "id") == [(None,), (1,)]
    add("order_messages", make_message(2, envelope("c", after=order(2))))
    assert query(name, "id") == query(name, "id") == [(None,), (1,), (2,)]


def test_backfill_picks_up_new_bronze_rows(add, query):
    add("bronze_orders", order(1), order(None), order(None))
    query("silver_backfill")
    add("bronze_orders", order(2), order(3, amount=0))
    expected = [("rejected", None)] * 2 + [
        ("rejected", 3),
        ("silver", 1),
        ("silver", 2),
    ]
    for _ in range(2):
        assert query("silver_backfill", "layer", "id") == expected


def test_changed_rules_take_effect(spark, odd_dir, workspace):
    cleanse = QUERIES["custom_rules_cleanse"]
    row_count = cleanse(spark, str(odd_dir), workspace.root).count()
    reject_all_cleanser = replace(LINE_ITEM_CLEANSER, rules=[Rule("No", "true")])
    rerun_df = cleanse(spark, str(odd_dir), workspace.root, reject_all_cleanser)
    assert collect_sorted_rows(rerun_df, "reject_reason") == [("No",)] * row_count


def test_interrupted_load_completes_before_next_load(spark, workspace):
    first_table = workspace.table("first", ID_SCHEMA)
    second_table = workspace.table("second", ID_SCHEMA)

    def append_then_fail(df, tag):
        first_table.append(df, tag)
        raise OSError("simulated crash")

    with pytest.raises(OSError):
        load_once(first_table, "numbers", spark.range(2), ["id"], append_then_fail)
    for _ in range(2):
        writers = [first_table.append, second_table.append]
        load_once(
            first_table,
            "numbers",
            spark.range(3),
            ["id"],
            lambda *args: [write(*args) for write in writers],
        )
    assert (
        collect_sorted_rows(first_table.read())
        == collect_sorted_rows(second_table.read())
        == [(0,), (1,), (2,)]
    )


def test_each_event_file_is_appended_exactly_once(add, query):
    add(
        "bronze_webhooks",
        event(1, 0, "email"),
        event(2, 0, "email"),
        file="first of them",
    )
    assert query("webhook_silver_append", "object_id") == [(1,), (2,)]
    add("bronze_webhooks", event(3, 0, "email"), file="reused")
    assert query("webhook_silver_append", "object_id") == [(1,), (2,), (3,)]
    add("bronze_webhooks", event(4, 0, "email"), file="reused")
    assert query("webhook_silver_append", "object_id") == [(1,), (2,), (3,), (4,)]


def test_erased_values_are_not_reingested(add, query, workspace):
    add(
        "bronze_webhooks",
        {**event(1, 0, "email"), "property_value": "old@example.test"},
    )
    add(
        "webhook_messages",
        make_message(0, EMAIL_CHANGE_EVENT),
        make_message(1, DELETION_EVENT),
    )
    bronze_table = workspace.table("bronze_webhooks", schemas.WEBHOOK_DELIVERY)
    assert query("webhook_incremental_load", "event_id") == [(5,), (6,)]
    query("contact_erasure")
    assert query("webhook_incremental_load") == []
    assert collect_sorted_rows(bronze_table.read(), "property_value") == [(None,)] * 3
    assert query("webhook_bronze_append", "property_value") == [(None,)] * 5


def test_erasure_fails_when_values_remain_in_files_from_another_run(
    spark, add, query, workspace
):
    previous_table = workspace.table("earlier", schemas.WEBHOOK_DELIVERY)
    input_file = add(
        "bronze_webhooks",
        {**event(1, 0, "email"), "property_value": "old@example.test"},
    )
    previous_table.append(spark.read.parquet(str(input_file)))
    shutil.copytree(previous_table.path, workspace.path("bronze_webhooks"))
    assert query("contact_erasure", "erased") == [(False,)]

    add("webhook_messages", make_message(0, DELETION_EVENT))
    with pytest.raises(IncompleteErasure):
        query("contact_erasure")
    unerased_files_table = workspace.table(
        "unerased_files", schemas.build_schema(file_path=schemas.TEXT)
    )
    ((path,),) = collect_sorted_rows(unerased_files_table.read())
    assert "/bronze_webhooks/segment=0000000000-" in path


def test_redelivered_batch_leaves_silver_and_rejected_unchanged(add, query, workspace):
    first_batch = [change(1, "c", 1), change(2, "c", 2, amount=0)]
    add("order_change_log", *first_batch, change(3, "d", 1, batch_id=1))
    assert query("silver_stream", "layer", "seq") == [("rejected", 2)]
    add("order_change_log", *first_batch)
    assert query("silver_stream", "layer", "seq") == [("rejected", 2)]
    add("order_change_log", first_batch[0], change(4, "c", 3, batch_id=2))
    assert query("silver_stream", "layer", "seq") == [("rejected", 2), ("silver", 4)]
    resent_table = workspace.table("silver_orders_resent", schemas.ORDER_CHANGE)
    assert collect_sorted_rows(resent_table.read(), "seq") == [(1,), (1,), (2,)]


def test_redelivered_batch_leaves_lateness_counts_unchanged(add, query):
    first_batch = [change(1, "c", 1), change(2, "c", 2, captured_at=at(hours=1))]
    add("order_change_log", *first_batch)
    query("stream_late_quarantine")
    add("order_change_log", *first_batch, change(3, "c", 3, batch_id=1))
    counts = query(
        "stream_late_quarantine", "batch_id", "cutoff", "on_time_rows", "late_rows"
    )
    assert counts == [(0, None, 2, 0), (1, at(minutes=50), 0, 1)]


def test_pipeline_resumed_midweek_validates_week_once(add, query):
    def make_update_message(offset, day, order_id, amount):
        return make_message(
            offset, envelope("u", after=order(order_id, amount=amount)), 0, at(days=day)
        )

    add(
        "order_messages",
        make_update_message(0, 0, 1, 5),
        make_update_message(1, 7, 1, 6),
        make_update_message(2, 7, 2, 0),
    )
    assert ("rejected", 2, 0) in query("medallion_flow", "layer", "id", "amount")
    add(
        "order_messages",
        make_update_message(3, 8, 1, -1),
        make_update_message(4, 8, 2, 7),
        make_update_message(5, 8, None, 1),
    )
    rows = query("medallion_flow", "layer", "id", "amount")
    assert [row[1:] for row in rows if row[0] == "rejected"] == [(None, 1), (1, -1)]
    assert [row[1:] for row in rows if row[0] == "silver"] == [(1, 5), (2, 7)]


def test_silver_rolls_back_when_last_change_of_week_is_rejected(spark, workspace):
    pipeline = OrderPipeline(workspace, weekly=True)
    inbox = workspace.table("inbox", schemas.MESSAGE)
    imported_orders = [order(1), order(2), order(4, amount=-1)]
    pipeline.tables.bronze.create(
        make_df(spark, pipeline.tables.bronze.schema, imported_orders)
    )

    def process_and_read_silver(first_offset, *values):
        records = [make_message(*record) for record in enumerate(values, first_offset)]
        inbox.append(make_df(spark, schemas.MESSAGE, records))
        process_available_messages(pipeline, inbox.follow())
        return collect_sorted_rows(pipeline.tables.silver.read(), "id", "amount")

    assert process_and_read_silver(0, None) == [(1, 10), (2, 10)]
    valid_updates = [
        envelope("u", after=order(order_id, amount=5)) for order_id in (1, 3)
    ]
    assert process_and_read_silver(1, *valid_updates, envelope("d", order(2))) == [
        (1, 5),
        (3, 5),
    ]
    invalid_updates = [
        envelope("u", after=order(order_id, amount=0)) for order_id in (1, 2, 3)
    ]
    assert process_and_read_silver(4, *invalid_updates) == [(1, 10), (2, 10)]
    assert collect_sorted_rows(pipeline.silver_job.rejected.read(), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_late_change_is_inserted_into_history_in_sequence_order(add, query):
    add("order_change_log", change(1, "c", 1, amount=1), change(5, "u", 1, amount=1))
    columns = ("version_no", "amount", "from_seq", "to_seq")
    assert query("stream_order_history", *columns) == [(1, 1, 1, None)]
    add("order_change_log", change(3, "u", 1, amount=2), change(5, "u", 1, amount=1))
    assert query("stream_order_history", *columns) == [
        (1, 1, 1, 3),
        (2, 2, 3, 5),
        (3, 1, 5, None),
    ]


def test_resumed_consumer_fails_only_if_unread_append_expired(workspace):
    source = workspace.table("source", ID_SCHEMA)
    target = workspace.table("copy", ID_SCHEMA)
    job = AppendJob("copy", target, workspace.checkpoint("copy"))

    def compact_and_expire():
        maintenance.optimize(source, "id")
        source.expire(datetime.now(UTC) + timedelta(days=1))

    for row_id in (1, 2):
        source.append(source.row(row_id))
        job.drain(job.following(source))
        compact_and_expire()
    assert collect_sorted_rows(target.read()) == [(1,), (2,)]
    source.append(source.row(3))
    compact_and_expire()
    source.append(source.row(4))
    with pytest.raises(ValueError, match="version 2"):
        job.following(source)


@pytest.mark.parametrize("failing_batch", [0, 1, 2, None])
def test_consumer_fails_if_partially_read_append_expired(
    spark, workspace, failing_batch
):
    source = workspace.table("source", ID_SCHEMA)
    target = workspace.table("copy", ID_SCHEMA)
    job = AppendJob("copy", target, workspace.checkpoint("copy"))
    source.append(spark.range(3, numPartitions=3))

    def inject_failure(batch):
        if batch.number == failing_batch:
            raise RuntimeError("made-up crash")
        return nullcontext()

    with overridden(spark, {MAX_BATCH_BYTES.key: "1"}), suppress(
        StreamingQueryException
    ):
        job.drain(job.following(source), inject_failure)
    maintenance.optimize(source, "id")
    source.expire(datetime.now(UTC) + timedelta(days=1))

    is_complete = failing_batch is None
    assert target.read().count() == (3 if is_complete else failing_batch)
    with nullcontext() if is_complete else pytest.raises(ValueError, match="version 0"):
        job.following(source)


def test_silver_bootstraps_from_imported_bronze_rows(spark, workspace):
    pipeline = OrderPipeline(workspace)
    inbox = workspace.table("inbox", schemas.MESSAGE)
    imported_orders = make_arrow_table(
        pipeline.tables.bronze.schema, [order(1), order(2), order(3, amount=0)]
    )
    pipeline.tables.bronze.create(spark.createDataFrame(imported_orders))
    delete_message = make_message(0, envelope("d", order(2)))
    inbox.append(
        spark.createDataFrame(make_arrow_table(schemas.MESSAGE, [delete_message]))
    )
    for _ in range(2):
        process_available_messages(pipeline, inbox.follow())
    assert collect_sorted_rows(pipeline.tables.silver.read(), *orders.KEYS) == [(1,)]
    assert collect_sorted_rows(pipeline.tables.rejected.read(), *orders.KEYS) == [(3,)]


@pytest.mark.parametrize(
    ("name", "source", "table"),
    [
        ("silver_stream", "order_change_log", "silver_orders"),
        ("silver_follow_bronze", "order_change_log", "silver_orders"),
        ("bronze_change_feed", "order_change_log", "follower"),
        ("stream_late_quarantine", "order_change_log", "lateness_ledger"),
        ("stream_order_history", "order_change_log", "order_versions"),
        ("stream_status_totals", "order_change_log", "status_totals"),
        ("stream_stuck_orders", "order_change_log", "last_changes"),
        ("stream_reject_alerts", "order_change_log", "reject_alerts"),
        ("medallion_flow", "order_messages", "weekly_verdicts"),
        ("webhook_flow", "webhook_messages", "silver_webhooks"),
    ],
)
def test_backlog_is_committed_incrementally(
    spark, odd_dir, tmp_path, workspace, name, source, table
):
    input_dir = tmp_path / "in"
    source_df = read(spark, str(odd_dir), source)
    shutil.copytree(
        odd_dir, input_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    source_df.repartition(3).write.parquet(str(input_dir / f"{source}.parquet"))
    commits_by_batch = table in ("silver_orders", "lateness_ledger")
    max_batch_bytes = source_df.count() // 5 * BYTES_PER_ROW if commits_by_batch else 1
    with overridden(spark, {MAX_BATCH_BYTES.key: str(max_batch_bytes)}):
        result_df = QUERIES[name](spark, str(input_dir), workspace.root)
    assert workspace.table(table, ID_SCHEMA).next_version() >= 3
    assert_same_rows(result_df, run_sql(odd_dir, SQL_CHECKS[name]))
