"""Tests for batch job output tables and idempotent reruns."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeflow import orders, schemas
from changeflow.operators.changes import LOG_POSITION, apply_changes
from changeflow.operators.reconcile import diff_snapshots
from changeflow.plans.catalog import QUERIES
from changeflow.runtime.settings import SHUFFLE_PARTITIONS, overridden
from changeflow.schemas import LONG, build_schema
from changeflow.sources.datasets import read
from changeflow.sources.layers import OrderTables
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(spark, odd_dir, workspace):
    return lambda name: QUERIES[name](spark, str(odd_dir), output=workspace.root)


@pytest.fixture
def given(spark, odd_dir):
    return lambda name: read(spark, str(odd_dir), name)


@pytest.mark.parametrize(
    "name",
    [
        "cdc_apply_batch",
        "snapshot_catch_up",
        "silver_batch",
        "silver_backfill",
        "rejected_append",
        "contact_erasure",
    ],
)
def test_rerun_is_idempotent(run, name):
    assert_same_rows(run(name).toArrow(), run(name))


def test_small_load_writes_few_files_with_many_shuffle_partitions(
    spark, run, workspace
):
    with overridden(spark, {SHUFFLE_PARTITIONS.key: "200"}):
        run("silver_backfill")
    assert OrderTables.within(workspace).silver.file_count() <= 3


def test_merge_upsert_does_not_persist_action_column(run, workspace):
    first_run_df = run("merge_upsert").drop("action")
    assert_same_rows(
        workspace.table("bronze_orders", schemas.RAW_ORDER, orders.KEYS).read(),
        first_run_df,
    )
    second_run_df = run("merge_upsert")
    assert_same_rows(second_run_df.drop("action"), first_run_df)
    assert set(collect_sorted_rows(second_run_df, "action")) == {
        ("kept",),
        ("updated",),
    }


def test_bronze_segments_include_new_column_only_after_schema_evolution(
    spark, run, workspace
):
    run("bronze_schema_evolution")
    bronze_table = workspace.table("bronze_orders", schemas.RAW_ORDER, orders.KEYS)
    segment_columns = [
        spark.read.parquet(bronze_table.folder(s).path).columns
        for s in bronze_table.segments()
    ]
    assert ["note" in columns for columns in segment_columns] == [False, True]


def test_deleted_row_count_is_logged_once(run, given, caplog):
    with caplog.at_level(logging.INFO, "changeflow"):
        deleted_count = given("silver_orders").count() - run("delete_by_key").count()
        run("delete_by_key")
    assert deleted_count > 0
    log_messages = [message.rpartition(": ")[2] for message in caplog.messages]
    assert log_messages == [f"{deleted_count} rows removed", "0 rows removed"]


@pytest.mark.parametrize("name", ["silver_guarded_upsert", "rejected_reprocess"])
def test_only_upserted_rows_get_new_ingestion_timestamp(run, given, workspace, name):
    upserted_df = run(name).where(col("action").isin("inserted", "updated"))
    silver_df = OrderTables.within(workspace).silver.read()
    new_timestamp_df = silver_df.join(
        given("silver_orders"), ["id", "ingested_at"], "left_anti"
    )
    assert (
        collect_sorted_rows(new_timestamp_df, "id")
        == collect_sorted_rows(upserted_df, "id")
        != []
    )


def test_new_events_are_appended_once(run, given, workspace):
    appended_df = run("webhook_incremental_load")
    assert run("webhook_incremental_load").isEmpty()
    stored_df = workspace.table("bronze_webhooks", schemas.WEBHOOK_DELIVERY).read()
    assert_same_rows(stored_df, given("bronze_webhooks").union(appended_df))


@pytest.mark.parametrize(
    ("name", "topic", "table"),
    [
        ("cdc_dead_letters", "order_messages", "order_quarantine"),
        ("webhook_dead_letters", "webhook_messages", "webhook_quarantine"),
    ],
)
def test_quarantine_preserves_original_messages(
    run, given, workspace, name, topic, table
):
    dead_letters_df = run(name).where(col("reason") != "tombstone")
    original_df = given(topic).join(
        dead_letters_df, ["msg_offset", "msg_partition"], "left_semi"
    )
    assert_same_rows(workspace.table(table, schemas.MESSAGE).read(), original_df)


def test_erased_values_are_purged_from_all_files(spark, run, workspace):
    result_df = run("contact_erasure")
    reader = spark.read.option("recursiveFileLookup", True)
    stored_df = reader.parquet(workspace.path("bronze_webhooks"))
    assert stored_df.columns == schemas.WEBHOOK_DELIVERY.names
    assert result_df.where("erased").count() > 0
    assert collect_sorted_rows(stored_df, "property_value") == collect_sorted_rows(
        result_df, "property_value"
    )


def test_compacted_log_replays_to_same_table(run, given, workspace):
    run("change_log_compaction")
    compacted_df = workspace.table("order_change_log", schemas.ORDER_CHANGE).read()
    log_dfs = compacted_df, given("order_change_log")
    assert log_dfs[0].count() < log_dfs[1].count()
    bronze_df = given("bronze_orders")
    assert_same_rows(
        *(
            apply_changes(bronze_df, log_df, orders.KEYS, LOG_POSITION)
            for log_df in log_dfs
        )
    )


def test_undo_batch_restores_previous_order_state(run, given, workspace):
    run("bronze_rollback")
    undo_df = workspace.table("undo_batch", schemas.ORDER_CHANGE).read()
    log_df = given("order_change_log").dropna(subset=["id"])
    position_columns = ["batch_id", "seq"]
    initial_df = orders.CLEANSER.deduplicate(
        given("bronze_orders"), orders.TIE_BREAKERS
    )
    prior_batches_df = log_df.where(
        col("batch_id") < log_df.agg(F.max("batch_id")).first()[0]
    )
    assert_same_rows(
        apply_changes(
            initial_df, log_df.unionByName(undo_df), orders.KEYS, position_columns
        ),
        apply_changes(initial_df, prior_batches_df, orders.KEYS, position_columns),
    )


def test_applying_diff_produces_new_snapshot(given):
    old_df = given("silver_orders").drop("ingested_at")
    new_df = orders.CLEANSER.standardize(given("source_orders"))
    diff_df = diff_snapshots(old_df, new_df, orders.KEYS)
    assert_same_rows(
        apply_changes(old_df, diff_df, orders.KEYS, position=orders.KEYS), new_df
    )


def test_every_active_contact_maps_to_its_golden_record(run, workspace):
    golden_df = run("contact_golden_records")
    contacts_df = run("contact_current_state")
    mapping_df = workspace.table(
        "golden_ids", build_schema(object_id=LONG, golden_id=LONG)
    ).read()
    assert collect_sorted_rows(mapping_df, "object_id") == collect_sorted_rows(
        contacts_df, "object_id"
    )
    assert collect_sorted_rows(
        mapping_df.groupBy("golden_id").count()
    ) == collect_sorted_rows(golden_df, "golden_id", "contacts")
