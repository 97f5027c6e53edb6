"""Tests that table maintenance changes the file layout without changing the data."""

import logging
import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, when, xxhash64

from changeflow import orders
from changeflow.jobs import maintenance
from changeflow.operators.layout import compute_file_statistics
from changeflow.operators.stacking import union_with_label
from changeflow.plans import upkeep
from changeflow.schemas import DATE, RAW_ORDER, WEBHOOK_DELIVERY, build_schema
from changeflow.sources.datasets import SCHEMAS, read
from changeflow.sources.layers import CLUSTER_COLUMNS
from tests.support import SQL_CHECKS, assert_same_rows, collect_sorted_rows, run_sql


def get_table(workspace, name):
    return workspace.table(
        name, SCHEMAS[name], () if name == "rejected_orders" else orders.KEYS
    )


def test_maintenance_preserves_rows_and_reports_on_each_table(
    spark, odd_dir, workspace
):
    report_df = upkeep.maintain_tables(spark, str(odd_dir), workspace.root)
    for row in report_df.collect():
        name, column = row.table_name, CLUSTER_COLUMNS[row.table_name]
        expired_sql = (
            f"FROM ({SQL_CHECKS['retention_sweep']}) WHERE table_name = '{name}'"
        )
        expected_sql = f"""SELECT '{name}', '{column}', count(*), count(DISTINCT {column}),
            (SELECT count(*) {expired_sql}), (SELECT coalesce(sum(size_bytes), 0)::BIGINT {expired_sql}),
            (SELECT max(commit_version) FROM table_commits WHERE table_name = '{name}')
            FROM {name}"""
        assert [row[:7]] == collect_sorted_rows(run_sql(odd_dir, expected_sql))
        assert row.files_before > row.files_after == 1
        assert get_table(workspace, name).history()[0].operation == "OPTIMIZE"
        assert_same_rows(
            get_table(workspace, name).read(), read(spark, str(odd_dir), name)
        )

    rerun_report_df = upkeep.maintain_tables(spark, str(odd_dir), workspace.root)
    assert_same_rows(
        rerun_report_df.drop("files_before"), report_df.drop("files_before")
    )
    assert [len(get_table(workspace, name).history()) for name in CLUSTER_COLUMNS] == [
        2,
        2,
        2,
    ]


def test_maintenance_skips_missing_table(workspace, caplog):
    with caplog.at_level(logging.INFO, "changeflow"):
        assert maintenance.maintain(workspace.table("absent", RAW_ORDER), "id") is None
    assert "skipped" in caplog.text


def test_optimize_writes_disjoint_ranges_and_dedicated_files_for_hot_key(
    spark, workspace
):
    skewed_value = (
        when(col("id") % 3 == 0, 500).otherwise(col("id") % 1000).alias("value")
    )
    table = workspace.seeded(
        "skewed", spark.range(30_000, numPartitions=8).select("id", skewed_value)
    )
    maintenance.optimize(
        table, "value", table.folder(table.segments()[0]).size_bytes() // 12
    )
    stats_df = compute_file_statistics(table.read_with_files(), ["value"])
    file_stats = collect_sorted_rows(stats_df, "min_value", "max_value", "num_records")
    assert all(
        a[1] < b[0] or a[:2] == b[:2] == (500, 500) for a, b in pairwise(file_stats)
    )
    assert sum(row_count for *_, row_count in file_stats) == 30_000
    assert max(row_count for *_, row_count in file_stats) < 5000


def test_maintenance_after_small_merge_does_not_rewrite_base_files(spark, workspace):
    source_df = spark.range(50_000).withColumn("seq", xxhash64("id"))
    table = workspace.seeded("large", source_df, ["id"])
    maintenance.maintain(table, "id", 100_000)
    base_files = set(table.read().inputFiles())
    for key in (7, 8):
        table.delete(table.row(key, None))
        maintenance.maintain(table, "id", 100_000)
    assert (
        base_files < set(table.read().inputFiles())
        and table.file_count() == len(base_files) + 1
    )
    assert table.read().count() == 49_998

    table.merge(source_df.where("id % 2 = 1"))
    maintenance.maintain(table, "id", 100_000)
    assert len(table.segments()) == 1 and table.read().count() == 49_999


@pytest.mark.parametrize("files", [1, 5, 16])
def test_clustered_files_have_disjoint_balanced_ranges(
    spark, odd_dir, workspace, files
):
    report = sorted(
        upkeep.cluster_by_column(spark, str(odd_dir), workspace.root, files).collect()
    )
    source_df = read(spark, str(odd_dir), "bronze_orders")
    id_counts = Counter(key for (key,) in collect_sorted_rows(source_df, "id"))
    assert [file.file_no for file in report] == list(range(len(report))) and len(
        report
    ) <= files
    assert [file.null_ids for file in report if file.null_ids] == [id_counts[None]]
    files_with_ids = [file for file in report if file.min_id is not None]
    assert all(a.max_id < b.min_id for a, b in pairwise(files_with_ids))
    for file in files_with_ids:
        counts_in_range = [
            id_counts[key]
            for key in id_counts.keys() - {None}
            if file.min_id <= key <= file.max_id
        ]
        assert file.row_count - file.null_ids == sum(counts_in_range)
        assert file.row_count <= 2 * id_counts.total() / files + max(id_counts.values())
    assert_same_rows(get_table(workspace, "bronze_orders").read(), source_df)


def test_z_order_narrows_file_ranges_for_every_column(spark, workspace):
    id_col = col("id")
    skewed_amount = exp(pmod(F.hash(id_col), lit(1000)) / 50).alias("amount")
    table = workspace.seeded(
        "points", spark.range(20_000).select(id_col, skewed_amount)
    )
    maintenance.z_order_table(table, ["id", "amount"], files=16)
    file_stats = compute_file_statistics(
        table.read_with_files(), ["id", "amount"]
    ).collect()
    assert (
        len(file_stats) == 16 and sum(file.num_records for file in file_stats) == 20_000
    )
    # Sorting by one column would leave each file spanning the full range of the other.
    assert mean(file.max_id - file.min_id for file in file_stats) < 0.6 * 20_000
    assert (
        mean(math.log(file.max_amount / file.min_amount) for file in file_stats)
        < 0.6 * 20
    )


def test_z_order_preserves_rows_with_nulls_and_nan(
    spark, odd_dir, workspace, small_slices
):
    columns = ("id", "amount", "updated_at")
    report_df = upkeep.zorder_by_columns(
        spark, str(odd_dir), workspace.root, 4, "rejected_orders", columns
    )
    source_df = read(spark, str(odd_dir), "rejected_orders")
    assert sum(file.row_count for file in report_df.collect()) == source_df.count()
    assert_same_rows(get_table(workspace, "rejected_orders").read(), source_df)


@pytest.mark.parametrize("target_bytes", [1, 20_000, 2**27])
def test_daily_partitions_are_compacted_to_target_file_size(
    spark, odd_dir, workspace, target_bytes
):
    report_df = upkeep.compact_files(spark, str(odd_dir), workspace.root, target_bytes)
    expected_sql = """SELECT received_at::DATE AS received_day, count(*) AS row_count,
        count(DISTINCT event_id) AS distinct_events,
        coalesce(sum(strlen(property_value)), 0)::BIGINT AS value_bytes
        FROM bronze_webhooks GROUP BY ALL"""
    assert_same_rows(
        report_df.select(*report_df.columns[:4]), run_sql(odd_dir, expected_sql)
    )
    for partition in report_df.collect():
        max_files = min(
            partition.files_before, math.ceil(partition.bytes_before / target_bytes)
        )
        assert partition.files_before > 1 and 1 <= partition.files_after <= max_files
        assert partition.files_after == max_files or partition.row_count < 50
    schema = build_schema(WEBHOOK_DELIVERY, received_day=DATE)
    table = workspace.table("bronze_webhooks", schema, partition_by=["received_day"])
    source_df = read(spark, str(odd_dir), "bronze_webhooks")
    assert_same_rows(table.read().drop("received_day"), source_df)


def test_file_stats_returns_one_row_per_file(spark, odd_dir):
    daily_stats_df = upkeep.file_stats(spark, str(odd_dir))
    split_stats_df = upkeep.file_stats(spark, str(odd_dir), files_per_day=3)
    assert len(daily_stats_df.inputFiles()) == daily_stats_df.count()
    assert (
        len(split_stats_df.inputFiles())
        == split_stats_df.count()
        > daily_stats_df.count()
    )
    totals_df = split_stats_df.groupBy("captured_day").agg(
        F.sum("num_records"), F.max("max_id")
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        daily_stats_df, "captured_day", "num_records", "max_id"
    )


def test_maintenance_handles_empty_tables(spark, empty_dir):
    assert (
        collect_sorted_rows(upkeep.maintain_tables(spark, str(empty_dir)), "row_count")
        == [(0,)] * 3
    )
    assert upkeep.compact_files(spark, str(empty_dir)).isEmpty()
    assert upkeep.vacuum_stored_table(spark, str(empty_dir)).isEmpty()
    assert upkeep.cluster_by_column(spark, str(empty_dir)).isEmpty()
    assert upkeep.zorder_by_columns(spark, str(empty_dir)).isEmpty()


def test_maintenance_during_streaming_ingest_causes_no_data_loss(
    spark, odd_dir, workspace, caplog
):
    maintenance_interval = timedelta(milliseconds=50)
    report_df = upkeep.maintenance_during_ingest(
        spark, str(odd_dir), workspace.root, maintain_every=maintenance_interval
    )
    bronze, silver, rejected = (get_table(workspace, name) for name in CLUSTER_COLUMNS)
    assert "upkeep failed" not in caplog.text
    for table in (bronze, silver, rejected):
        operations = [commit.operation for commit in table.history()]
        assert (
            "OPTIMIZE"
            in operations[operations.index("MERGE" if table.keys else "APPEND") :]
        )

    expected = run_sql(odd_dir, SQL_CHECKS["silver_crash_recovery"]).drop_columns("seq")
    actual_df = union_with_label(silver=silver.read(), rejected=rejected.read())
    assert_same_rows(actual_df.select(*expected.column_names), expected)

    row_counts = {
        (snapshot_no, layer): row_count
        for snapshot_no, layer, row_count, *_ in collect_sorted_rows(report_df)
    }
    for layer, table in (
        ("bronze", bronze),
        ("silver", silver),
        ("rejected", rejected),
    ):
        assert (
            row_counts[0, layer] == read(spark, str(odd_dir), f"{layer}_orders").count()
        )
        assert row_counts[2, layer] == table.read().count()
