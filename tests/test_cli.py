"""Tests for the command-line interface."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from changeflow import cli, orders
from changeflow.cli import common
from changeflow.plans.catalog import QUERIES
from changeflow.sources.layers import OrderTables, WebhookTables
from changeflow.sources.workspace import Workspace
from tests.support import SQL_CHECKS, assert_same_rows, at, run_sql


@pytest.fixture
def run(spark, workspace, monkeypatch):
    monkeypatch.setattr(common, "open_session", lambda name: spark)
    return lambda *args: cli.main([*map(str, args), "--workspace", workspace.root])


@pytest.fixture
def folder(odd_dir, tmp_path):
    """Return a helper that copies an input table to its own directory, as file streams require."""

    def make_source_dir(name):
        (tmp_path / name).mkdir()
        shutil.copy(odd_dir / f"{name}.parquet", tmp_path / name)
        return tmp_path / name

    return make_source_dir


def test_streams_trigger_every_ten_seconds_by_default():
    options = cli.build_parser().parse_args(
        ["bronze", "--workspace", "w", "--source", "s"]
    )
    assert (options.trigger, options.once) == ("10 seconds", False)


def test_orders_are_loaded_maintained_and_verified(
    run, folder, workspace, odd_dir, capsys, caplog
):
    source = folder("order_messages")
    run("bronze", "--source", source, "--once", "--monitor")
    tables = OrderTables.within(workspace)
    assert not tables.silver.exists()
    run("silver", "--once", "--monitor")
    run("maintain")
    assert caplog.text.count("OPTIMIZE") == 3
    expected = run_sql(odd_dir, SQL_CHECKS["bronze_stream"])
    assert_same_rows(tables.bronze.read().select(*orders.COLUMNS), expected)

    run("verify")
    assert "only showing top 20 rows" in capsys.readouterr().out
    run("freshness", "--source", source)
    assert "|silver" in capsys.readouterr().out


def test_both_streams_run_until_one_is_stopped(spark, run, folder, workspace):
    silver = OrderTables.within(workspace).silver
    args = [
        "orders",
        "--source",
        folder("order_messages"),
        "--trigger",
        "50 milliseconds",
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, *args)
        deadline = time.monotonic() + 120
        while not (silver.exists() or future.done() or time.monotonic() > deadline):
            time.sleep(0.1)
        active_queries = spark.streams.active
        active_queries[0].stop()
        future.result()
    assert silver.exists() and len(active_queries) == 2 and not spark.streams.active


def test_silver_loads_change_log_to_custom_path(run, folder, workspace, tmp_path):
    log_dir = folder("order_change_log")
    custom_path = str(tmp_path / "clean")
    run(
        "silver",
        "--change-log",
        log_dir,
        "--once",
        "--path",
        "silver_orders",
        custom_path,
    )
    default_table = OrderTables.within(workspace).silver
    assert (
        replace(default_table, path=custom_path).exists() and not default_table.exists()
    )


def test_webhooks_are_loaded_into_silver(run, folder, workspace, odd_dir):
    run("webhooks", "--source", folder("webhook_messages"), "--once")
    event_count = run_sql(odd_dir, SQL_CHECKS["webhook_explode"]).num_rows
    assert WebhookTables.within(workspace).silver.read().count() == event_count


def test_late_file_with_old_modification_time_is_ingested(
    run, folder, workspace, odd_dir
):
    source = folder("webhook_messages")
    run("webhook-bronze", "--source", source, "--once")
    restored = shutil.copy(
        odd_dir / "webhook_messages.parquet", source / "restored.parquet"
    )
    os.utime(restored, (at().timestamp(),) * 2)
    run("webhook-bronze", "--source", source, "--once")
    event_count = run_sql(odd_dir, SQL_CHECKS["webhook_explode"]).num_rows
    assert WebhookTables.within(workspace).raw.read().count() == 2 * event_count


def test_webhook_load_is_idempotent_across_run_times(run, workspace, odd_dir):
    events_path = odd_dir / "bronze_webhooks.parquet"
    run("webhook-load", "--events", events_path, "--run-time", "2025-03-31")
    run("webhook-load", "--events", events_path)
    expected = run_sql(odd_dir, SQL_CHECKS["webhook_silver_append"])
    assert_same_rows(WebhookTables.within(workspace).silver.read(), expected)


def test_existing_orders_are_imported_cleansed_and_exported(
    spark, run, odd_dir, tmp_path, capsys
):
    run("import-table", "bronze_orders", odd_dir / "bronze_orders.parquet")
    run("import-table", "rejected_orders", odd_dir / "rejected_orders.parquet")
    run("backfill", "--run-time", "2025-03-03")
    run("backfill")
    run("history", "rejected_orders")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "0",
    ]

    run("export-table", "rejected_orders", tmp_path / "now")
    run(
        "export-table",
        "rejected_orders",
        tmp_path / "before",
        "--version",
        0,
        "--format",
        "orc",
    )
    latest_sql = f"SELECT * EXCLUDE layer FROM ({SQL_CHECKS['silver_backfill']}) WHERE layer = 'rejected'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "now")), run_sql(odd_dir, latest_sql)
    )
    expected_v0 = run_sql(odd_dir, "FROM rejected_orders")
    assert_same_rows(spark.read.orc(str(tmp_path / "before")), expected_v0)


def test_import_rejects_extra_columns_and_existing_table(run, odd_dir):
    with pytest.raises(SystemExit, match="no columns ingested_at"):
        run("import-table", "bronze_orders", odd_dir / "silver_orders.parquet")
    run("import-table", "silver_orders", odd_dir / "silver_orders.parquet")
    with pytest.raises(SystemExit, match="already"):
        run("import-table", "silver_orders", odd_dir / "silver_orders.parquet")


def test_export_of_missing_table_fails_without_writing_output(run, tmp_path):
    with pytest.raises(SystemExit, match="there is no table"):
        run("export-table", "silver_orders", tmp_path / "export")
    assert not (tmp_path / "export").exists()


def test_maintain_lists_expired_segments_of_any_table(
    spark, run, workspace, tmp_path, capsys
):
    previous_workspace = Workspace(spark, str(tmp_path / "earlier"))
    for _ in range(2):
        previous_workspace.publish("report", spark.range(1))
    shutil.copytree(previous_workspace.root, workspace.root)
    run("maintain")
    assert capsys.readouterr().out == ""
    run("maintain", "--retention-hours", 0)
    (expired_path,) = capsys.readouterr().out.splitlines()
    assert "/report/segment=0000000000-" in expired_path and Path(expired_path).exists()


@pytest.mark.parametrize(
    ("view", "source", "column"),
    [
        ("change-rate", "order_messages", "tombstones"),
        ("stuck-orders", "order_change_log", "idle_hours"),
        ("edit-sessions", "webhook_messages", "event_count"),
    ],
)
def test_watch_processes_available_data_and_prints_view(
    run, folder, capsys, view, source, column
):
    run("watch", view, "--source", folder(source), "--once")
    output = capsys.readouterr().out
    assert column in output and "only showing top 20 rows" in output


def test_query_saves_result_without_overwriting_existing_files(
    spark, run, odd_dir, tmp_path
):
    args = [
        "query",
        "retention_sweep",
        "--data",
        odd_dir,
        "--save",
        tmp_path / "result",
    ]
    run(*args)
    expected = run_sql(odd_dir, SQL_CHECKS["retention_sweep"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    with pytest.raises(Exception, match="already exists"):
        run(*args)


@pytest.mark.parametrize(
    ("name", "parameter", "text", "value"),
    [
        ("table_history", "count", "1", 1),
        ("duplicate_orders", "max_gap", "90min", timedelta(minutes=90)),
        (
            "orders_as_of",
            "moments",
            "2025-03-04,2025-03-05T01:00+01:00",
            (at(days=1), at(days=2)),
        ),
    ],
)
def test_query_parameters_can_be_set(
    spark, run, odd_dir, tmp_path, name, parameter, text, value
):
    run(
        "query",
        name,
        "--data",
        odd_dir,
        "--set",
        parameter,
        text,
        "--save",
        tmp_path / "result",
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(saved_df, QUERIES[name](spark, str(odd_dir), **{parameter: value}))
    assert saved_df.count() != QUERIES[name](spark, str(odd_dir)).count()


@pytest.mark.parametrize(("parameter", "text"), [("gap", "1min"), ("max_gap", "10")])
def test_invalid_query_parameter_is_rejected(run, odd_dir, parameter, text):
    with pytest.raises(SystemExit, match="max_gap"):
        run("query", "duplicate_orders", "--data", odd_dir, "--set", parameter, text)


def test_every_query_is_listed_with_description(capsys):
    cli.main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
