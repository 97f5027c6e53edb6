"""Test plain Parquet exports, database replication and vacuum. All data is synthetic."""

import shutil
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from changeflow.jobs import maintenance
from changeflow.plans.upkeep import vacuum_stored_table
from changeflow.plans.upkeep_sql import STATES_AFTER_VACUUM
from changeflow.runtime.folders import Folder
from changeflow.runtime.settings import overridden
from changeflow.schemas import DOUBLE, LONG, MESSAGE, TEXT, build_schema
from changeflow.sources.plain import TableExport
from changeflow.streaming.replication import ReplicationJob, SourceTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    collect_sorted_rows,
    run_sql,
)

ITEM_SCHEMA = build_schema(id=LONG, seq=LONG)
WEEK = timedelta(days=7)


@pytest.fixture
def items(workspace):
    return workspace.table("items", ITEM_SCHEMA, ["id"])


def with_commit_day(table, day: int):
    return replace(table, commit_ms=int(at(days=day).timestamp() * 1000))


def test_export_contains_exactly_the_current_rows(spark, items, tmp_path):
    export = TableExport(items, str(tmp_path / "plain"))
    items.overwrite(make_df(spark, ITEM_SCHEMA, [(1, 1), (2, 2), (None, 3), (None, 3)]))
    export.refresh()
    items.merge(items.row(1, 9))
    items.delete(items.row(2, None))
    export.refresh()
    assert collect_sorted_rows(pq.read_table(export.path)) == [
        (None, 3),
        (None, 3),
        (1, 9),
    ]
    assert not list(tmp_path.glob("plain.releases/**/*.parquet"))


@pytest.mark.parametrize("keys", [["id"], []], ids=["keyed", "append-only"])
def test_export_recovers_from_crash_after_every_rename(
    spark, workspace, monkeypatch, keys
):
    table = workspace.table("table", ITEM_SCHEMA, keys)
    export = TableExport(table, workspace.path("plain"))
    original_rename = Folder.rename_to

    def rename_and_crash(folder, target):
        original_rename(folder, target)
        raise OSError("simulated crash")

    for start in (0, 4):
        existing_files = set(Path(export.path).glob("*.parquet"))
        df = spark.range(start, start + 4, numPartitions=2).selectExpr(
            "id", "id AS seq"
        )
        (table.merge if keys else table.append)(df)
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "rename_to", rename_and_crash)
            for attempt in count():
                try:
                    export.refresh()
                    break
                except OSError:
                    assert attempt < 5
        assert collect_sorted_rows(pq.read_table(export.path)) == [
            (n, n) for n in range(start + 4)
        ]
        assert keys or all(file.exists() for file in existing_files)


def test_incremental_refresh_does_not_shuffle_exported_rows(
    spark, items, tmp_path, monkeypatch
):
    export = TableExport(items, str(tmp_path / "plain"))
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path, **options):
        if "plain.releases" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    items.overwrite(spark.range(100).selectExpr("id", "0 AS seq"))
    export.refresh()
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for key in (1, 2):
            items.merge(items.row(key, key))
            export.refresh()
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [False, False]
    assert collect_sorted_rows(pq.read_table(export.path)) == [
        (n, n if n < 3 else 0) for n in range(100)
    ]


def test_export_reflects_all_changes_since_last_refresh(spark, items, tmp_path):
    def refresh_and_read(table=items):
        TableExport(table, str(tmp_path / "plain")).refresh()
        return collect_sorted_rows(pq.read_table(tmp_path / "plain"))

    assert refresh_and_read() == []
    items.overwrite(
        make_df(spark, ITEM_SCHEMA, [(1, 1), (1, 1), (2, 2), (2, 2), (None, 3)])
    )
    assert refresh_and_read() == [(None, 3), (1, 1), (1, 1), (2, 2), (2, 2)]
    items.delete(items.row(1, None))
    items.merge(make_df(spark, ITEM_SCHEMA, [(1, 4), (3, 4), (None, 3)]))
    items.delete(items.row(3, None))
    maintenance.cluster_table(items, "id", 1)
    assert refresh_and_read() == [(None, 3), (None, 3), (1, 4), (2, 2), (2, 2)]
    items.overwrite(items.row(5, 5))
    items.merge(items.row(6, 6))
    assert refresh_and_read() == [(5, 5), (6, 6)]
    items.merge(items.row(5, 7))
    maintenance.cluster_table(items, "id", 1)
    items.discard(set(items.history()) - set(items.segments()))
    items.merge(items.row(6, 8))
    assert refresh_and_read() == [(5, 7), (6, 8)]
    evolved_table = items.widened(note=TEXT)
    evolved_table.merge(evolved_table.row(5, 9, "new"))
    assert refresh_and_read() == [(5, 9), (6, 8)]
    items.merge(items.row(6, 10))
    assert refresh_and_read(evolved_table) == [(5, 9, "new"), (6, 10, None)]


def test_export_of_ordered_table_ignores_stale_updates(spark, items, tmp_path):
    table = replace(items, order=["seq"])
    export = TableExport(table, str(tmp_path / "plain"))
    table.merge(table.row(1, 5))
    table.delete(table.row(2, 5))
    export.refresh()
    table.merge(make_df(spark, ITEM_SCHEMA, [(1, 4), (2, 4), (3, 4)]))
    export.refresh()
    assert collect_sorted_rows(pq.read_table(export.path)) == [(1, 5), (3, 4)]


def test_export_rejects_directory_with_unrelated_files(items, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not a copy"):
        TableExport(items, str(tmp_path / "theirs")).refresh()


def test_replication_routes_out_of_order_changes_by_table(spark, workspace, caplog):
    def make_cdc_message(offset, table, op, row):
        image_field = "before" if op == "d" else "after"
        fields = (
            f'"op": "{op}", "source": {{"table": "{table}"}}, "{image_field}": {row}'
        )
        return make_message(offset, f'{{"payload": {{{fields}}}}}')

    sources = [
        SourceTable("people", build_schema(id=LONG, note=TEXT), ["id"]),
        SourceTable(
            "prices", build_schema(id=LONG, shop=TEXT, note=DOUBLE), ["id", "shop"]
        ),
    ]
    job = ReplicationJob(workspace, sources)
    topic = workspace.table("topic", MESSAGE)
    batches = [
        [
            make_cdc_message(3, "people", "d", '{"id": 1}'),
            make_cdc_message(4, "people", "c", '{"id": 2, "note": " é "}'),
        ],
        [
            make_cdc_message(0, "people", "r", '{"id": 1}'),
            make_cdc_message(5, "pets", "c", '{"id": 1}'),
        ],
        [
            make_cdc_message(
                n, "prices", "r", f'{{"id": 1, "shop": "s{n}", "note": {n}.5}}'
            )
            for n in (1, 2)
        ],
    ]
    for batch in batches:
        topic.append(make_df(spark, MESSAGE, batch))
        job.drain(job.following(topic))
    assert collect_sorted_rows(job.read("people")) == [(2, " é ")]
    assert collect_sorted_rows(job.read("prices")) == [(1, "s1", 1.5), (1, "s2", 2.5)]
    assert "1 changes belong to no replicated table" in caplog.text


def test_vacuum_retains_version_current_at_cutoff(items):
    for day in range(4):
        with_commit_day(items, day).merge(items.row(day % 2, day))
    report = maintenance.vacuum(items, WEEK, at(days=9))
    assert len(report.removed) == 2 and report.bytes_after < report.bytes_before
    snapshots = [collect_sorted_rows(items.read(version)) for version in (1, 2, 3)]
    assert snapshots == [[(0, 0), (1, 1)], [(0, 2), (1, 1)], [(0, 2), (1, 3)]]
    assert maintenance.vacuum(items, WEEK, at(days=9)).removed == []


def test_vacuum_retains_segments_required_by_later_compaction(items):
    for day in range(4):
        with_commit_day(items, day).merge(items.row(day, day))
    items.compact(items.segments()[1:], lambda df: df, "folded")
    maintenance.vacuum(items, WEEK, at(days=9))
    assert [items.read(version).count() for version in (1, 2, 3)] == [2, 3, 4]


def test_vacuum_reports_files_from_another_run_without_deleting_them(workspace, items):
    for day in range(2):
        with_commit_day(items, day).merge(items.row(1, day))
    copied_table = workspace.table("inherited", ITEM_SCHEMA, ["id"])
    assert maintenance.vacuum(copied_table, WEEK, at(days=30)) is None
    shutil.copytree(items.path, copied_table.path)
    report = maintenance.vacuum(copied_table, WEEK, at(days=30))
    assert (
        report.removed == []
        and [Path(p).exists() for p in report.left_to_remove] == [True] * 2
    )


def test_vacuum_retains_recent_bronze_versions(spark, data_root, workspace):
    data_dir = data_root / "sf0.001"
    first_run, second_run = (
        vacuum_stored_table(spark, str(data_dir), workspace.root) for _ in range(2)
    )
    for result in (first_run, second_run):
        assert_same_rows(
            result.select(result.columns[:5]), run_sql(data_dir, STATES_AFTER_VACUUM)
        )
    bytes_before, bytes_after = first_run.first()[-2:]
    assert bytes_after < bytes_before and second_run.first()[-2:] == (
        bytes_after,
        bytes_after,
    )
