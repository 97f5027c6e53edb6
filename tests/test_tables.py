"""Tests for atomic, idempotent table writes and maintenance that preserves table data."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from changeflow.jobs import maintenance
from changeflow.jobs.bronze import apply_batch
from changeflow.operators.spans import compute_covering_ranges, within
from changeflow.runtime import scratch
from changeflow.runtime.folders import Folder
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.settings import overridden
from changeflow.schemas import LONG, TEXT, build_schema
from changeflow.sources.tables import listed_once
from changeflow.sources.workspace import Workspace
from tests.support import get_executed_plan, make_df, collect_sorted_rows

ITEM_SCHEMA = build_schema(id=LONG, seq=LONG)
CHANGE_SCHEMA = build_schema(ITEM_SCHEMA, op=TEXT)


@pytest.fixture
def items(workspace):
    return workspace.table("items", ITEM_SCHEMA, ["id"])


@pytest.fixture
def journal(workspace):
    return workspace.table("journal", ITEM_SCHEMA)


def tomorrow() -> datetime:
    return datetime.now(UTC) + timedelta(days=1)


def failing(rows):
    return rows.withColumn("seq", raise_error("disk full").cast("bigint"))


def test_missing_table_reads_as_empty(items):
    assert not items.exists()
    assert items.read().dtypes == [("id", "bigint"), ("seq", "bigint")]
    assert collect_sorted_rows(items.read()) == []


def test_merge_replaces_all_rows_per_key_and_never_matches_null_keys(spark, items):
    items.overwrite(
        make_df(spark, ITEM_SCHEMA, [(1, 1), (1, 2), (2, 3), (2, 3), (3, 4), (None, 5)])
    )
    changes_df = make_df(
        spark, CHANGE_SCHEMA, [(1, None, "u"), (3, 7, "d"), (None, 8, "u"), (9, 9, "d")]
    )
    items.merge(changes_df, deleted=col("op") == "d")
    assert collect_sorted_rows(items.read()) == [
        (None, 5),
        (None, 8),
        (1, None),
        (2, 3),
        (2, 3),
    ]


def test_tagged_write_is_idempotent(journal):
    assert journal.append(journal.row(1, 1), "Load of 3/3") == 1
    assert journal.append(journal.row(1, 1), "Load of 3/3") == 0
    maintenance.optimize(journal, "id")
    assert journal.append(journal.row(1, 1), "Load of 3/3") == 0
    assert collect_sorted_rows(journal.read()) == [(1, 1)]


def test_written_rows_are_retrievable_by_tag(journal):
    journal.append(journal.row(1, 1), "first")
    journal.append(journal.row(2, 2), "second")
    maintenance.optimize(journal, "id")
    assert collect_sorted_rows(journal.written("first")) == [(1, 1)]
    assert collect_sorted_rows(journal.written("third")) == []


def test_empty_write_creates_no_version(spark, journal):
    assert journal.append(make_df(spark, ITEM_SCHEMA, [])) == 0
    assert journal.history() == []
    assert not list(Path(journal.path).rglob("*.parquet"))


def test_failed_merge_and_compaction_leave_table_unchanged(items):
    items.overwrite(items.row(1, 1))
    with pytest.raises(Exception, match="disk full"):
        items.merge(failing(items.row(1, 2)), "second")
    with pytest.raises(Exception, match="disk full"):
        items.compact(items.segments(), failing, "layout")
    assert collect_sorted_rows(items.read()) == [(1, 1)]
    items.merge(items.row(1, 2), "second")
    assert collect_sorted_rows(items.read()) == [(1, 2)]


def test_reads_have_snapshot_isolation(items):
    items.overwrite(items.row(1, 1))
    snapshot_df = items.read()
    items.merge(items.row(1, 2))
    maintenance.optimize(items, "id")
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(items.read(version=0))
        == [(1, 1)]
    )
    assert collect_sorted_rows(items.read()) == [(1, 2)]


def test_compaction_preserves_concurrent_write(items):
    items.overwrite(items.row(1, 1))
    items.merge(items.row(2, 2))

    def delete_during_compaction(rows):
        items.delete(items.row(1, None))
        return rows

    items.compact(items.segments(), delete_during_compaction, "layout")
    assert [segment.operation for segment in items.segments()] == ["OPTIMIZE", "DELETE"]
    assert collect_sorted_rows(items.read()) == [(2, 2)]


def test_adding_column_needs_no_rewrite_and_optimize_rejects_stale_schema(items):
    items.overwrite(items.row(1, 1))
    evolved_table = items.widened(note=TEXT)
    evolved_table.merge(evolved_table.row(2, 2, "new"))
    assert collect_sorted_rows(evolved_table.read()) == [(1, 1, None), (2, 2, "new")]
    with pytest.raises(ValueError, match="note"):
        maintenance.optimize(items, "id")


def test_lookup_pushes_down_key_range_filter(spark, items):
    items.overwrite(spark.range(100).withColumn("seq", lit(0)))
    items.merge(items.row(41, 1))
    matched_df = items.lookup(make_df(spark, "id bigint", [(41,), (43,), (None,)]))
    assert collect_sorted_rows(matched_df) == [(41, 1), (43, 0)]
    assert "GreaterThanOrEqual(id,41), LessThanOrEqual(id,43)" in get_executed_plan(
        matched_df
    )


def test_sparse_key_lookup_scans_only_matching_files(spark, items):
    items.overwrite(spark.range(20_000, numPartitions=20).withColumn("seq", lit(0)))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = items.lookup(make_df(spark, "id bigint", [(3,), (19_999,)]))
        assert len(matched_df.collect()) == 2
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2000


def test_lookup_of_many_new_and_few_old_keys_skips_files_between_ranges(spark, items):
    items.overwrite(spark.range(20_000, numPartitions=20).withColumn("seq", lit(0)))
    lookup_keys = [(key,) for key in [None, 3, 7500, *range(19_000, 20_000, 2)]]
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = items.lookup(make_df(spark, "id bigint", lookup_keys))
        assert len(matched_df.collect()) == 502
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3000
    assert items.lookup(make_df(spark, "id bigint", [(None,)] * 300)).isEmpty()


def test_covering_ranges_include_all_keys_and_exclude_largest_gaps(spark):
    bounds = -(2**63), 2**63 - 1
    keys_df = make_df(
        spark, "id bigint", [(key,) for key in (*bounds, -5, 5, 2**60, None)]
    )
    ranges = compute_covering_ranges(keys_df, "id", bounds, limit=3)
    assert ranges == [(bounds[0], bounds[0]), (-5, 2**60), (bounds[1], bounds[1])]
    assert keys_df.where(within("id", ranges)).count() == 5
    assert compute_covering_ranges(spark.range(0, 100_000, 3), "id", (0, 99_999)) == [
        (0, 99_999)
    ]


def test_ordered_table_scans_full_base_rows_once(spark, workspace):
    table = workspace.table("ordered", CHANGE_SCHEMA, ["id"], ["seq"])
    table.overwrite(
        make_df(
            spark, CHANGE_SCHEMA, [(1, 5, "stays"), (2, 5, "goes"), (3, None, "goes")]
        )
    )
    table.merge(
        make_df(spark, CHANGE_SCHEMA, [(1, 4, "late"), (2, 5, "tied"), (3, 0, "first")])
    )
    result_df = table.read()
    assert collect_sorted_rows(result_df, "op") == [("first",), ("stays",), ("tied",)]
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_executed_plan(result_df).splitlines()
            if "-WRITE-" in line
        ]
    assert sum("op:string" in scan for scan in scans) == 1


def test_table_directory_is_listed_once_per_trigger(items, monkeypatch):
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    with listed_once():
        items.merge(items.row(1, 1), "first")
        items.merge(items.row(1, 2), "second")
        maintenance.tidy(items)
        assert (
            collect_sorted_rows(items.read())
            == collect_sorted_rows(items.written("second"))
            == [(1, 2)]
        )
    assert listed_paths == [items.path]


def test_lookup_too_large_to_broadcast_returns_each_row_once(
    spark, journal, small_slices
):
    skewed_key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 50)
    source_df = spark.range(3000, numPartitions=4).select(
        skewed_key.alias("id"), col("id").alias("seq")
    )
    journal.append(source_df)
    odd_ids_df = source_df.where(col("id") % 2 == 1)
    assert collect_sorted_rows(
        journal.lookup(odd_ids_df.select("id"))
    ) == collect_sorted_rows(odd_ids_df)


def test_minor_compaction_skips_large_base_and_preserves_deletes(spark, items):
    items.overwrite(spark.range(50_000).withColumn("seq", xxhash64("id")))
    base_segment = items.segments()[0]
    for key in range(3):
        items.delete(items.row(key, None))
    maintenance.tidy(items, max_segments=3)
    assert [segment == base_segment for segment in items.segments()] == [True, False]
    assert items.read().count() == 49_997


def test_minor_compaction_skips_large_appends(spark, journal):
    for _ in range(3):
        journal.append(spark.range(5000).withColumn("seq", xxhash64("id")))
    large_segments = journal.segments()
    for key in range(3):
        journal.append(journal.row(key, key))
    maintenance.tidy(journal, max_segments=2, settled_bytes=20_000)
    assert journal.segments()[:-1] == large_segments
    assert journal.read().count() == 15_003


def test_expire_retains_active_and_recently_replaced_files(items):
    items.overwrite(items.row(1, 1))
    base_path = Path(items.folder(items.segments()[0]).path)
    items.merge(items.row(2, 2))
    assert items.expire(tomorrow()) == [] and base_path.exists()

    maintenance.optimize(items, "id")
    assert items.expire(items.history()[0].written_at) == [] and base_path.exists()
    assert items.expire(tomorrow()) == [] and not base_path.exists()
    assert collect_sorted_rows(items.read()) == [(1, 1), (2, 2)]
    with pytest.raises(RuntimeError, match="removed"):
        items.read(version=0)


def test_expire_reports_but_does_not_delete_files_from_other_runs(workspace, items):
    items.overwrite(items.row(1, 1))
    items.overwrite(items.row(2, 2))
    copied_table = workspace.table("inherited", ITEM_SCHEMA, ["id"])
    shutil.copytree(items.path, copied_table.path)
    replaced_path = copied_table.folder(copied_table.history()[-1]).path
    assert copied_table.expire(tomorrow()) == [replaced_path]
    assert Path(replaced_path).exists()


def test_rejects_append_to_keyed_table_and_merge_into_keyless_table(items, journal):
    with pytest.raises(ValueError, match="has keys"):
        items.append(items.row(1, 1))
    with pytest.raises(ValueError, match="has no keys"):
        journal.merge(journal.row(1, 1))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    log=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2, 3]), st.sampled_from("cudt"), st.integers(0, 3)
        ),
        min_size=6,
        max_size=20,
    ),
    ordered=st.booleans(),
)
def test_final_state_is_independent_of_batch_boundaries(spark, log, ordered):
    """For an ordered table, this also holds when changes arrive out of order."""
    changes = [(key, seq, op) for seq, (key, op, _) in enumerate(log)]
    batch_ids = (
        [batch_id for *_, batch_id in log]
        if ordered
        else sorted(batch_id for *_, batch_id in log)
    )
    table = Workspace.at(spark, None).table(
        "items", ITEM_SCHEMA, ["id"], ["seq"] if ordered else []
    )
    for current_batch_id in sorted(set(batch_ids)):
        batch = [
            change
            for change, batch_id in zip(changes, batch_ids)
            if batch_id == current_batch_id
        ]
        apply_batch(table, make_df(spark, CHANGE_SCHEMA, batch + batch[:1]), ["seq"])
        maintenance.tidy(table, max_segments=2)

    expected_state = {}
    for key, seq, op in changes:
        if op in "cu":
            expected_state[key or ("keyless", seq)] = (key, seq)
        elif op == "d":
            expected_state.pop(key, None)
    assert collect_sorted_rows(table.read(), "seq", "id") == sorted(
        row[::-1] for row in expected_state.values()
    )


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_CONF)
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_only_scoped_scratch_files_are_deleted_on_exit(spark):
    def get_data_dir(rows) -> Path:
        return Path(urlsplit(rows.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.short_lived():
        (materialized_df,) = in_parallel(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        scoped_dir = get_data_dir(materialized_df)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
