"""Tests that physical query plans scale to large tables."""

import re

import pytest

from changeflow.plans.catalog import QUERIES
from changeflow.runtime.settings import overridden
from changeflow.sources.datasets import read
from changeflow.sources.messages import repartition_for_parsing
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, odd_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, str(odd_dir)))


@pytest.mark.parametrize(
    "name", ["cdc_parse_envelope", "cdc_route_upserts", "webhook_explode"]
)
def test_messages_are_parsed_in_one_operator_without_python_udf_or_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_archive_is_repartitioned_only_when_too_small_to_use_all_cores(spark, odd_dir):
    archive_df = read(spark, str(odd_dir), "order_messages")
    small_plan, large_plan = (
        get_executed_plan(repartition_for_parsing(archive_df, size))
        for size in (2**21, 2**40)
    )
    assert small_plan.count("Exchange") == (spark.sparkContext.defaultParallelism > 1)
    assert "Exchange" not in large_plan


def test_window_group_limit_runs_before_and_after_single_shuffle(plan_of):
    operators = re.findall(
        r"WindowGroupLimit|Exchange", plan_of("current_valid_orders")
    )
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<batch_id:bigint,op:string>" in plan_of(
        "bronze_batch_counts"
    )


@pytest.mark.parametrize(
    "name",
    [
        "file_overlap",
        "merge_file_pruning",
        "table_growth",
        "daily_status_snapshot",
        "orders_as_of",
    ],
)
def test_range_joins_avoid_cartesian_products_and_nested_loops(
    plan_of, small_slices, name
):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_filter_on_merged_table_is_pushed_down_to_every_scan(spark, odd_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            QUERIES["cdc_apply_batch"](spark, str(odd_dir)).where("id = 7")
        )
    scans = [operator for operator in plan.splitlines() if "FileScan" in operator]
    assert scans and all("EqualTo(id,7)" in scan for scan in scans)
