"""Tests that sketches stay within their error bounds and sampling is uniform and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from changeflow.operators import rejections, sketches
from changeflow.operators.stacking import union_with_label
from changeflow.plans import reports
from changeflow.plans.common_sql import IS_CHANGE, PARSED_MESSAGES
from changeflow.schemas import BINARY, DATE, REJECTED_ORDER, build_schema
from changeflow.sources.datasets import read
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"sample": data_root / "sf0.1", "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_active_order_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH changes AS (
            SELECT captured_at::DATE AS day, id FROM order_change_log
            WHERE {IS_CHANGE} AND id IS NOT NULL
        ), days AS (SELECT day, count(*), count(DISTINCT id) FROM changes GROUP BY ALL)
        SELECT *, (SELECT count(DISTINCT id) FROM changes c WHERE d.day - c.day BETWEEN 0 AND 6)
        FROM days d"""
    estimates = collect_sorted_rows(reports.approx_active_orders(spark, str(data_dir)))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_stored_sketches_estimate_distinct_count_for_date_range(
    spark, odd_dir, workspace
):
    reports.approx_active_orders(spark, str(odd_dir), workspace.root)
    sketch_table = workspace.table(
        "daily_order_sketches", build_schema(captured_day=DATE, sketch=BINARY)
    )
    exact_sql = f"""SELECT count(DISTINCT id) FROM order_change_log
        WHERE {IS_CHANGE} AND captured_at::DATE BETWEEN '2025-03-07' AND '2025-03-22'"""
    ((expected,),) = collect_sorted_rows(run_sql(odd_dir, exact_sql))
    estimate = sketches.estimate_distinct_between(
        sketch_table.read(), date(2025, 3, 7), date(2025, 3, 22)
    )
    assert estimate == pytest.approx(expected, rel=0.05)
    assert (
        sketches.estimate_distinct_between(
            sketch_table.read(), date(2024, 1, 1), date(2024, 1, 2)
        )
        == 0
    )


def test_lag_percentiles_are_within_rank_error_bounds(spark, data_dir):
    exact_sql = f"""
        SELECT msg_timestamp::DATE, list_sort(list(epoch_us(msg_timestamp) // 1000 - ts_ms))
        FROM {PARSED_MESSAGES} WHERE op IN ('c', 'u', 'd') AND ts_ms >= 0 GROUP BY ALL"""
    estimates = collect_sorted_rows(reports.approx_capture_lag(spark, str(data_dir)))
    for estimate, (day, lags) in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == (day, len(lags), lags[-1])
        assert list(estimate[3:]) == sorted(estimate[3:])
        tolerance = 0.005 * len(lags) + 1
        for quantile, lag in zip((0.5, 0.95, 0.99), estimate[3:]):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(lags) <= max_rank + tolerance
            )


def test_hot_key_report_includes_all_hot_keys_and_excludes_rare_keys(spark, data_dir):
    estimates = reports.approx_hot_keys(spark, str(data_dir)).collect()
    key_sources = {
        "order": ("order_change_log", "id"),
        "customer": ("order_change_log", "customer_name"),
        "contact": ("bronze_webhooks", "object_id"),
    }
    for kind, (table, key) in key_sources.items():
        sql = f"SELECT {key}::VARCHAR, count(*) FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL"
        counts = Counter(dict(collect_sorted_rows(run_sql(data_dir, sql))))
        total = counts.total()
        hot_keys = {row.key_value: row for row in estimates if row.key_kind == kind}
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= hot_keys.keys()
        for value, row in hot_keys.items():
            assert counts[value] >= 0.005 * total and row.total_rows == total
            assert abs(row.estimated_rows - counts[value]) <= 0.005 * total


def test_hot_key_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(1_000_000, numPartitions=16).select(key.alias("key"))
    assert collect_sorted_rows(
        sketches.find_frequent_keys(df, "key", 0.0075), "key_value"
    ) == [("-1",)]


def test_stratified_samples_have_exact_sizes_and_are_independent_of_partitioning(
    spark, odd_dir
):
    rejected_df = read(spark, str(odd_dir), "rejected_orders")
    counts = dict(
        collect_sorted_rows(rejected_df.distinct().groupBy("reject_reason").count())
    )
    per_reason = sorted(counts.values())[3]
    sample_df = reports.reject_review_sample(spark, str(odd_dir), per_reason)
    sample_counts = Counter(
        collect_sorted_rows(sample_df, "reject_reason", "reason_rows")
    )
    assert sample_counts == {
        (reason, count): min(count, per_reason) for reason, count in counts.items()
    }
    assert sample_df.drop("reason_rows").exceptAll(rejected_df.distinct()).isEmpty()
    assert_same_rows(
        rejections.sample_by_reason(rejected_df.repartition(7), per_reason, seed=0),
        sample_df,
    )


def test_distinct_rows_are_sampled_uniformly(spark):
    rows = [{"customer_name": "x"}, {"status": "x"}, {"id": 1}, *[{"id": 2}] * 20]
    rejected_df = make_df(spark, REJECTED_ORDER, rows).coalesce(1)
    samples = {
        str(seed): rejections.sample_by_reason(rejected_df, 2, seed)
        for seed in range(40)
    }
    sample_counts = Counter(
        collect_sorted_rows(
            union_with_label(**samples), "id", "customer_name", "status"
        )
    )
    assert len(sample_counts) == 4 and all(
        11 <= count <= 29 for count in sample_counts.values()
    )
