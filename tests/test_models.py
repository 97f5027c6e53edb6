"""Tests for model accuracy on held-out data and robustness to edge-case input."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from changeflow.functions.times import instant
from changeflow.models.amount_anomaly import AmountAnomalyModel
from changeflow.models.cancel_risk import CancelRiskModel
from changeflow.models.change_volume import forecast_hours
from changeflow.plans import models
from changeflow.plans.common_sql import KEYED_CHANGES, LOG, IS_UPSERT
from changeflow.schemas import ORDER_CHANGE, RAW_ORDER
from changeflow.sources.datasets import read
from tests.support import (
    assert_same_rows,
    at,
    change,
    make_df,
    order,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["odd_dir", "empty_dir"])
def awkward_dir(request):
    return request.getfixturevalue(request.param)


def test_cancel_risk_meets_auc_threshold_on_holdout_orders(spark, data_root):
    scored_rows = models.cancel_risk_model(spark, str(data_root / "sf0.01")).collect()
    cancelled, completed = (
        sorted(row.cancel_probability for row in scored_rows if row.outcome == outcome)
        for outcome in ("CANCELLED", "COMPLETED")
    )
    u_statistic = (
        sum(bisect_left(completed, p) + bisect_right(completed, p) for p in cancelled)
        / 2
    )
    assert len(cancelled) + len(completed) >= 500
    assert u_statistic / (len(cancelled) * len(completed)) >= 0.7


def test_cancel_risk_scores_every_holdout_order(spark, awkward_dir):
    predictions = models.cancel_risk_model(spark, str(awkward_dir)).toArrow()
    expected_sql = f"""
        SELECT id, first(trim(status, ' ') ORDER BY seq)
            FILTER ({IS_UPSERT} AND trim(status, ' ') IN ('COMPLETED', 'CANCELLED')) AS outcome
        FROM {KEYED_CHANGES} GROUP BY id
        HAVING first(captured_at ORDER BY seq) FILTER (op = 'c') >= TIMESTAMP '2025-03-22'"""
    assert_same_rows(
        predictions.select(["id", "outcome"]), run_sql(awkward_dir, expected_sql)
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(predictions, "cancel_probability")
    )


def test_saved_risk_model_scores_without_retraining(spark, workspace):
    training_changes = []
    for key in range(200):
        name, outcome = ("Fickle", "CANCELLED") if key % 2 else ("Loyal", "COMPLETED")
        training_changes += [
            change(2 * key, "c", key, name=name),
            change(2 * key + 1, "u", key, status=outcome),
        ]
    new_changes = [
        change(0, "c", key, name=name)
        for key, name in enumerate(["Loyal", None, " fickle"])
    ]
    with pytest.raises(ValueError, match="no model"):
        CancelRiskModel(workspace).score(make_df(spark, ORDER_CHANGE, new_changes))

    CancelRiskModel(workspace).fit(make_df(spark, ORDER_CHANGE, training_changes))
    scored_df = CancelRiskModel(workspace).score(
        make_df(spark, ORDER_CHANGE, new_changes)
    )
    low_risk, unknown_customer_risk, high_risk = (
        probability for _, probability in collect_sorted_rows(scored_df)
    )
    assert low_risk < 0.1 < unknown_customer_risk < 0.9 < high_risk


def test_misplaced_decimal_points_are_flagged(spark, data_root):
    data_dir = data_root / "sf0.01"
    flags = dict(
        collect_sorted_rows(
            models.amount_anomaly_model(spark, str(data_dir)), "seq", "flagged"
        )
    )
    sql = f"""
        SELECT seq, amount / usual FROM {KEYED_CHANGES} JOIN (
            SELECT customer_name AS customer, median(amount) AS usual
            FROM silver_orders GROUP BY ALL HAVING count(*) >= 5
        ) ON customer = trim(customer_name, ' ')
        WHERE op = 'c' AND amount > 0"""
    ratios = collect_sorted_rows(run_sql(data_dir, sql))
    outlier_flags = [flags[seq] for seq, ratio in ratios if ratio >= 30]
    inlier_flags = [flags[seq] for seq, ratio in ratios if 0.5 <= ratio <= 2]
    assert sum(outlier_flags) / len(outlier_flags) >= 0.9
    assert sum(inlier_flags) / len(inlier_flags) <= 0.005


def test_flags_exactly_top_two_percent_of_anomaly_scores(
    spark, awkward_dir, small_slices
):
    predictions = models.amount_anomaly_model(spark, str(awkward_dir)).toArrow()
    expected_sql = f"""
        SELECT seq, id, amount FROM {KEYED_CHANGES}
        WHERE op = 'c' AND amount > 0 AND isfinite(amount)"""
    assert_same_rows(
        predictions.select(["seq", "id", "amount"]), run_sql(awkward_dir, expected_sql)
    )
    ranked = sorted(
        predictions.to_pylist(), key=lambda row: (-row["anomaly_score"], row["seq"])
    )
    assert all(math.isfinite(row["anomaly_score"]) for row in ranked)
    assert [row["flagged"] for row in ranked] == [
        n < len(ranked) // 50 for n in range(len(ranked))
    ]


def test_saved_amount_model_scores_against_customer_baseline(spark, workspace):
    rng = random.Random(3)
    training_orders = [
        order(1, name, base_amount * rng.uniform(0.7, 1.4))
        for name, base_amount in [("Small", 5), ("Large", 500)] * 20
    ]
    AmountAnomalyModel(workspace).fit(make_df(spark, RAW_ORDER, training_orders))
    new_orders_df = make_df(
        spark, RAW_ORDER, [order(1, "Large", 500.0), order(2, " Small ", 500.0)]
    )
    scored_df = AmountAnomalyModel(workspace).score(new_orders_df)
    (_, inlier_score), (_, outlier_score) = collect_sorted_rows(
        scored_df, "id", "anomaly_score"
    )
    assert inlier_score < 1 and outlier_score > 10


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    sql = f"""SELECT date_trunc('hour', captured_at), count(*) FROM {LOG}
        WHERE op IN ('c', 'u', 'd') GROUP BY ALL"""
    counts = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    forecast_rows = collect_sorted_rows(
        models.change_volume_forecast(spark, str(data_dir))
    )
    hours = [at(days=21, hours=hour) for hour in range(168)]
    assert [(hour, actual) for hour, _, actual in forecast_rows] == [
        (h, counts.get(h, 0)) for h in hours
    ]
    historical_mean = sum(
        count for hour, count in counts.items() if hour < hours[0]
    ) / (21 * 24)
    total_abs_error = sum(
        abs(forecast - actual) for _, forecast, actual in forecast_rows
    )
    assert total_abs_error <= 0.5 * sum(
        abs(historical_mean - actual) for *_, actual in forecast_rows
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    log_df = read(spark, str(awkward_dir), "order_change_log")
    start = at(days=21)
    history_df = log_df.where(col("captured_at") < instant(start))
    forecasts = [
        collect_sorted_rows(forecast_hours(df, start), "hour_start", "forecast")
        for df in (log_df, history_df)
    ]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 168
    assert all(0 <= forecast < math.inf for _, forecast in forecasts[0])
