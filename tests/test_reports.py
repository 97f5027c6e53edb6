"""Test reports on small synthetic datasets against manually computed results."""

from datetime import date
from decimal import Decimal

import pytest

from changeflow import schemas
from changeflow.models.change_volume import forecast_hours
from changeflow.operators.contacts import CREATION, PROPERTY_CHANGE
from changeflow.operators.funnel import build_lifecycle_funnel
from changeflow.streaming.freshness import FreshnessMonitor
from changeflow.streaming.job import MicroBatch
from tests.support import (
    at,
    change,
    envelope,
    event,
    make_df,
    make_message,
    order,
    collect_sorted_rows,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


def epoch_ms(**offset) -> int:
    return int(at(**offset).timestamp() * 1000)


def make_order_row(
    order_id, ingested_at=at(), updated_at=at(), reason=None, **overrides
) -> dict:
    """Build an order row for Silver, the rejected table or the source snapshot."""
    row = order(order_id, updated_at=updated_at, **overrides)
    return row | {"ingested_at": ingested_at, "reject_reason": reason}


def make_file_row(path, size, added_version=0, **extra_fields) -> dict:
    return dict(
        file_path=path,
        table_name="t",
        size_bytes=size,
        added_version=added_version,
        **extra_fields,
    )


def test_funnel_counts_skipped_stages_and_ignores_backward_transitions(spark):
    def make_lifecycle_event(contact_id, hour, stage=None):
        return {
            "object_id": contact_id,
            "occurred_at": epoch_ms(hours=hour),
            "subscription_type": PROPERTY_CHANGE if stage else CREATION,
            "property_name": "lifecyclestage",
            "property_value": stage,
        }

    events = [
        make_lifecycle_event(1, 0),
        make_lifecycle_event(1, 1, "a"),
        make_lifecycle_event(1, 4, "b"),
        make_lifecycle_event(1, 9, "a"),
    ]
    events += [
        make_lifecycle_event(2, 10),
        make_lifecycle_event(2, 9, "c"),
        make_lifecycle_event(2, 12, "b"),
        make_lifecycle_event(2, 12, "b"),
    ]
    events += [
        make_lifecycle_event(3, 168),
        make_lifecycle_event(3, 169, "A"),
        make_lifecycle_event(4, 5, "c"),
        make_lifecycle_event(1, 200),
    ]
    report = build_lifecycle_funnel(
        make_df(spark, schemas.WEBHOOK_DELIVERY, events), "abc"
    )
    assert collect_sorted_rows(report) == [
        (MONDAY, 1, "a", 2, 2, 1.5),
        (MONDAY, 2, "b", 2, 2, 3.0),
        (MONDAY, 3, "c", 2, 0, None),
        *(
            (date(2025, 3, 10), number, stage, 1, 0, None)
            for number, stage in enumerate("abc", 1)
        ),
    ]


def test_forecast_trains_on_full_history(spark):
    weeks = [-2000, *range(10), *[19] * 4]
    change_log = [
        change(seq, "c", seq, captured_at=at(weeks=week))
        for seq, week in enumerate(weeks)
    ]
    forecast = forecast_hours(
        make_df(spark, schemas.ORDER_CHANGE, change_log), at(weeks=20), hours=2
    )
    assert collect_sorted_rows(forecast, "forecast") == [
        (0,),
        (pytest.approx(15 / 12),),
    ]


def test_delay_is_capture_plus_pipeline_latency_regardless_of_archive_age(
    spark, workspace
):
    def make_archived_change(op, capture_seconds):
        timestamps = {
            "msg_timestamp": at(),
            "ts_ms": epoch_ms(seconds=-capture_seconds),
        }
        return {"id": 1, "op": op, "read_at": at(days=365), **timestamps}

    rows = list(map(make_archived_change, "cudrt", [1, 2, 9, 5000, 0]))
    ticks = iter([at(days=365, seconds=1), at(days=365, seconds=3)])
    monitor = FreshnessMonitor(workspace, clock=lambda: next(ticks))
    with monitor.observe(
        MicroBatch("bronze", 0, make_df(spark, schemas.BRONZE_CHANGE, rows))
    ):
        pass
    topic = make_df(
        spark, schemas.MESSAGE, [make_message(offset, None) for offset in range(8)]
    )
    (trigger,) = monitor.report(topic).collect()
    assert [trigger[f"{name}_delay_ms"] for name in ("min", "median", "max")] == [
        4000,
        5000,
        12000,
    ]
    assert (trigger.applied_rows, trigger.rows_per_second, trigger.backlog_rows) == (
        4,
        2.5,
        3,
    )


def test_column_changes_compare_text_exactly_and_amounts_as_numbers(add, query):
    renamed = envelope("u", order(1, amount="10.0"), order(1, "ada", amount=10))
    repriced = envelope("u", order(2, amount="n/a"), order(2, amount=3))
    add("order_messages", make_message(0, renamed), make_message(1, repriced))
    assert query("cdc_column_changes") == [
        (0, 0, "customer_name", 1, "Ada", "ada", None, None),
        (0, 1, "amount", 2, None, None, None, 3),
    ]


def test_chain_audit_classifies_each_break_type(add, query):
    first = order(1)
    second = order(1, status="PENDING")
    envelopes = [envelope("u", first, second)] * 2 + [envelope("u", first, first)]
    envelopes += [envelope("d", order(1, amount=99)), envelope("u", second, first)]
    add("order_messages", *(make_message(*record) for record in enumerate(envelopes)))
    assert query("cdc_chain_audit", "msg_offset", "finding", "previous_offset") == [
        (0, "no_predecessor", None),
        (1, "resent", 0),
        (2, "image_mismatch", 0),
        (4, "after_delete", 3),
    ]


def test_partition_audit_counts_gaps_and_out_of_order_messages(add, query):
    add(
        "order_messages",
        make_message(3, "é"),
        make_message(5, None, 0, at(hours=-1)),
        make_message(9, "abc"),
    )
    assert query("topic_partition_audit") == [("orders", 0, 3, 3, 9, 2, 4, 3, 1, 5)]


def test_merge_metrics_track_live_ids_across_batches(add, query):
    add("bronze_orders", order(1), order(1), order(None))
    first_batch = [
        change(1, "u", 1),
        change(2, "u", 2),
        change(3, "c", 3),
        change(4, "d", 3),
    ]
    add("order_change_log", *first_batch, change(5, "d", 2, 1), change(6, "t", 1, 2))
    assert query("merge_metrics") == [
        (0, 3, 1, 1, 0, 1, 2),
        (1, 1, 0, 0, 1, 0, 1),
        (2, 0, 0, 0, 0, 0, 1),
    ]


def test_versions_are_deduplicated_by_timestamp_then_validated(add, query):
    add(
        "order_change_log",
        change(1, "c", 1, updated_at="2025-03-03T10:00:00Z", amount=0, status="lost"),
        change(2, "u", 1, updated_at="2025-03-03T11:00:00+02:00"),
        change(3, "u", 1, updated_at="soon"),
        *[change(4, "c", None)] * 2,
        change(5, "c", 2, status=" NEW "),
    )
    assert query("dedup_latest", "seq", "versions") == [(1, 3), (4, 1), (5, 1)]
    assert query("silver_batch_counts") == [(0, 5, 2, 1, 2)]
    failures = query(
        "rule_failure_report", "rule_no", "failed", "failed_first", "failed_only"
    )
    assert [row for row in failures if row[1]] == [
        (1, 1, 1, 1),
        (4, 1, 1, 0),
        (6, 1, 0, 0),
    ]


def test_column_profile_counts_blank_and_padded_strings(add, query):
    add(
        "bronze_orders",
        *(order(1, name) for name in ("b", "b", "a", "a", " ", "😀😀\t", None)),
    )
    profile = query("column_profile")
    assert ("customer_name", 7, 1, 4, 1, 1, 3, "a", 2) in profile
    assert ("id", 7, 0, 1, None, None, None, None, None) in profile


def test_anomaly_detection_uses_state_derived_from_change_log(add, query):
    add("bronze_orders", order(1))
    late_change = change(4, "r", 1, captured_at=at(microseconds=-1500))
    add(
        "order_change_log",
        change(1, "c", 1),
        change(2, "d", 1),
        change(3, "u", 1),
        late_change,
    )
    assert query("change_order_anomalies", "seq", "op_conflict", "late_ms") == [
        (1, "create_of_live", None),
        (3, "update_of_absent", None),
        (4, None, 1),
    ]


def test_status_transition_durations_and_daily_snapshots(add, query):
    updates = [
        (1, "NEW", 0),
        (1, " NEW", 1),
        (1, "odd", 2),
        (1, "PENDING", 48),
        (2, "NEW", 0),
    ]
    updates += [(2, "PENDING", 2)]
    for seq, (order_id, status, hour) in enumerate(updates):
        add(
            "order_change_log",
            change(seq, "u", order_id, 0, at(hours=hour), status=status),
        )
    assert query("status_transitions") == [
        ("NEW", "PENDING", 2, 2, 25 * 3600, 25 * 3600)
    ]
    assert [row for row in query("daily_status_snapshot") if any(row[2:])] == [
        (MONDAY, "OTHER", 1, 1),
        (MONDAY, "PENDING", 1, 1),
        (TUESDAY, "OTHER", 1, 0),
        (TUESDAY, "PENDING", 1, 0),
        (WEDNESDAY, "OTHER", 0, -1),
        (WEDNESDAY, "PENDING", 2, 1),
    ]


def test_source_is_reconciled_with_replica_as_of_snapshot_time(add, query):
    add("bronze_orders", order(1), order(2), order(2), order(3), order(4))
    add("order_change_log", change(1, "c", 5, captured_at=at(days=19)))
    source_rows = [make_order_row(n, amount=Decimal(10)) for n in (2, 4, 5)]
    add("source_orders", *source_rows, make_order_row(3, name="Ada ", amount=None))
    assert query("source_reconcile") == [
        (1, "missing_in_source", 1, None),
        (2, "repeated_in_replica", 2, None),
        (3, "values_differ", 1, "customer_name,amount"),
        (5, "missing_in_replica", 0, None),
    ]


def test_layer_reconciliation_reports_each_finding_type(add, query):
    add(
        "bronze_orders",
        order(1, " Ada"),
        order(2),
        order(3),
        order(4, None),
        order(5, None),
    )
    add(
        "silver_orders",
        make_order_row(1),
        make_order_row(2, amount=9),
        make_order_row(4),
        make_order_row(6),
    )
    add(
        "rejected_orders",
        make_order_row(4, reason="Missing customer_name"),
        make_order_row(5, reason="Other"),
    )
    findings = [
        "in_sync",
        "stale",
        "missing",
        "rejected",
        "reject_unrecorded",
        "orphan",
    ]
    assert query("layer_reconcile", "id", "finding") == list(
        enumerate(findings, start=1)
    )


def test_silver_is_aggregated_by_rollup_level_and_customer(add, query):
    completed_order = make_order_row(2, updated_at=None, status="COMPLETED", amount=5)
    add(
        "silver_orders",
        make_order_row(1),
        completed_order,
        make_order_row(3, name="", amount=float("inf")),
    )
    assert [row for row in query("revenue_rollup") if row[0] in ("all", "day")] == [
        ("all", None, None, 3, 2, 15),
        ("day", None, None, 1, 1, 5),
        ("day", MONDAY, None, 2, 2, 10),
    ]
    summaries = [("", 1, 1, 0, 0, 3, "NEW", at()), ("Ada", 2, 1, 0, 5, 1, "NEW", at())]
    assert query("customer_order_summary") == summaries


def test_replayed_rejections_count_once(add, query):
    second_rejection = make_order_row(1, at(days=1), reason="b")
    add(
        "rejected_orders",
        make_order_row(1, reason="b"),
        second_rejection,
        second_rejection,
        make_order_row(2, at(days=1), reason="a"),
    )
    add("silver_orders", make_order_row(1, at(days=2)), make_order_row(2, at(days=1)))
    assert query(
        "reject_resolution", "id", "rejections", "resolution", "seconds_to_resolve"
    ) == [
        (1, 2, "resolved", 172_800),
        (2, 1, "older_version_in_silver", None),
    ]
    assert query("reject_trend") == [
        (MONDAY, "b", 1, 1, 1, 0),
        (TUESDAY, "a", 1, 1, 0.5, 0),
        (TUESDAY, "b", 1, 1, 0.5, pytest.approx(1 / 7)),
    ]


def test_commits_and_files_are_aggregated_by_day_version_and_compaction_group(
    add, query
):
    merges = [
        ("t", 1, at(), "MERGE", 1, None, 1, 9, 10),
        ("t", 3, at(), "DELETE", 0, 0, 2, 1, 15),
    ]
    add("table_commits", *merges, ("t", 4, at(), "WRITE", 50))
    half_target_bytes = 2**26
    live_files = [
        make_file_row("a", half_target_bytes, min_id=9),
        make_file_row("b", half_target_bytes, 2),
        make_file_row("c", half_target_bytes, min_id=1),
    ]
    add(
        "table_files",
        *live_files,
        make_file_row("d", 7, 1, removed_version=3, removed_at=at()),
    )
    assert query("write_amplification") == [("t", MONDAY, 2, 4, 10, 2.5, 12.5, 15)]
    assert [row[3:] for row in query("table_growth")] == [
        (1, 0, 3, 2 * half_target_bytes + 7),
        (0, 1, 3, 3 * half_target_bytes),
        (0, 0, 3, 3 * half_target_bytes),
    ]
    assert query("compaction_plan") == [
        ("a", "t", 0, 2, 2 * half_target_bytes),
        ("c", "t", 0, 2, 2 * half_target_bytes),
    ]


def test_redelivery_is_attributed_to_first_delivery_date(add, query):
    first_delivery = event(1, epoch_ms(seconds=-1))
    retry = first_delivery | {"attempt_number": 2, "received_at": at(days=1)}
    add(
        "bronze_webhooks",
        first_delivery,
        first_delivery,
        retry,
        event(2, epoch_ms(seconds=-4)),
    )
    assert query("webhook_delivery_report") == [(1, MONDAY, 2, 3, 1, 2, 2500, 4000)]


def test_property_history_flags_revert_to_earlier_value(add, query):
    values = ["a", "a", None, "a", "b"]
    add(
        "bronze_webhooks",
        *(event(1, time, "email", value) for time, value in enumerate(values)),
    )
    assert [row[2:] for row in query("contact_property_history")] == [
        (0, 2, "a", False),
        (2, 3, None, False),
        (3, 4, "a", True),
        (4, None, "b", False),
    ]


def test_contacts_with_same_name_each_match_all_orders_for_that_name(add, query):
    names = [(1, "firstname", " ADA"), (1, "lastname", "Lo"), (2, "firstname", "ada")]
    names += [(2, "lastname", "LO "), (3, "firstname", "Ada")]
    add(
        "bronze_webhooks", *(event(contact_id, 0, *prop) for contact_id, *prop in names)
    )
    add(
        "source_orders",
        *(make_order_row(n, name="Ada Lo ", amount=Decimal(n)) for n in (1, 2)),
    )
    matches = [(1, "ada lo", 2, 2, 3), (2, "ada lo", 2, 2, 3), (3, None, 0, 0, 0)]
    assert query("contact_order_match") == matches


def test_contacts_are_linked_transitively_within_an_account(add, query):
    identifiers = [
        (1, "email", "A@x.test "),
        (2, "email", "a@x.test"),
        (2, "phone", "+1 23"),
    ]
    identifiers += [(3, "phone", "(123)"), (4, "email", "123")]
    other_account_event = event(5, 0, "phone", "123", portal_id=2)
    add(
        "bronze_webhooks",
        other_account_event,
        *(event(contact_id, 0, *prop) for contact_id, *prop in identifiers),
    )
    clusters = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert query("contact_identity_clusters") == clusters
