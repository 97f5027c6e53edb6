"""Tests for parsing CDC messages and webhook requests. The malformed messages are synthetic."""

from decimal import Decimal

import pytest

from changeflow import orders, schemas
from changeflow.operators import webhooks
from changeflow.operators import envelope as envelopes
from changeflow.schemas import BOOLEAN, MONEY, RAW_ORDER, TEXT, TIME, build_schema
from changeflow.sources.messages import from_kafka_records, build_kafka_options
from tests.support import START, envelope, make_df, messages, order, collect_sorted_rows


def test_delete_is_parsed_from_before_image(spark):
    messages_df = messages(
        spark, envelope("u", order(1), order(2)), envelope("d", before={"id": "3"})
    )
    parsed_df = envelopes.parse_changes(messages_df, RAW_ORDER)
    assert collect_sorted_rows(parsed_df, "id", "op", "amount") == [
        (2, "u", 10.0),
        (3, "d", None),
    ]


def test_parses_arbitrary_row_schema(spark):
    schema = build_schema(sku=TEXT, price=MONEY, active=BOOLEAN, since=TIME)
    after = {
        "sku": 12,
        "price": "1.50",
        "active": True,
        "since": "2025-03-03T00:00:00Z",
    }
    parsed_df = envelopes.parse_changes(
        messages(spark, envelope("c", after=after)), schema
    )
    assert collect_sorted_rows(parsed_df, *schema.names) == [
        ("12", Decimal("1.50"), True, START)
    ]


def test_dead_letters_use_first_matching_reason(spark):
    cases = [
        (None, "tombstone"),
        (envelope("c", after=order(1))[:-1], "not_json_object"),
        (b'{"payload": {"op": "c", "after": {"status": "\xff"}}}', "not_json_object"),
        ('{"op": "c"}', "no_payload"),
        (envelope(None), "no_op"),
        (envelope("C"), "unknown_op"),
        (envelope("d", before={"id": 1.5}, after=order(1)), "delete_without_id"),
        (envelope("c"), None),
    ]
    messages_df = messages(spark, *(value for value, _ in cases))
    dead_letters_df = envelopes.dead_letters(messages_df, RAW_ORDER, orders.KEYS)
    expected = [(offset, reason) for offset, (_, reason) in enumerate(cases) if reason]
    assert collect_sorted_rows(dead_letters_df, "msg_offset", "reason") == expected


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    after = '{"id": "1", "id": 1, "amount": "2", "tags": {"a": 1, "a": 2}, "q\\"": "{"}'
    messages_df = messages(spark, f'{{"payload": {{"after": {after}}}}}')
    drift_df = envelopes.detect_schema_drift(messages_df, RAW_ORDER)
    assert collect_sorted_rows(
        drift_df, "field_name", "json_type", "messages", "is_expected"
    ) == [
        ("amount", "string", 1, False),
        ("id", "number", 1, True),
        ('q"', "string", 1, False),
        ("tags", "object", 1, False),
    ]


def test_long_fields_are_not_truncated(spark):
    long_name = 'a "quoted" \\ part ' * 50_000
    messages_df = messages(spark, envelope("c", after={"customer_name": long_name}))
    assert collect_sorted_rows(
        envelopes.parse_changes(messages_df, RAW_ORDER), "customer_name"
    ) == [(long_name,)]
    assert collect_sorted_rows(
        envelopes.detect_schema_drift(messages_df, RAW_ORDER), "json_type"
    ) == [("string",)]


def test_only_json_objects_and_object_arrays_produce_events(spark):
    messages_df = messages(
        spark,
        '[{"eventId": 1}, {"eventId": "2", "attemptNumber": 2147483648}]',
        '{"eventId": 3, "attemptNumber": 1}',
        '{"EventId": 4}',
        '[{"eventId": 5}, null]',
        '{"eventId": 6}, {"eventId": 7}',
        '[{"eventId": 8}, {"eventId"',
    )
    events = collect_sorted_rows(
        webhooks.explode_requests(messages_df), "event_id", "attempt_number"
    )
    assert events == [(None, None), (1, None), (2, None), (3, 1)]


def test_kafka_options_default_to_earliest_offset():
    assert build_kafka_options("kafka://a.test:9092,b.test:9092/shop.orders", 500) == {
        "kafka.bootstrap.servers": "a.test:9092,b.test:9092",
        "subscribe": "shop.orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        build_kafka_options("kafka://a.test:9092")


def test_extra_kafka_options_are_passed_through():
    options = build_kafka_options(
        "kafka://a.test/orders?startingOffsets=latest&kafka.client.rack=b"
    )
    assert (options["startingOffsets"], options["kafka.client.rack"]) == ("latest", "b")


def test_kafka_records_are_mapped_to_message_schema(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    messages_df = from_kafka_records(
        make_df(spark, kafka_schema, [(b"k", b"v", "t", 1, 2, START, 0)])
    )
    assert messages_df.schema == schemas.MESSAGE
    assert collect_sorted_rows(messages_df) == [(2, 1, "t", b"k", b"v", START, 0)]


def test_json_wrapper_injection_is_dead_lettered_for_cdc_and_webhooks(spark):
    valid_json = '{"eventId": 1, "payload": {"op": "c", "after": {"id": 1}}}'
    suffixes = ['],"x":[1', '],"_whole":true} junk', ']],"x":[[1', ',{}],"x":[1']
    messages_df = messages(spark, *(valid_json + suffix for suffix in suffixes))
    assert (
        collect_sorted_rows(envelopes.parse_changes(messages_df, RAW_ORDER), "op", "id")
        == [(None, None)] * 4
    )
    dead_letters_df = envelopes.dead_letters(messages_df, RAW_ORDER, ["id"])
    assert collect_sorted_rows(dead_letters_df, "reason") == [("not_json_object",)] * 4
    assert webhooks.explode_requests(messages_df).isEmpty()
    assert (
        collect_sorted_rows(webhooks.dead_letters(messages_df), "reason")
        == [("not_json",)] * 4
    )
