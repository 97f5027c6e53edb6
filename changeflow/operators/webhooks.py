"""Parse webhook requests into contact events and deduplicate them.

A *delivery* is a single receipt of an *event*. Senders retry and also reuse event ids, so two
deliveries are duplicates only if all columns except the attempt number and receipt time match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    greatest,
    octet_length,
    struct,
    try_subtract,
    unix_millis,
    when,
)
from pyspark.sql.types import StructField, StructType

from changeflow import schemas
from changeflow.functions import json_text
from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import zero_if_null
from changeflow.functions.times import utc_day
from changeflow.operators.keyed import get_min_row_per_group
from changeflow.operators.medians import median_by
from changeflow.runtime.scratch import materialize

EVENT_IDENTITY_COLUMNS = tuple(
    name for name in schemas.WEBHOOK_EVENT.names if name != "attempt_number"
)
REQUIRED_FIELDS = ("event_id", "object_id", "subscription_type", "occurred_at")
# Placeholder for a null property name or value in Silver.
NOT_AVAILABLE = "N/A"


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


_RAW_EVENT_SCHEMA = StructType(
    [
        StructField(_to_camel_case(field.name), field.dataType)
        for field in schemas.WEBHOOK_EVENT
    ]
)


def explode_requests(messages: DataFrame) -> DataFrame:
    """Explode each request into one delivery per event, skipping bodies that aren't JSON objects."""
    return (
        messages.select(explode(_parse_raw_events()).alias("event"), "msg_timestamp")
        .select(
            *json_text.cast_fields(col("event"), _RAW_EVENT_SCHEMA), "msg_timestamp"
        )
        .toDF(*schemas.WEBHOOK_DELIVERY.names)
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the original requests that have no events or incomplete events, with a ``reason``."""

    def is_incomplete(event: Column) -> Column:
        fields = dict(
            zip(
                schemas.WEBHOOK_EVENT.names,
                json_text.cast_fields(event, _RAW_EVENT_SCHEMA),
            )
        )
        return greatest(*(fields[name].isNull() for name in REQUIRED_FIELDS))

    events = col("events")
    incomplete_events = F.filter(events, is_incomplete)
    with_counts = json_text.with_column_evaluated_once(
        messages, "events", _parse_raw_events()
    ).withColumns(
        {
            "event_count": zero_if_null(array_size(events)).cast("bigint"),
            "incomplete_count": zero_if_null(array_size(incomplete_events)).cast(
                "bigint"
            ),
        }
    )
    parse_error = when(json_text.is_json(_request_body()), "wrong_shape").otherwise(
        "not_json"
    )
    reason = (
        when(zero_if_null(octet_length("msg_value")) == 0, "no_body")
        .when(events.isNull(), parse_error)
        .when(col("event_count") == 0, "empty_array")
        .when(col("incomplete_count") > 0, "incomplete_events")
    )
    return with_counts.select(
        *messages.columns, reason.alias("reason"), "event_count", "incomplete_count"
    ).where(col("reason").isNotNull())


def project_events(deliveries: DataFrame) -> DataFrame:
    """Select and rename the delivery columns to match the Silver schema."""
    return deliveries.select(
        "event_id",
        col("subscription_type").alias("event_type"),
        "object_id",
        "property_name",
        "property_value",
        col("received_at").alias("kafka_received_at"),
    )


def fill_defaults(events: DataFrame) -> DataFrame:
    """Fill null property names and values with ``N/A``. Empty strings are preserved."""
    return events.fillna(NOT_AVAILABLE, ["property_name", "property_value"])


def build_silver_events(deliveries: DataFrame, processed_at: Column) -> DataFrame:
    """Build one Silver row per delivery."""
    return fill_defaults(project_events(deliveries)).withColumn(
        "processed_at", processed_at
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event, dropping rows with a null event id."""
    with_event_id = deliveries.where(col("event_id").isNotNull())
    return get_min_row_per_group(
        with_event_id, EVENT_IDENTITY_COLUMNS, ["received_at", "attempt_number"]
    )


def filter_new_events(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the deliveries whose event is not already in ``existing``."""
    join_key = struct(*EVENT_IDENTITY_COLUMNS)
    existing_keys = (
        existing.select(*EVENT_IDENTITY_COLUMNS)
        .distinct()
        .select(join_key.alias("_known"))
    )
    return deliveries.join(existing_keys, join_key == col("_known"), "anti")


def build_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Aggregate redelivery counts and delivery latency by account and day of first receipt."""
    first_received_at = F.min("received_at")
    events = materialize(
        deliveries.where(all_not_null(["event_id", "portal_id", "occurred_at"]))
        .distinct()
        .groupBy(*EVENT_IDENTITY_COLUMNS)
        .agg(
            utc_day(first_received_at).alias("received_day"),
            try_subtract(unix_millis(first_received_at), "occurred_at").alias(
                "delay_ms"
            ),
            count("*").alias("deliveries"),
            F.max("attempt_number").alias("attempt"),
        )
        .select("portal_id", "received_day", "delay_ms", "deliveries", "attempt")
    )
    group_cols = ["portal_id", "received_day"]
    summary = events.groupBy(*group_cols).agg(
        count("*").alias("event_count"),
        F.sum("deliveries").alias("deliveries"),
        count_if(col("deliveries") > 1).alias("redelivered_events"),
        F.max("attempt").alias("max_attempt"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    medians = median_by(events, group_cols, "delay_ms", "median_delay_ms")
    return summary.join(medians, group_cols, "left").select(
        *summary.columns[:-1], "median_delay_ms", "max_delay_ms"
    )


def _request_body() -> Column:
    return json_text.decode_utf8(col("msg_value"))


def _parse_raw_events() -> Column:
    return json_text.parse_objects(
        _request_body(), json_text.to_string_schema(_RAW_EVENT_SCHEMA)
    )
