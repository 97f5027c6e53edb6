"""Change messages: ``{"payload": {"before": row, "after": row, "op": ..., "ts_ms": ...}}``.

Every function here parses a message once, inside the JVM, and never fails on a bad one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    element_at,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DecimalType, MapType, NumericType, StructType

from changeflow.functions import json_text
from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import parse_base64_decimal, parse_number
from changeflow.operators.changes import UPDATE, has_op, is_change, is_delete, is_upsert
from changeflow.schemas import LONG, TEXT, select_fields, build_schema

MESSAGE_ID = ("msg_partition", "msg_offset")


def parse_envelopes(
    messages: DataFrame, row_schema: StructType | None = None
) -> DataFrame:
    """Add the parsed envelope columns without dropping any messages.

    Adds ``envelope`` (null unless the message is a single JSON object), ``op`` and ``ts_ms``.
    If ``row_schema`` is given, also adds the changed row's columns, taken from the before image
    for deletes and from the after image otherwise.
    """
    payload_schema = build_schema(op=TEXT, ts_ms=TEXT)
    if row_schema is not None:
        string_schema = json_text.to_string_schema(row_schema)
        payload_schema = build_schema(
            payload_schema, before=string_schema, after=string_schema
        )
    envelope = json_text.parse_object(
        _message_text(), build_schema(payload=payload_schema)
    )
    parsed = json_text.with_column_evaluated_once(
        messages, "envelope", envelope
    ).select(
        "*",
        "envelope.payload.op",
        parse_number(col("envelope.payload.ts_ms"), LONG).alias("ts_ms"),
    )
    if row_schema is None:
        return parsed
    before = col("envelope.payload.before")
    after = col("envelope.payload.after")
    with_row_image = parsed.withColumn(
        "_row", when(is_delete(), before).otherwise(after)
    )
    return with_row_image.select(
        "*", *json_text.cast_fields(col("_row"), row_schema)
    ).drop("_row")


def image(side: str, row_schema: StructType) -> Column:
    """Return a parsed envelope's ``before`` or ``after`` image as a typed struct of that name."""
    raw_image = col(f"envelope.payload.{side}")
    return struct(*json_text.cast_fields(raw_image, row_schema)).alias(side)


def parse_changes(messages: DataFrame, row_schema: StructType) -> DataFrame:
    """Parse each message into a flat change record. Unparseable fields are null."""
    return parse_envelopes(messages, row_schema).select(
        *MESSAGE_ID, "msg_timestamp", "op", *row_schema.names, "ts_ms"
    )


def dead_letters(
    messages: DataFrame, row_schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the original messages that cannot be applied, with the first matching ``reason``."""
    reason = (
        when(isnull("msg_value"), "tombstone")
        .when(isnull("envelope"), "not_json_object")
        .when(isnull("envelope.payload"), "no_payload")
        .when(isnull("op"), "no_op")
        .when(~is_change(), "unknown_op")
        .when(is_delete() & ~all_not_null(keys), "delete_without_id")
    )
    parsed = parse_envelopes(messages, select_fields(row_schema, keys))
    return parsed.select(*messages.columns, reason.alias("reason")).where(
        isnotnull("reason")
    )


def wrap_bare_payloads(rejected_messages: DataFrame) -> DataFrame:
    """Select the dead letters missing the ``payload`` wrapper and wrap their values in it.

    A connector sends the bare payload when it is configured to omit schemas.
    """
    prefix = lit(b'{"payload":')
    suffix = lit(b"}")
    bare_payloads = rejected_messages.where(col("reason") == "no_payload").drop(
        "reason"
    )
    return bare_payloads.withColumn("msg_value", concat(prefix, "msg_value", suffix))


def extract_column_changes(
    messages: DataFrame,
    row_schema: StructType,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row for each tracked column changed by each update.

    Old and new values go in the ``*_amount`` columns if numeric, and in ``*_text`` otherwise.
    """

    def build_column_diff(col_name: str) -> Column:
        old = col(f"before.`{col_name}`")
        new = col(f"after.`{col_name}`")
        null = lit(None)
        is_numeric = isinstance(row_schema[col_name].dataType, NumericType)
        values = (null, null, old, new) if is_numeric else (old, new, null, null)
        return struct(~equal_null(old, new), lit(col_name), *values).cast(
            "struct<differs: boolean, column_name: string, old_text: string, new_text: string,"
            " old_amount: double, new_amount: double>"
        )

    tracked_schema = select_fields(row_schema, tracked_cols)
    return (
        parse_envelopes(messages, select_fields(row_schema, [*keys, *tracked_cols]))
        .where(has_op(UPDATE))
        .select(
            *MESSAGE_ID,
            *keys,
            image("before", tracked_schema),
            image("after", tracked_schema),
        )
        .select(
            *MESSAGE_ID, *keys, inline(array(*map(build_column_diff, tracked_cols)))
        )
        .where("differs")
        .select(
            *MESSAGE_ID,
            "column_name",
            *keys,
            "old_text",
            "new_text",
            "old_amount",
            "new_amount",
        )
    )


def detect_schema_drift(messages: DataFrame, row_schema: StructType) -> DataFrame:
    """Summarize each field and JSON type observed in after images.

    Reports the message count, first and last seen times, and whether it matches ``row_schema``.
    """
    after_images = _with_marked_after(messages, MapType(TEXT, TEXT)).select(
        "msg_timestamp",
        reverse(map_keys("marked_after")).alias("names"),
        reverse(map_values("marked_after")).alias("leaves"),
    )
    # For duplicate JSON keys, use the last value, which comes first in the reversed arrays.
    field_value = element_at(
        "leaves", array_position("names", col("field_name")).cast("int")
    )
    expected_types = {
        field.name: "number" if isinstance(field.dataType, NumericType) else "string"
        for field in row_schema
    }
    expected_type_map = map_from_arrays(
        lit(list(expected_types)), lit(list(expected_types.values()))
    )
    expected_type = try_element_at(expected_type_map, "field_name")
    is_expected = isnotnull(expected_type) & col("json_type").isin(
        expected_type, lit("null")
    )
    return (
        after_images.withColumn("field_name", explode(array_distinct("names")))
        .groupBy("field_name", json_text.json_type(field_value).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )


def recover_decimals(
    messages: DataFrame,
    row_schema: StructType,
    keys: Sequence[str],
    column: str,
    data_type: DecimalType,
) -> DataFrame:
    """Decode upserts whose numeric ``column`` arrived as a non-numeric string.

    Returns the string as ``raw_<column>``, plus its decoded value if it is a base64 decimal. Only
    the few messages with an unparseable value are parsed again to check whether it was a string.
    """
    unparseable = parse_envelopes(
        messages, select_fields(row_schema, [*keys, column])
    ).where(
        is_upsert() & isnull(column) & isnotnull(f"envelope.payload.after.`{column}`")
    )
    marked_value = col(f"marked_after.`{column}`")
    return (
        _with_marked_after(unparseable, build_schema(**{column: TEXT}))
        .where(json_text.json_type(marked_value) == "string")
        .select(
            *MESSAGE_ID,
            *keys,
            json_text.unmark_string(marked_value).alias(f"raw_{column}"),
            parse_base64_decimal(
                json_text.unmark_string(marked_value), data_type
            ).alias(column),
        )
    )


def _message_text() -> Column:
    return json_text.decode_utf8(col("msg_value"))


def _with_marked_after(messages: DataFrame, after_type: DataType) -> DataFrame:
    """Add ``marked_after``: the after image with strings marked to preserve JSON types."""
    envelope_schema = build_schema(payload=build_schema(after=after_type))
    parsed = json_text.parse_object(
        json_text.mark_strings(_message_text()), envelope_schema
    )
    return json_text.with_column_evaluated_once(
        messages, "marked_after", parsed["payload"]["after"]
    )
