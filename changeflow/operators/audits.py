"""Audit the feeds for missing, duplicate and out-of-order messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from changeflow.functions import json_text
from changeflow.functions.numbers import zero_if_null, total
from changeflow.functions.times import elapsed
from changeflow.operators.changes import (
    CREATE,
    DELETE,
    LOG_POSITION,
    MESSAGE_POSITION,
    SNAPSHOT_READ,
    UPDATE,
    has_op,
    filter_keyed_changes,
)
from changeflow.operators.envelope import MESSAGE_ID, image, parse_envelopes
from changeflow.operators.timeline import Timeline, max_before, min_before, previous
from changeflow.runtime.scratch import materialize
from changeflow.schemas import select_fields


def audit_partitions(messages: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Report the size, offset gaps and out-of-order timestamps of each topic partition."""
    keys = [*per, "msg_partition"]
    records = messages.select(
        *keys, "msg_offset", "msg_timestamp", octet_length("msg_value").alias("bytes")
    )
    timeline = Timeline.of(records, keys, ["msg_offset"]).measure(
        prior=previous("msg_offset", "msg_timestamp")
    )
    gap_size = col("msg_offset") - col("prior.msg_offset") - 1
    return timeline.rows.groupBy(*keys).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        total(gap_size).alias("missing_offsets"),
        zero_if_null(F.max(gap_size)).alias("largest_gap"),
        count_if(col("msg_timestamp") < col("prior.msg_timestamp")).alias(
            "time_reversals"
        ),
        total("bytes").alias("value_bytes"),
    )


def audit_keys(
    messages: DataFrame, row_schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose changes may be applied out of order or dropped by topic compaction.

    Offsets order messages within one partition only, and the message key determines the partition.
    A row key is therefore reported if its changes span multiple ``partitions``, or if some have a
    null message key (``unkeyed_messages``) or one that does not match it (``miskeyed_messages``).
    """
    key_schema = select_fields(row_schema, keys)
    key_text = json_text.decode_utf8(col("msg_key"))
    changes = json_text.with_column_evaluated_once(
        filter_keyed_changes(parse_envelopes(messages, key_schema), keys),
        "declared",
        json_text.parse_object(key_text, json_text.to_string_schema(key_schema)),
    )
    message_key = struct(*json_text.cast_fields(col("declared"), key_schema))
    is_miskeyed = isnotnull("msg_key") & (message_key != struct(*keys))
    return (
        changes.groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            count_distinct("msg_partition").alias("partitions"),
            count_if(isnull("msg_key")).alias("unkeyed_messages"),
            count_if(is_miskeyed).alias("miskeyed_messages"),
        )
        .where("partitions > 1 OR unkeyed_messages > 0 OR miskeyed_messages > 0")
    )


def audit_change_chain(
    messages: DataFrame,
    row_schema: StructType,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Check each update's and delete's before image against the key's previous after image.

    Returns the messages with a ``finding``: ``resent`` (a duplicate of an earlier message, excluded
    from the chain), ``no_predecessor``, ``after_delete`` or ``image_mismatch``.
    """
    images = [
        image(side, select_fields(row_schema, compare_columns))
        for side in ("before", "after")
    ]
    hashed = messages.where(col("msg_value").isNotNull()).withColumn(
        "digest", unhex(sha2("msg_value", 256))
    )
    changes = filter_keyed_changes(parse_envelopes(hashed, row_schema), keys).select(
        *MESSAGE_ID, *keys, "op", "digest", *images
    )
    by_digest = Timeline.of(materialize(changes), ["digest"], MESSAGE_POSITION)
    with_first_offset = materialize(
        by_digest.measure(first_offset=min_before(col("msg_offset"))).rows.drop(
            "digest"
        )
    )
    is_resent = col("first_offset").isNotNull()

    chain = Timeline.of(
        with_first_offset.where(~is_resent), keys, MESSAGE_POSITION
    ).measure(prior=previous("msg_offset", "op", "after"))
    finding = (
        when(col("prior").isNull(), "no_predecessor")
        .when(col("prior.op") == DELETE, "after_delete")
        .when(col("before") != col("prior.after"), "image_mismatch")
    )

    def build_report(df: DataFrame, label: Column, offset_col: str) -> DataFrame:
        return df.select(
            *MESSAGE_ID,
            *keys,
            "op",
            label.alias("finding"),
            col(offset_col).alias("previous_offset")
        )

    violations = chain.rows.where(has_op(UPDATE, DELETE) & finding.isNotNull())
    return build_report(violations, finding, "prior.msg_offset").unionByName(
        build_report(with_first_offset.where(is_resent), lit("resent"), "first_offset")
    )


def find_sequence_anomalies(
    log: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that were captured late or whose op conflicts with their key's state."""
    # Seed each key in the target with a snapshot row; its null seq sorts before all others.
    seed_rows = target.select(*keys, lit(SNAPSHOT_READ).alias("op"))
    changes = log.select("seq", *keys, "op", "captured_at")
    events = filter_keyed_changes(
        changes.unionByName(seed_rows, allowMissingColumns=True), keys
    )
    history = Timeline.with_copies(events, keys, LOG_POSITION).measure(
        prior=previous("seq", "op"), newest=max_before(col("captured_at"))
    )
    key_exists = coalesce(col("prior.op") != DELETE, lit(False))
    conflict = (
        when(has_op(CREATE) & key_exists, "create_of_live")
        .when(has_op(UPDATE) & ~key_exists, "update_of_absent")
        .when(has_op(DELETE) & ~key_exists, "delete_of_absent")
    )
    captured_at = col("captured_at")
    max_captured_at = col("newest")
    late_ms = when(
        captured_at < max_captured_at,
        elapsed(captured_at, max_captured_at, timedelta(milliseconds=1)),
    )
    is_first_occurrence = isnotnull("seq") & ~equal_null("seq", "prior.seq")
    return history.rows.where(
        is_first_occurrence & (conflict.isNotNull() | late_ms.isNotNull())
    ).select(
        "seq", *keys, "op", conflict.alias("op_conflict"), late_ms.alias("late_ms")
    )
