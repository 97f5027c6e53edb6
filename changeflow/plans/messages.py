"""Read, route and audit the raw CDC messages in ``order_messages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, octet_length

from changeflow import orders
from changeflow.operators import audits, changes, envelope
from changeflow.operators.envelope import MESSAGE_ID
from changeflow.operators.stacking import union_with_label
from changeflow.runtime.scratch import materialize
from changeflow.schemas import MESSAGE, MONEY, RAW_ORDER
from changeflow.sources.datasets import read, read_stream, read_topic
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import AppendJob


def message_stream_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the order topic from its earliest offset.

    The archive allows every table to be rebuilt after the broker's retention period expires.
    Writes ``order_messages`` and returns its records with the key and value cast to strings.
    """
    workspace = Workspace.at(spark, output)
    archive = workspace.table("order_messages", MESSAGE)
    job = AppendJob("archive", archive, workspace.checkpoint("archive"))
    job.drain(read_stream(spark, data_dir, "order_messages"))
    return archive.read().withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def cdc_parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CDC envelope into a flat, typed change row.

    Each row has the message's partition, offset, ``op`` and ``ts_ms``, plus the order columns from
    the before image for deletes or the after image otherwise. Malformed messages never fail the
    job: an invalid field becomes null without affecting the others, and an unparseable message
    keeps only its partition and offset.
    """
    messages = read_topic(spark, data_dir, "order_messages")
    return envelope.parse_changes(messages, RAW_ORDER).drop("msg_timestamp")


def cdc_drop_non_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep change rows with a non-null ``op``, dropping tombstones and unparseable messages."""
    return changes.drop_non_change_events(cdc_parse_envelope(spark, data_dir))


def cdc_route_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows to upsert from creates, updates and snapshot reads."""
    return changes.upserts(cdc_parse_envelope(spark, data_dir)).select(*orders.COLUMNS)


def cdc_route_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order id of each delete, or null if the message has no id."""
    return changes.get_deleted_keys(cdc_parse_envelope(spark, data_dir), orders.KEYS)


def cdc_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be applied to Bronze, so none are silently dropped.

    Returns each message's partition, offset, timestamp, size and ``reason``. Writes the full
    messages to ``order_quarantine``, except tombstones, which have no payload to repair.
    """
    messages = read_topic(spark, data_dir, "order_messages")
    dead_letters = materialize(envelope.dead_letters(messages, RAW_ORDER, orders.KEYS))
    Workspace.at(spark, output).publish(
        "order_quarantine", dead_letters.where(isnotnull("msg_value"))
    )
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return dead_letters.select(*MESSAGE_ID, "msg_timestamp", "reason", value_bytes)


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of updates.

    Returns one row per update and changed column (name, amount or status), with old and new values.
    """
    messages = read_topic(spark, data_dir, "order_messages")
    return envelope.extract_column_changes(
        messages, RAW_ORDER, orders.KEYS, orders.VALUES
    )


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect redelivered, missing and out-of-order messages.

    In a complete feed, each before image matches the after image of the order's previous message.
    Returns the messages that violate this, with the ``finding`` and the offset to compare against.
    """
    # Exclude amount because the same value can have multiple encodings.
    compare_columns = ("customer_name", "status", "updated_at")
    messages = read_topic(spark, data_dir, "order_messages")
    return audits.audit_change_chain(messages, RAW_ORDER, orders.KEYS, compare_columns)


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose messages have missing or mismatched keys, or span multiple partitions.

    Bronze treats an order's highest offset as its latest change, which is only reliable if all of
    its messages are keyed correctly and sent to one partition.
    """
    return audits.audit_keys(
        read_topic(spark, data_dir, "order_messages"), RAW_ORDER, orders.KEYS
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing source fields, their JSON types and when each first appeared.

    The parser ignores anything outside its schema, so a new column or changed encoding would
    otherwise go unnoticed. These are reported as rows with ``is_expected`` set to false.
    """
    return envelope.detect_schema_drift(
        read_topic(spark, data_dir, "order_messages"), RAW_ORDER
    )


def decimal_amount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode base64-encoded decimal amounts that would otherwise be rejected as missing.

    Returns each upsert whose amount is a non-numeric string, with its ``raw_amount`` and the
    decoded ``amount``, which is null if the string is not a valid encoded decimal.
    """
    messages = read_topic(spark, data_dir, "order_messages")
    return envelope.recover_decimals(messages, RAW_ORDER, orders.KEYS, "amount", MONEY)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order and webhook topics for offset gaps and partition skew.

    Returns one row per feed and partition, with counts of messages, bytes, missing offsets and
    out-of-order timestamps.
    """
    feeds = union_with_label(
        "feed",
        orders=read(spark, data_dir, "order_messages"),
        webhooks=read(spark, data_dir, "webhook_messages"),
    )
    return audits.audit_partitions(feeds, per=["feed"])
