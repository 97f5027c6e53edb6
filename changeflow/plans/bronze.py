"""Queries that build and update Bronze, the raw current state of the orders."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from changeflow import orders
from changeflow.functions.times import instant, utc_week
from changeflow.jobs import bronze as loads
from changeflow.jobs.loads import load_once
from changeflow.operators import changes
from changeflow.operators.changes import LOG_POSITION, MESSAGE_POSITION
from changeflow.operators.envelope import (
    MESSAGE_ID,
    dead_letters,
    parse_changes,
    wrap_bare_payloads,
)
from changeflow.plans.replay import append_new_rows, split_into_chunks
from changeflow.plans.stored import working_copy
from changeflow.runtime.scratch import materialize
from changeflow.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MESSAGE,
    ORDER_CHANGE,
    RAW_ORDER,
    TEXT,
    build_schema,
)
from changeflow.sources.datasets import (
    read,
    read_topic,
    stream_change_log_batches,
    stream_topic,
)
from changeflow.sources.layers import OrderTables
from changeflow.sources.workspace import Workspace
from changeflow.streaming.bronze import BronzeJob, ChangeFeedJob
from changeflow.streaming.job import AppendJob, running

DUMPED_AT = datetime(2025, 3, 22, tzinfo=UTC)


def bronze_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the stream of CDC messages to Bronze.

    For each order, the message with the highest offset wins, regardless of micro-batch: a delete
    removes the order and an upsert replaces it. An upsert with a null id is kept as a separate row
    for downstream validation to reject. Writes and returns ``bronze_orders``.
    """
    workspace = Workspace.at(spark, output)
    bronze = OrderTables.within(workspace).bronze
    messages = stream_topic(spark, data_dir, "order_messages")
    BronzeJob(bronze, workspace.checkpoint("bronze")).drain(
        parse_changes(messages, RAW_ORDER)
    )
    return bronze.read().select(*orders.COLUMNS)


def stream_trigger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = "100 milliseconds",
) -> DataFrame:
    """Run the Bronze stream on a processing-time trigger while replaying archived messages.

    This mirrors the production job and produces the same table as :func:`bronze_stream`.
    """
    workspace = Workspace.at(spark, output)
    inbox = workspace.table("inbox", MESSAGE)
    bronze = OrderTables.within(workspace).bronze
    job = BronzeJob(bronze, workspace.checkpoint("bronze"))
    messages = read_topic(spark, data_dir, "order_messages")
    change_stream = parse_changes(inbox.follow(whole_appends=False), RAW_ORDER)
    with running(job.start(change_stream, trigger)) as query:
        for batch in split_into_chunks(messages, utc_week("msg_timestamp"), 2):
            append_new_rows(inbox, batch, MESSAGE_ID)
            query.processAllAvailable()
    return bronze.read().select(*orders.COLUMNS)


def bronze_stream_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stopped_at: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Stop the Bronze stream, then resume from its checkpoint to process only new messages.

    Run 1 processes the messages before ``stopped_at``. Run 2 is a new query that recovers progress
    solely from the checkpoint, and its changes take precedence. Returns Bronze with each row's
    message position and the ``run_no`` that read it.
    """
    workspace = Workspace.at(spark, output)
    inbox = workspace.table("inbox", MESSAGE)
    schema = build_schema(
        build_schema(msg_partition=INT, msg_offset=LONG, run_no=INT), RAW_ORDER
    )
    bronze = workspace.table(
        "bronze_orders", schema, orders.KEYS, ["run_no", *MESSAGE_POSITION]
    )
    for run_no, batch in enumerate(
        _split_messages_at(spark, data_dir, stopped_at), start=1
    ):
        append_new_rows(inbox, batch, MESSAGE_ID)
        change_stream = parse_changes(inbox.follow(whole_appends=False), RAW_ORDER)
        job = BronzeJob(bronze, workspace.checkpoint("bronze"))
        job.drain(change_stream.withColumn("run_no", lit(run_no)))
    return bronze.read().select(*MESSAGE_ID, "run_no", *orders.COLUMNS)


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    widened_at: datetime = datetime(2025, 3, 19, tzinfo=UTC),
    new_columns: tuple[str, ...] = ("currency", "note"),
) -> DataFrame:
    """Add the source's new string columns to the Bronze schema without a full reload.

    Messages before ``widened_at`` are loaded with the old schema, and the rest are merged with the
    new one. No data files are rewritten: rows from the first load read as null in
    ``new_columns``. Returns the table with the evolved schema.
    """
    old_messages, new_messages = _split_messages_at(spark, data_dir, widened_at)
    original_table = Workspace.at(spark, output).table(
        "bronze_orders", RAW_ORDER, orders.KEYS
    )
    evolved_table = original_table.widened(**dict.fromkeys(new_columns, TEXT))
    for table, messages in (
        (original_table, old_messages),
        (evolved_table, new_messages),
    ):
        load_name = f"{len(table.schema)}_columns"
        load_once(
            table, load_name, messages, MESSAGE_ID, partial(loads.load_messages, table)
        )
    return evolved_table.read()


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair dead letters that are only missing their envelope, and replay them into Bronze.

    Bronze is first loaded from all parseable messages. A repaired message keeps its offset, so it
    applies only if the order has no later change. Returns Bronze, with ``replayed`` set on the
    rows written by a repaired message.
    """
    bronze = OrderTables.within(Workspace.at(spark, output)).bronze.widened(
        replayed=BOOLEAN
    )
    messages = read_topic(spark, data_dir, "order_messages")
    repaired = wrap_bare_payloads(dead_letters(messages, RAW_ORDER, orders.KEYS))

    def load_batch(batch: DataFrame, tag: str, replayed: bool) -> None:
        parsed = parse_changes(batch, RAW_ORDER).withColumn("replayed", lit(replayed))
        loads.apply_batch(bronze, parsed, MESSAGE_POSITION, tag)

    load_once(
        bronze, "messages", messages, MESSAGE_ID, partial(load_batch, replayed=False)
    )
    load_once(
        bronze,
        "repairs",
        materialize(repaired),
        MESSAGE_ID,
        partial(load_batch, replayed=True),
    )
    return bronze.read().select(*orders.COLUMNS, "replayed")


def bronze_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a Bronze change feed: an initial snapshot followed by each batch's changes.

    One stream applies the change log to Bronze and writes the row-level changes to
    ``bronze_feed``. A second stream, with its own checkpoint, copies the feed to ``follower``.
    Returns that copy, where ``change_type`` is ``snapshot``, ``insert``, ``update`` or ``delete``.
    """
    workspace = Workspace.at(spark, output)
    producer = ChangeFeedJob(
        workspace, working_copy(workspace, data_dir, "bronze_orders")
    )
    producer.open_feed()
    producer.drain(stream_change_log_batches(spark, data_dir))
    sink = workspace.table("follower", producer.feed.schema)
    consumer = AppendJob("follower", sink, workspace.checkpoint("follower"))
    consumer.drain(consumer.following(producer.feed))
    return sink.read()


def table_stream_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream from Bronze: an initial snapshot, then only incremental changes after a restart.

    The change log is applied to Bronze between the consumer's two runs. Returns the consumed rows,
    each with its ``change_type`` and the ``run_no`` that read it.
    """
    workspace = Workspace.at(spark, output)
    producer = ChangeFeedJob(
        workspace, working_copy(workspace, data_dir, "bronze_orders")
    )
    sink = workspace.table(
        "follower", build_schema(RAW_ORDER, change_type=TEXT, run_no=INT)
    )
    consumer = AppendJob("follower", sink, workspace.checkpoint("follower"))
    apply_change_log = partial(
        producer.drain, stream_change_log_batches(spark, data_dir)
    )
    for run_no, write_feed in enumerate(
        (producer.open_feed, apply_change_log), start=1
    ):
        write_feed()
        consumer.drain(
            consumer.following(producer.feed).withColumn("run_no", lit(run_no))
        )
    return sink.read()


def cdc_apply_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the full change log to the existing Bronze table as a single batch.

    For each order, the change with the highest ``seq`` replaces or deletes all its rows. Other
    orders are unchanged. Upserts and deletes are committed atomically. A rerun with the same
    ``output`` applies only new log rows. Returns the updated table.
    """
    bronze = working_copy(Workspace.at(spark, output), data_dir, "bronze_orders")
    loads.load_change_log(bronze, read(spark, data_dir, "order_change_log"))
    return bronze.read()


def table_bootstrap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the Bronze table from the change log. Deletes of unknown orders are no-ops."""
    bronze = Workspace.at(spark, output).table("bronze_orders", RAW_ORDER, orders.KEYS)
    loads.load_change_log(bronze, read(spark, data_dir, "order_change_log"))
    return bronze.read()


def skip_empty_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Show that a micro-batch without changes writes nothing and creates no table.

    Log rows without a valid op are streamed first, followed by the rest. Returns one row per
    delivery, with Bronze's write count and row count after it.
    """
    workspace = Workspace.at(spark, output)
    inbox = workspace.table("inbox", ORDER_CHANGE)
    bronze = workspace.table("bronze_orders", RAW_ORDER, orders.KEYS)
    job = BronzeJob(bronze, workspace.checkpoint("bronze"), position=LOG_POSITION)
    change_log = read(spark, data_dir, "order_change_log")
    is_change = changes.is_change().eqNullSafe(True)

    def process_delivery(name: str, df: DataFrame) -> DataFrame:
        delivered_count = append_new_rows(inbox, df, LOG_POSITION)
        job.drain(inbox.follow())
        return bronze.read().agg(
            lit(name).alias("delivery"),
            lit(delivered_count).cast("bigint").alias("delivered_rows"),
            lit(len(bronze.history())).alias("table_writes"),
            count("*").alias("table_rows"),
        )

    ignored_stats = process_delivery("ignored", change_log.where(~is_change))
    return ignored_stats.unionByName(
        process_delivery("changes", change_log.where(is_change))
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a dump of the source table into Bronze without deleting any rows.

    Returns the merged table with an ``action`` column that is not persisted: ``inserted`` or
    ``updated`` for rows from the dump, and ``kept`` for Bronze rows with no match in the dump.
    """
    bronze = working_copy(Workspace.at(spark, output), data_dir, "bronze_orders")
    return loads.merge_dump(
        bronze, orders.cast_dump_to_raw(read(spark, data_dir, "source_orders"))
    )


def snapshot_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dumped_at: datetime = DUMPED_AT,
) -> DataFrame:
    """Rebuild Bronze from a source dump and the changes captured since it was taken.

    Use this to recover from data loss in the change feed. Returns the table, where ``origin``
    indicates whether a row came from the ``dump`` or the ``log``. Reruns are idempotent.
    """
    schema = build_schema(RAW_ORDER, origin=TEXT)
    bronze = Workspace.at(spark, output).table("bronze_orders", schema, orders.KEYS)
    dump = orders.cast_dump_to_raw(read(spark, data_dir, "source_orders"))
    loads.rebuild_from_dump(
        bronze, dump, read(spark, data_dir, "order_change_log"), dumped_at
    )
    return bronze.read()


def bronze_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upserts, deletes and ignored rows in each batch, including duplicates."""
    return changes.count_ops(
        read(spark, data_dir, "order_change_log"), per=["batch_id"]
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that each batch inserts, updates and deletes when merged sequentially.

    Metrics for all batches are computed in a single pass, without running any merge.
    ``keys_after`` is the number of non-deleted orders after the batch is applied.
    """
    bronze = read(spark, data_dir, "bronze_orders")
    change_log = read(spark, data_dir, "order_change_log")
    return changes.merge_metrics(bronze, change_log, orders.KEYS, LOG_POSITION)


def _split_messages_at(
    spark: SparkSession, data_dir: str, moment: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the messages into those before ``moment`` and those at or after it."""
    messages = read_topic(spark, data_dir, "order_messages")
    is_before_cutoff = col("msg_timestamp") < instant(moment)
    return messages.where(is_before_cutoff), messages.where(~is_before_cutoff)
