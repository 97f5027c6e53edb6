"""Queries that build, update and repair the Silver and rejected tables.

Queries that write both tables return their union, with ``layer`` identifying the source table.
"""

from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, to_date

from changeflow import orders
from changeflow.functions.hashes import row_hash
from changeflow.functions.text import as_code
from changeflow.functions.times import instant
from changeflow.jobs import silver as loads
from changeflow.jobs.loads import load_once
from changeflow.operators.changes import LOG_POSITION, upserts
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.quality import (
    Cleanser,
    Rule,
    newest_versions,
    rejected_rows,
    valid_rows,
)
from changeflow.operators.skew import join_many_to_one
from changeflow.operators.stacking import union_with_label
from changeflow.orders import CLEANSER
from changeflow.plans.quality import RUN_TIME, validate_orders
from changeflow.plans.replay import append_new_rows, split_into_chunks
from changeflow.plans.stored import copy_silver_and_rejected, working_copy
from changeflow.runtime.scratch import cached
from changeflow.runtime.sizes import Sized
from changeflow.schemas import LONG, ORDER_CHANGE, TEXT, build_schema
from changeflow.sources.datasets import read, stream_change_log_batches, stream_topic
from changeflow.sources.layers import OrderTables
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace
from changeflow.streaming.bronze import ChangeFeedJob
from changeflow.streaming.flows import OrderPipeline, process_available_messages
from changeflow.streaming.silver import FeedSilverJob, SilverJob

LINE_ITEM_RULES = (
    Rule("Missing key", "l_orderkey IS NULL OR l_linenumber IS NULL"),
    Rule("Invalid quantity", "l_quantity IS NULL OR l_quantity <= 0"),
    Rule("Invalid price", "l_extendedprice IS NULL OR l_extendedprice <= 0"),
    Rule("Unknown order", "o_orderkey IS NULL"),
    Rule("Shipped before ordered", "l_shipdate < o_orderdate"),
)
LINE_ITEM_CLEANSER = Cleanser(
    build_schema(),
    keys=("l_orderkey", "l_linenumber"),
    version=("l_shipdate", "l_quantity", "l_extendedprice"),
    rules=LINE_ITEM_RULES,
)


def silver_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cleanse the streamed change log batch by batch into new Silver and rejected tables.

    Within a batch, a delete removes the order and only the latest subsequent upsert is validated.
    Valid rows are upserted into Silver. Invalid rows are appended to the rejected table and leave
    Silver unchanged. Each row records its source ``seq`` and ``batch_id``.
    """
    job = _create_job_with_lineage(Workspace.at(spark, output))
    job.drain(stream_change_log_batches(spark, data_dir))
    return _union_silver_and_rejected(job.silver, job.rejected, "seq", "batch_id").drop(
        "ingested_at"
    )


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the Silver stream halfway through the batches and resume it from its checkpoint.

    Produces the same tables as :func:`silver_stream`.
    """
    workspace = Workspace.at(spark, output)
    inbox = workspace.table("inbox", ORDER_CHANGE)
    job = _create_job_with_lineage(workspace)
    change_log = read(spark, data_dir, "order_change_log")
    for chunk in split_into_chunks(change_log, col("batch_id"), 2):
        append_new_rows(inbox, chunk, LOG_POSITION)
        job.drain(inbox.follow())
    return _union_silver_and_rejected(job.silver, job.rejected, "seq", "batch_id").drop(
        "ingested_at"
    )


def medallion_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the orders pipeline end to end, from CDC messages through Bronze to Silver and rejected.

    The Bronze stream records the changes it applies. The Silver stream consumes them with its own
    checkpoint and validates the latest change per order and week. Returns the union of all three
    tables. Bronze keeps timestamps as raw strings, which are returned in ``updated_at_text``.
    """
    pipeline = OrderPipeline(Workspace.at(spark, output), weekly=True)
    process_available_messages(
        pipeline, stream_topic(spark, data_dir, "order_messages")
    )
    return union_with_label(
        bronze=pipeline.tables.bronze.read().withColumnRenamed(
            "updated_at", "updated_at_text"
        ),
        silver=pipeline.tables.silver.read(),
        rejected=pipeline.silver_job.rejected.read(),
    ).select("layer", *orders.COLUMNS, "updated_at_text", "reject_reason")


def silver_follow_bronze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap Silver from a populated Bronze table's change feed, without a separate backfill.

    A single stream delivers the initial snapshot, followed by each batch's changes to Bronze.
    ``batch_id`` identifies a row's source batch and is null for snapshot rows.
    """
    workspace = Workspace.at(spark, output)
    bronze_job = ChangeFeedJob(
        workspace, working_copy(workspace, data_dir, "bronze_orders")
    )
    bronze_job.open_feed()
    bronze_job.drain(stream_change_log_batches(spark, data_dir))
    tables = OrderTables.within(workspace)
    silver, rejected = (
        t.widened(source_batch=LONG) for t in (tables.silver, tables.rejected)
    )
    silver_job = FeedSilverJob(silver, rejected, workspace.checkpoint("silver"))
    silver_job.drain(silver_job.following(bronze_job.feed))
    combined_df = _union_silver_and_rejected(silver, rejected, "source_batch").drop(
        "ingested_at"
    )
    return combined_df.withColumnRenamed("source_batch", "batch_id")


def silver_crash_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate the Silver job's worst-case failure, a crash between its two writes, and recover.

    Streams the change log into the existing tables. In the last batch, the rejected rows are
    written and then the Silver write fails. The restarted job replays that batch, skips the
    committed write and retries the failed one, so the tables match those of an uninterrupted run.
    """
    workspace = Workspace.at(spark, output)
    silver, rejected = (
        t.widened(seq=LONG) for t in copy_silver_and_rejected(workspace, data_dir)
    )
    inbox = workspace.table("inbox", ORDER_CHANGE)
    checkpoint = workspace.checkpoint("silver")
    change_log = read(spark, data_dir, "order_change_log")
    is_last_batch = col("batch_id") == change_log.agg(F.max("batch_id")).first()[0]

    append_new_rows(inbox, change_log.where(~is_last_batch), LOG_POSITION)
    SilverJob(silver, rejected, checkpoint).drain(inbox.follow())
    append_new_rows(inbox, change_log.where(is_last_batch), LOG_POSITION)
    try:
        SilverJob(_UnwritableTable(**vars(silver)), rejected, checkpoint).drain(
            inbox.follow()
        )
    except StreamingQueryException as exc:
        if _UnwritableTable.OUTAGE not in str(exc):
            raise
    SilverJob(silver, rejected, checkpoint).drain(inbox.follow())
    return _union_silver_and_rejected(silver, rejected, "seq").drop("ingested_at")


def silver_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingested_at: datetime = RUN_TIME,
) -> DataFrame:
    """Cleanse the whole change log as a single batch into the existing tables.

    This is the fastest way to process a large backlog, since only the latest version of each order
    is validated.
    """
    silver, rejected = copy_silver_and_rejected(Workspace.at(spark, output), data_dir)
    change_log = read(spark, data_dir, "order_change_log").withColumn(
        "batch_id", lit(0)
    )

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        validated_df = _with_ingested_at(
            newest_versions(batch_df, CLEANSER, LOG_POSITION), ingested_at
        )
        loads.load_batches(silver, rejected, validated_df, LOG_POSITION, tag)

    load_once(silver, "log", change_log, LOG_POSITION, load_batch)
    return _union_silver_and_rejected(silver, rejected)


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingested_at: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the existing tables from all of Bronze in one batch when Silver has fallen behind.

    Validates the latest row per order. Valid rows are merged into Silver, invalid rows are appended
    to the rejected table, and other existing rows are unchanged. A rerun with the same
    ``ingested_at`` loads only the rows that are new in Bronze.
    """
    silver, rejected = copy_silver_and_rejected(Workspace.at(spark, output), data_dir)
    validated_df = _with_ingested_at(
        orders.validate_latest_orders(read(spark, data_dir, "bronze_orders")),
        ingested_at,
    )
    digests = {
        f"digest_{seed}": row_hash(validated_df.columns, seed) for seed in range(2)
    }
    with cached(validated_df.withColumns(digests)) as hashed_df:
        load_once(
            silver,
            "rows",
            hashed_df,
            list(digests),
            partial(loads.write_rows, silver, rejected),
        )
    return _union_silver_and_rejected(silver, rejected)


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingested_at: datetime = RUN_TIME,
) -> DataFrame:
    """Merge each order's last valid upsert into Silver, regardless of the existing version."""
    silver = working_copy(Workspace.at(spark, output), data_dir, "silver_orders")
    upserts_df = CLEANSER.standardize(
        upserts(read(spark, data_dir, "order_change_log"))
    )
    latest_df = get_max_row_per_group(
        valid_rows(CLEANSER.judge(upserts_df)), orders.KEYS, LOG_POSITION
    )
    silver.merge(_with_ingested_at(latest_df, ingested_at))
    return silver.read()


def rejected_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ingested_at: datetime = RUN_TIME,
) -> DataFrame:
    """Append every invalid change log upsert to the rejected table, preserving existing rows."""
    rejected = working_copy(Workspace.at(spark, output), data_dir, "rejected_orders")
    invalid_df = rejected_rows(validate_orders(spark, data_dir))
    load_once(
        rejected,
        "invalid",
        _with_ingested_at(invalid_df, ingested_at),
        LOG_POSITION,
        rejected.append,
    )
    return rejected.read()


def silver_guarded_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge valid changes into Silver so that an older version never replaces a newer one.

    This makes it safe to load redelivered or late-arriving changes. Returns Silver with an
    ``action`` column that is not persisted: ``inserted``, ``updated``, ``stale`` (the change was
    older) or ``kept``.
    """
    silver = working_copy(Workspace.at(spark, output), data_dir, "silver_orders")
    upserts_df = upserts(read(spark, data_dir, "order_change_log"))
    merged_df = loads.upsert_unless_stale(
        silver, upserts_df, CLEANSER, LOG_POSITION, current_timestamp()
    )
    return merged_df.drop("ingested_at")


def delete_by_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the Silver orders whose last change is a delete, and return the remaining rows.

    Deleted ids are joined rather than collected to the driver, so this scales to any number of ids.
    """
    silver = working_copy(Workspace.at(spark, output), data_dir, "silver_orders")
    loads.remove_deleted(silver, read(spark, data_dir, "order_change_log"))
    return silver.read()


def rejected_reprocess(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess orders that were rejected only for the casing or padding of their status.

    Each order's latest rejected row is repaired and revalidated. If valid, it is upserted unless
    the order has been written to Silver since. Returns Silver with an ``action`` column:
    ``inserted``, ``updated`` or ``kept``.
    """
    merged_df = loads.reprocess_rejections(
        working_copy(Workspace.at(spark, output), data_dir, "silver_orders"),
        read(spark, data_dir, "rejected_orders"),
        CLEANSER,
        repairs={"status": as_code(col("status"))},
        tie_breakers=orders.TIE_BREAKERS,
        ingested_at=current_timestamp(),
    )
    return merged_df.drop("ingested_at")


def custom_rules_cleanse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cleanser: Cleanser = LINE_ITEM_CLEANSER,
) -> DataFrame:
    """Cleanse line items like orders, using their own keys, version columns and rules.

    Rules may also reference the parent order's ``o_orderkey`` and ``o_orderdate``. Each run
    overwrites ``valid_line_items`` and ``rejected_line_items``. Returns the main columns of both.
    """
    workspace = Workspace.at(spark, output)
    line_items = read(spark, data_dir, "lineitem")
    valid = workspace.table("valid_line_items", line_items.schema, cleanser.keys)
    rejected = workspace.table(
        "rejected_line_items", build_schema(line_items.schema, reject_reason=TEXT)
    )
    order_dates = read(spark, data_dir, "orders").selectExpr(
        "o_orderkey AS l_orderkey", "o_orderkey", "o_orderdate"
    )
    latest_df = cleanser.deduplicate(cleanser.standardize(line_items))
    enriched_df = join_many_to_one(
        latest_df, Sized.of(order_dates), ["l_orderkey"], sized_by=line_items
    )
    with cached(cleanser.judge(enriched_df)) as validated_df:
        valid.overwrite(valid_rows(validated_df))
        rejected.overwrite(rejected_rows(validated_df))
    return union_with_label(valid=valid.read(), rejected=rejected.read()).select(
        "l_orderkey",
        "l_linenumber",
        "l_quantity",
        "l_extendedprice",
        to_date("l_shipdate").alias("ship_day"),
        "reject_reason",
    )


class _UnwritableTable(Table):
    """A table whose merges always fail, used to simulate a storage outage."""

    OUTAGE = "recovery drill: the table cannot be written"

    def merge(self, *args, **kwargs) -> int:
        raise OSError(self.OUTAGE)


def _create_job_with_lineage(workspace: Workspace) -> SilverJob:
    """Create a Silver job whose tables include the ``seq`` and ``batch_id`` lineage columns."""
    tables = OrderTables.within(workspace)
    return SilverJob(
        tables.silver.widened(seq=LONG, batch_id=LONG),
        tables.rejected.widened(seq=LONG, batch_id=LONG),
        workspace.checkpoint("silver"),
    )


def _union_silver_and_rejected(
    silver: Table, rejected: Table, *origin: str
) -> DataFrame:
    return union_with_label(silver=silver.read(), rejected=rejected.read()).select(
        "layer", *origin, *orders.COLUMNS, "reject_reason", "ingested_at"
    )


def _with_ingested_at(rows: DataFrame, ingested_at: datetime) -> DataFrame:
    return rows.withColumn("ingested_at", instant(ingested_at))
