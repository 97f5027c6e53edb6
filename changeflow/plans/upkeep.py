"""Table inspection and maintenance plans."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
)

from changeflow import orders
from changeflow.functions.numbers import zero_if_null, total
from changeflow.functions.times import instant, utc_day
from changeflow.jobs import maintenance
from changeflow.jobs.bronze import replay_batches
from changeflow.jobs.loads import load_new_files
from changeflow.jobs.verification import summarize_layer_health
from changeflow.operators import inventory
from changeflow.operators.changes import LOG_POSITION, is_change
from changeflow.operators.inventory import TARGET_FILE_BYTES
from changeflow.operators.layout import compute_file_statistics
from changeflow.operators.stacking import union_with_label
from changeflow.plans.quality import RUN_TIME
from changeflow.plans.replay import append_new_rows, split_into_chunks
from changeflow.plans.stored import ORDER_TABLE_KEYS, working_copy
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.settings import SHUFFLE_PARTITIONS
from changeflow.schemas import (
    DATE,
    LONG,
    ORDER_CHANGE,
    RAW_ORDER,
    TIME,
    WEBHOOK_DELIVERY,
    build_schema,
)
from changeflow.sources.datasets import (
    get_dataset_path,
    read,
    size_bytes,
    stream_change_log_batches,
)
from changeflow.sources.layers import CLUSTER_COLUMNS
from changeflow.sources.plain import TableExport
from changeflow.sources.segments import Operation
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace
from changeflow.streaming.bronze import BronzeJob
from changeflow.streaming.job import running
from changeflow.streaming.publishing import PublishingJob
from changeflow.streaming.silver import SilverJob

_FEWEST_PARTS = 4
_SMALL_BYTES = TARGET_FILE_BYTES // 8


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the stored Bronze, Silver and rejected tables, labeled by ``layer``."""
    layers = _read_layers(spark, data_dir)
    layers["bronze"] = layers["bronze"].withColumnRenamed(
        "updated_at", "updated_at_text"
    )
    return union_with_label(**layers).select(
        "layer", *orders.COLUMNS, "updated_at_text", "reject_reason", "ingested_at"
    )


def verify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run read-only data quality checks on the Bronze, Silver and rejected tables.

    Returns one row per table with its row count, latest update, and counts of null ids, duplicate
    ids and invalid rows. The last three are zero for a healthy Silver table.
    """
    return summarize_layer_health(**_read_layers(spark, data_dir))


def maintain_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Run scheduled maintenance on the three order tables: compact, cluster, expire and report.

    Returns one row per table with row and file counts read back after the rewrite and, from the
    inventory tables, the latest version and the files past retention as of ``now``. A rerun
    rewrites nothing. Expired directories written by another run are listed in ``expired_folders``.
    """
    workspace = Workspace.at(spark, output)
    layouts = _copy_order_tables(workspace, data_dir)
    reports = maintenance.maintain_all(layouts)
    maintenance.expire_all(workspace)

    def summarize(
        table: Table, column: str, report: maintenance.MaintenanceReport
    ) -> DataFrame:
        return table.read().agg(
            lit(column).alias("cluster_column"),
            F.count("*").alias("row_count"),
            count_distinct(column).alias("distinct_values"),
            lit(report.files_before).cast("bigint").alias("files_before"),
            lit(report.files_after).cast("bigint").alias("files_after"),
        )

    summaries = {
        name: summarize(*layout, report)
        for name, layout, report in zip(CLUSTER_COLUMNS, layouts, reports)
    }
    inventory_totals_df = inventory.compute_maintenance_totals(
        inventory.expired_files(read(spark, data_dir, "table_files"), now),
        read(spark, data_dir, "table_commits"),
    )
    return (
        union_with_label("table_name", **summaries)
        .join(inventory_totals_df, "table_name", "left")
        .select(
            "table_name",
            "cluster_column",
            "row_count",
            "distinct_values",
            zero_if_null("expired_files").alias("expired_files"),
            zero_if_null("expired_bytes").alias("expired_bytes"),
            "latest_version",
            "files_before",
            "files_after",
        )
    )


def maintenance_during_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: str = "100 milliseconds",
    maintain_every: timedelta = timedelta(seconds=1),
) -> DataFrame:
    """Run scheduled maintenance on the order tables concurrently with both streams and a reader.

    Returns counts for a snapshot of each table taken at the start and after each delivery of
    changes, with the number of ``rewrites`` so far. All snapshots are evaluated at the end, which
    also demonstrates snapshot isolation: a reader keeps seeing the version it opened.
    """
    workspace = Workspace.at(spark, output)
    layouts = _copy_order_tables(workspace, data_dir)
    (bronze, _), (silver, _), (rejected, _) = layouts
    inbox = workspace.table("inbox", ORDER_CHANGE)
    bronze_job = BronzeJob(
        bronze, workspace.checkpoint("bronze"), position=LOG_POSITION
    )
    silver_job = SilverJob(silver, rejected, workspace.checkpoint("silver"))

    def read_snapshot(table: Table) -> DataFrame:
        rewrites = sum(
            commit.operation == Operation.OPTIMIZE for commit in table.history()
        )
        return table.read().select("id", lit(rewrites).alias("rewrites"))

    def snapshot_layers(delivery_count: int) -> DataFrame:
        layers_df = union_with_label(
            bronze=read_snapshot(bronze),
            silver=read_snapshot(silver),
            rejected=read_snapshot(rejected),
        )
        return layers_df.withColumn("deliveries", lit(delivery_count))

    snapshots_df = snapshot_layers(0)
    log_df = read(spark, data_dir, "order_change_log")
    with (
        running(bronze_job.start(inbox.follow(), trigger)) as bronze_stream,
        running(silver_job.start(inbox.follow(), trigger)) as silver_stream,
        maintenance.maintained(layouts, maintain_every),
    ):
        for chunk_no, chunk_df in enumerate(
            split_into_chunks(log_df, col("batch_id"), 2), start=1
        ):
            append_new_rows(inbox, chunk_df, LOG_POSITION)
            bronze_stream.processAllAvailable()
            silver_stream.processAllAvailable()
            snapshots_df = snapshots_df.unionByName(snapshot_layers(chunk_no))
    return snapshots_df.groupBy("deliveries", "layer").agg(
        F.count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.max("rewrites").alias("rewrites"),
    )


def vacuum_stored_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = datetime(2025, 3, 31, tzinfo=UTC),
    retention: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Build Bronze batch by batch, then vacuum files that no version within ``retention`` needs.

    Returns one row per batch with its commit time, whether its version has ``expired`` and, if not,
    its row counts read back after the vacuum. Every row includes the table size before and after.
    """
    workspace = Workspace.at(spark, output)
    bronze = workspace.table("bronze_orders", RAW_ORDER, orders.KEYS)
    commits = workspace.table(
        "states", build_schema(batch_id=LONG, version=LONG, committed_at=TIME)
    )
    if not bronze.exists():
        replace(bronze, commit_ms=0).create(read(spark, data_dir, "bronze_orders"))
    replay_batches(bronze, commits, read(spark, data_dir, "order_change_log"))
    report = maintenance.vacuum(bronze, retention, now)

    # The last version committed before the cutoff was still current then, so it is retained.
    commits_df = commits.read()
    before_cutoff_df = commits_df.where(col("committed_at") < instant(now - retention))
    cutoff_commit = before_cutoff_df.agg(
        F.max("batch_id"), zero_if_null(F.max("version"))
    ).first()
    is_expired = (col("batch_id") < lit(cutoff_commit[0])).eqNullSafe(True)
    version_stats = (
        bronze.read(version).agg(
            lit(version).alias("read_version"),
            F.count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
        )
        for version in range(cutoff_commit[1], bronze.next_version())
    )
    join_condition = ~is_expired & (col("version") == col("read_version"))
    return commits_df.join(
        reduce(lambda a, b: a.union(b), version_stats), join_condition, "left"
    ).select(
        *(
            "batch_id",
            "committed_at",
            is_expired.alias("expired"),
            "row_count",
            "distinct_ids",
        ),
        lit(report.bytes_before).cast("bigint").alias("bytes_before"),
        lit(report.bytes_after).cast("bigint").alias("bytes_after"),
    )


def publish_plain_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    published: str | None = None,
) -> DataFrame:
    """Export the Bronze, Silver and rejected tables as plain Parquet while streaming the log.

    After every batch, the ``bronze``, ``silver`` and ``rejected`` directories under ``published``
    contain exactly the current rows. Returns per-batch metrics from reading each export directly.
    """
    workspace = Workspace.at(spark, output)
    root = published or workspace.path("published")
    exports = {
        layer: TableExport(
            working_copy(workspace, data_dir, f"{layer}_orders"), f"{root}/{layer}"
        )
        for layer in ("bronze", "silver", "rejected")
    }
    job = PublishingJob(workspace, exports)
    job.drain(stream_change_log_batches(spark, data_dir))
    return job.report()


def compact_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files in each daily partition of the webhook events.

    The file count of a partition is derived from its size and ``target_bytes``. Returns one row per
    day with file counts before and after, and control totals for validating the compacted rows.
    """
    name, day_col = "bronze_webhooks", "received_day"
    schema = build_schema(WEBHOOK_DELIVERY, received_day=DATE)
    events = Workspace.at(spark, output).table(name, schema, partition_by=[day_col])

    def append_small_files(deliveries_df: DataFrame, tag: str) -> None:
        repartitioned_df = deliveries_df.repartition(
            _small_part_count(spark, data_dir, name)
        )
        events.append(repartitioned_df.withColumn(day_col, utc_day("received_at")), tag)

    load_new_files(
        events, get_dataset_path(data_dir, name), WEBHOOK_DELIVERY, append_small_files
    )
    before_df = events.files(events.segments())
    maintenance.compact_partitions(events, target_bytes)
    compacted_df = events.read()
    after_df = events.files(events.segments())
    totals_df = compacted_df.groupBy(day_col).agg(
        F.count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
        total(octet_length("property_value")).alias("value_bytes"),
    )
    files_df = union_with_label("when", before=before_df, after=after_df)
    is_before = col("when") == "before"
    file_counts_df = files_df.groupBy(day_col).agg(
        count_if(is_before).alias("files_before"),
        F.sum(when(is_before, col("size_bytes"))).alias("bytes_before"),
        count_if(~is_before).alias("files_after"),
    )
    return totals_df.join(file_counts_df, day_col)


def cluster_by_column(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = 16,
    table_name: str = "bronze_orders",
    column: str = "id",
) -> DataFrame:
    """Cluster a table by one column to enable data skipping on lookups.

    File ranges do not overlap, and all nulls go to a single file. Returns one row per written file
    with its min and max values, row count and null count.
    """
    table = working_copy(Workspace.at(spark, output), data_dir, table_name)
    maintenance.cluster_table(table, column, files)
    return _get_numbered_file_stats(table, [column]).select(
        "file_no",
        f"min_{column}",
        f"max_{column}",
        "row_count",
        col(f"nulls_{column}").alias(f"null_{column}s"),
    )


def zorder_by_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = 16,
    table_name: str = "silver_orders",
    columns: Sequence[str] = ("id", "amount"),
) -> DataFrame:
    """Z-order a table so that a filter on any of ``columns`` can skip most files.

    Sorting by one column would leave each file spanning the full range of the others. Returns one
    row per written file with its row count and the min and max of each column.
    """
    table = working_copy(Workspace.at(spark, output), data_dir, table_name)
    maintenance.z_order_table(table, columns, files)
    range_cols = [f"{bound}_{column}" for column in columns for bound in ("min", "max")]
    return _get_numbered_file_stats(table, columns).select(
        "file_no", "row_count", *range_cols
    )


def file_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_day: int = 1,
) -> DataFrame:
    """Archive the change log as one file per day, and collect each file's column statistics.

    The statistics support data skipping and are computed from the written files. Each file is
    written by a single task, so raise ``files_per_day`` for large days. Returns one row per file.
    """
    day_col = "captured_day"
    log_df = read(spark, data_dir, "order_change_log").withColumn(
        day_col, utc_day("captured_at")
    )
    workspace = Workspace.at(spark, output)
    archive = workspace.table(
        "order_change_log", build_schema(log_df.schema), partition_by=[day_col]
    )
    num_partitions = max(files_per_day, SHUFFLE_PARTITIONS.of(spark))
    archive.overwrite(
        log_df.repartition(
            num_partitions, day_col, pmod(F.hash("seq"), lit(files_per_day))
        )
    )
    stats_df = compute_file_statistics(
        archive.read_with_files(), orders.COLUMNS, per=[day_col, "file_path"]
    )
    return stats_df.drop("file_path")


def table_history(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the last ``count`` commits to each table, with ``recency`` 1 for the latest."""
    return inventory.get_recent_commits(read(spark, data_dir, "table_commits"), count)


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's file count and size at every version.

    Shows how small files accumulate between compactions, and how much each compaction reclaims.
    """
    commits_df = read(spark, data_dir, "table_commits")
    files_df = read(spark, data_dir, "table_files")
    return inventory.compute_table_growth(commits_df, files_df)


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many unchanged rows merges and deletes rewrote, per table and day.

    A high ``copied_per_change`` means that changes are scattered over many files, and that the
    table is due for clustering.
    """
    return inventory.write_amplification(read(spark, data_dir, "table_commits"))


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """List files that have been unreferenced for over 168 hours as of ``now``. Deletes nothing.

    A file is either ``superseded`` by a commit or an ``orphan`` that no commit added. Live files
    are never listed, regardless of age. Writes and returns ``removable_files``.
    """
    expired_df = inventory.expired_files(read(spark, data_dir, "table_files"), now)
    return Workspace.at(spark, output).publish("removable_files", expired_df)


def compaction_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Group small files for compaction, keeping adjacent id ranges together.

    Returns each small live file with its group of about ``target_bytes``. Single-file groups are
    excluded.
    """
    return inventory.plan_compaction_groups(
        read(spark, data_dir, "table_files"), target_bytes
    )


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the id range overlap between each table's files, to show when clustering is due.

    Returns each live file with the count and size of the other files that a lookup in its range may
    also have to scan.
    """
    return inventory.count_file_overlaps(read(spark, data_dir, "table_files"))


def merge_file_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Bronze files and bytes that merging each pending batch would touch or prune.

    A batch touches a file if one of its ids is in the file's range, or the file has no id stats.
    """
    log_df = read(spark, data_dir, "order_change_log")
    keys_df = log_df.select("batch_id", when(is_change(), col("id")).alias("id"))
    files_df = read(spark, data_dir, "table_files").where(
        col("table_name") == "bronze_orders"
    )
    return inventory.estimate_file_pruning(
        keys_df, inventory.filter_live_files(files_df)
    )


def _read_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name.removesuffix("_orders"): read(spark, data_dir, name)
        for name in CLUSTER_COLUMNS
    }


def _get_numbered_file_stats(table: Table, columns: Sequence[str]) -> DataFrame:
    """Return per-file statistics, numbering the files in order of their minimum values."""
    # This window is unpartitioned, but runs over only one row per file.
    window = Window.orderBy(*(f"min_{column}" for column in columns), "file_path")
    return (
        compute_file_statistics(table.read_with_files(), columns)
        .withColumn("file_no", row_number().over(window) - 1)
        .withColumnRenamed("num_records", "row_count")
    )


def _small_part_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a partition count that splits an input table into small files, as a stream would."""
    extra_partitions = min(
        size_bytes(spark, data_dir, name) // _SMALL_BYTES, SHUFFLE_PARTITIONS.of(spark)
    )
    return _FEWEST_PARTS + extra_partitions


def _copy_order_tables(workspace: Workspace, data_dir: str) -> list[tuple[Table, str]]:
    """Copy the three order tables as small files, and return (table, cluster column) pairs."""

    def copy_table(name: str) -> Table:
        spark = workspace.spark
        df = read(spark, data_dir, name).repartition(
            _small_part_count(spark, data_dir, name)
        )
        return workspace.seeded(name, df, ORDER_TABLE_KEYS[name])

    tables = in_parallel(
        workspace.spark, *(partial(copy_table, name) for name in CLUSTER_COLUMNS)
    )
    return list(zip(tables, CLUSTER_COLUMNS.values()))
