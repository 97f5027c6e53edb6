"""Table maintenance reports built from commit and data file inventories."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    count_if,
    desc,
    explode,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    stack,
    try_divide,
    when,
)

from changeflow.functions.numbers import floor_div, total
from changeflow.functions.times import instant, utc_day
from changeflow.operators.medians import median_by
from changeflow.operators.skew import join_many_to_one
from changeflow.operators.timeline import Timeline, sum_before
from changeflow.runtime.scratch import materialize, materialize_with_stats

RETENTION = timedelta(hours=168)
TARGET_FILE_BYTES = 128 * 1024 * 1024

# The range join uses grids with cell widths of 1, 16, 256, ... keys.
_BITS_PER_GRID = 4


def filter_live_files(files: DataFrame) -> DataFrame:
    """Return files that were added by a commit and have not been removed."""
    return files.where(col("added_version").isNotNull() & col("removed_at").isNull())


def get_recent_commits(commits: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` commits per table, with ``recency`` 1 for the highest version."""
    recency_window = Window.partitionBy("table_name").orderBy(desc("commit_version"))
    recency = row_number().over(recency_window)
    return commits.select(
        "table_name",
        recency.alias("recency"),
        "commit_version",
        "committed_at",
        "operation",
    ).where(col("recency") <= limit)


def expired_files(
    files: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return files unused for longer than the retention period. Live files never expire."""
    is_superseded = col("removed_at").isNotNull()
    orphaned_at = when(col("added_version").isNull(), col("modified_at"))
    return files.select(
        "file_path",
        "table_name",
        "size_bytes",
        when(is_superseded, "superseded").otherwise("orphan").alias("reason"),
        coalesce("removed_at", orphaned_at).alias("unused_since"),
    ).where(col("unused_since") < instant(now - retention))


def compute_maintenance_totals(expired: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the expired file count, expired bytes and latest version of each table."""
    return (
        expired.unionByName(commits, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            count("file_path").alias("expired_files"),
            total("size_bytes").alias("expired_bytes"),
            F.max("commit_version").alias("latest_version"),
        )
    )


def compute_table_growth(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Return each commit's added and removed file counts and the resulting table size."""
    added_version = col("added_version")
    removed_version = col("removed_version")
    # A file removed at or before the version that added it never counts towards the table size.
    weight = when(removed_version <= added_version, 0).otherwise(1)
    file_actions = files.where(added_version.isNotNull()).select(
        "table_name",
        "size_bytes",
        weight.alias("weight"),
        stack(lit(2), added_version, lit(1), removed_version, lit(-1)).alias(
            "commit_version", "sign"
        ),
    )
    log_entries = file_actions.where(col("commit_version").isNotNull()).unionByName(
        commits.select("table_name", "commit_version", "operation"),
        allowMissingColumns=True,
    )
    file_count_delta = col("sign") * col("weight")
    version_deltas = log_entries.groupBy("table_name", "commit_version").agg(
        F.max("operation").alias("operation"),
        count_if(col("sign") > 0).alias("files_added"),
        count_if(col("sign") < 0).alias("files_removed"),
        total(file_count_delta).alias("files"),
        total(file_count_delta * col("size_bytes")).alias("bytes"),
    )
    running_totals = Timeline.of(
        version_deltas, ["table_name"], ["commit_version"], sized_by=log_entries
    ).measure(
        earlier_files=sum_before(col("files")), earlier_bytes=sum_before(col("bytes"))
    )
    return running_totals.rows.where(col("operation").isNotNull()).select(
        "table_name",
        "commit_version",
        "operation",
        "files_added",
        "files_removed",
        (col("earlier_files") + col("files")).alias("file_count"),
        (col("earlier_bytes") + col("bytes")).alias("total_bytes"),
    )


def write_amplification(commits: DataFrame) -> DataFrame:
    """Compare rows copied with rows changed by MERGE and DELETE commits, per table and day."""
    group_cols = ["table_name", "commit_day"]
    rewrites = commits.where(col("operation").isin("MERGE", "DELETE")).withColumn(
        "commit_day", utc_day("committed_at")
    )
    rows_changed = (
        total("rows_inserted") + total("rows_updated") + total("rows_deleted")
    )
    summary = rewrites.groupBy(*group_cols).agg(
        count("*").alias("commits"),
        rows_changed.alias("rows_changed"),
        total("rows_copied").alias("rows_copied"),
        try_divide(total("rows_copied"), rows_changed).alias("copied_per_change"),
        F.max("execution_ms").alias("max_ms"),
    )
    medians = median_by(rewrites, group_cols, "execution_ms", "median_ms")
    return summary.join(medians, group_cols, "left").select(
        *summary.columns[:-1], "median_ms", "max_ms"
    )


def plan_compaction_groups(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Group each table's small live files, in key order, into rewrites of about the target size."""
    small_files = filter_live_files(files).where(col("size_bytes") < target_bytes)
    candidates = small_files.select(
        "file_path",
        "table_name",
        "size_bytes",
        "min_id",
        isnull("min_id").alias("unranged"),
    )
    with_offsets = Timeline.of(
        candidates, ["table_name"], ["unranged", "min_id", "file_path"]
    ).measure(offset=sum_before(col("size_bytes")))
    group_no = floor_div(col("offset"), target_bytes).alias("group_no")
    assignments = materialize(
        with_offsets.rows.select("file_path", "table_name", "size_bytes", group_no)
    )
    group_cols = ["table_name", "group_no"]
    multi_file_groups = (
        assignments.groupBy(*group_cols)
        .agg(count("*").alias("group_files"), F.sum("size_bytes").alias("group_bytes"))
        .where(col("group_files") > 1)
    )
    return join_many_to_one(
        assignments, materialize_with_stats(multi_file_groups), group_cols, "inner"
    ).select("file_path", *group_cols, "group_files", "group_bytes")


def count_file_overlaps(files: DataFrame) -> DataFrame:
    """For each live file, count the other files in its table that overlap its key range.

    Uses a sweep line to avoid a self-join. The overlap count is the number of files starting at
    or before the range's end, minus those ending before its start. Both are running sums over the
    sorted endpoints.
    """
    file_cols = ["file_path", "table_name", "min_id", "max_id"]
    endpoints = (
        filter_live_files(files)
        .where(col("min_id") <= col("max_id"))
        .select(
            *file_cols,
            "size_bytes",
            stack(lit(2), "min_id", lit(False), "max_id", lit(True)).alias(
                "at", "closes"
            ),
        )
    )
    is_end = col("closes")
    size = col("size_bytes")
    running_totals = Timeline.of(
        endpoints, ["table_name"], ["at", "closes", "file_path"]
    ).measure(
        opened_files=sum_before(when(~is_end, 1)),
        closed_files=sum_before(when(is_end, 1)),
        opened_bytes=sum_before(when(~is_end, size)),
        closed_bytes=sum_before(when(is_end, size)),
    )

    def sum_overlaps(unit: str, own_value: Column) -> Column:
        signed_total = when(is_end, col(f"opened_{unit}") - own_value).otherwise(
            -col(f"closed_{unit}")
        )
        return F.sum(signed_total).alias(f"overlapping_{unit}")

    return running_totals.rows.groupBy(*file_cols).agg(
        sum_overlaps("files", lit(1)), sum_overlaps("bytes", size)
    )


def estimate_file_pruning(batch_keys: DataFrame, files: DataFrame) -> DataFrame:
    """Estimate the files and bytes that each batch reads or skips, based on file key ranges.

    ``batch_keys`` has ``batch_id`` and ``id``; a row with a null ID only ensures that its batch
    appears in the result. A batch with keys cannot skip files that lack min/max statistics.
    """
    missing_stats = col("min_id").isNull() | col("max_id").isNull()
    total_files, total_bytes, files_without_stats, bytes_without_stats = files.agg(
        count("*"),
        total("size_bytes"),
        count_if(missing_stats),
        total(when(missing_stats, col("size_bytes"))),
    ).first()
    distinct_keys = batch_keys.distinct()
    matched_files = _match_files_by_key_range(
        distinct_keys, files.where(col("min_id") <= col("max_id"))
    )
    has_keys = (count("id") > 0).cast("bigint")
    files_touched = count("file_path") + has_keys * files_without_stats
    bytes_touched = total("size_bytes") + has_keys * bytes_without_stats
    return (
        distinct_keys.unionByName(matched_files, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            count("id").alias("batch_keys"),
            files_touched.alias("files_touched"),
            bytes_touched.alias("bytes_touched"),
            (total_files - files_touched).alias("files_skipped"),
            (total_bytes - bytes_touched).alias("bytes_skipped"),
        )
    )


def _match_files_by_key_range(batch_keys: DataFrame, files: DataFrame) -> DataFrame:
    """Match each batch to the files whose key range contains at least one of its keys.

    The range join runs as an equi-join on grid cells. Each file uses the coarsest grid whose cells
    are no wider than its range. The range then spans at most 17 cells and includes a boundary of
    each, so it contains one of a cell's keys if and only if it contains the lowest or highest.
    """
    range_width = col("max_id").cast("decimal(20,0)") - col("min_id")
    hex_digits = length(conv(range_width.cast("string"), 10, 2**_BITS_PER_GRID))
    files_with_grid = files.withColumn("grid", (hex_digits - 1) * _BITS_PER_GRID)
    grids = files_with_grid.agg(
        collect_set("grid")
    ).scalar()  # At most 16 grids for 64-bit keys

    def get_cell_id(key_col: str) -> Column:
        return call_function("shiftright", col(key_col), col("grid"))

    file_cells = files_with_grid.withColumn(
        "cell", explode(sequence(get_cell_id("min_id"), get_cell_id("max_id")))
    )
    cell_key_bounds = (
        batch_keys.where(col("id").isNotNull())
        .withColumn("grids", grids)
        .withColumn("grid", explode("grids"))
        .groupBy("batch_id", "grid", get_cell_id("id").alias("cell"))
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    )
    min_id, max_id = col("min_id"), col("max_id")
    return (
        join_many_to_one(
            file_cells,
            materialize_with_stats(cell_key_bounds),
            ["grid", "cell"],
            "inner",
        )
        .where(
            col("lowest").between(min_id, max_id)
            | col("highest").between(min_id, max_id)
        )
        .select("batch_id", "file_path", "size_bytes")
        .distinct()
    )
