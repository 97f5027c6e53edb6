"""Table maintenance: compaction, clustering and file expiration. Row data never changes.

A rewrite covers the versions that existed when it started and commits atomically, so it is safe
to run concurrently with streams and readers, and an interrupted rewrite leaves the table intact.
"""

import logging
import math
import threading
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from changeflow.functions.numbers import total
from changeflow.operators.inventory import TARGET_FILE_BYTES
from changeflow.operators.layout import cluster, repartition_by_size, z_order
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.settings import RETENTION_HOURS
from changeflow.schemas import TEXT, build_schema
from changeflow.sources.segments import Segment, to_path_safe_tag
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace

MAX_SEGMENTS = 16
COMPACTED_SEGMENT_BYTES = 32 * TARGET_FILE_BYTES
REWRITE_RATIO = 0.2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceReport:
    """The result of a maintenance run on one table.

    ``left_to_remove`` lists expired folders of other runs, which this library never removes.
    """

    files_before: int
    files_after: int
    left_to_remove: list[str]
    recent_history: list[Segment]


@dataclass(frozen=True)
class VacuumReport:
    """Data size before and after a vacuum, removed folders, and expired folders of other runs."""

    bytes_before: int
    bytes_after: int
    removed: list[str]
    left_to_remove: list[str]


def cluster_table(table: Table, column: str, files: int) -> None:
    """Rewrite the table into at most ``files`` files, with each ``column`` value in one file."""
    table.compact(
        table.segments(), lambda df: cluster(df, column, files), f"by-{column}"
    )


def z_order_table(table: Table, columns: Sequence[str], files: int) -> None:
    """Rewrite the table into at most ``files`` files, Z-ordered by ``columns``."""
    apply_layout = partial(z_order, columns=columns, files=files)
    table.compact(table.segments(), apply_layout, f"z-{'-'.join(columns)}")


def optimize(table: Table, column: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the table into files of about ``target_bytes``, clustered by ``column``.

    Segments that already have this layout are skipped until later writes reach ``REWRITE_RATIO``
    of their size. Until then only the later writes are rewritten, so the cost of frequent
    maintenance is roughly proportional to the data written between runs.
    """
    segments = table.segments()
    layout_tag = to_path_safe_tag(f"by-{column}-{target_bytes}")
    sizes = _get_segment_sizes(table, segments)
    start = 0
    for segment, size in zip(segments, sizes):
        if segment.tag != layout_tag or sum(sizes[start + 1 :]) >= REWRITE_RATIO * size:
            break
        start += 1
    num_files = math.ceil(sum(sizes[start:]) / target_bytes)
    apply_layout = partial(
        cluster, column=column, files=num_files, split_hot_values=True
    )
    table.compact(segments[start:], apply_layout, layout_tag)


def compact_partitions(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition of a partitioned table into files of about ``target_bytes``."""

    def apply_layout(df: DataFrame) -> DataFrame:
        return repartition_by_size(
            df, table.files(segments), table.partition_by, target_bytes
        )

    segments = table.segments()
    table.compact(segments, apply_layout, f"packed-{target_bytes}")


def tidy(
    table: Table,
    max_segments: int = MAX_SEGMENTS,
    settled_bytes: int = COMPACTED_SEGMENT_BYTES,
) -> None:
    """Compact the newest segments into one if the table has more than ``max_segments``.

    Streams call this between micro-batches. An older segment is included only if it is no larger
    than all newer ones combined, so a row is rewritten a logarithmic number of times and small
    batches never trigger a rewrite of a large table. An append-only table has no superseded rows
    to drop, so its segments are no longer compacted once they reach ``settled_bytes``.
    """
    segments = table.segments()
    if not table.keys and len(segments) > max_segments:
        eligible = takewhile(
            lambda s: table.folder(s).size_bytes() < settled_bytes, segments[::-1]
        )
        segments = list(eligible)[::-1]
    if len(segments) <= max_segments:
        return
    sizes = _get_segment_sizes(table, segments)
    max_start = len(segments) - 2
    start = next(
        (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])), max_start
    )

    def apply_layout(df: DataFrame) -> DataFrame:
        if not table.keys:
            return df.hint("rebalance", *table.partition_by)
        num_files = math.ceil(sum(sizes[start:]) / TARGET_FILE_BYTES)
        return cluster(df, table.keys[0], num_files, split_hot_values=True)

    table.compact(segments[start:], apply_layout, "folded")
    expire(table)


def expire(table: Table, retention: timedelta | None = None) -> list[str]:
    """Remove folders unused for ``retention``, which defaults to the session setting.

    Returns the expired folders written by other runs, which this library never removes.
    """
    if retention is None:
        retention = timedelta(hours=RETENTION_HOURS.of(table.spark))
    return table.expire(datetime.now(UTC) - retention)


def expire_all(workspace: Workspace, retention: timedelta | None = None) -> list[str]:
    """Run :func:`expire` on every table in a workspace.

    The remaining paths are also written to the ``expired_folders`` table for the storage owner.
    """
    tables = (workspace.table(name, build_schema()) for name in workspace.table_names())
    remaining = [path for table in tables for path in expire(table, retention)]
    report = workspace.table("expired_folders", build_schema(path=TEXT))
    if remaining or report.exists():
        report.overwrite(
            workspace.spark.createDataFrame(list(zip(remaining)), report.schema)
        )
    return remaining


def vacuum(table: Table, retention: timedelta, now: datetime) -> VacuumReport | None:
    """Delete files that no table snapshot has needed since ``now - retention``.

    The snapshot at the cutoff is first compacted into one segment, so later snapshots stay readable
    if the vacuum is interrupted. Expiration is determined from folder names alone. A missing table
    is skipped.
    """
    if not table.exists():
        logger.info("%s: no such table yet, skipped", table.path)
        return None
    bytes_before = _total_data_bytes(table)
    old_versions = [
        s.version for s in table.history() if s.written_at < now - retention
    ]
    unused = []
    if old_versions:
        cutoff = max(old_versions)
        if len(required := table.segments(cutoff)) > 1:
            table.compact(required, lambda df: df.hint("rebalance"), "vacuumed")
        # A rewrite that spans the cutoff version may still depend on older segments.
        spanning = (
            s.version for s in table.history() if s.first_version <= cutoff <= s.version
        )
        required = {
            segment for version in spanning for segment in table.segments(version)
        }
        unused = [
            s for s in table.history() if s.version <= cutoff and s not in required
        ]
    skipped = table.discard(unused)
    removed = sorted({table.folder(segment).path for segment in unused} - set(skipped))
    logger.info(
        "%s: %d folders removed, %d left to remove",
        table.path,
        len(removed),
        len(skipped),
    )
    return VacuumReport(bytes_before, _total_data_bytes(table), removed, skipped)


def maintain(
    table: Table,
    column: str,
    target_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta | None = None,
) -> MaintenanceReport | None:
    """Optimize a table, expire its unused files and return a report. A missing table is skipped."""
    if not table.exists():
        logger.info("%s: no such table yet, skipped", table.path)
        return None
    files_before = table.file_count()
    optimize(table, column, target_bytes)
    left_to_remove = expire(table, retention)
    report = MaintenanceReport(
        files_before, table.file_count(), left_to_remove, table.history()[:3]
    )
    logger.info(
        "%s: %d files, now %d", table.path, report.files_before, report.files_after
    )
    for write in report.recent_history:
        logger.info(
            "%s: version %d, %s at %s",
            table.path,
            write.version,
            write.operation,
            write.written_at,
        )
    return report


def maintain_all(
    layouts: list[tuple[Table, str]], **settings
) -> list[MaintenanceReport | None]:
    """Maintain several tables in parallel, each with its own clustering column."""
    actions = [
        partial(maintain, table, column, **settings) for table, column in layouts
    ]
    return in_parallel(layouts[0][0].spark, *actions)


@contextmanager
def maintained(
    layouts: list[tuple[Table, str]], every: timedelta, **settings
) -> Iterator[None]:
    """Run periodic table maintenance in a background thread while the context is active.

    A failed run leaves the tables intact, so it is logged and retried at the next interval.
    """
    stop_event = threading.Event()

    def run_maintenance_loop() -> None:
        while not stop_event.wait(every.total_seconds()):
            try:
                maintain_all(layouts, **settings)
            except Exception:
                logger.exception("table upkeep failed")

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            inheritable_thread_target(layouts[0][0].spark)(run_maintenance_loop)
        )
        try:
            yield
        finally:
            stop_event.set()


def _total_data_bytes(table: Table) -> int:
    return table.files(table.history()).agg(total("size_bytes")).first()[0]


def _get_segment_sizes(table: Table, segments: list[Segment]) -> list[int]:
    return [table.folder(segment).size_bytes() for segment in segments]
