"""Versioned merge-on-read tables backed by plain Parquet files.

Spark cannot update Parquet in place, and rewriting a large table for every small batch is too
expensive. Instead, each write creates a new subdirectory, a *segment*, committed by a single
rename. A merge stores only its upserts and tombstones, which reads apply to the older rows with an
anti join until they are compacted. Segments are immutable, so a failed write leaves the table
unchanged and concurrent readers are unaffected.

A table supports one writer at a time; compaction may run concurrently. Like Spark's streaming
checkpoints, it requires a file system with atomic renames.
"""

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, isnull, lit, struct
from pyspark.sql.types import DataType, IntegralType, StructType

from changeflow.functions.nulls import all_not_null
from changeflow.operators.keyed import get_max_row_per_group, get_latest_per_key
from changeflow.operators.keysets import anti_join_keys
from changeflow.operators.skew import (
    build_hot_key_predicate,
    join_many_to_one,
    salted_join,
)
from changeflow.operators.spans import compute_covering_ranges, within
from changeflow.runtime.folders import Folder
from changeflow.runtime.scratch import short_lived, materialize_with_stats
from changeflow.runtime.settings import MAX_BROADCAST_BYTES
from changeflow.runtime.sizes import Sized, size_aggregates
from changeflow.schemas import BOOLEAN, LONG, TEXT, select_fields, build_schema
from changeflow.sources.files import read_parquet_stream
from changeflow.sources.segments import (
    SEGMENT_COLUMN,
    Operation,
    Segment,
    get_active_segments,
    to_path_safe_tag,
)

Transform = Callable[[DataFrame], DataFrame]

_DELETED = "_deleted"
_STAGING = "_staging"
_ESTIMATED_COMPRESSION_RATIO = 4
_MAX_LITERAL_KEYS = 200

# Paths of segments written by this process. Only these segments may be deleted.
_written_by_process: set[str] = set()
# Table history cached by path for the duration of a ``listed_once`` block.
_segment_listing_cache: ContextVar[dict[str, list[Segment]]] = ContextVar("listings")


@contextmanager
def listed_once() -> Iterator[None]:
    """Cache table directory listings within this block. The tables must have no other writers."""
    token = _segment_listing_cache.set({})
    try:
        yield
    finally:
        _segment_listing_cache.reset(token)


@dataclass(frozen=True)
class Table:
    """A table with a declared schema. It is append-only unless ``keys`` is set.

    Merges are last-write-wins per key. If ``order`` is set, the row with the highest values in
    those columns is kept regardless of write order, and tombstones are retained so that
    late-arriving older rows cannot restore deleted keys.

    Writes accept an optional ``tag`` as an idempotency key. Repeating a tag is a no-op while its
    segment is retained, which makes reruns and replayed micro-batches safe. Writes return the
    number of rows written.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    # Commit timestamp override in epoch milliseconds, used when replaying historical batches.
    commit_ms: int | None = None

    def widened(self, **columns: DataType) -> "Table":
        """Return this table with additional columns, which are null in existing rows."""
        return replace(self, schema=build_schema(self.schema, **columns))

    def row(self, *values) -> DataFrame:
        """Build a single-row DataFrame with this table's schema from one literal per column."""
        fields = zip(self.schema, values, strict=True)
        columns = [
            lit(value).cast(field.dataType).alias(field.name) for field, value in fields
        ]
        return self.spark.range(1, numPartitions=1).select(*columns)

    # Versions and files

    def history(self) -> list[Segment]:
        """Return all retained segments, newest first."""
        listings = _segment_listing_cache.get({})
        if self.path not in listings:
            names = [
                name
                for name in self._root.names()
                if name.startswith(f"{SEGMENT_COLUMN}=")
            ]
            segments = sorted(map(Segment.from_name, names), reverse=True)
            versions = [
                s.version for s in segments if s.operation != Operation.OPTIMIZE
            ]
            if len(set(versions)) < len(versions):
                raise RuntimeError(f"two writers wrote the same version of {self.path}")
            listings[self.path] = segments
        return listings[self.path]

    def next_version(self) -> int:
        """Return the next version number, which equals the number of writes so far."""
        return 1 + max((segment.version for segment in self.history()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any commit other than a delete."""
        return any(segment.operation != Operation.DELETE for segment in self.history())

    def has_write(self, tag: str | None) -> bool:
        """Return whether a write with this tag was committed. Always false for ``None``."""
        return tag is not None and bool(self._tagged(tag))

    def segments(self, version: int | None = None) -> list[Segment]:
        """Return the active segments for the current or given version, oldest first."""
        history = self.history()
        active = get_active_segments(
            s for s in history if version is None or s.version <= version
        )
        if history and (not active or active[0].first_version > 0):
            raise RuntimeError(
                f"files of this version of {self.path} have been removed"
            )
        return active

    def folder(self, segment: Segment) -> Folder:
        """Return the directory containing a segment's files."""
        return self._root / segment.name

    def file_count(self) -> int:
        """Return the number of active data files."""
        return self.files(self.segments()).count()

    def files(self, segments: list[Segment]) -> DataFrame:
        """List the segments' data files: ``file_path``, ``size_bytes`` and partition columns."""
        partition_schema = select_fields(self.schema, self.partition_by)
        reader = self.spark.read.format("binaryFile").option("basePath", self.path)
        return (
            reader.load(self._paths(segments))
            .withColumnsRenamed({"path": "file_path", "length": "size_bytes"})
            .to(build_schema(partition_schema, file_path=TEXT, size_bytes=LONG))
        )

    # Reading

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect it."""
        return self._visible(self._resolve(self.segments(version)))

    def caught_up(self, snapshot_df: DataFrame, version: int) -> DataFrame:
        """Return the current rows by applying later merges to a stored snapshot of ``version``.

        Unlike :meth:`read`, this avoids reshuffling older merges. Falls back to a full read if the
        table has since been overwritten, if the later merges have expired, or if ``order`` is set,
        because snapshots do not retain tombstones.
        """
        new_segments = (
            segment for segment in self.history() if segment.version > version
        )
        merges = [
            s
            for s in new_segments
            if s.operation in (Operation.MERGE, Operation.DELETE)
        ]
        if self.order or not merges or version + len(merges) < self.next_version() - 1:
            return self.read()
        changes_df = self._scan(merges)
        unchanged_df = anti_join_keys(snapshot_df, changes_df, self.keys)
        if len(merges) > 1:
            changes_df = get_latest_per_key(changes_df, self.keys, [SEGMENT_COLUMN])
        return unchanged_df.unionByName(self._visible(changes_df))

    def read_with_files(self, segments: list[Segment] | None = None) -> DataFrame:
        """Read the given or active segments with ``file_path``, including superseded rows."""
        segments = self.segments() if segments is None else segments
        path = col("_metadata.file_path") if segments else lit(None).cast("string")
        return self._scan(segments).select(*self.schema.names, path.alias("file_path"))

    def written(self, tag: str) -> DataFrame:
        """Return the rows written under this tag, or an empty DataFrame if there is no such write.

        Jobs can reuse these rows instead of recomputing or caching them, and get the same rows
        when retried after a failure.
        """
        return self._visible(self._scan(self._tagged(tag)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, which is evaluated more than once.

        For keyed tables, ``keys_df`` must contain only key columns. Integer keys are pushed down
        to the scan, as an IN list if there are few and as covering ranges otherwise, which enables
        data skipping on clustered tables. If its measured size is small enough, ``keys_df`` is
        broadcast to avoid shuffling the table.
        """
        segments = self.segments()
        join_keys = keys_df.columns
        if not segments:
            return self.read()
        int_keys = [
            name
            for name in join_keys
            if isinstance(self.schema[name].dataType, IntegralType)
        ]
        row_count, size_bytes, *ranges = keys_df.agg(
            *size_aggregates(keys_df.schema),
            *(array(F.min(name), F.max(name)) for name in int_keys),
        ).first()
        sized_keys = Sized(keys_df, row_count, size_bytes)
        if not sized_keys.fits_broadcast:
            sized_keys = materialize_with_stats(keys_df.distinct())
        filters = [col(name).between(*bounds) for name, bounds in zip(int_keys, ranges)]
        if int_keys and 1 < row_count <= _MAX_LITERAL_KEYS:
            key_values = zip(*keys_df.select(*int_keys).collect())
            filters += [
                col(name).isin(*set(values))
                for name, values in zip(int_keys, key_values)
            ]
        elif int_keys and row_count > 1 and None not in ranges[0]:
            filters.append(
                within(
                    int_keys[0],
                    compute_covering_ranges(sized_keys.rows, int_keys[0], ranges[0]),
                )
            )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            for condition in filters:
                df = df.where(condition)
            return join_many_to_one(df, sized_keys, join_keys, "left_semi")

        return self._visible(self._resolve(segments, filter_by_keys))

    def follow(self, whole_appends: bool = True) -> DataFrame:
        """Stream an append-only table: existing rows first, then new ones.

        Compaction does not re-emit rows. Micro-batch size is limited if ``whole_appends`` is false.
        """
        append_glob = f"{self.path}/{SEGMENT_COLUMN}=*-{Operation.APPEND}-*"
        options = {"basePath": self.path} if self.partition_by else {}
        df = read_parquet_stream(
            self.spark, append_glob, self._stored_schema, uncut=whole_appends, **options
        )
        return df.select(*self.schema.names)

    # Writing

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which may be empty. The table must not already exist."""
        operation = Operation.WRITE if self.keys else Operation.APPEND
        self._publish(self._stage(self._conform(df)), operation, uuid.uuid4().hex)

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Add rows to an append-only table."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; merge into it")
        return self._write(self._conform(df), Operation.APPEND, tag)

    def overwrite(self, df: DataFrame, tag: str | None = None) -> int:
        """Replace the table's contents with ``df`` as a new version."""
        return self._write(self._conform(df), Operation.WRITE, tag)

    def merge(
        self, df: DataFrame, tag: str | None = None, deleted: Column | None = None
    ) -> int:
        """Atomically upsert one row per key and delete the keys for which ``deleted`` is true.

        A delete-only merge does not create a missing table.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; append to it")
        return self._write(self._conform(df, deleted), Operation.MERGE, tag)

    def delete(self, keys: DataFrame, tag: str | None = None) -> int:
        """Delete the rows matching ``keys``, which must not contain duplicates."""
        return self.merge(keys.to(self.schema), tag, deleted=lit(True))

    # Maintenance

    def compact(
        self, segments: list[Segment], apply_layout: Transform, tag: str
    ) -> None:
        """Compact consecutive segments into one, using ``apply_layout`` to set the file layout."""
        if not segments:
            return
        self._check_declared(segments)
        df = self._resolve(segments)
        if segments[0].first_version == 0 and not self.order:
            df = _drop_deleted_rows(df)
        columns = [*self.schema.names, _DELETED] if self.keys else self.schema.names
        with short_lived():
            staging_dir = self._stage(apply_layout(df).select(columns))
        self._publish(staging_dir, Operation.OPTIMIZE, tag, segments)

    def expire(self, cutoff: datetime) -> list[str]:
        """Clean up segments that were superseded before ``cutoff``.

        Only segments written by this process are deleted. Paths of other expired segments and of
        orphaned staging directories are returned for the storage owner to delete.
        """
        history = self.history()
        old_segments = [segment for segment in history if segment.written_at < cutoff]
        unowned_paths = self.discard(
            set(old_segments)
            - set(get_active_segments(old_segments))
            - set(get_active_segments(history))
        )
        staging_root = self._root / _STAGING
        return unowned_paths + [
            (staging_root / name).path
            for name in staging_root.names()
            if int(name.partition("-")[0]) < cutoff.timestamp()
        ]

    def discard(self, unused_segments: Iterable[Segment]) -> list[str]:
        """Delete the given segments if this process wrote them, and return the remaining paths."""
        paths = self._paths(sorted(unused_segments))
        unowned_paths = [path for path in paths if path not in _written_by_process]
        for path in _written_by_process.intersection(paths):
            Folder(self.spark, path).remove()
            _written_by_process.discard(path)
            _segment_listing_cache.get({}).pop(self.path, None)
        return unowned_paths

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, **{_DELETED: BOOLEAN, SEGMENT_COLUMN: TEXT})

    def _tagged(self, tag: str) -> list[Segment]:
        safe_tag = to_path_safe_tag(tag)
        writes = (
            segment
            for segment in self.history()
            if segment.operation != Operation.OPTIMIZE
        )
        return [segment for segment in writes if segment.tag == safe_tag]

    def _paths(self, segments: list[Segment]) -> list[str]:
        return [self.folder(segment).path for segment in segments]

    def _scan(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.range(0).select().limit(0).to(self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*self._paths(segments))

    def _resolve(
        self, segments: list[Segment], prefilter: Transform = lambda df: df
    ) -> DataFrame:
        """Merge the segments into their final state, keeping a tombstone for each deleted key."""
        if not self.keys or len(segments) < 2:
            return prefilter(self._scan(segments))
        base_df = prefilter(self._scan(segments[:1]))
        changes_df = prefilter(self._scan(segments[1:]))
        changed_keys_df = changes_df.select(*self.keys)
        is_hot_key = self._hot_in_base(segments)
        if self.order:
            return self._greatest_by_order(base_df, changes_df, is_hot_key)
        if len(segments) > 2:
            changes_df = get_latest_per_key(changes_df, self.keys, [SEGMENT_COLUMN])
        return salted_join(
            base_df, changed_keys_df, self.keys, "anti", is_hot_key
        ).unionByName(changes_df)

    def _greatest_by_order(
        self, base_df: DataFrame, changes_df: DataFrame, is_hot_key: Column | None
    ) -> DataFrame:
        """Return the latest row per key according to ``order``.

        Scans the base once in full, then only its key and order columns to reject stale changes.
        """
        keys = self.keys
        has_key = all_not_null(self.keys)
        sort_key = struct(*self.order)
        max_order_df = changes_df.groupBy(*keys).agg(F.max(sort_key).alias("_best"))
        is_current = isnull("_best") | (sort_key > col("_best"))
        unchanged_df = (
            salted_join(base_df, max_order_df, keys, "left", is_hot_key)
            .where(is_current)
            .drop("_best")
        )

        base_order_df = base_df.select(*keys, *self.order, SEGMENT_COLUMN)
        newer_base_df = salted_join(
            base_order_df, max_order_df, keys, "inner", is_hot_key
        ).where(is_current)
        candidates_df = changes_df.where(has_key).unionByName(
            newer_base_df, allowMissingColumns=True
        )
        latest_df = get_max_row_per_group(
            candidates_df, keys, [*self.order, SEGMENT_COLUMN]
        )
        applied_df = latest_df.where(isnull("_best")).drop("_best")
        return unchanged_df.unionByName(applied_df).unionByName(
            changes_df.where(~has_key)
        )

    def _hot_in_base(self, segments: list[Segment]) -> Column | None:
        """Return the base segment's hot key predicate if the changes are too large to broadcast."""
        base_dir, *change_dirs = map(self.folder, segments)
        uncompressed_bytes = _ESTIMATED_COMPRESSION_RATIO * sum(
            folder.size_bytes() for folder in change_dirs
        )
        if uncompressed_bytes <= MAX_BROADCAST_BYTES.of(self.spark):
            return None
        return _get_hot_key_predicate(base_dir, tuple(self.keys))

    def _visible(self, df: DataFrame) -> DataFrame:
        return (_drop_deleted_rows(df) if self.keys else df).select(*self.schema.names)

    def _conform(self, df: DataFrame, deleted: Column | None = None) -> DataFrame:
        input_schema = df.schema
        columns = [
            (
                field.name
                if input_schema[field.name].dataType == field.dataType
                else col(field.name).cast(field.dataType)
            )
            for field in self.schema
        ]
        return df.select(
            columns if deleted is None else [*columns, deleted.alias(_DELETED)]
        )

    def _check_declared(self, segments: list[Segment]) -> None:
        """Raise if the files contain undeclared columns, which a rewrite would drop."""
        reader = self.spark.read.options(mergeSchema=True, basePath=self.path)
        stored_columns = reader.parquet(*self._paths(segments)).columns
        if undeclared := sorted(set(stored_columns) - set(self._stored_schema.names)):
            raise ValueError(
                f"{self.path} has columns that its schema lacks: {undeclared}"
            )

    def _write(self, df: DataFrame, operation: Operation, tag: str | None) -> int:
        if self.has_write(tag):
            return 0
        observation = Observation()
        delete_count = count_if(_DELETED if _DELETED in df.columns else lit(False))
        observed_df = df.observe(
            observation, count("*").alias("rows"), delete_count.alias("deletes")
        )
        staging_dir = self._stage(observed_df)
        metrics = observation.get
        if operation == Operation.MERGE and metrics["deletes"] == metrics["rows"]:
            operation = Operation.DELETE
        is_noop = metrics["rows"] == 0 and operation != Operation.WRITE
        if is_noop or (
            operation == Operation.DELETE and not self.order and not self.exists()
        ):
            staging_dir.remove()
            return 0
        self._publish(staging_dir, operation, tag or uuid.uuid4().hex)
        return metrics["rows"]

    def _stage(self, df: DataFrame) -> Folder:
        staging_dir = self._root / _STAGING / f"{int(time.time())}-{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
        return staging_dir

    def _publish(
        self,
        staging_dir: Folder,
        operation: Operation,
        tag: str,
        replaced: Sequence[Segment] = (),
    ) -> None:
        """Commit staged files as the next version, or as a compaction superseding ``replaced``."""
        history = self.history()
        if replaced:
            first_version = replaced[0].first_version
            version = replaced[-1].version
        else:
            version = self.next_version()
            first_version = 0 if operation == Operation.WRITE else version
        # Keep commit timestamps monotonic despite clock skew. A compaction must be strictly newer
        # than the segments it replaces.
        min_commit_ms = history[0].written_ms + bool(replaced) if history else 0
        now_ms = (
            time.time_ns() // 1_000_000 if self.commit_ms is None else self.commit_ms
        )
        segment = Segment(
            max(now_ms, min_commit_ms),
            version,
            first_version,
            operation,
            to_path_safe_tag(tag),
        )
        if operation == Operation.APPEND:
            data_file_glob = "*/" * len(self.partition_by) + "part-*"
            segment = replace(segment, file_count=staging_dir.count(data_file_glob))
        staging_dir.rename_to(self.folder(segment))
        _written_by_process.add(self.folder(segment).path)
        _segment_listing_cache.get({})[self.path] = [segment, *history]


@lru_cache(maxsize=64)
def _get_hot_key_predicate(segment: Folder, keys: tuple[str, ...]) -> Column | None:
    """Sample a segment to build its hot key predicate. Cached because segments are immutable."""
    return build_hot_key_predicate(segment.spark.read.parquet(segment.path), keys)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(f"{_DELETED} IS NOT TRUE")
