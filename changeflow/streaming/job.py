"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from changeflow.jobs.maintenance import tidy
from changeflow.runtime.folders import Folder
from changeflow.runtime.scratch import short_lived
from changeflow.runtime.settings import overridden
from changeflow.sources.files import read_committed_files
from changeflow.sources.segments import SEGMENT_COLUMN, Operation, Segment
from changeflow.sources.tables import Table, listed_once

DEFAULT_TRIGGER = "10 seconds"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a failure, Spark replays them with the same tag."""

    job_name: str
    number: int
    rows: DataFrame
    part: int = 0

    @property
    def tag(self) -> str:
        """The idempotency key for this batch's table writes."""
        return f"{self.job_name}-batch-{self.number}" + (
            f".{self.part}" if self.part else ""
        )


Observer = Callable[[MicroBatch], AbstractContextManager]


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to tables exactly once.

    Every write carries the batch's tag, so a replay skips completed writes. A job with multiple
    tables must produce the same output for the remaining writes on replay: it must either write
    the state it depends on last, or continue from the rows persisted by an earlier write.
    """

    output_mode = "append"
    # Spark session config overrides for this stream.
    settings: Mapping[str, str] = {}
    # Whether all rows of an append to the source table must arrive in the same micro-batch.
    needs_whole_appends = False

    def __init__(self, name: str, checkpoint: str, *tables: Table):
        self.name = name
        self.checkpoint = checkpoint
        self.tables = tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it is split into micro-batches."""
        return stream

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Write one micro-batch."""

    def start(
        self,
        stream: DataFrame,
        trigger: str | None = DEFAULT_TRIGGER,
        observer: Observer = nullcontext,
    ) -> StreamingQuery:
        """Start or resume the job. If ``trigger`` is None, process the available data and stop."""
        self._check_checkpoint()

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(self.name, batch_id, batch_df)
            with listed_once():
                with short_lived(), observer(batch):
                    self.process(batch)
                self.tidy_tables()

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": trigger} if trigger else {"availableNow": True})
            )
        )
        # A query copies the session config at startup, so it keeps the overrides after this block.
        with overridden(stream.sparkSession, self.settings):
            return writer.start()

    def drain(self, stream: DataFrame, observer: Observer = nullcontext) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, None, observer).awaitTermination()

    def tidy_tables(self) -> None:
        """Compact the small writes accumulated in the job's tables."""
        for table in self.tables:
            tidy(table)

    def following(self, source: Table) -> DataFrame:
        """Stream an append-only table, raising ``ValueError`` if unread rows were rewritten."""
        is_new = self.is_new()
        # An existing consumer can skip rewrites, but a new one would miss their rows.
        safe_operations = (
            {Operation.APPEND} if is_new else {Operation.APPEND, Operation.WRITE}
        )
        safe_versions = {
            write.version
            for write in source.history()
            if write.operation in safe_operations
        }
        last_missing_version = next(
            (
                v
                for v in reversed(range(source.next_version()))
                if v not in safe_versions
            ),
            None,
        )
        if last_missing_version is not None and (
            is_new or self._last_version_read() < last_missing_version
        ):
            raise ValueError(
                f"{source.path} cannot be followed: version {last_missing_version} was rewritten"
            )
        return source.follow(self.needs_whole_appends)

    def is_new(self) -> bool:
        """Return True if the job has never started a micro-batch."""
        return not (Folder(self.tables[0].spark, self.checkpoint) / "offsets").names()

    def _last_version_read(self) -> int:
        """Return the version of the last source append the job fully committed, or -1 if none."""
        files = read_committed_files(Folder(self.tables[0].spark, self.checkpoint))
        segment_name = regexp_extract("path", f".*/({SEGMENT_COLUMN}=[^/]+)/", 1).alias(
            "name"
        )
        latest_row = files.groupBy(segment_name).count().orderBy(desc("name")).first()
        if latest_row is None:
            return -1
        segment = Segment.from_name(latest_row["name"])
        return (
            segment.version
            if latest_row["count"] >= segment.file_count
            else segment.version - 1
        )

    def _check_checkpoint(self) -> None:
        """Reject a new checkpoint if the job has already written to its tables.

        Batch ids would restart at 0, so the tables would skip new batches as already written.
        """
        if not self.tables or not self.is_new():
            return
        for table in self.tables:
            if any(
                write.tag.startswith(f"{self.name}-batch-") for write in table.history()
            ):
                raise ValueError(
                    f"{table.path} was written under another checkpoint than {self.checkpoint}"
                )


class MaterializedView(StreamJob):
    """A streaming job that incrementally maintains a query result."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the result as of the last micro-batch."""


class AppendJob(StreamJob):
    """Appends a stream to a table."""

    def __init__(self, name: str, table: Table, checkpoint: str):
        super().__init__(name, checkpoint, table)
        self.table = table

    def process(self, batch: MicroBatch) -> None:
        self.table.append(batch.rows, batch.tag)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a running streaming query and stop it on exit."""
    try:
        yield query
    finally:
        query.stop()
