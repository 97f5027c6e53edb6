"""Streaming job that replicates multiple database tables from a single CDC topic."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from changeflow.functions import json_text
from changeflow.jobs.bronze import apply_batch
from changeflow.operators.changes import MESSAGE_POSITION, is_change, is_delete
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.scratch import cached
from changeflow.schemas import MESSAGE, TEXT, select_fields, build_schema
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, StreamJob

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceTable:
    """A source database table. ``name`` matches ``payload.source.table`` in its messages."""

    name: str
    schema: StructType
    keys: Sequence[str]


class ReplicationJob(StreamJob):
    """Routes change messages to one replica table per source table, without validation.

    Each message is parsed once, regardless of the number of tables. For each table and key, the
    message with the highest offset wins, whichever micro-batch it arrives in. Changes to unknown
    tables are skipped, and their count is logged as a warning.
    """

    def __init__(self, workspace: Workspace, sources: Sequence[SourceTable]):
        position = select_fields(MESSAGE, MESSAGE_POSITION)
        self.sources = {source.name: source for source in sources}
        self.replicas = {
            name: workspace.table(
                name, build_schema(source.schema, position), source.keys, position.names
            )
            for name, source in self.sources.items()
        }
        super().__init__(
            "replica", workspace.checkpoint("replication"), *self.replicas.values()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        row_schema = json_text.to_string_schema(
            build_schema(*(source.schema for source in self.sources.values()))
        )
        payload_schema = build_schema(
            op=TEXT,
            source=build_schema(table=TEXT),
            before=row_schema,
            after=row_schema,
        )
        message_json = json_text.decode_utf8(col("msg_value"))
        envelope = json_text.parse_object(
            message_json, build_schema(payload=payload_schema)
        )
        parsed_df = json_text.with_column_evaluated_once(stream, "envelope", envelope)
        parsed_df = parsed_df.select(*MESSAGE_POSITION, "envelope.payload.*").where(
            is_change()
        )
        row_image = when(is_delete(), col("before")).otherwise(col("after"))
        return parsed_df.select(
            *MESSAGE_POSITION, "op", "source.table", row_image.alias("row")
        )

    def process(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as changes_df:
            is_known = col("table").isin(*self.sources).eqNullSafe(True)
            if num_unknown := changes_df.where(~is_known).count():
                logger.warning(
                    "%s: %d changes belong to no replicated table",
                    batch.tag,
                    num_unknown,
                )
            merges = (
                partial(self._merge, name, changes_df, batch.tag)
                for name in self.sources
            )
            in_parallel(self.tables[0].spark, *merges)

    def read(self, name: str) -> DataFrame:
        """Read a replica with the schema of its source table."""
        return self.replicas[name].read().select(*self.sources[name].schema.names)

    def _merge(self, name: str, changes_df: DataFrame, tag: str) -> None:
        columns = [
            col("row")[field.name].try_cast(field.dataType).alias(field.name)
            for field in self.sources[name].schema
        ]
        table_df = changes_df.where(col("table") == name).select(
            *MESSAGE_POSITION, "op", *columns
        )
        apply_batch(
            self.replicas[name], table_df, MESSAGE_POSITION, f"{tag}-{name.lower()}"
        )
