"""Jobs that load and clean the webhook event tables."""

import logging
import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from changeflow.jobs.loads import load_new_files
from changeflow.operators.contacts import erase_deleted
from changeflow.operators.webhooks import (
    deduplicate_deliveries,
    build_silver_events,
    filter_new_events,
)
from changeflow.runtime.scratch import cached, materialize_with_stats
from changeflow.runtime.sizes import Sized
from changeflow.schemas import TEXT, WEBHOOK_DELIVERY, build_schema
from changeflow.sources.layers import WebhookTables
from changeflow.sources.tables import Table
from changeflow.sources.workspace import Workspace

logger = logging.getLogger(__name__)


class IncompleteErasure(RuntimeError):
    """Raised when values erased from the table remain in files written by another run."""


def load_silver(silver: Table, files: str, processed_at: Column) -> None:
    """Transform deliveries from a Parquet file or folder and append them to Silver, once per file.

    Files are identified by path, size and modification time, so a rewritten file is loaded again.
    """

    def append_batch(deliveries: DataFrame, tag: str) -> None:
        added_count = silver.append(build_silver_events(deliveries, processed_at), tag)
        logger.info("%s: %d events added", silver.path, added_count)

    load_new_files(silver, files, WEBHOOK_DELIVERY, append_batch)


def find_new_events(events: Table, deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each event that is not yet in the table.

    Only stored rows with a matching event ID are compared in full. ``deliveries`` should be cached.
    """
    delivered_ids = deliveries.select("event_id").where(isnotnull("event_id"))
    return filter_new_events(
        deduplicate_deliveries(deliveries), events.lookup(delivered_ids)
    )


def load_new_events(tables: WebhookTables, deliveries: DataFrame) -> DataFrame:
    """Append new events to the raw table and return them. A rerun adds no events."""
    events, tag = tables.raw, uuid.uuid4().hex
    with cached(apply_erasures(deliveries, tables.erasures)) as redacted_df:
        added_count = events.append(find_new_events(events, redacted_df), tag)
    logger.info("%s: %d events added", events.path, added_count)
    return events.written(tag)


def apply_erasures(deliveries: DataFrame, erasures: Table) -> DataFrame:
    """Redact deliveries as if they had arrived before all recorded erasures."""
    if not erasures.exists():
        return deliveries
    return erase_deleted(deliveries, materialize_with_stats(erasures.read())).drop(
        "erased"
    )


def erase_contacts(workspace: Workspace, deletions: DataFrame) -> Sized:
    """Rewrite the raw table without the values of deleted contacts, and return all deletions.

    Earlier versions still contain those values, so they are expired immediately. This library never
    removes files written by another run. Any that contain an erased value are listed in the
    ``unerased_files`` table, and :class:`IncompleteErasure` is raised until their owner removes them.
    """
    tables = WebhookTables.within(workspace)
    events = tables.raw
    tables.erasures.merge(deletions)
    erasures = materialize_with_stats(tables.erasures.read())
    events.overwrite(erase_deleted(events.read(), erasures))
    remaining_paths = events.expire(
        events.history()[0].written_at + timedelta(milliseconds=1)
    )

    unerased = workspace.table("unerased_files", build_schema(file_path=TEXT))
    if remaining_paths or unerased.exists():
        reader = workspace.spark.read.schema(events.schema).option(
            "recursiveFileLookup", True
        )
        values_df = reader.parquet(*remaining_paths).where(isnotnull("property_value"))
        with_path_df = values_df.withColumn("file_path", col("_metadata.file_path"))
        files = (
            erase_deleted(with_path_df, erasures)
            .where("erased")
            .select("file_path")
            .distinct()
        )
        if count := unerased.overwrite(files):
            raise IncompleteErasure(
                f"{count} files must still be removed; see {unerased.path}"
            )
    return erasures
