"""Load raw data into a Bronze current-state table, without trimming or validation."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from changeflow.functions.numbers import total
from changeflow.functions.times import instant
from changeflow.jobs.loads import load_once
from changeflow.operators.changes import (
    LOG_POSITION,
    MESSAGE_POSITION,
    iter_batch_stats,
    drop_non_change_events,
    is_change,
    is_delete,
    get_net_changes_with_counts,
)
from changeflow.operators.envelope import parse_changes
from changeflow.operators.keyed import upsert_with_action
from changeflow.runtime.scratch import materialize, short_lived
from changeflow.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchCounts:
    """Input row counts for a batch, including duplicates."""

    upserts: int
    deletes: int
    ignored: int


def apply_batch(
    bronze: Table, changes: DataFrame, order_by: Sequence[str], tag: str | None = None
) -> BatchCounts | None:
    """Apply a batch's upserts and deletes in one commit, scanning and shuffling the batch once.

    The first batch with upserts creates the table, and a batch without changes writes nothing.
    Return the batch's counts, or ``None`` if a batch with this tag was already applied.
    """
    label = tag or bronze.path
    if bronze.has_write(tag):
        logger.info("%s: applied before, skipped", label)
        return None
    # Unlike isEmpty, which starts a task for every partition, this stops at the first change.
    if changes.where(is_change()).select("op").first() is None:
        counts = BatchCounts(upserts=0, deletes=0, ignored=changes.count())
    else:
        observation = Observation()
        metrics = [total(field.name).alias(field.name) for field in fields(BatchCounts)]
        net_changes = get_net_changes_with_counts(
            changes, bronze.keys, order_by, bronze.schema.names
        )
        bronze.merge(
            drop_non_change_events(net_changes.observe(observation, *metrics)),
            tag,
            deleted=is_delete(),
        )
        counts = BatchCounts(**observation.get)
    logger.info(
        "%s: %d upserts, %d deletes, %d ignored",
        label,
        counts.upserts,
        counts.deletes,
        counts.ignored,
    )
    return counts


def load_messages(
    bronze: Table, messages: DataFrame, tag: str | None = None
) -> BatchCounts | None:
    """Parse CDC messages using the table's schema and apply them as one batch."""
    return apply_batch(
        bronze, parse_changes(messages, bronze.schema), MESSAGE_POSITION, tag
    )


def load_change_log(bronze: Table, change_log: DataFrame) -> None:
    """Load a change log incrementally, applying rows not loaded by earlier calls as one batch."""

    def load_batch(changes: DataFrame, tag: str) -> None:
        apply_batch(bronze, changes, LOG_POSITION, tag)

    load_once(bronze, "log", change_log, LOG_POSITION, load_batch)


def replay_batches(bronze: Table, batch_versions: Table, change_log: DataFrame) -> None:
    """Replay each new batch as a separate table version, timestamped from the change log.

    ``batch_versions`` tracks progress by recording each ``batch_id``, the resulting ``version``,
    and the running maximum of ``captured_at`` as ``committed_at``.
    """
    max_committed_at = F.max(unix_micros("committed_at"))
    last_batch_id, commit_micros = (
        batch_versions.read().agg(F.max("batch_id"), max_committed_at).first()
    )
    if last_batch_id is not None:
        change_log = change_log.where(col("batch_id") > last_batch_id)
    with short_lived():
        partitioned_log = materialize(change_log, partition_by=["batch_id"])
        for batch_id, _, captured_micros in iter_batch_stats(
            partitioned_log, F.max(unix_micros("captured_at"))
        ):
            commit_micros = (
                captured_micros
                if commit_micros is None
                else max(commit_micros, captured_micros)
            )
            backdated_table = replace(bronze, commit_ms=commit_micros // 1000)
            batch_df = partitioned_log.where(col("batch_id") == batch_id)
            apply_batch(
                backdated_table, batch_df, LOG_POSITION, f"log-batch-{batch_id}"
            )
            version = bronze.next_version() - 1
            batch_versions.append(
                batch_versions.row(
                    batch_id, version, timestamp_micros(lit(commit_micros))
                )
            )


def merge_dump(bronze: Table, snapshot_df: DataFrame) -> DataFrame:
    """Upsert a source snapshot without deletes. Return the resulting rows with their ``action``."""
    existing_df, tag = bronze.read(), uuid.uuid4().hex
    bronze.merge(snapshot_df, tag)
    return upsert_with_action(existing_df, bronze.written(tag), bronze.keys)


def rebuild_from_dump(
    bronze: Table,
    snapshot_df: DataFrame,
    change_log: DataFrame,
    snapshot_time: datetime,
) -> None:
    """Overwrite the table with a snapshot, then apply the changes captured since it was taken.

    An ``origin`` column (``dump`` or ``log``) is added for tables whose schema includes it.
    Rerunning with the same change log skips the steps already committed.
    """
    catch_up_df = change_log.where(col("captured_at") >= instant(snapshot_time))
    run_id = f"{int(snapshot_time.timestamp())}-to-{catch_up_df.agg(F.max('seq')).first()[0]}"
    bronze.overwrite(snapshot_df.withColumn("origin", lit("dump")), f"dump-{run_id}")
    apply_batch(
        bronze,
        catch_up_df.withColumn("origin", lit("log")),
        LOG_POSITION,
        f"catch-up-{run_id}",
    )
