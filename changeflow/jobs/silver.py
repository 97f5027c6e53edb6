"""Jobs that load and repair a Silver table and its companion table of rejected rows."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, isnull, lit, struct, when

from changeflow import orders
from changeflow.functions.nulls import all_not_null
from changeflow.functions.times import instant
from changeflow.operators.changes import LOG_POSITION, is_delete, filter_keyed_changes
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.quality import (
    Cleanser,
    rejected_rows,
    valid_rows,
    count_validation_results,
)
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.scratch import cached, materialize
from changeflow.sources.segments import Operation
from changeflow.sources.tables import Table

logger = logging.getLogger(__name__)


def load_rows(
    silver: Table, rejected: Table, validated_df: DataFrame, tag: str | None = None
) -> tuple[int, int]:
    """Upsert the valid rows (one per key), record the rejected rows and return both counts."""
    with cached(validated_df) as cached_df:
        return write_rows(silver, rejected, cached_df, tag)


def write_rows(
    silver: Table, rejected: Table, rows: DataFrame, tag: str | None = None
) -> tuple[int, int]:
    """Like :func:`load_rows`, for rows that are already cached or materialized."""
    write_rejected = rejected.merge if rejected.keys else rejected.append
    rejected_count, valid_count = in_parallel(
        silver.spark,
        partial(write_rejected, rejected_rows(rows).hint("rebalance"), tag),
        partial(silver.merge, valid_rows(rows), tag),
    )
    logger.info(
        "%s: %d valid, %d rejected", tag or silver.path, valid_count, rejected_count
    )
    return valid_count, rejected_count


def load_imported_orders(bronze: Table, silver: Table, rejected: Table) -> None:
    """Cleanse and load orders imported directly into Bronze, which are not in any change log."""
    if all(
        write.operation in (Operation.MERGE, Operation.DELETE)
        for write in bronze.segments()
    ):
        return
    validated_df = orders.validate_latest_orders(
        bronze.read().where(isnull("msg_offset"))
    )
    audit_columns = {"ingested_at": instant(datetime.now(UTC)), "batch_id": lit(None)}
    load_rows(
        silver, rejected, validated_df.withColumns(audit_columns), "imported-rows"
    )


def load_batches(
    silver: Table,
    rejected: Table,
    validated_changes: DataFrame,
    position_cols: Sequence[str],
    tag: str | None = None,
) -> list[Row]:
    """Apply deduplicated change batches in ``batch_id`` order and return per-batch counts.

    Rejected rows do not affect Silver, so a key's last valid upsert or delete is its final state.
    Any number of batches therefore needs the same two writes as a single batch. The writes do
    not share a transaction, but each is idempotent per ``tag``.
    """
    with cached(validated_changes) as changes:
        counts = sorted(count_validation_results(changes).collect())
        latest_df = get_max_row_per_group(
            valid_rows(changes), silver.keys, ["batch_id", *position_cols]
        )

        def write_rejected() -> None:
            if any(batch.rejected_rows for batch in counts):
                rejected.append(rejected_rows(changes).hint("rebalance"), tag)

        def write_silver() -> None:
            if any(batch.valid_rows for batch in counts):
                silver.merge(latest_df, tag, deleted=is_delete())
            elif counts and silver.exists():
                silver.delete(latest_df, tag)

        in_parallel(silver.spark, write_rejected, write_silver)
    for batch in counts:
        logger.info(
            "%s, batch_id %d: %d valid, %d rejected", tag or silver.path, *batch
        )
    return counts


def remove_deleted(silver: Table, change_log: DataFrame) -> int:
    """Remove keys whose latest change is a delete and return the number of rows removed."""
    keys = list(silver.keys)
    latest_df = get_max_row_per_group(
        filter_keyed_changes(change_log, keys), keys, LOG_POSITION
    )
    deleted_keys = (
        silver.read()
        .select(*keys)
        .join(latest_df.where(is_delete()), keys, "left_semi")
    )
    removed_count = silver.delete(deleted_keys)
    logger.info("%s: %d rows removed", silver.path, removed_count)
    return removed_count


def upsert_unless_stale(
    silver: Table,
    upserts: DataFrame,
    cleanser: Cleanser,
    position_cols: Sequence[str],
    ingested_at: Column,
) -> DataFrame:
    """Upsert the latest valid row for each key, unless Silver has a newer version.

    Returns Silver with an ``action`` column: ``inserted``, ``updated``, ``stale`` or ``kept``.
    """
    valid_df = valid_rows(cleanser.judge(cleanser.standardize(upserts)))
    latest_df = get_max_row_per_group(
        valid_df, silver.keys, [*cleanser.version, *position_cols]
    )
    version = struct(*cleanser.version)
    target_df = silver.read().select(*silver.keys, version.alias("_held"))
    action = (
        when(col("_held").isNull(), "inserted")
        .when(version >= col("_held"), "updated")
        .otherwise("stale")
    )
    staged_df = latest_df.join(target_df, list(silver.keys), "left").withColumn(
        "action", action
    )
    return _merge_decisions(silver, staged_df, ingested_at)


def reprocess_rejections(
    silver: Table,
    rejections: DataFrame,
    cleanser: Cleanser,
    repairs: dict[str, Column],
    tie_breakers: Sequence[str],
    ingested_at: Column,
) -> DataFrame:
    """Repair the latest rejected row for each key and upsert it if it is now valid.

    An existing Silver row is updated only if it is older. Returns Silver with an ``action``
    column: ``inserted``, ``updated`` or ``kept``. The rejections are not modified.
    """
    order_by = ["ingested_at", *cleanser.version, *tie_breakers]
    latest_df = get_max_row_per_group(
        rejections.where(all_not_null(silver.keys)), silver.keys, order_by
    )
    repaired_df = valid_rows(cleanser.judge(latest_df.withColumns(repairs)))
    target_df = silver.read().select(*silver.keys, struct("ingested_at").alias("_held"))
    action = when(col("_held").isNull(), "inserted").when(
        col("_held") < struct("ingested_at"), "updated"
    )
    staged_df = repaired_df.join(target_df, list(silver.keys), "left").withColumn(
        "action", action
    )
    return _merge_decisions(
        silver, staged_df.where(col("action").isNotNull()), ingested_at
    )


def _merge_decisions(
    silver: Table, staged_df: DataFrame, ingested_at: Column
) -> DataFrame:
    """Merge the rows marked for insert or update and return Silver with each row's ``action``."""
    timestamped_df = staged_df.withColumn("ingested_at", ingested_at)
    decisions = materialize(timestamped_df.select(*silver.schema.names, "action"))
    silver.merge(decisions.where(col("action").isin("inserted", "updated")))
    actions = decisions.select(*silver.keys, "action")
    return (
        silver.read()
        .join(actions, list(silver.keys), "left")
        .fillna("kept", ["action"])
    )
