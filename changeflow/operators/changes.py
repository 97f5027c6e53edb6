"""Operators for change events, each consisting of an ``op`` and the affected row's columns.

Throughout, ``position`` names the columns that order a log. Rows with the same position are
duplicates of one change.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from changeflow.functions.nulls import all_not_null
from changeflow.operators.keyed import (
    delete_keys,
    get_max_row_per_group,
    with_key_exists_flag,
)

CREATE = "c"
UPDATE = "u"
SNAPSHOT_READ = "r"
DELETE = "d"
LOG_POSITION = ("seq",)
MESSAGE_POSITION = ("msg_offset", "msg_partition")

_BATCHES_PER_PAGE = 100_000


def has_op(*ops: str) -> Column:
    """Return whether the row's op exactly matches one of ``ops``, or null if the op is null."""
    return expr(f"op IN ({', '.join(map(repr, ops))})")


def is_upsert() -> Column:
    """Return whether the row is a create, update or snapshot read."""
    return has_op(CREATE, UPDATE, SNAPSHOT_READ)


def is_delete() -> Column:
    """Return whether the row is a delete."""
    return has_op(DELETE)


def is_change() -> Column:
    """Return whether the row is an upsert or a delete."""
    return has_op(CREATE, UPDATE, SNAPSHOT_READ, DELETE)


def is_applicable(keys: Sequence[str]) -> Column:
    """Return whether the row can modify a table: any upsert, or a delete with a non-null key."""
    return is_upsert() | (is_delete() & all_not_null(keys))


def drop_non_change_events(changes: DataFrame) -> DataFrame:
    """Drop rows with a null op: tombstones and malformed messages."""
    return changes.where(col("op").isNotNull())


def upserts(changes: DataFrame) -> DataFrame:
    """Return the upsert rows without the ``op`` column."""
    return changes.where(is_upsert()).drop("op")


def get_deleted_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key of every delete."""
    return changes.where(is_delete()).select(*keys)


def filter_applicable_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that can modify a table."""
    return changes.where(is_applicable(keys))


def filter_keyed_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes whose key columns are all non-null."""
    return changes.where(is_change() & all_not_null(keys))


def dedup_key_columns(keys: Sequence[str], position: Sequence[str]) -> list[Column]:
    """Return the deduplication key: the key columns, plus the position if any of them is null.

    Grouping on this keeps distinct null-key changes separate, removes their duplicates and spreads
    them over all tasks to avoid skew.
    """
    return [
        *map(col, keys),
        *(when(~all_not_null(keys), col(name)) for name in position),
    ]


def get_net_changes(
    changes: DataFrame,
    keys: Sequence[str],
    position: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest change within each ``per`` group, and each null-key upsert once."""
    return get_max_row_per_group(
        filter_applicable_changes(changes, keys),
        [*per, *dedup_key_columns(keys, position)],
        position,
    )


def get_net_changes_with_counts(
    changes: DataFrame,
    keys: Sequence[str],
    position: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the ``op`` and ``columns`` of each net change, with the op counts of its source rows.

    Rows that cannot be applied are counted in one extra row with a null op. Summing the counts
    while the changes are written avoids a second pass, and stays exact when tasks are retried.
    """
    applicable = is_applicable(keys)
    latest = max_by(when(applicable, struct("op", *columns)), struct(*position))
    counts = _op_count_exprs()
    return (
        changes.groupBy(
            *(
                when(applicable, key_col)
                for key_col in dedup_key_columns(keys, position)
            )
        )
        .agg(
            latest.alias("last"), *(count.alias(name) for name, count in counts.items())
        )
        .select("last.*", *counts)
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Merge the changes into the target. A key's latest change replaces or deletes all its rows."""
    net_changes = get_net_changes(changes, keys, position)
    return delete_keys(target, net_changes, keys).unionByName(
        upserts(net_changes).select(*target.columns)
    )


def compact_log(
    changes: DataFrame, keys: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Return the net changes, with the number of earlier changes that each one ``replaced``."""
    sort_columns = [
        *position,
        *(name for name in changes.columns if name not in position),
    ]
    return (
        filter_applicable_changes(changes, keys)
        .distinct()
        .groupBy(*dedup_key_columns(keys, position))
        .agg(
            F.max(struct(*sort_columns)).alias("last"),
            (F.count("*") - 1).alias("replaced"),
        )
        .select(
            *(col("last")[name].alias(name) for name in changes.columns), "replaced"
        )
    )


def count_ops(changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count rows by operation type, without deduplicating."""
    return changes.groupBy(*per).agg(
        *(count.alias(name) for name, count in _op_count_exprs().items())
    )


def iter_batch_stats(df: DataFrame, *agg_exprs: Column) -> Iterator[Row]:
    """Yield each batch's row count and aggregates by ascending ``batch_id``, fetched in pages."""
    batch_stats = pending = df.groupBy("batch_id").agg(F.count("*"), *agg_exprs)
    while True:
        page = pending.orderBy("batch_id").take(_BATCHES_PER_PAGE)
        yield from page
        if len(page) < _BATCHES_PER_PAGE:
            return
        pending = batch_stats.where(col("batch_id") > page[-1].batch_id)


def with_change_type(
    net_changes: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each net change by its effect when the batches are applied to the target in order.

    ``change_type`` is ``insert``, ``update`` or ``delete``, and null for the delete of a key that
    does not exist. A key has one row per ``batch_id``, however often it changed.
    """
    has_key = all_not_null(keys)
    key_window = Window.partitionBy(*keys).orderBy("batch_id")
    key_exists = coalesce(lag(is_upsert()).over(key_window), col("_in_target"))
    change_type = when(
        col("_held"), when(is_delete(), "delete").otherwise("update")
    ).when(is_upsert(), "insert")
    keyed = (
        with_key_exists_flag(net_changes.where(has_key), target, keys, "_in_target")
        .withColumn("_held", key_exists)
        .select(*net_changes.columns, change_type.alias("change_type"))
    )
    return keyed.unionByName(
        net_changes.where(~has_key).withColumn("change_type", lit("insert"))
    )


def merge_metrics(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Count the keys that each batch inserts, updates and deletes, and the total keys after it."""
    net_changes = get_max_row_per_group(
        filter_keyed_changes(changes, keys), ["batch_id", *keys], position
    )
    classified = with_change_type(net_changes, target, keys).select(
        "batch_id", "op", "change_type"
    )
    change_type = col("change_type")
    batch_metrics = (
        classified.unionByName(changes.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count("op").alias("source_keys"),
            count_if(change_type == "insert").alias("inserted"),
            count_if(change_type == "update").alias("updated"),
            count_if(change_type == "delete").alias("deleted"),
            count_if(is_delete() & change_type.isNull()).alias("unmatched_deletes"),
        )
    )
    initial_key_count = target.agg(count_distinct(*keys)).scalar()
    # This unpartitioned window runs over the aggregated report, which has only one row per batch.
    cumulative_delta = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy("batch_id")
    )
    return batch_metrics.withColumn("keys_after", initial_key_count + cumulative_delta)


def _op_count_exprs() -> dict[str, Column]:
    return {
        "upserts": count_if(is_upsert()),
        "snapshot_reads": count_if(has_op(SNAPSHOT_READ)),
        "deletes": count_if(is_delete()),
        "ignored": F.count("*") - count_if(is_change()),
    }
