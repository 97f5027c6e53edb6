"""Build SCD Type 2 history, point-in-time snapshots and rollback batches from a change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_add,
    when,
)

from changeflow.functions.numbers import zero_if_null
from changeflow.functions.times import instant
from changeflow.operators.changes import (
    DELETE,
    LOG_POSITION,
    UPDATE,
    is_delete,
    is_upsert,
    filter_keyed_changes,
    upserts,
)
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.skew import join_many_to_one
from changeflow.operators.timeline import Timeline, following, previous, sum_before
from changeflow.runtime.scratch import materialize, materialize_with_stats
from changeflow.runtime.sizes import Sized


def build_scd2_history(
    change_log: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version of each key, with its validity interval (SCD Type 2).

    An upsert that changes none of ``tracked_cols`` does not create a version. A delete closes the
    current version, and version numbering continues if the key is reinserted.
    """
    changes = filter_keyed_changes(change_log, keys).select(
        *keys, "seq", "op", "captured_at", *tracked_cols
    )
    state = when(is_upsert(), struct(*tracked_cols))
    state_changes = (
        Timeline.with_copies(changes, keys, LOG_POSITION)
        .measure(prior=previous(state.alias("state")))
        .where(~state.eqNullSafe(col("prior.state")))
        .measure(
            closer=following("seq", "captured_at", "op"),
            earlier_versions=sum_before(is_upsert().cast("bigint")),
        )
    )
    closing_op = col("closer.op")
    return state_changes.rows.where(is_upsert()).select(
        *keys,
        (col("earlier_versions") + 1).alias("version_no"),
        *tracked_cols,
        col("seq").alias("from_seq"),
        col("captured_at").alias("valid_from"),
        col("closer.seq").alias("to_seq"),
        col("closer.captured_at").alias("valid_to"),
        when(closing_op == DELETE, "delete")
        .when(closing_op.isNotNull(), "update")
        .alias("closed_by"),
    )


def extend_scd2_history(
    history: DataFrame,
    change_log: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions added by new changes, plus the open versions that they may close.

    Each key's open version is replayed as an upsert ahead of its new changes, so the work depends
    on the new changes rather than the length of the history. Each new change must be later than
    all changes already applied to the history for its key.
    """
    latest_versions = materialize(get_max_row_per_group(history, keys, ["version_no"]))
    is_open = isnull("closed_by")
    closed_count = col("version_no") - is_open.cast("int")
    version_offsets = Sized.of(
        latest_versions.select(*keys, closed_count.alias("_closed"))
    )
    replayed_upserts = latest_versions.where(is_open).select(
        *keys,
        col("from_seq").alias("seq"),
        lit(UPDATE).alias("op"),
        col("valid_from").alias("captured_at"),
        *tracked_cols,
    )
    versions = build_scd2_history(
        change_log.select(*replayed_upserts.columns).unionByName(replayed_upserts),
        keys,
        tracked_cols,
    )
    return (
        join_many_to_one(versions, version_offsets, keys, sized_by=change_log)
        .withColumn("version_no", col("version_no") + zero_if_null("_closed"))
        .select(*versions.columns)
    )


def get_snapshots_as_of(
    change_log: DataFrame, keys: Sequence[str], timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot per timestamp (``as_of``) from the changes captured strictly before it."""
    visible_changes = (
        filter_keyed_changes(change_log, keys)
        .where(col("captured_at") < instant(max(timestamps)))
        .withColumn("as_of", explode(array(*map(instant, timestamps))))
        .where(col("captured_at") < col("as_of"))
    )
    return upserts(
        get_max_row_per_group(visible_changes, [*keys, "as_of"], LOG_POSITION)
    )


def build_rollback_batch(
    start_snapshot: DataFrame,
    change_log: DataFrame,
    keys: Sequence[str],
    start_order: Sequence[str],
) -> DataFrame:
    """Build a batch that reverts the change log's last batch, with one change per affected key.

    ``start_snapshot`` is the table before any logged change. If it has duplicate keys, the row
    with the highest ``start_order`` is restored. The batch continues the log's ``batch_id`` and
    ``seq``, so it can be applied or appended like any other.
    """
    max_values = change_log.agg(F.max("batch_id"), F.max("seq")).first()
    last_batch, last_seq = (lit(value).cast("bigint") for value in max_values)
    changes = filter_keyed_changes(change_log, keys).select(
        "batch_id", "seq", "op", *start_snapshot.columns
    )
    affected_keys = materialize_with_stats(
        changes.where(col("batch_id") == last_batch).select(*keys).distinct()
    )
    prior_changes = changes.where(col("batch_id") < last_batch).unionByName(
        start_snapshot.withColumn("op", lit(UPDATE)), allowMissingColumns=True
    )
    prior_state = get_max_row_per_group(
        join_many_to_one(prior_changes, affected_keys, keys, "left_semi"),
        keys,
        ["batch_id", "seq", *start_order],
    )
    return affected_keys.rows.join(
        prior_state.where(~is_delete()), list(keys), "left"
    ).select(
        try_add(last_seq, monotonically_increasing_id() + 1).alias("seq"),
        try_add(last_batch, lit(1)).alias("batch_id"),
        when(is_upsert(), UPDATE).otherwise(DELETE).alias("op"),
        *start_snapshot.columns,
        current_timestamp().alias("captured_at"),
    )
