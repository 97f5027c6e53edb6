"""Order history queries over the change log, and table reconciliation."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changeflow import orders
from changeflow.functions.times import instant
from changeflow.operators import audits, history, lifecycle, reconcile
from changeflow.operators.changes import (
    LOG_POSITION,
    apply_changes,
    compact_log,
    is_delete,
)
from changeflow.orders import CLEANSER
from changeflow.plans.bronze import DUMPED_AT
from changeflow.runtime.scratch import materialize
from changeflow.sources.datasets import read, read_stream
from changeflow.sources.workspace import Workspace
from changeflow.streaming.order_views import OrderHistory

WEEK_STARTS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (10, 17, 24))


def change_log_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the change log to the latest change per order, so replays process fewer rows.

    Deletes are retained because the replay target may still contain the order. Writes the
    compacted ``order_change_log`` and returns it with a ``replaced`` column counting the changes
    each row supersedes.
    """
    log = read(spark, data_dir, "order_change_log")
    compacted = materialize(compact_log(log, orders.KEYS, LOG_POSITION))
    Workspace.at(spark, output).publish(
        "order_change_log", compacted.select(*log.columns)
    )
    return compacted


def change_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving changes and operations that conflict with the order's state.

    With Bronze as the initial state, ``op_conflict`` flags a create of an existing order, or an
    update or delete of a missing one. ``late_ms`` is how far a change's capture time lags behind
    that of a preceding change in the log.
    """
    log = read(spark, data_dir, "order_change_log")
    bronze = read(spark, data_dir, "bronze_orders")
    return audits.find_sequence_anomalies(log, bronze, orders.KEYS)


def order_history_scd2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 order history, with a validity interval for each version.

    A version closes when the name, amount or status changes or the order is deleted, as recorded
    in ``closed_by``. The current version is open-ended. Writes and returns ``order_history``.
    """
    log = read(spark, data_dir, "order_change_log")
    versions = history.build_scd2_history(log, orders.KEYS, orders.VALUES)
    return Workspace.at(spark, output).publish("order_history", versions)


def stream_order_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain the SCD Type 2 order history from the change log stream.

    Produces the same rows as :func:`order_history_scd2`, but subsequent runs apply only new
    changes to the existing ``order_versions`` table.
    """
    job = OrderHistory(Workspace.at(spark, output))
    job.drain(read_stream(spark, data_dir, "order_change_log"))
    return job.report()


def orders_as_of(
    spark: SparkSession, data_dir: str, moments: tuple[datetime, ...] = WEEK_STARTS
) -> DataFrame:
    """Build point-in-time snapshots of the changed orders in a single pass over the log.

    Returns one row per ``as_of`` timestamp and order that existed at that time, based on the
    changes captured before it.
    """
    snapshots = history.get_snapshots_as_of(
        read(spark, data_dir, "order_change_log"), orders.KEYS, moments
    )
    return snapshots.select("as_of", "seq", *orders.COLUMNS)


def bronze_rollback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a compensating batch that rolls back the latest batch after a bad load.

    It restores each affected order to its previous values, or removes the order if it did not
    exist before. Writes ``undo_batch`` in change log format, ready to apply, and returns each
    order with its ``action``.
    """
    rollback = history.build_rollback_batch(
        read(spark, data_dir, "bronze_orders"),
        read(spark, data_dir, "order_change_log"),
        orders.KEYS,
        start_order=("updated_at", *orders.TIE_BREAKERS),
    )
    action = when(is_delete(), "remove").otherwise("restore").alias("action")
    return (
        Workspace.at(spark, output)
        .publish("undo_batch", rollback)
        .select(action, *orders.COLUMNS)
    )


def duplicate_orders(
    spark: SparkSession, data_dir: str, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders resubmitted under a new id, which key-based deduplication misses.

    An order is a duplicate if one with the same customer and amount was created at most ``max_gap``
    earlier. Returns each duplicate with the ``original_id`` of the first order in its sequence.
    """
    return lifecycle.find_resubmitted_orders(
        read(spark, data_dir, "order_change_log"), max_gap
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status.

    Returns one row per pair of consecutive allowed statuses, with the transition count and the
    mean and exact median time spent in the first status.
    """
    return lifecycle.status_transitions(read(spark, data_dir, "order_change_log"))


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status at the end of each day in the change log's date range.

    Each day has a row for every allowed status and for ``OTHER``, including the day-over-day
    change.
    """
    return lifecycle.compute_daily_status_counts(
        read(spark, data_dir, "order_change_log")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff Silver against a later source dump, to resynchronize when the CDC feed is lost.

    Returns a create, update or delete for each order that differs. Updates list their
    ``changed_columns``.
    """
    dump = CLEANSER.standardize(read(spark, data_dir, "source_orders"))
    return reconcile.diff_snapshots(
        read(spark, data_dir, "silver_orders"), dump, orders.KEYS
    )


def source_reconcile(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Reconcile the replica with the source at row level to detect data loss.

    Compares a source dump with Bronze plus the changes captured before ``dumped_at``. Returns
    orders that are missing on either side, are duplicated, or have mismatched values.
    """
    replica, dump = _load_replica_and_dump(spark, data_dir, dumped_at)
    return reconcile.find_replica_mismatches(replica, dump, orders.KEYS, orders.VALUES)


def replica_checksums(
    spark: SparkSession,
    data_dir: str,
    dumped_at: datetime = DUMPED_AT,
    ids_per_range: int = 100,
) -> DataFrame:
    """Compare checksums per id range to find where the replica differs from the source.

    This is much cheaper than :func:`source_reconcile` and identifies the ranges to re-snapshot.
    """
    replica, dump = _load_replica_and_dump(spark, data_dir, dumped_at)
    return reconcile.compare_range_checksums(
        replica, dump, "id", orders.VALUES, ids_per_range
    )


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver and the rejected table with Bronze, reporting a finding per order.

    A valid order is ``in_sync``, ``stale`` or ``missing`` in Silver. An invalid order is
    ``rejected``, or ``reject_unrecorded`` if it has no matching rejection record. An order found
    only in Silver is an ``orphan``.
    """
    return reconcile.reconcile_layers(
        orders.validate_latest_orders(read(spark, data_dir, "bronze_orders")),
        read(spark, data_dir, "silver_orders"),
        read(spark, data_dir, "rejected_orders"),
        CLEANSER,
    )


def _load_replica_and_dump(
    spark: SparkSession, data_dir: str, dumped_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the replica (Bronze plus changes before ``dumped_at``) and the source dump."""
    log = read(spark, data_dir, "order_change_log").where(
        col("captured_at") < instant(dumped_at)
    )
    replica = apply_changes(
        read(spark, data_dir, "bronze_orders"), log, orders.KEYS, LOG_POSITION
    )
    return replica, orders.cast_dump_to_raw(read(spark, data_dir, "source_orders"))
