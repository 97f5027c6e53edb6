"""Materialized views of orders, updated incrementally from the change log.

Each micro-batch is combined with the stored state of only the orders it affects.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from changeflow import orders
from changeflow.functions.numbers import finite_or_null, zero_if_null, total
from changeflow.functions.times import elapsed, microseconds
from changeflow.operators.changes import (
    LOG_POSITION,
    is_upsert,
    filter_keyed_changes,
    get_net_changes,
)
from changeflow.operators.history import extend_scd2_history, build_scd2_history
from changeflow.operators.keyed import get_max_row_per_group
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.parallel import in_parallel
from changeflow.runtime.scratch import materialize, materialize_with_stats
from changeflow.runtime.sizes import Sized
from changeflow.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    ORDER_CHANGE,
    ORDER_VERSION,
    TEXT,
    TIME,
    select_fields,
    build_schema,
)
from changeflow.sources.workspace import Workspace
from changeflow.streaming.job import MicroBatch, MaterializedView

# Sum amounts as decimals so that retractions introduce no rounding error. The rare amounts that
# would overflow the decimal type are summed as doubles.
_EXACT_AMOUNT_TYPE = DecimalType(25, 12)
_TOTALS_SCHEMA = build_schema(
    order_count=LONG, exact_amount=DecimalType(38, 12), huge_amount=DOUBLE
)


class StatusTotals(MaterializedView):
    """Tracks order counts and amounts by status, retracting an order's old contribution on change.

    The change with the highest ``seq`` determines an order's state, regardless of arrival order.
    """

    # An order with a null id can never be updated, so it is keyed by the seq of its only change.
    _SUBJECT = ("number", "has_id")

    def __init__(self, workspace: Workspace):
        self.totals = workspace.table(
            "status_totals", build_schema(build_schema(status=TEXT), _TOTALS_SCHEMA)
        )
        # Each order's contribution to the totals. The status is null once the order is deleted.
        self.contributions = workspace.table(
            "status_contributions",
            build_schema(
                number=LONG, has_id=BOOLEAN, seq=LONG, status=TEXT, amount=DOUBLE
            ),
            self._SUBJECT,
            order=LOG_POSITION,
        )
        checkpoint = workspace.checkpoint("status_totals")
        super().__init__("totals", checkpoint, self.totals, self.contributions)

    def seed(self, raw_orders: DataFrame) -> None:
        """Initialize the totals from raw orders. Does nothing if the totals already exist."""
        if self.totals.exists():
            return
        seed_df = raw_orders.withColumn("seq", lit(None).cast("bigint"))
        self.contributions.overwrite(
            _select_contributions(seed_df, orders.status_group())
        )
        self.totals.overwrite(_compute_status_deltas(self.contributions.read(), sign=1))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", "seq", "op", "status", "amount")

    def process(self, batch: MicroBatch) -> None:
        net_changes = get_net_changes(batch.rows, orders.KEYS, LOG_POSITION)
        incoming_df = materialize(
            _select_contributions(net_changes, when(is_upsert(), orders.status_group()))
        )
        previous_df = self.contributions.lookup(incoming_df.select(*self._SUBJECT))
        latest_df = get_max_row_per_group(
            incoming_df.unionByName(previous_df), self._SUBJECT, LOG_POSITION
        )
        totals = (
            self.totals.read()
            .unionByName(_compute_status_deltas(latest_df, sign=1))
            .unionByName(_compute_status_deltas(previous_df, sign=-1))
            .groupBy("status")
            .agg(*(total(name).alias(name) for name in _TOTALS_SCHEMA.names))
        )
        self.totals.overwrite(totals.where(col("order_count") > 0), batch.tag)
        self.contributions.merge(incoming_df, batch.tag)

    def report(self) -> DataFrame:
        """Return the current order count and total amount per status."""
        amount = col("exact_amount").cast("double") + col("huge_amount")
        return self.totals.read().select(
            "status", "order_count", amount.alias("total_amount")
        )


class StuckOrders(MaterializedView):
    """Tracks open orders unchanged for longer than ``max_idle``, measured in the log's event time.

    The change with the highest ``seq`` determines an order's state, regardless of arrival order.
    """

    def __init__(self, workspace: Workspace, max_idle: timedelta = timedelta(hours=72)):
        # The status is null once an order is no longer open.
        state_schema = build_schema(
            id=LONG, last_seq=LONG, status=TEXT, last_changed_at=TIME
        )
        self.last_changes = workspace.table(
            "last_changes", state_schema, orders.KEYS, ["last_seq"]
        )
        self.stuck = workspace.table("stuck_orders", state_schema, orders.KEYS)
        self.clock = workspace.table("log_clock", build_schema(micros=LONG))
        # Idle start times of open orders. Appended in time order, so range scans read few files.
        self.waits = workspace.table(
            "order_waits", build_schema(id=LONG, since_micros=LONG)
        )
        checkpoint = workspace.checkpoint("stuck_orders")
        super().__init__(
            "stuck", checkpoint, self.last_changes, self.waits, self.stuck, self.clock
        )
        self.max_idle = max_idle

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "id", "seq", "op", trim("status").alias("status"), "captured_at"
        )

    def process(self, batch: MicroBatch) -> None:
        is_open = is_upsert() & col("status").isin(*orders.OPEN_STATUSES)
        changes = filter_keyed_changes(batch.rows, orders.KEYS)
        latest_changes = get_max_row_per_group(
            changes, orders.KEYS, LOG_POSITION
        ).select(
            "id",
            col("seq").alias("last_seq"),
            when(is_open, col("status")).alias("status"),
            col("captured_at").alias("last_changed_at"),
        )
        (batch_max_micros,), _ = in_parallel(
            self.clock.spark,
            batch.rows.agg(F.max(unix_micros("captured_at"))).first,
            partial(self.last_changes.merge, latest_changes, batch.tag),
        )
        if batch_max_micros is not None:
            changed_orders = self.last_changes.written(batch.tag)
            idle_since = unix_micros("last_changed_at").alias("since_micros")
            self.waits.append(
                changed_orders.where(isnotnull("status")).select("id", idle_since),
                batch.tag,
            )
            self._advance(changed_orders.select("id"), batch_max_micros, batch.tag)

    def report(self) -> DataFrame:
        """Return the currently stuck orders with their ``idle_hours``."""
        now = timestamp_micros(lit(self._clock()).cast("bigint"))
        idle_hours = elapsed(col("last_changed_at"), now, timedelta(hours=1))
        return self.stuck.read().withColumn("idle_hours", idle_hours)

    def _advance(self, order_ids: DataFrame, batch_max_micros: int, tag: str) -> None:
        """Advance event time and re-evaluate orders that changed or just exceeded ``max_idle``."""
        previous_micros = self._clock()
        now_micros = (
            batch_max_micros
            if previous_micros is None
            else max(previous_micros, batch_max_micros)
        )
        previously_stuck = self.stuck.lookup(order_ids)
        if previous_micros is not None and now_micros > previous_micros:
            idle_since = col("since_micros")
            max_idle_micros = microseconds(self.max_idle)
            timed_out = self.waits.read().where(
                idle_since.between(
                    previous_micros - max_idle_micros, now_micros - max_idle_micros
                )
            )
            order_ids = order_ids.union(timed_out.select("id"))
        candidates = self.last_changes.lookup(order_ids)
        no_longer_stuck = candidates.where(~self._is_stuck(now_micros)).join(
            previously_stuck, "id", "left_semi"
        )
        updates = candidates.where(self._is_stuck(now_micros)).unionByName(
            no_longer_stuck
        )
        self.stuck.merge(updates, tag, deleted=~self._is_stuck(now_micros))
        self.clock.overwrite(self.clock.row(now_micros), tag)

    def _clock(self) -> int | None:
        return self.clock.read().first()[0] if self.clock.exists() else None

    def _is_stuck(self, now_micros: int) -> Column:
        cutoff = timestamp_micros(lit(now_micros - microseconds(self.max_idle)))
        return isnotnull("status") & (col("last_changed_at") < cutoff)


class OrderHistory(MaterializedView):
    """Incrementally maintains SCD Type 2 history: each order version with its validity interval.

    Any change may arrive late or be redelivered. Changes are retained so that an order's history
    can be rebuilt when one arrives out of sequence.
    """

    def __init__(self, workspace: Workspace):
        self.versions = workspace.table(
            "order_versions", ORDER_VERSION, ["id", "version_no"]
        )
        change_schema = select_fields(
            ORDER_CHANGE, ["seq", "op", "id", "captured_at", *orders.VALUES]
        )
        self.changes = workspace.table("versioned_changes", change_schema)
        checkpoint = workspace.checkpoint("order_history")
        super().__init__("history", checkpoint, self.versions, self.changes)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_changes(stream, orders.KEYS).drop("batch_id", "updated_at")

    def process(self, batch: MicroBatch) -> None:
        existing_changes = self.changes.lookup(batch.rows.select("seq"))
        self.changes.append(
            batch.rows.distinct().join(existing_changes, "seq", "left_anti"), batch.tag
        )
        new_changes = self.changes.written(batch.tag)
        rebuild_ids = self._overtaken(new_changes)
        in_sequence_changes = join_many_to_one(
            new_changes, rebuild_ids, orders.KEYS, "left_anti"
        )
        existing_versions = self.versions.lookup(in_sequence_changes.select("id"))
        versions = extend_scd2_history(
            existing_versions, in_sequence_changes, orders.KEYS, orders.VALUES
        )
        if rebuild_ids.row_count:
            changes_to_replay = materialize(self.changes.lookup(rebuild_ids.rows))
            versions = versions.unionByName(
                build_scd2_history(changes_to_replay, orders.KEYS, orders.VALUES)
            )
        self.versions.merge(versions, batch.tag)

    def report(self) -> DataFrame:
        """Return all order versions."""
        return self.versions.read()

    def _overtaken(self, new_changes: DataFrame) -> Sized:
        """Return ids of orders whose new changes may be out of sequence. Old files are skipped."""
        min_seq = new_changes.agg(F.min("seq")).first()[0]
        later_changes = self.changes.read().where(col("seq") > lit(min_seq))
        candidate_ids = (
            later_changes.join(new_changes, "seq", "left_anti").select("id").distinct()
        )
        return materialize_with_stats(
            candidate_ids.join(new_changes.select("id").distinct(), "id")
        )


def _select_contributions(df: DataFrame, status: Column) -> DataFrame:
    return df.select(
        coalesce("id", "seq").alias("number"),
        isnotnull("id").alias("has_id"),
        "seq",
        status.alias("status"),
        zero_if_null(finite_or_null(col("amount"))).alias("amount"),
    )


def _compute_status_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Aggregate contributions into per-status deltas. A ``sign`` of -1 produces retractions."""
    amount = sign * col("amount")
    fits_decimal = F.abs(amount) < 10.0 ** (
        _EXACT_AMOUNT_TYPE.precision - _EXACT_AMOUNT_TYPE.scale
    )
    return (
        contributions.where(isnotnull("status"))
        .groupBy("status")
        .agg(
            (sign * count("*")).alias("order_count"),
            total(when(fits_decimal, amount).cast(_EXACT_AMOUNT_TYPE)).alias(
                "exact_amount"
            ),
            total(when(~fits_decimal, amount)).alias("huge_amount"),
        )
    )
