"""Skew-resistant ordered window functions.

A standard window sends all rows of a key to one task. A :class:`Timeline` splits hot keys into
slices of consecutive rows, evaluates the window within each slice, and combines the result with
one-row aggregates of the key's other slices. The result matches that of the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    struct,
    to_json,
    when,
)

from changeflow.functions.numbers import zero_if_null
from changeflow.functions.search import count_leading
from changeflow.operators.skew import (
    hot_key_predicate_from_boundaries,
    key_hash,
    sample_slice_boundaries,
)

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the preceding or following rows, excluding the current row."""

    value: Column
    # (value, window) -> window expression. Applied to both rows and per-slice aggregates.
    scan: Callable[[Column, WindowSpec], Column]
    # (value, position) -> aggregate of a whole slice.
    summarize: Callable[[Column, Column], Column]
    # (within-slice result, cross-slice result) -> final result.
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def previous(*columns: Column | str) -> WindowMeasure:
    """Build a measure for the previous row's ``columns`` as a struct; null for a key's first row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def following(*columns: Column | str) -> WindowMeasure:
    """Build a measure for the next row's ``columns`` as a struct; null for a key's last row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum over the preceding rows."""
    return WindowMeasure(
        value,
        lambda v, w: F.max(v).over(_preceding_rows(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column) -> WindowMeasure:
    """Build a measure for the minimum over the preceding rows."""
    return WindowMeasure(
        value,
        lambda v, w: F.min(v).over(_preceding_rows(w)),
        lambda v, _: F.min(v),
        least,
    )


def min_after(value: Column) -> WindowMeasure:
    """Build a measure for the minimum over the following rows."""
    return replace(min_before(value), backwards=True)


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum over the preceding rows; 0 if there are none."""
    return WindowMeasure(
        value,
        lambda v, w: zero_if_null(F.sum(v).over(_preceding_rows(w))),
        lambda v, _: F.sum(v),
        lambda within_slice, cross_slice: within_slice + zero_if_null(cross_slice),
    )


def sum_after(value: Column) -> WindowMeasure:
    """Build a measure for the sum over the following rows; 0 if there are none."""
    return replace(sum_before(value), backwards=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _is_hot: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline with hot keys split into slices. Empty ``keys`` gives a global window.

        ``order`` must be unique within a key. Hot keys are detected by sampling ``df``. If that is
        expensive to compute, pass ``sized_by``, a cheaper DataFrame with a similar key distribution.
        """
        boundaries = _Cuts.find(df if sized_by is None else sized_by, keys, order)
        return cls._cut(df, keys, order, boundaries)

    @classmethod
    def with_copies(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Like :meth:`of`, for input that may contain exact duplicates, such as a change log.

        Duplicates are adjacent after sorting, so a measure can detect them without the shuffle of
        a ``distinct``. The input is only deduplicated up front if a row has enough duplicates to
        cause skew, since identical rows cannot be split across slices. The result must therefore
        not depend on the number of duplicates.
        """
        boundaries = _Cuts.find(df, keys, order)
        return cls._cut(
            df.distinct() if boundaries and boundaries.has_flood else df,
            keys,
            order,
            boundaries,
        )

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: "_Cuts | None",
    ) -> "Timeline":
        if boundaries is None:
            return cls(df.withColumn(_SLICE, lit(0)), tuple(keys), tuple(order), None)
        return cls(
            boundaries.numbered(df), tuple(keys), tuple(order), boundaries.is_hot
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any added measure columns."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows. Subsequent measures are computed over the remaining rows only."""
        return replace(self, _rows=self._rows.where(condition))

    def measure(self, **measures: WindowMeasure) -> "Timeline":
        """Add one column per measure."""
        partition_cols = [*self.keys, _SLICE]
        windowed = self._rows.withColumns(
            {
                name: measure.scan(
                    measure.value, _window(partition_cols, self.order, measure)
                )
                for name, measure in measures.items()
            }
        )
        if self._is_hot is None:
            return replace(self, _rows=windowed)
        # Safe to broadcast: one row per hot-key slice, so always fewer than 2 * MAX_SLICES rows.
        cross_slice = broadcast(self._carried(measures))
        join_key = when(self._is_hot, struct(*partition_cols))
        joined = windowed.join(cross_slice, join_key == col("_of"), "left")
        combined_cols = {
            name: measure.combine(col(name), col("_carried")[name])
            for name, measure in measures.items()
        }
        return replace(
            self, _rows=joined.withColumns(combined_cols).drop("_of", "_carried")
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """For each slice of a hot key, compute the measures over the key's other slices."""
        position = struct(*self.order)
        slice_aggregates = (
            self._rows.where(self._is_hot)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    m.summarize(m.value, position).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        cross_slice_cols = [
            measure.scan(col(name), _window(self.keys, [_SLICE], measure)).alias(name)
            for name, measure in measures.items()
        ]
        return slice_aggregates.select(
            struct(*self.keys, _SLICE).alias("_of"),
            struct(*cross_slice_cols).alias("_carried"),
        )


@dataclass(frozen=True)
class _Cuts:
    """Hot-key slice boundaries. ``ends`` is a sorted array of ``count`` values of ``position``."""

    position: Column
    ends: Column
    count: int
    is_hot: Column
    has_flood: bool

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "_Cuts | None":
        """Sample ``df`` for slice boundaries. Return ``None`` if there are no hot keys."""
        position = struct(key_hash(keys).alias("_key"), *order)
        boundaries_df = sample_slice_boundaries(df, position)
        if boundaries_df is None:
            return None
        ends_json, key_hashes, distinct_count = boundaries_df.select(
            to_json("ends"), "ends._key", size(array_distinct("ends"))
        ).first()
        is_hot = hot_key_predicate_from_boundaries(keys, key_hashes)
        if is_hot is None:
            return None
        ends = from_json(lit(ends_json), boundaries_df.schema["ends"].dataType)
        return cls(
            position,
            ends,
            len(key_hashes),
            is_hot,
            has_flood=distinct_count < len(key_hashes),
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a slice index: the number of boundaries at or before the row for hot keys, else 0."""
        position = col("_position")
        slice_index = count_leading(
            self.ends, self.count, lambda boundary: boundary <= position
        )
        return (
            df.withColumn("_position", when(self.is_hot, self.position))
            .withColumn(_SLICE, when(position.isNull(), 0).otherwise(slice_index))
            .drop("_position")
        )


def _window(
    keys: Sequence[str], order: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    direction = desc if measure.backwards else asc
    return Window.partitionBy(*keys).orderBy(*map(direction, order))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
