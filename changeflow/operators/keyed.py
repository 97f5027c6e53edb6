"""Deduplicate, upsert and delete rows by key.

A row with a null in any key column never matches another row and is never treated as a duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, row_number, when

from changeflow.functions.nulls import all_not_null
from changeflow.operators.skew import (
    build_hot_key_predicate,
    join_many_to_one,
    salted_join,
)
from changeflow.runtime.sizes import Sized


def get_max_row_per_group(
    df: DataFrame, group_cols: Sequence[Column | str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per group by ``order_cols`` descending, with nulls last."""
    return _get_first_row_per_group(df, group_cols, [desc(name) for name in order_cols])


def get_min_row_per_group(
    df: DataFrame, group_cols: Sequence[Column | str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per group by ``order_cols`` ascending, with nulls last."""
    return _get_first_row_per_group(
        df, group_cols, [asc_nulls_last(name) for name in order_cols]
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, plus all rows with a null key."""
    has_key = all_not_null(keys)
    return get_max_row_per_group(df.where(has_key), keys, order_cols).unionByName(
        df.where(~has_key)
    )


def delete_keys(
    target: DataFrame, deleted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove target rows whose key is in ``deleted``. Keys in ``deleted`` must be unique."""
    remaining = salted_join(
        target,
        deleted.select(*keys),
        keys,
        "anti",
        build_hot_key_predicate(target, keys),
    )
    return remaining.select(*target.columns)


def with_key_exists_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    existing_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return df.join(existing_keys, list(keys), "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def upsert_with_action(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all matching rows, even with null values.

    Each output row has an ``action``: ``inserted``, ``updated`` or ``kept``. ``source`` should be
    materialized. If its keys can be broadcast, the target is neither sampled nor shuffled.
    """
    source_keys = Sized.of(source.select(*keys))
    matched_keys = join_many_to_one(
        target.select(*keys), source_keys, keys, "left_semi"
    )
    upserted = with_key_exists_flag(source, matched_keys, keys, "_matched").withColumn(
        "action", when(col("_matched"), "updated").otherwise("inserted")
    )
    unchanged = join_many_to_one(target, source_keys, keys, "left_anti").withColumn(
        "action", lit("kept")
    )
    return unchanged.unionByName(upserted.select(*unchanged.columns)).select(
        *target.columns, "action"
    )


def _get_first_row_per_group(
    df: DataFrame, group_cols: Sequence[Column | str], order_cols: Sequence[Column]
) -> DataFrame:
    # Spark applies this filter before and after the shuffle, so a hot key sends one row per task.
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")
