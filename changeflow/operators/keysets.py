"""Distinct counts and anti-joins that avoid shuffling full rows.

Integer keys are packed into bitmap *blocks*: each row covers 64 consecutive values, with one bit
set per value present. This is exact for any integers, and denser keys need fewer rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, expr, isnotnull, shiftright
from pyspark.sql.types import IntegralType

from changeflow.functions.nulls import all_not_null
from changeflow.functions.numbers import zero_if_null, total
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize_with_stats

_BLOCK, _BITS = "_block", "_bits"


def distinct_count(df: DataFrame, key_col: str) -> DataFrame:
    """Count the distinct non-null values of an integer column, as a single-value DataFrame."""
    return _build_key_bitmaps(df, key_col).agg(total(bit_count(_BITS)))


def anti_join_keys(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``excluded``. Keys may repeat, and null keys never match.

    ``df`` should be materialized. It is shuffled only if the matching keys, packed into bitmaps
    where possible, are measured to be too large to broadcast.
    """
    key_col = keys[0]
    if len(keys) == 1 and isinstance(df.schema[key_col].dataType, IntegralType):
        with_block = df.withColumn(_BLOCK, _block(key_col))
        with_bitmap = _join_with_prefilter(
            with_block, _build_key_bitmaps(excluded, key_col), [_BLOCK], "left"
        )
        remaining = with_bitmap.where(
            zero_if_null(_bit_mask(key_col).bitwiseAND(col(_BITS))) == 0
        )
    else:
        excluded_keys = excluded.select(*keys).where(all_not_null(keys)).distinct()
        remaining = _join_with_prefilter(df, excluded_keys, keys, "left_anti")
    return remaining.select(*df.columns)


def _join_with_prefilter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to ``lookup``, first dropping its unmatched rows if it is too large to broadcast.

    The semi-join prefilter shuffles only the key columns of ``df``.
    """
    sized_lookup = materialize_with_stats(lookup)
    if not sized_lookup.fits_broadcast:
        distinct_keys = df.select(*keys).distinct().hint("merge")
        sized_lookup = materialize_with_stats(
            sized_lookup.rows.join(distinct_keys, list(keys), "left_semi")
        )
    return join_many_to_one(df, sized_lookup, keys, how)


def _build_key_bitmaps(df: DataFrame, key_col: str) -> DataFrame:
    blocks = df.where(isnotnull(key_col)).groupBy(_block(key_col).alias(_BLOCK))
    return blocks.agg(bit_or(_bit_mask(key_col)).alias(_BITS))


def _block(key_col: str) -> Column:
    return shiftright(col(key_col).cast("bigint"), 6)


def _bit_mask(key_col: str) -> Column:
    return expr(f"shiftleft(1L, CAST(`{key_col}` & 63 AS INT))")
