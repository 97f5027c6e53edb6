"""Hot key detection and salted joins for skewed data.

Sorted rows are logically divided into equal-sized *slices*, a few per shuffle partition. A key is
*hot* if it spans a whole slice. Slice boundaries come from a sample, which affects only
partitioning and never the result.

Adaptive query execution (AQE) is not sufficient here. It does not split a skewed join followed by
an aggregation or window on the same keys, and it measures skew in compressed bytes, which
underestimates duplicate rows.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from changeflow.functions.nulls import all_not_null
from changeflow.runtime.settings import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS
from changeflow.runtime.sizes import Sized

SLICES_PER_PARTITION = 4
# Caps the sample at a few million values while keeping slices under 1 GB for a 100 TB input.
MAX_SLICES = 131_072
SAMPLES_PER_SLICE = 40
MAX_SALTS = 32_768

_SALT = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Null keys also get a hash."""
    return xxhash64(lit(0), *keys)


def get_slice_count(df: DataFrame) -> int:
    """Return the maximum number of slices, based on the shuffle partition count."""
    return min(
        SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(df.sparkSession), MAX_SLICES
    )


def sample_slice_boundaries(df: DataFrame, value: Column) -> DataFrame | None:
    """Return one row whose sorted ``ends`` array holds each slice's upper bound on ``value``.

    Samples about ``SAMPLES_PER_SLICE`` rows per slice, regardless of input size.
    Returns ``None`` if the input is too small to benefit from slicing.
    """
    min_slice_rows = MIN_SLICE_ROWS.of(df.sparkSession)
    row_count = df.count()
    if row_count < SLICES_PER_PARTITION * min_slice_rows:
        return None
    rows_per_slice = max(min_slice_rows, row_count / get_slice_count(df))
    values = df.select(value.alias("value"))
    sample = values.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=1)
    sorted_values = sort_array(collect_list("value"))
    bounds = F.filter(
        sorted_values, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    return sample.agg(bounds.alias("ends"))


def hot_key_predicate_from_boundaries(
    keys: Sequence[str], boundary_hashes: Sequence[int]
) -> Column | None:
    """Return a predicate for keys on multiple slice boundaries, or ``None`` if there are none."""
    hot_hashes = [
        hash_value
        for hash_value, count in Counter(boundary_hashes).items()
        if count > 1
    ]
    return key_hash(keys).isin(hot_hashes) if hot_hashes else None


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for the hot keys in ``df``, or ``None`` if there are none."""
    bounds = sample_slice_boundaries(df, key_hash(keys))
    return (
        None
        if bounds is None
        else hot_key_predicate_from_boundaries(keys, bounds.first().ends)
    )


def join_many_to_one(
    df: DataFrame,
    lookup: Sized,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key. ``how`` is ``inner`` or a left join type.

    If the measured size of ``lookup`` is small enough, it is broadcast to avoid shuffling ``df``.
    Otherwise hot keys are salted. They are detected by sampling ``df``; pass ``sized_by`` to
    sample that instead when ``df`` is expensive to compute.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.for_join(), list(keys), how)
    is_hot = build_hot_key_predicate(df if sized_by is None else sized_by, keys)
    return salted_join(df, lookup.rows, keys, how, is_hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join by salting hot keys in ``left`` and replicating their few matching ``right`` rows."""
    if is_hot is None:
        return left.join(right, list(keys), how)
    num_salts = min(get_slice_count(left), MAX_SALTS)
    # Salting by partition ID also distributes duplicates and is stable across task retries.
    salted = left.withColumn(
        _SALT, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    replicated = right.where(all_not_null(keys)).withColumn(_SALT, salt_values)
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)
