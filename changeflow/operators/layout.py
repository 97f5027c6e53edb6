"""File layout: clustering, Z-ordering, size-based repartitioning and file statistics."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    getbit,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from changeflow.functions.numbers import finite_or_null, zero_if_null, total
from changeflow.functions.search import count_leading
from changeflow.runtime.scratch import materialize, materialize_with_stats

# Z-order resolution: the target number of distinct Z-values per file.
_CELLS_PER_FILE = 64
_SAMPLES_PER_FILE = 200
_MAX_SAMPLES = 4_000_000


def cluster(
    rows: DataFrame, column: str, files: int, split_hot_values: bool = False
) -> DataFrame:
    """Range-partition and sort rows by ``column`` into at most ``files`` partitions.

    Rows with the same value go to the same partition. With ``split_hot_values``, a value too
    frequent for one partition is split across several consecutive, dedicated partitions.
    """
    if not split_hot_values or files < 2:
        return rows.repartitionByRange(files, column).sortWithinPartitions(column)
    # Wrap the value in a struct to make comparisons null-safe.
    value = struct(column)
    bounds = materialize(_estimate_quantiles(rows, value, files)).scalar()
    with_bounds = rows.withColumn("_bounds", bounds)
    base_id = count_leading(col("_bounds"), files, lambda bound: bound < value)
    num_splits = (
        count_leading(col("_bounds"), files, lambda bound: bound <= value) - base_id - 1
    )
    offset = when(num_splits > 0, 1 + spark_partition_id() % num_splits).otherwise(0)
    assigned = with_bounds.select(*rows.columns, (base_id + offset).alias("_file"))
    return (
        assigned.repartitionById(files, "_file")
        .sortWithinPartitions(column)
        .drop("_file")
    )


def _estimate_quantiles(rows: DataFrame, value: Column, num_buckets: int) -> DataFrame:
    """Return one row with an array of ``num_buckets - 1`` quantiles from a bounded sample."""
    sample_size = min(_SAMPLES_PER_FILE * num_buckets, _MAX_SAMPLES)
    sample = rows.select(value.alias("value")).sample(
        min(1.0, sample_size / (1 + rows.count())), seed=1
    )
    sorted_sample = sample.agg(sort_array(collect_list("value")).alias("drawn"))

    def get_upper_bound(bucket: Column) -> Column:
        return get("drawn", (bucket / num_buckets * size("drawn")).cast("int"))

    bounds = transform(sequence(lit(1), lit(num_buckets - 1)), get_upper_bound)
    return sorted_sample.select(bounds.alias("ends"))


def z_order(rows: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Z-order rows by ``columns`` into at most ``files`` partitions.

    Each numeric or timestamp column is bucketed by approximate quantiles, so skewed and uniform
    columns have equal weight. Rows are then sorted by the interleaved bits of their bucket
    ranks.
    """
    bits = math.ceil(math.log2(files * _CELLS_PER_FILE) / len(columns))
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    values = {
        f"{rank}_of": finite_or_null(col(c).cast("double"))
        for rank, c in zip(rank_cols, columns)
    }
    numeric_df = rows.withColumns(values)
    probabilities = [step / 2**bits for step in range(1, 2**bits)]
    quantiles = numeric_df.approxQuantile(
        list(values), probabilities, 1 / 2 ** (bits + 2)
    )
    splits = [
        [-math.inf, *sorted(set(bounds or [0.0])), math.inf] for bounds in quantiles
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(values), outputCols=rank_cols
    )
    # Low-cardinality columns have few buckets, so scale their ranks to the full bit range.
    scaled_ranks = [
        floor(col(r) * 2**bits / (len(s) - 1)) for r, s in zip(rank_cols, splits)
    ]
    z_value = sum(
        shiftleft(
            getbit(zero_if_null(rank), lit(bit)).cast("bigint"),
            bit * len(rank_cols) + index,
        )
        for index, rank in enumerate(scaled_ranks)
        for bit in range(bits)
    )
    with_z_value = bucketizer.transform(numeric_df).select(
        *rows.columns, z_value.alias("_place")
    )
    return cluster(with_z_value, "_place", files, split_hot_values=True).drop("_place")


def repartition_by_size(
    rows: DataFrame, files: DataFrame, partition_by: Sequence[str], target_bytes: int
) -> DataFrame:
    """Split each table partition into tasks of about ``target_bytes``, capped at its file count.

    ``rows`` must be read directly from the files that ``files`` lists with their ``size_bytes``.
    """
    partition = struct(*partition_by)
    num_files = least(ceil(F.sum("size_bytes") / target_bytes), count("*"))
    file_counts = materialize_with_stats(
        files.groupBy(partition.alias("_partition")).agg(num_files.alias("_files"))
    )
    num_tasks = file_counts.rows.agg(total("_files")).first()[0]
    # Hashing the file path and row index distributes duplicates and is stable across task retries.
    hashed = rows.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    joined = hashed.join(file_counts.for_join(), partition == col("_partition"))
    task_id = pmod(F.hash("_partition") + pmod("_place", "_files"), lit(num_tasks))
    return joined.repartitionById(num_tasks, task_id.cast("int")).select(*rows.columns)


def compute_file_statistics(
    rows: DataFrame, columns: Sequence[str], per: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Compute the row count and each column's min, max and null count per file or file group."""
    aggregations = [
        stat.alias(f"{prefix}_{name}")
        for name in columns
        for prefix, stat in (
            ("min", F.min(name)),
            ("max", F.max(name)),
            ("nulls", count_if(isnull(name))),
        )
    ]
    return rows.groupBy(*per).agg(count("*").alias("num_records"), *aggregations)
