"""Assign documents to shards without splitting groups.

Spark computes a histogram of group sizes. Bin packing that histogram maps ranges of groups, in
descending size order, to shards. Spark then ranks the groups and looks up each one's shard. No text
is shuffled, and no groups or documents are collected to the driver.
"""

from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from changeflow.llm.common.ordering import (
    count_below,
    bigint_array_literal,
    number_rows,
)
from changeflow.llm.sharding.packing import (
    Histogram,
    best_fit_decreasing,
    compute_balanced_capacity,
)
from changeflow.operators.skew import join_many_to_one
from changeflow.runtime.scratch import materialize, materialize_with_stats

ROW_OVERHEAD_BYTES = 16
# Group sizes are rounded up to this many significant bits, adding at most 0.05%. This keeps the
# histogram under 110,000 entries for any input.
SIZE_BITS = 12


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    capacity: int | None = None,
    shard_count: int | None = None,
    group: Column | str = "text",
    size: Column | None = None,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard`` and ``slot``, then the ``carry`` columns.

    Pass ``capacity`` to pack into few shards of at most that size, or ``shard_count`` for that many
    shards of roughly equal size. Rows with the same ``group``, including null, share a shard; an
    oversized group gets its own over-capacity shard. If there are fewer groups than shards, the
    trailing shards are empty. Slots are consecutive from 0 and ordered by a hash of the id and
    size. Duplicate rows and rows with a null id each get their own slot. A null or negative
    ``size`` is treated as zero.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("give either a positive capacity or a positive shard_count")
    alias_to_name = {f"_carried_{i}": name for i, name in enumerate(carry or {})}
    rows = materialize(
        documents.select(
            "doc_id",
            greatest(document_size() if size is None else size, lit(0)).alias("size"),
            # A hash collision only causes two groups to share a shard.
            xxhash64(group).alias("group"),
            *(carry[name].alias(alias) for alias, name in alias_to_name.items()),
        )
    )
    groups = materialize(
        rows.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    range_ends, shard_ids = _assign_shard_ranges(histogram, capacity, shard_count)

    shard = get(
        bigint_array_literal(shard_ids), count_below(range_ends, col("rank") + 1)
    ).cast("int")
    group_shards = materialize_with_stats(
        _rank_by_size(groups, histogram).select("group", shard.alias("shard"))
    )
    assigned = join_many_to_one(rows, group_shards, ["group"], "inner").drop("group")
    assigned = materialize(assigned).withColumn("draw", xxhash64("doc_id", "size"))
    return number_rows(assigned, "shard", "draw", "slot").select(
        "doc_id",
        "size",
        "shard",
        "slot",
        *(col(alias).alias(alias_to_name[alias]) for alias in alias_to_name),
    )


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned as ``shard=<n>`` and sorted by ``slot``.

    Ids must be unique. A large shard is written by multiple tasks, to files whose names sort in
    slot order. Existing ``shard`` and ``slot`` columns in ``documents`` are replaced.
    """
    shard_slots = assignment.select("doc_id", "shard", "slot")
    rows = documents.drop("shard", "slot").join(shard_slots, "doc_id")
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _round_up_size(size: Column) -> Column:
    size = size.cast("bigint")
    step = F.pow(2, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("bigint")
    return size + pmod(-size, step)


def _assign_shard_ranges(
    histogram: Histogram, capacity: int | None, shard_count: int | None
) -> tuple[list[int], list[int]]:
    """Return the exclusive end rank and the assigned shard for each range of groups."""
    capacity = capacity or compute_balanced_capacity(histogram, shard_count)
    placements = best_fit_decreasing(histogram, capacity, shard_count)
    ranges = [
        (shard, sum(placement.count for placement in run))
        for shard, run in groupby(placements, key=lambda placement: placement.bin)
    ]
    return list(accumulate(count for _, count in ranges)), [
        shard for shard, _ in ranges
    ]


def _rank_by_size(groups: DataFrame, histogram: Histogram) -> DataFrame:
    """Add a zero-based ``rank`` to each group, in descending size order."""
    numbered = number_rows(groups, "size", "group", "among_equals")
    size_index = count_below([-size for size, _ in histogram], -col("size"))
    rank_offsets = bigint_array_literal(
        [0, *accumulate(count for _, count in histogram)]
    )
    return numbered.withColumn(
        "rank", get(rank_offsets, size_index) + col("among_equals")
    )
