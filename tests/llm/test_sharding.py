"""Tests for bin packing against a sequential reference, and for shard assignment invariants."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from changeflow.llm.sharding import assign_shards, write_shards
from changeflow.llm.sharding.packing import (
    best_fit_decreasing,
    compute_balanced_capacity,
)
from changeflow.runtime.settings import SHUFFLE_PARTITIONS, overridden
from tests.llm.support import Writer, documents
from tests.support import make_df, collect_sorted_rows

SIZES_STRATEGY = st.lists(st.integers(1, 30), max_size=80)


def pack_sequentially(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def run_bin_packing(sizes: list[int], *limits) -> list[list[int]]:
    bins, remaining = defaultdict(list), sorted(sizes)
    for bin_id, count in best_fit_decreasing(list(Counter(sizes).items()), *limits):
        bins[bin_id] += [remaining.pop() for _ in range(count)]
    assert not remaining
    return [bins[bin_id] for bin_id in range(len(bins))]


def get_shard_sizes(shards_df) -> list[int]:
    return [
        total
        for _, total in collect_sorted_rows(shards_df.groupBy("shard").sum("size"))
    ]


@given(SIZES_STRATEGY, st.integers(1, 60))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    assert run_bin_packing(sizes, capacity) == pack_sequentially(sizes, capacity)


@given(SIZES_STRATEGY.filter(len), st.integers(1, 9))
def test_balanced_bins_differ_by_at_most_largest_item(sizes, num_bins):
    capacity = compute_balanced_capacity(list(Counter(sizes).items()), num_bins)
    totals = list(map(sum, run_bin_packing(sizes, capacity, num_bins)))
    assert len(totals) == min(num_bins, len(sizes))
    assert max(totals) - min(totals) <= max(sizes)


def test_shard_assignment_matches_sequential_packing_of_groups(spark, small_slices):
    rng = Writer().random
    rows = [(n, rng.randrange(120), rng.randint(1, 40)) for n in range(300)]
    items_df = make_df(spark, "doc_id bigint, site int, cost int", rows)
    shards_df = assign_shards(
        items_df, 400, group="site", size=items_df.cost, carry={"site": items_df.site}
    )
    site_sizes_by_shard = defaultdict(Counter)
    for shard, site, size in collect_sorted_rows(shards_df, "shard", "site", "size"):
        site_sizes_by_shard[shard][site] += size
    site_totals = Counter()
    for _, site, cost in rows:
        site_totals[site] += cost
    actual = [
        sorted(site_sizes_by_shard[shard].values(), reverse=True)
        for shard in range(len(site_sizes_by_shard))
    ]
    assert actual == pack_sequentially(list(site_totals.values()), 400)


def test_large_sizes_never_exceed_capacity(spark):
    items_df = spark.range(200).selectExpr(
        "id AS doc_id", "3000000000 + id * 7919 AS cost"
    )
    shards_df = assign_shards(
        items_df, 12_003_000_000, group="doc_id", size=col("cost")
    )
    assert max(get_shard_sizes(shards_df)) <= 12_003_000_000


def test_shards_are_balanced_and_slots_are_contiguous(spark):
    generator = Writer()
    texts = [generator.sentence(generator.random.randint(1, 60)) for _ in range(400)]
    corpus = documents(
        spark, [*texts, *texts[:50], None, "", (7, texts[7]), (None, "no id")]
    )
    shards_df = assign_shards(corpus, shard_count=7)
    assert (
        len(get_shard_sizes(shards_df)) == 7
        and max(get_shard_sizes(shards_df)) - min(get_shard_sizes(shards_df)) < 100
    )
    counts = collect_sorted_rows(shards_df.groupBy("shard").count())
    assert collect_sorted_rows(shards_df, "shard", "slot") == [
        (s, n) for s, count in counts for n in range(count)
    ]
    assert shards_df.count() == 454
    with overridden(spark, {SHUFFLE_PARTITIONS.key: "23"}):
        rerun_df = assign_shards(corpus.repartition(3), shard_count=7)
    assert rerun_df.exceptAll(shards_df).count() == 0


def test_oversized_group_gets_dedicated_shard(spark):
    corpus = documents(spark, ["copy"] * 300 + [f"{n:04}" for n in range(400)])
    assert get_shard_sizes(assign_shards(corpus, shard_count=5)) == [
        6000,
        2000,
        2000,
        2000,
        2000,
    ]


def test_shards_are_written_in_slot_order(spark, tmp_path):
    corpus = documents(spark, [f"text {n}" for n in range(40)])
    shards_df = assign_shards(corpus, shard_count=2)
    write_shards(corpus, shards_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(
        written_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(shards_df, "doc_id", "shard", "slot")
    slots = [row.slot for row in written_df.where("shard = 1").collect()]
    assert slots == sorted(slots)


@pytest.mark.parametrize(
    "limits", [{}, {"capacity": 5, "shard_count": 2}, {"shard_count": 0}]
)
def test_requires_exactly_one_of_capacity_or_shard_count(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []), **limits)
