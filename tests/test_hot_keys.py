"""Tests that skew-aware operators return the same results as their standard equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from changeflow.operators import skew, timeline
from changeflow.operators.components import connected_components
from changeflow.operators.keyed import delete_keys
from changeflow.operators.medians import median_by
from changeflow.operators.timeline import Timeline
from changeflow.runtime.scratch import materialize_with_stats
from changeflow.runtime.settings import MAX_BROADCAST_BYTES, overridden
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("small_slices")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, 10 + row_id % 500)
    return spark.range(ROW_COUNT, numPartitions=8).select(
        key.alias("key"),
        when(row_id % 50 != 0, pmod(F.hash(row_id), lit(900)).cast("string")).alias(
            "major"
        ),
        row_id.alias("minor"),
        when(row_id % 4 != 0, F.hash(row_id, row_id) % 1000).alias("value"),
    )


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins so partition sizes reveal skew on small data."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf | {"spark.sql.shuffle.partitions": "32"}):
        yield


def largest_task_share(df) -> float:
    tagged_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("row")
    )
    partition_ids = [partition_id for partition_id, _ in collect_sorted_rows(tagged_df)]
    return partition_ids.count(statistics.mode(partition_ids)) / len(partition_ids)


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_timeline_matches_standard_window_functions(skewed, keys):
    value = col("value")
    result = Timeline.of(skewed, keys, ["major", "minor"]).measure(
        previous=timeline.previous("value"),
        following=timeline.following("value"),
        max_before=timeline.max_before(value),
        min_before=timeline.min_before(value),
        min_after=timeline.min_after(value),
        sum_before=timeline.sum_before(value),
        sum_after=timeline.sum_after(value),
    )
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("major"), desc("minor"))
    expected_df = skewed.select(
        "*",
        lag(struct(value)).over(window).alias("previous"),
        lead(struct(value)).over(window).alias("following"),
        F.max(value).over(preceding_window).alias("max_before"),
        F.min(value).over(preceding_window).alias("min_before"),
        F.min(value).over(following_window).alias("min_after"),
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("sum_before"),
        coalesce(F.sum(value).over(following_window), lit(0)).alias("sum_after"),
    )
    assert_same_rows(result.rows, expected_df)


def test_timeline_carries_values_across_slices_emptied_by_filter(skewed):
    sparse_timeline = Timeline.of(skewed, ["key"], ["minor"]).where(
        col("minor") % 1800 == 0
    )
    actual_df = sparse_timeline.measure(prior=timeline.previous("minor")).rows.select(
        "minor", "prior"
    )
    expected = [
        (0, None),
        *((minor + 1800, {"minor": minor}) for minor in (0, 1800, 3600)),
    ]
    assert collect_sorted_rows(actual_df) == expected


def test_timeline_distributes_hot_key_across_partitions(skewed, plain_shuffles):
    result = Timeline.of(skewed, ["key"], ["minor"]).measure(
        prior=timeline.previous("value")
    )
    assert largest_task_share(result.rows) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    counts_df = skewed.groupBy("key").count().where(~(col("key") % 2).eqNullSafe(0))
    salted_df = skew.join_many_to_one(
        skewed, materialize_with_stats(counts_df), ["key"], how
    )
    assert_same_rows(salted_df, skewed.join(counts_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    skewed, plain_shuffles
):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 0.33
    assert (
        largest_task_share(
            skew.join_many_to_one(skewed, materialize_with_stats(counts_df), ["key"])
        )
        < 0.15
    )


def test_join_broadcasts_only_within_size_limit(spark, skewed, plain_shuffles):
    counts = materialize_with_stats(skewed.groupBy("key").count())
    for limit, is_broadcast in (
        (counts.size_bytes, True),
        (counts.size_bytes - 1, False),
    ):
        with overridden(spark, {MAX_BROADCAST_BYTES.key: str(limit)}):
            plan = get_executed_plan(skew.join_many_to_one(skewed, counts, ["key"]))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_heavily_duplicated_rows_are_deduplicated_before_windowing(
    spark, plain_shuffles
):
    seq = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    df = spark.range(ROW_COUNT, numPartitions=8).select(
        (seq % 2).alias("key"), seq.alias("seq")
    )
    result = Timeline.with_copies(df, ["key"], ["seq"]).measure(
        prior=timeline.previous("seq")
    )
    assert collect_sorted_rows(result.rows, "seq") == collect_sorted_rows(
        df.distinct(), "seq"
    )
    assert largest_task_share(result.rows) < 0.15


@pytest.mark.parametrize("order", [[], ["minor"]], ids=["last written", "ordered"])
def test_merge_distributes_hot_and_null_keys_across_partitions(
    skewed, workspace, plain_shuffles, order
):
    table = workspace.table("merged", skewed.schema, ["key"], order)
    table.create(skewed)
    update_df = materialize_with_stats(table.row(12, "new", ROW_COUNT, 0)).rows
    table.merge(update_df)
    unchanged_df = skewed.where(~col("key").eqNullSafe(12))
    assert_same_rows(table.read(), unchanged_df.union(update_df))
    assert_same_rows(delete_keys(skewed, update_df, ["key"]), unchanged_df)
    assert largest_task_share(skewed.join(update_df, "key", "anti")) > 0.33
    assert largest_task_share(table.read()) < 0.15
    assert largest_task_share(delete_keys(skewed, update_df, ["key"])) < 0.15


def test_medians_are_exact(skewed):
    groups = defaultdict(list)
    for key, value in collect_sorted_rows(
        skewed.dropna(subset=["value"]), "key", "value"
    ):
        groups[key].append(value)
    medians = dict(collect_sorted_rows(median_by(skewed, ["key"], "value", "median")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**40), 2**40), 900)
    chain = nodes[:200]
    star = nodes[200:600]
    other_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(150)]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)

    ignored_edges = [(1, 1), (2, None), edges[0][::-1], edges[0]]
    actual_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges + ignored_edges)
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)
