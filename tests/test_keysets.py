"""Tests that bitmap-packed keys give the same counts and join results as unpacked keys."""

import pytest

from changeflow.operators.keysets import distinct_count, anti_join_keys
from changeflow.runtime.settings import MAX_BROADCAST_BYTES, overridden
from changeflow.schemas import LONG, TEXT, build_schema
from tests.support import make_df, collect_sorted_rows

ROW_SCHEMA = build_schema(id=LONG, name=TEXT)
IDS = [
    None,
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    127,
    2**32,
    2**40 + 63,
    2**63 - 1,
]


def make_df_from_ids(spark, ids):
    return make_df(
        spark, ROW_SCHEMA, [(key, None if key is None else str(key)) for key in ids]
    )


@pytest.mark.parametrize("ids", [[], [None], IDS * 2, range(-130, 130)])
def test_distinct_count_is_exact(spark, ids):
    assert distinct_count(make_df_from_ids(spark, ids), "id").first()[0] == len(
        set(ids) - {None}
    )


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize("keys", [["id"], ["name"], ["id", "name"]], ids="-".join)
def test_anti_join_removes_only_matching_keys(spark, request, keys, shuffled):
    if shuffled:
        request.getfixturevalue("small_slices")
    ids = IDS * 2 + [None, -1, 0] * 100
    excluded_ids = IDS[::2] * 2 + [7, 1000]
    result_df = anti_join_keys(
        make_df_from_ids(spark, ids), make_df_from_ids(spark, excluded_ids), keys
    )
    expected = [key for key in ids if key is None or key not in excluded_ids]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_df_from_ids(spark, expected)
    )


@pytest.mark.parametrize(
    "step, first", [(1, 10), (1000, 990)], ids=["close", "mostly-new"]
)
def test_anti_join_avoids_shuffle_when_keys_exceed_broadcast_limit(spark, step, first):
    df = spark.range(0, 1000 * step, step)
    excluded_df = spark.range(first * step, 2000 * step, step)
    limits = {
        MAX_BROADCAST_BYTES.key: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, limits):
        result_df = anti_join_keys(df, excluded_df, ["id"])
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert collect_sorted_rows(result_df) == [(n * step,) for n in range(first)]
