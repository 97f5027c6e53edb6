"""Tests that source weights meet their targets and sampled documents match those weights."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from changeflow.llm.mixing import MixTarget, mix_sources, compute_source_budgets
from changeflow.runtime.scratch import materialize
from tests.llm.support import documents, has_native_plan
from tests.support import make_df, collect_sorted_rows

TOKENS_BY_SOURCE = {"web": 900_000, "books": 90_000, "law": 10_000}


def compute_budgets(spark, **target_kwargs) -> dict:
    sources_df = make_df(
        spark, "source string, tokens bigint", list(TOKENS_BY_SOURCE.items())
    )
    return {
        row.source: row
        for row in compute_source_budgets(
            sources_df, MixTarget(**target_kwargs)
        ).collect()
    }


def entropy(budgets: dict) -> float:
    return -sum(
        row.weight * math.log(row.weight, len(budgets)) for row in budgets.values()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 800 + ["books"] * 150 + [None] * 50
    rows = [
        (n, "word \n" * (1 + n % 9), None, source) for n, source in enumerate(sources)
    ]
    return documents(
        spark, [*rows, (2000, None, None, "web"), (2001, " ", None, "blank")]
    )


def test_exponent_achieves_target_entropy(spark):
    budgets = compute_budgets(spark, entropy=0.8, max_epochs=100)
    assert entropy(budgets) == pytest.approx(0.8, abs=1e-5)
    assert budgets["web"].weight / budgets["law"].weight == pytest.approx(
        90 ** budgets["web"].exponent
    )
    assert sum(row.budget for row in budgets.values()) == pytest.approx(
        1_000_000, abs=2
    )


def test_max_epochs_determines_exponent_when_budget_is_fixed(spark):
    budgets = compute_budgets(spark, entropy=1, max_epochs=4, token_budget=1_000_000)
    assert (
        budgets["law"].budget == pytest.approx(40_000, abs=1) and entropy(budgets) < 0.8
    )
    assert sum(row.budget for row in budgets.values()) == pytest.approx(
        1_000_000, abs=2
    )


def test_max_epochs_determines_budget_when_budget_is_unset(spark):
    assert [
        row.budget for row in compute_budgets(spark, entropy=1, max_epochs=2).values()
    ] == [pytest.approx(20_000, abs=3)] * 3


def test_tiny_source_does_not_shrink_other_budgets(spark):
    sources_df = make_df(
        spark, "source string, tokens bigint", [("a", 10**8), ("b", 10**7), ("c", 5)]
    )
    budgets = dict(
        collect_sorted_rows(
            compute_source_budgets(sources_df, MixTarget(0.5, 1)), "source", "budget"
        )
    )
    assert budgets["a"] > budgets["b"] == 10**7 and budgets["c"] == 5


def test_corpus_above_target_entropy_is_not_reweighted(spark):
    assert {
        source: row.budget
        for source, row in compute_budgets(spark, entropy=0.1).items()
    } == TOKENS_BY_SOURCE


def test_mixture_fills_each_budget_with_shuffled_epochs(corpus, small_slices):
    mixture_df = mix_sources(corpus, MixTarget(0.95, 10, 6000), blocks=16)
    assert has_native_plan(mixture_df)
    rows = sorted(mixture_df.collect(), key=lambda row: row.progress)
    assert {row.source for row in rows} == {"web", "books", None}
    for source in ("web", "books", None):
        source_rows = [row for row in rows if row.source == source]
        assert (
            -0.5
            <= 6000 * source_rows[0].weight - sum(row.n_tokens for row in source_rows)
            < 9.5
        )
        sample_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1
        first_quarter_tokens = sum(
            row.n_tokens for row in source_rows if row.progress < 0.25
        )
        assert first_quarter_tokens / 1500 == pytest.approx(
            source_rows[0].weight, abs=0.01
        )
    first_epoch, second_epoch = (
        [r.doc_id for r in rows if not r.source and r.epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(950, 1000))


def test_disabling_progress_keeps_sample_and_shuffles_at_most_one_block_per_source(
    corpus,
):
    target = MixTarget(0.95, 10, 6000)
    input_df = materialize(corpus).withColumn("home", spark_partition_id())
    unordered_df = mix_sources(input_df, target, blocks=64, with_progress=False)
    columns = ("doc_id", "n_tokens", "weight", "epoch", "block")
    assert collect_sorted_rows(unordered_df, *columns) == collect_sorted_rows(
        mix_sources(corpus, target, blocks=64), *columns
    )
    shuffled_df = unordered_df.withColumn("now", spark_partition_id()).where(
        "now != home"
    )
    shuffled_blocks = set(collect_sorted_rows(shuffled_df, "source", "block"))
    assert len(shuffled_blocks) == len({source for source, _ in shuffled_blocks})


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def sample_doc_ids(df, seed):
        return collect_sorted_rows(
            mix_sources(df, MixTarget(max_epochs=1), seed=seed), "doc_id"
        )

    sampled_ids = sample_doc_ids(corpus, 0)
    assert (
        sampled_ids
        == sample_doc_ids(corpus.repartition(5), 0)
        != sample_doc_ids(corpus, 1)
    )
    assert len(sampled_ids) == len(set(sampled_ids))


def test_rejects_invalid_target():
    with pytest.raises(ValueError):
        MixTarget(entropy=1.5)
