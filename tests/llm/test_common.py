"""Tests for tokenization, sliding windows, row numbering and training data sampling."""

import re
from bisect import bisect_left
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from changeflow.llm.common.arrays import Windows, lengths_to_offsets
from changeflow.llm.common.filters import exclude_doc_ids
from changeflow.llm.common.ordering import count_below, number_rows
from changeflow.llm.common.training import SampleLimits, sample_texts
from changeflow.llm.common.words import CodedTexts, Words, extract_subword_features
from changeflow.runtime.settings import overridden
from tests.llm.support import Writer, documents
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("abAB éÉж7中😀.\n\x00", max_size=30), max_size=5))
def test_tokenization_matches_regex(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    all_words = [word for text in expected for word in text]
    words = Words.of(texts)
    assert words.strings() == all_words
    assert words.counts.tolist() == list(map(len, expected))
    assert words.distinct()[1].strings() == list(dict.fromkeys(all_words))

    encoded = CodedTexts.of(texts)
    assert encoded.vocabulary.pick(encoded.codes).strings() == [
        w for w in all_words if not w.isdigit()
    ]


def test_word_hash_is_independent_of_position():
    words = Words.of(
        ["needle " + "hay " * 200_000 + "NEEDLE", "x" * 600_000 + " Needle"]
    )
    assert len(set(words.hashes[[0, 200_001, -1]])) == 1
    assert len(set(words.hashes)) == 3


def test_affix_feature_differs_from_same_ngram_elsewhere():
    word_indices, hashes = extract_subword_features(
        Words.of(["abx aby xab"]), [2], [2], [2]
    )
    first, second, third = (set(hashes[word_indices == i]) for i in range(3))
    assert (len(first & second), len(first & third)) == (2, 1)


@given(st.lists(st.integers(0, 40), max_size=6))
def test_every_short_span_is_contained_in_a_window(lengths):
    offsets = lengths_to_offsets(lengths)
    windows = list(zip(*Windows.over(offsets, width=8, stride=4)))
    assert all(
        offsets[i] <= start and start + n <= offsets[i + 1] for i, start, n in windows
    )
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for pos in range(doc_start, doc_end):
            assert any(
                start <= pos and min(pos + 4, doc_end) <= start + n
                for _, start, n in windows
            )


@pytest.mark.parametrize("bounds", [[], [3], [-2, 0, 1, 5], list(range(-9, 9, 2))])
def test_count_below_matches_bisect_left(spark, bounds):
    result_df = spark.range(-10, 10).select("id", count_below(bounds, col("id")))
    assert collect_sorted_rows(result_df) == [
        (value, bisect_left(bounds, value)) for value in range(-10, 10)
    ]


def test_row_numbers_are_contiguous_with_duplicates(spark, small_slices):
    rows = [(1, 7)] * 30 + [(key % 3, (key - 30) << 58) for key in range(60)]
    numbered_df = number_rows(
        make_df(spark, "key int, draw bigint", rows), "key", "draw", "n"
    )
    sizes = Counter(key for key, _ in rows)
    assert collect_sorted_rows(numbered_df, "key", "n") == [
        (k, n) for k in range(3) for n in range(sizes[k])
    ]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    generator = Writer()
    rows = [(n, generator.sentence(), "aa") for n in range(300)]
    rows += [(300 + n, "same again", "bb") for n in range(200)] + [
        (600, None, "cc"),
        (601, "x"),
    ]
    corpus_df = documents(spark, rows)
    limits = SampleLimits(texts_per_label=40, total_bytes=100_000)
    texts, labels = sample_texts(corpus_df, "lang", limits)
    assert 30 <= labels.count("aa") <= 40 and set(labels) == {"aa", "bb"}
    assert len(set(texts)) == len(texts)
    assert sample_texts(corpus_df.repartition(5), "lang", limits) == (texts, labels)
    assert (
        0
        < sum(map(len, sample_texts(corpus_df, "lang", SampleLimits(40, 3000))[0]))
        <= 3000
    )


def test_null_ids_do_not_skew_shuffle_join(spark, small_slices):
    doc_id = when(col("id") % 3 > 0, col("id")).alias("doc_id")
    df = spark.range(3000, numPartitions=8).select(lit("own").alias("_salt"), doc_id)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, conf):
        filtered_df = exclude_doc_ids(df, df.where("doc_id > 1"))
        assert Counter(collect_sorted_rows(filtered_df)) == {
            ("own", None): 1000,
            ("own", 1): 1,
        }
        partition_sizes = Counter(
            collect_sorted_rows(filtered_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 600
