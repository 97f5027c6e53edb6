"""Tests for WAND retrieval against brute-force scoring, and for detection of injected leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from changeflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from changeflow.llm.decontamination.index import BM25_B, BM25_K1
from changeflow.llm.decontamination.wand import BlockMaxIndex
from tests.llm.support import Writer, index_by_id, documents
from tests.support import get_executed_plan, make_df, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.fixture(scope="module")
def quiz() -> list[tuple]:
    generator = Writer(9)
    return [(100 + n, generator.prose(3), generator.sentence(8)) for n in range(30)]


@pytest.mark.parametrize("threshold", [0.05, 0.6, 1.5])
@pytest.mark.parametrize("entry_count", [1, 37])
def test_wand_matches_brute_force_scoring(threshold, entry_count):
    rng = np.random.default_rng(entry_count)
    term_probs = np.linspace(0.5, 0.02, 300)
    weights, samples = rng.random((2, entry_count, 300))
    impacts = weights * (samples < term_probs) / 8
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex.of(terms.astype(np.uint64), entries, impacts[entries, terms])
    query_mask = (
        rng.random((200, 300)) < term_probs * rng.random((200, 1))
    ) & impacts.any(axis=0)
    term_ids = index.terms.get_indexer(np.nonzero(query_mask)[1].astype(np.uint64))

    queries, hits, scores = index.search(term_ids, query_mask.sum(axis=1), threshold)
    expected = query_mask @ impacts.T
    assert sorted(zip(queries, hits)) == sorted(zip(*np.nonzero(expected >= threshold)))
    np.testing.assert_allclose(scores, expected[queries, hits])


def test_bm25_is_normalized_by_item_self_score(spark):
    texts = ["a b c d e f g g h i", "a b x y", "a z z z z z"]
    items_df = make_df(spark, ITEM_SCHEMA, list(enumerate(texts)))
    weights = {}
    for term, tf in Counter(texts[0].split()).items():
        doc_freq = sum(term in text.split() for text in texts)
        saturated_tf = (
            tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - BM25_B + BM25_B * 10 / (20 / 3)))
        )
        weights[term] = (
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturated_tf
        )
    (leak,) = find_leaks(documents(spark, ["q a b c d e f g"]), items_df).collect()
    assert leak.bm25 == pytest.approx(
        sum(map(weights.get, "abcdefg")) / sum(weights.values())
    )
    assert (leak.question_overlap, leak.answer_overlap) == (0.7, None)


def test_finds_exact_copies_at_every_offset(spark, quiz):
    generator = Writer()
    texts = [
        " ".join(
            [
                *generator.words(offset),
                *quiz[offset % 30][1:],
                *generator.words(200 - offset),
            ]
        )
        for offset in range(201)
    ]
    leaks_df = find_leaks(documents(spark, texts), make_df(spark, ITEM_SCHEMA, quiz))
    actual = collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert actual == [(n, 100 + n % 30, 1.0, 1.0) for n in range(201)]


def test_flags_obfuscated_copies_but_not_shared_vocabulary(spark, quiz):
    generator, (_, question, answer) = Writer(), quiz[0]
    words = f"{question} {answer}".split()
    texts = [
        " | ".join(words).upper(),
        " ".join("other" if n % 12 == 11 else word for n, word in enumerate(words)),
        f"{generator.prose(3000)} {question}",
        " ".join(generator.random.sample(words, len(words))),
        answer,
        generator.prose(300),
        None,
    ]
    corpus_df = documents(spark, texts)
    items_df = make_df(spark, ITEM_SCHEMA, quiz)
    actual = index_by_id(flag_contaminated(corpus_df, items_df))
    assert [actual[n].contaminated for n in range(7)] == [True] * 3 + [False] * 4
    assert (
        actual[2].item_id,
        actual[2].question_overlap,
        actual[2].answer_overlap,
    ) == (100, 1, 0)
    assert collect_sorted_rows(drop_contaminated(corpus_df, items_df), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_drops_leaks_with_null_or_duplicate_ids_without_shuffle(
    spark, quiz, small_slices
):
    clean_text = Writer().prose(5)
    leaks = [" ".join(item[1:]) for item in quiz]
    corpus_df = documents(
        spark, [(doc_id, text) for doc_id in (None, 1) for text in [clean_text, *leaks]]
    )
    clean_df = drop_contaminated(
        corpus_df, make_df(spark, ITEM_SCHEMA, quiz), segment_bytes=5000
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
    ]
    assert "Exchange" not in get_executed_plan(clean_df)


def test_distinctive_question_or_answer_alone_counts_as_leak(spark):
    generator = Writer(3)
    question = generator.sentence(15)
    answer = generator.sentence(14)
    item_rows = [(1, question, generator.prose(9)), (2, generator.prose(9), answer)]
    items_df = make_df(spark, ITEM_SCHEMA, item_rows)
    corpus_df = documents(
        spark, [f"{generator.prose(20)} {part}" for part in (question, answer)]
    )
    actual = collect_sorted_rows(
        find_leaks(corpus_df, items_df), "item_id", "question_overlap", "answer_overlap"
    )
    assert actual == [(1, 1, 0), (2, 0, 1)]


def test_index_segmentation_and_edge_case_items_do_not_affect_results(spark, quiz):
    long_item = (7, Writer(4).prose(60), "Yes.")
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [*quiz, quiz[1], long_item, (8, None, None), (9, "ka", "to")],
    )
    texts = [" ".join([*quiz[1][1:], "ka to", *quiz[2][1:]]), " ".join(long_item[1:])]
    unsegmented_df = find_leaks(documents(spark, texts), items_df)
    segmented_df = find_leaks(documents(spark, texts), items_df, segment_bytes=5000)
    columns = ("doc_id", "item_id", "question_overlap", "answer_overlap")
    expected = [(0, 101, 1, 1), (0, 102, 1, 1), (1, 7, 1, 1)]
    assert (
        collect_sorted_rows(unsegmented_df, *columns)
        == collect_sorted_rows(segmented_df, *columns)
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        documents(spark, ["ka to mi"]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_rows(flags_df, "doc_id", "contaminated", "n_items") == [
        (0, False, 0)
    ]


def test_split_items_uses_last_sentence_as_answer(spark):
    rows = [(1, "Ka to. Is it?\nIt is 1.5."), (2, "Ka to.")]
    items_df = split_items(make_df(spark, "item_id bigint, text string", rows))
    assert collect_sorted_rows(items_df) == [
        (1, "Ka to. Is it?\n", "It is 1.5."),
        (2, "", "Ka to."),
    ]
