"""Tests for CRF inference against brute force, and for tagging unseen and mixed-language text."""

from itertools import pairwise, product

import numpy as np
import pytest

from changeflow.llm.language import (
    fit_language_tagger,
    identify_languages,
    keep_identified,
    language_spans,
)
from changeflow.llm.language.chain import Posterior
from tests.llm.support import SYLLABLES, Writer, index_by_id, documents
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def tagger(spark):
    generator = Writer()
    rows = [
        (n, generator.prose(5, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return fit_language_tagger(
        documents(spark, [*rows, (98, "123", "dd"), (99, "kato", None)])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(9, 3))
    transition_scores = rng.normal(size=(3, 3))
    offsets = [0, 1, 1, 5, 9]
    marginals = np.zeros((9, 3))
    transitions = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        path_weights = np.exp([scores[range(start, end), path].sum() for path in paths])
        path_weights *= np.exp(
            [transition_scores[path[:-1], path[1:]].sum() for path in paths]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[range(start, end), path] += probability
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    posterior = Posterior.of(scores, np.array(offsets), transition_scores)
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.expected_transitions(), transitions)


def test_strong_self_transitions_propagate_evidence_through_sequence():
    scores = np.zeros((1000, 2))
    scores[500] = [0, 2]
    marginals = Posterior.of(
        scores, np.array([0, 900, 1000]), 40 * np.eye(2)
    ).marginals()
    np.testing.assert_allclose(marginals[:900, 1], 1 / (1 + np.exp(-2)))
    np.testing.assert_allclose(marginals[900:], 0.5)


def test_identifies_language_of_unseen_texts(spark, tagger):
    generator = Writer(1)
    languages = list(SYLLABLES) * 10
    texts = [generator.sentence(8, language).upper() for language in languages]
    predictions_df = identify_languages(documents(spark, texts), tagger)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(languages)
    )
    assert all(
        0.8 < score <= 1 for (score,) in collect_sorted_rows(predictions_df, "score")
    )


def test_detects_language_switches_at_word_boundaries(spark, tagger):
    parts = [
        "Katomi shane poka mito neka,",
        "ловина стра коло вист рана;",
        "bergkeit schlatz undö",
    ]
    text = " ".join(parts)
    corpus = documents(spark, [text])
    spans = [
        (text[start:end], lang)
        for _, start, end, lang in collect_sorted_rows(language_spans(corpus, tagger))
    ]
    assert spans == [
        (part.strip(",;"), lang) for part, lang in zip(parts, ["aa", "cc", "bb"])
    ]
    assert collect_sorted_rows(
        identify_languages(corpus, tagger), "n_words", "n_switches"
    ) == [(13, 2)]


def test_texts_without_letters_are_undetermined(spark, tagger):
    corpus = documents(spark, [None, "", " \n", "12 34 !?", "😀", "中", "x1"])
    predictions = index_by_id(identify_languages(corpus, tagger))
    assert [(predictions[n].lang_pred, predictions[n].score) for n in range(5)] == [
        ("und", 0.0)
    ] * 5
    assert {predictions[5].lang_pred, predictions[6].lang_pred} <= set(SYLLABLES)
    assert language_spans(corpus.limit(5), tagger).count() == 0


def test_filter_drops_only_documents_without_dominant_language(spark, tagger):
    generator = Writer(2)
    mixed_text = " ".join(generator.prose(2, language) for language in SYLLABLES)
    text_with_quote = f"{generator.prose(6, 'bb')} {generator.prose(2, 'cc')}"
    corpus = documents(
        spark, [generator.prose(3), text_with_quote, mixed_text, "404", None]
    )
    assert collect_sorted_rows(keep_identified(corpus, tagger), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        keep_identified(corpus, tagger, languages=["bb"]), "doc_id"
    ) == [(1,)]


def test_filter_evaluates_rows_independently_without_shuffle(
    spark, tagger, small_slices
):
    text = Writer().prose(3)
    corpus = documents(spark, [(1, text), (1, "404"), (None, text), (None, "404")])
    filtered_df = keep_identified(corpus, tagger, min_score=0)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, text),
        (1, text),
    ]
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_rare_unsegmented_language_outweighs_few_foreign_words(spark):
    generator = Writer(3)

    def make_clause() -> str:
        return "".join(
            generator.random.choices("天地玄黄宇宙洪荒日月盈昃辰宿列张", k=30)
        )

    rows = [(n, generator.prose(10), "aa") for n in range(200)]
    tagger = fit_language_tagger(
        documents(spark, [*rows, (200, f"{make_clause()}。{make_clause()}", "zz")])
    )
    predictions_df = identify_languages(
        documents(spark, [f"ka to {make_clause()} mi"]), tagger
    )
    assert collect_sorted_rows(predictions_df, "lang_pred") == [("zz",)]


def test_tagger_trained_on_one_or_zero_languages(spark):
    corpus = documents(spark, [(0, "kato mi", "aa"), (1, "berg"), (2, "7")])
    predictions_df = identify_languages(corpus, fit_language_tagger(corpus))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [
        ("aa", 1.0),
        ("aa", 1.0),
        ("und", 0.0),
    ]
    untrained_tagger = fit_language_tagger(corpus.where("lang IS NULL"))
    assert (
        collect_sorted_rows(identify_languages(corpus, untrained_tagger), "lang_pred")
        == [("und",)] * 3
    )
    assert collect_sorted_rows(keep_identified(corpus, untrained_tagger), "doc_id") == [
        (0,),
        (1,),
    ]
