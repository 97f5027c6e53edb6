"""Tests that the masked language model is normalized, bidirectional and fit on the full corpus."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from changeflow.llm.common.tasks import select_id_and_text
from changeflow.llm.common.words import Words
from changeflow.llm.likelihood import fit_masked_model, score_likelihood
from changeflow.llm.likelihood.network import MaskedLanguageModel
from changeflow.llm.likelihood.vocabulary import Vocabulary, build_vocabulary
from tests.llm.support import Writer, index_by_id, documents

CYCLIC_VOCAB = [f"w{index}" for index in range(12)]


def make_cyclic_text(start: int, length: int) -> str:
    return " ".join(
        CYCLIC_VOCAB[(start + step) % len(CYCLIC_VOCAB)] for step in range(length)
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(spark, [make_cyclic_text(n, 10 + n % 30) for n in range(6000)])
    return fit_masked_model(corpus.repartition(3))


def test_probabilities_sum_to_one_over_vocabulary():
    words = [f"w{index}" for index in range(3000)]
    vocabulary = Vocabulary.of(
        Words.of(words).hashes, 9000 // np.arange(1, 3001), 50, 0
    )
    weights = MaskedLanguageModel.initial_weights()
    weights["output"] += np.random.default_rng(0).normal(
        0, 0.5, weights["output"].shape
    )
    candidates = Words.of([f"w3 w1 {word} w4" for word in [*words, "unheard"]])
    masked_log_probs = MaskedLanguageModel(vocabulary, weights).log_probabilities(
        candidates
    )[2::4]
    assert np.exp(masked_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_vocabulary_uses_corpus_wide_counts(spark):
    generator = Writer()
    texts = [generator.prose(4) for _ in range(200)]
    counts = Counter(re.findall(r"\w+", " ".join(texts).lower()))
    vocabulary = build_vocabulary(
        select_id_and_text(documents(spark, texts).repartition(5)), 100
    )
    tokens = dict(zip(counts, vocabulary.tokens(Words.of(list(counts)))))
    in_vocab = [w for w in counts if tokens[w]]
    out_of_vocab = [w for w in counts if not tokens[w]]
    assert 50 < len(in_vocab) <= 100
    assert min(map(counts.get, in_vocab)) > max(map(counts.get, out_of_vocab))
    unigram_probs = [counts[word] / (counts.total() + 1) for word in in_vocab]
    np.testing.assert_allclose(
        vocabulary.shares[[tokens[word] for word in in_vocab]], unigram_probs
    )


def test_predicts_word_from_left_or_right_context_alone(model):
    from_left = model.log_probabilities(Words.of(["w1 w2 w3", "w1 w2 w9"]))[[2, 5]]
    from_right = model.log_probabilities(Words.of(["w1 w2 w3", "w9 w2 w3"]))[[0, 3]]
    for correct, incorrect in (from_left, from_right):
        assert correct > math.log(0.5) and incorrect < math.log(0.05)


def test_scores_sum_over_all_tokens_and_prefer_training_word_order(spark, model):
    ordered = make_cyclic_text(5, 5000)
    shuffled = " ".join(Writer().random.sample(ordered.split(), 5000))
    scores = index_by_id(
        score_likelihood(documents(spark, [ordered, shuffled, None, "..."]), model)
    )
    assert scores[0].pseudo_perplexity < 1.5 and scores[1].pseudo_perplexity > len(
        CYCLIC_VOCAB
    )
    expected = model.log_probabilities(Words.of([shuffled])).sum()
    assert (scores[1].n_tokens, scores[1].log_likelihood) == (
        5000,
        pytest.approx(expected),
    )
    assert [tuple(scores[n])[1:] for n in (2, 3)] == [(0, 0.0, None)] * 2


@pytest.mark.parametrize("salted", [False, True])
def test_scores_out_of_vocabulary_words_by_unigram_count(spark, request, salted):
    if salted:
        request.getfixturevalue("small_slices")
    counts = Counter(a=200, b=100, c=40, d=7, e=2, f=1)
    corpus = documents(spark, [" ".join(counts.elements())])
    unigram_model = fit_masked_model(corpus, epochs=0, vocabulary_words=2)
    rows = [
        (0, ""),
        (1, "c"),
        (1, "d d"),
        (None, "a e f"),
        (None, "c unheard b c"),
        (2, "a " * 5),
    ]
    rows += [(3, "d " * 500)]
    scores = (
        score_likelihood(documents(spark, rows), unigram_model)
        .orderBy("n_tokens")
        .collect()
    )
    for score, (doc_id, text) in zip(scores, rows, strict=True):
        unigram_probs = [
            counts.get(word, 1) / (counts.total() + 1) for word in text.split()
        ]
        assert score.doc_id == doc_id
        assert score.log_likelihood == pytest.approx(
            np.log(unigram_probs).sum(), rel=1e-5
        )


def test_distinguishes_out_of_vocabulary_context_words(spark):
    pairs = [f"cue{n % 10} {'odd' if n % 2 else 'even'}" for n in range(60_000)]
    model = fit_masked_model(documents(spark, pairs).coalesce(1), vocabulary_words=2)
    texts = ["cue1 odd", "cue1 even", "cue2 even", "cue2 odd"]
    scores = index_by_id(score_likelihood(documents(spark, texts), model))
    for correct, incorrect in ((0, 1), (2, 3)):
        assert scores[correct].log_likelihood > scores[incorrect].log_likelihood + 1
