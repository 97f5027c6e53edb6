"""A linear-chain conditional random field (CRF) that labels each word with its language.

A word's features are its hashed prefixes, suffixes and character n-grams, plus its membership in
each language's lexicon. Labeled texts are monolingual, so the CRF is trained on sequences spliced
from several texts, which also lets it learn the transition weights between languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from changeflow.llm.common.arrays import lengths_to_offsets, ranges, sum_rows_by_group
from changeflow.llm.common.training import Adam
from changeflow.llm.common.words import CodedTexts, Words, extract_subword_features
from changeflow.llm.language.chain import Posterior

AFFIX_LENGTHS = (1, 2, 3, 4)
GRAM_LENGTHS = (1, 3)
HASHED_FEATURES = 2**16
LEXICON_WORDS = 1000

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.04
_SEQUENCES_PER_STEP = 96
_SPANS_PER_SEQUENCE = 3
_MEAN_SPAN_WORDS = 12


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF with subword (``spelling``), lexicon (``listed``) and transition (``switch``) weights.

    ``membership`` indicates which languages contain each word in ``lexicon``. Its last row is used
    for out-of-vocabulary words.
    """

    languages: tuple[str, ...]
    lexicon: pd.Index
    membership: np.ndarray
    spelling: np.ndarray
    listed: np.ndarray
    switch: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[str], seed: int = 0
    ) -> "LanguageTagger":
        """Fit by maximizing the conditional likelihood. Languages with no words are skipped."""
        sample = CodedTexts.of(texts)
        word_counts = np.diff(sample.offsets)
        languages, label_ids = np.unique(
            np.array(labels, str)[word_counts > 0], return_inverse=True
        )
        word_labels = np.repeat(label_ids, word_counts[word_counts > 0])
        num_languages = len(languages)
        weights = {
            "spelling": np.zeros((HASHED_FEATURES, num_languages), np.float32),
            "listed": np.zeros((num_languages, num_languages), np.float32),
            "switch": 3 * np.eye(num_languages, dtype=np.float32),
        }
        tagger = cls(
            tuple(languages.tolist()),
            *_build_lexicon(sample, word_labels, num_languages),
            **weights
        )
        rng = np.random.default_rng(seed)
        optimizer = Adam(weights)
        # Square-root sampling: a language with 1/100 as many words is sampled 1/10 as often.
        cum_weights = np.cumsum((np.bincount(word_labels) ** -0.5)[word_labels])
        for step in range(_TRAINING_STEPS if num_languages > 1 else 0):
            positions, offsets = _sample_spliced_sequences(
                sample.offsets, cum_weights, rng
            )
            words = sample.vocabulary.pick(sample.codes[positions])
            gradients = tagger.gradients(words, offsets, word_labels[positions])
            optimizer.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return ``[word, language]`` marginal probabilities, conditioned on each word's full text."""
        codes, unique_words = words.distinct()
        scores = self._scores(*self._features(unique_words))[codes]
        return Posterior.of(scores, words.offsets, self.switch).marginals()

    def gradients(self, words: Words, offsets: np.ndarray, labels: np.ndarray) -> dict:
        """Compute negative log-likelihood gradients: expected minus observed feature counts."""
        word_indices, features, membership = self._features(words)
        posterior = Posterior.of(
            self._scores(word_indices, features, membership), offsets, self.switch
        )
        one_hot = np.eye(len(self.languages), dtype=np.float32)[labels]
        residuals = posterior.marginals() - one_hot
        next_positions = np.flatnonzero(~posterior.first)
        observed_transitions = one_hot[next_positions - 1].T @ one_hot[next_positions]
        return {
            "spelling": sum_rows_by_group(
                residuals[word_indices], features, HASHED_FEATURES
            ),
            "listed": membership.T @ residuals,
            "switch": posterior.expected_transitions() - observed_transitions,
        }

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_indices, hashes = extract_subword_features(
            words, AFFIX_LENGTHS, AFFIX_LENGTHS, GRAM_LENGTHS
        )
        features = (hashes & (HASHED_FEATURES - 1)).view(np.int64)
        return (
            word_indices,
            features,
            self.membership[self.lexicon.get_indexer(words.hashes)],
        )

    def _scores(
        self, word_indices: np.ndarray, features: np.ndarray, membership: np.ndarray
    ) -> np.ndarray:
        subword_scores = sum_rows_by_group(
            self.spelling.take(features, axis=0), word_indices, len(membership)
        )
        return subword_scores + membership @ self.listed


def _build_lexicon(
    sample: CodedTexts, word_labels: np.ndarray, num_languages: int
) -> tuple[pd.Index, np.ndarray]:
    """Index each language's most frequent words, excluding singletons to avoid label leakage."""
    hashes_by_language = []
    for language in range(num_languages):
        codes, counts = np.unique(
            sample.codes[word_labels == language], return_counts=True
        )
        top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        hashes_by_language.append(
            sample.vocabulary.hashes[codes[top_indices[counts[top_indices] > 1]]]
        )
    lexicon = pd.Index(
        np.unique(np.concatenate([np.empty(0, np.uint64), *hashes_by_language]))
    )
    membership = np.zeros((len(lexicon) + 1, num_languages), np.float32)
    for language, hashes in enumerate(hashes_by_language):
        membership[lexicon.get_indexer(hashes), language] = 1
    return lexicon, membership


def _sample_spliced_sequences(
    offsets: np.ndarray, cum_weights: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sequences of spans from several texts and return their word positions and offsets.

    ``cum_weights`` holds the cumulative sampling weights for starting a span at each word.
    """
    draws = rng.uniform(0, cum_weights[-1], _SEQUENCES_PER_STEP * _SPANS_PER_SEQUENCE)
    starts = cum_weights.searchsorted(draws)
    max_lengths = offsets[offsets.searchsorted(starts, "right")] - starts
    lengths = np.minimum(rng.geometric(1 / _MEAN_SPAN_WORDS, len(starts)), max_lengths)
    return ranges(starts, lengths), lengths_to_offsets(lengths)[::_SPANS_PER_SEQUENCE]
