"""Input features for the network: a word embedding and a subword embedding per word.

The subword embedding is the sum of the embeddings of the word's prefixes, suffixes and n-grams, so
unseen variants of a known insult are recognised. Labels are document-level only, and a randomly
initialised network would overfit the few toxic documents. One dimension of each embedding is
therefore initialised from the feature's toxicity attribution in the training sample.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from changeflow.llm.common.arrays import lengths_to_sequence_ids, sum_rows_by_group
from changeflow.llm.common.words import CodedTexts, Words, extract_subword_features

PREFIX_LENGTHS = range(3, 9)
SUFFIX_LENGTHS = range(3, 7)
GRAM_LENGTHS = (5,)
EMBEDDING_DIM = 6
INPUT_SIZE = 2 * EMBEDDING_DIM

_NOISY_OR_ITERATIONS = 8
# Pseudo-count of non-toxic documents per feature, to discount chance co-occurrences.
_ATTRIBUTION_SMOOTHING = 2.5
# Full attribution is enough to activate a GRU gate, while the other dimensions start near zero.
_ATTRIBUTION_SCALE = 5.0
_INIT_SCALE = 0.03


@dataclass(frozen=True)
class Embeddings:
    """Embedding lookup with one row of ``table`` for each hash in ``features``."""

    features: pd.Index
    table: np.ndarray

    @classmethod
    def started_from(
        cls,
        sample: CodedTexts,
        is_toxic: np.ndarray,
        top_k: int,
        rng: np.random.Generator,
    ) -> "Embeddings":
        """Initialise embeddings for the ``top_k`` features by count and ``top_k`` by attribution."""
        slots, hashes = _extract_features(sample.vocabulary)
        feature_ids, unique_hashes = pd.factorize(hashes)
        counts, attribution = _fit_noisy_or(sample, is_toxic, slots // 2, feature_ids)
        selected = np.union1d(
            np.argsort(-counts)[:top_k], np.argsort(-attribution)[:top_k]
        )
        table = rng.normal(0, _INIT_SCALE, (len(selected), EMBEDDING_DIM)).astype(
            np.float32
        )
        table[:, 0] = _ATTRIBUTION_SCALE * attribution[selected]
        return cls(pd.Index(unique_hashes[selected]), table)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot (half of an input vector) and table row of each known word feature."""
        slots, hashes = _extract_features(words)
        rows = self.features.get_indexer(hashes)
        return slots[rows >= 0], rows[rows >= 0]

    def vectors(
        self, slots: np.ndarray, rows: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Return the input vector of each word."""
        slot_sums = sum_rows_by_group(
            self.table.take(rows, axis=0), slots, 2 * word_count
        )
        return slot_sums.reshape(-1, INPUT_SIZE)

    def gradient(
        self, slots: np.ndarray, rows: np.ndarray, d_vectors: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the gradient of the input vectors to the embedding table."""
        return sum_rows_by_group(
            d_vectors.reshape(-1, EMBEDDING_DIM)[slots], rows, len(self.table)
        )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return slots and hashes. Slot ``2 * k`` holds word ``k``, and ``2 * k + 1`` its subwords."""
    word_ids, hashes = extract_subword_features(
        words, PREFIX_LENGTHS, SUFFIX_LENGTHS, GRAM_LENGTHS
    )
    slots = np.concatenate([2 * np.arange(len(words.hashes)), 2 * word_ids + 1])
    return slots, np.concatenate([words.hashes, hashes])


def _fit_noisy_or(
    sample: CodedTexts,
    is_toxic: np.ndarray,
    feature_word_ids: np.ndarray,
    feature_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's frequency in the texts, and how likely it alone makes a text toxic.

    Fits a noisy-OR model. Each iteration attributes a toxic text to its features in proportion to
    their current weights, so the weights of features that merely co-occur decay.
    """
    word_count = len(sample.vocabulary.hashes)
    pairs = np.unique_counts(
        lengths_to_sequence_ids(np.diff(sample.offsets)) * word_count + sample.codes
    ).values
    text_ids, word_ids = np.divmod(pairs, word_count)
    counts = np.bincount(feature_ids, np.bincount(word_ids)[feature_word_ids])
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]

    hazard = np.full(len(counts), 1e-4)
    for _ in range(_NOISY_OR_ITERATIONS):
        text_hazard = np.bincount(
            text_ids, np.bincount(feature_word_ids, hazard[feature_ids])[word_ids]
        )
        inverse_probs = 1 / -np.expm1(-text_hazard[text_ids] - 1e-3)
        inverse_prob_sums = np.bincount(
            feature_ids,
            np.bincount(word_ids, inverse_probs, word_count)[feature_word_ids],
        )
        hazard *= inverse_prob_sums / (counts + _ATTRIBUTION_SMOOTHING)
    return counts, hazard
