"""A feed-forward network that predicts a masked token from its surrounding context window.

The context embeddings are concatenated and passed through one hidden layer. The output is added to
the corpus log priors of the vocabulary grid's rows and columns, so an untrained network is
equivalent to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from changeflow.llm.common.training import Adam, Weights
from changeflow.llm.common.words import Words
from changeflow.llm.likelihood.vocabulary import GRID, TAIL_TOKEN, Vocabulary

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 12
HIDDEN_DIM = 32
# The most frequent tokens get dedicated embeddings. All other words are hashed into shared buckets.
EMBEDDED_TOKENS = 16_384
HASHED_EMBEDDINGS = 32_768

# Tail words use hashed embeddings, so the tail token's embedding is free to pad text boundaries.
_PADDING_TOKEN = TAIL_TOKEN
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_TOKENS_PER_BATCH = 1024
_EMBEDDING_LEARNING_RATE = 60
# Hidden activations are in [-1, 1], so clipping output weights keeps exp() within float32 range.
_OUTPUT_LIMIT = 1.25


class _ForwardPass(NamedTuple):
    joined: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and the network weights used to predict its tokens."""

    vocabulary: Vocabulary
    weights: Weights

    @staticmethod
    def initial_weights(seed: int = 0) -> Weights:
        """Return random initial weights with a zero-initialized output layer."""
        rng = np.random.default_rng(seed)
        input_dim = len(_CONTEXT_OFFSETS) * EMBEDDING_DIM
        weights = {
            "embedding": rng.normal(
                0, 0.3, (EMBEDDED_TOKENS + HASHED_EMBEDDINGS, EMBEDDING_DIM)
            ),
            "hidden": rng.normal(0, input_dim**-0.5, (input_dim, HIDDEN_DIM)),
            "bias": np.zeros(HIDDEN_DIM),
            "output": np.zeros((HIDDEN_DIM, 2 * GRID)),
        }
        # Zero the hashed embeddings so rare context words have no effect until they are trained.
        weights["embedding"][EMBEDDED_TOKENS:] = 0
        return {name: values.astype(np.float32) for name, values in weights.items()}

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Return the log probability of each word given its context.

        Tail words get the mean tail probability, which the caller must rescale by the word's count.
        """
        result = np.empty(len(words.hashes))
        for positions, tokens, context_ids in self._batches(
            words, self.vocabulary.tokens(words)
        ):
            outputs = self._forward(tokens, context_ids)
            log_probs = np.log(
                outputs.odds.ravel()[outputs.truth] / outputs.totals.astype(np.float64)
            )
            result[positions] = (
                log_probs[0::2] + log_probs[1::2] + self.vocabulary.in_cell[tokens]
            )
        return result

    def learn(self, words: Words, optimizer: Adam, learning_rate: float) -> None:
        """Run one training pass over ``words``, updating the weights in place."""
        weights = self.weights
        embeddings = self.weights["embedding"].ravel()
        # Frequent tokens accumulate many gradients per batch, so they get smaller step sizes.
        all_tokens = self.vocabulary.tokens(words)
        counts = np.bincount(
            _get_embedding_indices(all_tokens, words),
            minlength=len(weights["embedding"]),
        )
        counts[_PADDING_TOKEN] = len(words.offsets)
        freqs = counts / (1 + len(all_tokens))
        corpus_freqs = self.vocabulary.shares[1:EMBEDDED_TOKENS]
        freqs[1 : 1 + len(corpus_freqs)] = corpus_freqs
        step_sizes = (
            -_EMBEDDING_LEARNING_RATE * learning_rate / (1 + _TOKENS_PER_BATCH * freqs)
        ).astype(np.float32)
        for _, tokens, context_ids in self._batches(words, all_tokens):
            outputs = self._forward(tokens, context_ids)
            grad_logits = outputs.odds / outputs.totals[:, None]
            grad_logits.ravel()[outputs.truth] -= 1
            grad_logits = grad_logits.reshape(len(tokens), -1)
            grad_hidden = (grad_logits @ weights["output"].T) * (1 - outputs.hidden**2)
            grad_inputs = (grad_hidden @ weights["hidden"].T).ravel()
            flat_indices = (
                (context_ids.ravel() * EMBEDDING_DIM)[:, None]
                + np.arange(EMBEDDING_DIM)
            ).ravel()
            np.add.at(
                embeddings,
                flat_indices,
                grad_inputs * step_sizes[context_ids].repeat(EMBEDDING_DIM),
            )
            gradients = {
                "output": outputs.hidden.T @ grad_logits,
                "hidden": outputs.joined.T @ grad_hidden,
                "bias": np.einsum("th->h", grad_hidden),
            }
            optimizer.step(gradients, learning_rate)
            np.clip(
                weights["output"], -_OUTPUT_LIMIT, _OUTPUT_LIMIT, out=weights["output"]
            )

    @staticmethod
    def _batches(
        words: Words, tokens: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield ``(positions, tokens, context_ids)`` mini-batches, strided across all texts."""
        padded_positions = np.arange(len(tokens)) + CONTEXT_RADIUS * (words.owners + 1)
        padded = np.full(
            len(tokens) + CONTEXT_RADIUS * len(words.offsets), _PADDING_TOKEN, np.int32
        )
        padded[padded_positions] = _get_embedding_indices(tokens, words)
        batch_count = -(-len(tokens) // _TOKENS_PER_BATCH)
        for batch in range(batch_count):
            positions = slice(batch, None, batch_count)
            yield positions, tokens[positions], padded[
                padded_positions[positions, None] + _CONTEXT_OFFSETS
            ]

    def _forward(self, tokens: np.ndarray, context_ids: np.ndarray) -> _ForwardPass:
        """Run a forward pass. ``odds`` has two vectors per token: over grid rows, then columns."""
        weights = self.weights
        rows = self.vocabulary.row[tokens]
        inputs = weights["embedding"].take(context_ids, axis=0).reshape(len(tokens), -1)
        hidden = np.tanh(inputs @ weights["hidden"] + weights["bias"])
        logits = hidden @ weights["output"]
        logits += self.vocabulary.priors.take(rows, axis=0)
        exp_logits = np.exp(logits, out=logits).reshape(-1, GRID)
        targets = np.column_stack([rows, self.vocabulary.column[tokens]]).ravel()
        target_indices = np.arange(len(exp_logits)) * GRID + targets
        return _ForwardPass(
            inputs,
            hidden,
            exp_logits,
            exp_logits @ np.ones(GRID, np.float32),
            target_indices,
        )


def _get_embedding_indices(tokens: np.ndarray, words: Words) -> np.ndarray:
    hashed_indices = EMBEDDED_TOKENS + (words.hashes % HASHED_EMBEDDINGS).view(np.int64)
    return np.where(
        (tokens != TAIL_TOKEN) & (tokens < EMBEDDED_TOKENS), tokens, hashed_indices
    )
