"""Training the network on labelled documents, and scoring all windows of a text.

A document is as toxic as its worst window. Training therefore remembers each document's worst
window so far, lets a random one challenge it at each visit, and learns from the winner.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from changeflow.llm.common.arrays import Windows
from changeflow.llm.common.training import Adam, Weights
from changeflow.llm.common.words import CodedTexts, Words
from changeflow.llm.toxicity.inputs import INPUT_SIZE, EMBEDDING_DIM, Embeddings
from changeflow.llm.toxicity.network import ForwardPass, initial_weights, sigmoid

WINDOW_WORDS = 128
WINDOW_STRIDE = 96
EMBEDDED_FEATURES = 2048

_WINDOWS_PER_BATCH = 256
_TRAINING_STEPS = 200
_TEXTS_PER_LABEL_AND_STEP = 32
_CANDIDATE_WINDOWS = 1
_LEARNING_RATE = 0.02
# Embeddings are many and each is seen rarely, so they would overfit at the full rate.
_EMBEDDING_LEARNING_RATE = 0.0005
# In training, each window's inputs are weakened at random and noise is added. New texts show their
# signs less clearly than the sample does, and faint differences should not be learned by heart.
_MIN_INPUT_SCALE = 0.65
_INPUT_NOISE = 0.25
_LABEL_NOISE_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings, and the weights of the network that reads them."""

    embeddings: Embeddings
    weights: Weights

    @classmethod
    def fit(
        cls, texts: Sequence[str], labels: Sequence[bool], seed: int = 0
    ) -> "ToxicityModel | None":
        """Train on both labels equally. Gives ``None`` unless each has a text with a word."""
        sample = CodedTexts.of(texts)
        toxic = np.array(labels, bool)
        has_words = np.diff(sample.offsets) > 0
        classes = [
            np.flatnonzero(has_words & (toxic == label)) for label in (False, True)
        ]
        if not all(map(len, classes)):
            return None
        random = np.random.default_rng(seed)
        embeddings = Embeddings.started_from(sample, toxic, EMBEDDED_FEATURES, random)
        model = cls(embeddings, initial_weights(INPUT_SIZE, random))
        model._train(sample, toxic, classes, random)
        return model

    def score_windows(self, words: Words) -> tuple[Windows, np.ndarray]:
        """The overlapping windows of the texts, and the probability that each is toxic."""
        codes, distinct = words.distinct()
        vectors = self._vectors(distinct)
        windows = Windows.over(words.offsets, WINDOW_WORDS, WINDOW_STRIDE)
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            some = slice(start, start + _WINDOWS_PER_BATCH)
            positions, present = _pad_windows(windows.take(some))
            logits[some] = ForwardPass(
                self.weights, vectors.take(codes[positions], 0).mT, present
            ).logits
        return windows, sigmoid(logits)

    def _vectors(self, words: Words) -> np.ndarray:
        return self.embeddings.vectors(
            *self.embeddings.look_up(words), len(words.hashes)
        )

    def _train(
        self,
        sample: CodedTexts,
        toxic: np.ndarray,
        classes: list[np.ndarray],
        random: np.random.Generator,
    ) -> None:
        windows = Windows.over(sample.offsets, WINDOW_WORDS, WINDOW_STRIDE)
        first = windows.owners.searchsorted(np.arange(len(toxic) + 1))
        blame = self._vectors(sample.vocabulary)[:, ::EMBEDDING_DIM].sum(axis=1)[
            sample.codes
        ]
        running = np.cumulative_sum(blame, dtype=np.float64, include_initial=True)
        blamed = running[windows.starts + windows.lengths] - running[windows.starts]
        worst = find_highest_scoring_windows(windows, blamed, len(toxic))

        network = Adam(self.weights)
        inputs = Adam({"table": self.embeddings.table})
        for step in range(_TRAINING_STEPS):
            texts = np.concatenate(
                [random.choice(c, _TEXTS_PER_LABEL_AND_STEP) for c in classes]
            )
            rivals = random.integers(
                first[texts], first[texts + 1], (1 + _CANDIDATE_WINDOWS, len(texts))
            )
            rivals[0] = worst[texts]
            logits = self._run(sample, windows.take(rivals.ravel()))[0].logits
            worst[texts] = np.choose(
                logits.reshape(rivals.shape).argmax(axis=0), rivals
            )

            run, found = self._run(sample, windows.take(worst[texts]), random)
            gradients, of_inputs = run.gradients(
                _loss_gradient(run.logits, toxic[texts])
            )
            of_table = self.embeddings.gradient(*found, of_inputs.mT)
            network.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
            inputs.step(
                {"table": of_table},
                _EMBEDDING_LEARNING_RATE * (1 - step / _TRAINING_STEPS),
            )

    def _run(
        self,
        sample: CodedTexts,
        windows: Windows,
        noise: np.random.Generator | None = None,
    ) -> tuple[ForwardPass, tuple]:
        """A pass over windows of the sample, and their features. With noise, one to learn by."""
        positions, present = _pad_windows(windows)
        found = self.embeddings.look_up(
            sample.vocabulary.pick(sample.codes[positions.ravel()])
        )
        vectors = self.embeddings.vectors(*found, positions.size).reshape(
            *positions.shape, -1
        )
        if noise:
            vectors *= noise.uniform(_MIN_INPUT_SCALE, 1, (len(windows.starts), 1))
            vectors += noise.normal(0, _INPUT_NOISE, vectors.shape)
        return ForwardPass(self.weights, vectors.mT, present, learn=bool(noise)), found


def find_highest_scoring_windows(
    windows: Windows, scores: np.ndarray, text_count: int
) -> np.ndarray:
    """For each text, its first window of highest score; -1 if it has none."""
    order = np.lexsort((-scores, windows.owners))
    texts, first = np.unique(windows.owners, return_index=True)
    worst = np.full(text_count, -1)
    worst[texts] = order[first]
    return worst


def _loss_gradient(logits: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Of the cross-entropy, allowing for wrong labels, so that none is fitted at all cost."""
    chance = sigmoid(logits)
    labelled = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * chance
    return (labelled - toxic) * chance * (1 - chance) / (labelled * (1 - labelled))


def _pad_windows(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The word position at each ``[step, window]``, and whether the window reaches that far."""
    steps = np.arange(WINDOW_WORDS)[:, None]
    return (
        windows.starts + np.minimum(steps, windows.lengths - 1),
        steps < windows.lengths,
    )
