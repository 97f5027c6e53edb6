"""Batched forward-backward inference for a linear-chain CRF.

Sequences are concatenated and split into fixed-length chunks that are processed together, so the
number of NumPy calls does not depend on the longest text. Each chunk needs the outgoing message of
the previous chunk, so the pass is repeated until these boundary messages converge.
"""

from dataclasses import dataclass

import numpy as np

_CHUNK_LENGTH = 64
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Posterior:
    """Potentials and incoming forward and backward messages for each position."""

    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls,
        emission_scores: np.ndarray,
        offsets: np.ndarray,
        transition_scores: np.ndarray,
    ) -> "Posterior":
        """Run inference on ``[position, label]`` and ``[label, next label]`` log-potentials."""
        potentials = np.exp(
            emission_scores - emission_scores.max(axis=1, keepdims=True)
        )
        transitions = np.exp(transition_scores - transition_scores.max())
        is_boundary = np.zeros(len(emission_scores) + 1, bool)
        is_boundary[offsets] = True
        forward = _compute_forward_messages(potentials, is_boundary[:-1], transitions)
        backward = _compute_forward_messages(
            potentials[::-1], is_boundary[:0:-1], transitions.T
        )[::-1]
        return cls(potentials, forward, backward, transitions, is_boundary[:-1])

    def marginals(self) -> np.ndarray:
        """Return the marginal probabilities, indexed by ``[position, label]``."""
        joint = self.forward * self.potentials * self.backward
        return joint / np.einsum("pl->p", joint)[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition counts, indexed by ``[label, next label]``."""
        next_positions = np.flatnonzero(~self.first)
        prev_beliefs = (self.forward * self.potentials)[next_positions - 1]
        next_beliefs = (self.potentials * self.backward)[next_positions]
        normalizers = np.einsum(
            "pl,pl->p", prev_beliefs @ self.transitions, next_beliefs
        )
        return (prev_beliefs / normalizers[:, None]).T @ next_beliefs * self.transitions


def _compute_forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the message each position receives from earlier positions in its sequence."""
    length, num_labels = potentials.shape
    num_chunks = -(-length // _CHUNK_LENGTH)
    padding = num_chunks * _CHUNK_LENGTH - length
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    chunked = np.ascontiguousarray(
        padded.reshape(num_chunks, _CHUNK_LENGTH, num_labels).transpose(1, 2, 0)
    )
    start_mask = (
        np.pad(is_start, (0, padding)).reshape(num_chunks, _CHUNK_LENGTH).T.copy()
    )

    messages = np.empty_like(chunked)
    incoming = np.ones((num_labels, num_chunks), chunked.dtype)
    # At least one more chunk converges per pass. In practice, two or three passes are enough.
    for _ in range(num_chunks):
        belief = incoming
        for step in range(_CHUNK_LENGTH):
            messages[step] = np.where(start_mask[step], 1, transitions.T @ belief)
            belief = messages[step] * chunked[step]
            belief /= belief.sum(axis=0)
        prev_incoming = incoming
        incoming = np.roll(belief, 1, axis=1)
        if np.allclose(prev_incoming, incoming, rtol=0, atol=_CONVERGENCE_TOLERANCE):
            break
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:length]
