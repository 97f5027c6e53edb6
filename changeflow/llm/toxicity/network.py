"""A bidirectional GRU (Cho et al., 2014) with attention pooling, and its gradients.

Arrays are indexed ``[step, direction, feature, window]``, so each operation is vectorised over the
windows of a batch. The second direction processes the steps in reverse. ``d_x`` denotes the
gradient of the loss with respect to ``x``.
"""

import numpy as np

from changeflow.llm.common.training import Weights

HIDDEN_DIM = 12
ATTENTION_DIM = 8


def initial_weights(input_size: int, rng: np.random.Generator) -> Weights:
    """Return random weights. GRU weight rows are ordered reset gate, update gate, candidate."""
    shapes = {
        "input": (2, 3 * HIDDEN_DIM, input_size),
        "recurrent": (2, 3 * HIDDEN_DIM, HIDDEN_DIM),
        "keys": (ATTENTION_DIM, 2 * HIDDEN_DIM),
        "query": (ATTENTION_DIM,),
        "output": (2 * HIDDEN_DIM,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * HIDDEN_DIM, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over ``inputs[step, feature, window]`` where ``mask[step, window]`` is set."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn=False
    ):
        self.weights = weights
        self.inputs = inputs
        self.gates = []
        self.present = _stack_bidirectional(mask[:, None].astype(inputs.dtype))
        self.states = np.zeros(
            (len(inputs) + 1, 2, HIDDEN_DIM, inputs.shape[2]), inputs.dtype
        )
        for step in range(len(inputs)):
            gates = self._advance(step)
            if learn:
                self.gates.append(gates)

        self.features = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        self.keys = np.tanh(weights["keys"] @ self.features)
        scores = np.where(mask, weights["query"] @ self.keys, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.pooled = np.einsum("sw,sfw->fw", self.attention, self.features)
        self.logits = weights["output"] @ self.pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self.weights
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("fw,sfw->sw", d_pooled, self.features)
        d_scores = self.attention * (
            d_attention - (self.attention * d_attention).sum(axis=0)
        )
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - self.keys**2)
        d_features = self.attention[:, None] * d_pooled + weights["keys"].T @ d_keys
        d_states = np.stack(
            [d_features[:, :HIDDEN_DIM], d_features[::-1, HIDDEN_DIM:]], axis=1
        )
        d_input_proj, d_hidden_proj = self._back_through_time(d_states)

        d_inputs = weights["input"].mT @ d_input_proj
        gradients = {
            "input": (d_input_proj @ _stack_bidirectional(self.inputs).mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self.states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "keys": (d_keys @ self.features.mT).sum(axis=0),
            "query": np.einsum("sw,skw->k", d_scores, self.keys),
            "output": self.pooled @ d_logits,
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _advance(self, step: int) -> tuple[np.ndarray, ...]:
        state = self.states[step]
        input_proj = (
            self.weights["input"] @ self.inputs[[step, -1 - step]]
            + self.weights["bias"]
        )
        hidden_proj = self.weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-HIDDEN_DIM] + hidden_proj[:, :-HIDDEN_DIM])
        reset = gates[:, :HIDDEN_DIM]
        update = gates[:, HIDDEN_DIM:] * self.present[step]
        candidate = np.tanh(
            input_proj[:, -HIDDEN_DIM:] + reset * hidden_proj[:, -HIDDEN_DIM:]
        )
        self.states[step + 1] = state + update * (candidate - state)
        return reset, update, candidate, hidden_proj[:, -HIDDEN_DIM:]

    def _back_through_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_input_proj, d_hidden_proj, d_carry = [], [], 0
        for step in reversed(range(len(d_states))):
            reset, update, candidate, candidate_hidden_proj = self.gates[step]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - self.states[step]) * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_carry = (
                d_state * (1 - update)
                + self.weights["recurrent"].mT @ d_hidden_proj[-1]
            )
        return np.stack(d_input_proj[::-1]), np.stack(d_hidden_proj[::-1])


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)
