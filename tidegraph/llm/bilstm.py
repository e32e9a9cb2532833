"""A bidirectional LSTM in NumPy that gives every item of a sequence a score, with its gradients and training.

Sequences of any lengths are processed side by side. Their items are regrouped by time step, longest
sequence first, so each step works on one contiguous slice and nothing is padded. Arrays with a
leading axis of two hold the forward and the backward direction.
"""

from itertools import pairwise

import numpy as np

from tidegraph.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

Weights = dict[str, np.ndarray]
Example = tuple[np.ndarray, np.ndarray]

BATCH_SIZE = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02


def initial_weights(
    features: int, embedding: int, hidden: int, random: np.random.Generator
) -> Weights:
    """Random weights. The gates are in the order input, forget, output, candidate."""

    def matrix(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden), np.float32)
    gate_bias[..., hidden : 2 * hidden] = 1
    return {
        "embed": matrix(features, embedding),
        "embed_bias": np.zeros(embedding, np.float32),
        "gate_input": matrix(2, embedding, 4 * hidden),
        "gate_state": matrix(2, hidden, 4 * hidden),
        "gate_bias": gate_bias,
        "score": matrix(embedding + 2 * hidden, 1)[:, 0],
        "score_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """One run over sequences with the given `lengths`, whose items are the rows of `features`. Sets `scores`."""

    def __init__(self, weights: Weights, features: np.ndarray, lengths: np.ndarray):
        self.weights, self.features = weights, features
        longest_first = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        running = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        sequence = longest_first[concat_ranges(np.zeros_like(running), running)]
        time = parent_indices(running)
        self.order = np.stack(
            (offsets[sequence] + time, offsets[sequence + 1] - 1 - time)
        )
        self.steps = list(pairwise(lengths_to_offsets(running).tolist()))

        self.embedded = np.maximum(
            features @ weights["embed"] + weights["embed_bias"], 0
        )
        self.gates = (
            self.embedded[self.order] @ weights["gate_input"] + weights["gate_bias"]
        )
        hidden = weights["gate_state"].shape[1]
        self.cells, self.states = np.empty(
            (2, 2, len(features), hidden), self.gates.dtype
        )
        cell = state = np.zeros((2, len(lengths), hidden), self.gates.dtype)
        for start, end in self.steps:
            gates = self.gates[:, start:end]
            gates += state[:, : end - start] @ weights["gate_state"]
            np.tanh(gates, out=gates)
            # (1 + tanh(x)) / 2 is the logistic function of 2x.
            gates[..., : 3 * hidden] = (gates[..., : 3 * hidden] + 1) / 2
            admit, retain, show, candidate = _split_gates(gates)
            cell = self.cells[:, start:end] = (
                retain * cell[:, : end - start] + admit * candidate
            )
            state = self.states[:, start:end] = show * np.tanh(cell)

        context = np.empty_like(self.states)
        context[0, self.order[0]], context[1, self.order[1]] = self.states
        self.summary = np.hstack((self.embedded, *context))
        self.scores = self.summary @ weights["score"] + weights["score_bias"]

    def gradients(self, by_score: np.ndarray) -> Weights:
        """Backpropagation through time: a loss's gradient by every weight, from its gradient by every score."""
        weights, (embedding, hidden) = self.weights, (
            self.embedded.shape[1],
            self.states.shape[2],
        )
        by_embedded = np.outer(by_score, weights["score"][:embedding])
        by_states = by_score[self.order, None] * weights["score"][embedding:].reshape(
            2, 1, hidden
        )
        by_gates = np.empty_like(self.gates)
        by_cells = np.zeros_like(self.cells)
        earlier_states = np.zeros_like(self.states)
        slopes = 2 * self.gates * (1 - self.gates)
        slopes[..., 3 * hidden :] = 1 - self.gates[..., 3 * hidden :] ** 2
        squashed = np.tanh(self.cells)
        backwards = weights["gate_state"].transpose(0, 2, 1).copy()
        for step in reversed(range(len(self.steps))):
            now = slice(*self.steps[step])
            before = slice(
                self.steps[step - 1][0], self.steps[step - 1][0] + now.stop - now.start
            )
            admit, retain, show, candidate = _split_gates(self.gates[:, now])
            by_cell = by_cells[:, now] + by_states[:, now] * show * (
                1 - squashed[:, now] ** 2
            )
            by_retain = by_cell * (self.cells[:, before] if step else 0)
            parts = (
                by_cell * candidate,
                by_retain,
                by_states[:, now] * squashed[:, now],
                by_cell * admit,
            )
            by_gates[:, now] = np.concatenate(parts, axis=2) * slopes[:, now]
            if step:
                by_cells[:, before], earlier_states[:, now] = (
                    by_cell * retain,
                    self.states[:, before],
                )
                by_states[:, before] += by_gates[:, now] @ backwards

        for order, by_input in zip(
            self.order, by_gates @ weights["gate_input"].transpose(0, 2, 1), strict=True
        ):
            by_embedded[order] += by_input
        by_embedded *= self.embedded > 0
        return {
            "embed": self.features.T @ by_embedded,
            "embed_bias": by_embedded.sum(axis=0),
            "gate_input": self.embedded[self.order].transpose(0, 2, 1) @ by_gates,
            "gate_state": earlier_states.transpose(0, 2, 1) @ by_gates,
            "gate_bias": by_gates.sum(axis=1, keepdims=True),
            "score": by_score @ self.summary,
            "score_bias": by_score.sum(keepdims=True),
        }


def train(
    weights: Weights, examples: list[Example], epochs: int, random: np.random.Generator
) -> None:
    """Fit `weights` in place to `(features, labels)` sequences by Adam, so that scores are the log-odds of label 1."""
    means, squares = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    lengths = np.array([len(labels) for _, labels in examples])
    batches = []
    for _ in range(epochs):
        # Sequences of similar length share a batch, which then takes fewer time steps.
        order = np.argsort(lengths * random.uniform(1, 1.5, len(lengths)))
        starts = random.permutation(np.arange(0, len(order), BATCH_SIZE))
        batches += [order[start : start + BATCH_SIZE] for start in starts]
    for step, batch in enumerate(batches, 1):
        features, labels = map(
            np.concatenate, zip(*(examples[number] for number in batch), strict=True)
        )
        run = ForwardPass(weights, features, lengths[batch])
        rate = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / len(batches)))
        for name, gradient in run.gradients(
            (1 + np.tanh(run.scores / 2)) / 2 - labels
        ).items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            direction = (
                means[name]
                / (1 - 0.9**step)
                / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= rate * (direction + WEIGHT_DECAY * weights[name])


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, ...]:
    size = gates.shape[2] // 4
    return (
        gates[..., :size],
        gates[..., size : 2 * size],
        gates[..., 2 * size : 3 * size],
        gates[..., 3 * size :],
    )
