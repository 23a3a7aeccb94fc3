"""A small gated recurrent language model (Cho et al., 2014) in NumPy, for use inside tasks.

The output is factored by class (Goodman, 2001): P(token) = P(its class) * P(token | class), which takes two small
softmaxes in place of one over the vocabulary. Many stretches of text, called lanes, advance side by side.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from lanescope.llm import ragged

# The token that ends a document. As an input it starts the next one, and resets the state.
END_TOKEN = 0

_PADDING_TOKEN = -1
_MASKED_LOGIT = -1e4
_BATCH_SIZE = 256
# A short stream gets fewer lanes, so that it still makes about this many updates.
_UPDATES_PER_STREAM = 48


class ModelConfig(NamedTuple):
    """The size of a model. Token ``t`` is in class ``t // class_size``; ``window`` is the reach of backpropagation."""

    hidden: int = 16
    classes: int = 48
    class_size: int = 64
    window: int = 16

    @property
    def rare(self) -> int:
        """The last token, which has a class to itself and stands for every word without a token of its own."""
        return self.classes * self.class_size


class _Parameters:
    """Named views of one flat array. The last column of an output matrix is its bias."""

    def __init__(self, shape: ModelConfig, flat: np.ndarray | None = None):
        hidden = shape.hidden
        layout = [
            (shape.rare + 1, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        layout += [
            (shape.classes + 1, hidden + 1),
            (shape.classes, shape.class_size, hidden + 1),
        ]
        ends = np.cumsum([math.prod(sizes) for sizes in layout])
        self.flat = (
            np.zeros(ends[-1], dtype=np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        parts = map(np.reshape, np.split(self.flat, ends[:-1]), layout)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_token,
        ) = parts


def initialize_weights(
    shape: ModelConfig, counts: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Weights under which the model is the unigram model of the given count for each token."""
    weights = _Parameters(shape)
    random = np.random.default_rng(seed)
    for matrix in (weights.embedding, weights.from_input, weights.from_state):
        matrix[:] = random.normal(0, 0.5 / math.sqrt(shape.hidden), matrix.shape)
    # The update gates start with memories from one word to about twenty.
    weights.gate_bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
        0, 3, shape.hidden
    )
    by_class = counts[:-1].reshape(shape.classes, shape.class_size)
    for matrix, amounts in (
        (weights.to_token, by_class),
        (weights.to_class, np.append(by_class.sum(1), counts[-1])),
    ):
        matrix[..., -1] = np.where(
            amounts > 0, np.log(np.maximum(amounts, 1) / counts.sum()), _MASKED_LOGIT
        )
    return weights.flat


class GruNetwork:
    """A model with its own copy of the weights. A stream is an array of tokens in which every document ends in END."""

    def __init__(self, shape: ModelConfig, weights: np.ndarray):
        self.shape = shape
        self.weights = _Parameters(shape, weights)

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """The natural log probability of each document. The state is carried from window to window to its end."""
        ends = np.flatnonzero(stream == END_TOKEN) + 1
        lengths = np.diff(ends, prepend=0)
        documents = ragged.iter_weighted_slices(
            lengths, max(int(lengths.max()), len(stream) // _BATCH_SIZE)
        )
        spans = np.array(
            [
                (ends[part.start] - lengths[part.start], ends[part.stop - 1])
                for part in documents
            ]
        )

        log_probabilities = np.empty(len(stream), dtype=np.float32)
        state = np.zeros((self.shape.hidden, len(spans)), dtype=np.float32)
        while len(spans):
            places, inputs, targets = self._window(stream, spans)
            states, _ = self._advance(inputs, state)
            order, found, _ = self._predict(states, targets)
            log_probabilities[places.ravel()[order]] = found
            spans[:, 0] += self.shape.window
            going_on = spans[:, 0] < spans[:, 1]
            spans = spans[going_on]
            state = states[-1][:, going_on]
        return np.add.reduceat(log_probabilities, ends - lengths, dtype=np.float64)

    def train(self, streams: Iterable[np.ndarray], learning_rate: float) -> int:
        """One pass of truncated backpropagation through time with Adam. Returns the number of tokens learnt from."""
        mean = np.zeros_like(self.weights.flat)
        variance = np.zeros_like(self.weights.flat)
        updates = tokens = 0
        for stream in streams:
            lanes = min(
                _BATCH_SIZE,
                len(stream) // (self.shape.window * _UPDATES_PER_STREAM) + 1,
            )
            cuts = np.arange(lanes + 1) * len(stream) // lanes
            spans = np.column_stack((cuts[:-1], cuts[1:]))
            state = np.zeros((self.shape.hidden, lanes), dtype=np.float32)
            while (spans[:, 0] < spans[:, 1]).any():
                _, inputs, targets = self._window(stream, spans)
                gradient, state = self.gradient(inputs, targets, state)
                spans[:, 0] += self.shape.window
                updates += 1
                mean += 0.1 * (gradient - mean)
                variance += 0.01 * (gradient * gradient - variance)
                step = learning_rate * math.sqrt(1 - 0.99**updates) / (1 - 0.9**updates)
                self.weights.flat -= step * mean / (np.sqrt(variance) + 1e-4)
            tokens += len(stream)
        return tokens

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean negative log probability over a window of steps by lanes, and the state after it."""
        weights = self.weights
        gradient = _Parameters(self.shape)
        hidden = self.shape.hidden
        states, trace = self._advance(inputs, state, traced=True)
        _, _, d_states = self._predict(states, targets, gradient)

        d_drives = np.empty(
            (len(inputs), 3 * hidden, inputs.shape[1]), dtype=np.float32
        )
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            continues, before, gates, recalled, candidate = trace[step]
            d_state = d_state + d_states[step]
            d_drive = d_drives[step]
            d_drive[2 * hidden :] = (
                d_state * (1 - gates[hidden:]) * (1 - candidate * candidate)
            )
            d_drive[:hidden] = d_drive[2 * hidden :] * recalled
            d_drive[hidden : 2 * hidden] = d_state * (before - candidate)
            d_drive[: 2 * hidden] *= gates * (1 - gates)
            d_recurrent = d_drive.copy()
            d_recurrent[2 * hidden :] *= gates[:hidden]
            gradient.from_state += d_recurrent @ before.T
            d_state = (
                d_state * gates[hidden:] + weights.from_state.T @ d_recurrent
            ) * continues

        gradient.gate_bias[:, 0] = d_drives.sum(axis=(0, 2))
        gradient.from_input[:] = (
            d_drives @ weights.embedding.take(inputs, axis=0)
        ).sum(axis=0)
        for unit, d_unit in enumerate(
            (weights.from_input.T @ d_drives).transpose(1, 0, 2)
        ):
            gradient.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_unit.ravel(), self.shape.rare + 1
            )
        return (
            gradient.flat / int(np.count_nonzero(targets != _PADDING_TOKEN)),
            states[-1],
        )

    def _window(
        self, stream: np.ndarray, spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next places of each lane, with their inputs and targets. Before the first token comes the last, END."""
        places = spans[:, 0] + np.arange(self.shape.window)[:, None]
        targets = np.where(
            places < spans[:, 1], stream.take(places, mode="wrap"), _PADDING_TOKEN
        )
        return places, stream.take(places - 1, mode="wrap"), targets

    def _advance(
        self, inputs: np.ndarray, state: np.ndarray, traced: bool = False
    ) -> tuple[np.ndarray, list[tuple]]:
        """The states, as steps by units by lanes, and on request what backpropagation needs of each step."""
        weights, hidden = self.weights, self.shape.hidden
        states = np.empty((len(inputs), *state.shape), dtype=np.float32)
        trace = []
        for step, continues in enumerate((inputs != END_TOKEN).astype(np.float32)):
            before = np.multiply(state, continues, order="C")
            recurrent = weights.from_state @ before
            drive = weights.from_input @ weights.embedding.take(inputs[step], axis=0).T
            drive += weights.gate_bias
            # The reset gates, the update gates and the candidate state are computed in place of their inputs.
            gates = drive[: 2 * hidden]
            candidate = drive[2 * hidden :]
            recalled = recurrent[2 * hidden :]
            gates += recurrent[: 2 * hidden]
            _sigmoid_in_place(gates)
            candidate += gates[:hidden] * recalled
            np.tanh(candidate, out=candidate)
            state = np.subtract(before, candidate, out=states[step])
            state *= gates[hidden:]
            state += candidate
            if traced:
                trace.append((continues, before, gates, recalled, candidate))
        return states, trace

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: _Parameters | None = None,
    ) -> tuple:
        """The flat positions of the targets, their log probabilities and, for a gradient, that of the states."""
        weights, (steps, hidden, lanes) = self.weights, states.shape
        order = np.argsort(targets.ravel())[
            np.count_nonzero(targets == _PADDING_TOKEN) :
        ]
        classes, members = np.divmod(targets.ravel()[order], self.shape.class_size)
        features = np.ones((steps, lanes, hidden + 1), dtype=np.float32)
        features[:, :, :-1] = states.transpose(0, 2, 1)
        features = features.reshape(-1, hidden + 1).take(order, axis=0)

        common = int(np.searchsorted(classes, self.shape.classes))
        parts = [
            (classes[part.start], part) for part in ragged.iter_runs(classes[:common])
        ]
        by_class = weights.to_class @ features.T
        by_token = np.empty((self.shape.class_size, common), dtype=np.float32)
        for number, part in parts:
            np.matmul(weights.to_token[number], features[part].T, out=by_token[:, part])
        log_probabilities = _log_softmax_at(by_class, classes, gradient is not None)
        log_probabilities[:common] += _log_softmax_at(
            by_token, members[:common], gradient is not None
        )
        if gradient is None:
            return order, log_probabilities, None

        gradient.to_class[:] = by_class @ features
        d_features = by_class.T @ weights.to_class
        for number, part in parts:
            gradient.to_token[number] = by_token[:, part] @ features[part]
            d_features[part] += by_token[:, part].T @ weights.to_token[number]
        d_states = np.zeros((steps * lanes, hidden), dtype=np.float32)
        d_states[order] = d_features[:, :-1]
        return (
            order,
            log_probabilities,
            d_states.reshape(steps, lanes, hidden).transpose(0, 2, 1).copy(),
        )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _log_softmax_at(
    logits: np.ndarray, chosen: np.ndarray, leave_gradient: bool
) -> np.ndarray:
    """The log probability of the chosen row in each column. Overwrites the logits, on request with their gradient."""
    picked = (chosen, np.arange(len(chosen)))
    logits -= logits.max(axis=0)
    numerators = logits[picked]
    totals = np.exp(logits, out=logits).sum(axis=0)
    if leave_gradient:
        logits *= 1 / totals
        logits[picked] -= 1
    return numerators - np.log(totals)
