"""A bidirectional LSTM with a CRF output layer (Huang, Xu and Yu, 2015), including backpropagation and decoding.

Arrays are time-major with the window axis last, so each step is one small matrix product over a batch of windows.
Tags use BIO encoding: 0 is "outside"; entity type ``k`` begins with tag ``2k + 1`` and continues with ``2k + 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

PADDING = 0
_FORBIDDEN_SCORE = np.float32(-1e4)
_WINDOWS_IN_CACHE = 512
_CACHE_LINE = 64


@dataclass
class LstmCrf:
    """A BiLSTM-CRF sequence tagger and its weights.

    Attributes:
        embeddings: Embedding matrix with one column per symbol.
        recurrent: Per-direction weights mapping (embedding, 1, hidden state) to the input, forget and output
            gates and the cell candidate.
        output: Per-direction weights mapping the hidden state to emission scores.
        transitions: Transition scores from the previous tag (row) to the next tag (column).
    """

    embeddings: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, embeddings: np.ndarray, hidden: int, n_kinds: int, rng: np.random.Generator
    ) -> LstmCrf:
        n_tags = 2 * n_kinds + 1
        n_inputs = len(embeddings) + 1 + hidden
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_inputs), (2, 4 * hidden, n_inputs))
        output = rng.normal(0, 0.3, (2, n_tags, hidden))
        weights = (
            embeddings,
            recurrent,
            output,
            np.zeros((n_tags, 1)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*[array.astype(np.float32) for array in weights])

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.recurrent,
            self.output,
            self.bias,
            self.transitions,
        ]

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of windows that may contain a span, their best tags, and each tag's margin over "outside".

        A path can only outscore the all-"outside" path if, at some step, a tag's emission score plus its best
        transitions exceeds that of "outside". Only such windows need Viterbi decoding.
        """
        transitions = self.allowed_transitions()
        gains = transitions - transitions[0, 0]
        best_gain = gains[:, 1:].max(axis=0) + np.maximum(gains[1:, 0], 0)
        window_batches, margin_batches = [], []
        for start in range(0, symbols.shape[1], _WINDOWS_IN_CACHE):
            margins = self.leads(symbols[:, start : start + _WINDOWS_IN_CACHE])
            candidates = np.flatnonzero(
                (margins.max(axis=0).T + best_gain > 0).any(axis=1)
            )
            window_batches.append(start + candidates)
            margin_batches.append(margins.take(candidates, axis=2))
        windows = np.concatenate(window_batches)
        margins = np.concatenate(margin_batches, axis=2)
        margins += _FORBIDDEN_SCORE * (
            symbols.take(windows, axis=1)[:, None] == PADDING
        )
        margins = np.pad(margins, [(0, 0), (1, 0), (0, 0)])
        tags = viterbi(margins, transitions)
        return windows, tags, np.take_along_axis(margins, tags[:, None], axis=1)[:, 0]

    def leads(self, symbols: np.ndarray) -> np.ndarray:
        """Return each entity tag's score margin over "outside" at each step of each window.

        Padding resets the state, so steps past the end of the longest window need only the bias.
        """
        margins = np.empty(
            (len(symbols), len(self.bias) - 1, symbols.shape[1]), self.bias.dtype
        )
        margins[:] = self.bias[1:] - self.bias[0]
        mask = symbols != PADDING
        max_length = np.flatnonzero(mask.any(axis=1)).max(initial=-1) + 1
        embedded = (
            np.ascontiguousarray(self.embeddings.T)
            .take(symbols[:max_length], axis=0)
            .mT
        )
        steps = list(
            zip(embedded, np.multiply(mask, 0.5, dtype=margins.dtype), margins)
        )
        self._add_leads(0, steps, symbols.shape[1])
        self._add_leads(1, steps[::-1], symbols.shape[1])
        return margins

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each step of each window."""
        return self._scores_of(
            np.array([state.copy() for *_, state in self._run(symbols)])
        )

    def allowed_transitions(self) -> np.ndarray:
        """Return ``transitions`` with BIO constraints: an I tag may only follow a B or I tag of the same type."""
        prev_tag, next_tag = np.indices(self.transitions.shape)
        is_allowed = (
            (next_tag == 0)
            | (next_tag % 2 == 1)
            | (prev_tag == next_tag)
            | (prev_tag == next_tag - 1)
        )
        return np.where(is_allowed, self.transitions, _FORBIDDEN_SCORE)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the loss with respect to each array in ``weights``.

        The loss is the CRF negative log-likelihood of ``tags`` plus a per-step cross-entropy term.
        The second term keeps entity scores low on ordinary text, so that ``decode`` can skip Viterbi there.
        """
        tape = [[array.copy() for array in step] for step in self._run(symbols)]
        inputs, gates, cells, states = map(np.array, zip(*tape))
        d_scores, d_transitions = _loss_gradients(
            self._scores_of(states), self.allowed_transitions(), tags
        )
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_gates = self._run_back(
            self.output.mT @ d_outputs,
            gates,
            cells,
            _stack_bidirectional(symbols)[:, :, None] != PADDING,
        )

        embed_dim, n_symbols = self.embeddings.shape
        d_inputs = self.recurrent[:, :, :embed_dim].mT @ d_gates
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        return [
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), n_symbols)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ states.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _scores_of(self, states: np.ndarray) -> np.ndarray:
        return (
            self.output[0] @ states[:, 0] + self.output[1] @ states[::-1, 1] + self.bias
        )

    def _add_leads(
        self, direction: int, steps: list[tuple[np.ndarray, ...]], n_windows: int
    ) -> None:
        """Accumulate one direction's margins in place, using an inference-only version of ``_run``.

        Gates and hidden state are stored at twice their value. Weights applied to the state are halved to compensate,
        and a single multiplication both halves the cell state and resets it at padding.
        """
        embed_dim = len(self.embeddings)
        hidden = self.output.shape[2]
        margin_weights = (self.output[direction, 1:] - self.output[direction, 0]) / 2
        gate_weights = self.recurrent[direction].copy()
        gate_weights[:, embed_dim + 1 :] /= 2
        sizes = embed_dim + 1 + hidden, 4 * hidden, hidden, len(margin_weights)
        inputs, gates, cell, margin_buffer = (
            _aligned_zeros(size, n_windows, gate_weights.dtype) for size in sizes
        )
        inputs[embed_dim] = 1
        embedding = inputs[:embed_dim]
        state = inputs[embed_dim + 1 :]
        sigmoids, (input_gate, forget_gate, output_gate, candidate) = gates[
            : 3 * hidden
        ], np.split(gates, 4)
        for embedded, half_mask, margins in steps:
            embedding[:] = embedded
            np.tanh(np.matmul(gate_weights, inputs, out=gates), out=gates)
            sigmoids += 1
            candidate *= input_gate
            cell *= forget_gate
            cell += candidate
            cell *= half_mask
            np.tanh(cell, out=state)
            state *= output_gate
            margins += np.matmul(margin_weights, state, out=margin_buffer)

    def _run(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's inputs, gates, cell state and hidden state for both directions. Padding resets the state.

        The arrays are reused across steps to keep them in the CPU cache.
        """
        n_windows = symbols.shape[1]
        embed_dim = len(self.embeddings)
        hidden = self.output.shape[2]
        inputs = np.ones((2, embed_dim + 1 + hidden, n_windows), self.recurrent.dtype)
        gates = np.empty((2, 4 * hidden, n_windows), inputs.dtype)
        cell, state = np.zeros((2, 2, hidden, n_windows), inputs.dtype)
        sigmoids, (input_gate, forget_gate, output_gate, candidate) = gates[
            :, : 3 * hidden
        ], np.split(gates, 4, axis=1)
        for current in _stack_bidirectional(symbols):
            inputs[:, :embed_dim], inputs[:, embed_dim + 1 :] = (
                self.embeddings.take(current, axis=1).swapaxes(0, 1),
                state,
            )
            np.tanh(np.matmul(self.recurrent, inputs, out=gates), out=gates)
            # (tanh(x) + 1) / 2 equals sigmoid(2x), so one fast tanh call covers all four gates.
            sigmoids += 1
            sigmoids *= 0.5
            cell *= forget_gate
            cell += input_gate * candidate
            cell *= (current[:, None] != PADDING).astype(cell.dtype)
            np.multiply(output_gate, np.tanh(cell), out=state)
            yield inputs, gates, cell, state

    def _run_back(
        self,
        d_states: np.ndarray,
        gates: np.ndarray,
        cells: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate through time and return the gradient with respect to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
        gated = (
            (input_gate, candidate),
            (forget_gate, prev_cells),
            (output_gate, tanh_cells),
        )
        gate_derivatives = [2 * gate * (1 - gate) * value for gate, value in gated]
        d_gates = np.concatenate(
            [*gate_derivatives, input_gate * (1 - candidate**2)], axis=2
        )
        state_derivatives = output_gate * (1 - tanh_cells**2)
        hidden_weights_t = np.ascontiguousarray(
            self.recurrent[:, :, len(self.embeddings) + 1 :].mT
        )
        d_state_next = d_cell_next = 0
        for step in reversed(range(len(gates))):
            d_state = d_states[step] + d_state_next
            d_cell = (d_state * state_derivatives[step] + d_cell_next) * mask[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state_next = hidden_weights_t @ d_gates[step]
            d_cell_next = d_cell * forget_gate[step]
        return d_gates


def _aligned_zeros(n_rows: int, n_columns: int, dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned zero matrix, so that SIMD accesses need not span two cache lines."""
    n_bytes = n_rows * n_columns * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE
    return buffer[offset : offset + n_bytes].view(dtype).reshape(n_rows, n_columns)


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1]], axis=1)


def _loss_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using the scaled forward-backward algorithm."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    local_probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for step in range(len(exp_scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale = forward[step].sum(axis=0)
        forward[step] /= scale
        exp_scores[step] /= scale
    for step in reversed(range(1, len(exp_scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    return (forward * backward + local_probs - 2 * observed).astype(
        scores.dtype
    ), expected_transitions - observed_transitions


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window."""
    path_scores = scores.copy()
    transition_scores = transitions[:, :, None]
    for previous, current in zip(path_scores, path_scores[1:]):
        current += (previous[:, None] + transition_scores).max(axis=0)
    tags = np.empty((len(path_scores), path_scores.shape[2]), np.intp)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for step in reversed(range(len(path_scores) - 1)):
        tags[step] = (path_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def fit(
    network: LstmCrf,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place on random batches of windows, using Adam with a learning rate that decays to zero.

    Gradients are clipped to norm 1 (Pascanu, Mikolov and Bengio, 2013), so a single batch cannot destabilise training.
    """
    batch_size = 32
    initial_lr = 0.03
    beta1 = 0.9
    beta2 = 0.98
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=batch_size)
        lr = (
            initial_lr
            * min(1, 2 * (1 - step / steps))
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        gradients = _clip_gradients(
            network.gradients(symbols[:, batch], tags[:, batch])
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)


def _clip_gradients(gradients: list[np.ndarray]) -> list[np.ndarray]:
    global_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
    return [gradient / max(global_norm, 1) for gradient in gradients]
