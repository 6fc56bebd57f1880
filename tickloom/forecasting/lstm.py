"""A small LSTM ``Learner`` that can be used in place of the linear model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.forecasting.closes import LOOKBACK

# Adam's decay rates for the first and second moments of the gradient (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

_EXAMPLES_PER_BATCH = 1024


@dataclass(frozen=True)
class Lstm:
    """Single-layer LSTM with a linear readout that predicts the next price change from past changes.

    Changes are normalised by the series' root mean square (RMS) change. The weight vector packs the
    gate matrix, the readout weights and the RMS. The first training pass computes the RMS, each
    following pass takes one full-batch gradient step, and the last solves for the readout weights.
    """

    lookback: int = LOOKBACK
    hidden: int = 4
    steps: int = 5
    learning_rate: float = 0.05
    seed: int = 0

    @property
    def passes(self) -> int:
        return self.steps + 2

    def summarise(
        self, pass_idx: int, state: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        return np.append(
            sum(
                self._sums(pass_idx, state, batch) for batch in _split_batches(examples)
            ),
            len(examples),
        )

    def advance(
        self, pass_idx: int, state: np.ndarray, summary: np.ndarray
    ) -> np.ndarray:
        """Return the updated state, which includes Adam's moment estimates until the final pass."""
        sums, count = summary[:-1], summary[-1]
        if pass_idx == 0:
            size = 4 * self.hidden * (self.hidden + 2) + self.hidden
            weights = np.random.default_rng(self.seed).normal(0, 0.3, size)
            return np.concatenate(
                [weights, np.zeros(2 * size), [np.sqrt(sums[0] / count) or 1.0]]
            )
        (weights, first_moment, second_moment), rms = (
            state[:-1].reshape(3, -1),
            state[-1:],
        )
        if pass_idx > self.steps:
            # Ridge regression fits no worse than the naive last-close baseline, even after few steps.
            products = sums.reshape(self.hidden, -1)
            readout = np.linalg.solve(
                products[:, :-1] + np.eye(self.hidden), products[:, -1]
            )
            return np.concatenate([weights[: -self.hidden], readout, rms])
        first_moment = first_moment + (1 - _MEAN_DECAY) * (sums / count - first_moment)
        second_moment = second_moment + (1 - _SQUARE_DECAY) * (
            (sums / count) ** 2 - second_moment
        )
        size = np.sqrt(second_moment / (1 - _SQUARE_DECAY**pass_idx)) + 1e-8
        weights = (
            weights
            - self.learning_rate * first_moment / (1 - _MEAN_DECAY**pass_idx) / size
        )
        return np.concatenate([weights, first_moment, second_moment, rms])

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        network_weights, rms = weights[:-1], weights[-1]
        change = network_weights[-self.hidden :] @ self._features(
            network_weights, windows, rms
        )
        return windows[:, -1] + change * rms

    def __call__(self, window: Column) -> Column:
        @F.pandas_udf("double")
        def predict_rows(weights: pd.Series, windows: pd.Series) -> pd.Series:
            row_weights = np.stack(weights)
            closes = np.stack(windows)
            gate_weights = row_weights[:, : -self.hidden - 1].reshape(
                len(row_weights), 4 * self.hidden, -1
            )
            outputs, _ = self._forward(
                gate_weights, np.diff(closes) / row_weights[:, -1:]
            )
            changes = (row_weights[:, -self.hidden - 1 : -1] * outputs.T).sum(axis=1)
            return pd.Series(closes[:, -1] + changes * row_weights[:, -1])

        return predict_rows("weights", window)

    def gradient(self, weights: np.ndarray, changes: np.ndarray) -> np.ndarray:
        """Return the gradient of half the mean squared error, with each row's last change as the target."""
        gate_weights, readout = self._unpack(weights)
        output, tape = self._forward(gate_weights, changes[:, :-1], taped=True)
        inputs, gates, prev_cell, cell_tanh = (part[:-1] for part in tape)
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=1)
        error = (readout @ output - changes[:, -1]) / len(changes)

        # Local derivatives do not depend on later time steps, so vectorise them over the whole tape.
        # Notation: c is the cell state, h the hidden state and z the candidate's pre-activation.
        dc_dprev = forget_gate.copy()
        dh_dc = out_gate * (1 - cell_tanh**2)
        dc_dz = in_gate * (1 - candidate**2)
        for gate, gated_value in (
            (in_gate, candidate),
            (forget_gate, prev_cell),
            (out_gate, cell_tanh),
        ):
            gate *= 1 - gate
            gate *= gated_value
            gate *= 2
        candidate[:] = dc_dz
        d_hidden = np.outer(readout, error)
        d_cell = np.zeros_like(output)
        recurrent_weights = gate_weights[:, : self.hidden].T.copy()
        steps = (
            part[::-1]
            for part in (
                gates,
                in_gate,
                forget_gate,
                out_gate,
                candidate,
                dh_dc,
                dc_dprev,
            )
        )
        for d_gates, d_in, d_forget, d_out, d_candidate, dh_dc_t, dc_dprev_t in zip(
            *steps, strict=True
        ):
            d_cell += d_hidden * dh_dc_t
            d_in *= d_cell
            d_forget *= d_cell
            d_out *= d_hidden
            d_candidate *= d_cell
            d_cell *= dc_dprev_t
            d_hidden = recurrent_weights.dot(d_gates)
        return np.append(
            (gates @ inputs.transpose(0, 2, 1)).sum(axis=0), output @ error
        )

    def _forward(
        self, gate_weights: np.ndarray, changes: np.ndarray, taped: bool = False
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each window's final hidden state and a tape of inputs, gates, cells and tanh(cells).

        ``gate_weights`` is either one shared matrix or one matrix per window. If ``taped`` is true,
        every time step is recorded for backpropagation; otherwise each overwrites the previous one.
        """
        matmul = np.dot if gate_weights.ndim == 2 else partial(np.einsum, "wgi,iw->gw")
        hidden_size, (batch_size, seq_len) = self.hidden, changes.shape
        buffer = np.empty(
            (seq_len + 1 if taped else 1, 7 * hidden_size + 2, batch_size)
        )
        tape = np.split(
            buffer, [hidden_size + 2, 5 * hidden_size + 2, 6 * hidden_size + 2], axis=1
        )
        inputs, gates, cells, cell_tanh = tape
        buffer[0], inputs[:, -1], scaled_weights = 0, 1, -2 * gate_weights
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=1)
        with np.errstate(over="ignore"):
            for step, change in enumerate(changes.T):
                idx, next_idx = (step, step + 1) if taped else (0, 0)
                inputs[idx, hidden_size] = change
                _logistic(matmul(scaled_weights, inputs[idx], out=gates[idx]))
                cell = np.multiply(forget_gate[idx], cells[idx], out=cells[next_idx])
                cell += in_gate[idx] * _logistic_to_tanh(candidate[idx])
                activation = _logistic_to_tanh(
                    _logistic(np.multiply(cell, -2.0, out=cell_tanh[idx]))
                )
                np.multiply(
                    out_gate[idx], activation, out=inputs[next_idx, :hidden_size]
                )
        return inputs[-1, :hidden_size].copy(), tape

    def _features(
        self, weights: np.ndarray, windows: np.ndarray, rms: float
    ) -> np.ndarray:
        gate_weights, _ = self._unpack(weights)
        batches = _split_batches(windows)
        return np.hstack(
            [self._forward(gate_weights, np.diff(batch) / rms)[0] for batch in batches]
        )

    def _sums(
        self, pass_idx: int, state: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        if pass_idx == 0:
            return np.mean(np.diff(examples) ** 2) * len(examples)
        weights = state[: len(state) // 3]
        changes = np.diff(examples) / state[-1]
        if pass_idx <= self.steps:
            return self.gradient(weights, changes) * len(examples)
        features = self._features(weights, examples[:, :-1], state[-1])
        return features @ np.vstack([features, changes[:, -1]]).T

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            weights[: -self.hidden].reshape(4 * self.hidden, -1),
            weights[-self.hidden :],
        )


def _logistic(exponents: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(x))`` in place."""
    np.exp(exponents, out=exponents)
    exponents += 1.0
    return np.divide(1.0, exponents, out=exponents)


def _logistic_to_tanh(values: np.ndarray) -> np.ndarray:
    """Convert logistic outputs to tanh in place, at half the cost of ``np.tanh``."""
    values += values
    values -= 1.0
    return values


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _EXAMPLES_PER_BATCH]
        for start in range(0, len(rows), _EXAMPLES_PER_BATCH)
    ]
