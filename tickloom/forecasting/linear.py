"""The default model: a linear autoregression on the first differences of closing prices."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.forecasting.closes import LOOKBACK

_EXAMPLES_PER_BATCH = 50_000


@dataclass(frozen=True)
class Autoregression:
    """Predicts the next price change from lagged changes using ridge regression.

    Prices are close to a random walk, so the fit is regularized toward the naive forecast of
    repeating the last close: the coefficient at lag ``k`` has a zero-mean prior with a scale of
    about ``prior / k``. The coefficients' L1 norm is capped at ``max_gain``, so forecasts converge
    and a single bad tick cannot make the model overreact. Neither constraint can make the training
    error worse than that of the naive forecast.
    """

    lookback: int = LOOKBACK
    prior: float = 0.2
    max_gain: float = 0.5

    passes = 1

    def summarise(
        self, pass_index: int, state: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        gram_matrix = np.zeros((self.lookback, self.lookback))
        for start in range(0, len(examples), _EXAMPLES_PER_BATCH):
            diffs = np.diff(examples[start : start + _EXAMPLES_PER_BATCH])
            gram_matrix += diffs.T @ diffs
        return np.append(gram_matrix, len(examples))

    def advance(
        self, pass_index: int, state: np.ndarray, summary: np.ndarray
    ) -> np.ndarray:
        gram_matrix = summary[:-1].reshape(self.lookback, -1)
        example_count = summary[-1]
        variance = gram_matrix.diagonal().mean() / example_count
        coefficients = np.zeros(self.lookback - 1)
        if variance > 0:
            lags = np.arange(self.lookback - 1, 0, -1)
            penalty = np.diag(variance * (lags / self.prior) ** 2)
            coefficients = np.linalg.solve(
                gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
            )
            coefficients /= max(1.0, np.abs(coefficients).sum() / self.max_gain)
        # Convert to one weight per close: prediction = last close + sum(coefficient * difference).
        return -np.diff(coefficients, prepend=0, append=-1)

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", windows, weights)

    def __call__(self, window: Column) -> Column:
        return _array_sum(
            F.zip_with(window, "weights", lambda close, weight: close * weight)
        )


def weighted_mean(window: Column) -> Column:
    """Predict the linearly weighted mean of the closes (oldest has weight 1). Needs no training."""
    size = F.size(window)
    return _array_sum(F.transform(window, lambda close, i: close * (i + 1))) / (
        size * (size + 1) / 2
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
