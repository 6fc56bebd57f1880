"""Compute technical indicators from ordered prices, for both batch and streaming jobs.

Exponential moving averages are recurrences, which window functions cannot express, and streaming
queries do not support window functions. A fixed-size ``IndicatorState`` is carried between batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Replaces a zero average loss in RSI to avoid division by zero.
LOSS_EPSILON = 1e-9


@dataclass(frozen=True)
class Periods:
    """Indicator periods in rows, and the Bollinger Band width in standard deviations."""

    sma: int = 10
    ema: int = 10
    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    bands: int = 20
    band_width: float = 2.0

    @property
    def reach(self) -> int:
        """The lookback, in rows, required by the rolling-window indicators."""
        return max(self.sma - 1, self.bands - 1, self.rsi + 1)

    @property
    def decays(self) -> list[float]:
        """Decay factors (``1 - alpha``) of the base, fast, slow and signal EMAs."""
        spans = self.ema, self.macd_fast, self.macd_slow, self.macd_signal
        return [1 - 2 / (span + 1) for span in spans]

    @property
    def columns(self) -> list[str]:
        """Names of the nine indicator columns, in output order."""
        base_columns = [f"sma_{self.sma}", f"ema_{self.ema}", "vwap", f"rsi_{self.rsi}"]
        return [
            *base_columns,
            "macd_line",
            "macd_signal",
            "macd_hist",
            "bb_upper",
            "bb_lower",
        ]

    @property
    def averages(self) -> list[str]:
        """Names of the four EMA-based indicator columns."""
        return [f"ema_{self.ema}", "macd_line", "macd_signal", "macd_hist"]


DEFAULT_PERIODS = Periods()


class IndicatorState(NamedTuple):
    """State needed to continue computing a series' indicators in the next batch."""

    recent: list[float]
    # The base, fast and slow EMAs minus the last price, followed by the MACD signal.
    gaps: list[float]
    value: float
    quantity: int


EMPTY_STATE = IndicatorState([], [0.0] * 4, 0.0, 0)


def scan_indicators(
    periods: Periods,
    prices: np.ndarray,
    quantities: np.ndarray,
    state: IndicatorState,
    series_starts: Sequence[int] = (),
    averages_only: bool = False,
) -> tuple[dict[str, np.ndarray], IndicatorState]:
    """Return the indicators and ``prev_price`` (NaN where undefined), plus the updated state.

    The rows continue from ``state``; a new series begins at each index in ``series_starts``.
    """
    history_len = len(state.recent)
    all_prices = np.append(state.recent, prices)
    positions = _positions_in_series(
        len(all_prices), np.array(series_starts, np.int64) + history_len
    )
    changes = np.where(positions > 0, np.diff(all_prices, prepend=0), 0)
    positions = positions[history_len:]

    *decays, signal_decay = periods.decays
    ema_offsets = [
        _decayed_cumsum(-d * changes[history_len:], d, positions, offset)
        for d, offset in zip(decays, state.gaps)
    ]
    macd = ema_offsets[1] - ema_offsets[2]
    signal = _decayed_cumsum(
        (1 - signal_decay) * macd, signal_decay, positions, state.gaps[3]
    )

    cum_value = _decayed_cumsum(prices * quantities, 1, positions, state.value)
    cum_quantity = _decayed_cumsum(quantities, 1, positions, state.quantity)
    ema_state = [float(component[-1]) for component in (*ema_offsets, signal)]
    recent_prices = all_prices[-min(periods.reach, positions[-1] + 1) :].tolist()
    new_state = IndicatorState(
        recent_prices, ema_state, float(cum_value[-1]), int(cum_quantity[-1])
    )
    if averages_only:
        return (
            dict(
                zip(
                    periods.averages,
                    (prices + ema_offsets[0], macd, signal, macd - signal),
                )
            ),
            new_state,
        )

    def build_windows(
        values: np.ndarray, size: int, baseline: np.ndarray | float = 0.0
    ) -> np.ndarray:
        windows = sliding_window_view(np.append(np.zeros(size - 1), values), size)[
            history_len:
        ]
        return np.where(
            np.arange(size)[::-1] <= positions[:, None], windows - baseline, 0
        )

    def rolling_mean(windows: np.ndarray) -> np.ndarray:
        return windows.sum(axis=1) / np.minimum(positions + 1, windows.shape[1])

    # Subtract the current price so that constant prices produce no floating-point error.
    sma = prices + rolling_mean(build_windows(all_prices, periods.sma, prices[:, None]))
    offsets = build_windows(all_prices, periods.bands, prices[:, None])
    mean_offset = rolling_mean(offsets)
    dof = np.where(positions > 0, np.minimum(positions, periods.bands - 1), np.nan)
    half_width = periods.band_width * np.sqrt(
        (rolling_mean(offsets**2) - mean_offset**2) * (1 + 1 / dof)
    )

    rsi_windows = build_windows(changes, periods.rsi + 1)
    avg_gain = rolling_mean(np.maximum(rsi_windows, 0))
    avg_loss = rolling_mean(np.maximum(-rsi_windows, 0))
    rsi = 100 - 100 / (1 + avg_gain / np.where(avg_loss == 0, LOSS_EPSILON, avg_loss))

    vwap = cum_value / np.where(cum_quantity == 0, np.nan, cum_quantity)
    middle_band = prices + mean_offset
    values = (sma, prices + ema_offsets[0], vwap, rsi, macd, signal, macd - signal)
    columns = dict(
        zip(
            periods.columns,
            (*values, middle_band + half_width, middle_band - half_width),
            strict=True,
        )
    )
    columns["prev_price"] = np.where(
        positions > 0, np.roll(all_prices, 1)[history_len:], np.nan
    )
    return columns, new_state


def _positions_in_series(length: int, series_starts: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its series."""
    start_indices = np.zeros(length, np.int64)
    start_indices[series_starts] = series_starts
    return np.arange(length) - np.maximum.accumulate(start_indices)


def _decayed_cumsum(
    terms: np.ndarray, decay: float, positions: np.ndarray, initial: float
) -> np.ndarray:
    """Compute ``sums[t] = terms[t] + decay * sums[t - 1]`` per series by recursive doubling."""
    sums = terms.copy()
    stride = 1
    max_stride = min(positions.max(), len(terms) - 1)
    if positions[0]:
        sums[0] += decay * initial
    while decay and stride <= max_stride:
        sums[stride:] += np.where(
            positions[stride:] >= stride, decay * sums[:-stride], 0
        )
        stride, decay = stride * 2, decay * decay
    return sums


def chain(
    periods: Periods,
    prev_state: IndicatorState,
    first_price: float,
    length: int,
    segment_state: IndicatorState,
) -> IndicatorState:
    """Merge ``prev_state`` with the state of the next segment, which was scanned independently.

    EMAs are linear in their history, so the contribution of ``prev_state`` decays over the segment.
    """
    _, fast_decay, slow_decay, signal_decay = periods.decays
    transition = np.diag(periods.decays)
    transition[3, 1:3] = (1 - signal_decay) * fast_decay, (
        signal_decay - 1
    ) * slow_decay
    delta = first_price - prev_state.recent[-1] if prev_state.recent else 0
    decayed = np.linalg.matrix_power(transition, length) @ np.subtract(
        prev_state.gaps, [delta, delta, delta, 0]
    )
    return IndicatorState(
        (prev_state.recent + segment_state.recent)[-periods.reach :],
        (decayed + segment_state.gaps).tolist(),
        prev_state.value + segment_state.value,
        prev_state.quantity + segment_state.quantity,
    )
