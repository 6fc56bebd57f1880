"""Individual technical indicators as window functions, and the signals derived from them.

Each indicator takes and returns a ``Series``, as built by ``trades.price_series``, so that several
can share one shuffle. EMA and MACD are in ``feed``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.signals import (
    OVERBOUGHT,
    OVERSOLD,
    combined_signal,
    range_signal,
    trend_signal,
)
from tickloom.operators.price_scan import LOSS_EPSILON, Periods
from tickloom.operators.series import Series
from tickloom.operators.trades import PRICE, QUANTITY


def previous_price(series: Series, price: str = PRICE) -> Series:
    """Add ``prev_price``, the previous row's price."""
    return series.trailing(1, lambda window: {"prev_price": F.lag(price).over(window)})


def sma(series: Series, period: int = Periods.sma, price: str = PRICE) -> Series:
    """Add ``sma_PERIOD``: the simple moving average of up to ``period`` most recent prices."""

    def rolling_mean(window: WindowSpec) -> dict[str, Column]:
        return {f"sma_{period}": F.avg(price).over(window.rowsBetween(1 - period, 0))}

    return series.trailing(period - 1, rolling_mean)


def bollinger_bands(
    series: Series,
    period: int = Periods.bands,
    width: float = Periods.band_width,
    price: str = PRICE,
) -> Series:
    """Add ``sma_PERIOD``, ``bb_upper`` and ``bb_lower``.

    The bands lie ``width`` sample standard deviations above and below the moving average.
    """
    sma_column = f"sma_{period}"

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        return {
            sma_column: F.avg(price).over(frame),
            "deviation": F.stddev_samp(price).over(frame),
        }

    band_offset = F.col("deviation") * width
    return series.trailing(period - 1, rolling_stats).with_columns(
        bb_upper=F.col(sma_column) + band_offset,
        bb_lower=F.col(sma_column) - band_offset,
    )


def rsi(series: Series, period: int = Periods.rsi, price: str = PRICE) -> Series:
    """Add ``rsi_PERIOD``, computed from simple means of the last ``period + 1`` gains and losses.

    The first row counts as no change, so RSI is 0 there and over any window of constant prices.
    """

    def rolling_gain_and_loss(window: WindowSpec) -> dict[str, Column]:
        change = F.col(price) - F.lag(price).over(window)
        frame = window.rowsBetween(-period, 0)
        return {
            "mean_gain": F.avg(F.greatest(change, F.lit(0.0))).over(frame),
            "mean_loss": F.avg(F.greatest(-change, F.lit(0.0))).over(frame),
        }

    rsi_expr = F.expr(
        f"100 - 100 / (1 + mean_gain / IF(mean_loss = 0, {LOSS_EPSILON}, mean_loss))"
    )
    return series.trailing(period + 1, rolling_gain_and_loss).with_columns(
        **{f"rsi_{period}": rsi_expr}
    )


def vwap(series: Series, name: str = "vwap", within: Sequence[str] = ()) -> Series:
    """Add the running volume-weighted average price and ``NAME_quantity``, the cumulative volume.

    VWAP resets whenever the ``within`` columns change, and is null until some volume has traded.
    """
    totals = {
        f"{name}_value": (F.sum, F.col(PRICE) * F.col(QUANTITY)),
        f"{name}_quantity": (F.sum, QUANTITY),
    }
    return series.running(within, **totals).with_columns(
        **{name: F.try_divide(*totals)}
    )


def with_signals(indicators: DataFrame, periods: Periods) -> DataFrame:
    """Add one signal per indicator and a combined signal, in which any BUY takes precedence.

    Signals are based on levels, not crossovers. ``signal_without_macd`` combines only the SMA, RSI
    and Bollinger Band signals.
    """
    price = F.col(PRICE)
    signals = {
        "signal_sma": trend_signal(price, F.col(f"sma_{periods.sma}")),
        "signal_rsi": range_signal(F.col(f"rsi_{periods.rsi}"), OVERSOLD, OVERBOUGHT),
        "signal_macd": trend_signal(F.col("macd_line"), F.col("macd_signal")),
        "signal_bb": range_signal(price, F.col("bb_lower"), F.col("bb_upper")),
    }
    return indicators.withColumns(signals).withColumns(
        {
            "signal": combined_signal(*signals),
            "signal_without_macd": combined_signal(
                "signal_sma", "signal_rsi", "signal_bb"
            ),
        }
    )
