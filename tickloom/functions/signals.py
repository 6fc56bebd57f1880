"""BUY, SELL and HOLD signals derived from technical indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import BUY, HOLD, SELL

# Floating-point comparison tolerance, so that summation order cannot flip a signal.
TOLERANCE = 1e-9

# RSI thresholds for oversold and overbought stocks.
OVERSOLD, OVERBOUGHT = 30, 70


def trend_signal(value: Column, baseline: Column) -> Column:
    """Return BUY above the baseline, SELL below it, and HOLD for ties and nulls."""
    diff = value - baseline
    return F.when(diff > TOLERANCE, BUY).when(diff < -TOLERANCE, SELL).otherwise(HOLD)


def range_signal(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Return BUY below the range, SELL above it, and HOLD within it or for nulls."""
    return (
        F.when(value - lower < -TOLERANCE, BUY)
        .when(value - upper > TOLERANCE, SELL)
        .otherwise(HOLD)
    )


def combined_signal(*signal_cols: str) -> Column:
    """Return BUY if any signal column is BUY, else SELL if any is SELL, else HOLD."""
    columns = [F.col(name) for name in signal_cols]
    return (
        F.when(F.lit(BUY).isin(*columns), BUY)
        .when(F.lit(SELL).isin(*columns), SELL)
        .otherwise(HOLD)
    )
