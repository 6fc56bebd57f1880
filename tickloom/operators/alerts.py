"""Price and volume alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import market_date
from tickloom.functions.numbers import percent_change
from tickloom.operators.candles import ONE_MINUTE, tumbling_window
from tickloom.operators.feed import with_indicators
from tickloom.operators.indicators import previous_price
from tickloom.operators.trades import PRICE, QUANTITY, TIME, has_volume, price_series
from tickloom.schemas import BUY, HOLD, SELL, SYMBOL

# Alerts fire above these thresholds: percent price change per trade, and shares per minute.
PRICE_THRESHOLD = 1.0
VOLUME_THRESHOLD = 1000


def price_change() -> Column:
    """Return the percent change from ``prev_price``, or null if ``prev_price`` is null or zero."""
    return percent_change(F.col(PRICE), F.col("prev_price"))


def is_price_jump(threshold: float = PRICE_THRESHOLD) -> Column:
    """Check whether the absolute percent price change is strictly greater than ``threshold``."""
    return F.abs(price_change()) > threshold


def price_jumps(trades: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Select price alerts from batch or streaming trades that have a ``prev_price`` column."""
    return trades.filter(is_price_jump(threshold)).select(
        "seq",
        SYMBOL,
        "trade_id",
        TIME,
        "prev_price",
        F.col(PRICE).alias("current_price"),
        price_change().alias("change_pct"),
    )


def price_alerts(trades: DataFrame, threshold: float = PRICE_THRESHOLD) -> DataFrame:
    """Return trades that moved over ``threshold`` percent from the previous trade by event time."""
    return price_jumps(previous_price(price_series(trades, "trade_id")).rows, threshold)


def window_volumes(
    trades: DataFrame, duration: timedelta = ONE_MINUTE, *extra_aggs: Column
) -> DataFrame:
    """Sum volume per symbol and window, regardless of price, for batch or streaming trades."""
    return (
        trades.filter(has_volume())
        .groupBy(SYMBOL, tumbling_window(duration))
        .agg(F.sum(QUANTITY).alias("total_volume"), *extra_aggs)
        .selectExpr(
            SYMBOL,
            "window.start AS window_start",
            "window.end AS window_end",
            f"* EXCEPT ({SYMBOL}, window)",
        )
    )


def volume_alerts(
    trades: DataFrame,
    threshold: int = VOLUME_THRESHOLD,
    duration: timedelta = ONE_MINUTE,
) -> DataFrame:
    """Return the windows in which a symbol's volume is strictly greater than ``threshold``."""
    return window_volumes(trades, duration).filter(F.col("total_volume") > threshold)


def daily_digest(trades: DataFrame) -> DataFrame:
    """Summarise price alerts, volume alerts and signals per symbol and market date."""
    abs_jump_pct = F.when(is_price_jump(), F.abs(price_change()))
    signal_columns = {f"{label.lower()}_signals": label for label in (BUY, SELL, HOLD)}
    trade_stats = (
        with_indicators(price_series(trades))
        .groupBy(SYMBOL, market_date(TIME).alias("market_date"))
        .agg(
            F.count(abs_jump_pct).alias("price_alert_count"),
            F.max(abs_jump_pct).alias("max_abs_change_pct"),
            *(
                F.count_if(F.col("signal") == label).alias(name)
                for name, label in signal_columns.items()
            ),
        )
    )
    volume_stats = (
        volume_alerts(trades)
        .groupBy(SYMBOL, market_date("window_start").alias("market_date"))
        .agg(
            F.count("*").alias("volume_alert_count"),
            F.max("total_volume").alias("max_minute_volume"),
        )
    )
    return (
        trade_stats.join(volume_stats, [SYMBOL, "market_date"], "full")
        .fillna(0, ["price_alert_count", "volume_alert_count", *signal_columns])
        .select(
            SYMBOL,
            "market_date",
            "price_alert_count",
            "max_abs_change_pct",
            "volume_alert_count",
            "max_minute_volume",
            *signal_columns,
        )
    )
