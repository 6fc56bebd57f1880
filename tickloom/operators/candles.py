"""Candles from trades."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, micros
from tickloom.functions.ohlc import aggregate_ohlc
from tickloom.operators.trades import PRICE, QUANTITY, TIME, is_priced
from tickloom.schemas import SYMBOL

ONE_MINUTE = timedelta(minutes=1)


def as_interval(duration: timedelta) -> str:
    """A duration in the words that windows, watermarks and triggers take."""
    return f"{micros(duration)} microseconds"


def tumbling_window(width: timedelta) -> Column:
    """The clock-aligned ``window`` of that width which holds a trade's time."""
    return F.window(TIME, as_interval(width))


def candles(
    trades: DataFrame,
    width: timedelta = ONE_MINUTE,
    ties_by: Sequence[str] = (PRICE,),
    also_by: Sequence[str] = (),
) -> DataFrame:
    """One candle per symbol, interval and any ``also_by`` columns, from a table or a stream.

    Among trades with the same time, the lowest ``ties_by`` opens and the highest closes. For the
    matcher's own trades, where one sweep shares a time, pass ``seq`` and ``fill_no``.
    """
    order = F.struct(TIME, *ties_by)
    return (
        trades.filter(is_priced())
        .groupBy(SYMBOL, tumbling_window(width), *also_by)
        .agg(
            F.min_by(PRICE, order).alias("open_price"),
            F.max(PRICE).alias("high_price"),
            F.min(PRICE).alias("low_price"),
            F.max_by(PRICE, order).alias("close_price"),
            F.sum(QUANTITY).alias("volume"),
            F.count("*").alias("trade_count"),
        )
        .selectExpr(
            SYMBOL,
            "window.start AS start_time",
            "window.end AS end_time",
            f"* EXCEPT ({SYMBOL}, window)",
        )
    )


def candles_by_width(
    trades: DataFrame, minutes: Sequence[int] = (1, 5, 30, 60)
) -> DataFrame:
    """Candles of several widths. The trades are read once; wider candles fold the finest ones."""
    finest = candles(trades, timedelta(minutes=math.gcd(*minutes)))
    width = F.col("interval_minutes")
    start = interval_start("start_time", width)
    end = F.timestamp_seconds(F.unix_seconds(start) + width * 60)
    return (
        finest.withColumn("interval_minutes", F.explode(F.lit(list(minutes))))
        .groupBy(SYMBOL, width, start.alias("start_time"), end.alias("end_time"))
        .agg(
            *aggregate_ohlc("start_time"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
        )
    )
