"""Streaming OHLCV aggregation: minute candles from trades and daily candles from minute bars."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MARKET_ZONE, market_date
from tickloom.operators import keyed
from tickloom.operators.bars import filter_valid_minute_bars
from tickloom.operators.candles import ONE_MINUTE, as_interval, candles
from tickloom.operators.trades import ALLOWED_LATENESS, TIME, is_priced
from tickloom.schemas import DOUBLE_PRICES, PRICE_COLUMNS, SYMBOL
from tickloom.sources.messages import encode_candles, encode_day_candles, decode_trades
from tickloom.sources.topics import Topic
from tickloom.streaming.folding import Columns, Fold
from tickloom.streaming.runner import (
    NO_TRIGGER_DELAY,
    run_batches,
    with_clamped_watermark,
)

CANDLE_SCHEMA = f"{SYMBOL} STRING, start_time TIMESTAMP, end_time TIMESTAMP, {DOUBLE_PRICES}, volume BIGINT"
DAY_CANDLE_SCHEMA = (
    f"{SYMBOL} STRING, bar_date DATE, {DOUBLE_PRICES}, volumes BIGINT, bar_count BIGINT"
)

# Each day's bars are stored in state as a single packed array.
_BAR_DTYPE = np.dtype(
    [
        ("minute", "<i8"),
        ("seq", "<i8"),
        *((name, "<f8") for name in PRICE_COLUMNS),
        ("volumes", "<i8"),
    ]
)


def start_candles(
    messages: DataFrame,
    sink: Topic,
    state_dir: str,
    width: timedelta = ONE_MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = ONE_MINUTE,
) -> StreamingQuery:
    """Publish a candle whenever trades update it, and evict its state after ``lateness``."""
    trades = with_clamped_watermark(
        decode_trades(messages).filter(is_priced()), TIME, lateness
    )
    trades = trades.withColumn("open_until", F.window("clock", as_interval(width)))
    return run_batches(
        candles(trades, width, also_by=["open_until"]).drop(
            "open_until", "trade_count"
        ),
        lambda batch_df, label: sink.publish(encode_candles(batch_df), label),
        state_dir,
        every,
        output_mode="update",
    )


def start_day_candles(
    feed: DataFrame,
    sink: Topic,
    state_dir: str,
    zone: str = MARKET_ZONE,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Publish a symbol's daily candle whenever a new, late or revised minute bar changes it.

    A revision can lower the high, so the state holds the day's minute bars instead of the aggregate.
    """
    bars = filter_valid_minute_bars(feed).select(
        SYMBOL,
        market_date("bar_time", zone).alias("bar_date"),
        F.unix_micros("bar_time").alias("minute"),
        *_BAR_DTYPE.names[1:],
    )
    keys = [SYMBOL, "bar_date"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.publish(
            encode_day_candles(keyed.latest(batch_df, keys, "seq").drop("seq")), label
        )

    fold = Fold(
        keys,
        ["seq"],
        _update_day_candle,
        f"{DAY_CANDLE_SCHEMA}, seq BIGINT",
        period="bar_date",
    )
    return fold.start(bars, process_batch, state_dir, every)


def _update_day_candle(
    arrived: Columns, state: Sequence | None
) -> tuple[Columns, tuple]:
    previous_bars = np.frombuffer(bytes.fromhex(state[0] if state else ""), _BAR_DTYPE)
    new_bars = np.rec.fromarrays(
        [arrived[name] for name in _BAR_DTYPE.names], _BAR_DTYPE
    )
    versions = np.concatenate([previous_bars, new_bars])
    versions = versions[np.lexsort([versions["seq"], versions["minute"]])]
    bars = versions[np.append(np.diff(versions["minute"]) != 0, True)]

    candle = _aggregate_day_candle(bars)
    is_unchanged = state is not None and candle == _aggregate_day_candle(previous_bars)
    output = {name: arrived[name][-1:] for name in (SYMBOL, "bar_date", "seq")}
    output |= {name: [value] for name, value in candle.items()}
    return {} if is_unchanged else output, (bars.tobytes().hex(),)


def _aggregate_day_candle(bars: np.ndarray) -> dict:
    return {
        "open_price": bars["open_price"][0],
        "high_price": bars["high_price"].max(),
        "low_price": bars["low_price"].min(),
        "close_price": bars["close_price"][-1],
        "volumes": bars["volumes"].sum(),
        "bar_count": len(bars),
    }
