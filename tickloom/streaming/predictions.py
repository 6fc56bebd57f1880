"""Streaming predictions of each stock's next one-minute close."""

from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.closes import LOOKBACK
from tickloom.forecasting.predict import Model
from tickloom.operators.bars import filter_valid_minute_bars
from tickloom.schemas import SYMBOL
from tickloom.sources.messages import encode_predictions
from tickloom.sources.topics import Topic
from tickloom.streaming.folding import Columns, Fold
from tickloom.streaming.runner import NO_TRIGGER_DELAY

PREDICTION_SCHEMA = (
    f"{SYMBOL} STRING, bar_time TIMESTAMP, seq BIGINT, close_price DOUBLE, "
    "predicted_close DOUBLE, previous_prediction DOUBLE"
)


def start_predictions(
    feed: DataFrame,
    model: Model,
    sink: Topic,
    state_dir: str,
    lookback: int = LOOKBACK,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """For each new minute bar, publish the predicted next close and the prediction for that bar.

    Late, revised and duplicate bars are ignored. Predictions for a stock start once it has
    ``lookback`` closes.
    """
    bars = filter_valid_minute_bars(feed).selectExpr(
        SYMBOL, "seq", "unix_micros(bar_time) AS minute", "close_price"
    )
    previous_prediction = F.when(
        F.size("closes") > lookback, model(F.slice("closes", 1, lookback))
    )

    def process_batch(windows: DataFrame, label: str) -> None:
        predictions = windows.select(
            SYMBOL,
            F.timestamp_micros("minute").alias("bar_time"),
            "seq",
            F.element_at("closes", -1).alias("close_price"),
            model(F.slice("closes", -lookback, lookback)).alias("predicted_close"),
            previous_prediction.alias("previous_prediction"),
        )
        sink.publish(encode_predictions(predictions), label)

    schema = f"{SYMBOL} STRING, seq BIGINT, minute BIGINT, closes ARRAY<DOUBLE>"
    fold = Fold([SYMBOL], ["seq"], partial(_build_lookback_windows, lookback), schema)
    return fold.start(bars, process_batch, state_dir, every)


def _build_lookback_windows(
    lookback: int, bars: Columns, state: list | None
) -> tuple[Columns, tuple]:
    """Build a window of each bar's close and up to ``lookback`` preceding closes.

    A bar is skipped unless its time is later than that of every bar received before it.
    """
    latest_minute, previous_closes = state or (np.iinfo(np.int64).min, [])
    minutes = bars["minute"]
    running_max = np.maximum.accumulate(np.append(latest_minute, minutes))
    accepted_indices = np.flatnonzero(minutes > running_max[:-1])
    closes = np.append(previous_closes, bars["close_price"][accepted_indices])
    window_ends = np.arange(len(previous_closes), len(closes)) + 1
    output_indices = accepted_indices[window_ends >= lookback]
    windows = {
        **{name: bars[name][output_indices] for name in (SYMBOL, "seq", "minute")},
        "closes": [
            closes[max(end - lookback - 1, 0) : end]
            for end in window_ends[window_ends >= lookback]
        ],
    }
    return windows, (int(running_max[-1]), closes[-lookback:].tolist())
