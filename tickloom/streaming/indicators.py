"""Streaming technical indicators and trading signals."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import interval_start
from tickloom.operators.feed import feed_columns, indicator_feed
from tickloom.operators.indicators import with_signals
from tickloom.operators.price_scan import (
    EMPTY_STATE,
    DEFAULT_PERIODS,
    IndicatorState,
    Periods,
    scan_indicators,
)
from tickloom.operators.series import Series
from tickloom.operators.trades import PRICE, QUANTITY, TIME, filter_priced_trades
from tickloom.schemas import SYMBOL, to_ddl
from tickloom.sources.messages import decode_trades, indicator_messages
from tickloom.sources.store import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.folding import Columns, Fold
from tickloom.streaming.runner import NO_TRIGGER_DELAY, log_and_publish, run_batches


def _schema(periods: Periods) -> str:
    trade_ddl = f"seq BIGINT, {SYMBOL} STRING, {TIME} TIMESTAMP, {PRICE} DOUBLE, {QUANTITY} BIGINT"
    return f"{trade_ddl}, {to_ddl(dict.fromkeys(periods.columns, 'DOUBLE'))}"


def indicator_log(
    spark: SparkSession, path: str, periods: Periods = DEFAULT_PERIODS
) -> Table:
    """Return the log table of all published indicator messages."""
    return Table(spark, path, f"{_schema(periods)}, signal STRING")


def start_indicators(
    messages: DataFrame,
    sink: Topic,
    log_path: str,
    state_dir: str,
    periods: Periods = DEFAULT_PERIODS,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Log and publish the indicators and signal for each trade, in arrival order.

    State per symbol has a fixed size: the most recent prices, four averages and two running totals.
    """
    log_table = indicator_log(messages.sparkSession, log_path, periods)
    write_outputs = log_and_publish(log_table, sink, indicator_messages)

    def process_batch(indicators: DataFrame, label: str) -> None:
        write_outputs(
            with_signals(indicators, periods).select(*feed_columns(periods)), label
        )

    fold = Fold(
        [SYMBOL], ["seq"], partial(_update_indicators, periods), _schema(periods)
    )
    return fold.start(
        filter_priced_trades(decode_trades(messages)), process_batch, state_dir, every
    )


def arrival_batch() -> Column:
    """Return a message's arrival batch key: its broker timestamp truncated to the minute."""
    return F.unix_micros(interval_start("received_at"))


def start_batch_indicators(
    messages: DataFrame,
    sink: Topic,
    log_path: str,
    state_dir: str,
    periods: Periods = DEFAULT_PERIODS,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Like ``start_indicators``, but compute each ``arrival_batch`` independently, in time order.

    A micro-batch may contain any number of arrival batches. An arrival batch that spans two
    micro-batches is treated as two separate batches.
    """
    log_table = indicator_log(messages.sparkSession, log_path, periods)

    def process_batch(trades: DataFrame, label: str) -> None:
        series = Series.of(trades, [SYMBOL, "batch"], [TIME, "seq"])
        appended = log_table.append(indicator_feed(series, periods), label)
        sink.publish(indicator_messages(appended.read()), label)

    trades = decode_trades(messages).withColumn("batch", arrival_batch())
    return run_batches(
        filter_priced_trades(trades, "batch"), process_batch, state_dir, every
    )


def _update_indicators(
    periods: Periods, trades: Columns, state: Sequence | None
) -> tuple[Columns, tuple]:
    indicator_state = IndicatorState(*state) if state else EMPTY_STATE
    indicators, indicator_state = scan_indicators(
        periods, trades[PRICE], trades[QUANTITY], indicator_state
    )
    return trades | {name: indicators[name] for name in periods.columns}, tuple(
        indicator_state
    )
