"""Encoders and decoders for the JSON messages exchanged by the platform's services.

Decoders take a batch or streaming DataFrame with a ``payload`` column. Encoders return a DataFrame
that a ``Topic`` can publish.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json
from tickloom.functions.clock import MARKET_ZONE, to_local_timestamp
from tickloom.functions.ids import composite_id
from tickloom.functions.numbers import finite_or_null
from tickloom.schemas import (
    CANCEL,
    COMMAND_FIELDS,
    EVENT_FIELDS,
    NEW,
    PRICE_COLUMNS,
    SYMBOL,
    TRADE_FIELDS,
)
from tickloom.sources.topics import encode_messages

# Published trades also include the columns that order fills within a symbol.
FILL_FIELDS = {**TRADE_FIELDS, "seq": "BIGINT", "fill_no": "BIGINT"}

_ORDER_FIELDS = ("order_id", "user_id", SYMBOL, "order_type", "price", "quantity")


def filter_by_topic(log: DataFrame, topic: str) -> DataFrame:
    """Select one topic's messages from a multi-topic log."""
    return log.filter(F.col("topic") == topic).drop("topic")


def decode_trades(messages: DataFrame) -> DataFrame:
    """Parse the payload, adding the nine trade fields and a ``malformed`` flag."""
    return json.decode(messages, TRADE_FIELDS)


def decode_fills(messages: DataFrame) -> DataFrame:
    """Parse messages produced by ``encode_trades``."""
    return json.decode(messages, FILL_FIELDS).select(*FILL_FIELDS)


def decode_commands(messages: DataFrame) -> DataFrame:
    """Parse the payload, adding the eight order command fields and a ``malformed`` flag."""
    return json.decode(messages, COMMAND_FIELDS)


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse the payload, adding the six order status fields and a ``malformed`` flag."""
    return json.decode(messages, EVENT_FIELDS)


def encode_new_orders(orders: DataFrame) -> DataFrame:
    """Encode each placed order as a NEW command."""
    action = F.lit(NEW).alias("action_type")
    message_id = composite_id(F.lit(NEW), "order_id")
    return encode_messages(
        orders, message_id, *_ORDER_FIELDS, "created_timestamp", action
    )


def encode_cancellations(cancellations: DataFrame) -> DataFrame:
    """Encode each accepted cancel request as a CANCEL command."""
    action = F.lit(CANCEL).alias("action_type")
    message_id = composite_id(F.lit(CANCEL), "seq")
    return encode_messages(
        cancellations, message_id, *_ORDER_FIELDS, "event_timestamp", action
    )


def encode_trades(trades: DataFrame) -> DataFrame:
    """Encode each fill from the matching engine as a message."""
    return encode_messages(trades, F.col("trade_id"), *FILL_FIELDS)


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each order status event from the matching engine as a message."""
    fields = (*EVENT_FIELDS, "seq", "event_no")
    return encode_messages(events, composite_id("seq", "event_no"), *fields)


def encode_daily_bars(bars: DataFrame) -> DataFrame:
    """Encode each daily bar ingested from a feed as a message."""
    return _encode_bars(bars, F.col("bar_date").alias("date"))


def encode_minute_bars(bars: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Encode each minute bar as a message, timestamped in the market's time zone."""
    bar_time = F.date_trunc("second", "bar_time")
    return _encode_bars(
        bars, to_local_timestamp(bar_time, zone).cast("string").alias("datetime")
    )


def _encode_bars(bars: DataFrame, time_col: Column) -> DataFrame:
    prices = (
        finite_or_null(F.col(name)).alias(name.removesuffix("_price"))
        for name in PRICE_COLUMNS
    )
    volume = F.coalesce("volumes", F.lit(0)).alias("volume")
    return encode_messages(
        bars, F.col("seq"), F.col(SYMBOL).alias("ticker"), time_col, *prices, volume
    )


def encode_candles(candles: DataFrame) -> DataFrame:
    """Encode each candle as a message. All versions of a candle share a message ID."""
    return encode_messages(candles, composite_id(F.unix_micros("start_time"), SYMBOL))


def encode_day_candles(candles: DataFrame) -> DataFrame:
    """Encode each daily candle as a message. All versions of a candle share a message ID."""
    return encode_messages(candles, composite_id("bar_date", SYMBOL))


def price_alert_messages(alerts: DataFrame) -> DataFrame:
    """Encode each price alert as a message."""
    fields = (
        "prev_price",
        "current_price",
        "change_pct",
        "trade_id",
        "trade_timestamp",
    )
    return encode_messages(alerts, F.col("seq"), F.col(SYMBOL).alias("symbol"), *fields)


def volume_alert_messages(alerts: DataFrame) -> DataFrame:
    """Encode each volume alert as a message. All updates to an alert share a message ID."""
    message_id = composite_id(F.unix_micros("window_start"), SYMBOL)
    fields = ("total_volume", "window_start", "window_end")
    return encode_messages(alerts, message_id, F.col(SYMBOL).alias("symbol"), *fields)


def indicator_messages(feed: DataFrame) -> DataFrame:
    """Encode each indicator feed row as a message, with field names like SMA_10 and MACD_line."""
    trade_aliases = {
        SYMBOL: "symbol",
        "trade_timestamp": "timestamp",
        "matched_price": "price",
        "matched_quantity": "quantity",
        "signal": "signal",
    }

    def to_field_name(column: str) -> str:
        indicator, separator, suffix = column.partition("_")
        return trade_aliases.get(column, indicator.upper() + separator + suffix)

    fields = (
        F.col(name).alias(to_field_name(name)) for name in feed.columns if name != "seq"
    )
    return encode_messages(feed, F.col("seq"), *fields)


def encode_predictions(predictions: DataFrame) -> DataFrame:
    """Encode each live prediction as a message."""
    return encode_messages(predictions, F.col("seq"))
