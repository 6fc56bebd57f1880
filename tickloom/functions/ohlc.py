"""Aggregate expressions for resampling OHLC bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aggregate_ohlc(order_by: Column | str) -> list[Column]:
    """Return aggregates for the first open, highest high, lowest low and last close, by ``order_by``."""
    return [
        F.min_by("open_price", order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_by).alias("close_price"),
    ]


def aggregate_bars(order_by: Column | str) -> list[Column]:
    """Return aggregates for the OHLC prices, total ``volumes`` and bar count."""
    return [
        *aggregate_ohlc(order_by),
        F.sum("volumes").alias("volumes"),
        F.count("*").alias("bar_count"),
    ]
