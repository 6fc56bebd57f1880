"""Data quality checks for invalid bars, gaps in price history and orphan rows."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import json
from tickloom.functions.rules import explode_violations
from tickloom.operators import keyed
from tickloom.operators.bars import daily_window, with_previous_close
from tickloom.schemas import PRICE_COLUMNS, SYMBOL


def find_invalid_bars(daily_bars: DataFrame, jump_pct: int = 30) -> DataFrame:
    """Return one row per daily bar and violated rule. A price jump is often an unadjusted split."""
    violated_rule = explode_violations(
        high=F.expr("high_price < greatest(open_price, close_price, low_price)"),
        low=F.expr("low_price > least(open_price, close_price)"),
        price=F.least(*PRICE_COLUMNS) <= 0,
        volume=F.col("volumes") <= 0,
        jump=F.expr(
            "previous_close > 0 AND "
            f"abs(close_price - previous_close) * 100 > previous_close * {jump_pct}"
        ),
    )
    return with_previous_close(daily_bars).select(
        SYMBOL, "bar_date", violated_rule.alias("rule"), "close_price", "previous_close"
    )


def find_history_gaps(daily_bars: DataFrame) -> DataFrame:
    """Return the ranges of consecutive trading days missing within each symbol's history.

    A trading day is a date on which any symbol has a bar.
    """
    # The calendar has one row per date, so it is small enough for one partition and a broadcast.
    date_window = Window.orderBy("bar_date")
    calendar = (
        daily_bars.select("bar_date")
        .distinct()
        .select(
            "bar_date",
            F.row_number().over(date_window).cast("bigint").alias("day_no"),
            F.lag("bar_date").over(date_window).alias("day_before"),
            F.lead("bar_date").over(date_window).alias("day_after"),
        )
    )
    return (
        daily_bars.join(F.broadcast(calendar), "bar_date")
        .select(
            SYMBOL,
            F.lag("day_after").over(daily_window()).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(daily_window()) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


class ForeignKey(NamedTuple):
    """Foreign key constraint: every non-null ``key`` in ``child`` should exist in ``parent``."""

    child: DataFrame
    parent: DataFrame
    key: str


def find_orphan_rows(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Return the ``relation``, ``missing_key`` and JSON ``record`` of each orphan child row."""
    orphans = (
        keyed.anti_join(child.dropna(subset=[key]), parent, [key]).select(
            F.lit(relation).alias("relation"),
            F.col(key).cast("string").alias("missing_key"),
            json.encode("*").alias("record"),
        )
        for relation, (child, parent, key) in foreign_keys.items()
    )
    return reduce(DataFrame.union, orphans)
