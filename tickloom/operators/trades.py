"""Trade validity filters and aggregations over the trade archive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, market_date, add_duration
from tickloom.functions.numbers import is_finite, percent_change
from tickloom.operators import keyed
from tickloom.operators.bars import join_prior_close
from tickloom.operators.series import Series
from tickloom.operators.stocks import with_sector
from tickloom.schemas import SYMBOL

PRICE = "matched_price"
QUANTITY = "matched_quantity"
TIME = "trade_timestamp"

# How long a live candle waits for late trades.
ALLOWED_LATENESS = timedelta(seconds=10)


def has_volume() -> Column:
    """Check that a trade has a non-null symbol, timestamp and quantity."""
    return F.isnotnull(SYMBOL) & F.isnotnull(TIME) & F.isnotnull(QUANTITY)


def is_priced() -> Column:
    """Check that a trade satisfies ``has_volume`` and has a finite price."""
    return has_volume() & is_finite(PRICE)


def filter_priced_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Return priced trades with the columns used by candles and indicators, plus ``extra_cols``."""
    return trades.filter(is_priced()).select(
        "seq", SYMBOL, TIME, PRICE, QUANTITY, *extra_cols
    )


def price_series(trades: DataFrame, *extra_cols: str) -> Series:
    """Return each symbol's priced trades in event-time order, breaking ties by arrival order."""
    return Series.of(filter_priced_trades(trades, *extra_cols), [SYMBOL], [TIME, "seq"])


def filter_settled_trades(trades: DataFrame) -> DataFrame:
    """Return complete trades with a positive price and quantity, deduplicated by ``trade_id``."""
    is_valid = is_priced() & F.expr(
        f"trade_id IS NOT NULL AND {PRICE} > 0 AND {QUANTITY} > 0"
    )
    return keyed.earliest(trades.filter(is_valid), ["trade_id"], "seq")


def session_summary(trades: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Aggregate settled trades per stock and market day and compare with the prior stored close."""
    sort_key = F.struct(TIME, "seq")
    sessions = (
        filter_settled_trades(trades)
        .groupBy(SYMBOL, market_date(TIME).alias("market_date"))
        .agg(
            F.min_by(PRICE, sort_key).alias("open_price"),
            F.max(PRICE).alias("high_price"),
            F.min(PRICE).alias("low_price"),
            F.max_by(PRICE, sort_key).alias("close_price"),
            F.sum(QUANTITY).alias("volume"),
            F.count("*").alias("trade_count"),
            F.expr(f"sum({PRICE} * {QUANTITY}) / sum({QUANTITY})").alias("vwap"),
        )
    )
    change = percent_change(F.col("close_price"), F.col("previous_close"))
    return join_prior_close(sessions, "market_date", daily_bars).withColumn(
        "change_pct", change
    )


def arrival_delays(
    trades: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarize per symbol how far trades lag the maximum event time seen on the whole topic.

    A trade is at risk if its one-minute window ended ``lateness`` or more before that time, because
    the live candle may already be finalized.
    """
    events = trades.dropna(subset=[SYMBOL, TIME]).select("seq", SYMBOL, TIME, QUANTITY)
    arrivals = Series.of(events, [], ["seq"]).running(newest=(F.max, TIME)).rows
    delay_micros = F.unix_micros("newest") - F.unix_micros(TIME)
    at_risk = add_duration(
        interval_start(TIME), timedelta(minutes=1) + lateness
    ) <= F.col("newest")
    return arrivals.groupBy(SYMBOL).agg(
        F.count("*").alias("trade_count"),
        F.count_if(delay_micros > 0).alias("delayed_count"),
        F.count_if(at_risk).alias("at_risk_count"),
        F.zeroifnull(F.sum(F.when(at_risk, F.col(QUANTITY)))).alias("at_risk_volume"),
        (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
    )


def size_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each symbol's trade count, maximum trade size and approximate size percentiles."""
    probabilities = [percentile / 100 for percentile in percentiles]
    size_stats = (
        trades.filter(f"{SYMBOL} IS NOT NULL AND {QUANTITY} > 0")
        .groupBy(SYMBOL)
        .agg(
            F.count("*").alias("trade_count"),
            F.max(QUANTITY).alias("max_quantity"),
            F.percentile_approx(QUANTITY, probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
    )
    columns = {
        f"p{percentile}": F.get("quantiles", i)
        for i, percentile in enumerate(percentiles)
    }
    return size_stats.withColumns(columns).drop("quantiles")


def active_traders(
    trades: DataFrame, stocks: DataFrame, hll_precision: int = 13
) -> DataFrame:
    """Count daily trades and approximate distinct users by stock, by sector and market-wide.

    HyperLogLog sketches are built once per stock and day, then merged for sectors and the market.
    """

    def build_sketch(user_col: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(user_col), F.xxhash64(user_col)), hll_precision
        )

    stock_sketches = (
        trades.dropna(subset=[SYMBOL, TIME])
        .groupBy(SYMBOL, market_date(TIME).alias("market_date"))
        .agg(
            F.count("*").alias("trade_count"),
            F.hll_union(
                build_sketch("buy_user_id"), build_sketch("sell_user_id")
            ).alias("users"),
        )
    )
    scopes = f"stack(3, 'symbol', {SYMBOL}, 'sector', sector, 'market', 'ALL')"
    return (
        with_sector(stock_sketches, stocks)
        .selectExpr(
            "market_date", "trade_count", "users", f"{scopes} AS (scope, group_name)"
        )
        .groupBy("market_date", "scope", "group_name")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("traders"),
        )
    )
