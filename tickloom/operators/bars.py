"""Daily and minute bars: roll-ups, charts and latest prices.

Daily bars are unique per symbol and date, so a window partitioned by symbol holds at most one row
per calendar day. Its size stays bounded regardless of the number of symbols.
"""

from collections.abc import Sequence
from datetime import date
from operator import methodcaller
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_ZONE,
    in_trading_hours,
    interval_start,
    market_date,
    month_start,
    week_start,
)
from tickloom.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    divide_to_cents,
    is_finite,
    parse_decimal,
    parse_double,
    percent_change,
)
from tickloom.functions.ohlc import aggregate_bars
from tickloom.operators import keyed
from tickloom.schemas import PRICE_COLUMNS, SYMBOL


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending ``bar_date``."""
    return Window.partitionBy(SYMBOL).orderBy("bar_date")


def with_double_prices(bars: DataFrame) -> DataFrame:
    """Cast the OHLC price columns to double."""
    return bars.withColumns(
        {name: F.col(name).cast("double") for name in PRICE_COLUMNS}
    )


def with_previous_close(daily: DataFrame) -> DataFrame:
    """Add ``previous_close`` from the symbol's previous bar, regardless of date gaps."""
    return daily.withColumn("previous_close", F.lag("close_price").over(daily_window()))


def join_prior_close(df: DataFrame, date_col: str, daily: DataFrame) -> DataFrame:
    """As-of join the last close before ``date_col``. ``df`` must be unique per symbol and date."""
    closes = daily.selectExpr(
        SYMBOL, f"bar_date AS {date_col}", "double(close_price) AS _close"
    )
    # Sort each bar after the input row for the same date to exclude the same-day close.
    window = Window.partitionBy(SYMBOL).orderBy(date_col, F.asc_nulls_first("_close"))
    return (
        df.unionByName(closes, allowMissingColumns=True)
        .withColumn("previous_close", F.last("_close", ignorenulls=True).over(window))
        .filter("_close IS NULL")
        .drop("_close")
    )


def _roll_up(daily: DataFrame, period: Column, *extra_aggs: Column) -> DataFrame:
    last_date = F.max("bar_date").alias("bar_date")
    return daily.groupBy(SYMBOL, period).agg(
        last_date, *aggregate_bars("bar_date"), *extra_aggs
    )


def weekly_bars(daily: DataFrame) -> DataFrame:
    """Aggregate daily bars into one candle per symbol and chart week, dated by its last bar."""
    return _roll_up(daily, week_start("bar_date").alias("week")).drop("week")


def monthly_bars(daily: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate into calendar-month candles, dated by their last bar, with any ``extra_aggs``."""
    return _roll_up(daily, month_start("bar_date").alias("month_start"), *extra_aggs)


def monthly_averages(
    daily: DataFrame, divisor: Literal["calendar", "observed"] = "calendar"
) -> DataFrame:
    """Compute monthly averages of daily prices and ``volume``, rounded to two decimal places.

    Inputs may be numeric or strings. Sums are exact. By default they are divided by the month's
    calendar days, which understates prices; ``"observed"`` divides by its bar count.
    ``observed_close`` is the arithmetic mean in both modes.
    """
    value_cols = (*PRICE_COLUMNS, "volume")
    to_double, to_decimal = parse_double, parse_decimal
    if dict(daily.dtypes)["close_price"] != "string":
        to_double, to_decimal = methodcaller("cast", "double"), methodcaller(
            "try_cast", EXACT_DECIMAL_TYPE
        )
    parsed = daily.select(
        "sector",
        SYMBOL,
        month_start("bar_date").alias("month_start"),
        *(to_double(F.col(name)).alias(name) for name in value_cols),
        *(to_decimal(F.col(name)).alias(f"exact_{name}") for name in value_cols),
    )
    # If any value overflows the decimal type, the month falls back to the double sum.
    exact_sum_template = (
        "CASE WHEN count({0}) = count(exact_{0}) "
        f"THEN try_sum(coalesce(exact_{{0}}, CAST(0 AS {EXACT_DECIMAL_TYPE}))) END AS exact_{{0}}"
    )
    sums = parsed.groupBy("sector", SYMBOL, "month_start").agg(
        *(F.sum(name).alias(name) for name in value_cols),
        *(F.expr(exact_sum_template.format(name)) for name in value_cols),
        F.count("*").alias("bar_count"),
        F.avg("close_price").alias("observed_close"),
    )
    num_days = (
        F.day(F.last_day("month_start"))
        if divisor == "calendar"
        else F.col("bar_count")
    )
    averages = {
        name: F.coalesce(
            divide_to_cents(F.col(f"exact_{name}"), num_days), F.col(name) / num_days
        )
        for name in value_cols
    }
    return sums.withColumns(averages).drop(*(f"exact_{name}" for name in value_cols))


def filter_valid_minute_bars(feed: DataFrame) -> DataFrame:
    """Filter a batch or streaming feed to rows with a symbol, a timestamp and a finite close.

    A null, zero or non-finite open, high or low falls back to the close, and a null volume
    defaults to 0.
    """
    close = F.col("close_price")
    imputed_prices = {
        name: F.when(is_finite(name) & (F.col(name) != 0), F.col(name)).otherwise(close)
        for name in ("open_price", "high_price", "low_price")
    }
    return (
        feed.filter(F.isnotnull(SYMBOL) & F.isnotnull("bar_time") & is_finite(close))
        .withColumns(imputed_prices)
        .fillna(0, ["volumes"])
    )


def latest_minute_bars(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, keeping the latest valid bar per symbol and minute."""
    return keyed.latest(filter_valid_minute_bars(feed), [SYMBOL, "bar_time"], "seq")


def day_candles(feed: DataFrame, timezone: str = MARKET_ZONE) -> DataFrame:
    """Aggregate the minute feed into one candle per symbol and market date."""
    bar_date = market_date("bar_time", timezone).alias("bar_date")
    return (
        latest_minute_bars(feed)
        .groupBy(SYMBOL, bar_date)
        .agg(*aggregate_bars("bar_time"))
    )


def resample_minutes(
    feed: DataFrame, minutes: Sequence[int] = (5, 30, 60), timezone: str = MARKET_ZONE
) -> DataFrame:
    """Resample minute bars within trading hours to longer, clock-aligned intervals."""
    interval = F.col("interval_minutes")
    return (
        latest_minute_bars(feed.filter(in_trading_hours("bar_time", timezone)))
        .withColumn("interval_minutes", F.explode(F.lit(list(minutes))))
        .groupBy(
            SYMBOL, interval, interval_start("bar_time", interval).alias("start_time")
        )
        .agg(*aggregate_bars("bar_time"))
    )


def with_live_candle(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Union daily bars with each symbol's latest live daily candle, without deduplicating dates."""
    live = keyed.latest(day_candles(feed).drop("bar_count"), [SYMBOL], "bar_date")
    history = with_double_prices(daily).withColumn("has_live", F.lit(False))
    return history.unionByName(live.withColumn("has_live", F.lit(True)))


def chart_series(daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Build candles from historical and live data for each ``period``: day, week and month."""
    daily_candles = with_live_candle(daily, feed)
    periods = F.create_map(
        F.lit("week"), week_start("bar_date"), F.lit("month"), month_start("bar_date")
    )
    sort_key = F.unix_date("bar_date") * 2 + F.col("has_live").cast("int")
    rollups = (
        daily_candles.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy(SYMBOL, "period", "period_start")
        .agg(
            F.max("bar_date").alias("bar_date"),
            F.max("has_live").alias("has_live"),
            *aggregate_bars(sort_key),
        )
        .drop("period_start", "bar_count")
    )
    return rollups.unionByName(daily_candles.withColumn("period", F.lit("day")))


def filter_by_symbols(bars: DataFrame, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """Filter bars to the symbols in a DataFrame or list."""
    if isinstance(symbols, DataFrame):
        return keyed.lookup(bars, symbols, [SYMBOL])
    return bars.filter(F.col(SYMBOL).isin(*symbols))


def history(
    daily: DataFrame,
    symbols: DataFrame | Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return bars for ``symbols`` in an inclusive date range, numbered oldest first per symbol.

    The date filter is pushed down to the scan, as is the symbol filter when given a list.
    """
    bars = filter_by_symbols(
        daily.filter(F.col("bar_date").between(start_date, end_date)), symbols
    )
    position = F.row_number().over(daily_window()).alias("position")
    return bars.select(SYMBOL, "bar_date", position, *PRICE_COLUMNS, "volumes")


def quote_board(stocks: DataFrame, daily: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each stock's latest stored or live price and its change from the previous close."""
    newest_first = Window.partitionBy(SYMBOL).orderBy(F.desc("bar_date"))
    stored = (
        daily.select(SYMBOL, "bar_date", F.col("close_price").cast("double"))
        .withColumn("age", F.row_number().over(newest_first))
        .filter("age <= 2")
        .groupBy(SYMBOL)
        .agg(
            F.max("bar_date").alias("stored_date"),
            F.expr("max(close_price) FILTER (WHERE age = 1) AS stored_close"),
            F.expr("max(close_price) FILTER (WHERE age = 2) AS older_close"),
        )
    )
    live = keyed.latest(
        filter_valid_minute_bars(feed), [SYMBOL], "bar_time", "seq"
    ).select(
        SYMBOL,
        market_date("bar_time").alias("live_date"),
        F.col("close_price").alias("live_close"),
    )
    quotes = (
        stocks.join(stored, SYMBOL, "left")
        .join(live, SYMBOL, "left")
        .withColumn("price_date", F.greatest("stored_date", "live_date"))
        .selectExpr(
            SYMBOL,
            "stock_name",
            "major",
            "market_name",
            "IF(live_date = price_date, live_close, stored_close) AS last_price",
            "price_date",
            "IF(price_date IS NULL, NULL, live_date <=> price_date) AS is_live",
            "IF(stored_date < price_date, stored_close, older_close) AS previous_close",
        )
    )
    change_pct = percent_change(F.col("last_price"), F.col("previous_close"))
    return quotes.withColumn("change_pct", change_pct)
