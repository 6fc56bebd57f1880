"""Queries on stored bars and listed stocks: charts, quotes, market overviews and data quality."""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.quarantine import quarantine_orphans
from tickloom.operators import (
    bars,
    correlation,
    market,
    quality,
    signal_reports,
    stocks,
)
from tickloom.plans.dates import AS_OF
from tickloom.schemas import PRICE_COLUMNS, SYMBOL
from tickloom.sources.tables import read_table, read_tables
from tickloom.workspace import create_scratch_folder

SEARCH_TEXTS = ("", "mar", "x7", "ĐÔ", "& s")

# Maps each relation to its child table, parent table and join key.
FOREIGN_KEYS = {
    "order_user": ("stock_orders", "accounts", "user_id"),
    "event_order": ("order_events", "stock_orders", "order_id"),
    "order_stock": ("stock_orders", "stocks", SYMBOL),
    "daily_stock": ("daily_prices", "stocks", SYMBOL),
    "minute_stock": ("minute_bars", "stocks", SYMBOL),
    "trade_stock": ("trades", "stocks", SYMBOL),
}


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars."""
    return bars.weekly_bars(read_table(spark, data_dir, "daily_prices"))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars."""
    return bars.monthly_bars(read_table(spark, data_dir, "daily_prices"))


def monthly_mean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each symbol's prices and volume per month, over the days on which it traded."""
    daily_bars, listed_stocks = read_tables(spark, data_dir, "daily_prices", "stocks")
    enriched = stocks.with_sector(daily_bars, listed_stocks, keep_unlisted=True)
    return bars.monthly_averages(
        enriched.withColumnRenamed("volumes", "volume"), divisor="observed"
    )


def daily_bars_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into one bar per stock and market day."""
    return bars.day_candles(read_table(spark, data_dir, "minute_bars"))


def intraday_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars within trading hours to 5-, 30- and 60-minute bars."""
    return bars.resample_minutes(read_table(spark, data_dir, "minute_bars"))


def live_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily, weekly and monthly chart series, including the live candle."""
    chart = bars.chart_series(
        *read_tables(spark, data_dir, "daily_prices", "minute_bars")
    )
    return chart.select(
        SYMBOL, "period", "bar_date", "has_live", *PRICE_COLUMNS, "volumes"
    )


def bar_history(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the last six months of daily bars per listed stock, flagging the last three months."""
    daily_bars, listed_stocks = read_tables(spark, data_dir, "daily_prices", "stocks")
    start_date, quarter_start = (
        (as_of - pd.DateOffset(months=months)).date() for months in (6, 3)
    )
    recent_bars = bars.history(daily_bars, listed_stocks, start_date, as_of)
    return recent_bars.withColumn("in_last_quarter", F.col("bar_date") >= quarter_start)


def last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest price and its change from the previous close."""
    return bars.quote_board(
        *read_tables(spark, data_dir, "stocks", "daily_prices", "minute_bars")
    )


def stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock's symbol and name, sorted by name."""
    return stocks.stock_list(read_table(spark, data_dir, "stocks"))


def stock_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """Find the stocks that match each search text, ranked by name."""
    return stocks.search(read_table(spark, data_dir, "stocks"), texts)


def sector_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advancers, decliners, mean return and turnover per sector and day."""
    return market.sector_performance(
        *read_tables(spark, data_dir, "daily_prices", "stocks")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.top_movers(read_table(spark, data_dir, "daily_prices"))


def stock_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, maximum drawdown and sector beta for each stock with enough history."""
    return market.risk_profile(*read_tables(spark, data_dir, "daily_prices", "stocks"))


def daily_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's latest indicator values and signal from daily closes."""
    return signal_reports.daily_screen(read_table(spark, data_dir, "daily_prices"))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks in the same sector with highly correlated daily returns."""
    return correlation.correlated_pairs(
        *read_tables(spark, data_dir, "daily_prices", "stocks")
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent or suspicious daily bars by data quality rule."""
    return quality.find_invalid_bars(read_table(spark, data_dir, "daily_prices"))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's daily history."""
    return quality.find_history_gaps(read_table(spark, data_dir, "daily_prices"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference missing users, orders or stocks."""
    relations = {
        name: quality.ForeignKey(*read_tables(spark, data_dir, child, parent), key)
        for name, (child, parent, key) in FOREIGN_KEYS.items()
    }
    return quarantine_orphans(relations, f"{create_scratch_folder(spark)}/orphans")
