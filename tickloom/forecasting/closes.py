"""Minute, daily and monthly closing price series, and lookback windows for model input.

A closes DataFrame has the columns ``stock_symbol``, ``grain``, ``bar_date`` and ``close``, plus
``bar_time`` if it contains minute data. Gaps are not filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import market_date, month_start
from tickloom.operators.bars import latest_minute_bars
from tickloom.operators.series import Series
from tickloom.schemas import SYMBOL

MINUTE, DAY, MONTH = "minute", "day", "month"
SERIES_KEYS = [SYMBOL, "grain"]

# Number of past closes a model uses to predict the next one.
LOOKBACK = 60


def daily_closes(daily_df: DataFrame) -> DataFrame:
    """Return the closing price of each daily bar."""
    return daily_df.selectExpr(
        SYMBOL, f"'{DAY}' AS grain", "bar_date", "double(close_price) AS close"
    )


def monthly_closes(daily_df: DataFrame) -> DataFrame:
    """Return each stock's last close per calendar month, dated the first of the month."""
    return (
        daily_closes(daily_df)
        .groupBy(SYMBOL, month_start("bar_date").alias("month"))
        .agg(F.max_by("close", "bar_date").alias("close"))
        .selectExpr(SYMBOL, f"'{MONTH}' AS grain", "month AS bar_date", "close")
    )


def minute_closes(minute_df: DataFrame) -> DataFrame:
    """Return the closing price from the latest valid version of each minute bar."""
    return latest_minute_bars(minute_df).select(
        SYMBOL,
        F.lit(MINUTE).alias("grain"),
        market_date("bar_time").alias("bar_date"),
        "bar_time",
        F.col("close_price").alias("close"),
    )


def daily_and_monthly_closes(daily_df: DataFrame) -> DataFrame:
    """Return the union of the daily and monthly series."""
    return daily_closes(daily_df).union(monthly_closes(daily_df))


def closes_at_all_grains(daily_df: DataFrame, minute_df: DataFrame) -> DataFrame:
    """Return the union of the minute, daily and monthly series."""
    return minute_closes(minute_df).unionByName(
        daily_and_monthly_closes(daily_df), allowMissingColumns=True
    )


def time_columns(closes_df: DataFrame) -> list[str]:
    """Return the columns used to sort the closes chronologically."""
    return [name for name in ("bar_date", "bar_time") if name in closes_df.columns]


def as_series(closes_df: DataFrame) -> Series:
    """Wrap closes in a ``Series``. Only minute series can be large; others are calendar-bounded."""
    factory = Series.of if "bar_time" in closes_df.columns else Series.bounded
    return factory(closes_df, SERIES_KEYS, time_columns(closes_df))


def series_lengths(closes_df: DataFrame) -> DataFrame:
    """Return the row count of each series as ``close_count``."""
    return closes_df.groupBy(*SERIES_KEYS).agg(F.count("*").alias("close_count"))


def too_short(closes_df: DataFrame, min_closes: int) -> DataFrame:
    """Return the series with fewer than ``min_closes`` rows."""
    lengths_df = series_lengths(closes_df).withColumn(
        "closes_needed", F.lit(min_closes)
    )
    return lengths_df.filter("close_count < closes_needed")


def with_recency_rank(closes_df: DataFrame) -> DataFrame:
    """Add a recency rank column, ``age``, which is 1 for the latest close in each series.

    Filtering on ``age <= n`` lets each task drop its older rows before the shuffle.
    """
    window_spec = Window.partitionBy(*SERIES_KEYS).orderBy(
        *map(F.desc, time_columns(closes_df))
    )
    return closes_df.withColumn("age", F.row_number().over(window_spec))


def get_latest_points(closes_df: DataFrame, count: int = LOOKBACK) -> DataFrame:
    """Return each series' last ``count`` timestamped closes in order, dropping shorter series."""
    point = F.struct(*time_columns(closes_df), "close")
    return (
        with_recency_rank(closes_df)
        .filter(F.col("age") <= count)
        .groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .filter(F.size("points") == count)
    )


def get_latest_closes(closes_df: DataFrame, count: int = LOOKBACK) -> DataFrame:
    """Return each series' length and its last ``count`` closes, oldest first.

    For series with fewer than ``count`` rows, ``enough`` is false and ``closes`` is null.
    """
    latest_df = get_latest_points(closes_df, count).select(
        *SERIES_KEYS, F.col("points.close").alias("closes")
    )
    return (
        series_lengths(closes_df)
        .withColumn("enough", F.col("close_count") >= count)
        .join(latest_df, SERIES_KEYS, "left")
    )


def lookback_windows(
    closes_df: DataFrame, value_col: str = "close", size: int = LOOKBACK
) -> DataFrame:
    """Add ``window``, an array of the previous ``size`` values of ``value_col``.

    Rows without a full lookback window are dropped.
    """
    series = as_series(closes_df).trailing(
        size,
        lambda w: {"window": F.collect_list(value_col).over(w.rowsBetween(-size, -1))},
    )
    return series.rows.filter(F.size("window") == size)
