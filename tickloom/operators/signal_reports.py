"""Trading signal reports: the daily stock screen and signal backtests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import market_date, add_duration
from tickloom.functions.numbers import percent_change
from tickloom.operators import keyed
from tickloom.operators.feed import with_indicators
from tickloom.operators.price_scan import DEFAULT_PERIODS, Periods
from tickloom.operators.series import Series, asof_join_forward
from tickloom.operators.trades import PRICE, QUANTITY, TIME
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, materialize_for_join


def daily_screen(
    daily_bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each stock's indicators at its latest daily close and its signal's start date."""
    closes = daily_bars.selectExpr(
        SYMBOL, "bar_date", f"double(close_price) AS {PRICE}", f"volumes AS {QUANTITY}"
    )
    history = with_indicators(Series.bounded(closes, [SYMBOL], ["bar_date"]), periods)
    indicators = history.select(SYMBOL, "bar_date", PRICE, *periods.columns, "signal")
    # The current signal starts on the bar after the last one with a different signal.
    latest_first = Window.partitionBy(SYMBOL).orderBy(F.desc("bar_date"))
    latest_signals = materialize_for_join(
        keyed.latest(indicators, [SYMBOL, "signal"], "bar_date")
        .withColumn("other_until", F.lead("bar_date").over(latest_first))
        .withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
    )
    current_runs = (
        daily_bars.join(latest_signals.select(SYMBOL, "other_until"), SYMBOL)
        .filter("bar_date <= other_until IS NOT TRUE")
        .groupBy(SYMBOL)
        .agg(
            F.max_by("close_price", "bar_date").alias("close_price"),
            F.min("bar_date").alias("signal_since"),
        )
    )
    return latest_signals.join(current_runs, SYMBOL).select(
        SYMBOL, "bar_date", "close_price", *periods.columns, "signal", "signal_since"
    )


def backtest_signals(
    signals: DataFrame, horizon: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarize forward returns per symbol and signal.

    The exit is the first trade at least ``horizon`` after the signal. A signal is scored if its
    price is positive and the exit falls on the same market day.
    """
    day = market_date(TIME).alias("day")
    entries = checkpoint(signals.select("seq", SYMBOL, day, TIME, PRICE, "signal"))
    joined = asof_join_forward(
        entries,
        entries.drop("signal"),
        [SYMBOL, "day"],
        add_duration(TIME, horizon),
        TIME,
    )
    entry_price = F.col(PRICE)
    exit_price = F.when(entry_price > 0, F.col("next")[PRICE])
    return joined.groupBy(SYMBOL, "signal").agg(
        F.count("*").alias("signal_count"),
        F.count(exit_price).alias("scored_count"),
        F.count_if(exit_price > entry_price).alias("rise_count"),
        F.count_if(exit_price < entry_price).alias("fall_count"),
        F.avg(percent_change(exit_price, entry_price)).alias("mean_return_pct"),
    )
