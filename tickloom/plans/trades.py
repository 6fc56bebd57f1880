"""Queries on the trade archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import market_date
from tickloom.jobs import trade_logs
from tickloom.operators import alerts, candles, feed, indicators, surveillance, trades
from tickloom.operators.series import Series
from tickloom.operators.signal_reports import backtest_signals
from tickloom.operators.trades import PRICE, TIME
from tickloom.schemas import SYMBOL, TRADE_TOPIC
from tickloom.sources.messages import filter_by_topic
from tickloom.sources.tables import read_table, read_tables
from tickloom.workspace import create_scratch_folder

_TRADE = ("seq", SYMBOL, TIME, PRICE)


def _read_price_series(spark: SparkSession, data_dir: str) -> Series:
    return trades.price_series(read_table(spark, data_dir, "trades"))


def trade_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON trade messages into typed rows and flag malformed records."""
    messages = filter_by_topic(
        read_table(spark, data_dir, "topic_messages"), TRADE_TOPIC
    )
    return trade_logs.decode_trade_log(
        messages, f"{create_scratch_folder(spark)}/malformed"
    )


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into 1-, 5-, 30- and 60-minute candles."""
    return candles.candles_by_width(read_table(spark, data_dir, "trades"))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows in which a stock traded more than 1,000 shares."""
    return alerts.volume_alerts(read_table(spark, data_dir, "trades"))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose price moved more than 1% from the stock's previous trade."""
    return alerts.price_alerts(read_table(spark, data_dir, "trades"))


def trade_sma_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10- and 20-trade simple moving averages and Bollinger bands at each trade."""
    series = indicators.sma(
        indicators.bollinger_bands(_read_price_series(spark, data_dir))
    )
    return series.rows.select(*_TRADE, "sma_10", "sma_20", "bb_upper", "bb_lower")


def trade_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) at each trade."""
    return indicators.rsi(_read_price_series(spark, data_dir)).rows.select(
        *_TRADE, "rsi_14"
    )


def trade_ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMA and MACD at each trade, over the stock's full history."""
    smoothed = feed.with_averages(_read_price_series(spark, data_dir))
    return smoothed.select(*_TRADE, "ema_10", "macd_line", "macd_signal", "macd_hist")


def trade_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative and intraday volume-weighted average price (VWAP) at each trade."""
    trades_with_date = read_table(spark, data_dir, "trades").withColumn(
        "day", market_date(TIME)
    )
    vwap_series = indicators.vwap(trades.price_series(trades_with_date, "day"))
    return indicators.vwap(vwap_series, "session_vwap", within=["day"]).rows.selectExpr(
        *_TRADE, "vwap_quantity AS cumulative_quantity", "vwap", "session_vwap"
    )


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trade BUY, SELL or HOLD using four indicators, individually and combined."""
    signal_columns = ("signal_sma", "signal_rsi", "signal_macd", "signal_bb")
    signals = feed.with_indicators(_read_price_series(spark, data_dir))
    return signals.select(*_TRADE, *signal_columns, "signal", "signal_without_macd")


def indicator_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator log with all nine indicator values and the signal per archived trade."""
    archive = read_table(spark, data_dir, "trades")
    return trade_logs.log_indicators(
        archive, f"{create_scratch_folder(spark)}/indicators"
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price alerts, volume alerts and signals per stock and day."""
    return alerts.daily_digest(read_table(spark, data_dir, "trades"))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five-minute forward returns for each signal type."""
    return backtest_signals(feed.with_indicators(_read_price_series(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades per stock and day, including the change from the previous stored close."""
    return trades.session_summary(
        *read_tables(spark, data_dir, "trades", "daily_prices")
    )


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of trades the candle stream could drop as late data."""
    return trades.arrival_delays(read_table(spark, data_dir, "trades"))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles per stock, for choosing volume thresholds."""
    return trades.size_quantiles(read_table(spark, data_dir, "trades"))


def active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of distinct traders per stock, per sector and overall."""
    return trades.active_traders(*read_tables(spark, data_dir, "trades", "stocks"))


def wash_trade_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wash trading rings: connected components of users linked by reciprocal trades."""
    return surveillance.wash_rings(read_table(spark, data_dir, "trades"))
