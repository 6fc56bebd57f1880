"""Tests for indicators, signals, alerts and candles using hand-calculated examples."""

import random
from datetime import timedelta

import pandas as pd
import pytest

from tests.support import (
    ARROW_BATCH_ROWS,
    assert_same_rows,
    at,
    collect_column,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.operators import alerts, candles, indicators
from tickloom.operators.feed import ema, indicator_feed, macd, with_indicators
from tickloom.operators.price_scan import Periods
from tickloom.operators.trades import price_series


@pytest.fixture(scope="module")
def trades(spark):
    """Return four valid trades followed by invalid rows that must be ignored."""
    rows = [
        trade(0, 100.0, 400),
        trade(20, 101.0, 600),
        trade(59, 99.0, 1),
        trade(60, 102.0, 1000),
    ]
    rows += [
        trade(30, float("nan"), 0),
        trade(30, float("inf"), 0),
        trade(30, 500.0, None),
        {},
    ]
    return table(spark, "trades", rows).checkpoint()


def test_indicators_match_expected_values_for_first_trades(trades):
    feed_df = indicator_feed(price_series(trades)).checkpoint()
    expected = {
        "sma_10": [100, 100.5, 100, 100.5],
        "ema_10": [100, 100.181818, 99.966942, 100.336589],
        "vwap": [100, 100.6, 100.598402, 101.298851],
        "rsi_14": [0, 100, 33.333333, 66.666667],
        "macd_line": [0, 0.079772, -0.018182, 0.144597],
        "macd_signal": [0, 0.015954, 0.009127, 0.036221],
        "bb_lower": [None, 99.085786, 98, 97.918011],
        "bb_upper": [None, 101.914214, 102, 103.081989],
    }
    for name, values in expected.items():
        assert collect_column(feed_df, name) == pytest.approx(values, abs=1e-6), name
    assert collect_column(feed_df, "signal") == ["BUY", "BUY", "SELL", "BUY"]


def test_ema_and_macd_match_pandas_ewm(spark):
    def compute_ema(values, period):
        return values.ewm(span=period, adjust=False).mean()

    prices = pd.Series([10.0 + n * n % 13 for n in range(70)])
    series = price_series(
        table(spark, "trades", [trade(n, price) for n, price in prices.items()])
    )
    macd_line = compute_ema(prices, 1) - compute_ema(prices, 30)
    assert collect_column(ema(series, 7), "ema_7") == pytest.approx(
        list(compute_ema(prices, 7))
    )
    assert collect_column(macd(series, 1, 30, 4), "macd_signal") == pytest.approx(
        list(compute_ema(macd_line, 4))
    )


def test_constant_prices_signal_hold_except_for_rsi(spark):
    constant_df = table(
        spark, "trades", [trade(second, 0.1, 0) for second in range(40)]
    )
    signals_df = with_indicators(price_series(constant_df))
    columns = ("signal_sma", "signal_macd", "signal_bb", "signal_rsi", "rsi_14", "vwap")
    assert set(collect_sorted_tuples(signals_df, *columns)) == {
        ("HOLD", "HOLD", "HOLD", "BUY", 0.0, None)
    }


def test_long_period_averages_carry_state_across_segments(spark, cut_series):
    rng = random.Random(3)
    rows = [
        trade(0, 1e6),
        *(trade(rng.randrange(9), rng.uniform(5, 6)) for _ in range(200)),
    ]
    trades_df = table(spark, "trades", rows).checkpoint()
    periods = Periods(
        sma=50, ema=400, rsi=3, macd_fast=100, macd_slow=900, macd_signal=300
    )
    expected_df = indicator_feed(price_series(trades_df), periods)
    cut_series(15)
    assert_same_rows(indicator_feed(price_series(trades_df), periods), expected_df)


@pytest.mark.parametrize(("batch_rows", "segment_rows"), [(1, 12), (7, 12), (7, 1000)])
def test_feed_matches_window_functions_across_batch_boundaries(
    spark, configure, cut_series, batch_rows, segment_rows
):
    rng = random.Random(9)
    rows = [
        trade(
            second,
            rng.choice([0.0, 5.0, 5.1, 1e5]),
            rng.randrange(3),
            stock_symbol=symbol,
        )
        for second, symbol in enumerate(
            rng.choices("ABCDEF", [20, 9, 3, 1, 1, 1], k=120)
        )
    ]
    configure(ARROW_BATCH_ROWS, batch_rows)
    cut_series(segment_rows)
    series = price_series(table(spark, "trades", rows).checkpoint())
    windowed = series
    for indicator_name in ("sma", "bollinger_bands", "vwap", "rsi", "previous_price"):
        windowed = getattr(indicators, indicator_name)(windowed)
    columns = ("seq", "sma_10", "bb_upper", "bb_lower", "vwap", "rsi_14", "prev_price")
    assert_same_rows(
        with_indicators(series).select(*columns), windowed.rows.select(*columns)
    )


def test_price_change_of_exactly_one_percent_does_not_alert(trades):
    changes = collect_column(alerts.price_alerts(trades), "change_pct")
    assert changes == pytest.approx([-1.980198, 3.030303])


def test_no_alert_when_previous_price_is_zero(spark):
    trades_df = table(spark, "trades", [trade(2, 50.0), trade(1, 0.0), trade(0, 10.0)])
    assert collect_sorted_tuples(
        alerts.price_alerts(trades_df), "prev_price", "current_price"
    ) == [(10.0, 0.0)]


def test_volume_of_exactly_1000_shares_does_not_alert(trades):
    assert collect_sorted_tuples(
        alerts.volume_alerts(trades), "window_start", "total_volume"
    ) == [(at(0), 1001)]


def test_candle_window_includes_start_and_excludes_end(trades):
    columns = (
        "start_time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )
    assert collect_sorted_tuples(candles.candles(trades), *columns) == [
        (at(0), 100.0, 101.0, 99.0, 99.0, 1001),
        (at(60), 102.0, 102.0, 102.0, 102.0, 1000),
    ]


@pytest.mark.parametrize(
    ("ties_by", "ends"), [("matched_price", (1.0, 3.0)), ("seq", (3.0, 2.0))]
)
def test_open_and_close_use_tiebreaker_column_for_equal_timestamps(
    spark, ties_by, ends
):
    trades_df = table(spark, "trades", [trade(0, price) for price in (3.0, 1.0, 2.0)])
    candles_df = candles.candles(trades_df, timedelta(seconds=10), [ties_by])
    assert collect_sorted_tuples(candles_df, "open_price", "close_price") == [ends]
