"""Tests for report queries on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import at, table, trade, collect_sorted_tuples
from tickloom.catalog import named_queries
from tickloom.operators.portfolio import realized_gains
from tickloom.schemas import PRICE_COLUMNS, TABLE_SCHEMAS

TODAY, DAY = date(2025, 11, 28), 86_400


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def bar(day_offset: int, close: int, symbol: str = "AAA") -> dict:
    prices = dict.fromkeys(PRICE_COLUMNS, Decimal(close))
    return {
        "stock_symbol": symbol,
        "bar_date": day(day_offset),
        "volumes": 10,
        **prices,
    }


def minute(seconds: int, close: float) -> dict:
    return {
        "stock_symbol": "AAA",
        "bar_time": at(seconds),
        "close_price": close,
        "volumes": 1,
    }


def deal(
    seconds: int, price: float, quantity: int, buyer: str, seller: str | None
) -> dict:
    counterparties = {
        "buy_user_id": buyer,
        "sell_user_id": seller,
        "buy_order_id": buyer,
    }
    return trade(seconds, price, quantity, trade_id=str(seconds), **counterparties)


def order(order_id: str) -> dict:
    base_fields = {
        "stock_symbol": "AAA",
        "order_type": "BUY",
        "created_timestamp": at(0),
    }
    return {"order_id": order_id, "quantity": 10, "status": "PENDING", **base_fields}


def event(order_id: str, status: str, filled_qty: int, seconds: int) -> dict:
    state = {"status_at_event": status, "filled_quantity_at_event": filled_qty}
    return {"order_id": order_id, "event_timestamp": at(seconds), **state}


STOCKS = [
    {"stock_symbol": symbol, "major": "Power"} for symbol in ("AAA", "BBB", "CCC")
]

# The first trade is duplicated to simulate redelivery.
SAMPLE_TRADES = [
    deal(0, 10.0, 10, "1", "2"),
    deal(1, 20.0, 30, "1", None),
    deal(2, 16.0, 10, "2", "1"),
]
SAMPLE_TRADES.append(SAMPLE_TRADES[0])

# Query name -> (input tables, columns to compare, expected rows in sorted order).
CASES = {
    "user_holdings": (
        {"trades": SAMPLE_TRADES},
        "user_id bought sold quantity mean_price cash_flow",
        [("1", 40, 10, 30, 17.5, -540), ("2", 10, 10, 0, 16, -60)],
    ),
    "account_valuation": (
        {
            "trades": SAMPLE_TRADES,
            "accounts": [{"user_id": 1, "balance": 1000}, {"user_id": 2}],
        },
        "user_id cash market_value equity position_count",
        [(1, 460, 480, 940, 1), (2, -60, 0, -60, 0)],
    ),
    "session_summary": (
        {"trades": SAMPLE_TRADES, "daily_prices": [bar(-9, 20), bar(0, 99)]},
        "open_price high_price low_price close_price volume trade_count vwap change_pct",
        [(10, 20, 10, 16, 50, 3, 17.2, -20)],
    ),
    # All three trades signal BUY: the first has an RSI of 0, and the rest are above their mean.
    "alert_digest": (
        {
            "trades": [
                trade(0, 100.0, 600),
                trade(1, 101.0, 600),
                trade(60, 202.0, 1000),
            ]
        },
        "price_alert_count max_abs_change_pct volume_alert_count max_minute_volume buy_signals",
        [(1, 100, 1, 1200, 3)],
    ),
    "signal_backtest": (
        {
            "trades": [
                trade(0, 10.0),
                trade(299, 11.0),
                trade(300, 12.0),
                trade(DAY, 13.0),
            ]
        },
        "signal signal_count scored_count rise_count fall_count mean_return_pct",
        [("BUY", 4, 1, 1, 0, 20)],
    ),
    "late_trade_audit": (
        {
            "trades": [
                trade(70, 1.0, stock_symbol="BBB"),
                trade(59.5, 1.0, 7),
                trade(60, 1.0),
            ]
        },
        "stock_symbol trade_count delayed_count at_risk_count at_risk_volume max_delay_seconds",
        [("AAA", 2, 2, 1, 7, 10.5), ("BBB", 1, 0, 0, 0, 0)],
    ),
    # Returns alternate between +100% and -50%. BBB's constant price halves the sector's returns.
    "stock_risk_profile": (
        {
            "stocks": STOCKS,
            "daily_prices": [
                b for n in range(61) for b in (bar(n, 5 << n % 2), bar(n, 7, "BBB"))
            ],
        },
        "stock_symbol return_count volatility max_drawdown sector_beta",
        [("AAA", 60, 0.75 * (60 / 59) ** 0.5, 0.5, 2), ("BBB", 60, 0, 0, 0)],
    ),
    # The last close is below its SMA, but the MACD line (0.80) is above its signal line (0.44).
    "daily_indicator_screen": (
        {"daily_prices": [bar(-2, 10), bar(-1, 32), bar(0, 3)]},
        "bar_date sma_10 ema_10 vwap rsi_14 bb_upper signal signal_since",
        [(TODAY, 15, 12, 15, 100 * 22 / 51, 15 + 2 * 229**0.5, "BUY", day(-2))],
    ),
    "bar_gaps": (
        {
            "daily_prices": [
                bar(-8, 1),
                bar(-1, 1),
                *(bar(n, 1, "BBB") for n in (-7, -4, -1, 0)),
            ]
        },
        "stock_symbol gap_start gap_end missing_days",
        [("AAA", day(-7), day(-4), 2)],
    ),
    "fill_reconciliation": (
        {
            "trades": SAMPLE_TRADES,
            "stock_orders": [order(order_id) for order_id in "123"],
            "order_events": [
                event("1", "PARTIALLY_FILLED", 10, 0),
                event("2", "FILLED", 10, 2),
            ],
        },
        "order_id recorded_quantity traded_quantity trade_count difference",
        [("1", 10, 40, 2, -30)],
    ),
    "order_event_audit": (
        {
            "order_events": [
                *[event("a", "FILLED", 10, 5)] * 2,
                event("a", "PENDING", 0, 1),
            ]
        },
        "seq rule",
        [
            *((2, rule) for rule in ("after_final", "resent")),
            *((3, rule) for rule in ("after_final", "fill_decrease", "time_reversal")),
        ],
    ),
    "order_execution_stats": (
        {
            "stock_orders": [order(order_id) for order_id in "abcd"],
            "order_events": [
                event("a", "FILLED", 10, 4),
                event("b", "FILLED", 10, 9),
                event("c", "CANCELLED", 2, 1),
            ],
        },
        "order_count filled_count cancelled_count open_count fill_rate median_fill_seconds",
        [(4, 2, 1, 1, 0.55, 6.5)],
    ),
    "last_prices": (
        {
            "stocks": STOCKS,
            "daily_prices": [bar(-1, 8), bar(0, 9), bar(-30, 5, "BBB")],
            "minute_bars": [
                minute(60, 10.0),
                minute(0, 11.0),
                minute(120, float("nan")),
            ],
        },
        "stock_symbol last_price price_date is_live change_pct",
        [
            ("AAA", 10, TODAY, True, 25),
            ("BBB", 5, day(-30), False, None),
            ("CCC", *[None] * 4),
        ],
    ),
    "live_chart_series": (
        {
            "daily_prices": [bar(-7, 4), bar(-1, 8)],
            "minute_bars": [minute(0, 9), minute(60, 7)],
        },
        "period bar_date has_live open_price high_price close_price volumes",
        [
            ("day", day(-7), False, 4, 4, 4, 10),
            ("day", day(-1), False, 8, 8, 8, 10),
            ("day", TODAY, True, 9, 9, 7, 2),
            ("month", TODAY, True, 4, 9, 7, 22),
            ("week", day(-7), False, 4, 4, 4, 10),
            ("week", TODAY, True, 8, 9, 7, 12),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, columns, expected = CASES[name]
    for table_name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        seq_rows = [{"seq": seq, **row} for seq, row in enumerate(rows, 1)]
        pq.write_table(
            pa.Table.from_pylist(seq_rows, schema), tmp_path / f"{table_name}.parquet"
        )
    actual = collect_sorted_tuples(
        named_queries()[name](spark, str(tmp_path)), *columns.split()
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.mark.parametrize("run_length", [1, 2, 100])
def test_gains_are_realized_when_position_is_reduced_reversed_or_closed(
    spark, run_length
):
    rows = [*SAMPLE_TRADES, deal(3, 99.0, 5, "1", "1")]
    rows += [deal(DAY, 20.0, 50, "3", "1"), deal(2 * DAY, 15.0, 20, "1", "3")]
    gains_df = realized_gains(table(spark, "trades", rows), run_length).where(
        "user_id = '1'"
    )
    assert collect_sorted_tuples(gains_df, *gains_df.columns[2:]) == [
        (TODAY, 30, 17.5, 10, -15),
        (day(1), -20, 20, 30, 75),
        (day(2), 0, None, 20, 100),
    ]
