"""Tests that compare approximate aggregations and graph algorithms with exact results."""

import random
import tracemalloc
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    create_stocks_df,
    table,
    collect_sorted_tuples,
)
from tickloom.operators.correlation import _correlate, correlated_pairs
from tickloom.operators.graph import connected_components
from tickloom.operators.market import top_movers
from tickloom.plans import bars_sql, shared_sql, trades
from tickloom.settings import EDGES_PER_TASK
from tickloom.sources.tables import read_tables


@pytest.fixture(params=["large", "hostile"])
def data_dir(request, data_root, hostile_dir) -> str:
    """Return the path to a dataset large enough to make sketches inexact, or to edge case data."""
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.1")


def create_daily_prices_df(spark, closes: dict[str, list]):
    rows = [
        {"stock_symbol": symbol, "bar_date": date(2025, 1, 1) + timedelta(day_offset)}
        | {"close_price": Decimal(close)}
        for symbol, values in closes.items()
        for day_offset, close in enumerate(values)
    ]
    return table(spark, "daily_prices", rows)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT stock_symbol, list(matched_quantity) AS sizes FROM trades
        WHERE stock_symbol IS NOT NULL AND matched_quantity > 0 GROUP BY 1"""
    sizes_by_symbol = {
        row["stock_symbol"]: np.array(row["sizes"]) for row in run_sql(data_dir, sql)
    }
    result = records(trades.trade_size_quantiles(spark, data_dir))
    assert len(result) == len(sizes_by_symbol)
    for row in result:
        sizes = sizes_by_symbol[row["stock_symbol"]]
        assert (row["trade_count"], row["max_quantity"]) == (len(sizes), sizes.max())
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in sizes
            assert (sizes < row[name]).mean() <= quantile + 0.005
            assert (sizes <= row[name]).mean() >= quantile - 0.005


def test_active_trader_estimates_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT {shared_sql.market_date("trade_timestamp")} AS market_date,
            ['symbol', 'sector', '', 'market'][grouping(major, stock_symbol) + 1] AS scope,
            coalesce(stock_symbol, major, 'ALL') AS group_name,
            count(DISTINCT seq) AS trade_count, count(DISTINCT trader) AS traders
        FROM (SELECT *, unnest([buy_user_id, sell_user_id]) AS trader FROM trades)
        JOIN stocks USING (stock_symbol) WHERE trade_timestamp IS NOT NULL
        GROUP BY market_date, ROLLUP (major, stock_symbol)"""
    exact, estimated = (
        {tuple(row.values())[:-1]: row["traders"] for row in rows}
        for rows in (
            run_sql(data_dir, sql),
            records(trades.active_traders(spark, data_dir)),
        )
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_price_changes_round_half_away_from_zero(spark):
    closes = {"UP": ["20000.00", "20000.01"], "DOWN": ["20000.00", "19999.99"]}
    daily_df = create_daily_prices_df(
        spark, closes | {"STILL": ["20000.01", "20000.02"], "ZERO": [0, 5]}
    )
    assert collect_sorted_tuples(
        top_movers(daily_df), "direction", "stock_symbol", "change_pct"
    ) == [
        ("gainer", "UP", Decimal("0.0001")),
        ("loser", "DOWN", Decimal("-0.0001")),
    ]


def test_connected_components_link_each_node_to_component_minimum(spark, configure):
    rng = random.Random(4)
    nodes = [str(node_id) for node_id in rng.sample(range(10_000), 700)]
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [*pairwise(chain), *((star[0], node) for node in star[1:]), pair]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low STRING, high STRING"
    )
    configure(EDGES_PER_TASK, 20)
    actual = collect_sorted_tuples(connected_components(edges_df), "low", "high")
    components = [sorted(component) for component in (chain, star, pair)]
    assert actual == sorted(
        (component[0], node) for component in components for node in component[1:]
    )


def test_correlated_pairs_match_sql_with_small_blocks(spark, sample_dir):
    daily_df, stocks_df = read_tables(spark, sample_dir, "daily_prices", "stocks")
    pairs_df = correlated_pairs(daily_df, stocks_df, block_size=3)
    assert_same_rows(pairs_df, run_sql(sample_dir, bars_sql.CORRELATED_PAIRS))


def test_correlated_pairs_match_sql_with_many_blocks(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pairs_df = correlated_pairs(
        *read_tables(spark, data_dir, "daily_prices", "stocks"), block_size=16
    )
    assert_same_rows(pairs_df, run_sql(data_dir, bars_sql.CORRELATED_PAIRS))


def test_correlating_full_tile_over_many_dates_has_bounded_peak_memory():
    stock_ids, length = np.arange(2048), 100
    days = (stock_ids[:, None] // 2 * 4 + np.arange(length)).astype(np.int32)
    changes = np.random.default_rng(0).normal(size=(1024, length)).repeat(2, axis=0)
    points = pa.StructArray.from_arrays(
        [days.ravel(), changes.ravel()], ["day", "change"]
    )
    columns = {
        "sector": ["Power"] * len(stock_ids),
        "first_block": np.zeros_like(stock_ids),
        "second_block": np.ones_like(stock_ids),
        "block": stock_ids % 2,
        "stock_symbol": [f"{stock_id:04}" for stock_id in stock_ids],
        "points": pa.ListArray.from_arrays(
            np.arange(len(stock_ids) + 1) * length, points
        ),
    }
    tracemalloc.start()
    try:
        pairs = _correlate(pa.table(columns), 0.9, 60)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs["symbol_a"].to_pylist() == columns["stock_symbol"][::2]
    assert pairs["symbol_b"].to_pylist() == columns["stock_symbol"][1::2]
    assert peak_bytes < 100e6


def test_correlated_pairs_exclude_constant_returns_and_short_overlaps(spark):
    varying_closes = [10 + n * n % 7 for n in range(61)]
    closes = {
        "A": varying_closes,
        "B": [2 * close for close in varying_closes],
        "SHORT": varying_closes[:60],
    }
    closes |= {"FLAT": [5] * 61, "LEVEL": [9] * 61}
    pairs_df = correlated_pairs(
        create_daily_prices_df(spark, closes), create_stocks_df(spark, *closes)
    )
    assert collect_sorted_tuples(pairs_df, "symbol_a", "symbol_b", "shared_days") == [
        ("A", "B", 60)
    ]
