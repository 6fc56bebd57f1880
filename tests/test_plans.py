"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from tests.support import at, get_physical_plan, records, run_sql, collect_sorted_tuples
from tickloom.operators import keyed
from tickloom.operators.bars import history
from tickloom.plans import bars, bars_sql, forecasts, loads, trades
from tickloom.sources.store import KeyedTable
from tickloom.sources.tables import read_table


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_history_pushes_down_symbol_and_date_filters(spark, tiny_dir):
    daily_df = read_table(spark, tiny_dir, "daily_prices")
    plan = get_physical_plan(
        history(daily_df, ["AAA", "BBB"], date(2025, 1, 1), date(2025, 2, 1))
    )
    assert "In(stock_symbol, [AAA,BBB])" in plan
    assert "GreaterThanOrEqual(bar_date,2025-01-01)" in plan


def test_volume_alerts_prune_unused_columns(spark, tiny_dir):
    expected_schema = (
        "struct<stock_symbol:string,matched_quantity:bigint,trade_timestamp:timestamp>"
    )
    assert f"ReadSchema: {expected_schema}" in get_physical_plan(
        trades.volume_alerts(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        trades.price_alerts,
        trades.trade_sma_bollinger,
        trades.trade_rsi,
        trades.trade_vwap,
        bars.weekly_bars,
        bars.bar_quality_report,
    ],
)
def test_windows_and_rollups_use_one_shuffle_and_no_python_udfs(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_all_indicators_share_one_shuffle(spark, tiny_dir):
    assert (
        count_shuffles(get_physical_plan(trades.trading_signals(spark, tiny_dir))) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        bars.top_movers,
        bars.last_prices,
        bars.daily_bars_from_minutes,
        trades.session_summary,
        loads.preferred_vendor_bars,
        forecasts.last_closes,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    limit_modes = re.findall(
        r"row_number\(\), \d+, (\w+)", get_physical_plan(query(spark, tiny_dir))
    )
    assert limit_modes.count("Partial") == limit_modes.count("Final") > 0


def test_keyed_table_prunes_partitions_and_pushes_down_lookup_filters(
    spark, tmp_path, monkeypatch
):
    schema = "sector STRING, time TIMESTAMP, version INT"
    store = KeyedTable(spark, str(tmp_path), schema, ["time"], partition_by=["sector"])
    for version in (1, 2):
        store.upsert(
            spark.createDataFrame([("Power", at(n), version) for n in range(9)], schema)
        )
    sector_plan = get_physical_plan(store.read().where("sector = 'Power'"))
    assert re.search(r"PartitionFilters: .*sector.*Power", sector_plan)

    keys_df = spark.createDataFrame([(at(7),), (at(5),), (None,)], "time TIMESTAMP")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time",
        get_physical_plan(store.lookup(keys_df)),
    )
    assert "BroadcastHashJoin" in get_physical_plan(store.lookup(keys_df))
    monkeypatch.setattr(keyed, "BROADCAST_BYTES", 0)
    assert "BroadcastHashJoin" not in get_physical_plan(store.lookup(keys_df))
    assert collect_sorted_tuples(store.lookup(keys_df), "time", "version") == [
        (at(5), 2),
        (at(7), 2),
    ]


def test_stock_list_is_sorted(spark, sample_dir):
    assert records(bars.stock_list(spark, sample_dir)) == run_sql(
        sample_dir, bars_sql.STOCK_LIST
    )
