"""Tests for bar loads: record selection, failure recovery and idempotency."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    get_physical_plan,
    create_stocks_df,
    fail_before_commit,
    table,
    collect_sorted_tuples,
)
from tickloom.jobs import daily_bars, minute_bars
from tickloom.operators import bars, ingest
from tickloom.schemas import PRICE_COLUMNS
from tickloom.sources.topics import Topic

START, AS_OF = date(2025, 1, 1), date(2025, 1, 10)


def stored_bar(symbol: str, bar_date: date, price: int = 1) -> dict:
    prices = dict.fromkeys(PRICE_COLUMNS, Decimal(price))
    return {"stock_symbol": symbol, "bar_date": bar_date, "volumes": 10, **prices}


def vendor_bar(feed: str, ticker: str, day: int, price: str) -> dict:
    key_fields = {
        "feed_name": feed,
        "ticker": ticker,
        "bar_time": f"2025-01-{day:02} 00:00:00",
    }
    return {**key_fields, "volume": "7.9", **dict.fromkeys(PRICE_COLUMNS, price)}


def closes(df) -> list[tuple]:
    rows = collect_sorted_tuples(df, "stock_symbol", "bar_date", "close_price")
    return [(symbol, bar_date.day, close) for symbol, bar_date, close in rows]


@pytest.fixture(scope="module")
def stocks(spark):
    return create_stocks_df(spark, "AAA", "BBB", "CCC").checkpoint()


@pytest.fixture(scope="module")
def history(spark):
    rows = [stored_bar("AAA", date(2025, 1, 7)), stored_bar("BBB", AS_OF)]
    return table(
        spark, "daily_prices", [*rows, stored_bar("OLD", date(2024, 12, 31))]
    ).checkpoint()


@pytest.fixture(scope="module")
def vendor(spark):
    rows = [
        vendor_bar("primary", "AAA", 7, "2"),
        vendor_bar("primary", " aaa ", 8, "3"),
        vendor_bar("primary", "AAA", 8, "4"),
        vendor_bar("fallback", "AAA", 9, "5"),
        vendor_bar("primary", "CCC", 11, "6"),
        vendor_bar("fallback", "CCC", 1, "7"),
        vendor_bar("fallback", "CCC", 2, "NaN"),
        vendor_bar("primary", "ZZZ", 2, "9"),
    ]
    return table(spark, "vendor_bars", rows).checkpoint()


@pytest.fixture
def store_path(history, stocks, tmp_path):
    daily_bars.import_history(history, stocks, str(tmp_path / "daily"))
    return str(tmp_path / "daily")


def test_missing_ranges_start_after_the_last_stored_day(stocks, history):
    ranges_df = ingest.missing_ranges(stocks, history, START, AS_OF)
    assert collect_sorted_tuples(
        ranges_df, "stock_symbol", "from_date", "day_count"
    ) == [
        ("AAA", date(2025, 1, 8), 3),
        ("CCC", date(2025, 1, 2), 9),
    ]


@pytest.mark.parametrize("failing", ["daily", "topic"])
def test_incremental_load_recovers_from_failure_without_duplicates(
    spark, vendor, stocks, store_path, tmp_path, failing
):
    topic = Topic(spark, str(tmp_path / "topic"))
    args = vendor, stocks, store_path, topic, START, AS_OF
    with fail_before_commit(str(tmp_path / failing)), pytest.raises(Stopped):
        daily_bars.load_missing_days(*args)
    assert closes(daily_bars.load_missing_days(*args)) == [
        ("AAA", 8, 4.0),
        ("CCC", 2, None),
    ]
    published_df = topic.read_fields(
        "ticker STRING, date STRING, close DOUBLE, volume BIGINT"
    )
    assert collect_sorted_tuples(published_df, *published_df.columns) == [
        ("AAA", "2025-01-08", 4.0, 7),
        ("CCC", "2025-01-02", None, 7),
    ]

    # The primary feed has no AAA bars after the day just loaded, so the fallback feed is used.
    assert closes(daily_bars.load_missing_days(*args)) == [("AAA", 9, 5.0)]
    assert closes(daily_bars.load_missing_days(*args)) == []
    assert closes(daily_bars.daily_store(spark, store_path).read()) == [
        ("AAA", 7, 1.0),
        ("AAA", 8, 4.0),
        ("AAA", 9, 5.0),
        ("BBB", 10, 1.0),
        ("CCC", 2, None),
        ("OLD", 31, 1.0),
    ]


def test_backfill_reloads_only_when_a_stock_has_no_bars(
    spark, vendor, stocks, store_path, tmp_path
):
    args = (
        vendor,
        stocks,
        store_path,
        Topic(spark, str(tmp_path / "topic")),
        START,
        AS_OF,
    )
    for _ in range(2):
        assert closes(daily_bars.backfill(*args)) == [
            ("AAA", 7, 2.0),
            ("AAA", 8, 4.0),
            ("BBB", 10, 1.0),
            ("CCC", 1, 7.0),
            ("CCC", 2, None),
            ("OLD", 31, 1.0),
        ]
    assert len(daily_bars.daily_store(spark, store_path).commits()) == 2


def test_fill_gaps_uses_first_complete_primary_bar(
    spark, vendor, stocks, history, tmp_path
):
    paths = str(tmp_path / "prices"), str(tmp_path / "rejected")
    daily_bars.price_table(spark, paths[0]).replace(
        history.selectExpr("*", "false AS inserted")
    )
    for _ in range(2):
        filled_df = daily_bars.fill_gaps(vendor, stocks, *paths)
        assert closes(filled_df.filter("inserted")) == [("AAA", 8, 3), ("CCC", 11, 6)]
        assert closes(filled_df.filter("NOT inserted")) == closes(history)
    assert collect_sorted_tuples(
        spark.read.parquet(paths[1]), "seq", "reject_reason"
    ) == [(8, "unlisted")]


def test_monthly_bars_recover_from_failure_between_table_commits(
    spark, vendor, stocks, store_path, tmp_path
):
    monthly_path = str(tmp_path / "monthly")
    quarantine = str(tmp_path / "rejected")
    args = vendor, stocks, store_path, monthly_path, quarantine, START, AS_OF
    daily_bars.refresh_months(spark, store_path, monthly_path)
    with fail_before_commit(monthly_path), pytest.raises(Stopped):
        daily_bars.run_end_of_day(*args)
    monthly_df = daily_bars.run_end_of_day(*args)

    expected_df = bars.monthly_bars(daily_bars.daily_store(spark, store_path).read())
    assert_same_rows(monthly_df.drop("new_bars"), expected_df)
    monthly_table = daily_bars.monthly_store(spark, monthly_path)
    rewritten_df = monthly_table.read_commits(monthly_table.commits()[1:])
    assert collect_sorted_tuples(
        rewritten_df, "stock_symbol", "bar_count", "new_bars"
    ) == [("AAA", 3, 2)]
    assert collect_sorted_tuples(spark.read.parquet(quarantine), "stock_symbol") == [
        ("CCC",)
    ]


def test_minute_ingestion_handles_replayed_and_out_of_order_batches(
    spark, stocks, tmp_path
):
    def make_bar(symbol, seconds, close):
        return {"stock_symbol": symbol, "bar_time": at(seconds), "close_price": close}

    rows = [
        make_bar("AAA", 0, 1.0),
        make_bar("AAA", 60, 0.0),
        make_bar("aaa", 0, float("nan")),
    ]
    feed_df = table(
        spark,
        "minute_bars",
        [*rows, make_bar("AAA", -3600, 4.0), make_bar("ZZZ", 0, 5.0), {}],
    )
    path = str(tmp_path / "minutes")
    topic = Topic(spark, str(tmp_path / "topic"))
    for batch_filter in ("seq > 2", "seq <= 2", "false", "true"):
        minute_bars.ingest_minutes(feed_df.filter(batch_filter), stocks, path, topic)
    stored_df = minute_bars.minute_store(spark, path).read()
    assert collect_sorted_tuples(stored_df, "bar_time", "close_price", "volumes") == [
        (at(0), None, 0),
        (at(60), 0, 0),
    ]
    assert collect_sorted_tuples(topic.read(), "message_id") == [("2",), ("3",)]


def test_minute_history_prefers_live_feed_and_reports_symbols_without_bars(
    spark, stocks, tmp_path
):
    def create_bars_df(*rows):
        columns = "stock_symbol", "bar_time", "close_price"
        return table(
            spark, "minute_bars", [dict(zip(columns, row, strict=True)) for row in rows]
        )

    live_path, batch_path, topic_path, report_path = (
        str(tmp_path / name) for name in "abcd"
    )
    batch_df = create_bars_df(
        ("AAA", at(-60), 1.25), ("AAA", at(0), 2.0), ("BBB", at(-86_400), 3.0)
    )
    minute_bars.minute_price_table(spark, batch_path).upsert(batch_df)
    feed_df = create_bars_df(
        ("AAA", at(0), None), ("AAA", at(120), 4.125), ("CCC", at(0), 5.0)
    )
    minute_bars.ingest_minutes(feed_df, stocks, live_path, Topic(spark, topic_path))

    args = spark, live_path, batch_path, ["AAA", "BBB"], at(-60), at(120)
    result_df = minute_bars.minute_history(*args, report_path=report_path)
    assert collect_sorted_tuples(result_df, "position", "bar_time", "close_price") == [
        (1, at(-60), 1.25),
        (2, at(0), None),
        (3, at(120), 4.125),
    ]
    assert collect_sorted_tuples(spark.read.parquet(report_path), "stock_symbol") == [
        ("BBB",)
    ]
    plan = get_physical_plan(minute_bars.minute_history(*args))
    scans = re.findall("PushedFilters: .*", plan)
    assert all(
        "[AAA,BBB]" in scan and "GreaterThanOrEqual(bar_time" in scan for scan in scans
    )
    assert scans


def test_weekly_bars_split_at_year_boundary(spark):
    days = [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 2), date(2025, 1, 3)]
    daily_df = table(
        spark, "daily_prices", [stored_bar("AAA", day, day.day) for day in days]
    )
    assert collect_sorted_tuples(
        bars.weekly_bars(daily_df), "bar_date", "open_price", "close_price", "volumes"
    ) == [
        (days[1], 30, 31, 20),
        (days[3], 2, 3, 20),
    ]
