"""Tests for streaming services: late data, state eviction, and recovery from failed batches.

All messages, including malformed ones, and login attempts are synthetic.
"""

import json
from datetime import timedelta
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    ARROW_BATCH_ROWS,
    assert_same_rows,
    at,
    collect_column,
    records,
    create_stocks_df,
    fail_before_commit,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom import settings
from tickloom.jobs.orders import history_table, import_orders, order_table
from tickloom.operators.feed import indicator_feed
from tickloom.operators.price_scan import Periods
from tickloom.operators.trades import price_series
from tickloom.plans import streams
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.store import Table
from tickloom.sources.tables import stream_table
from tickloom.sources.topics import Topic
from tickloom.streaming import alerts, candles, indicators, logins, orders
from tickloom.streaming.folding import Fold
from tickloom.streaming.replay import replay


class FileStreamSource:
    """A Parquet streaming source that tests append to one batch at a time."""

    def __init__(self, spark, path, name="topic_messages"):
        self.spark = spark
        self.path = path
        self.name = name
        path.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(str(path))

    def add(self, *rows: dict | str) -> None:
        if self.name == "topic_messages":
            to_json = partial(json.dumps, default=lambda ts: ts.isoformat())
            payloads = (row if isinstance(row, str) else to_json(row) for row in rows)
            rows = [{"payload": payload, "received_at": at(0)} for payload in payloads]
        start_seq = 1000 * len(list(self.path.glob("*.parquet"))) + 1
        seq_rows = [{"seq": seq, **row} for seq, row in enumerate(rows, start_seq)]
        table(self.spark, self.name, seq_rows).coalesce(1).write.parquet(
            str(self.path), "append"
        )

    def run(self, service, *args, **options):
        query = service(self.stream, *args, every=None, **options)
        query.awaitTermination()
        return query

    def crash(self, table_path: str, service, *args) -> None:
        with fail_before_commit(table_path), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            self.run(service, *args)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture
def without_reading_tables():
    return mock.patch.object(
        Table, "_scan", side_effect=AssertionError("a table was read")
    )


def test_candles_are_republished_until_window_closes(spark, inbox, path):
    sink = Topic(spark, path("candles"))
    batches = [
        [trade(5, 10.0), trade(69, 20.0), "{cut off"],
        [trade(1, 9.0), trade(70, 21.0)],
        [trade(30, 99.0)],
    ]
    for batch in batches:
        inbox.add(*batch)
        query = inbox.run(candles.start_candles, sink, path("state"))
    columns = ("start_time", "open_price", "close_price", "volume")
    assert sink.read().count() == 4
    assert collect_sorted_tuples(
        sink.read_current(candles.CANDLE_SCHEMA), *columns
    ) == [
        (at(0), 9.0, 10.0, 200),
        (at(60), 20.0, 21.0, 200),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1

    before_compaction = records(sink.read_current(candles.CANDLE_SCHEMA))
    sink.compact()
    assert_same_rows(sink.read_current(candles.CANDLE_SCHEMA), before_compaction)


def test_volume_alert_is_updated_by_late_trades_and_corrections(spark, inbox, path):
    sink = Topic(spark, path("alerts"))
    log = alerts.volume_alert_log(spark, path("log"))
    net_below_threshold = [trade(9000, 1.0, 2000), trade(9001, 1.0, -1500)]
    batches = [
        [trade(0, None, 1000), trade(60, 1.0, 1001), *net_below_threshold],
        [trade(1, 1.0, 1), trade(61, 1.0, 0), trade(9002, 1.0, 1)],
        [trade(62, 1.0, -1)],
    ]
    for batch in batches:
        inbox.add(*batch)
        query = inbox.run(alerts.start_volume_alerts, sink, path("log"), path("state"))
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    columns = ("window_start", "total_volume")
    published_df = sink.read_fields("window_start TIMESTAMP, total_volume BIGINT")
    assert collect_sorted_tuples(published_df, *columns) == [
        (at(0), 1001),
        (at(60), 1000),
        (at(60), 1001),
    ]
    assert collect_sorted_tuples(alerts.get_active_volume_alerts(log), *columns) == [
        (at(0), 1001)
    ]
    log.compact()
    assert collect_sorted_tuples(alerts.get_active_volume_alerts(log), *columns) == [
        (at(0), 1001)
    ]


def test_retried_batch_alerts_once_and_preserves_last_price(spark, inbox, path):
    sink = Topic(spark, path("alerts"))
    service = alerts.start_price_alerts, sink, path("log"), path("state")
    inbox.add(trade(0, 100.0), trade(1, 110.0))
    inbox.crash(path("alerts"), *service)
    inbox.run(*service)
    inbox.add("[]", trade(-500, 121.0))
    inbox.run(*service)
    assert collect_column(
        alerts.price_alert_log(spark, path("log")).read(), "prev_price"
    ) == [100.0, 110.0]
    published_df = sink.read_fields("symbol STRING, current_price DOUBLE")
    assert collect_sorted_tuples(published_df, "symbol", "current_price") == [
        ("AAA", 110.0),
        ("AAA", 121.0),
    ]


def test_combined_alert_fires_when_minute_volume_exceeds_threshold(spark, inbox, path):
    service = alerts.start_combined_alerts, path("alerts"), path("state")
    alert_table = alerts.combined_alert_table(spark, path("alerts"))
    inbox.add(trade(0, 100.0), trade(1, None), trade(2, 110.0))
    inbox.run(*service)
    assert alert_table.read().isEmpty()
    inbox.add(trade(3, None, 701))
    inbox.crash(path("alerts"), *service)
    inbox.run(*service)
    assert collect_sorted_tuples(alert_table.read(), "seq", "total_volume") == [
        (3, 1001)
    ]


def test_stateful_and_per_batch_indicators_with_custom_periods(spark, inbox, path):
    periods = Periods(
        sma=3, ema=4, rsi=5, macd_fast=2, macd_slow=6, macd_signal=3, bands=4
    )
    trades = [trade(n, 10.0 + n * n % 7, n % 3) for n in range(20)]
    services = {
        "whole": indicators.start_indicators,
        "afresh": indicators.start_batch_indicators,
    }
    for batch in (trades[:9], trades[9:]):
        inbox.add(*batch)
        for name, service in services.items():
            sink = Topic(spark, path(f"{name}-topic"))
            inbox.run(service, sink, path(name), path(f"{name}-state"), periods)

    def read_log(name):
        return indicators.indicator_log(spark, path(name), periods).read().drop("seq")

    def compute_feed(rows):
        return indicator_feed(price_series(table(spark, "trades", rows)), periods).drop(
            "seq"
        )

    assert_same_rows(read_log("whole"), compute_feed(trades))
    assert_same_rows(
        read_log("afresh"), compute_feed(trades[:9]).union(compute_feed(trades[9:]))
    )
    payload = json.loads(sink.read().filter("message_id = '1'").first()["payload"])
    assert len(payload) == 14
    assert (payload["symbol"], payload["SMA_3"], payload["BB_upper"]) == (
        "AAA",
        10.0,
        None,
    )


def test_indicators_reset_every_minute_regardless_of_replay_file_size(
    spark, tmp_path, configure
):
    trades = [trade(n * 37 % 50, 10.0 + n * n % 7) for n in range(90)]
    to_json = partial(json.dumps, default=lambda ts: ts.isoformat())
    trade_messages = [
        {"topic": "matched_orders", "received_at": at(4 * n), "payload": to_json(row)}
        for n, row in enumerate(trades)
    ]
    trades_df = table(spark, "trades", trades)
    minute_dfs = (
        trades_df.filter(f"(seq - 1) DIV 15 = {minute}") for minute in range(6)
    )
    expected = [
        row for df in minute_dfs for row in records(indicator_feed(price_series(df)))
    ]
    for rows_per_file, order_count in (1000, 0), (1, 200):
        order_messages = [
            {"topic": "orders_raw", "received_at": at(n)} for n in range(order_count)
        ]
        data_dir = f"{tmp_path}/{rows_per_file}"
        messages_df = table(spark, "topic_messages", trade_messages + order_messages)
        messages_df.write.parquet(f"{data_dir}/topic_messages.parquet")
        configure(settings.REPLAY_FILE_ROWS, rows_per_file)
        assert_same_rows(streams.indicator_stream_per_batch(spark, data_dir), expected)


def test_hot_key_is_processed_in_bounded_ordered_chunks(spark, path, configure):
    def process_chunk(rows, state):
        (last_seq,), seqs = state or [-1], rows["seq"]
        stats = {
            "key": [0],
            "held": [len(seqs)],
            "gaps": [int(seqs[-1] - last_seq - len(seqs))],
        }
        return stats, [int(seqs[-1])]

    configure(ARROW_BATCH_ROWS, 100)
    configure(settings.REPLAY_FILE_ROWS, 700)
    log_df = spark.range(5000).selectExpr("0 AS key", "id * 7919 % 5000 AS seq")
    fold = Fold(["key"], ["seq"], process_chunk, "key INT, held INT, gaps INT")
    chunks = []
    query = fold.start(
        replay(log_df), lambda df, _: chunks.extend(df.collect()), path("s"), None
    )
    query.awaitTermination()
    assert (
        len(query.recentProgress) == 2 and sum(chunk.held for chunk in chunks) == 5000
    )
    assert all(chunk.held <= 100 and chunk.gaps == 0 for chunk in chunks)


def test_service_processes_backlog_in_bounded_batches(spark, tmp_path, path, configure):
    inbox = FileStreamSource(spark, tmp_path / "topic_messages.parquet")
    for price in (100.0, 110.0, 121.0):
        inbox.add(trade(0, price))
    configure(settings.STREAM_BATCH_BYTES, 1)
    inbox.stream = stream_table(spark, str(tmp_path), "topic_messages")
    query = inbox.run(
        alerts.start_price_alerts, Topic(spark, path("t")), path("log"), path("s")
    )
    assert [progress["numInputRows"] for progress in query.recentProgress] == [1, 1, 1]
    assert collect_column(
        alerts.price_alert_log(spark, path("log")).read(), "prev_price"
    ) == [100.0, 110.0]


def order(order_id: str, side: str, price: float, quantity: int) -> dict:
    base_fields = {
        "order_id": order_id,
        "user_id": 1,
        "stock_symbol": " aaa",
        "order_type": side,
    }
    return {**base_fields, "price": price, "quantity": quantity}


def test_matching_restores_order_books_after_failed_batch(spark, inbox, path):
    trades = Topic(spark, path("trades"))
    events = Topic(spark, path("events"))
    service = orders.start_matching, trades, events, path("rejected"), path("state")
    inbox.add(order("s", "SELL", 10, 100), "{cut off", order("x", "HOLD", 10, 1))
    inbox.run(*service)
    inbox.add(order("b", "BUY", 11, 30))
    inbox.crash(path("state/book"), *service)
    inbox.run(*service)

    assert collect_sorted_tuples(
        trades.read_fields("matched_quantity BIGINT"), "matched_quantity"
    ) == [(30,)]
    statuses_df = events.read_fields("order_id STRING, status_at_event STRING")
    assert collect_sorted_tuples(statuses_df, *statuses_df.columns) == [
        ("b", "FILLED"),
        ("b", "PENDING"),
        ("s", "PARTIALLY_FILLED"),
        ("s", "PENDING"),
    ]
    assert collect_sorted_tuples(
        orders.book_table(spark, path("state")).read(), "remaining_quantity"
    ) == [(70,)]
    rejected_df = orders.rejected_message_table(spark, path("rejected")).read()
    assert collect_column(rejected_df, "reject_reason") == ["malformed", "side"]


def test_trading_chain_stages_run_concurrently(spark, inbox, path):
    topics = Topic(spark, path("trades")), Topic(spark, path("events"))
    queries = orders.start_trading_chain(
        inbox.stream, *topics, path("candles"), path("rejected"), path("state")
    )
    try:
        for price in (10, 11):
            inbox.add(order("s", "SELL", price, 600), order("b", "BUY", price, 600))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    columns = (
        "open_price",
        "close_price",
        "volume",
        "volume_alert",
        "price_alert_count",
    )
    candles_df = orders.alert_candle_table(spark, path("candles")).read()
    assert collect_sorted_tuples(candles_df, *columns) == [(10.0, 11.0, 1200, True, 1)]


@pytest.mark.parametrize("failing", ["history", "orders"])
def test_history_and_orders_are_consistent_after_failed_batch(
    spark, inbox, path, without_reading_tables, failing
):
    def make_event(order_id, filled_qty):
        status = {
            "status_at_event": "PARTIALLY_FILLED",
            "filled_quantity_at_event": filled_qty,
        }
        return {"order_id": order_id, "event_timestamp": at(-filled_qty), **status}

    import_orders(table(spark, "stock_orders", [{"order_id": "a"}]), path("orders"))
    service = orders.start_order_state, *map(
        path, ("orders", "history", "rejected", "state")
    )
    inbox.add(
        make_event("a", 1),
        make_event("a", 3),
        make_event("stranger", 1),
        {"order_id": "a"},
        "",
    )
    with without_reading_tables:
        inbox.crash(path(failing), *service)
        inbox.run(*service)
    orders_df = order_table(spark, path("orders")).read()
    assert collect_sorted_tuples(orders_df, "filled_quantity", "event_count") == [
        (3, 2)
    ]
    assert collect_column(history_table(spark, path("history")).read(), "seq") == [1, 2]
    rejected_df = orders.rejected_message_table(spark, path("rejected")).read()
    assert collect_column(rejected_df, "reject_reason") == [
        "unknown_order",
        "incomplete",
        "malformed",
    ]


def test_archive_deduplicates_to_first_complete_trade(
    spark, inbox, path, without_reading_tables
):
    paths = map(path, ("archive", "rejected", "state"))
    service = orders.start_trade_archive, create_stocks_df(spark, "AAA"), *paths
    inbox.add(*(trade(0, price, trade_id="t") for price in (None, 1.0, 2.0)))
    inbox.crash(path("rejected"), *service)
    inbox.run(*service)
    inbox.add(trade(timedelta(days=9).total_seconds(), 3.0, trade_id="t"))
    with without_reading_tables:
        inbox.run(*service)
    archived_df = orders.trade_archive(spark, path("archive")).read()
    assert collect_sorted_tuples(archived_df, "seq", "matched_price", "sector") == [
        (2, 1.0, "Lenders")
    ]


def test_revised_minute_bar_can_lower_daily_high(spark, tmp_path, path):
    def make_bar(seconds, close, high=None):
        prices = {"close_price": close, "high_price": high}
        return {"stock_symbol": "AAA", "bar_time": at(seconds), **prices}

    feed = FileStreamSource(spark, tmp_path / "feed", "minute_bars")
    sink = Topic(spark, path("candles"))
    for batch in (
        [make_bar(0, 5.0, 50.0), make_bar(60, 6.0, 0.0)],
        [make_bar(0, 5.0)],
        [make_bar(0, 5.0)],
    ):
        feed.add(*batch)
        feed.run(candles.start_day_candles, sink, path("state"))
    assert sink.read().count() == 2
    candles_df = sink.read_current(candles.DAY_CANDLE_SCHEMA)
    assert collect_sorted_tuples(candles_df, "high_price", "volumes", "bar_count") == [
        (6.0, 0, 2)
    ]


def test_failed_login_counters_survive_restart_then_expire(spark, tmp_path, path):
    def failed_login(seconds, user=0):
        return {
            "route": "login",
            "user_email": f"{user}@desk.example",
            "received_at": at(seconds),
        }

    first_id = 2**62 + 1
    users = [
        {"user_id": first_id + n, "user_email": f"{n}@desk.example"} for n in range(40)
    ]
    requests = FileStreamSource(spark, tmp_path / "requests", "api_requests")
    service = (
        logins.start_lockouts,
        table(spark, "accounts", users),
        path("log"),
        path("state"),
    )
    other_failures = [failed_login(20, user) for user in range(1, 40)]
    for batch in (
        map(failed_login, (0, 9)),
        [*map(failed_login, (9, 9, 10, 11)), *other_failures],
    ):
        requests.add(*batch)
        requests.run(*service)
    lockouts_df = logins.lockout_log(spark, path("log")).read()
    columns = ("user_id", "first_failure_at", "blocked_until")
    assert collect_sorted_tuples(lockouts_df, *columns) == [(first_id, at(0), at(310))]

    requests.add(failed_login(900, 1))
    requests.run(*service)
    counters_df = Table(spark, path("state/carried"), "user_email STRING").read()
    assert collect_sorted_tuples(counters_df, "user_email") == [("1@desk.example",)]
