"""Test order matching against hand-computed cases and a reference implementation."""

import random
from collections import defaultdict
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.naive_exchange import ReferenceExchange, fill_totals
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    records,
    run_sql,
    table,
    collect_sorted_tuples,
)
from tickloom import settings
from tickloom.jobs.orders import match_command_log
from tickloom.operators import book_views, keyed
from tickloom.operators import matching as matcher
from tickloom.operators.journal import ENTRY, FILL, NOTICE
from tickloom.operators.matching import (
    BOOK_KEYS,
    book_changes,
    match_orders,
    normalize_commands,
)
from tickloom.operators.order_book import Order, OrderBook
from tickloom.plans import (
    matching,
    matching_sql,
    orders,
    orders_sql,
    shared_sql,
    streams,
)


def command(
    action, order_id, side=None, price=None, quantity=None, **overrides
) -> dict:
    order_fields = {
        "action_type": action,
        "order_id": order_id,
        "order_type": side,
        "price": price,
    }
    return {
        "stock_symbol": "AAA",
        "received_at": at(0),
        "quantity": quantity,
        **order_fields,
        **overrides,
    }


def get_accepted_commands(spark, commands):
    return keyed.split_rejects(
        normalize_commands(table(spark, "order_commands", commands))
    )[0]


def run_reference_exchange(data_dir: str, source_sql: str) -> ReferenceExchange:
    normalized_rows = run_sql(data_dir, matching_sql.normalized(source_sql))
    return ReferenceExchange(
        [row for row in normalized_rows if row["reject_reason"] is None]
    )


def generate_stress_commands(count: int) -> list[dict]:
    """Generate commands that build deep books, with reused IDs and out-of-order received dates."""
    rng = random.Random(7)
    commands = []
    for i in range(count):
        action = rng.choices(["NEW", "UPDATE", "CANCEL"], [8, 2, 1])[0]
        side = rng.choice(["BUY", "SELL"])
        price = 20 + rng.randint(-2, 8) * (0.5 if side == "SELL" else -0.5)
        quantity = rng.choice([0, 1, 2, 3, 5, 8]) * (20 if i < count // 3 else 1)
        if action == "UPDATE":
            price = rng.choice([price, None])
            quantity = rng.choice([quantity, None])
        fields = {
            "stock_symbol": rng.choices(["HOT", "WARM", "COLD"], [12, 7, 1])[0],
            "received_at": at(86_400 * (i * 3 // count + rng.randint(0, 1))),
            "user_id": rng.choice([None, "1", "2"]),
        }
        order_id = f"o{rng.randrange(count // 4)}"
        commands.append(command(action, order_id, side, price, quantity, **fields))
    return commands


def test_crossing_orders_trade_at_resting_price(spark):
    commands = [
        command(None, "b", "BUY", 145.67, 100),
        command("", "s", "sell", 140.0, 100),
    ]
    journal_df = match_orders(
        get_accepted_commands(spark, commands), [NOTICE, FILL, ENTRY]
    )
    trades_df = book_views.trades(journal_df)
    assert collect_sorted_tuples(trades_df, "matched_price", "matched_quantity") == [
        (145.67, 100)
    ]
    events_df = book_views.status_events(journal_df)
    assert collect_sorted_tuples(
        events_df, "seq", "event_no", "order_id", "status_at_event"
    ) == [
        (1, 1, "b", "PENDING"),
        (2, 1, "s", "PENDING"),
        (2, 2, "b", "FILLED"),
        (2, 3, "s", "FILLED"),
    ]
    assert book_changes(journal_df).isEmpty()


def test_price_time_priority_with_partial_fills_update_and_cancel(spark):
    commands = [
        command("NEW", "s1", "SELL", 10.0, 100),
        command("NEW", "s2", "SELL", 10.0, 50),
        command("NEW", "s3", "SELL", 9.9, 30),
        command("NEW", "b1", "BUY", 10.0, 70),
        command("NEW", "b2", "BUY", 10.0, 60),
        command("NEW", "b3", "BUY", 9.5, 80),
        command("UPDATE", "b3", price=10.1),
        command("CANCEL", "b3"),
        command("CANCEL", "nobody"),
    ]
    journal_df = match_orders(
        get_accepted_commands(spark, commands), [NOTICE, FILL, ENTRY]
    )
    fill_columns = (
        "seq",
        "fill_no",
        "sell_order_id",
        "matched_quantity",
        "matched_price",
    )
    assert collect_sorted_tuples(book_views.trades(journal_df), *fill_columns) == [
        (4, 1, "s3", 30, 9.9),
        (4, 2, "s1", 40, 10.0),
        (5, 1, "s1", 60, 10.0),
        (7, 1, "s2", 50, 10.0),
    ]
    events = records(book_views.status_events(journal_df).orderBy("seq", "event_no"))
    latest_events = {event["order_id"]: event for event in events}
    assert len(events) == 16
    assert latest_events["b1"]["filled_price_avg_at_event"] == pytest.approx(9.957143)
    assert latest_events["s1"]["status_at_event"] == "FILLED"
    assert latest_events["b3"]["status_at_event"] == "CANCELLED"
    assert latest_events["b3"]["filled_quantity_at_event"] == 50
    assert book_changes(journal_df).isEmpty()


def test_reject_reason_precedence(spark):
    cases = [
        (command("SUSPEND", None), "action"),
        (command(" NEW", "a", "BUY", 1.0, 1), "action"),
        (command("NEW", "", stock_symbol=None), "order_id"),
        (command("cancel", "a", stock_symbol=" \t\n"), "symbol"),
        (command("NEW", "a", "HOLD", -1.0, 1), "side"),
        (command("NEW", "a", "BUY", None, 1), "price"),
        (command("UPDATE", "a", price=float("nan")), "price"),
        (command("NEW", "a", "BUY", float("inf"), 1), "price"),
        (command("NEW", "a", "BUY", 1.0, None), "quantity"),
        (command("UPDATE", "a", quantity=-1), "quantity"),
        (command("UPDATE", "a"), None),
        (command("CANCEL", "a", "HOLD", -1.0, -1), None),
    ]
    normalized_df = normalize_commands(
        table(spark, "order_commands", [row for row, _ in cases])
    )
    assert collect_column(normalized_df, "reject_reason") == [
        reason for _, reason in cases
    ]


@pytest.mark.parametrize(
    ("query", "view"),
    [
        (matching.match_trades, "trades"),
        (matching.match_order_events, "events"),
        (matching.open_order_book, "open_orders"),
        (matching.order_book_depth, "depth"),
        (matching.best_quotes, "quotes"),
    ],
)
def test_command_log_query_matches_reference_exchange(spark, data_dir, query, view):
    assert_same_rows(
        query(spark, data_dir),
        getattr(run_reference_exchange(data_dir, "order_commands"), view),
    )


@pytest.mark.parametrize(("per_turn", "whole_book"), [(1000, 0), (90, 0), (150, 1000)])
def test_matching_results_are_independent_of_iteration_size(
    spark, configure, per_turn, whole_book
):
    configure(settings.COMMANDS_PER_ITERATION, per_turn)
    configure(settings.FULL_BOOK_MAX_ORDERS, whole_book)
    commands_df = get_accepted_commands(
        spark, generate_stress_commands(450)
    ).checkpoint()
    expected = ReferenceExchange(records(commands_df))
    journal_df = match_orders(commands_df, [NOTICE, FILL, ENTRY])
    book_df = book_changes(journal_df).filter("remaining_quantity > 0")
    assert_same_rows(book_views.trades(journal_df), expected.trades)
    assert_same_rows(book_views.status_events(journal_df), expected.events)
    assert_same_rows(book_views.open_orders(book_df), expected.open_orders)
    assert_same_rows(book_views.quote_history(commands_df), expected.quotes)
    assert_same_rows(book_views.closing_depth(commands_df), expected.depth)


def test_matching_resumes_from_stored_book(spark, configure, cut_series):
    commands_df = get_accepted_commands(
        spark, generate_stress_commands(450)
    ).checkpoint()
    expected = ReferenceExchange(records(commands_df))
    book_df = book_changes(
        match_orders(commands_df.filter("seq <= 330"), [ENTRY])
    ).checkpoint()
    configure(settings.COMMANDS_PER_ITERATION, 50)
    configure(settings.FULL_BOOK_MAX_ORDERS, 0)
    cut_series(20)
    journal_df = match_orders(
        commands_df.filter("seq > 330"), [FILL, ENTRY], book_df
    ).checkpoint()
    book_df = keyed.upsert(book_df, book_changes(journal_df), BOOK_KEYS).filter(
        "remaining_quantity > 0"
    )
    assert_same_rows(
        book_views.trades(journal_df), [t for t in expected.trades if t["seq"] > 330]
    )
    assert_same_rows(book_views.open_orders(book_df), expected.open_orders)


def test_only_changed_orders_are_written_back(spark):
    asks = [command("NEW", f"s{n}", "SELL", 10.0 + n, 10) for n in range(50)]
    later_commands = [command("NEW", "b", "BUY", 99.0, 15), command("CANCEL", "s40")]
    commands_df = get_accepted_commands(spark, asks + later_commands)
    book_df = book_changes(
        match_orders(commands_df.filter("seq <= 50"), [ENTRY])
    ).checkpoint()
    changes_df = book_changes(
        match_orders(commands_df.filter("seq > 50"), [ENTRY], book_df)
    )
    assert collect_sorted_tuples(changes_df, "order_id", "remaining_quantity") == [
        ("s0", 0),
        ("s1", 5),
        ("s40", 0),
    ]


def test_order_id_on_both_sides_resolves_to_buy_side_first(spark):
    commands = [
        command("NEW", "x", "SELL", 12.0, 1),
        *[command("NEW", "x", "BUY", 9.0, 2)] * 2,
    ]
    journal_df = match_orders(
        get_accepted_commands(spark, [*commands, command("UPDATE", "x", quantity=7)]),
        [ENTRY],
    )
    open_orders = collect_sorted_tuples(
        book_changes(journal_df), "order_type", "remaining_quantity"
    )
    assert open_orders == [("BUY", 7), ("SELL", 1)]


def test_sweeping_order_loads_book_in_bounded_batches(spark, configure):
    asks = [command("NEW", f"s{n}", "SELL", 10.0 + n // 4, 2) for n in range(70)]
    later_commands = [command("NEW", "b", "BUY", 99.0, 101), command("CANCEL", "s30")]
    commands_df = get_accepted_commands(
        spark, [*asks, *later_commands, command("NEW", "c", "BUY", 99.0, 2)]
    ).checkpoint()
    expected = ReferenceExchange(records(commands_df))
    book_df = book_changes(
        match_orders(commands_df.filter("seq <= 70"), [ENTRY])
    ).checkpoint()
    configure(settings.FULL_BOOK_MAX_ORDERS, 20)
    with mock.patch.object(matcher, "_match", wraps=matcher._match) as match_spy:
        journal_df = match_orders(
            commands_df.filter("seq > 70"), [NOTICE, FILL], book_df
        )
    loaded_counts = [call.args[2].count() for call in match_spy.call_args_list]
    assert len(loaded_counts) == 3 and max(loaded_counts) <= 21
    assert_same_rows(book_views.trades(journal_df), expected.trades)
    assert_same_rows(book_views.status_events(journal_df), expected.events[70:])


def test_rejected_commands_are_quarantined_once(spark, tmp_path):
    commands_df = table(
        spark,
        "order_commands",
        [command("NEW", "a", "BUY", 1.0, 1), command("NEW", "b")],
    )
    for _ in range(2):
        assert match_command_log(commands_df, str(tmp_path)).isEmpty()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "order_id", "reject_reason"
    ) == [("b", "side")]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["BUY", "SELL", "CANCEL"]),
            st.sampled_from("abcdef"),
            st.integers(1, 6),
            st.integers(0, 9),
        )
    )
)
def test_book_is_never_crossed_and_conserves_quantity(steps):
    book, submitted_orders = OrderBook(), []
    for seq, (side, order_id, price, quantity) in enumerate(steps):
        order = Order(seq, order_id, None, side, float(price), quantity)
        if side == "CANCEL":
            sides_before = {
                resting.order_type for resting in book if resting.order_id == order_id
            }
            book.resolve("CANCEL", order)
            sides_after = {
                resting.order_type for resting in book if resting.order_id == order_id
            }
            assert sides_after == ({"SELL"} if len(sides_before) == 2 else set())
            continue
        submitted_orders.append(order)
        for resting, _ in book.submit(order):
            assert resting.price <= price if side == "BUY" else resting.price >= price
        assert order.filled_quantity + order.remaining_quantity == quantity
        (bid, _), (ask, _) = book.quote("BUY"), book.quote("SELL")
        assert bid is None or ask is None or bid < ask
    signed_quantities = (
        o.filled_quantity * (1 if o.order_type == "BUY" else -1)
        for o in submitted_orders
    )
    assert sum(signed_quantities) == 0
    assert sum(size for _, size in book.levels.values()) == sum(
        o.remaining_quantity for o in book
    )


def test_order_state_from_requests_matches_reference_exchange(spark, data_dir):
    placed_orders = [
        row for row in run_sql(data_dir, orders_sql.ORDER_PLACEMENT) if row["order_id"]
    ]
    timestamps = {"received_at": at(0), "command_time": at(0)}
    exchange = ReferenceExchange(
        [
            row | timestamps | {"action_type": "NEW", "price": float(row["price"])}
            for row in placed_orders
        ]
    )
    passthrough_columns = ("seq", "user_id", "stock_symbol", "order_type", "quantity")
    expected = []
    for row in placed_orders:
        order = exchange.orders[row["seq"]]
        filled, avg_price = fill_totals(order)
        remaining = order["remaining_quantity"]
        expected.append(
            {name: row[name] for name in passthrough_columns}
            | {
                "status": (
                    ("PARTIALLY_FILLED" if remaining else "FILLED")
                    if filled
                    else "PENDING"
                )
            }
            | {"filled_quantity": filled, "fill_count": len(order["fills"])}
            | {"filled_price_avg": avg_price, "remaining_quantity": remaining}
        )
    assert_same_rows(orders.requests_to_order_state(spark, data_dir), expected)


def test_matching_service_trades_match_reference(spark, data_dir, configure):
    configure(settings.REPLAY_FILE_ROWS, 100)
    expected = run_reference_exchange(
        data_dir, f"({shared_sql.STREAMED_COMMANDS})"
    ).trades
    assert_same_rows(streams.order_matching_stream(spark, data_dir), expected)


def test_matching_service_events_match_reference(spark, data_dir):
    expected = run_reference_exchange(
        data_dir, f"({shared_sql.STREAMED_COMMANDS})"
    ).events
    for event in expected:
        del event["stock_symbol"]
    assert_same_rows(streams.order_event_stream(spark, data_dir), expected)


def test_streaming_pipeline_candles_match_reference(spark, data_dir, configure):
    configure(settings.REPLAY_FILE_ROWS, 100)
    fills_by_minute = defaultdict(list)
    last_prices = {}
    for fill in run_reference_exchange(
        data_dir, f"({shared_sql.STREAMED_COMMANDS})"
    ).trades:
        symbol = fill["stock_symbol"]
        price = fill["matched_price"]
        prev_price, last_prices[symbol] = last_prices.get(symbol, price), price
        start = fill["trade_timestamp"].replace(second=0, microsecond=0)
        is_price_alert = abs((price - prev_price) / prev_price * 100) > 1
        fills_by_minute[symbol, start].append(
            (price, fill["matched_quantity"], is_price_alert)
        )
    expected = []
    for (symbol, start), fills in fills_by_minute.items():
        prices, sizes, alert_flags = zip(*fills, strict=True)
        expected.append(
            {
                "stock_symbol": symbol,
                "start_time": start,
                "price_alert_count": sum(alert_flags),
            }
            | {
                "open_price": prices[0],
                "high_price": max(prices),
                "low_price": min(prices),
            }
            | {
                "close_price": prices[-1],
                "volume": sum(sizes),
                "volume_alert": sum(sizes) > 1000,
            }
        )
    assert_same_rows(streams.orders_to_alerts_stream(spark, data_dir), expected)
