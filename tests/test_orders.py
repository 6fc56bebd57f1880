"""Test requests, order state and the jobs that persist them. Email addresses are fictitious."""

import json
import math
from datetime import timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    records,
    run_sql,
    create_stocks_df,
    table,
    collect_sorted_tuples,
)
from tickloom.jobs import accounts
from tickloom.jobs import orders as desk
from tickloom.operators import keyed, orders, requests
from tickloom.operators.matching import normalize_commands
from tickloom.plans import loads
from tickloom.schemas import PRICE_COLUMNS
from tickloom.sources.messages import decode_commands
from tickloom.sources.tables import read_table, read_tables
from tickloom.sources.topics import Topic

USER = {"user_id": 7, "user_name": "Ann", "user_email": "Ann@desk.example"}


def place(**overrides) -> dict:
    order = {
        "user_id": "7",
        "stock_symbol": "aaa",
        "order_type": "BUY",
        "price": "1.500",
    }
    return {
        "route": "place",
        "received_at": at(0),
        "quantity": "0",
        **order,
        **overrides,
    }


def test_order_validation_reports_first_failed_check(spark):
    invalid_values = {
        "user_id": [None, " 7", "+7", "7.0", str(2**63)],
        "stock_symbol": [None, "", "A" * 11],
        "order_type": [None, "buy"],
        "price": [None, "0.00", "-1", ".5", "1.", "1.505", "1e2", "100000000", "1\n"],
        "quantity": [None, "-1", "1.0", str(2**31)],
    }
    cases = [
        (place(**{name: value}), name)
        for name in invalid_values
        for value in invalid_values[name]
    ]
    cases += [
        (place(user_id="8", stock_symbol="ZZZ"), "unknown_user"),
        (place(stock_symbol="AAA "), "unknown_stock"),
        (place(user_id="8", quantity="many"), "quantity"),
        (place(user_id="007", price="099999999.99", quantity=str(2**31 - 1)), None),
        (place(), None),
    ]
    requests_df = table(spark, "api_requests", [request for request, _ in cases])
    users_df = table(spark, "accounts", [USER])
    validated_df = requests.validate_orders(
        requests_df, users_df, create_stocks_df(spark, "AAA")
    )
    assert collect_column(validated_df, "reject_reason") == [
        reason for _, reason in cases
    ]


def test_registration_deduplicates_emails_and_is_idempotent(spark, tmp_path):
    cases = [
        (" Ann@DESK.example ", "DUPLICATE"),
        ("ann@DESK.example", "CREATED"),
        ("ann@desk.EXAMPLE", "DUPLICATE"),
        ("b.c@a.b.example", "CREATED"),
    ]
    malformed_emails = [
        None,
        "@a.example",
        "a@example",
        "a@b..example",
        "a@b@c.example",
        "a@b.example\n",
    ]
    cases += [(email, "INVALID") for email in malformed_emails]
    registrations = [
        {"route": "register", "user_name": "", "user_email": email}
        for email, _ in cases
    ]
    requests_df = table(spark, "api_requests", registrations)
    path = str(tmp_path)
    accounts.account_table(spark, path).replace(table(spark, "accounts", [USER]))

    assert collect_column(accounts.register_users(requests_df, path), "outcome") == [
        o for _, o in cases
    ]
    assert "CREATED" not in collect_column(
        accounts.register_users(requests_df, path), "outcome"
    )
    stored_df = accounts.account_table(spark, path).read()
    assert collect_sorted_tuples(stored_df, "user_id", "user_email", "balance") == [
        (7, "Ann@desk.example", None),
        (8, "ann@desk.example", 0),
        (9, "b.c@a.b.example", 0),
    ]


def test_new_user_ids_avoid_bigint_overflow(spark):
    existing_users = [USER | {"user_id": user_id} for user_id in (5, 2**63 - 1)]
    requests_df = table(
        spark,
        "api_requests",
        [USER | {"route": "register", "user_email": "b@c.example"}],
    )
    responses_df = requests.validate_registrations(
        requests_df, table(spark, "accounts", existing_users)
    )
    assert collect_column(responses_df, "user_id") == [2**40 + 1]


def test_last_valid_event_determines_order_state(spark):
    def make_event(status, filled, avg_price, seconds=0, order_id="a"):
        fill_fields = {
            "filled_quantity_at_event": filled,
            "filled_price_avg_at_event": avg_price,
        }
        order_fields = {"order_id": order_id, "status_at_event": status}
        return {**order_fields, **fill_fields, "event_timestamp": at(seconds)}

    placed_orders = [
        {"order_id": order_id, "quantity": 10, "status": "PENDING"} for order_id in "ab"
    ]
    events = [
        make_event("PENDING", None, None, seconds=9),
        make_event("FILLED", 12, 2.675),
        make_event("FILLED", 12, 2.675) | {"seq": 2},
        make_event("CANCELLED", 1, float("nan")),
        make_event("CANCELLED", 1, 1e8),
        make_event(None, 1, 1.0),
        make_event("FILLED", 1, 1.0, order_id="unknown"),
    ]
    inputs = table(spark, "stock_orders", placed_orders), table(
        spark, "order_events", events
    )
    current_df = orders.order_progress(orders.current_orders(*inputs))
    columns = (
        "order_id",
        "status",
        "filled_price_avg",
        "remaining_quantity",
        "event_count",
    )
    assert collect_sorted_tuples(current_df, *columns) == [
        ("a", "FILLED", Decimal("2.68"), 0, 2),
        ("b", "PENDING", None, 10, 0),
    ]


def test_commands_are_published_once_and_accepted_by_matcher(spark, tiny_dir, tmp_path):
    requests_df, users_df, stocks_df, stored_orders_df = read_tables(
        spark, tiny_dir, "api_requests", "accounts", "stocks", "stock_orders"
    )
    topic = Topic(spark, str(tmp_path / "commands"))
    table_path = str(tmp_path / "orders")
    quarantine_path = str(tmp_path / "rejected")
    for _ in range(2):
        responses_df = desk.place_orders(
            requests_df, users_df, stocks_df, table_path, topic, quarantine_path
        )
        cancels_df = desk.cancel_orders(requests_df, stored_orders_df, topic).filter(
            "outcome = 'CANCEL'"
        )
    placed_df, rejected_df = keyed.split_rejects(responses_df)
    written_df = desk.order_table(spark, table_path).read()
    assert collect_sorted_tuples(written_df, "order_id") == collect_sorted_tuples(
        placed_df, "order_id"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "seq"
    ) == collect_sorted_tuples(rejected_df, "seq")

    messages_df = topic.read().selectExpr("*", "timestamp(NULL) AS received_at")
    commands_df = normalize_commands(decode_commands(messages_df)).checkpoint()
    order_columns = (
        "order_id",
        "user_id",
        "stock_symbol",
        "order_type",
        "price",
        "quantity",
    )
    assert commands_df.filter(
        "reject_reason IS NOT NULL OR message_key != stock_symbol"
    ).isEmpty()
    assert_same_rows(
        commands_df.filter("action_type = 'NEW'").select(
            *order_columns, "command_time"
        ),
        requests.new_commands(placed_df).select(*order_columns, "command_time"),
    )
    published_cancels_df = commands_df.filter("action_type = 'CANCEL'")
    assert collect_sorted_tuples(
        published_cancels_df, "order_id"
    ) == collect_sorted_tuples(cancels_df, "order_id")


def test_order_flow_is_idempotent(spark, tiny_dir, tmp_path):
    inputs = read_tables(spark, tiny_dir, "api_requests", "accounts", "stocks")
    paths = [
        str(tmp_path / name) for name in ("trades", "history", "orders", "rejected")
    ]

    def run_order_flow() -> list[list[dict]]:
        final_df = desk.process_requests(*inputs, *paths)
        return [
            records(df)
            for df in (final_df, *map(spark.read.parquet, paths[:2] + paths[3:]))
        ]

    for first, second in zip(run_order_flow(), run_order_flow(), strict=True):
        assert first
        assert_same_rows(second, first)


def test_bar_messages_include_all_bar_fields(spark, sample_dir):
    sql = "SELECT DISTINCT * FROM minute_bars WHERE stock_symbol NOT NULL AND bar_time NOT NULL"
    expected = {}
    for bar in run_sql(sample_dir, sql):
        local_time = bar["bar_time"].astimezone(timezone(timedelta(hours=7)))
        prices = {
            name.removesuffix("_price"): (
                bar[name] if math.isfinite(bar[name] or 0) else None
            )
            for name in PRICE_COLUMNS
        }
        expected[bar["seq"], bar["stock_symbol"]] = {
            "ticker": bar["stock_symbol"],
            "datetime": f"{local_time:%Y-%m-%d %H:%M:%S}",
            **prices,
            "volume": bar["volumes"] or 0,
        }
    published = records(loads.bar_messages_publish(spark, sample_dir))
    assert len(published) == len(expected)
    assert {
        (m["seq"], m["message_key"]): json.loads(m["payload"]) for m in published
    } == expected
