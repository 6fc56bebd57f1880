"""Test the order lifecycle end to end, in a single service and across separate services."""

import math
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.naive_exchange import ReferenceExchange, fill_totals
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    create_stocks_df,
    fail_before_commit,
    table,
    collect_sorted_tuples,
)
from tickloom import settings
from tickloom.deployment import Jobs, Services
from tickloom.jobs.orders import order_table
from tickloom.plans import orders_sql, streams
from tickloom.sources.topics import Topic
from tickloom.streaming.order_flow import live_order_table

OPEN_STATUSES = ("PENDING", "PARTIALLY_FILLED")


def reference_order_flow(data_dir: str) -> list[dict]:
    """Build the expected order table by processing requests sequentially."""
    exchange = ReferenceExchange([])
    orders = {}
    exchange_orders = {}

    def submit_command(order: dict, action: str) -> None:
        remaining = order["quantity"] - order["filled_quantity"]
        command = {
            "seq": len(exchange.quotes),
            "action_type": action,
            "quantity": remaining,
        }
        timestamps = {"received_at": at(0), "command_time": at(0)}
        event_offset = len(exchange.events)
        exchange.take(order | timestamps | command | {"price": float(order["price"])})
        if action == "NEW":
            exchange_orders[order["order_id"]] = exchange.orders[command["seq"]]
        for event in exchange.events[event_offset:]:
            if event["status_at_event"] != "PENDING":
                orders[event["order_id"]]["status"] = event["status_at_event"]

    def get_or_create_order(row: dict, origin: str, origin_id: str) -> dict:
        fill_fields = {
            name: row.get(name) or 0 for name in ("filled_quantity", "filled_price_avg")
        }
        order = (
            row
            | fill_fields
            | {"origin": origin, "origin_id": origin_id, "refused_cancels": 0}
        )
        return orders.setdefault(row["order_id"], order)

    for row in run_sql(
        data_dir, "FROM stock_orders ORDER BY created_timestamp NULLS FIRST, 1"
    ):
        order = get_or_create_order(row, "stored", row["order_id"])
        is_tradable = order["order_type"] in ("BUY", "SELL") and order["price"] > 0
        if (
            is_tradable
            and order["status"] in OPEN_STATUSES
            and order["quantity"] > order["filled_quantity"]
        ):
            submit_command(order, "NEW")
    placements = {
        row["seq"]: row for row in run_sql(data_dir, orders_sql.ORDER_PLACEMENT)
    }
    requests_sql = (
        "SELECT seq, route, lower(order_id) AS id FROM api_requests ORDER BY seq"
    )
    for request in run_sql(data_dir, requests_sql):
        if request["route"] == "place" and placements[request["seq"]]["order_id"]:
            submit_command(
                get_or_create_order(
                    placements[request["seq"]], "request", str(request["seq"])
                ),
                "NEW",
            )
        elif request["route"] == "cancel" and (order := orders.get(request["id"])):
            if order["status"] in OPEN_STATUSES:
                submit_command(order, "CANCEL")
            else:
                order["refused_cancels"] += 1

    for order_id, order in orders.items():
        fills = (
            exchange_orders[order_id]["fills"] if order_id in exchange_orders else []
        )
        prior_totals = order["filled_quantity"], float(order["filled_price_avg"])
        totals = fill_totals({"fills": [prior_totals, *fills]})
        order["filled_quantity"], order["filled_price_avg"] = totals
    return list(orders.values())


def test_streaming_order_flow_matches_sequential_reference(spark, data_dir, configure):
    configure(settings.REPLAY_FILE_ROWS, 100)
    result_df = streams.live_order_flow_stream(spark, data_dir)
    expected = [
        {name: order[name] for name in result_df.columns}
        for order in reference_order_flow(data_dir)
    ]
    assert any(order["refused_cancels"] for order in expected)
    assert_same_rows(result_df, expected)


class OrderFlowHarness:
    """Test warehouse with one user, one stock and an appendable request log."""

    def __init__(self, spark, folder):
        self.spark, self.sent = spark, 0
        self.site = spark, str(folder / "data"), str(folder / "warehouse")
        self._write("stocks", create_stocks_df(spark, "AAA"))
        self._write("accounts", table(spark, "accounts", [{"user_id": 1}]))
        for name in ("stock_orders", "topic_messages"):
            self._write(name, table(spark, name, []))
        # Seed two crossing orders and one resting order.
        seed_orders = [
            ("BUY", "145.67", "100"),
            ("SELL", "140", "100"),
            ("BUY", "90", "5"),
        ]
        order_fields = (
            dict(zip(("order_type", "price", "quantity"), order))
            for order in seed_orders
        )
        common_fields = {"route": "place", "user_id": "1", "stock_symbol": "AAA"}
        self.request(*(common_fields | fields for fields in order_fields))

    def request(self, *rows: dict) -> None:
        sequenced_rows = [
            {"seq": n, "received_at": at(n)} | row
            for n, row in enumerate(rows, self.sent)
        ]
        self.sent += len(rows)
        self._write("api_requests", table(self.spark, "api_requests", sequenced_rows))

    def cancel_all(self, orders_df) -> None:
        self.request(
            *(
                {"route": "cancel", "order_id": row.order_id}
                for row in orders_df.collect()
            )
        )

    def path(self, name: str) -> str:
        return f"{self.site[2]}/{name}"

    def _write(self, name: str, df) -> None:
        df.coalesce(1).write.parquet(f"{self.site[1]}/{name}.parquet", "append")


def assert_two_filled_and_one_cancelled(harness: OrderFlowHarness, orders_df) -> None:
    states = collect_sorted_tuples(
        orders_df, "price", "status", "filled_quantity", "filled_price_avg"
    )
    assert [state[:3] for state in states] == [
        (Decimal(90), "CANCELLED", 0),
        (Decimal(140), "FILLED", 100),
        (Decimal("145.67"), "FILLED", 100),
    ]
    assert all(math.isclose(state[3], 145.67) for state in states[1:])
    commands_df = Topic(harness.spark, harness.path("topics/orders_raw")).read_fields(
        "action_type STRING"
    )
    assert collect_sorted_tuples(commands_df, "action_type") == [
        ("CANCEL",),
        *[("NEW",)] * 3,
    ]
    assert (
        Topic(harness.spark, harness.path("topics/matched_orders")).read().count() == 1
    )


def test_separate_services_update_shared_order_table(spark, tmp_path):
    harness = OrderFlowHarness(spark, tmp_path)
    orders = order_table(spark, harness.path("tables/orders"))
    services = Services(*harness.site)
    for _ in range(2):
        Jobs(*harness.site).answer_requests()
        services.matching(every=None).awaitTermination()
        services.order_state(every=None).awaitTermination()
        harness.cancel_all(orders.read())
    assert_two_filled_and_one_cancelled(harness, orders.read())


def test_single_service_recovers_from_failure_before_commit(spark, tmp_path):
    harness = OrderFlowHarness(spark, tmp_path)
    orders = live_order_table(spark, harness.path("tables/live_orders"))
    services = Services(*harness.site)
    for failing_path in map(harness.path, ("topics/orders_raw", "tables/live_orders")):
        with fail_before_commit(failing_path), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            services.order_flow(every=None).awaitTermination()
        services.order_flow(every=None).awaitTermination()
        harness.cancel_all(orders.read())
    assert_two_filled_and_one_cancelled(harness, orders.read())
    assert collect_sorted_tuples(orders.read(), "refused_cancels", "event_count") == [
        (0, 2),
        (1, 2),
        (1, 2),
    ]
    assert spark.read.parquet(harness.path("tables/live_order_history")).count() == 6
