"""Queries on orders: requests, status events and stored state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import orders as desk
from tickloom.operators import keyed, orders, requests
from tickloom.schemas import EVENT_TOPIC, SYMBOL
from tickloom.sources.messages import decode_events, filter_by_topic
from tickloom.sources.tables import read_table, read_tables
from tickloom.sources.topics import Topic
from tickloom.workspace import create_scratch_folder


def order_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each order request: a pending order or a reject reason."""
    work_dir = create_scratch_folder(spark)
    input_dfs = read_tables(spark, data_dir, "api_requests", "accounts", "stocks")
    topic = Topic(spark, f"{work_dir}/commands")
    responses_df = desk.place_orders(
        *input_dfs, f"{work_dir}/orders", topic, f"{work_dir}/rejected"
    )
    return responses_df.drop(
        "filled_quantity", "filled_price_avg", "last_updated_timestamp"
    )


def order_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each cancel request."""
    requests_df, orders_df = read_tables(
        spark, data_dir, "api_requests", "stock_orders"
    )
    return desk.cancel_orders(
        requests_df, orders_df, Topic(spark, f"{create_scratch_folder(spark)}/commands")
    )


def requests_to_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of each requested order after validation and matching."""
    work_dir = create_scratch_folder(spark)
    input_dfs = read_tables(spark, data_dir, "api_requests", "accounts", "stocks")
    output_paths = (
        f"{work_dir}/{name}" for name in ("trades", "history", "orders", "rejected")
    )
    return desk.process_requests(*input_dfs, *output_paths).selectExpr(
        "seq",
        "user_id",
        SYMBOL,
        "order_type",
        "quantity",
        "status",
        "filled_quantity",
        "event_count - 1 AS fill_count",
        "filled_price_avg",
        "quantity - filled_quantity AS remaining_quantity",
    )


def event_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON status messages into typed rows, flagging malformed messages."""
    messages_df = filter_by_topic(
        read_table(spark, data_dir, "topic_messages"), EVENT_TOPIC
    )
    return decode_events(messages_df).drop("payload")


def order_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and archive raw status messages, and return the order history."""
    work_dir = create_scratch_folder(spark)
    messages_df, orders_df = read_tables(
        spark, data_dir, "topic_messages", "stock_orders"
    )
    raw_events_df = filter_by_topic(messages_df, EVENT_TOPIC)
    return desk.archive_events(
        raw_events_df, orders_df, f"{work_dir}/history", f"{work_dir}/rejected"
    )


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply archived status events and return the current state of each order."""
    work_dir = create_scratch_folder(spark)
    orders_df, events_df = read_tables(spark, data_dir, "stock_orders", "order_events")
    state_df = desk.rebuild_order_state(
        orders_df, events_df, f"{work_dir}/orders", f"{work_dir}/rejected"
    )
    return orders.order_progress(state_df)


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored orders referenced by cancel requests, by ID in a single batch."""
    requests_df, orders_df = read_tables(
        spark, data_dir, "api_requests", "stock_orders"
    )
    ids_df = requests.filter_by_route(requests_df, "cancel").select(
        F.lower("order_id").alias("order_id")
    )
    return keyed.lookup(orders_df, ids_df.distinct(), ["order_id"])


def user_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's orders with stock details, newest first."""
    return orders.user_history(*read_tables(spark, data_dir, "stock_orders", "stocks"))


def order_execution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filled and cancelled order counts and time to fill per stock and side."""
    state_df = orders.current_orders(
        *read_tables(spark, data_dir, "stock_orders", "order_events")
    )
    return orders.execution_stats(state_df)


def fill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose recorded fills do not match their trades."""
    state_df = orders.current_orders(
        *read_tables(spark, data_dir, "stock_orders", "order_events")
    )
    return orders.fill_mismatches(state_df, read_table(spark, data_dir, "trades"))


def order_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status events that could corrupt order state, with one row per violated rule."""
    return orders.suspicious_events(read_table(spark, data_dir, "order_events"))
