"""Queries that replay an archived log through a streaming service and return its output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.linear import weighted_mean
from tickloom.forecasting.predict import Model
from tickloom.jobs.orders import import_orders, order_table
from tickloom.operators.orders import order_progress
from tickloom.operators.requests import filter_by_route
from tickloom.schemas import (
    COMMAND_TOPIC,
    EVENT_FIELDS,
    EVENT_TOPIC,
    TRADE_FIELDS,
    TRADE_TOPIC,
    to_ddl,
)
from tickloom.sources.messages import filter_by_topic
from tickloom.sources.tables import read_table, read_tables, stream_table
from tickloom.sources.topics import Topic
from tickloom.streaming import alerts, candles, indicators, logins, orders, predictions
from tickloom.streaming.order_flow import ROUTES, OrderFlow, live_order_table
from tickloom.streaming.replay import replay
from tickloom.workspace import create_scratch_folder


def _work_off(service: Callable[..., StreamingQuery], source: DataFrame, *args) -> None:
    """Run ``service(source, *args)`` until all available input has been processed."""
    service(source, *args, every=None).awaitTermination()


def _replay_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    service: Callable[..., StreamingQuery],
    *args,
    order: Column | str = "seq",
) -> None:
    """Replay one topic of the message log through ``service`` and wait for it to finish."""
    messages = filter_by_topic(read_table(spark, data_dir, "topic_messages"), topic)
    _work_off(service, replay(messages, [order]), *args)


def candle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each streaming one-minute candle."""
    work_dir = create_scratch_folder(spark)
    sink = Topic(spark, f"{work_dir}/candles")
    # Use a single micro-batch so no trade is late. Partial aggregation makes its size irrelevant.
    log = stream_table(spark, data_dir, "topic_messages", bounded=False)
    _work_off(
        candles.start_candles,
        filter_by_topic(log, TRADE_TOPIC),
        sink,
        f"{work_dir}/state",
    )
    return sink.read_current(candles.CANDLE_SCHEMA)


def price_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alert log for price moves of more than 1%."""
    work_dir = create_scratch_folder(spark)
    outputs = Topic(spark, f"{work_dir}/alerts"), f"{work_dir}/log", f"{work_dir}/state"
    _replay_topic(spark, data_dir, TRADE_TOPIC, alerts.start_price_alerts, *outputs)
    return alerts.price_alert_log(spark, f"{work_dir}/log").read()


def volume_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final totals of the one-minute windows that raised a streaming volume alert."""
    work_dir = create_scratch_folder(spark)
    outputs = Topic(spark, f"{work_dir}/alerts"), f"{work_dir}/log", f"{work_dir}/state"
    _replay_topic(spark, data_dir, TRADE_TOPIC, alerts.start_volume_alerts, *outputs)
    return alerts.get_active_volume_alerts(
        alerts.volume_alert_log(spark, f"{work_dir}/log")
    )


def price_volume_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming price alerts that fall within a high-volume minute."""
    work_dir = create_scratch_folder(spark)
    outputs = f"{work_dir}/alerts", f"{work_dir}/state"
    _replay_topic(spark, data_dir, TRADE_TOPIC, alerts.start_combined_alerts, *outputs)
    return alerts.combined_alert_table(spark, f"{work_dir}/alerts").read()


def _build_indicator_log(
    spark: SparkSession,
    data_dir: str,
    service: Callable[..., StreamingQuery],
    order: Column | str,
) -> DataFrame:
    work_dir = create_scratch_folder(spark)
    outputs = (
        Topic(spark, f"{work_dir}/indicators"),
        f"{work_dir}/log",
        f"{work_dir}/state",
    )
    _replay_topic(spark, data_dir, TRADE_TOPIC, service, *outputs, order=order)
    return indicators.indicator_log(spark, f"{work_dir}/log").read()


def indicator_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming indicator and signal log, with state kept across micro-batches."""
    return _build_indicator_log(spark, data_dir, indicators.start_indicators, "seq")


def indicator_stream_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming indicator and signal log, computed independently per arrival minute."""
    batch_key = indicators.arrival_batch()
    return _build_indicator_log(
        spark, data_dir, indicators.start_batch_indicators, batch_key
    )


def _match_commands(spark: SparkSession, data_dir: str) -> tuple[Topic, Topic]:
    work_dir = create_scratch_folder(spark)
    topics = Topic(spark, f"{work_dir}/trades"), Topic(spark, f"{work_dir}/events")
    paths = f"{work_dir}/rejected", f"{work_dir}/state"
    _replay_topic(
        spark, data_dir, COMMAND_TOPIC, orders.start_matching, *topics, *paths
    )
    return topics


def order_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades published by the matching service."""
    trades, _ = _match_commands(spark, data_dir)
    return trades.read_fields(f"seq BIGINT, fill_no INT, {to_ddl(TRADE_FIELDS)}")


def order_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status events published by the matching service."""
    _, events = _match_commands(spark, data_dir)
    return events.read_fields(f"seq BIGINT, event_no INT, {to_ddl(EVENT_FIELDS)}")


def orders_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles and alerts that the streaming pipeline derives from order commands."""
    work_dir = create_scratch_folder(spark)
    topics = Topic(spark, f"{work_dir}/trades"), Topic(spark, f"{work_dir}/events")
    paths = f"{work_dir}/candles", f"{work_dir}/rejected", f"{work_dir}/state"

    def start_pipeline(messages: DataFrame, every: None) -> StreamingQuery:
        return orders.start_trading_chain(messages, *topics, *paths, every)[-1]

    _replay_topic(spark, data_dir, COMMAND_TOPIC, start_pipeline)
    alert_candles = orders.alert_candle_table(spark, f"{work_dir}/candles").read()
    return alert_candles.drop("first_fill", "last_fill")


def order_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after applying the streamed status events."""
    work_dir = create_scratch_folder(spark)
    import_orders(read_table(spark, data_dir, "stock_orders"), f"{work_dir}/orders")
    outputs = (
        f"{work_dir}/{name}" for name in ("orders", "history", "rejected", "state")
    )
    _replay_topic(spark, data_dir, EVENT_TOPIC, orders.start_order_state, *outputs)
    return order_progress(order_table(spark, f"{work_dir}/orders").read())


def live_order_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table after streaming place and cancel requests through order matching."""
    work_dir = create_scratch_folder(spark)
    log, *lookups = read_tables(
        spark, data_dir, "api_requests", "stock_orders", "accounts", "stocks"
    )
    flow = OrderFlow(
        *(
            Topic(spark, f"{work_dir}/{name}")
            for name in ("commands", "trades", "events")
        ),
        *(f"{work_dir}/{name}" for name in ("orders", "history", "rejected", "state")),
    )
    _work_off(flow.start, replay(log.filter(log["route"].isin(*ROUTES))), *lookups)
    return (
        live_order_table(spark, flow.orders_path)
        .read()
        .selectExpr(
            "IF(seq IS NULL, 'stored', 'request') AS origin",
            "coalesce(string(seq), order_id) AS origin_id",
            *("user_id", "stock_symbol", "order_type", "price", "quantity", "status"),
            *("filled_quantity", "filled_price_avg", "refused_cancels"),
        )
    )


def trade_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive of streamed trades."""
    work_dir = create_scratch_folder(spark)
    stocks = read_table(spark, data_dir, "stocks")
    outputs = (f"{work_dir}/{name}" for name in ("archive", "rejected", "state"))
    _replay_topic(
        spark, data_dir, TRADE_TOPIC, orders.start_trade_archive, stocks, *outputs
    )
    return orders.trade_archive(spark, f"{work_dir}/archive").read()


def live_day_candle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each stock's daily candle."""
    work_dir = create_scratch_folder(spark)
    sink = Topic(spark, f"{work_dir}/candles")
    bar_stream = replay(read_table(spark, data_dir, "minute_bars"))
    _work_off(candles.start_day_candles, bar_stream, sink, f"{work_dir}/state")
    return sink.read_current(candles.DAY_CANDLE_SCHEMA)


def minute_prediction_stream(
    spark: SparkSession, data_dir: str, model: Model = weighted_mean
) -> DataFrame:
    """Return the next close predicted by ``model`` at each new minute bar."""
    work_dir = create_scratch_folder(spark)
    sink = Topic(spark, f"{work_dir}/predictions")
    bar_stream = replay(read_table(spark, data_dir, "minute_bars"))
    _work_off(
        predictions.start_predictions, bar_stream, model, sink, f"{work_dir}/state"
    )
    return sink.read_fields(predictions.PREDICTION_SCHEMA)


def login_lockout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account lockout log written by the streaming service."""
    work_dir = create_scratch_folder(spark)
    log, accounts = read_tables(spark, data_dir, "api_requests", "accounts")
    login_columns = "seq", "received_at", "route", "user_email", "password_ok"
    attempts = replay(
        filter_by_route(log, "login").select(*login_columns), ["received_at", "seq"]
    )
    _work_off(
        logins.start_lockouts,
        attempts,
        accounts,
        f"{work_dir}/log",
        f"{work_dir}/state",
    )
    return logins.lockout_log(spark, f"{work_dir}/log").read()
