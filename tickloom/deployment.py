"""Batch job and streaming service entry points for a deployment with a fixed directory layout."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.closes import closes_at_all_grains
from tickloom.jobs import accounts, csv_loads, daily_bars, minute_bars, models
from tickloom.jobs import orders as desk
from tickloom.plans.dates import FEED_START
from tickloom.schemas import COMMAND_TOPIC, EVENT_TOPIC, TRADE_TOPIC
from tickloom.sources.bar_files import BarFileTree
from tickloom.sources.messages import filter_by_topic
from tickloom.sources.store import Table
from tickloom.sources.tables import read_tables, stream_table
from tickloom.sources.topics import KafkaTopic, SequencedTopic, Topic
from tickloom.streaming import alerts, candles, indicators, logins, orders
from tickloom.streaming.order_flow import OrderFlow


@dataclass(frozen=True)
class Deployment:
    """Reads inputs from ``data_dir``; writes tables, topics, rejects and state to ``warehouse``.

    Services consume a topic's messages from both the input log and the warehouse. If ``kafka``
    bootstrap servers are set, topics are mirrored to Kafka and services consume from it instead.
    """

    spark: SparkSession
    data_dir: str
    warehouse: str
    kafka: str | None = None

    def _inputs(self, *names: str) -> list[DataFrame]:
        return read_tables(self.spark, self.data_dir, *names)

    def _table(self, name: str) -> str:
        return f"{self.warehouse}/tables/{name}"

    def _rejects(self, name: str) -> str:
        return f"{self.warehouse}/rejects/{name}"

    def _topic(self, name: str) -> Topic:
        path = f"{self.warehouse}/topics/{name}"
        if self.kafka:
            return Topic(self.spark, path, KafkaTopic(self.kafka, name))
        has_consumers = name in (COMMAND_TOPIC, TRADE_TOPIC, EVENT_TOPIC)
        return (SequencedTopic if has_consumers else Topic)(self.spark, path)

    def _orders(self) -> str:
        """Return the order table's path, seeding the table from ``stock_orders`` if missing."""
        if not desk.order_table(self.spark, self._table("orders")).exists():
            desk.import_orders(*self._inputs("stock_orders"), self._table("orders"))
        return self._table("orders")


class Jobs(Deployment):
    """Batch jobs run by a scheduler."""

    def backfill_daily(self, as_of: date, start: date = FEED_START) -> None:
        """Backfill all daily bars at startup if any stock has none."""
        daily_bars.backfill(
            *self._daily_load(), self._topic("daily_bars"), start, as_of
        )

    def load_daily(self, as_of: date, start: date = FEED_START) -> None:
        """Load missing daily bars after market close and refresh their monthly candles."""
        load_args = (
            *self._daily_load(),
            self._table("monthly"),
            self._rejects("daily_bars"),
        )
        daily_bars.run_end_of_day(*load_args, start, as_of, self._topic("daily_bars"))

    def load_minutes(self) -> None:
        """Upsert minute bars from the intraday feed."""
        inputs = self._inputs("minute_bars", "stocks")
        minute_bars.ingest_minutes(
            *inputs, self._table("minutes"), self._topic("minute_bars")
        )

    def load_files(self, folder: str) -> None:
        """Load a directory's minute CSV files and write monthly averages of its daily files."""
        tree = BarFileTree(self.spark, folder)
        rejects = self._rejects("file_lines")
        csv_loads.load_minute_files(
            tree, *self._inputs("stocks"), self._table("prices"), rejects
        )
        csv_loads.write_monthly_averages(tree, self._table("monthly_files"), rejects)

    def answer_requests(self) -> None:
        """Place requested orders and publish order and cancellation commands."""
        requests, users, stocks = self._inputs("api_requests", "accounts", "stocks")
        topic = self._topic(COMMAND_TOPIC)
        orders_path = self._orders()
        desk.place_orders(
            requests, users, stocks, orders_path, topic, self._rejects("requests")
        )
        desk.cancel_orders(
            requests, desk.order_table(self.spark, orders_path).read(), topic
        )

    def update_holdings(self) -> None:
        """Recompute every user's holdings."""
        accounts.write_holdings(*self._inputs("trades"), self._table("holdings"))

    def retrain(self, as_of: date) -> None:
        """Retrain models for series with new closing prices, every third day."""
        daily_df, minute_df = self._inputs("daily_prices", "minute_bars")
        closes_df = closes_at_all_grains(
            daily_df.filter(daily_df["bar_date"] < as_of), minute_df
        )
        models.refresh_models(closes_df, self._table("models"), as_of)

    def forecast(self) -> None:
        """Overwrite the forecasts for all listed stocks using the saved models."""
        daily_df, stocks_df = self._inputs("daily_prices", "stocks")
        forecasts_df = models.forecast_horizons(
            self._table("models"), daily_df, stocks_df
        )
        Table.like(forecasts_df, self._table("forecasts")).replace(forecasts_df)

    def _daily_load(self) -> tuple[DataFrame, DataFrame, str]:
        vendor_df, stocks_df, history_df = self._inputs(
            "vendor_bars", "stocks", "daily_prices"
        )
        daily_bars.import_history(history_df, stocks_df, self._table("daily"))
        return vendor_df, stocks_df, self._table("daily")


class Services(Deployment):
    """Streaming services. Options such as ``every`` are forwarded to the ``start_*`` function."""

    def order_flow(self, **options) -> StreamingQuery:
        """Process, match and store orders; replaces answer_requests, matching and order_state."""
        flow = OrderFlow(
            *map(self._topic, (COMMAND_TOPIC, TRADE_TOPIC, EVENT_TOPIC)),
            *map(self._table, ("live_orders", "live_order_history")),
            self._rejects("live_requests"),
            self._state("order_flow"),
        )
        source = stream_table(self.spark, self.data_dir, "api_requests")
        return flow.start(
            source, *self._inputs("stock_orders", "accounts", "stocks"), **options
        )

    def matching(self, **options) -> StreamingQuery:
        """Match order commands; publish trades and status events."""
        outputs = (
            self._topic(TRADE_TOPIC),
            self._topic(EVENT_TOPIC),
            self._rejects("commands"),
        )
        source = self._messages(COMMAND_TOPIC)
        return orders.start_matching(
            source, *outputs, self._state("matching"), **options
        )

    def order_state(self, **options) -> StreamingQuery:
        """Apply status events to the order table and record them in the history table."""
        outputs = self._orders(), self._table("order_history"), self._rejects("events")
        source = self._messages(EVENT_TOPIC)
        return orders.start_order_state(
            source, *outputs, self._state("order_state"), **options
        )

    def trade_archive(self, **options) -> StreamingQuery:
        """Deduplicate and archive trades."""
        inputs = self._messages(TRADE_TOPIC), *self._inputs("stocks")
        outputs = (
            self._table("trades"),
            self._rejects("trades"),
            self._state("trade_archive"),
        )
        return orders.start_trade_archive(*inputs, *outputs, **options)

    def candles(self, **options) -> StreamingQuery:
        """Publish one-minute candles."""
        outputs = self._topic("candles"), self._state("candles")
        return candles.start_candles(
            self._messages(TRADE_TOPIC, "latest"), *outputs, **options
        )

    def day_candles(self, **options) -> StreamingQuery:
        """Publish each stock's daily candle."""
        source = stream_table(self.spark, self.data_dir, "minute_bars")
        outputs = self._topic("day_candles"), self._state("day_candles")
        return candles.start_day_candles(source, *outputs, **options)

    def price_alerts(self, **options) -> StreamingQuery:
        """Log and publish alerts for price jumps."""
        return alerts.start_price_alerts(*self._alerting("price_alerts"), **options)

    def volume_alerts(self, **options) -> StreamingQuery:
        """Log and publish alerts for high-volume one-minute windows."""
        return alerts.start_volume_alerts(*self._alerting("volume_alerts"), **options)

    def indicators(self, **options) -> StreamingQuery:
        """Log and publish every trade's indicators and signal."""
        return indicators.start_indicators(*self._alerting("indicators"), **options)

    def lockouts(self, **options) -> StreamingQuery:
        """Log account lockouts."""
        inputs = stream_table(self.spark, self.data_dir, "api_requests"), *self._inputs(
            "accounts"
        )
        outputs = self._table("lockouts"), self._state("lockouts")
        return logins.start_lockouts(*inputs, *outputs, **options)

    def _alerting(self, name: str) -> tuple[DataFrame, Topic, str, str]:
        source = self._messages(TRADE_TOPIC, "latest")
        return source, self._topic(name), self._table(name), self._state(name)

    def _messages(self, topic: str, starting_offsets: str = "earliest") -> DataFrame:
        if self.kafka:
            return KafkaTopic(self.kafka, topic).read_stream(
                self.spark, starting_offsets
            )
        log_df = filter_by_topic(
            stream_table(self.spark, self.data_dir, "topic_messages"), topic
        )
        return log_df.unionByName(self._topic(topic).read_messages())

    def _state(self, name: str) -> str:
        return f"{self.warehouse}/state/{name}"
