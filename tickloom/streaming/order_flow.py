"""The end-to-end order flow as one service: requests, matching and order table updates.

Whether an order can still be cancelled depends on every trade before the request. Separate services
would read a stale table, so here each micro-batch completes all steps before the next one starts.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs.orders import ORDER_MONTH, validate_requests
from tickloom.operators import book_views, matching, requests
from tickloom.operators.journal import ENTRY, FILL, NOTICE
from tickloom.operators.orders import apply_events, init_event_columns
from tickloom.operators.series import Series
from tickloom.schemas import (
    BUY,
    CANCEL,
    EVENT_FIELDS,
    FINAL_STATUSES,
    MONEY,
    OPEN_STATUSES,
    SELL,
    SYMBOL,
    TABLE_SCHEMAS,
    to_ddl,
)
from tickloom.sources import messages as wire
from tickloom.sources.store import KeyedTable, Table
from tickloom.sources.topics import Topic, parse_message_fields
from tickloom.streaming.orders import book_table
from tickloom.streaming.runner import NO_TRIGGER_DELAY, run_batches
from tickloom.workspace import Action, checkpoint

ROUTES = ("place", "cancel")

_EVENT_SCHEMA = f"seq BIGINT, event_no INT, {to_ddl(EVENT_FIELDS)}"
_INITIAL_LOAD_LABEL = "opening"


def live_order_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the order table, with each order's unrounded average price and request ``seq``, if any."""
    order_ddl = TABLE_SCHEMAS["stock_orders"].replace(
        f"filled_price_avg {MONEY}", "filled_price_avg DOUBLE"
    )
    tracking_ddl = "event_count BIGINT, last_event_seq BIGINT, refused_cancels BIGINT"
    options = {"period": ORDER_MONTH, "sort_by": ["order_id"]}
    return KeyedTable(
        spark, path, f"{order_ddl}, seq BIGINT, {tracking_ddl}", ["order_id"], **options
    )


@dataclass(frozen=True)
class OrderFlow:
    """The order flow service, configured with its three output topics and its storage paths."""

    commands: Topic
    trades: Topic
    events: Topic
    orders_path: str
    history_path: str
    quarantine: str
    state_dir: str

    def start(
        self,
        stream: DataFrame,
        existing_orders: DataFrame,
        accounts: DataFrame,
        stocks: DataFrame,
        every: timedelta | None = NO_TRIGGER_DELAY,
    ) -> StreamingQuery:
        """Place and cancel orders as requests arrive. The first run loads ``existing_orders``.

        Each batch writes its messages, then the order books, then the order table. If it is
        interrupted at any step, a restart resumes from that step.
        """
        if not self._orders.has(_INITIAL_LOAD_LABEL):
            self._open(existing_orders)

        def process_batch(batch: DataFrame, label: str) -> None:
            if not self._orders.has(label):
                self._serve(batch, *validate_requests(batch, accounts, stocks), label)

        stream = stream.filter(F.col("route").isin(*ROUTES))
        return run_batches(stream, process_batch, self.state_dir, every)

    @property
    def answers(self) -> Table:
        """The table that records the ``outcome`` of every cancel request."""
        schema = "seq BIGINT, order_id STRING, outcome STRING"
        return Table(self.events.spark, f"{self.state_dir}/answers", schema)

    @property
    def _orders(self) -> KeyedTable:
        return live_order_table(self.events.spark, self.orders_path)

    @property
    def _book(self) -> KeyedTable:
        return book_table(self.events.spark, self.state_dir)

    def _open(self, existing_orders: DataFrame) -> None:
        """Run the initial load before any request is processed.

        The unfilled quantity of each open order is submitted to the matcher, oldest first.
        """
        existing_orders = existing_orders.fillna(
            0, ["filled_quantity", "filled_price_avg"]
        ).withColumn(
            "filled_price_avg",
            F.expr("IF(filled_quantity = 0, 0D, double(filled_price_avg))"),
        )
        if not self._book.has(_INITIAL_LOAD_LABEL):
            tradable = existing_orders.filter(
                F.col("status").isin(*OPEN_STATUSES)
                & F.col("order_type").isin(BUY, SELL)
            ).filter("price > 0 AND quantity > filled_quantity")
            sequenced = (
                Series.of(tradable, [], ["created_timestamp", "order_id"])
                .numbered("seq")
                .rows
            )
            commands = requests.new_commands(
                sequenced.withColumn("seq", F.col("seq") + -(2**63))
            )
            journal = checkpoint(matching.match_orders(commands, [NOTICE, FILL, ENTRY]))
            # These orders were received previously, so drop their notices and publish only fills.
            self._record(journal.filter(F.isnull(NOTICE)), _INITIAL_LOAD_LABEL)
        self._apply(
            _with_initial_state(existing_orders.withColumn("seq", F.lit(None))),
            _INITIAL_LOAD_LABEL,
        )

    def _serve(
        self, batch: DataFrame, pending: DataFrame, rejected: DataFrame, label: str
    ) -> None:
        if not self._book.has(label):
            self._match(batch, pending, rejected, label)
        refusal_counts = (
            self.answers.written(label)
            .read()
            .filter("outcome = 'NOT_CANCELLABLE'")
            .groupBy("order_id")
            .agg(F.count("*").alias("refusals"))
        )
        affected_ids = (
            self._published_events(label)
            .select("order_id")
            .union(refusal_counts.drop("refusals"))
        )
        orders = (
            self._orders.lookup(checkpoint(affected_ids.distinct()))
            .unionByName(_with_initial_state(pending))
            .join(refusal_counts, "order_id", "left")
            .withColumn(
                "refused_cancels", F.col("refused_cancels") + F.zeroifnull("refusals")
            )
        )
        self._apply(orders, label)

    def _match(
        self, batch: DataFrame, pending: DataFrame, rejected: DataFrame, label: str
    ) -> None:
        """Match the batch's commands and resolve each cancel request against the preceding events.

        Every cancel of an order that was open at the start of the batch is sent to the matcher. If
        the order has closed by then, the command is a no-op; it is refused and never published.
        """
        cancel_requests = requests.filter_by_route(batch, "cancel").withColumn(
            "order_id", F.lower("order_id")
        )
        candidate_orders = self._orders.lookup(cancel_requests).unionByName(
            _with_initial_state(pending)
        )
        # A cancel request must not match an order that was placed after it.
        with_placed_seq = cancel_requests.join(
            pending.selectExpr("order_id", "seq AS placed"), "order_id", "left"
        )
        cancel_requests = with_placed_seq.withColumn(
            "order_id", F.expr("IF(placed > seq, NULL, order_id)")
        )
        cancel_results = checkpoint(
            requests.validate_cancellations(
                cancel_requests, candidate_orders.drop("seq")
            )
        )

        cancel_commands = cancel_results.filter(F.col("outcome") == CANCEL).selectExpr(
            "seq",
            "order_id",
            SYMBOL,
            "outcome AS action_type",
            "event_timestamp AS command_time",
        )
        commands = requests.new_commands(pending).unionByName(
            cancel_commands, allowMissingColumns=True
        )
        resting_orders = checkpoint(self._book.lookup(commands, by=[SYMBOL]))
        journal = checkpoint(
            matching.match_orders(commands, [NOTICE, FILL, ENTRY], resting_orders)
        )

        closed_orders = (
            book_views.status_events(journal)
            .filter(F.col("status_at_event").isin(*FINAL_STATUSES))
            .selectExpr("order_id", "seq AS closed")
        )
        outcome = F.expr("IF(closed < seq, 'NOT_CANCELLABLE', outcome)")
        cancel_results = cancel_results.join(
            closed_orders, "order_id", "left"
        ).withColumn("outcome", outcome)
        cancel_messages = wire.encode_cancellations(
            cancel_results.filter(F.col("outcome") == CANCEL)
        )
        self._record(
            journal,
            label,
            lambda: self.commands.publish(
                wire.encode_new_orders(pending).union(cancel_messages), label
            ),
            lambda: self.answers.append(cancel_results, label),
            lambda: Table.like(rejected, self.quarantine).append(rejected, label),
        )

    def _record(self, journal: DataFrame, label: str, *extra_writes: Action) -> None:
        """Publish the journal's trades and events, then upsert its order book changes."""
        trades = book_views.trades(journal)
        events = book_views.status_events(journal)
        writes = (
            lambda: self.trades.publish(wire.encode_trades(trades), label),
            lambda: self.events.publish(wire.encode_events(events), label),
        )
        self._book.upsert(
            matching.book_changes(journal), label, after=(*writes, *extra_writes)
        )

    def _published_events(self, label: str) -> DataFrame:
        return parse_message_fields(self.events.written(label).read(), _EVENT_SCHEMA)

    def _apply(self, orders: DataFrame, label: str) -> None:
        """Append a batch's published events to the history, then upsert the updated orders."""
        events = self._published_events(label)
        history = Table.like(events, self.history_path)
        updated_orders = apply_events(orders, events, "event_no")
        self._orders.upsert(
            checkpoint(updated_orders), label, [lambda: history.append(events, label)]
        )


def _with_initial_state(orders: DataFrame) -> DataFrame:
    return init_event_columns(orders).withColumn("refused_cancels", F.lit(0))
