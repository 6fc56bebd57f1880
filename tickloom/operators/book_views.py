"""Views of the matching engine's output: trades, status events, open orders, quotes and depth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import market_date
from tickloom.functions.ids import composite_id
from tickloom.operators import keyed
from tickloom.operators.journal import FILL, LEVEL, NOTICE, QUOTE
from tickloom.operators.matching import in_priority_order, match_orders
from tickloom.operators.series import Series
from tickloom.schemas import (
    BUY,
    CANCEL,
    CANCELLED,
    FILLED,
    NEW,
    PARTIALLY_FILLED,
    PENDING,
    SYMBOL,
    UPDATE,
)
from tickloom.workspace import checkpoint, materialize_for_join

# The ``event_details`` text for each action's initial status event, and for fill events.
ACTION_DETAILS = {
    NEW: "Order received",
    UPDATE: "Order updated",
    CANCEL: "Order cancelled",
}
FILL_DETAILS = "Matched %d shares with %s"


def _select_records(journal: DataFrame, record_type: str) -> DataFrame:
    return journal.filter(F.isnotnull(record_type)).select(SYMBOL, f"{record_type}.*")


def trades(journal: DataFrame) -> DataFrame:
    """Return one trade per fill, at the resting order's price and the incoming command's time."""
    is_buy = f"incoming.order_type = '{BUY}'"
    return (
        _select_records(journal, FILL)
        .withColumn("trade_id", composite_id(SYMBOL, "seq", "fill_no"))
        .selectExpr(
            "seq",
            "fill_no",
            "trade_id",
            SYMBOL,
            f"IF({is_buy}, incoming.order_id, resting.order_id) AS buy_order_id",
            f"IF({is_buy}, resting.order_id, incoming.order_id) AS sell_order_id",
            f"IF({is_buy}, incoming.user_id, resting.user_id) AS buy_user_id",
            f"IF({is_buy}, resting.user_id, incoming.user_id) AS sell_user_id",
            "resting.price AS matched_price",
            "quantity AS matched_quantity",
            "timestamp_micros(micros) AS trade_timestamp",
        )
    )


def status_events(journal: DataFrame) -> DataFrame:
    """Build order status events, numbered per command, from a journal of notices and fills.

    The command's own event comes first. Each fill then adds one event for the resting order and one
    for the incoming order. Filled quantity and average price are cumulative per order.
    """

    def build_event(
        event_no: Column, order_col: str, status: Column, details: Column
    ) -> Column:
        return F.struct(
            event_no.alias("event_no"),
            F.col(order_col).alias("subject"),
            status.alias("status_at_event"),
            details.alias("event_details"),
        )

    def build_fill_event(offset: int, order: str, counterparty: str) -> Column:
        is_filled = F.col(f"{FILL}.{order}.remaining_quantity") == 0
        return build_event(
            F.col(f"{FILL}.fill_no") * 2 + offset,
            f"{FILL}.{order}",
            F.when(is_filled, FILLED).otherwise(PARTIALLY_FILLED),
            F.format_string(
                FILL_DETAILS, f"{FILL}.quantity", f"{FILL}.{counterparty}.order_id"
            ),
        )

    action = F.col(f"{NOTICE}.action_type")
    notice_event = build_event(
        F.lit(1),
        f"{NOTICE}.target",
        F.when(action == CANCEL, CANCELLED).otherwise(PENDING),
        F.coalesce(
            *(F.when(action == name, text) for name, text in ACTION_DETAILS.items())
        ),
    )
    fill_events = F.array(
        build_fill_event(0, "resting", "incoming"),
        build_fill_event(1, "incoming", "resting"),
    )
    events = F.when(F.isnotnull(NOTICE), F.array(notice_event)).when(
        F.isnotnull(FILL), fill_events
    )
    return journal.select("*", F.inline(events)).selectExpr(
        f"coalesce({NOTICE}.seq, {FILL}.seq) AS seq",
        "event_no",
        SYMBOL,
        "subject.order_id",
        "status_at_event",
        "subject.filled_quantity AS filled_quantity_at_event",
        "coalesce(try_divide(subject.filled_value, subject.filled_quantity), 0) "
        "AS filled_price_avg_at_event",
        f"timestamp_micros(coalesce({NOTICE}.micros, {FILL}.micros)) AS event_timestamp",
        "event_details",
    )


def open_orders(book: DataFrame) -> DataFrame:
    """Return resting orders with their price-time ``priority``: best price first, then oldest."""
    ranked = in_priority_order(checkpoint(book)).numbered("priority")
    return ranked.rows.select(
        SYMBOL,
        "order_type",
        "priority",
        "order_id",
        "user_id",
        "price",
        "remaining_quantity",
        "filled_quantity",
        "entry_seq",
    )


def quote_history(commands: DataFrame) -> DataFrame:
    """Return the best bid, best ask, spread and last traded price after each accepted command."""
    quotes = checkpoint(_select_records(match_orders(commands, [QUOTE]), QUOTE))
    fill = F.when(F.isnotnull("fill_price"), F.struct("seq", "fill_price"))
    with_last_fill = Series.of(quotes, [SYMBOL], ["seq"]).running(
        last_fill=(F.max, fill)
    )
    return with_last_fill.rows.selectExpr(
        "seq",
        SYMBOL,
        "best_bid",
        "bid_quantity",
        "best_ask",
        "ask_quantity",
        "best_ask - best_bid AS spread",
        "last_fill.fill_price AS last_price",
    )


def closing_depth(commands: DataFrame) -> DataFrame:
    """Return each order book's price levels after the last command received on each market date."""
    closing_seqs = commands.groupBy(
        SYMBOL, market_date("received_at").alias("market_date")
    ).agg(F.max("seq").alias("seq"))
    closing_seqs = materialize_for_join(closing_seqs.drop(SYMBOL))
    journal = match_orders(
        keyed.flag_key_exists(commands, closing_seqs, "seq", "snapshot"), [LEVEL]
    )
    depth_window = Window.partitionBy("seq", "order_type").orderBy(
        F.expr(f"IF(order_type = '{BUY}', -price, price)")
    )
    return (
        _select_records(journal, LEVEL)
        .join(closing_seqs, "seq")
        .select(
            SYMBOL,
            "market_date",
            "order_type",
            F.row_number().over(depth_window).alias("level"),
            "price",
            "order_count",
            "quantity",
            F.sum("quantity").over(depth_window).alias("cumulative_quantity"),
        )
    )
