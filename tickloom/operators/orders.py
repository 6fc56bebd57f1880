"""Order state derived from status events, plus reports and audits on orders and events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.rules import explode_violations, first_failed_check
from tickloom.operators import keyed
from tickloom.operators.series import Series
from tickloom.operators.trades import QUANTITY, filter_settled_trades
from tickloom.schemas import (
    CANCELLED,
    EVENT_FIELDS,
    FILLED,
    FINAL_STATUSES,
    MONEY,
    OPEN_STATUSES,
    SYMBOL,
)
from tickloom.workspace import checkpoint, materialize_for_join

# Maps each order column updated by an event to its source event column.
_EVENT_COLUMN_MAP = {
    "status": "status_at_event",
    "filled_quantity": "filled_quantity_at_event",
    "filled_price_avg": "filled_price_avg_at_event",
    "last_updated_timestamp": "event_timestamp",
    "last_event_seq": "seq",
}


def check_events(events: DataFrame) -> DataFrame:
    """Normalize events for the order history and set ``reject_reason`` on invalid ones.

    Null fill values default to 0 and the average price is rounded to cents. A valid event has a
    status, a timestamp and an average price that fits the ``MONEY`` type.
    """
    avg_price_column = "filled_price_avg_at_event"
    normalized = events.withColumns(
        {
            "filled_quantity_at_event": F.zeroifnull("filled_quantity_at_event"),
            avg_price_column: F.zeroifnull(avg_price_column).try_cast(MONEY),
        }
    )
    reason = first_failed_check(
        incomplete=F.isnotnull("status_at_event") & F.isnotnull("event_timestamp"),
        average=F.isnotnull(avg_price_column),
    )
    return normalized.withColumn("reject_reason", reason)


def validate_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Run ``check_events`` and also reject events whose ``order_id`` is not in ``orders``."""
    flagged = keyed.flag_key_exists(check_events(events), orders, "order_id", "known")
    reason = F.coalesce(
        "reject_reason", first_failed_check(unknown_order=F.col("known"))
    )
    return flagged.withColumn("reject_reason", reason).drop("known")


def init_event_columns(orders: DataFrame) -> DataFrame:
    """Initialize the event-tracking columns for orders with no events applied yet."""
    defaults = {
        "event_count": F.lit(0).cast("bigint"),
        "last_event_seq": F.lit(None).cast("bigint"),
    }
    return orders.withColumns(defaults)


def apply_events(orders: DataFrame, events: DataFrame, *tiebreakers: str) -> DataFrame:
    """Apply events to orders. Each event must be passed only once.

    Fill values in events are cumulative, so only the event with the highest ``seq`` matters, even
    if its timestamp is older. ``tiebreakers`` order events with the same ``seq``. ``has_news``
    flags the orders that received at least one event.
    """
    with_summaries = orders.join(
        summarise_events(events, *tiebreakers), "order_id", "left"
    )
    return apply_summaries(with_summaries).select(*orders.columns, "has_news")


def summarise_events(
    events: DataFrame, *tiebreakers: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each order's latest ``event`` and ``events`` count, for batch or streaming input."""
    return events.groupBy("order_id").agg(
        F.max_by(
            F.struct(*_EVENT_COLUMN_MAP.values()), F.struct("seq", *tiebreakers)
        ).alias("event"),
        F.count("seq").alias("events"),
        *also,
    )


def apply_summaries(orders: DataFrame) -> DataFrame:
    """Update the state of orders that already have the ``summarise_events`` columns."""
    keep_current = F.isnull("event") | (F.col("last_event_seq") > F.col("event.seq"))
    updates = {
        column: F.when(keep_current, F.col(column)).otherwise(F.col("event")[source])
        for column, source in _EVENT_COLUMN_MAP.items()
    }
    updates["event_count"] = F.col("event_count") + F.zeroifnull("events")
    return orders.withColumns(updates | {"has_news": F.isnotnull("event")}).drop(
        "event", "events"
    )


def order_progress(orders: DataFrame) -> DataFrame:
    """Return each order's status, fills and remaining quantity."""
    return orders.selectExpr(
        "order_id",
        "status",
        "quantity",
        "filled_quantity",
        "filled_price_avg",
        "greatest(quantity - coalesce(filled_quantity, 0), 0) AS remaining_quantity",
        "last_updated_timestamp",
        "event_count",
    )


def current_orders(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Rebuild each order's current state from an event archive that may contain duplicates."""
    valid_events, _ = keyed.split_rejects(check_events(deduplicate_events(archive)))
    return apply_events(init_event_columns(orders), valid_events)


def deduplicate_events(archive: DataFrame) -> DataFrame:
    """Drop ``event_details`` from archived events and deduplicate replayed rows."""
    return archive.drop("event_details").distinct()


def user_history(orders: DataFrame, stocks: DataFrame) -> DataFrame:
    """Number each user's orders from newest to oldest, with null timestamps first."""
    with_sort_key = orders.withColumn("age", -F.unix_micros("created_timestamp"))
    ranked = (
        Series.of(with_sort_key, ["user_id"], ["age", "order_id"])
        .numbered("position")
        .rows
    )
    return ranked.join(stocks, SYMBOL, "left").select(
        "order_id",
        "user_id",
        "position",
        SYMBOL,
        "stock_name",
        "market_name",
        "order_type",
        "price",
        "quantity",
        "status",
        "created_timestamp",
        F.col("status").isin(*OPEN_STATUSES).alias("cancellable"),
    )


def execution_stats(orders: DataFrame) -> DataFrame:
    """Compute status counts, fill rate and exact median time to fill per stock and side."""
    group_keys = [SYMBOL, "order_type"]
    status = F.col("status")
    elapsed_micros = F.unix_micros("last_updated_timestamp") - F.unix_micros(
        "created_timestamp"
    )
    fill_duration = F.when(status == FILLED, elapsed_micros).alias("wait")
    orders = checkpoint(
        orders.select(
            "order_id",
            *group_keys,
            "status",
            "quantity",
            "filled_quantity",
            fill_duration,
        )
    )
    totals = materialize_for_join(
        orders.groupBy(*group_keys).agg(
            F.count("*").alias("order_count"),
            F.count_if(status == FILLED).alias("filled_count"),
            F.count_if(status == CANCELLED).alias("cancelled_count"),
            F.count_if(status.isin(*OPEN_STATUSES)).alias("open_count"),
            F.expr(
                "try_divide(coalesce(sum(filled_quantity), 0), sum(quantity)) AS fill_rate"
            ),
            F.count("wait").alias("waits"),
        )
    )
    # Find the median by rank: ``median`` would collect all durations of a skewed stock in one task.
    durations = orders.select("order_id", *group_keys, "wait").dropna(subset=["wait"])
    medians = (
        Series.of(durations, group_keys, ["wait", "order_id"])
        .numbered("rank")
        .rows.join(totals.select(*group_keys, "waits"), group_keys)
        .filter("rank * 2 BETWEEN waits AND waits + 2")
        .groupBy(*group_keys)
        .agg((F.avg("wait") / 1e6).alias("median_fill_seconds"))
    )
    return totals.drop("waits").join(medians, group_keys, "left")


def fill_mismatches(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Return current orders with events or trades whose filled and traded quantities differ."""
    trade_totals = (
        filter_settled_trades(trades)
        .select(
            F.explode(F.array("buy_order_id", "sell_order_id")).alias("order_id"),
            QUANTITY,
        )
        .groupBy("order_id")
        .agg(
            F.sum(QUANTITY).alias("traded_quantity"), F.count("*").alias("trade_count")
        )
    )
    return (
        orders.join(trade_totals, "order_id", "left")
        .fillna(0, ["filled_quantity", "traded_quantity", "trade_count"])
        .filter(
            "(event_count > 0 OR trade_count > 0) AND filled_quantity != traded_quantity"
        )
        .selectExpr(
            "order_id",
            SYMBOL,
            "status",
            "filled_quantity AS recorded_quantity",
            "traded_quantity",
            "trade_count",
            "filled_quantity - traded_quantity AS difference",
        )
    )


def suspicious_events(archive: DataFrame) -> DataFrame:
    """Check each event against its order's earlier events and return one row per violation."""
    events = archive.filter("order_id != ''").distinct()
    series = (
        Series.of(
            events.withColumn("content", F.struct(*EVENT_FIELDS)), ["order_id"], ["seq"]
        )
        .running(
            inclusive=False,
            was_final=(F.max, F.col("status_at_event").isin(*FINAL_STATUSES)),
            most_filled=(F.max, "filled_quantity_at_event"),
            latest_time=(F.max, "event_timestamp"),
        )
        .running(within=["content"], first_sent=(F.min, "seq"))
    )
    violated_rule = explode_violations(
        resent=F.expr("first_sent < seq"),
        after_final=F.col("was_final"),
        fill_decrease=F.expr("most_filled > filled_quantity_at_event"),
        time_reversal=F.expr("latest_time > event_timestamp"),
    )
    return series.rows.select(
        "seq", violated_rule.alias("rule"), "order_id", "status_at_event"
    )
