"""Place, cancel and match orders, and maintain their state."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.quarantine import set_aside
from tickloom.operators import book_views, keyed, orders, requests
from tickloom.operators.journal import FILL, NOTICE
from tickloom.operators.matching import match_orders, normalize_commands
from tickloom.schemas import CANCEL, EVENT_FIELDS, MONEY, TABLE_SCHEMAS, to_ddl
from tickloom.sources.messages import (
    encode_cancellations,
    decode_events,
    encode_new_orders,
)
from tickloom.sources.store import KeyedTable, Table, day_partition
from tickloom.sources.topics import Topic
from tickloom.workspace import checkpoint, run_in_parallel

# Partition orders by creation month so that updates avoid rewriting old partitions.
ORDER_MONTH = f"trunc({day_partition('created_timestamp')}, 'month')"

# Label prefix for commits that insert orders rather than update them.
PLACED_PREFIX = "placed-"


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each order's current state, event count and last event ``seq``."""
    schema = (
        f"{TABLE_SCHEMAS['stock_orders']}, event_count BIGINT, last_event_seq BIGINT"
    )
    return KeyedTable(spark, path, schema, ["order_id"], period=ORDER_MONTH)


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all accepted status events."""
    fields = {"seq": "BIGINT", **EVENT_FIELDS, "filled_price_avg_at_event": MONEY}
    return Table(spark, path, to_ddl(fields))


def import_orders(placed_orders: DataFrame, table_path: str) -> None:
    """Insert the orders that are not already in the order table."""
    table = order_table(placed_orders.sparkSession, table_path)
    new_orders = table.unseen(orders.init_event_columns(placed_orders), ["order_id"])
    table.append(new_orders, f"{PLACED_PREFIX}{uuid.uuid4().hex}")


def place_orders(
    request_log: DataFrame,
    accounts: DataFrame,
    stocks: DataFrame,
    table_path: str,
    topic: Topic,
    quarantine: str,
) -> DataFrame:
    """Store each valid ``place`` request as a pending order, then publish its NEW command.

    Returns one row per request: the order if accepted, otherwise only its ``reject_reason``.
    """
    pending, rejected = validate_requests(request_log, accounts, stocks)
    run_in_parallel(
        request_log.sparkSession,
        lambda: set_aside(rejected, quarantine),
        lambda: import_orders(pending, table_path),
    )
    topic.publish_new(encode_new_orders(pending))
    return rejected.select("seq", "reject_reason").unionByName(
        pending, allowMissingColumns=True
    )


def validate_requests(
    request_log: DataFrame, accounts: DataFrame, stocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split requests into pending orders and rejected requests with their original fields."""
    validated = checkpoint(requests.validate_orders(request_log, accounts, stocks))
    accepted, rejected = keyed.split_rejects(validated)
    raw_rejected = rejected.select("seq", "received_at", "sent.*", "reject_reason")
    return requests.pending_orders(accepted), raw_rejected


def cancel_orders(
    request_log: DataFrame, stored_orders: DataFrame, topic: Topic
) -> DataFrame:
    """Publish a CANCEL command for each accepted ``cancel`` request and return all outcomes."""
    outcomes = checkpoint(requests.validate_cancellations(request_log, stored_orders))
    topic.publish_new(encode_cancellations(outcomes.filter(F.col("outcome") == CANCEL)))
    return outcomes


def match_command_log(commands: DataFrame, quarantine: str) -> DataFrame:
    """Quarantine invalid commands, match the rest and return the resulting trades."""
    accepted, rejected = keyed.split_rejects(checkpoint(normalize_commands(commands)))
    set_aside(rejected, quarantine)
    return book_views.trades(match_orders(accepted, [FILL]))


def process_requests(
    request_log: DataFrame,
    accounts: DataFrame,
    stocks: DataFrame,
    trades_path: str,
    history_path: str,
    orders_path: str,
    quarantine: str,
) -> DataFrame:
    """Validate and match a full log of ``place`` requests; write trades, history and orders.

    Returns the written orders. Their average prices are not rounded.
    """
    pending, rejected = validate_requests(request_log, accounts, stocks)
    journal = checkpoint(match_orders(requests.new_commands(pending), [NOTICE, FILL]))
    trades = book_views.trades(journal)
    events = book_views.status_events(journal)
    final_orders = orders.apply_events(
        orders.init_event_columns(pending), events, "event_no"
    ).drop("has_news")
    *_, written = run_in_parallel(
        request_log.sparkSession,
        lambda: set_aside(rejected, quarantine),
        lambda: Table.like(trades, trades_path).append_new(trades, ["trade_id"]),
        lambda: Table.like(events, history_path).append_new(
            events, ["seq", "event_no"]
        ),
        lambda: Table.like(final_orders, orders_path).replace(final_orders),
    )
    return written.read()


def validate_event_messages(
    decoded: DataFrame, stored_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split decoded status messages into valid events for stored orders and rejects with reasons."""
    reason = F.when(F.col("malformed"), "malformed").otherwise(F.col("reject_reason"))
    validated = orders.validate_events(decoded, stored_orders).withColumn(
        "reject_reason", reason
    )
    payload = F.when(F.isnotnull("reject_reason"), F.col("payload"))
    accepted, rejected = keyed.split_rejects(
        checkpoint(validated.withColumn("payload", payload))
    )
    return accepted, rejected.select("seq", "received_at", "payload", "reject_reason")


def archive_events(
    messages: DataFrame, stored_orders: DataFrame, history_path: str, quarantine: str
) -> DataFrame:
    """Append valid status messages to the order history and return the full history."""
    history = history_table(messages.sparkSession, history_path)
    accepted, rejected = validate_event_messages(decode_events(messages), stored_orders)
    run_in_parallel(
        messages.sparkSession,
        lambda: set_aside(rejected, quarantine),
        lambda: history.append_new(accepted, ["seq"]),
    )
    return history.read()


def rebuild_order_state(
    placed_orders: DataFrame, archive: DataFrame, table_path: str, quarantine: str
) -> DataFrame:
    """Replay the full event archive into the order table and return the table."""
    spark = placed_orders.sparkSession
    validated, _ = run_in_parallel(
        spark,
        lambda: checkpoint(
            orders.validate_events(orders.deduplicate_events(archive), placed_orders)
        ),
        lambda: import_orders(placed_orders, table_path),
    )
    accepted, rejected = keyed.split_rejects(validated)
    changed = orders.apply_events(
        orders.init_event_columns(placed_orders), accepted
    ).filter("has_news")
    table = order_table(spark, table_path)
    run_in_parallel(
        spark, lambda: set_aside(rejected, quarantine), lambda: table.upsert(changed)
    )
    return table.read()
