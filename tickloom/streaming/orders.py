"""Streaming order services: matching, order state and the trade archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import interval_start, market_date
from tickloom.functions.rules import first_failed_check
from tickloom.jobs.orders import (
    PLACED_PREFIX,
    history_table,
    validate_event_messages,
    order_table,
)
from tickloom.operators import book_views, keyed, matching
from tickloom.operators.alerts import VOLUME_THRESHOLD, is_price_jump
from tickloom.operators.journal import ENTRY, FILL, NOTICE
from tickloom.operators.orders import apply_summaries, check_events, summarise_events
from tickloom.operators.stocks import with_sector
from tickloom.operators.trades import (
    PRICE,
    QUANTITY,
    TIME,
    is_priced,
    filter_priced_trades,
)
from tickloom.schemas import DOUBLE_PRICES, PRICE_COLUMNS, SYMBOL, TRADE_FIELDS, to_ddl
from tickloom.sources import messages as wire
from tickloom.sources.store import KeyedTable, Table, day_partition
from tickloom.sources.topics import Topic
from tickloom.streaming.alerts import previous_price_fold
from tickloom.streaming.runner import NO_TRIGGER_DELAY, run_batches
from tickloom.workspace import checkpoint, run_in_parallel

_CANDLE_KEYS = (SYMBOL, "start_time")


def _union_rows_and_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Union input rows and the updated state of their keys as ``row`` and ``state`` structs."""
    wrapped = df.select(F.struct("*").alias("row")), state.select(
        F.struct("*").alias("state")
    )
    return wrapped[0].unionByName(wrapped[1], allowMissingColumns=True)


def _split_rows_and_state(batch: DataFrame) -> list[DataFrame]:
    return [
        batch.filter(F.isnotnull(column)).select(f"{column}.*")
        for column in ("row", "state")
    ]


def rejected_message_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table of rejected messages and their reject reasons."""
    schema = "seq BIGINT, received_at TIMESTAMP, payload STRING, reject_reason STRING"
    return Table(spark, path, schema)


def book_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the table of resting orders under a matching service's ``state_dir``."""
    options = {"keep": "remaining_quantity > 0", "sort_by": [SYMBOL]}
    path = f"{state_dir}/book"
    return KeyedTable(spark, path, matching.BOOK_SCHEMA, matching.BOOK_KEYS, **options)


def trade_archive(spark: SparkSession, path: str) -> Table:
    """Return the table of deduplicated trades, partitioned by market date."""
    schema = f"{to_ddl(TRADE_FIELDS)}, seq BIGINT, market_date DATE, sector STRING"
    return Table(
        spark, path, schema, partition_by=["market_date"], sort_by=[SYMBOL, TIME]
    )


def alert_candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of one-minute fill candles, with their alerts and first and last fills."""
    fill_type = "STRUCT<seq BIGINT, fill_no BIGINT>"
    schema = (
        f"{SYMBOL} STRING, start_time TIMESTAMP, {DOUBLE_PRICES}, volume BIGINT, "
        f"volume_alert BOOLEAN, price_alert_count BIGINT, first_fill {fill_type}, last_fill {fill_type}"
    )
    return KeyedTable(
        spark, path, schema, _CANDLE_KEYS, period=day_partition("start_time")
    )


def start_matching(
    messages: DataFrame,
    trades: Topic,
    events: Topic,
    quarantine: str,
    state_dir: str,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Match JSON order commands as they arrive, and publish trades and status events.

    Orders never expire, so an order book can outgrow a single task or state store row. The books
    are stored in a table instead, and each batch reads only the books for its symbols. That table is
    written last, so an interrupted batch is replayed against the same books with the same result.
    """
    spark = messages.sparkSession
    book = book_table(spark, state_dir)
    reject_table = rejected_message_table(spark, quarantine)

    def process_batch(commands: DataFrame, label: str) -> None:
        if book.has(label):
            return
        accepted, rejected = keyed.split_rejects(commands)
        resting_orders = (
            checkpoint(book.lookup(accepted, by=[SYMBOL])) if book.exists() else None
        )
        journal = checkpoint(
            matching.match_orders(accepted, [NOTICE, FILL, ENTRY], resting_orders)
        )
        writes = (
            lambda: reject_table.append(rejected, label),
            lambda: trades.publish(
                wire.encode_trades(book_views.trades(journal)), label
            ),
            lambda: events.publish(
                wire.encode_events(book_views.status_events(journal)), label
            ),
        )
        book.upsert(matching.book_changes(journal), label, after=writes)

    commands = matching.normalize_commands(wire.decode_commands(messages))
    reject_reason = F.when(F.col("malformed"), "malformed").otherwise(
        F.col("reject_reason")
    )
    return run_batches(
        commands.withColumn("reject_reason", reject_reason),
        process_batch,
        state_dir,
        every,
    )


def start_order_state(
    messages: DataFrame,
    orders_path: str,
    history_path: str,
    quarantine: str,
    state_dir: str,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Append JSON status events to the order history and apply them to the order table.

    Batches do not scan the order table. Each order is loaded into the state store once, when it is
    written, and its events are aggregated there. An event that arrives before its order is
    quarantined, but is still applied once the order arrives. The history and order tables are
    consistent again as soon as an interrupted batch is replayed.
    """
    spark = messages.sparkSession
    orders = order_table(spark, orders_path)
    history = history_table(spark, history_path)
    reject_table = rejected_message_table(spark, quarantine)

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming_events, summaries = _split_rows_and_state(batch)
        accepted, rejected = validate_event_messages(incoming_events, summaries)
        writes = lambda: history.append(accepted, label), lambda: reject_table.append(
            rejected, label
        )
        orders.upsert(
            apply_summaries(summaries.select("placed.*", "event", "events")),
            label,
            writes,
        )

    decoded = wire.decode_events(messages)
    valid_events, _ = keyed.split_rejects(check_events(decoded))
    placed_orders = orders.read_stream(PLACED_PREFIX).select(
        "order_id", F.struct("*").alias("placed")
    )
    events_and_orders = valid_events.unionByName(
        placed_orders, allowMissingColumns=True
    )
    summaries = summarise_events(
        events_and_orders, also=[F.max("placed").alias("placed")]
    )
    summaries = summaries.filter("placed IS NOT NULL AND events > 0")
    stream = _union_rows_and_state(decoded, summaries)
    return run_batches(
        stream, process_batch, state_dir, every, "update", state_grows=True
    )


def start_trade_archive(
    messages: DataFrame,
    stocks: DataFrame,
    archive_path: str,
    quarantine: str,
    state_dir: str,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Archive the first complete message per trade id, dropping duplicates however late they arrive.

    The state store tracks the first ``seq`` of each id, so batches never read the archive.
    """
    spark = messages.sparkSession
    archive = trade_archive(spark, archive_path)
    reject_table = rejected_message_table(spark, quarantine)

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming_trades, first_seqs = _split_rows_and_state(batch)
        accepted, rejected = keyed.split_rejects(incoming_trades)
        new_trades = keyed.lookup(
            accepted.select("seq", *TRADE_FIELDS), first_seqs, ["seq"]
        )
        dated_trades = new_trades.withColumn("market_date", market_date(TIME))
        run_in_parallel(
            spark,
            lambda: archive.append(
                with_sector(dated_trades, stocks, keep_unlisted=True), label
            ),
            lambda: reject_table.append(rejected, label),
        )

    reject_reason = first_failed_check(
        malformed=~F.col("malformed"), incomplete=F.isnotnull("trade_id") & is_priced()
    )
    validated = wire.decode_trades(messages).withColumn("reject_reason", reject_reason)
    first_seqs = (
        keyed.split_rejects(validated)[0]
        .groupBy("trade_id")
        .agg(F.min("seq").alias("seq"))
    )
    stream = _union_rows_and_state(validated, first_seqs)
    return run_batches(
        stream, process_batch, state_dir, every, "update", state_grows=True
    )


def start_fill_candles(
    trades: Topic,
    table_path: str,
    state_dir: str,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Incrementally update one-minute candles and their alerts from the matcher's trades topic.

    Fills are processed in execution order, and late fills are never dropped.
    """
    table = alert_candle_table(trades.spark, table_path)

    def process_batch(fills: DataFrame, label: str) -> None:
        fill_key = F.struct("seq", "fill_no")
        partial_candles = fills.select(
            SYMBOL,
            interval_start(TIME).alias("start_time"),
            *(F.col(PRICE).alias(name) for name in PRICE_COLUMNS),
            F.col(QUANTITY).alias("volume"),
            is_price_jump().eqNullSafe(True).cast("bigint").alias("price_alert_count"),
            fill_key.alias("first_fill"),
            fill_key.alias("last_fill"),
        )
        if table.exists():
            partial_candles = partial_candles.unionByName(
                table.lookup(partial_candles).drop("volume_alert")
            )
        merged_candles = partial_candles.groupBy(*_CANDLE_KEYS).agg(
            F.min_by("open_price", "first_fill").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "last_fill").alias("close_price"),
            F.sum("volume").alias("volume"),
            (F.sum("volume") > VOLUME_THRESHOLD).alias("volume_alert"),
            F.sum("price_alert_count").alias("price_alert_count"),
            F.min("first_fill").alias("first_fill"),
            F.max("last_fill").alias("last_fill"),
        )
        table.upsert(merged_candles, label)

    fills = filter_priced_trades(wire.decode_fills(trades.read_stream()), "fill_no")
    return previous_price_fold(fills, ["seq", "fill_no"]).start(
        fills, process_batch, state_dir, every
    )


def start_trading_chain(
    messages: DataFrame,
    trades: Topic,
    events: Topic,
    candles_path: str,
    quarantine: str,
    state_dir: str,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the matching query and the candle and alert query that consumes its trades topic.

    The queries are separate, so each can be stopped and restarted independently.
    """
    matching_query = start_matching(
        messages, trades, events, quarantine, f"{state_dir}/matching", every
    )
    if every is None:
        matching_query.awaitTermination()
    return matching_query, start_fill_candles(
        trades, candles_path, f"{state_dir}/candles", every
    )
