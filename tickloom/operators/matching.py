"""Price-time matching of order commands, for all symbols at once.

Symbols are independent and run in parallel. Within a symbol each command depends on the book state
left by the previous one, so a high-volume symbol cannot be split across parallel tasks. It is
matched in sequential *rounds* instead: each round processes a bounded batch of commands and, for a
large book, loads only the orders that batch can reach, while the rest stays in a distributed table.
An order that sweeps through the loaded orders pauses and resumes in the next round. Each round
writes only its changes. No task holds a long command log or a large book, and losing an executor
only requires recomputing one round.

The result is a ``journal``, which ``book_views`` turns into trades, events, quotes and depth.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.clock import parse_instant
from tickloom.functions.numbers import is_finite
from tickloom.functions.rules import first_failed_check, with_columns_no_pushdown
from tickloom.operators import keyed
from tickloom.operators.journal import (
    COMMAND_FIELDS,
    ENTRY,
    LEVEL,
    ORDER_SCHEMA,
    PAUSE,
    QUOTE,
    journal_schema,
    process_commands,
)
from tickloom.operators.series import SEGMENT, Series
from tickloom.schemas import BUY, CANCEL, NEW, SELL, SYMBOL, UPDATE
from tickloom.settings import COMMANDS_PER_ITERATION, FULL_BOOK_MAX_ORDERS
from tickloom.sources.store import KeyedTable, Table
from tickloom.workspace import checkpoint, materialize_for_join, create_scratch_folder

BOOK_SCHEMA = f"{SYMBOL} STRING, {ORDER_SCHEMA}"
BOOK_KEYS = (SYMBOL, "entry_seq")

# Default values for optional command columns.
_DEFAULTS = {"snapshot": False, "fills": 0, "filled_quantity": 0, "filled_value": 0.0}

# Lower bound on the per-side limit of orders loaded in a round, regardless of configuration.
_SHORTEST_FRONT = 16


def normalize_commands(commands: DataFrame) -> DataFrame:
    """Normalize commands for matching and set ``reject_reason`` on invalid ones.

    A missing action defaults to NEW. ``command_time`` is the creation time, falling back to
    ``received_at`` if it cannot be parsed. An UPDATE may omit its price or quantity.
    """
    created_at = parse_instant(F.col("created_timestamp"), offsets=False)
    cleaned = with_columns_no_pushdown(
        commands,
        {
            SYMBOL: F.upper(F.btrim(SYMBOL, F.lit(" \t\n\v\f\r"))),
            "order_type": F.upper("order_type"),
            "action_type": F.expr(f"coalesce(nullif(upper(action_type), ''), '{NEW}')"),
        },
    )
    action = F.col("action_type")
    price = F.col("price")
    quantity = F.col("quantity")
    is_cancel = action == CANCEL
    is_update = action == UPDATE
    reason = first_failed_check(
        action=action.isin(NEW, UPDATE, CANCEL),
        order_id=F.col("order_id") != "",
        symbol=F.col(SYMBOL) != "",
        side=(action != NEW) | F.col("order_type").isin(BUY, SELL),
        price=is_cancel
        | (is_update & price.isNull())
        | (is_finite(price) & (price > 0)),
        quantity=is_cancel | (is_update & quantity.isNull()) | (quantity >= 0),
    )
    derived_columns = {
        "command_time": F.coalesce(created_at, "received_at"),
        "reject_reason": reason,
    }
    return cleaned.withColumns(derived_columns).drop("created_timestamp")


def match_orders(
    commands: DataFrame, records: Sequence[str], book: DataFrame | None = None
) -> DataFrame:
    """Match accepted commands in ``seq`` order and return a journal of the requested ``records``.

    NEW trades at the resting orders' prices and adds any remainder to the book. CANCEL removes the
    BUY orders with its id or, if there are none, the SELL orders. UPDATE does the same, then
    resubmits the oldest of them, which loses its time priority. ``book`` holds the initial resting
    orders and should be cheap to re-read.
    """
    missing_columns = {
        name: F.lit(_DEFAULTS[name])
        for name in _DEFAULTS.keys() - set(commands.columns)
    }
    commands = commands.withColumns(
        missing_columns | {"micros": F.unix_micros("command_time")}
    )
    commands = commands.select(SYMBOL, *COMMAND_FIELDS)
    batch_size = COMMANDS_PER_ITERATION.get(commands.sparkSession)
    series = Series.of(commands, [SYMBOL], ["seq"], segment_rows=batch_size)
    if book is None or _is_small(book):
        journal = _match(
            series.short, records, None if book is None else _load_full_book(book)
        )
    else:
        journal = _match_in_rounds([series.short], records, book)
    if series.long is None:
        return journal
    return journal.unionByName(
        _match_in_rounds(list(_iter_segment_rounds(series.long)), records, book)
    )


def book_changes(journal: DataFrame) -> DataFrame:
    """Return the rows to upsert into the initial order book."""
    return journal.where(F.isnotnull(ENTRY)).select(SYMBOL, f"{ENTRY}.*")


def in_priority_order(book: DataFrame) -> Series:
    """Return the orders as a series per symbol and side, in price-time priority."""
    ranked = book.withColumn(
        "price_rank", F.expr(f"IF(order_type = '{BUY}', -price, price)")
    )
    return Series.of(ranked, [SYMBOL, "order_type"], ["price_rank", "entry_seq"])


def _iter_segment_rounds(segments: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of commands per round, where batch N holds each symbol's Nth segment."""
    spark = segments.sparkSession
    folder = f"{create_scratch_folder(spark)}/commands"
    round_number = F.row_number().over(Window.partitionBy(SYMBOL).orderBy(SEGMENT))
    rounds = materialize_for_join(
        segments.select(SYMBOL, SEGMENT).distinct().withColumn("turn", round_number)
    )
    segments.join(rounds, [SYMBOL, SEGMENT]).write.partitionBy("turn").parquet(folder)
    for round_id in range(1, (rounds.agg(F.max("turn")).first()[0] or 0) + 1):
        yield spark.read.schema(segments.drop(SEGMENT).schema).parquet(
            f"{folder}/turn={round_id}"
        )


def _match_in_rounds(
    batches: list[DataFrame], records: Sequence[str], initial_book: DataFrame | None
) -> DataFrame:
    """Match batches of commands sequentially, applying their changes on top of the initial book."""
    spark = batches[0].sparkSession
    folder = create_scratch_folder(spark)
    record_types = [*dict.fromkeys([*records, ENTRY, PAUSE])]
    journal_table = Table(spark, f"{folder}/journal", journal_schema(record_types))
    changes = KeyedTable(spark, f"{folder}/changes", BOOK_SCHEMA, BOOK_KEYS)
    with_levels = QUOTE in records or LEVEL in records
    while batches:
        commands, book = batches.pop(0), changes.read()
        book = (
            book
            if initial_book is None
            else keyed.upsert(initial_book, book, BOOK_KEYS)
        )
        symbols = commands.select(SYMBOL).distinct()
        book = keyed.lookup(book.where("remaining_quantity > 0"), symbols, [SYMBOL])
        loaded = (
            _load_full_book(book)
            if _is_small(book)
            else _load_reachable_orders(book, commands, with_levels)
        )
        journal = journal_table.append(_match(commands, record_types, loaded)).read()
        changes.upsert(book_changes(journal))
        resumed = journal.where(F.isnotnull(PAUSE)).select(SYMBOL, f"{PAUSE}.*")
        if not resumed.isEmpty():
            with_pause_seq = commands.join(
                resumed.selectExpr(SYMBOL, "seq AS paused"), SYMBOL
            )
            batches.insert(
                0,
                checkpoint(
                    with_pause_seq.where("seq > paused").drop("paused").union(resumed)
                ),
            )

    entries = changes.read().select(
        SYMBOL, F.struct(*changes.schema.names[1:]).alias(ENTRY)
    )
    other_records = journal_table.read().where(F.isnull(ENTRY) & F.isnull(PAUSE))
    combined = other_records.unionByName(
        entries.where(F.lit(ENTRY in records)), allowMissingColumns=True
    )
    return combined.select(SYMBOL, *records)


def _is_small(book: DataFrame) -> bool:
    max_order_count = book.groupBy(SYMBOL).count().agg(F.max("count")).first()[0] or 0
    return max_order_count <= FULL_BOOK_MAX_ORDERS.get(book.sparkSession)


def _load_full_book(book: DataFrame) -> DataFrame:
    return book.selectExpr("*", "bigint(NULL) AS orders", "false AS last_loaded")


def _match(
    commands: DataFrame, records: Sequence[str], loaded: DataFrame | None
) -> DataFrame:
    """Match each symbol's bounded batch of commands against its ``loaded`` orders in one task."""
    schema = StructType.fromDDL(journal_schema(records))
    arrow_schema = to_arrow_schema(schema)
    grouped = keyed.spread(commands, SYMBOL).groupBy(SYMBOL)
    if loaded is None:
        return grouped.applyInArrow(
            lambda batch: process_commands(batch, None, arrow_schema), schema
        )
    return grouped.cogroup(loaded.groupBy(SYMBOL)).applyInArrow(
        lambda batch, resting: (
            process_commands(batch, resting, arrow_schema)
            if batch
            else arrow_schema.empty_table()
        ),
        schema,
    )


def _load_reachable_orders(
    book: DataFrame, commands: DataFrame, with_levels: bool
) -> DataFrame:
    """Return the resting orders that the commands could affect.

    These are the orders referenced by id, plus the highest-priority orders on each side, up to the
    first whose cumulative depth exceeds the total incoming quantity. A side that reaches the load
    limit is truncated at an order flagged ``last_loaded``. Lower-priority orders cannot trade in
    this round. If ``with_levels`` is set, they are aggregated into price levels with an ``orders``
    count. Otherwise, orders priced beyond every command's limit are filtered out before ranking.
    """
    referenced_ids = commands.where(F.col("action_type") != NEW)
    referenced = keyed.lookup(book, referenced_ids, [SYMBOL, "order_id"])
    quantity_sql = f"IF(action_type = '{CANCEL}', 0, quantity) AS quantity"
    incoming = (
        commands.selectExpr(SYMBOL, "price", quantity_sql)
        .union(referenced.select(SYMBOL, "price", "remaining_quantity"))
        .groupBy(SYMBOL)
        .agg(
            F.expr("coalesce(sum(CAST(quantity AS DECIMAL(20))), 0) AS incoming"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    unreferenced = keyed.anti_join(book, referenced_ids, [SYMBOL, "order_id"]).join(
        checkpoint(incoming), SYMBOL
    )
    if not with_levels:
        unreferenced = unreferenced.where(
            f"IF(order_type = '{BUY}', price >= lowest, price <= highest)"
        )
    size = F.col("remaining_quantity").cast("decimal(20)")
    ranked = (
        in_priority_order(unreferenced)
        .running(depth=(F.sum, size), place=(F.sum, F.lit(1)))
        .rows
    )
    load_limit = max(FULL_BOOK_MAX_ORDERS.get(book.sparkSession), _SHORTEST_FRONT)
    is_reachable = F.expr(
        f"depth - remaining_quantity <= incoming AND place <= {load_limit}"
    )
    top_orders = ranked.where(is_reachable).selectExpr(
        *referenced.columns, f"place = {load_limit} AS last_loaded"
    )
    loaded = referenced.unionByName(top_orders, allowMissingColumns=True)
    levels = (
        ranked.where(~is_reachable & F.lit(with_levels))
        .groupBy(SYMBOL, "order_type", "price")
        .agg(
            F.count("*").alias("orders"),
            F.sum("remaining_quantity").alias("remaining_quantity"),
        )
    )
    return loaded.unionByName(levels, allowMissingColumns=True)
