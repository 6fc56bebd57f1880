"""Executor-side order matching: apply a symbol's commands to its order book and build a journal.

A journal has one row per record, with one struct column for each requested record type.
"""

from collections.abc import Iterable, Sequence
from dataclasses import fields
from operator import attrgetter

import numpy as np
import pyarrow as pa

from tickloom.operators.order_book import RESUME, Order, OrderBook
from tickloom.schemas import BUY, SELL, SYMBOL, to_ddl

ORDER_SCHEMA = (
    "entry_seq BIGINT, order_id STRING, user_id STRING, order_type STRING, price DOUBLE, "
    "remaining_quantity BIGINT, filled_quantity BIGINT, filled_value DOUBLE"
)

# A command's action, timestamp, snapshot flag and fill count, followed by its ``Order`` fields.
COMMAND_FIELDS = {
    "action_type": "STRING",
    "micros": "BIGINT",
    "snapshot": "BOOLEAN",
    "fills": "INT",
    "seq": "BIGINT",
    "order_id": "STRING",
    "user_id": "STRING",
    "order_type": "STRING",
    "price": "DOUBLE",
    "quantity": "BIGINT",
    "filled_quantity": "BIGINT",
    "filled_value": "DOUBLE",
}

NOTICE = "notice"
FILL = "fill"
QUOTE = "quote"
LEVEL = "level"
ENTRY = "entry"
PAUSE = "pause"
_RECORDS = {
    # A command was applied to the target order.
    NOTICE: f"seq BIGINT, micros BIGINT, action_type STRING, target STRUCT<{ORDER_SCHEMA}>",
    # A trade between two orders, with the state of both after the fill.
    FILL: (
        "seq BIGINT, micros BIGINT, fill_no INT, quantity BIGINT, "
        f"incoming STRUCT<{ORDER_SCHEMA}>, resting STRUCT<{ORDER_SCHEMA}>"
    ),
    # The top of the book after a command, and the price of that command's last fill.
    QUOTE: (
        "seq BIGINT, best_bid DOUBLE, bid_quantity BIGINT, best_ask DOUBLE, ask_quantity BIGINT, "
        "fill_price DOUBLE"
    ),
    # A price level after a command whose ``snapshot`` flag is set.
    LEVEL: "seq BIGINT, order_type STRING, price DOUBLE, order_count BIGINT, quantity BIGINT",
    # A change to the book. Removed orders have no remaining quantity.
    ENTRY: ORDER_SCHEMA,
    # Matching paused after exhausting the loaded orders. This command resumes it.
    PAUSE: to_ddl(COMMAND_FIELDS),
}

_ORDER_COLUMNS = [field.name for field in fields(Order)]


def journal_schema(record_types: Sequence[str]) -> str:
    """Return the DDL schema of a journal with the given record types."""
    columns = ", ".join(
        f"{record_type} STRUCT<{_RECORDS[record_type]}>" for record_type in record_types
    )
    return f"{SYMBOL} STRING, {columns}"


def process_commands(
    commands: pa.Table, opening_book: pa.Table | None, schema: pa.Schema
) -> pa.Table:
    """Apply one symbol's commands to its opening book and return a journal matching ``schema``."""
    book = _load_order_book(opening_book)
    opening_orders = {
        order.entry_seq: (order, order.remaining_quantity) for order in book
    }
    as_row = attrgetter(*_ORDER_COLUMNS)
    journal = {record_type: [] for record_type in schema.names[1:]}

    for action, micros, snapshot, fill_no, seq, *order_fields in _iter_rows(
        commands.sort_by("seq"), COMMAND_FIELDS
    ):
        fill_price = None
        if order := book.resolve(action, Order(seq, *order_fields)):
            if NOTICE in journal and action != RESUME:
                journal[NOTICE].append((seq, micros, action, as_row(order)))
            for resting, fill_quantity in book.submit(order):
                fill_no, fill_price = fill_no + 1, resting.price
                if FILL in journal:
                    fill = (
                        seq,
                        micros,
                        fill_no,
                        fill_quantity,
                        as_row(order),
                        as_row(resting),
                    )
                    journal[FILL].append(fill)
        if book.paused:
            journal[PAUSE].append((RESUME, micros, snapshot, fill_no, *as_row(order)))
            break
        if QUOTE in journal:
            journal[QUOTE].append(
                (seq, *book.quote(BUY), *book.quote(SELL), fill_price)
            )
        if snapshot and LEVEL in journal:
            journal[LEVEL].extend(
                (seq, *level, *totals) for level, totals in book.levels.items()
            )

    if ENTRY in journal:
        new_orders = (order for order in book if order.entry_seq not in opening_orders)
        reduced_orders = (
            order
            for order, opening_quantity in opening_orders.values()
            if order.remaining_quantity < opening_quantity
        )
        journal[ENTRY].extend(map(as_row, (*new_orders, *reduced_orders)))
    return _to_arrow_table(commands[SYMBOL][0], journal, schema)


def _load_order_book(opening_book: pa.Table | None) -> OrderBook:
    """Build an order book from its opening rows.

    A row with an ``orders`` count is an aggregated price level, which is visible but cannot trade.
    """
    book = OrderBook()
    column_names = ["orders", "last_loaded", *_ORDER_COLUMNS]
    for order_count, last_loaded, *order_fields in (
        _iter_rows(opening_book, column_names) if opening_book else ()
    ):
        order = Order(*order_fields)
        if last_loaded:
            book.last_loaded.add(order.entry_seq)
        if order_count is None:
            book.rest(order)
        else:
            book.adjust_level(
                order.order_type, order.price, order_count, order.remaining_quantity
            )
    return book


def _iter_rows(table: pa.Table, column_names: Iterable[str]) -> zip:
    return zip(*(_to_pylist(table[name]) for name in column_names), strict=True)


def _to_pylist(column: pa.ChunkedArray) -> list:
    """Convert a column to a list via NumPy, about ten times faster than Arrow's ``to_pylist``."""
    if not column.null_count:
        return column.to_numpy().tolist()
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy()] = column.drop_null().to_numpy()
    return values.tolist()


def _to_arrow_table(
    symbol: pa.Scalar, journal: dict[str, list[tuple]], schema: pa.Schema
) -> pa.Table:
    """Build a table with one row per record and nulls in the other record types' columns."""
    num_rows = sum(map(len, journal.values()))
    offset = 0
    columns = []
    for record_type, rows in journal.items():
        padded = [None] * offset + rows + [None] * (num_rows - offset - len(rows))
        columns.append(pa.array(padded, schema.field(record_type).type))
        offset += len(rows)
    return pa.Table.from_arrays([pa.repeat(symbol, num_rows), *columns], schema=schema)
