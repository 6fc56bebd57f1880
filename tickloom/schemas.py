"""Table schemas, message schemas and shared constants for the platform."""

SYMBOL = "stock_symbol"
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MONEY = "DECIMAL(10,2)"

# Trading signals. BUY and SELL are also the order sides.
BUY, SELL, HOLD = "BUY", "SELL", "HOLD"

# Command actions.
NEW, UPDATE, CANCEL = "NEW", "UPDATE", "CANCEL"

# Order statuses.
PENDING = "PENDING"
PARTIALLY_FILLED = "PARTIALLY_FILLED"
FILLED = "FILLED"
CANCELLED = "CANCELLED"
OPEN_STATUSES = (PENDING, PARTIALLY_FILLED)
FINAL_STATUSES = (FILLED, CANCELLED)

# Topic names in the message log.
COMMAND_TOPIC = "orders_raw"
TRADE_TOPIC = "matched_orders"
EVENT_TOPIC = "order_updates"

COMMAND_FIELDS = {
    "order_id": "STRING",
    "user_id": "STRING",
    "stock_symbol": "STRING",
    "order_type": "STRING",
    "price": "DOUBLE",
    "quantity": "BIGINT",
    "created_timestamp": "STRING",
    "action_type": "STRING",
}

TRADE_FIELDS = {
    "trade_id": "STRING",
    "stock_symbol": "STRING",
    "buy_order_id": "STRING",
    "sell_order_id": "STRING",
    "buy_user_id": "STRING",
    "sell_user_id": "STRING",
    "matched_price": "DOUBLE",
    "matched_quantity": "BIGINT",
    "trade_timestamp": "TIMESTAMP",
}

EVENT_FIELDS = {
    "order_id": "STRING",
    "status_at_event": "STRING",
    "filled_quantity_at_event": "BIGINT",
    "filled_price_avg_at_event": "DOUBLE",
    "event_timestamp": "TIMESTAMP",
    "event_details": "STRING",
}


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


DOUBLE_PRICES = to_ddl(dict.fromkeys(PRICE_COLUMNS, "DOUBLE"))
MONEY_PRICES = to_ddl(dict.fromkeys(PRICE_COLUMNS, MONEY))
TEXT_PRICES = to_ddl(dict.fromkeys(PRICE_COLUMNS, "STRING"))

# ``seq`` is a row's sequence number in its log and defines arrival order.
TABLE_SCHEMAS = {
    "stocks": (
        "stock_id BIGINT, stock_symbol STRING, stock_name STRING, major STRING, market_name STRING"
    ),
    "accounts": (
        "user_id BIGINT, user_name STRING, user_email STRING, balance BIGINT, created_at TIMESTAMP"
    ),
    "api_requests": (
        "seq BIGINT, received_at TIMESTAMP, route STRING, user_email STRING, user_name STRING, "
        "password_ok BOOLEAN, order_id STRING, user_id STRING, stock_symbol STRING, "
        "order_type STRING, price STRING, quantity STRING"
    ),
    "topic_messages": "seq BIGINT, received_at TIMESTAMP, topic STRING, payload STRING",
    "order_commands": f"seq BIGINT, received_at TIMESTAMP, {to_ddl(COMMAND_FIELDS)}",
    "stock_orders": (
        f"order_id STRING, user_id BIGINT, stock_symbol STRING, order_type STRING, price {MONEY}, "
        f"quantity BIGINT, filled_quantity BIGINT, filled_price_avg {MONEY}, status STRING, "
        "created_timestamp TIMESTAMP, last_updated_timestamp TIMESTAMP"
    ),
    "order_events": f"seq BIGINT, {to_ddl(EVENT_FIELDS)}",
    "trades": f"seq BIGINT, {to_ddl(TRADE_FIELDS)}",
    "vendor_bars": (
        f"seq BIGINT, feed_name STRING, ticker STRING, bar_time STRING, {TEXT_PRICES}, "
        "volume STRING"
    ),
    "daily_prices": f"stock_symbol STRING, bar_date DATE, {MONEY_PRICES}, volumes BIGINT",
    "minute_bars": (
        f"seq BIGINT, stock_symbol STRING, bar_time TIMESTAMP, {DOUBLE_PRICES}, volumes BIGINT"
    ),
    "bar_files": "file_path STRING, modified_at TIMESTAMP, file_text STRING",
}
