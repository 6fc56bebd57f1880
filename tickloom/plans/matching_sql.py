"""DuckDB SQL for normalizing commands. Matching itself is checked against a naive order book."""

from tickloom.plans import shared_sql as sql


def normalized(commands_table: str) -> str:
    """Build a query that normalizes and validates commands for matching."""
    return rf"""
    SELECT *, CASE
        WHEN action_type NOT IN ('NEW', 'UPDATE', 'CANCEL') THEN 'action'
        WHEN coalesce(order_id, '') = '' THEN 'order_id'
        WHEN coalesce(stock_symbol, '') = '' THEN 'symbol'
        WHEN action_type = 'CANCEL' THEN NULL
        WHEN action_type = 'NEW' AND coalesce(order_type, '') NOT IN ('BUY', 'SELL') THEN 'side'
        WHEN price <= 0 OR NOT isfinite(price) OR price IS NULL AND action_type = 'NEW' THEN 'price'
        WHEN quantity < 0 OR quantity IS NULL AND action_type = 'NEW' THEN 'quantity'
    END AS reject_reason
    FROM (
        SELECT seq, received_at, order_id, user_id,
            upper(regexp_replace(stock_symbol, '^[\s\v]+|[\s\v]+$', '', 'g')) AS stock_symbol,
            upper(order_type) AS order_type,
            upper(coalesce(nullif(action_type, ''), 'NEW')) AS action_type, price, quantity,
            coalesce(CASE WHEN regexp_full_match(created_timestamp, '{sql.ISO_TIME}Z?')
                THEN TRY_CAST(rtrim(created_timestamp, 'Z') || 'Z' AS TIMESTAMPTZ) END,
                received_at) AS command_time
        FROM {commands_table})"""


COMMAND_MESSAGES_DECODE = sql.STREAMED_COMMANDS

COMMANDS_NORMALIZE = (
    f"SELECT * EXCLUDE (received_at) FROM ({normalized('order_commands')})"
)
