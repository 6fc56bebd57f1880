"""DuckDB SQL for the queries on orders."""

from tickloom.plans import shared_sql as sql

_IS_OPEN = "status IN ('PENDING', 'PARTIALLY_FILLED')"

ORDER_PLACEMENT = r"""
WITH typed AS (
    SELECT *, sha256(concat(epoch_us(received_at), '-', seq)) AS digest,
        CASE WHEN regexp_full_match(user_id, '-?\d+') THEN TRY_CAST(user_id AS BIGINT) END AS owner,
        CASE WHEN regexp_full_match(price, '\d+(\.\d+)?')
            THEN TRY_CAST(price AS DECIMAL(38,25)) END AS amount,
        CASE WHEN regexp_full_match(quantity, '-?\d+') THEN TRY_CAST(quantity AS INT) END AS shares
    FROM api_requests WHERE route = 'place'
), judged AS (
    SELECT *, CASE
        WHEN owner IS NULL THEN 'user_id'
        WHEN coalesce(length(stock_symbol), 0) NOT BETWEEN 1 AND 10 THEN 'stock_symbol'
        WHEN coalesce(order_type, '') NOT IN ('BUY', 'SELL') THEN 'order_type'
        WHEN amount IS NULL OR amount <= 0 OR amount >= 100000000 OR amount <> round(amount, 2)
            THEN 'price'
        WHEN shares IS NULL OR shares < 0 THEN 'quantity'
        WHEN owner NOT IN (SELECT user_id FROM accounts) THEN 'unknown_user'
        WHEN upper(stock_symbol) NOT IN (SELECT stock_symbol FROM stocks) THEN 'unknown_stock'
    END AS reject_reason
    FROM typed
)
SELECT seq, reject_reason,
    concat_ws('-', digest[1:8], digest[9:12], digest[13:16], digest[17:20], digest[21:32])
        AS order_id,
    owner AS user_id, upper(stock_symbol) AS stock_symbol, order_type,
    amount::DECIMAL(10,2) AS price, shares::BIGINT AS quantity, 'PENDING' AS status,
    received_at AS created_timestamp
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT seq, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""

ORDER_CANCELLATION = f"""
SELECT seq, lower(r.order_id) AS order_id,
    CASE WHEN o.order_id IS NULL THEN 'NOT_FOUND'
        WHEN live.order_id IS NULL THEN 'NOT_CANCELLABLE' ELSE 'CANCEL' END AS outcome,
    o.status, live.user_id::VARCHAR AS user_id, live.stock_symbol, live.order_type, live.price,
    live.quantity, CASE WHEN outcome = 'CANCEL' THEN received_at END AS event_timestamp
FROM api_requests r
LEFT JOIN stock_orders o ON o.order_id = lower(r.order_id)
LEFT JOIN (FROM stock_orders WHERE {_IS_OPEN}) live ON live.order_id = o.order_id
WHERE route = 'cancel'"""


def select_valid_events(events_table: str) -> str:
    """Build a query that selects valid, deduplicated events for stored orders."""
    return f"""
    FROM (
        SELECT DISTINCT seq, order_id, status_at_event,
            coalesce(filled_quantity_at_event, 0) AS filled_quantity_at_event,
            {sql.round_to_cents("coalesce(filled_price_avg_at_event, 0)::VARCHAR")}
                AS filled_price_avg_at_event,
            event_timestamp, event_details
        FROM {events_table} SEMI JOIN stock_orders USING (order_id))
    WHERE status_at_event IS NOT NULL AND event_timestamp IS NOT NULL
        AND filled_price_avg_at_event IS NOT NULL"""


def apply_order_events(events_sql: str) -> str:
    """Build a query that applies the given validated events to the stored orders."""
    return f"""
    SELECT order_id, coalesce(status_at_event, status) AS status, quantity,
        coalesce(filled_quantity_at_event, filled_quantity) AS filled_quantity,
        coalesce(filled_price_avg_at_event, filled_price_avg) AS filled_price_avg,
        greatest(quantity - coalesce(filled_quantity_at_event, filled_quantity, 0), 0)
            AS remaining_quantity,
        coalesce(event_timestamp, last_updated_timestamp) AS last_updated_timestamp,
        coalesce(seen, 0) AS event_count
    FROM stock_orders LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY order_id) AS seen FROM ({events_sql})
        QUALIFY seq = max(seq) OVER (PARTITION BY order_id)) USING (order_id)"""


EVENT_MESSAGES_DECODE = sql.STREAMED_EVENTS

ORDER_HISTORY_APPEND = select_valid_events(f"({sql.STREAMED_EVENTS})")

CURRENT_ORDERS = apply_order_events(select_valid_events("order_events"))

ORDER_LOOKUP = """
FROM stock_orders
WHERE order_id IN (SELECT lower(order_id) FROM api_requests WHERE route = 'cancel')"""

USER_ORDER_HISTORY = f"""
SELECT order_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY created_timestamp DESC NULLS FIRST, order_id)
        AS position,
    stock_symbol, stock_name, market_name, order_type, price, quantity, status, created_timestamp,
    {_IS_OPEN} AS cancellable
FROM stock_orders LEFT JOIN stocks USING (stock_symbol)"""

ORDER_EXECUTION_STATS = f"""
SELECT stock_symbol, order_type, count(*) AS order_count,
    count(*) FILTER (status = 'FILLED') AS filled_count,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    count(*) FILTER ({_IS_OPEN}) AS open_count,
    sum(coalesce(filled_quantity, 0)) / nullif(sum(quantity), 0) AS fill_rate,
    median((epoch_us(last_updated_timestamp) - epoch_us(created_timestamp)) / 1e6)
        FILTER (status = 'FILLED') AS median_fill_seconds
FROM ({CURRENT_ORDERS})
JOIN (SELECT order_id, stock_symbol, order_type, created_timestamp FROM stock_orders)
    USING (order_id)
GROUP BY 1, 2"""

FILL_RECONCILIATION = f"""
WITH traded AS (
    SELECT order_id, sum(matched_quantity)::BIGINT AS shares, count(*) AS fills
    FROM (
        SELECT unnest([buy_order_id, sell_order_id]) AS order_id, matched_quantity
        FROM ({sql.VALID_TRADES}))
    GROUP BY 1
)
SELECT order_id, stock_symbol, c.status, coalesce(c.filled_quantity, 0) AS recorded_quantity,
    coalesce(shares, 0) AS traded_quantity, coalesce(fills, 0) AS trade_count,
    recorded_quantity - traded_quantity AS difference
FROM ({CURRENT_ORDERS}) c JOIN stock_orders USING (order_id) LEFT JOIN traded USING (order_id)
WHERE (event_count > 0 OR fills > 0) AND difference <> 0"""

ORDER_EVENT_AUDIT = """
SELECT DISTINCT * FROM (
    SELECT e.seq, unnest([
        CASE WHEN p.status_at_event IS NOT DISTINCT FROM e.status_at_event
            AND p.filled_quantity_at_event IS NOT DISTINCT FROM e.filled_quantity_at_event
            AND p.filled_price_avg_at_event IS NOT DISTINCT FROM e.filled_price_avg_at_event
            AND p.event_timestamp IS NOT DISTINCT FROM e.event_timestamp
            AND p.event_details IS NOT DISTINCT FROM e.event_details THEN 'resent' END,
        CASE WHEN p.status_at_event IN ('FILLED', 'CANCELLED') THEN 'after_final' END,
        CASE WHEN p.filled_quantity_at_event > e.filled_quantity_at_event THEN 'fill_decrease' END,
        CASE WHEN p.event_timestamp > e.event_timestamp THEN 'time_reversal' END]) AS rule,
        e.order_id, e.status_at_event
    FROM order_events e JOIN order_events p ON p.order_id = e.order_id AND p.seq < e.seq
    WHERE e.order_id <> '')
WHERE rule IS NOT NULL"""
