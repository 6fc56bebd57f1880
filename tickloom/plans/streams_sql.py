"""DuckDB SQL for the expected output of the streaming services after a full log replay."""

from tickloom.plans import accounts_sql, bars_sql, forecasts_sql, orders_sql
from tickloom.plans import shared_sql as sql

_TRADES = f"({sql.STREAMED_TRADES})"

CANDLE_STREAM = f"""
SELECT stock_symbol, {sql.interval_start("trade_timestamp")} AS start_time,
    start_time + INTERVAL 1 MINUTE AS end_time, {sql.TRADE_CANDLE_AGGREGATES}
FROM {_TRADES} WHERE {sql.IS_PRICED} GROUP BY 1, 2"""

PRICE_ALERT_STREAM = sql.select_price_jumps(_TRADES, "seq")

VOLUME_ALERT_STREAM = sql.select_high_volume_minutes(_TRADES)

PRICE_VOLUME_ALERT_STREAM = f"""
SELECT seq, stock_symbol, trade_timestamp, change_pct, window_start, total_volume
FROM ({PRICE_ALERT_STREAM}) JOIN ({VOLUME_ALERT_STREAM}) USING (stock_symbol)
WHERE trade_timestamp >= window_start AND trade_timestamp < window_end"""

INDICATOR_ALERT_STREAM = f"""
SELECT seq, stock_symbol, trade_timestamp, matched_price, matched_quantity, {sql.INDICATOR_VALUES}
FROM ({sql.with_indicators(f"FROM {_TRADES} WHERE {sql.IS_PRICED}", "seq")})"""

ORDER_STATE_STREAM = orders_sql.apply_order_events(orders_sql.ORDER_HISTORY_APPEND)

TRADE_ARCHIVE_STREAM = f"""
SELECT trade_id, stock_symbol, buy_order_id, sell_order_id, buy_user_id, sell_user_id,
    matched_price, matched_quantity, trade_timestamp, seq,
    {sql.market_date("trade_timestamp")} AS market_date, major AS sector
FROM {_TRADES} LEFT JOIN stocks USING (stock_symbol)
WHERE trade_id IS NOT NULL AND {sql.IS_PRICED}
QUALIFY seq = min(seq) OVER (PARTITION BY trade_id)"""

LIVE_DAY_CANDLE_STREAM = bars_sql.DAILY_BARS_FROM_MINUTES

MINUTE_PREDICTION_STREAM = f"""
WITH accepted AS (
    FROM (SELECT DISTINCT * FROM minute_bars)
    WHERE stock_symbol IS NOT NULL AND bar_time IS NOT NULL AND isfinite(close_price)
    QUALIFY (bar_time <= max(bar_time) OVER (PARTITION BY stock_symbol ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
), runs AS (
    SELECT *, list(close_price)
        OVER (PARTITION BY stock_symbol ORDER BY seq ROWS 59 PRECEDING) AS closes
    FROM accepted QUALIFY len(closes) = 60
)
SELECT stock_symbol, bar_time, seq, close_price,
    {forecasts_sql.weighted_mean("closes")} AS predicted_close,
    lag(predicted_close) OVER (PARTITION BY stock_symbol ORDER BY seq) AS previous_prediction
FROM runs"""

LOGIN_LOCKOUT_STREAM = f"""
SELECT seq, user_id, user_email, first_failure_at, block_end - INTERVAL 5 MINUTE AS locked_at,
    block_end AS blocked_until
FROM ({accounts_sql.ATTEMPT_STATES}) JOIN accounts USING (user_email)
WHERE failed AND failures = 5"""
