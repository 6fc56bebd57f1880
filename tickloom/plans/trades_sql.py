"""DuckDB SQL for the queries on the trade archive."""

from tickloom.plans import shared_sql as sql

_TRADE_COLUMNS = "seq, stock_symbol, trade_timestamp, matched_price"
_MARKET_DATE = sql.market_date("trade_timestamp")
_INDICATORS = sql.with_indicators(
    f"FROM trades WHERE {sql.IS_PRICED}", "trade_timestamp, seq"
)

TRADE_MESSAGES_DECODE = f"SELECT * EXCLUDE (received_at) FROM ({sql.STREAMED_TRADES})"

TRADE_CANDLES = f"""
SELECT stock_symbol, interval_minutes,
    {sql.interval_start("trade_timestamp", "interval_minutes")} AS start_time,
    start_time + to_minutes(interval_minutes) AS end_time,
    {sql.TRADE_CANDLE_AGGREGATES}, count(*) AS trade_count
FROM (SELECT *, unnest([1, 5, 30, 60]) AS interval_minutes FROM trades WHERE {sql.IS_PRICED})
GROUP BY 1, 2, 3"""

VOLUME_ALERTS = sql.select_high_volume_minutes("trades")

PRICE_ALERTS = sql.select_price_jumps("trades", "trade_timestamp, seq")

TRADE_SMA_BOLLINGER = (
    f"SELECT {_TRADE_COLUMNS}, sma_10, sma_20, bb_upper, bb_lower FROM ({_INDICATORS})"
)

TRADE_RSI = f"SELECT {_TRADE_COLUMNS}, rsi_14 FROM ({_INDICATORS})"

TRADE_EMA_MACD = f"SELECT {_TRADE_COLUMNS}, ema_10, macd_line, macd_signal, macd_hist FROM ({_INDICATORS})"

TRADE_VWAP = f"""
SELECT {_TRADE_COLUMNS}, (sum(matched_quantity) OVER ever)::BIGINT AS cumulative_quantity,
    sum(matched_price * matched_quantity) OVER ever / nullif(cumulative_quantity, 0) AS vwap,
    sum(matched_price * matched_quantity) OVER today
        / nullif(sum(matched_quantity) OVER today, 0) AS session_vwap
FROM trades WHERE {sql.IS_PRICED}
WINDOW ever AS (PARTITION BY stock_symbol ORDER BY trade_timestamp, seq),
    today AS (PARTITION BY stock_symbol, {_MARKET_DATE} ORDER BY trade_timestamp, seq)"""

TRADING_SIGNALS = f"""
SELECT {_TRADE_COLUMNS}, signal_sma, signal_rsi, signal_macd, signal_bb, signal, signal_without_macd
FROM ({_INDICATORS})"""

INDICATOR_FEED = f"SELECT {_TRADE_COLUMNS}, matched_quantity, {sql.INDICATOR_VALUES} FROM ({_INDICATORS})"

ALERT_DIGEST = f"""
SELECT stock_symbol, {_MARKET_DATE} AS market_date,
    count(change_pct) AS price_alert_count, max(abs(change_pct)) AS max_abs_change_pct,
    count(total_volume) AS volume_alert_count, max(total_volume) AS max_minute_volume,
    count(*) FILTER (signal = 'BUY') AS buy_signals,
    count(*) FILTER (signal = 'SELL') AS sell_signals,
    count(*) FILTER (signal = 'HOLD') AS hold_signals
FROM (
    SELECT stock_symbol, trade_timestamp, change_pct FROM ({PRICE_ALERTS})
    UNION ALL BY NAME
    SELECT stock_symbol, window_start AS trade_timestamp, total_volume FROM ({VOLUME_ALERTS})
    UNION ALL BY NAME
    SELECT stock_symbol, trade_timestamp, signal FROM ({_INDICATORS}))
GROUP BY 1, 2"""

SIGNAL_BACKTEST = f"""
WITH exits AS (
    SELECT stock_symbol, trade_timestamp AS exit_time, arg_min(matched_price, seq) AS exit_price
    FROM trades WHERE {sql.IS_PRICED} GROUP BY ALL
), scored AS (
    SELECT s.stock_symbol, signal,
        CASE WHEN matched_price > 0 AND {sql.market_date("exit_time")} = {_MARKET_DATE}
            THEN (exit_price - matched_price) / matched_price * 100 END AS gain
    FROM ({TRADING_SIGNALS}) s ASOF LEFT JOIN exits e
        ON s.stock_symbol = e.stock_symbol AND trade_timestamp + INTERVAL 5 MINUTE <= exit_time
)
SELECT stock_symbol, signal, count(*) AS signal_count, count(gain) AS scored_count,
    count(*) FILTER (gain > 0) AS rise_count, count(*) FILTER (gain < 0) AS fall_count,
    avg(gain) AS mean_return_pct
FROM scored GROUP BY ALL"""

SESSION_SUMMARY = f"""
WITH sessions AS (
    SELECT stock_symbol, {_MARKET_DATE} AS market_date,
        first(matched_price ORDER BY trade_timestamp, seq) AS open_price,
        max(matched_price) AS high_price, min(matched_price) AS low_price,
        last(matched_price ORDER BY trade_timestamp, seq) AS close_price,
        sum(matched_quantity)::BIGINT AS volume, count(*) AS trade_count,
        sum(matched_price * matched_quantity) / sum(matched_quantity) AS vwap
    FROM ({sql.VALID_TRADES}) GROUP BY 1, 2
)
SELECT s.*, d.close_price::DOUBLE AS previous_close,
    (s.close_price - previous_close) / nullif(previous_close, 0) * 100 AS change_pct
FROM sessions s ASOF LEFT JOIN daily_prices d
    ON s.stock_symbol = d.stock_symbol AND market_date > bar_date"""

LATE_TRADE_AUDIT = f"""
WITH arrivals AS (
    SELECT *, max(trade_timestamp)
        OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM trades WHERE stock_symbol IS NOT NULL AND trade_timestamp IS NOT NULL
), judged AS (
    SELECT *, greatest(epoch_us(newest) - epoch_us(trade_timestamp), 0) / 1e6 AS delay,
        {sql.interval_start("trade_timestamp")} + INTERVAL 70 SECOND <= newest AS at_risk
    FROM arrivals
)
SELECT stock_symbol, count(*) AS trade_count, count(*) FILTER (delay > 0) AS delayed_count,
    count(*) FILTER (at_risk) AS at_risk_count,
    coalesce(sum(matched_quantity) FILTER (at_risk), 0)::BIGINT AS at_risk_volume,
    max(delay) AS max_delay_seconds
FROM judged GROUP BY ALL"""

WASH_TRADE_RINGS = f"""
WITH RECURSIVE purchases AS (
    SELECT DISTINCT stock_symbol, {sql.interval_start("trade_timestamp")} AS start_time,
        buy_user_id AS buyer, sell_user_id AS seller
    FROM trades WHERE buy_user_id <> sell_user_id
), links AS (
    SELECT DISTINCT a.buyer AS user_id, a.seller AS partner
    FROM purchases a JOIN purchases b
        ON a.stock_symbol = b.stock_symbol AND a.start_time = b.start_time
        AND a.buyer = b.seller AND a.seller = b.buyer
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, l.partner FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT user_id, ring_id, ring_size, partner_count
FROM (SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS partner_count FROM links GROUP BY ALL) USING (user_id)"""
