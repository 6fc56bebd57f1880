"""DuckDB reference SQL for the queries on stored bars and listed stocks."""

from tickloom.plans import shared_sql as sql

# Year and week number, with weeks starting on Sunday.
_WEEK = "strftime(bar_date, '%Y-%U')"

WEEKLY_BARS = f"""
SELECT stock_symbol, max(bar_date) AS bar_date, {sql.aggregate_bars("bar_date")}, count(*) AS bar_count
FROM daily_prices GROUP BY stock_symbol, {_WEEK}"""

MONTHLY_BARS = f"""
SELECT stock_symbol, date_trunc('month', bar_date)::DATE AS month_start,
    max(bar_date) AS bar_date, {sql.aggregate_bars("bar_date")}, count(*) AS bar_count
FROM daily_prices GROUP BY 1, 2"""

_STRING_BARS = f"""
    SELECT major AS sector, stock_symbol, bar_date, {sql.format_price_columns("{}::VARCHAR")},
        volumes::VARCHAR AS volume
    FROM daily_prices LEFT JOIN stocks USING (stock_symbol)"""

MONTHLY_MEAN_BARS = sql.monthly_averages(_STRING_BARS, "count(*)")

DAILY_BARS_FROM_MINUTES = f"""
SELECT stock_symbol, {sql.market_date("bar_time")} AS bar_date, {sql.aggregate_bars("bar_time")},
    count(*) AS bar_count
FROM ({sql.LATEST_MINUTE_BARS}) GROUP BY 1, 2"""

INTRADAY_RESAMPLE = f"""
SELECT stock_symbol, interval_minutes,
    {sql.interval_start("bar_time", "interval_minutes")} AS start_time,
    {sql.aggregate_bars("bar_time")}, count(*) AS bar_count
FROM (SELECT *, unnest([5, 30, 60]) AS interval_minutes FROM ({sql.LATEST_MINUTE_BARS}))
WHERE {sql.in_trading_hours("bar_time")} GROUP BY 1, 2, 3"""

LIVE_CHART_SERIES = f"""
WITH days AS (
    SELECT stock_symbol, bar_date, {sql.format_price_columns("{}::DOUBLE")}, volumes, false AS live
    FROM daily_prices
    UNION ALL
    SELECT * EXCLUDE (bar_count), true FROM ({DAILY_BARS_FROM_MINUTES})
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY stock_symbol)
)
SELECT stock_symbol, period, max(bar_date) AS bar_date, bool_or(live) AS has_live,
    {sql.aggregate_bars("bar_date, live")}
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM days)
GROUP BY stock_symbol, period, CASE period WHEN 'day' THEN concat(bar_date, live)
    WHEN 'week' THEN {_WEEK} ELSE strftime(bar_date, '%Y-%m') END"""

BAR_HISTORY = """
SELECT stock_symbol, bar_date,
    (row_number() OVER (PARTITION BY stock_symbol ORDER BY bar_date))::INT AS position,
    open_price, high_price, low_price, close_price, volumes,
    bar_date >= '2025-08-28' AS in_last_quarter
FROM daily_prices SEMI JOIN stocks USING (stock_symbol)
WHERE bar_date BETWEEN '2025-05-28' AND '2025-11-28'"""

_QUOTES = f"""
WITH offers AS (
    SELECT stock_symbol, bar_date AS price_date, false AS is_live, NULL AS bar_time,
        close_price::DOUBLE AS last_price
    FROM daily_prices
    UNION ALL
    SELECT stock_symbol, {sql.market_date("bar_time")}, true, bar_time, close_price
    FROM ({sql.LATEST_MINUTE_BARS})
), newest AS (
    FROM offers QUALIFY row_number()
        OVER (PARTITION BY stock_symbol ORDER BY price_date DESC, is_live DESC, bar_time DESC) = 1
)
SELECT s.stock_symbol, stock_name, major, market_name, last_price, price_date, is_live,
    (SELECT arg_max(close_price, bar_date)::DOUBLE FROM daily_prices d
        WHERE d.stock_symbol = s.stock_symbol AND bar_date < price_date) AS previous_close
FROM stocks s LEFT JOIN newest USING (stock_symbol)"""

LAST_PRICES = f"""
SELECT *, (last_price - previous_close) / nullif(previous_close, 0) * 100 AS change_pct
FROM ({_QUOTES})"""

STOCK_LIST = "SELECT stock_symbol, stock_name FROM stocks ORDER BY stock_name, stock_id"

STOCK_SEARCH = """
SELECT search_text, stock_symbol, stock_name,
    row_number() OVER (PARTITION BY search_text ORDER BY stock_name, stock_id) AS position,
    "position" <= 10 AS suggested
FROM (SELECT *, unnest(['', 'mar', 'x7', 'ĐÔ', '& s']) AS search_text FROM stocks)
WHERE contains(lower(stock_symbol), lower(search_text))
    OR contains(lower(stock_name), lower(search_text))"""

SECTOR_DAILY_PERFORMANCE = f"""
SELECT major AS sector, bar_date, count(*) AS stock_count,
    count(*) FILTER (change > 0) AS advancers, count(*) FILTER (change < 0) AS decliners,
    avg(change) AS mean_return, sum(volumes)::BIGINT AS volumes,
    sum(close_price::DECIMAL(38,2) * volumes) AS turnover
FROM ({sql.DAILY_RETURNS}) JOIN stocks USING (stock_symbol) GROUP BY 1, 2"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT *, ((close_price - previous_close) * 100)::HUGEINT * 10000000
        // (previous_close * 100)::HUGEINT AS fifth_places
    FROM ({sql.DAILY_RETURNS}) WHERE change IS NOT NULL
), rounded AS (
    SELECT *, round(fifth_places::DECIMAL(25,0) * 0.00001, 4)::DECIMAL(18,4) AS change_pct
    FROM moves
)
SELECT bar_date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS direction,
    (row_number() OVER (PARTITION BY bar_date, direction
        ORDER BY abs(change_pct) DESC, stock_symbol))::INT AS position,
    stock_symbol, previous_close, close_price, change_pct
FROM rounded WHERE change_pct <> 0 QUALIFY "position" <= 10"""

STOCK_RISK_PROFILE = f"""
WITH days AS (
    SELECT *, avg(change) OVER (PARTITION BY major, bar_date) AS sector_change,
        max(close_price) OVER (PARTITION BY stock_symbol ORDER BY bar_date) AS peak
    FROM ({sql.DAILY_RETURNS}) JOIN stocks USING (stock_symbol)
)
SELECT stock_symbol, major AS sector, count(change) AS return_count,
    stddev_samp(change) AS volatility,
    max(1 - close_price::DOUBLE / peak::DOUBLE) FILTER (close_price > 0) AS max_drawdown,
    CASE WHEN var_samp(sector_change) FILTER (change IS NOT NULL) >= 1e-18
        THEN regr_slope(change, sector_change) END AS sector_beta
FROM days GROUP BY 1, 2 HAVING return_count >= 60"""

_DAILY_INDICATORS = sql.with_indicators(
    "SELECT *, close_price::DOUBLE AS matched_price, volumes AS matched_quantity FROM daily_prices",
    "bar_date",
)

DAILY_INDICATOR_SCREEN = f"""
WITH runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY stock_symbol, signal ORDER BY n) AS run
    FROM ({_DAILY_INDICATORS})
)
SELECT stock_symbol, bar_date, close_price, {sql.INDICATOR_VALUES},
    min(bar_date) OVER (PARTITION BY stock_symbol, signal, run) AS signal_since
FROM runs QUALIFY n = max(n) OVER (PARTITION BY stock_symbol)"""

CORRELATED_PAIRS = f"""
WITH days AS (
    SELECT stock_symbol, major, bar_date, change
    FROM ({sql.DAILY_RETURNS}) JOIN stocks USING (stock_symbol) WHERE change IS NOT NULL
)
SELECT a.stock_symbol AS symbol_a, b.stock_symbol AS symbol_b, a.major AS sector,
    count(*) AS shared_days, corr(a.change, b.change) AS correlation
FROM days a JOIN days b
    ON a.major = b.major AND a.bar_date = b.bar_date AND a.stock_symbol < b.stock_symbol
GROUP BY 1, 2, 3 HAVING shared_days >= 60 AND correlation >= 0.6 AND isfinite(correlation)"""

BAR_QUALITY_REPORT = f"""
FROM (
    SELECT stock_symbol, bar_date, unnest([
        CASE WHEN high_price < open_price OR high_price < close_price OR high_price < low_price
            THEN 'high' END,
        CASE WHEN low_price > open_price OR low_price > close_price THEN 'low' END,
        CASE WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'price' END,
        CASE WHEN volumes <= 0 THEN 'volume' END,
        CASE WHEN previous_close > 0 AND abs(close_price - previous_close) > 0.3 * previous_close
            THEN 'jump' END]) AS rule,
        close_price, previous_close
    FROM ({sql.DAILY_RETURNS}))
WHERE rule IS NOT NULL"""

BAR_GAPS = """
WITH spans AS (
    SELECT stock_symbol, bar_date AS after_day,
        lead(bar_date) OVER (PARTITION BY stock_symbol ORDER BY bar_date) AS before_day
    FROM daily_prices
)
SELECT stock_symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days
FROM spans JOIN (SELECT DISTINCT bar_date FROM daily_prices)
    ON bar_date > after_day AND bar_date < before_day
GROUP BY stock_symbol, after_day"""

ORPHAN_REFERENCES = """
SELECT relation, missing_key, count(*) AS row_count
FROM (
    SELECT 'order_user' AS relation, user_id::VARCHAR AS missing_key
    FROM stock_orders ANTI JOIN accounts USING (user_id)
    UNION ALL
    SELECT 'event_order', order_id FROM order_events ANTI JOIN stock_orders USING (order_id)
    UNION ALL
    SELECT 'order_stock', stock_symbol FROM stock_orders ANTI JOIN stocks USING (stock_symbol)
    UNION ALL
    SELECT 'daily_stock', stock_symbol FROM daily_prices ANTI JOIN stocks USING (stock_symbol)
    UNION ALL
    SELECT 'minute_stock', stock_symbol FROM minute_bars ANTI JOIN stocks USING (stock_symbol)
    UNION ALL
    SELECT 'trade_stock', stock_symbol FROM trades ANTI JOIN stocks USING (stock_symbol))
WHERE missing_key IS NOT NULL GROUP BY ALL"""
