"""DuckDB SQL for the queries that load bars."""

from tickloom.plans import shared_sql as sql

_PRICES = "open_price, high_price, low_price, close_price"
_PRICES_NOT_NULL = "open_price + high_price + low_price + close_price IS NOT NULL"


def _normalize_vendor_bars(price_template: str) -> str:
    return rf"""
    SELECT DISTINCT seq, feed_name, upper(trim(ticker, ' ')) AS ticker,
        TRY_CAST(regexp_extract(bar_time, '^ *(\d{{4}}-\d\d-\d\d)', 1) AS DATE) AS bar_date,
        {sql.format_price_columns(price_template)},
        coalesce(TRY_CAST(trunc({sql.parse_decimal("trim(volume, ' ')")}) AS BIGINT), 0) AS volume
    FROM vendor_bars WHERE trim(ticker, ' ') <> '' AND bar_date IS NOT NULL"""


VENDOR_BARS_NORMALIZE = _normalize_vendor_bars(sql.number("trim({}, ' ')"))

VENDOR_REVISIONS = f"""
WITH newest AS (
    FROM ({VENDOR_BARS_NORMALIZE}) WHERE feed_name = 'primary'
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, bar_date)
)
SELECT stock_symbol, d.bar_date, seq, d.close_price AS stored_close, v.close_price AS vendor_close,
    volumes AS stored_volume, volume AS vendor_volume,
    coalesce(abs(vendor_close - stored_close::DOUBLE) > 0.001, false) AS close_differs,
    volume <> 0 AND volume <> volumes AS volume_differs
FROM newest v JOIN daily_prices d ON ticker = stock_symbol AND v.bar_date = d.bar_date
WHERE close_differs OR volume_differs"""

MISSING_BAR_RANGES = """
SELECT stock_symbol, max(bar_date) AS last_stored_date,
    coalesce(last_stored_date, DATE '2025-10-10') + 1 AS from_date, DATE '2025-11-28' AS to_date,
    (to_date - from_date + 1)::INT AS day_count
FROM stocks LEFT JOIN daily_prices USING (stock_symbol) GROUP BY 1 HAVING day_count > 0"""


def _select_preferred_feed_bars(date_ranges_sql: str) -> str:
    return f"""
    SELECT stock_symbol, bar_date, major AS sector, {_PRICES}, volume
    FROM ({VENDOR_BARS_NORMALIZE})
    JOIN ({date_ranges_sql}) ON ticker = stock_symbol AND bar_date BETWEEN from_date AND to_date
    JOIN stocks USING (stock_symbol)
    WHERE feed_name IN ('primary', 'fallback')
    QUALIFY feed_name = max(feed_name) OVER (PARTITION BY ticker)
        AND seq = max(seq) OVER (PARTITION BY ticker, feed_name, bar_date)"""


PREFERRED_VENDOR_BARS = _select_preferred_feed_bars(
    "SELECT stock_symbol, DATE '-infinity' AS from_date, DATE 'infinity' AS to_date FROM stocks"
)

DAILY_BARS_INCREMENTAL_LOAD = _select_preferred_feed_bars(MISSING_BAR_RANGES)

_BACKFILL_RANGES = """
    SELECT stock_symbol, DATE '2025-10-10' AS from_date, DATE '2025-11-28' AS to_date FROM stocks
    WHERE EXISTS (FROM stocks ANTI JOIN daily_prices USING (stock_symbol))"""

DAILY_BARS_BACKFILL = f"""
FROM (
    SELECT *, true AS loaded FROM ({_select_preferred_feed_bars(_BACKFILL_RANGES)})
    UNION ALL
    SELECT stock_symbol, bar_date, major, {sql.format_price_columns("{}::DOUBLE")}, volumes, false
    FROM daily_prices LEFT JOIN stocks USING (stock_symbol))
QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_date ORDER BY loaded DESC) = 1"""

DAILY_BARS_INSERT_NEW = f"""
SELECT * EXCLUDE (seq) FROM (
    SELECT stock_symbol, bar_date, {_PRICES}, volumes, false AS inserted, 0 AS seq FROM daily_prices
    UNION ALL
    SELECT ticker, bar_date, {_PRICES}, volume, true, seq
    FROM ({_normalize_vendor_bars(sql.round_to_cents("trim({}, ' ')"))})
    WHERE feed_name = 'primary' AND {_PRICES_NOT_NULL} AND ticker IN (SELECT stock_symbol FROM stocks))
QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_date ORDER BY inserted, seq) = 1"""

END_OF_DAY_REFRESH = f"""
SELECT stock_symbol, date_trunc('month', bar_date)::DATE AS month_start, max(bar_date) AS bar_date,
    {sql.aggregate_bars("bar_date")}, count(*) AS bar_count, count(*) FILTER (is_new) AS new_bars
FROM (
    SELECT stock_symbol, bar_date, {sql.format_price_columns("{}::DOUBLE")}, volumes, false AS is_new
    FROM daily_prices
    UNION ALL
    SELECT * EXCLUDE (sector), true FROM ({DAILY_BARS_INCREMENTAL_LOAD}) WHERE {_PRICES_NOT_NULL})
GROUP BY 1, 2"""

INTRADAY_BARS_INGEST = f"""
SELECT s.stock_symbol, bar_time, major AS sector,
    {sql.format_price_columns("CASE WHEN isfinite({}) THEN {} END")}, coalesce(volumes, 0) AS volumes
FROM minute_bars m JOIN stocks s ON upper(m.stock_symbol) = s.stock_symbol
WHERE {sql.in_trading_hours("bar_time")}
QUALIFY row_number() OVER (PARTITION BY s.stock_symbol, bar_time ORDER BY seq DESC) = 1"""

_FILE_LINES = r"""
    WITH files AS (
        SELECT *, string_split(file_path, '/') AS path,
            string_split_regex(file_text, '\r?\n') AS lines
        FROM bar_files WHERE regexp_full_match(file_path, '(daily|minute)/[^/]+/[^/]+\.csv')
    ), lines AS (
        SELECT file_path, modified_at, path, generate_subscripts(lines, 1) AS line_no,
            string_split(unnest(lines), ',') AS field
        FROM files WHERE path[2] <> 'all'
    )
    SELECT file_path, modified_at, line_no, path[1] AS grain, path[2] AS sector,
        upper(coalesce(nullif(field[1], ''), split_part(path[3][:-5], '_', 1))) AS stock_symbol,
        TRY_CAST(field[2] AS TIMESTAMP)::DATE AS bar_date,
        CASE WHEN grain = 'minute' THEN TRY_CAST(field[2] || '+07' AS TIMESTAMPTZ) END AS bar_time,
        field[3] AS open_price, field[4] AS high_price, field[5] AS low_price,
        field[6] AS close_price, field[7] AS volume
    FROM lines
    WHERE line_no > 1 AND len(field) = 7 AND bar_date IS NOT NULL AND CASE grain
        WHEN 'daily' THEN regexp_full_match(field[2], '\d{4}-\d\d-\d\d')
        ELSE regexp_full_match(field[2], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') END"""

BAR_FILES_SCAN = f"""
SELECT file_path, grain, sector, stock_symbol, bar_date, bar_time,
    {sql.format_price_columns(sql.number("{}"))}, {sql.number("volume")} AS volume
FROM ({_FILE_LINES})"""

MINUTE_CSV_LOAD = f"""
SELECT stock_symbol, bar_time, {_PRICES}, volumes
FROM (
    SELECT stock_symbol, bar_time, modified_at, file_path, line_no,
        {sql.format_price_columns(sql.round_to_cents("{}"))},
        TRY_CAST(trunc({sql.parse_decimal("volume")}) AS BIGINT) AS volumes
    FROM ({_FILE_LINES}) SEMI JOIN stocks USING (stock_symbol) WHERE grain = 'minute')
WHERE {_PRICES_NOT_NULL} AND volumes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_time
    ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1"""

MONTHLY_AVERAGE_ROLLUP = sql.monthly_averages(
    f"FROM ({_FILE_LINES}) WHERE grain = 'daily'", "day(last_day(month_start))"
)

MINUTE_BAR_HISTORY = f"""
WITH live AS (SELECT * EXCLUDE (sector) FROM ({INTRADAY_BARS_INGEST})), filed AS ({MINUTE_CSV_LOAD})
SELECT stock_symbol, bar_time,
    row_number() OVER (PARTITION BY stock_symbol ORDER BY bar_time) AS position,
    {sql.format_price_columns("{}::DOUBLE")}, volumes
FROM (FROM live UNION ALL BY NAME FROM filed ANTI JOIN live USING (stock_symbol, bar_time))"""
