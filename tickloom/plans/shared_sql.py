"""DuckDB SQL fragments shared by the validation queries, independent of the session time zone."""

from tickloom.schemas import (
    COMMAND_FIELDS,
    COMMAND_TOPIC,
    EVENT_FIELDS,
    EVENT_TOPIC,
    TRADE_FIELDS,
    TRADE_TOPIC,
)

ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def to_market_time(timestamp: str) -> str:
    """Return SQL that converts a timestamp to market time (UTC+7)."""
    return f"(make_timestamp(epoch_us({timestamp})) + INTERVAL 7 HOUR)"


def market_date(timestamp: str) -> str:
    """Return SQL for a timestamp's date in market time (UTC+7)."""
    return f"{to_market_time(timestamp)}::DATE"


def in_trading_hours(timestamp: str) -> str:
    """Return a SQL predicate that checks whether a timestamp falls within trading hours."""
    local_time = to_market_time(timestamp)
    return f"isodow({local_time}) <= 5 AND hour({local_time}) >= 9 AND hour({local_time}) < 15"


def interval_start(timestamp: str, minutes: str = "1") -> str:
    """Return SQL that floors a timestamp to a time bucket of the given width in minutes."""
    return f"time_bucket(to_minutes({minutes}), {timestamp}, 'UTC')"


def number(text: str) -> str:
    """Return SQL that parses a numeric string as a finite double, or NULL if invalid."""
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def parse_decimal(text: str) -> str:
    """Return SQL that parses a numeric string as a decimal, or NULL if invalid."""
    return f"CASE WHEN {number(text)} IS NOT NULL THEN TRY_CAST({text} AS DECIMAL(38,18)) END"


def round_to_cents(text: str) -> str:
    """Return SQL that parses a numeric string and rounds it to two decimal places."""
    return f"TRY_CAST(round({parse_decimal(text)}, 2) AS DECIMAL(10,2))"


def format_price_columns(template: str) -> str:
    """Build a select list by substituting each OHLC column name for ``{}`` in the template."""
    names = ("open_price", "high_price", "low_price", "close_price")
    return ", ".join(f"{template.replace('{}', name)} AS {name}" for name in names)


def aggregate_bars(order_by: str) -> str:
    """Return the OHLCV aggregate expressions that roll up several bars into one."""
    return f"""first(open_price ORDER BY {order_by}) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, last(close_price ORDER BY {order_by}) AS close_price,
        sum(volumes)::BIGINT AS volumes"""


def monthly_averages(raw_bars_query: str, divisor: str) -> str:
    """Return SQL that sums numeric strings by month and divides the sums by ``divisor``.

    Results are rounded half to even at two decimal places.
    """
    # Sum in units of 1e-18 so that the division uses integer arithmetic.
    scaled_sum = (
        f"coalesce(sum(replace(({parse_decimal('{}')})::VARCHAR, '.', '')::HUGEINT), 0)"
    )
    half_even = """sign({}) * (abs({}) // cent + (abs({}) % cent * 2 > cent
        OR abs({}) % cent * 2 = cent AND abs({}) // cent % 2 = 1)::INT) / 100"""
    return f"""
    SELECT sector, stock_symbol, month_start, {format_price_columns(half_even)},
        {half_even.replace("{}", "volume")} AS volume, bar_count, observed_close
    FROM (
        SELECT sector, stock_symbol, date_trunc('month', bar_date)::DATE AS month_start,
            {divisor}::HUGEINT * 10000000000000000 AS cent,
            {format_price_columns(scaled_sum)}, {scaled_sum.replace("{}", "volume")} AS volume,
            count(*) AS bar_count, avg({number("close_price")}) AS observed_close
        FROM ({raw_bars_query}) GROUP BY 1, 2, 3)"""


def decode_messages(topic: str, fields: dict[str, str]) -> str:
    """Return SQL that parses a topic's JSON messages into typed columns."""

    def parse_field(name: str, dtype: str) -> str:
        json_type = f"json_type(body, '$.{name}')"
        text = f"(body ->> '$.{name}')"
        return {
            "STRING": f"CASE WHEN {json_type} IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {text} END",
            "DOUBLE": f"CASE WHEN {json_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({text} AS DOUBLE) END",
            "BIGINT": f"CASE WHEN {json_type} LIKE '%BIGINT' THEN TRY_CAST({text} AS BIGINT) END",
            "TIMESTAMP": rf"""TRY_CAST(CASE
                WHEN regexp_full_match({text}, '{ISO_TIME}') THEN {text} || 'Z'
                WHEN regexp_full_match({text}, '{ISO_TIME}(Z|[+-]\d\d:\d\d)') THEN {text}
            END AS TIMESTAMPTZ)""",
        }[dtype]

    columns = ", ".join(
        f"{parse_field(name, dtype)} AS {name}" for name, dtype in fields.items()
    )
    return f"""
        SELECT seq, received_at, body IS NULL AS malformed, {columns}
        FROM (
            SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                THEN payload END AS body
            FROM topic_messages WHERE topic = '{topic}')"""


STREAMED_TRADES = decode_messages(TRADE_TOPIC, TRADE_FIELDS)
STREAMED_EVENTS = decode_messages(EVENT_TOPIC, EVENT_FIELDS)
STREAMED_COMMANDS = decode_messages(COMMAND_TOPIC, COMMAND_FIELDS)

HAS_VOLUME = "stock_symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND matched_quantity IS NOT NULL"
IS_PRICED = f"{HAS_VOLUME} AND isfinite(matched_price)"

VALID_TRADES = f"""
    SELECT * FROM trades
    WHERE {IS_PRICED} AND trade_id IS NOT NULL AND matched_price > 0 AND matched_quantity > 0
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1"""

LATEST_MINUTE_BARS = f"""
    SELECT seq, stock_symbol, bar_time, coalesce(volumes, 0) AS volumes,
        {format_price_columns("CASE WHEN isfinite({}) AND {} <> 0 THEN {} ELSE close_price END")}
    FROM minute_bars
    WHERE stock_symbol IS NOT NULL AND bar_time IS NOT NULL AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_time ORDER BY seq DESC) = 1"""

DAILY_RETURNS = """
    SELECT *, CASE WHEN close_price > 0 AND previous_close > 0
        THEN close_price::DOUBLE / previous_close::DOUBLE - 1 END AS change
    FROM (
        SELECT *,
            lag(close_price) OVER (PARTITION BY stock_symbol ORDER BY bar_date) AS previous_close
        FROM daily_prices)"""


def with_indicators(prices_query: str, order_by: str) -> str:
    """Return SQL that adds all technical indicators and trading signals to a query's rows.

    The input must include ``matched_price`` and ``matched_quantity``.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, matched_price - lag(matched_price) OVER w AS step
        FROM ({prices_query}) WINDOW w AS (PARTITION BY stock_symbol ORDER BY {order_by})
    ), smoothed(stock_symbol, n, ema_10, fast, slow, macd_signal) AS (
        SELECT stock_symbol, n, matched_price, matched_price, matched_price, 0::DOUBLE
        FROM numbered WHERE n = 1
        UNION ALL
        SELECT p.stock_symbol, p.n, ema_10 + (matched_price - ema_10) * 2 / 11,
            fast + (matched_price - fast) * 2 / 13 AS new_fast,
            slow + (matched_price - slow) * 2 / 27 AS new_slow,
            macd_signal + (new_fast - new_slow - macd_signal) * 2 / 10
        FROM smoothed s JOIN numbered p ON p.stock_symbol = s.stock_symbol AND p.n = s.n + 1
    ), measured AS (
        SELECT *, fast - slow AS macd_line, fast - slow - macd_signal AS macd_hist,
            avg(matched_price) OVER (w ROWS 9 PRECEDING) AS sma_10,
            avg(matched_price) OVER (w ROWS 19 PRECEDING) AS sma_20,
            stddev_samp(matched_price) OVER (w ROWS 19 PRECEDING) AS deviation,
            avg(greatest(step, 0)) OVER (w ROWS 14 PRECEDING) AS gain,
            avg(greatest(-step, 0)) OVER (w ROWS 14 PRECEDING) AS loss,
            sum(matched_price * matched_quantity) OVER w
                / nullif(sum(matched_quantity) OVER w, 0) AS vwap
        FROM numbered JOIN smoothed USING (stock_symbol, n)
        WINDOW w AS (PARTITION BY stock_symbol ORDER BY n)
    ), levels AS (
        SELECT *, sma_20 + 2 * deviation AS bb_upper, sma_20 - 2 * deviation AS bb_lower,
            100 - 100 / (1 + gain / CASE loss WHEN 0 THEN 1e-9 ELSE loss END) AS rsi_14
        FROM measured
    ), labelled AS (
        SELECT *,
            CASE WHEN matched_price - sma_10 > 1e-9 THEN 'BUY'
                WHEN sma_10 - matched_price > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS signal_sma,
            CASE WHEN 30 - rsi_14 > 1e-9 THEN 'BUY'
                WHEN rsi_14 - 70 > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS signal_rsi,
            CASE WHEN macd_hist > 1e-9 THEN 'BUY'
                WHEN macd_hist < -1e-9 THEN 'SELL' ELSE 'HOLD' END AS signal_macd,
            CASE WHEN bb_lower - matched_price > 1e-9 THEN 'BUY'
                WHEN matched_price - bb_upper > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS signal_bb
        FROM levels
    )
    SELECT *,
        CASE WHEN 'BUY' IN (signal_sma, signal_rsi, signal_macd, signal_bb) THEN 'BUY'
            WHEN 'SELL' IN (signal_sma, signal_rsi, signal_macd, signal_bb) THEN 'SELL'
            ELSE 'HOLD' END AS signal,
        CASE WHEN 'BUY' IN (signal_sma, signal_rsi, signal_bb) THEN 'BUY'
            WHEN 'SELL' IN (signal_sma, signal_rsi, signal_bb) THEN 'SELL'
            ELSE 'HOLD' END AS signal_without_macd
    FROM labelled"""


INDICATOR_VALUES = "sma_10, ema_10, vwap, rsi_14, macd_line, macd_signal, macd_hist, bb_upper, bb_lower, signal"


def select_price_jumps(trades: str, order_by: str) -> str:
    """Return SQL for trades whose price moved more than 1% from the stock's previous trade."""
    return f"""
    SELECT *, (current_price - prev_price) / prev_price * 100 AS change_pct
    FROM (
        SELECT seq, stock_symbol, trade_id, trade_timestamp,
            lag(matched_price) OVER (PARTITION BY stock_symbol ORDER BY {order_by}) AS prev_price,
            matched_price AS current_price
        FROM {trades} WHERE {IS_PRICED})
    WHERE prev_price <> 0 AND abs(change_pct) > 1"""


def select_high_volume_minutes(trades: str) -> str:
    """Return SQL for one-minute windows in which a stock traded more than 1,000 shares."""
    return f"""
    SELECT stock_symbol, {interval_start("trade_timestamp")} AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        sum(matched_quantity)::BIGINT AS total_volume
    FROM {trades} WHERE {HAS_VOLUME} GROUP BY 1, 2 HAVING total_volume > 1000"""


TRADE_CANDLE_AGGREGATES = """
    first(matched_price ORDER BY trade_timestamp, matched_price) AS open_price,
    max(matched_price) AS high_price, min(matched_price) AS low_price,
    last(matched_price ORDER BY trade_timestamp, matched_price) AS close_price,
    sum(matched_quantity)::BIGINT AS volume"""
