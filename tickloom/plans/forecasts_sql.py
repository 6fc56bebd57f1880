"""DuckDB SQL for model inputs and the fixed model. Trained models are checked by error metrics."""

from tickloom.plans import shared_sql as sql


def weighted_mean(closes_expr: str) -> str:
    """Build a SQL expression for the mean of a list of 60 closes, weighted 1 to 60."""
    return f"list_dot_product({closes_expr}, range(1, 61)::DOUBLE[]) / 1830"


_DATED_CLOSES = """
    SELECT stock_symbol, 'day' AS grain, bar_date, close_price::DOUBLE AS price FROM daily_prices
    UNION ALL
    SELECT stock_symbol, 'month', date_trunc('month', bar_date)::DATE,
        arg_max(close_price, bar_date)::DOUBLE
    FROM daily_prices GROUP BY 1, 2, 3"""

# Collect closes into one time-ordered list per stock and grain.
CLOSE_SERIES = f"""
SELECT stock_symbol, grain, list(price ORDER BY bar_date) AS series
FROM ({_DATED_CLOSES}) GROUP BY 1, 2
UNION ALL
SELECT stock_symbol, 'minute', list(close_price ORDER BY bar_time)
FROM ({sql.LATEST_MINUTE_BARS}) GROUP BY 1"""

LAST_CLOSES = f"""
SELECT stock_symbol, grain, len(series) AS close_count, close_count >= 60 AS enough,
    CASE WHEN enough THEN series[-60:] END AS closes
FROM ({CLOSE_SERIES})"""

SCALED_LOOKBACK_WINDOWS = """
WITH scaled AS (
    SELECT stock_symbol, bar_date, close_price::DOUBLE AS price,
        min(price) OVER (PARTITION BY stock_symbol) AS scale_min,
        max(price) OVER (PARTITION BY stock_symbol) AS scale_max,
        coalesce((price - scale_min) / nullif(scale_max - scale_min, 0), 0) AS share
    FROM daily_prices
)
SELECT stock_symbol, bar_date AS target_date, scale_min, scale_max,
    list(share) OVER (PARTITION BY stock_symbol ORDER BY bar_date
        ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS scaled_closes,
    share AS scaled_target, price AS target_close
FROM scaled QUALIFY len(scaled_closes) = 60"""

FORECAST_TIMELINE = f"""
WITH RECURSIVE actual AS (
    SELECT stock_symbol, grain, (1 - row_number() OVER (w ORDER BY bar_date DESC))::INT AS step,
        'actual' AS kind, bar_date AS point_date, price AS close_price
    FROM ({_DATED_CLOSES})
    WINDOW w AS (PARTITION BY stock_symbol, grain) QUALIFY step > -60 AND count(*) OVER w >= 60
), ahead(stock_symbol, grain, step, last_date, closes) AS (
    SELECT stock_symbol, grain, 0, max(point_date), list(close_price ORDER BY step)
    FROM actual GROUP BY 1, 2
    UNION ALL
    SELECT stock_symbol, grain, step + 1, last_date,
        list_append(closes[2:], {weighted_mean("closes")})
    FROM ahead WHERE step < CASE grain WHEN 'day' THEN 15 ELSE 12 END
)
FROM actual
UNION ALL
SELECT stock_symbol, grain, step, 'forecast',
    (last_date + CASE grain WHEN 'day' THEN to_days(step) ELSE to_months(step) END)::DATE,
    closes[60]
FROM ahead WHERE step > 0"""
