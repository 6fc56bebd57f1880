"""Clean, validate and deduplicate incoming bars, and select the ones to load."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MARKET_ZONE, in_trading_hours, parse_date
from tickloom.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_money,
    parse_truncated,
)
from tickloom.functions.rules import first_failed_check, with_columns_no_pushdown
from tickloom.operators import keyed
from tickloom.operators.stocks import with_sector
from tickloom.schemas import PRICE_COLUMNS, SYMBOL
from tickloom.workspace import checkpoint

# The two vendor feeds.
PRIMARY, FALLBACK = "primary", "fallback"


def has_all_prices() -> Column:
    """Return a predicate that checks that all four OHLC prices are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS))


def clean_vendor_bars(raw_bars: DataFrame, in_cents: bool = False) -> DataFrame:
    """Parse vendor text into typed daily bars, dropping rows without a ticker or a date.

    Invalid prices become null and invalid volumes become 0. Prices are doubles or, if ``in_cents``
    is set, decimals rounded directly from the text. Replayed rows are kept, since deduplicating by
    day removes them later.
    """
    parse_price = parse_money if in_cents else parse_double
    key_columns = {
        SYMBOL: F.upper(F.trim("ticker")),
        "bar_date": parse_date(F.substring(F.trim("bar_time"), 1, 10)),
    }
    return (
        with_columns_no_pushdown(raw_bars, key_columns)
        .filter(f"{SYMBOL} != '' AND bar_date IS NOT NULL")
        .select(
            "seq",
            "feed_name",
            *key_columns,
            *(parse_price(F.trim(name)).alias(name) for name in PRICE_COLUMNS),
            F.zeroifnull(parse_truncated(F.trim("volume"))).alias("volumes"),
        )
    )


def latest_versions(vendor_bars: DataFrame) -> DataFrame:
    """Deduplicate to each feed's latest bar, leaving at most two rows per symbol and date."""
    known_feed_bars = vendor_bars.filter(F.col("feed_name").isin(PRIMARY, FALLBACK))
    return keyed.latest(known_feed_bars, [SYMBOL, "feed_name", "bar_date"], "seq")


def prefer_primary(bars: DataFrame) -> DataFrame:
    """Keep one feed per symbol.

    The fallback is used only for symbols with no primary bars, never to fill individual days.
    """
    is_primary = F.col("feed_name") == PRIMARY
    is_selected_feed = is_primary == F.bool_or(is_primary).over(
        Window.partitionBy(SYMBOL)
    )
    return bars.withColumn("chosen", is_selected_feed).filter("chosen").drop("chosen")


def missing_ranges(
    stocks: DataFrame, stored_bars: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Return each listed stock's missing date range after its last bar, or ``start`` if none."""
    last_dates = stored_bars.groupBy(SYMBOL).agg(
        F.max("bar_date").alias("last_stored_date")
    )
    first_missing = F.date_add(F.coalesce("last_stored_date", F.lit(start)), 1)
    return (
        stocks.select(SYMBOL)
        .join(last_dates, SYMBOL, "left")
        .withColumns({"from_date": first_missing, "to_date": F.lit(as_of)})
        .filter("from_date <= to_date")
        .withColumn("day_count", F.datediff("to_date", "from_date") + 1)
    )


def incremental_bars(
    vendor_bars: DataFrame,
    stocks: DataFrame,
    stored_bars: DataFrame,
    start: date,
    as_of: date,
) -> DataFrame:
    """Return the clean vendor bars that extend each stock's history, ignoring older corrections."""
    ranges = checkpoint(
        missing_ranges(stocks, stored_bars, start, as_of).select(SYMBOL, "from_date")
    )
    # Filter by the earliest missing date before the join, then per stock before deduplicating.
    min_from_date = F.date_from_unix_date(
        F.lit(ranges.agg(F.min(F.unix_date("from_date"))).first()[0])
    )
    new_bars = (
        vendor_bars.filter(F.col("bar_date").between(min_from_date, as_of))
        .join(ranges, SYMBOL)
        .filter("bar_date >= from_date")
        .drop("from_date")
    )
    return with_sector(prefer_primary(latest_versions(new_bars)), stocks)


def backfill_bars(
    vendor_bars: DataFrame, stocks: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Return every listed stock's clean vendor bars from ``start`` through ``as_of``."""
    latest_bars = latest_versions(
        vendor_bars.filter(F.col("bar_date").between(start, as_of))
    )
    return with_sector(prefer_primary(latest_bars), stocks)


def first_complete_bars(
    vendor_bars: DataFrame, stocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid primary bar per symbol and date, and the rejected rows.

    A bar is valid if it has all four prices and a listed symbol.
    """
    primary_bars = vendor_bars.filter(F.col("feed_name") == PRIMARY)
    reject_reason = first_failed_check(
        incomplete=has_all_prices(), unlisted=F.col("listed")
    )
    validated = keyed.flag_key_exists(
        primary_bars, stocks, SYMBOL, "listed"
    ).withColumn("reject_reason", reject_reason)
    accepted, rejected = keyed.split_rejects(checkpoint(validated.drop("listed")))
    return keyed.earliest(accepted, [SYMBOL, "bar_date"], "seq"), rejected


def vendor_revisions(
    vendor_bars: DataFrame, daily: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return stored bars whose close or volume differs from the primary vendor's latest version.

    A vendor volume of 0 represents an unparseable value and is not treated as a correction.
    """
    primary_bars = vendor_bars.filter(F.col("feed_name") == PRIMARY).selectExpr(
        SYMBOL,
        "bar_date",
        "seq",
        "close_price AS vendor_close",
        "volumes AS vendor_volume",
    )
    return (
        keyed.latest(primary_bars, [SYMBOL, "bar_date"], "seq")
        .join(daily, [SYMBOL, "bar_date"])
        .selectExpr(
            SYMBOL,
            "bar_date",
            "seq",
            "close_price AS stored_close",
            "vendor_close",
            "volumes AS stored_volume",
            "vendor_volume",
            f"abs(vendor_close - close_price) > {tolerance}D IS TRUE AS close_differs",
            "vendor_volume NOT IN (0, volumes) AS volume_differs",
        )
        .filter("close_differs OR volume_differs")
    )


def clean_minute_bars(
    feed: DataFrame, stocks: DataFrame, zone: str = MARKET_ZONE
) -> DataFrame:
    """Return the latest bar per listed stock and minute within trading hours, with its sector."""
    cleaned = (
        feed.filter(in_trading_hours("bar_time", zone))
        .withColumn(SYMBOL, F.upper(SYMBOL))
        .withColumns({name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS})
        .fillna(0, ["volumes"])
    )
    return with_sector(keyed.latest(cleaned, [SYMBOL, "bar_time"], "seq"), stocks)


def parse_bar_lines(
    lines: DataFrame, stocks: DataFrame, symbol_width: int | None = None
) -> DataFrame:
    """Parse file lines into bars: prices to the cent, integer ``volumes`` and a ``reject_reason``.

    ``symbol_width`` truncates symbols to fit a table with a fixed-width symbol column.
    """
    parsed_columns = {name: parse_money(F.col(name)) for name in PRICE_COLUMNS}
    parsed_columns["volumes"] = parse_truncated(F.col("volume"))
    if symbol_width:
        parsed_columns[SYMBOL] = F.substring(SYMBOL, 1, symbol_width)
    reject_reason = first_failed_check(
        price=has_all_prices(), volume=F.isnotnull("volumes"), unlisted=F.col("listed")
    )
    return (
        keyed.flag_key_exists(
            lines.withColumns(parsed_columns), stocks, SYMBOL, "listed"
        )
        .withColumn("reject_reason", F.coalesce("reject_reason", reject_reason))
        .drop("listed", "volume")
    )
