"""Ingest, publish and serve minute bars."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import MARKET_ZONE
from tickloom.operators import keyed
from tickloom.operators.bars import filter_by_symbols
from tickloom.operators.ingest import clean_minute_bars
from tickloom.operators.series import Series
from tickloom.schemas import DOUBLE_PRICES, MONEY_PRICES, PRICE_COLUMNS, SYMBOL
from tickloom.sources.messages import encode_minute_bars
from tickloom.sources.store import KeyedTable, Table, day_partition
from tickloom.sources.topics import Topic
from tickloom.workspace import checkpoint

MINUTE_KEYS = [SYMBOL, "bar_time"]


def minute_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the minute bar table, partitioned by day and sector and sorted by symbol and time.

    ``seq`` is the sequence number of the source feed row.
    """
    schema = (
        f"{SYMBOL} STRING, bar_time TIMESTAMP, sector STRING, {DOUBLE_PRICES}, volumes BIGINT, "
        "seq BIGINT"
    )
    layout = {
        "period": day_partition("bar_time"),
        "partition_by": ["sector"],
        "sort_by": MINUTE_KEYS,
    }
    return KeyedTable(spark, path, schema, MINUTE_KEYS, **layout)


def minute_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of minute bars loaded from files, with prices in cents."""
    schema = f"{SYMBOL} STRING, bar_time TIMESTAMP, {MONEY_PRICES}, volumes BIGINT"
    layout = {"period": day_partition("bar_time"), "sort_by": MINUTE_KEYS}
    return KeyedTable(spark, path, schema, MINUTE_KEYS, **layout)


def ingest_minutes(
    feed: DataFrame,
    stocks: DataFrame,
    store_path: str,
    topic: Topic,
    zone: str = MARKET_ZONE,
) -> None:
    """Publish and upsert the bars of listed stocks within trading hours.

    A bar replaces a stored one only if its ``seq`` is higher, so runs can safely overlap, repeat
    or execute out of order.
    """
    store = minute_store(feed.sparkSession, store_path)
    bars = checkpoint(clean_minute_bars(feed, stocks, zone))
    if store.exists():
        versions = store.lookup(bars).selectExpr(*MINUTE_KEYS, "seq AS stored_seq")
        is_newer = "stored_seq IS NULL OR stored_seq < seq"
        bars = checkpoint(bars.join(versions, MINUTE_KEYS, "left").filter(is_newer))
    store.upsert(
        bars, after=[lambda: topic.publish_new(encode_minute_bars(bars, zone))]
    )


def publish_minutes(feed: DataFrame, topic: Topic, zone: str = MARKET_ZONE) -> None:
    """Deduplicate and publish feed rows that have a symbol and a timestamp, including revisions."""
    bars = feed.dropna(subset=MINUTE_KEYS).distinct()
    topic.publish_new(encode_minute_bars(bars, zone))


def minute_history(
    spark: SparkSession,
    store_path: str,
    price_table_path: str,
    symbols: DataFrame | Sequence[str],
    since: datetime | None = None,
    until: datetime | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Return each symbol's bars from ``since`` to ``until`` inclusive, numbered oldest first.

    Live feed bars take precedence over file bars for the same minute. The time bounds, and symbols
    given as a list, are pushed down to the scans. Symbols without bars are written to
    ``report_path``, if given.
    """

    def read_filtered_bars(table: KeyedTable) -> DataFrame:
        bars = filter_by_symbols(table.read(), symbols)
        bars = bars if since is None else bars.filter(F.col("bar_time") >= since)
        bars = bars if until is None else bars.filter(F.col("bar_time") <= until)
        return bars.select(
            *MINUTE_KEYS, *(F.col(c).cast("double") for c in PRICE_COLUMNS), "volumes"
        )

    file_table = minute_price_table(spark, price_table_path)
    live_table = minute_store(spark, store_path)
    bars = keyed.upsert(
        read_filtered_bars(file_table), read_filtered_bars(live_table), MINUTE_KEYS
    )
    if report_path is not None:
        bars = checkpoint(bars)
        if not isinstance(symbols, DataFrame):
            symbols = spark.createDataFrame(
                [(symbol,) for symbol in symbols], f"{SYMBOL} STRING"
            )
        missing_symbols = symbols.select(SYMBOL).subtract(
            bars.select(SYMBOL).distinct()
        )
        Table.like(missing_symbols, report_path).replace(missing_symbols)
    numbered = Series.of(bars, [SYMBOL], ["bar_time"]).numbered("position").rows
    return numbered.select(*MINUTE_KEYS, "position", *PRICE_COLUMNS, "volumes")
