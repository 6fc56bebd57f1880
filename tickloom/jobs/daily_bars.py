"""Ingest daily bars from the vendor feeds and keep the monthly bars in sync.

Bars are published before they are stored. If a run fails between the two steps, the next run
detects the same missing bars and the topic deduplicates those already published.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import month_start
from tickloom.jobs.quarantine import set_aside
from tickloom.operators import ingest, keyed
from tickloom.operators.bars import monthly_bars
from tickloom.operators.stocks import with_sector
from tickloom.schemas import DOUBLE_PRICES, SYMBOL, TABLE_SCHEMAS
from tickloom.sources.messages import encode_daily_bars
from tickloom.sources.store import KeyedTable, Table, Written
from tickloom.sources.topics import Topic
from tickloom.workspace import checkpoint, run_in_parallel

DAY_KEYS = (SYMBOL, "bar_date")
MONTH_KEYS = (SYMBOL, "month_start")
_REFRESH_LABEL_PREFIX = "daily-"


def daily_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily bar table, partitioned by year and sector and sorted by symbol and date.

    ``seq`` is the sequence number of the source vendor row, or null for imported bars.
    """
    schema = (
        f"{SYMBOL} STRING, bar_date DATE, sector STRING, {DOUBLE_PRICES}, volumes BIGINT, "
        "seq BIGINT"
    )
    layout = {
        "period": "trunc(bar_date, 'year')",
        "partition_by": ["sector"],
        "sort_by": DAY_KEYS,
    }
    return KeyedTable(spark, path, schema, DAY_KEYS, **layout)


def price_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily bars with prices in cents. ``inserted`` flags gap-filled rows."""
    return Table(
        spark,
        path,
        f"{TABLE_SCHEMAS['daily_prices']}, inserted BOOLEAN",
        sort_by=DAY_KEYS,
    )


def monthly_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the monthly bar table. ``new_bars`` counts the daily bars that came from a feed."""
    schema = (
        f"{SYMBOL} STRING, month_start DATE, bar_date DATE, {DOUBLE_PRICES}, volumes BIGINT, "
        "bar_count BIGINT, new_bars BIGINT"
    )
    return KeyedTable(spark, path, schema, MONTH_KEYS, sort_by=MONTH_KEYS)


def import_history(daily: DataFrame, stocks: DataFrame, store_path: str) -> None:
    """Initialize the daily store from historical bars if it does not exist yet."""
    store = daily_store(daily.sparkSession, store_path)
    if not store.exists():
        store.replace(
            with_sector(daily, stocks, keep_unlisted=True).withColumn(
                "seq", F.lit(None)
            )
        )


def backfill(
    vendor: DataFrame,
    stocks: DataFrame,
    store_path: str,
    topic: Topic,
    start: date,
    as_of: date,
) -> DataFrame:
    """Reload all stocks from ``start`` to ``as_of`` if any listed stock has no bars.

    Returns the full daily store.
    """
    store = daily_store(vendor.sparkSession, store_path)
    if not keyed.anti_join(
        stocks, store.read().select(SYMBOL).distinct(), [SYMBOL]
    ).isEmpty():
        bars = ingest.backfill_bars(
            ingest.clean_vendor_bars(vendor), stocks, start, as_of
        )
        _upsert_and_publish(bars, store, topic)
    return store.read()


def load_missing_days(
    vendor: DataFrame,
    stocks: DataFrame,
    store_path: str,
    topic: Topic,
    start: date,
    as_of: date,
) -> DataFrame:
    """Incrementally load bars after each stock's latest stored date. Returns the written rows."""
    store = daily_store(vendor.sparkSession, store_path)
    cleaned = ingest.clean_vendor_bars(vendor)
    bars = ingest.incremental_bars(cleaned, stocks, store.read(), start, as_of)
    return _upsert_and_publish(bars, store, topic).read()


def _upsert_and_publish(bars: DataFrame, store: KeyedTable, topic: Topic) -> Written:
    bars = checkpoint(bars)
    return store.upsert(
        bars, after=[lambda: topic.publish_new(encode_daily_bars(bars))]
    )


def fill_gaps(
    vendor: DataFrame, stocks: DataFrame, table_path: str, quarantine: str
) -> DataFrame:
    """Insert the primary vendor's bars for missing days only. Returns the full table."""
    spark = vendor.sparkSession
    table = price_table(spark, table_path)
    cleaned = ingest.clean_vendor_bars(vendor, in_cents=True)
    bars, rejected = ingest.first_complete_bars(cleaned, stocks)
    run_in_parallel(
        spark,
        lambda: set_aside(rejected, quarantine),
        lambda: table.append_new(bars.withColumn("inserted", F.lit(True)), DAY_KEYS),
    )
    return table.read()


def run_end_of_day(
    vendor: DataFrame,
    stocks: DataFrame,
    daily_path: str,
    monthly_path: str,
    quarantine: str,
    start: date,
    as_of: date,
    topic: Topic | None = None,
) -> DataFrame:
    """Load the missing daily bars that have all prices and refresh the affected months.

    If ``topic`` is given, the new bars are also published. Returns all monthly bars.
    """
    spark = vendor.sparkSession
    store = daily_store(spark, daily_path)
    cleaned = ingest.clean_vendor_bars(vendor)
    bars = checkpoint(
        ingest.incremental_bars(cleaned, stocks, store.read(), start, as_of)
    )
    is_complete = ingest.has_all_prices()
    prerequisites = [lambda: set_aside(bars.filter(~is_complete), quarantine)]
    if topic is not None:
        prerequisites.append(
            lambda: topic.publish_new(encode_daily_bars(bars.filter(is_complete)))
        )
    store.upsert(bars.filter(is_complete), after=prerequisites)
    return refresh_months(spark, daily_path, monthly_path)


def refresh_months(
    spark: SparkSession, daily_path: str, monthly_path: str
) -> DataFrame:
    """Recompute the months whose daily bars have changed since the last refresh.

    Each refresh is labelled with the last daily commit it processed, so it also recovers from a
    run that failed between the two table writes. Returns all monthly bars.
    """
    daily = daily_store(spark, daily_path)
    monthly = monthly_store(spark, monthly_path)
    labels = (
        commit.label
        for commit in monthly.commits()
        if commit.label.startswith(_REFRESH_LABEL_PREFIX)
    )
    watermark = max(
        (int(label.removeprefix(_REFRESH_LABEL_PREFIX)) for label in labels), default=0
    )
    if new_commits := [
        commit for commit in daily.commits() if commit.number > watermark
    ]:
        bars = daily.read()
        if watermark:
            # Expand the affected months into dates so the scan can skip the rest of the history.
            days = F.expr("explode(sequence(month, last_day(month))) AS bar_date")
            changed = daily.read_commits(new_commits).withColumn(
                "month", month_start("bar_date")
            )
            bars = daily.lookup(
                changed.select(SYMBOL, "month").distinct().select(SYMBOL, days)
            )
        candles = monthly_bars(bars, F.count("seq").alias("new_bars"))
        monthly.upsert(candles, f"{_REFRESH_LABEL_PREFIX}{new_commits[-1].number}")
    return monthly.read()
