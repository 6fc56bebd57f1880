"""Queries that load bars from the vendor feeds, the minute feed and CSV files."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import csv_loads, daily_bars, minute_bars
from tickloom.operators import ingest
from tickloom.operators.stocks import with_sector
from tickloom.plans.dates import AS_OF, FEED_START
from tickloom.schemas import PRICE_COLUMNS, SYMBOL
from tickloom.sources.bar_files import DAILY, MINUTE, BarFileTree
from tickloom.sources.tables import read_table, read_tables
from tickloom.sources.topics import Topic
from tickloom.workspace import run_in_parallel, create_scratch_folder


def vendor_bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw vendor rows into typed daily bars."""
    clean_df = ingest.clean_vendor_bars(read_table(spark, data_dir, "vendor_bars"))
    return clean_df.distinct().withColumnsRenamed(
        {SYMBOL: "ticker", "volumes": "volume"}
    )


def preferred_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar per listed stock and day, preferring the primary feed to the fallback."""
    vendor_df, stocks_df = read_tables(spark, data_dir, "vendor_bars", "stocks")
    latest_df = ingest.latest_versions(ingest.clean_vendor_bars(vendor_df))
    return with_sector(ingest.prefer_primary(latest_df), stocks_df).select(
        SYMBOL, "bar_date", "sector", *PRICE_COLUMNS, F.col("volumes").alias("volume")
    )


def vendor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily bars that the primary vendor has since corrected."""
    vendor_df, daily_df = read_tables(spark, data_dir, "vendor_bars", "daily_prices")
    return ingest.vendor_revisions(ingest.clean_vendor_bars(vendor_df), daily_df)


def missing_bar_ranges(
    spark: SparkSession, data_dir: str, start: date = FEED_START, as_of: date = AS_OF
) -> DataFrame:
    """Return the date range to fetch for each listed stock to bring its history up to date."""
    stocks_df, daily_df = read_tables(spark, data_dir, "stocks", "daily_prices")
    return ingest.missing_ranges(stocks_df, daily_df, start, as_of)


def _init_daily_store(
    spark: SparkSession, data_dir: str, store_path: str
) -> list[DataFrame]:
    """Seed the daily store with historical bars and return the vendor bar and stock tables."""
    daily_bars.import_history(
        *read_tables(spark, data_dir, "daily_prices", "stocks"), store_path
    )
    return read_tables(spark, data_dir, "vendor_bars", "stocks")


def daily_bars_backfill(
    spark: SparkSession, data_dir: str, start: date = FEED_START, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the daily store and return its bars, flagging those loaded from a feed."""
    work_dir = create_scratch_folder(spark)
    vendor_df, stocks_df = _init_daily_store(spark, data_dir, f"{work_dir}/daily")
    topic = Topic(spark, f"{work_dir}/messages")
    stored_df = daily_bars.backfill(
        vendor_df, stocks_df, f"{work_dir}/daily", topic, start, as_of
    )
    flagged_df = stored_df.withColumn("loaded", F.isnotnull("seq"))
    return flagged_df.drop("seq").withColumnRenamed("volumes", "volume")


def daily_bars_incremental_load(
    spark: SparkSession, data_dir: str, start: date = FEED_START, as_of: date = AS_OF
) -> DataFrame:
    """Run the end-of-day incremental load and return the bars added to the daily store."""
    work_dir = create_scratch_folder(spark)
    vendor_df, stocks_df = _init_daily_store(spark, data_dir, f"{work_dir}/daily")
    topic = Topic(spark, f"{work_dir}/messages")
    new_df = daily_bars.load_missing_days(
        vendor_df, stocks_df, f"{work_dir}/daily", topic, start, as_of
    )
    return new_df.drop("seq").withColumnRenamed("volumes", "volume")


def daily_bars_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing bars from the primary vendor and return the updated daily table."""
    work_dir = create_scratch_folder(spark)
    vendor_df, stocks_df, daily_df = read_tables(
        spark, data_dir, "vendor_bars", "stocks", "daily_prices"
    )
    table = daily_bars.price_table(spark, f"{work_dir}/daily")
    table.replace(daily_df.withColumn("inserted", F.lit(False)))
    return daily_bars.fill_gaps(
        vendor_df, stocks_df, f"{work_dir}/daily", f"{work_dir}/rejected"
    )


def end_of_day_refresh(
    spark: SparkSession, data_dir: str, start: date = FEED_START, as_of: date = AS_OF
) -> DataFrame:
    """Load new daily bars, refresh the affected months and return the monthly candles."""
    work_dir = create_scratch_folder(spark)
    daily_path = f"{work_dir}/daily"
    monthly_path = f"{work_dir}/monthly"
    vendor_df, stocks_df = _init_daily_store(spark, data_dir, daily_path)
    daily_bars.refresh_months(spark, daily_path, monthly_path)
    return daily_bars.run_end_of_day(
        vendor_df,
        stocks_df,
        daily_path,
        monthly_path,
        f"{work_dir}/rejected",
        start,
        as_of,
    )


def intraday_bars_ingest(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Ingest the whole feed in ``runs`` ordered batches and return the stored minute bars."""
    work_dir = create_scratch_folder(spark)
    feed_df, stocks_df = read_tables(spark, data_dir, "minute_bars", "stocks")
    topic = Topic(spark, f"{work_dir}/messages")
    min_seq, max_seq = feed_df.agg(
        F.zeroifnull(F.min("seq")), F.zeroifnull(F.max("seq"))
    ).first()
    batch_bounds = [
        min_seq + (max_seq + 1 - min_seq) * run // runs for run in range(runs + 1)
    ]
    for start_seq, end_seq in pairwise(batch_bounds):
        batch_df = feed_df.filter(F.col("seq").between(start_seq, end_seq - 1))
        minute_bars.ingest_minutes(batch_df, stocks_df, f"{work_dir}/minutes", topic)
    return minute_bars.minute_store(spark, f"{work_dir}/minutes").read().drop("seq")


def bar_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish minute bars as JSON messages keyed by ticker and read them back from the topic."""
    topic = Topic(spark, f"{create_scratch_folder(spark)}/messages")
    minute_bars.publish_minutes(read_table(spark, data_dir, "minute_bars"), topic)
    return topic.read().selectExpr(
        "bigint(message_id) AS seq", "message_key", "payload"
    )


def _restore_bar_files(
    spark: SparkSession, data_dir: str, root: str, *grains: str
) -> BarFileTree:
    archive_df = read_table(spark, data_dir, "bar_files")
    filtered_df = archive_df.filter(
        F.substring_index("file_path", "/", 1).isin(*grains)
    )
    return BarFileTree.restore(filtered_df, root)


def bar_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all bars from the directory tree of daily and minute CSV files."""
    work_dir = create_scratch_folder(spark)
    tree = _restore_bar_files(spark, data_dir, f"{work_dir}/files", DAILY, MINUTE)
    return csv_loads.scan_bars(tree, f"{work_dir}/unreadable")


def minute_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all minute CSV files and return the minute price table."""
    work_dir = create_scratch_folder(spark)
    tree = _restore_bar_files(spark, data_dir, f"{work_dir}/files", MINUTE)
    stocks_df = read_table(spark, data_dir, "stocks")
    return csv_loads.load_minute_files(
        tree, stocks_df, f"{work_dir}/minutes", f"{work_dir}/rejected"
    )


def monthly_average_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly averages by sector and ticker from the daily CSV files."""
    work_dir = create_scratch_folder(spark)
    tree = _restore_bar_files(spark, data_dir, f"{work_dir}/files", DAILY)
    return csv_loads.write_monthly_averages(
        tree, f"{work_dir}/monthly", f"{work_dir}/unreadable"
    )


def minute_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed stock's minute bars from the CSV files and live feed, oldest first."""
    work_dir = create_scratch_folder(spark)
    live_store_path = f"{work_dir}/minutes"
    csv_store_path = f"{work_dir}/prices"
    feed_df, stocks_df = read_tables(spark, data_dir, "minute_bars", "stocks")
    tree = _restore_bar_files(spark, data_dir, f"{work_dir}/files", MINUTE)
    run_in_parallel(
        spark,
        lambda: minute_bars.ingest_minutes(
            feed_df, stocks_df, live_store_path, Topic(spark, f"{work_dir}/messages")
        ),
        lambda: csv_loads.load_minute_files(
            tree, stocks_df, csv_store_path, f"{work_dir}/rejected"
        ),
    )
    return minute_bars.minute_history(
        spark,
        live_store_path,
        csv_store_path,
        stocks_df,
        report_path=f"{work_dir}/barless",
    )
