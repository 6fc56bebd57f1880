"""Streaming price and volume alerts."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import interval_start
from tickloom.operators import keyed
from tickloom.operators.alerts import (
    PRICE_THRESHOLD,
    VOLUME_THRESHOLD,
    price_jumps,
    window_volumes,
)
from tickloom.operators.candles import ONE_MINUTE, as_interval
from tickloom.operators.trades import (
    PRICE,
    QUANTITY,
    TIME,
    has_volume,
    is_priced,
    filter_priced_trades,
)
from tickloom.schemas import SYMBOL
from tickloom.sources.messages import (
    decode_trades,
    price_alert_messages,
    volume_alert_messages,
)
from tickloom.sources.store import KeyedTable, Table, day_partition
from tickloom.sources.topics import Topic
from tickloom.streaming.folding import Columns, Fold
from tickloom.streaming.runner import NO_TRIGGER_DELAY, log_and_publish, run_batches
from tickloom.workspace import run_in_parallel

_MINUTE_KEYS = [SYMBOL, "window_start"]
_DAY_PARTITION = day_partition("window_start")
_VOLUME_SCHEMA = f"{SYMBOL} STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_volume BIGINT"
_JUMP_SCHEMA = f"seq BIGINT, {SYMBOL} STRING, {TIME} TIMESTAMP, change_pct DOUBLE, window_start TIMESTAMP"


def price_alert_log(spark: SparkSession, path: str) -> Table:
    """Return the table that logs every price alert."""
    schema = (
        f"seq BIGINT, {SYMBOL} STRING, trade_id STRING, {TIME} TIMESTAMP, prev_price DOUBLE, "
        "current_price DOUBLE, change_pct DOUBLE"
    )
    return Table(spark, path, schema)


def volume_alert_log(spark: SparkSession, path: str) -> Table:
    """Return the table that logs every published volume alert and update."""
    return Table(spark, path, _VOLUME_SCHEMA)


def get_active_volume_alerts(
    log: Table, threshold: int = VOLUME_THRESHOLD
) -> DataFrame:
    """Return the one-minute windows whose latest logged volume exceeds the threshold."""
    return log.read_latest(_MINUTE_KEYS).filter(F.col("total_volume") > threshold)


def combined_alert_table(
    spark: SparkSession, path: str, volume_threshold: int = VOLUME_THRESHOLD
) -> KeyedTable:
    """Return the table of price jumps whose one-minute window currently has high volume."""
    schema = f"{_JUMP_SCHEMA}, total_volume BIGINT"
    is_high_volume = f"total_volume > {volume_threshold}"
    return KeyedTable(
        spark, path, schema, ["seq"], keep=is_high_volume, period=_DAY_PARTITION
    )


def previous_price_fold(trades: DataFrame, order_by: Sequence[str] = ("seq",)) -> Fold:
    """Build a fold that adds ``prev_price``, the symbol's last non-null price in arrival order."""

    def add_prev_price(
        columns: Columns, state: Sequence | None
    ) -> tuple[Columns, tuple]:
        prices = np.append(state or np.nan, columns[PRICE])
        forward_filled = prices[
            np.maximum.accumulate(np.arange(len(prices)) * ~np.isnan(prices))
        ]
        return columns | {"prev_price": forward_filled[:-1]}, (
            float(forward_filled[-1]),
        )

    return Fold(
        [SYMBOL],
        order_by,
        add_prev_price,
        f"{trades.schema.toNullable().toDDL()}, prev_price DOUBLE",
    )


def start_price_alerts(
    messages: DataFrame,
    sink: Topic,
    log_path: str,
    state_dir: str,
    threshold: float = PRICE_THRESHOLD,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Log and publish an alert for each trade-to-trade price change above ``threshold`` percent."""
    trades = filter_priced_trades(decode_trades(messages), "trade_id")
    log = price_alert_log(messages.sparkSession, log_path)
    publish_alerts = log_and_publish(log, sink, price_alert_messages)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        publish_alerts(price_jumps(batch_df, threshold), label)

    return previous_price_fold(trades).start(trades, process_batch, state_dir, every)


def start_volume_alerts(
    messages: DataFrame,
    sink: Topic,
    log_path: str,
    state_dir: str,
    threshold: int = VOLUME_THRESHOLD,
    lateness: timedelta | None = None,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Log and publish one-minute windows that exceed ``threshold`` shares, and all later updates.

    Unless ``lateness`` sets a watermark, late trades always count and state is never evicted.
    """
    trades = decode_trades(messages).filter(has_volume() & (F.col(QUANTITY) != 0))
    if lateness is not None:
        trades = trades.withWatermark(TIME, as_interval(lateness))
    # Corrections with a negative quantity can bring a window back below the threshold.
    upper_bound = F.sum(F.greatest(QUANTITY, F.lit(0))).alias("ceiling")
    volumes = window_volumes(trades, ONE_MINUTE, upper_bound).filter(
        F.col("ceiling") > threshold
    )
    log = volume_alert_log(messages.sparkSession, log_path)
    publish_alerts = log_and_publish(log, sink, volume_alert_messages)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_high_volume = F.col("total_volume") > threshold
        alerts = batch_df.filter(is_high_volume)
        if log.exists() and not batch_df.filter(~is_high_volume).isEmpty():
            alerts = alerts.union(
                keyed.lookup(batch_df.filter(~is_high_volume), log.read(), _MINUTE_KEYS)
            )
        publish_alerts(alerts, label)

    updates = volumes.drop("ceiling")
    return run_batches(
        updates, process_batch, state_dir, every, "update", state_grows=True
    )


def start_combined_alerts(
    messages: DataFrame,
    table_path: str,
    state_dir: str,
    price_threshold: float = PRICE_THRESHOLD,
    volume_threshold: int = VOLUME_THRESHOLD,
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Maintain a table of price jumps that occur in high-volume one-minute windows.

    The two alerts can arrive in either order and arbitrarily late, so all jumps and window totals
    are persisted, and the join is recomputed for the windows that each batch updates.
    """
    spark = messages.sparkSession
    totals = KeyedTable(
        spark,
        f"{state_dir}/totals",
        _VOLUME_SCHEMA,
        _MINUTE_KEYS,
        period=_DAY_PARTITION,
    )
    jumps = Table(spark, f"{state_dir}/jumps", _JUMP_SCHEMA)
    combined = combined_alert_table(spark, table_path, volume_threshold)

    def process_batch(trades: DataFrame, label: str) -> None:
        volumes = window_volumes(trades)
        if totals.exists():
            volumes = (
                volumes.union(totals.lookup(volumes))
                .groupBy(*_MINUTE_KEYS, "window_end")
                .agg(F.sum("total_volume").alias("total_volume"))
            )
        new_jumps = price_jumps(trades, price_threshold)
        new_jumps = new_jumps.withColumn("window_start", interval_start(TIME))
        upsert_result, _ = run_in_parallel(
            spark,
            lambda: totals.upsert(volumes, label),
            lambda: jumps.append(new_jumps, label),
        )
        new_totals = upsert_result.read()
        combined.upsert(
            keyed.pruned_lookup(jumps.read(), new_totals, _MINUTE_KEYS).join(
                new_totals, _MINUTE_KEYS
            ),
            label,
        )

    trades = (
        decode_trades(messages)
        .filter(has_volume())
        .withColumn(PRICE, F.when(is_priced(), F.col(PRICE)))
        .select("seq", SYMBOL, "trade_id", TIME, PRICE, QUANTITY)
    )
    return previous_price_fold(trades).start(trades, process_batch, state_dir, every)
