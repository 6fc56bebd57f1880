"""Shared helpers for running streaming services as replayable micro-batches."""

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.candles import as_interval
from tickloom.session import preferring
from tickloom.sources.store import Table
from tickloom.sources.topics import Topic
from tickloom.workspace import run_in_parallel

# Start each batch as soon as the previous one is done.
NO_TRIGGER_DELAY = timedelta(0)

BatchHandler = Callable[[DataFrame, str], object]

# State that is never evicted would outgrow the heap. RocksDB keeps it on disk, and changelog
# checkpointing saves only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    state_dir: str,
    every: timedelta | None,
    output_mode: str = "append",
    state_grows: bool = False,
) -> StreamingQuery:
    """Call ``handler(batch, label)`` for each non-empty micro-batch.

    A batch that is replayed after a failure gets the same label, so writes that use the label are
    idempotent. Set ``state_grows`` for streams with unbounded state to store it in RocksDB.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch.persist()
        try:
            # Counting also makes a replayed batch commit its state when every write is skipped.
            if batch.count():
                handler(batch, f"{query_id}-{batch_id}")
        finally:
            batch.unpersist()

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": as_interval(every)}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with ExitStack() as stack:
        for key, value in _ROCKSDB_STATE_CONFIG.items() if state_grows else ():
            stack.enter_context(preferring(stream.sparkSession, key, value))
        return writer.start(checkpointLocation=f"{state_dir}/checkpoint")


def log_and_publish(
    log_table: Table, topic: Topic, encode: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    """Return a handler that appends each batch to a log table and publishes it to a topic."""
    return lambda batch, label: run_in_parallel(
        log_table.spark,
        lambda: log_table.append(batch, label),
        lambda: topic.publish(encode(batch), label),
    )


def with_clamped_watermark(
    stream: DataFrame, time_column: str, lateness: timedelta
) -> DataFrame:
    """Add ``clock``, a clamped copy of ``time_column``, and set the watermark on it.

    Values are clamped to the range that watermarks support. Otherwise a row from before 1970 would
    always count as late, and one from the far future would fail the query.
    """
    clamped_time = (
        f"least(greatest({time_column}, timestamp_millis(1)), TIMESTAMP '2200-01-01')"
    )
    return stream.withColumn("clock", F.expr(clamped_time)).withWatermark(
        "clock", as_interval(lateness)
    )
