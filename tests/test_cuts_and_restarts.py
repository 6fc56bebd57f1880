"""Tests that queries match their reference SQL when split into segments or micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    ARROW_BATCH_ROWS,
    Stopped,
    assert_same_rows,
    run_sql,
    get_reference_sql,
)
from tickloom import settings
from tickloom.catalog import named_queries
from tickloom.plans import streams

QUERIES = named_queries()

# Segment sizes chosen so that some sample series are split and others fit in one segment.
SEGMENT_ROWS = {
    "price_alerts": 300,
    "trade_vwap": 300,
    "trade_rsi": 300,
    "trade_sma_bollinger": 300,
    "alert_digest": 300,
    "indicator_feed": 300,
    "trading_signals": 300,
    "signal_backtest": 100,
    "stock_search": 7,
    "user_order_history": 20,
    "order_execution_stats": 9,
    "order_event_audit": 5,
    "login_lockouts": 3,
    "login_sessions": 5,
    "realized_gains": 20,
}


@pytest.mark.parametrize("name", SEGMENT_ROWS)
def test_segmented_queries_match_reference_sql(spark, sample_dir, cut_series, name):
    cut_series(SEGMENT_ROWS[name])
    assert_same_rows(
        QUERIES[name](spark, sample_dir),
        run_sql(sample_dir, get_reference_sql(QUERIES[name])),
    )


@pytest.fixture
def starts(monkeypatch) -> list:
    """Restart a replayed stream after each micro-batch. Return the batch IDs of each run."""
    runs = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_run = streams._work_off

    def limit_to_one_batch(writer: DataStreamWriter, batch_handler) -> DataStreamWriter:
        def process_or_fail(batch_df, batch_id: int) -> None:
            if runs[-1]:
                raise Stopped
            runs[-1].append(batch_id)
            batch_handler(batch_df, batch_id)

        runs.append([])
        return original_foreach_batch(writer, process_or_fail)

    def run_with_restarts(*args) -> None:
        try:
            original_run(*args)
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            run_with_restarts(*args)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", limit_to_one_batch)
    monkeypatch.setattr(streams, "_work_off", run_with_restarts)
    return runs


@pytest.mark.parametrize(
    ("name", "file_rows"),
    [
        ("price_alert_stream", 150),
        ("volume_alert_stream", 150),
        ("price_volume_alert_stream", 150),
        ("indicator_alert_stream", 150),
        ("order_state_stream", 100),
        ("trade_archive_stream", 150),
        ("live_day_candle_stream", 525),
        ("minute_prediction_stream", 525),
        ("login_lockout_stream", 70),
    ],
)
def test_streams_match_reference_sql_with_restarts_and_small_batches(
    spark, sample_dir, configure, starts, name, file_rows
):
    configure(settings.REPLAY_FILE_ROWS, file_rows)
    configure(ARROW_BATCH_ROWS, 17)
    assert_same_rows(
        QUERIES[name](spark, sample_dir),
        run_sql(sample_dir, get_reference_sql(QUERIES[name])),
    )
    assert len(starts) > 1
