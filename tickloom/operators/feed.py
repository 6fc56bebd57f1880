"""Compute all indicators and signals for every row of a price series.

The exponential moving averages (EMAs) require a pass through Python. The other indicators are
computed in the same pass, which is several times cheaper than adding window functions for them.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.operators import keyed
from tickloom.operators.indicators import with_signals
from tickloom.operators.price_scan import (
    EMPTY_STATE,
    DEFAULT_PERIODS,
    IndicatorState,
    Periods,
    chain,
    scan_indicators,
)
from tickloom.operators.series import SEGMENT, Series
from tickloom.operators.trades import PRICE, QUANTITY, TIME
from tickloom.schemas import SYMBOL, to_ddl


def feed_columns(periods: Periods) -> list[str]:
    """Return the column names of the indicator feed."""
    return ["seq", SYMBOL, TIME, PRICE, QUANTITY, *periods.columns, "signal"]


def with_indicators(series: Series, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add the nine indicators, ``prev_price`` and the signals."""
    return with_signals(
        _with_scan_columns(series, periods, averages_only=False), periods
    )


def with_averages(series: Series, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add only the EMA and the three MACD columns."""
    return _with_scan_columns(series, periods, averages_only=True)


def _with_scan_columns(
    series: Series, periods: Periods, averages_only: bool
) -> DataFrame:
    """Add the columns computed by ``scan_indicators``, streaming each partition in batches.

    The segments of a long series are first summarised in parallel. Chaining the summaries gives
    each segment's initial state, which is passed to the segment as an extra row that sorts first.
    """
    column_names = (
        periods.averages if averages_only else [*periods.columns, "prev_price"]
    )
    added_fields = dict.fromkeys(column_names, "DOUBLE")
    schema = f"{series.short.schema.toNullable().toDDL()}, {to_ddl(added_fields)}"
    df = series.short.selectExpr("*", "string(NULL) AS memory")
    partition_keys = series.keys
    if series.long is not None:
        partition_keys = series.segment_keys
        for segment_df in (series.own_rows(), _initial_segment_states(series, periods)):
            df = df.unionByName(segment_df, allowMissingColumns=True)
    sorted_df = (
        keyed.spread(df, *partition_keys)
        .sortWithinPartitions(*partition_keys, *series.order)
        .drop(SEGMENT)
    )
    return sorted_df.mapInArrow(
        partial(_scan_batches, periods, averages_only, series.keys), schema
    )


def ema(series: Series, period: int = Periods.ema) -> DataFrame:
    """Add ``ema_PERIOD``: the exponential moving average, seeded with the series' first price."""
    averages = with_averages(series, Periods(ema=period))
    return averages.select(*series.short.columns, f"ema_{period}")


def macd(
    series: Series,
    fast: int = Periods.macd_fast,
    slow: int = Periods.macd_slow,
    signal: int = Periods.macd_signal,
) -> DataFrame:
    """Add the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""
    averages = with_averages(
        series, Periods(macd_fast=fast, macd_slow=slow, macd_signal=signal)
    )
    return averages.select(
        *series.short.columns, "macd_line", "macd_signal", "macd_hist"
    )


def indicator_feed(series: Series, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Return one message per trade with its nine indicator values and signal, including HOLD."""
    return with_indicators(series, periods).select(*feed_columns(periods))


def _initial_segment_states(series: Series, periods: Periods) -> DataFrame:
    """Return each segment's initial state in the ``memory`` column.

    The state is serialized as JSON because Arrow is very slow to write mostly null arrays.
    """
    keys = series.segment_keys
    schema = (
        f"{series.segments.select(*keys).schema.toNullable().toDDL()}, memory STRING"
    )
    sort_keys = [(name, "ascending") for name in series.order]

    def summarise_segment(segment: pa.Table) -> pa.Table:
        segment, state = segment.sort_by(sort_keys), EMPTY_STATE
        for batch in segment.to_batches(max_chunksize=10_000):
            _, state = scan_indicators(periods, *_trade_arrays(batch), state)
        summary = {
            "memory": [json.dumps(state)],
            "first": segment[PRICE][:1],
            "length": [len(segment)],
        }
        return pa.table({**{name: segment[name][:1] for name in keys}, **summary})

    def propagate_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SEGMENT)
        states = [EMPTY_STATE]
        for row in summaries.to_pylist()[:-1]:
            segment_state = IndicatorState(*json.loads(row["memory"]))
            states.append(
                chain(periods, states[-1], row["first"], row["length"], segment_state)
            )
        return summaries.select(keys).append_column(
            "memory", pa.array(map(json.dumps, states))
        )

    return (
        keyed.spread(
            series.segments.select(*keys, *series.order, PRICE, QUANTITY), *keys
        )
        .groupBy(*keys)
        .applyInArrow(summarise_segment, f"{schema}, first DOUBLE, length BIGINT")
        .groupBy(*series.keys)
        .applyInArrow(propagate_states, schema)
    )


def _scan_batches(
    periods: Periods,
    averages_only: bool,
    keys: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute indicators over a sorted partition, carrying each series' state across batches."""
    state, last_key = EMPTY_STATE, None
    for batch in _split_at_segment_starts(batches):
        key_columns = batch.select(keys)
        if state_json := batch["memory"][0].as_py():
            state, batch = IndicatorState(*json.loads(state_json)), batch[1:]
        elif key_columns[:1].to_pylist() != last_key:
            state = EMPTY_STATE
        last_key = key_columns[-1:].to_pylist()
        if len(batch):
            key_changed = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in keys
            ]
            series_starts = np.flatnonzero(np.any(key_changed, axis=0)) + 1
            indicators, state = scan_indicators(
                periods, *_trade_arrays(batch), state, series_starts, averages_only
            )
            for name, column in indicators.items():
                batch = batch.append_column(name, pa.array(column, from_pandas=True))
            yield batch.drop_columns("memory")


def _split_at_segment_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = {
            0,
            *np.flatnonzero(batch["memory"].is_valid()).tolist(),
            len(batch),
        }
        yield from (batch[start:end] for start, end in pairwise(sorted(boundaries)))


def _trade_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch[PRICE].to_numpy(), batch[QUANTITY].to_numpy()
