"""Distributed training of one model per series.

Training runs in passes, each of which sums summary statistics over the examples. A series that fits
in one task is trained within that task. Longer series are split into segments whose summaries are
summed on every pass, so the model does not depend on the segment boundaries.
"""

import json
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.forecasting.closes import SERIES_KEYS, as_series, series_lengths
from tickloom.forecasting.scaling import fit_scalers, scale, scale_span
from tickloom.operators import keyed
from tickloom.operators.series import IS_LOOKBACK, Series
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, materialize_for_join

_SERIES_SCHEMA = f"{SYMBOL} STRING, grain STRING"
_SCORE_SCHEMA = (
    f"{_SERIES_SCHEMA}, scale_min DOUBLE, scale_max DOUBLE, last_bar_date DATE, "
    "weights ARRAY<DOUBLE>, window_count BIGINT, naive_error DOUBLE, model_error DOUBLE"
)


class Learner(Protocol):
    """Interface for models that predict a scaled close from the preceding ``lookback`` closes.

    Each row of ``examples`` holds ``lookback`` closes followed by the target close.
    """

    lookback: int
    passes: int

    def summarise(
        self, pass_idx: int, state: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the examples' statistics for one pass, as a vector that can be summed across batches."""

    def advance(
        self, pass_idx: int, state: np.ndarray, summary: np.ndarray
    ) -> np.ndarray:
        """Return the state after a pass. The initial state is empty; the final state is the weights."""

    def predict(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Predict the next close for each window."""

    def __call__(self, window: Column) -> Column:
        """Return the prediction as a column expression, using the row's ``weights``."""


def fit_weights(learner: Learner, examples: np.ndarray) -> np.ndarray:
    """Train on in-memory examples and return the fitted weights."""
    state = np.zeros(0)
    for pass_idx in range(learner.passes):
        state = learner.advance(
            pass_idx, state, learner.summarise(pass_idx, state, examples)
        )
    return state


def fit_models(closes: DataFrame, learner: Learner, padded: bool = False) -> DataFrame:
    """Fit a scaler and a model for each series with at least one training example.

    ``train_rmse`` is the model's error over all examples and ``naive_rmse`` is the error of the
    last-close baseline, both in price units. If ``padded`` is true, each series is left-padded with
    its first close, so that every later close yields an example.
    """
    series = as_series(closes)
    series_window = Window.partitionBy(*SERIES_KEYS)
    scaler = {
        "scale_min": F.min("close").over(series_window),
        "scale_max": F.max("close").over(series_window),
    }
    short_df = (
        keyed.spread(series.short, SYMBOL)
        .withColumns({**scaler, "length": F.count("*").over(series_window)})
        .filter(F.col("length") > (1 if padded else learner.lookback))
        .drop("length")
    )
    scores = _compute_squared_errors(
        _with_scaled_close(short_df), SERIES_KEYS, series.order, learner, padded
    )
    if series.long is not None:
        scores = scores.unionByName(_fit_segments(series, learner, padded))
    rmse_cols = {
        "naive_rmse": F.expr("sqrt(naive_error / window_count)") * scale_span(),
        "train_rmse": F.expr("sqrt(model_error / window_count)") * scale_span(),
    }
    return scores.withColumns(rmse_cols).drop("naive_error", "model_error")


def _with_scaled_close(closes: DataFrame) -> DataFrame:
    return closes.withColumn("scaled", scale(F.col("close"))).drop("close")


def _fit_segments(series: Series, learner: Learner, padded: bool) -> DataFrame:
    order_by, keys = series.order, series.segment_keys
    scalers = materialize_for_join(fit_scalers(series.segments))
    segments = checkpoint(
        _with_scaled_close(
            series.with_lead_in(learner.lookback).join(scalers, SERIES_KEYS)
        )
    )
    segment_ids = checkpoint(segments.select(*keys).distinct())

    # Attach the state as one extra row per segment rather than on every row. It is serialised as
    # JSON because Arrow is very slow to write a column of mostly null arrays.
    def attach_state(states: DataFrame) -> DataFrame:
        return segments.unionByName(
            segment_ids.join(states, SERIES_KEYS), allowMissingColumns=True
        )

    def run_pass(pass_idx: int, states: DataFrame) -> DataFrame:
        def summarise_segment(table: pa.Table) -> pa.Table:
            examples = _build_examples(table, order_by, learner.lookback, padded)
            summary = (
                [learner.summarise(pass_idx, _state(table), examples)]
                if len(examples)
                else []
            )
            return table.select(SERIES_KEYS)[: len(summary)].append_column(
                "summary", _to_list_array(summary)
            )

        def update_state(table: pa.Table) -> pa.Table:
            total = table.sort_by("pos")["total"].drop_null().to_numpy()
            state = json.dumps(learner.advance(pass_idx, _state(table), total).tolist())
            return table.select(SERIES_KEYS)[:1].append_column(
                "state", pa.array([state])
            )

        return checkpoint(
            attach_state(states)
            .groupBy(*keys)
            .applyInArrow(summarise_segment, f"{_SERIES_SCHEMA}, summary ARRAY<DOUBLE>")
            .select(*SERIES_KEYS, F.posexplode("summary"))
            .groupBy(*SERIES_KEYS, "pos")
            .agg(F.sum("col").alias("total"))
            .unionByName(states, allowMissingColumns=True)
            .groupBy(*SERIES_KEYS)
            .applyInArrow(update_state, f"{_SERIES_SCHEMA}, state STRING")
        )

    has_examples = F.col("close_count") > (1 if padded else learner.lookback)
    states = (
        series_lengths(series.segments)
        .filter(has_examples)
        .selectExpr(*SERIES_KEYS, "'[]' AS state")
    )
    for pass_idx in range(learner.passes):
        states = run_pass(pass_idx, states)
    return (
        _compute_squared_errors(attach_state(states), keys, order_by, learner, padded)
        .groupBy(*SERIES_KEYS, "scale_min", "scale_max", "weights")
        .agg(
            F.max("last_bar_date").alias("last_bar_date"),
            *(
                F.sum(name).alias(name)
                for name in ("window_count", "naive_error", "model_error")
            ),
        )
    )


def _compute_squared_errors(
    df: DataFrame, keys: list[str], order_by: list[str], learner: Learner, padded: bool
) -> DataFrame:
    """Sum squared errors per group, using the weights in ``state`` if present and fitting them otherwise."""

    def score_group(group: pa.Table) -> pa.Table:
        closes = group.filter(group["scaled"].is_valid())
        examples = _build_examples(closes, order_by, learner.lookback, padded)
        weights, naive_residuals, model_residuals = np.zeros((3, 0))
        if len(examples):
            weights = (
                _state(group)
                if "state" in group.column_names
                else fit_weights(learner, examples)
            )
            naive_residuals = examples[:, -1] - examples[:, -2]
            model_residuals = examples[:, -1] - learner.predict(
                weights, examples[:, :-1]
            )
        result = {
            **{
                name: closes[name][:1]
                for name in (*SERIES_KEYS, "scale_min", "scale_max")
            },
            "last_bar_date": closes["bar_date"].sort("descending")[:1],
            "weights": _to_list_array([weights]),
            "window_count": [len(examples)],
            "naive_error": [naive_residuals @ naive_residuals],
            "model_error": [model_residuals @ model_residuals],
        }
        return pa.table(result)

    return (
        df.groupBy(*keys)
        .applyInArrow(score_group, _SCORE_SCHEMA)
        .filter("window_count > 0")
    )


def _state(table: pa.Table) -> np.ndarray:
    return np.array(json.loads(table["state"].drop_null()[0].as_py()), float)


def _build_examples(
    table: pa.Table, order_by: list[str], lookback: int, padded: bool
) -> np.ndarray:
    closes = (
        table.sort_by([(name, "ascending") for name in order_by])["scaled"]
        .drop_null()
        .to_numpy()
    )
    if padded:
        # Only segments at the start of a series are missing lookback rows.
        lookback_count = (
            table[IS_LOOKBACK].to_pylist().count(True)
            if IS_LOOKBACK in table.column_names
            else 0
        )
        closes = np.pad(closes, (lookback - max(lookback_count, 1), 0), "edge")
    if len(closes) <= lookback:
        return np.zeros((0, lookback + 1))
    return sliding_window_view(closes, lookback + 1)


def _to_list_array(vectors: list[np.ndarray]) -> pa.Array:
    return pa.array(vectors, pa.list_(pa.float64()))
