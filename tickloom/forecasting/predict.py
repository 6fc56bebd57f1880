"""Model inference: one-step prediction, multi-step forecasting and backtesting.

A *model* is a function from a column of windows, oldest close first, to a column of predictions.
It may be an expression, a pandas UDF or a ``predict_batch_udf``. Every ``Learner`` is a model.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.closes import (
    LOOKBACK,
    MONTH,
    SERIES_KEYS,
    get_latest_points,
    with_recency_rank,
)
from tickloom.forecasting.scaling import scale, unscale
from tickloom.forecasting.training import Learner, fit_models
from tickloom.schemas import SYMBOL
from tickloom.workspace import materialize_for_join

Model = Callable[[Column], Column]

# Forecast horizons: days for the short term, months for the medium and long term.
SHORT_TERM, MEDIUM_TERM, LONG_TERM = 15, 5, 12

# Number of most recent minute bars used for rolling predictions.
ROLLING_MINUTES = 105


def predict_next(windows: DataFrame, models: DataFrame, learner: Learner) -> DataFrame:
    """Add ``predicted_close``, the next close for each ``window``, using its series' model and scaler."""
    scaled = F.transform(F.slice("window", -learner.lookback, learner.lookback), scale)
    predicted = unscale(learner(scaled)).alias("predicted_close")
    return _join_models(windows, models).select(*windows.columns, predicted)


def _join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    return df.join(
        models.select(*SERIES_KEYS, "scale_min", "scale_max", "weights"), SERIES_KEYS
    )


def append_predictions(
    df: DataFrame, model: Model, steps: int, lookback: int = LOOKBACK
) -> DataFrame:
    """Append ``steps`` autoregressive predictions to the ``path`` array column."""
    extended_path = F.array_append("path", model(F.slice("path", -lookback, lookback)))
    for _ in range(steps):
        df = df.withColumn("path", extended_path)
    return df


def forecast_date(last_date: Column | str, step: Column | str) -> Column:
    """Return ``last_date`` plus ``step`` calendar months at month grain, or ``step`` days otherwise."""
    is_monthly = F.col("grain") == MONTH
    return F.when(is_monthly, F.add_months(last_date, step)).otherwise(
        F.date_add(last_date, step)
    )


def forecast(
    closes: DataFrame, models: DataFrame, learner: Learner, steps: int
) -> DataFrame:
    """Forecast the next ``steps`` closes, in price units, for every series that has a model."""
    history = _join_models(
        get_latest_points(closes, learner.lookback), models
    ).withColumns(
        {"last": F.array_max("points"), "path": F.transform("points.close", scale)}
    )
    step = F.col("pos") + 1
    return (
        append_predictions(history, learner, steps, learner.lookback)
        .select("*", F.posexplode(F.slice("path", -steps, steps)))
        .select(
            *SERIES_KEYS,
            step.alias("step"),
            F.col("last.bar_date").alias("last_date"),
            F.col("last.close").alias("last_close"),
            forecast_date("last.bar_date", step).alias("forecast_date"),
            unscale(F.col("col")).alias("predicted_close"),
        )
    )


def build_forecast_timeline(
    closes: DataFrame, model: Model, horizons: Mapping[str, int]
) -> DataFrame:
    """Return the latest closes followed by ``horizons[grain]`` forecasts for each series with enough history."""
    history = get_latest_points(closes).withColumn("path", F.col("points.close"))
    horizon = F.coalesce(
        *(F.when(F.col("grain") == grain, n) for grain, n in horizons.items())
    )
    step = F.col("pos") + (1 - LOOKBACK)
    dates = F.col("points.bar_date")
    point_date = F.coalesce(
        F.get(dates, "pos"), forecast_date(F.array_max(dates), step)
    )
    return (
        append_predictions(history, model, max(horizons.values()))
        .select("*", F.posexplode(F.slice("path", 1, horizon + LOOKBACK)))
        .select(
            *SERIES_KEYS,
            step.alias("step"),
            F.when(step > 0, "forecast").otherwise("actual").alias("kind"),
            point_date.alias("point_date"),
            F.col("col").alias("close_price"),
        )
    )


def backtest(closes: DataFrame, learner: Learner, steps: int = SHORT_TERM) -> DataFrame:
    """Hold out the last ``steps`` closes of each daily or monthly series and forecast them from the rest."""
    ranked = with_recency_rank(closes)
    train_df = ranked.where(F.col("age") > steps).drop("age")
    test_df = ranked.where(F.col("age") <= steps).withColumn(
        "step", steps + 1 - F.col("age")
    )
    return (
        forecast(train_df, fit_models(train_df, learner), learner, steps)
        .join(test_df, [*SERIES_KEYS, "step"])
        .selectExpr(
            *SERIES_KEYS,
            "step",
            "bar_date",
            "close AS actual_close",
            "last_close AS naive_close",
            "predicted_close",
        )
    )


def rolling_predictions(
    minute_closes: DataFrame,
    learner: Learner,
    num_bars: int = ROLLING_MINUTES,
    window_size: int = LOOKBACK,
) -> DataFrame:
    """Predict the next close for each sliding window over a symbol's latest ``num_bars`` minute bars.

    The model and scaler are fitted only on bars before the first prediction target. That history
    may be as short as one window, so the early training examples are padded.
    """
    if learner.lookback > window_size:
        raise ValueError(
            f"The learner must not look back more than {window_size} closes"
        )
    recent = materialize_for_join(get_latest_points(minute_closes, num_bars))
    first_targets = recent.select(
        *SERIES_KEYS, F.col("points")[window_size]["bar_time"].alias("first_target")
    )
    train_df = minute_closes.join(first_targets, SERIES_KEYS).where(
        "bar_time < first_target"
    )
    window_numbers = F.expr(f"explode(sequence(1, {num_bars - window_size}))")
    windows = recent.withColumn("window_no", window_numbers).select(
        *SERIES_KEYS,
        "window_no",
        F.slice("points.close", "window_no", window_size).alias("window"),
        F.element_at("points", F.col("window_no") + window_size).alias("target"),
    )
    models = fit_models(train_df.drop("first_target"), learner, padded=True)
    return predict_next(windows, models, learner).selectExpr(
        SYMBOL,
        "window_no",
        "target.bar_time AS target_time",
        "element_at(window, -1) AS last_close",
        "target.close AS actual_close",
        "predicted_close",
    )
