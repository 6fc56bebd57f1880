"""Train and retrain the stored models, and generate forecasts from them."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.forecasting import predict
from tickloom.forecasting.closes import (
    DAY,
    MONTH,
    SERIES_KEYS,
    daily_and_monthly_closes,
    series_lengths,
    too_short,
)
from tickloom.forecasting.linear import Autoregression
from tickloom.forecasting.training import Learner, fit_models
from tickloom.operators import keyed
from tickloom.schemas import SYMBOL
from tickloom.sources.store import Table
from tickloom.workspace import run_in_parallel, materialize_for_join

DEFAULT_LEARNER = Autoregression()

# Maps each supported forecast term to its grain and number of steps.
FORECAST_HORIZONS = {
    "short": (DAY, predict.SHORT_TERM),
    "medium": (MONTH, predict.MEDIUM_TERM),
    "long": (MONTH, predict.LONG_TERM),
}


def model_store(spark: SparkSession, path: str) -> Table:
    """Return the table of all scaler and model versions for each series.

    Each store supports a single learner type.
    """
    schema = (
        f"{SYMBOL} STRING, grain STRING, version INT, run_date DATE, last_bar_date DATE, "
        "window_count BIGINT, scale_min DOUBLE, scale_max DOUBLE, weights ARRAY<DOUBLE>, "
        "naive_rmse DOUBLE, train_rmse DOUBLE"
    )
    return Table(spark, path, schema)


def model_versions(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the stored models, with ``is_current`` flagging the latest version of each series."""
    is_latest = F.col("version") == F.max("version").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return model_store(spark, store_path).read().withColumn("is_current", is_latest)


def report_short_series(closes: DataFrame, min_closes: int, report_path: str) -> None:
    """Overwrite the report of series that have fewer than ``min_closes`` closes."""
    short_series = too_short(closes, min_closes)
    Table.like(short_series, report_path).replace(short_series)


def refresh_models(
    closes: DataFrame,
    store_path: str,
    run_date: date | None = None,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Train a new version for each series with no model, or more closes than at its last training.

    If ``run_date`` is given, only earlier closes are used. Returns the new versions.
    """
    store = model_store(closes.sparkSession, store_path)
    if run_date is not None:
        closes = closes.filter(F.col("bar_date") < run_date)
    if not store.exists():
        models = fit_models(closes, learner).withColumn("version", F.lit(1))
    else:
        latest_models = keyed.latest(store.read(), SERIES_KEYS, "version")
        to_train = materialize_for_join(
            series_lengths(closes)
            .join(latest_models, SERIES_KEYS, "left")
            .filter(f"close_count - {learner.lookback} > coalesce(window_count, 0)")
            .selectExpr(*SERIES_KEYS, "coalesce(version, 0) + 1 AS version")
        )
        models = fit_models(keyed.lookup(closes, to_train, SERIES_KEYS), learner).join(
            to_train, SERIES_KEYS
        )
    return store.append(models.withColumn("run_date", F.lit(run_date))).read()


def train_models(
    closes: DataFrame,
    store_path: str,
    report_path: str,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Refresh the model store from all closes and report the series too short to train on."""
    trained, _ = run_in_parallel(
        closes.sparkSession,
        lambda: refresh_models(closes, store_path, learner=learner),
        lambda: report_short_series(closes, learner.lookback + 1, report_path),
    )
    return trained


def forecast_from_store(
    closes: DataFrame, store_path: str, steps: int, learner: Learner = DEFAULT_LEARNER
) -> DataFrame:
    """Forecast the next ``steps`` closes of each series with its latest stored model and scaler."""
    latest_models = keyed.latest(
        model_store(closes.sparkSession, store_path).read(), SERIES_KEYS, "version"
    )
    return predict.forecast(closes, latest_models, learner, steps)


def forecast_horizons(
    store_path: str,
    daily: DataFrame,
    symbols: DataFrame,
    horizons: Mapping[str, tuple[str, int]] = FORECAST_HORIZONS,
    learner: Learner = DEFAULT_LEARNER,
) -> DataFrame:
    """Forecast each horizon from the symbols' latest closes and stored models, without retraining.

    Each step includes its model's ``version`` and the number of bars the model was trained on. A
    horizon that cannot be forecast produces one row with step 0.
    """
    symbols = symbols.select(SYMBOL).distinct()
    stored_models = keyed.lookup(
        model_store(daily.sparkSession, store_path).read(), symbols, [SYMBOL]
    )
    latest_models = keyed.latest(stored_models, SERIES_KEYS, "version")
    bar_count = F.col("window_count") + learner.lookback
    versions = latest_models.select(
        *SERIES_KEYS, "version", bar_count.alias("bar_count")
    )
    closes = daily_and_monthly_closes(keyed.lookup(daily, symbols, [SYMBOL]))
    forecasts = predict.forecast(
        closes, latest_models, learner, max(steps for _, steps in horizons.values())
    )
    horizon_structs = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(grain).alias("grain"),
            F.lit(n).alias("horizon"),
        )
        for term, (grain, n) in horizons.items()
    )
    return (
        symbols.select(SYMBOL, F.inline(F.array(*horizon_structs)))
        .join(forecasts.join(versions, SERIES_KEYS), SERIES_KEYS, "left")
        .fillna(0, ["step"])
        .filter("step <= horizon")
        .select(
            SYMBOL,
            "term",
            "step",
            "version",
            "bar_count",
            "last_close",
            "predicted_close",
        )
    )
