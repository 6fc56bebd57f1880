"""Queries that train and apply models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.forecasting import closes, clusters, predict, scaling, trend
from tickloom.forecasting.closes import DAY, LOOKBACK, MONTH, SERIES_KEYS
from tickloom.forecasting.linear import Autoregression, weighted_mean
from tickloom.forecasting.lstm import Lstm
from tickloom.forecasting.predict import (
    LONG_TERM,
    MEDIUM_TERM,
    ROLLING_MINUTES,
    SHORT_TERM,
    Model,
)
from tickloom.forecasting.training import Learner
from tickloom.jobs import models
from tickloom.operators.market import trading_profile
from tickloom.plans.dates import AS_OF, TREND_CUTOFF
from tickloom.schemas import SYMBOL
from tickloom.sources.tables import read_table, read_tables
from tickloom.workspace import checkpoint, create_scratch_folder

RETRAIN_EVERY = timedelta(days=3)


def _read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.daily_closes(read_table(spark, data_dir, "daily_prices"))


def _read_closes_at_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.closes_at_all_grains(
        *read_tables(spark, data_dir, "daily_prices", "minute_bars")
    )


def last_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 closes per stock and grain, flagging series that are too short."""
    return closes.get_latest_closes(_read_closes_at_all_grains(spark, data_dir))


def scaled_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding windows of 60 scaled daily closes, with the next close as the target."""
    return scaling.scaled_windows(_read_daily_closes(spark, data_dir)).selectExpr(
        SYMBOL,
        "bar_date AS target_date",
        "scale_min",
        "scale_max",
        "window AS scaled_closes",
        "scaled AS scaled_target",
        "close AS target_close",
    )


def _train_all_grains(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    work_dir = create_scratch_folder(spark)
    series_df = checkpoint(_read_closes_at_all_grains(spark, data_dir))
    models_df = models.train_models(
        series_df, f"{work_dir}/models", f"{work_dir}/too_short", learner
    )
    return models_df.select(
        *SERIES_KEYS,
        "window_count",
        "scale_min",
        "scale_max",
        "naive_rmse",
        "train_rmse",
    )


def price_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model per stock and grain, and return its scaler bounds and RMSE."""
    return _train_all_grains(spark, data_dir, Autoregression())


def lstm_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an LSTM per stock and grain, and return its scaler bounds and RMSE."""
    return _train_all_grains(spark, data_dir, Lstm())


def model_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, runs: int = 3
) -> DataFrame:
    """Retrain every three days up to ``as_of`` and return the stored model versions."""
    store_path = f"{create_scratch_folder(spark)}/models"
    daily_closes_df = _read_daily_closes(spark, data_dir)
    for runs_ago in reversed(range(runs)):
        models.refresh_models(
            daily_closes_df, store_path, as_of - runs_ago * RETRAIN_EVERY
        )
    return models.model_versions(spark, store_path).selectExpr(
        SYMBOL,
        "version",
        "run_date",
        f"window_count + {LOOKBACK} AS bar_count",
        "last_bar_date",
        "is_current",
        "naive_rmse",
        "train_rmse",
    )


def stored_model_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast three horizons per listed stock, using models from the last two training runs."""
    store_path = f"{create_scratch_folder(spark)}/models"
    daily_df, stocks_df = read_tables(spark, data_dir, "daily_prices", "stocks")
    for run_date in (as_of - 2 * RETRAIN_EVERY, as_of - RETRAIN_EVERY):
        train_df = closes.daily_and_monthly_closes(
            daily_df.filter(F.col("bar_date") < run_date)
        )
        models.refresh_models(train_df, store_path, run_date)
    return models.forecast_horizons(store_path, daily_df, stocks_df)


def _train_and_forecast(series_df: DataFrame, steps: int) -> DataFrame:
    work_dir = create_scratch_folder(series_df.sparkSession)
    models.train_models(series_df, f"{work_dir}/models", f"{work_dir}/too_short")
    return models.forecast_from_store(series_df, f"{work_dir}/models", steps)


def forecast_short_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 15 daily closes, using one model per stock."""
    return _train_and_forecast(_read_daily_closes(spark, data_dir), SHORT_TERM).drop(
        "grain"
    )


def forecast_medium_long_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 5 and 12 monthly closes for each stock with enough history."""
    monthly_closes_df = closes.monthly_closes(
        read_table(spark, data_dir, "daily_prices")
    )
    horizons = F.expr(
        f"stack(2, 'medium', {MEDIUM_TERM}, 'long', {LONG_TERM}) AS (term, horizon)"
    )
    return (
        _train_and_forecast(monthly_closes_df, LONG_TERM)
        .withColumnRenamed("forecast_date", "forecast_month")
        .select("*", horizons)
        .filter("step <= horizon")
        .select(
            SYMBOL, "term", "step", "last_close", "forecast_month", "predicted_close"
        )
    )


def forecast_timeline(
    spark: SparkSession, data_dir: str, model: Model = weighted_mean
) -> DataFrame:
    """Return chart data: 60 actual closes followed by dated predictions from ``model``."""
    series_df = closes.daily_and_monthly_closes(
        read_table(spark, data_dir, "daily_prices")
    )
    models.report_short_series(
        series_df, LOOKBACK, f"{create_scratch_folder(spark)}/too_short"
    )
    return predict.build_forecast_timeline(
        series_df, model, {DAY: SHORT_TERM, MONTH: LONG_TERM}
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 15-day forecast against held-out closes and a last-close baseline."""
    return predict.backtest(_read_daily_closes(spark, data_dir), Autoregression()).drop(
        "grain"
    )


def rolling_minute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual closes over each stock's latest 105 minute bars."""
    series_df = checkpoint(
        closes.minute_closes(read_table(spark, data_dir, "minute_bars"))
    )
    models.report_short_series(
        series_df, ROLLING_MINUTES, f"{create_scratch_folder(spark)}/too_short"
    )
    return predict.rolling_predictions(series_df, Autoregression())


def trend_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TREND_CUTOFF
) -> DataFrame:
    """Predict the probability of a rise after each recent close, using one market-wide model."""
    daily_df = read_table(spark, data_dir, "daily_prices")
    return trend.classify_trends(
        daily_df, cutoff, f"{create_scratch_folder(spark)}/trend_model"
    )


def stock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into four clusters by volatility and liquidity."""
    profiles_df = trading_profile(read_table(spark, data_dir, "daily_prices"))
    return clusters.cluster_stocks(profiles_df, ["volatility", "log_volume"])
