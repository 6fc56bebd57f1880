"""Tests for forecasting models: accuracy, data leakage and invariance to series segmentation."""

from collections import defaultdict
from datetime import date, timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_column,
    records,
    run_sql,
    create_stocks_df,
    collect_sorted_tuples,
)
from tickloom.forecasting import closes, predict
from tickloom.forecasting.clusters import cluster_stocks
from tickloom.forecasting.linear import Autoregression
from tickloom.forecasting.lstm import Lstm
from tickloom.forecasting.training import fit_models, fit_weights
from tickloom.forecasting.trend import classify_trends
from tickloom.jobs import models
from tickloom.plans import forecasts, forecasts_sql, shared_sql
from tickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def series(sample_dir) -> dict[tuple[str, str], np.ndarray]:
    rows = run_sql(sample_dir, forecasts_sql.CLOSE_SERIES)
    return {
        (row["stock_symbol"], row["grain"]): np.array(row["series"]) for row in rows
    }


def create_daily_closes_df(spark, values):
    rows = [
        ("AAA", "day", date(2025, 1, 1) + timedelta(n), float(v))
        for n, v in enumerate(values)
    ]
    schema = "stock_symbol STRING, grain STRING, bar_date DATE, close DOUBLE"
    return spark.createDataFrame(rows, schema)


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def random_walk_with_momentum(length: int) -> np.ndarray:
    shocks = np.random.default_rng(2).normal(size=length)
    return 500 + np.cumsum(np.convolve(shocks, 0.6 ** np.arange(30))[:length])


@pytest.mark.parametrize(
    "query", [forecasts.price_model_training, forecasts.lstm_model_training]
)
def test_eligible_series_get_models_that_beat_naive_baseline(
    spark, sample_dir, series, query
):
    rows = records(query(spark, sample_dir))
    models_by_key = {(row["stock_symbol"], row["grain"]): row for row in rows}
    assert models_by_key.keys() == {
        key for key, values in series.items() if len(values) > 60
    }
    for key, model in models_by_key.items():
        values = series[key]
        assert model["window_count"] == len(values) - 60
        assert (model["scale_min"], model["scale_max"]) == (values.min(), values.max())
        assert model["naive_rmse"] == pytest.approx(rms(np.diff(values)[59:]))
        assert model["train_rmse"] <= model["naive_rmse"] + 1e-9
    assert (
        np.mean(
            [
                model["train_rmse"] < model["naive_rmse"]
                for model in models_by_key.values()
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("learner", [Autoregression(), Lstm()])
def test_learned_momentum_beats_naive_baseline_on_holdout(learner):
    windows = sliding_window_view(random_walk_with_momentum(1500), 61)
    train, holdout = windows[:700], windows[760:]
    predicted = learner.predict(fit_weights(learner, train), holdout[:, :-1])
    assert rms(predicted - holdout[:, -1]) < 0.9 * rms(holdout[:, -2] - holdout[:, -1])


def test_lstm_matches_reference_cell_without_calling_tanh():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, 100)
    windows = rng.normal(size=(5, 60))
    windows[0] *= 1e6
    hidden, cell = np.zeros((2, 4, 5))
    for change in np.diff(windows).T:
        preactivations = weights[:96].reshape(4, 4, 6) @ np.vstack(
            [hidden, change, np.ones(5)]
        )
        input_gate, forget_gate, output_gate = 0.5 + 0.5 * np.tanh(preactivations[:3])
        cell = forget_gate * cell + input_gate * np.tanh(preactivations[3])
        hidden = output_gate * np.tanh(cell)
    with mock.patch.object(np, "tanh", wraps=np.tanh) as tanh_spy:
        predicted = Lstm().predict(np.append(weights, 1.0), windows)
    assert predicted == pytest.approx(windows[:, -1] + weights[96:] @ hidden, rel=1e-12)
    tanh_spy.assert_not_called()


def test_lstm_gradient_matches_finite_differences():
    network = Lstm(hidden=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, 4 * 3 * 5 + 3)
    windows = rng.normal(size=(6, 61))
    # Use a high forget gate bias so that even the first close affects the output.
    weights[: 4 * 3 * 5].reshape(4, 3, 5)[1, :, -1] = 3

    def loss(params):
        return (
            rms(
                network.predict(np.append(params, 1.0), windows[:, :-1])
                - windows[:, -1]
            )
            ** 2
            / 2
        )

    numerical_grad = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, np.diff(windows)) == pytest.approx(
        numerical_grad, abs=1e-7
    )


@pytest.mark.parametrize("learner", [Autoregression(), Lstm()])
def test_stored_models_forecast_recursively(spark, tmp_path, learner):
    values = random_walk_with_momentum(200)
    daily_df = create_daily_closes_df(spark, values)
    (model,) = records(models.refresh_models(daily_df, str(tmp_path), learner=learner))
    scale_min = values.min()
    scale_range = np.ptp(values)
    scaled = list((values - scale_min) / scale_range)
    for _ in range(3):
        scaled.append(
            learner.predict(np.array(model["weights"]), np.array([scaled[-60:]]))[0]
        )
    forecast_df = models.forecast_from_store(daily_df, str(tmp_path), 3, learner)
    expected = np.array(scaled[-3:]) * scale_range + scale_min
    assert collect_column(forecast_df, "predicted_close", "step") == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("learner", [Autoregression(), Lstm()])
def test_constant_series_produces_constant_forecast(spark, learner):
    constant_df = create_daily_closes_df(spark, [7] * 61)
    forecast_df = predict.forecast(
        constant_df, fit_models(constant_df, learner), learner, 2
    )
    assert collect_column(forecast_df, "predicted_close", "step") == [7.0, 7.0]


@pytest.mark.parametrize(
    ("learner", "padded"),
    [(Autoregression(), False), (Autoregression(), True), (Lstm(), False)],
)
def test_segmented_series_produces_same_model(
    spark, tiny_dir, cut_series, learner, padded
):
    minute_df = closes.minute_closes(
        read_table(spark, tiny_dir, "minute_bars")
    ).checkpoint()
    expected = records(fit_models(minute_df, learner, padded))
    assert expected
    for segment_rows in (40, 90):
        cut_series(segment_rows)
        assert_same_rows(fit_models(minute_df, learner, padded), expected)


def test_stored_models_forecast_each_horizon_from_latest_closes(spark, tmp_path):
    # With all weight on the oldest of 60 closes, a model repeats the series with a lag of 60.
    weights = {1: [0.0] * 59 + [1.0], 2: [1.0] + [0.0] * 59}
    store = models.model_store(spark, str(tmp_path))
    rows = [
        ("AAA", "day", n, None, None, n, 0.0, 8.0, w, 0.0, 0.0)
        for n, w in weights.items()
    ]
    store.append(spark.createDataFrame(rows, store.schema))
    daily_df = create_daily_closes_df(spark, range(1, 71)).withColumnRenamed(
        "close", "close_price"
    )
    horizons = {"soon": ("day", 2), "far": ("month", 3)}
    stocks_df = create_stocks_df(spark, "AAA", "AAA", "B")
    forecast_df = models.forecast_horizons(str(tmp_path), daily_df, stocks_df, horizons)
    assert collect_sorted_tuples(forecast_df, *forecast_df.columns) == [
        ("AAA", "far", 0, None, None, None, None),
        ("AAA", "soon", 1, 2, 62, 70.0, 11.0),
        ("AAA", "soon", 2, 2, 62, 70.0, 12.0),
        ("B", "far", 0, None, None, None, None),
        ("B", "soon", 0, None, None, None, None),
    ]


def test_stored_model_forecast_covers_every_stock_and_horizon(
    spark, sample_dir, series
):
    steps = defaultdict(list)
    for row in records(
        forecasts.stored_model_forecast(spark, sample_dir).orderBy("step")
    ):
        steps[row["stock_symbol"], row["term"]].append(row)
    bar_counts_sql = """
        SELECT stock_symbol, count(bar_date) AS day, count(DISTINCT last_day(bar_date)) AS month
        FROM stocks LEFT JOIN (FROM daily_prices WHERE bar_date < '2025-11-25') USING (stock_symbol)
        GROUP BY 1"""
    for bar_counts in run_sql(sample_dir, bar_counts_sql):
        for term, (grain, horizon) in models.FORECAST_HORIZONS.items():
            first_step, *later_steps = steps.pop((bar_counts["stock_symbol"], term))
            if bar_counts[grain] <= 60:
                assert (first_step["step"], first_step["version"], later_steps) == (
                    0,
                    None,
                    [],
                )
                continue
            values = series[bar_counts["stock_symbol"], grain]
            assert (first_step["bar_count"], first_step["last_close"]) == (
                bar_counts[grain],
                values[-1],
            )
            assert (
                abs(first_step["predicted_close"] - values[-1])
                <= abs(np.diff(values)).max()
            )
            assert len(later_steps) + 1 == horizon
    assert not steps


def test_custom_model_can_be_column_expression_or_pandas_udf(spark):
    @F.pandas_udf("double")
    def extrapolate_linearly(windows: pd.Series) -> pd.Series:
        return windows.map(lambda window: 2 * window[-1] - window[-2])

    for model in (extrapolate_linearly, lambda window: window[59] * 2 - window[58]):
        timeline_df = predict.build_forecast_timeline(
            create_daily_closes_df(spark, range(1, 61)), model, {"day": 5}
        )
        assert collect_column(timeline_df, "close_price", "step") == list(range(1, 66))


@pytest.mark.parametrize(
    ("query", "grain", "rows"),
    [
        (forecasts.forecast_short_term, "day", 15),
        (forecasts.forecast_medium_long_term, "month", 17),
    ],
)
def test_forecasts_start_near_last_close(spark, sample_dir, series, query, grain, rows):
    by_symbol = defaultdict(list)
    for row in records(query(spark, sample_dir).orderBy("step")):
        by_symbol[row["stock_symbol"], grain].append(row)
    assert by_symbol
    assert by_symbol.keys() == {
        key for key in series if key[1] == grain and len(series[key]) > 60
    }
    for key, steps in by_symbol.items():
        assert len(steps) == rows
        assert steps[0]["last_close"] == series[key][-1]
        assert (
            abs(steps[0]["predicted_close"] - series[key][-1])
            <= abs(np.diff(series[key])).max()
        )
        assert np.isfinite([step["predicted_close"] for step in steps]).all()


def test_backtest_is_comparable_to_naive_baseline_without_holdout_leakage(
    spark, sample_dir, series
):
    result = forecasts.forecast_backtest(spark, sample_dir).toPandas()
    assert len(result) == 15 * sum(
        key[1] == "day" and len(series[key]) >= 76 for key in series
    )
    for row in result.itertuples():
        values = series[row.stock_symbol, "day"]
        assert (row.naive_close, row.actual_close) == (
            values[-16],
            values[row.step - 16],
        )
    errors = (
        result[["predicted_close", "naive_close"]]
        .sub(result["actual_close"], axis=0)
        .abs()
    )
    assert errors["predicted_close"].median() <= 1.1 * errors["naive_close"].median()

    prices = random_walk_with_momentum(120)
    original, perturbed = (
        collect_sorted_tuples(
            predict.backtest(create_daily_closes_df(spark, values), Autoregression()),
            "predicted_close",
        )
        for values in (prices, np.append(prices[:-15], prices[-15:] * 9))
    )
    assert original == perturbed


def test_rolling_predictions_use_sliding_windows_over_latest_minutes(
    spark, sample_dir, series
):
    result = records(forecasts.rolling_minute_predictions(spark, sample_dir))
    assert len(result) == 45 * sum(
        key[1] == "minute" and len(series[key]) >= 105 for key in series
    )
    errors = []
    for row in result:
        window = series[row["stock_symbol"], "minute"][-105:][row["window_no"] - 1 :][
            :61
        ]
        assert (row["last_close"], row["actual_close"]) == (window[-2], window[-1])
        if window.min() > 0:
            errors.append(
                np.abs([row["predicted_close"] - window[-1], window[-2] - window[-1]])
            )
    model_error, naive_error = np.sum(errors, axis=0)
    assert model_error != naive_error
    assert model_error <= 1.15 * naive_error


def test_rolling_predictions_have_no_target_leakage(spark, tiny_dir):
    minute_df = closes.with_recency_rank(
        closes.minute_closes(read_table(spark, tiny_dir, "minute_bars"))
    )
    perturbed_df = minute_df.withColumn(
        "close", F.expr("IF(age <= 26, close * 9, close)")
    )
    expected_df, actual_df = (
        predict.rolling_predictions(df.drop("age"), Autoregression())
        .where("window_no <= 20")
        .drop("actual_close")
        for df in (minute_df, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_model_version_increments_only_with_new_bars(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        """
        WITH runs AS (
            SELECT stock_symbol, run_date, count(*) AS bar_count, max(bar_date) AS last_bar_date
            FROM daily_prices
            JOIN (SELECT unnest(['2025-11-22', '2025-11-25', '2025-11-28'])::DATE AS run_date)
                ON bar_date < run_date
            GROUP BY 1, 2 HAVING bar_count > 60
            QUALIFY run_date = min(run_date) OVER (PARTITION BY stock_symbol, bar_count))
        SELECT *, row_number() OVER w AS version, lead(run_date) OVER w IS NULL AS is_current
        FROM runs WINDOW w AS (PARTITION BY stock_symbol ORDER BY run_date)""",
    )
    versions_df = forecasts.model_refresh(spark, sample_dir)
    assert_same_rows(versions_df.drop("naive_rmse", "train_rmse"), expected)
    assert versions_df.where("train_rmse > naive_rmse + 1e-9").isEmpty()


def test_retraining_is_idempotent_and_short_series_are_reported(spark, tmp_path):
    store_path = str(tmp_path / "models")
    report_path = str(tmp_path / "short")
    assert models.train_models(
        create_daily_closes_df(spark, range(60)), store_path, report_path
    ).isEmpty()
    assert collect_sorted_tuples(
        spark.read.parquet(report_path), "close_count", "closes_needed"
    ) == [(60, 61)]
    for _ in range(2):
        models.refresh_models(
            create_daily_closes_df(spark, range(90)), store_path, date(2025, 3, 20)
        )
    assert collect_sorted_tuples(
        models.model_versions(spark, store_path), "version", "window_count"
    ) == [(1, 18)]


@pytest.mark.parametrize(
    ("query", "value"),
    [
        (forecasts.price_model_training, "train_rmse"),
        (forecasts.lstm_model_training, "train_rmse"),
        (forecasts.forecast_medium_long_term, "predicted_close"),
        (forecasts.forecast_backtest, "predicted_close"),
        (forecasts.rolling_minute_predictions, "predicted_close"),
        (forecasts.trend_classifier, "rise_probability"),
    ],
)
def test_zero_constant_and_extreme_prices_produce_finite_results(
    spark, hostile_dir, query, value
):
    values = np.array(collect_sorted_tuples(query(spark, hostile_dir), value), float)
    assert len(values)
    assert np.isfinite(values).all()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_trend_model_auc_is_comparable_to_last_return_baseline(spark, sample_dir):
    examples = run_sql(
        sample_dir,
        f"""
        SELECT stock_symbol, bar_date, change, lead(close_price) OVER w > close_price AS rose
        FROM ({shared_sql.DAILY_RETURNS}) WINDOW w AS (PARTITION BY stock_symbol ORDER BY bar_date)
        QUALIFY row_number() OVER w > 60 AND rose IS NOT NULL AND change IS NOT NULL
            AND bar_date >= '2025-10-01'""",
    )
    scored = forecasts.trend_classifier(spark, sample_dir).toPandas()
    joined = scored.merge(pd.DataFrame(examples))
    assert len(joined) == len(scored) == len(examples)
    assert joined["rise_probability"].between(0, 1).all()
    baseline_auc = area_under_curve(joined["change"], joined["rose"])
    assert area_under_curve(joined["rise_probability"], joined["rose"]) > max(
        0.5, baseline_auc - 0.02
    )


def test_trend_model_predicts_50_percent_without_training_examples(
    spark, tiny_dir, tmp_path
):
    daily_df = read_table(spark, tiny_dir, "daily_prices")
    scored_df = classify_trends(daily_df, date(1999, 1, 1), str(tmp_path / "model"))
    assert set(collect_sorted_tuples(scored_df, "rise_probability")) == {(0.5,)}


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    first_run, second_run = (
        records(forecasts.stock_clusters(spark, sample_dir)) for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    result = pd.DataFrame(first_run)
    profiles = run_sql(
        sample_dir,
        f"""
        SELECT stock_symbol, stddev_samp(change) AS volatility,
            ln(1 + avg(greatest(volumes, 0))) AS log_volume
        FROM ({shared_sql.DAILY_RETURNS}) GROUP BY 1 HAVING count(change) >= 60""",
    )
    assert_same_rows(result.drop(columns="cluster_id").to_dict("records"), profiles)

    features = result[["volatility", "log_volume"]]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(result["cluster_id"]).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) + 1 == result["cluster_id"]).all()
    assert squared_distances.min(axis=1).sum() <= (standardized**2).to_numpy().sum() / 2


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([], []), ([3.0], [1]), ([0.0, 0.0, 1e-4, 2e-4, 900.0], [1, 1, 2, 3, 4])],
)
def test_small_input_gets_one_cluster_per_distinct_point(spark, values, clusters):
    rows = [(f"S{i}", value, 0.1) for i, value in enumerate(values)]
    profiles_df = spark.createDataFrame(
        rows, "stock_symbol STRING, x DOUBLE, constant DOUBLE"
    )
    assert (
        collect_column(
            cluster_stocks(profiles_df, ["x", "constant"]), "cluster_id", "x"
        )
        == clusters
    )
