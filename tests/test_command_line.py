"""Tests for the CLI and the jobs and services it runs."""

from pathlib import Path
from unittest import mock

import pytest

from tests.support import assert_same_rows, run_sql
from tickloom.__main__ import COMMANDS, main
from tickloom.jobs.daily_bars import monthly_store
from tickloom.plans.loads_sql import END_OF_DAY_REFRESH

# CLI arguments for each job and service, mapped to one output it must populate.
CLI_CASES = {
    "job backfill_daily --as-of 2025-11-28": "topics/daily_bars",
    "job load_daily --as-of 2025-11-28 --start 2025-11-01": "tables/monthly",
    "job load_minutes": "tables/minutes",
    "job load_files --folder FILES": "tables/prices",
    "job answer_requests": "topics/orders_raw",
    "job update_holdings": "tables/holdings",
    "job retrain --as-of 2025-11-28": "tables/models",
    "job forecast": "tables/forecasts",
    "service order_flow --once": "tables/live_orders",
    "service matching --once": "topics/matched_orders",
    "service order_state --once": "tables/order_history",
    "service trade_archive --once": "tables/trades",
    "service candles --once": "topics/candles",
    "service day_candles --once": "topics/day_candles",
    "service price_alerts --once": "tables/price_alerts",
    "service volume_alerts --once": "topics/volume_alerts",
    "service indicators --once": "topics/indicators",
    "service lockouts --once": "tables/lockouts",
}


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with mock.patch("tickloom.__main__.build_session", return_value=spark):
        yield


@pytest.fixture(scope="module")
def warehouse_after(side_by_side, sample_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("site")
    (root / "files/minute/Power").mkdir(parents=True)
    (root / "files/minute/Power/QX7.csv").write_text(
        "header\n,2025-11-28 09:15:00,1,1,1,1,1"
    )

    def run_command(line: str) -> Path:
        command, name, *options = line.split()
        options = [str(root / "files") if arg == "FILES" else arg for arg in options]
        main([command, name, sample_dir, str(root / name), *options])
        return root / name

    return side_by_side(run_command, "line")


@pytest.mark.parametrize("line", CLI_CASES)
def test_jobs_and_services_populate_warehouse(spark, warehouse_after, line):
    assert not spark.read.parquet(
        str(warehouse_after(line) / CLI_CASES[line])
    ).isEmpty()


def test_daily_job_monthly_bars_match_reference_sql(spark, sample_dir, tmp_path):
    main(["job", "load_daily", sample_dir, str(tmp_path), "--as-of", "2025-11-28"])
    monthly_df = monthly_store(spark, f"{tmp_path}/tables/monthly").read()
    assert_same_rows(monthly_df, run_sql(sample_dir, END_OF_DAY_REFRESH))
    published_count = spark.read.parquet(f"{tmp_path}/topics/daily_bars").count()
    assert published_count == sum(row.new_bars for row in monthly_df.collect())


def test_forecast_uses_models_saved_by_retrain(spark, tiny_dir, tmp_path):
    main(["job", "retrain", tiny_dir, str(tmp_path), "--as-of", "2025-11-25"])
    model_paths = sorted((tmp_path / "tables/models").rglob("*"))
    main(["job", "forecast", tiny_dir, str(tmp_path)])
    forecasts_df = spark.read.parquet(f"{tmp_path}/tables/forecasts")
    assert not forecasts_df.filter("step = 15 AND version = 1").isEmpty()
    assert sorted((tmp_path / "tables/models").rglob("*")) == model_paths


def test_list_prints_all_queries_jobs_and_services(capsys):
    main(["list"])
    listed_commands = [
        line.split()[:2] for line in capsys.readouterr().out.splitlines()
    ]
    queries = [["query", name] for name in COMMANDS["query"]]
    assert listed_commands == queries + [line.split()[:2] for line in CLI_CASES]


def test_query_writes_result_to_output_path(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "ranges")
    main(
        [
            "query",
            "missing_bar_ranges",
            tiny_dir,
            "--as-of",
            "2026-01-05",
            "--output",
            output,
        ]
    )
    assert {str(row.to_date) for row in spark.read.parquet(output).collect()} == {
        "2026-01-05"
    }


@pytest.mark.parametrize(
    "words", ["query weekly_bars in --as-of 2026-01-05", "job retrain in out"]
)
def test_rejects_unexpected_or_missing_argument(capsys, words):
    with pytest.raises(SystemExit):
        main(words.split())
    assert "as_of" in capsys.readouterr().err
