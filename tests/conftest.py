"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.hostile_tables import EdgeCaseTableGenerator
from tickloom import settings
from tickloom.session import build_session
from tickloom.workspace import get_shared_root

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny plans, so favor fast compilation over optimized code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Far from both UTC and market time, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    get_shared_root(session)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the mid-sized dataset path, preferring the variant with extra nulls and duplicates."""
    dirty_dir = data_root / "odd"
    return str(dirty_dir if dirty_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("hostile")
    EdgeCaseTableGenerator(seed=1).write(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a function concurrently for the module's selected cases, as each mostly waits on Spark.

    Call with the function and the cases' parameter names to get a callable that blocks until a
    given case's result is ready. Modules using this fixture must not change the session config.
    """

    def submit_cases(func, *param_names: str):
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        cases = (test.callspec.params for test in tests if hasattr(test, "callspec"))
        case_args = [
            tuple(map(case.get, param_names))
            for case in cases
            if case.keys() == set(param_names)
        ]
        futures = {args: pool.submit(func, *args) for args in case_args}
        return lambda *args: futures[args].result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override size limits for the duration of one test."""
    overridden_keys = []

    def set_limit(setting: settings.Setting, value: int) -> None:
        spark.conf.set(setting.key, value)
        overridden_keys.append(setting.key)

    yield set_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def cut_series(configure):
    """Force series longer than the given row count to be split into segments."""

    def set_segment_rows(num_rows: int) -> None:
        configure(settings.MIN_SEGMENT_ROWS, num_rows)
        configure(settings.MAX_SEGMENT_ROWS, num_rows)

    return set_segment_rows
