"""Test helpers for building small inputs and comparing results."""

import importlib
import io
import math
from collections.abc import Iterable
from contextlib import AbstractContextManager, redirect_stdout
from datetime import UTC, datetime, timedelta
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.catalog import Query
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.settings import Setting
from tickloom.sources.folders import Folder

ARROW_BATCH_ROWS = Setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
FILE_SPLIT_BYTES = Setting("spark.sql.files.maxPartitionBytes", 2**27)

# 09:15 on a Friday in the market's time zone.
MARKET_OPEN = datetime(2025, 11, 28, 2, 15, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``MARKET_OPEN``."""
    return MARKET_OPEN + timedelta(seconds=seconds)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create an input table DataFrame. Missing fields are null, and ``seq`` counts from 1."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    numbered = ({"seq": seq, **row} for seq, row in enumerate(rows, 1))
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in numbered], schema
    )


def create_stocks_df(
    spark: SparkSession, *symbols: str, sector: str = "Lenders"
) -> DataFrame:
    """Create a ``stocks`` DataFrame with the given symbols, all in one sector."""
    rows = (
        {
            "stock_id": stock_id,
            "stock_symbol": symbol,
            "stock_name": symbol,
            "major": sector,
        }
        for stock_id, symbol in enumerate(symbols)
    )
    return table(spark, "stocks", rows)


def trade(
    seconds: float, price: float | None, quantity: int | None = 100, **overrides
) -> dict:
    """Build a trade record. The symbol defaults to AAA."""
    defaults = {
        "stock_symbol": "AAA",
        "matched_price": price,
        "matched_quantity": quantity,
    }
    return {**defaults, "trade_timestamp": at(seconds), **overrides}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(table_path: str) -> AbstractContextManager:
    """Patch ``Folder.rename`` to raise ``Stopped`` just before a write to this table commits."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, old_name: str, new_name: str) -> None:
        if folder.path == table_path:
            raise Stopped
        original_rename(folder, old_name, new_name)

    return mock.patch.object(Folder, "rename", rename_or_fail)


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]


def collect_column(df: DataFrame, column: str, order_by: str = "seq") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[column] for row in records(df.orderBy(order_by))]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its file scans."""
    df.collect()
    rows_by_scan = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            rows_by_scan[node.id()] = node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return sum(rows_by_scan.values())


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_reference_sql(query: Query) -> str | None:
    """Return a catalog query's reference SQL from its companion ``_sql`` module, if defined."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        diff_cols = [
            col for col in actual_row if not _close(actual_row[col], expected_row[col])
        ]
        assert (
            not diff_cols
        ), f"{diff_cols} differ:\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    exact_fields, float_fields = [], []
    for column, value in sorted(row.items()):
        if isinstance(value, float):
            float_fields.append((column, f"{value:.6g}"))
        elif value is not None and not isinstance(value, list | dict):
            exact_fields.append((column, value))
    return exact_fields, float_fields


def _close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
