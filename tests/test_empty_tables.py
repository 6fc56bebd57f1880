"""Tests that every query handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from tickloom.catalog import named_queries
from tickloom.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        schema = pq.read_schema(f"{tiny_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def result_of(spark, side_by_side, empty_dir):
    return side_by_side(
        lambda name: named_queries()[name](spark, empty_dir).collect(), "name"
    )


@pytest.mark.parametrize("name", named_queries())
def test_empty_input_returns_empty_result(result_of, name):
    assert result_of(name) == []
