"""Test catalog queries against their reference SQL on realistic and edge-case data."""

import pytest

from tests.support import assert_same_rows, records, run_sql, get_reference_sql
from tickloom.catalog import named_queries

QUERIES = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def both_results(spark, side_by_side, sample_dir, hostile_dir):
    def run_query_and_reference(
        tables: str, name: str
    ) -> tuple[list[dict], list[dict]]:
        data_dir = {"sample": sample_dir, "hostile": hostile_dir}[tables]
        return records(QUERIES[name](spark, data_dir)), run_sql(
            data_dir, get_reference_sql(QUERIES[name])
        )

    return side_by_side(run_query_and_reference, "tables", "name")


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(both_results, tables, name):
    result, expected = both_results(tables, name)
    assert expected, "the tables should exercise every query"
    assert_same_rows(result, expected)
    assert list(result[0]) == list(expected[0])
