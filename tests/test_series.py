"""Test that Series matches standard window functions while splitting skewed keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, records
from tickloom.operators.series import SEGMENT, Series, asof_join_forward


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame with one hot key, null values, and about half the rows tied on time."""
    rng = random.Random(1)
    data = [
        (
            rng.choices(["hot", "warm", "a", "b"], [30, 10, 1, 1])[0],
            rng.choice([50, rng.randrange(100)]),
            seq,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for seq in range(400)
    ]
    return spark.createDataFrame(
        data, "key STRING, time INT, seq INT, value INT"
    ).checkpoint()


def reference_window(descending: bool = False, keys=("key",)):
    direction = F.desc if descending else F.asc
    return Window.partitionBy(*keys).orderBy(direction("time"), direction("seq"))


def test_short_series_are_not_segmented(rows):
    assert Series.of(rows, ["key"], ["time", "seq"]).long is None


def test_segment_size_is_bounded_with_tied_times(rows):
    series = Series.of(rows, ["key"], ["time", "seq"], segment_rows=40)
    assert {row["key"] for row in records(series.short)} == {"a", "b"}
    assert (
        series.long.groupBy("key", SEGMENT).count().agg(F.max("count")).first()[0] <= 50
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rolling_windows_span_multiple_segments(rows, descending):
    def build_window_columns(window):
        return {
            "before": F.lag("value", 45).over(window),
            "recent": F.collect_list("seq").over(window.rowsBetween(-45, 0)),
        }

    series = Series.of(rows, ["key"], ["time", "seq"], descending, segment_rows=20)
    expected_df = rows.withColumns(build_window_columns(reference_window(descending)))
    assert_same_rows(series.trailing(45, build_window_columns).rows, expected_df)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_accumulate_across_segments(rows, keys, inclusive):
    agg_funcs = {"total": F.sum, "most": F.max, "least": F.min}
    window = reference_window(keys=keys).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected_df = rows.withColumns(
        {name: func("value").over(window) for name, func in agg_funcs.items()}
    )
    series = Series.of(rows, keys, ["time", "seq"], segment_rows=30)
    aggregates = {name: (func, "value") for name, func in agg_funcs.items()}
    assert_same_rows(
        series.running(inclusive=inclusive, **aggregates).rows, expected_df
    )


def test_asof_join_matches_first_row_at_or_after_lookup_time(rows, cut_series):
    cut_series(60)
    all_rows = records(rows)
    expected = []
    for row in all_rows:
        candidates = [
            (other["time"], other["seq"])
            for other in all_rows
            if other["key"] == row["key"] and other["time"] >= row["time"] + 7
        ]
        expected.append(
            {"seq": row["seq"], "found": min(candidates)[1] if candidates else None}
        )
    joined_df = asof_join_forward(rows, rows, ["key"], F.col("time") + 7, "time")
    assert_same_rows(joined_df.selectExpr("seq", "next.seq AS found"), expected)
