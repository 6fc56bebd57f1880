"""Window calculations that stay parallel on skewed keys.

``Window.partitionBy(key)`` sends all of a key's rows through one task. ``Series`` does that only
for keys that fit in a task. Skewed keys are range-partitioned into consecutive *segments* that run
in parallel. Each segment receives the state it needs from preceding segments: their partial
aggregates for a running aggregate, or their last rows for a sliding window. Results do not depend
on the segment boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.settings import MAX_SEGMENT_ROWS, MIN_SEGMENT_ROWS, SHUFFLE_PARTITIONS
from tickloom.workspace import checkpoint

SEGMENT = "_segment"
IS_LOOKBACK = "_lead_in"

# Row counts per key are estimated from a sample with about this many rows per segment.
_SAMPLES_PER_SEGMENT = 250
_MAX_BROADCAST_KEYS = 100_000

# Segments are hash-partitioned, so the load is balanced only with several segments per task.
_SEGMENTS_PER_TASK = 4

# How each running aggregate merges a segment's local value with that of the preceding segments.
_COMBINE = {
    F.sum: lambda local, preceding: F.coalesce(preceding + local, local, preceding),
    F.max: F.greatest,
    F.min: F.least,
}

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per key.

    Keys must be non-null, and ``order`` must be unique within a key. Calculations add columns and
    can be chained, sharing one shuffle; each may read only the original input columns.

    ``short`` holds the series that fit in a task and ``long`` the skewed ones, with the columns
    added so far. ``segments`` is the checkpointed input of ``long``. Both ``long`` and ``segments``
    are ``None`` if no series was split.
    """

    keys: list[str]
    order: list[str]
    short: DataFrame
    long: DataFrame | None = None
    segments: DataFrame | None = None
    descending: bool = False
    # Number of lookback rows currently prepended to each segment of ``long``.
    lead_in: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: bool = False,
        segment_rows: int | None = None,
    ) -> Self:
        """Detect skewed keys and split them into segments. Without keys, ``df`` is one series."""
        series = cls(list(keys), list(order), df, descending=descending)
        if not keys:
            return series._cut(
                df.filter("false"), df, SHUFFLE_PARTITIONS.get(df.sparkSession)
            )
        skewed_keys, segment_count = _find_skewed_keys(df, series.keys, segment_rows)
        if skewed_keys is None:
            return series
        short = df.join(skewed_keys, series.keys, "left_anti").selectExpr(*df.columns)
        return series._cut(
            short, df.join(skewed_keys, series.keys, "left_semi"), segment_count
        )

    @classmethod
    def bounded(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Create series of bounded length, such as one row per date, without skew detection."""
        return cls(list(keys), list(order), df)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.long is None:
            return self.short
        return self.short.unionByName(self.own_rows().drop(SEGMENT))

    @property
    def segment_keys(self) -> list[str]:
        """The columns that identify a segment."""
        return [*self.keys, SEGMENT]

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        long = None if self.long is None else self.long.withColumns(columns)
        return replace(self, short=self.short.withColumns(columns), long=long)

    def trailing(
        self, lookback: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> Self:
        """Add window columns that read at most ``lookback`` preceding rows."""
        short = self.short.withColumns(columns(self._window(self.keys)))
        if self.long is None:
            return replace(self, short=short)
        long = self.with_lead_in(lookback).withColumns(
            columns(self._window(self.segment_keys))
        )
        return replace(
            self, short=short, long=long, lead_in=max(lookback, self.lead_in, 1)
        )

    def running(
        self,
        within: Sequence[str] = (),
        inclusive: bool = True,
        **aggregates: Aggregate,
    ) -> Self:
        """Add running aggregates, each given as ``name=(F.sum | F.max | F.min, value)``.

        The window is further partitioned by the ``within`` columns, which must be non-null. Its
        frame covers all preceding rows, plus the current row if ``inclusive``.
        """

        def build_running_columns(keys: list[str]) -> dict[str, Column]:
            frame = self._window([*keys, *within]).rowsBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            return {
                name: func(value).over(frame)
                for name, (func, value) in aggregates.items()
            }

        short = self.short.withColumns(build_running_columns(self.keys))
        if self.long is None:
            return replace(self, short=short)

        group_keys = [*self.segment_keys, *within]
        preceding = self._across_segments(*within).rowsBetween(
            Window.unboundedPreceding, -1
        )
        funcs = {name: func for name, (func, _) in aggregates.items()}
        partial_aggs = self.segments.groupBy(*group_keys).agg(
            *(func(value).alias(name) for name, (func, value) in aggregates.items())
        )
        carry = F.struct(
            *(func(name).over(preceding).alias(name) for name, func in funcs.items())
        )
        combined = {
            name: _COMBINE[func](F.col(name), F.col("_carry")[name])
            for name, func in funcs.items()
        }
        long = (
            self.own_rows()
            .withColumns(build_running_columns(self.segment_keys))
            .join(partial_aggs.select(*group_keys, carry.alias("_carry")), group_keys)
            .withColumns(combined)
            .drop("_carry")
        )
        return replace(self, short=short, long=long, lead_in=0)

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each series."""
        return self.running(**{name: (F.sum, F.lit(1))})

    def own_rows(self) -> DataFrame:
        """Return ``long`` without its lookback rows."""
        return (
            self.long.filter(~F.col(IS_LOOKBACK)).drop(IS_LOOKBACK)
            if self.lead_in
            else self.long
        )

    def with_lead_in(self, lookback: int) -> DataFrame:
        """Return ``long`` with the preceding ``lookback`` rows copied into each segment.

        The copies are flagged by ``IS_LOOKBACK``. They can come from several segments, as nothing
        guarantees that the previous one has enough rows.
        """
        lookback = max(lookback, 1)
        if lookback <= self.lead_in:
            return self.long
        window = self._across_segments()
        offsets = (
            self.segments.groupBy(*self.segment_keys)
            .count()
            .withColumn("end", F.sum("count").over(window))
        )
        start = F.struct(
            F.col(SEGMENT).alias("segment"), F.expr("end - count AS start")
        )
        copy_counts = (
            offsets.withColumn(
                "later", F.collect_list(start).over(window.rowsBetween(1, lookback))
            )
            .select(*self.segment_keys, "end", F.inline("later"))
            .selectExpr(
                *self.segment_keys,
                "segment AS _to",
                f"{lookback} - (start - end) AS _needed",
            )
            .filter("_needed > 0")
        )
        reverse_row_number = F.row_number().over(
            self._window(self.segment_keys, reverse=True)
        )
        lookback_df = (
            self.segments.withColumn("_from_end", reverse_row_number)
            .filter(F.col("_from_end") <= lookback)
            .join(copy_counts, self.segment_keys)
            .filter("_from_end <= _needed")
            .withColumns({SEGMENT: F.col("_to"), IS_LOOKBACK: F.lit(True)})
            .drop("_from_end", "_to", "_needed")
        )
        original_df = self.own_rows().withColumn(IS_LOOKBACK, F.lit(False))
        return original_df.unionByName(lookback_df, allowMissingColumns=True)

    def _cut(self, short: DataFrame, long: DataFrame, segment_count: int) -> Self:
        # Range bounds are sampled, so checkpoint to give every consumer the same segments.
        partitioned = long.repartitionByRange(
            segment_count, *self.keys, *self._sort_order()
        )
        segments = checkpoint(partitioned.withColumn(SEGMENT, F.spark_partition_id()))
        return replace(self, short=short, long=segments, segments=segments)

    def _sort_order(self, reverse: bool = False) -> list[Column]:
        direction = F.asc if self.descending == reverse else F.desc
        return [direction(name) for name in self.order]

    def _window(self, keys: list[str], reverse: bool = False) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self._sort_order(reverse))

    def _across_segments(self, *within: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(SEGMENT)


def _find_skewed_keys(
    df: DataFrame, keys: list[str], segment_rows: int | None
) -> tuple[DataFrame | None, int]:
    """Return the keys too large for one segment, if any, and their total segment count."""
    spark = df.sparkSession
    min_rows = segment_rows or MIN_SEGMENT_ROWS.get(spark)
    max_rows = segment_rows or MAX_SEGMENT_ROWS.get(spark)
    fraction = min(1.0, _SAMPLES_PER_SEGMENT / min_rows)
    sample = df.select(*keys).sample(fraction, seed=0)
    lengths = (
        sample.groupBy(*keys).agg((F.count("*") / fraction).alias("length")).persist()
    )
    try:
        total_rows, max_length = lengths.agg(F.sum("length"), F.max("length")).first()
        rows_per_partition = (total_rows or 0) / SHUFFLE_PARTITIONS.get(spark)
        skew_threshold = max(min_rows, min(max_rows, rows_per_partition))
        if (max_length or 0) <= skew_threshold:
            return None, 0
        skewed_lengths = checkpoint(lengths.filter(F.col("length") > skew_threshold))
    finally:
        lengths.unpersist()

    key_count, skewed_row_count = skewed_lengths.agg(
        F.count("*"), F.sum("length")
    ).first()
    skewed_keys = skewed_lengths.select(*keys)
    if key_count <= _MAX_BROADCAST_KEYS:
        skewed_keys = F.broadcast(skewed_keys)
    segment_size = max(min_rows, min(max_rows, rows_per_partition / _SEGMENTS_PER_TASK))
    return skewed_keys, math.ceil((skewed_row_count or segment_size) / segment_size)


def asof_join_forward(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    min_time: Column,
    time_col: str,
) -> DataFrame:
    """Forward as-of join: add ``next``, the key's first target with ``time_col >= min_time``.

    ``next`` is a struct of the target's non-key columns, or null. Both sides need a ``seq`` column
    to break ties. They are unioned and scanned in descending order, which avoids a range join.
    """
    value_cols = [
        name for name in targets.columns if name not in (*keys, time_col, "seq")
    ]
    candidates = targets.select(
        *keys,
        "seq",
        F.col(time_col).alias("_at"),
        F.struct(time_col, "seq", *value_cols).alias("_target"),
    )
    merged = (
        df.withColumn("_at", min_time)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_is_target", F.isnotnull("_target"))
    )
    series = Series.of(merged, keys, ["_at", "_is_target", "seq"], descending=True)
    joined = series.running(next=(F.min, "_target")).rows
    return joined.filter("NOT _is_target").drop("_at", "_target", "_is_target")
