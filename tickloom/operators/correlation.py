"""Find pairs of stocks in the same sector with correlated daily returns.

Candidate pairs are never materialized as rows. Each sector is split into blocks of stocks, and a
task correlates two blocks with a few matrix products, emitting only the qualifying pairs. The
result is exact at any scale. Locality-sensitive hashing would prune little: stocks in one sector
are already correlated, so at a threshold of 0.6 most of their pairs would collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import keyed
from tickloom.operators.market import MIN_RETURNS, with_returns
from tickloom.operators.stocks import with_sector
from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, materialize_for_join

_PAIR_SCHEMA = "symbol_a STRING, symbol_b STRING, sector STRING, shared_days BIGINT, correlation DOUBLE"

# Treat returns as constant when their variance is within the rounding error of their squares.
_VARIANCE_EPSILON = 1e-12

# Bound task memory: apart from six sums per pair, matrices are limited to batch size x block size.
_DATE_BATCH_SIZE = 256
_STOCK_BATCH_SIZE = 128


def correlated_pairs(
    daily: DataFrame,
    stocks: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_RETURNS,
    block_size: int = 1024,
) -> DataFrame:
    """Return same-sector pairs with correlation >= ``threshold`` over at least ``min_days``."""
    returns = with_returns(daily).dropna(subset=["daily_return"])
    point = F.struct(
        F.unix_date("bar_date").alias("day"), F.col("daily_return").alias("change")
    )
    histories = returns.groupBy(SYMBOL).agg(F.collect_list(point).alias("points"))
    histories = checkpoint(
        with_sector(histories.filter(F.size("points") >= min_days), stocks)
    )

    sector_sizes = materialize_for_join(
        histories.groupBy("sector").agg(F.count("*").alias("members"))
    )
    tile_keys = ["sector", "first_block", "second_block"]
    tiles = (
        histories.join(sector_sizes, "sector")
        .withColumn("blocks", F.ceil(F.col("members") / block_size))
        .withColumn("block", F.pmod(F.xxhash64(SYMBOL), "blocks"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .select(*tile_keys, "block", SYMBOL, "points")
    )
    return (
        keyed.spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _correlate(tile, threshold, min_days), _PAIR_SCHEMA)
    )


def _flatten(points: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the point lists into arrays of row indices, days and returns."""
    days, returns = points.flatten().flatten()
    return (
        pc.list_parent_indices(points).to_numpy(),
        days.to_numpy(),
        returns.to_numpy(),
    )


def _iter_dense_chunks(points: pa.Array) -> Iterator[np.ndarray]:
    """Yield a stock-by-date presence mask and return matrix for each batch of dates."""
    row_indices, days, returns = _flatten(points)
    calendar, stock_counts = np.unique(days, return_counts=True)
    calendar = calendar[stock_counts > 1]
    for start in range(0, len(calendar), _DATE_BATCH_SIZE):
        dates = calendar[start : start + _DATE_BATCH_SIZE]
        in_batch = np.isin(days, dates)
        cells = row_indices[in_batch], np.searchsorted(dates, days[in_batch])
        chunk = np.zeros((2, len(points), len(dates)))
        chunk[0][cells], chunk[1][cells] = 1, returns[in_batch]
        yield chunk


def _correlate(tile: pa.Table, threshold: float, min_days: int) -> pa.Table:
    """Return the qualifying pairs across two blocks, or within one, using their shared dates."""
    tile = tile.sort_by(SYMBOL)
    block_ids = tile["block"].to_numpy()
    first_block = tile["first_block"][0].as_py()
    second_block = tile["second_block"][0].as_py()
    left = np.flatnonzero(block_ids == first_block)
    right = np.flatnonzero(block_ids == second_block)
    left_batches = np.split(
        left, range(_STOCK_BATCH_SIZE, len(left), _STOCK_BATCH_SIZE)
    )
    batch_sums = [np.zeros((6, len(batch), len(right))) for batch in left_batches]
    for present, returns in _iter_dense_chunks(tile["points"].combine_chunks()):
        y = returns[right].T
        has_y = present[right].T
        has_returns = present.any(axis=1)
        y_squared = y**2
        for batch, sums in zip(left_batches, batch_sums, strict=True):
            active_idx = np.flatnonzero(has_returns[batch])
            x = returns[batch[active_idx]]
            has_x = present[batch[active_idx]]
            factors = zip(
                (has_x, x, has_x, x**2, has_x, x),
                (has_y, has_y, y, has_y, y_squared, y),
            )
            for total, (lhs, rhs) in zip(sums, factors, strict=True):
                total[active_idx] += lhs @ rhs

    pairs = []
    for batch, (shared_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy) in zip(
        left_batches, batch_sums
    ):
        with np.errstate(divide="ignore", invalid="ignore"):
            ss_x, ss_y = (
                sum_xx - sum_x**2 / shared_days,
                sum_yy - sum_y**2 / shared_days,
            )
            correlation = (sum_xy - sum_x * sum_y / shared_days) / np.sqrt(ss_x * ss_y)
        has_variance = (ss_x > _VARIANCE_EPSILON * sum_xx) & (
            ss_y > _VARIANCE_EPSILON * sum_yy
        )
        qualifies = (
            (shared_days >= min_days) & has_variance & (correlation >= threshold)
        )
        if first_block == second_block:
            qualifies &= batch[:, None] < right
        left_idx, right_idx = np.nonzero(qualifies)
        pairs.append(
            (
                batch[left_idx],
                right[right_idx],
                shared_days[qualifies],
                correlation[qualifies],
            )
        )

    *pair_indices, shared_days, correlation = map(
        np.concatenate, zip(*pairs, strict=True)
    )
    a_idx, b_idx = np.sort(pair_indices, axis=0)
    return pa.table(
        {
            "symbol_a": tile[SYMBOL].take(a_idx),
            "symbol_b": tile[SYMBOL].take(b_idx),
            "sector": tile["sector"].take(a_idx),
            "shared_days": shared_days.astype(np.int64),
            "correlation": np.minimum(correlation, 1.0),
        }
    )
