"""Key-based DataFrame operations: deduplication, lookups, upserts and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import json
from tickloom.settings import SHUFFLE_PARTITIONS

BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 32

# Limits for an IN filter pushed down to a scan: the number of values and the size of each.
LISTED_VALUES = 1000
LISTED_VALUE_BYTES = 256


def latest(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``."""
    return _first_row_per_key(df, keys, [F.desc(name) for name in order])


def earliest(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``."""
    return _first_row_per_key(df, keys, [F.asc(name) for name in order])


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    # Spark plans this as a partial group limit: each task keeps one row per key before the
    # shuffle, so a skewed key costs no more than any other.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def lookup(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df`` (a semi join). Unmatched keys are ignored."""
    return df.join(keys_df.select(*keys), list(keys), "left_semi").selectExpr(
        *df.columns
    )


def pruned_lookup(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``lookup`` on a large table, given a batch that is cheap to read again.

    Batch statistics are collected first. The min/max key range lets the scan skip files, such as
    those of earlier days, and if the keys are small enough to broadcast, the table is not shuffled.
    """
    size_expr = F.sum(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ROW)
    bounds = (
        json.encode(*(agg_func(key).alias(key) for key in keys))
        for agg_func in (F.min, F.max)
    )
    size_bytes, *bounds = batch.agg(size_expr, *bounds).first()
    keys_df = batch.select(*keys)
    lower, upper = (
        json.decode_trusted(F.lit(bound), keys_df.schema) for bound in bounds
    )
    for key in keys:
        stored = stored.filter(F.col(key).between(lower[key], upper[key]))
    return lookup(
        stored,
        F.broadcast(keys_df) if (size_bytes or 0) <= BROADCAST_BYTES else keys_df,
        keys,
    )


def build_pushdown_filter(batch: DataFrame, key: str) -> Column:
    """Build an IN filter on the batch's values of the string column ``key``, for data skipping.

    Unlike a range filter, it lets Parquet dictionary filtering skip data between requested values.
    If the values are too many or too long to list, the filter is always true.
    """
    short_value = F.when(F.octet_length(key) <= LISTED_VALUE_BYTES, F.col(key))
    distinct_values = batch.dropna(subset=[key]).select(short_value).distinct()
    values = [value for (value,) in distinct_values.take(LISTED_VALUES + 1)]
    return (
        F.lit(True)
        if None in values or len(values) > LISTED_VALUES
        else F.col(key).isin(values)
    )


def anti_join(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``known``."""
    return df.join(known.select(*keys), list(keys), "left_anti").selectExpr(*df.columns)


def flag_key_exists(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` for whether ``key`` exists in ``parent``, where it must be unique."""
    joined = df.join(parent.select(key, F.lit(True).alias(flag)), key, "left")
    return joined.selectExpr(*df.columns, f"{flag} IS NOT NULL AS {flag}")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with rows inserted or replaced from ``updates``, which has unique keys."""
    return anti_join(target, updates, keys).unionByName(updates)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with full shuffle parallelism, for small but compute-heavy groups."""
    return df.repartition(SHUFFLE_PARTITIONS.get(df.sparkSession), *keys)


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by ``reject_reason``, dropping it from accepted rows."""
    accepted = validated.filter("reject_reason IS NULL").drop("reject_reason")
    return accepted, validated.filter("reject_reason IS NOT NULL")
