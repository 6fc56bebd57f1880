"""Range-partition records into size-balanced shards using sampled splitters (range boundaries).

Uses only the DataFrame API. Keys are sampled in proportion to record size, and the sample quantiles
split the key space into many more ranges than shards. Exact range sizes are then computed, and
oversized ranges are resampled and subdivided. Each shard consists of consecutive ranges, and no
task ever sorts more than a range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickloom.llm.steps import settle
from tickloom.settings import SHUFFLE_PARTITIONS

# Target range count: enough to balance the shards and keep every task busy, up to a fixed cap.
RANGES_PER_SHARD = 128
RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 16

SAMPLES_PER_RANGE = 8
MAX_PASSES = 4

# A range is oversized when it exceeds this multiple of the target range size.
RANGE_SKEW_FACTOR = 3

# Records with the same key are co-located unless they exceed this fraction of a shard.
MAX_GROUP_FRACTION = 1 / 8


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, tie_breaker: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous ``slot`` index within it, both in ``key`` order.

    Shards are balanced by ``size``. Records with equal keys go to the same shard, except for skewed
    keys, which are split by ``tie_breaker``. Results are deterministic for any input partitioning.

    Null keys and tie breakers sort first, and sizes that are null or below 1 count as 1. Records
    with the same key and tie breaker share a shard but get distinct slots. Shards may be empty if
    records are few or very large, and empty input returns empty output. Existing ``shard`` and
    ``slot`` columns are overwritten; all other columns are preserved.
    """
    if not 0 < num_shards <= MAX_RANGES // 4:
        raise ValueError(f"shards must be between 1 and {MAX_RANGES // 4}")
    records = df.select(
        F.struct("*").alias("record"),
        F.struct(key.alias("key"), tie_breaker.alias("tie")).alias("point"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    weighted_keys = settle(records.select("point", "size"))
    num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
    num_ranges = min(
        max(num_shards * RANGES_PER_SHARD, num_partitions * RANGES_PER_PARTITION),
        MAX_RANGES,
    )
    splitters, ranges = _compute_ranges(weighted_keys, num_ranges, num_shards)

    range_window = Window.partitionBy("range").orderBy("point")
    assigned = (
        records.withColumn("range", _range_index(splitters)).withColumn(
            "place", F.row_number().over(range_window) - 1
        )
        # Safe to broadcast: the mapping has one row per range, and the range count is bounded.
        .join(F.broadcast(_assign_ranges_to_shards(ranges, num_shards)), "range")
    )
    slot = F.col("first_slot") + F.col("place")
    record = F.col("record").withField("shard", F.col("shard")).withField("slot", slot)
    return assigned.select(record.alias("record")).select("record.*")


def shard_documents(docs: DataFrame, num_shards: int = 16) -> DataFrame:
    """Shard documents with ``assign_shards``, keyed by text hash to co-locate duplicates.

    A document's size is its UTF-8 byte length plus one, so a null or empty text has size 1.
    """
    return assign_shards(
        docs, num_shards, F.xxhash64("text"), document_size(), F.col("doc_id")
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one byte for its separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_ranges(
    weighted_keys: DataFrame, num_ranges: int, num_shards: int
) -> tuple[Column, DataFrame]:
    """Return the sorted splitters, and the total ``size`` and ``rows`` count of each ``range``."""
    splitters_type = ArrayType(
        weighted_keys.select(_make_splitter(F.lit(True))).schema[0].dataType
    )
    splitters = F.array().cast(splitters_type)
    ranges = _compute_range_sizes(weighted_keys, splitters)
    total_size = ranges.agg(F.sum("size")).first()[0] or 1
    target_size = total_size / num_ranges
    # Fewer than num_shards / MAX_GROUP_FRACTION keys can exceed this threshold.
    skewed_keys = settle(
        weighted_keys.groupBy(F.col("point.key").alias("large_key"))
        .agg(
            (F.sum("size") > MAX_GROUP_FRACTION * total_size / num_shards).alias(
                "divisible"
            )
        )
        .filter("divisible")
    )
    prev_num_splitters = 0
    for attempt in range(MAX_PASSES):
        oversized_ranges = ranges.filter(
            (F.col("size") > RANGE_SKEW_FACTOR * target_size) & (F.col("rows") > 1)
        )
        uniform_draw = F.pmod(F.xxhash64("point", F.lit(attempt)), 1 << 53) / (1 << 53)
        sample = (
            weighted_keys.filter(
                uniform_draw * target_size / SAMPLES_PER_RANGE < F.col("size")
            )
            .withColumn("range", _range_index(splitters))
            .join(F.broadcast(oversized_ranges.select("range")), "range")
            .join(F.broadcast(skewed_keys), F.expr("point.key <=> large_key"), "left")
        )
        merged_splitters = F.sort_array(
            F.array_union(splitters, F.collect_set("splitter"))
        )
        num_splitters, splitters_json = (
            _quantile_splitters(sample, target_size)
            .agg(merged_splitters.alias("splitters"))
            .select(F.size("splitters"), F.to_json("splitters"))
            .first()
        )
        if num_splitters == prev_num_splitters:
            break
        prev_num_splitters = num_splitters
        splitters = F.from_json(F.lit(splitters_json), splitters_type)
        ranges = _compute_range_sizes(weighted_keys, splitters)
    return splitters, ranges


def _make_splitter(split_within_key: Column) -> Column:
    """Build a splitter before this record if ``split_within_key``, else before its key group."""
    tie_breaker = F.when(split_within_key, F.col("point.tie"))
    return F.struct(
        F.col("point.key").alias("key"),
        split_within_key.alias("inside"),
        tie_breaker.alias("tie"),
    )


def _quantile_splitters(sample: DataFrame, share: float) -> DataFrame:
    """Emit a ``splitter`` where a range's estimated cumulative size crosses a multiple of ``share``.

    ``share`` is the target range size.
    """
    # Inverse probability weighting: small records also represent unsampled ones, large ones do not.
    weight = F.greatest("size", F.lit(share / SAMPLES_PER_RANGE))
    running_total = F.sum(weight).over(Window.partitionBy("range").orderBy("point"))
    return (
        sample.withColumn(
            "passes",
            F.floor(running_total / share) > F.floor((running_total - weight) / share),
        )
        .filter("passes")
        .select(_make_splitter(F.col("divisible").isNotNull()).alias("splitter"))
    )


def _range_index(splitters: Column) -> Column:
    """Find the record's range index (the number of preceding splitters) by binary search."""
    search_key = _make_splitter(F.lit(True))
    steps = F.lit(
        [1 << power for power in reversed(range((4 * MAX_RANGES).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(splitters, index + step - 1) <= search_key
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _compute_range_sizes(weighted_keys: DataFrame, splitters: Column) -> DataFrame:
    grouped = weighted_keys.groupBy(_range_index(splitters).alias("range"))
    return settle(grouped.agg(F.sum("size").alias("size"), F.count("*").alias("rows")))


def _assign_ranges_to_shards(ranges: DataFrame, num_shards: int) -> DataFrame:
    """Assign each range to the shard containing its midpoint, and compute its first slot."""
    global_window = Window.partitionBy(F.lit(0))
    midpoint = F.sum("size").over(global_window.orderBy("range")) - F.col("size") / 2
    shard = F.floor(midpoint / F.sum("size").over(global_window) * num_shards).cast(
        "int"
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    return ranges.withColumn("shard", shard).select(
        "range", "shard", first_slot.alias("first_slot")
    )
