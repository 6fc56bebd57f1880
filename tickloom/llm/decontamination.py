"""Find benchmark items in documents using MinHash containment search partitioned by size.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. As in Zhu
et al., "LSH Ensemble" (2016), partitioning by size bounds that loss. Items are partitioned by
powers of two. For each partition, a document is split into half-overlapping windows of twice the
partition's maximum item size. An item with 80% containment then has a similarity of at least 0.19
with some window, and shares at least one of 64 MinHash values with it with probability above
0.99999.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import mix64, pack_lists, ranges, run_offsets
from tickloom.llm.steps import (
    ROW_KEY_COLUMNS,
    with_row_key,
    numbered,
    row_key_columns,
    settle,
    text_or_empty,
    with_split_count,
)
from tickloom.llm.words import (
    SPLIT_AT_PUNCTUATION,
    Words,
    exact_shingle_ids,
    slice_batches,
)
from tickloom.settings import Setting

# Approximate number of candidate items verified against one copy of a document's text.
ITEMS_PER_BATCH = Setting("spark.tickloom.llm.itemsAtOnce", 512)

NUM_HASHES = 64
MULTIPLIERS = mix64(np.arange(NUM_HASHES)) | np.uint64(1)

# Partition p holds items with up to 2**p shingles. Smaller items are clamped to this partition.
FIRST_PARTITION = 1

# The Bloom filter of item keys uses five probes and at most 2**27 slots, regardless of item count.
PROBE_SHIFTS = (37, 29, 21, 13, 5)
SLOTS_PER_KEY = 128
MAX_SLOT_BITS = 27


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Match documents to items when they contain at least ``min_percent`` of the item's shingles.

    Returns ``doc_id``, ``item_id`` and the exact ``containment``; duplicate rows are reported once.
    Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased. An item with fewer
    than ``shingle_size`` words matches only a document of exactly those words. Null texts and texts
    without words match nothing. Texts are never truncated, null ids are preserved, and other
    columns are ignored.
    """
    return _find_matches(docs, benchmark, shingle_size, min_percent).drop(
        *ROW_KEY_COLUMNS
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``item_ids`` and maximum ``containment``.

    A clean row has no item ids and a containment of 0. See ``benchmark_matches`` for details.
    """
    matches = (
        _find_matches(docs, benchmark, shingle_size, min_percent)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        with_row_key(docs)
        .join(settle(matches), ROW_KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "containment IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(containment, 0D) AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop the rows matched by ``benchmark_matches``, preserving all columns."""
    matches = settle(
        _find_matches(docs, benchmark, shingle_size, min_percent).select(
            *ROW_KEY_COLUMNS
        )
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), *row_key_columns())
    return keyed_docs.join(matches, ROW_KEY_COLUMNS, "left_anti").select("doc.*")


def with_long_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return ``item_id`` and ``text`` for each item and each line of at least ``min_words`` words.

    The line rows detect a partial item in a document that has had some lines removed. Shorter
    lines are too likely to match by chance.
    """
    items = benchmark.select("item_id", text_or_empty())
    lines = items.filter(F.col("text").contains("\n")).withColumn(
        "text", F.explode(F.array_distinct(F.split("text", "\n")))
    )
    word_count = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    return items.unionByName(lines.filter(word_count >= min_words))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    items = _compute_item_signatures(benchmark, shingle_size)
    index = items.select(F.col("node").alias("item"), F.explode("keys").alias("key"))
    item_counts = dict(items.groupBy("partition").count().collect())
    candidate_docs = _find_candidate_docs(
        docs,
        _build_bloom_filter(index, sum(item_counts.values())),
        sorted(item_counts),
        shingle_size,
    )
    pairs = settle(
        candidate_docs.select("node", F.explode("keys").alias("key"))
        .join(index, "key")
        .select("node", "item")
        .distinct()
    )
    candidates = (
        with_split_count(
            pairs, "node", F.lit(1), ITEMS_PER_BATCH.get(docs.sparkSession)
        )
        .join(items.selectExpr("node AS item", "item_id", "text"), "item")
        .groupBy("node", F.pmod(F.xxhash64("item"), "pieces").alias("piece"))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        .join(candidate_docs, "node")
        .select(*ROW_KEY_COLUMNS, "doc_id", "text", "items")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            overlaps, item_sizes = np.array(
                list(_count_shingle_overlaps(batch, shingle_size))
            ).T
            yield (
                batch.select([*ROW_KEY_COLUMNS, "doc_id"])
                .take(np.repeat(np.arange(len(batch)), batch["items"].value_lengths()))
                .append_column("item_id", batch["items"].flatten().field("item_id"))
                .append_column("containment", pa.array(overlaps / item_sizes))
                .filter(100 * overlaps >= min_percent * item_sizes)
            )

    return candidates.mapInArrow(
        verify_candidates,
        "row_id long, fingerprint long, doc_id long, item_id long, containment double",
    )


def _count_shingle_overlaps(
    candidates: pa.RecordBatch, shingle_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (shared shingle count, item shingle count) for each document-item pair."""
    for text, candidate_items in zip(
        candidates["text"], candidates["items"], strict=True
    ):
        texts = [text.as_py(), *candidate_items.values.field("text").to_pylist()]
        doc_shingles, *shingles_per_item = exact_shingle_ids(
            texts, shingle_size, SPLIT_AT_PUNCTUATION
        )
        for item_shingles in shingles_per_item:
            nearest = doc_shingles.take(
                np.searchsorted(doc_shingles, item_shingles), mode="clip"
            )
            yield np.count_nonzero(nearest == item_shingles), len(item_shingles)


def _minhash_join_keys(
    minhashes: np.ndarray, partition: np.ndarray | int
) -> np.ndarray:
    """Convert MinHash values to join keys that match only within their size partition."""
    return (minhashes * (mix64(~np.atleast_1d(partition)) | np.uint64(1))).view(
        np.int64
    )


def _compute_item_signatures(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Return the distinct items that contain words, with ``partition`` and MinHash ``keys``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = Words.of(batch["text"], SPLIT_AT_PUNCTUATION).shingles(
                shingle_size
            )
            has_words = np.diff(offsets) > 0
            starts = offsets[:-1][has_words]
            distinct_counts = [
                len(set(item.tolist())) for item in np.split(shingles, starts)[1:]
            ]
            partition = np.maximum(
                np.ceil(np.log2(distinct_counts)).astype(np.int64), FIRST_PARTITION
            )
            minhashes = np.array(
                [np.minimum.reduceat(shingles * m, starts) for m in MULTIPLIERS]
            )
            keys = _minhash_join_keys(minhashes, partition).T.ravel()
            yield (
                batch.filter(has_words)
                .append_column("partition", pa.array(partition))
                .append_column(
                    "keys", pack_lists(keys, NUM_HASHES * np.arange(len(starts) + 1))
                )
            )

    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    schema = "item_id long, text string, partition long, keys array<long>"
    return numbered(items.mapInArrow(compute_signatures, schema))


def _build_bloom_filter(index: DataFrame, num_items: int) -> np.ndarray:
    """Build a Bloom filter of the keys as a byte array.

    A saturated filter stays correct; it only lets more windows reach the join.
    """
    num_slots = 1 << min(
        (num_items * NUM_HASHES * SLOTS_PER_KEY + 64).bit_length(), MAX_SLOT_BITS
    )
    probes = [
        F.shiftright("key", shift).bitwiseAND(num_slots - 1) for shift in PROBE_SHIFTS
    ]
    words = (
        index.select(F.explode(F.array(*probes)).alias("slot"))
        .groupBy(F.expr("slot DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(num_slots // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""
    last_byte = len(bloom_filter) - 1
    hit_indices = np.flatnonzero(
        bloom_filter.take(keys >> PROBE_SHIFTS[0] + 3 & last_byte) != 0
    )
    for shift in PROBE_SHIFTS:
        slots = keys[hit_indices] >> shift
        hit_indices = hit_indices[
            bloom_filter[slots >> 3 & last_byte] >> (slots & 7) & 1 == 1
        ]
    return hit_indices


def window_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, partitions: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (partition, document index per window, MinHash matrix) in ascending partition order.

    The matrix has one row per hash and one column per window. A window spans two adjacent blocks,
    and every second window becomes a block of the next partition.
    """
    block_size = 1 << partitions[0]
    block_counts = -(-np.diff(offsets) // block_size)
    doc_idx = np.repeat(np.arange(len(block_counts)), block_counts)
    block_idx = ranges(0, block_counts)
    members = offsets[doc_idx] + block_idx * block_size + np.arange(block_size)[:, None]
    members = shingles[np.minimum(members, offsets[doc_idx + 1] - 1)]
    blocks = np.array(
        [(members * multiplier).min(axis=0) for multiplier in MULTIPLIERS]
    )
    for partition in range(partitions[0], partitions[-1] + 1):
        next_block = np.arange(len(doc_idx)) + np.append(
            doc_idx[1:] == doc_idx[:-1], False
        )
        windows = np.minimum(blocks, blocks.take(next_block, axis=1))
        if partition in partitions:
            yield partition, doc_idx, windows
        even = np.flatnonzero(block_idx % 2 == 0)
        doc_idx = doc_idx[even]
        block_idx = block_idx[even] // 2
        blocks = windows.take(even, axis=1)


def _find_candidate_docs(
    docs: DataFrame, bloom_filter: np.ndarray, partitions: list[int], shingle_size: int
) -> DataFrame:
    """Return documents with window keys that pass the Bloom filter. No other text is shuffled."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = Words.of(batch["text"], SPLIT_AT_PUNCTUATION).shingles(
                shingle_size
            )
            if not (partitions and len(shingles)):
                continue
            hits = []
            for partition, doc_idx, windows in window_minhashes(
                shingles, offsets, partitions
            ):
                keys = _minhash_join_keys(windows, partition).ravel()
                hit_indices = _probe_bloom_filter(keys, broadcast_filter.value)
                hits.append([doc_idx[hit_indices % len(doc_idx)], keys[hit_indices]])
            doc_idx, keys = np.unique(np.hstack(hits), axis=1)
            runs = run_offsets(doc_idx)
            yield batch.take(doc_idx[runs[:-1]]).append_column(
                "keys", pack_lists(keys, runs)
            )

    schema = "doc_id long, text string, row_id long, fingerprint long, keys array<long>"
    return numbered(
        with_row_key(docs)
        .mapInArrow(filter_candidates, schema)
        .dropDuplicates(ROW_KEY_COLUMNS)
    )
