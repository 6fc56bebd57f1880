"""Exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Sets of similar size form a band, and each band hashes all shingles into its own
number of segments. Matching sets differ in at most ``slack`` shingles. Each set allocates a budget
of 0, 1 or 2 per segment, ``slack + 1`` in total. By the pigeonhole principle, a matching set then
has an identical subset in a segment with a nonzero budget, or a subset that differs by one shingle
in a segment with a budget of 2. Allocation favours the shortest inverted lists.

Most sets can allocate their entire budget to subsets that no other set has. A first pass over whole
subsets prunes them, so one-deletion neighbourhoods are indexed only for the remaining candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_starts,
)
from tickloom.llm.collisions import Entries, find_shared_keys
from tickloom.llm.links import find_verified_components
from tickloom.llm.steps import (
    MAX_ID,
    ROW_KEY_COLUMNS,
    with_row_key,
    numbered,
    row_key_columns,
    settle,
    text_digest,
    total,
    join_texts,
)
from tickloom.llm.words import Words, exact_shingle_ids, slice_batches

# Maximum set size per band. Each bound is 1.5 times the previous one.
NUM_BANDS = 64
BAND_UPPER_BOUNDS = (4 * 1.5 ** np.arange(NUM_BANDS)).astype(np.int64)

# Penalty cost that exceeds the length of any inverted list.
FALLBACK_COST = 1 << 48


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``component_size`` for every row. Words are split on ASCII whitespace, with A-Z lower-cased.
    A text with fewer than ``width`` words is a single shingle. Null texts and texts without words
    match nothing. Texts are never truncated, and the threshold is inclusive.

    Each row is matched on its own text, even if its id is null or duplicated; ``component_id`` is
    null only if the component has no other id. Only ``doc_id`` and ``text`` are read.
    """
    return _assign_components(docs, SegmentScheme(width, percent)).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("first.row_id") == MAX_ID, F.col("doc_id"))
        .otherwise(F.col("first.row_id"))
        .alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. See ``jaccard_components`` for matching rules.
    """
    components_df = _assign_components(docs, SegmentScheme(width, percent))
    representatives_df = settle(
        components_df.filter(F.struct(*ROW_KEY_COLUMNS) == F.col("first")).select(
            *ROW_KEY_COLUMNS
        )
    )
    keyed_df = docs.select(F.struct("*").alias("doc"), *row_key_columns())
    return (
        keyed_df.dropDuplicates(ROW_KEY_COLUMNS)
        .join(representatives_df, ROW_KEY_COLUMNS, "left_semi")
        .select("doc.*")
    )


class Placement(NamedTuple):
    """Band assignments: one entry per (set, band) pair, with one subset per segment."""

    text: np.ndarray
    band: np.ndarray
    size: np.ndarray
    segments: np.ndarray
    subsets: np.ndarray
    shingles: np.ndarray
    segment_of: np.ndarray


@dataclass(frozen=True)
class SegmentScheme:
    """Signature generation and probe selection for the similarity join."""

    width: int
    percent: int

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def slack(self, size, other_size):
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def segment_count(self, band):
        """Return a segment count just above the band's slack, so frequent subsets can be skipped."""
        return self.slack(BAND_UPPER_BOUNDS[band], BAND_UPPER_BOUNDS[band]) * 9 // 8 + 3

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, with their offsets."""
        shingles, offsets = Words.of(texts).shingles(self.width)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            shingles[start:end].sort()
        distinct_mask = run_starts(shingles, offsets_to_parent_indices(offsets))
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def add_sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``n_shingles``."""
        for batch in slice_batches(batches):
            sizes = pa.array(np.diff(self.sets(batch["text"])[1]))
            yield batch.drop_columns("text").append_column("n_shingles", sizes)

    def place(self, texts: pa.Array) -> Placement:
        """Assign each set to its own band and to every band that could contain a larger match."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        min_band, max_band = np.searchsorted(
            BAND_UPPER_BOUNDS, [sizes, sizes * 100 // self.percent]
        )
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        text_ids = np.repeat(np.arange(len(sizes)), n_bands)
        band = ranges(min_band, n_bands)
        size = sizes[text_ids]
        n_segments = self.segment_count(band)
        segment_offsets = lengths_to_offsets(n_segments)
        shingles = shingles[ranges(offsets[text_ids], size)]
        segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        segment_ids += np.repeat(segment_offsets[:-1], size)
        # A subset's signature is a sum, so deleting a shingle is one subtraction.
        signatures = mix64(
            ranges(0, n_segments) * NUM_BANDS + np.repeat(band, n_segments)
        )
        np.add.at(signatures, segment_ids, shingles)
        return Placement(
            text_ids, band, size, segment_offsets, signatures, shingles, segment_ids
        )

    def subset_entries(self, batch: pa.RecordBatch) -> Entries:
        """Return non-empty subsets, tagged with the band and the number a match must share."""
        placement = self.place(batch["text"])
        fingerprints = batch["fingerprint"].to_numpy()[placement.text]
        is_nonempty = np.zeros(len(placement.subsets), bool)
        is_nonempty[placement.segment_of] = True
        assignment_ids = offsets_to_parent_indices(placement.segments)[is_nonempty]
        max_match_size = np.minimum(
            BAND_UPPER_BOUNDS[placement.band], placement.size * 100 // self.percent
        )
        min_overlap = np.bincount(assignment_ids) - self.slack(
            placement.size, max_match_size
        )
        tags = np.maximum(min_overlap, 0) * NUM_BANDS + placement.band
        forced_candidates = Entries.of(mix64(fingerprints), fingerprints, tags).take(
            min_overlap <= 0
        )
        subsets = Entries.of(
            placement.subsets[is_nonempty],
            fingerprints[assignment_ids],
            tags[assignment_ids],
        )
        return Entries.chain([subsets, forced_candidates, forced_candidates.echo()])

    def index_entries(self, batch: pa.RecordBatch) -> Entries:
        """Return all subsets and their deletions (as weak entries), tagged with segment and band."""
        placement = self.place(batch["text"])
        assignment_ids = offsets_to_parent_indices(placement.segments)
        nodes = batch["node"].to_numpy()[placement.text[assignment_ids]]
        tags = (
            ranges(0, np.diff(placement.segments)) * NUM_BANDS
            + placement.band[assignment_ids]
        )
        segment_ids = placement.segment_of
        deletions = Entries.of(
            placement.subsets[segment_ids] - placement.shingles,
            nodes[segment_ids],
            tags[segment_ids],
            weak=True,
        )
        return Entries.chain([Entries.of(placement.subsets, nodes, tags), deletions])

    def allocate(self, size: int, steps: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return a mask of the cheapest lookups that fill the set's budget.

        Steps ``2 * s`` and ``2 * s + 1`` are the first and second budget units of segment ``s``.
        """
        n_segments = self.segment_count(np.searchsorted(BAND_UPPER_BOUNDS, size))
        step_costs = (
            np.bincount(steps, costs, 2 * n_segments)
            .astype(float)
            .reshape(n_segments, 2)
        )
        # The second unit requires the first. If it is cheaper, average the costs to select both.
        is_paired = step_costs[:, 1] < step_costs[:, 0]
        step_costs[is_paired] = step_costs[is_paired].mean(axis=1, keepdims=True)
        selected_steps = np.argsort(step_costs.ravel(), kind="stable")[
            : self.slack(size, size) + 1
        ]
        return np.isin(steps, selected_steps)

    def choose_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Select each set's cheapest lookups in its own band, covering all matches up to its size."""
        for batch in batches:
            lookups = batch["lookups"].flatten()
            band, step, cost, bucket = (field.to_numpy() for field in lookups.flatten())
            # Empty subsets are not selective: their inverted lists contain unrelated sets from the
            # whole band, so use them as a last resort even when they are shorter.
            empty_signature = mix64(step // 2 * NUM_BANDS + band).view(np.int64)
            cost = cost + FALLBACK_COST * (
                (bucket == empty_signature) | (bucket == ~empty_signature)
            )
            offsets = lengths_to_offsets(batch["lookups"].value_lengths().to_numpy())
            is_selected = np.zeros(len(bucket), bool)
            for row, size in enumerate(batch["n_shingles"].to_pylist()):
                indices = np.arange(offsets[row], offsets[row + 1])
                indices = indices[
                    band[indices] == np.searchsorted(BAND_UPPER_BOUNDS, size)
                ]
                is_selected[indices] = self.allocate(size, step[indices], cost[indices])
            nodes = batch["node"].to_numpy()[offsets_to_parent_indices(offsets)]
            yield pa.record_batch(
                {"bucket": bucket[is_selected], "node": nodes[is_selected]}
            )

    def verifier(self, rows: Sequence[dict]) -> Callable[[int, int], bool]:
        """Build an exact Jaccard predicate, using bitmasks over shingles found in multiple rows."""
        shingle_sets = exact_shingle_ids([row["text"] for row in rows], self.width)
        is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
        bit_positions, masks = np.cumsum(is_shared), []
        for shingle_ids in shingle_sets:
            bits = np.zeros(bit_positions[-1] + 1, bool)
            bits[bit_positions[shingle_ids[is_shared[shingle_ids]]]] = True
            masks.append(int.from_bytes(np.packbits(bits)))
        sizes = list(map(len, shingle_sets))

        def is_match(a: int, b: int) -> bool:
            overlap = (masks[a] & masks[b]).bit_count()
            return 100 * overlap >= self.percent * (sizes[a] + sizes[b] - overlap)

        return is_match


def _assign_components(docs: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return each row's shingle count, component size and representative row key (``first``)."""
    keyed_df = settle(
        with_row_key(docs)
        .withColumn("digest", text_digest())
        .mapInArrow(
            scheme.add_sizes,
            "doc_id long, row_id long, fingerprint long, digest binary, n_shingles long",
        )
    )
    distinct_texts_df = numbered(
        keyed_df.filter("n_shingles > 0")
        .groupBy("digest", "fingerprint", "n_shingles")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    )
    fingerprints_df = _find_candidate_fingerprints(
        docs, scheme, total(keyed_df, "n_shingles")
    )
    candidates_df = distinct_texts_df.join(
        fingerprints_df, "fingerprint", "left_semi"
    ).select(*ROW_KEY_COLUMNS, "node", "n_shingles")
    nodes = settle(join_texts(settle(candidates_df), docs).drop(*ROW_KEY_COLUMNS))
    labels_df = find_verified_components(
        *_build_probes_and_index(nodes, scheme), nodes, scheme.verifier
    )

    distinct_texts_df = settle(
        distinct_texts_df.join(labels_df, "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("label", F.coalesce("label", "node"))
    )
    components_df = distinct_texts_df.groupBy("label").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS)).alias("first"),
        F.sum("copies").alias("component_size"),
    )
    component_lookup_df = distinct_texts_df.join(settle(components_df), "label").select(
        "digest", "first", "component_size"
    )
    return (
        keyed_df.join(component_lookup_df, "digest", "left")
        .withColumn("first", F.coalesce("first", F.struct(*ROW_KEY_COLUMNS)))
        .fillna(1, ["component_size"])
    )


def _find_candidate_fingerprints(
    docs: DataFrame, scheme: SegmentScheme, n_shingles: int
) -> DataFrame:
    """Return the fingerprints of texts that share enough subsets to be match candidates."""
    texts_df = with_row_key(docs).select("fingerprint", "text")
    expected_entries = n_shingles // 8 + 2 * scheme.slack(n_shingles, n_shingles)
    return (
        find_shared_keys(texts_df, scheme.subset_entries, expected_entries)
        .groupBy(F.col("owner").alias("fingerprint"), "tag")
        .agg(F.size(F.collect_set("key")).alias("shared"))
        .filter(f"shared >= tag DIV {NUM_BANDS}")
        .select("fingerprint")
    )


def _build_probes_and_index(
    nodes: DataFrame, scheme: SegmentScheme
) -> tuple[DataFrame, DataFrame]:
    """Build the probes and inverted index. Each key has separate subset and deletion lists."""
    entries_df = find_shared_keys(
        nodes, scheme.index_entries, 2 * total(nodes, "n_shingles")
    )
    entries_df = settle(entries_df.withColumnRenamed("owner", "node"))
    list_lengths_df = entries_df.groupBy("key").agg(
        F.expr("count_if(NOT weak) AS subsets"), F.expr("count_if(weak) AS deletions")
    )
    lookups_df = (
        entries_df.join(settle(list_lengths_df.filter("subsets > 0")), "key")
        .selectExpr(
            "node",
            f"tag % {NUM_BANDS} AS band",
            f"""stack(2,
                tag DIV {NUM_BANDS} * 2, IF(weak, 0, subsets - 1), key,
                tag DIV {NUM_BANDS} * 2 + 1, IF(weak, subsets, deletions), IF(weak, key, ~key)
            ) AS (step, cost, bucket)""",
        )
        .filter("cost > 0")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("band", "step", "cost", "bucket")).alias("lookups")
        )
        .join(nodes.select("node", "n_shingles"), "node")
    )
    probes_df = lookups_df.mapInArrow(scheme.choose_probes, "bucket long, node long")
    return probes_df, entries_df.selectExpr("IF(weak, ~key, key) AS bucket", "node")
