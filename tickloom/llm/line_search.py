"""Find candidate lines for an edit similarity threshold without an all-pairs comparison.

A line's *anchors* are the hashes of a sample of its character n-grams. Lines that share an anchor
are candidates if they pass filters on length, anchor position, flanking characters and SimHash
Hamming distance. The n-gram width and all filter bounds are derived from the threshold, assuming
randomly distributed edits; edits that cluster within words leave more n-grams intact.

Anchors are larger than the source text, so they are shuffled in multiple passes, each releasing its
shuffle files before the next. SimHashes are only shuffled for the few lines that pass the other
filters.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    ranges,
    run_offsets,
    run_starts,
    unpack_bytes,
)
from tickloom.llm.collisions import KEYS_PER_BUCKET
from tickloom.llm.edit_distance import prefix_edit_distances
from tickloom.llm.steps import STAGE_BATCH_BYTES, settle, total
from tickloom.llm.words import uint64_windows, slice_batches

# A pass shuffles up to this fraction of the total text bytes, or ``STAGE_BATCH_BYTES`` if larger.
WAVE_SHARE = 0.8

# Target bytes of anchors generated or searched per task, enough to amortise task startup.
TASK_BYTES = 1 << 26

ANCHORS = 48

# Acceptable probability that a pair exactly at the threshold shares no anchor.
MISS = 0.01

# Longer lines reuse the anchor width for this length, where the miss probability has levelled off.
LONG_LINE = 1024

# SimHash parameters: the number of 64-bit blocks per line and the n-gram size in bytes.
BLOCKS = 12
GRAM_BYTES = 5
SKETCH_BITS = 64 * BLOCKS

# Knuth's multiplier for 32-bit hashing.
SCRAMBLE = np.uint32(2654435761)
TOP_RANK = 2**32 - 1

# Context characters stored on each side of an anchor, at two bits per character.
FLANK = 32

# Scale for storing character positions as float16: exact up to 2,048, approximate up to 10^9.
PLACE_UNIT = 1 << 14

PAIRS_AT_ONCE = 1 << 18

# ``before`` and ``after`` are the prefix and suffix lengths of the line split at the anchor's start.
ENTRY = np.dtype(
    [
        ("key", "u4"),
        ("before", "f2"),
        ("after", "f2"),
        ("owner", "i8"),
        ("flanks", "u4", 4),
    ]
)

# Membership of a line (``owner``) in a candidate group (``key``).
MEMBER = np.dtype([("key", "i8"), ("owner", "i8")])


class AnchorShard(NamedTuple):
    """One of ``parts`` equal hash partitions of the anchors of a given width."""

    width: int
    part: int = 0
    parts: int = 1


@cache
def anchor_width(size: int, percent: int) -> int:
    """Return the largest width that meets ``MISS``, simulating maximum edits deterministically."""
    max_edits = max(math.ceil(size * (100 - percent) / 100), 1)
    draws = mix64(np.arange(500 * (size + 1))).reshape(500, -1)
    edit_positions = np.sort(np.argpartition(draws, max_edits - 1)[:, :max_edits])
    intact_runs = np.diff(edit_positions, append=edit_positions[:, :1] + size + 1) - 1
    # Allow for an anchor of one line occasionally being displaced from the other line's sample.
    sample_rate = 1 if size < ANCHORS else 0.9 * ANCHORS / size
    width = 1
    while (
        np.mean((1 - sample_rate) ** np.maximum(intact_runs - width, 0).sum(axis=1))
        <= MISS
    ):
        width += 1
    return width


@cache
def sizes_by_width(percent: int) -> dict[int, tuple[int, int]]:
    """Map each anchor width to the minimum and maximum size of the lines that use it.

    Widths change at powers of two. A line also uses the widths of all longer lines it could match.
    """
    spans = {}
    for low in (1 << power for power in range(LONG_LINE.bit_length())):
        width = min(anchor_width(size, percent) for size in (low, 2 * low - 1))
        min_size = (
            spans[width][0]
            if width in spans
            else math.ceil(low * max(percent, 1) / 100)
        )
        spans[width] = min_size, 2 * low - 1 if low < LONG_LINE else 2**31 - 1
    return spans


def hamming_radius(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the fraction of SimHash bits in which similar lines may differ, with a noise margin.

    Short lines have too few n-grams for a stable SimHash, so all of their bits may differ.
    """
    intact_rate = (percent / 100) ** GRAM_BYTES
    cosine = intact_rate - 1.5 * np.sqrt(intact_rate * (1 - intact_rate) / size)
    radius = np.arccos(np.maximum(cosine, 0)) / np.pi + 1 / math.sqrt(SKETCH_BITS)
    return np.where(size < 4 * BLOCKS, 1, radius)


def relative_hamming(sketch: np.ndarray, size: np.ndarray, percent: int) -> Callable:
    """Return a function giving the SimHash distance of line pairs relative to the Hamming radius."""
    density = np.bitwise_count(sketch).sum(axis=1) / SKETCH_BITS
    radius = 2 * SKETCH_BITS * hamming_radius(size, percent)

    def relative_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count(sketch.take(a, 0) ^ sketch.take(b, 0)).sum(axis=1)
        # SimHash ties resolve to zero, so unrelated short lines differ in under half of their bits.
        baseline = density[a] + density[b] - 2 * density[a] * density[b]
        return distance / np.maximum(
            baseline * radius[np.where(size[a] > size[b], a, b)], 1
        )

    return relative_distance


def decode_code_points(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 lines into code points and character offsets."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return codes, offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), offsets)


def extract_anchors(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, share: AnchorShard
) -> tuple[np.ndarray, ...]:
    """Return each anchor's line index, ``ENTRY`` (owner unset) and extra hash bits for bucketing.

    A line and its trailing space are treated as a circular string (a *ring*), so that its ends are
    sampled like any other position.
    """
    empty = np.zeros(0, np.int64), np.zeros(0, ENTRY), np.zeros(0, np.uint32)
    anchor_batches = _anchors_by_size(codes, starts, sizes, share)
    return tuple(map(_concat_records, zip(empty, *anchor_batches, strict=True)))


def candidate_buckets(lines: DataFrame, percent: int) -> DataFrame:
    """Return the bucket ``keys`` of each ``owner``. Lines that match around an anchor share a key.

    ``lines`` has the columns ``owner``, normalised ``text`` and ``size``. Each pass filters on a
    size range, so a table clustered by size benefits from data skipping.
    """
    size = F.col("size")
    filters = {
        width: size.between(*span) for width, span in sizes_by_width(percent).items()
    }
    anchors_per_line = F.least(size + 1, F.lit(ANCHORS))
    count_exprs = (
        F.sum(F.when(condition, anchors_per_line)) for condition in filters.values()
    )
    text_bytes, *counts = (
        n or 0 for n in lines.agg(F.sum("size"), *count_exprs).first()
    )
    limit = (
        max(WAVE_SHARE * text_bytes, STAGE_BATCH_BYTES.get(lines.sparkSession))
        / ENTRY.itemsize
    )
    candidates = lines.selectExpr("text AS members").limit(0)
    for shards in _plan_passes(dict(zip(filters, counts, strict=True)), limit):
        in_range = lines.filter(reduce(or_, (filters[shard.width] for shard in shards)))
        candidates = candidates.union(
            _run_search_pass(in_range.select("owner", "text"), shards, percent)
        )
    return _keys_by_owner(candidates)


def find_candidate_groups(entries: np.ndarray, width: int, percent: int) -> pa.Table:
    """Return connected components of lines that match around an anchor.

    Components with identical members get the same ``key``.
    """
    entries, before, after = _shared(entries, percent)
    size = before + after
    edits = _allowed_edits(size, percent)
    window = np.minimum(
        edits * 100 // max(percent, 1) + 100 // max(percent, 1), 1 << 31
    )
    # Edits on either side of an anchor bound the difference in both size and ``before - after``.
    sort_keys = (
        (offsets_to_parent_indices(run_offsets(entries["key"])) << 33) + before - after
    )
    ends = np.searchsorted(sort_keys, sort_keys + window, "right")
    rel_pos, size, edits = (
        array.astype(np.int32) for array in (before - after, size, edits)
    )
    full_flanks = np.ascontiguousarray(entries["flanks"])
    flanks = [full_flanks.astype(np.uint8), full_flanks.astype(np.uint16), full_flanks]
    limits = [
        _flank_limits(8 * bits.itemsize, size, edits, width, percent) for bits in flanks
    ]

    def filter_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size_diff = size.take(b) - size.take(a)
        edits_a = edits.take(a)
        edits_b = edits.take(b)
        aligned = rel_pos.take(b) - rel_pos.take(a) <= np.maximum(edits_a, edits_b)
        a, b = _filter_arrays(
            aligned & (size_diff <= edits_b) & (-size_diff <= edits_a), a, b
        )
        for bits, (side_limit, total_limit) in zip(flanks, limits, strict=True):
            if not len(a):
                break
            right, left = _flank_edits(bits.take(a, 0), bits.take(b, 0))
            within_limit = right + left <= np.maximum(
                total_limit.take(a), total_limit.take(b)
            )
            a, b, worst = _filter_arrays(within_limit, a, b, np.maximum(right, left))
            a, b = _filter_arrays(
                worst <= np.maximum(side_limit.take(a), side_limit.take(b)), a, b
            )
        return a, b

    return _hashed_component_members(
        _label_components(ends, filter_pairs), entries["owner"]
    )


def split_by_hamming_radius(
    members: DataFrame, num_rows: int, percent: int
) -> DataFrame:
    """Split candidate groups into connected components by SimHash distance.

    ``members`` has ``num_rows`` rows of ``key``, ``owner``, ``size`` and the SimHash ``sketch``.
    Returns the component ``key``, the ``owner`` and the component size as ``members``. A component
    shared by several groups may be emitted once for each, always in full.
    """
    # Use more buckets because these rows are several times larger than plain keys.
    num_buckets = 8 * num_rows // KEYS_PER_BUCKET.get(members.sparkSession) + 1
    return members.groupBy(
        F.pmod("key", F.lit(num_buckets)).alias("bucket")
    ).applyInArrow(
        lambda table: cluster_sketches(table, percent),
        "key long, owner long, members long",
    )


def cluster_sketches(members: pa.Table, percent: int) -> pa.Table:
    """Compute ``split_by_hamming_radius`` for an Arrow table of complete candidate groups."""
    members = members.sort_by(
        [(name, "ascending") for name in ("key", "size", "owner")]
    )
    sketch = unpack_bytes(members["sketch"])[0].view(np.uint64).reshape(-1, BLOCKS)
    size = members["size"].to_numpy().astype(np.int64)
    distance = relative_hamming(sketch, size, percent)
    prefix = offsets_to_parent_indices(run_offsets(members["key"].to_numpy())) << 32
    ends = np.searchsorted(
        prefix + size - size * (100 - percent) // 100, prefix + size, "right"
    )
    labels = _label_components(
        ends, lambda a, b: _filter_arrays(distance(a, b) <= 1, a, b)
    )
    groups = _hashed_component_members(labels, members["owner"].to_numpy())
    _, inverse, counts = np.unique(
        groups["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    return groups.append_column("members", pa.array(counts[inverse]))


def _plan_passes(counts: dict[int, int], room: float) -> list[dict[AnchorShard, float]]:
    """Pack anchor shards into passes of at most ``room`` anchors, each mapping shard to count."""
    passes = []
    for width, count in counts.items():
        num_shards = math.ceil(count / room)
        for shard_id in range(num_shards):
            if not passes or sum(passes[-1].values()) + count / num_shards > room:
                passes.append({})
            passes[-1][AnchorShard(width, shard_id, num_shards)] = count / num_shards
    return passes


def _run_search_pass(
    lines: DataFrame, shards: dict[AnchorShard, float], percent: int
) -> DataFrame:
    limit = KEYS_PER_BUCKET.get(lines.sparkSession) // 2 + 1
    spans = sizes_by_width(percent)
    num_buckets = {shard: int(count // limit) + 1 for shard, count in shards.items()}

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = {shard: [] for shard in shards}
        for batch in slice_batches(batches):
            codes, offsets = decode_code_points(*unpack_bytes(batch["text"]))
            sizes = np.diff(offsets) - 1
            owners = batch["owner"].to_numpy()
            for shard, buffer in buffers.items():
                min_size, max_size = spans[shard.width]
                selected = np.flatnonzero((min_size <= sizes) & (sizes <= max_size))
                anchor_batches = _anchors_by_size(
                    codes, offsets[selected], sizes[selected], shard
                )
                for line_idx, entries, bucket_hashes in anchor_batches:
                    entries["owner"] = owners[selected].take(line_idx)
                    if len(entries):
                        buffer.append((entries, bucket_hashes % num_buckets[shard]))
                if sum(len(entries) for entries, _ in buffer) >= 2 * limit:
                    yield _partition_entries(buffer, width=shard.width)
                    buffer.clear()
        yield from (
            _partition_entries(buffer, width=shard.width)
            for shard, buffer in buffers.items()
            if buffer
        )

    def search_bucket(packed: pa.Table) -> pa.Table:
        entries = unpack_bytes(packed["entries"])[0].view(ENTRY)
        groups = find_candidate_groups(entries, packed["width"][0].as_py(), percent)
        members = np.column_stack([groups[name].to_numpy() for name in MEMBER.names])
        offsets = np.append(np.arange(0, len(members), limit), len(members))
        return pa.table({"members": pack_bytes(members.ravel(), offsets * len(MEMBER))})

    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = cores * math.ceil(
        sum(shards.values()) * ENTRY.itemsize / TASK_BYTES / cores
    )
    packed = lines.coalesce(num_tasks).mapInArrow(
        partition_anchors, "width long, bucket long, entries binary"
    )
    packed = packed.repartition(
        min(num_tasks, sum(num_buckets.values())), "width", "bucket"
    )
    return settle(
        packed.groupBy("width", "bucket").applyInArrow(search_bucket, "members binary")
    )


def _keys_by_owner(found: DataFrame) -> DataFrame:
    """Collect the distinct ``keys`` of each ``owner`` from rows of packed ``MEMBER`` records.

    Similar lines match at most of their anchors, so records are deduplicated before being converted
    to Spark values.
    """
    limit = KEYS_PER_BUCKET.get(found.sparkSession)
    num_buckets = total(found, F.length("members")) // (limit * MEMBER.itemsize) + 1

    def partition_by_owner(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "members", limit * MEMBER.itemsize):
            members = unpack_bytes(batch["members"])[0].view(MEMBER)
            if len(members):
                yield _partition_entries([(members, members["owner"] % num_buckets)])

    def collect_keys(packed: pa.Table) -> pa.Table:
        members = unpack_bytes(packed["entries"])[0].view(MEMBER)
        table = pa.table({name: members[name] for name in MEMBER.names})
        table = (
            table.group_by(MEMBER.names, use_threads=False)
            .aggregate([])
            .sort_by("owner")
        )
        offsets = run_offsets(owners := table["owner"].to_numpy())
        keys = pack_lists(table["key"].to_numpy(), offsets)
        return pa.table({"owner": owners[offsets[:-1]], "keys": keys})

    packed = found.coalesce(num_buckets).mapInArrow(
        partition_by_owner, "bucket long, entries binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        collect_keys, "owner long, keys array<long>"
    )


def _anchors_by_size(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, share: AnchorShard
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``extract_anchors`` results per size bin, processing each bin's lines as one matrix."""
    size_bins = (6 * np.log2(sizes + FLANK)).astype(np.uint8)
    padding = np.zeros(sizes.max(initial=0) + 2 * FLANK + share.width, codes.dtype)
    padded = np.concatenate([padding[:FLANK], codes, padding])
    for size_bin in np.unique(size_bins):
        indices = np.flatnonzero(size_bins == size_bin)
        rings = _unroll_rings(
            padded, starts[indices] + FLANK, sizes[indices] + 1, FLANK + share.width
        )
        counts, entries, bucket_hashes = _ring_anchors(rings, sizes[indices], share)
        yield indices.repeat(counts), entries, bucket_hashes


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view of a contiguous array, with ``width`` values per window."""
    shape = values.size - width + 1, width
    return np.ndarray(shape, values.dtype, values, strides=(values.itemsize,) * 2)


def _unroll_rings(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, overhang: int
) -> np.ndarray:
    """Return a padded row per ring, from ``FLANK`` before its start to ``overhang`` past its end."""
    if sizes.min() < overhang:
        wrapped = (
            np.arange(-FLANK, sizes.max() + overhang)
            % np.arange(1, sizes.max() + 1)[:, None]
        )
        return codes.take(starts[:, None] + wrapped[sizes - 1])
    rings = _sliding_windows(codes, FLANK + sizes.max() + overhang)[starts - FLANK]
    rings[:, :FLANK] = _sliding_windows(codes, FLANK)[starts + sizes - FLANK]
    ends = np.arange(len(rings)) * rings.shape[1] + FLANK + sizes
    _sliding_windows(rings, overhang)[ends] = rings[:, FLANK : FLANK + overhang].copy()
    return rings


def _ring_anchors(
    rings: np.ndarray, sizes: np.ndarray, share: AnchorShard
) -> tuple[np.ndarray, ...]:
    """Return per-line anchor counts, entries and bucket hashes for ``_unroll_rings`` output."""
    prefixes, ranks = _hash_ngrams(
        rings[:, FLANK : FLANK + sizes.max() + 1 + share.width], share.width
    )
    before, counts = _bottom_k_ranks(ranks, sizes + 1)
    rows = np.arange(len(rings) + 1)
    idx = (before + rows[:-1, None] * ranks.shape[1]).ravel()
    hashes = mix64(prefixes.take(idx).astype(np.uint64) << 32 | ranks.take(idx))
    bucket_hashes = (hashes >> 32).astype(np.uint32)
    if share.parts > 1 or counts.min() < before.shape[1]:
        high_bits = bucket_hashes
        bucket_hashes = bucket_hashes // share.parts
        in_shard = high_bits - bucket_hashes * share.parts == share.part
        in_shard[_padding_mask(counts, before.shape[1])] = False
        idx = np.flatnonzero(in_shard)
        counts = np.diff(np.searchsorted(idx, rows * before.shape[1]))
        before = before.take(idx)
        hashes = hashes.take(idx)
        bucket_hashes = bucket_hashes.take(idx)
    before = before.ravel()
    encoded_positions = (np.arange(sizes.max() + 1) / PLACE_UNIT).astype(np.float16)
    entries = np.zeros(len(before), ENTRY)
    entries["key"], entries["before"] = hashes, encoded_positions.take(before)
    entries["after"] = encoded_positions.take(sizes.repeat(counts) - before)
    idx = (rows[:-1] * rings.shape[1] + FLANK).repeat(counts) + before
    _read_flanks(rings, idx, share.width, entries["flanks"])
    return counts, entries, bucket_hashes


def _read_flanks(
    rings: np.ndarray, positions: np.ndarray, width: int, flanks: np.ndarray
) -> None:
    """Fill ``flanks`` with the context on both sides of each n-gram.

    Each side is read outwards from the n-gram and encoded as two bit planes.
    """
    symbols = rings.astype(np.uint8).ravel()
    symbols += symbols >> 2
    planes = symbols & 1, symbols & 2
    forward = [np.packbits(plane, bitorder="little") for plane in planes]
    backward = [np.packbits(plane)[::-1] for plane in planes]
    sides = (forward, positions + width), (backward, 8 * len(backward[0]) - positions)
    for side, (packed_planes, start) in enumerate(sides):
        word = start >> 5
        bit = (start & 31).view(np.uint64)
        for plane, bits in enumerate(packed_planes):
            flanks[:, 2 * plane + side] = uint64_windows(bits)[::4].take(word) >> bit


def _hash_ngrams(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two 32-bit hashes for the n-gram at each position: a prefix hash and its rank."""
    hashes = np.zeros(rows.size + width, np.uint32)
    hashes[: rows.size].reshape(rows.shape)[:] = rows
    prefixes = hashes.copy()
    scratch = np.empty_like(hashes)
    span = 1
    while span < width:
        step = min(span, width - span)
        _mix_in_place(np.add(hashes, span, out=prefixes), scratch)
        np.add(prefixes[:-step], hashes[step:], out=scratch[:-step])
        hashes, scratch, span = scratch, hashes, span + step
    _mix_in_place(hashes, scratch)
    hashes *= SCRAMBLE
    return prefixes, hashes[: rows.size].reshape(rows.shape)


def _padding_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return the flat indices of cells past each row's size in a matrix of ``width`` columns."""
    return ranges(np.arange(len(sizes)) * width + sizes, width - sizes)


def _bottom_k_ranks(
    ranks: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns where each row's lowest distinct ranks first occur, and per-row counts.

    Every row must be wider than its size. The padding in ``ranks`` is overwritten in place.
    """
    ranks.put(_padding_mask(sizes, ranks.shape[1]), TOP_RANK)
    if sizes.min() < 5 * ANCHORS:
        return _bottom_k_by_sorting(ranks, sizes)
    # Sorting only the lowest ranks is sufficient, except for highly repetitive rows.
    low_idx = np.flatnonzero(
        ranks <= np.uint32(5 * ANCHORS * TOP_RANK // (3 * int(sizes.max())))
    )
    row_offsets = np.arange(len(ranks) + 1) * ranks.shape[1]
    width = 8 * ANCHORS // 3
    starts = np.searchsorted(low_idx, row_offsets)
    counts = np.diff(starts)
    counts[counts >= width] = 0
    low_idx = np.append(low_idx, np.zeros(width, np.int64))
    lowest = _sliding_windows(ranks.take(low_idx), width)[starts[:-1]]
    lowest |= _sliding_windows(np.array([0, TOP_RANK], np.uint32).repeat(width), width)[
        width - counts
    ]
    selected, counts = _bottom_k_by_sorting(lowest, counts)
    columns = low_idx.take(selected + starts[:-1, None]) - row_offsets[:-1, None]
    if len(incomplete := np.flatnonzero(counts < ANCHORS)):
        columns[incomplete], counts[incomplete] = _bottom_k_distinct(
            ranks[incomplete], sizes[incomplete]
        )
    return columns, counts


def _bottom_k_by_sorting(
    ranks: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_bottom_k_ranks`` for rows padded with ``TOP_RANK``.

    The low bits of each rank are replaced with its column index before sorting. Rows where this
    leaves a tie among the lowest ranks are sorted again at full precision.
    """
    mask = np.uint32((1 << (ranks.shape[1] - 1).bit_length()) - 1)
    packed = ranks & ~mask
    packed |= np.arange(ranks.shape[1], dtype=np.uint32)
    packed.sort(axis=1)
    lowest = packed[:, : ANCHORS + 1]
    row, col = np.divmod(np.flatnonzero(np.diff(lowest) <= mask), lowest.shape[1] - 1)
    columns = (lowest[:, :ANCHORS] & mask).astype(np.int64)
    counts = np.minimum(sizes, ANCHORS)
    if len(tied := np.unique(row[col + 1 < sizes[row]])):
        columns[tied], counts[tied] = _bottom_k_distinct(ranks[tied], sizes[tied])
    return columns, counts


def _bottom_k_distinct(
    ranks: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_bottom_k_by_sorting`` for rows that may contain duplicate ranks."""
    columns = np.arange(ranks.shape[1])
    packed = np.sort(ranks.astype(np.int64) << 31 | columns, axis=1)
    excluded = columns >= sizes[:, None]
    excluded[:, 1:] |= (packed[:, 1:] ^ packed[:, :-1]) >> 31 == 0
    selected = np.argsort(excluded, axis=1, kind="stable")[:, :ANCHORS]
    counts = np.minimum(len(columns) - excluded.sum(axis=1), ANCHORS)
    return packed[np.arange(len(ranks))[:, None], selected] & 0x7FFFFFFF, counts


def _mix_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    values *= SCRAMBLE
    values ^= np.right_shift(values, 15, out=scratch)


def _concat_records(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays as raw bytes, because NumPy copies structured records field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _partition_entries(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], **constants: int
) -> pa.RecordBatch:
    entries, bucket = map(_concat_records, zip(*parts, strict=True))
    bucket = bucket.astype(np.min_scalar_type(bucket.max()))
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket.take(order))
    packed = pack_bytes(entries.take(order).view(np.uint8), offsets * entries.itemsize)
    bucket_ids = bucket[order[offsets[:-1]]].astype(np.int64)
    columns = {
        name: np.full_like(bucket_ids, value) for name, value in constants.items()
    }
    return pa.record_batch({**columns, "bucket": bucket_ids, "entries": packed})


@cache
def _position_lookup_table() -> np.ndarray:
    """Build a lookup table from finite float16 bit patterns to character counts."""
    floats = np.arange(np.float16(np.inf).view(np.uint16), dtype=np.uint16).view(
        np.float16
    )
    return (floats.astype(np.float32) * PLACE_UNIT).astype(np.int64)


def _places(entries: np.ndarray) -> Iterator[np.ndarray]:
    for name in "before", "after":
        yield _position_lookup_table().take(entries[name].view(np.uint16), mode="clip")


def _allowed_edits(size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum edits per line, with a margin for position rounding in long lines."""
    return size * (100 - percent) // 100 + (size >> 11) * 5


def _shared(entries: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Return distinct entries whose key recurs at a nearby position, with ``before`` and ``after``.

    Results are sorted by key, then by ``before - after``. Both lengths are in characters.
    """
    before, after = _places(entries)
    max_size = int((before + after).max(initial=0))
    rel_pos = before - after + max_size
    # Pack the key, as many high bits of the position as fit, and the entry index into one integer.
    idx_bits = len(entries).bit_length()
    lost_bits = max(idx_bits + (2 * max_size).bit_length() - 32, 0)
    halves = np.empty((len(entries), 2), np.uint32)
    halves[:, 0] = (rel_pos.astype(np.uint32) >> lost_bits << idx_bits) + np.arange(
        len(entries), dtype="u4"
    )
    halves[:, 1] = entries["key"]
    packed = halves.view("<u8").ravel()
    packed.sort()
    is_near = np.zeros(len(entries) + 1, bool)
    is_near[1:-1] = (
        np.diff(packed)
        < (_allowed_edits(max_size, percent) >> lost_bits) + 2 << idx_bits
    )
    packed = packed.compress(is_near[1:] | is_near[:-1])
    order = (packed & (1 << idx_bits) - 1).view(np.int64)
    sort_keys = packed >> idx_bits
    if lost_bits:
        sort_keys = (packed >> 32 << 32) + rel_pos.take(order).view(np.uint64)
        exact_order = np.argsort(sort_keys, kind="stable")
        order = order.take(exact_order)
        sort_keys = sort_keys.take(exact_order)
    # Deduplicate copies of a line from different batches, which share a sort key and owner.
    keep = run_starts(sort_keys)
    keep[:-1] &= keep[1:]
    tied = np.flatnonzero(~keep)
    sort_keys = np.cumsum(run_starts(sort_keys.take(tied)))
    owners = entries["owner"][order.take(tied)]
    tie_order = np.argsort(sort_keys << 32 | owners & 0xFFFFFFFF, kind="stable")
    order[tied], keep[tied] = order.take(tied.take(tie_order)), run_starts(
        sort_keys, owners.take(tie_order)
    )
    order = order.compress(keep)
    return entries.take(order), before.take(order), after.take(order)


def _flank_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the right-flank and left-flank edit distances for pairs of anchors."""
    a, b = a.T.reshape(2, -1), b.T.reshape(2, -1)
    if a.itemsize == 1:
        return prefix_edit_distances(a, b).reshape(2, -1)
    # Flanks that match next to the anchor are usually identical, so they can skip alignment.
    unequal = np.flatnonzero((a[0] != b[0]) | (a[1] != b[1]))
    edits = np.zeros(a.shape[1], np.uint8)
    if len(unequal):
        edits[unequal] = prefix_edit_distances(a.take(unequal, 1), b.take(unequal, 1))
    return edits.reshape(2, -1)


def _flank_limits(
    length: int, size: np.ndarray, edits: np.ndarray, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum edits allowed in one flank of ``length`` and in both flanks combined.

    An edit is counted again each time the flanks wrap around the ring. For long lines, the limit is
    the expected number of edits in the flanks plus three standard deviations.
    """
    rate = 1 - percent / 100
    upper_bound = int(2 * length * rate + 3 * math.sqrt(2 * length * rate * (1 - rate)))
    side_limit = np.minimum(edits, upper_bound).astype(np.uint8)
    total_limit = side_limit.copy()
    short = np.flatnonzero(size < 2 * length + width)
    for limits, span in (side_limit, length), (total_limit, 2 * length + width):
        limits[short] = np.minimum(
            edits[short] * np.ceil(span / size[short]), upper_bound
        )
    return side_limit, total_limit


def _filter_arrays(mask: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(mask)
    return tuple(column.take(indices) for column in columns)


def _hashed_component_members(labels: np.ndarray, owners: np.ndarray) -> pa.Table:
    labels, owners = _filter_arrays(np.bincount(labels)[labels] > 1, labels, owners)
    hashes = np.zeros(labels.max(initial=0) + 1, np.uint64)
    np.add.at(hashes, labels, mix64(owners))
    members = pa.table({"key": hashes[labels].view(np.int64), "owner": owners})
    return members.take(
        np.unique(hashes[labels] + owners.view(np.uint64), return_index=True)[1]
    )


def _label_components(
    ends: np.ndarray, filter_pairs: Callable[..., tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Label entries by connected component. ``filter_pairs`` returns the pairs that are edges.

    Each entry scans the following entries up to its bound in ``ends``, in growing strides. It skips
    those already in its component, so a large cluster of near-duplicates takes linear time.
    """
    labels = np.arange(len(ends))
    a = labels.copy()
    b = labels + 1
    run_ends = labels + 1
    stride = np.ones_like(labels)
    while (active := b < ends[a]).any():
        a, b, stride = _filter_arrays(active, a, b, stride)
        counts, edges = np.minimum(ends[a] - b, stride), []
        for start, end in pairwise(run_offsets(np.cumsum(counts) // PAIRS_AT_ONCE)):
            x, y = a[start:end].repeat(counts[start:end]), ranges(
                b[start:end], counts[start:end]
            )
            edges.append(
                filter_pairs(*_filter_arrays(labels.take(x) != labels.take(y), x, y))
            )
            num_edges = sum(len(x) for x, _ in edges)
            if num_edges > PAIRS_AT_ONCE or (num_edges and end == len(a)):
                labels, edges = merge_labels(labels, edges), []
                bounds = run_offsets(labels)
                run_ends = np.repeat(bounds[1:], np.diff(bounds))
        last = b + counts - 1
        b = np.where(labels[a] == labels[last], run_ends[last], last + 1)
        stride = np.where(b - last > stride, 2, np.minimum(4 * stride, 1024))
    return labels


def merge_labels(
    labels: np.ndarray, edges: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Merge the components connected by ``edges``, keeping the smallest label."""
    a, b = map(np.concatenate, zip(*edges, strict=True))
    a, b = labels.take(a), labels.take(b)
    affected = np.zeros(len(labels), bool)
    affected[a] = affected[b] = True
    affected = np.flatnonzero(affected)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        parents = labels.take(affected)
        while ((grandparents := labels.take(parents)) != parents).any():
            labels[affected] = parents = grandparents
        a, b = labels.take(a), labels.take(b)
        a, b = _filter_arrays(a != b, a, b)
    return labels.take(labels)
