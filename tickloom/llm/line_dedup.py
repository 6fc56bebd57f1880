"""Remove exact and near-duplicate lines across a corpus.

Each normalised line gets a SimHash (Charikar, 2002) of its distinct byte 5-grams, in twelve 64-bit
blocks, with each n-gram contributing to one block only. Lines that share a sampled substring and
fall within a Hamming radius (see ``line_search``) are verified by edit similarity and grouped into
connected components.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    ranges,
    run_offsets,
    run_starts,
    unpack_bytes,
)
from tickloom.llm.edit_distance import (
    BAND_EDITS,
    banded_distances,
    batch_within_edits,
    ends_within_edits,
    upper_bound_within_edits,
    within_edits,
)
from tickloom.llm.line_search import (
    BLOCKS,
    GRAM_BYTES,
    SCRAMBLE,
    AnchorShard,
    extract_anchors,
    candidate_buckets,
    decode_code_points,
    merge_labels,
    relative_hamming,
    sizes_by_width,
    split_by_hamming_radius,
)
from tickloom.llm.links import (
    PrecomputedComponents,
    BatchVerifier,
    find_bucket_components,
)
from tickloom.llm.steps import (
    BROADCAST_ROWS,
    ROW_KEY_COLUMNS,
    with_row_key,
    row_key_columns,
    settle,
    stored,
    total,
)
from tickloom.llm.words import SPACE, SPLIT_AT_PUNCTUATION, slice_batches
from tickloom.workspace import passing_folder

# Mask for the lowest bit of each byte in a 64-bit integer.
LOW_BITS = np.uint64(0x0101010101010101)

OCCURRENCES = "row_id long, fingerprint long, position int, owner long, rest long, size int, text binary"
DIGEST = ["owner", "rest"]
PLACE = [*ROW_KEY_COLUMNS, "position"]

# Bytes of text per batch when sorting lines by size.
SORTED_BYTES = 1 << 24

# Minimum pair count and maximum line length (in characters) for vectorised comparison to pay off.
MANY_PAIRS = 16
BANDED_SIZE = 8192

# Pairs within this fraction of the Hamming radius usually match, so they are verified first.
LIKELY_LINKED = 0.7

# Number of SimHash pairs compared per batch.
SKETCHES_AT_ONCE = 1 << 12

# Comparisons are vectorised, so a candidate group of up to this many blocks is verified unsplit.
UNCUT_BLOCKS = 4


def dedup_lines(
    docs: DataFrame, percent: int = 85, drop_emptied: bool = False
) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id``, then position.

    Every row is returned with all its columns, regardless of their names, and with ``text`` reduced
    to its remaining lines, verbatim. Lines are split on ``\\n`` and compared in lower case, with
    runs of ASCII whitespace and punctuation collapsed to one space. Exact duplicates are always
    grouped. Other lines are grouped if their edit similarity (1 - distance / longer length) is at
    least ``percent``. Candidate search is hash-based and can miss a pair near the threshold whose
    edits are spread across the whole line. Long lines are never truncated for comparison.

    Lines without words are always kept, so null and empty texts are unchanged. A text with every
    line removed becomes empty; ``drop_emptied`` drops rows that deduplication left blank. Rows with
    the same id and text are treated as one document and get the same result. Other rows sharing an
    id are ordered by text hash, and null ids sort last.
    """
    with passing_folder(docs.sparkSession) as folder:
        removals = _find_lines_to_remove(docs, percent, folder)
    remaining = F.array_join(_exclude_lines("doc.text", "positions"), "\n")
    text = F.when(F.col("positions").isNotNull(), remaining).otherwise(
        F.expr("string(doc.text)")
    )
    deduplicated = (
        docs.select(F.struct("*").alias("doc"), *row_key_columns())
        .join(removals.hint("shuffle_hash"), ROW_KEY_COLUMNS, "left")
        .select("doc", text.alias("text"))
    )
    if drop_emptied:
        deduplicated = deduplicated.filter(r"text RLIKE '\\S' OR text <=> doc.text")
    rows = deduplicated.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    )
    return rows.select("doc.*")


def normalise(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise lines to lower-case words, each followed by one space; return bytes and offsets."""
    lowered = pc.utf8_lower(lines).cast(pa.string())
    raw, offsets = unpack_bytes(pc.binary_join_element_wise(lowered, "", " "))
    data = np.frombuffer(raw.tobytes().translate(SPLIT_AT_PUNCTUATION), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def compute_simhash_blocks(
    data: np.ndarray, offsets: np.ndarray, width: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SimHash blocks and their n-gram counts, both with shape (lines, blocks).

    ``width`` is the n-gram length in bytes and must be at least four.
    """
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    hashes = np.ndarray(len(data), "<u4", padded, strides=(1,)) * SCRAMBLE
    for shift in range(4, width):
        hashes = (hashes + padded[shift : shift + len(data)]) * SCRAMBLE
    line_ids = offsets_to_parent_indices(offsets)
    overlap = width - 1
    # Sorting the 32-bit hashes per line is much faster than one global sort of the 64-bit keys.
    for start, end in pairwise(offsets.tolist()):
        hashes[start : max(end - overlap, start)].sort()
    keys = (line_ids << 32 | hashes)[:-overlap][
        line_ids[:-overlap] == line_ids[overlap:]
    ]
    keys = keys[run_starts(keys)]
    # Sorting by hash makes each block's n-grams contiguous.
    block_ids = np.arange((len(offsets) - 1) * BLOCKS + 1)
    block_offsets = np.searchsorted(keys, (block_ids << 32) // BLOCKS)
    counts = np.diff(block_offsets)
    blocks = np.zeros(len(counts), np.uint64)
    blocks[counts > 0] = _bitwise_majority(
        mix64(keys.astype(np.uint32)), counts[counts > 0]
    )
    return blocks.reshape(-1, BLOCKS), counts.reshape(-1, BLOCKS)


def compute_join_keys(
    data: np.ndarray, offsets: np.ndarray, percent: int = 85
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's line index and its ``ENTRY`` record, with the owner unset."""
    codes, bounds = decode_code_points(data, offsets)
    sizes, results = np.diff(bounds) - 1, []
    for width, (min_size, max_size) in sizes_by_width(percent).items():
        idx = np.flatnonzero((min_size <= sizes) & (sizes <= max_size))
        lines, entries, _ = extract_anchors(
            codes, bounds[idx], sizes[idx], AnchorShard(width)
        )
        results.append((idx[lines], entries))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _bitwise_majority(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """For each group of consecutive hashes, return the bits set in more than half of them."""
    starts = lengths_to_offsets(group_sizes)[:-1]
    majority = np.zeros(len(group_sizes), np.uint64)
    # Pack eight counters per integer. The bias sets a counter's top bit once it reaches a majority.
    bias = (127 - group_sizes // 2).astype(np.uint64) * LOW_BITS
    for bit in range(8):
        counters = np.add.reduceat(hashes >> bit & LOW_BITS, starts) + bias
        majority |= (counters >> 7 & LOW_BITS) << bit
    for group in np.flatnonzero(group_sizes > 255):
        group_hashes = hashes[starts[group] : starts[group] + group_sizes[group]]
        bit_counts = (
            np.unpackbits(group_hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
        )
        majority[group] = np.packbits(2 * bit_counts > len(group_hashes)).view(
            np.uint64
        )[0]
    return majority


def _hash_lines(lines: pa.Array) -> np.ndarray:
    """Return a 128-bit digest of each line as two 64-bit integers."""
    digests = map(xxhash.xxh3_128_digest, lines.to_numpy(zero_copy_only=False))
    return np.frombuffer(bytearray().join(digests), np.int64).reshape(-1, 2)


def _find_lines_to_remove(docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """Return the line ``positions`` to remove from each document.

    The result is materialised, so it stays valid after ``folder`` is deleted.
    """
    with passing_folder(docs.sparkSession) as temp_dir:
        occurrences = (
            with_row_key(docs)
            .drop("doc_id")
            .mapInArrow(_extract_occurrences, OCCURRENCES)
        )
        occurrences = stored(occurrences, f"{temp_dir}/occurrences")
        keys = settle(candidate_buckets(occurrences, percent))
        nodes = stored(_candidate_lines(occurrences, keys), f"{folder}/nodes")
        exact_duplicates = settle(_find_exact_duplicates(occurrences))
    members = nodes.selectExpr("explode(keys) key", "node owner", "size", "sketch")
    candidates = split_by_hamming_radius(members, total(nodes, F.size("keys")), percent)
    buckets = settle(
        candidates.selectExpr("key AS bucket", "owner AS node", "members AS size")
    )
    texts = nodes.select("node", "text", "sketch")
    verifier = BatchVerifier(partial(_make_verifier, percent))
    components = find_bucket_components(buckets, texts, verifier, UNCUT_BLOCKS)

    labelled_nodes = settle(nodes.select("node", "first").join(components, "node"))
    canonical_nodes = labelled_nodes.groupBy("label").agg(
        F.min_by("node", "first").alias("node")
    )
    near_duplicates = labelled_nodes.join(canonical_nodes, "node", "left_anti").select(
        "first.*"
    )
    removals = exact_duplicates.union(near_duplicates).repartition(*ROW_KEY_COLUMNS)
    return settle(
        removals.groupBy(*ROW_KEY_COLUMNS).agg(
            F.collect_set("position").alias("positions")
        )
    )


def _duplicate_line_window() -> WindowSpec:
    return Window.partitionBy(*DIGEST).orderBy(*PLACE)


def _find_exact_duplicates(occurrences: DataFrame) -> DataFrame:
    """Return the ``PLACE`` columns of every exact duplicate of an earlier line.

    Each distinct line is shuffled only once per batch. Duplicate rows get the same rank.
    """
    ranked = occurrences.filter("size > 0").withColumn(
        "turn", F.dense_rank().over(_duplicate_line_window())
    )
    return (
        ranked.filter("turn > 1")
        .select(PLACE)
        .union(occurrences.filter("size = 0").select(PLACE))
    )


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per line containing words, with its digest split into ``owner`` and ``rest``.

    Within a batch, only a line's first occurrence has the normalised ``text`` and a non-zero
    ``size``. Batches are sorted by size so that scans filtering on size can skip pages.
    """
    for batch in slice_batches(batches, size=SORTED_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in ROW_KEY_COLUMNS])
        batch = batch.filter(
            run_starts(*(batch[name].to_numpy() for name in ROW_KEY_COLUMNS))
        )
        lines = pa.Table.from_batches(map(_explode_lines, slice_batches([batch])))
        (lines,) = lines.combine_chunks().to_batches()
        digest_head, digest_tail, size = (
            lines[name].to_numpy() for name in (*DIGEST, "size")
        )
        order = np.lexsort((digest_tail, digest_head))
        order = order[size[order] > 0]
        size = size[order] * run_starts(digest_head[order], digest_tail[order])
        order, size = order[size_order := np.argsort(size)], size[size_order]
        metadata = lines.drop_columns(["size", "text"]).take(order)
        text = lines["text"].take(pa.array(order, mask=size == 0))
        yield pa.record_batch([*metadata.columns, size, text], lines.column_names)


def _explode_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode documents into one row per line, in order, with the ``OCCURRENCES`` schema."""
    lines = pc.split_pattern(batch["text"], "\n")
    counts = lines.value_lengths().to_numpy()
    row_id, fingerprint = (
        np.repeat(batch[name].to_numpy(), counts) for name in ROW_KEY_COLUMNS
    )
    position = ranges(0, counts)
    text = pack_bytes(*normalise(lines.flatten()))
    digest_head, digest_tail = _hash_lines(text).T
    size = pc.utf8_length(text.view(pa.string())).to_numpy() - 1
    columns = [
        row_id,
        fingerprint,
        position.astype(np.int32),
        digest_head,
        digest_tail,
        size,
        text,
    ]
    return pa.record_batch(
        columns, [*ROW_KEY_COLUMNS, "position", "owner", "rest", "size", "text"]
    )


def _exclude_lines(text: str, positions: str) -> Column:
    """Return the lines of ``text``, excluding those at ``positions``.

    The outer ``transform`` ensures the text is split only once.
    """
    remaining_positions = f"array_except(sequence(0, size(lines) - 1), {positions})"
    remaining_lines = f"transform({remaining_positions}, position -> lines[position])"
    return F.expr(
        rf"transform(array(split({text}, '\n')), lines -> {remaining_lines})[0]"
    )


def _candidate_lines(occurrences: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct candidate lines.

    The columns are ``node``, ``first``, ``keys``, ``size``, ``text`` and ``sketch``.
    """

    @F.arrow_udf("binary")
    def compute_sketch(text: pa.Array) -> pa.Array:
        parts = (
            unpack_bytes(batch[0])
            for batch in slice_batches([pa.record_batch({"text": text})])
        )
        bits = np.concatenate(
            [compute_simhash_blocks(*part, GRAM_BYTES)[0] for part in parts]
        )
        return pack_bytes(bits.ravel(), np.arange(len(text) + 1) * BLOCKS)

    texts = occurrences.filter("size > 0")
    if keys.count() <= BROADCAST_ROWS.get(keys.sparkSession):
        texts = texts.join(F.broadcast(keys.select("owner")), "owner", "left_semi")
    return (
        texts.repartition("owner")
        .withColumn("turn", F.row_number().over(_duplicate_line_window()))
        .filter("turn = 1")
        .join(keys, "owner")
        .select(
            F.struct(*PLACE).alias("first"),
            "keys",
            "size",
            F.rtrim(F.col("text").cast("string")).alias("text"),
            compute_sketch("text").alias("sketch"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _make_verifier(
    percent: int, rows: Sequence[dict], offsets: Sequence[int] | None = None
) -> PrecomputedComponents:
    """Compute the connected components of lines linked by exact edit similarity within tiles.

    ``rows`` holds one tile, or several delimited by ``offsets``. Most tiles are too small to
    vectorise individually, so each step batches the pairs from all tiles.

    Pairs with the closest SimHashes are verified first, so variants of a line merge transitively
    without being compared with each other. A prefix and suffix check then prunes lines that only
    share a passage. Components that remain separate verify their remaining pairs in growing
    batches until none are left.
    """
    texts = [row["text"] for row in rows]
    size = np.array([len(text) for text in texts])
    max_edits = size * (100 - percent) // 100
    first_index = {}
    label = np.array(
        [first_index.setdefault(row["label"], i) for i, row in enumerate(rows)]
    )

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(
            label.take(pairs[:, 0]) != label.take(pairs[:, 1]), axis=0
        )

    def get_edit_limits(pairs: np.ndarray) -> np.ndarray:
        return np.maximum(max_edits.take(pairs[:, 0]), max_edits.take(pairs[:, 1]))

    pairs, distances = _find_candidate_pairs(
        rows, np.array(offsets or [0, len(rows)]), size, label, percent
    )
    likely_matches = np.flatnonzero(distances <= LIKELY_LINKED)
    likely_matches = pairs.take(
        likely_matches[np.argsort(distances[likely_matches])], axis=0
    )
    batch = likely_matches[_first_n_per_group_mask(label, likely_matches, 1)]
    checks = zip(batch.tolist(), get_edit_limits(batch).tolist(), strict=True)
    is_match = np.array(
        [
            upper_bound_within_edits(texts[a], texts[b], limit)
            for (a, b), limit in checks
        ],
        bool,
    )
    label = merge_labels(label, [batch[is_match].T])

    pending = np.flatnonzero(label.take(pairs[:, 0]) != label.take(pairs[:, 1]))
    batch = pairs.take(pending, axis=0)
    pending = pending[ends_within_edits(texts, *batch.T, get_edit_limits(batch))]
    pairs, deferred, pairs_per_group = (
        pairs[pending[np.argsort(distances[pending])]],
        [pairs[:0]],
        1,
    )
    while len(pairs := drop_connected(pairs)):
        in_batch = _first_n_per_group_mask(label, pairs, pairs_per_group)
        batch, pairs = pairs[in_batch], pairs[~in_batch]
        is_match, is_final = _verify_pairs_banded(
            texts, size, batch, get_edit_limits(batch)
        )
        deferred.append(batch[~is_final])
        label = merge_labels(label, [batch[is_match].T])
        pairs_per_group *= 3

    pairs = drop_connected(np.concatenate(deferred))
    # Each line is compared with all its candidates at once, so put the higher-degree line first.
    degrees = np.bincount(pairs.ravel())[pairs]
    pairs = np.where(degrees[:, :1] >= degrees[:, 1:], pairs, pairs[:, ::-1])
    pairs = pairs[np.lexsort((pairs[:, 0], -degrees.max(axis=1)))]
    for start, end in pairwise(run_offsets(pairs[:, 0])):
        if len(batch := drop_connected(pairs[start:end])):
            text, candidates = texts[batch[0, 0]], [texts[b] for b in batch[:, 1]]
            if (
                is_match := batch_within_edits(text, candidates, get_edit_limits(batch))
            ).any():
                label = merge_labels(label, [batch[is_match].T])
    return PrecomputedComponents(label.tolist())


def _find_candidate_pairs(
    rows: Sequence[dict],
    offsets: np.ndarray,
    size: np.ndarray,
    label: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return unconnected candidate pairs within each tile and their distances in Hamming radii."""
    side = np.array([row["side"] for row in rows])
    sketch = np.frombuffer(b"".join(row["sketch"] for row in rows), np.uint64).reshape(
        -1, BLOCKS
    )
    distance_fn = relative_hamming(sketch, size, percent)
    tile = offsets_to_parent_indices(offsets)
    # A tile with a single pair needs no ranking; that pair is always verified.
    needs_ranking = np.diff(offsets)[tile] > 2
    order = np.lexsort((size, tile))
    keys = ((tile << 32) + size)[order]
    idx = np.arange(len(rows))
    counts = (
        np.searchsorted(keys - size[order] * (100 - percent) // 100, keys, "right")
        - idx
        - 1
    )
    results = []
    for start, end in pairwise(run_offsets(np.cumsum(counts) // SKETCHES_AT_ONCE)):
        a = order[start:end].repeat(counts[start:end])
        b = order.take(ranges(idx[start:end] + 1, counts[start:end]))
        is_new = (label.take(a) != label.take(b)) & (side.take(a) != side.take(b))
        a, b = a[is_new], b[is_new]
        in_radius = (distances := distance_fn(a, b) * needs_ranking.take(a)) <= 1
        results.append(
            (np.column_stack([a[in_radius], b[in_radius]]), distances[in_radius])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _first_n_per_group_mask(label: np.ndarray, pairs: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the pairs that are among the first ``n`` in either of their two groups."""
    pair_labels = label.astype(np.min_scalar_type(len(label))).take(pairs.ravel())
    order = np.argsort(pair_labels, kind="stable")
    mask = np.zeros(len(pairs), bool)
    sizes = np.bincount(pair_labels)
    mask[order[ranges(lengths_to_offsets(sizes)[:-1], np.minimum(sizes, n))] // 2] = (
        True
    )
    return mask


def _verify_pairs_banded(
    texts: Sequence[str], size: np.ndarray, pairs: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: which pairs matched within their edit limit and which results are final."""
    shorter, longer = np.sort(size[pairs], axis=1).T
    # The band cannot cover a full alignment if the lengths differ by more than BAND_EDITS.
    is_final = (longer - shorter <= BAND_EDITS) | (longer > BANDED_SIZE)
    is_match = np.zeros(len(pairs), bool)
    size_buckets = np.log2(longer + 1).astype(np.uint8)
    for bucket in np.unique(size_buckets[is_final]):
        idx = np.flatnonzero(is_final & (size_buckets == bucket))
        idx = idx[np.argsort(longer[idx])]
        batch = [(texts[a], texts[b]) for a, b in pairs[idx].tolist()]
        if len(idx) >= MANY_PAIRS and longer[idx[-1]] <= BANDED_SIZE:
            is_match[idx] = banded_distances(batch) <= limits[idx]
            is_final[idx] = is_match[idx] | (limits[idx] <= BAND_EDITS)
        else:
            is_match[idx] = [
                within_edits(*pair, limit)
                for pair, limit in zip(batch, limits[idx].tolist())
            ]
    return is_match, is_final
