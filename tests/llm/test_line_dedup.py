"""Test line deduplication against brute force, and its components against reference versions."""

import re
from collections import Counter
from functools import partial
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, create_docs_df, reference_connected_components
from tickloom.llm import line_dedup, line_search, links
from tickloom.llm.arrays import mix64
from tickloom.llm.collisions import KEYS_PER_BUCKET
from tickloom.llm.edit_distance import (
    BAND_EDITS,
    banded_distances,
    batch_within_edits,
    edit_distance,
    ends_within_edits,
    prefix_edit_distances,
    upper_bound_within_edits,
    within_edits,
)
from tickloom.llm.line_dedup import (
    BLOCKS,
    SCRAMBLE,
    dedup_lines,
    compute_join_keys,
    normalise,
    compute_simhash_blocks,
)
from tickloom.llm.links import BLOCK_NODES
from tickloom.llm.queries import unique_lines

pieces = st.lists(
    st.sampled_from(["a", "b", "é", "the same long stretch "]), max_size=12
)


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def normal(line: str) -> str:
    return " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", line.lower()))


def get_line_keys(line: str) -> set[int]:
    return set(compute_join_keys(*normalise(pa.array([line])))[1]["key"].tolist())


def brute_force_dedup(texts: list[str]) -> list[str]:
    normalised = {
        (doc, i): normal(line)
        for doc, text in enumerate(texts)
        for i, line in lines(text)
    }
    edges = (
        (pos_a, pos_b)
        for (pos_a, a), (pos_b, b) in combinations(normalised.items(), 2)
        if a and 100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
    )
    roots = reference_connected_components(normalised, edges)
    return [
        "\n".join(line for i, line in lines(text) if roots[doc, i] == (doc, i))
        for doc, text in enumerate(texts)
    ]


def lines(text: str):
    return enumerate(text.split("\n"))


def run_line_dedup(spark, texts: list[str | None], **options) -> list[str | None]:
    rows = dedup_lines(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [row.text for row in rows]


@given(pieces.map("".join), pieces.map("".join))
@settings(deadline=None)
def test_edit_distance_is_exact(a, b):
    distance = reference_edit_distance(a, b)
    assert edit_distance(a, b) == distance
    assert within_edits(a, b, distance) and not within_edits(a, b, distance - 1)


@given(pieces.map("".join), st.lists(pieces.map("".join), min_size=1, max_size=5))
@settings(deadline=None)
def test_batched_edit_distances_match_reference(text, others):
    distances = np.array([reference_edit_distance(text, other) for other in others])
    assert batch_within_edits(text, others, distances).all()
    assert not batch_within_edits(text, others, distances - 1).any()
    banded = banded_distances([(text, other) for other in others])
    assert np.where(
        distances <= BAND_EDITS, banded == distances, banded >= distances
    ).all()


def test_variants_link_via_original_without_all_pairs_comparison(writer):
    original = writer.text(60)
    texts = [*(writer.reworded(original, 6) for _ in range(60)), original]
    sketches, _ = compute_simhash_blocks(
        *normalise(pa.array(texts)), line_search.GRAM_BYTES
    )
    rows = [
        {"text": text, "sketch": sketch.tobytes(), "label": i, "side": i}
        for i, (text, sketch) in enumerate(zip(texts, sketches, strict=True))
    ]
    with mock.patch.object(
        line_dedup, "within_edits", wraps=within_edits
    ) as within_edits_spy:
        is_linked = line_dedup._make_verifier(85, rows)
        duplicates = {
            b for a, b in combinations(range(len(texts)), 2) if is_linked(a, b)
        }
    assert within_edits_spy.call_count < 2 * len(texts)
    assert duplicates == {
        i for i, text in enumerate(brute_force_dedup(texts)) if not text
    }


def test_repetitive_lines_do_not_need_full_alignment():
    line = "tick tock goes the clock " * 200
    assert upper_bound_within_edits(f"one {line}two", f"six {line}ten", 30)


def test_small_tiles_are_verified_in_one_batch_without_cross_tile_edges(writer):
    tiles = []
    for num_words in (2, 10, 40, 150) * 15:
        line = writer.text(num_words)
        edit_counts = [
            writer.randint(1, num_words // 4 + 1) for _ in range(writer.randint(1, 5))
        ]
        tiles.append([line, *(writer.reworded(line, count) for count in edit_counts)])
    tile_lines = [
        (tile, normal(text)) for tile, texts in enumerate(tiles * 2) for text in texts
    ]
    sketches, _ = compute_simhash_blocks(
        *normalise(pa.array([text for _, text in tile_lines])), line_search.GRAM_BYTES
    )
    rows = [[] for _ in tiles * 2]
    for node, (tile, text) in enumerate(tile_lines):
        id_fields = dict.fromkeys(["node", "label", "side"], node)
        rows[tile].append(
            {**id_fields, "text": text, "sketch": sketches[node].tobytes()}
        )
    verifier_factory = mock.Mock(wraps=partial(line_dedup._make_verifier, 85))
    actual = list(links._verify_tiles(rows, links.BatchVerifier(verifier_factory)))
    expected = [
        (x, y)
        for (x, (tile_a, a)), (y, (tile_b, b)) in combinations(enumerate(tile_lines), 2)
        if tile_a == tile_b and 100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
    ]
    nodes = range(len(tile_lines))
    assert reference_connected_components(
        nodes, actual
    ) == reference_connected_components(nodes, expected)
    assert verifier_factory.call_count == 1


def test_tile_batches_respect_size_limits():
    for text, size, count in ("a", 2, 20_000), ("a", 700, 5), ("a" * 400_000, 2, 12):
        batches = list(links._batch_tiles([[{"text": text}] * size] * count))
        assert sum(len(rows) for rows, _ in batches) == size * count
        for rows, offsets in batches:
            assert offsets == list(range(0, len(rows) + 1, size))
            assert len(rows) <= links.JOINT_ROWS
            assert len(rows) * (size - 1) // 2 <= links.JOINT_PAIRS
            assert len(rows) * len(text) <= 2 * links.BLOCK_BYTES


def test_searches_only_anchors_shared_at_nearby_positions():
    def make_entries(*records: tuple[int, int, int, int]) -> np.ndarray:
        entries = np.zeros(len(records), line_search.ENTRY)
        entries["key"], entries["owner"], before, after = np.transpose(records)
        entries["before"], entries["after"] = np.divide(
            [before, after], line_search.PLACE_UNIT
        )
        return entries

    short = make_entries(
        (7, 1, 115, 85), (7, 2, 0, 200), (7, 3, 100, 100), (7, 1, 115, 85)
    )
    assert line_search._shared(short, 85)[0]["owner"].tolist() == [3, 1]
    assert sorted(
        line_search.find_candidate_groups(short, 10, 85)["owner"].to_pylist()
    ) == [1, 3]
    size, key = 1 << 29, 2**32 - 1
    records = [(key, 1, size // 16, size), (key, 2, size, 0), (key, 3, 0, size)]
    huge = make_entries(*records, *((other_key, 4, 5, 5) for other_key in range(100)))
    assert sorted(
        line_search.find_candidate_groups(huge, 13, 85)["owner"].to_pylist()
    ) == [1, 3]


def test_search_pass_task_count_depends_on_anchors_not_input_partitions(spark, writer):
    cores = spark.sparkContext.defaultParallelism
    texts = [writer.text(60) for _ in range(4 * cores)]
    rows = [(owner, f"{text} ".encode()) for owner, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "owner long, text binary").repartition(len(rows))
    original = type(df).mapInArrow
    with mock.patch.object(
        type(df), "mapInArrow", autospec=True, side_effect=original
    ) as map_spy:
        line_search._run_search_pass(
            df, {line_search.AnchorShard(11): 48 * len(rows)}, 85
        )
    assert map_spy.call_args.args[0].rdd.getNumPartitions() == cores


def test_prefix_suffix_filter_has_no_false_negatives(writer):
    texts = ["", "", "a", "é" * 70]
    for num_words in 1, 5, 20, 40, 90, 200:
        for _ in range(40):
            line = writer.text(num_words)
            cut = writer.randint(0, num_words)
            variant = writer.reworded(line, writer.randint(0, num_words // 3))
            texts += [
                line,
                writer.choice([variant, variant[cut:], variant[cut:] + line[:cut]]),
            ]
    a, b = np.arange(len(texts)).reshape(-1, 2).T
    distances = np.array([edit_distance(texts[x], texts[y]) for x, y in zip(a, b)])
    assert ends_within_edits(texts, a, b, distances).all()
    assert ends_within_edits(texts, b, a, distances).all()
    assert all(
        within_edits(texts[x], texts[y], limit) for x, y, limit in zip(a, b, distances)
    )


def test_prefix_suffix_filter_counts_each_edit_once(writer):
    # Synthetic edits: near both ends, substitute a letter that appears in no generated line.
    for size, edits in (60, 10), (300, 60), (900, 140), (2500, 400):
        texts = []
        for _ in range(40):
            line = writer.text(size)[:size]
            positions = set(
                writer.sample([*range(edits), *range(size - edits, size)], edits)
            )
            texts += [
                line,
                "".join("q" if i in positions else char for i, char in enumerate(line)),
            ]
        a, b = np.arange(len(texts)).reshape(-1, 2).T
        assert ends_within_edits(texts, a, b, np.full(40, edits)).all()
        assert not ends_within_edits(texts, a, b, np.full(40, edits - 1)).any()


def test_overlapping_large_buckets_limit_text_replication(spark, writer, configure):
    configure(BLOCK_NODES, 16)
    passages = [writer.text(16) for _ in range(9)]
    texts = [
        f"{writer.text(8)} {passage} {writer.text(8)}"
        for passage in passages
        for _ in range(40)
    ]
    texts += [f"{left} {right}" for left, right in zip(passages, passages[1:])]
    texts += [writer.mistyped(text) for text in texts[::10]]
    with mock.patch.object(links, "_verified", wraps=links._verified) as verify_spy:
        assert run_line_dedup(spark, texts) == brute_force_dedup(texts)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 1.5 * len(
        texts
    )


def test_prefix_edit_distance_stops_at_end_of_either_text():
    symbols = np.random.default_rng(0).integers(4, size=(2, 100, 8))
    bit_planes = np.packbits([symbols & 1, symbols & 2], axis=3, bitorder="little")[
        ..., 0
    ]
    expected = [
        min(
            reference_edit_distance(*pair)
            for n in range(9)
            for pair in [(a, b[:n]), (a[:n], b)]
        )
        for a, b in zip(*symbols.tolist(), strict=True)
    ]
    assert (
        prefix_edit_distances(bit_planes[:, 0], bit_planes[:, 1]).tolist() == expected
    )


def test_anchors_are_compact_and_multi_pass_search_preserves_results(
    spark, writer, configure
):
    originals = [writer.text(60)[:299] + "a" for _ in range(40)]
    texts = originals + [writer.reworded(line, 3) for line in originals]
    anchors = compute_join_keys(*normalise(pa.array(texts)))[1]
    assert anchors.itemsize <= 32
    configure(line_search.STAGE_BATCH_BYTES, anchors.nbytes // 3 + 1)
    with mock.patch.object(
        line_search, "settle", wraps=line_search.settle
    ) as settle_spy:
        assert run_line_dedup(spark, texts) == originals + [""] * 40
    assert settle_spy.call_count == 3


def test_anchors_are_first_occurrences_of_lowest_distinct_ranks(writer):
    def reference_positions(line: str, width: int) -> list[int]:
        ring = np.array([ord(char) for char in f"{line} "], np.uint32)
        ranks = line_search._hash_ngrams(
            np.resize(ring, (1, len(ring) + width)), width
        )[1]
        first_positions = np.unique(ranks[0, : len(ring)], return_index=True)[1]
        return sorted(first_positions[: line_search.ANCHORS].tolist())

    texts = ["a", "é" * 500, *(writer.text(num_words) for num_words in range(1, 200))]
    texts += [
        "tick tock " * count + writer.text(count // 4 + 1) for count in range(1, 100)
    ]
    codes, bounds = line_search.decode_code_points(*normalise(pa.array(texts)))
    for width in 1, 5, 13:
        actual = [[] for _ in texts]
        for shard_index in range(3):
            shard = line_search.AnchorShard(width, shard_index, 3)
            line_ids, entries, _ = line_search.extract_anchors(
                codes, bounds[:-1], np.diff(bounds) - 1, shard
            )
            for line_id, before in zip(
                line_ids, entries["before"].tolist(), strict=True
            ):
                actual[line_id].append(before * line_search.PLACE_UNIT)
        assert list(map(sorted, actual)) == [
            reference_positions(normal(text), width) for text in texts
        ]


def test_batch_emits_each_distinct_line_text_once_sorted_by_length(writer):
    distinct_lines = [writer.text(num_words) for num_words in range(60, 0, -1)]
    ids = list(range(100, 0, -1))
    batch = pa.record_batch(
        {"text": ["\n\n".join(distinct_lines)] * 100, "row_id": ids, "fingerprint": ids}
    )
    rows = pa.Table.from_batches(line_dedup._extract_occurrences([batch])).to_pylist()
    assert len(rows) == len(distinct_lines) * len(ids)
    emitted = [
        (row["row_id"], len(row["text"].decode()) - 1) for row in rows if row["text"]
    ]
    assert emitted == sorted((1, len(line)) for line in distinct_lines)


def test_pair_sharing_many_anchors_yields_one_row_per_line(spark, writer, configure):
    configure(KEYS_PER_BUCKET, 200)
    originals = [writer.text(60) for _ in range(20)]
    texts = originals + [writer.mistyped(line) for line in originals]
    rows = [(owner, f"{text} ".encode(), len(text)) for owner, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "owner long, text binary, size int")
    actual = sorted(line_search.candidate_buckets(df, 85).collect())
    assert [row.owner for row in actual] == list(range(len(texts)))
    assert all(len(row["keys"]) == len(set(row["keys"])) for row in actual)
    assert all(
        set(a["keys"]) & set(b["keys"])
        for a, b in zip(actual, actual[len(originals) :])
    )


def test_duplicate_rows_in_different_partitions_keep_same_lines(spark):
    rows = [(7, "one\ntwo\none"), (3, "two"), (7, "one\ntwo\none"), (9, "\n?\n")]
    docs = spark.sparkContext.parallelize(rows, len(rows)).toDF(
        "doc_id long, text string"
    )
    assert sorted(dedup_lines(docs).collect()) == [
        (3, "two"),
        (7, "one"),
        (7, "one"),
        rows[3],
    ]


def test_simhash_blocks_are_bitwise_majority_of_ngram_hashes(writer):
    texts = ["", "ab", writer.text(10), writer.text(300), writer.randbytes(4000).hex()]
    blocks, _ = compute_simhash_blocks(*normalise(pa.array(texts)))
    for text, sketch in zip(texts, blocks.tolist(), strict=True):
        raw = f"{text} ".encode()
        ngrams = {int.from_bytes(raw[i : i + 4], "little") for i in range(len(raw) - 3)}
        hashes = np.array(sorted(ngrams), np.uint32) * SCRAMBLE
        for block, bits in enumerate(sketch):
            block_hashes = mix64(
                hashes[hashes.astype(np.int64) * BLOCKS >> 32 == block]
            )
            bit_counts = [int((block_hashes >> bit & 1).sum()) for bit in range(64)]
            assert bits == sum(
                1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(block_hashes)
            )


def test_join_keys_have_high_recall_for_lines_with_a_typo(writer):
    for num_words, min_recall in (10, 0.8), (20, 0.97), (50, 1.0):
        originals = [writer.text(num_words) for _ in range(200)]
        matched = [
            bool(get_line_keys(line) & get_line_keys(writer.mistyped(line)))
            for line in originals
        ]
        assert np.mean(matched) >= min_recall


def test_finds_pairs_at_similarity_threshold_across_line_lengths(spark, writer):
    # Synthetic edits: replace 15% of the characters, either scattered or in one contiguous span.
    sizes, texts = (14, 23, 40, 60, 130, 300, 700, 2500), []
    for size in sizes:
        for trial in range(60):
            line, edits = writer.text(size)[: size - 1] + "a", size * 15 // 100
            start = writer.randrange(size - edits)
            positions = (
                writer.sample(range(size), edits)
                if trial % 2
                else range(start, start + edits)
            )
            texts += [
                line,
                "".join("q" if i in positions else char for i, char in enumerate(line)),
            ]
    removed = [text == "" for text in run_line_dedup(spark, texts)[1::2]]
    assert np.reshape(removed, (len(sizes), -1)).mean(axis=1).min() >= 0.95


def test_keeps_first_occurrence_of_near_duplicates_verbatim(spark, writer):
    line = writer.text(50)
    other = writer.text(50)
    long = writer.text(50_000)
    texts = [
        None,
        "",
        f"{line}!\n\n---\nHome\n{line}",
        f"HOME.\r\n{other}\n---\n",
        line.upper(),
    ]
    texts += [f"{writer.mistyped(line)}\n{long}", f"{writer.reworded(long, 3)}\nend"]
    texts += ["home\n\nhome"]
    expected = [
        None,
        "",
        f"{line}!\n\n---\nHome",
        f"{other}\n---\n",
        "",
        long,
        "end",
        "",
    ]
    assert run_line_dedup(spark, texts) == expected
    assert (
        run_line_dedup(spark, texts, drop_emptied=True) == expected[:4] + expected[5:7]
    )


def test_transitive_chains_and_dense_clusters_match_brute_force(
    spark, writer, configure
):
    configure(BLOCK_NODES, 8)
    chain = [writer.text(25)]
    template = writer.text(30)
    for _ in range(60):
        chain.append(writer.mistyped(chain[-1]))
    cluster = [writer.reworded(template, writer.randint(0, 3)) for _ in range(80)]
    # These lines have the same n-grams but differ too much in length to be near-duplicates.
    periodic = ["tick tock goes the clock " * count for count in (2, 4, 8, 16, 17)]
    all_lines = chain + cluster + periodic + [writer.text(20) for _ in range(30)]
    writer.shuffle(all_lines)
    texts = ["\n".join(all_lines[i : i + 4]) for i in range(0, len(all_lines), 4)]
    actual = run_line_dedup(spark, texts)
    assert actual == brute_force_dedup(texts)
    retained_lines = set("\n".join(actual).split("\n"))
    assert (len(retained_lines & set(chain)), len(retained_lines & set(periodic))) == (
        1,
        4,
    )


def test_large_bucket_of_dissimilar_lines_is_verified_in_bounded_passes(
    spark, writer, configure
):
    configure(BLOCK_NODES, 16)
    passage = writer.text(16)
    texts = [f"{writer.text(8)} {passage} {writer.text(8)}" for _ in range(200)]
    texts += [writer.mistyped(text) for text in texts[::5]]
    configure(line_search.STAGE_BATCH_BYTES, 400_000)
    with mock.patch.object(links, "_verified", wraps=links._verified) as verify_spy:
        assert run_line_dedup(spark, texts) == brute_force_dedup(texts)
    replication_factors = [
        call.args[0].count() / len(texts) for call in verify_spy.call_args_list
    ]
    assert max(replication_factors) < 8 < 12 < sum(replication_factors)


def test_preserves_columns_for_null_and_duplicate_ids(spark):
    docs = create_docs_df(
        spark, [(None, "one\ntwo"), (7, "one\nthree"), (7, "one\nthree")]
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    actual = Counter((row.doc_id, row.text, row.positions) for row in result.collect())
    assert actual == {(None, "two", "mine"): 1, (7, "one\nthree", "mine"): 2}


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_query_removes_duplicates_and_retains_most_distinct_lines(
    spark, sample_dir, sample_texts
):
    def get_normalised_lines(texts) -> list[str]:
        return [
            norm
            for text in texts
            for _, line in lines(text or "")
            if (norm := normal(line))
        ]

    rows = unique_lines(spark, sample_dir).collect()
    before = set(get_normalised_lines(sample_texts.values()))
    after = get_normalised_lines(row.text for row in rows)
    assert len(rows) == len(sample_texts)
    assert len(after) == len(set(after) & before) > 0.95 * len(before)
