"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, create_docs_df, reference_connected_components
from tickloom.llm.collisions import KEYS_PER_BUCKET
from tickloom.llm.jaccard_join import (
    SegmentScheme,
    drop_near_duplicates,
    jaccard_components,
)
from tickloom.llm.links import BLOCK_NODES
from tickloom.llm.queries import near_duplicate_groups
from tickloom.settings import EDGES_PER_TASK


def brute_force_components(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict:
    """Map each document ID to its distinct shingle count and component ID."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {b" ".join(words[i : i + width]) for i in starts}
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= percent * (len(x) + len(y) - overlap)
    )
    components = reference_connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def collect_components(df) -> dict:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in df.collect()}


def test_handles_edge_case_texts_and_threshold_boundary(spark, writer):
    words = [f"w{i}" for i in range(104)]
    long_text = writer.text(60_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\fTWO ",
        "one two three",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts += [
        "x " * 50,
        "x " * 9,
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    texts += [long_text, writer.reworded(long_text, 500)]
    actual = collect_components(jaccard_components(documents(spark, texts)))
    assert actual == brute_force_components(dict(enumerate(texts)))
    assert [actual[doc_id] for doc_id in (13, 14, 15)] == [
        (100, 13),
        (80, 13),
        (79, 15),
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 80), (2, 50)])
def test_clusters_match_brute_force_across_document_lengths(
    spark, writer, configure, width, percent
):
    configure(BLOCK_NODES, 8)
    configure(KEYS_PER_BUCKET, 2000)
    configure(EDGES_PER_TASK, 150)
    texts = []
    for length in (5, 6, 8, 9, 12, 17, 25, 40, 65, 150):
        original = writer.text(length)
        for _ in range(30):
            variant = writer.reworded(
                original, writer.randint(0, 1 + length // (6 * width))
            )
            texts.append(f"{variant} {writer.text(writer.randint(0, 1 + length // 5))}")
    writer.shuffle(texts)
    actual = collect_components(
        jaccard_components(documents(spark, texts), width, percent)
    )
    assert actual == brute_force_components(dict(enumerate(texts)), width, percent)


def test_allocation_avoids_long_posting_lists():
    scheme = SegmentScheme(5, 80)
    # A set of 9 shingles requires three points, allocated across five segments.
    costs = np.array([900, 0, 1, 1, 5, 700, 800, 800, 600, 600])
    assert costs[scheme.allocate(9, np.arange(10), costs)].tolist() == [1, 1, 5]


def test_handles_null_and_duplicate_ids(spark, writer):
    first, second, third = (writer.text(60) for _ in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (None, first + " end"),
        (None, third),
        (2, second),
    ]
    docs_df = create_docs_df(spark, rows)
    actual = Counter(
        (row.doc_id, row.component_id) for row in jaccard_components(docs_df).collect()
    )
    assert actual == {(5, 5): 2, (5, 2): 1, (None, 5): 1, (None, None): 1, (2, 2): 1}

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [rows[0], *rows[-2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_components(jaccard_components(documents(spark, []))) == {}


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_components(
        near_duplicate_groups(spark, sample_dir)
    ) == brute_force_components(sample_texts)
