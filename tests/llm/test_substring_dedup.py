"""Test substring deduplication against brute force, and suffix ordering against a naive sort."""

import hashlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, create_docs_df
from tickloom.llm.arrays import unpack_bytes
from tickloom.llm.collisions import KEYS_PER_BUCKET
from tickloom.llm.queries import repeated_substrings
from tickloom.llm.steps import BROADCAST_ROWS
from tickloom.llm.substring_dedup import CONTEXTS_PER_BUCKET, remove_repeated_substrings
from tickloom.llm.suffix_order import Parser, byte_suffix_ranks

repetitive_texts = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abab", b"aaaaaaaaab"]), max_size=40
)
repetitive_texts = repetitive_texts.map(b"".join)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_digests = [
        [
            hashlib.md5(raw[i : i + length]).digest()
            for i in range(len(raw) - length + 1)
        ]
        for raw in encoded_texts
    ]
    counts = Counter(digest for digests in window_digests for digest in digests)
    results = []
    for raw, digests in zip(encoded_texts, window_digests, strict=True):
        removal_mask = np.zeros(len(raw), int)
        for i, digest in enumerate(digests):
            if counts[digest] > 1:
                removal_mask[i : i + length] = 1
        remaining = np.frombuffer(raw, np.uint8)[removal_mask == 0].tobytes()
        results.append((remaining, int((np.diff(removal_mask, prepend=0) == 1).sum())))
    return results


def run_substring_dedup(
    spark, texts: list[str | None], length: int
) -> list[tuple[bytes, int]]:
    rows = sorted(remove_repeated_substrings(documents(spark, texts), length).collect())
    return [(bytes(row.kept), len(row.spans)) for row in rows]


@given(st.lists(repetitive_texts, min_size=1, max_size=4))
@settings(deadline=None)
def test_suffix_ranks_match_naive_sort(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    ranks = byte_suffix_ranks(*unpack_bytes(pa.array(texts)))
    assert ranks.tolist() == list(map(sorted(suffixes).index, suffixes))


@given(repetitive_texts | st.binary(max_size=300), st.integers(11, 40))
@settings(deadline=None)
def test_suffix_array_from_dictionary_and_parse_matches_naive_sort(text, length):
    parser = Parser(length)
    parse = parser.parse(*unpack_bytes(pa.array([text])))
    for start in range(len(text) - length + 1):
        assert (
            parse.closed & (parse.starts >= start) & (parse.ends <= start + length)
        ).any()

    boundaries = zip([-1, *parse.starts], parse.starts)
    contexts = [
        text[prev_trigger + 1 : trigger + length]
        for prev_trigger, trigger in boundaries
    ]
    contexts = sorted({context for context in contexts if len(context) >= length})
    context_ids, offsets, is_repeat = parser.suffix_array(
        pa.array(contexts, pa.binary())
    )
    suffixes = [
        contexts[i][offset:] for i, offset in zip(context_ids, offsets, strict=True)
    ]
    assert suffixes == sorted(
        ctx[i:] for ctx in contexts for i in range(len(ctx) - length + 1)
    )
    assert is_repeat[1:].tolist() == [
        a[:length] == b[:length] for a, b in pairwise(suffixes)
    ]


def test_removes_only_repeats_of_at_least_minimum_length(spark, writer):
    long, short = (
        writer.text(200).encode("ascii", "ignore").decode() for _ in range(2)
    )
    texts = [
        f"<{long[:400]}>",
        f"[{long[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
    ]
    edge_cases = [long[:200], long[200:400], "a" * 400, "b" * 401]
    assert [
        remaining
        for remaining, _ in run_substring_dedup(spark, texts + edge_cases, 400)
    ] == [
        *(b"<>", b"[]"),
        *(text.encode() for text in texts[2:] + edge_cases[:3]),
        b"",
    ]


@pytest.mark.parametrize(("length", "crowded"), [(400, False), (50, True), (11, True)])
def test_edge_case_texts_match_brute_force(spark, writer, configure, length, crowded):
    if crowded:
        configure(CONTEXTS_PER_BUCKET, 8 if length == 50 else 40)
        configure(KEYS_PER_BUCKET, 500)
        configure(BROADCAST_ROWS, 0)
    passage = writer.text(90)
    original = writer.text(600)
    texts = [None, "", "é" * 300, "ab" * 700, "x" + "ab" * 200, original, original]
    texts += [f"{writer.text(9)} {passage} {writer.text(9)}" for _ in range(60)]
    texts += [text[5:-5] for text in texts[-6:]]
    texts += [writer.reworded(original, 5) for _ in range(4)]
    texts += [
        f"{passage}|{writer.text(50)}|{passage}",
        writer.text(length * 200) + original[:900],
    ]
    assert run_substring_dedup(spark, texts, length) == brute_force_dedup(texts, length)


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark, writer):
    first, second, third = (writer.text(100) for _ in range(3))
    rows = [(1, first), (1, first), (2, second), (2, third), (None, second + "!")]
    result = remove_repeated_substrings(create_docs_df(spark, rows)).collect()
    actual = Counter((row.doc_id, bytes(row.kept)) for row in result)
    assert actual == {(1, b""): 2, (2, b""): 1, (2, third.encode()): 1, (None, b"!"): 1}


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 400) == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {}
    results = brute_force_dedup(list(sample_texts.values()), 400)
    for (doc_id, text), (remaining, num_spans) in zip(
        sample_texts.items(), results, strict=True
    ):
        size = len((text or "").encode())
        expected[doc_id] = (
            size,
            size - len(remaining),
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
    assert {
        row[0]: row[1:] for row in repeated_substrings(spark, sample_dir).collect()
    } == expected
