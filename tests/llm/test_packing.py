"""Test that packing round-trips token IDs exactly and that retrieval matches reference BM25."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import documents, create_docs_df
from tests.support import get_physical_plan
from tickloom.llm.packing import (
    TERM_BITS,
    Bm25Index,
    CorpusStatistics,
    assemble_sequences,
    pack_by_retrieval,
    term_counts,
)
from tickloom.llm.queries import packed_sequences
from tickloom.llm.tokens import BatchTokenizer

FRAGMENTS = [
    *" \n\t\r 　\x85\x1c.'é中7",
    "  ",
    "\n\n",
    "word",
    "s",
    "'s",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_tokenizer(spark, tokenizer_path):
    return BatchTokenizer(spark, tokenizer_path)


def sequence_lengths(segments: list) -> list[int]:
    """Assert that each sequence's segments are contiguous and return the sequence lengths."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_whole_text_encoding(batch_tokenizer, ids_of, texts):
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encoding_matches_reference_for_all_tokens_and_characters_up_to_two_bytes(
    batch_tokenizer, ids_of, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens = [
        tokenizer.decode([token_id]).strip()
        for token_id in range(tokenizer.get_vocab_size())
    ]
    texts = [" ".join(tokens), " ".join(map("".join, zip(tokens, reversed(tokens))))]
    texts += [
        " ".join(
            f"a{chr(code)}b 1{chr(code) * 2}2 x.{chr(code)}." for code in range(0x800)
        )
    ]
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_tokenizer_with_normalizer_skips_chunking(spark, tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.normalizer = normalizers.Replace("a b", "c")
    tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = BatchTokenizer(spark, str(tmp_path / "other.json")).encode(
        pa.array(["a b a b", ""])
    )
    assert ids.tolist() == tokenizer.encode("c c").ids


def test_scores_match_bm25_formula():
    texts = ["red fox", "red red hen and fox", "blue hen"]
    index = Bm25Index(
        [pa.array(texts)], CorpusStatistics(np.full(1 << TERM_BITS, 2.0), 3.0)
    )

    def weight(term_freq: int, doc_length: int) -> float:
        return (
            2.0 * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 3))
        )

    assert index.scores(0) == pytest.approx(
        [2 * weight(1, 2), weight(2, 5) + weight(1, 5), 0]
    )


def test_scores_include_both_rare_and_frequent_seed_terms(writer):
    vocabulary = [f"word{i}" for i in range(200)]
    zipf_weights = [1 / rank for rank in range(1, 201)]
    bags = [
        Counter(writer.choices(vocabulary, zipf_weights, k=size))
        for size in range(0, 240, 4)
    ]
    texts = pa.array(" ".join(bag.elements()) for bag in bags)
    index = Bm25Index(
        [texts[:7], texts[7:]], CorpusStatistics(np.ones(1 << TERM_BITS), 100.0)
    )

    def score(seed: Counter, bag: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / 100)
        return sum(bag[word] * 2.2 / (bag[word] + length_norm) for word in seed)

    for i, seed in enumerate(bags):
        assert index.scores(i) == pytest.approx(
            [score(seed, bag) for bag in bags], rel=1e-5
        )


def test_heavily_duplicated_rows_are_spread_across_shards(
    spark, writer, tokenizer_path, ids_of
):
    rows = [(None, "no id")] * 1001 + [(7, None)] * 503 + [(7, "other")]
    rows += [(10 + i, writer.text(20)) for i in range(100)]
    segments = pack_by_retrieval(
        create_docs_df(spark, rows), tokenizer_path, shard_bytes=20_000
    ).collect()
    first_segments = [segment for segment in segments if segment.start == 0]
    expected = Counter((doc_id, len(ids_of(text)) + 1) for doc_id, text in rows)
    assert (
        Counter((segment.doc_id, segment.doc_tokens) for segment in first_segments)
        == expected
    )
    assert sum(sequence_lengths(segments)) == sum(
        size for _, size in expected.elements()
    )
    assert (
        max(Counter(segment.sequence_id >> 32 for segment in first_segments).values())
        < 250
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    assert (
        get_physical_plan(packed_sequences(spark, sample_dir)).count(
            "hashpartitioning("
        )
        == 1
    )


def test_edge_case_rows_round_trip_across_shards(spark, writer, tokenizer_path, ids_of):
    rows = list(enumerate([None, "", writer.text(30_000), *["a copy"] * 300]))
    rows += [(400 + i, writer.text(i)) for i in range(60)]
    rows += [(None, "no id"), (999, "twice"), (999, "twice")]
    docs = create_docs_df(spark, rows)
    packed_df = pack_by_retrieval(docs, tokenizer_path, 64, shard_bytes=20_000)
    segments = packed_df.collect()

    restored = defaultdict(list)
    expected = defaultdict(list)
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        restored[segment.doc_id] += enumerate(ids, segment.start)
    for doc_id, text in rows:
        expected[doc_id] += enumerate([*ids_of(text), 1])
    assert {doc_id: sorted(tokens) for doc_id, tokens in restored.items()} == {
        doc_id: sorted(tokens) for doc_id, tokens in expected.items()
    }
    lengths = sequence_lengths(segments)
    shards = {s.sequence_id >> 32 for s in segments}
    assert max(lengths) == 64 and sum(length < 64 for length in lengths) <= len(shards)
    assert len({s.sequence_id >> 32 for s in segments if s.doc_id in range(3, 303)}) > 3

    repacked_df = pack_by_retrieval(
        docs.repartition(5), tokenizer_path, 64, shard_bytes=20_000
    )
    assert sorted(map(str, repacked_df.collect())) == sorted(map(str, segments))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 64).collect()
    }
    assert set(map(len, sequences.values())) == {4 * 64}
    assert all(
        sequences[s.sequence_id].startswith(s.ids, 4 * s.offset) for s in segments
    )


def test_documents_in_a_sequence_share_a_topic(spark, writer, tokenizer_path):
    topic_words = [
        [f"{writer.word()}{topic}" for _ in range(20)] for topic in range(10)
    ]
    texts = [" ".join(writer.choices(topic_words[i % 10], k=12)) for i in range(400)]
    sequence_topics = defaultdict(set)
    for segment in pack_by_retrieval(
        documents(spark, texts), tokenizer_path, 200
    ).collect():
        sequence_topics[segment.sequence_id].add(segment.doc_id % 10)
    # A sequence mixes topics only when its own topic runs out of documents.
    assert (
        sum(len(topics) > 1 for topics in sequence_topics.values())
        <= 10
        < len(sequence_topics) / 5
    )


def test_duplicates_share_a_shard_when_large_topic_is_split(
    spark, writer, tokenizer_path
):
    vocabulary = [f"word{i}" for i in range(2000)]
    # All texts containing the word with the smallest term ID are assigned to the same topic.
    shared_word = vocabulary[term_counts(pa.array(vocabulary))[1].argmin()]
    texts = [
        " ".join([shared_word, *writer.sample(vocabulary, 30)]) for _ in range(150)
    ]
    packed_df = pack_by_retrieval(
        documents(spark, texts * 2), tokenizer_path, shard_bytes=20_000
    )
    shard_by_doc = {
        segment.doc_id: segment.sequence_id >> 32 for segment in packed_df.collect()
    }
    assert all(shard_by_doc[i] == shard_by_doc[i + 150] for i in range(150))
    assert max(Counter(shard_by_doc.values()).values()) < 80


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert pack_by_retrieval(documents(spark, []), tokenizer_path).isEmpty()


def test_query_packs_every_token_exactly_once(spark, sample_dir, sample_texts, ids_of):
    segments = packed_sequences(spark, sample_dir).orderBy("doc_id", "start").collect()
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    packed_counts = Counter()
    for segment in segments:
        tokens = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens),
        )
        assert segment.ids_crc32 == zlib.crc32(
            tokens[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(segments)
    assert max(lengths) == 2048 and len(lengths) == math.ceil(
        packed_counts.total() / 2048
    )
