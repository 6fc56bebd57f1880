"""Pack related documents into the same training sequence using BM25 retrieval.

Based on Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization"
(2023). Documents are partitioned into size-bounded shards by MinHashes of their words, so similar
documents tend to be co-located. Each shard builds an inverted index weighted by corpus-wide
statistics. A sequence starts with a seed document and is filled with its top-scoring unused
neighbours. The document that overflows is split and its remainder seeds the next sequence, so only
a shard's last sequence needs padding. The corpus is read twice and its texts are shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import (
    count_pairs,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    ranges,
    run_offsets,
    unpack_lists,
)
from tickloom.llm.steps import ROW_KEY_COLUMNS, with_row_key, settle, total
from tickloom.llm.tokens import BatchTokenizer
from tickloom.llm.words import SPLIT_AT_PUNCTUATION, Words, slice_batches
from tickloom.workspace import materialize_for_join

# Words are hashed to 2**20 terms to bound the size of the document frequency table.
TERM_BITS = 20

# Each task emits its document frequencies as one row of arrays per band of this many terms.
BAND_TERMS = 1024

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Terms in more than this fraction of a shard's documents are stored densely for faster scoring.
DENSE_SHARE = 1 / 32

# Each additional MinHash permutes the terms with one of these multipliers.
PERMUTATIONS = (mix64(np.arange(3)) | np.uint64(1)).astype(np.uint32)
TOPIC_DEPTH = 1 + len(PERMUTATIONS)

# Per-document overhead added to the text size when sizing shards.
DOCUMENT_BYTES = 256

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, score double"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    seq_length: int = 2048,
    eos_id: int = 1,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and split them into chunks that fill sequences of ``seq_length`` tokens.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within that document's ``doc_tokens``,
    token ``ids`` as little-endian 32-bit integers, a ``sequence_id``, an ``offset`` in that
    sequence, and a BM25 ``score`` against the sequence's seed (null for the seed itself). Chunks
    are contiguous within a sequence. Sequence ids are unique but not consecutive. The output is
    deterministic regardless of input partitioning.

    Every document ends with ``eos_id``, the only token of a null or empty text. Long texts span
    several sequences. Ties go to the smaller id. Every row is packed, including duplicates and
    rows with a null id. Empty input produces empty output, and other columns are ignored.
    """
    if seq_length < 1:
        raise ValueError("length must be positive")
    tokenizer = BatchTokenizer(docs.sparkSession, tokenizer_path)
    keyed_docs = with_row_key(docs).withColumn(
        "size", F.octet_length("text").cast("long") + DOCUMENT_BYTES
    )
    profiles, statistics = _profile_corpus(keyed_docs)
    idf_broadcast = docs.sparkSession.sparkContext.broadcast(statistics.rarity)
    mean_words = statistics.mean_words

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ROW_KEY_COLUMNS])
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        token_ids, offsets = _tokenize(tokenizer, _slice_texts(shard, 1 << 23), eos_id)
        statistics = CorpusStatistics(idf_broadcast.value, mean_words)
        index = Bm25Index(_slice_texts(shard, 1 << 18), statistics)
        doc_lengths = np.diff(offsets)
        *placement, score = map(
            np.array, zip(*fill_sequences(index, doc_lengths, seq_length), strict=True)
        )
        doc_idx, start, chunk_length, seq_idx, offset = placement
        packed_ids = np.concatenate(
            [
                token_ids[pos : pos + n]
                for pos, n in zip(offsets[doc_idx] + start, chunk_length)
            ]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_idx),
                "start": start,
                "length": chunk_length,
                "ids": pack_bytes(packed_ids, lengths_to_offsets(chunk_length)),
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": shard["shard"][0].as_py() << 32 | seq_idx,
                "offset": offset,
                "score": pa.array(score, mask=offset == 0),
            }
        )

    return (
        _assign_topic_shards(keyed_docs, profiles, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, seq_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``n_tokens`` and padded ``ids``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * seq_length, F.lit(pad_id.to_bytes(4, "little")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", "pieces.doc_id", "n_tokens", padded)
        .toDF("sequence_id", "doc_ids", "n_tokens", "ids")
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Each term's inverse document frequency (``rarity``) and the mean document length in words."""

    rarity: np.ndarray
    mean_words: float


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term and frequency, sorted by document and term."""
    terms, offsets = _extract_terms(texts)
    return count_pairs(offsets_to_parent_indices(offsets), terms)


class Bm25Index:
    """The inverted index of one shard, whose documents also serve as queries."""

    def __init__(self, text_batches: list[pa.Array], statistics: CorpusStatistics):
        batch_offsets = lengths_to_offsets(
            np.array([len(texts) for texts in text_batches])
        )
        batch_docs, batch_terms, batch_counts = zip(
            *map(term_counts, text_batches), strict=True
        )
        doc_idx = np.concatenate(
            [indices + offset for indices, offset in zip(batch_docs, batch_offsets)]
        )
        terms = np.concatenate(batch_terms)
        term_freqs = np.concatenate(batch_counts)
        self.size = batch_offsets[-1]
        relative_length = (
            np.bincount(doc_idx, term_freqs, self.size)[doc_idx] / statistics.mean_words
        )
        denominator = term_freqs + K1 * (1 - B + B * relative_length)
        weights = statistics.rarity[terms] * term_freqs * (K1 + 1) / denominator

        doc_freqs = np.bincount(terms)
        dense_terms = np.flatnonzero(doc_freqs > DENSE_SHARE * self.size)
        is_dense = doc_freqs[terms] > DENSE_SHARE * self.size
        self._own_rows = np.searchsorted(dense_terms, terms[is_dense])
        self._matrix = np.zeros((len(dense_terms), self.size), np.float32)
        self._matrix[self._own_rows, doc_idx[is_dense]] = weights[is_dense]
        self._row_offsets = np.searchsorted(doc_idx[is_dense], np.arange(self.size + 1))

        doc_idx = doc_idx[~is_dense]
        terms = terms[~is_dense]
        weights = weights[~is_dense]
        order = np.argsort(terms << 32 | doc_idx)
        self._docs = doc_idx[order]
        self._weights = weights[order]
        self._lengths = np.bincount(terms)
        self._starts = lengths_to_offsets(self._lengths)
        self._own_terms = terms
        self._term_offsets = np.searchsorted(doc_idx, np.arange(self.size + 1))

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed's distinct terms as the query."""
        dense_rows = self._own_rows[
            self._row_offsets[seed_idx] : self._row_offsets[seed_idx + 1]
        ]
        sparse_terms = self._own_terms[
            self._term_offsets[seed_idx] : self._term_offsets[seed_idx + 1]
        ]
        postings = ranges(self._starts[sparse_terms], self._lengths[sparse_terms])
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], self.size
        )
        return sparse_scores + self._matrix[dense_rows].sum(axis=0)


def fill_sequences(
    index: Bm25Index, doc_lengths: np.ndarray, seq_length: int
) -> Iterator[tuple]:
    """Pack one shard, yielding (document, start, length, sequence, offset, score) per chunk."""
    doc_lengths, used_mask = doc_lengths.tolist(), np.zeros(len(doc_lengths))
    scores = np.zeros(len(doc_lengths))
    seq_idx = 0
    offset = 0
    for _ in doc_lengths:
        doc_idx = int(scores.argmax())
        start, score = 0, scores[doc_idx]
        used_mask[doc_idx] = scores[doc_idx] = -np.inf
        while start < doc_lengths[doc_idx]:
            chunk_length = min(doc_lengths[doc_idx] - start, seq_length - offset)
            yield doc_idx, start, chunk_length, seq_idx, offset, score
            if offset == 0 and chunk_length < seq_length:
                scores = index.scores(doc_idx) + used_mask
            start += chunk_length
            seq_idx = seq_idx + (offset + chunk_length) // seq_length
            offset = (offset + chunk_length) % seq_length


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed term id of every word and the offsets of each text."""
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    return words.hashes() >> 64 - TERM_BITS, words.offsets


def _minhash_topics(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute ``TOPIC_DEPTH`` hierarchical topic keys per text, from coarsest to finest.

    The first key is a MinHash: the text's smallest term id, or -1 if it has no words. Each later
    key combines the previous one with another MinHash.
    """
    topics = np.full((len(offsets) - 1, TOPIC_DEPTH), -1)
    has_terms = np.diff(offsets) > 0
    terms = terms.astype(np.uint32)
    starts = offsets[:-1][has_terms]
    topics[has_terms, 0] = np.minimum.reduceat(terms, starts)
    for level, multiplier in enumerate(PERMUTATIONS, 1):
        topics[has_terms, level] = np.minimum.reduceat(~terms * multiplier, starts)
        topics[:, level] += mix64(topics[:, level - 1]).view(np.int64)
    return pack_lists(topics.ravel(), np.arange(len(offsets)) * TOPIC_DEPTH)


def _slice_texts(shard: pa.Table, batch_size: int) -> list[pa.Array]:
    return [
        batch["text"] for batch in slice_batches(shard.to_batches(), size=batch_size)
    ]


def _tokenize(
    tokenizer: BatchTokenizer, text_batches: list[pa.Array], eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [tokenizer.encode(texts) for texts in text_batches]
    token_ids = np.concatenate(
        [np.insert(ids, offsets[1:], eos_id) for ids, offsets in encoded]
    )
    return token_ids, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])
    )


def _profile_corpus(docs: DataFrame) -> tuple[DataFrame, CorpusStatistics]:
    """Collect each row's ``size`` and MinHash ``topics``, plus corpus statistics, in one pass."""
    field_types = dict.fromkeys([*ROW_KEY_COLUMNS, "size", "words", "band"], pa.int64())
    field_types["topics"] = pa.list_(pa.int64())
    schema = pa.schema(
        field_types | dict.fromkeys(["terms", "texts"], pa.list_(pa.int32()))
    )

    def build_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        batch = pa.record_batch(
            {name: columns.get(name, nulls) for name in schema.names}
        )
        return batch.cast(schema)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << TERM_BITS, np.int64)
        for batch in slice_batches(batches):
            doc_idx, terms, term_freqs = term_counts(batch["text"])
            np.add.at(doc_freqs, terms, 1)
            topics = _minhash_topics(
                terms, np.searchsorted(doc_idx, np.arange(len(batch) + 1))
            )
            word_counts = np.bincount(doc_idx, term_freqs, len(batch)).astype(np.int64)
            passthrough_columns = {
                name: batch[name] for name in (*ROW_KEY_COLUMNS, "size")
            }
            yield build_batch(**passthrough_columns, words=word_counts, topics=topics)
        seen_terms = np.flatnonzero(doc_freqs)
        band_offsets = run_offsets(seen_terms // BAND_TERMS)
        band_terms = pack_lists(seen_terms, band_offsets)
        band_freqs = pack_lists(doc_freqs[seen_terms], band_offsets)
        yield build_batch(
            band=seen_terms[band_offsets[:-1]] // BAND_TERMS,
            terms=band_terms,
            texts=band_freqs,
        )

    combined_df = settle(docs.mapInArrow(profile_partition, from_arrow_schema(schema)))
    profiles = combined_df.where("band IS NULL")
    num_docs, mean_words = profiles.agg(F.count("*"), F.avg("words")).first()
    bands = combined_df.select("band", "terms", "texts").dropna().repartition("band")
    freq_table = bands.mapInArrow(_sum_frequencies, "term long, texts long").toArrow()
    doc_freqs = np.zeros(1 << TERM_BITS)
    doc_freqs[freq_table["term"].to_numpy()] = freq_table["texts"].to_numpy()
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return profiles.select(*ROW_KEY_COLUMNS, "size", "topics"), CorpusStatistics(
        idf, mean_words or 1.0
    )


def _sum_frequencies(bands: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally sum per-task document frequencies, emitting one row per term in these bands."""
    doc_freqs = np.zeros(1 << TERM_BITS, np.int64)
    for batch in bands:
        terms, partial_freqs = (
            unpack_lists(batch[name])[0] for name in ("terms", "texts")
        )
        np.add.at(doc_freqs, terms, partial_freqs.astype(np.int64))
    seen_terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": seen_terms, "texts": doc_freqs[seen_terms]})


def _assign_topic_shards(
    docs: DataFrame, profiles: DataFrame, shard_bytes: int
) -> DataFrame:
    """Assign each row a ``shard`` by topic, salting large topics across as many shards as needed.

    Within a large topic, rows are co-located by the coarsest subtopic that fits the size limit.
    If even the finest is too large, its rows are distributed individually to keep shards bounded.
    Topics are recomputed because joining them back to the documents would shuffle every text.
    """

    @F.arrow_udf("array<long>")
    def topics_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_minhash_topics(*_extract_terms(batch["text"])) for batch in batches]
        )

    num_shards = total(profiles, "size") // shard_bytes + 1
    max_topic_bytes = max(shard_bytes // 4, 1)
    large_topics = settle(
        profiles.select(F.explode("topics").alias("topic"), "size")
        .groupBy("topic")
        .agg(F.ceil(F.sum("size") / max_topic_bytes).alias("pieces"))
        .where("pieces > 1")
    )
    docs = _split_duplicate_rows(docs, profiles, max_topic_bytes).withColumn(
        "topics", topics_udf("text")
    )
    small_topic_keys = []
    for level in range(TOPIC_DEPTH):
        # Small enough to broadcast: each level has at most four large topics per shard.
        split_counts = F.broadcast(
            large_topics.toDF(f"topic_{level}", f"pieces_{level}")
        )
        docs = docs.join(
            split_counts, F.col("topics")[level] == F.col(f"topic_{level}"), "left"
        )
        small_topic_keys.append(
            F.when(F.isnull(f"pieces_{level}"), F.col("topics")[level])
        )
    group_key = F.coalesce(*small_topic_keys, F.xxhash64(*ROW_KEY_COLUMNS, "part"))
    salt = F.pmod(F.xxhash64(group_key), F.coalesce("pieces_0", F.lit(1)))
    shard = (F.pmod(F.xxhash64(F.col("topics")[0]), num_shards) + salt) % num_shards
    return docs.select(
        shard.alias("shard"), "doc_id", "text", *ROW_KEY_COLUMNS, "copies"
    )


def _split_duplicate_rows(
    docs: DataFrame, profiles: DataFrame, max_bytes: int
) -> DataFrame:
    """Add a ``part`` salt and the number of ``copies`` each row represents.

    Hashing cannot separate identical rows. Duplicates that total more than ``max_bytes`` are
    counted and replaced by parts of about that size, which can be assigned to different shards.
    """
    unsalted_df = docs.withColumns(
        {"part": F.lit(0).cast("long"), "copies": F.lit(1).cast("long")}
    )
    key_totals = profiles.groupBy(*ROW_KEY_COLUMNS).agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    skewed_keys = materialize_for_join(
        key_totals.where(f"count > 1 AND size > {max_bytes}").select(*ROW_KEY_COLUMNS)
    )
    if skewed_keys.isEmpty():
        return unsalted_df
    salted_df = (
        docs.join(skewed_keys, ROW_KEY_COLUMNS, "left_semi")
        .groupBy(docs.columns)
        .count()
        .withColumn("parts", F.expr(f"least(count, ceil(count * size / {max_bytes}))"))
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .selectExpr(*docs.columns, "part", "(count + part) DIV parts AS copies")
    )
    return unsalted_df.join(skewed_keys, ROW_KEY_COLUMNS, "left_anti").unionByName(
        salted_df
    )
