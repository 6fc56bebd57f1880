"""Remove long repeated substrings using suffix arrays built from a prefix-free parse.

1. Parse each text into phrases, and use the corpus dictionary to find the repeated phrases.
2. A repeated substring contains only repeated phrases. Shuffle the suffixes that could start one,
   as short *contexts*, to the bucket of their first full phrase. This co-locates equal substrings.
3. Within each bucket, combine the suffix arrays of the dictionary and the parse to sort those
   suffixes, which makes equal substrings adjacent.
4. Salt skewed phrases (those found in many texts) across several buckets. Each bucket emits one
   representative, or *witness*, per distinct substring, and these are then matched across buckets.

Hashes are used only for partitioning and filtering. Every removal is verified by byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    byte_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    run_offsets,
    run_starts,
    unpack_bytes,
    unpack_lists,
)
from tickloom.llm.collisions import Entries, find_shared_keys
from tickloom.llm.steps import (
    ROW_KEY_COLUMNS,
    with_row_key,
    numbered,
    settle,
    text_digest,
    total,
    with_split_count,
    join_texts,
)
from tickloom.llm.suffix_order import Parser, RollingHash
from tickloom.llm.words import slice_batches
from tickloom.settings import Setting

# Approximate number of contexts that a task sorts at a time.
CONTEXTS_PER_BUCKET = Setting("spark.tickloom.llm.contextsPerBucket", 1024)

# Maximum contexts extracted from a batch at once. Periodic text has one at almost every byte.
CONTEXT_BATCH_SIZE = 50_000


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and
    ``end`` byte offsets, and the remaining bytes as ``kept``. All occurrences are removed, including
    overlapping ones and repeats within one text. Substrings are matched on the original input and
    never cross document boundaries. A removal may split a UTF-8 character; use ``make_valid_utf8``
    to convert ``kept`` back to text.

    Null text is treated as empty, and long texts are never truncated. Each row is a separate
    document, so identical rows count as duplicates, and ids may be null or non-unique. Other columns
    are ignored.
    """
    parser = Parser(min_bytes)
    keyed_docs = with_row_key(docs).withColumn("digest", text_digest())
    long_docs = keyed_docs.filter(F.octet_length("text") >= min_bytes)
    distinct_texts = numbered(
        long_docs.groupBy(
            "digest", "fingerprint", F.octet_length("text").alias("size")
        ).agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    )
    shared_phrases = find_shared_keys(
        long_docs.select("fingerprint", "text"),
        partial(_phrase_entries, parser),
        2 * total(distinct_texts, F.col("size") * F.col("copies")) // parser.gap,
    )
    spans = _find_repeated_spans(
        docs, distinct_texts, settle(shared_phrases.select("key", "owner")), parser
    )
    full_span_expr = "array(named_struct('start', 0L, 'end', bigint(size)))"
    spans_to_remove = settle(
        spans.groupBy("node")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .join(distinct_texts, "node", "right")
        .selectExpr("digest", f"IF(copies > 1, {full_span_expr}, spans) AS spans")
        .filter("spans IS NOT NULL")
    )
    return (
        keyed_docs.join(spans_to_remove.hint("shuffle_hash"), "digest", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _cut,
            "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
        )
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _merge_spans_per_text(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` to each text separately."""
    starts, ends = merge_spans(text_idx << 32 | starts, text_idx << 32 | ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _phrase_entries(parser: Parser, batch: pa.RecordBatch) -> Entries:
    """Return each text's distinct phrases. A phrase repeated within one text counts as shared."""
    parse = parser.parse(*unpack_bytes(batch["text"]))
    order = np.lexsort((parse.fingerprints, parse.text))
    order = order[parse.closed[order]]
    group_offsets = run_offsets(parse.text[order], parse.fingerprints[order])
    first_idx = order[group_offsets[:-1]]
    text_fingerprints = batch["fingerprint"].to_numpy()[parse.text[first_idx]]
    entries = Entries.of(parse.fingerprints[first_idx], text_fingerprints)
    return Entries.chain([entries, entries.take(np.diff(group_offsets) > 1).echo()])


def _find_repeated_spans(
    docs: DataFrame,
    distinct_texts: DataFrame,
    shared_phrases: DataFrame,
    parser: Parser,
) -> DataFrame:
    """Return ``node``, ``start`` and ``end`` for each repeated span in the distinct texts."""
    bucket_size = CONTEXTS_PER_BUCKET.get(docs.sparkSession)
    phrases_by_text = (
        with_split_count(shared_phrases, "key", F.lit(1), bucket_size)
        .groupBy(F.col("owner").alias("fingerprint"))
        .agg(F.collect_set(F.struct("key", "pieces")).alias("phrases"))
    )
    candidates = settle(
        distinct_texts.select(*ROW_KEY_COLUMNS, "node").join(
            phrases_by_text, "fingerprint"
        )
    )
    bucket_results = settle(
        join_texts(candidates, docs)
        .mapInArrow(
            partial(
                _extract_contexts, parser, shared_phrases.count() // bucket_size + 1
            ),
            "node long, start long, end long, text binary, bucket long, crowded boolean",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _repeats_in_bucket(parser, bucket),
            "node long, start long, end long, text binary, witnesses array<long>",
        )
    )
    cross_bucket_spans = _repeats_across_buckets(bucket_results, parser.length)
    return (
        bucket_results.filter("text IS NULL")
        .select("node", "start", "end")
        .union(cross_bucket_spans)
    )


def _extract_contexts(
    parser: Parser, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each repeated phrase, emit the bytes of the substrings whose first full phrase it is.

    Duplicate contexts within a batch are emitted once, and their occurrences are reported as spans
    with null ``text``.
    """
    for batch in slice_batches(batches, size=1 << 20):
        data, offsets = unpack_bytes(batch["text"])
        node_ids = batch["node"].to_numpy()
        parse = parser.parse(data, offsets)
        keys, split_counts = batch["phrases"].flatten().flatten()
        split_counts = (
            split_counts.take(pc.index_in(parse.fingerprints, keys))
            .fill_null(0)
            .to_numpy()
        )

        # A repeated substring stays within its text and ends before the next unique phrase ends.
        max_ends = np.where(
            parse.closed & (split_counts > 0), len(data), parse.ends - parse.closed
        )
        max_ends = np.minimum.accumulate(max_ends[::-1])[::-1]
        ends = np.minimum(parse.starts + parser.length, max_ends)
        text_starts = offsets[parse.text]
        starts = np.where(
            run_starts(parse.text), text_starts, np.roll(parse.starts, 1) + 1
        )
        salts = mix64(node_ids[parse.text]) % np.maximum(split_counts, 1).astype(
            np.uint64
        )
        bucket_ids = (parse.fingerprints % buckets + salts.view(np.int64)) % buckets

        valid_idx = np.flatnonzero(ends - starts >= parser.length)
        for chunk_idx in np.split(
            valid_idx, range(CONTEXT_BATCH_SIZE, len(valid_idx), CONTEXT_BATCH_SIZE)
        ):
            contexts, first_idx, is_duplicate = _distinct(
                byte_slices(data, starts[chunk_idx], ends[chunk_idx])
            )
            distinct_idx = chunk_idx[first_idx]
            dup_idx = chunk_idx[is_duplicate]
            yield pa.record_batch(
                {
                    "node": node_ids[parse.text[distinct_idx]],
                    "start": starts[distinct_idx] - text_starts[distinct_idx],
                    "end": ends[distinct_idx] - text_starts[distinct_idx],
                    "text": contexts,
                    "bucket": bucket_ids[distinct_idx],
                    "crowded": split_counts[distinct_idx] > 1,
                }
            )
            text_idx, span_starts, span_ends = _merge_spans_per_text(
                parse.text[dup_idx],
                starts[dup_idx] - text_starts[dup_idx],
                ends[dup_idx] - text_starts[dup_idx],
            )
            yield pa.record_batch(
                {
                    "node": node_ids[text_idx],
                    "start": span_starts,
                    "end": span_ends,
                    "text": pa.nulls(len(text_idx), pa.binary()),
                    "bucket": mix64(node_ids[text_idx] + span_starts).view(np.int64)
                    % buckets,
                    "crowded": np.zeros(len(text_idx), bool),
                }
            )


def _distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct values, the first index of each, and a mask of all duplicated rows."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    return encoded.dictionary, first_idx, counts[codes] > 1


def _repeats_in_bucket(parser: Parser, bucket: pa.Table) -> pa.Table:
    """Return a bucket's repeated spans, plus skewed phrases' contexts with ``witnesses`` offsets."""
    span_cols = ["node", "start", "end"]
    context_rows = bucket.filter(bucket["text"].is_valid())
    contexts, first_idx, is_duplicate = _distinct(context_rows["text"].combine_chunks())
    known_spans = [
        bucket.filter(bucket["text"].is_null()).select(span_cols),
        context_rows.select(span_cols).filter(is_duplicate),
    ]
    context_rows = context_rows.take(first_idx)

    context_idx, suffix_offsets, matches_previous = parser.suffix_array(contexts)
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    row_idx, starts, ends = _merge_spans_per_text(
        context_idx[is_repeated],
        suffix_offsets[is_repeated],
        suffix_offsets[is_repeated] + parser.length,
    )
    context_starts = context_rows["start"].to_numpy()[row_idx]
    spans = pa.table(
        [
            context_rows["node"].take(row_idx),
            context_starts + starts,
            context_starts + ends,
        ],
        span_cols,
    )

    witness_idx = np.flatnonzero(
        ~matches_previous & context_rows["crowded"].to_numpy()[context_idx]
    )
    witness_idx = witness_idx[np.argsort(context_idx[witness_idx])]
    list_offsets = run_offsets(context_idx[witness_idx])
    witnesses = context_rows.select([*span_cols, "text"]).take(
        context_idx[witness_idx[list_offsets[:-1]]]
    )
    witnesses = witnesses.append_column(
        "witnesses", pack_lists(suffix_offsets[witness_idx], list_offsets)
    )
    return pa.concat_tables([witnesses, spans, *known_spans], promote_options="default")


def _repeats_across_buckets(bucket_results: DataFrame, length: int) -> DataFrame:
    """Return the spans of matching witnesses. Each substring has at most one witness per bucket."""

    def hash_witnesses(batch: pa.RecordBatch) -> Entries:
        data, offsets = unpack_bytes(batch["text"])
        witness_offsets, list_offsets = unpack_lists(batch["witnesses"])
        row_idx = offsets_to_parent_indices(list_offsets)
        starts = offsets[row_idx] + witness_offsets
        hashes = RollingHash(data).of(starts, starts + length)
        return Entries.of(hashes, batch["node"].to_numpy()[row_idx], witness_offsets)

    contexts = numbered(
        bucket_results.filter("text IS NOT NULL").withColumnRenamed("node", "origin")
    )
    substring = F.substring("text", F.col("tag") + 1, length)
    return (
        find_shared_keys(contexts, hash_witnesses, total(contexts, F.size("witnesses")))
        .join(contexts.selectExpr("node AS owner", "origin", "start", "text"), "owner")
        .select(
            "origin",
            (F.col("start") + F.col("tag")).alias("start"),
            substring.alias("string"),
        )
        .withColumn("buckets", F.count("*").over(Window.partitionBy("string")))
        .filter("buckets > 1")
        .selectExpr("origin AS node", "start", f"start + {length} AS end")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=1 << 22):
        data, offsets = unpack_bytes(batch["text"])
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        bounds = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        text_idx, starts, ends = _merge_spans_per_text(
            offsets_to_parent_indices(lengths_to_offsets(span_counts)), *bounds
        )
        cut_points = np.column_stack(
            [offsets[text_idx] + starts, offsets[text_idx] + ends]
        ).ravel()
        segment_lengths = np.diff(cut_points, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        list_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pack_lists(spans, list_offsets),
                "kept": pack_bytes(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[list_offsets],
                ),
            }
        )
