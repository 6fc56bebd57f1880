"""Queries that run each operator on a full table in a data directory, with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import flag_contaminated
from tickloom.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from tickloom.llm.jaccard_join import jaccard_components
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.neighbour_graph import build_graph
from tickloom.llm.neighbour_search import nearest_neighbours
from tickloom.llm.packing import pack_by_retrieval
from tickloom.llm.quality import fit_ordinal_model, grades_from_labels, rate_documents
from tickloom.llm.sharding import assign_shards, document_size
from tickloom.llm.steps import text_or_empty
from tickloom.llm.substring_dedup import remove_repeated_substrings

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``data_dir/table_name.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_by_retrieval(docs, tokenizer_path)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return each document's removal counts and output hash."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_content_model(label_by_markup(pages)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"))


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being good, and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    grades = grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return rate_documents(docs, fit_ordinal_model(docs, grades))


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and count characters removed per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(
        docs.selectExpr("doc_id", "text", "length(text) AS before")
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(before - length(text), 0)) AS n_chars_removed",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return assign_shards(
        records, 16, F.col("key"), F.col("size"), F.col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other vectors by inner product, for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter("vec_id % 20 = 0")
    )
