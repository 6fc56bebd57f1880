"""Test decontamination against brute-force containment over all document-item pairs."""

import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpus import documents, create_docs_df
from tickloom.llm.decontamination import (
    ITEMS_PER_BATCH,
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tickloom.llm.queries import benchmark_contamination


def shingles(text: str | None) -> set[bytes]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def brute_force_matches(texts: dict, items: dict) -> set[tuple]:
    items = {
        item_id: shingle_set
        for item_id, text in items.items()
        if (shingle_set := shingles(text))
    }
    return {
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in zip(texts, map(shingles, texts.values()), strict=True)
        for item_id, item in items.items()
        if 100 * len(item & doc) >= 80 * len(item)
    }


def create_benchmark_df(spark, rows: list[tuple]):
    return create_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_matches_brute_force_across_item_and_document_sizes(spark, writer):
    items = [writer.text(size) for size in (2, 5, 6, 9, 14, 20, 37, 70, 300, 1500)]
    items += [None, "", "?"]
    texts = [None, "", items[0].upper()]
    for item in items[:-3]:
        words = item.split()
        cutoff = 4 + (len(words) - 4) * 4 // 5
        halves = " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])
        variants = [
            item,
            ", ".join(words),
            " ".join(words[:cutoff]),
            " ".join(words[: cutoff - 1]),
        ]
        variants += [writer.reworded(item, 1), f" {writer.text(200)} ".join(halves)]
        for variant, padding in zip(variants, (40_000, 0, 300, 3, 50, 7), strict=True):
            texts.append(
                f"{writer.text(padding)} {variant} {writer.text(padding // 3)}"
            )
    matches_df = benchmark_matches(
        documents(spark, texts), create_benchmark_df(spark, list(enumerate(items)))
    )
    expected = brute_force_matches(dict(enumerate(texts)), dict(enumerate(items)))
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)
    assert 0.8 in {containment for *_, containment in expected}


def test_distinguishes_items_with_shared_prefix_in_small_batches(
    spark, writer, configure
):
    configure(ITEMS_PER_BATCH, 16)
    prefix = writer.text(12)
    items = [f"{prefix} {writer.text(15)}" for _ in range(150)]
    texts = [
        "\n".join(items[:100]),
        prefix,
        *(f"{writer.text(40)} {item}" for item in items[::9]),
    ]
    matches_df = benchmark_matches(
        documents(spark, texts), create_benchmark_df(spark, list(enumerate(items)))
    )
    expected = brute_force_matches(dict(enumerate(texts)), dict(enumerate(items)))
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)
    assert len(expected) == 117


def test_handles_nulls_and_duplicate_rows(spark, writer):
    item = writer.text(20)
    null_id_item = writer.text(20)
    benchmark_df = create_benchmark_df(
        spark, [(4, item), (4, item), (3, item), (None, null_id_item)]
    )
    docs_df = create_docs_df(
        spark, [(1, item), (1, item), (1, "clean"), (None, null_id_item), (2, None)]
    )
    flags = flag_contaminated(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.contaminated, *row.item_ids) for row in flags) == {
        (1, True, 3, 4): 2,
        (1, False): 1,
        (None, True): 1,
        (2, False): 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in clean_df.collect()) == [(1, "clean"), (2, None)]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, ["text"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, [""]), create_benchmark_df(spark, [(1, "")])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), create_benchmark_df(spark, [(1, "text")])
    ).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    expected = brute_force_matches(
        sample_texts, {item["item_id"]: item["text"] for item in items}
    )
    rows = benchmark_contamination(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and expected
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert actual == {match[:2] for match in expected}
