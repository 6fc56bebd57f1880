"""Test that shards are balanced, ordered and contiguously numbered."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import documents, create_docs_df
from tickloom.llm.queries import document_shards
from tickloom.llm.sharding import assign_shards, shard_documents, write_shards


def collect_in_slot_order(sharded_df) -> list:
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    next_slot = Counter()
    for row in rows:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
    return rows


def test_only_hot_key_is_split_across_shards(spark):
    records = spark.range(30_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id % 4001)) AS name",
        "1 + id % 7 * (id % 100) AS bytes",
    )
    shard_args = 8, F.col("name"), F.col("bytes"), F.col("id")
    rows = collect_in_slot_order(assign_shards(records, *shard_args))
    assert [row[:3] for row in rows] == records.orderBy("name", "id").collect()

    sizes = Counter()
    shards_by_name = defaultdict(set)
    for row in rows:
        sizes[row.shard] += row.bytes
        shards_by_name[row.name].add(row.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.04 * min(sizes.values())
    assert [name for name, shards in shards_by_name.items() if len(shards) > 1] == [
        "hot"
    ]
    assert (
        collect_in_slot_order(assign_shards(records.repartition(7), *shard_args))
        == rows
    )


def test_edge_case_rows_preserve_columns_and_can_be_written(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "no id"), (None, None), (3, "x" * 500_000)]
    rows += [(4, "repeated")] * 20
    docs = create_docs_df(spark, rows).withColumn("slot", F.lit("replaced"))
    sharded_df = shard_documents(docs, 4)
    assert sharded_df.columns == [*docs.columns, "shard"]
    sharded_rows = collect_in_slot_order(sharded_df)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert all(
        row.range == row.size == "mine" and row.shard in range(4)
        for row in sharded_rows
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    assert len(
        collect_in_slot_order(spark.read.parquet(str(tmp_path / "shards")))
    ) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, [])).isEmpty()


def test_query_balances_shard_bytes_without_python_udfs(
    spark, sample_dir, sample_texts
):
    result = document_shards(spark, sample_dir)
    rows = collect_in_slot_order(result)
    sizes = Counter()
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded_texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max_doc_size for shard in range(16)
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
