"""Batched greedy beam search over a nearest neighbour graph.

Each query keeps a beam of the best nodes found so far. Each step expands the beam's best unexpanded
nodes, and the search ends when none remain. Queries are sent once to every shard of the graph and
searched locally; the per-shard beams are then merged. Neither the graph nor the queries have to fit
on one machine.
"""

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    offsets_to_parent_indices,
    ranges,
    run_starts,
    unpack_lists,
)
from tickloom.llm.neighbour_graph import (
    NeighbourGraph,
    merge_neighbour_lists,
    scaled,
    filter_valid_vectors,
)
from tickloom.llm.neighbour_lists import NEIGHBOUR_LIST_SCHEMA, Edges, to_matrix
from tickloom.llm.steps import settle
from tickloom.settings import Setting

# Approximate number of values (vector components and ids) in one task's requests.
REQUEST_NUMBERS = Setting("spark.tickloom.llm.requestNumbers", 4_000_000)

CHECKED_QUERIES = 256
WIDEST_BEAM = 4096

# Query batch size within a task, and the maximum number of nodes each query expands per step.
QUERIES_AT_ONCE = 64
NODES_PER_STEP = 32


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    min_recall: float = 0.92,
    skip_own: bool = True,
) -> DataFrame:
    """Find each query's approximate top ``k`` nodes by inner product, using beam search.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties go to the smaller id, and a small graph returns all its nodes. ``skip_own`` excludes the
    node with the query's id. Queries need ``vec_id`` and ``embedding`` columns and are filtered by
    ``filter_valid_vectors``. The result is empty if there are no queries or the graph is empty.

    Recall is measured against brute force on up to ``CHECKED_QUERIES`` queries, and the ``beam``
    width is doubled until recall reaches ``min_recall``. Warns if ``WIDEST_BEAM`` is not enough.
    """
    beam = max(beam, k + 1)
    max_abs = F.array_max(F.transform("embedding", lambda value: F.abs(value)))
    queries = filter_valid_vectors(queries).withColumn("scale", max_abs)
    vectors = queries.select(
        "node", scaled(F.col("scale"), graph.dimensions).alias("vector")
    )
    ground_truth = _brute_force(graph, vectors, k, skip_own)
    sample_queries = settle(vectors.join(ground_truth, "node", "left_semi"))
    while (
        recall := _recall(
            beams := _search(graph, sample_queries, beam), ground_truth, skip_own
        )
    ) < min_recall:
        if beam >= WIDEST_BEAM:
            warnings.warn(
                f"Recall is only {recall:.2f}; the graph needs a higher degree"
            )
            break
        beam *= 2
    if sample_queries.count() < queries.count():
        beams = _search(graph, vectors, beam)
    candidates = beams.select(
        F.col("node").alias("query_id"), F.explode("ids").alias("vec_id")
    )
    if skip_own:
        candidates = candidates.filter("vec_id != query_id")
    score_expr = "aggregate(zip_with(query, embedding, (a, b) -> nvl(a * b, 0)), 0D, (a, b) -> a + b)"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.join(graph.nodes.selectExpr("node AS vec_id", "embedding"), "vec_id")
        .join(queries.selectExpr("node AS query_id", "embedding AS query"), "query_id")
        .selectExpr("query_id", "vec_id", f"{score_expr} AS score")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _brute_force(
    graph: NeighbourGraph, queries: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    """Return the count and minimum score of the exact top ``k`` neighbours per sampled query."""
    sample = queries.orderBy(F.xxhash64("node")).limit(CHECKED_QUERIES).toArrow()
    query_ids = sample["node"].to_numpy()
    query_vectors = unpack_lists(sample["vector"])[0].reshape(
        len(query_ids), graph.dimensions
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = query_vectors @ to_matrix(batch["vector"]).T
            scores[skip_own & (query_ids[:, None] == batch["node"].to_numpy())] = (
                -np.inf
            )
            top_scores = np.sort(scores, axis=1)[:, -k:]
            yield pa.record_batch(
                {
                    "node": query_ids.repeat(top_scores.shape[1]),
                    "score": top_scores.ravel(),
                }
            )

    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score")))
    return settle(
        graph.nodes.select("node", "vector")
        .mapInArrow(compute_top_scores, "node long, score float")
        .withColumn("place", rank)
        .filter(f"place <= {k} AND score > float('-inf')")
        .groupBy("node")
        .agg(F.count("*").alias("wanted"), F.min("score").alias("last"))
    )


def _recall(beams: DataFrame, ground_truth: DataFrame, skip_own: bool) -> float:
    """Return the fraction of true neighbours found. Ties within single precision count as hits."""
    is_hit = f"score >= last - 1e-6 * abs(last) AND NOT ({skip_own} AND ids[at] = node)"
    hit_count = f"least(size(filter(scores, (score, at) -> {is_hit})), wanted)"
    recall = F.expr(f"coalesce(sum({hit_count}) / sum(wanted), 1D)")
    return beams.join(ground_truth, "node").agg(recall).first()[0]


def _search(graph: NeighbourGraph, queries: DataFrame, beam: int) -> DataFrame:
    """Search all shards and return each query's merged beam as a neighbour list."""
    spark = queries.sparkSession
    num_queries = queries.count()
    values_per_task = REQUEST_NUMBERS.get(spark)
    # With many queries, each shard is replicated across several tasks, one per query bucket.
    tasks_per_shard = math.ceil(spark.sparkContext.defaultParallelism / graph.shards)
    min_buckets = num_queries * (graph.dimensions + beam) // values_per_task + 1
    num_buckets = max(min_buckets, min(tasks_per_shard, num_queries // CHECKED_QUERIES))
    num_merge_blocks = num_queries * graph.shards * beam * 4 // values_per_task + 1

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(stop - 1).cast("long")))

    bucket = F.pmod(F.xxhash64("node"), num_buckets)
    shard = F.col("home") % graph.shards
    requests_df = queries.select(
        "*", explode_range(graph.shards).alias("shard"), bucket.alias("lane")
    )
    replicated_nodes = graph.nodes.select(
        "node",
        "vector",
        "neighbours",
        shard.alias("part"),
        explode_range(num_buckets).alias("track"),
    )
    beams = (
        requests_df.groupBy("shard", "lane")
        .cogroup(replicated_nodes.groupBy("part", "track"))
        .applyInArrow(
            lambda requests, nodes: _search_shard(requests, nodes, beam),
            NEIGHBOUR_LIST_SCHEMA,
        )
    )
    return settle(merge_neighbour_lists(beams, num_merge_blocks, beam))


def _search_shard(requests: pa.Table, shard: pa.Table, beam: int) -> pa.Table:
    """Search one shard from evenly spaced entry points, including the query's node if present."""
    if not (len(requests) and len(shard)):
        return Edges.chain([]).lists()
    shard = shard.sort_by("node")
    node_ids = shard["node"].to_numpy()
    vectors = to_matrix(shard["vector"])
    query_ids = requests["node"].to_numpy()
    query_vectors = to_matrix(requests["vector"])
    neighbours, offsets = unpack_lists(shard["neighbours"])
    # Pad shorter adjacency lists with self-loops.
    adjacency = np.arange(len(node_ids), dtype=np.int32)[:, None].repeat(
        np.diff(offsets).max(), axis=1
    )
    adjacency[offsets_to_parent_indices(offsets), ranges(0, np.diff(offsets))] = (
        np.searchsorted(node_ids, neighbours)
    )
    beam = min(beam, len(node_ids))
    entry_offsets = np.arange(beam) * len(node_ids) // beam

    def search_batch(start: int) -> Edges:
        batch = slice(start, start + QUERIES_AT_ONCE)
        entry_points = (
            np.searchsorted(node_ids, query_ids[batch])[:, None] + entry_offsets
        ) % len(node_ids)
        indices, scores = (
            array.ravel()
            for array in _beam_search(
                vectors, adjacency, query_vectors[batch], entry_points
            )
        )
        return Edges(
            query_ids[batch].repeat(beam),
            node_ids[indices],
            scores,
            np.zeros(len(indices), bool),
        )

    return Edges.chain(
        map(search_batch, range(0, len(query_ids), QUERIES_AT_ONCE))
    ).lists()


def _beam_search(
    vectors: np.ndarray, adjacency: np.ndarray, points: np.ndarray, beams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine each beam until all its nodes are expanded, scoring a node at most once per query."""
    (num_queries, beam_width), num_nodes = beams.shape, len(vectors)
    query_offsets = np.arange(num_queries + 1) * num_nodes
    unvisited = np.ones(num_queries * num_nodes, bool)
    unvisited[query_offsets[:-1, None] + beams] = False
    scores = np.stack(
        [
            np.einsum("ij,j->i", vectors[indices], query)
            for indices, query in zip(beams, points)
        ]
    )
    unexpanded = np.ones(beams.shape, bool)
    while True:
        top_indices = np.lexsort((beams, -scores))[:, :beam_width]
        beams, scores, unexpanded = (
            np.take_along_axis(array, top_indices, 1)
            for array in (beams, scores, unexpanded)
        )
        row, col = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1) <= NODES_PER_STEP)
        )
        if not len(row):
            return beams, scores
        unexpanded[row, col] = False
        candidates = (query_offsets[row, None] + adjacency[beams[row, col]]).ravel()
        candidates = np.sort(
            candidates.compress(unvisited[candidates]).astype(
                np.min_scalar_type(len(unvisited))
            )
        )
        candidates = candidates.compress(run_starts(candidates)).astype(np.int64)
        unvisited[candidates] = False
        candidate_offsets = np.searchsorted(candidates, query_offsets)
        row = offsets_to_parent_indices(candidate_offsets)
        candidates -= query_offsets[row]
        by_query = zip(
            np.split(candidates, candidate_offsets[1:-1]), points, strict=True
        )
        candidate_scores = np.hstack(
            [
                np.einsum("ij,j->i", vectors.take(indices, 0), query)
                for indices, query in by_query
            ]
        )
        accepted = np.flatnonzero(candidate_scores >= scores[:, -1][row])
        counts = np.bincount(row[accepted], minlength=num_queries)
        positions = (row[accepted], ranges(beam_width, counts))
        pad_width = ((0, 0), (0, counts.max()))
        beams, unexpanded = np.pad(beams, pad_width), np.pad(unexpanded, pad_width)
        scores = np.pad(scores, pad_width, constant_values=-np.inf)
        beams[positions], scores[positions], unexpanded[positions] = (
            candidates[accepted],
            candidate_scores[accepted],
            True,
        )
