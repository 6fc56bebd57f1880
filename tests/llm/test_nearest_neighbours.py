"""Test nearest-neighbour graph construction and search against brute force."""

import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tickloom.llm import neighbour_search
from tickloom.llm.neighbour_graph import BLOCK_COMPONENTS, build_graph
from tickloom.llm.neighbour_search import REQUEST_NUMBERS, nearest_neighbours
from tickloom.llm.queries import nearest_embeddings


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def exact_nearest_neighbours(
    vectors: dict[int, list], query_id: int, k: int
) -> set[int]:
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    scores = np.array([vectors[vec_id] for vec_id in ids]) @ np.array(vectors[query_id])
    return set(ids[np.lexsort((ids, -scores.round(12)))[:k]].tolist())


def recall(result, vectors: dict[int, list], query_ids: list[int], k: int) -> float:
    """Validate the result's scores and ranks, then return recall@k."""
    neighbours = defaultdict(list)
    for row in result.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        neighbours[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours[row.query_id])
    assert sorted(neighbours) == sorted(query_ids)
    assert all(
        len(top_k) == k and top_k == sorted(top_k) for top_k in neighbours.values()
    )
    hits = (
        vec_id in exact_nearest_neighbours(vectors, q, k)
        for q, top_k in neighbours.items()
        for _, vec_id in top_k
    )
    return np.mean(list(hits))


def test_recall_on_sparse_multi_block_graph_with_heavily_duplicated_vector(
    spark, configure
):
    configure(BLOCK_COMPONENTS, 8000)
    configure(REQUEST_NUMBERS, 2000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 12)) * rng.uniform(0.8, 1.2, (1500, 1))
    points[::3] = points[0]
    vectors = {7 * i - 500: point for i, point in enumerate(points.tolist())}
    embeddings_df = create_embeddings_df(spark, vectors.items())
    graph = build_graph(embeddings_df, degree=12)
    assert graph.blocks > 3

    nodes = graph.nodes.filter("node % 31 = 0").collect()
    assert (
        np.mean(
            [
                len(exact_nearest_neighbours(vectors, n.node, 5) & set(n.neighbours))
                for n in nodes
            ]
        )
        > 4.5
    )
    result = nearest_neighbours(
        graph, embeddings_df.filter("vec_id % 31 = 0"), k=5, beam=24
    )
    assert recall(result, vectors, [node.node for node in nodes], 5) >= 0.9


def test_searches_all_shards_without_a_shuffle_per_step(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(900, 8)).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    graph = build_graph(embeddings_df, degree=12, max_passes=3, shard_nodes=300)
    nodes = graph.nodes.collect()
    shard_by_node = {row.node: row.home % graph.shards for row in nodes}
    assert shard_by_node.keys() == vectors.keys() and set(shard_by_node.values()) == {
        0,
        1,
        2,
    }
    assert all(
        shard_by_node[n] == shard_by_node[row.node]
        for row in nodes
        for n in row.neighbours
    )
    with mock.patch.object(
        neighbour_search, "settle", wraps=neighbour_search.settle
    ) as settle_spy:
        result = nearest_neighbours(
            graph, embeddings_df.filter("vec_id < 300"), k=5, beam=24
        )
    assert (
        settle_spy.call_count == 4
        and recall(result, vectors, list(range(300)), 5) >= 0.95
    )


def test_widens_beam_when_recall_is_low(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(400, 32)).tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    graph = build_graph(embeddings_df, degree=8, max_passes=2)
    with mock.patch.object(
        neighbour_search, "_search", wraps=neighbour_search._search
    ) as search_spy:
        result = nearest_neighbours(
            graph, embeddings_df.filter("vec_id < 40"), k=10, beam=16
        )
    assert (
        search_spy.call_count > 1
        and recall(result, vectors, list(range(40)), 10) >= 0.92
    )


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1e150, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = create_embeddings_df(spark, rows)
    graph = build_graph(embeddings_df)
    actual = nearest_neighbours(
        graph, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1e150)]
    unseen_df = create_embeddings_df(spark, [(3, [0.0, 1.0])])
    assert nearest_neighbours(graph, unseen_df, k=1, skip_own=False).collect() == [
        (3, 1, 3, 5.0)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    queries_df = create_embeddings_df(spark, [(0, [1.0])])
    assert nearest_neighbours(
        build_graph(create_embeddings_df(spark, rows)), queries_df
    ).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    points = map(np.array, table["embedding"].to_pylist())
    vectors = dict(zip(table["vec_id"].to_pylist(), points, strict=True))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(nearest_embeddings(spark, data_root / "sf0.1"), vectors, query_ids, 20)
        >= 0.9
    )
