"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Hashable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.settings import EDGES_PER_TASK
from tickloom.workspace import checkpoint, materialize_for_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (``low < high``) so each node links directly to its component's minimum node.

    Each task first contracts a bounded number of edges locally. Unresolved components then go
    through the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which halve a chain on each iteration. Minimums are computed by
    aggregation, so no task collects the neighbours of a high-degree node.
    """
    edges_per_task = EDGES_PER_TASK.get(edges.sparkSession)
    while True:
        edges = checkpoint(edges)
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        contract = partial(
            _contract, share=edges_per_task, schema=to_arrow_schema(edges.schema)
        )
        star_edges = edges.coalesce(num_partitions).mapInArrow(contract, edges.schema)
        if num_partitions == 1:
            return checkpoint(star_edges)
        edges = checkpoint(star_edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = edges.join(materialize_for_join(min_neighbours), "low", "left")
    return joined.selectExpr("coalesce(smallest, low) AS low", "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    min_neighbours = materialize_for_join(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    return edges.join(min_neighbours, "high").selectExpr(
        "smallest AS low", "IF(low = smallest, high, low) AS high"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as ``high`` has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, low, false, high, true) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return nodes.where("tangled").isEmpty()


def _contract(
    batches: Iterator[pa.RecordBatch], share: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of up to ``share`` edges into a star forest using union-find."""
    edges = (
        edge
        for batch in batches
        for edge in zip(
            batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True
        )
    )
    for chunk in batched(edges, share):
        parent = {}
        for edge in chunk:
            low, high = sorted(_find_root(parent, node) for node in edge)
            if low != high:
                parent[high] = low
        star_edges = {
            "low": [_find_root(parent, node) for node in parent],
            "high": list(parent),
        }
        yield pa.record_batch(star_edges, schema=schema)


def _find_root(parent: dict, node: Hashable) -> Hashable:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node
