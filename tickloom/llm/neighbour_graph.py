"""Build an inner-product nearest neighbour graph with NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011). The graph is initialised randomly. In each pass, a node's forward and
reverse neighbours are joined with their vectors and compared pairwise, and every node keeps its top
candidates. Nodes are hash-partitioned into blocks, and a vector is sent once to each block that
needs it. Data sent from one block to another is shuffled as a single row of arrays.

Large datasets are split into shards of a few blocks, each with its own graph. This bounds the
number of passes, the number of blocks requesting a vector, and the graph size per search task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    offsets_to_parent_indices,
    pack_lists,
    ranges,
    run_offsets,
    unpack_lists,
)
from tickloom.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    EDGE_MESSAGE_SCHEMA,
    Edges,
    group_by_block,
    get_block_ids,
    to_matrix,
)
from tickloom.llm.steps import settle, total
from tickloom.settings import Setting

# Approximate total number of vector components per block.
BLOCK_COMPONENTS = Setting("spark.tickloom.llm.blockComponents", 1 << 18)

# Number of nearest candidates proposed for each member of a neighbourhood in the local join.
LOCAL_JOIN_CANDIDATES = 3

NODE_BATCH_SIZE = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest neighbour graph with one row per ``node``.

    Each row has a ``home`` block, ``embedding``, ``vector`` and ``neighbours``. Neighbours always
    belong to the node's own shard, which is ``home`` modulo ``shards``.
    """

    nodes: DataFrame
    blocks: int
    degree: int
    dimensions: int
    shards: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_passes: int = 12,
    tolerance: float = 0.1,
    shard_nodes: int = 1 << 15,
) -> NeighbourGraph:
    """Link each valid vector to about ``degree`` nearest neighbours and as many reverse neighbours.

    Edges stay within shards of up to about ``shard_nodes`` vectors. Iteration stops once the
    fraction of changed edges is at most ``tolerance``. See ``filter_valid_vectors`` for which rows
    are included; input with no valid rows is allowed.
    """
    valid_df = filter_valid_vectors(embeddings)
    max_abs = F.array_max(F.transform("embedding", lambda value: F.abs(value)))
    num_nodes, dimensions, scale = valid_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(max_abs)
    ).first()
    dimensions = dimensions or 1
    num_components = num_nodes * max(dimensions, 2 * degree)
    num_blocks = num_components // BLOCK_COMPONENTS.get(embeddings.sparkSession) + 1
    num_shards = max(math.ceil(num_nodes / shard_nodes), 1)
    num_blocks = num_shards * math.ceil(num_blocks / num_shards)
    columns = {
        "vector": scaled(F.lit(scale or 1.0), dimensions),
        "home": home(num_blocks),
    }
    vectors = settle(valid_df.coalesce(num_blocks).withColumns(columns))

    graph = settle(_random_graph(vectors, num_nodes, degree, num_shards)).coalesce(
        num_blocks
    )
    for _ in range(max_passes):
        graph = settle(_run_descent_pass(graph, vectors, num_blocks, degree)).coalesce(
            num_blocks
        )
        if count_new_edges(graph) <= tolerance * num_nodes * degree:
            break
    neighbours = _select_top_neighbours(
        _add_reverse_edges(graph, num_blocks, degree), 2 * degree
    )
    nodes = vectors.join(
        neighbours.selectExpr("node", "ids AS neighbours"), "node", "left"
    )
    return NeighbourGraph(
        settle(nodes).coalesce(num_blocks), num_blocks, degree, dimensions, num_shards
    )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return valid rows with ``vec_id`` renamed to ``node`` and ``embedding`` cast to doubles.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or has a null
    or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are treated as zero-padded downstream. Other columns are ignored.
    """
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return settle(
        embeddings.select(
            F.col("vec_id").cast("long").alias("node"),
            F.col("embedding").cast("array<double>"),
        )
        .filter(f"node IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)")
        .groupBy("node")
        .agg(F.max("embedding").alias("embedding"))
    )


def scaled(scale: Column, dimensions: int) -> Column:
    """Resize ``embedding`` and cast it to floats, dividing by ``scale`` to avoid overflow."""
    padded = F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions
    )
    return F.transform(padded, lambda value: (value / scale).cast("float"))


def home(num_blocks: int) -> Column:
    """Return the block id for the ``node`` column."""

    @F.arrow_udf("long")
    def block_id_udf(ids: pa.Array) -> pa.Array:
        return pa.array(get_block_ids(ids.to_numpy(), num_blocks))

    return block_id_udf("node")


def count_new_edges(neighbour_lists: DataFrame) -> int:
    """Count the edges that have not been visited yet."""
    return total(neighbour_lists, F.size(F.array_remove("fresh", False)))


def mark_edges_visited(neighbour_lists: DataFrame) -> DataFrame:
    """Clear the ``fresh`` flag on every edge."""
    cleared_flags = F.array_repeat(F.lit(False), F.size("ids"))
    return neighbour_lists.select("node", "ids", "scores", cleared_flags.alias("fresh"))


def score_threshold(k: int) -> Column:
    """Return ``floor``, the minimum score to enter a top-``k`` list, or -inf if it is not full."""
    return (
        F.coalesce(F.get("scores", k - 1), F.lit(-math.inf))
        .cast("float")
        .alias("floor")
    )


def merge_neighbour_lists(
    neighbour_lists: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Merge each node's lists into a single list of its top ``k`` neighbours."""
    by_block = neighbour_lists.withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks)
    ).groupBy("block")
    return by_block.applyInArrow(
        lambda table: Edges.of(table).best(k).lists(), NEIGHBOUR_LIST_SCHEMA
    )


def _random_graph(
    vectors: DataFrame, num_nodes: int, degree: int, num_shards: int
) -> DataFrame:
    """Hash each shard into small buckets with two salts and link the nodes that share a bucket."""
    num_buckets = max(2 * num_nodes // (degree * num_shards), 1)
    salted_df = vectors.select(
        "node", "home", F.explode(F.array(F.lit(0), F.lit(1))).alias("deal")
    )
    return (
        salted_df.groupBy(
            "deal",
            F.col("home") % num_shards,
            F.pmod(F.xxhash64("node", "deal"), num_buckets),
        )
        .agg(F.collect_list("node").alias("ids"))
        .select(F.explode("ids").alias("node"), "ids")
        .selectExpr("node", "array_remove(ids, node) AS ids")
        .selectExpr(
            "*",
            "array_repeat(float('-inf'), size(ids)) AS scores",
            "array_repeat(true, size(ids)) AS fresh",
        )
    )


def _build_edge_messages(
    neighbour_lists: DataFrame, num_blocks: int, transform: Callable[[Edges], Edges]
) -> DataFrame:
    """Apply ``transform`` to each batch of edges and pack the result into per-block messages."""

    def to_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from transform(Edges.of(batch)).parcels(num_blocks).to_batches()

    return neighbour_lists.mapInArrow(to_messages, EDGE_MESSAGE_SCHEMA)


def _select_top_neighbours(messages: DataFrame, k: int) -> DataFrame:
    by_block = messages.groupBy("block")
    return by_block.applyInArrow(
        lambda table: Edges.of_parcels(table).best(k).lists(), NEIGHBOUR_LIST_SCHEMA
    )


def _add_reverse_edges(graph: DataFrame, num_blocks: int, degree: int) -> DataFrame:
    """Emit forward and reverse edges. Hub nodes get only the top reverse edges from each batch."""
    return _build_edge_messages(
        graph,
        num_blocks,
        lambda edges: Edges.chain([edges, edges.reversed().best(2 * degree)]),
    )


def _run_descent_pass(
    graph: DataFrame, vectors: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Run one NN-descent pass, comparing each node with its neighbours' neighbours."""

    def build_requests(messages: pa.Table) -> pa.Table:
        edges = Edges.of_parcels(messages).best(2 * degree)
        ids = pa.array(np.append(edges.source, edges.target)).unique().to_numpy()
        requests = group_by_block(ids, num_blocks, {"ids": ids})
        return requests.append_column(
            "asker", pa.repeat(messages["block"][0], len(requests))
        )

    edges_by_block = _add_reverse_edges(graph, num_blocks, degree).groupBy("block")
    scored_df = graph.filter("get(scores, 0) > float('-inf')")
    nodes = vectors.join(
        scored_df.select("node", score_threshold(degree)), "node", "left"
    ).selectExpr("home", "node", "vector", "coalesce(floor, float('-inf')) AS floor")
    responses_df = (
        edges_by_block.applyInArrow(
            build_requests, "block long, ids array<long>, asker long"
        )
        .groupBy("block")
        .cogroup(nodes.groupBy("home"))
        .applyInArrow(
            _lookup_requested_nodes,
            "asker long, ids array<long>, floors array<float>, vectors array<float>",
        )
    )
    candidates = edges_by_block.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda messages, responses: _local_join(messages, responses, degree).parcels(
            num_blocks
        ),
        EDGE_MESSAGE_SCHEMA,
    )
    return _select_top_neighbours(
        _build_edge_messages(
            mark_edges_visited(scored_df), num_blocks, lambda edges: edges
        ).union(candidates),
        degree,
    )


def _lookup_requested_nodes(requests: pa.Table, block: pa.Table) -> pa.Table:
    """Look up the score thresholds and vectors of the nodes requested from this block."""
    block = block.sort_by("node")
    ids, offsets = unpack_lists(requests["ids"])
    indices = np.searchsorted(block["node"].to_numpy(), ids)
    vectors = to_matrix(block["vector"])
    return (
        requests.select(["asker", "ids"])
        .append_column(
            "floors", pack_lists(block["floor"].to_numpy()[indices], offsets)
        )
        .append_column(
            "vectors", pack_lists(vectors[indices].ravel(), offsets * vectors.shape[1])
        )
    )


def _local_join(messages: pa.Table, responses: pa.Table, degree: int) -> Edges:
    """Find candidate edges for one block by scoring pairs within each node's neighbourhood."""
    ids, thresholds, vectors = (
        unpack_lists(responses[name])[0] for name in ("ids", "floors", "vectors")
    )
    order = np.argsort(ids)
    ids, thresholds, vectors = (
        ids[order],
        thresholds[order],
        vectors.reshape(len(ids), -1)[order],
    )
    edges = Edges.of_parcels(messages).best(2 * degree)
    offsets = run_offsets(edges.source)
    row = offsets_to_parent_indices(offsets)
    col = ranges(1, np.diff(offsets))

    # The source node occupies column 0 and pads any unused columns.
    source_indices = np.searchsorted(ids, edges.source[offsets[:-1]])
    neighbourhoods = np.repeat(source_indices[:, None], 2 * degree + 1, axis=1)
    new_mask, valid_mask = np.zeros((2, *neighbourhoods.shape), bool)
    neighbourhoods[row, col], new_mask[row, col] = (
        np.searchsorted(ids, edges.target),
        edges.fresh,
    )
    valid_mask[row, col] = valid_mask[:, 0] = True
    active_rows = np.flatnonzero(new_mask.any(axis=1))

    def generate_candidates(rows: np.ndarray) -> Iterator[Edges]:
        members = neighbourhoods[rows]
        is_new = new_mask[rows]
        is_valid = valid_mask[rows]
        member_vectors = vectors[members]
        scores = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
        # A pair has already been compared unless one of its nodes is new to the neighbourhood.
        is_new_pair = (is_new[:, :, None] | is_new[:, None, :]) & is_valid[:, None, :]
        is_new_pair &= ~np.eye(members.shape[1], dtype=bool)
        scores = np.where(is_new_pair, scores, -np.inf)
        for _ in range(LOCAL_JOIN_CANDIDATES):
            nearest = scores.argmax(axis=2, keepdims=True)
            top_scores = np.take_along_axis(scores, nearest, axis=2)[:, :, 0]
            np.put_along_axis(scores, nearest, -np.inf, axis=2)
            accepted = (
                is_valid & (top_scores >= thresholds[members]) & (top_scores > -np.inf)
            )
            targets = np.take_along_axis(members, nearest[:, :, 0], axis=1)
            yield Edges(
                ids[members[accepted]],
                ids[targets[accepted]],
                top_scores[accepted],
                accepted[accepted],
            )

    batches = (
        active_rows[start : start + NODE_BATCH_SIZE]
        for start in range(0, len(active_rows), NODE_BATCH_SIZE)
    )
    return Edges.chain(
        edges for batch in batches for edges in generate_candidates(batch)
    ).best(degree)
