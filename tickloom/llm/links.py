"""Compute exact connected components from candidate buckets without materialising all pairs.

Nodes that probe the same buckets share a leader and form a *candidate group* with the members of
those buckets. Each group is verified in one task, which receives each text once and returns only a
spanning forest.

An oversized group is hash-partitioned into blocks twice, with different seeds. If its members are
near-duplicates, this connects them at linear cost. Only nodes outside its largest component are
then compared with all others, one pair of blocks per task, so that no edge is missed. This
replicates texts, so they are shuffled in batches, each releasing its shuffle files before the next.

A *tile* is the unit of verification: a small group, a block or a pair of blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.steps import STAGE_BATCH_BYTES, settle, total, with_split_count
from tickloom.llm.words import slice_batches
from tickloom.operators.graph import connected_components
from tickloom.settings import Setting

# Target nodes per block. Blocks have fewer if their texts would exceed ``BLOCK_BYTES``.
BLOCK_NODES = Setting("spark.tickloom.llm.blockNodes", 256)
BLOCK_BYTES = 1 << 21

# Approximate shuffle size of a node's row, excluding its text.
ROW_BYTES = 128

TILE = "leader", "across", "down"

# Maximum rows and within-tile pairs in a batch of small tiles that are verified together.
JOINT_ROWS = 1 << 14
JOINT_PAIRS = 1 << 19

# Takes node rows and returns an exact predicate for whether the rows at two indices match.
Verifier = Callable[[Sequence[dict]], Callable[[int, int], bool]]


class PrecomputedComponents(NamedTuple):
    """Precomputed match predicate. ``firsts`` maps each row to the first row of its component."""

    firsts: list[int]

    def __call__(self, a: int, b: int) -> bool:
        return self.firsts[a] == self.firsts[b]


class BatchVerifier(NamedTuple):
    """Verifier for a batch of tiles. ``judge`` receives their rows and the tile ``offsets``."""

    judge: Callable[..., PrecomputedComponents]


def find_verified_components(
    probes: DataFrame, members: DataFrame, nodes: DataFrame, verifier: Verifier
) -> DataFrame:
    """Return ``node`` and its connected component ``label`` for every node with a verified edge.

    ``probes`` and ``members`` have the columns ``bucket`` and ``node``: a node's candidates are the
    members of the buckets it probes. ``nodes`` has ``node``, ``text`` and any other columns that
    ``verifier`` needs. ``members`` and ``nodes`` are read more than once.
    """
    return _resolve_components(
        _build_candidate_groups(probes, members), nodes, verifier, 1
    )


def find_bucket_components(
    members: DataFrame,
    nodes: DataFrame,
    verifier: Verifier | BatchVerifier,
    split_threshold: int = 1,
) -> DataFrame:
    """Like ``find_verified_components``, but all members of a bucket are mutual candidates.

    Each bucket then needs only one candidate group, so a node in two large buckets does not pull
    either into the other's group. A group of up to ``split_threshold`` blocks is a single tile.

    ``members`` also has each bucket's node count as ``size``. Entire buckets may be duplicated.
    """
    return _resolve_components(
        _build_bucket_groups(members), nodes, verifier, split_threshold
    )


def _resolve_components(
    groups: DataFrame,
    nodes: DataFrame,
    verifier: Verifier | BatchVerifier,
    split_threshold: int,
) -> DataFrame:
    size = F.octet_length("text")
    min_weight = BLOCK_BYTES // BLOCK_NODES.get(nodes.sparkSession)
    weight = F.least(F.greatest(size, F.lit(min_weight)), F.lit(BLOCK_BYTES // 2))
    weights = settle(
        nodes.select("node", weight.alias("weight"), (size + ROW_BYTES).alias("load"))
    )
    members = settle(groups.join(weights, "node"))
    members = with_split_count(members, "leader", F.col("weight"), BLOCK_BYTES)
    members = members.withColumn(
        "pieces", F.expr(f"IF(pieces > {split_threshold}, pieces, 1)")
    )

    batch_bytes = max(total(weights, "load"), STAGE_BATCH_BYTES.get(nodes.sparkSession))
    verify = partial(
        _verify_in_batches, nodes=nodes, verifier=verifier, room=batch_bytes
    )
    components = connected_components(verify(_initial_tiles(members)))
    oversized = members.filter("pieces > 1")
    if not oversized.isEmpty():
        components = connected_components(
            components.union(verify(_remaining_tiles(oversized, components)))
        )
    roots = components.selectExpr("low AS node", "low AS label").distinct()
    return components.selectExpr("high AS node", "low AS label").union(roots)


def _build_candidate_groups(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``leader``, ``node`` and ``follows``, which is false for candidate-only nodes.

    A probing node's leader is the smallest member of its largest buckets, which it shares with the
    rest of its cluster. Nodes that probe an oversized bucket then adopt the smallest of their
    leaders, so that a large cluster forms one group instead of many overlapping ones.
    """
    stats = members.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("size")
    )
    size_threshold = BLOCK_NODES.get(members.sparkSession) // 4
    followers = settle(
        probes.join(settle(stats), "bucket")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct(stats.columns)).alias("lists"),
            F.max("size").alias("largest"),
        )
        .withColumn("large", F.expr("filter(lists, list -> 2 * list.size >= largest)"))
        .selectExpr(
            "node",
            "array_min(large.head) AS leader",
            f"filter(large, list -> list.size > {size_threshold}).bucket AS crowded",
            "lists.bucket AS buckets",
        )
    )
    votes = followers.select("node", "leader", F.explode("crowded").alias("bucket"))
    leaders = settle(votes.groupBy("bucket").agg(F.min("leader").alias("agreed")))
    leaders = (
        votes.join(leaders, "bucket")
        .groupBy("node")
        .agg(F.min("agreed").alias("agreed"))
    )
    followers = settle(
        followers.join(leaders, "node", "left").withColumn(
            "leader", F.coalesce("agreed", "leader")
        )
    )
    probed_buckets = followers.select(
        "leader", F.explode("buckets").alias("bucket")
    ).distinct()
    return (
        members.join(probed_buckets, "bucket")
        .selectExpr("leader", "node", "false AS follows")
        .union(followers.selectExpr("leader", "node", "true"))
        .groupBy("leader", "node")
        .agg(F.bool_or("follows").alias("follows"))
    )


def _build_bucket_groups(members: DataFrame) -> DataFrame:
    """Like ``_build_candidate_groups``, but assign each bucket entirely to one group.

    Each node votes for its largest bucket, and a bucket's leader is the one with the most votes
    from its members. The overlapping buckets of a large cluster therefore share a group.
    ``follows`` is true for all nodes.
    """
    largest_first = Window.partitionBy("node").orderBy(F.desc("size"), F.desc("bucket"))
    vote = F.first("bucket").over(
        largest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    leaders = settle(
        members.withColumn("leader", vote)
        .groupBy("bucket", "size", "leader")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "size", "leader"))["leader"].alias("leader"))
    )
    assignments = members.join(leaders, "bucket").select("leader", "node").distinct()
    return assignments.withColumn("follows", F.lit(True))


def _block_id(num_blocks: Column | str, seed: Column) -> Column:
    return F.pmod(F.xxhash64("node", seed), num_blocks)


def _initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small group and two independent block partitionings per oversized one."""
    seeds = F.explode(F.sequence(F.lit(0), F.least(F.col("pieces") - 1, F.lit(1))))
    return members.withColumn("across", seeds).select(
        "leader",
        "across",
        _block_id("pieces", F.col("across")).alias("down"),
        "node",
        F.col("node").alias("label"),
        F.expr("IF(follows, node, -1) AS side"),
        "load",
    )


def _remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles for the block pairs that may still contain an undiscovered edge.

    A group's blocks are numbered in three ranges: followers outside its largest component, that
    component (the *core*), and the other candidates. Block pairs within the second range or within
    the third range need no tile.
    """
    labels = components.selectExpr("high AS node", "low AS label")
    members = settle(
        members.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    block_counts = (
        members.groupBy("leader", "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(IF(follows, weight, 0)) AS asking"),
        )
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "label", "asking")).alias("core"),
            F.sum("weight").alias("weight"),
            F.sum("asking").alias("asking"),
        )
        .filter("weight > core.weight")
        .selectExpr(
            "leader",
            "core.label AS core",
            f"ceil((asking - core.asking) / {BLOCK_BYTES}) AS first_run",
            f"ceil(core.weight / {BLOCK_BYTES}) AS second_run",
            f"ceil((weight - asking - core.weight + core.asking) / {BLOCK_BYTES}) AS third_run",
        )
    )
    block_range = """inline(array(CASE
        WHEN label = core THEN struct(first_run AS start, second_run AS blocks, true AS closed)
        WHEN follows THEN struct(0L AS start, first_run AS blocks, false AS closed)
        ELSE struct(first_run + second_run AS start, third_run AS blocks, true AS closed) END))"""
    # A block in a ``closed`` range is paired only with the blocks outside that range.
    partners = (
        "sequence(0, first_run + second_run + third_run - IF(closed, blocks, 0) - 1)"
    )
    return (
        members.join(settle(block_counts), "leader")
        .selectExpr("*", block_range)
        .withColumn("own", F.col("start") + _block_id("blocks", F.lit(2)))
        .withColumn("nth", F.explode(F.expr(partners)))
        .withColumn("partner", F.expr("IF(closed AND nth >= start, nth + blocks, nth)"))
        .selectExpr(
            "leader",
            "least(own, partner) AS across",
            "greatest(own, partner) AS down",
            "node",
            "label",
            "IF(own = partner, node, own) AS side",
            "load",
        )
    )


def _verify_in_batches(
    tiles: DataFrame, nodes: DataFrame, verifier: Verifier | BatchVerifier, room: int
) -> DataFrame:
    """Run ``_verified`` on batches of tiles whose total ``load`` is at most about ``room`` bytes."""
    num_batches = max(math.ceil(total(tiles, "load") / room), 1)
    batch_id = F.pmod(F.xxhash64(*TILE), F.lit(num_batches))
    batches = (tiles.filter(batch_id == i).drop("load") for i in range(num_batches))
    return reduce(
        DataFrame.union,
        (settle(_verified(batch, nodes, verifier)) for batch in batches),
    )


def _verified(
    tiles: DataFrame, nodes: DataFrame, verifier: Verifier | BatchVerifier
) -> DataFrame:
    """Return the verified edges (``low < high``) that connect the components within each tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        edges = _verify_tiles(
            (list(tile) for _, tile in groupby(rows, itemgetter(*TILE))), verifier
        )
        for chunk in batched(edges, 10_000):
            yield pa.record_batch(
                {"low": list(map(min, chunk)), "high": list(map(max, chunk))}
            )

    partitioned = (
        tiles.join(nodes, "node").repartition(*TILE).sortWithinPartitions(*TILE)
    )
    return partitioned.mapInArrow(verify_partition, "low long, high long")


def _verify_tiles(
    tiles: Iterable[list[dict]], verifier: Verifier | BatchVerifier
) -> Iterator[tuple[int, int]]:
    """Yield the ``_spanning_edges`` of every tile."""
    if not isinstance(verifier, BatchVerifier):
        yield from (edge for rows in tiles for edge in _spanning_edges(rows, verifier))
        return
    for rows, offsets in _batch_tiles(tiles):
        yield from _spanning_edges(rows, partial(verifier.judge, offsets=offsets))


def _batch_tiles(tiles: Iterable[list[dict]]) -> Iterator[tuple[list[dict], list[int]]]:
    """Pack whole tiles into batches the size of one large tile, yielding rows and tile offsets."""
    rows, offsets, pairs, size = [], [0], 0, 0
    for tile in tiles:
        tile_pairs = math.comb(len(tile), 2)
        tile_size = sum(len(row["text"]) for row in tile)
        if rows and (
            len(rows) + len(tile) > JOINT_ROWS
            or pairs + tile_pairs > JOINT_PAIRS
            or size + tile_size > 2 * BLOCK_BYTES
        ):
            yield rows, offsets
            rows, offsets, pairs, size = [], [0], 0, 0
        rows += tile
        offsets.append(len(rows))
        pairs, size = pairs + tile_pairs, size + tile_size
    if rows:
        yield rows, offsets


def _spanning_edges(rows: list[dict], verifier: Verifier) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges that merge the components of a tile.

    Two components merge at their first matching pair of rows with different ``side`` values.
    """
    components = {}
    for index, row in enumerate(rows):
        components.setdefault(row["label"], []).append(index)
    if len(components) == 1:
        return
    is_match = verifier(rows)
    side = [row["side"] for row in rows]
    if isinstance(is_match, PrecomputedComponents):
        root_edges = (
            (comp[0], is_match.firsts[comp[0]]) for comp in components.values()
        )
        yield from ((rows[a]["node"], rows[b]["node"]) for a, b in root_edges if a != b)
        return
    processed = []
    for comp in components.values():
        merged, unmatched = list(comp), []
        for other in processed:
            edges = (
                (a, b)
                for a in comp
                for b in other
                if side[a] != side[b] and is_match(a, b)
            )
            if edge := next(edges, None):
                yield rows[edge[0]]["node"], rows[edge[1]]["node"]
                merged += other
            else:
                unmatched.append(other)
        processed = [*unmatched, merged]
