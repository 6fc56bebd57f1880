"""Scored neighbour lists, represented as Spark rows or as flat edge arrays."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    mix64,
    offsets_to_parent_indices,
    pack_lists,
    ranges,
    run_offsets,
    run_starts,
    unpack_lists,
)

NEIGHBOUR_LIST_SCHEMA = (
    "node long, ids array<long>, scores array<float>, fresh array<boolean>"
)

# Edges shuffled to their source node's block, with one row per sender and destination block.
EDGE_MESSAGE_SCHEMA = "block long, source array<long>, target array<long>, score array<float>, fresh array<boolean>"


class Edges(NamedTuple):
    """Scored edges stored as parallel arrays. ``fresh`` flags the edges not yet visited."""

    source: np.ndarray
    target: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, neighbour_lists: pa.Table | pa.RecordBatch) -> "Edges":
        """Create edges from ``NEIGHBOUR_LIST_SCHEMA`` rows."""
        target, offsets = unpack_lists(neighbour_lists["ids"])
        score, fresh = (
            unpack_lists(neighbour_lists[name])[0] for name in ("scores", "fresh")
        )
        return cls(
            neighbour_lists["node"].to_numpy()[offsets_to_parent_indices(offsets)],
            target,
            score,
            fresh,
        )

    @classmethod
    def of_parcels(cls, messages: pa.Table) -> "Edges":
        """Create edges from ``EDGE_MESSAGE_SCHEMA`` rows."""
        return cls(*(unpack_lists(messages[name])[0] for name in cls._fields))

    @classmethod
    def chain(cls, batches: Iterable["Edges"]) -> "Edges":
        """Concatenate zero or more batches of edges."""
        empty = cls(
            *(np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.float32, bool))
        )
        return cls(*map(np.concatenate, zip(empty, *batches, strict=True)))

    def take(self, indexer: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        return Edges(*(column[indexer] for column in self))

    def reversed(self) -> "Edges":
        """Return the edges with source and target swapped."""
        return self._replace(source=self.target, target=self.source)

    def best(self, k: int) -> "Edges":
        """Return each source's top ``k`` distinct edges in descending score order.

        Ties go to the smaller target id. A deduplicated edge is ``fresh`` only if all copies are.
        """
        source_codes = np.unique(self.source, return_inverse=True)[1]
        target_codes = np.unique(self.target, return_inverse=True)[1]
        edge_keys = source_codes << 31 | target_codes
        order = np.argsort(edge_keys << 1 | self.fresh)
        order = order[run_starts(edge_keys[order])]
        # Float bit patterns sort in numeric order once negatives have their non-sign bits flipped.
        bits = (self.score[order] + np.float32(0)).view(np.int32).astype(np.int64)
        score_keys = bits ^ (bits >> 31 & 0x7FFFFFFF)
        order = order[
            np.argsort((source_codes[order] << 32) - score_keys, kind="stable")
        ]
        return self.take(
            order[ranges(0, np.diff(run_offsets(source_codes[order]))) < k]
        )

    def lists(self) -> pa.Table:
        """Convert to ``NEIGHBOUR_LIST_SCHEMA`` rows. Edges must already be grouped by source."""
        offsets = run_offsets(self.source)
        columns = [pack_lists(column, offsets) for column in self[1:]]
        return pa.table(
            [self.source[offsets[:-1]], *columns], ["node", "ids", "scores", "fresh"]
        )

    def parcels(self, num_blocks: int) -> pa.Table:
        """Convert to ``EDGE_MESSAGE_SCHEMA`` rows."""
        return group_by_block(self.source, num_blocks, self._asdict())


def get_block_ids(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Hash each node id to a block id."""
    return mix64(ids).view(np.int64) % num_blocks


def group_by_block(
    ids: np.ndarray, num_blocks: int, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Group nodes into one row per ``block``, collecting each column's values into an array."""
    block_ids = get_block_ids(ids, num_blocks)
    order = np.argsort(block_ids.astype(np.min_scalar_type(num_blocks)), kind="stable")
    offsets = run_offsets(block_ids[order])
    arrays = {
        name: pack_lists(column[order], offsets) for name, column in columns.items()
    }
    return pa.table({"block": block_ids[order[offsets[:-1]]], **arrays})


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix."""
    return unpack_lists(vectors)[0].reshape(len(vectors), -1)
