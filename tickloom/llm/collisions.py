"""Find hash keys shared by multiple owners in a large set of mostly unique keys.

Operators derive hundreds of keys from each document. One Spark row per key would cost more than
the text itself, so keys are shuffled as one row of arrays per batch and bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    mix64,
    offsets_to_parent_indices,
    pack_lists,
    run_offsets,
    run_starts,
    unpack_lists,
)
from tickloom.llm.words import slice_batches
from tickloom.settings import Setting

# Number of keys a task sorts at once.
KEYS_PER_BUCKET = Setting("spark.tickloom.llm.keysPerBucket", 500_000)

# A key with more entries than this in one batch is reported even if all of them are weak.
FREQUENT_KEY_THRESHOLD = 64


class Entries(NamedTuple):
    """Keys with their owner and a caller-defined ``tag``. Two ``weak`` entries do not match."""

    key: np.ndarray
    owner: np.ndarray
    tag: np.ndarray
    weak: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, owner: np.ndarray, tag=0, weak=False) -> "Entries":
        """Create entries from 64-bit keys; ``tag`` and ``weak`` may be scalars."""
        size = len(key)
        return cls(
            key.view(np.int64), owner, np.full(size, tag, np.int32), np.full(size, weak)
        )

    @classmethod
    def chain(cls, parts: Iterable["Entries"]) -> "Entries":
        """Concatenate the entries of all parts."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, indexer: np.ndarray) -> "Entries":
        """Select entries by index array or boolean mask."""
        return Entries(*(column[indexer] for column in self))

    def echo(self) -> "Entries":
        """Return these entries with synthetic owners.

        Appending the result makes the original entries count as shared.
        """
        return self._replace(owner=~self.owner)


def find_shared_keys(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    estimated_entries: int,
) -> DataFrame:
    """Return ``key``, ``owner``, ``tag`` and ``weak`` for entries whose key has multiple owners.

    ``extract_entries`` receives slices of ``df`` with a bounded amount of ``text`` and produces
    about ``estimated_entries`` entries in total. Duplicate entries may remain in the result, and
    frequent keys may be returned even if all their entries are weak.

    A key that is shared within one batch sends a single representative entry to its bucket. Its
    other entries are salted across all buckets, so even a key in every document causes no skew.
    """
    keys_per_bucket = KEYS_PER_BUCKET.get(df.sparkSession)
    num_buckets = estimated_entries // keys_per_bucket + 1

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for entries in map(extract_entries, slice_batches(batches)):
            buffer.append(entries)
            buffer_size += len(entries.key)
            if buffer_size >= keys_per_bucket:
                yield _partition_entries(Entries.chain(buffer), num_buckets)
                buffer, buffer_size = [], 0
        if buffer_size:
            yield _partition_entries(Entries.chain(buffer), num_buckets)

    packed = df.mapInArrow(
        partition_batches,
        "bucket long, key array<long>, owner array<long>, tag array<int>, weak array<boolean>, "
        "known array<boolean>",
    )
    return packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "key long, owner long, tag int, weak boolean"
    )


def _shared_key_mask(entries: Entries, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the runs of equal keys that have multiple owners and a non-weak entry."""
    min_owner, max_owner = (
        ufunc.reduceat(entries.owner, starts) for ufunc in (np.minimum, np.maximum)
    )
    return (min_owner != max_owner) & ~np.logical_and.reduceat(entries.weak, starts)


def _partition_entries(entries: Entries, num_buckets: int) -> pa.RecordBatch:
    entries = entries.take(np.argsort(entries.key))
    entries = entries.take(run_starts(*entries))
    runs = run_offsets(entries.key)
    known_shared = (
        _shared_key_mask(entries, runs[:-1]) | (np.diff(runs) > FREQUENT_KEY_THRESHOLD)
    )[offsets_to_parent_indices(runs)]
    needs_salt = known_shared & ~run_starts(entries.key)
    bucket = mix64(entries.key + needs_salt * entries.owner) % np.uint64(num_buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    offsets = run_offsets(bucket[order])
    columns = {**entries._asdict(), "known": known_shared}
    lists = {
        name: pack_lists(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].view(np.int64), **lists}
    )


def _find_shared_in_bucket(packed: pa.Table) -> pa.Table:
    entries = Entries(*(unpack_lists(packed[name])[0] for name in Entries._fields))
    order = np.argsort(entries.key)
    entries = entries.take(order)
    known_shared = unpack_lists(packed["known"])[0][order]
    runs = run_offsets(entries.key)
    is_shared = _shared_key_mask(entries, runs[:-1]) | np.logical_or.reduceat(
        known_shared, runs[:-1]
    )
    return pa.table(
        entries.take(
            is_shared[offsets_to_parent_indices(runs)] & run_starts(*entries)
        )._asdict()
    )
