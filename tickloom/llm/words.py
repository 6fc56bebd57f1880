"""Compute 64-bit hashes of words and word shingles for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    run_starts,
    unpack_bytes,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Tables for ``bytes.translate``. Both lowercase A-Z and replace word separators with spaces.
SPLIT_AT_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()
SPLIT_AT_PUNCTUATION = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)).lower()

# Mask n keeps the first n bytes of a little-endian uint64.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words up to this length use vectorised hashing, eight bytes at a time. Longer words are hashed
# individually.
SHORT_WORD_BYTES = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of text, plus at most one long text."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        boundaries = run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word spans in ``data`` for a batch of texts. ``offsets`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = SPLIT_AT_SPACE) -> "Words":
        """Apply ``translation_table`` and split on spaces. Null texts produce no words."""
        raw, bounds = unpack_bytes(texts)
        spans = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        joined = b" ".join([b"", *(raw.data[start:end] for start, end in spans), b""])
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        is_space = data == SPACE
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[::2] + 1
        offsets = np.searchsorted(starts, bounds + np.arange(len(bounds)))
        return cls(data, starts, transitions[1::2] - transitions[::2], offsets)

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word as an integer."""
        return (
            uint64_windows(self.data)[self.starts]
            & BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        chunks = uint64_windows(self.data)
        hashes = mix64(self.prefixes(8)) + self.lengths.view(np.uint64)
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] * GOLDEN_GAMMA + chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending.tolist():
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the per-text offsets.

        A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
        """
        word_counts = np.diff(self.offsets)
        padded_starts = self.offsets[:-1] + width * np.arange(len(word_counts))
        padded = np.zeros(self.offsets[-1] + width * (len(word_counts) + 1), np.uint64)
        padded[ranges(padded_starts, word_counts)] = self.hashes()
        rolling_hashes = padded[:-width].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step - width]
        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return mix64(rolling_hashes[ranges(padded_starts, sizes)]), lengths_to_offsets(
            sizes
        )


def exact_shingle_ids(
    texts: Sequence[str], width: int, translation_table: bytes = SPLIT_AT_SPACE
) -> list[np.ndarray]:
    """Return each text's distinct shingle ids, for checks that cannot tolerate hash collisions.

    Shingles are defined as in ``Words.shingles`` but dictionary-encoded instead of hashed, so ids
    are equal only for identical shingles.
    """
    words = [text.encode().translate(translation_table).split() for text in texts]
    padded = [word for sequence in words for word in (*sequence, *[b""] * width)]
    word_ids = (
        pa.array(padded, pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    shingle_ids = word_ids
    for step in range(1, width):
        pairs = shingle_ids[:-1].astype(np.int64) << 32 | word_ids[step:]
        shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
    shingle_sets, start = [], 0
    for count in map(len, words):
        sorted_ids = np.sort(
            shingle_ids[start : start + max(count - width + 1, min(count, 1))]
        )
        shingle_sets.append(sorted_ids[run_starts(sorted_ids)])
        start += count + width
    return shingle_sets
