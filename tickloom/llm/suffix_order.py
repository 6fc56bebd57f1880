"""Prefix-free parsing, and suffix array construction from the resulting dictionary and parse.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A text is split at
trigger windows into phrases that overlap by one trigger. No phrase suffix that ends in a trigger is
a prefix of another, so text suffixes can be ordered by those phrase suffixes, with ties broken by
the parse suffixes that follow them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    byte_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    run_starts,
    unpack_bytes,
)
from tickloom.llm.words import BYTE_MASKS, uint64_windows

GRAM = 8
GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class RollingHash:
    """Karp-Rabin rolling hash over spans of a byte array."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(data))) * data,
            out=self._sums[1:],
        )
        self._shifts = (
            np.cumprod(np.broadcast_to(GOLDEN_INVERSE, len(data))) * GOLDEN_GAMMA
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each ``data[start:end]``."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


class Parse(NamedTuple):
    """The text index, start, end and fingerprint of the phrase starting at each trigger.

    The last phrase of a text ends with the text instead of a trigger, so its ``closed`` is false.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    closed: np.ndarray
    fingerprints: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Splits texts so that every substring of ``length`` bytes contains a complete phrase.

    A window is a trigger if its first or last eight-byte n-gram has the minimum rolling hash. This
    depends only on the window's contents, as prefix-free parsing requires. Unlike a hash-modulo
    rule, it also bounds the distance between triggers, even in periodic text.
    """

    length: int

    def __post_init__(self):
        if self.gap < 1:
            raise ValueError(f"Repeats must be at least {GRAM + 3} bytes long")

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers. The average is half of this."""
        return (self.length - GRAM) // 3

    @property
    def window(self) -> int:
        """The trigger window size in bytes."""
        return self.gap + GRAM

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Parse:
        """Parse each text into phrases, starting at its first trigger."""
        rolling_hash = RollingHash(data)
        num_grams = max(len(data) - GRAM + 1, 0)
        hashes = (rolling_hash.of(slice(num_grams), slice(GRAM, None)) >> 32).astype(
            np.uint32
        )
        minima, span = hashes, 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts = np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[self.gap :])
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.window <= offsets[text_ids + 1]
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds]
        closed = ~np.roll(run_starts(text_ids), -1)
        ends = np.where(
            closed, np.roll(starts, -1) + self.window, offsets[text_ids + 1]
        )
        return Parse(
            text_ids,
            starts,
            ends,
            closed,
            mix64(rolling_hash.of(starts, ends)).view(np.int64),
        )

    def suffix_array(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes of at least ``length`` bytes, none of which may start after a trigger.

        Returns each suffix's text index and offset in lexicographic order, and whether its first
        ``length`` bytes match those of the previous suffix.
        """
        data, offsets = unpack_bytes(texts)
        parse = self.parse(data, offsets)
        phrase_offsets = run_offsets(parse.text)
        anchors = parse.starts[phrase_offsets[:-1]]

        heads = byte_slices(
            data, offsets[:-1], anchors + self.window
        ).dictionary_encode()
        dict_data, dict_offsets = unpack_bytes(heads.dictionary)
        dict_ranks = byte_suffix_ranks(dict_data, dict_offsets)
        phrase_ranks = pc.rank(
            byte_slices(data, parse.starts, parse.ends), tiebreaker="dense"
        )
        parse_ranks = suffix_ranks(phrase_ranks.to_numpy(), phrase_offsets)[
            phrase_offsets[:-1]
        ]
        parse_order = np.argsort(parse_ranks)
        lcp = _adjacent_lcp_lengths(
            data, anchors[parse_order], offsets[parse_order + 1], self.length
        )

        counts = np.diff(offsets) - self.length + 1
        text_ids = offsets_to_parent_indices(lengths_to_offsets(counts))
        starts = ranges(0, counts)
        head = dict_ranks[dict_offsets[heads.indices.to_numpy()][text_ids] + starts]
        tail = np.argsort(parse_order)[text_ids]
        order = np.argsort(head * len(counts) + tail)
        text_ids = text_ids[order]
        starts = starts[order]
        head = head[order]
        tail = tail[order]

        is_repeat = ~run_starts(head)
        ties = np.flatnonzero(is_repeat)
        prefix_len = (anchors - offsets[:-1])[text_ids[ties]] - starts[ties]
        is_repeat[ties] = (
            prefix_len + _range_minima(lcp, tail[ties - 1], tail[ties]) >= self.length
        )
        return text_ids, starts, is_repeat


def suffix_ranks(
    symbols: np.ndarray, offsets: np.ndarray, depth: int = 1
) -> np.ndarray:
    """Compute the inverse suffix array of multiple sequences by prefix doubling.

    Suffixes stop at sequence boundaries, and equal suffixes share a rank. Each entry of ``symbols``
    may already encode the next ``depth`` elements.
    """
    size = len(symbols)
    lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    ranks = np.zeros(size, np.int64)
    positions = np.arange(size)
    tied, keys = positions, symbols
    while len(tied):
        order = np.argsort(keys)
        tied, runs = tied[order], run_offsets(keys[order])
        ranks[tied] = np.repeat(positions[runs[:-1]], np.diff(runs))
        unresolved = (np.diff(runs) > 1) & (
            np.maximum.reduceat(lengths[tied], runs[:-1]) > depth
        )
        unresolved = np.repeat(unresolved, np.diff(runs))
        tied = tied[unresolved]
        positions = positions[unresolved]
        next_ranks = np.where(
            lengths[tied] > depth, ranks.take(tied + depth, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (size + 1) + next_ranks
        depth = 2 * depth
    return ranks


def byte_suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``suffix_ranks`` for bytes, using seven-byte prefixes as the initial sort keys."""
    lengths = np.minimum(
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)), 7
    )
    symbols = (uint64_windows(data) & BYTE_MASKS[lengths]).byteswap() | lengths.view(
        np.uint64
    )
    return suffix_ranks(symbols, offsets, depth=7)


def _adjacent_lcp_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix length of each span and the next, capped at ``limit``."""
    windows = sliding_window_view(np.pad(data, (0, limit + 1)), limit + 1)[starts]
    mismatches = windows[1:] != windows[:-1]
    mismatches[:, limit] = True
    lengths = ends - starts
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:end]`` using a sparse table."""
    table = [values]
    for level in range(len(values).bit_length() - 1):
        table.append(np.minimum(table[-1], np.roll(table[-1], -(1 << level))))
    table = np.array(table)
    levels = np.log2(ends - starts).astype(np.int64)
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
