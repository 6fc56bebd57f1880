"""Levenshtein distance, optimized for near-duplicate texts.

The bit-parallel routines use the standard notation for deltas in the dynamic programming matrix:
``vp``/``vn`` are vertical +1/-1, ``hp``/``hn`` are horizontal +1/-1, and ``d0`` is diagonal zero.
"""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import lengths_to_offsets, ranges

# Length of the common substring at which two texts are split and aligned recursively.
ANCHOR_LENGTH = 12

# Maximum edits for which an alignment stays within the 64 diagonals that fit in one integer.
BAND_EDITS = 62

# Batch sizes, in characters, for building band match masks and for running the alignment.
CHARACTERS_PER_BATCH = 1 << 14
ALIGNMENT_BATCH_SIZE = 1 << 20

# The prefix/suffix filter reads up to END_WORDS * 64 characters, mapped to NUM_SYMBOLS symbols.
END_WORDS = 16
NUM_SYMBOLS = 64
ENDS_PER_BATCH = 1 << 13


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``limit``.

    Cheap bounds resolve most cases; the rest fall back to the exact distance.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    if upper_bound_within_edits(a, b, limit):
        return True
    return _lower_bound(a, b, 3 * limit // 2) <= limit and edit_distance(a, b) <= limit


def upper_bound_within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether an alignment anchored on common substrings takes at most ``limit`` edits."""
    return _upper_bound(a, b, limit) <= limit


def edit_distance(a: str, b: str) -> int:
    """Compute the exact distance using the bit-vector algorithm of Myers (1999)."""
    shorter, longer = sorted(_strip_common_affixes(a, b), key=len)
    match_masks = {}
    for position, character in enumerate(longer):
        match_masks[character] = match_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(longer)) - 1
    vp, vn = full_mask, 0
    for character in shorter:
        d0 = match_masks.get(character, 0) | vn
        d0 |= ((d0 & vp) + vp) ^ vp
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (d0 & vp) << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = d0 & hp & full_mask
    return len(shorter) + vp.bit_count() - vn.bit_count()


def batch_within_edits(
    text: str, candidates: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for one text against candidates packed into a single bit vector.

    Characters outside the longest common subsequence (LCS) must be edited, so candidates are
    first filtered by that cheaper lower bound.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    match_masks, full_mask, offsets = _pack_match_masks(text, candidates)
    unmatched = full_mask
    for match_mask in match_masks:
        matched = unmatched & match_mask
        unmatched = (unmatched + matched | unmatched ^ matched) & full_mask
    is_close = (
        _count_set_bits(unmatched, offsets) + np.maximum(len(text) - lengths, 0)
        <= limits
    )
    if is_close.any():
        match_masks, full_mask, offsets = _pack_match_masks(
            text, [candidates[i] for i in np.flatnonzero(is_close)]
        )
        vp = full_mask
        vn = 0
        start_bits = full_mask & ~(full_mask << 1)
        for match_mask in match_masks:
            d0 = match_mask | vn
            d0 |= ((d0 & vp) + vp) ^ vp
            hp = ((vn | (d0 | vp) ^ full_mask) << 1 | start_bits) & full_mask
            vp = ((d0 & vp) << 1 | (d0 | hp) ^ full_mask) & full_mask
            vn = d0 & hp
        is_close[is_close] = (
            len(text) + _count_set_bits(vp, offsets) - _count_set_bits(vn, offsets)
            <= limits[is_close]
        )
    return is_close


def banded_distances(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Return each pair's distance if it is at most ``BAND_EDITS``, and an upper bound otherwise.

    Implements the diagonal band algorithm of Hyyrö (2003), vectorized across pairs.
    """
    shorter, longer = zip(*(sorted(pair, key=len) for pair in pairs), strict=True)
    n_cols, n_rows = (
        np.array([len(text) for text in texts]) for texts in (shorter, longer)
    )
    if len(pairs) > 1 and len(pairs) * n_rows.max() > ALIGNMENT_BATCH_SIZE:
        mid = len(pairs) // 2
        return np.append(banded_distances(pairs[:mid]), banded_distances(pairs[mid:]))
    length_diff = np.minimum(n_rows - n_cols, BAND_EDITS)
    left_pad = 31 - length_diff // 2
    width = n_cols.max()
    col_codes = _to_padded_code_points(shorter, 0, width, -2)
    row_codes = _to_padded_code_points(longer, left_pad, n_rows.max() + 64, -1)
    # For speed, use the smallest dtype that keeps all characters and both padding values distinct.
    dtype = np.min_scalar_type(max(col_codes.max(initial=0), row_codes.max()) + 2)
    bands = sliding_window_view(row_codes.astype(dtype), 64, axis=1)[:, :width]
    col_codes = col_codes.astype(dtype)[:, :, None]
    col_masks = np.empty((width, len(pairs)), np.uint64)
    for start in range(
        0, len(pairs), batch_size := CHARACTERS_PER_BATCH // (width + 1) + 1
    ):
        matches = (
            bands[start : start + batch_size] == col_codes[start : start + batch_size]
        )
        packed = np.packbits(matches.ravel(), bitorder="little").view("<u8")
        col_masks[:, start : start + batch_size] = packed.reshape(matches.shape[:2]).T
    vn = ((1 << left_pad) - 1).astype(np.uint64)
    vp = ~vn
    for d0 in col_masks:
        d0 |= ((d0 & vp) + vp) ^ vp | vn
        hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
        vp = d0 & vp | ~(d0_shifted | hp)
        vn = d0_shifted & hp
    is_zero_delta = (
        col_masks >> (left_pad + length_diff).astype(np.uint64) & 1
    ).astype(bool)
    n_zero_deltas = (is_zero_delta & (np.arange(width)[:, None] < n_cols)).sum(axis=0)
    return n_rows - n_zero_deltas * (n_rows - n_cols <= BAND_EDITS)


def ends_within_edits(
    texts: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Prefilter pairs, returning false only if their prefixes and suffixes alone exceed the limit.

    ``a`` and ``b`` index into ``texts``. An alignment consumes one of two equal-length prefixes
    before moving past the other, so characters outside their longest common subsequence must be
    edited. The same holds for suffixes.
    """
    lengths = np.array([len(text) for text in texts])
    half_lengths = np.minimum(lengths[a], lengths[b]) // 2
    # About half of unrelated text is unmatched, so affixes slightly longer than the limit exceed it.
    word_counts = np.minimum(
        np.minimum(4 * limits // 3, half_lengths) // 64 + 1, END_WORDS
    )
    is_candidate = np.ones(len(a), bool)
    for n_words in np.unique(word_counts).tolist():
        pair_ids, width = np.flatnonzero(word_counts == n_words), 64 * n_words
        # Building match tables is not worth the cost for only a few pairs.
        if len(pair_ids) < 4 * n_words:
            continue
        text_ids, inverse = np.unique([a[pair_ids], b[pair_ids]], return_inverse=True)
        affixes = [
            affix
            for i in text_ids
            for affix in (texts[i][:width], texts[i][: -width - 1 : -1])
        ]
        symbols = (_to_padded_code_points(affixes, 0, width, 0) % NUM_SYMBOLS).T.astype(
            np.uint8, order="C"
        )
        match_masks = np.zeros((n_words, len(affixes) * NUM_SYMBOLS), np.uint64)
        table_offsets = np.arange(len(affixes)) * NUM_SYMBOLS
        for i, column in enumerate(symbols):
            match_masks[i // 64][table_offsets + column] |= np.uint64(1 << i % 64)
        for start in range(0, len(pair_ids), ENDS_PER_BATCH):
            batch = pair_ids[start : start + ENDS_PER_BATCH]
            left, right = (
                2 * inverse[:, start : start + ENDS_PER_BATCH, None] + [0, 1]
            ).reshape(2, -1)
            n_unmatched = _count_unmatched_symbols(
                match_masks,
                symbols,
                left,
                right,
                np.minimum(half_lengths[batch], width).repeat(2),
            )
            is_candidate[batch] = (
                n_unmatched.reshape(-1, 2).sum(axis=1) <= limits[batch]
            )
    return is_candidate


def prefix_edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum edits to align each pair of short texts until either text ends.

    Each text is encoded as one 2-bit symbol per bit of the unsigned dtype, least significant first.
    The first axis holds the two bit planes. This is a vectorized form of ``edit_distance``.
    """
    a, b, length = a.copy(), b.copy(), 8 * a.itemsize
    vn = np.zeros_like(a[0])
    vp, high_bit = ~vn, 1 << length - 1
    distance = np.full(vn.shape, length, np.uint8)
    min_distance = distance.copy()

    def update_distance(increments: np.ndarray, decrements: np.ndarray) -> None:
        np.add(
            distance,
            (increments >= high_bit).view(np.uint8)
            - (decrements >= high_bit).view(np.uint8),
            out=distance,
        )
        np.minimum(min_distance, distance, out=min_distance)

    for position in range(length):
        plane_matches = a ^ ((b & 1 << position) != 0).astype(a.dtype) - 1
        d0 = plane_matches[0] & plane_matches[1] | vn
        d0 |= ((d0 & vp) + vp) ^ vp
        hp, hn = vn | ~(d0 | vp), d0 & vp
        update_distance(hp, hn)
        hp = hp + hp | 1
        vp, vn = hn + hn | ~(d0 | hp), d0 & hp
    for _ in range(length):
        update_distance(vn, vp)
        vp, vn = vp + vp, vn + vn
    return min_distance


def _count_unmatched_symbols(
    match_masks: np.ndarray,
    symbols: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Count how many of each pair's first ``lengths`` symbols fall outside their LCS."""
    order = np.argsort(-lengths, kind="stable")
    table_offsets = a[order] * NUM_SYMBOLS
    b = b[order]
    lengths = lengths[order]
    unmatched = np.full((len(match_masks), len(a)), np.iinfo(np.uint64).max)
    for column, n_active in zip(
        symbols, np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        indices = table_offsets[:n_active] + column.take(b[:n_active])
        carry = None
        for word, bits in enumerate(unmatched[:, :n_active]):
            matched = bits & match_masks[word].take(indices)
            word_sum = bits + matched if carry is None else bits + matched + carry
            bits ^= matched
            if word + 1 < len(match_masks):
                carry = (matched | bits & ~word_sum) >> 63
            bits |= word_sum
    n_valid_bits = np.clip(
        lengths - 64 * np.arange(len(match_masks))[:, None], 0, 64
    ).astype(np.uint64)
    counts = np.empty(len(a), np.int64)
    counts[order] = np.bitwise_count(unmatched & (1 << n_valid_bits) - 1).sum(axis=0)
    return counts


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")


def _to_padded_code_points(
    texts: Sequence[str], left_pad: np.ndarray | int, width: int, fill_value: int
) -> np.ndarray:
    codes = np.full((len(texts), width), fill_value, np.int32)
    lengths = np.array([len(text) for text in texts])
    codes.ravel()[ranges(np.arange(len(texts)) * width + left_pad, lengths)] = (
        _to_code_points(texts)
    )
    return codes


def _pack_match_masks(
    text: str, candidates: Sequence[str]
) -> tuple[list[int], int, np.ndarray]:
    """Return a match mask per character of ``text``, the valid-bit mask and candidate byte offsets.

    Each candidate is followed by at least two padding bits to absorb carries.
    """
    lengths = np.array([len(candidate) for candidate in candidates])
    offsets = lengths_to_offsets((lengths + 9) // 8)
    codes = np.full(8 * offsets[-1], -1, np.int32)
    codes[ranges(8 * offsets[:-1], lengths)] = _to_code_points(candidates)

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    match_masks = {
        character: to_bitmask(codes == ord(character)) for character in set(text)
    }
    return list(map(match_masks.get, text)), to_bitmask(codes >= 0), offsets


def _count_set_bits(bits: int, offsets: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(
        np.frombuffer(bits.to_bytes(offsets[-1], "little"), np.uint8)
    )
    return np.add.reduceat(popcounts, offsets[:-1], dtype=np.int64)


def _lower_bound(a: str, b: str, max_length: int) -> int:
    """Compute the ``ends_within_edits`` bound for one pair, using affixes up to ``max_length``."""
    length = int(min(max_length, len(a) // 2, len(b) // 2))
    edits = 0
    full_mask = (1 << length) - 1
    for affix_a, affix_b in (a[:length], b[:length]), (
        a[len(a) - length :],
        b[len(b) - length :],
    ):
        match_masks = dict.fromkeys(affix_a + affix_b, 0)
        unmatched = full_mask
        for position, character in enumerate(affix_a):
            match_masks[character] |= 1 << position
        for match_mask in map(match_masks.get, affix_b):
            matched = unmatched & match_mask
            unmatched = unmatched + matched | unmatched ^ matched
        edits += (unmatched & full_mask).bit_count()
    return edits


def _upper_bound(a: str, b: str, limit: int) -> int:
    """Compute an upper bound on the distance by recursively splitting at a common substring.

    Stops refining the bound once it is at most ``limit``.
    """
    if a == b:
        return 0
    len_a, len_b = len(a), len(b)
    if len_a <= limit >= len_b:
        return max(len_a, len_b)
    if len_a > 3 * ANCHOR_LENGTH < len_b:
        radius = abs(len_a - len_b) + len_a // 8
        for split_a in (len_a // 2, len_a // 4, 3 * len_a // 4 - ANCHOR_LENGTH):
            split_b = _find_nearest_occurrence(
                a[split_a : split_a + ANCHOR_LENGTH],
                b,
                split_a * len_b // len_a,
                radius,
            )
            if split_b >= 0:
                suffix_a, suffix_b = a[split_a:], b[split_b:]
                if suffix_a == suffix_b:
                    return _upper_bound(a[:split_a], b[:split_b], limit)
                edits = _upper_bound(a[:split_a], b[:split_b], 0)
                return edits + _upper_bound(suffix_a, suffix_b, limit - edits)
    return max(map(len, _strip_common_affixes(a, b)))


def _find_nearest_occurrence(anchor: str, text: str, position: int, radius: int) -> int:
    """Return the index of ``anchor`` nearest to ``position``, or -1 if none is within ``radius``.

    Repetitive text can contain the anchor many times, and a distant split would add edits.
    """
    next_match = text.find(anchor, position, position + radius + len(anchor))
    start = position - (radius if next_match < 0 else next_match - position)
    prev_match = text.rfind(anchor, max(start, 0), position + len(anchor))
    return next_match if prev_match < 0 else prev_match


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, and return both remainders reversed."""
    prefix_length = len(commonprefix([a, b]))
    a = a[prefix_length:][::-1]
    b = b[prefix_length:][::-1]
    suffix_length = len(commonprefix([a, b]))
    return a[suffix_length:], b[suffix_length:]
