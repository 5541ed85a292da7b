"""Wavelet trees with vectorized batch queries.

Each level stores its nodes contiguously in one bit vector, with all left children before all right children,
so no pointers are needed (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015). Each query is a column
of ``bounds``, whose two rows hold the start and the exclusive end of a range.
"""

from __future__ import annotations

import numpy as np

from shardalign.llm.batches import offsets_of, find_run_starts

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _RankBitVector:
    """Bit vector marking right-child values, with ranks precomputed per 2**16-bit page and per word within a page."""

    def __init__(self, goes_right: np.ndarray) -> None:
        padding = np.zeros(64 - len(goes_right) % 64, bool)
        self._words = np.packbits(
            np.append(goes_right, padding), bitorder="little"
        ).view("<u8")
        ranks = offsets_of(np.bitwise_count(self._words))
        self._before_page = ranks[:: 1 << 10].copy()
        self._before_word = (
            ranks - self._before_page[np.arange(len(ranks)) >> 10]
        ).astype(np.uint16)
        self._n_left = len(goes_right) - int(ranks[-1])
        self.nbytes = (
            self._words.nbytes + self._before_page.nbytes + self._before_word.nbytes
        )

    def children(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ``bounds`` to the left and right child ranges in the next level."""
        word_index = bounds >> 6
        n_right = self._before_page.take(bounds >> 16) + self._before_word.take(
            word_index
        )
        n_right += np.bitwise_count(
            self._words.take(word_index) & _LOW_BIT_MASKS.take(bounds & 63)
        )
        return bounds - n_right, self._n_left + n_right


class BalancedWaveletTree:
    """Wavelet tree that partitions non-negative ``values`` by their bits, preserving value order."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = {}
        for bit_index in reversed(range(int(values.max() + 1).bit_length())):
            goes_right = (values & (1 << bit_index)) != 0
            self._levels[1 << bit_index] = _RankBitVector(goes_right)
            values = _stable_partition(values, goes_right)

    def any_below(self, bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether each range contains a value below its limit. ``limits`` must be at most ``max(values) + 1``."""
        found = np.zeros(len(limits), bool)
        for bit_mask, level in self._levels.items():
            goes_right, (left, right) = (limits & bit_mask) != 0, level.children(bounds)
            found |= goes_right & (left[0] < left[1])
            bounds = np.where(goes_right, right, left)
        return found


class HuffmanWaveletTree:
    """Wavelet tree that partitions ``values`` by their Huffman codes.

    Values must be below ``n_symbols``, which must be at least 2. Each value appears in one level per bit of
    its code, so ``n_level_bytes`` and query time scale with the sequence's entropy, not its alphabet size.
    """

    def __init__(self, values: np.ndarray, n_symbols: int) -> None:
        counts = np.bincount(values, minlength=n_symbols)
        self._lengths = huffman_code_lengths(counts)
        self._codes = _assign_codes(self._lengths)
        self._leaf_shifts = offsets_of(counts).astype(np.int32)
        self._levels, codes = [], self._codes[values]
        for depth in range(self._lengths.max()):
            goes_right = (codes & (1 << depth)) != 0
            self._levels.append(_RankBitVector(goes_right))
            leaves = np.flatnonzero(self._lengths == depth + 1)
            n_remaining = len(codes) - counts[leaves].sum()
            self._leaf_shifts[leaves] -= n_remaining + offsets_of(counts[leaves])[:-1]
            codes = _stable_partition(codes, goes_right)[:n_remaining]
        self.n_level_bytes = sum(level.nbytes for level in self._levels)

    def sorted_places(self, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map the occurrences of each value within its ``bounds`` to their range in the sorted sequence."""
        lengths = self._lengths[values]
        order = np.argsort(lengths, kind="stable")
        bounds = bounds.take(order, axis=1)
        codes = self._codes[values[order]]
        for depth, n_done in enumerate(np.cumsum(np.bincount(lengths))[:-1]):
            left, right = self._levels[depth].children(bounds[:, n_done:])
            bounds[:, n_done:] = np.where(codes[n_done:] & (1 << depth), right, left)
        leaf_bounds = np.empty_like(bounds)
        leaf_bounds[:, order] = bounds
        return leaf_bounds + self._leaf_shifts[values]


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's Huffman code length.

    Each pass pairs up the nodes whose weight is at most the smallest possible merged weight.
    """
    weights, passes = counts, []
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        indices = np.arange(len(order))
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], side="right") // 2
        parents = np.maximum(indices // 2, indices - n_pairs)
        passes.append((order, parents, indices < 2 * n_pairs))
        weights = np.add.reduceat(weights, find_run_starts(parents))
    lengths = np.zeros(len(counts), np.uint8)
    for order, parents, is_paired in reversed(passes):
        lengths[order] = lengths[parents] + is_paired
    return lengths


def _assign_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign codes, least significant bit first, that put each level's leaves last so they can be truncated."""
    codes = np.zeros(len(lengths), np.min_scalar_type(2 ** int(lengths.max()) - 1))
    nodes = np.zeros(1, codes.dtype)
    for depth in range(lengths.max()):
        leaves = np.flatnonzero(lengths == depth + 1)
        nodes = np.concatenate([nodes, nodes | (1 << depth)])
        nodes, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes


def _stable_partition(values: np.ndarray, goes_right: np.ndarray) -> np.ndarray:
    return np.concatenate([values.compress(~goes_right), values.compress(goes_right)])
