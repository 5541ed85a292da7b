"""A compressed FM-index over the words of one shard, with vectorised search for batches of texts.

The index stores neither the text nor its suffix array, only two wavelet trees: a Huffman-shaped one over the
Burrows-Wheeler transform, and one over the document that each suffix starts in (Ferragina and Manzini, 2000).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from shardalign.llm.batches import TokenizedTexts, find_run_starts
from shardalign.llm.wavelets import BalancedWaveletTree, HuffmanWaveletTree

# Reserved symbols for the end-of-text sentinel and the document separator. Word ids start after them.
_END, _SEPARATOR, _FIRST_WORD = 0, 1, 2


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. The last symbol of ``text`` must be unique."""
    order = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int32)
    depth = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks.take(
            suffixes + depth, mode="clip"
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        starts = find_run_starts(keys[key_order])
        sizes = np.diff(starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth = 2 * depth
    return order


class FmIndex:
    """An FM-index over one or more ``documents``, numbered from 0 in input order."""

    def __init__(self, documents: TokenizedTexts) -> None:
        text = np.insert(
            documents.symbols + _FIRST_WORD, documents.offsets[1:], _SEPARATOR
        )
        text[-1] = _END
        doc_indices = np.repeat(
            np.arange(len(documents.lengths), dtype=np.int32), documents.lengths + 1
        )
        suffixes = build_suffix_array(text)
        self._vocabulary = documents.vocabulary
        self._n_documents = len(documents.lengths)
        self._all_suffixes = np.array([[0], [len(text)]])
        self._preceding = HuffmanWaveletTree(
            text[suffixes - 1], _FIRST_WORD + len(self._vocabulary)
        )
        self._owners = BalancedWaveletTree(doc_indices[suffixes])

    def matching_statistics(
        self, queries: TokenizedTexts, n_visible: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest single-document match length starting at each word of ``queries``, up to ``max_length``.

        Query ``i`` is matched against only the first ``n_visible[i]`` documents, using backward search.
        When a match cannot be extended to the left, the search restarts from an earlier end position.
        """
        symbols = (
            pc.index_in(queries.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[queries.symbols]
        )
        match_lengths = np.zeros(len(symbols), np.int32)
        starts, ends = queries.offsets[:-1], queries.offsets[1:]
        # Invariant: each query has matched [cursor, end), and its match lengths are final from ``resolved_from`` onwards.
        cursors, resolved_from, bounds = (
            ends,
            ends,
            np.repeat(self._all_suffixes, len(ends), axis=1),
        )
        while len(active_queries := np.flatnonzero(resolved_from > starts)):
            starts, ends, cursors, resolved_from, n_visible, bounds = (
                state.take(active_queries, axis=-1)
                for state in (starts, ends, cursors, resolved_from, n_visible, bounds)
            )
            cursors -= 1
            in_vocabulary = symbols[cursors] >= 0
            bounds = self._preceding.sorted_places(
                bounds, symbols[cursors] + _FIRST_WORD
            )
            matches = in_vocabulary & (bounds[0] < bounds[1])
            is_new = matches & (cursors < resolved_from)
            if len(
                unverified := np.flatnonzero(is_new & (n_visible < self._n_documents))
            ):
                matches[unverified] = self._owners.any_below(
                    bounds.take(unverified, axis=1), n_visible[unverified]
                )
            is_new &= matches
            match_lengths[cursors[is_new]] = np.minimum(ends - cursors, max_length)[
                is_new
            ]

            restart_ends = np.where(
                in_vocabulary,
                np.minimum(ends - 1, resolved_from - 1 + max_length),
                cursors,
            )
            ends = np.where(matches, ends, restart_ends)
            cursors = np.where(matches, cursors, ends)
            bounds = np.where(matches, bounds, self._all_suffixes)
            resolved_from = np.minimum(resolved_from, cursors)
        return match_lengths
