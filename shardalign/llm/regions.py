"""Task-local steps of the metric-space similarity join, applied to a region of bounded size.

Jaccard distance obeys the triangle inequality. If x is nearest to pivot p and lies within e of y,
then y is at most 2e farther from p than from its own nearest pivot. Replicating that window of boundary
documents into each Voronoi cell therefore lets the cells be joined independently without losing edges
(Jacox and Samet, "Metric space similarity joins", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardalign.llm.batches import bounded_slices, offsets_of, concat_ranges, mix_bits
from shardalign.operators.graph import build_star_edges
from shardalign.runtime.tasks import Columns

N_PIVOTS = 8

# A cell is split again only if it contains at most this fraction of its parent's residents.
SPLIT_PROGRESS_RATIO = 0.75

# Shingles shared by at least 1 in this many pairs are counted by matrix multiplication; the rest pair by pair.
_DENSE_ODDS = 500
_MAX_WORKING_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class Region:
    """A partition of shingle sets, responsible only for pairs with at least one resident (``is_resident``).

    ``clan`` is a component label: members that share it are known to be connected. ``reach`` is the size of the
    largest set a member could match here. Fewer unique shingles give a higher reach and a better pivot.
    """

    doc_id: np.ndarray
    clan: np.ndarray
    is_resident: np.ndarray
    reach: np.ndarray
    shingles: pa.ListArray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Region:
        """Build a region from a record batch with one row per member."""
        scalar_columns = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "clan", "is_resident", "reach")
        )
        return cls(*scalar_columns, rows["shingles"])

    def take(self, members: np.ndarray) -> Region:
        """Select the members at the given indices."""
        return Region(*(column.take(members) for column in vars(self).values()))

    def settled(self) -> Region:
        """Mark exactly the members outside the largest component as residents, if that reduces the resident count."""
        component_ids, sizes = np.unique(self.clan, return_counts=True)
        outside_largest = self.clan != component_ids[sizes.argmax()]
        return (
            replace(self, is_resident=outside_largest)
            if outside_largest.sum() < self.is_resident.sum()
            else self
        )


@dataclass(frozen=True)
class RegionJoin:
    """Finds pairs with Jaccard similarity >= ``percent``: all if ``every_link``, else enough to keep connectivity."""

    percent: int
    every_link: bool

    def join(self, region: Region, n_before: float = np.inf) -> Iterator[Columns]:
        """Yield the similarity edges of ``region``, splitting recursively while the resident count shrinks enough."""
        region = region if self.every_link else region.settled()
        resident_indices = np.flatnonzero(region.is_resident)
        if len(resident_indices) == 0 or len(region.doc_id) == 1:
            return
        if not N_PIVOTS < len(resident_indices) <= SPLIT_PROGRESS_RATIO * n_before:
            yield self._compare(region.take(resident_indices), region)
            return
        centrality = (region.reach / region.shingles.value_lengths().to_numpy())[
            resident_indices
        ]
        ranked_indices = resident_indices[
            np.lexsort((mix_bits(region.doc_id[resident_indices]), -centrality))
        ]
        edges, cells = self.split(region, region.take(ranked_indices[:N_PIVOTS]))
        yield edges
        for _, cell in cells:
            yield from self.join(cell, len(resident_indices))

    def split(
        self, region: Region, pivots: Region
    ) -> tuple[Columns, Iterator[tuple[int, Region]]]:
        """Return edges from members to their pivots' components, and indexed cells including their boundary windows.

        Members stay resident only in their own cell. Residents replicate only to lower cells, so each pair joins once.
        """
        is_match, distances = self._measure(pivots, region)
        nearest_pivot = distances.argmin(axis=0)
        in_window = (
            distances <= distances.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
        )
        merged_indices = np.flatnonzero(
            is_match.any(axis=0)
            & (region.clan == region.doc_id)
            & (not self.every_link)
        )
        component_ids = region.clan.copy()
        component_ids[merged_indices] = self._clans(pivots)[
            nearest_pivot[merged_indices]
        ]

        def iter_cells() -> Iterator[tuple[int, Region]]:
            for cell_id, is_near in enumerate(in_window):
                members = np.flatnonzero(
                    is_near & ((cell_id <= nearest_pivot) | ~region.is_resident)
                )
                if len(members):
                    is_resident = region.is_resident & (nearest_pivot == cell_id)
                    yield cell_id, replace(
                        region, clan=component_ids, is_resident=is_resident
                    ).take(members)

        return {
            "node": region.doc_id[merged_indices],
            "neighbour": component_ids[merged_indices],
        }, iter_cells()

    def _clans(self, pivots: Region) -> np.ndarray:
        """Return, for each pivot, the lowest component label among the pivots transitively connected to it."""
        is_connected = np.linalg.matrix_power(
            self._measure(pivots, pivots)[0], len(pivots.clan)
        )
        return np.where(is_connected, pivots.clan, pivots.clan.max()).min(axis=1)

    def _compare(self, residents: Region, region: Region) -> Columns:
        left, right = np.nonzero(
            self._measure(residents, region)[0]
            & (residents.clan[:, None] != region.clan)
        )
        edges = {"node": residents.doc_id[left], "neighbour": region.doc_id[right]}
        return (
            edges
            if self.every_link or len(left) < len(region.doc_id)
            else build_star_edges(pa.record_batch(edges))
        )

    def _measure(self, left: Region, right: Region) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise match mask, computed in exact integer arithmetic, and the Jaccard distances."""
        intersection = intersection_sizes(left.shingles, right.shingles)
        union = (
            np.add.outer(
                *(side.shingles.value_lengths().to_numpy() for side in (left, right))
            )
            - intersection
        )
        return 100 * intersection >= self.percent * union, 1 - intersection / union


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and ``right``."""
    encoded = left.flatten().dictionary_encode()
    left_rows = _parent_indices(left)
    left_values = encoded.indices.to_numpy()
    right_values = (
        pc.index_in(right.flatten(), encoded.dictionary).fill_null(-1).to_numpy()
    )
    right_rows = _parent_indices(right)[right_values >= 0]
    right_values = right_values[right_values >= 0]
    left_counts = np.bincount(left_values)
    is_frequent = _DENSE_ODDS * left_counts * np.bincount(
        right_values, minlength=len(left_counts)
    ) >= len(left) * len(right)

    def build_indicator_matrix(
        rows: np.ndarray, n_rows: int, columns: np.ndarray, n_columns: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, n_columns), np.float32)
        in_bounds = (columns >= 0) & (columns < n_columns)
        matrix[rows[in_bounds], columns[in_bounds]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    value_to_column = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_frequent = int(is_frequent.sum())
    block_size = _MAX_WORKING_ELEMENTS // (len(left) + len(right)) + 1
    for block_start in range(0, n_frequent, block_size):
        width = min(block_size, n_frequent - block_start)
        left_matrix = build_indicator_matrix(
            left_rows, len(left), value_to_column[left_values] - block_start, width
        )
        right_matrix = build_indicator_matrix(
            right_rows, len(right), value_to_column[right_values] - block_start, width
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int32)

    is_rare = ~is_frequent[right_values]
    if is_rare.any():
        right_rows = right_rows[is_rare]
        right_values = right_values[is_rare]
        postings = left_rows[np.argsort(left_values)]
        offsets = offsets_of(left_counts)
        for chunk in bounded_slices(left_counts[right_values], _MAX_WORKING_ELEMENTS):
            counts = left_counts[right_values[chunk]]
            matched_rows = postings[concat_ranges(offsets[right_values[chunk]], counts)]
            np.add.at(
                sizes.reshape(-1),
                matched_rows * len(right) + np.repeat(right_rows[chunk], counts),
                1,
            )
    return sizes


def _parent_indices(sets: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
