from __future__ import annotations

import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shardalign.llm.wavelets import (
    BalancedWaveletTree,
    HuffmanWaveletTree,
    huffman_code_lengths,
)

VALUES = st.lists(
    st.sampled_from([0, 0, 0, 0, 1, 1, 3, 4, 7, 8]), min_size=1, max_size=200
).map(np.array)


def make_query_bounds(n_values: int, n_queries: int = 60) -> np.ndarray:
    bounds = np.sort(
        np.random.default_rng(n_values).integers(0, n_values + 1, (2, n_queries)),
        axis=0,
    )
    bounds[:, 0] = 0, n_values
    return bounds


def assert_sorted_positions(
    tree: HuffmanWaveletTree, values: np.ndarray, targets: np.ndarray
) -> None:
    bounds = make_query_bounds(len(values), len(targets))
    expected = [
        [
            (values < v).sum() + (values[:end] == v).sum()
            for end, v in zip(ends, targets)
        ]
        for ends in bounds
    ]
    assert tree.sorted_places(bounds, targets).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=2, max_size=50))
def test_huffman_codes_are_complete_and_optimal(counts: list[int]) -> None:
    heap, optimal_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        optimal_bits += merged
        heapq.heappush(heap, merged)
    lengths = huffman_code_lengths(np.array(counts)).astype(int)
    assert lengths @ counts == optimal_bits
    assert (0.5**lengths).sum() == 1


@settings(deadline=None)
@given(VALUES)
def test_sorted_positions_of_present_and_absent_values(values: np.ndarray) -> None:
    assert_sorted_positions(HuffmanWaveletTree(values, 10), values, np.arange(60) % 10)


@settings(deadline=None)
@given(VALUES)
def test_range_query_detects_values_below_limit(values: np.ndarray) -> None:
    bounds = make_query_bounds(len(values))
    limits = np.arange(60) % (values.max() + 2)
    expected = [
        (values[start:end] < limit).any() for start, end, limit in zip(*bounds, limits)
    ]
    assert BalancedWaveletTree(values).any_below(bounds, limits).tolist() == expected


def test_long_skewed_sequence_compresses_close_to_entropy() -> None:
    values = np.random.default_rng(0).zipf(1.4, 3 << 16) % (1 << 15)
    probabilities = np.unique(values, return_counts=True)[1] / len(values)
    tree = HuffmanWaveletTree(values, 1 << 15)
    assert (
        8 * tree.n_level_bytes / len(values)
        < 1.3 * -(probabilities @ np.log2(probabilities))
        < 8
    )
    assert_sorted_positions(tree, values, values[:60])


def test_rank_counts_are_correct_across_full_pages() -> None:
    values = np.repeat([0, 1], 1 << 17)
    assert_sorted_positions(HuffmanWaveletTree(values, 2), values, np.arange(60) % 2)
