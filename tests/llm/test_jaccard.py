from __future__ import annotations

import random
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shardalign.llm import jaccard, regions
from shardalign.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from shardalign.llm.regions import Region, RegionJoin, intersection_sizes
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    generate_words,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate many borderline near-duplicates, a chain of edits, texts with a shared prefix and short texts."""
    rng = random.Random(seed)
    base = generate_words(rng, 120)
    chain = [generate_words(rng, 100)]
    prefix = generate_words(rng, 90)
    for _ in range(50):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([1, 1, 2, 3])))
    variants = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(150)]
    templated = [prefix + generate_words(rng, rng.randrange(3, 30)) for _ in range(60)]
    short = [generate_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(40)]
    return [" ".join(words) for words in (*variants, *chain, *templated, *short)] + [
        " ".join(base).upper(),
        "É",
        "é",
    ]


def make_region(shingle_sets: list[frozenset]) -> Region:
    ids = np.arange(len(shingle_sets))
    hashes = pa.array([sorted(map(hash, shingles)) for shingles in shingle_sets])
    return Region(
        ids,
        ids,
        np.ones(len(shingle_sets), bool),
        2 * hashes.value_lengths().to_numpy(),
        hashes,
    )


def collect_edges(region_join: RegionJoin, region: Region) -> set[tuple[int, int]]:
    batches = (pa.record_batch(batch).to_pydict() for batch in region_join.join(region))
    return {
        tuple(sorted(edge))
        for batch in batches
        for edge in zip(*batch.values())
        if edge[0] != edge[1]
    }


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("seed", range(4))
def test_region_join_matches_brute_force(seed: int, percent: int) -> None:
    sets = [brute_force.shingles(text, 5) for text in generate_overlapping_texts(seed)]
    nodes = range(len(sets))
    expected = {
        (a, b)
        for a, b in combinations(nodes, 2)
        if brute_force.meets_jaccard_threshold(sets[a], sets[b], percent)
    }
    assert (
        collect_edges(RegionJoin(percent, every_link=True), make_region(sets))
        == expected
    )
    spanning_forest = collect_edges(
        RegionJoin(percent, every_link=False), make_region(sets)
    )
    assert brute_force.connected_components(
        nodes, spanning_forest
    ) == brute_force.connected_components(nodes, expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    monkeypatch: pytest.MonkeyPatch,
) -> None:
    rng, comparison_counts = random.Random(0), []
    base = generate_words(rng, 200)
    sets = [
        brute_force.shingles(" ".join(apply_random_edits(rng, base, 2)), 5)
        for _ in range(1500)
    ]

    def intersection_sizes_spy(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        comparison_counts.append(len(left) * len(right))
        return intersection_sizes(left, right)

    monkeypatch.setattr(regions, "intersection_sizes", intersection_sizes_spy)
    edges = collect_edges(RegionJoin(80, every_link=False), make_region(sets))
    assert set(brute_force.connected_components(range(len(sets)), edges).values()) == {
        0
    }
    assert sum(comparison_counts) < 20 * len(sets)


def test_intersections_count_common_and_rare_values() -> None:
    rng = random.Random(1)
    sets = [
        {rng.randrange(rng.choice([20, 3000])) for _ in range(40)} for _ in range(150)
    ]
    lists = pa.array(map(sorted, sets))
    assert intersection_sizes(lists[30:], lists).tolist() == [
        [len(a & b) for b in sets] for a in sets[30:]
    ]


def test_clusters_edge_case_rows_in_oversized_regions(
    spark: SparkSession, tiny_limits: None
) -> None:
    rows = with_edge_case_rows(generate_overlapping_texts(7))
    assert_rows_equal(
        cluster_near_duplicates(make_dataframe(spark, rows)),
        brute_force.similarity_classes(rows),
    )


def test_star_shaped_cluster_does_not_require_tiling(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    rng, tiled_row_counts = random.Random(0), []
    base = generate_words(rng, 100)

    def make_variant(doc_id: int, n_edits: int) -> str:
        edit_positions = rng.sample(range(4, 96, 5), n_edits)
        return " ".join(
            f"new{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(base)
        )

    def tiles_spy(
        members: DataFrame, original_tiles: Callable = jaccard._tiles
    ) -> DataFrame:
        tiled_row_counts.append(members.count())
        return original_tiles(members)

    monkeypatch.setattr(jaccard, "REGION_WEIGHT", 100_000)
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    rows = [(n, make_variant(n, 2 + n % 2 if n else 0)) for n in range(600)]
    assert_rows_equal(
        cluster_near_duplicates(make_dataframe(spark, rows)),
        [(n, 96, n * (n % 2)) for n in range(600)],
    )
    assert sum(tiled_row_counts) == 0


def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark: SparkSession, tiny_limits: None
) -> None:
    rows = list(enumerate(generate_overlapping_texts(8)[::2]))
    min_ids = {brute_force.shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    edges = [
        sorted([min_ids[a], min_ids[b]])
        for a, b in combinations(min_ids, 2)
        if brute_force.meets_jaccard_threshold(a, b, 85)
    ]
    result = find_similar_pairs(
        make_dataframe(spark, rows), shingle_words=3, percent=85
    )
    assert_rows_equal(result.links, edges)
    members = [
        (doc_id, min_ids[brute_force.shingles(text, 3)]) for doc_id, text in rows
    ]
    assert_rows_equal(result.members.select("doc_id", "representative"), members)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(
    spark: SparkSession,
) -> None:
    four_shingles = "a b c d e f g h"
    five_shingles = "a b c d e f g h i"
    seven_shingles = "a b c d e f g h i j k"
    rows = [
        (5, four_shingles),
        (3, five_shingles),
        (3, five_shingles),
        (4, seven_shingles),
        (None, five_shingles),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    documents = make_dataframe(spark, rows)
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert_rows_equal(
        result.select("doc_id", "text"),
        [
            (3, five_shingles),
            (4, seven_shingles),
            (None, five_shingles),
            (8, None),
            (9, ""),
        ],
    )


def test_empty_input_returns_no_clusters(spark: SparkSession) -> None:
    assert cluster_near_duplicates(make_dataframe(spark, [])).collect() == []
