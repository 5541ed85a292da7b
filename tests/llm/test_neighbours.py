from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from shardalign.llm import queries
from shardalign.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tests.llm.corpora import make_dataframe

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(
    vectors: dict[int, list], query_ids: Sequence[int], k: int, skip_self: bool = True
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            (i, v)
            for i, v in vectors.items()
            if len(v) == len(query) and not (skip_self and i == query_id)
        ]
        ranked = sorted(
            (-reduce(operator.add, map(operator.mul, query, v)), i)
            for i, v in candidates
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def test_quantisation_error_bound_holds_and_is_tight() -> None:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 64)) * 10.0 ** rng.integers(-30, 30, size=(200, 1))
    quantised = QuantisedVectors.of(vectors)
    estimates = (
        quantised.codes.astype(int)
        @ quantised.codes.T.astype(int)
        * np.outer(quantised.scales, quantised.scales)
    )
    bounds = np.outer(quantised.norms + quantised.errors, quantised.errors) + np.outer(
        quantised.errors, quantised.norms
    )
    assert (np.abs(estimates - vectors @ vectors.T) <= bounds).all()
    assert (bounds < 0.03 * np.outer(quantised.norms, quantised.norms)).all()


def test_tiled_search_matches_brute_force_on_edge_case_vectors(
    spark: SparkSession, tiny_limits: None
) -> None:
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(150, 8)) * 10.0 ** rng.integers(-2, 2, size=(150, 1))
    clustered = 30 * rng.normal(size=8) + rng.normal(size=(80, 8)) * rng.choice(
        [0, 1e-4], size=(80, 1)
    )
    vectors = dict(
        enumerate(np.vstack([scattered, clustered]).astype(np.float32).tolist(), -30)
    )
    vectors |= {300: [1.0, 2.0], 301: [-1.0, -2.0], 303: [5.0]}
    invalid = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7 + [None],
        [1.0] * 7 + [math.nan],
        [1.0] * 7 + [-math.inf],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid * 3, 400),
        (None, [99.0] * 8),
        (0, vectors[0]),
        (300, [0.5, 9.0]),
    ]
    df = make_dataframe(spark, rows, SCHEMA)
    result = find_nearest_neighbours(
        df.filter("vec_id % 3 = 0 OR vec_id > 399"), df, k=7
    )
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        vectors, [i for i in vectors if i % 3 == 0], 7
    )


def test_includes_self_match_when_skip_self_is_false(spark: SparkSession) -> None:
    vectors = {1: [1.0, 0.0], 2: [0.0, 1.0]}
    df = make_dataframe(spark, list(vectors.items()), SCHEMA)
    result = find_nearest_neighbours(df, df, skip_self=False)
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        vectors, [1, 2], 20, skip_self=False
    )


def test_empty_corpus_returns_no_neighbours(spark: SparkSession) -> None:
    assert (
        find_nearest_neighbours(
            make_dataframe(spark, [(1, [1.0])], SCHEMA),
            make_dataframe(spark, [], SCHEMA),
        ).collect()
        == []
    )


def test_full_recall_on_sample_vectors(spark: SparkSession, sample_tables: str) -> None:
    columns = pq.read_table(f"{sample_tables}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    result = queries.embedding_neighbours(spark, sample_tables)
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        vectors, [i for i in vectors if i % 20 == 0], 20
    )
