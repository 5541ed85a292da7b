from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shardalign.llm import queries
from shardalign.llm.quality_ranker import classify_quality, fit_ranker, rate_documents
from shardalign.llm.text_features import N_FEATURES, extract_text_features
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_words,
    with_edge_case_rows,
)


def generate_corrupted_text(rng: random.Random, fraction: float) -> str:
    """Generate synthetic text with the given ``fraction`` of words deliberately corrupted."""
    return " ".join(
        word.upper() + "!!" if i < 100 * fraction else word
        for i, word in enumerate(generate_words(rng, 100))
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id bigint, quality int")


def test_features_are_finite_and_independent_of_batching() -> None:
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    features = extract_text_features(texts)
    assert features.shape == (len(texts), N_FEATURES) and np.isfinite(features).all()
    assert np.array_equal(
        features,
        np.vstack([extract_text_features(texts[i : i + 1]) for i in range(len(texts))]),
    )


def test_learns_ranking_from_pairwise_preferences(spark: SparkSession) -> None:
    rng = random.Random(0)
    documents = make_dataframe(
        spark, [(i, generate_corrupted_text(rng, i / 60)) for i in range(60)]
    )
    pairs = [sorted(rng.sample(range(60), 2)) for _ in range(300)] + [
        (1, 999),
        (None, 2),
    ]
    weights = fit_ranker(
        documents,
        spark.createDataFrame(pairs, "winner bigint, loser bigint"),
        max_pairs=250,
    )
    held_out = make_dataframe(
        spark, [(i, generate_corrupted_text(rng, i / 5)) for i in range(6)]
    )
    assert [
        row.doc_id
        for row in rate_documents(held_out, weights).orderBy("rating").collect()
    ] == [5, 4, 3, 2, 1, 0]


def test_handles_edge_case_rows_and_labels(
    spark: SparkSession, tiny_limits: None
) -> None:
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [generate_corrupted_text(rng, i % 4 == 0) for i in range(120)]
    )
    labels = [(doc_id, int("!!" not in text)) for doc_id, text in rows[4:70]]
    labels += [
        labels[0],
        (labels[1][0], 1 - labels[1][1]),
        (None, 1),
        (rows[80][0], None),
        (10**9, 0),
    ]
    scored = classify_quality(
        make_dataframe(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    by_id = {row.doc_id: row for row in scored}
    assert all(
        by_id[doc_id].predicted == ("!!" not in text) for doc_id, text in rows[70:120]
    )
    assert all(
        by_id[doc_id].score == 0
        for doc_id, text in rows[:-2]
        if not brute_force.words(text)
    )


def test_rejects_requested_bottom_quantile(spark: SparkSession) -> None:
    rng = random.Random(2)
    documents = make_dataframe(
        spark, [(i, generate_corrupted_text(rng, i / 100)) for i in range(100)]
    )
    labels = make_labels_df(spark, [(i, int(i < 50)) for i in range(0, 100, 2)])
    rejected = (
        classify_quality(documents, labels, reject_share=0.2)
        .filter("predicted = 0")
        .collect()
    )
    assert 19 <= len(rejected) <= 20 and min(row.doc_id for row in rejected) > 70


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, "other words")]])
def test_keeps_all_documents_when_no_labels_are_negative(
    spark: SparkSession, rows: list[tuple]
) -> None:
    scored = classify_quality(
        make_dataframe(spark, rows),
        make_labels_df(spark, [(doc_id, 1) for doc_id, _ in rows]),
    )
    assert [row.predicted for row in scored.collect()] == [1] * len(rows)


def test_accuracy_on_held_out_sample_documents(
    spark: SparkSession, sample_tables: str
) -> None:
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_tables).collect()
    }
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    labelled = [(scored[label["doc_id"]], label["quality"]) for label in labels]
    held_out = [(row.predicted, quality) for row, quality in labelled if row.held_out]
    assert (
        len(held_out)
        == len(labels) - queries.load_training_labels(spark, sample_tables).count()
        > 50
    )
    assert np.mean([predicted == quality for predicted, quality in held_out]) > 0.97
