from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from shardalign.llm import queries
from shardalign.llm.quality_rules import (
    QualitySignal,
    apply_quality_rules,
    estimate_quartiles,
    build_quantile_sketches,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dataframe,
    has_no_python_udfs,
    generate_words,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string, source string"
METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(
    spark: SparkSession, tiny_limits: None
) -> None:
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "#|", "é\r\n", "\t"]
    boundary_text = " ".join(["a b c d e"] * 2 + generate_words(rng, 40))
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ] + [boundary_text, "a a a a a a"]
    documents = with_edge_case_rows(texts)
    rows = [
        (*row, rng.choice(["en", None]), rng.choice([None, *map(str, range(30))]))
        for row in documents
    ]
    result = (
        apply_quality_rules(make_dataframe(spark, rows, SCHEMA))
        .select(*METRIC_COLUMNS, "kept")
        .collect()
    )
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in documents
    ]
    assert_rows_equal([row[:-1] for row in result], expected)
    assert {row.kept for row in result if row.base_failed} == {False}


def test_uses_per_group_thresholds_with_fallback_for_small_groups(
    spark: SparkSession,
) -> None:
    rng = random.Random(1)

    def make_text(suffix: str) -> str:
        return " ".join(word + suffix for word in generate_words(rng, 50))

    rows = [(i, make_text("a"), "en", "news") for i in range(100)] + [
        (i, make_text("|"), "sh", "code") for i in range(100, 160)
    ]
    groups = [("en", "news"), ("en", "rare"), ("sh", "code"), ("sh", "rare")]
    rows += [(i, make_text("|"), *group) for i, group in enumerate(groups, 200)]
    result = apply_quality_rules(make_dataframe(spark, rows, SCHEMA))
    assert_rows_equal(
        result.filter("NOT kept").select("doc_id", "broken_rules"),
        [(200, ["symbols"]), (201, ["symbols"])],
    )


def test_quantile_sketches_are_mergeable_and_accurate(spark: SparkSession) -> None:
    values = spark.range(4000).selectExpr(
        "id", "array('g') AS group", "exp(id / 500) AS x"
    )
    signals = [QualitySignal("x", "x", 0)]
    sketches = build_quantile_sketches(values.filter("id % 3 = 0"), signals).union(
        build_quantile_sketches(values.filter("id % 3 > 0"), signals)
    )
    merged = estimate_quartiles(sketches).first()
    assert (
        merged == estimate_quartiles(build_quantile_sketches(values, signals)).first()
    )
    assert (merged.n, merged.q1, merged.q3) == pytest.approx(
        (4000, np.exp(2), np.exp(6)), rel=0.012
    )


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert apply_quality_rules(make_dataframe(spark, [], SCHEMA)).collect() == []


def test_metrics_and_accuracy_on_sample_documents(
    spark: SparkSession, sample_tables: str
) -> None:
    result = queries.quality_verdicts(spark, sample_tables)
    assert has_no_python_udfs(result)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    expected = [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in load_sample_documents(sample_tables)
    ]
    assert_rows_equal(
        [row[: len(METRIC_COLUMNS)] for row in rows_by_id.values()], expected
    )
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    labelled = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [row.kept == quality for row, quality in labelled if not row.base_failed]
        )
        > 0.98
    )
