from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shardalign.llm import queries
from shardalign.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dataframe,
    has_no_python_udfs,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string, source string"


def collect_budgets(
    spark: SparkSession, token_counts: dict[tuple, int], config: MixtureConfig
) -> dict[tuple, int]:
    leaves = spark.createDataFrame(
        [(list(path), n) for path, n in token_counts.items()],
        "path array<string>, n_tokens long",
    )
    return {
        tuple(row.path): row.budget
        for row in plan_budgets(leaves.coalesce(1).cache(), config).collect()
    }


def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark: SparkSession,
) -> None:
    config = MixtureConfig(
        {
            "domain": {"web": 2, "spam": 0},
            "lang": {},
            "source": {"b": 3, ("books", "en", "b"): 1},
        },
        total_tokens=1020,
        max_epochs=2,
    )
    # Leaf path -> (token count, expected budget). "code" is capped at 120, so the remaining 900 are split 2:1.
    leaves = {
        ("code", "en", "a"): (60, 120),
        ("web", "en", "a"): (1000, 70),
        ("web", "en", "b"): (1000, 210),
        ("web", "en", "c"): (10, 20),
        ("web", None, "a"): (1000, 300),
        ("books", "de", "a"): (25, 50),
        ("books", "en", "a"): (1000, 84),
        ("books", "en", "b"): (1000, 83),
        ("books", "en", "c"): (1000, 83),
        ("books", "fr", "a"): (0, 0),
        ("spam", "en", "a"): (1000, 0),
    }
    token_counts = {path: n for path, (n, _) in leaves.items()}
    assert collect_budgets(spark, token_counts, config) == {
        path: budget for path, (_, budget) in leaves.items()
    }
    max_budgets = {
        path: 2 * n * (path[0] != "spam") for path, n in token_counts.items()
    }
    assert (
        collect_budgets(spark, token_counts, replace(config, total_tokens=10**15))
        == max_budgets
    )


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(
    spark: SparkSession, tiny_limits: None
) -> None:
    rng = random.Random(0)
    documents = with_edge_case_rows(["word " * rng.randrange(40) for _ in range(400)])
    languages = ["en", "en", "de", None]
    sources = ["hot"] * 5 + ["a", "b", None]
    rows = [(*row, rng.choice(languages), rng.choice(sources)) for row in documents]
    rows += rows[:20]
    config = MixtureConfig(
        {"lang": {"en": 2}, "source": {"a": 2}}, max_epochs=3, seed=5
    )
    df = make_dataframe(spark, rows, SCHEMA)

    draws = df.withColumn("epoch", F.explode(F.lit([0, 1, 2]))).withColumn(
        "draw", config.draw("epoch")
    )
    token_counts, rows_by_leaf, expected = Counter(), defaultdict(list), []
    for row in draws.orderBy("epoch", "draw").collect():
        token_counts[row.lang, row.source] += len(brute_force.words(row.text)) * (
            row.epoch == 0
        )
        rows_by_leaf[row.lang, row.source].append(row)
    for leaf, remaining in collect_budgets(spark, token_counts, config).items():
        for _, tied_rows in groupby(
            rows_by_leaf[leaf], lambda row: (row.epoch, row.draw)
        ):
            sampled = [
                (row.doc_id, *leaf, row.epoch, len(brute_force.words(row.text)))
                for row in tied_rows
                if remaining > 0
            ]
            expected += sampled
            remaining -= sum(row[-1] for row in sampled)

    assert {row[3] for row in expected} == {0, 1, 2}
    assert_rows_equal(
        mix_sources(df, config).select("doc_id", "lang", "source", "epoch", "n_tokens"),
        expected,
    )


def test_empty_input_returns_no_rows(spark: SparkSession) -> None:
    assert (
        mix_sources(
            make_dataframe(spark, [], SCHEMA), MixtureConfig({"source": {}})
        ).collect()
        == []
    )


def test_rejects_negative_weights() -> None:
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"source": {"a": -1}})


def test_sample_mixture_matches_configured_weights(
    spark: SparkSession, sample_tables: str
) -> None:
    result = queries.source_mixture(spark, sample_tables)
    assert has_no_python_udfs(result)
    token_counts = dict(result.groupBy("domain").sum("n_tokens").collect())
    n_corpus_tokens = sum(
        len(brute_force.words(text)) for _, text in load_sample_documents(sample_tables)
    )
    assert n_corpus_tokens <= sum(token_counts.values()) < 1.15 * n_corpus_tokens
    proportions = {
        domain: n / sum(token_counts.values()) for domain, n in token_counts.items()
    }
    assert proportions == pytest.approx(queries.MIXTURE.weights["domain"], abs=0.02)
