from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

import corpus_pipeline
from shardalign.llm import queries
from shardalign.llm.sentence_pieces import SPACE_MARKER, decode_pieces
from shardalign.runtime.workspace import save_table
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    generate_words,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(
    spark: SparkSession, folder: Path, documents: list[tuple], labels: list[tuple]
) -> None:
    make_dataframe(spark, documents, SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    make_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(folder / "labels.parquet")
    )


def test_each_stage_transforms_edge_case_rows(
    spark: SparkSession, tmp_path: Path
) -> None:
    # The email address and corrupted texts are synthetic test data.
    rng = random.Random(0)
    originals = [
        generate_words(rng, 150) + ["ann@example.org"] * (i % 3 == 0) for i in range(90)
    ]
    duplicates = [
        apply_random_edits(rng, words, i % 2)
        for i, words in enumerate(originals[10:30])
    ]
    corrupted = [
        [word.upper() + "###" for word in generate_words(rng, 80)] for _ in range(30)
    ]
    documents = with_edge_case_rows(
        [" ".join(words) for words in (*originals, *duplicates, *corrupted)]
    )
    rows = [
        (*row, rng.choice(["en", None]), rng.choice(["src0", "src1", None]), None)
        for row in documents
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int("#" not in text)) for doc_id, text in documents[:140:2]],
    )

    docs = queries.table(spark, str(tmp_path), "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_dataframe(spark, [], SCHEMA).dtypes
        docs = save_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed = (
        [row[:2] for row in output] for output in outputs[:4]
    )

    assert set(documents[:110]) <= set(filtered) and not set(documents[110:143]) & set(
        filtered
    )
    cluster_ids = {
        component for _, _, component in brute_force.similarity_classes(filtered)
    } - {None}
    assert sorted(doc_id for doc_id, _ in deduplicated if doc_id is not None) == sorted(
        cluster_ids
    )
    assert set(masked) != set(deduplicated)
    assert_rows_equal(
        masked,
        [
            (doc_id, text.replace("ann@example.org", "[EMAIL]"))
            for doc_id, text in deduplicated
        ],
    )
    assert all(row.n_chars == len(row.text) for row in outputs[2])
    assert set(mixed) < set(masked) and len(set(mixed)) == len(mixed)
    decoded = decode_pieces(docs, queries.SENTENCEPIECE_MODEL).select(
        "doc_id", "decoded"
    )
    assert_rows_equal(
        decoded, [(doc_id, text.replace(SPACE_MARKER, " ")) for doc_id, text in mixed]
    )
    assert_rows_equal(
        docs.select("doc_id", "is_lossless"),
        [(doc_id, SPACE_MARKER not in text) for doc_id, text in mixed],
    )


def test_empty_input_returns_no_rows_with_expected_columns(
    spark: SparkSession, tmp_path: Path
) -> None:
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns
        == ["doc_id", "lang", "source", "token_ids", "n_tokens", "is_lossless"]
        and result.isEmpty()
    )
