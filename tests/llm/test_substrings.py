from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from shardalign.llm.batches import TokenizedTexts
from shardalign.llm.fm_index import FmIndex, build_suffix_array
from shardalign.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    generate_words,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal

TEXTS = st.lists(st.text("aabbc", max_size=40), min_size=1, max_size=8)


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffixes_are_sorted(symbols: list[int]) -> None:
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    TEXTS,
    st.lists(st.text("aabbcd", max_size=30), min_size=1, max_size=6),
    st.integers(1, 7),
    st.randoms(),
)
def test_matching_statistics(
    documents: list[str], texts: list[str], max_length: int, rng: random.Random
) -> None:
    n_visible = [rng.randint(0, len(documents)) for _ in texts]
    expected = [
        sum(
            any(text[i:end] in d for d in documents[:n])
            for end in range(i + 1, min(i + max_length, len(text)) + 1)
        )
        for text, n in zip(texts, n_visible)
        for i in range(len(text))
    ]
    corpus, queries = (
        TokenizedTexts.of(pa.array(map(" ".join, batch)))
        for batch in (documents, texts)
    )
    assert (
        FmIndex(corpus)
        .matching_statistics(queries, np.array(n_visible), max_length)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("width", [13, 4, 1])
def test_keeps_repeated_passages_only_in_first_document(
    spark: SparkSession, tiny_limits: None, width: int
) -> None:
    rng = random.Random(width)
    passage = generate_words(rng, 60)
    long_text = generate_words(rng, 6000)
    excerpts = [passage[: rng.choice([12, 13, 14, 60])] for _ in range(150)]
    excerpt_docs = [
        generate_words(rng, 20) + excerpt + generate_words(rng, rng.randrange(9))
        for excerpt in excerpts
    ]
    edge_cases = [
        passage[:7],
        passage[7:20],
        generate_words(rng, 30) * 2,
        ["same"] * 13,
        ["Same"] * 13,
    ]
    binary_vocab_docs = [generate_words(rng, 60, vocabulary=2) for _ in range(60)]
    rows = with_edge_case_rows(
        [
            " ".join(w)
            for w in (
                *excerpt_docs,
                *edge_cases,
                *binary_vocab_docs,
                long_text,
                apply_random_edits(rng, long_text, 200),
            )
        ]
    )

    actual = [
        (
            *row[:2],
            [pos for start, end in row.removed for pos in range(start, end)],
            row.text,
            row.n_removed,
        )
        for row in remove_repeated_passages(
            make_dataframe(spark, rows), width
        ).collect()
    ]
    assert_rows_equal(
        actual,
        [(*row, len(row[2])) for row in brute_force.without_repeats(rows, width)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark: SparkSession, rows: list[tuple]) -> None:
    assert_rows_equal(
        remove_repeated_passages(make_dataframe(spark, rows)),
        [(doc_id, 0, 0, [], "") for doc_id, _ in rows],
    )
