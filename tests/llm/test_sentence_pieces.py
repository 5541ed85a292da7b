from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from shardalign.llm import queries, sentence_pieces, token_ids
from shardalign.llm.sentence_pieces import (
    SentencePieceEncoder,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    make_dataframe,
    physical_plan,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal


@pytest.fixture(scope="module")
def model() -> bytes:
    return token_ids.read_tokenizer_file(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def encoder(model: bytes) -> SentencePieceEncoder:
    return SentencePieceEncoder(model)


def test_merges_lowest_cost_pair_first_and_leftmost_on_tie() -> None:
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"cd": 1, "ab": 2, "bc": 3, "abcd": 4}) == ["abcd"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("  ▁\nthein.=é"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(
    encoder: SentencePieceEncoder, library: SentencePieceProcessor, texts: list[str]
) -> None:
    assert encoder.encode(texts, check_texts=False).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_token_ids(
    model: bytes, library: SentencePieceProcessor, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(token_ids, "CACHE_WORDS", 4)
    encoder = SentencePieceEncoder(model)
    for text in ("the cat sat on a mat", "a dog sat on the log", "the end"):
        assert encoder.encode([text], check_texts=False).to_pylist() == [
            library.encode(text)
        ]


def test_raises_on_mismatch_with_sentencepiece(
    model: bytes, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(ValueError, match="otherwise"):
        SentencePieceEncoder(model).encode(["", "hello"], check_texts=False)


def test_edge_case_rows_round_trip(
    spark: SparkSession, library: SentencePieceProcessor
) -> None:
    rows = with_edge_case_rows([])
    encoded_df = encode_pieces(
        make_dataframe(spark, rows),
        queries.SENTENCEPIECE_MODEL,
        add_bounds=False,
        check_texts=True,
    )
    result_df = decode_pieces(encoded_df, queries.SENTENCEPIECE_MODEL).select(
        "doc_id", "token_ids", "n_tokens", "decoded", "row"
    )
    reference_rows = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, ids, len(ids), library.decode(ids) if ids else "", "extra")
        for doc_id, ids in reference_rows
    ]
    assert_rows_equal(result_df, expected)
    assert (
        encode_pieces(make_dataframe(spark, []), queries.SENTENCEPIECE_MODEL).collect()
        == []
    )


def test_sample_documents_round_trip(
    spark: SparkSession, sample_tables: str, library: SentencePieceProcessor
) -> None:
    expected = []
    for doc_id, text in load_sample_documents(sample_tables):
        ids = library.encode(text, add_bos=True, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4").tobytes()),
                sha256(library.decode(ids)),
            )
        )
    result_df = queries.piece_round_trip(spark, sample_tables)
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)
    assert_rows_equal(result_df, expected)
