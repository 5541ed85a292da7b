"""Shuffle-free SentencePiece encoding and decoding for BPE vocabularies.

Each word is split into characters. A priority queue holds every adjacent pair that forms a piece, and
the best-scoring pair, leftmost on ties, is merged until none remain. The sentencepiece library
provides the vocabulary, normaliser and decoder, and is used to validate the merges in batches.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shardalign.llm.batches import TokenizedTexts, to_list_array, map_column
from shardalign.llm.columns import text_or_empty
from shardalign.llm.token_ids import (
    WordCache,
    to_token_ids_column,
    token_ids_sql_type,
    read_tokenizer_file,
    surround,
)
from shardalign.runtime.tasks import Columns

# The normaliser replaces spaces with this character.
SPACE_MARKER = "▁"


def encode_pieces(
    documents: DataFrame,
    model: str,
    *,
    add_bounds: bool = True,
    packed: bool = False,
    decode: bool = False,
    check_texts: bool = False,
) -> DataFrame:
    """Tokenize each full text with the ``model`` file, adding ``token_ids`` and ``n_tokens`` columns.

    ``add_bounds`` adds the BOS and EOS ids, ``packed`` returns ids as little-endian 32-bit binary, and
    ``decode`` adds the ``decoded`` text. Every distinct word is validated against the library, as is one
    full text per batch, or every text with ``check_texts``; a mismatch fails the job. Null text is encoded
    as an empty string. Rows are encoded independently, so document ids and duplicates have no effect.
    """
    content = read_tokenizer_file(model)

    def encode_batch(texts: pa.Array) -> Columns:
        encoder = _get_cached_encoder(content)
        ids = encoder.encode(texts.to_pylist(), check_texts)
        ids = surround(ids, *encoder.bounds) if add_bounds else ids
        columns = {
            "token_ids": to_token_ids_column(ids, packed),
            "n_tokens": ids.value_lengths(),
        }
        return columns | {"decoded": encoder.decode(ids)} if decode else columns

    schema = f"token_ids {token_ids_sql_type(packed)}, n_tokens bigint" + (
        ", decoded string" if decode else ""
    )
    return map_column(
        documents, F.make_valid_utf8(text_or_empty()), encode_batch, schema
    )


def decode_pieces(encoded_df: DataFrame, model: str) -> DataFrame:
    """Decode ``token_ids`` arrays into a ``decoded`` column. Nulls produce no text; an unknown id fails the job."""
    content = read_tokenizer_file(model)
    ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<int>")
    return map_column(
        encoded_df,
        ids,
        lambda batch: {"decoded": _get_cached_encoder(content).decode(batch)},
        "decoded string",
    )


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to ``word``, lowest cost first, and return the resulting symbols."""
    get_cost = costs.get
    # Each symbol is stored at the index of its first character; the other indices it spans are empty.
    symbols = [*word, ""]
    prev_index = list(range(-1, len(word)))
    heap = [
        (costs[pair], left, pair)
        for left, pair in enumerate(map(add, word, word[1:]))
        if pair in costs
    ]
    heapify(heap)
    while heap:
        _, left, piece = heappop(heap)
        right = left + len(symbols[left])
        next_index = right + len(symbols[right])
        if next_index == right or next_index - left != len(piece):
            continue
        symbols[left], symbols[right], prev_index[next_index] = piece, "", left
        if (
            left
            and (cost := get_cost(pair := symbols[prev_index[left]] + piece))
            is not None
        ):
            heappush(heap, (cost, prev_index[left], pair))
        if (
            symbols[next_index]
            and (cost := get_cost(pair := piece + symbols[next_index])) is not None
        ):
            heappush(heap, (cost, left, pair))
    return [symbol for symbol in symbols if symbol]


class SentencePieceEncoder:
    """Encoder and decoder for the serialised SentencePiece model in ``content``."""

    def __init__(self, content: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=content)
        piece_ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        self._ids = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in piece_ids
            if processor.is_byte(i)
        }
        self._prefix = processor.normalize("a").removesuffix("a")
        self._pieces_span_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        self._cache = WordCache(self._encode_words)
        self.bounds = [
            None if token_id < 0 else token_id
            for token_id in (processor.bos_id(), processor.eos_id())
        ]

    def encode(self, texts: list[str], check_texts: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids = self._cache.encode(
            self._words(pa.array(self._library.normalize(texts), pa.string()))
        )
        validation_slice = slice(None if check_texts else 1)
        self._check(texts[validation_slice], ids[validation_slice].to_pylist())
        return ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        return [
            self._library.decode(row.tolist()) if len(row) else ""
            for row in ids.to_numpy(zero_copy_only=False)
        ]

    def _words(self, normalised: pa.Array) -> TokenizedTexts:
        """Split texts before each run of spaces, unless the model has pieces that span word boundaries."""
        text_offsets = np.frombuffer(
            normalised.buffers()[1], np.int32, len(normalised) + 1
        )
        data_buffer = normalised.buffers()[2]
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if not self._pieces_span_words:
            data, (first, second, third) = (
                np.frombuffer(data_buffer, np.uint8, text_offsets[-1]),
                SPACE_MARKER.encode(),
            )
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data_buffer],
        )
        return TokenizedTexts.of_lists(
            to_list_array(np.searchsorted(word_offsets, text_offsets), words)
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encoded = [self._number(merge_symbols(word, self._costs)) for word in words]
        self._check([word.removeprefix(self._prefix) for word in words], encoded)
        return encoded

    def _number(self, symbols: list[str]) -> list[int]:
        """Map symbols to ids. Out-of-vocabulary characters use byte fallback if available, else one UNK id per run."""
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _check(self, texts: list[str], encoded: list[list[int]]) -> None:
        for text, ids, expected in zip(
            texts, encoded, self._library.encode(texts, num_threads=1)
        ):
            if text and ids != expected:
                raise ValueError(
                    f"the library encodes {text[:80]!r} otherwise; is this a plain BPE model?"
                )


@lru_cache(maxsize=1)
def _get_cached_encoder(content: bytes) -> SentencePieceEncoder:
    """Return an encoder cached per Python worker, so that it and its word cache are reused across tasks."""
    return SentencePieceEncoder(content)
