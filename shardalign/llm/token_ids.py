"""Arrow helpers for token IDs: a per-word encoding cache, and the array and packed binary column formats."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardalign.llm.batches import (
    TokenizedTexts,
    to_list_array,
    offsets_of,
    concat_ranges,
)
from shardalign.runtime import storage

# Cache limits per Python worker: the number of words, and the total bytes of words and token IDs.
CACHE_WORDS = 1 << 20
CACHE_BYTES = 48 << 20

TOKEN_IDS_ARROW_TYPE = pa.list_(pa.int32())


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file up front so tasks need no access to it. Bare names resolve against ``TOKENIZER_DIR``."""
    with storage.open_file(
        path if "/" in path else storage.join(os.environ["TOKENIZER_DIR"], path)
    ) as file:
        return file.read()


def token_ids_sql_type(packed: bool) -> str:
    """Return the SQL type of the column produced by :func:`to_token_ids_column`."""
    return "binary" if packed else "array<int>"


def to_token_ids_column(ids: pa.ListArray, packed: bool) -> pa.Array:
    """Return ``ids`` unchanged or, if ``packed``, serialized as little-endian unsigned 32-bit integers."""
    if not packed:
        return ids
    offsets = 4 * offsets_of(ids.value_lengths().to_numpy())
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


def surround(ids: pa.ListArray, first: int | None, last: int | None) -> pa.ListArray:
    """Prepend the token ID ``first`` and append ``last`` to each list, skipping either if it is None."""
    values = ids.flatten().to_numpy()
    lengths = ids.value_lengths().to_numpy()
    for token_id, offset_slice in ((first, slice(None, -1)), (last, slice(1, None))):
        if token_id is not None:
            values = np.insert(values, offsets_of(lengths)[offset_slice], token_id)
            lengths = lengths + 1
    return to_list_array(offsets_of(lengths), values)


class WordCache:
    """Caches token IDs per word, calling ``encode_fn`` only on misses. Words must tokenize independently."""

    def __init__(self, encode_fn: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_ARROW_TYPE)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: TokenizedTexts) -> pa.ListArray:
        """Return the token IDs of each text."""
        self._forget_rare_words()
        vocab_indices = (
            pc.index_in(self._words, texts.vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(texts.vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(texts.vocabulary.take(misses))
        self._uses[cache_indices] += 1

        ids = self._ids.take(cache_indices)
        starts = ids.offsets.to_numpy()[texts.symbols]
        lengths = ids.value_lengths().to_numpy()[texts.symbols]
        return to_list_array(
            offsets_of(lengths)[texts.offsets],
            ids.flatten().to_numpy()[concat_ranges(starts, lengths)],
        )

    def _learn(self, words: pa.Array, batch_size: int = 4096) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = (
            pa.array(
                self._encode(word_list[start : start + batch_size]),
                TOKEN_IDS_ARROW_TYPE,
            )
            for start in range(0, len(words), batch_size)
        )
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.append(self._uses, np.zeros(len(words), np.int32))

    def _forget_rare_words(self) -> None:
        while (
            len(self._words) > CACHE_WORDS
            or self._words.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            keep_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._words) * 2 // 3]
            )
            self._words, self._ids, self._uses = (
                self._words.take(keep_indices),
                self._ids.take(keep_indices),
                self._uses[keep_indices],
            )
