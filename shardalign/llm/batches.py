"""Arrow and NumPy helpers for operators that process batches of text in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from shardalign.llm.columns import with_struct_fields
from shardalign.runtime.tasks import Columns, iter_equal_runs, ship_package

# Approximate chunk size limit, which a single long text may exceed. Each row adds a fixed overhead.
MAX_CHUNK_BYTES = 6 << 20
ROW_BYTES = 128

# Row-wise transforms do not benefit from large chunks and use about 20x the chunk size in memory.
_ROW_STEP_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of ``columns`` differs from the previous row, including the first row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Distribute possibly clustered 63-bit ``values`` evenly with a collision-free multiplicative hash."""
    return (values.view(np.uint64) * _HASH_MULTIPLIER << 1 >> 1).view(np.int64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes``, excluding the last item, sum to less than ``limit``."""
    return iter_equal_runs(pa.array(offsets_of(sizes)[:-1] // limit))


def chunk_slices(values: pa.Array, limit: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split texts or token id lists into roughly equal chunks of up to about ``limit`` bytes."""
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if values.type.num_fields
        else pc.binary_length(values)
    )
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = int(sizes.sum())
    return bounded_slices(sizes, total_bytes // (total_bytes // limit + 1) + 1)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_column(
    df: DataFrame, column: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the ``schema`` columns by applying ``func`` to each chunk of ``column`` (see :func:`chunk_slices`)."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, _ROW_STEP_BYTES):
                yield pa.RecordBatch.from_pydict(
                    func(batch[chunk]), arrow_schema
                ).to_struct_array()
                pa.default_memory_pool().release_unused()

    return with_struct_fields(df, map_batches(column))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``, as ``vocabulary`` indices."""

    offsets: np.ndarray
    symbols: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null ``texts`` on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.of_lists(word_lists)

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Dictionary-encode pre-tokenized texts."""
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(offsets_of(lengths), encoded.indices.to_numpy(), encoded.dictionary)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.symbols]

    def windows(
        self, width: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and 63-bit hash of every ``width``-word n-gram within each text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words yields one shorter n-gram.
        """
        hashes = self.hashes.copy()
        counts = np.maximum(self.lengths - width + 1, 0)
        short_rows = np.flatnonzero((counts == 0) & (self.lengths > 0) & keep_short)
        short_hashes = hashes[self.offsets[short_rows]]
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self.hashes[shift:]
            short_hashes = np.where(
                self.lengths[short_rows] > shift,
                hashes[self.offsets[short_rows]],
                short_hashes,
            )
        hashes[self.offsets[short_rows]], counts[short_rows] = short_hashes, 1
        starts = concat_ranges(self.offsets[:-1], counts)
        return starts, (hashes[starts] >> 1).view(np.int64)

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Select the texts at ``indices`` and re-encode them with their own vocabulary."""
        lengths = self.lengths[indices]
        encoded = pc.dictionary_encode(
            self.symbols[concat_ranges(self.offsets[indices], lengths)]
        )
        return TokenizedTexts(
            offsets_of(lengths),
            encoded.indices.to_numpy(),
            self.vocabulary.take(encoded.dictionary),
        )

    def spell(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the words at ``positions`` into space-separated texts with word counts given by ``lengths``."""
        return pc.binary_join(
            to_list_array(
                offsets_of(lengths), self.vocabulary.take(self.symbols[positions])
            ),
            " ",
        )
