"""A lightweight bag-of-words model of the similarity between a caption and an embedding.

A word's vector is the mean of the unit embeddings whose captions contain it, minus the global mean.
A caption's vector is the sum of its word vectors, and is scored against an embedding by cosine
similarity. The model stores only sums, which has three benefits: training takes one pass, fixed-point
summation makes it deterministic, and any fold can be held out by subtracting its sums.

Words are hashed, so the model has at most about ``N_FOLDS * N_BUCKETS`` rows for any input. It is never
collected or broadcast: tasks read the fold that they need from shared storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.encoders import l2_normalize
from shardalign.formats import npy
from shardalign.functions.paths import join_path, format_numbered_name
from shardalign.functions.text import hashed_words
from shardalign.runtime import storage
from shardalign.runtime.tasks import Columns, map_groups, map_partitions, task_count
from shardalign.runtime.workspace import Workspace, checkpoint
from shardalign.sinks.npy import write_npy_shards

N_BUCKETS = 1 << 14
N_FOLDS = 7

# Maximum bytes of partial sums that a task buffers before flushing.
MAX_SUM_BYTES = 64 << 20

# Sentinel word appended to every caption, so its sums are the overall totals.
_ALL_CAPTIONS_BUCKET = N_BUCKETS

# Shrinks rare words towards zero, as if each had this many extra observations of a zero vector.
_SHRINKAGE = 5

_FIXED_POINT_SCALE = 1 << 20
_WORD_GROUPS = 64
_SUMS_SCHEMA = "fold int, word int, sums array<bigint>"


def tokenize_caption(caption: Column | str) -> Column:
    """Tokenize a caption into the hashed word buckets used by the model."""
    return hashed_words(caption, N_BUCKETS)


def assign_fold(column_name: str) -> Column:
    """Derive the ``fold`` column from a file or shard ID column."""
    return F.pmod(column_name, N_FOLDS).alias("fold")


@dataclass(frozen=True)
class Predictor:
    """Executor-side model. ``folder`` holds each fold's word vectors, or is None if there was no training data."""

    folder: str | None

    def expect(self, words: pa.ListArray, fold: int) -> np.ndarray:
        """Predict a unit vector for each caption in ``fold``, or zeros if there is no prediction."""
        if self.folder is None:
            return np.zeros((len(words), 1))
        caption_indices, buckets = _explode_words(words)
        return l2_normalize(
            _sum_by_group(
                caption_indices,
                len(words),
                _load_word_vectors(self.folder, fold),
                buckets,
            )
        )


@dataclass(frozen=True)
class CaptionModel:
    """Trained model. ``table`` has a few rows of partial ``sums`` (unit vectors and count) per ``fold`` and ``word``."""

    table: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, folds_by: str) -> CaptionModel:
        """Train on ``words`` and a finite, non-zero ``embedding``, assigning folds by file or shard."""
        training_rows = examples.select(
            assign_fold(folds_by),
            F.array_append("words", _ALL_CAPTIONS_BUCKET).alias("words"),
            "embedding",
        )
        partial_sums = map_partitions(training_rows, _sum_examples, _SUMS_SCHEMA)
        partitioned = partial_sums.repartition("word").sortWithinPartitions("word")
        return cls(
            map_partitions(
                partitioned.withColumn("words", F.array("word")),
                _sum_partials,
                _SUMS_SCHEMA,
            )
        )

    def predictor(self, *, hold_out: bool = True) -> Predictor:
        """Write each fold's word vectors and return a predictor. ``hold_out`` excludes each fold's own data."""
        spark = self.table.sparkSession
        table = checkpoint(self.table)
        totals = (
            table.filter(F.col("word") == _ALL_CAPTIONS_BUCKET)
            .toArrow()
            .combine_chunks()
        )
        if not totals.num_rows:
            return Predictor(None)
        _, sums, counts = _training_sums_by_fold(totals.to_batches()[0], hold_out)
        overall_mean = sums / np.maximum(counts, 1)

        def compute_word_vectors(batch: pa.RecordBatch) -> Iterator[Columns]:
            words, sums, counts = _training_sums_by_fold(batch, hold_out)
            for fold, vectors in enumerate(
                (sums - counts * overall_mean) / (counts + _SHRINKAGE)
            ):
                yield {
                    "img_shard": np.full(len(words), fold),
                    "img_index": words,
                    "embedding": npy.to_lists(vectors),
                }

        grouped = table.withColumn("group", F.col("word") % _WORD_GROUPS)
        folder = Workspace(spark, "words").folder
        schema = "img_shard bigint, img_index bigint, embedding array<float>"
        fold_files = spark.range(N_FOLDS).select(
            F.col("id").alias("img_shard"),
            join_path(folder, format_numbered_name("", "id", ".npy")).alias("path"),
            F.lit(N_BUCKETS + 1).alias("n_slots"),
            F.lit("float32").alias("dtype"),
        )
        vectors = map_groups(
            grouped, ["group"], compute_word_vectors, schema, task_count(spark)
        )
        write_npy_shards(fold_files, vectors, n_bytes=4 * N_BUCKETS * overall_mean.size)
        return Predictor(folder)


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert a column of embeddings to a matrix of L2-normalized rows."""
    return l2_normalize(npy.to_matrix(vectors).astype(np.float64))


@lru_cache(maxsize=1)
def _load_word_vectors(folder: str, fold: int) -> np.ndarray:
    path = storage.join(folder, f"{fold}.npy")
    with storage.open_file(path) as file:
        return npy.ArrayReader(file, path).read(0, N_BUCKETS + 1)


def _training_sums_by_fold(
    batch: pa.RecordBatch, hold_out: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words in ``batch``, with their vector sums and counts over each fold's training data."""
    words, word_indices = np.unique(batch["word"], return_inverse=True)
    sums = npy.to_matrix(batch["sums"])
    fold_sums = np.zeros((N_FOLDS, len(words), sums.shape[1]), np.int64)
    np.add.at(fold_sums, (batch["fold"].to_numpy(), word_indices), sums)
    training_sums = (fold_sums.sum(axis=0) - hold_out * fold_sums) / _FIXED_POINT_SCALE
    return words, training_sums[..., :-1], training_sums[..., -1:]


def _explode_words(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``words`` into parallel arrays of row indices and words."""
    return pc.list_parent_indices(words).to_numpy(), words.flatten().to_numpy()


def _sum_by_group(
    group_ids: np.ndarray, n_groups: int, matrix: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Add ``matrix[row_indices[i]]`` to group ``group_ids[i]``, one column at a time to bound memory use."""
    columns = [
        np.bincount(group_ids, column[row_indices], n_groups) for column in matrix.T
    ]
    return np.stack(columns, axis=1)


def _sum_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def to_fixed_point(batch: pa.RecordBatch) -> np.ndarray:
        with_count = np.pad(
            to_unit_vectors(batch["embedding"]), [(0, 0), (0, 1)], constant_values=1
        )
        return np.rint(with_count * _FIXED_POINT_SCALE)

    return _sum_per_word((batch, to_fixed_point(batch)) for batch in batches)


def _sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return _sum_per_word((batch, npy.to_matrix(batch["sums"])) for batch in batches)


def _sum_per_word(
    batches_with_values: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[Columns]:
    """Sum matrix rows by fold and word, adding each row to all ``words`` of the matching batch row.

    Buffer rows are allocated only for the (fold, word) keys that occur, and the buffer is flushed when full.
    """
    buffer_indices, sums, n_used = np.full((N_BUCKETS + 1) * N_FOLDS, -1), None, 0

    def flush() -> Columns:
        keys = np.flatnonzero(buffer_indices >= 0)
        words, folds = np.divmod(keys, N_FOLDS)
        partial_sums = {
            "fold": folds,
            "word": words,
            "sums": npy.to_lists(sums[buffer_indices[keys]], np.int64),
        }
        buffer_indices[:], sums[: len(keys)] = -1, 0
        return partial_sums

    for batch, values in batches_with_values:
        if sums is None:
            sums = np.zeros(
                (1 + MAX_SUM_BYTES // (8 * values.shape[1]), values.shape[1]), np.int64
            )
        row_indices, words = _explode_words(batch["words"])
        keys, group_ids = np.unique(
            words * N_FOLDS + batch["fold"].to_numpy()[row_indices], return_inverse=True
        )
        chunk_size = 1 + len(sums) // 4
        for start in range(0, len(keys), chunk_size):
            chunk_keys = keys[start : start + chunk_size]
            in_chunk = (group_ids >= start) & (group_ids < start + chunk_size)
            if n_used + len(chunk_keys) > len(sums):
                yield flush()
                n_used = 0
            new_keys = chunk_keys[buffer_indices[chunk_keys] < 0]
            buffer_indices[new_keys], n_used = n_used + np.arange(
                len(new_keys)
            ), n_used + len(new_keys)
            sums[buffer_indices[chunk_keys]] += _sum_by_group(
                group_ids[in_chunk] - start,
                len(chunk_keys),
                values,
                row_indices[in_chunk],
            ).astype(np.int64)
    if n_used:
        yield flush()
