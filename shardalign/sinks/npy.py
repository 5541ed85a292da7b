"""Write one ``.npy`` file per shard, where row i holds the vector for index i."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardalign.columns import SLOT_COLUMNS
from shardalign.formats import npy
from shardalign.runtime import storage
from shardalign.runtime.tasks import BATCH_BYTES, iter_equal_runs
from shardalign.sinks.files import peek, write_files


def write_npy_shards(
    files: DataFrame,
    vectors: DataFrame,
    *,
    homes: DataFrame | None = None,
    patch: bool = False,
    n_bytes: int | None = None,
) -> DataFrame:
    """Write ``vectors``, at most one per slot, to the shards in ``files`` (``img_shard, path, n_slots, dtype``).

    If ``dtype`` lists several types, the narrowest type that can represent them all is used. An optional
    ``row_shape`` column restores tensor rows and is required for packed vectors. Empty slots are zero-filled
    by the writer, so the zeros are never shuffled. With ``patch`` they keep their existing values, and the
    file never shrinks or loses precision. The manifest adds ``n_rows``, ``n_rounded`` (elements changed by
    downcasting) and ``data_sha256``.

    A shard may have a *primary file*: the input file ``home_id``, which the writer caches in full. The writer
    reads it from ``home_path`` or receives its rows through ``homes`` (``home_id, row_pos, embedding``). The
    shard's ``vectors`` then also have ``home_id``, and those from the primary file have a ``row_pos`` and a
    null embedding.
    """
    has_primary_files = "home_id" in files.columns
    cache = _PrimaryFileCache()
    return write_files(
        files,
        vectors.select(
            *SLOT_COLUMNS,
            "embedding",
            *(["home_id", "row_pos"] if has_primary_files else []),
        ),
        partial(_write_shard, home=cache, patch=patch),
        "n_rows bigint, n_rounded bigint, data_sha256 string",
        key="img_shard",
        order=["img_index"],
        length="n_slots",
        n_bytes=n_bytes,
        together="home_id" if has_primary_files else None,
        prelude=None if homes is None else (homes, cache.receive),
    )


def _write_shard(
    file: dict[str, Any],
    batches: Iterator[pa.RecordBatch],
    home: _PrimaryFileCache,
    patch: bool,
) -> dict[str, Any]:
    path = file["path"]
    n_rows = file["n_slots"]
    row_shape = file.get("row_shape")
    dtype = np.result_type(*file["dtype"].split())
    if file.get("home_path") is not None:
        home.read(file["home_path"])
    with ExitStack() as stack:
        stream = stack.enter_context(storage.publish(path))
        existing = None
        if patch and storage.exists(path):
            existing = npy.ArrayReader(
                stack.enter_context(storage.open_file(path)), path
            )
            n_rows, row_shape = (
                max(n_rows, existing.header.n_rows),
                existing.header.row_shape,
            )
            dtype = np.promote_types(dtype, existing.dtype)
        width = None if row_shape is None else math.prod(row_shape)
        chunks = (
            (batch["img_index"].to_numpy(), home.vectors_of(batch, width))
            for batch in batches
        )
        if row_shape is None:
            (_, first_vectors), chunks = peek(chunks)
            row_shape = first_vectors.shape[1:]

        writer = _ShardWriter(
            npy.ArrayWriter(stream, (n_rows, *row_shape), dtype), existing
        )
        for indexes, vectors in chunks:
            writer.place(indexes, vectors)
        return {"n_rows": n_rows, "dtype": dtype.name, **writer.finish(n_rows)}


class _PrimaryFileCache:
    """Caches the primary file of the shards that a task is writing until the next one is needed."""

    def __init__(self) -> None:
        self._path: str | None = None
        self._rows_at: Callable[[np.ndarray], np.ndarray] | None = None

    def read(self, path: str) -> None:
        """Load the file at ``path`` unless it is already cached."""
        if path != self._path:
            self._path, self._rows_at = path, None
            with storage.open_file(path) as file:
                reader = npy.ArrayReader(file, path)
                self._rows_at = partial(
                    reader.read(0, reader.header.n_rows).take, axis=0
                )

    def receive(self, batches: Iterator[pa.RecordBatch]) -> None:
        """Cache a file from ``batches`` of its rows, which may arrive in any order."""
        self._rows_at = None
        rows = pa.concat_batches(
            [batch.select(["row_pos", "embedding"]) for batch in batches]
        )
        positions = rows["row_pos"].to_numpy()
        order = np.argsort(positions)

        def lookup_rows(requested: np.ndarray) -> np.ndarray:
            return npy.to_matrix(
                rows["embedding"].take(
                    order[np.searchsorted(positions, requested, sorter=order)]
                )
            )

        self._rows_at = lookup_rows

    def vectors_of(self, batch: pa.RecordBatch, width: int | None) -> np.ndarray:
        """Return the vectors for ``batch``, looking up rows that have a ``row_pos`` in the cached file."""
        if (
            "row_pos" not in batch.column_names
            or batch["row_pos"].null_count == batch.num_rows
        ):
            return npy.to_matrix(batch["embedding"], width)
        cached = self._rows_at(batch["row_pos"].drop_null().to_numpy())
        if len(cached) == batch.num_rows:
            return cached
        shuffled = npy.to_matrix(batch["embedding"].drop_null(), width)
        is_cached = batch["row_pos"].is_valid().to_numpy(zero_copy_only=False)
        vectors = np.empty(
            (batch.num_rows, cached.shape[1]),
            np.promote_types(cached.dtype, shuffled.dtype),
        )
        vectors[is_cached], vectors[~is_cached] = cached, shuffled.reshape(
            len(shuffled), cached.shape[1]
        )
        return vectors


class _ShardWriter:
    """Writes vectors at their indexes in bounded-size blocks, filling gaps with zeros or existing rows."""

    def __init__(
        self, writer: npy.ArrayWriter, existing: npy.ArrayReader | None
    ) -> None:
        self._array = writer
        self._old = existing
        self._block_rows = max(
            1, BATCH_BYTES // max(1, writer.width * writer.dtype.itemsize)
        )

    def place(self, indexes: np.ndarray, vectors: np.ndarray) -> None:
        if (np.diff(indexes, prepend=self._array.n_written - 1) < 1).any():
            raise ValueError("a slot has several vectors, or a negative index")
        for run in iter_equal_runs(indexes // self._block_rows):
            start = int(indexes[run][0])
            stop = int(indexes[run][-1]) + 1
            self._fill_to(start)
            block = self._background(start, stop)
            block[indexes[run] - start] = self._array.convert(vectors[run])
            self._array.append(block)

    def finish(self, n_rows: int) -> dict[str, Any]:
        self._fill_to(n_rows)
        return self._array.finish()

    def _fill_to(self, stop: int) -> None:
        for start in range(self._array.n_written, stop, self._block_rows):
            self._array.append(
                self._background(start, min(start + self._block_rows, stop))
            )

    def _background(self, start: int, stop: int) -> np.ndarray:
        block = np.zeros((stop - start, self._array.width), self._array.dtype)
        if self._old is not None and start < self._old.header.n_rows:
            existing_rows = self._old.read(start, min(stop, self._old.header.n_rows))
            block[: len(existing_rows)] = existing_rows
        return block
