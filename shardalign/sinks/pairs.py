"""Write row-aligned pairs of embedding and metadata files, in the layout that inference produces."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS
from shardalign.errors import OutputExistsError
from shardalign.formats import npy
from shardalign.functions.paths import join_path, format_numbered_name
from shardalign.runtime import storage
from shardalign.sinks.files import peek, write_files
from shardalign.sinks.parquet import open_parquet, parquet_schema
from shardalign.sources.listing import find_file

# A delivery contains img_emb/img_emb_<n>.npy and metadata/metadata_<n>.parquet.
EMBEDDINGS_FOLDER = "img_emb"
METADATA_FOLDER = "metadata"

# Columns added to the manifest for each written pair.
WRITE_RESULT_SCHEMA = (
    "embedding_bytes bigint, metadata_bytes bigint, data_sha256 string"
)


def delivery_folders(folder: str) -> tuple[str, str]:
    """Return the embeddings and metadata folders of the delivery in ``folder``."""
    return storage.join(folder, EMBEDDINGS_FOLDER), storage.join(
        folder, METADATA_FOLDER
    )


def require_no_existing_pairs(spark: SparkSession, folder: str) -> None:
    """Raise if the delivery ``folder`` already contains data files, which would mix with a new run's output."""
    if find_file(
        spark,
        *delivery_folders(folder),
        where=F.col("name").rlike(r"\.(npy|parquet)\z"),
    ):
        raise OutputExistsError(f"{folder} already holds embedding or metadata files")


def pair_paths(folder: str) -> dict[str, Column]:
    """Build the ``embedding_path`` and ``metadata_path`` columns for each ``file_id`` in the delivery ``folder``."""
    embeddings_folder, metadata_folder = delivery_folders(folder)
    embedding_name = format_numbered_name(f"{EMBEDDINGS_FOLDER}_", "file_id", ".npy")
    metadata_name = format_numbered_name(f"{METADATA_FOLDER}_", "file_id", ".parquet")
    return {
        "embedding_path": join_path(embeddings_folder, embedding_name),
        "metadata_path": join_path(metadata_folder, metadata_name),
    }


def compute_pair_sizes(rows: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``n_positions`` (the maximum ``row_pos`` plus one) for each ``file_id``."""
    return rows.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), (F.max("row_pos") + 1).alias("n_positions")
    )


def write_pairs(
    files: DataFrame,
    rows: DataFrame,
    *,
    tie_breakers: Sequence[str] = (),
    dtype: str = "float32",
    width: int | None = None,
    in_runs: bool = False,
) -> DataFrame:
    """Write ``rows`` to ``files``, which must have the columns from :func:`compute_pair_sizes` and :func:`pair_paths`.

    All columns of ``rows`` except the position columns and ``embedding`` are metadata. One task writes both
    files of a pair from the same batches, so they stay row-aligned. ``row_pos`` is used only for sorting.
    ``width`` is the vector length and is required only if a pair is empty. The manifest adds
    ``embedding_bytes``, ``metadata_bytes`` and the ``data_sha256`` of the vectors. See :func:`write_files`
    for ``in_runs``.
    """
    writer = partial(
        write_pair,
        schema=parquet_schema(rows.drop(*POSITION_COLUMNS, "embedding")),
        dtype=dtype,
        width=width,
    )
    order = ["row_pos", *tie_breakers]
    return write_files(
        files,
        rows,
        writer,
        WRITE_RESULT_SCHEMA,
        key="file_id",
        order=order,
        length="n_positions",
        in_runs=in_runs,
    )


def write_pair(
    file: dict[str, Any],
    batches: Iterator[pa.RecordBatch],
    *,
    schema: pa.Schema,
    dtype: str,
    width: int | None,
) -> dict[str, Any]:
    """Write one pair of ``n_rows`` rows within a task, from ``embedding`` and the metadata columns in ``schema``."""
    if width is None:
        first, batches = peek(batches)
        width = npy.to_matrix(first["embedding"]).shape[1]
    with _open_pair(file, schema) as (stream, append_metadata):
        writer = npy.ArrayWriter(
            stream, (file["n_rows"], width), npy.parse_float_dtype(dtype)
        )
        for batch in batches:
            writer.append(npy.to_matrix(batch["embedding"]))
            append_metadata(batch)
        checksum = writer.finish()["data_sha256"]
    sizes = {
        f"{kind}_bytes": storage.size(file[f"{kind}_path"])
        for kind in ("embedding", "metadata")
    }
    return {**sizes, "data_sha256": checksum}


@contextmanager
def _open_pair(
    file: dict[str, Any], schema: pa.Schema
) -> Iterator[tuple[pa.NativeFile, Callable]]:
    """Open both files, ordering their commits so that an interrupted write cannot look like a complete pair.

    New metadata next to stale embeddings with the same row count would look complete, so in that case the
    embeddings are replaced first.
    """
    embedding_output = storage.publish(file["embedding_path"])
    metadata_output = open_parquet(file["metadata_path"], schema)
    if _read_stored_row_count(file["embedding_path"]) == file["n_rows"]:
        with metadata_output as append_metadata, embedding_output as stream:
            yield stream, append_metadata
    else:
        with embedding_output as stream, metadata_output as append_metadata:
            yield stream, append_metadata


def _read_stored_row_count(path: str) -> int | None:
    if not storage.exists(path):
        return None
    with storage.open_file(path) as file:
        header = npy.read_header(file)
    return header.n_rows if header is not None and header.status() == "ok" else None
