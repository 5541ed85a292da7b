"""Readers for ``.npy`` embedding files: headers, full scans and row lookups by position."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.formats import npy
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    BATCH_BYTES,
    Columns,
    add_columns,
    with_unknown_size,
    make_single_row,
    iter_equal_runs,
)
from shardalign.runtime.workspace import Workspace
from shardalign.sources.listing import list_files_with_total_size, filter_numbered_files
from shardalign.sources.parts import (
    FileRow,
    FolderScan,
    sum_file_bytes,
    read_files,
    share,
    split_files,
)

_ELEMENT_TYPES = {"float": np.float32, "double": np.float64}

_HEADER_SCHEMA = "dtype string, fortran_order boolean, n_rows bigint, row_shape array<bigint>, status string"


def read_npy_folders(
    spark: SparkSession,
    *folders: str,
    element_type: str = "float",
    reports: str | None = None,
) -> FolderScan:
    """Read every ``*_N.npy`` file in ``folders`` as ``path, file_id, row_shape, row_pos, embedding``.

    Unreadable files are skipped and reported with their header status.
    """
    files, n_bytes = list_files_with_total_size(spark, *folders, suffix=".npy")
    headers = Workspace(spark, "read-npy", reports).save(
        "files", read_headers(filter_numbered_files(files, ".npy"))
    )
    is_readable = F.col("status") == "ok"
    keep = ["path", "file_id", "row_shape"]
    return FolderScan(
        rows=scan_npy(
            headers.filter(is_readable),
            keep=keep,
            element_type=element_type,
            n_bytes=n_bytes,
        ),
        problems=headers.filter(~is_readable).select(
            "path", F.col("status").alias("problem")
        ),
    )


def read_headers(files: DataFrame, *, integers: bool = False) -> DataFrame:
    """Add each file's header fields and validation status without reading its array data.

    ``status`` is ``ok``, ``bad_header``, ``truncated`` or ``unsupported_type``. Integer dtypes are
    unsupported unless ``integers`` is set.
    """
    return read_files(
        files,
        partial(_read_header_row, integers),
        _HEADER_SCHEMA,
        keep=files.columns,
        n_bytes=0,
    )


def scan_npy(
    files: DataFrame,
    *,
    keep: Sequence[str] = ("file_id",),
    element_type: str = "float",
    n_bytes: int | None = None,
) -> DataFrame:
    """Read all rows of ``files``, which must be readable, as ``row_pos`` and a flattened ``embedding``.

    ``element_type`` is ``float`` or ``double``. Large files are split across tasks. The task count
    depends on the total file size; pass it as ``n_bytes`` to avoid an extra Spark job.
    """
    dtype = _ELEMENT_TYPES[element_type]
    schema = f"embedding array<{element_type}>"
    return _scan(
        files,
        lambda rows, _: {"embedding": npy.to_lists(rows, dtype)},
        schema,
        keep,
        n_bytes,
    )


def scan_npy_digests(
    files: DataFrame, *, keep: Sequence[str] = ("file_id",), n_bytes: int | None = None
) -> DataFrame:
    """Like :func:`scan_npy`, but return ``content`` (a digest of each row's shape and values) and ``has_nan``."""

    def to_digest_columns(rows: np.ndarray, header: npy.Header) -> Columns:
        return dict(
            zip(["content", "has_nan"], npy.compute_row_digests(rows, header.row_shape))
        )

    return _scan(
        files, to_digest_columns, "content binary, has_nan boolean", keep, n_bytes
    )


def scan_zero_rows(
    files: DataFrame, *, keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the ``row_pos`` of each all-zero row (0 or -0) in ``files``, which must be readable."""
    flagged_df = _scan(
        files,
        lambda rows, _: {"is_zero": ~rows.any(axis=1)},
        "is_zero boolean",
        keep,
        None,
    )
    return flagged_df.filter("is_zero").drop("is_zero")


def read_rows(
    df: DataFrame,
    path_col: str,
    position_col: str,
    *,
    element_type: str | None = "float",
) -> DataFrame:
    """Replace ``path_col`` with the ``embedding`` stored at row ``position_col`` of that file.

    This is a positional join that avoids shuffling vectors. It preserves the partitioning of ``df``,
    which should co-locate adjacent rows. A null path yields a null embedding. If ``element_type``
    is None, the embedding is packed as binary in its source dtype, for passing to a sink.
    """
    to_column = (
        partial(npy.to_lists, dtype=_ELEMENT_TYPES[element_type])
        if element_type
        else npy.to_packed
    )

    def fetch_embeddings(batch: pa.RecordBatch) -> Iterator[Columns]:
        for run in iter_equal_runs(batch[path_col]):
            path = batch[path_col][run.start].as_py()
            positions = batch[position_col][run]
            if path is None:
                yield {"embedding": [None] * len(positions)}
                continue
            for rows in _rows_at(path, positions.to_numpy()):
                yield {"embedding": to_column(rows)}

    schema = f"embedding array<{element_type}>" if element_type else "embedding binary"
    sorted_df = df.sortWithinPartitions(F.hash(path_col), path_col, position_col)
    return add_columns(
        with_unknown_size(sorted_df), fetch_embeddings, schema, drop=[path_col]
    )


def _scan(
    files: DataFrame,
    convert: Callable[[np.ndarray, npy.Header], Columns],
    schema: str,
    keep: Sequence[str],
    n_bytes: int | None,
) -> DataFrame:
    def read_split(part: FileRow) -> Iterator[Columns]:
        with storage.open_file(part["path"]) as file:
            reader = npy.ArrayReader(file, part["path"])
            row_range = share(part, reader.header.n_rows)
            batch_size = reader.rows_in(BATCH_BYTES)
            for start in row_range[::batch_size]:
                stop = min(start + batch_size, row_range.stop)
                yield {
                    "row_pos": np.arange(start, stop),
                    **convert(reader.read(start, stop), reader.header),
                }

    n_bytes = sum_file_bytes(files) if n_bytes is None else n_bytes
    return read_files(
        split_files(files),
        read_split,
        f"row_pos bigint, {schema}",
        keep=keep,
        n_bytes=n_bytes,
    )


def _rows_at(path: str, positions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows at ``positions`` (sorted ascending), coalescing nearby rows into a single read."""
    with storage.open_file(path) as file:
        reader = npy.ArrayReader(file, path)
        for run in iter_equal_runs(positions // reader.rows_in(BATCH_BYTES)):
            indexes = positions[run]
            yield reader.read(int(indexes[0]), int(indexes[-1]) + 1)[
                indexes - indexes[0]
            ]


def _read_header_row(integers: bool, file: FileRow) -> Iterator[Columns]:
    with storage.open_file(file["path"]) as handle:
        header = npy.read_header(handle)
    if header is None:
        yield make_single_row(status="bad_header")
    else:
        yield make_single_row(
            dtype=header.descr,
            fortran_order=header.fortran_order,
            n_rows=header.n_rows,
            row_shape=header.row_shape,
            status=header.status(integers),
        )
