"""Read Parquet metadata files, including each row's physical position and key.

Spark's own Parquet reader either fails the whole scan on one corrupt file or column type mismatch,
or keeps the rows read before the corruption. Deliveries contain such files, and each must be accepted or
rejected as a whole, so they are decoded with Arrow, with each task reading a range of row groups.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardalign.runtime import storage
from shardalign.runtime.tasks import BATCH_BYTES, Columns, make_single_row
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

# Candidate key columns, in order of preference.
FILE_KEY_COLUMNS = ("image_path", "key")

_ROWS_PER_READ = 16_384


def read_metadata_folder(
    spark: SparkSession,
    folder: str,
    schema: str = "caption string, url string",
    *,
    bare_numbers: bool = False,
    reports: str | None = None,
) -> FolderScan:
    """Read every ``*_N.parquet`` as ``path, file_id, key_column, row_pos, sample_key`` plus the ``schema`` columns.

    With ``bare_numbers``, ``N.parquet`` files are read too. Invalid files are reported as ``unreadable``
    (these produce no rows) or ``no_key_column``.
    """
    files, n_bytes = list_files_with_total_size(spark, folder, suffix=".parquet")
    files = filter_numbered_files(files, ".parquet", bare=bare_numbers)
    problem = F.when(~F.col("is_readable"), "unreadable").when(
        F.col("key_column").isNull(), "no_key_column"
    )
    files = inspect_metadata(files, n_bytes).withColumn("problem", problem)
    files = Workspace(spark, "read-metadata", reports).save("files", files)
    keep = ["path", "file_id", "key_column"]
    return FolderScan(
        rows=scan_metadata(
            files.where("is_readable"), schema, keep=keep, n_bytes=n_bytes
        ),
        problems=files.where(F.col("problem").isNotNull()).select("path", "problem"),
    )


def inspect_metadata(files: DataFrame, n_bytes: int) -> DataFrame:
    """Fully decode ``files``, whose total size is ``n_bytes``, and add ``is_readable`` and ``key_column``."""

    def inspect_part(part: FileRow) -> Iterator[Columns]:
        validator = MetadataValidator(part["path"], part)
        deque(validator.keys(), maxlen=0)
        yield make_single_row(
            is_readable=validator.is_readable, key_column=validator.key_column
        )

    schema = "is_readable boolean, key_column string"
    parts = read_files(
        split_files(files), inspect_part, schema, keep=files.columns, n_bytes=n_bytes
    )
    return parts.groupBy(*files.columns).agg(
        F.bool_and("is_readable").alias("is_readable"),
        F.max("key_column").alias("key_column"),
    )


def scan_metadata(
    files: DataFrame,
    schema: str = "",
    *,
    keep: Sequence[str] = ("file_id",),
    n_bytes: int | None = None,
) -> DataFrame:
    """Read ``row_pos``, ``sample_key`` and the ``schema`` columns from ``files``, which must be readable.

    Only those columns are decoded. A column that is missing from a file, or has a different type, is null.
    """
    schema = ", ".join(filter(None, ["sample_key string", schema]))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_part(part: FileRow) -> Iterator[Columns]:
        with storage.open_file(part["path"]) as source:
            file = pq.ParquetFile(source, buffer_size=BATCH_BYTES)
            types = _column_types(file)
            source_columns = {
                f.name: f.name for f in arrow_schema if types.get(f.name) == f.type
            }
            source_columns["sample_key"] = _key_column(types)
            for positions, batch in _read_row_groups(
                file, part, sorted({*source_columns.values()} - {None})
            ):
                yield {
                    "row_pos": positions,
                    **{
                        field.name: pa.nulls(batch.num_rows, field.type)
                        for field in arrow_schema
                    },
                    **{
                        name: batch[source_name]
                        for name, source_name in source_columns.items()
                        if source_name
                    },
                }

    n_bytes = sum_file_bytes(files) if n_bytes is None else n_bytes
    return read_files(
        split_files(files),
        read_part,
        f"row_pos bigint, {schema}",
        keep=keep,
        n_bytes=n_bytes,
    )


class MetadataValidator:
    """Validates one part of a file by decoding every column. Results are final once :meth:`keys` is exhausted."""

    def __init__(self, path: str, part: FileRow) -> None:
        self.is_readable = True
        self.key_column: str | None = None
        self.n_rows = 0
        self._path = path
        self._part = part

    def keys(self, position_column: str | None = None) -> Iterator[Columns]:
        """Yield ``row_pos`` and ``sample_key`` for the part's rows, stopping at any corruption.

        If the file has an integer ``position_column``, it is used as ``row_pos``, with nulls replaced by -1.
        """
        with storage.open_file(self._path) as source:
            try:
                file = pq.ParquetFile(
                    _StorageErrorTracker(source), buffer_size=BATCH_BYTES
                )
                types = _column_types(file)
                self.key_column = _key_column(types)
                for positions, batch in _read_row_groups(file, self._part):
                    batch.validate(full=True)
                    self.n_rows += batch.num_rows
                    if pa.types.is_integer(types.get(position_column, pa.null())):
                        positions = (
                            batch[position_column]
                            .cast(pa.int64(), safe=False)
                            .fill_null(-1)
                            .to_numpy()
                        )
                    if self.key_column is not None:
                        yield {
                            "row_pos": positions,
                            "sample_key": batch[self.key_column],
                        }
            except (OSError, ValueError, KeyError, NotImplementedError):
                self.is_readable = False


class _StorageErrorTracker(io.RawIOBase):
    """Distinguishes storage failures from corrupt data, since Arrow raises ``OSError`` for both.

    A storage failure must fail the task so that Spark retries it. Only corrupt data marks the file unreadable.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise RuntimeError(
                "storage failed while a metadata file was checked"
            ) from error


def _read_row_groups(
    file: pq.ParquetFile, part: FileRow, columns: list[str] | None = None
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield each batch in the row groups of ``part``, along with its physical row positions."""
    groups = share(part, file.num_row_groups)
    position = sum(
        file.metadata.row_group(group).num_rows for group in range(groups.start)
    )
    for group in groups:
        end = position + file.metadata.row_group(group).num_rows
        for batch in file.iter_batches(
            _ROWS_PER_READ, [group], columns, use_threads=False
        ):
            yield position + np.arange(batch.num_rows), batch
            position += batch.num_rows
        if position != end:
            raise ValueError(
                f"row group {group} does not hold the rows that it declares"
            )


def _column_types(file: pq.ParquetFile) -> dict[str, pa.DataType]:
    """Return each column's type, unwrapping dictionary types and normalizing Arrow's string variants to ``string``."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype

    return {field.name: normalize_type(field.type) for field in file.schema_arrow}


def _key_column(types: dict[str, pa.DataType]) -> str | None:
    return next(
        (name for name in FILE_KEY_COLUMNS if types.get(name) == pa.string()), None
    )
