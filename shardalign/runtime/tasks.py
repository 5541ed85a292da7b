"""Utilities for applying NumPy and Arrow functions to DataFrame partitions."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardalign.runtime import storage
from shardalign.runtime.workspace import Workspace, is_local

# Target size of each batch that a task reads, buffers or returns to Spark.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 1 << 16

# Approximate maximum number of bytes that one task reads from files.
TASK_BYTES = 1 << 30

# Starting a Python task costs as much CPU as reading about a hundred small files.
# Assign several times that many files to each task to amortize the overhead.
FILES_PER_TASK = 512

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, Any]

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()

# Maximum useful parallelism, set by the innermost ``tasks_for`` context.
_task_count_hint: ContextVar[int | None] = ContextVar("useful_tasks", default=None)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Read a Spark size setting, such as ``128m``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the partition count for a stage that processes ``n_bytes`` of files whose size Spark cannot estimate.

    Uses at least one partition per ``TASK_BYTES`` and, outside :func:`tasks_for`, at least the default
    parallelism and shuffle partition count. Spark's default of 200 shuffle partitions is ignored in
    local mode, where it would only start idle Python tasks.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if is_local(spark) else "200"
    )
    parallelism = max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
    return max(
        min(parallelism, _task_count_hint.get() or parallelism),
        -(-n_bytes // TASK_BYTES),
    )


@contextmanager
def tasks_for(n_files: int, n_bytes: int) -> Iterator[None]:
    """Size stages in this context for at most ``n_files`` files and ``n_bytes`` total, rather than by cluster size.

    Parallelism is capped at one task per ``FILES_PER_TASK`` or per ``BATCH_BYTES``, whichever gives more tasks.
    """
    token = _task_count_hint.set(
        1 + max(n_files // FILES_PER_TASK, n_bytes // BATCH_BYTES)
    )
    try:
        yield
    finally:
        _task_count_hint.reset(token)


def map_partitions(
    frame: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition using ``mapInArrow``.

    ``transform`` yields column mappings in chunks of any size. Missing columns are filled with nulls.
    """
    ship_package(frame.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = transform(batch for batch in batches if batch.num_rows)
        return merge_batches(_to_record_batch(chunk, arrow_schema) for chunk in chunks)

    return frame.mapInArrow(process_partition, schema)


def add_columns(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns in ``schema`` to ``frame`` and remove the input columns listed in ``drop``.

    ``compute`` yields the new values for each batch in row order, in as many chunks as needed
    to limit memory usage.
    """
    passthrough_columns = [name for name in frame.columns if name not in drop]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offset = 0
            for chunk in compute(batch):
                rows = batch.slice(offset, row_count(chunk))
                offset += rows.num_rows
                yield {**{name: rows[name] for name in passthrough_columns}, **chunk}

    return map_partitions(
        frame, transform, extend_schema(frame, passthrough_columns, schema)
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Apply ``transform`` to each group, filling missing output columns with nulls.

    Each group is loaded fully into memory, so ``keys`` must bound the group size.
    """
    ship_package(frame.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        chunks = transform(_concat_batches(group.to_batches()))
        return pa.Table.from_batches(
            (_to_record_batch(chunk, arrow_schema) for chunk in chunks), arrow_schema
        )

    return (
        frame.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    combine: Callable[[pa.RecordBatch, pa.RecordBatch], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``combine`` to each group present in both DataFrames and prepend the ``keys`` columns to its output.

    Each group is loaded fully into memory, so ``keys`` must bound the group size.
    """
    ship_package(left.sparkSession)
    output_schema = extend_schema(left, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        batches_by_side = [
            group.combine_chunks().to_batches()
            for group in (left_group, right_group)
            if group.num_rows
        ]
        combined = (
            combine(*map(_concat_batches, batches_by_side))
            if len(batches_by_side) == 2
            else None
        )
        if combined is None:
            return arrow_schema.empty_table()
        key_columns = {
            key: pa.repeat(left_group[key][0], row_count(combined)) for key in keys
        }
        return pa.table({**key_columns, **combined}, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both DataFrames share lineage.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, output_schema)
    )


def extend_schema(
    frame: DataFrame, column_names: Sequence[str], new_fields_ddl: str
) -> StructType:
    """Build a schema from the selected columns of ``frame``, followed by the fields in ``new_fields_ddl``."""
    return StructType(
        [frame.schema[name] for name in column_names]
        + StructType.fromDDL(new_fields_ddl).fields
    )


def row_count(columns: Columns) -> int:
    """Return the number of rows in ``columns``."""
    return len(next(iter(columns.values())))


def as_columns(batch: pa.RecordBatch) -> Columns:
    """Convert a record batch to a column mapping."""
    return dict(zip(batch.column_names, batch.columns))


def make_single_row(**values: Any) -> Columns:
    """Build a column mapping containing a single row."""
    return {name: [value] for name, value in values.items()}


def batch_rows_as_columns(
    rows: Iterable[tuple], column_names: Iterable[str], size: int
) -> Iterator[Columns]:
    """Convert row tuples to column mappings in batches of up to ``size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield dict(zip(column_names, zip(*chunk)))


def iter_equal_runs(values: pa.Array | np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of consecutive equal values."""
    run_ends = pc.run_end_encode(values).run_ends.to_pylist()
    return (slice(start, end) for start, end in pairwise([0, *run_ends]))


def merge_batches(
    batches: Iterable[pa.RecordBatch],
    max_rows: int = BATCH_ROWS,
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``max_rows`` or ``max_bytes``, dropping empty batches."""
    pending, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        n_bytes += batch.nbytes
        if n_rows >= max_rows or n_bytes >= max_bytes:
            yield _concat_batches(pending)
            pending, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield _concat_batches(pending)


def with_unknown_size(frame: DataFrame) -> DataFrame:
    """Invalidate the size estimate for the input of a Python UDF whose output is much larger.

    Spark estimates output size from input size, so terabytes read from a short list of paths would
    look small enough to broadcast. A union with an empty RDD makes the size unknown until runtime
    statistics are available.
    """
    return frame.unionByName(
        _empty_dataframe(frame.sparkSession), allowMissingColumns=True
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per SparkContext, unless it was loaded from an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = Workspace(spark, _PACKAGE.name).folder + ".zip"
    with storage.publish(path) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


@lru_cache(maxsize=4)
def _empty_dataframe(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), StructType())


def _to_record_batch(chunk: Columns, schema: pa.Schema) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(row_count(chunk), schema.field(name).type)
        for name in schema.names
        if name not in chunk
    }
    return pa.RecordBatch.from_pydict({**chunk, **null_columns}, schema)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
