"""Shared sink logic for routing each file's rows to its writer in sorted order.

Each file's header row (its entry in the file list) sorts before its data rows. The writer therefore knows
the name and length before the first batch and never buffers a whole file, and empty files are written too.

No task receives or sorts more than ``PART_ROWS`` positions of one file. Longer files are split into parts
that separate tasks sort and spill to shared storage, so the writer only has to concatenate them. Rows that
are already in sorted runs are spilled from their current partitions without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.functions.numbers import integer_divide, total
from shardalign.operators.joins import join_in_blocks
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    Columns,
    add_columns,
    extend_schema,
    map_partitions,
    make_single_row,
    iter_equal_runs,
    task_count,
)
from shardalign.runtime.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
    get_shared_folder,
)

PART_ROWS = 1 << 17

# Sentinel key that makes prelude rows sort before all files.
_PRELUDE = -1

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

# Writes one file from its file list entry and data batches, and returns its manifest values.
FileWriter = Callable[[dict[str, Any], Batches], Mapping[str, Any]]


def write_files(
    files: DataFrame,
    rows: DataFrame,
    writer: FileWriter,
    schema: str,
    *,
    key: str,
    order: Sequence[str],
    length: str,
    n_bytes: int | None = None,
    together: str | None = None,
    prelude: tuple[DataFrame, Callable[[Batches], None]] | None = None,
    details: DataFrame | None = None,
    columns: Sequence[Column | str] = (),
    in_runs: bool = False,
) -> DataFrame:
    """Call ``writer`` for each file in ``files`` with the ``rows`` that match its ``key``.

    Returns a manifest: ``files`` plus the values returned by ``writer``, as declared in ``schema``.

    Args:
        key: The column in both DataFrames that holds the non-negative file ID.
        order: The sort columns. The first is the zero-based row position.
        length: The column of ``files`` that holds the exclusive upper bound of the file's positions.
        n_bytes: The estimated total size of the files, used to choose the number of tasks. If omitted,
            the file lengths are summed and one task is used per ``PART_ROWS``.
        together: A column in both DataFrames. Files that share a non-null, non-negative value in it
            are written sequentially by the same task.
        prelude: Extra rows with the ``together`` column, and a callback that receives each group of them
            in that task before the group's files are written. Those files may have at most ``PART_ROWS`` rows.
        details: Extra columns for ``rows``, joined on ``key`` and ``order``. They are shuffled directly to the
            writer task and joined there. Cannot be combined with ``together``.
        columns: The columns passed to ``writer`` in addition to ``key``, by default all of them. They are
            computed after the shuffle, so a value used by several of them is shuffled only once.
        in_runs: Whether the partitions of ``rows`` contain long runs of consecutive positions, which are then
            used directly as file parts. Cannot be combined with ``together`` or ``details``.
    """
    spark, part_rows = files.sparkSession, PART_ROWS
    prelude_rows, handle_prelude = prelude or (None, None)
    if n_bytes is None:
        files, metrics = checkpoint_and_measure(files, n_rows=total(length))
        n_tasks = max(task_count(spark), metrics["n_rows"] // part_rows)
    else:
        n_tasks = task_count(spark, n_bytes)
    manifest_schema = extend_schema(files, files.columns, schema).toNullable()

    def write_file(batches: Batches) -> dict[str, Any]:
        first = next(batches)
        file = first["_file"][0].as_py()
        if file is None:
            raise ValueError(
                f"rows of {key} {first[key][0]} lie outside the planned files"
            )
        return {
            **file,
            **writer(
                file, (batch for batch in chain([first[1:]], batches) if batch.num_rows)
            ),
        }

    def write_or_spill(spill_folder: str, batches: Batches) -> Iterator[Columns]:
        for (file_id, part), part_batches in _group_sorted_batches(
            batches, key, "_part"
        ):
            if file_id == _PRELUDE:
                handle_prelude(part_batches)
                continue
            first, part_batches = peek(part_batches)
            file = first["_file"][0].as_py()
            spill_path = storage.join(spill_folder, f"{file_id}-{part}.arrow")
            if file is not None and file[length] <= part_rows:
                yield make_single_row(
                    number=file_id,
                    part=part,
                    spool=None,
                    written=write_file(part_batches),
                )
            else:
                _write_spill_file(part_batches, first.schema, spill_path)
                yield make_single_row(
                    number=file_id, part=part, spool=spill_path, written=None
                )

    def spill_runs(spill_folder: str, batches: Batches) -> Iterator[Columns]:
        for (file_id, _), part_batches in _group_sorted_batches(batches, key, "_part"):
            first, part_batches = peek(part_batches)
            start = first[order[0]][0].as_py()
            spill_path = storage.join(spill_folder, f"{file_id}-{start}.arrow")
            _write_spill_file(part_batches, first.schema, spill_path, compression="lz4")
            yield make_single_row(
                number=file_id, part=start, spool=spill_path, written=None
            )

    def merge_spills(batches: Batches) -> Iterator[Columns]:
        spilled = (
            chunk
            for batch in batches
            for path in batch["spool"].to_pylist()
            for chunk in _read_spill_file(path)
        )
        return (
            make_single_row(**write_file(file_batches))
            for _, file_batches in _group_sorted_batches(spilled, key)
        )

    result_schema = f"number bigint, part bigint, spool string, written {manifest_schema.simpleString()}"
    rows = rows.withColumn("_part", integer_divide(order[0], part_rows))
    if prelude_rows is not None:
        rows = rows.unionByName(
            prelude_rows.withColumns({key: F.lit(_PRELUDE), "_part": F.lit(0)}), True
        )
    if in_runs:
        sorted_rows = _assign_contiguous_parts(files, rows, key, order[0])
        handle_parts = spill_runs
    else:
        sorted_rows = _partition_and_sort_for_write(
            files, rows, details, key, order, together, n_tasks
        )
        handle_parts = write_or_spill
    if columns:
        sorted_rows = sorted_rows.select(key, "_part", "_file", *columns)
    with storage.temporary_folder(get_shared_folder(spark)) as folder:
        results = map_partitions(
            sorted_rows, partial(handle_parts, folder), result_schema
        )
        results, n_spills = checkpoint_and_count(results, "spool")
        manifest = results.filter(F.col("spool").isNull()).select("written.*")
        if not n_spills:
            return manifest
        spills = results.filter(F.col("spool").isNotNull()).repartitionByRange(
            n_spills, "number"
        )
        merged_manifest = map_partitions(
            spills.sortWithinPartitions("number", "part"), merge_spills, manifest_schema
        )
        return manifest.union(checkpoint(merged_manifest))


def write_blobs(blobs: DataFrame) -> DataFrame:
    """Write each row's ``content`` to its ``path`` and return the other columns plus ``n_bytes``."""

    def write_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes = []
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with storage.publish(path) as stream:
                sizes.append(stream.write(content.as_buffer()))
        yield {"n_bytes": sizes}

    return checkpoint(
        add_columns(blobs, write_batch, "n_bytes bigint", drop=["content"])
    )


def quarantine_files(files: DataFrame) -> DataFrame:
    """Rename the file at each ``path`` so that it is preserved but no longer read as data, and return the paths."""

    def quarantine_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                storage.quarantine_file(path)
            yield {"path": batch["path"]}

    return checkpoint(
        map_partitions(files.select("path"), quarantine_partition, "path string")
    )


def peek(items: Iterator[Item]) -> tuple[Item, Iterator[Item]]:
    """Return the first item and an iterator over all ``items``, including the first."""
    first = next(items)
    return first, chain([first], items)


def _partition_and_sort_for_write(
    files: DataFrame,
    rows: DataFrame,
    details: DataFrame | None,
    key: str,
    order: Sequence[str],
    together: str | None,
    n_tasks: int,
) -> DataFrame:
    shared_columns = [key] if together is None else [key, together]
    group_key = (
        F.col(key) if together is None else F.coalesce(together, -1 - F.col(key))
    )
    headers = files.select(
        *shared_columns,
        F.lit(0).alias("_part"),
        F.struct(*files.columns).alias("_file"),
    )
    if details is not None:
        # A header row has a null position, so the join sorts it first.
        part_keys = [key, "_part"]
        rows = headers.unionByName(rows, allowMissingColumns=True)
        details = details.withColumn("_part", integer_divide(order[0], PART_ROWS))
        return join_in_blocks(
            rows,
            details,
            [*part_keys, *order],
            "left",
            block=part_keys,
            n_tasks=n_tasks,
        )
    # Partitioning by the key itself would let Spark skip the shuffle when both sides are already
    # partitioned by it, and adaptive query execution may then coalesce the two sides differently.
    return (
        headers.unionByName(rows, allowMissingColumns=True)
        .repartition(n_tasks, F.xxhash64(group_key, "_part"))
        .sortWithinPartitions(group_key, key, "_part", F.col("_file").isNull(), *order)
    )


def _assign_contiguous_parts(
    files: DataFrame, rows: DataFrame, key: str, position_column: str
) -> DataFrame:
    """Union header and data rows without a shuffle, starting a new ``_part`` at each non-consecutive position."""
    headers = files.select(
        key, F.lit(-1).alias(position_column), F.struct(*files.columns).alias("_file")
    )
    rows = headers.unionByName(rows, allowMissingColumns=True)
    return rows.withColumn(
        "_part", F.col(position_column) - F.monotonically_increasing_id()
    )


def _group_sorted_batches(
    batches: Batches, *columns: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group the rows of sorted ``batches`` by ``columns``."""
    for column in columns:
        batches = _split_batches_by_column(batches, column)
    return groupby(
        batches, lambda batch: tuple(batch[column][0].as_py() for column in columns)
    )


def _split_batches_by_column(batches: Batches, name: str) -> Batches:
    return (batch[run] for batch in batches for run in iter_equal_runs(batch[name]))


def _write_spill_file(
    batches: Batches, schema: pa.Schema, path: str, compression: str | None = None
) -> None:
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with storage.publish(path) as stream, pa.ipc.new_stream(
        stream, schema, options=options
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)


def _read_spill_file(path: str) -> Batches:
    with storage.open_file(path) as file:
        yield from pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
