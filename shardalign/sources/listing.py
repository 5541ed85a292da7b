"""Distributed file listing. Tasks list folders into DataFrames, one level of subfolders at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.numbers import total
from shardalign.functions.paths import parse_file_number
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    BATCH_ROWS,
    Columns,
    batch_rows_as_columns,
    map_partitions,
    with_unknown_size,
    task_count,
)
from shardalign.runtime.workspace import checkpoint_and_measure, qualify_path


def list_files(
    spark: SparkSession,
    *folders: str,
    recursive: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Return a snapshot of the files in ``folders``: ``folder``, relative ``name``, ``path`` and ``n_bytes``.

    Unlike Spark's own listing, this includes hidden files, as well as zero-byte files, which must be
    reported as corrupt.
    """
    return list_files_with_total_size(
        spark, *folders, recursive=recursive, missing_ok=missing_ok
    )[0]


def list_files_with_total_size(
    spark: SparkSession,
    *folders: str,
    suffix: str = "",
    recursive: bool = False,
    missing_ok: bool = False,
) -> tuple[DataFrame, int]:
    """Return the :func:`list_files` listing and the total size in bytes of the files ending in ``suffix``."""
    folders = sorted({_normalize_folder_path(spark, folder) for folder in folders})
    existing = [folder for folder in folders if storage.exists(folder)]
    if existing != folders and not missing_ok:
        raise FileNotFoundError(
            f"no such folder: {', '.join(sorted({*folders} - {*existing}))}"
        )

    folder = F.get(F.lit(existing).cast("array<string>"), F.col("id").cast("int"))
    pending = spark.range(len(existing), numPartitions=max(1, len(existing))).select(
        folder, F.lit("")
    )
    is_folder = F.col("n_bytes").isNull()
    files_by_level = []
    n_bytes = 0
    while True:
        tasks = with_unknown_size(pending.toDF("folder", "prefix"))
        entries, metrics = checkpoint_and_measure(
            map_partitions(
                tasks,
                _list_folder_batches,
                "folder string, name string, n_bytes bigint",
            ),
            n_folders=F.count_if(is_folder),
            n_bytes=total(F.when(F.col("name").endswith(suffix), F.col("n_bytes"))),
        )
        files_by_level.append(entries.filter(~is_folder))
        n_bytes += metrics["n_bytes"]
        if not (recursive and metrics["n_folders"]):
            path = F.concat_ws("/", "folder", "name").alias("path")
            return (
                reduce(DataFrame.union, files_by_level).select(
                    "folder", "name", path, "n_bytes"
                ),
                n_bytes,
            )
        pending = entries.filter(is_folder).select(
            "folder", F.concat("name", F.lit("/"))
        )
        if metrics["n_folders"] > len(existing):
            pending = pending.repartition(min(metrics["n_folders"], task_count(spark)))


def find_file(spark: SparkSession, *folders: str, where: Column) -> str | None:
    """Return the first name, in sort order, of the files in ``folders`` matching ``where``. Skips missing folders."""
    if not any(storage.exists(qualify_path(spark, folder)) for folder in folders):
        return None
    first_match = (
        list_files(spark, *folders, missing_ok=True)
        .filter(where)
        .orderBy("name")
        .first()
    )
    return None if first_match is None else first_match.name


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Filter a listing to the files listed from ``folder``."""
    return files.filter(
        F.col("folder") == _normalize_folder_path(files.sparkSession, folder)
    )


def filter_numbered_files(
    files: DataFrame, suffix: str, prefix: str | None = None, *, bare: bool = False
) -> DataFrame:
    """Keep the files for which :func:`parse_file_number` finds a number, and add it as ``file_id``."""
    files_with_id = files.withColumn(
        "file_id", parse_file_number("name", suffix, prefix, bare=bare)
    )
    return files_with_id.filter(F.col("file_id").isNotNull())


def _list_folder_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    entries = (
        (row["folder"], row["prefix"] + name, n_bytes)
        for batch in batches
        for row in batch.to_pylist()
        for name, n_bytes in storage.list_folder(
            storage.join(row["folder"], row["prefix"])
        )
    )
    return batch_rows_as_columns(entries, ["folder", "name", "n_bytes"], BATCH_ROWS)


def _normalize_folder_path(spark: SparkSession, folder: str) -> str:
    return qualify_path(spark, folder).rstrip("/")
