"""Distribute file reads across tasks, dividing large files into splits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.numbers import integer_divide, total
from shardalign.runtime.tasks import (
    Columns,
    get_conf_bytes,
    extend_schema,
    map_partitions,
    with_unknown_size,
    row_count,
    task_count,
)

# One row of a file listing, keyed by column name.
FileRow = dict[str, Any]


@dataclass(frozen=True)
class FolderScan:
    """The rows read from a folder, and a ``path, problem`` report of invalid files."""

    rows: DataFrame
    problems: DataFrame


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The size that files are cut to: ``spark.sql.files.maxPartitionBytes``."""
    return get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def sum_file_bytes(files: DataFrame) -> int:
    """Return the sum of ``n_bytes`` over ``files``."""
    return files.agg(total("n_bytes")).collect()[0][0]


def split_files(files: DataFrame, size: Column | str = "n_bytes") -> DataFrame:
    """Explode each file into one row per split (``part`` of ``n_parts``) so large files can be read in parallel."""
    n_splits = integer_divide(size, get_max_partition_bytes(files.sparkSession)) + 1
    split_index = F.explode(F.sequence(F.lit(0), n_splits - 1))
    return files.select("*", n_splits.alias("n_parts"), split_index.alias("part"))


def share(part: FileRow, n_items: int) -> range:
    """Return the range of a file's ``n_items`` rows, row groups or bytes assigned to the split ``part``."""
    split_index = part["part"]
    n_splits = part["n_parts"]
    return range(
        n_items * split_index // n_splits, n_items * (split_index + 1) // n_splits
    )


def read_files(
    files: DataFrame,
    read: Callable[[FileRow], Iterable[Columns]],
    schema: str,
    *,
    keep: Sequence[str],
    n_bytes: int,
) -> DataFrame:
    """Call ``read`` on every row of ``files``, prepending the file's ``keep`` columns to each output row.

    ``n_bytes`` is the estimated total input size, which determines the number of tasks.
    """
    keep = list(keep)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for i, file in enumerate(batch.to_pylist()):
                for chunk in read(file):
                    indexes = pa.array(np.full(row_count(chunk), i))
                    yield {
                        **{name: batch[name].take(indexes) for name in keep},
                        **chunk,
                    }

    partitioned_files = with_unknown_size(
        files.repartition(task_count(files.sparkSession, n_bytes))
    )
    return map_partitions(
        partitioned_files, read_partition, extend_schema(files, keep, schema)
    )
