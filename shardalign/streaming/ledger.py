"""Track the current version of each slot in a store without duplicating the vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardalign.columns import SLOT_COLUMNS
from shardalign.functions.paths import join_path, format_numbered_name
from shardalign.operators.placement import compute_shard_layout
from shardalign.runtime import storage
from shardalign.runtime.tasks import Columns, as_columns
from shardalign.runtime.workspace import checkpoint
from shardalign.sinks.parquet import write_parquet_shards
from shardalign.sources.listing import list_files_with_total_size, filter_numbered_files
from shardalign.sources.parts import FileRow, read_files


class SlotVersionStore:
    """Stores the current ``version`` columns of each slot in one Parquet file per shard.

    ``best`` resolves conflicts between two versions: ``greatest`` or ``least``. A batch reads and
    rewrites only the files of the affected shards, regardless of the total store size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: str,
        best: Callable[..., Column],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = f"img_shard bigint, img_index bigint, {version}"
        self._version = StructType.fromDDL(version).names
        self._best = best
        storage.make_folder(folder)

    def winners(self) -> DataFrame:
        """Return the slot and version of every stored vector.

        Avoids Spark's built-in reader, which would split the many small files across too many tasks.
        """
        files, n_bytes = list_files_with_total_size(
            self._spark, self._folder, suffix=".parquet"
        )
        ledger_files = filter_numbered_files(files, ".parquet", "ledger_").select(
            "path"
        )
        return read_files(
            ledger_files, _read_if_exists, self._schema, keep=[], n_bytes=n_bytes
        )

    def settle(self, updates: DataFrame, store: Callable[[DataFrame], object]) -> None:
        """Call ``store`` with the new or superseding ``updates``, then commit their versions.

        Expects one update per slot. If the run stops before the commit, a replay applies the same updates.
        """
        file_name = format_numbered_name("ledger_", "img_shard", ".parquet")
        path = join_path(self._folder, file_name).alias("path")
        existing = read_files(
            updates.select(path).distinct(),
            _read_if_exists,
            self._schema,
            keep=[],
            n_bytes=0,
        )
        version = F.struct(*self._version)
        merged = checkpoint(
            updates.withColumn("offered", version)
            .join(
                existing.select(*SLOT_COLUMNS, version.alias("held")),
                SLOT_COLUMNS,
                "full",
            )
            .withColumn("winner", self._best("offered", "held"))
        )
        store(
            merged.filter(~F.col("winner").eqNullSafe(F.col("held"))).select(
                *updates.columns
            )
        )
        write_parquet_shards(
            compute_shard_layout(merged).select("*", path),
            merged.select(*SLOT_COLUMNS, "winner.*"),
        )


def _read_if_exists(ledger: FileRow) -> Iterator[Columns]:
    if storage.exists(ledger["path"]):
        with storage.open_file(ledger["path"]) as file:
            yield from map(
                as_columns, pq.ParquetFile(file).iter_batches(use_threads=False)
            )
