"""Shared building blocks for streaming jobs: checkpointing and result tables with idempotent batch writes."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shardalign.operators.joins import join_summary
from shardalign.runtime import storage
from shardalign.runtime.tasks import ship_package
from shardalign.runtime.workspace import Workspace, qualify_path, transient_scratch

# Number of segments in one size tier that are compacted into a single segment of the next tier.
SEGMENTS_PER_MERGE = 8


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``state_folder``.

    Spark replays the last micro-batch after a failure, so :meth:`apply` must be idempotent.
    """

    def __init__(self, spark: SparkSession, state_folder: str) -> None:
        self.spark = spark
        self.state_folder = qualify_path(spark, state_folder)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations. Aggregations run in update mode and emit only changed rows."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from :meth:`prepare` and write the results."""

    def start(
        self, stream: DataFrame, *, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval`` or, by default, running until caught up."""
        ship_package(self.spark)
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data available in ``stream`` since the last checkpoint, then stop."""
        self.start(stream).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the state folder."""
        return storage.join(self.state_folder, name)

    def change_log(self, name: str, schema: str, key: Sequence[str]) -> ChangeLog:
        """Return the change log table ``name`` in the state folder."""
        return ChangeLog(self.spark, self.path(name), schema, key)

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with transient_scratch():
            self.apply(batch, batch_id)


class ChangeLog:
    """A log-structured table of Parquet segments whose reads return the latest row per key.

    Each batch appends a segment, and replaying the batch replaces it. Size-tiered compaction merges segments
    down to one row per key, so the segment count grows logarithmically with the number of batches. The
    ``segments.json`` manifest lists the active segments; all others are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, batch_id bigint"
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._list = storage.join(folder, "segments.json")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows``, which must be unique by key, as the segment for ``batch_id``."""
        segments = self._segments(batch_id)
        while (
            len(tail := segments[-SEGMENTS_PER_MERGE:]) == SEGMENTS_PER_MERGE
            and tail[0]["size"] == tail[-1]["size"]
        ):
            compacted_df = self._latest(self._read(tail)).orderBy(*self._key)
            segments[-SEGMENTS_PER_MERGE:] = self._write(
                compacted_df, tail[-1]["batch_id"], tail[0]["size"] + 1
            )
        storage.write_json(self._list, segments + self._write(rows, batch_id, 0))

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally considering only batch IDs less than ``before``."""
        return self._latest(self._read(self._segments(before)))

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join :meth:`current` to the single-column ``lookup_df``. That column must be immutable per key.

        Segments outside the lookup's min/max range are skipped, and only matching rows are aggregated.
        """
        (join_key,) = lookup_df.columns
        min_value, max_value, n_values = lookup_df.agg(
            F.min(join_key), F.max(join_key), F.count("*")
        ).collect()[0]
        in_range_df = self._read(self._segments(before)).filter(
            F.col(join_key).between(min_value, max_value)
        )
        return self._latest(
            join_summary(
                in_range_df,
                lookup_df,
                [join_key],
                "left_semi",
                row_id=self._key,
                n_rows=n_values,
            )
        )

    def n_appended(self, before: int) -> int:
        """Count the rows appended with batch IDs less than ``before``. Only valid if keys never repeat."""
        return sum(segment["n_rows"] for segment in self._segments(before))

    def _segments(self, before: int | None) -> list[dict]:
        segments = storage.read_json(self._list) if storage.exists(self._list) else []
        return [
            segment
            for segment in segments
            if before is None or segment["batch_id"] < before
        ]

    def _read(self, segments: list[dict]) -> DataFrame:
        paths = [
            storage.join(self._folder, segment["name"], "rows") for segment in segments
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, log_df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._columns), "batch_id").alias("latest")
        return log_df.groupBy(*self._key).agg(latest).select("latest.*")

    def _write(self, rows: DataFrame, batch_id: int, size: int) -> list[dict]:
        """Write a segment and return a list with its manifest entry, or an empty list if it has no rows."""
        workspace = Workspace(self._spark, "segment", self._folder)
        segment_df = rows.select(
            *self._columns, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        _, counts = workspace.save_and_count("rows", segment_df, n_rows=F.lit(True))
        segment = {
            "name": posixpath.basename(workspace.folder),
            "batch_id": batch_id,
            "size": size,
            **counts,
        }
        return [segment] if counts["n_rows"] else []
