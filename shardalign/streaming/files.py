"""Streaming jobs that process files as they arrive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.numbers import total
from shardalign.functions.paths import (
    base_name,
    parse_file_number,
    parent_path,
    join_path,
)
from shardalign.operators.files import pairing_status
from shardalign.operators.numbering import add_row_numbers
from shardalign.operators.placement import resolve_claims
from shardalign.plans.embed import Inference, embed_tars
from shardalign.runtime.tasks import tasks_for
from shardalign.runtime.workspace import (
    Workspace,
    checkpoint,
    checkpoint_and_measure,
    qualify_path,
)
from shardalign.sinks.pairs import pair_paths
from shardalign.sources.pairs import FILES_SCHEMA, REPORT_SCHEMA, inspect_pairs
from shardalign.sources.routes import plan_routes
from shardalign.store import ShardStore
from shardalign.streaming.base import StreamJob
from shardalign.streaming.ledger import SlotVersionStore

ARRIVALS_SCHEMA = "path string, n_bytes bigint, modified_at timestamp_ntz"

_SIDES = ("embedding", "metadata")


def watch_folder(
    spark: SparkSession, folder: str, *, max_files: int = 10_000
) -> DataFrame:
    """Stream file arrival events by listing ``folder``, at most ``max_files`` per micro-batch.

    Spark's listing skips zero-byte files. To report those as corrupt, feed the jobs from
    storage event notifications instead.
    """
    folder = qualify_path(spark, folder)
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    return files.select(
        join_path(folder, base_name("path")).alias("path"),
        F.col("length").alias("n_bytes"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
    )


class PairWatcher(StreamJob):
    """Tracks arrival times per file ID in the ``embeddings`` and ``metadata`` folders."""

    def __init__(
        self, spark: SparkSession, embeddings: str, metadata: str, state_folder: str
    ) -> None:
        super().__init__(spark, state_folder)
        self._folders = qualify_path(spark, embeddings), qualify_path(spark, metadata)
        self._pairs = self.change_log(
            "pairs",
            "file_id bigint, embeddings_at timestamp_ntz, metadata_at timestamp_ntz,"
            " ready_at timestamp_ntz, wait_seconds bigint, status string",
            key=["file_id"],
        )

    def pairs(self) -> DataFrame:
        """Return the current state of each file ID. ``ready_at`` is null until both files arrive."""
        return self._pairs.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        files = _filter_delivery_files(stream, *self._folders)
        pair_states = files.groupBy("file_id").agg(
            F.min(_when_side("embedding", F.col("modified_at"))).alias("embeddings_at"),
            F.min(_when_side("metadata", F.col("modified_at"))).alias("metadata_at"),
            pairing_status(*map(_capped_path_count, _SIDES)).alias("status"),
        )
        wait_time = F.abs(F.col("embeddings_at") - F.col("metadata_at"))
        ready_at = F.when(
            wait_time.isNotNull(), F.greatest("embeddings_at", "metadata_at")
        )
        return pair_states.withColumns(
            {"ready_at": ready_at, "wait_seconds": wait_time.cast("bigint")}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._pairs.append(batch, batch_id)


class FileReorderer(StreamJob):
    """Incrementally aligns ``store`` as files arrive in two folders in chronological order.

    Each pair uses the earliest file on each side and is validated once, when both have arrived.
    Its rows are then upserted, keeping the lowest source position per slot, so the result is
    independent of pair order and batch boundaries. Only changed shards are rewritten, and the
    task count scales with the batch's files to avoid idle tasks on small batches.
    """

    def __init__(
        self,
        embeddings: str,
        metadata: str,
        store: ShardStore,
        state_folder: str,
        *,
        row_shape: Sequence[int],
        index_width: int = INDEX_WIDTH,
    ) -> None:
        super().__init__(store.spark, state_folder)
        self._folders = qualify_path(self.spark, embeddings), qualify_path(
            self.spark, metadata
        )
        self._store = store
        self._row_shape = row_shape
        self._index_width = index_width
        # Upper bound on the size of a rewritten shard: a full shard of 64-bit floats.
        self._max_shard_bytes = 10**index_width * math.prod(row_shape) * 8
        self._files = self.change_log(
            "files", f"{ARRIVALS_SCHEMA}, side string, file_id bigint", key=["path"]
        )
        self._report = self.change_log("pairs", REPORT_SCHEMA, key=["file_id"])
        self._ledger = SlotVersionStore(
            self.spark, self.path("ledger"), "file_id bigint, row_pos bigint", F.least
        )

    def report(self) -> DataFrame:
        """Return one validation result per pair, with ``success`` and the failure ``reason``."""
        return self._report.current()

    def waiting(self) -> DataFrame:
        """Return the files whose matching file has not arrived yet."""
        return self._files.current().join(self.report(), "file_id", "left_anti")

    def placements(self) -> DataFrame:
        """Return the source position of every occupied slot."""
        return self._ledger.winners()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_delivery_files(stream, *self._folders)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = checkpoint(batch)
        self._files.append(batch, batch_id)
        file_ids = batch.select("file_id")
        pending = self._files.matching(file_ids).join(
            self._report.matching(file_ids, batch_id), "file_id", "left_anti"
        )
        pairs, sizes = checkpoint_and_measure(
            _pair_earliest_files(pending),
            n_files=2 * F.count("*"),
            n_bytes=total("metadata_bytes"),
        )
        with tasks_for(**sizes):
            inspection = inspect_pairs(pairs, sizes["n_bytes"], self._index_width)
        report = inspection.report(Workspace(self.spark, "batch"), self._row_shape)

        def patch_store(placements: DataFrame) -> None:
            routes = plan_routes(placements, report)
            self._store.patch(routes.vectors(), layout=routes.layout(), dtype=None)

        with tasks_for(
            report.n_succeeded + report.n_shards,
            report.n_bytes + report.n_shards * self._max_shard_bytes,
        ):
            self._ledger.settle(
                resolve_claims(report.describe(inspection.addresses)), patch_store
            )
        self._report.append(report.pairs, batch_id)


class TarEmbedder(StreamJob):
    """Embeds incoming tar archives, writing one file pair per archive to ``output``.

    File IDs are assigned in batch and path order, so replaying a batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, output: str, state_folder: str, inference: Inference
    ) -> None:
        super().__init__(spark, state_folder)
        self._output = qualify_path(spark, output)
        self._inference = inference
        self._pairs = self.change_log(
            "pairs",
            f"file_id bigint, tar_path string, n_rows bigint, {FILES_SCHEMA}",
            key=["file_id"],
        )

    def pairs(self) -> DataFrame:
        """Return the manifest of all pairs written so far, each with its ``tar_path``."""
        return self._pairs.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("path").endswith(".tar")).select("path", "n_bytes")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        paths = checkpoint(batch.dropDuplicates(["path"]))
        processed = self._pairs.matching(
            paths.select(F.col("path").alias("tar_path")), batch_id
        )
        new_paths = paths.join(
            processed.select(F.col("tar_path").alias("path")), "path", "left_anti"
        )
        tars = add_row_numbers(new_paths, ["path"]).withColumn(
            "file_id", F.col("row_no") + self._pairs.n_appended(batch_id)
        )
        targets = tars.select("file_id", F.col("path").alias("tar_path"))
        targets = targets.withColumns(pair_paths(self._output))
        run = embed_tars(tars, targets, self._inference, reports=self.path("reports"))
        self._pairs.append(run.manifest, batch_id)


def _filter_delivery_files(
    arrivals: DataFrame, embeddings: str, metadata: str
) -> DataFrame:
    """Filter ``arrivals`` to numbered files in either folder, adding ``side`` and ``file_id``."""
    embedding_id, metadata_id = (
        F.when(
            parent_path("path") == folder.rstrip("/"), parse_file_number("path", suffix)
        )
        for folder, suffix in ((embeddings, ".npy"), (metadata, ".parquet"))
    )
    side = F.when(embedding_id.isNotNull(), "embedding").otherwise("metadata")
    files = arrivals.withColumns(
        {"side": side, "file_id": F.coalesce(embedding_id, metadata_id)}
    )
    return files.filter(F.col("file_id").isNotNull())


def _when_side(side: str, value: Column) -> Column:
    return F.when(F.col("side") == side, value)


def _capped_path_count(side: str) -> Column:
    """Count distinct paths for ``side``, capped at 2. Streaming does not support distinct aggregates."""
    paths = _when_side(side, F.col("path"))
    return (
        F.when(F.min(paths).isNull(), 0)
        .when(F.min(paths) == F.max(paths), 1)
        .otherwise(2)
    )


def _pair_earliest_files(files: DataFrame) -> DataFrame:
    """Pair the earliest embedding and metadata files per file ID, dropping incomplete pairs."""
    sort_key = F.struct("modified_at", "path")
    aggregates = [
        F.min_by(column, _when_side(side, sort_key)).alias(f"{side}_{name}")
        for side in _SIDES
        for name, column in (("path", "path"), ("bytes", "n_bytes"))
    ]
    return (
        files.groupBy("file_id")
        .agg(*aggregates)
        .dropna()
        .withColumn("status", F.lit("paired"))
    )
