"""Backfill an aligned store from the image shards, embedding only the images that have no vector."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.paths import join_path
from shardalign.functions.vectors import has_shape
from shardalign.operators.addresses import with_slots
from shardalign.operators.images import embed_images
from shardalign.operators.joins import join_lookup, join_summary
from shardalign.operators.placement import repartition_by_block, compute_shard_layout
from shardalign.plans.embed import Inference
from shardalign.runtime.workspace import Workspace, checkpoint, transient_scratch
from shardalign.sinks.files import quarantine_files
from shardalign.sinks.npy import write_npy_shards
from shardalign.sources.npy import read_rows, scan_zero_rows
from shardalign.sources.parts import sum_file_bytes
from shardalign.sources.tars import index_samples, list_tars, read_members
from shardalign.store import ShardStore

_SAMPLE_KEY_COLUMNS = ["path", "sample_key"]


@dataclass(frozen=True)
class BackfillResult:
    """The ``filled`` slots with their ``tar_path`` and ``cause``, the ``manifest`` of written shards, and error reports."""

    filled: DataFrame
    manifest: DataFrame
    damaged_tars: DataFrame
    unusable_samples: DataFrame

    def read_back(self) -> DataFrame:
        """Return the ``filled`` slots with their current ``embedding``, read from the shard files."""
        paths = self.manifest.select("img_shard", "path")
        slots = join_summary(
            self.filled, paths, ["img_shard"], "inner", row_id=SLOT_COLUMNS
        )
        return read_rows(
            repartition_by_block(slots, *SLOT_COLUMNS, sum_file_bytes(self.manifest)),
            "path",
            "img_index",
        )


def backfill_embeddings(
    images: str,
    store: ShardStore,
    inference: Inference,
    *,
    index_width: int = INDEX_WIDTH,
    reports: str | None = None,
) -> BackfillResult:
    """Embed the images under ``images`` whose slot in ``store`` has no vector, and upsert the results.

    The ``cause`` is ``missing_shard``, ``missing_slot`` or ``zero`` (an all-zero row). A shard is treated as
    missing unless exactly one file has its number and contains float vectors of the model's dimension. When
    such a shard is written, its invalid files are quarantined with a ``.superseded`` suffix. A valid shard
    keeps its file name and its other rows, stored as floats of at least 32 bits.

    If several decodable images map to one slot, the first by archive path and sample key is kept. Unusable
    samples are reported as ``no_image``, ``bad_key`` or, only if they needed a vector, ``bad_image``.
    """
    workspace = Workspace(store.spark, "backfill", reports)
    embedding_dim = inference.model.width
    with transient_scratch():
        files = checkpoint(store.inventory())
        is_valid = (F.col("status") == "ok") & has_shape("row_shape", [embedding_dim])
        index = index_samples(
            list_tars(store.spark, images), image_endings=inference.codec.endings
        )
        error_reason = F.when(F.col("image_at").isNull(), "no_image").when(
            F.col("img_shard").isNull(), "bad_key"
        )
        samples = checkpoint(with_slots(index.rows, index_width))

        pending_samples = read_members(
            _find_samples_without_vectors(
                samples.filter(error_reason.isNull()), files.filter(is_valid)
            ),
            ["image"],
            index.n_bytes,
        )
        embedded = checkpoint(
            embed_images(
                pending_samples,
                "image",
                inference.model,
                batch_size=inference.batch_size,
                codec=inference.codec,
            )
        )
        first_sample = F.min(
            F.struct(
                F.col("path").alias("tar_path"), "sample_key", "cause", "embedding"
            )
        ).alias("first")
        deduplicated = checkpoint(
            embedded.dropna(subset="embedding")
            .groupBy(*SLOT_COLUMNS)
            .agg(first_sample)
            .select(*SLOT_COLUMNS, "first.*")
        )

        targets = compute_shard_layout(deduplicated).join(
            files.filter(is_valid).select("img_shard", "path"), "img_shard", "left"
        )
        dtype = np.promote_types(inference.dtype, np.float32)
        path = F.coalesce("path", join_path(store.folder, store.file_name))
        targets = targets.withColumns({"path": path, "dtype": F.lit(dtype.name)})
        quarantine_files(
            files.filter(~is_valid).join(targets, "img_shard", "left_semi")
        )
        manifest = write_npy_shards(targets, deduplicated, patch=True)

        undecodable = embedded.filter(F.col("embedding").isNull()).select(
            *_SAMPLE_KEY_COLUMNS, F.lit("bad_image")
        )
        unusable_samples = (
            samples.select(*_SAMPLE_KEY_COLUMNS, error_reason.alias("problem"))
            .dropna()
            .union(undecodable)
        )
        return BackfillResult(
            workspace.save(
                "filled", deduplicated.select(*SLOT_COLUMNS, "tar_path", "cause")
            ),
            workspace.save(
                "manifest",
                manifest.withColumn(
                    "n_bytes", F.col("n_rows") * embedding_dim * dtype.itemsize
                ),
            ),
            workspace.save("damaged_tars", index.problems),
            workspace.save("unusable_samples", unusable_samples),
        )


def _find_samples_without_vectors(samples: DataFrame, shards: DataFrame) -> DataFrame:
    """Return the ``samples`` that have no vector in the readable ``shards``, with a ``cause`` column.

    No vectors are shuffled.
    """
    zero_slots = (
        scan_zero_rows(shards, keep=["img_shard"])
        .toDF(*SLOT_COLUMNS)
        .withColumn("is_zero", F.lit(True))
    )
    samples = join_summary(
        samples,
        shards.select("img_shard", "n_rows"),
        ["img_shard"],
        "left",
        row_id=_SAMPLE_KEY_COLUMNS,
    )
    cause = (
        F.when(F.col("n_rows").isNull(), "missing_shard")
        .when(F.col("img_index") >= F.col("n_rows"), "missing_slot")
        .when(F.col("is_zero"), "zero")
    )
    classified = join_lookup(
        samples, zero_slots, SLOT_COLUMNS, "left", row_id=_SAMPLE_KEY_COLUMNS
    ).withColumn("cause", cause)
    return classified.dropna(subset="cause").drop("n_rows", "is_zero")
