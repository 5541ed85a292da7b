"""Reorder a dataset of embedding and metadata files into one file per image shard.

Row placement is planned from the keys alone. Most shards come from a single input file, which the
writer task reads directly, so their vectors are never shuffled. All other vectors are read once,
in file order, and shuffled once at their stored precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.errors import DeliveryError
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.paths import OUTPUT_SHARD_WIDTH
from shardalign.operators.files import limit_complete_pairs
from shardalign.operators.placement import MAX_PRIMARY_FILE_BYTES, validate_index_bounds
from shardalign.runtime.workspace import Workspace
from shardalign.sources.pairs import (
    DEFAULT_FORMAT,
    DeliveryListing,
    DeliveryFormat,
    inspect_pairs,
)
from shardalign.sources.routes import plan_routes
from shardalign.store import ShardStore


@dataclass(frozen=True)
class ReorderRun:
    """Result of a reorder: the output ``store``, its ``manifest``, a per-pair ``report`` and each slot's source.

    ``conflicts`` lists the shards that were skipped because their vectors differ in shape, and
    ``n_bytes`` is the total size of the embedding files that passed validation.
    """

    store: ShardStore
    manifest: DataFrame
    report: DataFrame
    placements: DataFrame
    conflicts: DataFrame
    n_succeeded: int
    n_failed: int
    n_conflicts: int
    n_bytes: int

    def read_back(
        self, shard_size: int | None = None, element_type: str = "float"
    ) -> DataFrame:
        """Read every written slot with its ``is_filled`` flag and stored ``embedding``."""
        slots = self.placements.select(*SLOT_COLUMNS)
        return self.store.read_aligned(
            slots, shard_size, element_type=element_type, n_bytes=self.n_bytes
        )


def reorder_folder(
    spark: SparkSession,
    embeddings: str,
    metadata: str,
    output: str,
    *,
    index_width: int = INDEX_WIDTH,
    output_shard_width: int = OUTPUT_SHARD_WIDTH,
    limit: int | None = None,
    form: DeliveryFormat = DEFAULT_FORMAT,
    row_shape: Sequence[int] | None = None,
    shard_size: int | None = None,
    dtype: str | None = None,
    skip_unpaired: bool = False,
    strict: bool = False,
    overwrite: bool = False,
    max_shard_rows: int | None = None,
    max_home_bytes: int = MAX_PRIMARY_FILE_BYTES,
    reports: str | None = None,
) -> ReorderRun:
    """Write each vector to the shard and row encoded in its key, zero-filling any gaps.

    All validation runs before any shard is written. Invalid pairs are skipped entirely and
    reported. Rows are deduplicated by key, keeping the first by file and position. Each shard
    keeps its own row shape; shards with conflicting shapes are reported and skipped.

    Args:
        embeddings: Folder of ``*_N.npy`` files.
        metadata: Folder of ``*_N.parquet`` files with an ``image_path`` or ``key`` column.
        output: Folder for the ``img_emb_<shard>.npy`` files.
        index_width: Number of trailing key digits that encode the index.
        output_shard_width: Number of digits for the shard number in output file names.
        limit: Maximum number of complete pairs to process, lowest numbers first; no others are opened.
        form: Whether to accept unprefixed numeric file names, integer vectors and stored positions.
        row_shape: Expected vector shape; pairs with any other shape are skipped.
        shard_size: Pad every shard with zeros to this length.
        dtype: Output float type; defaults to the narrowest type that can represent each shard's inputs.
        skip_unpaired: Report file numbers without exactly one file on each side instead of aborting.
        strict: Abort if any pair fails, shapes conflict or multiple rows map to the same slot.
        overwrite: Replace existing shards of the same number instead of rejecting the output folder.
        max_shard_rows: Abort if a shard would exceed this length, which suggests ``index_width`` is too large.
        max_home_bytes: Maximum size of an input file that a task may hold in memory. Vectors from
            larger files are read in chunks and shuffled.
        reports: Folder for the saved report.
    """
    store = ShardStore(spark, output, output_shard_width)
    store.check_writable(overwrite)
    listing = DeliveryListing.at(spark, embeddings, metadata, form)
    pairs = listing.pairs()
    if not skip_unpaired:
        _require_complete_pairs(pairs)
    pairs = pairs if limit is None else limit_complete_pairs(pairs, limit)
    inspection = inspect_pairs(pairs, listing.metadata_bytes, index_width, form=form)

    workspace = Workspace(spark, "reorder", reports)
    report = inspection.report(workspace, row_shape)
    workspace.save_summary(n_succeeded=report.n_succeeded, n_failed=report.n_failed)
    if strict and (report.n_failed or not report.n_succeeded):
        raise DeliveryError(
            f"{report.n_failed} pairs failed, {report.n_succeeded} passed; see {workspace.folder}"
        )

    routes = plan_routes(inspection.addresses, report, max_home_bytes)
    placements = routes.placements()
    conflicts = routes.conflicts()
    layout = routes.layout()
    validate_index_bounds(
        placements, index_width, max_shard_rows if shard_size is None else shard_size
    )
    if routes.n_conflicts:
        conflicts = workspace.save("shape_conflicts", conflicts)
        if strict:
            raise DeliveryError(
                f"{routes.n_conflicts} shards mix row shapes; see {workspace.folder}"
            )
    if strict and routes.n_contested:
        _raise_duplicate_slot_error(placements)
    if shard_size is not None:
        layout = layout.withColumn("n_slots", F.lit(shard_size).cast("bigint"))
    manifest = store.write(
        routes.vectors(),
        layout=layout,
        dtype=dtype,
        n_bytes=report.n_bytes,
        overwrite=overwrite,
    )
    counts = report.n_succeeded, report.n_failed, routes.n_conflicts, report.n_bytes
    return ReorderRun(store, manifest, report.pairs, placements, conflicts, *counts)


def _require_complete_pairs(pairs: DataFrame) -> None:
    unpaired = pairs.filter(F.col("status") != "paired").orderBy("file_id").first()
    if unpaired is not None:
        raise DeliveryError(
            f"file number {unpaired.file_id} is unpaired: {unpaired.status}"
        )


def _raise_duplicate_slot_error(placements: DataFrame) -> None:
    slot = placements.filter(F.col("n_claims") > 1).orderBy(*SLOT_COLUMNS).first()
    raise DeliveryError(
        f"{slot.n_claims} rows claim index {slot.img_index} of shard {slot.img_shard}"
    )
