"""Jobs that join tar shard samples with their embeddings or repack them in key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.formats.images import PPM
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.vectors import is_zero
from shardalign.operators.addresses import get_slot_claims, with_slots
from shardalign.operators.joins import join_lookup, join_summary
from shardalign.operators.placement import compute_shard_layout
from shardalign.plans.export import ExportResult
from shardalign.runtime.workspace import Workspace, checkpoint
from shardalign.sinks.tars import check_no_tars, write_tar_shards
from shardalign.sources.metadata import read_metadata_folder
from shardalign.sources.tars import MEMBER_TYPES, index_samples, list_tars, read_members
from shardalign.store import ShardStore

_SAMPLE_KEY_COLUMNS = ["path", "sample_key"]


def repack_tars(
    spark: SparkSession,
    images_dir: str,
    output_dir: str,
    *,
    index_width: int = INDEX_WIDTH,
    image_extension: str = PPM.extension,
    reports: str | None = None,
) -> ExportResult:
    """Repack the valid samples under ``images_dir`` into one archive per shard, in index order.

    Samples are rejected with the reason ``no_image``, ``bad_key`` or ``duplicate_slot``.
    Deduplication keeps the first sample for each slot, ordered by archive path and key.
    """
    check_no_tars(spark, output_dir)
    index = index_samples(list_tars(spark, images_dir), image_endings=[image_extension])
    invalid_reason = F.when(F.col("image_at").isNull(), "no_image").when(
        F.col("img_shard").isNull(), "bad_key"
    )
    samples = checkpoint(
        with_slots(index.rows, index_width).withColumn("reason", invalid_reason)
    )
    duplicate_slots = (
        samples.filter(F.col("reason").isNull())
        .groupBy(*SLOT_COLUMNS)
        .agg(
            F.min(F.struct(*_SAMPLE_KEY_COLUMNS)).alias("winner"),
            F.count("*").alias("n_claims"),
        )
        .filter(F.col("n_claims") > 1)
    )
    duplicate_reason = F.when(
        F.struct(*_SAMPLE_KEY_COLUMNS) != F.col("winner"), "duplicate_slot"
    )
    samples = join_lookup(
        samples, duplicate_slots, SLOT_COLUMNS, "left", row_id=_SAMPLE_KEY_COLUMNS
    )
    samples = checkpoint(
        samples.withColumn("reason", F.coalesce("reason", duplicate_reason)).drop(
            "winner", "n_claims"
        )
    )

    workspace = Workspace(spark, "repack", reports)
    workspace.save("damaged_tars", index.problems)
    workspace.save("members_passed_over", index.passed_over)
    rejected_samples = samples.filter(F.col("reason").isNotNull()).select(
        *_SAMPLE_KEY_COLUMNS, "reason"
    )
    valid_samples = samples.filter(F.col("reason").isNull()).drop("reason")
    manifest = write_tar_shards(
        compute_shard_layout(valid_samples),
        read_members(valid_samples, list(MEMBER_TYPES), index.n_bytes).drop("path"),
        output_dir,
        image_extension=image_extension,
    )
    return ExportResult(manifest, workspace.save("samples_left_out", rejected_samples))


def join_images_with_embeddings(
    images_dir: str,
    store: ShardStore,
    *,
    members: tuple[str, ...] = ("image", "caption"),
    claimed: DataFrame | None = None,
    index_width: int = INDEX_WIDTH,
    image_endings: Sequence[str] = PPM.endings,
) -> DataFrame:
    """Join each sample under ``images_dir`` that has an image and a valid key to its stored vector.

    ``status`` is ``embedded``, ``filled`` for a gap, or ``missing`` if the slot is not in the store.
    Gaps are the slots not in ``claimed``; if it is omitted, every zero vector counts as a gap.
    Tasks read images and vectors by position, so neither is shuffled.
    """
    index = index_samples(
        list_tars(store.spark, images_dir), image_endings=image_endings
    )
    samples = get_slot_claims(
        index.rows.filter(F.col("image_at").isNotNull()), index_width
    )
    if claimed is not None:
        claimed_slots = claimed.select(*SLOT_COLUMNS, F.lit(True).alias("is_claimed"))
        samples = join_lookup(
            samples, claimed_slots, SLOT_COLUMNS, "left", row_id=_SAMPLE_KEY_COLUMNS
        )
    shard_lengths = (
        store.headers().filter(F.col("status") == "ok").select("img_shard", "n_rows")
    )
    samples = join_summary(
        samples, shard_lengths, ["img_shard"], "left", row_id=_SAMPLE_KEY_COLUMNS
    )

    joined = store.attach_vectors(
        read_members(samples, members, index.n_bytes),
        F.col("img_index") < F.col("n_rows"),
    )
    is_gap = is_zero("embedding") if claimed is None else F.col("is_claimed").isNull()
    status = (
        F.when(F.col("embedding").isNull(), "missing")
        .when(is_gap, "filled")
        .otherwise("embedded")
    )
    return joined.select(
        *_SAMPLE_KEY_COLUMNS, *members, status.alias("status"), "embedding"
    )


def compute_embedding_coverage(
    spark: SparkSession,
    images_dir: str,
    metadata_dir: str,
    *,
    image_endings: Sequence[str] = PPM.endings,
) -> DataFrame:
    """Return ``n_images``, ``n_listed`` (images found in any metadata file) and ``missing_keys`` per archive."""
    tars = list_tars(spark, images_dir)
    samples = index_samples(tars, image_endings=image_endings).rows
    keys = read_metadata_folder(spark, metadata_dir, schema="").rows
    listed_keys = keys.select("sample_key", F.lit(True).alias("is_listed")).distinct()
    image_samples = samples.filter(F.col("image_at").isNotNull()).select(
        *_SAMPLE_KEY_COLUMNS
    )
    joined = join_lookup(
        image_samples, listed_keys, ["sample_key"], "left", row_id=_SAMPLE_KEY_COLUMNS
    )
    missing_key = F.when(F.col("is_listed").isNull(), F.col("sample_key"))
    return (
        joined.unionByName(tars.select("path"), allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.count("sample_key").alias("n_images"),
            F.count("is_listed").alias("n_listed"),
            F.sort_array(F.collect_list(missing_key)).alias("missing_keys"),
        )
    )
