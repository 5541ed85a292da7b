"""Queries that reorder the file-based dataset from input folders into aligned shard files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.operators.joins import join_summary
from shardalign.plans import preflight, reorder, samples
from shardalign.plans.verify import verify_folder
from shardalign.queries.tables import (
    FILE_INDEX_WIDTH,
    EMBEDDING_DIM,
    new_temp_path,
    unpack,
)
from shardalign.sources.pairs import DeliveryFormat

_DEFAULT_REORDER_OPTIONS = {
    "index_width": FILE_INDEX_WIDTH,
    "row_shape": [EMBEDDING_DIM],
}


def sample_keys(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    """Sample two random keys from each metadata file."""
    files = unpack(spark, sf_dir, "inference_files", "metadata")
    sampled_keys = preflight.example_keys(
        spark, files.folder("metadata"), seed=seed
    ).rows
    return sampled_keys.select(
        files.file_path().alias("file_path"), "draw", *POSITION_COLUMNS, "sample_key"
    )


def profile_key_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well key prefixes match file numbers for each candidate index width."""
    files = unpack(spark, sf_dir, "inference_files", "metadata")
    return preflight.find_index_width(spark, files.folder("metadata"))


def reorder_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the input into one file per shard and return all written slots."""
    return _read_output_rows(
        _reorder(spark, _folders(spark, sf_dir), output_shard_width=5)
    )


def reorder_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the input and return the status and any failure reason for each file pair."""
    report = _reorder(spark, _folders(spark, sf_dir), output_shard_width=5).report
    return report.select("file_id", "success", "reason", "n_rows", "n_shards")


def reorder_first_pairs(spark: SparkSession, sf_dir: str, limit: int = 12) -> DataFrame:
    """Reorder the first ``limit`` file pairs as a trial run and return all written slots."""
    return _read_output_rows(
        _reorder(spark, _folders(spark, sf_dir), output_shard_width=5, limit=limit)
    )


def reorder_tensor_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the folder of 3 x 4 patch embeddings, preserving their shape in the output files."""
    return _read_output_rows(
        _reorder(spark, _folders(spark, sf_dir, "patch_emb"), row_shape=[3, 4])
    )


def reorder_fixed_shard_size(
    spark: SparkSession, sf_dir: str, shard_size: int = 100
) -> DataFrame:
    """Reorder into fixed-size shards and label each slot as ``source``, ``gap`` or ``padding``."""
    run = _reorder(spark, _folders(spark, sf_dir), shard_size=shard_size)
    origin = (
        F.when(F.col("is_padding"), "padding")
        .when(F.col("is_filled"), "gap")
        .otherwise("source")
    )
    slots = run.read_back(shard_size)
    return slots.select(*SLOT_COLUMNS, origin.alias("origin"), "embedding")


def reorder_mixed_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder mixed-format input and return all written slots.

    Accepts any row shape, integer vectors, bare numbers and stored row positions.
    """
    delivery_format = DeliveryFormat(
        bare_numbers=True, integers=True, position_column="__index_level_0__"
    )
    run = _reorder(spark, _folders(spark, sf_dir), form=delivery_format, row_shape=None)
    shapes = run.manifest.select("img_shard", "row_shape")
    slots = join_summary(
        run.read_back(element_type="double"),
        shapes,
        ["img_shard"],
        "inner",
        row_id=SLOT_COLUMNS,
    )
    return slots.select(*SLOT_COLUMNS, "row_shape", "is_filled", "embedding")


def verify_damaged_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source rows not found at their slot in the output of earlier faulty runs, with the reason."""
    aligned_folder = unpack(spark, sf_dir, "aligned_files", "aligned").folder("aligned")
    return verify_folder(
        spark, *_folders(spark, sf_dir), aligned_folder, **_DEFAULT_REORDER_OPTIONS
    ).errors


def reorder_then_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the input, then return source rows not found at their slot in the output files."""
    folders = _folders(spark, sf_dir)
    run = _reorder(spark, folders)
    return verify_folder(
        spark, *folders, run.store.folder, **_DEFAULT_REORDER_OPTIONS
    ).errors.select(*POSITION_COLUMNS, *SLOT_COLUMNS)


def images_with_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the input, then join each image in the tar shards with its caption and stored embedding."""
    run = _reorder(spark, _folders(spark, sf_dir))
    tars = unpack(spark, sf_dir, "image_tars")
    joined_df = samples.join_images_with_embeddings(
        tars.root,
        run.store,
        members=("caption",),
        claimed=run.placements,
        index_width=FILE_INDEX_WIDTH,
    )
    return joined_df.select(
        tars.file_path().alias("tar_path"),
        "sample_key",
        "caption",
        "status",
        "embedding",
    )


def _folders(
    spark: SparkSession, sf_dir: str, embedding_folder: str = "img_emb"
) -> tuple[str, str]:
    files = unpack(spark, sf_dir, "inference_files", embedding_folder, "metadata")
    return files.folder(embedding_folder), files.folder("metadata")


def _reorder(
    spark: SparkSession, folders: tuple[str, str], **options: Any
) -> reorder.ReorderRun:
    output_folder = new_temp_path(spark, "aligned")
    return reorder.reorder_folder(
        spark,
        *folders,
        output_folder,
        skip_unpaired=True,
        **_DEFAULT_REORDER_OPTIONS | options,
    )


def _read_output_rows(run: reorder.ReorderRun) -> DataFrame:
    return run.read_back().select(
        *SLOT_COLUMNS, run.store.file_name.alias("file_name"), "is_filled", "embedding"
    )
