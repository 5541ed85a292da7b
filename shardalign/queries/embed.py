"""Queries that embed images using the model in the ``encoder_weights`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS
from shardalign.encoders import LinearEncoder
from shardalign.operators.images import embed_images
from shardalign.plans import embed, end_to_end, samples
from shardalign.plans.backfill import backfill_embeddings
from shardalign.queries.downloads import SHARD_SIZE, bodies, recorded_web
from shardalign.queries.tables import (
    FILE_INDEX_WIDTH,
    ExtractedFiles,
    new_temp_path,
    table,
    unpack,
)
from shardalign.sources.pairs import scan_pairs
from shardalign.store import ShardStore


def embed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an embedding for each downloaded response body that is a valid image."""
    embeddings = embed_images(
        bodies(spark, sf_dir), "body", build_inference_config(spark, sf_dir).model
    )
    return embeddings.select(
        "url",
        "attempt",
        F.col("embedding").isNotNull().alias("is_embedded"),
        "embedding",
    )


def embed_image_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed all tar shards, write embedding/metadata file pairs and return the written rows."""
    tars = unpack(spark, sf_dir, "image_tars")
    run = embed.embed_image_dataset(
        spark,
        tars.root,
        new_temp_path(spark, "inference"),
        build_inference_config(spark, sf_dir),
    )
    return read_embedded_rows(run.manifest, tars)


def embed_unfinished_tars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed only the tar shards whose output pair is missing or corrupt, and return the new rows."""
    tars = unpack(spark, sf_dir, "image_tars", "images")
    output_dir = unpack(spark, sf_dir, "inference_files", "img_emb", "metadata").root
    run = embed.embed_unfinished_tars(
        spark, tars.folder("images"), output_dir, build_inference_config(spark, sf_dir)
    )
    return read_embedded_rows(run.manifest, tars).select(
        "tar_path", "image_path", "file_id", "embedding"
    )


def backfill_missing_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed the images that have no vector in the existing shards and return the backfilled slots."""
    tars = unpack(spark, sf_dir, "image_tars")
    store = ShardStore(
        spark, unpack(spark, sf_dir, "aligned_files", "aligned").folder("aligned")
    )
    run = backfill_embeddings(
        tars.root,
        store,
        build_inference_config(spark, sf_dir),
        index_width=FILE_INDEX_WIDTH,
    )
    return run.read_back().withColumn("tar_path", tars.file_path("tar_path"))


def embedding_coverage_by_tar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the images in each tar shard that are not listed in any metadata file."""
    tars = unpack(spark, sf_dir, "image_tars")
    metadata_dir = unpack(spark, sf_dir, "inference_files", "metadata").folder(
        "metadata"
    )
    coverage = samples.compute_embedding_coverage(spark, tars.root, metadata_dir)
    return coverage.select(
        tars.file_path().alias("tar_path"), "n_images", "n_listed", "missing_keys"
    )


def urls_to_aligned_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download, embed, reorder and verify the images in the URL list, and return all written slots."""
    run = end_to_end.urls_to_aligned_shards(
        table(spark, sf_dir, "url_list"),
        ["line_no"],
        new_temp_path(spark, "dataset"),
        recorded_web(spark, sf_dir),
        build_inference_config(spark, sf_dir),
        samples_per_shard=SHARD_SIZE,
    )
    return run.read_back()


def build_inference_config(spark: SparkSession, sf_dir: str) -> embed.Inference:
    """Build the default inference config for the model in ``encoder_weights``."""
    return embed.Inference(
        LinearEncoder.from_table(table(spark, sf_dir, "encoder_weights"))
    )


def read_embedded_rows(manifest: DataFrame, tars: ExtractedFiles) -> DataFrame:
    """Read the rows of the file pairs in ``manifest``, each with its source archive path."""
    return scan_pairs(manifest, "tar_path string, caption string").select(
        tars.file_path("tar_path").alias("tar_path"),
        F.col("sample_key").alias("image_path"),
        "caption",
        "embedding",
        *POSITION_COLUMNS,
    )
