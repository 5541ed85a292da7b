"""Queries that export tables and archives to a different layout and describe the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS
from shardalign.functions.paths import base_name
from shardalign.plans import export, samples
from shardalign.queries.shared_sql import FILES_CTE, all_zero_sql
from shardalign.queries.tables import (
    FILE_INDEX_WIDTH,
    load_metadata_and_vectors,
    new_temp_path,
    table,
    unpack,
)
from shardalign.sources.pairs import scan_pairs
from shardalign.sources.tars import scan_members
from shardalign.store import ShardStore


def attach_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join metadata rows to their vectors, excluding files with unmatched rows on either side."""
    return export.attach_embeddings(
        *load_metadata_and_vectors(spark, sf_dir), new_temp_path(spark, "keyed")
    ).written


KEYED_VECTORS_SQL = f"""
WITH {FILES_CTE}
SELECT file_id, row_pos, resolved_key, caption, url, embedding
FROM keyed JOIN embedding_rows USING (file_id, row_pos) JOIN files USING (file_id)
WHERE n_unmatched = 0
"""


def write_npy_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored vectors as half-precision shard files and return the manifest."""
    store = ShardStore(spark, new_temp_path(spark, "half-precision"))
    manifest = store.write(table(spark, sf_dir, "stored_vectors"), dtype="float16")
    return manifest.select(
        "img_shard", "file_name", "n_rows", "n_rounded", "data_sha256"
    )


def write_embedding_dataset(
    spark: SparkSession, sf_dir: str, n_pairs: int = 16
) -> DataFrame:
    """Rebalance the source rows into ``n_pairs`` file pairs and return each row with its old and new position."""
    pairs = export.rebalance_pairs(
        *load_metadata_and_vectors(spark, sf_dir),
        new_temp_path(spark, "pairs"),
        n_pairs,
    )
    return scan_pairs(
        pairs.written, "source_file_id bigint, source_row_pos bigint"
    ).select(
        *(F.col(f"source_{name}").alias(name) for name in POSITION_COLUMNS),
        F.col("sample_key").alias("image_path"),
        "embedding",
        *(F.col(name).alias(f"out_{name}") for name in POSITION_COLUMNS),
    )


def export_store_as_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored shards as keyed file pairs, dropping zero padding, and return the written rows."""
    pairs = export.export_store(
        table(spark, sf_dir, "stored_vectors"), new_temp_path(spark, "pairs")
    )
    return scan_pairs(pairs.written).withColumnRenamed("sample_key", "image_path")


EXPORTED_PAIRS_SQL = f"""
SELECT img_shard AS file_id, row_number() OVER (PARTITION BY img_shard ORDER BY img_index) - 1 AS row_pos,
       printf('%05d%04d', img_shard, img_index) AS image_path, embedding
FROM stored_vectors WHERE img_index <= 9999 AND NOT {all_zero_sql("embedding")}
"""


def write_tar_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repack the valid samples into archives in key order and return one row per written member."""
    images_dir = unpack(spark, sf_dir, "image_tars").root
    tars = samples.repack_tars(
        spark, images_dir, new_temp_path(spark, "tars"), index_width=FILE_INDEX_WIDTH
    )
    return scan_members(tars.written).select(
        base_name("path").alias("tar_name"),
        "member_no",
        F.col("member").alias("member_name"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("data_sha256"),
    )
