"""Operators over file lists: classify file names and pair a delivery's embedding and metadata files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.functions.paths import file_id_from_path, parent_path


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``folder``, ``file_id`` and a ``status`` of ``numbered``, ``bad_name`` or ``stray``."""
    is_data_file = F.col("path").rlike(r"\.(npy|parquet|tar)\z")
    file_id = F.when(is_data_file, file_id_from_path("path"))
    status = (
        F.when(~is_data_file, "stray")
        .when(file_id.isNull(), "bad_name")
        .otherwise("numbered")
    )
    return files.withColumns(
        {"folder": parent_path("path"), "status": status, "file_id": file_id}
    )


def pairing_status(n_embedding_files: Column, n_metadata_files: Column) -> Column:
    """Classify a pair's file counts as ``duplicate_id``, ``no_metadata``, ``no_embeddings`` or ``paired``."""
    return (
        F.when(F.greatest(n_embedding_files, n_metadata_files) > 1, "duplicate_id")
        .when(n_metadata_files == 0, "no_metadata")
        .when(n_embedding_files == 0, "no_embeddings")
        .otherwise("paired")
    )


def pair_files(embeddings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` in either list of numbered files, with its pairing ``status``.

    For each side, ``embedding`` and ``metadata``, the result has ``n_<side>_files`` and the
    ``<side>_path`` and ``<side>_bytes`` of the file whose path sorts first.
    """
    files_by_side = {"embedding": embeddings, "metadata": metadata}
    left, right = (
        files.select("file_id", "path", "n_bytes", F.lit(side).alias("side"))
        for side, files in files_by_side.items()
    )
    aggregates = []
    for side in files_by_side:
        path = F.when(F.col("side") == side, F.col("path"))
        aggregates += [
            F.count(path).alias(f"n_{side}_files"),
            F.min(path).alias(f"{side}_path"),
            F.min_by("n_bytes", path).alias(f"{side}_bytes"),
        ]
    status = pairing_status(F.col("n_embedding_files"), F.col("n_metadata_files"))
    return (
        left.union(right)
        .groupBy("file_id")
        .agg(*aggregates)
        .withColumn("status", status)
    )


def select_pair_side(pairs: DataFrame, side: str, *keep: str) -> DataFrame:
    """Return the ``embedding`` or ``metadata`` files of ``pairs`` as a file list."""
    path = F.col(f"{side}_path")
    n_bytes = F.col(f"{side}_bytes")
    return pairs.select("file_id", path.alias("path"), n_bytes.alias("n_bytes"), *keep)


def limit_complete_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` complete pairs, ordered by ``file_id``."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    return pairs.filter(F.col("status") == "paired").orderBy("file_id").limit(limit)
