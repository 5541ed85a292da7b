"""Find input files that depend on each other because they write to the same shards.

Files and shards form a bipartite graph, so a shard with many input files adds one edge per file
rather than one per pair of files. A file's node ID is its ``file_id``; shard s has node ID -s - 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.operators.graph import connected_components, find_nearest_seeds
from shardalign.operators.joins import join_lookup
from shardalign.runtime.workspace import checkpoint


def find_independent_work_groups(rows: DataFrame) -> DataFrame:
    """Assign each file in ``rows`` to a group so that no two groups write the same shard.

    ``rows`` has ``file_id`` and ``img_shard``, which is null for an invalid key. ``group_id`` is
    the group's lowest file ID; ``group_files``, ``group_shards`` and ``group_rows`` give its size.
    """
    file_shard_counts = _count_file_shard_rows(rows)
    files = file_shard_counts.groupBy("file_id").agg(F.sum("count").alias("n_rows"))
    components = connected_components(_build_file_shard_edges(file_shard_counts))
    nodes = checkpoint(
        files.join(components, F.col("file_id") == F.col("node"), "full").select(
            "file_id", "n_rows", F.coalesce("component", "file_id").alias("component")
        )
    )
    groups = nodes.groupBy("component").agg(
        F.min("file_id").alias("group_id"),
        F.count("file_id").alias("group_files"),
        F.count_if(F.col("file_id").isNull()).alias("group_shards"),
        F.sum("n_rows").alias("group_rows"),
    )
    file_components = nodes.filter(F.col("file_id").isNotNull()).select(
        "file_id", "component"
    )
    return join_lookup(
        file_components, groups, ["component"], "inner", row_id=["file_id"]
    ).drop("component")


def find_files_to_rerun(rows: DataFrame, faulty_files: DataFrame) -> DataFrame:
    """Return the files to rerun with ``faulty_files``, since a shard is rewritten from all its inputs.

    ``hops`` counts the shared shards on the path from a file to ``cause_file_id``, the nearest faulty file.
    """
    file_shard_counts = _count_file_shard_rows(rows)
    seeds = checkpoint(faulty_files.select(F.col("file_id").alias("node")))
    shared_shards = (
        file_shard_counts.groupBy("img_shard")
        .count()
        .filter(F.col("count") > 1)
        .select("img_shard")
    )
    shared_inputs = join_lookup(
        file_shard_counts,
        shared_shards,
        ["img_shard"],
        "left_semi",
        row_id=["file_id", "img_shard"],
    )
    reachable_nodes = find_nearest_seeds(
        _build_file_shard_edges(shared_inputs), seeds
    ).filter(F.col("node") >= 0)
    files = reachable_nodes.select(
        F.col("node").alias("file_id"),
        F.shiftright("distance", 1).alias("hops"),
        F.col("seed").alias("cause_file_id"),
    )
    shard_counts = file_shard_counts.groupBy("file_id").agg(
        F.count("img_shard").alias("n_shards")
    )
    return files.join(shard_counts, "file_id", "left").fillna(0, ["n_shards"])


def _count_file_shard_rows(rows: DataFrame) -> DataFrame:
    return checkpoint(rows.groupBy("file_id", "img_shard").count())


def _build_file_shard_edges(file_shards: DataFrame) -> DataFrame:
    valid_pairs = file_shards.filter(F.col("img_shard").isNotNull())
    return valid_pairs.select(
        F.col("file_id").alias("node"), (-F.col("img_shard") - 1).alias("neighbour")
    )
