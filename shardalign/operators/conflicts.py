"""Detect slots and shards claimed by multiple rows or files, and report the impact on alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.vectors import vector_digest
from shardalign.operators.joins import join_summary, apply_bloom_filter
from shardalign.operators.placement import find_conflicting_claims
from shardalign.runtime.workspace import checkpoint_and_count


def find_duplicate_slots(claims: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the slots claimed by multiple rows that have a vector. ``n_vectors`` is 1 for harmless duplicates."""
    conflicts, n_conflicts = checkpoint_and_count(find_conflicting_claims(claims))
    digests = apply_bloom_filter(
        vectors, conflicts, POSITION_COLUMNS, n_conflicts
    ).select(*POSITION_COLUMNS, vector_digest("embedding").alias("digest"))
    conflicts_with_digests = conflicts.join(digests, POSITION_COLUMNS)
    slot_stats = conflicts_with_digests.groupBy(*SLOT_COLUMNS).agg(
        F.count("*").alias("n_claims"),
        F.count_distinct("file_id").alias("n_files"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
        F.count_distinct("digest").alias("n_vectors"),
    )
    first_position_columns = [
        F.col("first")[name].alias(f"first_{name}") for name in POSITION_COLUMNS
    ]
    return slot_stats.filter(F.col("n_claims") > 1).select(
        *SLOT_COLUMNS, "n_claims", "n_files", *first_position_columns, "n_vectors"
    )


def find_multi_file_shards(claims: DataFrame) -> DataFrame:
    """Return the shards that receive rows from multiple files.

    ``n_at_risk`` counts the slots not claimed by the last of those files. Reordering one file at
    a time would overwrite the shard and lose them.
    """
    multi_file_shards = (
        claims.select("img_shard", "file_id")
        .distinct()
        .groupBy("img_shard")
        .agg(
            F.count("*").alias("n_files"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .filter(F.col("n_files") > 1)
    )
    slot_counts = (
        claims.groupBy(*SLOT_COLUMNS)
        .agg(F.max("file_id").alias("last_file"))
        .groupBy("img_shard", "last_file")
        .count()
        .groupBy("img_shard")
        .agg(
            F.sum("count").alias("n_claimed"),
            (F.sum("count") - F.max_by("count", "last_file")).alias("n_at_risk"),
        )
    )
    return multi_file_shards.join(slot_counts, "img_shard")


def assess_skipped_file_impact(
    claims: DataFrame, skipped_files: DataFrame
) -> DataFrame:
    """Count the slots lost from each shard referenced by ``skipped_files``.

    Lost slots below the highest index claimed by other files are zero-filled (``n_zeroed``). Those
    above it result in a shorter or missing shard file (``n_dropped``).
    """
    skipped_ids = skipped_files.select(
        "file_id", F.col("file_id").alias("skipped_file")
    )
    flagged_claims = join_summary(
        claims, skipped_ids, ["file_id"], "left", row_id=POSITION_COLUMNS
    )
    is_skipped = F.col("skipped_file").isNotNull()
    affected_shards = flagged_claims.filter(is_skipped).groupBy("img_shard")
    affected_shards = affected_shards.agg(
        F.count_distinct("skipped_file").alias("n_skipped_files")
    )

    is_lost = F.col("is_lost")
    max_retained_index = F.max(F.when(is_lost, -1).otherwise(F.col("img_index")))
    is_in_range = F.col("img_index") < max_retained_index.over(
        Window.partitionBy("img_shard")
    )
    losses = (
        flagged_claims.groupBy(*SLOT_COLUMNS)
        .agg(F.bool_and(is_skipped).alias("is_lost"))
        .withColumn("is_inside", is_in_range)
        .groupBy("img_shard")
        .agg(
            F.bool_or(~is_lost).alias("is_written"),
            F.count_if(is_lost & F.col("is_inside")).alias("n_zeroed"),
            F.count_if(is_lost & ~F.col("is_inside")).alias("n_dropped"),
        )
    )
    return affected_shards.join(losses, "img_shard")
