"""Data quality checks for a delivery's metadata and vector tables, both keyed by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH, is_valid_key, resolve_key
from shardalign.functions.vectors import has_nan, is_finite, is_zero, norm
from shardalign.operators.addresses import get_slot_claims
from shardalign.operators.joins import join_summary
from shardalign.operators.placement import find_conflicting_claims

_POSITIONS_PER_BITMAP = 32


def check_row_counts(metadata: DataFrame, vectors: DataFrame) -> DataFrame:
    """Check that both tables contain the same positions for each file.

    Returns ``n_metadata``, ``n_vectors``, ``n_unmatched``, ``first_unmatched_pos`` and a
    ``status`` of ``no_metadata``, ``no_embeddings``, ``mismatch`` or ``ok``.
    """
    return _compare_positions(metadata, vectors, F.lit(False)).drop("n_bad_keys")


def check_files(
    metadata: DataFrame, vectors: DataFrame, index_width: int = INDEX_WIDTH
) -> DataFrame:
    """Extend :func:`check_row_counts` with ``n_bad_keys`` and a ``bad_key`` status for files failing only on keys.

    Only files with status ``ok`` are valid; alignment skips all other files entirely.
    """
    is_bad_key = ~is_valid_key(resolve_key(metadata.columns), index_width)
    only_keys_fail = (F.col("status") == "ok") & (F.col("n_bad_keys") > 0)
    return _compare_positions(metadata, vectors, is_bad_key).withColumn(
        "status", F.when(only_keys_fail, "bad_key").otherwise(F.col("status"))
    )


def find_unmatched_positions(metadata: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the positions present in only one table; ``has_metadata`` indicates which."""
    mismatched_bitmaps = _build_position_bitmaps(
        metadata, vectors, F.lit(False)
    ).filter(F.col("keyed") != F.col("embedded"))
    bits = mismatched_bitmaps.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_POSITIONS_PER_BITMAP - 1)))
    )
    has_metadata, has_vector = (
        F.bit_get(name, "bit") == 1 for name in ("keyed", "embedded")
    )
    return bits.filter(has_metadata != has_vector).select(
        "file_id",
        (F.col("word") + F.col("bit")).alias("row_pos"),
        has_metadata.alias("has_metadata"),
    )


def filter_failed_files(file_checks: DataFrame) -> DataFrame:
    """Return the files whose check status is not ``ok``."""
    return file_checks.filter(F.col("status") != "ok")


def exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Drop the rows of ``df`` whose ``file_id`` is in ``files``."""
    return join_summary(
        df, files.select("file_id"), ["file_id"], "left_anti", row_id=POSITION_COLUMNS
    )


def run_preflight_checks(
    metadata: DataFrame, vectors: DataFrame, index_width: int = INDEX_WIDTH
) -> DataFrame:
    """Validate an all-or-nothing run, returning the failing ``n_files`` and ``first_file_id`` per ``check_name``."""
    conflicts = find_conflicting_claims(get_slot_claims(metadata, index_width))
    conflicting_files = conflicts.select(
        "file_id", F.lit(True).alias("contests")
    ).distinct()
    failure_conditions = {
        "no_metadata": F.col("status") == "no_metadata",
        "no_embeddings": F.col("status") == "no_embeddings",
        "position_mismatch": F.col("status") == "mismatch",
        "bad_key": F.col("n_bad_keys") > 0,
        "duplicate_slot": F.col("contests"),
    }
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("n_files"),
            F.min(F.when(condition, F.col("file_id"))).alias("first_file_id"),
        )
        for name, condition in failure_conditions.items()
    ]
    file_checks = check_files(metadata, vectors, index_width).join(
        conflicting_files, "file_id", "left"
    )
    return file_checks.agg(F.array(*check_results).alias("checks")).select(
        F.inline("checks")
    )


def summarise_vector_quality(vectors: DataFrame) -> DataFrame:
    """Count each file's vectors that are normal, unverifiable (NaN), overflowed, or look like gaps (zero)."""
    kind = (
        F.when(has_nan("embedding"), "nan")
        .when(~is_finite("embedding"), "infinite")
        .when(is_zero("embedding"), "zero")
        .otherwise("normal")
    )
    is_normal = F.col("kind") == "normal"
    classified = vectors.withColumn("kind", kind).withColumn(
        "norm", F.when(is_normal, norm("embedding"))
    )
    return classified.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col("kind") == k).alias(f"n_{k}")
            for k in ("nan", "infinite", "zero", "normal")
        ),
        F.min(F.when(~is_normal, F.col("row_pos"))).alias("first_odd_pos"),
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
    )


def _build_position_bitmaps(
    metadata: DataFrame, vectors: DataFrame, is_bad_key: Column
) -> DataFrame:
    """Aggregate both tables' positions into bitmaps, to shuffle one row per bitmap instead of one per position."""
    bit_index = F.pmod("row_pos", _POSITIONS_PER_BITMAP)
    bitmap_start = (F.col("row_pos") - bit_index).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    positions = metadata.select(
        "file_id", bitmap_start, bit_mask.alias("keyed"), is_bad_key.alias("is_bad_key")
    ).unionByName(
        vectors.select("file_id", bitmap_start, bit_mask.alias("embedded")),
        allowMissingColumns=True,
    )
    return positions.groupBy("file_id", "word").agg(
        F.coalesce(F.bit_or("keyed"), F.lit(0)).alias("keyed"),
        F.coalesce(F.bit_or("embedded"), F.lit(0)).alias("embedded"),
        F.count_if("is_bad_key").alias("n_bad_keys"),
    )


def _compare_positions(
    metadata: DataFrame, vectors: DataFrame, is_bad_key: Column
) -> DataFrame:
    bitmaps = _build_position_bitmaps(metadata, vectors, is_bad_key)
    unmatched = F.col("keyed").bitwiseXOR(F.col("embedded"))
    lowest_set_bit = F.bit_count(unmatched.bitwiseAND(-unmatched) - 1)
    file_stats = bitmaps.groupBy("file_id").agg(
        F.sum(F.bit_count("keyed")).alias("n_metadata"),
        F.sum(F.bit_count("embedded")).alias("n_vectors"),
        F.sum(F.bit_count(unmatched)).alias("n_unmatched"),
        F.min(F.when(unmatched != 0, F.col("word") + lowest_set_bit)).alias(
            "first_unmatched_pos"
        ),
        F.sum("n_bad_keys").alias("n_bad_keys"),
    )
    status = (
        F.when(F.col("n_metadata") == 0, "no_metadata")
        .when(F.col("n_vectors") == 0, "no_embeddings")
        .when(F.col("n_unmatched") > 0, "mismatch")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)
