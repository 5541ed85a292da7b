"""Preflight checks that profile an input dataset before it is reordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.keys import INDEX_WIDTH
from shardalign.operators import profiling
from shardalign.operators.addresses import find_invalid_keys, get_slot_claims
from shardalign.runtime.workspace import save_table
from shardalign.sources.metadata import read_metadata_folder
from shardalign.sources.parts import FolderScan


def example_keys(
    spark: SparkSession,
    metadata_dir: str,
    *,
    per_file: int = 2,
    seed: int = 0,
    bare_numbers: bool = False,
    reports: str | None = None,
) -> FolderScan:
    """Sample random keys from each file in ``metadata_dir`` to help identify where the index starts.

    With ``bare_numbers``, also include files named like ``00000.parquet``, as written by the download job.
    """
    scan = _read_keys(spark, metadata_dir, bare_numbers, reports)
    return FolderScan(
        profiling.sample_keys(scan.rows, per_file=per_file, seed=seed), scan.problems
    )


def find_index_width(
    spark: SparkSession,
    metadata_dir: str,
    *,
    bare_numbers: bool = False,
    reports: str | None = None,
) -> DataFrame:
    """Return one row per candidate index width for ``metadata_dir``; at most one is ``recommended``."""
    return profiling.profile_key_widths(
        _read_keys(spark, metadata_dir, bare_numbers, reports).rows
    )


def quarantine_bad_keys(
    metadata: DataFrame, output_path: str, *, index_width: int = INDEX_WIDTH
) -> DataFrame:
    """Write rows with invalid keys to a quarantine table, with all their columns and the reason.

    Any such row would cause its entire file to fail validation.
    """
    return save_table(find_invalid_keys(metadata, index_width), output_path)


def profile_key_cardinality(
    metadata: DataFrame, sketches_path: str, *, index_width: int = INDEX_WIDTH
) -> DataFrame:
    """Save per-file sketches as a table at ``sketches_path`` and estimate distinct slot and shard counts."""
    sketches = save_table(
        profiling.sketch_keys(get_slot_claims(metadata, index_width)), sketches_path
    )
    return profiling.estimate_key_cardinality(sketches)


def _read_keys(
    spark: SparkSession, metadata_dir: str, bare_numbers: bool, reports: str | None
) -> FolderScan:
    scan = read_metadata_folder(
        spark, metadata_dir, schema="", bare_numbers=bare_numbers, reports=reports
    )
    return FolderScan(scan.rows.filter(F.col("key_column").isNotNull()), scan.problems)
