"""Export vectors to a different layout: a single keyed table, or pairs of embedding and metadata files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH, KEY_COLUMNS, format_key, resolve_key
from shardalign.functions.numbers import integer_divide
from shardalign.functions.vectors import is_zero
from shardalign.operators.checks import (
    check_row_counts,
    filter_failed_files,
    find_unmatched_positions,
    exclude_files,
)
from shardalign.operators.joins import join_in_blocks
from shardalign.operators.numbering import add_row_numbers
from shardalign.operators.placement import position_block_id
from shardalign.runtime.tasks import task_count
from shardalign.runtime.workspace import Workspace, qualify_path, save_table
from shardalign.sinks.files import PART_ROWS
from shardalign.sinks.pairs import (
    require_no_existing_pairs,
    pair_paths,
    compute_pair_sizes,
    write_pairs,
)


@dataclass(frozen=True)
class ExportResult:
    """The output table or file manifest (``written``) and the excluded files or rows (``left_out``)."""

    written: DataFrame
    left_out: DataFrame


def attach_embeddings(
    metadata: DataFrame, vectors: DataFrame, output: str, *, reports: str | None = None
) -> ExportResult:
    """Join each metadata row to its vector and write the result as a Parquet table at ``output``.

    A file whose metadata and vector positions differ is excluded entirely, since any of its rows
    could be misaligned. Keys are resolved but not validated.
    """
    workspace = Workspace(metadata.sparkSession, "attach", reports)
    excluded_files = workspace.save(
        "files_left_out", filter_failed_files(check_row_counts(metadata, vectors))
    )
    keyed_metadata = exclude_files(
        _with_resolved_key(metadata, "resolved_key"), excluded_files
    )
    rows = keyed_metadata.join(
        vectors.select(*POSITION_COLUMNS, "embedding"), POSITION_COLUMNS
    )
    return ExportResult(save_table(rows, output), excluded_files)


def rebalance_pairs(
    metadata: DataFrame,
    vectors: DataFrame,
    output: str,
    n_pairs: int,
    *,
    dtype: str = "float32",
    reports: str | None = None,
) -> ExportResult:
    """Rewrite a delivery as ``n_pairs`` file pairs whose row counts differ by at most 1, preserving order.

    The metadata keeps its columns, with the key as ``image_path``, and gains ``source_file_id``
    and ``source_row_pos``. Positions present in only one of the two tables are excluded.
    """
    if n_pairs < 1:
        raise ValueError(f"at least one pair must be written, got {n_pairs}")
    spark = metadata.sparkSession
    require_no_existing_pairs(spark, output)
    workspace = Workspace(spark, "rebalance", reports)
    unmatched = workspace.save(
        "one_sided_positions", find_unmatched_positions(metadata, vectors)
    )

    matched = _with_resolved_key(metadata, "image_path").join(
        unmatched, POSITION_COLUMNS, "left_anti"
    )
    numbered = add_row_numbers(matched, POSITION_COLUMNS)
    n_rows = max(1, numbered.count())
    start_offset = integer_divide(F.col("file_id") * n_rows + n_pairs - 1, n_pairs)
    source_aliases = {name: f"source_{name}" for name in POSITION_COLUMNS}
    rebalanced = (
        numbered.withColumnsRenamed(source_aliases)
        .withColumn("file_id", integer_divide(F.col("row_no") * n_pairs, n_rows))
        .withColumn("row_pos", F.col("row_no") - start_offset)
        .drop("row_no")
    )
    # Row order is preserved, so the join emits each source file block as a contiguous, sorted run of the output.
    rows = join_in_blocks(
        rebalanced,
        vectors.select(*POSITION_COLUMNS, "embedding").withColumnsRenamed(
            source_aliases
        ),
        [*source_aliases.values()],
        "inner",
        block=[
            F.col("source_file_id").cast("bigint"),
            position_block_id("source_row_pos"),
        ],
        n_tasks=max(task_count(spark), n_rows // PART_ROWS),
    )
    files = (
        spark.range(n_pairs)
        .toDF("file_id")
        .join(compute_pair_sizes(rebalanced), "file_id", "left")
        .fillna(0)
    )
    files = files.withColumns(pair_paths(qualify_path(spark, output)))
    (embedding_dim,) = vectors.select(F.size("embedding")).first() or (0,)
    manifest = write_pairs(files, rows, dtype=dtype, width=embedding_dim, in_runs=True)
    # Coalesce to one partition so that readers can repartition the manifest's n_pairs rows evenly.
    return ExportResult(manifest.coalesce(1), unmatched)


def export_store(
    stored: DataFrame,
    output: str,
    *,
    index_width: int = INDEX_WIDTH,
    dtype: str = "float32",
    reports: str | None = None,
) -> ExportResult:
    """Export each aligned shard as a file pair with explicit keys, dropping all-zero padding rows.

    Reordering the pairs restores every exported vector to its slot. Rows whose index has more than
    ``index_width`` digits cannot be given a key and are excluded.
    """
    spark = stored.sparkSession
    require_no_existing_pairs(spark, output)
    nonzero_vectors = stored.filter(~is_zero("embedding"))
    is_index_in_range = F.col("img_index") < 10**index_width
    excluded_rows = Workspace(spark, "export", reports).save(
        "rows_without_key",
        nonzero_vectors.filter(~is_index_in_range).select(*SLOT_COLUMNS),
    )
    rows = nonzero_vectors.filter(is_index_in_range).select(
        F.col("img_shard").alias("file_id"),
        F.col("img_index").alias("row_pos"),
        format_key("img_shard", "img_index", index_width).alias("image_path"),
        "embedding",
    )
    files = compute_pair_sizes(rows).withColumns(
        pair_paths(qualify_path(spark, output))
    )
    return ExportResult(write_pairs(files, rows, dtype=dtype), excluded_rows)


def _with_resolved_key(metadata: DataFrame, key_column: str) -> DataFrame:
    other_columns = [
        column
        for column in metadata.columns
        if column not in (*POSITION_COLUMNS, *KEY_COLUMNS)
    ]
    return metadata.select(
        *POSITION_COLUMNS,
        resolve_key(metadata.columns).alias(key_column),
        *other_columns,
    )
