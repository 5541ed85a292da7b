"""Align a delivery provided as a metadata table and a vector table.

``metadata`` has ``file_id, row_pos`` and a key column; ``vectors`` has ``file_id, row_pos,
embedding``. Positions must be unique within each table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.paths import (
    OUTPUT_SHARD_WIDTH,
    join_path,
    format_numbered_name,
)
from shardalign.operators import joins
from shardalign.operators.addresses import get_slot_claims
from shardalign.operators.checks import (
    check_files,
    filter_failed_files,
    run_preflight_checks,
    exclude_files,
)
from shardalign.operators.joins import join_summary, apply_bloom_filter
from shardalign.operators.placement import (
    MAX_PRIMARY_FILE_BYTES,
    validate_index_bounds,
    assign_primary_files,
    explode_gap_ranges,
    fill_gaps,
    find_rejected_claims,
    add_gap_ranges,
    join_vectors_to_slots,
    resolve_claims,
    compute_shard_layout,
)
from shardalign.runtime import storage
from shardalign.runtime.workspace import (
    Workspace,
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
    qualify_path,
)
from shardalign.sinks import files as sink
from shardalign.sinks.parquet import write_parquet_shards
from shardalign.store import ShardStore


@dataclass(frozen=True)
class AlignmentPlan:
    """A mapping of ``vectors`` to their target slots, computed without reading the embeddings."""

    vectors: DataFrame
    skipped_files: DataFrame
    claims: DataFrame
    placements: DataFrame
    n_placements: int
    workspace: Workspace

    def aligned(self) -> DataFrame:
        """Return every slot with ``is_filled`` and its ``embedding`` as a DataFrame instead of writing files."""
        with_gap_ranges = add_gap_ranges(
            self.placements.select(*SLOT_COLUMNS, *POSITION_COLUMNS)
        )
        return explode_gap_ranges(
            with_gap_ranges.join(
                self.vectors.select(*POSITION_COLUMNS, "embedding"), POSITION_COLUMNS
            ).drop(*POSITION_COLUMNS)
        )

    def write(
        self,
        store: ShardStore,
        *,
        shards: DataFrame | None = None,
        dtype: str = "float32",
        overwrite: bool = False,
    ) -> DataFrame:
        """Write all shards, or only those in ``shards``, and return the manifest.

        Small placement tables are broadcast. Otherwise each shard is co-partitioned with its primary source
        file, and only vectors from other files are joined to their slots and shuffled a second time.
        """
        placements = self.placements.select(*SLOT_COLUMNS, *POSITION_COLUMNS)
        if shards is not None:
            placements = join_summary(
                placements,
                shards.select("img_shard"),
                ["img_shard"],
                "left_semi",
                row_id=SLOT_COLUMNS,
            )
        if self.n_placements <= joins.MAX_BROADCAST_ROWS:
            placed_vectors = join_vectors_to_slots(
                F.broadcast(placements), self.vectors
            )
            return store.write(
                placed_vectors,
                layout=compute_shard_layout(placements),
                dtype=dtype,
                n_bytes=0,
                overwrite=overwrite,
            )

        vectors = self.vectors.select(*POSITION_COLUMNS, "embedding")
        row_bytes = 8 * vectors.select(F.size("embedding")).first()[0]
        with_row_counts = join_summary(
            placements,
            self.claims.groupBy("file_id").count(),
            ["file_id"],
            "inner",
            row_id=POSITION_COLUMNS,
        )
        within_size_limits = (F.col("count") * row_bytes <= MAX_PRIMARY_FILE_BYTES) & (
            F.col("n_slots") <= sink.PART_ROWS
        )
        is_secondary = ~F.col("file_id").eqNullSafe(F.col("home_id"))
        assignments, counts = checkpoint_and_measure(
            assign_primary_files(with_row_counts, within_size_limits),
            away=F.count_if(is_secondary),
        )

        secondary_slots, primary_slots = (
            assignments.filter(condition).select(
                *SLOT_COLUMNS, *POSITION_COLUMNS, "home_id"
            )
            for condition in (is_secondary, ~is_secondary)
        )
        secondary_vectors = secondary_slots.join(
            apply_bloom_filter(
                vectors, secondary_slots, POSITION_COLUMNS, counts["away"]
            ),
            POSITION_COLUMNS,
        ).drop(*POSITION_COLUMNS)
        primary_vectors = join_summary(
            vectors,
            primary_slots.select("file_id").distinct(),
            ["file_id"],
            "left_semi",
            row_id=POSITION_COLUMNS,
        )
        return store.write(
            primary_slots.unionByName(secondary_vectors, allowMissingColumns=True),
            layout=compute_shard_layout(assignments, F.max("home_id").alias("home_id")),
            homes=primary_vectors.withColumnRenamed("file_id", "home_id"),
            dtype=dtype,
            overwrite=overwrite,
        )


@dataclass(frozen=True)
class AlignmentRun:
    """The result of executing a ``plan``: the ``store``, its ``manifest`` and the rejected duplicate claims."""

    plan: AlignmentPlan
    store: ShardStore
    manifest: DataFrame
    lost_rows: DataFrame


def plan_alignment(
    metadata: DataFrame,
    vectors: DataFrame,
    *,
    index_width: int = INDEX_WIDTH,
    max_shard_rows: int | None = None,
    reports: str | None = None,
) -> AlignmentPlan:
    """Validate all files, skip and report the invalid ones, and keep the first claim for each slot.

    If ``max_shard_rows`` is set, a shard that exceeds it aborts the run, since this suggests that
    ``index_width`` is too large.
    """
    workspace = Workspace(metadata.sparkSession, "align", reports)
    skipped_files = workspace.save(
        "skipped_files",
        filter_failed_files(check_files(metadata, vectors, index_width)),
    )
    claims = get_slot_claims(
        exclude_files(metadata, skipped_files), index_width
    ).select(*POSITION_COLUMNS, *SLOT_COLUMNS)
    placements, n_placements = checkpoint_and_count(resolve_claims(claims))
    validate_index_bounds(placements, index_width, max_shard_rows)
    return AlignmentPlan(
        vectors, skipped_files, claims, placements, n_placements, workspace
    )


def align_embeddings(
    metadata: DataFrame,
    vectors: DataFrame,
    output: str,
    *,
    index_width: int = INDEX_WIDTH,
    output_shard_width: int = OUTPUT_SHARD_WIDTH,
    dtype: str = "float32",
    overwrite: bool = False,
    max_shard_rows: int | None = None,
    reports: str | None = None,
) -> AlignmentRun:
    """Write each vector from the valid files to the shard and row encoded in its key.

    With ``overwrite``, each written shard fully replaces the existing shard with the same number.
    All other files in ``output`` are left unchanged.
    """
    store = ShardStore(metadata.sparkSession, output, output_shard_width)
    store.check_writable(overwrite)
    plan = plan_alignment(
        metadata,
        vectors,
        index_width=index_width,
        max_shard_rows=max_shard_rows,
        reports=reports,
    )
    rejected_claims = plan.workspace.save(
        "lost_rows", find_rejected_claims(plan.claims, plan.placements)
    )
    return AlignmentRun(
        plan,
        store,
        plan.write(store, dtype=dtype, overwrite=overwrite),
        rejected_claims,
    )


def resume_alignment(
    plan: AlignmentPlan,
    store: ShardStore,
    *,
    dtype: str = "float32",
    last_shard: int | None = None,
) -> DataFrame:
    """Write the shards of ``plan`` that are missing or incomplete in ``store``, and return their manifest.

    A shard is complete if its file is readable and has the planned row count; progress is inferred
    from the output folder alone. Set ``last_shard`` to stop after that shard and split a large job
    across several runs.
    """
    readable_shards = store.headers().filter(F.col("status") == "ok")
    readable_shards = readable_shards.select(
        "img_shard", F.col("n_rows").alias("n_slots")
    )
    pending_shards = compute_shard_layout(plan.placements).join(
        readable_shards, ["img_shard", "n_slots"], "left_anti"
    )
    if last_shard is not None:
        pending_shards = pending_shards.filter(F.col("img_shard") <= last_shard)
    return plan.write(
        store, shards=checkpoint(pending_shards), dtype=dtype, overwrite=True
    )


def align_strictly(
    metadata: DataFrame,
    vectors: DataFrame,
    output: str,
    *,
    index_width: int = INDEX_WIDTH,
    output_shard_width: int = OUTPUT_SHARD_WIDTH,
    dtype: str = "float32",
    overwrite: bool = False,
    max_shard_rows: int | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Align only if every file passes every check; otherwise leave ``output`` untouched.

    Returns one row per check with the number of failing files and a ``published`` flag.
    """
    spark = metadata.sparkSession
    store = ShardStore(spark, output, output_shard_width)
    store.check_writable(overwrite)
    checks = Workspace(spark, "gate", reports).save(
        "checks", run_preflight_checks(metadata, vectors, index_width)
    )
    passed = checks.filter(F.col("n_files") > 0).isEmpty()
    if passed:
        plan = plan_alignment(
            metadata, vectors, index_width=index_width, max_shard_rows=max_shard_rows
        )
        plan.write(store, dtype=dtype, overwrite=overwrite)
    return checks.withColumn("published", F.lit(passed))


def align_metadata(
    metadata: DataFrame,
    plan: AlignmentPlan,
    output: str,
    *,
    columns: Sequence[str] = ("caption", "url"),
    output_shard_width: int = OUTPUT_SHARD_WIDTH,
) -> DataFrame:
    """Write ``metadata_<shard>.parquet`` files in which row i records the lineage of aligned row i.

    Existing files with the same name are overwritten. Returns the rows of all metadata files in ``output``.
    """
    spark = metadata.sparkSession
    output = qualify_path(spark, output)
    lineage = plan.placements.join(
        metadata.select(*POSITION_COLUMNS, *columns), POSITION_COLUMNS
    )
    rows = fill_gaps(lineage.select(*SLOT_COLUMNS, *POSITION_COLUMNS, *columns))
    file_name = format_numbered_name(
        "metadata_", "img_shard", ".parquet", output_shard_width
    )
    files = compute_shard_layout(plan.placements).withColumn(
        "path", join_path(output, file_name)
    )
    storage.make_folder(output)
    write_parquet_shards(files, rows)
    return spark.read.schema(rows.schema).parquet(
        output, pathGlobFilter="metadata_*.parquet"
    )
