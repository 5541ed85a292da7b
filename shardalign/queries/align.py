"""Queries that align the source tables into a new or existing shard store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.paths import shard_file_name
from shardalign.operators.placement import generate_all_slots, compute_shard_layout
from shardalign.plans import align, maintain
from shardalign.queries.shared_sql import (
    ALIGNED_CTE,
    DELIVERIES_CTE,
    FILES_CTE,
    ZERO_VECTOR_SQL,
)
from shardalign.queries.tables import (
    load_metadata_and_vectors,
    materialize_stored_vectors,
    new_temp_path,
    table,
)
from shardalign.store import ShardStore


def align_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each vector to the slot encoded in its key and return all written slots."""
    run = align.align_embeddings(
        *load_metadata_and_vectors(spark, sf_dir), new_temp_path(spark, "aligned")
    )
    slots = run.store.read_aligned(run.plan.placements.select(*SLOT_COLUMNS))
    return slots.select(
        *SLOT_COLUMNS, run.store.file_name.alias("file_name"), "is_filled", "embedding"
    )


ALIGNED_EMBEDDINGS_SQL = f"""
WITH {ALIGNED_CTE}
SELECT img_shard, img_index, printf('img_emb_%06d.npy', img_shard) AS file_name, is_filled, embedding
FROM aligned
"""


def aligned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every slot with its vector or zero padding for downstream use, without writing shards."""
    return align.plan_alignment(*load_metadata_and_vectors(spark, sf_dir)).aligned()


ALIGNED_TABLE_SQL = (
    f"WITH {ALIGNED_CTE} SELECT img_shard, img_index, is_filled, embedding FROM aligned"
)


def regroup_by_shard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target file and row for each deduplicated source row, as a dry run."""
    placements = align.plan_alignment(
        *load_metadata_and_vectors(spark, sf_dir)
    ).placements
    return placements.select(
        *POSITION_COLUMNS,
        shard_file_name("img_shard").alias("file_name"),
        *SLOT_COLUMNS,
        "n_claims",
    )


ROW_MAP_SQL = f"""
WITH {ALIGNED_CTE}
SELECT file_id, row_pos, printf('img_emb_%06d.npy', img_shard) AS file_name, img_shard, img_index, n_claims
FROM winners
"""


def align_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write captions, URLs and source positions in the row order of the aligned vectors."""
    metadata, vectors = load_metadata_and_vectors(spark, sf_dir)
    plan = align.plan_alignment(metadata, vectors)
    return align.align_metadata(
        metadata, plan, new_temp_path(spark, "aligned-metadata")
    )


ALIGNED_METADATA_SQL = f"""
WITH {ALIGNED_CTE}
SELECT img_shard, img_index, is_filled, file_id, row_pos, caption, url FROM aligned
"""


def align_strict_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align only if every file passes validation, and return one row per check."""
    return align.align_strictly(
        *load_metadata_and_vectors(spark, sf_dir), new_temp_path(spark, "aligned")
    )


VALIDATION_CHECKS_SQL = f"""
WITH {FILES_CTE},
failures AS (
    SELECT 'no_metadata' AS check_name, file_id FROM files WHERE n_metadata = 0
    UNION SELECT 'no_embeddings', file_id FROM files WHERE n_vectors = 0
    UNION SELECT 'position_mismatch', file_id FROM files
          WHERE least(n_metadata, n_vectors, n_unmatched) > 0
    UNION SELECT 'bad_key', file_id FROM files WHERE n_bad_keys > 0
    UNION SELECT 'duplicate_slot', file_id FROM claims
          QUALIFY count(*) OVER (PARTITION BY img_shard, img_index) > 1
),
checks(check_name) AS (
    VALUES ('no_metadata'), ('no_embeddings'), ('position_mismatch'), ('bad_key'), ('duplicate_slot')
)
SELECT check_name, count(file_id) AS n_files, min(file_id) AS first_file_id,
       NOT EXISTS (FROM failures) AS published
FROM checks LEFT JOIN failures USING (check_name) GROUP BY check_name
"""


def align_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop an alignment after half of its shards, resume it and return one row per output file."""
    output_dir = new_temp_path(spark, "aligned")
    plan = align.plan_alignment(*load_metadata_and_vectors(spark, sf_dir))
    (median_shard,) = (
        compute_shard_layout(plan.placements)
        .agg(F.percentile_approx("img_shard", 0.5))
        .first()
    )
    first_run = align.resume_alignment(
        plan, ShardStore(spark, output_dir), last_shard=median_shard
    )

    plan = align.plan_alignment(*load_metadata_and_vectors(spark, sf_dir))
    second_run = align.resume_alignment(plan, ShardStore(spark, output_dir))

    files = first_run.withColumn("written_in_run", F.lit(1)).union(
        second_run.withColumn("written_in_run", F.lit(2))
    )
    n_filled = (F.col("n_slots") - F.col("n_claimed")).alias("n_filled")
    return files.select(
        "img_shard", "n_slots", n_filled, "data_sha256", "written_in_run"
    )


def align_into_existing_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align into an existing store and return every slot, labelled as replaced, added or kept."""
    store, initial_manifest = materialize_stored_vectors(spark, sf_dir)
    run = align.align_embeddings(
        *load_metadata_and_vectors(spark, sf_dir), store.folder, overwrite=True
    )
    origin = (
        F.when(F.col("is_new").isNull(), "kept")
        .when(F.col("was_there"), "replaced")
        .otherwise("added")
    )
    files = (
        store.files()
        .join(
            initial_manifest.select("img_shard", F.lit(True).alias("was_there")),
            "img_shard",
            "left",
        )
        .join(
            run.manifest.select("img_shard", F.lit(True).alias("is_new")),
            "img_shard",
            "left",
        )
        .withColumn("origin", origin)
    )
    return store.scan(files, keep=["origin"]).select(
        *SLOT_COLUMNS, "origin", "embedding"
    )


OVERWRITTEN_STORE_SQL = f"""
WITH {ALIGNED_CTE}
SELECT img_shard, img_index,
       if(img_shard IN (SELECT img_shard FROM stored_vectors), 'replaced', 'added') AS origin, embedding
FROM aligned
UNION ALL
SELECT img_shard, img_index, 'kept', embedding FROM stored_vectors ANTI JOIN winners USING (img_shard)
"""


def repair_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the stored shards that differ from their source and return one row per shard."""
    store, _ = materialize_stored_vectors(spark, sf_dir)
    return maintain.repair_store(
        align.plan_alignment(*load_metadata_and_vectors(spark, sf_dir)), store
    )


REPAIRS_SQL = f"""
WITH {ALIGNED_CTE},
compared AS (
    SELECT img_shard, count(t.embedding) AS n_target, count(s.embedding) AS n_stored,
           count(*) FILTER (t.embedding <> s.embedding) AS n_changed,
           count(*) - n_stored AS n_added, count(*) - n_target AS n_surplus
    FROM aligned t FULL JOIN stored_vectors s USING (img_shard, img_index) GROUP BY img_shard
)
SELECT img_shard,
       CASE WHEN n_stored = 0 THEN 'create' WHEN n_target = 0 THEN 'orphan'
            WHEN n_changed + n_added + n_surplus = 0 THEN 'keep' ELSE 'rewrite' END AS action,
       n_changed, n_added, n_surplus
FROM compared
"""


def upsert_late_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late-arriving embeddings into the store and return every slot with its origin."""
    store, initial_manifest = materialize_stored_vectors(spark, sf_dir)
    upserts = maintain.upsert_deliveries(
        table(spark, sf_dir, "late_embeddings"), store
    ).winners
    shard_lengths = store.headers().select(
        "img_shard", F.col("n_rows").alias("n_slots")
    )
    shard_lengths = shard_lengths.join(
        initial_manifest.select("img_shard", "n_rows"), "img_shard", "left"
    )
    was_stored = F.col("img_index") < F.col("n_rows")
    is_upserted = F.col("delivery_id").isNotNull()
    origin = (
        F.when(is_upserted & was_stored, "updated")
        .when(is_upserted, "inserted")
        .when(was_stored, "kept")
        .otherwise("filled")
    )
    slots = (
        generate_all_slots(shard_lengths)
        .join(upserts, SLOT_COLUMNS, "left")
        .select(*SLOT_COLUMNS, origin.alias("origin"), "delivery_id")
    )
    return store.read_slots(slots)


MERGED_STORE_SQL = f"""
WITH {DELIVERIES_CTE},
slots AS (
    SELECT img_shard, unnest(range(max(img_index) + 1)) AS img_index
    FROM (FROM stored_vectors UNION ALL BY NAME FROM latest) GROUP BY 1
)
SELECT img_shard, img_index,
       CASE WHEN delivery_id IS NULL THEN if(s.embedding IS NULL, 'filled', 'kept')
            ELSE if(s.embedding IS NULL, 'inserted', 'updated') END AS origin,
       delivery_id, coalesce(latest.embedding, s.embedding, {ZERO_VECTOR_SQL}) AS embedding
FROM slots
LEFT JOIN stored_vectors s USING (img_shard, img_index) LEFT JOIN latest USING (img_shard, img_index)
"""
