"""File-level data quality, conflict and dependency queries for the row-based dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.operators import checks, conflicts, dependencies
from shardalign.operators.addresses import with_slots
from shardalign.plans import learn
from shardalign.queries.shared_sql import (
    FILES_CTE,
    KEYED_CTE,
    SOURCE_ROWS_CTE,
    all_zero_sql,
    contains_nan_sql,
)
from shardalign.queries.tables import (
    claims,
    load_metadata_and_vectors,
    new_temp_path,
    table,
)

_FILE_EDGES_CTE = """
feeds AS (SELECT DISTINCT file_id, img_shard FROM claims),
links AS (SELECT DISTINCT a.file_id, b.file_id AS partner FROM feeds a JOIN feeds b USING (img_shard))"""


def check_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each file's vectors and metadata rows have matching row positions."""
    return checks.check_row_counts(*load_metadata_and_vectors(spark, sf_dir))


ROW_COUNTS_SQL = f"""
WITH {FILES_CTE}
SELECT file_id, n_metadata, n_vectors, n_unmatched, first_unmatched_pos,
       CASE WHEN n_metadata = 0 THEN 'no_metadata' WHEN n_vectors = 0 THEN 'no_embeddings'
            WHEN n_unmatched > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM files
"""


def vector_health_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count NaN, infinite and zero vectors per file and report the min and max L2 norm of the rest."""
    return checks.summarise_vector_quality(table(spark, sf_dir, "embedding_rows"))


VECTOR_HEALTH_SQL = f"""
WITH classified AS (
    SELECT file_id, row_pos, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS norm,
           CASE WHEN {contains_nan_sql("embedding")} THEN 'nan' WHEN isinf(norm) THEN 'infinite'
                WHEN {all_zero_sql("embedding")} THEN 'zero' ELSE 'normal' END AS kind
    FROM embedding_rows
)
SELECT file_id, count(*) AS n_rows, count(*) FILTER (kind = 'nan') AS n_nan,
       count(*) FILTER (kind = 'infinite') AS n_infinite, count(*) FILTER (kind = 'zero') AS n_zero,
       count(*) FILTER (kind = 'normal') AS n_normal,
       min(row_pos) FILTER (kind <> 'normal') AS first_odd_pos,
       min(norm) FILTER (kind = 'normal') AS min_norm, max(norm) FILTER (kind = 'normal') AS max_norm
FROM classified GROUP BY file_id
"""


def learn_pairing_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a pairing model to flag files whose vectors are misaligned with their captions."""
    return learn.train_pairing_model(
        *load_metadata_and_vectors(spark, sf_dir), new_temp_path(spark, "caption-model")
    )


def duplicate_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find slots that multiple rows map to and count the distinct vectors for each."""
    return conflicts.find_duplicate_slots(
        claims(spark, sf_dir), table(spark, sf_dir, "embedding_rows")
    )


DUPLICATE_SLOTS_SQL = f"""
WITH {SOURCE_ROWS_CTE}
SELECT img_shard, img_index, count(*) AS n_claims, count(DISTINCT file_id) AS n_files,
       min(file_id) AS first_file_id, first(row_pos ORDER BY file_id, row_pos) AS first_row_pos,
       count(DISTINCT embedding) AS n_vectors
FROM source_rows GROUP BY img_shard, img_index HAVING count(*) > 1
"""


def split_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find shards that span multiple input files."""
    return conflicts.find_multi_file_shards(claims(spark, sf_dir))


SPLIT_SHARDS_SQL = f"""
WITH {KEYED_CTE}
SELECT img_shard, count(DISTINCT file_id) AS n_files, list_sort(list(DISTINCT file_id)) AS file_ids,
       count(DISTINCT img_index) AS n_claimed,
       n_claimed - count(DISTINCT img_index) FILTER (file_id = last_file) AS n_at_risk
FROM (SELECT *, max(file_id) OVER (PARTITION BY img_shard) AS last_file FROM claims)
GROUP BY img_shard HAVING n_files > 1
"""


def skipped_file_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the data loss per shard when invalid files are skipped."""
    return conflicts.assess_skipped_file_impact(
        claims(spark, sf_dir), _find_invalid_files(spark, sf_dir)
    )


SKIP_IMPACT_SQL = f"""
WITH {FILES_CTE},
skipped AS (SELECT * FROM claims SEMI JOIN faulty USING (file_id)),
kept AS (
    SELECT DISTINCT img_shard, img_index, true AS is_kept FROM claims ANTI JOIN faulty USING (file_id)
),
ends AS (SELECT img_shard, max(img_index) AS highest FROM kept GROUP BY 1)
SELECT img_shard, count(DISTINCT file_id) AS n_skipped_files, highest IS NOT NULL AS is_written,
       count(DISTINCT img_index) FILTER (is_kept IS NULL AND img_index < highest) AS n_zeroed,
       count(DISTINCT img_index) FILTER (is_kept IS NULL) - n_zeroed AS n_dropped
FROM skipped LEFT JOIN kept USING (img_shard, img_index) LEFT JOIN ends USING (img_shard)
GROUP BY img_shard, highest
"""


def independent_work_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the files so that no two groups write the same shard."""
    return dependencies.find_independent_work_groups(
        with_slots(table(spark, sf_dir, "metadata_rows"))
    )


WORK_GROUPS_SQL = f"""
WITH RECURSIVE {KEYED_CTE}, {_FILE_EDGES_CTE},
reached(origin, file_id) AS (
    SELECT file_id, file_id FROM metadata_rows
    UNION SELECT origin, partner FROM reached JOIN links USING (file_id)
),
members AS (SELECT file_id, min(origin) AS group_id FROM reached GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT file_id) AS group_files, count(DISTINCT img_shard) AS group_shards,
           count(*) AS group_rows
    FROM keyed JOIN members USING (file_id) GROUP BY 1
)
SELECT file_id, group_id, group_files, group_shards, group_rows FROM members JOIN sizes USING (group_id)
"""


def rerun_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the files that must be reprocessed together with the invalid files."""
    metadata_df = with_slots(table(spark, sf_dir, "metadata_rows"))
    return dependencies.find_files_to_rerun(
        metadata_df, _find_invalid_files(spark, sf_dir)
    )


RERUN_CLOSURE_SQL = f"""
WITH RECURSIVE {FILES_CTE}, {_FILE_EDGES_CTE},
reached(file_id, hops, cause_file_id) USING KEY (file_id) AS (
    SELECT file_id, 0, file_id FROM faulty
    UNION ALL
    SELECT partner, min(hops) + 1, min(cause_file_id) FROM reached JOIN links USING (file_id)
    WHERE partner NOT IN (SELECT file_id FROM recurring.reached) GROUP BY partner
)
SELECT file_id, hops, cause_file_id, count(img_shard) AS n_shards
FROM reached LEFT JOIN feeds USING (file_id) GROUP BY ALL
"""


def _find_invalid_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.filter_failed_files(
        checks.check_files(*load_metadata_and_vectors(spark, sf_dir))
    )
