"""Queries that verify and diagnose the stored output of the row-based dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.operators import deliveries, diagnosis, verification
from shardalign.operators.addresses import with_slots
from shardalign.plans import learn, verify
from shardalign.queries.shared_sql import (
    DELIVERIES_CTE,
    KEYED_CTE,
    SOURCE_ROWS_CTE,
    all_zero_sql,
    contains_nan_sql,
)
from shardalign.queries.tables import claims, load_metadata_and_vectors, table

_EXPECTED_SLOTS_CTE = f"""{SOURCE_ROWS_CTE},
homes AS (
    SELECT embedding, min(img_shard) AS home_shard, min(img_index) AS home_index FROM source_rows
    WHERE NOT {all_zero_sql("embedding")} AND NOT {contains_nan_sql("embedding")}
    GROUP BY embedding HAVING count(DISTINCT (img_shard, img_index)) = 1
),
located AS (
    SELECT img_shard, img_index, home_shard, home_index FROM stored_vectors LEFT JOIN homes USING (embedding)
)"""


def verify_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source rows whose vector is not stored at the slot their key maps to."""
    return verify.verify_alignment(
        *load_metadata_and_vectors(spark, sf_dir), _load_stored_vectors(spark, sf_dir)
    ).errors


MISPLACED_ROWS_SQL = f"""
WITH {KEYED_CTE},
addresses AS (
    SELECT file_id, row_pos, digits[:5]::BIGINT AS img_shard, digits[6:]::BIGINT AS img_index
    FROM (SELECT *, if(regexp_full_match(resolved_key, '[0-9]{{6,18}}'), resolved_key, NULL) AS digits FROM keyed)
)
SELECT file_id, row_pos, img_shard, img_index,
       CASE WHEN img_shard IS NULL THEN 'bad_key' WHEN e.embedding IS NULL THEN 'no_vector'
            WHEN img_shard NOT IN (SELECT img_shard FROM stored_vectors) THEN 'missing_shard'
            WHEN s.embedding IS NULL THEN 'missing_slot'
            WHEN e.embedding <> s.embedding OR {contains_nan_sql("e.embedding")} THEN 'mismatch' END AS reason
FROM addresses
LEFT JOIN embedding_rows e USING (file_id, row_pos) LEFT JOIN stored_vectors s USING (img_shard, img_index)
WHERE reason IS NOT NULL
"""


def verify_by_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the fraction of misplaced vectors from a 10% sample of rows."""
    return verify.verify_by_sample(
        *load_metadata_and_vectors(spark, sf_dir), _load_stored_vectors(spark, sf_dir)
    )


def verify_by_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the source and the store using one fingerprint per shard."""
    return verify.verify_by_fingerprint(
        *load_metadata_and_vectors(spark, sf_dir), _load_stored_vectors(spark, sf_dir)
    )


def compare_late_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the feed's latest vector for each slot equals the stored vector it would replace."""
    latest_df = deliveries.get_latest_per_slot(
        deliveries.validate_deliveries(table(spark, sf_dir, "late_embeddings"))
    )
    return deliveries.compare_with_store(latest_df, _load_stored_vectors(spark, sf_dir))


LATE_VECTOR_CHANGES_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT img_shard, img_index, delivery_id,
       latest.embedding = s.embedding AND NOT {contains_nan_sql("s.embedding")} AS is_equal,
       latest.embedding = s.embedding AS is_unchanged
FROM latest JOIN stored_vectors s USING (img_shard, img_index)
"""


def lookup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the stored vector for each metadata row by key."""
    requests = with_slots(table(spark, sf_dir, "metadata_rows"))
    return verification.lookup_by_key(requests, _load_stored_vectors(spark, sf_dir))


LOOKUPS_SQL = f"""
WITH {KEYED_CTE}
SELECT file_id, row_pos, img_shard, img_index,
       CASE WHEN img_shard IS NULL THEN 'bad_key'
            WHEN img_shard NOT IN (SELECT img_shard FROM stored_vectors) THEN 'missing_shard'
            WHEN embedding IS NULL THEN 'missing_slot'
            WHEN {all_zero_sql("embedding")} THEN 'zero' ELSE 'found' END AS status,
       embedding
FROM keyed LEFT JOIN stored_vectors USING (img_shard, img_index)
"""


def audit_store_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored data with no matching source key: orphan shards, extra rows and non-zero gap rows."""
    return verification.audit_store(
        claims(spark, sf_dir), _load_stored_vectors(spark, sf_dir)
    )


ORPHAN_SLOTS_SQL = f"""
WITH {KEYED_CTE}
SELECT img_shard, img_index,
       CASE WHEN highest IS NULL THEN 'orphan_shard' WHEN img_index > highest THEN 'extra_row'
            WHEN NOT {all_zero_sql("embedding")} THEN 'dirty_filler' END AS reason,
       {all_zero_sql("embedding")} AS is_zero
FROM stored_vectors ANTI JOIN claims USING (img_shard, img_index)
LEFT JOIN (SELECT img_shard, max(img_index) AS highest FROM claims GROUP BY 1) USING (img_shard)
WHERE reason IS NOT NULL
"""


def diagnose_shard_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the vectors in each stored shard that are aligned, shifted or from another shard."""
    return diagnosis.diagnose_shifts(_find_expected_slots(spark, sf_dir))


SHARD_SHIFTS_SQL = f"""
WITH {_EXPECTED_SLOTS_CTE},
offsets AS (
    SELECT img_shard, img_index - home_index AS common_offset FROM located
    WHERE home_shard = img_shard AND home_index <> img_index GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY img_shard ORDER BY count(*) DESC, common_offset) = 1
)
SELECT img_shard,
       count(*) FILTER (home_shard = img_shard AND home_index = img_index) AS n_in_place,
       count(*) FILTER (home_shard = img_shard AND home_index <> img_index) AS n_shifted,
       count(*) FILTER (home_shard <> img_shard) AS n_foreign,
       count(*) FILTER (home_shard IS NULL) AS n_unknown,
       min(img_index) FILTER (home_shard <> img_shard OR home_index <> img_index) AS first_misplaced,
       common_offset
FROM located LEFT JOIN offsets USING (img_shard) GROUP BY img_shard, common_offset
"""


def trace_displacement_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group slots linked by misplaced vectors into cycles or open chains."""
    return diagnosis.find_displacement_chains(_find_expected_slots(spark, sf_dir))


def learn_store_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each stored shard's row offset from captions, without using the source vectors."""
    return learn.estimate_store_offsets(
        table(spark, sf_dir, "metadata_rows"), _load_stored_vectors(spark, sf_dir)
    )


def _load_stored_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "stored_vectors")


def _find_expected_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    vectors = table(spark, sf_dir, "embedding_rows")
    return diagnosis.find_expected_slots(
        claims(spark, sf_dir), vectors, _load_stored_vectors(spark, sf_dir)
    )
