"""Queries that profile metadata keys: slot addresses, invalid keys, gaps and output size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.columns import POSITION_COLUMNS
from shardalign.operators import addresses, gaps, profiling
from shardalign.plans import preflight
from shardalign.queries.shared_sql import KEYED_CTE
from shardalign.queries.tables import EMBEDDING_DIM, claims, new_temp_path, table

_GAPS_CTE = f"""{KEYED_CTE},
unnamed AS (
    SELECT img_shard, img_index,
           img_index - row_number() OVER (PARTITION BY img_shard ORDER BY img_index) AS run
    FROM (SELECT img_shard, unnest(range(max(img_index))) AS img_index FROM claims GROUP BY 1)
    ANTI JOIN claims USING (img_shard, img_index)
),
gaps AS (
    SELECT img_shard, min(img_index) AS gap_start, max(img_index) AS gap_end, count(*) AS gap_len,
           gap_len > 5 AS is_long
    FROM unnamed GROUP BY img_shard, run
)"""


def key_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise which column supplies each file's keys and how often the other key column differs."""
    return addresses.summarise_key_sources(table(spark, sf_dir, "metadata_rows"))


KEY_SOURCES_SQL = """
SELECT file_id,
       CASE WHEN image_path IS NOT NULL THEN 'image_path'
            WHEN sample_key IS NOT NULL THEN 'sample_key' END AS key_column,
       count(*) AS n_rows, count(*) FILTER (image_path <> sample_key) AS n_overruled
FROM metadata_rows GROUP BY 1, 2
"""


def project_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each row's key by index width and by shard width, and flag whether the slots match."""
    return addresses.compare_key_splits(table(spark, sf_dir, "metadata_rows"))


PARSED_KEYS_SQL = f"""
WITH {KEYED_CTE},
prefixed AS (
    SELECT *, if(regexp_full_match(resolved_key, '[0-9]{{6,18}}'), resolved_key, NULL) AS digits FROM keyed
)
SELECT file_id, row_pos, resolved_key, img_shard, img_index,
       digits[:5]::BIGINT AS prefix_shard, digits[6:]::BIGINT AS prefix_index,
       coalesce(img_shard = prefix_shard AND img_index = prefix_index, false) AS splits_agree
FROM prefixed
"""


def quarantine_bad_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rows whose keys would cause their file to fail validation."""
    invalid_rows = preflight.quarantine_bad_keys(
        table(spark, sf_dir, "metadata_rows"), new_temp_path(spark, "quarantine")
    )
    return invalid_rows.select(
        *POSITION_COLUMNS, "resolved_key", "reason", "file_rows", "file_bad_keys"
    )


BAD_KEYS_SQL = f"""
WITH {KEYED_CTE}
SELECT file_id, row_pos, resolved_key,
       CASE WHEN resolved_key IS NULL THEN 'missing' WHEN resolved_key = '' THEN 'empty'
            WHEN NOT regexp_full_match(resolved_key, '[0-9]+') THEN 'not_digits'
            WHEN length(resolved_key) < 5 THEN 'too_short' ELSE 'too_long' END AS reason,
       count(*) OVER in_file AS file_rows,
       count(*) OVER in_file - count(img_shard) OVER in_file AS file_bad_keys
FROM keyed WINDOW in_file AS (PARTITION BY file_id) QUALIFY img_shard IS NULL
"""


def find_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the contiguous index ranges that an alignment would fill with zeros."""
    return gaps.find_gaps(claims(spark, sf_dir))


GAPS_SQL = f"WITH {_GAPS_CTE} SELECT * FROM gaps"


def shard_fill_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the populated and zero-filled rows that each shard would contain."""
    return gaps.summarise_shard_fill(claims(spark, sf_dir))


FILL_SUMMARY_SQL = f"""
WITH {_GAPS_CTE},
shards AS (
    SELECT img_shard, count(*) AS n_rows, count(DISTINCT img_index) AS n_claimed,
           max(img_index) + 1 AS n_slots
    FROM claims GROUP BY 1
)
SELECT img_shard, n_rows, n_claimed, n_slots, n_slots - n_claimed AS n_filled,
       (n_slots - n_claimed) / n_slots AS fill_share, count(gap_len) AS n_gaps,
       count(*) FILTER (is_long) AS n_long_gaps, coalesce(max(gap_len), 0) AS longest_gap
FROM shards LEFT JOIN gaps USING (img_shard) GROUP BY img_shard, n_rows, n_claimed, n_slots
"""


def approx_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of gap and shard lengths."""
    return gaps.estimate_gap_quantiles(claims(spark, sf_dir))


def missing_shard_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ranges of shard numbers that would have no output file."""
    return gaps.find_missing_shard_ranges(claims(spark, sf_dir))


MISSING_SHARDS_SQL = f"""
WITH {KEYED_CTE}
SELECT first_shard, img_shard - 1 AS last_shard, img_shard - first_shard AS n_missing
FROM (SELECT img_shard, lag(img_shard, 1, -1) OVER (ORDER BY img_shard) + 1 AS first_shard FROM claims)
WHERE first_shard < img_shard
"""


def plan_output_by_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the output file count, row count and size in bytes for each candidate index width."""
    metadata = table(spark, sf_dir, "metadata_rows")
    return profiling.plan_output_by_width(metadata, row_bytes=4 * EMBEDDING_DIM)


OUTPUT_BY_WIDTH_SQL = f"""
WITH {KEYED_CTE},
shards AS (
    SELECT index_width, left(resolved_key, -index_width)::BIGINT AS shard, count(*) AS n_rows,
           count(DISTINCT right(resolved_key, index_width)) AS claimed,
           max(right(resolved_key, index_width))::BIGINT + 1 AS slots
    FROM (SELECT resolved_key, unnest([2, 3, 4, 5, 6]) AS index_width FROM keyed)
    WHERE regexp_full_match(resolved_key, '[0-9]{{1,18}}') AND length(resolved_key) > index_width
    GROUP BY 1, 2
)
SELECT index_width,
       (SELECT count(*) FROM metadata_rows) - coalesce(sum(n_rows), 0)::BIGINT AS n_rejected,
       count(shard) AS n_shards, coalesce(sum(claimed), 0)::BIGINT AS n_claimed,
       coalesce(sum(slots), 0)::BIGINT AS n_slots, coalesce(max(slots), 0) AS max_slots,
       n_slots - n_claimed AS n_filled, n_slots * 256 AS data_bytes
FROM (SELECT unnest([2, 3, 4, 5, 6]) AS index_width) LEFT JOIN shards USING (index_width)
GROUP BY index_width
"""


def approx_key_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct slot and shard counts, per file and overall."""
    return preflight.profile_key_cardinality(
        table(spark, sf_dir, "metadata_rows"), new_temp_path(spark, "sketches")
    )
