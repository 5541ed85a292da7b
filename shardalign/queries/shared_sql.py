"""Common table expressions (CTEs) and SQL fragments shared across queries."""

ZERO_VECTOR_SQL = "list_transform(range(64), lambda i: 0::FLOAT)"


def slot_columns_sql(key: str) -> str:
    """Build SQL that parses a key with four index digits into ``img_shard`` and ``img_index`` (null if invalid)."""
    numeric_key = f"CASE WHEN regexp_full_match({key}, '[0-9]{{5,18}}') THEN try_cast({key} AS BIGINT) END"
    return f"{numeric_key} // 10000 AS img_shard, {numeric_key} % 10000 AS img_index"


def all_zero_sql(vector: str) -> str:
    """Build a SQL predicate that checks whether every element of ``vector`` is zero."""
    return f"(len(list_filter({vector}, lambda x: x <> 0)) = 0)"


def contains_nan_sql(vector: str) -> str:
    """Build a SQL predicate that checks whether any element of ``vector`` is NaN."""
    return f"(len(list_filter({vector}, lambda x: isnan(x))) > 0)"


KEYED_CTE = f"""
keyed AS (
    SELECT *, {slot_columns_sql("resolved_key")}
    FROM (SELECT *, coalesce(image_path, sample_key) AS resolved_key FROM metadata_rows)
),
claims AS (SELECT * FROM keyed WHERE img_shard IS NOT NULL)"""

SOURCE_ROWS_CTE = f"""{KEYED_CTE},
source_rows AS (SELECT * FROM claims JOIN embedding_rows USING (file_id, row_pos))"""

FILES_CTE = f"""{KEYED_CTE},
files AS (
    SELECT file_id, count(k.row_pos) AS n_metadata, count(e.row_pos) AS n_vectors,
           count(*) FILTER (k.row_pos IS NULL OR e.row_pos IS NULL) AS n_unmatched,
           min(row_pos) FILTER (k.row_pos IS NULL OR e.row_pos IS NULL) AS first_unmatched_pos,
           count(k.row_pos) - count(img_shard) AS n_bad_keys
    FROM keyed k FULL JOIN embedding_rows e USING (file_id, row_pos)
    GROUP BY file_id
),
faulty AS (SELECT file_id FROM files WHERE n_unmatched > 0 OR n_bad_keys > 0)"""

ALIGNED_CTE = f"""{FILES_CTE},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY img_shard, img_index) AS n_claims
    FROM claims ANTI JOIN faulty USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY img_shard, img_index ORDER BY file_id, row_pos) = 1
),
aligned AS (
    SELECT img_shard, img_index, file_id IS NULL AS is_filled, file_id, row_pos, caption, url,
           coalesce(embedding, {ZERO_VECTOR_SQL}) AS embedding
    FROM (SELECT img_shard, unnest(range(max(img_index) + 1)) AS img_index FROM winners GROUP BY 1)
    LEFT JOIN winners USING (img_shard, img_index)
    LEFT JOIN embedding_rows USING (file_id, row_pos)
)"""

DELIVERIES_CTE = f"""
deliveries AS (SELECT *, {slot_columns_sql("image_path")} FROM late_embeddings),
usable AS (SELECT * FROM deliveries WHERE img_shard IS NOT NULL AND embedding IS NOT NULL),
latest AS (
    SELECT img_shard, img_index, delivery_id, embedding FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY img_shard, img_index ORDER BY computed_at DESC, delivery_id DESC
    ) = 1
)"""

NUMBERED_FILES_CTE = r"""
numbered AS (
    SELECT *, split_part(file_path, '/', 1) AS folder,
           regexp_extract(file_path, '_([0-9]+)\.[a-z]+$', 1)::BIGINT AS file_id
    FROM inference_files
    WHERE regexp_full_match(file_path, '(img|patch)_emb/[^/]*_[0-9]{1,18}\.npy')
       OR regexp_full_match(file_path, 'metadata/[^/]*_[0-9]{1,18}\.parquet')
)"""

DECODED_CTE = r"""
decoded AS (
    SELECT url, attempt, body, coalesce(
        width > 0 AND height > 0 AND octet_length(body) = 8 + length(sizes) + 3 * width * height, false
    ) AS is_image
    FROM (
        SELECT *, try_cast(split_part(sizes, ' ', 1) AS DOUBLE) AS width,
               try_cast(split_part(sizes, ' ', 2) AS DOUBLE) AS height
        FROM (
            SELECT *, regexp_extract(body::VARCHAR, '^P6\\x0A([0-9]+ [0-9]+)\\x0A255\\x0A', 1) AS sizes
            FROM web_responses WHERE http_status = 200
        )
    )
)"""
