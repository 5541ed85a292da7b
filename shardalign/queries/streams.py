"""Queries that replay tables as streams in timestamp order, restarting the job after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardalign.columns import SLOT_COLUMNS
from shardalign.functions.paths import join_path
from shardalign.queries.embed import read_embedded_rows, build_inference_config
from shardalign.queries.shared_sql import (
    DELIVERIES_CTE,
    NUMBERED_FILES_CTE,
    ZERO_VECTOR_SQL,
)
from shardalign.queries.tables import (
    FILE_INDEX_WIDTH,
    EMBEDDING_DIM,
    replay_as_stream,
    new_temp_path,
    table,
    unpack,
)
from shardalign.sinks.pairs import delivery_folders
from shardalign.store import ShardStore
from shardalign.streaming.feed import (
    FeedAligner,
    HourlyIngestionMetrics,
    ShardProgressTracker,
)
from shardalign.streaming.files import FileReorderer, PairWatcher, TarEmbedder


def stream_pair_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the arrival times of the embedding and metadata files in each pair."""
    root = new_temp_path(spark, "delivery")
    files = table(spark, sf_dir, "inference_files")
    job = PairWatcher(spark, *delivery_folders(root), new_temp_path(spark, "state"))
    replay_as_stream(
        files.select(join_path(root, "file_path").alias("path"), "modified_at"),
        "modified_at",
        job,
    )
    return job.pairs()


PAIR_ARRIVALS_SQL = f"""
WITH {NUMBERED_FILES_CTE}
SELECT file_id, min(modified_at) FILTER (folder = 'img_emb') AS embeddings_at,
       min(modified_at) FILTER (folder = 'metadata') AS metadata_at,
       CASE WHEN embeddings_at > metadata_at THEN embeddings_at
            WHEN embeddings_at <= metadata_at THEN metadata_at END AS ready_at,
       abs(epoch_us(embeddings_at) - epoch_us(metadata_at)) // 1000000 AS wait_seconds,
       CASE WHEN count(*) > count(DISTINCT folder) THEN 'duplicate_id'
            WHEN metadata_at IS NULL THEN 'no_metadata'
            WHEN embeddings_at IS NULL THEN 'no_embeddings' ELSE 'paired' END AS status
FROM numbered WHERE folder <> 'patch_emb' GROUP BY file_id
"""


def stream_reorder_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the aligned folder as files arrive and return the final state of every slot."""
    files = unpack(spark, sf_dir, "inference_files", "img_emb", "metadata")
    store = ShardStore(spark, new_temp_path(spark, "aligned"))
    job = FileReorderer(
        files.folder("img_emb"),
        files.folder("metadata"),
        store,
        new_temp_path(spark, "state"),
        row_shape=[EMBEDDING_DIM],
        index_width=FILE_INDEX_WIDTH,
    )
    replay_as_stream(files.arrivals, "modified_at", job)
    return store.read_aligned(job.placements().select(*SLOT_COLUMNS))


def stream_embed_tars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute embeddings for each tar shard as it arrives and return all written rows."""
    tars = unpack(spark, sf_dir, "image_tars")
    job = TarEmbedder(
        spark,
        new_temp_path(spark, "inference"),
        new_temp_path(spark, "state"),
        build_inference_config(spark, sf_dir),
    )
    replay_as_stream(tars.arrivals, "modified_at", job)
    return read_embedded_rows(job.pairs(), tars).select(
        "tar_path", "image_path", "embedding"
    )


def stream_align_late_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late-arriving embeddings into aligned shards and return the final state of every slot."""
    store = ShardStore(spark, new_temp_path(spark, "aligned"))
    job = FeedAligner(store, new_temp_path(spark, "state"))
    replay_as_stream(table(spark, sf_dir, "late_embeddings"), "arrived_at", job)
    return store.read_aligned(job.winners().select(*SLOT_COLUMNS, "delivery_id"))


ALIGNED_FEED_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT img_shard, img_index, delivery_id IS NULL AS is_filled, delivery_id,
       coalesce(embedding, {ZERO_VECTOR_SQL}) AS embedding
FROM (SELECT img_shard, unnest(range(max(img_index) + 1)) AS img_index FROM latest GROUP BY 1)
LEFT JOIN latest USING (img_shard, img_index)
"""


def stream_shard_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the feed's slot coverage for each shard."""
    job = ShardProgressTracker(spark, new_temp_path(spark, "state"))
    replay_as_stream(table(spark, sf_dir, "late_embeddings"), "arrived_at", job)
    return job.shards()


SHARD_PROGRESS_SQL = f"""
WITH {DELIVERIES_CTE},
holes AS (
    SELECT img_shard, min(img_index) AS first_missing
    FROM (SELECT img_shard, unnest(range(max(img_index) + 2)) AS img_index FROM usable GROUP BY 1)
    ANTI JOIN usable USING (img_shard, img_index) GROUP BY 1
)
SELECT img_shard, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT img_index) AS n_claimed,
       max(img_index) AS max_index, max_index + 1 - n_claimed AS n_missing, first_missing,
       max(arrived_at) AS last_arrived_at
FROM usable JOIN holes USING (img_shard) GROUP BY img_shard, first_missing
"""


def stream_hourly_intake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct, duplicate, rejected and late deliveries per hour of event time (``computed_at``)."""
    job = HourlyIngestionMetrics(spark, new_temp_path(spark, "state"))
    replay_as_stream(table(spark, sf_dir, "late_embeddings"), "arrived_at", job)
    return job.hours()


HOURLY_INGESTION_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT date_trunc('hour', computed_at) AS hour_start, count(DISTINCT delivery_id) AS n_deliveries,
       count(*) - n_deliveries AS n_repeats,
       count(DISTINCT delivery_id) FILTER (img_shard IS NULL) AS n_bad_key,
       count(DISTINCT delivery_id) FILTER (img_shard IS NOT NULL AND embedding IS NULL) AS n_no_vector,
       count(DISTINCT delivery_id) FILTER (arrived_at > computed_at + INTERVAL 1 HOUR) AS n_late
FROM deliveries GROUP BY 1
"""
