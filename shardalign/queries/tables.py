"""Load the query input tables and materialize them as input folders and streams for jobs.

There are three independent datasets:

- Downloads: ``url_list`` and ``url_csv_files`` list image URLs, and ``web_responses`` is a
  crawl log used to simulate the network.
- File-based: ``image_tars``, ``inference_files`` and ``aligned_files`` store one whole file per
  row, and ``encoder_weights`` is a small image model. Keys have two index digits.
- Row-based: ``metadata_rows`` and ``embedding_rows`` are input files already parsed into rows,
  ``stored_vectors`` is the output of earlier runs on that input, and ``late_embeddings`` is a feed
  of late-arriving vectors. Keys have four index digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.functions.paths import join_path
from shardalign.operators.addresses import get_slot_claims
from shardalign.operators.deliveries import FEED_SCHEMA
from shardalign.runtime import storage
from shardalign.runtime.workspace import Workspace
from shardalign.sinks.files import write_blobs
from shardalign.store import ShardStore
from shardalign.streaming.base import StreamJob

EMBEDDING_DIM = 64
FILE_INDEX_WIDTH = 2

_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "url_list": "line_no bigint, url string, caption string",
    "url_csv_files": _FILES_SCHEMA,
    "web_responses": "url string, attempt int, http_status int, elapsed_ms int, body binary",
    "image_tars": _FILES_SCHEMA,
    "encoder_weights": "out_dim bigint, weights array<int>",
    "inference_files": _FILES_SCHEMA,
    "aligned_files": _FILES_SCHEMA,
    "metadata_rows": (
        "file_id bigint, row_pos bigint, image_path string, sample_key string, caption string,"
        " url string"
    ),
    "embedding_rows": "file_id bigint, row_pos bigint, embedding array<float>",
    "stored_vectors": "img_shard bigint, img_index bigint, embedding array<float>",
    "late_embeddings": FEED_SCHEMA,
}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(str(sf_dir), f"{name}.parquet")
    )


def load_metadata_and_vectors(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the metadata and embedding tables of the row-based dataset."""
    return table(spark, sf_dir, "metadata_rows"), table(spark, sf_dir, "embedding_rows")


def claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of ``metadata_rows`` that have a valid key, with their slot columns."""
    return get_slot_claims(table(spark, sf_dir, "metadata_rows"))


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused temporary path in shared storage."""
    return Workspace(spark, label).folder


@dataclass(frozen=True)
class ExtractedFiles:
    """Files extracted under ``root`` and listed in ``arrivals`` as ``path, modified_at, n_bytes``."""

    root: str
    arrivals: DataFrame

    def folder(self, name: str) -> str:
        """Return the path of the subfolder ``name``."""
        return storage.join(self.root, name)

    def file_path(self, path_column: str = "path") -> Column:
        """Strip ``root`` from ``path_column`` to recover the source table's relative path."""
        return F.substr(path_column, F.lit(len(self.root) + 2))


def unpack(
    spark: SparkSession, sf_dir: str, name: str, *folders: str, suffix: str = ""
) -> ExtractedFiles:
    """Extract the files in table ``name`` to a new folder, optionally filtering by ``folders`` and ``suffix``."""
    root = new_temp_path(spark, name)
    files = table(spark, sf_dir, name).filter(F.col("file_path").endswith(suffix))
    for folder in (root, *(storage.join(root, folder) for folder in folders)):
        storage.make_folder(folder)
    if folders:
        files = files.filter(F.substring_index("file_path", "/", 1).isin(*folders))
    has_path_traversal = F.col("file_path").rlike(r"(\A|/)\.\.(/|\z)")
    traversal_error = F.raise_error(F.concat(F.lit("refusing to unpack "), "file_path"))
    path = F.when(has_path_traversal, traversal_error).otherwise(
        join_path(root, "file_path")
    )
    blobs = files.select(
        path.alias("path"), "modified_at", F.col("file_bytes").alias("content")
    )
    return ExtractedFiles(root, write_blobs(blobs))


def materialize_stored_vectors(
    spark: SparkSession, sf_dir: str
) -> tuple[ShardStore, DataFrame]:
    """Write ``stored_vectors`` to a new shard store and return the store and its manifest."""
    store = ShardStore(spark, new_temp_path(spark, "store"))
    return store, store.write(table(spark, sf_dir, "stored_vectors"))


def replay_as_stream(
    df: DataFrame, timestamp_column: str, job: StreamJob, n_batches: int = 3
) -> None:
    """Stream ``df`` to ``job`` in ``n_batches`` batches, split at approximate quantiles of ``timestamp_column``.

    The job is stopped after each batch and restarted from its checkpoint.
    """
    spark = df.sparkSession
    input_folder = new_temp_path(df.sparkSession, "inbox")
    epoch_seconds = (
        F.col(timestamp_column) - F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("bigint")
    probabilities = [batch_id / n_batches for batch_id in range(1, n_batches)]
    boundaries = df.select(epoch_seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    row_batch_id = sum(
        ((epoch_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for batch_id in range(n_batches):
        df.filter(row_batch_id == batch_id).write.mode("append").parquet(input_folder)
        job.catch_up(spark.readStream.schema(df.schema).parquet(input_folder))
