"""Run an image model over tar shards and write pairs of embedding and metadata files.

An archive of up to ``MAX_STREAM_BYTES`` is read once by a single task that embeds its images and
writes its file pair, so neither images nor vectors are shuffled. Larger archives are decoded by
multiple tasks, and their vectors are shuffled once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.encoders import ImageEncoder
from shardalign.formats.images import PPM, ImageCodec
from shardalign.functions.numbers import integer_divide, total
from shardalign.operators.images import BATCH_SIZE, embed_batch, embed_images
from shardalign.operators.numbering import add_row_numbers, add_cumulative_offset
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    BATCH_ROWS,
    Columns,
    batch_rows_as_columns,
    make_single_row,
)
from shardalign.runtime.workspace import (
    Workspace,
    checkpoint,
    checkpoint_and_measure,
    read_pinned_workspace,
    qualify_path,
    transient_scratch,
)
from shardalign.sinks import pairs as sink
from shardalign.sinks.files import quarantine_files
from shardalign.sources.listing import list_files, filter_numbered_files
from shardalign.sources.pairs import DeliveryListing, inspect_pairs
from shardalign.sources.parts import FileRow, read_files
from shardalign.sources.tars import (
    MEMBER_TYPES,
    ArchiveStream,
    index_samples,
    list_tars,
    read_members,
)

# Approximate size of each batch of archives to embed and write. Scratch space holds one batch at a time.
BYTES_PER_JOB_BATCH = 2 << 40

# Maximum archive size for a single task, which buffers the archive's vectors and text but not its images.
MAX_STREAM_BYTES = 4 << 30

# Output subfolder that stores the mapping from archives to file pair IDs.
_ARCHIVE_IDS_TABLE = "_archives"

# Each batch result has one row per written pair, corrupt archive, unusable sample and skipped file extension.
_DIAGNOSTICS_SCHEMA = (
    "archive string, image_path string, problem string, ending string, n_members bigint"
)


@dataclass(frozen=True)
class Inference:
    """Inference configuration: the ``model``, batch size, image ``codec`` and output float type.

    Metadata files contain ``image_path, caption, tar_path``, each sample's raw JSON as ``meta``, and
    one string column for each of ``json_fields``.
    """

    model: ImageEncoder
    batch_size: int = BATCH_SIZE
    codec: ImageCodec = PPM
    dtype: str = "float32"
    json_fields: tuple[str, ...] = ("url", "key")

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"the batch size must be positive, got {self.batch_size}")


@dataclass(frozen=True)
class EmbeddingRun:
    """The ``manifest`` of written pairs, plus reports of corrupt archives, unusable samples and skipped members."""

    manifest: DataFrame
    damaged_tars: DataFrame
    unusable_samples: DataFrame
    passed_over: DataFrame


def embed_image_dataset(
    spark: SparkSession,
    images: str,
    output: str,
    inference: Inference,
    *,
    reports: str | None = None,
) -> EmbeddingRun:
    """Embed every archive under ``images``. The n-th archive in path order becomes pair n of ``output``.

    The ID mapping is saved in ``output`` first, so :func:`embed_unfinished_tars` can resume an interrupted run.
    """
    output = qualify_path(spark, output)
    sink.require_no_existing_pairs(spark, output)
    tars = _save_archive_ids(
        add_row_numbers(list_tars(spark, images), ["name"], "file_id"), output
    )
    return embed_tars(
        tars,
        tars.select("file_id").withColumns(sink.pair_paths(output)),
        inference,
        reports=reports,
    )


def embed_unfinished_tars(
    spark: SparkSession,
    images: str,
    output: str,
    inference: Inference,
    *,
    reports: str | None = None,
) -> EmbeddingRun:
    """Embed each archive in ``images`` whose file pair in ``output`` is missing or corrupt.

    If :func:`embed_image_dataset` created the output, archives keep their saved IDs and new archives get
    the next available ones. Otherwise ``<N>.tar`` maps to pair N. A pair is complete if it has exactly one
    embedding file and one metadata file, both readable and with equal row counts. A new file overwrites its
    stale version; any other files with the same ID are quarantined with a ``.superseded`` suffix.
    """
    output = qualify_path(spark, output)
    for folder in sink.delivery_folders(output):
        storage.make_folder(folder)
    delivery = DeliveryListing.at(spark, *sink.delivery_folders(output))
    pairs = inspect_pairs(delivery.pairs(), delivery.metadata_bytes).pairs
    is_complete = F.col("is_readable") & (F.col("n_vectors") == F.col("n_keys"))

    tars = checkpoint(
        _list_archives_with_ids(spark, images, output)
        .join(pairs, "file_id", "left")
        .filter(~F.coalesce(is_complete, F.lit(False)))
        .withColumns(
            {
                name: F.coalesce(name, default_path)
                for name, default_path in sink.pair_paths(output).items()
            }
        )
    )
    targets = tars.select("file_id", "embedding_path", "metadata_path").distinct()
    run = embed_tars(tars, targets, inference, reports=reports)

    existing_files = delivery.embeddings.union(delivery.metadata).join(
        run.manifest, "file_id"
    )
    quarantine_files(
        existing_files.filter(
            ~F.col("path").isin(F.col("embedding_path"), F.col("metadata_path"))
        )
    )
    return run


def embed_tars(
    tars: DataFrame,
    targets: DataFrame,
    inference: Inference,
    *,
    reports: str | None = None,
) -> EmbeddingRun:
    """Embed the archives in ``tars`` and write the file pairs in ``targets``, matched on ``file_id``.

    Row order within each archive is preserved, and every target is written even if it has no rows.
    """
    workspace = Workspace(tars.sparkSession, "embed", reports)
    is_streamable = (F.count("*") == 1) & (F.sum("n_bytes") <= MAX_STREAM_BYTES)
    input_stats = tars.groupBy("file_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.when(is_streamable, F.min("path"))
    )
    jobs, metrics = checkpoint_and_measure(
        targets.join(
            input_stats.toDF("file_id", "n_bytes", "streamed_path"), "file_id"
        ),
        n_bytes=total("n_bytes"),
        n_split=F.count_if(F.col("streamed_path").isNull()),
    )
    schema = f"n_rows bigint, {sink.WRITE_RESULT_SCHEMA}, {_DIAGNOSTICS_SCHEMA}"
    stream_archives = partial(
        read_files,
        read=partial(_embed_archive, inference),
        schema=schema,
        keep=targets.columns,
    )
    batch_results = []
    for batch_id, job_batch in enumerate(_batch_jobs_by_size(jobs, metrics["n_bytes"])):
        with transient_scratch():
            result = stream_archives(
                job_batch.dropna(subset="streamed_path"),
                n_bytes=min(metrics["n_bytes"], BYTES_PER_JOB_BATCH),
            )
            if metrics["n_split"]:
                split_targets = job_batch.filter(
                    F.col("streamed_path").isNull()
                ).select(*targets.columns)
                result = _union_by_name(
                    result,
                    *_embed_in_parts(
                        tars.join(split_targets, "file_id", "left_semi"),
                        split_targets,
                        inference,
                    ),
                )
            batch_results.append(workspace.save(f"wave-{batch_id}", result))

    result = _union_by_name(*batch_results)
    path = F.col("archive").alias("path")
    manifest_columns = [
        *targets.columns,
        "n_rows",
        "embedding_bytes",
        "metadata_bytes",
        "data_sha256",
    ]
    return EmbeddingRun(
        manifest=result.filter("n_rows IS NOT NULL").select(*manifest_columns),
        damaged_tars=result.filter("problem IS NOT NULL AND image_path IS NULL").select(
            path, "problem"
        ),
        unusable_samples=result.dropna(subset="image_path").select(
            path.alias("tar_path"), "image_path", "problem"
        ),
        passed_over=result.filter("n_members > 0").select(path, "ending", "n_members"),
    )


def _save_archive_ids(tars: DataFrame, output: str) -> DataFrame:
    workspace = Workspace(
        tars.sparkSession, "numbering", storage.join(output, _ARCHIVE_IDS_TABLE)
    )
    saved, counts = workspace.save_and_count("archives", tars, n_archives=F.lit(True))
    workspace.pin(**counts)
    return saved


def _list_archives_with_ids(spark: SparkSession, images: str, output: str) -> DataFrame:
    pinned = read_pinned_workspace(storage.join(output, _ARCHIVE_IDS_TABLE))
    if pinned is None:
        return filter_numbered_files(list_files(spark, images), ".tar", prefix="")
    tars = list_tars(spark, images)
    archive_ids = spark.read.schema("name string, file_id bigint").parquet(
        storage.join(pinned["workspace"], "archives")
    )
    new_archives = tars.select("name").join(archive_ids, "name", "left_anti")
    if not new_archives.isEmpty():
        new_ids = add_row_numbers(new_archives, ["name"]).select(
            "name", F.col("row_no") + pinned["n_archives"]
        )
        archive_ids = _save_archive_ids(archive_ids.union(new_ids), output)
    return tars.join(archive_ids, "name")


def _batch_jobs_by_size(jobs: DataFrame, n_bytes: int) -> list[DataFrame]:
    """Split ``jobs`` into ordered batches wherever the cumulative size crosses a multiple of ``BYTES_PER_JOB_BATCH``."""
    if n_bytes <= BYTES_PER_JOB_BATCH:
        return [jobs]
    batch_id_expr = integer_divide(
        F.col("bytes_before") + F.col("n_bytes"), BYTES_PER_JOB_BATCH
    )
    jobs = checkpoint(
        add_cumulative_offset(jobs, ["file_id"], "n_bytes", "bytes_before").withColumn(
            "wave", batch_id_expr
        )
    )
    return [
        jobs.filter(F.col("wave") == batch_id)
        for (batch_id,) in sorted(jobs.select("wave").distinct().collect())
    ]


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _embed_archive(inference: Inference, job: FileRow) -> Iterator[Columns]:
    """Stream one archive through the model and write its file pair. For duplicate member names, keep the last."""
    path = job["streamed_path"]
    stream = ArchiveStream(path, inference.codec.endings)
    samples = {}
    vectors = []

    def iter_images() -> Iterator[bytes]:
        n_images = 0
        for key, member_type, content in stream:
            samples.setdefault(key, {})[member_type] = (
                n_images if member_type == "image" else content
            )
            if member_type == "image":
                n_images += 1
                yield content

    image_iter = iter_images()
    while batch := list(islice(image_iter, inference.batch_size)):
        vectors.append(embed_batch(batch, inference.model, inference.codec))

    image_indices = pa.array(
        [sample.get("image") for sample in samples.values()], pa.int64()
    )
    raw_metadata = [sample.get("meta") for sample in samples.values()]
    parsed_metadata = [_parse_json_object(meta) for meta in raw_metadata]
    text_columns = {
        "image_path": list(samples),
        "caption": [sample.get("caption") for sample in samples.values()],
        **{
            name: [_format_json_value(fields.get(name)) for fields in parsed_metadata]
            for name in inference.json_fields
        },
        "meta": raw_metadata,
        "tar_path": [path] * len(samples),
    }
    schema = pa.schema(dict.fromkeys(text_columns, pa.string()))
    embeddings = pa.chunked_array(vectors, pa.list_(pa.float32())).take(image_indices)
    table = (
        pa.table(text_columns, schema)
        .append_column("embedding", embeddings)
        .filter(embeddings.is_valid())
    )
    target = job | {"n_rows": table.num_rows}
    batches = (batch for batch in table.to_batches(BATCH_ROWS) if batch.num_rows)
    write_result = sink.write_pair(
        target,
        batches,
        schema=schema,
        dtype=inference.dtype,
        width=inference.model.width,
    )
    yield make_single_row(n_rows=table.num_rows, **write_result)

    failed_keys = (
        key
        for key, is_null in zip(samples, embeddings.is_null().to_pylist())
        if is_null
    )
    errors = [
        (path, key, "bad_image" if "image" in samples[key] else "no_image")
        for key in failed_keys
    ]
    errors += [(path, None, stream.problem)] if stream.problem else []
    yield from batch_rows_as_columns(
        errors, ["archive", "image_path", "problem"], BATCH_ROWS
    )
    skipped_counts = (
        (path, *extension_count) for extension_count in stream.passed_over.items()
    )
    yield from batch_rows_as_columns(
        skipped_counts, ["archive", "ending", "n_members"], BATCH_ROWS
    )


def _parse_json_object(text: str | None) -> dict:
    try:
        value = json.loads(text or "{}")
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _format_json_value(value: object) -> str | None:
    """Format a JSON value to match the output of Spark's ``get_json_object``."""
    if value is None:
        return None
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
    return text.encode(errors="replace").decode()


def _embed_in_parts(
    tars: DataFrame, targets: DataFrame, inference: Inference
) -> list[DataFrame]:
    """Embed archives across multiple tasks, write their file pairs, and return the manifest and diagnostics.

    The vectors are checkpointed so that downstream reads do not rerun the model.
    """
    index = index_samples(tars, image_endings=inference.codec.endings, keep=["file_id"])
    samples = read_members(index.rows, list(MEMBER_TYPES), index.n_bytes).select(
        "file_id",
        F.col("member_no").alias("row_pos"),
        F.col("sample_key").alias("image_path"),
        "caption",
        *(
            F.get_json_object("meta", f"$['{name}']").alias(name)
            for name in inference.json_fields
        ),
        "meta",
        F.col("path").alias("tar_path"),
        F.col("image").isNotNull().alias("has_image"),
        "image",
    )
    embedded = checkpoint(
        embed_images(
            samples,
            "image",
            inference.model,
            batch_size=inference.batch_size,
            codec=inference.codec,
        )
    )

    valid_rows = embedded.filter(F.col("embedding").isNotNull()).drop("has_image")
    files = targets.join(sink.compute_pair_sizes(valid_rows), "file_id", "left").fillna(
        0
    )
    embedding_dim = inference.model.width
    manifest = sink.write_pairs(
        files,
        valid_rows,
        tie_breakers=["tar_path"],
        dtype=inference.dtype,
        width=embedding_dim,
    )

    error_reason = (
        F.when(F.col("has_image"), "bad_image").otherwise("no_image").alias("problem")
    )
    unusable_samples = embedded.filter("embedding IS NULL").select(
        F.col("tar_path").alias("path"), "image_path", error_reason
    )
    diagnostics = (
        df.withColumnRenamed("path", "archive")
        for df in (index.problems, unusable_samples, index.passed_over)
    )
    return [manifest.drop("n_positions"), *diagnostics]
