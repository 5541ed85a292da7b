"""List, validate and read a delivery: numbered pairs of embedding and metadata files.

Row r of embedding file N matches physical row r of metadata file N, unless the metadata has a position column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.formats import npy
from shardalign.functions.keys import INDEX_WIDTH, SHARD_WIDTH
from shardalign.functions.numbers import total
from shardalign.functions.vectors import has_shape
from shardalign.operators.addresses import with_slots
from shardalign.operators.files import select_pair_side, pair_files
from shardalign.operators.joins import join_summary
from shardalign.runtime import storage
from shardalign.runtime.tasks import Columns, make_single_row
from shardalign.runtime.workspace import Workspace, checkpoint
from shardalign.sources.listing import (
    filter_by_folder,
    list_files_with_total_size,
    filter_numbered_files,
)
from shardalign.sources.metadata import MetadataValidator, scan_metadata
from shardalign.sources.npy import read_rows
from shardalign.sources.parts import FileRow, sum_file_bytes, read_files, split_files

FILES_SCHEMA = "embedding_path string, embedding_bytes bigint, metadata_path string, metadata_bytes bigint"

REPORT_SCHEMA = (
    "file_id bigint, success boolean, reason string, n_rows bigint, n_shards bigint, dtype string,"
    f" row_shape array<bigint>, {FILES_SCHEMA}"
)

_INSPECTION_SCHEMA = (
    f"status string, {FILES_SCHEMA}, n_vectors bigint, row_shape array<bigint>, dtype string,"
    " is_readable boolean, key_column string, n_keys bigint, has_bad_position boolean"
)


@dataclass(frozen=True)
class DeliveryFormat:
    """Format options for a delivery. The default is float vectors in ``*_N`` files, in metadata row order.

    ``bare_numbers`` also accepts files named just ``N``, and ``integers`` accepts quantised vectors.
    If a metadata file has the integer ``position_column``, it maps each metadata row to an array row.
    """

    bare_numbers: bool = False
    integers: bool = False
    position_column: str | None = None


DEFAULT_FORMAT = DeliveryFormat()


@dataclass(frozen=True)
class DeliveryListing:
    """Numbered embedding and metadata files, plus the total ``metadata_bytes`` to read during inspection."""

    embeddings: DataFrame
    metadata: DataFrame
    metadata_bytes: int

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        embeddings_folder: str,
        metadata_folder: str,
        form: DeliveryFormat = DEFAULT_FORMAT,
    ) -> DeliveryListing:
        """List the numbered files in an embeddings folder and a metadata folder."""
        files, n_bytes = list_files_with_total_size(
            spark, embeddings_folder, metadata_folder, suffix=".parquet"
        )
        return cls(
            filter_numbered_files(
                filter_by_folder(files, embeddings_folder),
                ".npy",
                bare=form.bare_numbers,
            ),
            filter_numbered_files(
                filter_by_folder(files, metadata_folder),
                ".parquet",
                bare=form.bare_numbers,
            ),
            n_bytes,
        )

    def pairs(self) -> DataFrame:
        """Return one row per ``file_id`` in either listing, with its files and pairing ``status``."""
        return pair_files(self.embeddings, self.metadata)


@dataclass(frozen=True)
class PairReport:
    """The saved ``pairs`` table (:data:`REPORT_SCHEMA`), with row and embedding byte totals for the valid pairs.

    ``n_shards`` counts a shard once per valid pair that references it.
    """

    pairs: DataFrame
    n_succeeded: int
    n_failed: int
    n_rows: int
    n_shards: int
    n_bytes: int

    def describe(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Inner join ``df`` to the valid pairs on ``file_id``, adding the given report ``columns``."""
        valid_pairs = self.pairs.filter("success").select("file_id", *columns)
        return join_summary(
            df,
            valid_pairs,
            ["file_id"],
            "inner",
            row_id=POSITION_COLUMNS,
            n_rows=self.n_succeeded,
        )


@dataclass(frozen=True)
class InspectionResult:
    """Results of a single pass over a delivery's embedding headers and metadata.

    ``pairs`` has one row per ``file_id``, with ``n_vectors``, ``row_shape`` and ``dtype`` for a readable array,
    and ``is_readable``, ``key_column``, ``n_keys``, ``n_shards``, ``has_bad_key`` and ``has_bad_position``
    for the metadata. ``addresses`` has the position and slot of every decoded row.
    """

    pairs: DataFrame
    addresses: DataFrame

    def report(
        self, workspace: Workspace, expected_shape: Sequence[int] | None
    ) -> PairReport:
        """Validate each pair and save the outcome and its ``reason`` to the ``pairs`` table.

        Failed pairs go to the ``success=false`` partition. Pairing statuses take precedence, followed by
        ``bad_embeddings`` (unreadable, or not matching ``expected_shape`` if given), ``bad_metadata``,
        ``count_mismatch``, ``bad_key`` and ``bad_position``. ``n_rows`` and ``n_shards`` are 0 for a failed pair.
        """
        has_valid_shape = (
            F.col("row_shape").isNotNull()
            if expected_shape is None
            else has_shape("row_shape", expected_shape)
        )
        reason = (
            F.when(F.col("status") != "paired", F.col("status"))
            .when(~has_valid_shape, "bad_embeddings")
            .when(~F.col("is_readable") | F.col("key_column").isNull(), "bad_metadata")
            .when(F.col("n_vectors") != F.col("n_keys"), "count_mismatch")
            .when(F.col("has_bad_key"), "bad_key")
            .when(F.col("has_bad_position"), "bad_position")
            .otherwise("ok")
        )
        success = F.col("reason") == "ok"
        report_df = self.pairs.withColumn("reason", reason).select(
            "file_id",
            success.alias("success"),
            "reason",
            F.when(success, F.col("n_keys")).otherwise(0).alias("n_rows"),
            F.when(success, F.col("n_shards")).otherwise(0).alias("n_shards"),
            "dtype",
            "row_shape",
            *(
                f"{side}_{suffix}"
                for side in ("embedding", "metadata")
                for suffix in ("path", "bytes")
            ),
        )
        saved_df, totals = workspace.save_and_measure(
            "pairs",
            report_df,
            split_by="success",
            n_succeeded=F.count_if(success),
            n_failed=F.count_if(~success),
            n_rows=total("n_rows"),
            n_shards=total("n_shards"),
            n_bytes=total(F.when(success, F.col("embedding_bytes"))),
        )
        return PairReport(saved_df, **totals)


def inspect_pairs(
    pairs: DataFrame,
    metadata_bytes: int,
    index_width: int | None = INDEX_WIDTH,
    *,
    shard_width: int = SHARD_WIDTH,
    form: DeliveryFormat = DEFAULT_FORMAT,
) -> InspectionResult:
    """Read the embedding header and decode all metadata of each complete pair, without reading any vectors."""
    splits = split_files(
        pairs, F.when(F.col("status") == "paired", F.col("metadata_bytes")).otherwise(0)
    )
    schema = f"row_pos bigint, sample_key string, findings struct<{_INSPECTION_SCHEMA}>"
    scan_df = read_files(
        splits,
        partial(_inspect_part, form),
        schema,
        keep=["file_id"],
        n_bytes=metadata_bytes,
    )
    scan_df = checkpoint(
        with_slots(scan_df, index_width, shard_width=shard_width).drop("sample_key")
    )

    addresses = scan_df.filter(F.col("findings").isNull()).select(
        *POSITION_COLUMNS, *SLOT_COLUMNS
    )
    findings = scan_df.filter(F.col("findings").isNotNull()).select(
        "file_id", "findings.*"
    )
    shards = addresses.select(
        "file_id", "img_shard", F.col("img_shard").isNull().alias("is_bad")
    ).distinct()
    aggregations = {name: F.max(name) for name in findings.columns[1:]} | {
        "is_readable": F.bool_and("is_readable"),
        "n_keys": F.sum("n_keys"),
        "n_shards": F.count("img_shard"),
        "has_bad_key": F.bool_or("is_bad"),
    }
    by_file_id = findings.unionByName(shards, allowMissingColumns=True).groupBy(
        "file_id"
    )
    return InspectionResult(
        by_file_id.agg(*(expr.alias(name) for name, expr in aggregations.items())),
        addresses,
    )


def scan_pairs(pairs: DataFrame, schema: str = "") -> DataFrame:
    """Read validated ``pairs`` as position, ``sample_key``, the ``schema`` columns and ``embedding``.

    Each task reads a range of metadata rows and the matching range of vectors, so joining them
    needs no shuffle.
    """
    n_bytes = sum_file_bytes(
        pairs.select(
            (F.col("embedding_bytes") + F.col("metadata_bytes")).alias("n_bytes")
        )
    )
    files = select_pair_side(pairs, "metadata", "embedding_path")
    metadata_df = scan_metadata(
        files, schema, keep=["file_id", "embedding_path"], n_bytes=n_bytes
    )
    return read_rows(metadata_df, "embedding_path", "row_pos")


def _inspect_part(form: DeliveryFormat, part: FileRow) -> Iterator[Columns]:
    """Yield the keys in one split of a pair's metadata, followed by a single row of findings."""
    findings = dict(part)
    if part["status"] == "paired":
        with storage.open_file(part["embedding_path"]) as file:
            header = npy.read_header(file)
        if header is not None and header.status(form.integers) == "ok":
            findings.update(
                n_vectors=header.n_rows,
                row_shape=header.row_shape,
                dtype=header.dtype.name,
            )
        validator = MetadataValidator(part["metadata_path"], part)
        for keys in validator.keys(form.position_column):
            if (
                (keys["row_pos"] < 0)
                | (keys["row_pos"] >= findings.get("n_vectors", 0))
            ).any():
                findings["has_bad_position"] = True
            yield keys
        findings.update(
            is_readable=validator.is_readable,
            key_column=validator.key_column,
            n_keys=validator.n_rows,
        )
    yield make_single_row(findings=findings)
