"""Verify aligned output against its source: in full, by sample or by fingerprint."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH, SHARD_WIDTH
from shardalign.functions.numbers import total
from shardalign.operators import verification
from shardalign.operators.addresses import get_slot_claims, with_slots
from shardalign.operators.files import select_pair_side
from shardalign.operators.joins import join_summary, apply_bloom_filter
from shardalign.runtime import storage
from shardalign.runtime.workspace import (
    Workspace,
    checkpoint_and_count,
    checkpoint_and_measure,
)
from shardalign.sources.npy import scan_npy_digests
from shardalign.sources.pairs import (
    DEFAULT_FORMAT,
    DeliveryListing,
    DeliveryFormat,
    inspect_pairs,
)
from shardalign.store import ShardStore


@dataclass(frozen=True)
class VerificationResult:
    """Result of verifying ``n_checked_rows`` rows against their expected slots.

    ``errors`` lists the rows that failed, each with a ``reason``. When verifying folders,
    ``unchecked_pairs`` lists each unusable ``file_id`` with its ``reason``.
    """

    errors: DataFrame
    n_errors: int
    n_checked_rows: int
    n_unchecked_pairs: int = 0
    unchecked_pairs: DataFrame | None = None

    @property
    def passed(self) -> bool:
        """Whether at least one row was checked, no pair was skipped and no errors were found."""
        return self.n_checked_rows > 0 and self.n_errors == self.n_unchecked_pairs == 0


def verify_folder(
    spark: SparkSession,
    embeddings: str,
    metadata: str,
    aligned: str,
    *,
    shard_width: int = SHARD_WIDTH,
    index_width: int | None = None,
    form: DeliveryFormat = DEFAULT_FORMAT,
    row_shape: Sequence[int] | None = None,
    equal_nan: bool = False,
    reports: str | None = None,
) -> VerificationResult:
    """Verify the files in ``aligned`` against their source dataset without modifying either.

    All three folders must exist. Keys are split after the first ``shard_width`` digits or, if given, before
    the last ``index_width`` digits. Shapes and values must match exactly, regardless of dtype. The error
    reasons are ``missing_shard``, ``duplicate_shard`` (multiple files share a shard number), ``bad_shard``
    (unreadable file), ``missing_slot`` and ``mismatch``.
    """
    store = ShardStore(spark, aligned)
    if not storage.exists(store.folder):
        raise FileNotFoundError(f"no such folder: {store.folder}")
    listing = DeliveryListing.at(spark, embeddings, metadata, form)
    pairs = listing.pairs()
    inspection = inspect_pairs(
        pairs, listing.metadata_bytes, index_width, shard_width=shard_width, form=form
    )
    workspace = Workspace(spark, "verify", reports)
    report = inspection.report(workspace, row_shape)
    source = scan_npy_digests(
        select_pair_side(report.pairs.filter("success"), "embedding"),
        n_bytes=report.n_bytes,
    )

    files, file_stats = checkpoint_and_measure(
        store.inventory(integers=True), n=F.count("*"), n_bytes=total("n_bytes")
    )
    stored = scan_npy_digests(
        files.filter("status = 'ok'"), keep=["img_shard"], n_bytes=file_stats["n_bytes"]
    )
    stored = stored.withColumnRenamed("row_pos", "img_index")

    results = verification.verify_row_placement(
        report.describe(inspection.addresses), source, stored, equal_nan=equal_nan
    )
    shards = files.select("img_shard", "status").distinct()
    failures = join_summary(
        results.dropna(),
        shards,
        ["img_shard"],
        "left",
        row_id=POSITION_COLUMNS,
        n_rows=file_stats["n"],
    )
    reason = (
        F.when(F.col("status").isNull(), "missing_shard")
        .when(F.col("status") == "duplicate", "duplicate_shard")
        .when(F.col("status") != "ok", "bad_shard")
        .otherwise(F.col("reason"))
    )
    unchecked = report.pairs.filter("NOT success").select("file_id", "reason")
    errors = failures.select(*POSITION_COLUMNS, *SLOT_COLUMNS, reason.alias("reason"))
    return _finalize_verification(
        errors, workspace, report.n_rows, report.n_failed, unchecked
    )


def verify_alignment(
    metadata: DataFrame,
    vectors: DataFrame,
    stored: DataFrame,
    *,
    shard_width: int = SHARD_WIDTH,
    index_width: int | None = None,
    equal_nan: bool = False,
    by_digest: bool = True,
    reports: str | None = None,
) -> VerificationResult:
    """Verify that ``stored`` contains each metadata row's vector at the slot encoded in its key.

    Keys are split as in :func:`verify_folder`. With ``by_digest=False``, full vectors are shuffled
    and compared instead of their 128-bit digests.
    """
    workspace = Workspace(metadata.sparkSession, "verify", reports)
    source_rows = with_slots(metadata, index_width, shard_width=shard_width)
    expected, actual = (
        verification.identify(df, by_digest=by_digest) for df in (vectors, stored)
    )
    results = verification.verify_row_placement(
        source_rows, expected, actual, equal_nan=equal_nan
    )
    return _finalize_verification(
        verification.get_misplaced_rows(results, stored), workspace, metadata.count()
    )


def verify_by_sample(
    metadata: DataFrame,
    vectors: DataFrame,
    stored: DataFrame,
    *,
    probability: float = 0.1,
    seed: int = 0,
    index_width: int = INDEX_WIDTH,
    reports: str | None = None,
) -> DataFrame:
    """Estimate the fraction of misplaced rows from a random sample and save the per-row results.

    Returns one row: ``n_rows`` (total), ``n_sampled``, ``n_wrong`` (within the sample) and ``error_rate``.
    """
    source_rows = get_slot_claims(metadata, index_width).join(
        vectors, POSITION_COLUMNS, "left_semi"
    )
    in_sample = verification.is_sampled(probability, seed)
    sample, n_sampled = checkpoint_and_count(
        source_rows.filter(in_sample).select(*POSITION_COLUMNS, *SLOT_COLUMNS)
    )
    expected, actual = map(
        verification.identify,
        (
            vectors.filter(in_sample),
            apply_bloom_filter(stored, sample, SLOT_COLUMNS, n_sampled),
        ),
    )
    results = verification.verify_row_placement(sample, expected, actual)
    results = results.withColumn("is_wrong", F.col("reason").isNotNull())
    results = Workspace(metadata.sparkSession, "sample-check", reports).save(
        "verdicts", results
    )

    population = source_rows.select(F.lit(True).alias("is_source"))
    counts = population.unionByName(
        results.select("is_wrong"), allowMissingColumns=True
    ).agg(
        F.count("is_source").alias("n_rows"),
        F.count("is_wrong").alias("n_sampled"),
        F.count_if("is_wrong").alias("n_wrong"),
    )
    return counts.withColumn("error_rate", F.try_divide("n_wrong", "n_sampled"))


def verify_by_fingerprint(
    metadata: DataFrame,
    vectors: DataFrame,
    stored: DataFrame,
    *,
    index_width: int = INDEX_WIDTH,
    reports: str | None = None,
) -> DataFrame:
    """Compare per-shard fingerprints of the source and the store, saving both sets for reuse."""
    workspace = Workspace(metadata.sparkSession, "fingerprints", reports)
    claims = get_slot_claims(metadata, index_width).select(
        *POSITION_COLUMNS, *SLOT_COLUMNS
    )
    expected = verification.compute_shard_fingerprints(
        claims.join(verification.hash_nonzero_vectors(vectors), POSITION_COLUMNS)
    )
    actual = verification.compute_shard_fingerprints(
        verification.hash_nonzero_vectors(stored)
    )
    return verification.compare_fingerprints(
        workspace.save("source", expected), workspace.save("stored", actual)
    )


def _finalize_verification(
    errors: DataFrame,
    workspace: Workspace,
    n_rows: int,
    n_unchecked: int = 0,
    unchecked: DataFrame | None = None,
) -> VerificationResult:
    errors, counts = workspace.save_and_count("errors", errors, n_errors=F.lit(True))
    counts |= {"n_checked_rows": n_rows, "n_unchecked_pairs": n_unchecked}
    result = VerificationResult(errors, **counts, unchecked_pairs=unchecked)
    workspace.save_summary(passed=result.passed, **counts)
    return result
