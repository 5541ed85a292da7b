"""Verify an aligned store, a table of ``img_shard, img_index, embedding``, against its source.

Both sides hash their vectors before the shuffle, so a comparison shuffles 16 bytes per vector
regardless of the embedding dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.vectors import digest, has_nan, is_zero, vector_digest
from shardalign.operators.joins import join_lookup, join_summary
from shardalign.operators.placement import fill_gaps


def identify(vectors: DataFrame, *, by_digest: bool = True) -> DataFrame:
    """Replace ``embedding`` with the ``content`` and ``has_nan`` columns used by :func:`verify_row_placement`.

    ``content`` is the vector's digest, or the full vector if ``by_digest`` is false. Rows with a
    null embedding are dropped.
    """
    content = vector_digest("embedding") if by_digest else F.col("embedding")
    non_null_vectors = vectors.filter(F.col("embedding").isNotNull())
    return non_null_vectors.withColumns(
        {"content": content, "has_nan": has_nan("embedding")}
    ).drop("embedding")


def verify_row_placement(
    rows: DataFrame, source: DataFrame, stored: DataFrame, *, equal_nan: bool = False
) -> DataFrame:
    """Check that each row's slot holds its source vector, returning a failure ``reason`` or null.

    ``source`` holds ``content`` keyed by position, and ``stored`` holds it keyed by slot. The
    reasons are ``bad_key`` (null slot), ``no_vector``, ``missing_slot`` and ``mismatch``. 0 equals
    -0, and NaN never compares equal unless ``equal_nan`` is set.
    """
    stored_content = stored.select(*SLOT_COLUMNS, F.col("content").alias("found"))
    joined = join_lookup(
        rows.select(*POSITION_COLUMNS, *SLOT_COLUMNS),
        stored_content,
        SLOT_COLUMNS,
        "left",
        row_id=POSITION_COLUMNS,
    ).join(
        source.select(*POSITION_COLUMNS, "content", "has_nan"), POSITION_COLUMNS, "left"
    )
    is_mismatch = F.col("content") != F.col("found")
    reason = (
        F.when(F.col("img_shard").isNull(), "bad_key")
        .when(F.col("content").isNull(), "no_vector")
        .when(F.col("found").isNull(), "missing_slot")
        .when(is_mismatch if equal_nan else is_mismatch | F.col("has_nan"), "mismatch")
    )
    return joined.select(*POSITION_COLUMNS, *SLOT_COLUMNS, reason.alias("reason"))


def get_misplaced_rows(
    verification_results: DataFrame, stored_shards: DataFrame
) -> DataFrame:
    """Return the rows that failed :func:`verify_row_placement`.

    ``missing_slot`` is reported as ``missing_shard`` when the entire shard is absent.
    """
    failures = _with_shard_presence(
        verification_results.filter(F.col("reason").isNotNull()), stored_shards
    )
    is_shard_missing = (F.col("reason") == "missing_slot") & F.col("has_shard").isNull()
    reason = F.when(is_shard_missing, "missing_shard").otherwise(F.col("reason"))
    return failures.select(*POSITION_COLUMNS, *SLOT_COLUMNS, reason.alias("reason"))


def is_sampled(probability: float, seed: int) -> Column:
    """Return a deterministic Bernoulli sampling predicate based on a hash of the position.

    Both sides of a join can apply it independently and select the same positions.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability is from 0 to 1, got {probability}")
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *POSITION_COLUMNS), 11)
        < probability * 2**53
    )


def lookup_by_key(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up the stored ``embedding`` for each request, given as a position and a slot.

    ``status`` is ``bad_key``, ``missing_shard``, ``missing_slot``, ``zero`` or ``found``.
    """
    requests = _with_shard_presence(
        requests.select(*POSITION_COLUMNS, *SLOT_COLUMNS), stored
    )
    results = join_lookup(
        requests,
        stored.select(*SLOT_COLUMNS, "embedding"),
        SLOT_COLUMNS,
        "left",
        row_id=POSITION_COLUMNS,
    )
    status = (
        F.when(F.col("img_shard").isNull(), "bad_key")
        .when(F.col("has_shard").isNull(), "missing_shard")
        .when(F.col("embedding").isNull(), "missing_slot")
        .when(is_zero("embedding"), "zero")
        .otherwise("found")
    )
    return results.select(
        *POSITION_COLUMNS, *SLOT_COLUMNS, status.alias("status"), "embedding"
    )


def audit_store(claims: DataFrame, stored: DataFrame) -> DataFrame:
    """Find unexpected stored rows with no matching claim, which source-side checks cannot detect.

    ``reason`` is ``orphan_shard``, ``extra_row`` (past the highest claimed index) or
    ``dirty_filler`` (a padding row that is not all zeros).
    """
    max_indices = claims.groupBy("img_shard").agg(F.max("img_index").alias("highest"))
    slots = stored.select(*SLOT_COLUMNS, is_zero("embedding").alias("is_zero"))
    unclaimed = slots.join(
        claims.select(*SLOT_COLUMNS).distinct(), SLOT_COLUMNS, "left_anti"
    )
    reason = (
        F.when(F.col("highest").isNull(), "orphan_shard")
        .when(F.col("img_index") > F.col("highest"), "extra_row")
        .when(~F.col("is_zero"), "dirty_filler")
    )
    return (
        join_summary(unclaimed, max_indices, ["img_shard"], "left", row_id=SLOT_COLUMNS)
        .select(*SLOT_COLUMNS, reason.alias("reason"), "is_zero")
        .filter(F.col("reason").isNotNull())
    )


def hash_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Filter out all-zero vectors and replace each remaining embedding with its ``digest``."""
    nonzero_vectors = vectors.filter(~is_zero("embedding"))
    return nonzero_vectors.withColumn("digest", vector_digest("embedding")).drop(
        "embedding"
    )


def compute_shard_fingerprints(slots: DataFrame) -> DataFrame:
    """Compute ``n_vectors`` and a 128-bit ``fingerprint`` over each shard's distinct (index, digest) pairs."""
    distinct_rows = slots.select(*SLOT_COLUMNS, "digest").distinct()
    row_digest = digest("img_index", "digest")
    hex_halves = [
        F.lpad(F.hex(F.bit_xor(row_digest[half])), 16, "0") for half in ("high", "low")
    ]
    return distinct_rows.groupBy("img_shard").agg(
        F.count("*").alias("n_vectors"),
        F.lower(F.concat(*hex_halves)).alias("fingerprint"),
    )


def compare_fingerprints(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join two :func:`compute_shard_fingerprints` results and flag matching shards with ``is_same``."""
    left, right = (
        fingerprints.withColumnsRenamed(
            {"n_vectors": f"n_{side}", "fingerprint": f"{side}_print"}
        )
        for side, fingerprints in (("source", source), ("stored", stored))
    )
    is_same = F.col("source_print").eqNullSafe(F.col("stored_print"))
    return (
        left.join(right, "img_shard", "full")
        .fillna(0, ["n_source", "n_stored"])
        .select("img_shard", "n_source", "n_stored", "source_print", "stored_print")
        .withColumn("is_same", is_same)
    )


def plan_repairs(
    placements: DataFrame, vectors: DataFrame, stored: DataFrame
) -> DataFrame:
    """Diff the store against the expected output of ``placements`` and choose an action per shard.

    ``action`` is ``create``, ``orphan`` (only in the store), ``keep`` or ``rewrite``. NaNs compare
    equal here; otherwise a shard containing one would be rewritten on every run.
    """
    digests = vectors.select(
        *POSITION_COLUMNS, vector_digest("embedding").alias("wanted")
    )
    expected = fill_gaps(
        placements.join(digests, POSITION_COLUMNS).select(*SLOT_COLUMNS, "wanted")
    )
    actual = stored.select(
        *SLOT_COLUMNS,
        vector_digest("embedding").alias("found"),
        is_zero("embedding").alias("is_zero"),
    )
    is_expected = F.col("is_filled").isNotNull()
    is_stored = F.col("found").isNotNull()
    is_mismatch = F.when(F.col("is_filled"), ~F.col("is_zero")).otherwise(
        F.col("wanted") != F.col("found")
    )
    diff_counts = {
        "n_changed": F.count_if(is_mismatch),
        "n_added": F.count_if(~is_stored),
        "n_surplus": F.count_if(~is_expected),
    }
    action = (
        F.when(~F.bool_or(is_stored), "create")
        .when(~F.bool_or(is_expected), "orphan")
        .when(F.greatest(*diff_counts.values()) == 0, "keep")
        .otherwise("rewrite")
    )
    by_shard = expected.join(actual, SLOT_COLUMNS, "full").groupBy("img_shard")
    return by_shard.agg(
        action.alias("action"),
        *(count.alias(name) for name, count in diff_counts.items()),
    )


def _with_shard_presence(rows: DataFrame, stored: DataFrame) -> DataFrame:
    shards = stored.select("img_shard", F.lit(True).alias("has_shard")).distinct()
    return join_summary(rows, shards, ["img_shard"], "left", row_id=POSITION_COLUMNS)
