"""Many-to-one joins that stay balanced when the join key is skewed.

``row_id`` lists the columns that uniquely identify a row on the many side. Salts are hashed from it,
so a retried task sends every row to the same partition as its first attempt.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from shardalign.runtime.tasks import get_conf_bytes
from shardalign.runtime.workspace import checkpoint, checkpoint_and_count

# Row limit for broadcasting a summary, assuming each row holds a path or a few numbers.
MAX_BROADCAST_ROWS = 500_000

# Target rows per salt bucket. Each key gets at most MAX_SALTS buckets.
ROWS_PER_SALT = 20_000
MAX_SALTS = 8192

# Maximum number of salted keys; any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096

# Hot keys are detected by sampling one row in 2**PROBE_BITS.
PROBE_BITS = 6

# Bloom filter size in bits per key, capped at 64 MB in total.
BLOOM_BITS_PER_KEY = 32
MAX_BLOOM_BITS = 1 << 29


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    row_id: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow, usually small table, such as one with a row per file or shard.

    Spark estimates an aggregate to be as large as its input, so the summary is materialised and counted unless
    ``n_rows`` gives an upper bound. A small summary is broadcast to avoid shuffling ``rows``; a large one
    falls back to :func:`join_lookup`.
    """
    if n_rows is None and not _is_broadcastable(summary):
        summary, n_rows = checkpoint_and_count(summary)
    if n_rows is not None and n_rows > MAX_BROADCAST_ROWS:
        return join_lookup(rows, summary, on, how, row_id=row_id)
    return rows.join(F.broadcast(summary), list(on), how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    row_id: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size, salting hot keys to spread them across tasks.

    ``how`` is inner, left, left_semi or left_anti. Only lookup rows for hot keys are replicated,
    once per salt. Rows with a null join key never match, so they are salted without replication.
    """
    on = list(on)
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    hot_keys = _find_hot_keys(rows, on, row_id)
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_n_salts", F.lit(1)) - 1))
    salted_lookup = lookup.join(hot_keys, on, "left").select(
        *lookup.columns, salts.alias("_salt")
    )
    return (
        _add_salt(rows, hot_keys, on, row_id)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    block: Sequence[Column | str],
    n_tasks: int,
) -> DataFrame:
    """Run an inner or left join with one shuffle per side, keeping each ``block`` in one partition, sorted by ``on``.

    ``block`` must be determined by ``on`` and have a bounded row count, so it needs no salting. Both sides are
    partitioned by task ID, since Spark reshuffles data that is hash-partitioned on only a subset of the join keys.
    """
    task_id = F.pmod(F.xxhash64(*block), n_tasks).cast("int")
    left, right = (
        side.withColumn("_task", task_id).repartitionById(n_tasks, "_task")
        for side in (left, right)
    )
    return (
        left.join(right.hint("merge"), ["_task", *on], how)
        .sortWithinPartitions("_task", *on)
        .drop("_task")
    )


def collect_rows_by_key(
    rows: DataFrame, on: Sequence[str], *, row_id: Sequence[str]
) -> DataFrame:
    """Group by key and collect the other columns into the array ``rows``. Hot keys span several output rows."""
    value_struct = F.struct(*(name for name in rows.columns if name not in on))
    salted = _add_salt(rows, _find_hot_keys(rows, list(on), row_id), list(on), row_id)
    return (
        salted.groupBy(*on, "_salt")
        .agg(F.collect_list(value_struct).alias("rows"))
        .drop("_salt")
    )


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Return the ``rows`` that match ``keys``, plus a few false positives, without shuffling ``rows``.

    Use before a join that would shuffle wide rows only to drop most of them. ``n_keys`` is an upper bound on
    the key count. The keys are broadcast as a hash bitmap whose size is capped regardless of that count.
    """
    bit = 1 + F.pmod(
        F.xxhash64(*on), min(MAX_BLOOM_BITS, BLOOM_BITS_PER_KEY * n_keys + 1)
    )
    bucket = F.bitmap_bucket_number(bit)
    bit_position = F.bitmap_bit_position(bit)
    keys = keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    bitmaps = keys.groupBy(bucket.alias("_page")).agg(
        F.bitmap_construct_agg(bit_position).alias("_bits")
    )
    byte = F.conv(
        F.hex(
            F.substr("_bits", F.shiftright(bit_position, 3).cast("int") + 1, F.lit(1))
        ),
        16,
        10,
    ).cast("int")
    joined = rows.withColumn("_page", bucket).join(
        F.broadcast(checkpoint(bitmaps)), "_page"
    )
    return joined.filter(F.bit_get(byte, (bit_position % 8).cast("int")) == 1).select(
        *rows.columns
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the session's broadcast threshold.

    Vector and binary columns can compress 1000x on disk, so file size is not a reliable estimate for them.
    """
    if not all(
        isinstance(f.dataType, AtomicType) and f.dataType != BinaryType()
        for f in df.schema
    ):
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, on: list[str], row_id: Sequence[str]
) -> DataFrame:
    has_null_key = reduce(operator.or_, (F.col(name).isNull() for name in on))
    salt = F.pmod(
        F.hash(*row_id),
        F.when(has_null_key, MAX_SALTS).otherwise(F.coalesce("_n_salts", F.lit(1))),
    )
    return rows.join(hot_keys, on, "left").select(*rows.columns, salt.alias("_salt"))


def _find_hot_keys(rows: DataFrame, on: list[str], row_id: Sequence[str]) -> DataFrame:
    """Find and checkpoint the keys that need multiple salts. Sampling error affects only partitioning, not correctness."""
    sampled = rows.filter(
        F.shiftrightunsigned(F.xxhash64(*row_id), 64 - PROBE_BITS) == 0
    )
    n_salts = F.ceil(F.count("*") * 2**PROBE_BITS / ROWS_PER_SALT)
    hot_keys = (
        sampled.groupBy(*on)
        .agg(n_salts.alias("_needed"))
        .filter(F.col("_needed") > 1)
        .orderBy(F.desc("_needed"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, F.least("_needed", F.lit(MAX_SALTS)).cast("int").alias("_n_salts"))
    )
    return F.broadcast(checkpoint(hot_keys))
