"""Assign source rows to output slots.

A *claim* pairs a source position with the slot encoded in its key. A *placement* is the claim selected for
a slot. Both consist of a few integers, so all assignments are made before any vector is read. Windows
in this module operate on one row per slot, and a shard has at most ``10 ** index_width`` slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.errors import DeliveryError
from shardalign.functions.numbers import integer_divide
from shardalign.functions.vectors import zero_vector
from shardalign.operators.joins import join_summary
from shardalign.runtime.tasks import task_count

# Number of consecutive rows from one file that are kept together as a block.
BLOCK_ROWS = 16_384

# Maximum size of an input file that a shard writer holds in memory.
MAX_PRIMARY_FILE_BYTES = 512 << 20


def resolve_claims(claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate claims by slot, returning the lowest position with its ``keep`` columns and ``n_claims``."""
    slots = claims.groupBy(*SLOT_COLUMNS).agg(
        F.min(F.struct(*POSITION_COLUMNS, *keep)).alias("winner"),
        F.count("*").alias("n_claims"),
    )
    return slots.select(*SLOT_COLUMNS, "winner.*", "n_claims")


def find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return all claims on slots that are claimed more than once."""
    duplicate_slots = (
        claims.groupBy(*SLOT_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
        .select(*SLOT_COLUMNS)
    )
    return join_summary(
        claims.select(*POSITION_COLUMNS, *SLOT_COLUMNS),
        duplicate_slots,
        SLOT_COLUMNS,
        "left_semi",
        row_id=POSITION_COLUMNS,
    )


def find_rejected_claims(claims: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the claims dropped as duplicates, each with the selected claim's position in ``winner``."""
    winners = placements.filter(F.col("n_claims") > 1).select(
        *SLOT_COLUMNS, F.struct(*POSITION_COLUMNS).alias("winner")
    )
    conflicts = join_summary(
        claims.select(*POSITION_COLUMNS, *SLOT_COLUMNS),
        winners,
        SLOT_COLUMNS,
        "inner",
        row_id=POSITION_COLUMNS,
    )
    return conflicts.filter(F.struct(*POSITION_COLUMNS) != F.col("winner"))


def join_vectors_to_slots(placements: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join placements to vectors on source position, returning each slot with its ``embedding``."""
    return (
        placements.select(*POSITION_COLUMNS, *SLOT_COLUMNS)
        .join(vectors, POSITION_COLUMNS)
        .select(*SLOT_COLUMNS, "embedding")
    )


def assign_primary_files(placements: DataFrame, is_eligible: Column) -> DataFrame:
    """Add the shard's length ``n_slots`` and primary file ID ``home_id`` (null if none) to each placement.

    A shard's *primary file* fills at least half of its slots and satisfies ``is_eligible``. Writing the shard
    in the task that holds this file avoids shuffling its vectors, and at most doubles the rows in that task.
    """
    shard_window = Window.partitionBy("img_shard")
    with_counts = placements.repartition("img_shard").withColumns(
        {
            "n_slots": F.max("img_index").over(shard_window) + 1,
            "share": F.count("*").over(Window.partitionBy("img_shard", "file_id")),
        }
    )
    is_primary = is_eligible & (2 * F.col("share") >= F.col("n_slots"))
    return with_counts.withColumn(
        "home_id", F.max(F.when(is_primary, F.col("file_id"))).over(shard_window)
    ).drop("share")


def validate_index_bounds(
    slots: DataFrame, index_width: int, n_rows: int | None
) -> None:
    """Raise if ``n_rows`` is given and an index in ``slots`` is out of bounds for a shard of that size."""
    if n_rows is None or 10**index_width <= n_rows:
        return
    invalid_slot = (
        slots.filter(F.col("img_index") >= n_rows).orderBy(*SLOT_COLUMNS).first()
    )
    if invalid_slot is not None:
        raise DeliveryError(
            f"index {invalid_slot.img_index} of shard {invalid_slot.img_shard} does not fit {n_rows} rows"
        )


def compute_shard_layout(slots: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each shard's length ``n_slots`` (highest index + 1) and claimed slot count ``n_claimed``."""
    return slots.groupBy("img_shard").agg(
        (F.max("img_index") + 1).alias("n_slots"),
        F.count("*").alias("n_claimed"),
        *aggregates,
    )


def fill_gaps(rows: DataFrame, shard_size: int | None = None) -> DataFrame:
    """Extend ``rows``, which has one row per slot, to cover every slot from 0 to each shard's highest index.

    Added rows have ``is_filled`` set, a zero ``embedding`` if that column exists, and nulls in the
    other columns. If ``shard_size`` is given, shards are also padded to that length with rows that have
    ``is_padding`` set as well.
    """
    return explode_gap_ranges(
        add_gap_ranges(rows, shard_size), padded=shard_size is not None
    )


def add_gap_ranges(rows: DataFrame, shard_size: int | None = None) -> DataFrame:
    """Add the slot range that each row expands to. This is the step of :func:`fill_gaps` that shuffles."""
    shard_window = Window.partitionBy("img_shard").orderBy("img_index")
    first_index = F.lag("img_index", 1, -1).over(shard_window) + 1
    last_index = F.col("img_index")
    if shard_size is not None:
        is_highest = F.lead("img_index").over(shard_window).isNull()
        last_index = F.when(
            is_highest, F.greatest(last_index, F.lit(shard_size - 1))
        ).otherwise(last_index)
    return rows.withColumns({"_first": first_index, "_last": last_index})


def explode_gap_ranges(rows: DataFrame, *, padded: bool = False) -> DataFrame:
    """Explode each range into one row per slot. Vectors joined after :func:`add_gap_ranges` need no further shuffle."""
    slots = rows.withColumn("_slot", F.explode(F.sequence("_first", "_last", F.lit(1))))
    is_filled = F.col("_slot") != F.col("img_index")

    def fill_column(name: str) -> Column:
        fill_value = zero_vector(F.size(name)) if name == "embedding" else None
        return F.when(is_filled, fill_value).otherwise(F.col(name)).alias(name)

    flags = [is_filled.alias("is_filled")]
    if padded:
        flags.append((F.col("_slot") > F.col("img_index")).alias("is_padding"))
    values = [
        fill_column(name)
        for name in rows.columns
        if name not in (*SLOT_COLUMNS, "_first", "_last")
    ]
    return slots.select("img_shard", F.col("_slot").alias("img_index"), *flags, *values)


def generate_all_slots(layout: DataFrame) -> DataFrame:
    """Generate one row per ``img_index`` below each shard's ``n_slots``; large shards span several tasks."""
    last_index = F.col("n_slots") - 1
    blocks = layout.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(BLOCK_ROWS)))
    )
    indexes = F.sequence(
        "_first", F.least(F.col("_first") + BLOCK_ROWS - 1, last_index)
    )
    repartitioned = blocks.repartition(task_count(layout.sparkSession))
    return repartitioned.withColumn("img_index", F.explode(indexes)).drop("_first")


def position_block_id(position: Column | str) -> Column:
    """Return the ID of the block that contains ``position``."""
    return integer_divide(position, BLOCK_ROWS)


def repartition_by_block(
    rows: DataFrame, file: str, position: str, n_bytes: int
) -> DataFrame:
    """Repartition ``rows`` by file and block of consecutive positions, with a task count sized for ``n_bytes`` of files."""
    return rows.repartition(
        task_count(rows.sparkSession, n_bytes), file, position_block_id(position)
    )
