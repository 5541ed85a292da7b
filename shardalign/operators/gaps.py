"""Find the gaps that an alignment would leave within and between shards.

All operators take claims. These are deduplicated first, so a window over a shard contains at most
``10 ** index_width`` rows regardless of how often a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.operators.numbering import add_row_numbers

# A gap is considered long if it exceeds this many slots.
LONG_GAP_THRESHOLD = 5


def find_gaps(
    claims: DataFrame, long_gap_threshold: int = LONG_GAP_THRESHOLD
) -> DataFrame:
    """Return the ranges of unclaimed indexes below each shard's highest claimed index."""
    gap_len = F.col("gap_len")
    return (
        _slots_with_gaps(claims)
        .filter(gap_len > 0)
        .select(
            "img_shard",
            (F.col("img_index") - gap_len).alias("gap_start"),
            (F.col("img_index") - 1).alias("gap_end"),
            "gap_len",
            (gap_len > long_gap_threshold).alias("is_long"),
        )
    )


def summarise_shard_fill(
    claims: DataFrame, long_gap_threshold: int = LONG_GAP_THRESHOLD
) -> DataFrame:
    """Return per-shard counts of claimed and zero-filled slots, with gap statistics."""
    gap_len = F.col("gap_len")
    n_slots = F.max("img_index") + 1
    return (
        _slots_with_gaps(claims)
        .groupBy("img_shard")
        .agg(
            F.sum("n_claims").alias("n_rows"),
            F.count("*").alias("n_claimed"),
            n_slots.alias("n_slots"),
            F.sum(gap_len).alias("n_filled"),
            (F.sum(gap_len) / n_slots).alias("fill_share"),
            F.count_if(gap_len > 0).alias("n_gaps"),
            F.count_if(gap_len > long_gap_threshold).alias("n_long_gaps"),
            F.max(gap_len).alias("longest_gap"),
        )
    )


def estimate_gap_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of ``gap_len`` and ``shard_slots`` with a relative rank error of at most ``1 / accuracy``."""
    measures = {
        "gap_len": F.when(F.col("gap_len") > 0, F.col("gap_len")),
        "shard_slots": F.when(F.col("is_highest"), F.col("img_index") + 1),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(percentile).alias("pct"),
            F.count(values).alias("n_values"),
            F.percentile_approx(values, probabilities, accuracy)[i].alias("estimate"),
        )
        for measure, values in measures.items()
        for i, percentile in enumerate(percentiles)
    ]
    return (
        _slots_with_gaps(claims)
        .agg(F.array(*estimates).alias("rows"))
        .select(F.inline("rows"))
    )


def find_missing_shard_ranges(claims: DataFrame) -> DataFrame:
    """Return one row per range of unclaimed shard numbers below the highest claimed shard."""
    shards = add_row_numbers(claims.select("img_shard").distinct(), ["img_shard"])
    expected_next = shards.select(
        (F.col("row_no") + 1).alias("row_no"),
        (F.col("img_shard") + 1).alias("first_shard"),
    )
    range_start = F.coalesce("first_shard", F.lit(0))
    return (
        shards.join(expected_next, "row_no", "left")
        .filter(range_start < F.col("img_shard"))
        .select(
            range_start.alias("first_shard"),
            (F.col("img_shard") - 1).alias("last_shard"),
            (F.col("img_shard") - range_start).alias("n_missing"),
        )
    )


def _slots_with_gaps(claims: DataFrame) -> DataFrame:
    """Return each claimed slot with the length of the gap immediately before it."""
    shard_window = Window.partitionBy("img_shard").orderBy("img_index")
    slots = claims.groupBy(*SLOT_COLUMNS).agg(F.count("*").alias("n_claims"))
    return slots.withColumns(
        {
            "gap_len": F.col("img_index")
            - F.lag("img_index", 1, -1).over(shard_window)
            - 1,
            "is_highest": F.lead("img_index").over(shard_window).isNull(),
        }
    )
