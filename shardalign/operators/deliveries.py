"""Validate and deduplicate the feed of late and recomputed vectors. Delivery is at-least-once and unordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.functions.vectors import vectors_equal
from shardalign.operators.addresses import with_slots

FEED_SCHEMA = (
    "delivery_id bigint, image_path string, embedding array<float>,"
    " computed_at timestamp_ntz, arrived_at timestamp_ntz"
)

# A slot's latest delivery is the one that sorts highest by these columns.
VERSION_COLUMNS = ["computed_at", "delivery_id"]


def validate_deliveries(feed: DataFrame, index_width: int = INDEX_WIDTH) -> DataFrame:
    """Add each delivery's slot and, if it is invalid, the ``reason``: bad_key or no_vector."""
    reason = F.when(F.col("img_shard").isNull(), "bad_key").when(
        F.col("embedding").isNull(), "no_vector"
    )
    return with_slots(feed, index_width).withColumn("reason", reason)


def get_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries that have both a slot and a vector."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def get_invalid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries to quarantine, deduplicated by ``delivery_id``."""
    return validated.filter(F.col("reason").isNotNull()).dropDuplicates(["delivery_id"])


def get_latest_per_slot(validated: DataFrame) -> DataFrame:
    """Return the version columns and ``embedding`` of the latest valid delivery for each slot."""
    latest = F.max_by(
        F.struct(*VERSION_COLUMNS, "embedding"), F.struct(*VERSION_COLUMNS)
    )
    return (
        get_valid_deliveries(validated)
        .groupBy(*SLOT_COLUMNS)
        .agg(latest.alias("winner"))
        .select(*SLOT_COLUMNS, "winner.*")
    )


def compare_with_store(
    latest_deliveries: DataFrame, stored_vectors: DataFrame
) -> DataFrame:
    """Check whether the latest delivery for each stored slot exactly matches the stored vector.

    ``is_equal`` treats NaN as unequal to everything, as verification does. ``is_unchanged`` treats
    NaNs as equal, so it indicates whether an upsert would be a no-op.
    """
    joined = latest_deliveries.join(
        stored_vectors.select(*SLOT_COLUMNS, F.col("embedding").alias("stored")),
        SLOT_COLUMNS,
    )
    return joined.select(
        *SLOT_COLUMNS,
        "delivery_id",
        vectors_equal("embedding", "stored").alias("is_equal"),
        vectors_equal("embedding", "stored", equal_nan=True).alias("is_unchanged"),
    )
