"""Streaming jobs for the feed of late-arriving and recomputed vectors.

Duplicate deliveries can arrive arbitrarily late, so the aggregation jobs keep every ``delivery_id`` in Spark's
state store. Use the RocksDB state store for a large feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.columns import SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.operators.deliveries import (
    FEED_SCHEMA,
    get_latest_per_slot,
    validate_deliveries,
    get_invalid_deliveries,
    get_valid_deliveries,
)
from shardalign.runtime.tasks import Columns, as_columns, map_partitions
from shardalign.store import ShardStore
from shardalign.streaming.base import StreamJob
from shardalign.streaming.ledger import SlotVersionStore


class HourlyIngestionMetrics(StreamJob):
    """Counts distinct, duplicate, invalid and late deliveries per hour of ``computed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        *,
        index_width: int = INDEX_WIDTH,
        late_after: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, state_folder)
        self._index_width = index_width
        self._late_after = late_after
        self._hours = self.change_log(
            "hours",
            "hour_start timestamp_ntz, n_deliveries bigint, n_repeats bigint, n_bad_key bigint,"
            " n_no_vector bigint, n_late bigint",
            key=["hour_start"],
        )

    def hours(self) -> DataFrame:
        """Return the current hourly counts. Late rows update their own event-time window."""
        return self._hours.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = F.col("arrived_at") - F.col("computed_at") > F.lit(self._late_after)
        validated_df = validate_deliveries(stream, self._index_width).select(
            "delivery_id", "computed_at", "reason", is_late.alias("is_late")
        )
        deduplicated_df = _deduplicate_deliveries(validated_df)
        received_df = validated_df.select(
            "computed_at", F.lit(True).alias("is_receipt")
        )
        hourly_counts = (
            deduplicated_df.unionByName(received_df, allowMissingColumns=True)
            .groupBy(F.window("computed_at", "1 hour"))
            .agg(
                F.count("delivery_id").alias("n_deliveries"),
                (F.count("is_receipt") - F.count("delivery_id")).alias("n_repeats"),
                F.count_if(F.col("reason") == "bad_key").alias("n_bad_key"),
                F.count_if(F.col("reason") == "no_vector").alias("n_no_vector"),
                F.count_if("is_late").alias("n_late"),
            )
        )
        return hourly_counts.withColumn("hour_start", F.col("window.start"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.append(batch, batch_id)


class ShardProgressTracker(StreamJob):
    """Tracks how much of each shard is covered by valid deliveries.

    The state for each shard is its set of indexes, bounded by ``10 ** index_width`` entries.
    """

    def __init__(
        self, spark: SparkSession, state_folder: str, *, index_width: int = INDEX_WIDTH
    ) -> None:
        super().__init__(spark, state_folder)
        self._index_width = index_width
        self._shards = self.change_log(
            "shards",
            "img_shard bigint, n_deliveries bigint, n_claimed bigint, max_index bigint,"
            " n_missing bigint, first_missing bigint, last_arrived_at timestamp_ntz",
            key=["img_shard"],
        )

    def shards(self) -> DataFrame:
        """Return the per-shard progress as of the last batch."""
        return self._shards.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = get_valid_deliveries(
            validate_deliveries(stream, self._index_width)
        ).select("delivery_id", *SLOT_COLUMNS, "arrived_at")
        shard_stats = (
            _deduplicate_deliveries(valid_df)
            .groupBy("img_shard")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.collect_set("img_index").alias("indexes"),
                F.max("img_index").alias("max_index"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )
        n_filled = F.size("indexes").cast("bigint")
        n_slots = F.col("max_index") + 1
        missing_indexes = F.array_except(F.sequence(F.lit(0), n_slots), "indexes")
        return shard_stats.withColumns(
            {
                "n_claimed": n_filled,
                "n_missing": n_slots - n_filled,
                "first_missing": F.array_min(missing_indexes),
            }
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._shards.append(batch, batch_id)


class FeedAligner(StreamJob):
    """Upserts the latest valid delivery for each slot into ``store`` and quarantines invalid deliveries.

    A batch rewrites a shard only if it contains the latest delivery for one of that shard's slots.
    """

    def __init__(
        self,
        store: ShardStore,
        state_folder: str,
        *,
        index_width: int = INDEX_WIDTH,
        dtype: str = "float32",
    ) -> None:
        super().__init__(store.spark, state_folder)
        self._patch = partial(store.patch, dtype=dtype)
        self._index_width = index_width
        self._ledger = SlotVersionStore(
            self.spark,
            self.path("ledger"),
            "computed_at timestamp_ntz, delivery_id bigint",
            F.greatest,
        )
        self._quarantine = self.change_log(
            "quarantine", f"{FEED_SCHEMA}, reason string", key=["delivery_id"]
        )

    def winners(self) -> DataFrame:
        """Return the slot, ``computed_at`` and ``delivery_id`` of every stored vector."""
        return self._ledger.winners()

    def quarantine(self) -> DataFrame:
        """Return the invalid deliveries with their rejection ``reason``."""
        return self._quarantine.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_deliveries(stream, self._index_width)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._quarantine.append(get_invalid_deliveries(batch), batch_id)
        self._ledger.settle(get_latest_per_slot(batch), self._patch)


def _deduplicate_deliveries(stream: DataFrame) -> DataFrame:
    """Keep the first row for each ``delivery_id``.

    Streaming deduplication has no map-side partial aggregation, so a heavily duplicated delivery would
    overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            _, first_indexes = np.unique(batch["delivery_id"], return_index=True)
            yield as_columns(batch.take(first_indexes))

    return map_partitions(stream, deduplicate_batches, stream.schema).dropDuplicates(
        ["delivery_id"]
    )
