"""Route vectors from their embedding files to the tasks that write their shards.

Each writer reads its shard's primary file (``home_id``) directly. Only vectors from other files are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.operators.placement import (
    MAX_PRIMARY_FILE_BYTES,
    assign_primary_files,
    repartition_by_block,
)
from shardalign.runtime.workspace import checkpoint_and_measure
from shardalign.sources.npy import read_rows
from shardalign.sources.pairs import PairReport


@dataclass(frozen=True)
class RoutingPlan:
    """The source row selected for each slot. One row per shard also carries the ``shard`` metadata.

    ``n_conflicts`` counts shards whose candidates differ in row shape, ``n_contested`` counts slots with
    multiple candidates, and ``n_bytes`` is the total size of the embedding files.
    """

    slots: DataFrame
    n_bytes: int
    n_conflicts: int
    n_contested: int
    n_away: int

    def placements(self) -> DataFrame:
        """Return the slot, source position and ``n_claims`` of every vector to be written."""
        return self.slots.filter("NOT has_conflict").select(
            *SLOT_COLUMNS, *POSITION_COLUMNS, "n_claims"
        )

    def conflicts(self) -> DataFrame:
        """Return each ``img_shard`` that cannot be written, with two of its conflicting row shapes."""
        shards = self.slots.filter("has_conflict AND shard IS NOT NULL")
        return shards.select("img_shard", "shard.row_shape", "shard.other_shape")

    def layout(self) -> DataFrame:
        """Return the length, row shape, primary file and source dtypes of each output shard."""
        primary_path = F.when(
            F.col("home_id").isNotNull(), F.col("embedding_path")
        ).alias("home_path")
        shards = self.slots.filter("NOT has_conflict AND shard IS NOT NULL")
        return shards.select("img_shard", "shard.*", "home_id", primary_path).drop(
            "other_shape"
        )

    def vectors(self) -> DataFrame:
        """Return each slot with its ``row_pos`` if it comes from the primary file, or else its packed ``embedding``."""
        slots = self.slots.filter("NOT has_conflict").select(
            *SLOT_COLUMNS, *POSITION_COLUMNS, "home_id", "embedding_path"
        )
        primary_slots = slots.filter("file_id <=> home_id").withColumn(
            "embedding", F.lit(None).cast("binary")
        )
        if not self.n_away:
            return primary_slots
        secondary_slots = repartition_by_block(
            slots.filter("NOT file_id <=> home_id"), *POSITION_COLUMNS, self.n_bytes
        )
        secondary_vectors = read_rows(
            secondary_slots, "embedding_path", "row_pos", element_type=None
        )
        return primary_slots.unionByName(
            secondary_vectors.drop(*POSITION_COLUMNS), allowMissingColumns=True
        )


def plan_routes(
    candidates: DataFrame,
    report: PairReport,
    max_primary_bytes: int = MAX_PRIMARY_FILE_BYTES,
) -> RoutingPlan:
    """Resolve each slot's source row and each shard's row shape and primary file.

    Only ``candidates`` from valid pairs are considered. This takes two shuffles of narrow rows.
    """
    is_small = (F.col("embedding_bytes") <= max_primary_bytes).alias("is_small")
    selected_df = (
        report.describe(
            candidates.select(*POSITION_COLUMNS, *SLOT_COLUMNS),
            "dtype",
            "row_shape",
            is_small,
        )
        .groupBy(*SLOT_COLUMNS)
        .agg(
            F.min(F.struct(*POSITION_COLUMNS, "dtype", "is_small")).alias("winner"),
            F.count("*").alias("n_claims"),
            F.min("row_shape").alias("row_shape"),
            F.max("row_shape").alias("other_shape"),
        )
        .select(*SLOT_COLUMNS, "winner.*", "n_claims", "row_shape", "other_shape")
    )
    is_secondary = ~F.col("file_id").eqNullSafe(F.col("home_id"))
    shard_window = Window.partitionBy("img_shard")
    shard_metadata = F.struct(
        "n_slots",
        F.count("*").over(shard_window).alias("n_claimed"),
        F.array_join(F.collect_set("dtype").over(shard_window), " ").alias("dtype"),
        F.min("row_shape").over(shard_window).alias("row_shape"),
        F.max("other_shape").over(shard_window).alias("other_shape"),
    )
    is_first = F.row_number().over(shard_window.orderBy(is_secondary, "img_index")) == 1
    routed_df = assign_primary_files(selected_df, F.col("is_small")).withColumns(
        {"shard": shard_metadata, "is_first": is_first}
    )
    slots = report.describe(routed_df, "embedding_path").select(
        *SLOT_COLUMNS,
        *POSITION_COLUMNS,
        "n_claims",
        "home_id",
        (F.col("shard.row_shape") != F.col("shard.other_shape")).alias("has_conflict"),
        F.when(F.col("is_first"), F.col("shard")).alias("shard"),
        F.when(F.col("is_first") | is_secondary, F.col("embedding_path")).alias(
            "embedding_path"
        ),
    )
    slots, counts = checkpoint_and_measure(
        slots,
        n_conflicts=F.count_if(F.col("has_conflict") & F.col("shard").isNotNull()),
        n_contested=F.count_if(F.col("n_claims") > 1),
        n_away=F.count_if(is_secondary),
    )
    return RoutingPlan(slots, report.n_bytes, **counts)
