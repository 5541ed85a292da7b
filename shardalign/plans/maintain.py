"""Update an aligned store in place, rewriting only the affected shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.functions.keys import INDEX_WIDTH
from shardalign.operators.deliveries import (
    get_latest_per_slot,
    validate_deliveries,
    get_invalid_deliveries,
)
from shardalign.operators.verification import plan_repairs
from shardalign.plans.align import AlignmentPlan
from shardalign.runtime.workspace import Workspace, checkpoint
from shardalign.store import ShardStore


@dataclass(frozen=True)
class UpsertResult:
    """The latest record per slot (``winners``), the ``manifest`` of rewritten shards and the quarantined records."""

    winners: DataFrame
    manifest: DataFrame
    quarantine: DataFrame


def repair_store(
    plan: AlignmentPlan, store: ShardStore, *, reports: str | None = None
) -> DataFrame:
    """Write the shards that are missing from ``store`` or differ from ``plan``, as 32-bit floats.

    Unreadable files are treated as missing. Shards without a source are reported as ``orphan`` and
    left unchanged. Returns the saved table of repair actions, one per shard.
    """
    stored = store.scan(store.headers().filter(F.col("status") == "ok"))
    workspace = Workspace(store.spark, "repair", reports)
    repairs = workspace.save(
        "repairs", plan_repairs(plan.placements, plan.vectors, stored)
    )
    plan.write(
        store,
        shards=repairs.filter(F.col("action").isin("create", "rewrite")),
        overwrite=True,
    )
    return repairs


def upsert_deliveries(
    feed: DataFrame,
    store: ShardStore,
    *,
    index_width: int = INDEX_WIDTH,
    dtype: str = "float32",
    reports: str | None = None,
) -> UpsertResult:
    """Upsert the latest valid delivery for each slot into ``store``. The operation is idempotent."""
    deliveries = validate_deliveries(feed, index_width)
    quarantine = Workspace(store.spark, "upsert", reports).save(
        "quarantine", get_invalid_deliveries(deliveries)
    )
    latest_records = checkpoint(get_latest_per_slot(deliveries))
    return UpsertResult(
        latest_records.drop("embedding"),
        store.patch(latest_records, dtype=dtype),
        quarantine,
    )
