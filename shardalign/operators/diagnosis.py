"""Diagnose a misaligned store by tracing each stored vector to its expected slot."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.numbers import integer_divide, total
from shardalign.functions.vectors import has_nan, is_zero, vector_digest
from shardalign.operators.graph import connected_components
from shardalign.operators.joins import join_lookup
from shardalign.runtime.workspace import checkpoint

# Larger than any bigint, so shard * _SHARD_STRIDE + index is a unique, order-preserving slot ID.
_SHARD_STRIDE = Decimal(10**19)


def find_expected_slots(
    claims: DataFrame, vectors: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each stored slot with its vector's expected slot, as ``home_shard`` and ``home_index``.

    The expected slot is null unless all source rows containing the vector claim the same slot. It is
    also null for vectors that are all zero or contain NaN.
    """
    is_traceable = ~is_zero("embedding") & ~has_nan("embedding")
    digest = F.when(is_traceable, vector_digest("embedding")).alias("digest")
    source = claims.join(
        vectors.filter(is_traceable).select(*POSITION_COLUMNS, digest), POSITION_COLUMNS
    )
    is_unique = (F.min("img_shard") == F.max("img_shard")) & (
        F.min("img_index") == F.max("img_index")
    )
    expected_slots = source.groupBy("digest").agg(
        F.when(is_unique, F.min("img_shard")).alias("home_shard"),
        F.when(is_unique, F.min("img_index")).alias("home_index"),
    )
    stored_slots = checkpoint(stored.select(*SLOT_COLUMNS, digest))
    return join_lookup(
        stored_slots, expected_slots, ["digest"], "left", row_id=SLOT_COLUMNS
    ).drop("digest")


def diagnose_shifts(expected_slots: DataFrame) -> DataFrame:
    """Count each shard's vectors that are in place, shifted, from another shard or of unknown origin.

    ``common_offset`` is the most frequent offset from a shifted vector's expected index to its actual index.
    """
    offset = F.col("img_index") - F.col("home_index")
    kind = (
        F.when(F.col("home_shard").isNull(), "unknown")
        .when(F.col("home_shard") != F.col("img_shard"), "foreign")
        .when(offset != 0, "shifted")
        .otherwise("in_place")
    )
    groups = expected_slots.groupBy(
        "img_shard",
        kind.alias("kind"),
        F.when(kind == "shifted", offset).alias("offset"),
    ).agg(F.count("*").alias("n"), F.min("img_index").alias("first"))
    counts = [
        total(F.when(F.col("kind") == name, F.col("n"))).alias(f"n_{name}")
        for name in ("in_place", "shifted", "foreign", "unknown")
    ]
    offset_sort_key = F.when(
        F.col("kind") == "shifted", F.struct(-F.col("n"), "offset")
    )
    return groups.groupBy("img_shard").agg(
        *counts,
        F.min(F.when(F.col("kind").isin("shifted", "foreign"), F.col("first"))).alias(
            "first_misplaced"
        ),
        F.min_by("offset", offset_sort_key).alias("common_offset"),
    )


def find_displacement_chains(expected_slots: DataFrame) -> DataFrame:
    """Return the connected components formed by linking misplaced vectors' actual and expected slots.

    Each is keyed by its lowest slot. If ``is_cycle``, it contains all its own vectors and moving them repairs it.
    """
    actual_id = _slot_node_id("img_shard", "img_index")
    expected_id = _slot_node_id("home_shard", "home_index")
    edges = checkpoint(
        expected_slots.filter(actual_id != expected_id).select(
            actual_id.alias("node"), expected_id.alias("neighbour")
        )
    )
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "node")
    )
    slots = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("is_misfilled"),
        F.bool_or(F.col("end") == 1).alias("is_home"),
    )
    stride = F.lit(_SHARD_STRIDE)
    chains = (
        slots.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.count("*").alias("n_slots"),
            F.count_if("is_misfilled").alias("n_links"),
            F.count_distinct(integer_divide("node", stride)).alias("n_shards"),
            F.bool_and(F.col("is_misfilled") & F.col("is_home")).alias("is_cycle"),
        )
    )
    return chains.select(
        integer_divide("component", stride).alias("img_shard"),
        (F.col("component") % stride).cast("bigint").alias("img_index"),
        *chains.columns[1:],
    )


def _slot_node_id(shard_col: str, index_col: str) -> Column:
    return F.col(shard_col) * F.lit(_SHARD_STRIDE) + F.col(index_col)
