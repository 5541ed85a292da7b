"""Profile a delivery's keys before a run: sample them, infer the index width and estimate the output size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shardalign.functions.keys import parse_key_number, resolve_key
from shardalign.functions.numbers import integer_divide, total
from shardalign.functions.paths import base_name

# A sketch has 2**SKETCH_BITS registers: at most 8 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def sample_keys(metadata: DataFrame, *, per_file: int = 2, seed: int = 0) -> DataFrame:
    """Sample ``per_file`` random rows from each ``path``, numbered by ``draw``.

    Sampling hashes the seed, file name and position, so it is independent of partitioning and of
    the folder's location. Each task emits only its local top ``per_file`` rows for each file.
    """
    sample_window = Window.partitionBy("path").orderBy(
        F.xxhash64(F.lit(seed), base_name("path"), "row_pos"), "row_pos"
    )
    ranked = metadata.withColumn("draw", F.row_number().over(sample_window))
    return ranked.filter(F.col("draw") <= per_file)


def profile_key_widths(
    metadata: DataFrame, widths: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Profile each index width and recommend the one with the most keys whose shard matches their ``file_id``.

    Inference usually writes shard N to file N. On a tie no width is ``recommended``.
    """
    keys = metadata.select("file_id", *_key_metric_columns(metadata))
    slots = _split_keys_by_width(keys, widths).filter(
        F.col("length") > F.col("index_width")
    )
    shard_stats = slots.groupBy("index_width", "img_shard").agg(
        F.count("*").alias("n_keys"),
        F.max("img_index").alias("max_index"),
        F.count_if(F.col("img_shard") == F.col("file_id")).alias("n_matching"),
    )
    profile = _group_by_width(shard_stats, widths).agg(
        total("n_keys").alias("n_keys"),
        F.count("img_shard").alias("n_shards"),
        F.max("max_index").alias("max_index"),
        total("n_matching").alias("n_matching"),
    )
    collected_profiles = profile.agg(
        F.collect_list(F.struct(*profile.columns)).alias("widths")
    )
    equal_or_better_widths = F.filter(
        "widths", lambda other: other["n_matching"] >= F.col("n_matching")
    )
    return collected_profiles.select(F.inline("widths"), "widths").select(
        *profile.columns, (F.size(equal_or_better_widths) == 1).alias("recommended")
    )


def plan_output_by_width(
    metadata: DataFrame, row_bytes: int, widths: Sequence[int] = range(2, 7)
) -> DataFrame:
    """Compute the output file, slot and byte counts for each index width, given ``row_bytes`` per row.

    An index that is too wide absorbs shard digits and creates gaps, which shows up as a spike in ``n_filled``.
    """
    key_counts = (
        metadata.select(*_key_metric_columns(metadata))
        .groupBy("number")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*(F.count_if(F.col("length") > width) for width in widths)).alias(
                "n_valid"
            ),
        )
    )
    n_valid = F.get("n_valid", "width_no")
    shard_stats = (
        _split_keys_by_width(key_counts, widths)
        .groupBy(
            "index_width", F.when(n_valid > 0, F.col("img_shard")).alias("img_shard")
        )
        .agg(
            F.sum(F.col("n_rows") - n_valid).alias("n_rejected"),
            F.count_if(n_valid > 0).alias("n_claimed"),
            F.max(F.when(n_valid > 0, F.col("img_index") + 1)).alias("n_slots"),
        )
    )
    return _group_by_width(shard_stats, widths).agg(
        total("n_rejected").alias("n_rejected"),
        F.count("img_shard").alias("n_shards"),
        total("n_claimed").alias("n_claimed"),
        total("n_slots").alias("n_slots"),
        F.coalesce(F.max("n_slots"), F.lit(0)).alias("max_slots"),
        (total("n_slots") - total("n_claimed")).alias("n_filled"),
        (total("n_slots") * row_bytes).alias("data_bytes"),
    )


def sketch_keys(claims: DataFrame) -> DataFrame:
    """Return each file's ``n_keys`` and mergeable HyperLogLog sketches of its ``slots`` and ``shards``."""
    return claims.groupBy("file_id").agg(
        F.count("*").alias("n_keys"),
        F.hll_sketch_agg(F.xxhash64("img_shard", "img_index"), SKETCH_BITS).alias(
            "slots"
        ),
        F.hll_sketch_agg("img_shard", SKETCH_BITS).alias("shards"),
    )


def estimate_key_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct slots and shards from :func:`sketch_keys` output, per file and overall (``scope`` is ``all``)."""
    file_sketches = sketches.select(
        F.col("file_id").cast("string").alias("scope"), "n_keys", "slots", "shards"
    )
    merged_sketches = sketches.agg(
        F.lit("all"),
        total("n_keys"),
        F.hll_union_agg("slots"),
        F.hll_union_agg("shards"),
    )
    estimates = [
        F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(f"approx_{name}")
        for name in ("slots", "shards")
    ]
    return file_sketches.union(merged_sketches).select("scope", "n_keys", *estimates)


def _key_metric_columns(metadata: DataFrame) -> list[Column]:
    """Return a key's ``number`` and ``length`` columns, both null unless the key is valid for some width."""
    key = resolve_key(metadata.columns)
    key_number = parse_key_number(key, 1)
    return [
        key_number.alias("number"),
        F.when(key_number.isNotNull(), F.length(key)).alias("length"),
    ]


def _split_keys_by_width(keys: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each key into one row per width, splitting its ``number`` into shard and index."""
    exploded = keys.select(
        "*", F.posexplode(F.lit(list(widths))).alias("width_no", "index_width")
    )
    shard_capacity = F.get(F.lit([10**width for width in widths]), "width_no")
    return exploded.withColumns(
        {
            "img_shard": integer_divide("number", shard_capacity),
            "img_index": F.col("number") % shard_capacity,
        }
    )


def _group_by_width(shard_stats: DataFrame, widths: Sequence[int]) -> GroupedData:
    """Group by index width, including widths that have no valid keys."""
    placeholder_rows = shard_stats.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(widths))).alias("index_width")
    )
    return shard_stats.unionByName(placeholder_rows, allowMissingColumns=True).groupBy(
        "index_width"
    )
