"""Parse and validate metadata keys, and map them to slots (shard and index)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.keys import (
    INDEX_WIDTH,
    SHARD_WIDTH,
    is_valid_key,
    get_key_columns,
    invalid_key_reason,
    resolve_key,
    split_by_index_width,
    split_by_shard_width,
)
from shardalign.operators.joins import join_summary


def with_slots(
    df: DataFrame,
    index_width: int | None = INDEX_WIDTH,
    *,
    shard_width: int = SHARD_WIDTH,
) -> DataFrame:
    """Add the slot columns parsed from each row's key, or nulls if the key is invalid.

    Keys are split ``index_width`` digits from the end or, if that is None, ``shard_width``
    digits from the start.
    """
    key = resolve_key(df.columns)
    if index_width is None:
        return df.withColumns(
            dict(zip(SLOT_COLUMNS, split_by_shard_width(key, shard_width)))
        )
    return df.withColumns(
        dict(zip(SLOT_COLUMNS, split_by_index_width(key, index_width)))
    )


def get_slot_claims(df: DataFrame, index_width: int = INDEX_WIDTH) -> DataFrame:
    """Filter to rows with a valid key and add the slot that each one claims."""
    return with_slots(
        df.filter(is_valid_key(resolve_key(df.columns), index_width)), index_width
    )


def compare_key_splits(
    metadata: DataFrame, index_width: int = INDEX_WIDTH, shard_width: int = SHARD_WIDTH
) -> DataFrame:
    """Split each position's key by index width and by shard width, and flag whether the slots agree.

    They differ once shard numbers exceed ``shard_width`` digits, at which point a check by shard
    width reads the wrong slot.
    """
    prefix_shard, prefix_index = split_by_shard_width("resolved_key", shard_width)
    splits_agree = (F.col("img_shard") == F.col("prefix_shard")) & (
        F.col("img_index") == F.col("prefix_index")
    )
    return (
        with_slots(metadata, index_width)
        .select(
            *POSITION_COLUMNS,
            resolve_key(metadata.columns).alias("resolved_key"),
            *SLOT_COLUMNS,
        )
        .withColumns({"prefix_shard": prefix_shard, "prefix_index": prefix_index})
        .withColumn("splits_agree", F.coalesce(splits_agree, F.lit(False)))
    )


def summarise_key_sources(metadata: DataFrame) -> DataFrame:
    """Count rows per file and source ``key_column``, which is null for rows without a key.

    ``n_overruled`` counts the rows where a lower-priority key column holds a different key.
    """
    key_columns = get_key_columns(metadata.columns)
    source_column = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in key_columns)
    )
    n_distinct_keys = F.size(F.array_distinct(F.array_compact(F.array(*key_columns))))
    return metadata.groupBy("file_id", source_column.alias("key_column")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(n_distinct_keys > 1).alias("n_overruled"),
    )


def find_invalid_keys(metadata: DataFrame, index_width: int = INDEX_WIDTH) -> DataFrame:
    """Return the rows with an invalid key, adding ``resolved_key`` and ``reason``.

    ``file_bad_keys`` is the number of invalid keys in the row's file, and ``file_rows`` is the
    number of rows lost when that file is rejected.
    """
    resolved = metadata.withColumn("resolved_key", resolve_key(metadata.columns))
    is_invalid = ~is_valid_key("resolved_key", index_width)
    file_stats = resolved.groupBy("file_id").agg(
        F.count("*").alias("file_rows"), F.count_if(is_invalid).alias("file_bad_keys")
    )
    invalid_rows = resolved.filter(is_invalid).withColumn(
        "reason", invalid_key_reason("resolved_key", index_width)
    )
    failed_files = file_stats.filter(F.col("file_bad_keys") > 0)
    return join_summary(
        invalid_rows, failed_files, ["file_id"], "inner", row_id=POSITION_COLUMNS
    )
