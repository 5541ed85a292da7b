"""Assign consecutive row numbers in parallel."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardalign.functions.keys import format_key, index_width_for
from shardalign.functions.numbers import integer_divide, total
from shardalign.runtime.workspace import checkpoint


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a zero-based row number ordered by the ``order_by`` columns, which must uniquely identify each row.

    Rows are evenly range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to compute the partition offsets.
    """
    partitioned = _range_partition(rows, order_by)
    offsets, n_preceding = {}, 0
    for range_id, n_rows, first_id in sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    ):
        offsets[range_id] = n_preceding - first_id
        n_preceding += n_rows
    return partitioned.select(
        *rows.columns, (F.col("_id") + _lookup_by_range_id(offsets)).alias(output_col)
    )


def add_cumulative_offset(
    rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, ordered as in :func:`add_row_numbers`."""
    partitioned = _range_partition(rows, order_by)
    range_sums = dict(
        sorted(partitioned.groupBy("_range").agg(total(value_col)).collect())
    )
    range_offset = _lookup_by_range_id(
        dict(zip(range_sums, accumulate(range_sums.values(), initial=0)))
    )
    local_offset = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_id")
    ) - F.col(value_col)
    return partitioned.select(
        *rows.columns, (range_offset + local_offset).alias(output_col)
    )


def add_shard_columns(numbered_rows: DataFrame, shard_size: int) -> DataFrame:
    """Replace ``row_no`` with ``img_shard``, ``img_index`` and the ``sample_key`` that encodes both."""
    slot_columns = {
        "img_shard": integer_divide("row_no", shard_size),
        "img_index": F.col("row_no") % shard_size,
    }
    key = format_key("img_shard", "img_index", index_width_for(shard_size))
    return (
        numbered_rows.withColumns(slot_columns)
        .withColumn("sample_key", key)
        .drop("row_no")
    )


def assign_sample_keys(
    rows: DataFrame, order_by: Sequence[str], shard_size: int
) -> DataFrame:
    """Split ``rows``, sorted by ``order_by``, into shards of ``shard_size`` and assign each row a sample key."""
    return add_shard_columns(add_row_numbers(rows, order_by), shard_size)


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``rows``. The checkpoint stops Spark from resampling the boundaries for each action."""
    return checkpoint(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )


def _lookup_by_range_id(values: dict[int, int]) -> Column:
    values_json = json.dumps(
        [values.get(range_id) for range_id in range(max(values, default=0) + 1)]
    )
    return F.get(F.from_json(F.lit(values_json), "array<bigint>"), "_range")
