"""Filter documents using the narrow DataFrames of ids that operators produce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.llm.columns import unpack_rows, pack_row
from shardalign.operators.joins import join_summary


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``ids``, using a null-safe anti join."""
    return _join_on_ids(documents, ids, "left_anti")


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is in ``ids``, using a null-safe semi join."""
    return _join_on_ids(documents, ids, "left_semi")


def _join_on_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_key = F.array(F.col("doc_id").cast("bigint")).alias("key")
    joined_df = join_summary(
        documents.select(pack_row(), join_key),
        ids.select(join_key).distinct(),
        ["key"],
        how,
        row_id=["key"],
    )
    return unpack_rows(joined_df.select("row"))
