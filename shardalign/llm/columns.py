"""Column expressions shared by the operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text_col: str = "text") -> Column:
    """Return the column ``text_col`` with nulls replaced by the empty string."""
    return F.coalesce(F.col(text_col), F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def group_key(key_cols: Sequence[str]) -> Column:
    """Combine ``key_cols`` into a single null-safe join key."""
    return F.array(*(F.col(name).cast("string") for name in key_cols)).cast(
        "array<string>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Aggregate the first 0, 1, ... n of n non-negative int ``values`` with a ``merge`` function such as sum or maximum.

    Appending to an array copies it, so the values are processed in blocks of about sqrt(n).
    """

    def append(acc: Column, value: Column) -> Column:
        return F.array_append(acc, merge(F.element_at(acc, -1), value))

    def scan_block(items: Column, initial: Column) -> Column:
        return F.aggregate(items, F.array(initial), append)

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def extend(acc: Column, block: Column) -> Column:
        return F.concat(
            acc, F.slice(scan_block(block, F.element_at(acc, -1)), 2, F.size(block))
        )

    return F.aggregate(let(values, split_into_blocks), F.array(F.lit(0)), extend)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names."""
    return unpack_rows(df.select(pack_row(), F.inline(F.array(fields))))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the :func:`pack_row` struct. Other columns of ``df`` are appended and replace fields with the same names."""
    added_cols = [name for name in df.columns if name != "row"]
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_fields), *added_cols
    )
