"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def comparable(value: Any) -> Any:
    """Normalize ``value`` to a hashable form, treating NaNs as equal and rounding floats to 12 significant digits."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(comparable, rows))
    expected_counts = Counter(map(comparable, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def run_sql(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with a view for each table in the ``tables`` folder; return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(tables).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()
