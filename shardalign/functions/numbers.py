"""Integer column expressions not provided by the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without losing precision above 2**53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def zero_pad(number: Column | str, width: int) -> Column:
    """Zero-pad a non-negative ``number`` to at least ``width`` digits, without truncating longer values."""
    digits = as_column(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))
