"""Predicates and reductions for embedding columns (arrays of floats or doubles).

The predicates use ``array_max`` and ``array_min`` because they support codegen, whereas
higher-order functions are interpreted. Spark orders NaN above every other value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardalign.functions.numbers import as_column


def has_nan(vector: Column | str) -> Column:
    """Check whether any element is NaN."""
    return F.isnan(F.array_max(vector))


def is_finite(vector: Column | str) -> Column:
    """Check whether all elements are finite (neither NaN nor infinite)."""
    return (F.array_max(vector) < math.inf) & (F.array_min(vector) > -math.inf)


def is_zero(vector: Column | str) -> Column:
    """Check whether all elements are 0 or -0, as in a zero-filled missing row."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def has_shape(row_shape: Column | str, expected: Sequence[int]) -> Column:
    """Check whether ``row_shape`` equals ``expected``. Never returns null."""
    return as_column(row_shape).eqNullSafe(F.lit(list(expected)).cast("array<bigint>"))


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    elements = as_column(vector).cast("array<double>")
    return F.sqrt(F.aggregate(elements, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def zero_vector(size: Column | int, element_type: str = "float") -> Column:
    """Build the zero vector used to fill missing rows."""
    return F.array_repeat(F.lit(0).cast(element_type), size)


def vectors_equal(
    left: Column | str, right: Column | str, *, equal_nan: bool = False
) -> Column:
    """Check whether lengths and elements match exactly, regardless of float type. Never returns null.

    0 equals -0. Vectors containing NaN compare unequal unless ``equal_nan`` is set.
    """
    is_equal = F.coalesce(as_column(left) == as_column(right), F.lit(False))
    return is_equal if equal_nan else is_equal & ~has_nan(left)


def digest(*values: Column | str) -> Column:
    """Compute a 128-bit hash of ``values`` so that vectors can be compared without shuffling them.

    Equal vectors of the same float type get the same digest, with 0 equal to -0 and NaN equal
    to NaN. The probability of any collision among a trillion distinct vectors is about 1e-15.
    The hash is non-cryptographic and does not protect against deliberate collisions.
    """
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def vector_digest(vector: Column | str) -> Column:
    """Compute the :func:`digest` of a vector's values, independent of its float type."""
    return digest(as_column(vector).cast("array<double>"))
