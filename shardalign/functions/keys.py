"""Parse, validate and format sample keys: ``<shard><index>`` digit strings identifying a vector's target slot."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardalign.functions.numbers import as_column, integer_divide, zero_pad

# Candidate key columns, in priority order.
KEY_COLUMNS = ("image_path", "sample_key", "key")

# Default number of digits in the index and shard parts of a key.
INDEX_WIDTH = 4
SHARD_WIDTH = 5

# Maximum number of digits guaranteed to fit in a bigint.
MAX_DIGITS = 18


def get_key_columns(columns: Collection[str]) -> list[str]:
    """Return the key columns in ``columns``, in priority order. Raise ValueError if there are none."""
    key_columns = [name for name in KEY_COLUMNS if name in columns]
    if not key_columns:
        raise ValueError(
            f"expected one of the key columns {KEY_COLUMNS}, got {list(columns)}"
        )
    return key_columns


def resolve_key(columns: Collection[str]) -> Column:
    """Coalesce the key columns in ``columns``. Empty strings are not treated as null."""
    return F.coalesce(*get_key_columns(columns))


def is_valid_key(key: Column | str, width: int) -> Column:
    """Check whether ``key`` consists of ``width + 1`` to ``MAX_DIGITS`` ASCII digits. Never returns null."""
    if not 1 <= width < MAX_DIGITS:
        raise ValueError(f"a key width must be from 1 to {MAX_DIGITS - 1}, got {width}")
    key = as_column(key)
    return key.isNotNull() & key.rlike(rf"\A[0-9]{{{width + 1},{MAX_DIGITS}}}\z")


def parse_key_number(key: Column | str, width: int) -> Column:
    """Parse a key as a bigint, or null if invalid. Keys for the same slot parse to the same value."""
    return F.when(is_valid_key(key, width), as_column(key).try_cast("bigint"))


def split_by_index_width(key: Column | str, index_width: int) -> tuple[Column, Column]:
    """Split a key into shard and index, using the last ``index_width`` digits as the index; null if invalid."""
    number = parse_key_number(key, index_width)
    return integer_divide(number, 10**index_width), number % 10**index_width


def split_by_shard_width(key: Column | str, shard_width: int) -> tuple[Column, Column]:
    """Split a key into shard and index, using the first ``shard_width`` digits as the shard; null if invalid."""
    digits = F.when(is_valid_key(key, shard_width), as_column(key))
    shard = F.substring(digits, 1, shard_width)
    index = F.substring(digits, shard_width + 1, MAX_DIGITS)
    return shard.try_cast("bigint"), index.try_cast("bigint")


def format_key(shard: Column | str, index: Column | str, index_width: int) -> Column:
    """Build a zero-padded sample key from a shard and index."""
    return F.concat(zero_pad(shard, SHARD_WIDTH), zero_pad(index, index_width))


def index_width_for(shard_size: int) -> int:
    """Return the number of digits in the highest index of a shard with ``shard_size`` samples."""
    if shard_size < 1:
        raise ValueError(f"a shard holds at least one sample, got {shard_size}")
    return len(str(shard_size - 1))


def invalid_key_reason(key: Column | str, index_width: int) -> Column:
    """Return the reason a key fails validation, or null if it is valid."""
    key = as_column(key)
    return (
        F.when(key.isNull(), "missing")
        .when(key == "", "empty")
        .when(key.rlike("[^0-9]"), "not_digits")
        .when(F.length(key) <= index_width, "too_short")
        .when(F.length(key) > MAX_DIGITS, "too_long")
    )
