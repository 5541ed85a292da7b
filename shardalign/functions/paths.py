"""Column expressions for parsing and formatting paths and numbered file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardalign.functions.keys import MAX_DIGITS, SHARD_WIDTH
from shardalign.functions.numbers import as_column, zero_pad

# Aligned shards are named img_emb_<shard>.npy, zero-padded to six digits by default.
SHARD_PREFIX = "img_emb_"
OUTPUT_SHARD_WIDTH = 6

_NUMBER = f"([0-9]{{1,{MAX_DIGITS}}})"


def base_name(path: Column | str) -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_path(path: Column | str) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def join_path(directory: str, name: Column | str) -> Column:
    """Join ``directory`` and the file ``name`` into a path."""
    return F.concat(F.lit(directory.rstrip("/") + "/"), name)


def file_id_from_path(path: Column | str) -> Column:
    """Extract the file id between the base name's last underscore (or its start) and the next dot (or its end)."""
    tail = F.substring_index(base_name(path), "_", -1)
    return _extract_number(tail, rf"\A{_NUMBER}(?:\.|\z)")


def parse_file_number(
    name: Column | str, suffix: str, prefix: str | None = None, *, bare: bool = False
) -> Column:
    """Parse N from ``<prefix>N<suffix>``. With no prefix, match ``*_N<suffix>`` and, if ``bare``, ``N<suffix>``."""
    prefix_pattern = (
        rf"\A{re.escape(prefix)}"
        if prefix is not None
        else r"(?:\A|_)" if bare else "_"
    )
    return _extract_number(
        as_column(name), rf"{prefix_pattern}{_NUMBER}{re.escape(suffix)}\z"
    )


def format_numbered_name(
    prefix: str, number: Column | str, suffix: str, width: int = 1
) -> Column:
    """Build ``<prefix><number><suffix>``, zero-padding the number to at least ``width`` digits."""
    return F.concat(F.lit(prefix), zero_pad(number, width), F.lit(suffix))


def shard_file_name(shard: Column | str, width: int = OUTPUT_SHARD_WIDTH) -> Column:
    """Return the ``.npy`` file name for a shard's aligned vectors."""
    return format_numbered_name(SHARD_PREFIX, shard, ".npy", width)


def tar_file_name(shard: Column | str) -> Column:
    """Return the tar file name for a shard's images."""
    return format_numbered_name("", shard, ".tar", SHARD_WIDTH)


def _extract_number(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("bigint")
