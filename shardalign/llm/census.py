"""Count fingerprints across a sharded corpus and report the duplicates back to each shard.

Each shard pre-aggregates its fingerprints, so even the most frequent one costs a single entry per shard.
Entries are shuffled as packed runs, with one row per shard and fingerprint range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shardalign.llm.batches import offsets_of, concat_ranges, find_run_starts
from shardalign.llm.shards import Shard, ShardedCorpus
from shardalign.runtime.tasks import Columns, map_groups

# Target number of entries that one task aggregates at a time.
RANGE_ENTRIES = 1 << 20

_PACKED_TYPE = "struct<base: bigint, width: tinyint, bytes: binary>"
_SHARD_COUNTS_SCHEMA = f"range bigint, shard bigint, start int, n int, fingerprint {_PACKED_TYPE}, count {_PACKED_TYPE}, first_id {_PACKED_TYPE}"
_GLOBAL_COUNTS_SCHEMA = f"shard bigint, n int, index {_PACKED_TYPE}, count {_PACKED_TYPE}, first_id {_PACKED_TYPE}, first_shard {_PACKED_TYPE}"


class DuplicateFingerprints(NamedTuple):
    """Positions (``places``) in a shard whose fingerprint has ``count`` > 1, and the lowest document id containing it."""

    places: np.ndarray
    count: np.ndarray
    first_id: np.ndarray
    first_shard: np.ndarray


def count_fingerprints(
    corpus: ShardedCorpus,
    messages: DataFrame,
    extract_fingerprints: Callable[
        [Shard, pa.RecordBatch], tuple[np.ndarray, np.ndarray]
    ],
    bits: int = 63,
) -> DataFrame:
    """Return the global counts of each shard's duplicates, to be decoded by :func:`read_duplicate_fingerprints`.

    ``extract_fingerprints`` returns a shard's fingerprints, each ``bits`` bits wide, and their row indices.
    """
    n_ranges = corpus.n_words // RANGE_ENTRIES + 2
    range_length = 2**bits // n_ranges + 1

    def count_shard_fingerprints(
        shard: Shard, rows: pa.RecordBatch
    ) -> Iterator[Columns]:
        fingerprints, row_indices = extract_fingerprints(shard, rows)
        if len(fingerprints):
            order, starts, counts = _sort_into_runs(fingerprints)
            distinct = fingerprints[order[starts]]
            range_starts = find_run_starts(distinct // range_length)
            yield {
                "range": distinct[range_starts] // range_length,
                "shard": np.full(len(range_starts), shard.number),
                "start": range_starts,
                "n": np.diff(range_starts, append=len(distinct)),
                "fingerprint": _pack(distinct, range_starts, ascending=True),
                "count": _pack(counts, range_starts),
                "first_id": _pack(
                    shard.ranks[np.minimum.reduceat(row_indices[order], starts)],
                    range_starts,
                ),
            }

    return map_groups(
        corpus.visit(messages, count_shard_fingerprints, _SHARD_COUNTS_SCHEMA),
        ["range"],
        _aggregate_range_counts,
        _GLOBAL_COUNTS_SCHEMA,
        corpus.n_tasks,
    )


def read_duplicate_fingerprints(
    fingerprints: np.ndarray, messages: pa.RecordBatch
) -> DuplicateFingerprints:
    """Decode the :func:`count_fingerprints` rows in a shard's ``messages`` for the ``fingerprints`` it reported."""
    global_counts = messages.filter(messages["n"].is_valid())
    order, starts, counts = _sort_into_runs(fingerprints)
    index = _unpack(global_counts, "index", ascending=True)
    fields = (
        np.repeat(_unpack(global_counts, name), counts[index])
        for name in ("count", "first_id", "first_shard")
    )
    return DuplicateFingerprints(
        order[concat_ranges(starts[index], counts[index])], *fields
    )


def _sort_into_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, and the start and length of each sorted run of equal values."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    return order, starts, np.diff(starts, append=len(values))


def _aggregate_range_counts(reports: pa.RecordBatch) -> Iterator[Columns]:
    order, starts, lengths = _sort_into_runs(
        _unpack(reports, "fingerprint", ascending=True)
    )
    totals = np.add.reduceat(_unpack(reports, "count")[order], starts)
    duplicate_runs = np.flatnonzero(totals > 1)
    if not len(duplicate_runs):
        return
    entries = order[concat_ranges(starts[duplicate_runs], lengths[duplicate_runs])]
    groups = np.repeat(np.arange(len(duplicate_runs)), lengths[duplicate_runs])

    sizes = reports["n"].to_numpy()
    shards = reports["shard"].to_numpy()
    source_rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[entries]
    ids = _unpack(reports, "first_id")[entries]
    group_starts = find_run_starts(groups)
    first_ids = np.minimum.reduceat(ids, group_starts)
    first_shards = np.maximum.reduceat(
        np.where(ids == first_ids[groups], shards[source_rows], -1), group_starts
    )

    input_order = np.argsort(entries)
    entries = entries[input_order]
    groups = groups[input_order]
    source_rows = source_rows[input_order]
    index = (
        entries + (reports["start"].to_numpy() - offsets_of(sizes)[:-1])[source_rows]
    )
    run_starts = find_run_starts(source_rows)
    yield {
        "shard": shards[source_rows[run_starts]],
        "n": np.diff(run_starts, append=len(entries)),
        "index": _pack(index, run_starts, ascending=True),
        "count": _pack(totals[duplicate_runs][groups], run_starts),
        "first_id": _pack(first_ids[groups], run_starts),
        "first_shard": _pack(first_shards[groups], run_starts),
    }


def _pack(
    values: np.ndarray, run_starts: np.ndarray, *, ascending: bool = False
) -> pa.StructArray:
    """Split ``values`` at ``run_starts`` and encode each run as its minimum plus deltas, in as few bytes as needed.

    Deltas are relative to the minimum (frame-of-reference encoding) or, if ``ascending``, to the previous value.
    """
    bases = np.minimum.reduceat(values, run_starts)
    bounds = np.append(run_starts, len(values))
    if ascending:
        deltas = np.diff(values, prepend=0)
        deltas[run_starts] = 0
    else:
        deltas = values - np.repeat(bases, np.diff(bounds))
    deltas = deltas.astype("<u8")
    width = max(1, (int(deltas.max()).bit_length() + 7) // 8)
    content = np.ndarray(len(deltas), f"V{width}", deltas, strides=8).tobytes()
    buffers = [
        None,
        pa.py_buffer((bounds * width).astype(np.int32)),
        pa.py_buffer(content),
    ]
    columns = [
        bases,
        np.full(len(run_starts), width, np.int8),
        pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
    ]
    return pa.StructArray.from_arrays(columns, ["base", "width", "bytes"])


def _unpack(rows: pa.RecordBatch, name: str, *, ascending: bool = False) -> np.ndarray:
    sizes = rows["n"].to_numpy()
    bases, widths, contents = rows[name].flatten()
    deltas = np.empty(sizes.sum(), "<i8")
    for width in pc.unique(widths).to_pylist():
        has_width = widths.to_numpy() == width
        values = np.zeros(sizes[has_width].sum(), "<i8")
        content = contents.take(np.flatnonzero(has_width)).buffers()[2]
        np.ndarray(len(values), f"V{width}", values, strides=8)[:] = np.frombuffer(
            content, f"V{width}", len(values)
        )
        deltas[np.repeat(has_width, sizes)] = values
    bases = bases.to_numpy()
    if ascending:
        deltas = np.cumsum(deltas)
        bases = bases - deltas[offsets_of(sizes)[:-1]]
    return deltas + np.repeat(bases, sizes)
