"""Exact substring deduplication: remove passages found in earlier documents, using an FM-index per shard.

Document excerpts are queried against the indexes, where backward search computes their matching
statistics. Intervals that reach the threshold are routed back to their source shards and removed.

Querying every index would be quadratic, so each window is routed to the shard with the first occurrence
of its *anchor* (minimizer): the shorter n-gram inside it with the lowest hash. Identical windows always
share an anchor, and adjacent ones usually do. This resolves nearly all windows. The few whose anchor was
found but which did not match get a second pass, with the whole window as the anchor. Hashes are used only
for routing; every match is confirmed by an index on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardalign.llm.batches import (
    TokenizedTexts,
    to_list_array,
    concat_ranges,
    find_run_starts,
    mix_bits,
)
from shardalign.llm.census import read_duplicate_fingerprints, count_fingerprints
from shardalign.llm.fm_index import FmIndex
from shardalign.llm.shards import Shard, ShardedCorpus
from shardalign.operators.joins import join_summary
from shardalign.runtime.tasks import Columns
from shardalign.runtime.workspace import Workspace

# Maximum windows per excerpt, and approximate number of words each task queries against an index.
EXCERPT_WINDOWS = 64
VISIT_WORDS = 1 << 20

_EXCERPTS_SCHEMA = "shard bigint, home bigint, start bigint, n_words int, rank bigint, first_id bigint, text string"
_MATCH_RESULTS_SCHEMA = "shard bigint, start bigint, end bigint, is_match boolean"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Return each ``doc_id`` and ``text``, removing runs of ``min_words`` words that also occur under a lower id.

    Words are matched exactly against the original input, and the remaining words are joined by single spaces.
    ``removed`` lists zero-based, end-exclusive word intervals; ``n_words`` and ``n_removed`` count the input
    and removed words. Null text becomes an empty string. Duplicates within a text or between rows with the
    same id are kept, and null ids sort last. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    workspace = Workspace(documents.sparkSession, "substrings")
    corpus = ShardedCorpus(documents, workspace)
    results_df = corpus.catalogue.to(StructType.fromDDL(_MATCH_RESULTS_SCHEMA))
    for pass_index, anchor_words in enumerate(sorted({min_words // 2 + 1, min_words})):
        search_pass = _SearchPass(min_words, anchor_words, is_first=pass_index == 0)
        results_df = results_df.union(
            workspace.save(
                f"outcomes-{anchor_words}",
                _stream(corpus, results_df, search_pass, workspace),
            )
        )
    return corpus.visit(
        results_df, partial(_remove_matched_passages, min_words), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SearchPass:
    """A search pass over windows of ``width`` words: all of them if ``is_first``, otherwise the unresolved ones."""

    width: int
    anchor_words: int
    is_first: bool

    def anchors(
        self, shard: Shard, mail: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor fingerprint, start position and window count of each run of windows sharing an anchor."""
        words = shard.words
        starts, hashes = words.windows(self.anchor_words)
        max_shift = self.width - self.anchor_words
        n_windows = max(0, len(starts) - max_shift)
        min_hashes = reduce(
            np.minimum,
            (hashes[shift : shift + n_windows] for shift in range(max_shift + 1)),
        )
        starts, is_candidate = (
            starts[:n_windows],
            words.rows[starts[:n_windows]] == words.rows[starts[max_shift:]],
        )
        if not self.is_first:
            is_candidate &= (
                _coverage_mask(words, mail, is_match=False)
                & ~_coverage_mask(words, mail, is_match=True)
            )[starts]
        starts = starts[is_candidate]
        min_hashes = min_hashes[is_candidate]
        run_starts = find_run_starts(
            min_hashes, words.rows[starts], starts - np.arange(len(starts))
        )
        return (
            mix_bits(min_hashes[run_starts]),
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
        )


def _stream(
    corpus: ShardedCorpus, mail: DataFrame, tour: _SearchPass, workspace: Workspace
) -> DataFrame:
    """Run a search pass and return the matched and unmatched window ranges. Hot shards are salted to reduce skew."""

    def get_anchor_occurrences(
        shard: Shard, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, starts, _ = tour.anchors(shard, rows)
        return fingerprints, shard.words.rows[starts]

    fingerprints_df = count_fingerprints(
        corpus, mail, get_anchor_occurrences
    ).unionByName(mail, allowMissingColumns=True)
    excerpts_df = corpus.visit(
        fingerprints_df, partial(_route_excerpts, tour), _EXCERPTS_SCHEMA
    )
    excerpts_df = workspace.save(f"excerpts-{tour.anchor_words}", excerpts_df)
    salt_counts_df = excerpts_df.groupBy("shard").agg(
        F.ceil(F.sum("n_words") / VISIT_WORDS).alias("n_turns")
    )
    salted_df = join_summary(
        excerpts_df, salt_counts_df, ["shard"], "inner", row_id=["home", "start"]
    )
    salted_df = salted_df.withColumn(
        "turn", F.pmod(F.xxhash64("home", "start"), "n_turns")
    )
    return corpus.visit(
        salted_df, partial(_search_excerpts, tour.width), _MATCH_RESULTS_SCHEMA, "turn"
    )


def _route_excerpts(
    tour: _SearchPass, shard: Shard, mail: pa.RecordBatch
) -> Iterator[Columns]:
    """Route excerpts to the shards where their anchors first occur, unless that occurrence is in the same document."""
    words, width = shard.words, tour.width
    fingerprints, starts, counts = tour.anchors(shard, mail)
    duplicates = read_duplicate_fingerprints(fingerprints, mail)
    starts = starts[duplicates.places]
    counts = counts[duplicates.places]
    needs_search = (duplicates.first_id < shard.ranks[words.rows[starts]]) | (
        duplicates.first_shard != shard.number
    )
    anchor_indices = np.repeat(np.arange(len(counts)), counts * needs_search)
    starts = concat_ranges(starts, counts * needs_search)
    order = np.lexsort((starts, duplicates.first_id[anchor_indices]))
    starts = starts[order]
    first_ids = duplicates.first_id[anchor_indices[order]]
    target_shards = duplicates.first_shard[anchor_indices[order]]
    rows = words.rows[starts]
    run_starts = find_run_starts(
        first_ids,
        target_shards,
        rows,
        (starts - words.offsets[rows]) // EXCERPT_WINDOWS,
    )
    lengths = np.maximum.reduceat(starts, run_starts) + width - starts[run_starts]
    yield {
        "shard": target_shards[run_starts],
        "home": np.full(len(run_starts), shard.number),
        "start": starts[run_starts],
        "n_words": lengths,
        "rank": shard.ranks[rows[run_starts]],
        "first_id": first_ids[run_starts],
        "text": words.spell(concat_ranges(starts[run_starts], lengths), lengths),
    }


def _search_excerpts(
    width: int, shard: Shard, excerpts: pa.RecordBatch
) -> Iterator[Columns]:
    """Match excerpt windows against this shard's earlier documents, yielding position ranges in their source shards.

    Only documents referenced by an excerpt's ``first_id`` are indexed.
    """
    words = TokenizedTexts.of(excerpts["text"])
    indexed_rows = np.flatnonzero(pc.is_in(shard.ranks, excerpts["first_id"]))
    n_earlier = np.searchsorted(shard.ranks[indexed_rows], excerpts["rank"].to_numpy())
    window_starts = concat_ranges(words.offsets[:-1], words.lengths - width + 1)
    match_mask = (
        FmIndex(shard.words.take(indexed_rows)).matching_statistics(
            words, n_earlier, width
        )[window_starts]
        == width
    )
    for is_match in (True, False):
        rows, starts, ends = _positions_to_intervals(
            words, window_starts[match_mask == is_match]
        )
        source_offsets = excerpts["start"].to_numpy()[rows]
        intervals = {
            "shard": excerpts["home"].take(rows),
            "start": source_offsets + starts,
            "end": source_offsets + ends,
        }
        yield intervals | {"is_match": np.full(len(rows), is_match)}


def _coverage_mask(
    words: TokenizedTexts, mail: pa.RecordBatch, is_match: bool, width: int = 1
) -> np.ndarray:
    """Return a mask of the first ``width`` words of every window whose search result in ``mail`` is ``is_match``."""
    intervals = mail.filter(pc.equal(mail["is_match"], is_match))
    start_counts = np.bincount(
        intervals["start"].to_numpy(), minlength=len(words.symbols) + 1
    )
    end_counts = np.bincount(
        intervals["end"].to_numpy() + width - 1, minlength=len(words.symbols) + 1
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_matched_passages(
    width: int, shard: Shard, mail: pa.RecordBatch
) -> Iterator[Columns]:
    words = shard.words
    is_removed = _coverage_mask(words, mail, is_match=True, width=width)
    removed_positions = np.flatnonzero(is_removed)
    n_removed = np.bincount(words.rows[removed_positions], minlength=len(words.lengths))
    rows, starts, ends = _positions_to_intervals(words, removed_positions)
    intervals = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    yield {
        "doc_id": shard.doc_ids,
        "n_words": words.lengths,
        "n_removed": n_removed,
        "removed": to_list_array(
            np.searchsorted(rows, np.arange(len(words.offsets))), intervals
        ),
        "text": words.spell(np.flatnonzero(~is_removed), words.lengths - n_removed),
    }


def _positions_to_intervals(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive ``positions`` into intervals, returning each one's row and its start and end in that row."""
    run_starts = find_run_starts(
        words.rows[positions], positions - np.arange(len(positions))
    )
    rows = words.rows[positions[run_starts]]
    starts = positions[run_starts] - words.offsets[rows]
    return rows, starts, starts + np.diff(run_starts, append=len(positions))
