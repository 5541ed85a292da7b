"""Tests for row-based queries that return checksums, graphs, estimates or partially unspecified results."""

import math
from collections import Counter, defaultdict

import numpy as np

from shardalign.queries import align, exports, keys, soundness, verify
from shardalign.queries.shared_sql import KEYED_CTE, SOURCE_ROWS_CTE
from tests.support import brute_force as plain
from tests.support.rows import assert_rows_equal, comparable, run_sql
from tests.support.settings import parametrize_query


def select(tables, sql):
    return run_sql(tables, sql)[1]


def read_source_rows(tables):
    return select(
        tables,
        f"WITH {SOURCE_ROWS_CTE} SELECT img_shard, img_index, embedding FROM source_rows",
    )


def read_stored_rows(tables):
    return select(
        tables,
        "SELECT img_shard, img_index, embedding FROM stored_vectors ORDER BY 1, 2",
    )


def is_finite_nonzero(vector):
    return any(vector) and all(map(math.isfinite, vector))


@parametrize_query(align.align_resume_after_stop)
def test_align_resume_after_stop(tables, rows):
    shards = defaultdict(list)
    for shard, _, _, is_filled, vector in select(
        tables, f"{align.ALIGNED_EMBEDDINGS_SQL} ORDER BY 1, 2"
    ):
        shards[shard].append((is_filled, vector))
    expected = []
    for shard, slots in shards.items():
        fill_flags, vectors = zip(*slots)
        values = np.array(vectors, "<f4")
        values.view("<u4")[np.isnan(values)] = 0x7FC00000
        expected.append(
            (shard, len(slots), sum(fill_flags), plain.sha256(values.tobytes()))
        )
    assert_rows_equal([row[:4] for row in rows], expected)
    assert {row.written_in_run for row in rows} == {1, 2}


@parametrize_query(exports.write_npy_shards)
def test_write_npy_shards(tables, rows):
    shards, expected = defaultdict(list), []
    for shard, _, vector in read_stored_rows(tables):
        shards[shard].append(vector)
    for shard, vectors in shards.items():
        with np.errstate(over="ignore"):
            fp16 = np.array(vectors, "<f4").astype("<f2")
        fp16.view("<u2")[np.isnan(fp16)] = 0x7E00
        n_rounded = int((fp16 != np.array(vectors))[~np.isnan(fp16)].sum())
        expected.append(
            (
                shard,
                f"img_emb_{shard:06d}.npy",
                len(vectors),
                n_rounded,
                plain.sha256(fp16.tobytes()),
            )
        )
    assert_rows_equal(rows, expected)


@parametrize_query(exports.write_embedding_dataset)
def test_write_embedding_dataset(tables, rows):
    sql = f"WITH {KEYED_CTE} SELECT file_id, row_pos, resolved_key, embedding FROM keyed NATURAL JOIN embedding_rows"
    assert_rows_equal([row[:4] for row in rows], select(tables, sql))
    row_counts = Counter(row.out_file_id for row in rows)
    assert max(row_counts.values()) - min(row_counts.values()) <= 1
    assert set(row_counts) == set(range(16))
    assert_rows_equal(
        [row[4:] for row in rows],
        [(file_id, i) for file_id, n in row_counts.items() for i in range(n)],
    )


@parametrize_query(verify.trace_displacement_chains)
def test_trace_displacement_chains(tables, rows):
    source_slots_by_vector = defaultdict(set)
    for shard, index, vector in read_source_rows(tables):
        if any(vector) and not any(map(math.isnan, vector)):
            source_slots_by_vector[tuple(vector)].add((shard, index))
    edges, components = {}, {}
    for shard, index, vector in read_stored_rows(tables):
        slot, candidates = (shard, index), source_slots_by_vector[tuple(vector)]
        if len(candidates) == 1 and slot not in candidates:
            edges[slot] = expected_slot = min(candidates)
            merged = frozenset(
                {
                    slot,
                    expected_slot,
                    *components.get(slot, ()),
                    *components.get(expected_slot, ()),
                }
            )
            components.update(dict.fromkeys(merged, merged))
    expected = []
    for component in set(components.values()):
        targets = [edges[slot] for slot in component if slot in edges]
        n_shards = len({shard for shard, _ in component})
        expected.append(
            (
                *min(component),
                len(component),
                len(targets),
                n_shards,
                set(targets) == component,
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(rows, expected)


@parametrize_query(verify.verify_by_fingerprint)
def test_verify_by_fingerprint(tables, rows):
    source = defaultdict(set)
    stored = defaultdict(set)
    for entries_by_shard, input_rows in (
        (source, read_source_rows(tables)),
        (stored, read_stored_rows(tables)),
    ):
        for shard, index, vector in input_rows:
            if any(vector):
                entries_by_shard[shard].add((index, comparable(vector)))
    assert_rows_equal(
        [(*row[:3], row.is_same) for row in rows],
        [
            (s, len(source[s]), len(stored[s]), source[s] == stored[s])
            for s in {*source, *stored}
        ],
    )
    for row in rows:
        assert (row.source_print is None, row.stored_print is None) == (
            not row.n_source,
            not row.n_stored,
        )
        assert (row.source_print == row.stored_print) == row.is_same


@parametrize_query(verify.verify_by_sample)
def test_verify_by_sample(tables, rows):
    stored = {
        (shard, index): vector for shard, index, vector in read_stored_rows(tables)
    }
    mismatch_flags = [
        not np.array_equal(vector, stored.get((shard, index)))
        for shard, index, vector in read_source_rows(tables)
    ]
    (row,) = rows
    assert row.n_rows == len(mismatch_flags)
    assert abs(row.n_sampled - len(mismatch_flags) / 10) <= 1.5 * math.sqrt(
        len(mismatch_flags)
    )
    assert row.error_rate == row.n_wrong / row.n_sampled
    assert abs(row.error_rate - np.mean(mismatch_flags)) <= 2 / math.sqrt(row.n_sampled)


@parametrize_query(keys.approx_key_census)
def test_approx_key_census(tables, rows):
    exact_rows = select(
        tables,
        f"""WITH {KEYED_CTE}
        SELECT coalesce(file_id::VARCHAR, 'all'), count(*), count(DISTINCT (img_shard, img_index)),
               count(DISTINCT img_shard)
        FROM claims GROUP BY ROLLUP (file_id)""",
    )
    for row, exact_row in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, count / 20)
            for estimate, count in zip(row[2:], exact_row[2:])
        )


@parametrize_query(keys.approx_gap_quantiles)
def test_approx_gap_quantiles(tables, rows):
    measures = {
        "gap_len": np.array([row[3] for row in select(tables, keys.GAPS_SQL)]),
        "shard_slots": np.array(
            [row[3] for row in select(tables, keys.FILL_SUMMARY_SQL)]
        ),
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(m, p, len(v)) for m, v in measures.items() for p in (50, 90, 99)],
    )
    for measure, percentile, n_values, estimate in rows:
        assert estimate in measures[measure]
        assert (measures[measure] < estimate).sum() <= (
            percentile + 0.5
        ) / 100 * n_values + 1
        assert (measures[measure] <= estimate).sum() >= (
            percentile - 0.5
        ) / 100 * n_values - 1


@parametrize_query(soundness.learn_pairing_check)
def test_learn_pairing_check_counts_valid_rows(tables, rows):
    sql = "SELECT file_id, embedding FROM metadata_rows NATURAL JOIN embedding_rows WHERE caption <> ''"
    counts = Counter(
        file_id for file_id, vector in select(tables, sql) if is_finite_nonzero(vector)
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(file_id, n) for file_id, n in counts.items() if n > 1],
    )
    assert all(
        0 <= row.win_rate <= 1 and row.is_suspect == (row.win_rate < 0.75)
        for row in rows
    )


def test_learn_pairing_check_is_accurate_on_held_out_files(spark, sample_tables):
    rows = soundness.learn_pairing_check(spark, sample_tables).collect()
    assert (
        np.average([row.win_rate for row in rows], weights=[row.n_rows for row in rows])
        >= 0.9
    )
    assert any(row.is_suspect for row in rows if row.n_rows >= 100)


@parametrize_query(verify.learn_store_offsets)
def test_learn_store_offsets_counts_captions(tables, rows):
    expected = select(
        tables,
        f"""WITH {KEYED_CTE}
        SELECT img_shard, count(DISTINCT img_index) FILTER (caption <> '')
        FROM (SELECT DISTINCT img_shard FROM stored_vectors) LEFT JOIN claims USING (img_shard) GROUP BY 1""",
    )
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(
        row.best_offset in (range(-3, 4) if row.n_captions else [None]) for row in rows
    )


def test_learn_store_offsets_matches_ground_truth(spark, sample_tables):
    source_slot_by_vector = {
        tuple(vector): (shard, index)
        for shard, index, vector in read_source_rows(sample_tables)
    }
    offset_counts = defaultdict(Counter)
    for shard, index, vector in read_stored_rows(sample_tables):
        if any(vector):
            source_shard, source_index = source_slot_by_vector.get(
                tuple(vector), (None, None)
            )
            offset_counts[shard][
                index - source_index if source_shard == shard else None
            ] += 1
    dominant_offsets = {
        shard: offset
        for shard, counts in offset_counts.items()
        for offset in range(-3, 4)
        if counts[offset] >= max(20, 0.8 * counts.total())
    }
    estimates = {
        row.img_shard: row.best_offset
        for row in verify.learn_store_offsets(spark, sample_tables).collect()
    }
    assert len(set(dominant_offsets.values())) > 1
    assert {shard: estimates[shard] for shard in dominant_offsets} == dominant_offsets
