"""Tests for aligning tables into a shard store, and for resume, repair, patch and export."""

from datetime import datetime
from math import nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shardalign import OutputExistsError, ShardStore, reorder_folder, verify_alignment
from shardalign.operators.deliveries import FEED_SCHEMA
from shardalign.plans import align, export, maintain
from shardalign.sinks.pairs import delivery_folders
from tests.support.files import snapshot_file_versions, load_arrays, find_changed_files
from tests.support.rows import assert_rows_equal

SLOT_SCHEMA = "img_shard bigint, img_index bigint, embedding array<float>"

# File ID, row position, key and the value of the single-element embedding.
VALID_ROWS = [
    (0, 0, "10002", 1.0),
    (0, 1, "10000", 2.0),
    (1, 0, "20001", 3.0),
    (1, 1, "30000", 4.0),
]
SHARDS = {
    "img_emb_000001.npy": [[2], [0], [1]],
    "img_emb_000002.npy": [[0], [3]],
    "img_emb_000003.npy": [[4]],
}


def make_input_dfs(spark, rows):
    df = spark.createDataFrame(
        rows, "file_id bigint, row_pos bigint, image_path string, value float"
    )
    metadata_df = df.select(
        "file_id",
        "row_pos",
        "image_path",
        F.col("value").cast("string").alias("caption"),
    )
    return metadata_df, df.select(
        "file_id", "row_pos", F.array("value").alias("embedding")
    )


@pytest.fixture
def store(spark, tmp_path):
    return ShardStore(spark, str(tmp_path))


def test_alignment_reports_skipped_files_and_dropped_duplicates(spark, tmp_path):
    rows = [
        *VALID_ROWS,
        (2, 0, "0010002", 5.0),
        (3, 0, "40000", 6.0),
        (3, 1, None, 7.0),
    ]
    result = align.align_embeddings(*make_input_dfs(spark, rows), str(tmp_path))
    assert load_arrays(tmp_path) == SHARDS
    assert_rows_equal(
        result.plan.skipped_files.select("file_id", "status"), [(3, "bad_key")]
    )
    assert_rows_equal(
        result.lost_rows.select("file_id", "row_pos", "winner"), [(2, 0, (0, 0))]
    )


def test_strict_alignment_publishes_all_or_nothing(spark, tmp_path):
    def run_strict_alignment(rows):
        return {
            row.published
            for row in align.align_strictly(
                *make_input_dfs(spark, rows), str(tmp_path)
            ).collect()
        }

    assert run_strict_alignment([*VALID_ROWS, (2, 0, "10002", 5.0)]) == {False}
    assert load_arrays(tmp_path) == {}
    assert run_strict_alignment(VALID_ROWS) == {True}
    assert load_arrays(tmp_path) == SHARDS
    with pytest.raises(OutputExistsError):
        run_strict_alignment(VALID_ROWS)


def test_resume_writes_only_missing_and_truncated_shards(spark, store, tmp_path):
    plan = align.plan_alignment(*make_input_dfs(spark, VALID_ROWS))
    align.resume_alignment(plan, store, last_shard=2)
    truncated_path = tmp_path / "img_emb_000002.npy"
    truncated_path.write_bytes(truncated_path.read_bytes()[:-1])
    before = snapshot_file_versions(tmp_path)
    align.resume_alignment(plan, store)
    assert find_changed_files(tmp_path, before) == {
        "img_emb_000002.npy",
        "img_emb_000003.npy",
    }
    assert load_arrays(tmp_path) == SHARDS
    assert align.resume_alignment(plan, store).isEmpty()


def test_repair_rewrites_only_mismatched_shards_and_is_idempotent(
    spark, store, tmp_path
):
    existing_shards = {1: [[2], [-0.0], [1]], 2: [[3]], 4: [[nan]], 9: [[9]]}
    for shard, rows in existing_shards.items():
        np.save(tmp_path / f"img_emb_{shard:06d}.npy", np.array(rows, "float16"))
    (tmp_path / "img_emb_000003.npy").write_bytes(b"")
    plan = align.plan_alignment(
        *make_input_dfs(spark, [*VALID_ROWS, (2, 0, "40000", nan)])
    )
    before = snapshot_file_versions(tmp_path)
    actions_df = maintain.repair_store(plan, store).select("img_shard", "action")
    assert_rows_equal(
        actions_df,
        [(1, "keep"), (2, "rewrite"), (3, "create"), (4, "keep"), (9, "orphan")],
    )
    assert find_changed_files(tmp_path, before) == {
        "img_emb_000002.npy",
        "img_emb_000003.npy",
    }
    assert {row.action for row in maintain.repair_store(plan, store).collect()} == {
        "keep",
        "orphan",
    }


def test_upsert_rewrites_only_affected_shards_and_is_idempotent(spark, store, tmp_path):
    np.save(tmp_path / "img_emb_000001.npy", [[0.1], [0.2]])
    np.save(tmp_path / "img_emb_000002.npy", [[0.3]])
    now = datetime(2024, 3, 1)
    deliveries = [
        (1, "10001", [5.0]),
        (2, "10003", [6.0]),
        (3, "20000", None),
        (4, "x", [7.0]),
        (4, "x", [7.0]),
    ]
    feed_df = spark.createDataFrame(
        [(*row, now, now) for row in deliveries], FEED_SCHEMA
    )
    before = snapshot_file_versions(tmp_path)
    for _ in range(2):
        result = maintain.upsert_deliveries(feed_df, store)
        assert load_arrays(tmp_path) == {
            "img_emb_000001.npy": [[0.1], [5], [0], [6]],
            "img_emb_000002.npy": [[0.3]],
        }
    assert find_changed_files(tmp_path, before) == {"img_emb_000001.npy"}
    assert_rows_equal(
        result.quarantine.select("delivery_id", "reason"),
        [(3, "no_vector"), (4, "bad_key")],
    )


def test_aligned_metadata_row_position_matches_image_index(spark, tmp_path):
    metadata_df, vectors_df = make_input_dfs(spark, VALID_ROWS)
    align.align_metadata(
        metadata_df,
        align.plan_alignment(metadata_df, vectors_df),
        str(tmp_path),
        columns=["caption"],
    )
    assert len(list(tmp_path.iterdir())) == 3
    assert pq.read_table(tmp_path / "metadata_000001.parquet")[
        "caption"
    ].to_pylist() == ["2.0", None, "1.0"]


def test_large_shards_are_written_and_patched_in_blocks(spark, store, tmp_path):
    def make_sparse_df(values):
        return spark.createDataFrame(
            [(0, index, [value] * 512) for index, value in values.items()], SLOT_SCHEMA
        )

    initial = {1: 1.0, 4095: 2.0, 4096: 3.0, 13_000: 4.0}
    updates = {0: 5.0, 4096: 6.0, 18_000: 7.0}
    store.write(make_sparse_df(initial))
    store.patch(make_sparse_df(updates))
    expected = np.zeros((18_001, 512), "float32")
    for index, value in (initial | updates).items():
        expected[index] = value
    np.testing.assert_array_equal(np.load(tmp_path / "img_emb_000000.npy"), expected)
    assert_rows_equal(
        store.read_slots(make_sparse_df(initial | updates).drop("embedding")),
        make_sparse_df(initial | updates).collect(),
    )


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([(0, 0, [1.0]), (0, 0, [2.0])], "several vectors"),
        ([(0, 0, [1.0]), (0, 1, [1.0, 2.0])], "differ in length"),
        ([(0, 0, [1.0]), (0, 1, None)], "is null"),
    ],
)
def test_write_rejects_invalid_vectors_and_leaves_no_file(
    spark, store, tmp_path, rows, complaint
):
    with pytest.raises(PythonException, match=complaint):
        store.write(spark.createDataFrame(rows, SLOT_SCHEMA))
    assert load_arrays(tmp_path) == {}


def test_write_raises_on_rows_outside_layout(spark, store):
    layout_df = spark.createDataFrame([(0, 1)], "img_shard bigint, n_slots bigint")
    with pytest.raises(PythonException, match="outside the planned files"):
        store.write(
            spark.createDataFrame([(0, 0, [1.0]), (0, 10**6, [2.0])], SLOT_SCHEMA),
            layout=layout_df,
        )


def test_export_and_reorder_round_trip(spark, tmp_path):
    rows = [
        (int(name[8:14]), i, [float(v[0])])
        for name, vectors in SHARDS.items()
        for i, v in enumerate(vectors)
    ]
    stored_df = spark.createDataFrame([*rows, (3, 10_000, [9.0])], SLOT_SCHEMA)
    assert_rows_equal(
        export.export_store(stored_df, str(tmp_path)).left_out, [(3, 10_000)]
    )
    reorder_folder(spark, *delivery_folders(str(tmp_path)), str(tmp_path / "again"))
    assert load_arrays(tmp_path / "again") == SHARDS
    with pytest.raises(OutputExistsError):
        export.export_store(stored_df, str(tmp_path))


def test_rebalance_writes_all_pairs_including_empty_ones(spark, tmp_path):
    metadata_df = make_input_dfs(spark, [*VALID_ROWS, (5, 70, "50000", 5.0)])[0]
    vectors_df = make_input_dfs(spark, VALID_ROWS)[1]
    result = export.rebalance_pairs(
        metadata_df.filter("image_path <> '10000'"), vectors_df, str(tmp_path), 4
    )
    assert_rows_equal(result.left_out, [(0, 1, False), (5, 70, True)])
    for file_id, expected in enumerate([[1], [3], [4], []]):
        array = np.load(tmp_path / "img_emb" / f"img_emb_{file_id}.npy")
        captions = pq.read_table(tmp_path / "metadata" / f"metadata_{file_id}.parquet")[
            "caption"
        ].to_pylist()
        assert (
            array[:, 0].tolist() == [float(caption) for caption in captions] == expected
        )


def test_rebalance_preserves_null_keys_and_duplicate_metadata_rows_in_order(
    spark, cramped, tmp_path
):
    rows = [
        (0, -3, None),
        (0, 1, ""),
        (0, 9, "twice"),
        (0, 9, "twice"),
        (2, 0, "twice"),
        (2, 10**6, None),
    ]
    metadata_df = spark.createDataFrame(
        rows[::-1], "file_id int, row_pos int, image_path string"
    )
    vectors = [
        (*position, [float(position[1])])
        for position in {row[:2] for row in rows} | {(0, 2), (None, 0)}
    ]
    vectors = spark.createDataFrame(
        vectors, "file_id bigint, row_pos bigint, embedding array<float>"
    )
    export.rebalance_pairs(metadata_df, vectors, str(tmp_path), 2)
    for file_id, expected in enumerate([rows[:3], rows[3:]]):
        written = pq.read_table(
            tmp_path / "metadata" / f"metadata_{file_id}.parquet"
        ).to_pydict()
        assert list(written) == ["source_file_id", "source_row_pos", "image_path"]
        assert list(zip(*written.values())) == expected
        assert np.load(tmp_path / "img_emb" / f"img_emb_{file_id}.npy").tolist() == [
            [row[1]] for row in expected
        ]


def test_rebalance_accepts_empty_input_and_rejects_duplicate_vectors(spark, tmp_path):
    metadata_df, vectors_df = make_input_dfs(spark, VALID_ROWS)
    empty_result = export.rebalance_pairs(
        metadata_df.limit(0), vectors_df, str(tmp_path / "empty"), 2
    )
    assert_rows_equal(
        empty_result.written.select("file_id", "n_rows"), [(0, 0), (1, 0)]
    )
    with pytest.raises(PythonException, match="declared 2 rows"):
        export.rebalance_pairs(
            metadata_df, vectors_df.union(vectors_df), str(tmp_path / "doubled"), 2
        )


@pytest.mark.parametrize("by_digest", [True, False])
def test_matching_nan_fails_verification_unless_equal_nan_is_set(spark, by_digest):
    source_dfs = make_input_dfs(
        spark, [(0, 0, "10000", nan), (0, 1, "10001", -0.0), (0, 2, "10002", 0.1)]
    )
    stored_df = spark.createDataFrame(
        [(1, 0, [nan]), (1, 1, [0.0]), (1, 2, [0.1])],
        SLOT_SCHEMA.replace("float", "double"),
    )
    for equal_nan, expected_errors in ((False, [(0,), (2,)]), (True, [(2,)])):
        result = verify_alignment(
            *source_dfs,
            stored_df,
            index_width=4,
            equal_nan=equal_nan,
            by_digest=by_digest,
        )
        assert_rows_equal(result.errors.select("row_pos"), expected_errors)
