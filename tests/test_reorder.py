"""Tests for reordering and verifying folders. Output is read with NumPy rather than the library's own reader."""

import json

import numpy as np
import pytest

from shardalign import (
    DeliveryError,
    DeliveryFormat,
    OutputExistsError,
    reorder_folder,
    verify_folder,
)
from tests.support.files import (
    snapshot_file_versions,
    load_arrays,
    npy_bytes,
    parquet_bytes,
    find_changed_files,
    write_delivery,
    write_files,
)
from tests.support.rows import assert_rows_equal

PAIRS = {
    0: [
        ("0000103", [1, 2]),
        ("0000002", [3, 4]),
        ("0000000", [5, 6]),
        ("0000101", [7, 8]),
    ],
    1: [("0000201", [9, 10]), ("0000200", [11, 12])],
}
SHARDS = {
    "img_emb_00000.npy": [[5, 6], [0, 0], [3, 4]],
    "img_emb_00001.npy": [[0, 0], [7, 8], [0, 0], [1, 2]],
    "img_emb_00002.npy": [[11, 12], [9, 10]],
}


@pytest.fixture
def folders(tmp_path):
    return write_delivery(tmp_path, PAIRS)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "aligned"


@pytest.fixture
def reorder(spark, tmp_path, output):
    def run_reorder(**options):
        paths = (
            str(path) for path in (tmp_path / "img_emb", tmp_path / "metadata", output)
        )
        return reorder_folder(
            spark, *paths, **{"index_width": 2, "output_shard_width": 5, **options}
        )

    return run_reorder


def test_reorder_fills_gaps_and_passes_verification(spark, reorder, folders, output):
    reorder()
    assert load_arrays(output) == SHARDS
    assert verify_folder(spark, *folders, str(output)).passed


def test_verification_reports_only_missing_and_mismatched_rows(spark, folders, output):
    output.mkdir()
    np.save(output / "img_emb_1.npy", np.array(SHARDS["img_emb_00001.npy"][:2], ">f8"))
    np.save(
        output / "img_emb_2.npy", np.array(SHARDS["img_emb_00002.npy"][::-1], "<f2")
    )
    verification = verify_folder(spark, *folders, str(output))
    assert (verification.passed, verification.n_errors) == (False, 5)
    assert_rows_equal(
        verification.errors,
        [
            (0, 0, 1, 3, "missing_slot"),
            (0, 1, 0, 2, "missing_shard"),
            (0, 2, 0, 0, "missing_shard"),
            (1, 0, 2, 1, "mismatch"),
            (1, 1, 2, 0, "mismatch"),
        ],
    )


def test_empty_or_incomplete_verification_fails(
    spark, reorder, folders, tmp_path, output
):
    with pytest.raises(FileNotFoundError, match="aligned"):
        verify_folder(spark, *folders, str(output))
    reorder()
    write_delivery(tmp_path, {5: [("oops", [9, 9])]})
    partial_result = verify_folder(spark, *folders, str(output))
    assert (
        partial_result.passed,
        partial_result.n_errors,
        partial_result.n_checked_rows,
    ) == (False, 0, 6)
    assert_rows_equal(partial_result.unchecked_pairs, [(5, "bad_key")])
    empty_result = verify_folder(spark, str(tmp_path), str(tmp_path), str(output))
    assert (
        empty_result.passed,
        empty_result.n_checked_rows,
        empty_result.n_unchecked_pairs,
    ) == (False, 0, 0)


def test_preserves_row_shape_per_shard_and_reports_conflicts(
    spark, reorder, folders, tmp_path, output
):
    write_delivery(tmp_path, {6: [("0000601", [1, 2, 3])]})
    reorder()
    assert load_arrays(output) == SHARDS | {"img_emb_00006.npy": [[0, 0, 0], [1, 2, 3]]}
    assert verify_folder(spark, *folders, str(output)).passed

    write_delivery(tmp_path, {7: [("0000601", [7]), ("0000700", [8])]})
    result = reorder(overwrite=True)
    assert_rows_equal(result.conflicts, [(6, [1], [3])])
    assert_rows_equal(result.manifest.select("img_shard"), [(0,), (1,), (2,), (7,)])


@pytest.mark.parametrize("max_home_bytes", [0, 1 << 20])
def test_supports_numeric_file_names_int_dtypes_and_position_column(
    spark, reorder, tmp_path, output, max_home_bytes
):
    pairs = {
        "00000": (
            np.array([[2**62 + 1], [-3]]),
            {"key": ["100", "102"], "place": [1, 0]},
        ),
        "x_1": (np.array([[200], [7]], "u1"), {"key": ["201", "300"]}),
        "2": (np.array([[-0.5]], "f2"), {"key": ["301"], "place": ["not a number"]}),
        "3": (np.array([[1]], "i1"), {"key": ["400"], "place": [1]}),
    }
    for name, (array, columns) in pairs.items():
        write_files(tmp_path, {f"img_emb/{name}.npy": npy_bytes(array)})
        write_files(tmp_path, {f"metadata/{name}.parquet": parquet_bytes(columns)})
    fmt = DeliveryFormat(bare_numbers=True, integers=True, position_column="place")
    result = reorder(form=fmt, max_home_bytes=max_home_bytes)
    assert [
        (np.load(path).dtype.name, np.load(path).tolist())
        for path in sorted(output.iterdir())
    ] == [
        ("int64", [[-3], [0], [2**62 + 1]]),
        ("uint8", [[0], [200]]),
        ("float16", [[7], [-0.5]]),
    ]
    assert_rows_equal(
        result.report.filter("NOT success").select("file_id", "reason"),
        [(3, "bad_position")],
    )

    np.save(
        output / "img_emb_00001.npy", np.load(output / "img_emb_00001.npy").astype("f8")
    )
    verification = verify_folder(
        spark,
        f"{tmp_path}/img_emb",
        f"{tmp_path}/metadata",
        str(output),
        index_width=2,
        form=fmt,
    )
    assert_rows_equal(verification.errors, [(0, 0, 1, 2, "mismatch")])


def test_unrecognized_file_does_not_affect_pairing(reorder, folders, tmp_path, output):
    write_files(tmp_path, {"img_emb/img_emb_0.npy.superseded": b""})
    reorder(strict=True)
    assert load_arrays(output) == SHARDS


@pytest.mark.parametrize("max_home_bytes, n_homes", [(0, 0), (1 << 20, 2)])
def test_shard_merges_rows_from_all_files_using_widest_dtype(
    reorder, tmp_path, output, max_home_bytes, n_homes
):
    write_delivery(
        tmp_path,
        {2: [("100", [1]), ("102", [2]), ("102", [8]), ("200", [3])]},
        "float16",
    )
    write_delivery(
        tmp_path, {10: [("103", [0.1]), ("100", [9]), ("309", [4])]}, "float64"
    )
    result = reorder(max_home_bytes=max_home_bytes)
    assert result.manifest.filter("home_id IS NOT NULL").count() == n_homes
    assert load_arrays(output) == {
        "img_emb_00001.npy": [[1], [0], [2], [0.1]],
        "img_emb_00002.npy": [[3]],
        "img_emb_00003.npy": [[0]] * 9 + [[4]],
    }
    assert [np.load(path).dtype.name for path in sorted(output.iterdir())] == [
        "float64",
        "float16",
        "float64",
    ]


def test_preserves_tensor_shape_when_padding_and_casting(reorder, tmp_path, output):
    tensor = np.arange(6).reshape(2, 3)
    write_delivery(tmp_path, {0: [("101", tensor)]})
    reorder(shard_size=4, dtype="float16")
    expected = np.array([0 * tensor, tensor, 0 * tensor, 0 * tensor], "float16")
    np.testing.assert_array_equal(
        np.load(output / "img_emb_00001.npy"), expected, strict=True
    )


def test_skips_failed_pairs_and_saves_report(spark, reorder, folders, tmp_path, output):
    write_delivery(
        tmp_path,
        {5: [("0000001", [9, 9]), ("oops", [9, 9])], 6: [("0000600", [1, 2, 3])]},
    )
    result = reorder(row_shape=[2], reports=str(tmp_path / "reports"))
    assert load_arrays(output) == SHARDS
    assert (result.n_succeeded, result.n_failed) == (2, 2)
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert json.loads((report_dir / "summary.json").read_text()) == {
        "n_succeeded": 2,
        "n_failed": 2,
    }
    failed_df = spark.read.parquet(str(report_dir / "pairs" / "success=false"))
    assert_rows_equal(
        failed_df.select("file_id", "reason"), [(5, "bad_key"), (6, "bad_embeddings")]
    )


@pytest.mark.parametrize(
    "extra, options, complaint",
    [
        ([("oops", [1, 1])], {"strict": True}, "1 pairs failed"),
        ([("0000205", [1, 1, 1])], {"strict": True}, "1 shards mix row shapes"),
        ([("0000200", [1, 1])], {"strict": True}, "2 rows claim index 0 of shard 2"),
        ([("0000304", [1, 1])], {"shard_size": 4}, "index 4 of shard 3 does not fit"),
        (
            [("0000304", [1, 1])],
            {"index_width": 4, "max_shard_rows": 300},
            "index 304 of shard 0 does not fit",
        ),
    ],
)
def test_validation_errors_are_raised_before_writing(
    reorder, folders, tmp_path, output, extra, options, complaint
):
    write_delivery(tmp_path, {3: extra})
    with pytest.raises(DeliveryError, match=complaint):
        reorder(**options)
    assert not output.exists()


def test_unpaired_files_abort_the_run(reorder, folders, tmp_path, output):
    np.save(tmp_path / "img_emb" / "img_emb_7.npy", np.ones((1, 2)))
    with pytest.raises(DeliveryError, match="7 is unpaired: no_metadata"):
        reorder()
    assert not output.exists()


def test_missing_input_folder_raises(reorder):
    with pytest.raises(FileNotFoundError, match="img_emb"):
        reorder()


def test_limit_selects_pairs_in_numeric_order(reorder, tmp_path, output):
    write_delivery(
        tmp_path, {file_id: [(f"{file_id}00", [file_id])] for file_id in (2, 10, 11)}
    )
    with pytest.raises(ValueError, match="negative"):
        reorder(limit=-1)
    assert reorder(limit=0).report.isEmpty()
    assert [row.file_id for row in reorder(limit=1).report.collect()] == [2]
    assert load_arrays(output) == {"img_emb_00002.npy": [[2]]}


def test_overwrite_replaces_only_written_shards(reorder, folders, output):
    output.mkdir()
    for shard in ("00002", "00009"):
        np.save(output / f"img_emb_{shard}.npy", np.ones((5, 2)))
    before = snapshot_file_versions(output)
    with pytest.raises(OutputExistsError, match="another shard width"):
        reorder(overwrite=True, output_shard_width=6)
    reorder(overwrite=True)
    assert find_changed_files(output, before) == set(SHARDS)
    assert load_arrays(output) == SHARDS | {"img_emb_00009.npy": [[1, 1]] * 5}
