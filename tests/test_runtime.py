"""Tests for storage, scratch directories and the Arrow task helpers."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow import fs

from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    add_columns,
    get_conf_bytes,
    merge_batches,
    iter_equal_runs,
)
from shardalign.runtime.workspace import (
    Workspace,
    checkpoint_and_count,
    qualify_path,
    get_shared_folder,
    transient_scratch,
)


def test_failed_write_keeps_original_file_and_removes_temp_file(tmp_path):
    target = tmp_path / "shard.npy"
    target.write_bytes(b"old")
    with pytest.raises(RuntimeError), storage.publish(str(target)) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert [(path, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (target, b"old")
    ]


def test_temporary_folder_cleanup_preserves_sibling_files(tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(RuntimeError), storage.temporary_folder(str(tmp_path)) as folder:
        storage.write_json(storage.join(folder, "deep", "part.json"), 1)
        raise RuntimeError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_concurrent_writes_are_atomic(tmp_path):
    target = tmp_path / "shard.npy"
    with storage.publish(str(target)) as slow_writer:
        slow_writer.write(b"slow ")
        with storage.publish(str(target)) as fast_writer:
            fast_writer.write(b"fast attempt")
            assert not target.exists()
        assert target.read_bytes() == b"fast attempt"
        slow_writer.write(b"attempt")
    assert target.read_bytes() == b"slow attempt"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_file_names_are_not_parsed_as_uris(tmp_path, scheme):
    storage.write_json(f"{scheme}{tmp_path}/a b%20#?.gz", [1])
    assert [name for name, _ in storage.list_folder(f"{scheme}{tmp_path}")] == [
        "a b%20#?.gz"
    ]
    assert storage.read_json(str(tmp_path / "a b%20#?.gz")) == [1]


def test_remote_paths_use_matching_filesystem(tmp_path, monkeypatch):
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        storage, "_connect", lambda scheme, authority: (bucket, authority)
    )
    storage.write_json("s3a://made-up-bucket/run/deep/summary.json", 1)
    assert list(storage.list_folder("s3a://made-up-bucket/run")) == [("deep", None)]
    assert list(storage.list_folder("s3a://made-up-bucket/run/deep")) == [
        ("summary.json", 1)
    ]


def test_transient_scratch_deletes_only_data_created_in_scope(spark, tmp_path):
    scratch_dir, (outer_df, _) = Path(
        get_shared_folder(spark).removeprefix("file:")
    ), checkpoint_and_count(spark.range(3))
    before = set(scratch_dir.iterdir())
    with transient_scratch():
        scratch_df = Workspace(spark, "step").save(
            "rows", checkpoint_and_count(outer_df)[0]
        )
        report_df = Workspace(spark, "report", str(tmp_path)).save("rows", scratch_df)
        assert len(set(scratch_dir.iterdir()) - before) == 2
    assert set(scratch_dir.iterdir()) == before
    assert outer_df.count() == report_df.count() == 3


def test_workspace_uses_unique_folder_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert checkpoint_dir in Workspace(spark, "test").folder
    assert Workspace(spark, "test").folder != Workspace(spark, "test").folder


@pytest.mark.parametrize(
    "master, setting",
    [("yarn", "hdfs://made-up/scratch"), ("local[2]", None), ("yarn", None)],
)
def test_only_local_session_falls_back_to_temporary_folder(master, setting):
    session = Mock(
        **{
            "conf.get.return_value": setting,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    if (master, setting) == ("yarn", None):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)
    else:
        get_shared_folder(session)
        (folder,) = session.sparkContext.setCheckpointDir.call_args.args
        assert folder == setting or Path(folder).is_dir()


def test_unqualified_paths_use_default_filesystem():
    session = Mock(
        **{
            "sparkContext._jsc.hadoopConfiguration.return_value.get.return_value": "hdfs://made-up/"
        }
    )
    assert qualify_path(session, "/data") == "hdfs://made-up/data"
    assert qualify_path(session, "file:/data") == "file:/data"


@pytest.mark.parametrize("n_rows", [0, 5])
def test_checkpoint_and_count(spark, n_rows):
    df, count = checkpoint_and_count(
        spark.range(9).join(spark.range(n_rows).distinct(), "id")
    )
    assert count == df.count() == n_rows


def test_add_columns_keeps_rows_aligned_across_output_chunks(spark, cramped):
    def double_ids(batch):
        for start in range(0, batch.num_rows, 3):
            yield {"twice": batch["id"].to_numpy()[start : start + 3] * 2}

    assert sorted(
        add_columns(spark.range(50), double_ids, "twice bigint").collect()
    ) == [(i, 2 * i) for i in range(50)]


def test_iter_equal_runs_treats_nulls_as_equal():
    assert list(iter_equal_runs(pa.array([None, None, "a", "a", "b"]))) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]


def test_small_batches_are_merged_in_order():
    batches = [
        pa.record_batch({"n": pa.array(range(size), pa.int8())})
        for size in (1, 0, 2, 5, 1, 0)
    ]
    assert [batch["n"].to_pylist() for batch in merge_batches(batches, 3)] == [
        [0, 0, 1],
        [0, 1, 2, 3, 4],
        [0],
    ]


@pytest.mark.parametrize(
    "setting, n_bytes",
    [("-1", -1), ("10485760b", 10 << 20), ("4k", 4096), ("1GB", 1 << 30)],
)
def test_get_conf_bytes_parses_size_strings(spark, configure, setting, n_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == n_bytes
