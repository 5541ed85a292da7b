"""Tests for streaming jobs under crashes, batch replays and out-of-order input."""

from datetime import datetime, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shardalign import Inference, LinearEncoder, ShardStore
from shardalign.operators.deliveries import FEED_SCHEMA
from shardalign.runtime.tasks import map_partitions
from shardalign.sinks import files
from shardalign.sources import parts
from shardalign.streaming import base, ledger
from shardalign.streaming.feed import (
    FeedAligner,
    HourlyIngestionMetrics,
    ShardProgressTracker,
)
from shardalign.streaming.files import (
    ARRIVALS_SCHEMA,
    FileReorderer,
    PairWatcher,
    TarEmbedder,
    watch_folder,
)
from tests.support.files import (
    snapshot_file_versions,
    load_arrays,
    ppm_bytes,
    find_changed_files,
    tar_bytes,
    write_delivery,
    write_files,
)
from tests.support.rows import assert_rows_equal

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends (id, key, minutes past noon) deliveries to a feed and returns its stream."""

    def append_deliveries(*deliveries):
        rows = [
            (
                delivery_id,
                key,
                [float(delivery_id)],
                NOON + timedelta(minutes=minutes),
                NOON,
            )
            for delivery_id, key, minutes in deliveries
        ]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return spark.readStream.schema(FEED_SCHEMA).parquet(str(tmp_path / "feed"))

    return append_deliveries


@pytest.fixture
def reorder(spark, tmp_path):
    """Return a helper that writes key/vector file pairs and runs a ``FileReorderer`` on them.

    The helper emits each file's arrival event twice and returns the job once it has caught up.
    """

    def run_reorderer(pairs, index_width=2):
        folders = write_delivery(tmp_path / "landed", pairs)
        store = ShardStore(spark, str(tmp_path / "aligned"))
        arrival_events = [
            (str(path), path.stat().st_size, NOON)
            for path in (tmp_path / "landed").glob("*/*")
        ]
        spark.createDataFrame(arrival_events * 2, ARRIVALS_SCHEMA).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        job = FileReorderer(
            *folders,
            store,
            str(tmp_path / "state"),
            row_shape=[1],
            index_width=index_width,
        )
        job.catch_up(
            spark.readStream.schema(ARRIVALS_SCHEMA).parquet(str(tmp_path / "inbox"))
        )
        return job

    return run_reorderer


def fail_before_commit(job, stream):
    """Run the next micro-batch and fail after its writes finish but before Spark commits it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.catch_up(stream)


def test_replayed_batch_is_not_double_counted(spark, deliver, tmp_path):
    metrics = HourlyIngestionMetrics(spark, str(tmp_path / "a"))
    progress = ShardProgressTracker(spark, str(tmp_path / "b"))
    stream = deliver((1, "10000", 0), (2, "10002", 70))
    for job in (metrics, progress):
        job.catch_up(stream)
    assert_rows_equal(progress.shards(), [(1, 2, 2, 2, 1, 1, NOON)])

    stream = deliver((1, "10000", 0), (3, "10001", 59))
    for job in (metrics, progress):
        fail_before_commit(job, stream)
        job.catch_up(stream)
    assert_rows_equal(progress.shards(), [(1, 3, 3, 2, 0, 3, NOON)])
    assert_rows_equal(
        metrics.hours(),
        [(NOON, 2, 1, 0, 0, 0), (NOON + timedelta(hours=1), 1, 0, 0, 0, 0)],
    )


def test_stale_delivery_is_ignored_and_does_not_rewrite_shard(spark, deliver, tmp_path):
    output_dir = tmp_path / "aligned"
    job = FeedAligner(ShardStore(spark, str(output_dir)), str(tmp_path / "state"))
    job.catch_up(deliver((1, "10001", 30), (2, "20000", 30)))
    before = snapshot_file_versions(output_dir)

    stream = deliver((3, "10001", 10), (4, "20000", 30), (5, "20002", 0), (6, "bad", 0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ledger, "write_parquet_shards")
        job.catch_up(stream)
    job.catch_up(stream)
    assert load_arrays(output_dir) == {
        "img_emb_000001.npy": [[0], [1]],
        "img_emb_000002.npy": [[4], [0], [5]],
    }
    assert find_changed_files(output_dir, before) == {"img_emb_000002.npy"}
    assert_rows_equal(job.winners().select("delivery_id"), [(1,), (4,), (5,)])
    assert_rows_equal(
        job.quarantine().select("delivery_id", "reason"), [(6, "bad_key")]
    )


def test_watched_folders_are_reordered_as_pairs_complete(spark, tmp_path):
    folders = write_delivery(
        tmp_path, {5: [("100", [5]), ("101", [5]), ("200", [5])], 6: [("bad", [6])]}
    )
    write_delivery(tmp_path / "late", {1: [("101", [1]), ("103", [1])]})
    output_dir = tmp_path / "aligned"
    job = FileReorderer(
        *folders,
        ShardStore(spark, str(output_dir)),
        str(tmp_path / "state"),
        row_shape=[1],
        index_width=2,
    )
    stream = watch_folder(spark, folders[0]).union(watch_folder(spark, folders[1]))

    def add_late_file(name):
        write_files(tmp_path, {name: (tmp_path / "late" / name).read_bytes()})

    add_late_file("img_emb/img_emb_1.npy")
    job.catch_up(stream)
    assert_rows_equal(job.waiting().select("file_id", "side"), [(1, "embedding")])
    before = snapshot_file_versions(output_dir)

    add_late_file("metadata/metadata_1.parquet")
    fail_before_commit(job, stream)
    job.catch_up(stream)
    assert load_arrays(output_dir) == {
        "img_emb_000001.npy": [[5], [1], [0], [1]],
        "img_emb_000002.npy": [[5]],
    }
    assert find_changed_files(output_dir, before) == {"img_emb_000001.npy"}
    assert_rows_equal(
        job.report().select("file_id", "reason"), [(1, "ok"), (5, "ok"), (6, "bad_key")]
    )
    assert job.waiting().isEmpty()


@pytest.mark.parametrize(("index_width", "n_tasks"), [(2, 1), (7, 4)])
def test_batch_task_counts_scale_with_input_files_and_rewritten_shards(
    reorder, monkeypatch, index_width, n_tasks
):
    task_counts = []

    def record_task_count(df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return map_partitions(df, *args)

    for module in (files, parts):
        monkeypatch.setattr(module, "map_partitions", record_task_count)
    reorder({1: [("10000000", [1])]}, index_width)
    scan_task_count, *rewrite_task_counts = task_counts
    assert (scan_task_count, set(rewrite_task_counts)) == (1, {n_tasks})


def test_reorderer_handles_null_keys_duplicates_and_batch_without_valid_pairs(
    reorder, tmp_path
):
    assert reorder({1: [(None, [1]), ("100", [1])], 2: []}).placements().isEmpty()
    job = reorder({3: [("101", [3]), ("101", [4])], 4: [("101", [5]), ("200", [6])]})
    assert_rows_equal(
        job.report().select("reason"),
        [("bad_key",), ("bad_embeddings",), ("ok",), ("ok",)],
    )
    assert_rows_equal(job.placements(), [(1, 1, 3, 0), (2, 0, 4, 1)])
    assert load_arrays(tmp_path / "aligned") == {
        "img_emb_000001.npy": [[0], [3]],
        "img_emb_000002.npy": [[6]],
    }


def test_version_store_reads_many_shards_into_few_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    version_store = ledger.SlotVersionStore(
        spark, str(tmp_path), "version bigint", F.greatest
    )
    updates_df = spark.range(40).selectExpr(
        "id AS img_shard", "id % 3 AS img_index", "-id AS version"
    )
    version_store.settle(updates_df, Mock())
    write_files(tmp_path, {".unfinished.tmp": b""})
    assert_rows_equal(version_store.winners(), updates_df.collect())
    assert version_store.winners().rdd.getNumPartitions() == 4


def test_each_new_archive_is_embedded_into_exactly_one_pair(spark, tmp_path):
    def add_archives(*names):
        write_files(
            tmp_path / "images",
            {f"{n}.tar": tar_bytes([(f"{n}.ppm", ppm_bytes(2, 2))]) for n in names},
        )
        return watch_folder(spark, str(tmp_path / "images"))

    job = TarEmbedder(
        spark,
        str(tmp_path / "out"),
        str(tmp_path / "state"),
        Inference(LinearEncoder(np.eye(3))),
    )
    job.catch_up(add_archives("c"))
    before = snapshot_file_versions(tmp_path / "out")
    stream = add_archives("a", "b %20")
    fail_before_commit(job, stream)
    job.catch_up(stream)
    pairs = [
        (row.file_id, row.tar_path.rpartition("/")[2], row.n_rows)
        for row in job.pairs().collect()
    ]
    assert_rows_equal(pairs, [(0, "c.tar", 1), (1, "a.tar", 1), (2, "b %20.tar", 1)])
    assert find_changed_files(tmp_path / "out", before, "*.npy") == {
        "img_emb_1.npy",
        "img_emb_2.npy",
    }


def test_file_arrival_events_are_deduplicated(spark, tmp_path):
    write_files(tmp_path, {"0.tar": tar_bytes([])})
    arrival_events = [
        (str(tmp_path / name), 1, NOON)
        for name in ("0.tar", "e/e_0.npy", "m/m_0.parquet")
    ]
    watcher = PairWatcher(
        spark, str(tmp_path / "e"), str(tmp_path / "m"), str(tmp_path / "a")
    )
    embedder = TarEmbedder(
        spark,
        str(tmp_path / "out"),
        str(tmp_path / "b"),
        Inference(LinearEncoder(np.eye(3))),
    )
    for _ in range(2):
        spark.createDataFrame(arrival_events * 2, ARRIVALS_SCHEMA).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        for job in (watcher, embedder):
            job.catch_up(
                spark.readStream.schema(ARRIVALS_SCHEMA).parquet(
                    str(tmp_path / "inbox")
                )
            )
    assert_rows_equal(watcher.pairs(), [(0, NOON, NOON, NOON, 0, "paired")])
    assert embedder.pairs().count() == 1


def test_change_log_compacts_segments_and_overwrites_replayed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(base, "SEGMENTS_PER_MERGE", 3)
    change_log = base.ChangeLog(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    assert change_log.current().isEmpty()
    for batch_id in [*range(10), 9]:
        change_log.append(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id}L AS value"
            ),
            batch_id,
        )
    assert_rows_equal(change_log.current(), [(n, min(n, 9)) for n in range(11)])
    assert (
        len({path.rpartition("/")[0] for path in change_log.current().inputFiles()})
        == 2
    )
    assert_rows_equal(
        change_log.matching(spark.range(5, 20, 4), before=9), [(5, 5), (9, 8)]
    )
