"""Scratch space in the cluster's shared storage.

Jobs checkpoint here to truncate their lineage, so that losing an executor recomputes one stage rather
than the whole run. The location is set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import logging
import os
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shardalign.runtime import storage

_log = logging.getLogger(__name__)

# Scratch folders created so far in the innermost ``transient_scratch`` context.
_transient_paths: ContextVar[list[str] | None] = ContextVar("transient", default=None)


def qualify_path(spark: SparkSession, path: str | os.PathLike[str]) -> str:
    """Fully qualify ``path`` so that Spark and Python tasks on any node resolve it to the same location."""
    path = os.fspath(path)
    if storage.has_scheme(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"paths on {default_fs} must be absolute, got {path!r}")
    return default_fs.rstrip("/") + path


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder, which lasts as long as the process; a cluster
    must name a shared one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="shardalign-")
            atexit.register(storage.release, folder)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


@contextmanager
def transient_scratch() -> Iterator[None]:
    """Delete the checkpoints and scratch workspaces created in this context on exit. Do not read them afterwards."""
    scratch_paths: list[str] = []
    token = _transient_paths.set(scratch_paths)
    try:
        yield
    finally:
        _transient_paths.reset(token)
    for folder in scratch_paths:
        storage.release(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scratch_paths := _transient_paths.get()) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def checkpoint_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and compute ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


def checkpoint_and_count(df: DataFrame, column: str = "*") -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and count the rows, or the non-null values in ``column``."""
    checkpointed_df, metrics = checkpoint_and_measure(df, n=F.count(column))
    return checkpointed_df, metrics["n"]


def save_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, optionally partitioned by ``split_by``, and read it back."""
    df.write.parquet(path, partitionBy=split_by)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df if split_by is None else saved_df.select(*df.columns)


class Workspace:
    """A new folder for the tables of one run, under ``parent`` or, by default, the shared folder.

    Each run gets its own workspace, so nothing in it ever has to be overwritten.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        root = (
            get_shared_folder(spark) if parent is None else qualify_path(spark, parent)
        )
        self.folder = storage.join(root, f"{label}-{timestamp}-{uuid.uuid4().hex[:8]}")
        if parent is None and (scratch_paths := _transient_paths.get()) is not None:
            scratch_paths.append(self.folder)

    def path(self, *names: str) -> str:
        """Join ``names`` onto the workspace folder."""
        return storage.join(self.folder, *names)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and return the written table."""
        return save_table(df, self.path(name))

    def save_and_measure(
        self,
        name: str,
        df: DataFrame,
        split_by: str | None = None,
        **aggregates: Column,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``df`` like :meth:`save` and compute ``aggregates`` over all rows in the same pass."""
        observation = Observation()
        observed_df = df.observe(
            observation, *(expr.alias(label) for label, expr in aggregates.items())
        )
        return save_table(observed_df, self.path(name), split_by), observation.get

    def save_and_count(
        self, name: str, df: DataFrame, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Write ``df`` like :meth:`save` and count the rows matching each of the ``conditions``."""
        return self.save_and_measure(
            name, df, **{label: F.count_if(cond) for label, cond in conditions.items()}
        )

    def pin(self, **metadata: object) -> None:
        """Record this workspace and ``metadata`` as current in the parent folder, for :func:`read_pinned_workspace`."""
        parent, name = posixpath.split(self.folder)
        storage.write_json(
            storage.join(parent, "current.json"), {"workspace": name, **metadata}
        )

    def save_summary(self, **metrics: object) -> None:
        """Log the run's few key figures and keep them as ``summary.json``."""
        _log.info("%s: %s", self.folder, metrics)
        storage.write_json(self.path("summary.json"), metrics)


def read_pinned_workspace(parent: str) -> dict[str, Any] | None:
    """Return the restart metadata of the workspace last pinned in ``parent``, if any, with its path as ``workspace``."""
    pointer_path = storage.join(parent, "current.json")
    if not storage.exists(pointer_path):
        return None
    metadata = storage.read_json(pointer_path)
    return metadata | {"workspace": storage.join(parent, metadata["workspace"])}
