"""Temporary configuration overrides and the pytest marker that specifies a test's query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shardalign.operators import graph, joins, placement
from shardalign.sinks import files


def parametrize_query(query_fn: Callable) -> pytest.MarkDecorator:
    """Mark a test to receive the result of ``query_fn`` as its ``rows`` argument."""
    return pytest.mark.query(run=query_fn)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cramped_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower size thresholds so that small inputs exercise the large-input code paths."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 4)
        patch.setattr(joins, "PROBE_BITS", 1)
        patch.setattr(graph, "BLOCK_EDGES", 16)
        patch.setattr(placement, "BLOCK_ROWS", 8)
        patch.setattr(files, "PART_ROWS", 12)
        yield
