"""Tests for reader error reporting and for row consistency when files are read in splits."""

import csv
import io
import random
import tarfile

import pytest

from shardalign.runtime import storage
from shardalign.sources.metadata import MetadataValidator
from tests.support.files import parquet_bytes


def problems(scan):
    return {
        path.rpartition("/")[2]: problem for path, problem in scan.problems.collect()
    }


def test_storage_error_is_not_reported_as_corrupt_file(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    monkeypatch.setattr(
        storage,
        "open_file",
        lambda path: FailingStream(parquet_bytes({"key": ["100"]})),
    )
    with pytest.raises(RuntimeError, match="storage failed"):
        list(MetadataValidator("metadata_0.parquet", {"part": 0, "n_parts": 1}).keys())
