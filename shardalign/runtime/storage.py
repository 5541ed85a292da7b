"""File access from inside tasks, for local paths and the URIs that ``pyarrow.fs`` knows."""

from __future__ import annotations

import io
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import Any

import pyarrow as pa
from pyarrow import fs

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)?", re.DOTALL)

# Hadoop URI schemes that Arrow knows under another name.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BUFFER_BYTES = 1 << 20


def has_scheme(path: str) -> bool:
    """Whether ``path`` names its file system, as ``s3a://bucket/key`` does."""
    return _URI.fullmatch(path) is not None


def join(folder: str, *names: str) -> str:
    """The path of ``names`` below ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def exists(path: str) -> bool:
    """Whether a file or folder is at ``path``."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.get_file_info(location).type != fs.FileType.NotFound


def is_file(path: str) -> bool:
    """Whether a file is at ``path``."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.get_file_info(location).is_file


def size(path: str) -> int:
    """The bytes of the file at ``path``."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.get_file_info(location).size


def make_folder(path: str) -> None:
    """Create the folder ``path`` and its parents, unless they exist."""
    filesystem, location = _resolve_filesystem(path)
    filesystem.create_dir(location)


def list_folder(folder: str) -> Iterator[tuple[str, int | None]]:
    """Name and size of each file directly in ``folder``, empty and hidden ones included; a subfolder has no size."""
    filesystem, location = _resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from (
            (entry.base_name, entry.size)
            for entry in filesystem.get_file_info(fs.FileSelector(location))
        )
        return
    with os.scandir(location) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.name, None if entry.is_dir() else entry.stat().st_size


def open_file(path: str) -> pa.NativeFile:
    """Open ``path`` for reading at any offset."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_input_file(location)


def open_buffered(path: str, buffer_bytes: int = _BUFFER_BYTES) -> io.BufferedReader:
    """Open ``path`` for many small reads that mostly move forward."""
    return io.BufferedReader(open_file(path), buffer_bytes)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under ``path`` whole or not at all.

    Each attempt writes to a hidden name of its own and renames it on success, so failed,
    retried and speculative tasks never expose a partial file or disturb one another.
    """
    filesystem, location = _resolve_filesystem(path)
    folder = posixpath.dirname(location)
    attempt = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
    if filesystem.get_file_info(folder).type == fs.FileType.NotFound:
        filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            attempt, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(attempt, location)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(attempt)
        raise


def quarantine_file(path: str) -> None:
    """Keep the bytes of ``path`` under a new name that no reader takes for data. Safe to repeat."""
    filesystem, location = _resolve_filesystem(path)
    with suppress(FileNotFoundError):
        filesystem.move(location, f"{location}.{uuid.uuid4().hex[:8]}.superseded")


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """A new folder below ``parent``, which is removed with its content on leaving."""
    folder = join(parent, f"temporary-{uuid.uuid4().hex}")
    make_folder(folder)
    try:
        yield folder
    finally:
        release(folder)


def release(folder: str) -> None:
    """Remove a scratch ``folder`` that this run has made, if it is still there."""
    filesystem, location = _resolve_filesystem(folder)
    with suppress(OSError):
        filesystem.delete_dir(location)


def read_json(path: str) -> Any:
    """The value in a small JSON file."""
    with open_file(path) as file:
        return json.loads(file.read())


def write_json(path: str, value: Any) -> None:
    """Publish ``value`` as a small JSON file."""
    with publish(path) as stream:
        stream.write(json.dumps(value, indent=2).encode())


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Only scheme and authority are read as a URI, so names may hold ``%``, ``#`` or spaces."""
    uri = _URI.fullmatch(path)
    if uri is None:
        return fs.LocalFileSystem(), path
    scheme, authority, location = uri.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    filesystem, root = _connect(scheme, authority)
    return filesystem, root.rstrip("/") + location


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
