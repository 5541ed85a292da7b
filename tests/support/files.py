"""Build test files using only NumPy, Arrow and ``tarfile``, independently of the code under test."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def npy_bytes(array: np.ndarray, version: tuple[int, int] | None = None) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, array, version)
    return buffer.getvalue()


def parquet_bytes(columns: Mapping[str, Sequence], **options: object) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(dict(columns)), buffer, **options)
    return buffer.getvalue()


def string_array(values: Iterable[str | None]) -> pa.Array:
    return pa.array(values, pa.string())


def ppm_bytes(width: int, height: int, seed: int = 0) -> bytes:
    return b"P6\n%d %d\n255\n" % (width, height) + np.random.default_rng(seed).bytes(
        3 * width * height
    )


def tar_bytes(members: Iterable[tuple[str, bytes | None]]) -> bytes:
    """Build a tar archive from (name, content) pairs; ``None`` content creates a directory entry."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, data in members:
            member = tarfile.TarInfo(name)
            member.type, member.size = (
                (tarfile.DIRTYPE, 0) if data is None else (tarfile.REGTYPE, len(data))
            )
            archive.addfile(member, io.BytesIO(data or b""))
    return buffer.getvalue()


def write_files(folder: Path, files: Mapping[str, bytes]) -> Path:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    return folder


def write_delivery(
    folder: Path,
    pairs: Mapping[int, Sequence[tuple[str, Sequence]]],
    dtype: str = "float32",
) -> tuple[str, str]:
    """Write an embedding/metadata file pair for each file number and return both folder paths."""
    for number, rows in pairs.items():
        files = {
            f"img_emb/img_emb_{number}.npy": npy_bytes(
                np.array([vector for _, vector in rows], dtype)
            ),
            f"metadata/metadata_{number}.parquet": parquet_bytes(
                {"image_path": string_array(k for k, _ in rows)}
            ),
        }
        write_files(folder, files)
    return str(folder / "img_emb"), str(folder / "metadata")


def load_arrays(folder: Path | str) -> dict[str, list]:
    """Load every file in ``folder`` with NumPy, including hidden files."""
    return {path.name: np.load(path).tolist() for path in Path(folder).iterdir()}


def snapshot_file_versions(
    folder: Path | str, pattern: str = "*"
) -> dict[str, tuple[int, int]]:
    """Return each file's (inode, mtime), which changes whenever the file is rewritten."""
    paths = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {path.name: (path.stat().st_ino, path.stat().st_mtime_ns) for path in paths}


def find_changed_files(
    folder: Path | str, snapshot: Mapping[str, tuple[int, int]], pattern: str = "*"
) -> set[str]:
    """Return the names of files in ``folder`` created or rewritten since :func:`snapshot_file_versions`."""
    return {
        name
        for name, version in snapshot_file_versions(folder, pattern).items()
        if snapshot.get(name) != version
    }
