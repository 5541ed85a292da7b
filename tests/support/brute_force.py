"""Single-process reference implementations for jobs whose binary input cannot be read with SQL."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import tarfile
from collections import defaultdict
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

Slot = tuple[int, int]


@cache
def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables) / f"{name}.parquet").to_pylist()


def files(tables: str, name: str) -> dict[str, bytes]:
    """Return a table's file contents, keyed and sorted by path."""
    return dict(
        sorted((row["file_path"], row["file_bytes"]) for row in rows(tables, name))
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def to_float32_list(values: np.ndarray) -> list[float]:
    with np.errstate(over="ignore"):
        return np.asarray(values).astype(np.float32).ravel().tolist()


def get_files_by_number(tables: str, folder: str) -> dict[int, dict[str, bytes]]:
    """Return the files in an inference folder, grouped by file number."""
    extension = "parquet" if folder == "metadata" else "npy"
    files_by_number = defaultdict(dict)
    for path, data in files(tables, "inference_files").items():
        if match := re.fullmatch(rf"{folder}/[^/]*_([0-9]{{1,18}})\.{extension}", path):
            files_by_number[int(match[1])][path] = data
    return dict(files_by_number)


def group_files_by_number(
    tables: str, name: str, folder: str, extension: str
) -> dict[int, list[bytes]]:
    """Group the contents of a table's files named ``*_N`` or ``N`` in ``folder`` by file number."""
    contents_by_number = defaultdict(list)
    for path, data in files(tables, name).items():
        if match := re.fullmatch(
            rf"{folder}/(?:[^/]*_)?([0-9]{{1,18}})\.{extension}", path
        ):
            contents_by_number[int(match[1])].append(data)
    return contents_by_number


def load_array(data: bytes, dtype_kinds: str = "f") -> np.ndarray | None:
    with suppress(ValueError, EOFError):
        array = np.load(io.BytesIO(data))
        return array if array.dtype.kind in dtype_kinds and array.ndim else None
    return None


def load_table(data: bytes) -> pa.Table | None:
    with suppress(OSError, ValueError):
        table = pq.ParquetFile(pa.BufferReader(data)).read()
        table.validate(full=True)
        return table
    return None


def get_string_column(table: pa.Table, name: str | None) -> list[str | None] | None:
    is_string = name in table.column_names and "string" in str(table[name].type)
    return table[name].to_pylist() if is_string else None


def key_column(table: pa.Table) -> str | None:
    return next(
        (
            name
            for name in ("image_path", "key")
            if get_string_column(table, name) is not None
        ),
        None,
    )


def metadata_rows(tables: str) -> list[tuple]:
    """Return (path, row position, file number, key column, key, caption, URL) for each readable metadata row."""
    result = []
    for number, contents_by_path in get_files_by_number(tables, "metadata").items():
        for path, data in contents_by_path.items():
            if (table := load_table(data)) is not None:
                names = (key_column(table), "caption", "url")
                columns = [
                    get_string_column(table, name) or [None] * len(table)
                    for name in names
                ]
                result += [
                    (path, row_pos, number, names[0], *row)
                    for row_pos, row in enumerate(zip(*columns))
                ]
    return result


def parse_slot(key: str | None) -> Slot | None:
    return (
        divmod(int(key), 100)
        if key is not None and re.fullmatch("[0-9]{3,18}", key)
        else None
    )


def check_pair(
    embedding_files: list[bytes], metadata_files: list[bytes], shape: tuple
) -> tuple[str, list[tuple]]:
    """Validate the files for one file number and return a reason code and the (slot, vector) entries."""
    if len(embedding_files) > 1 or len(metadata_files) > 1:
        return "duplicate_id", []
    if not metadata_files or not embedding_files:
        return "no_embeddings" if metadata_files else "no_metadata", []
    array = load_array(embedding_files[0])
    table = load_table(metadata_files[0])
    if array is None or array.shape[1:] != shape:
        return "bad_embeddings", []
    if table is None or key_column(table) is None:
        return "bad_metadata", []
    if len(array) != len(table):
        return "count_mismatch", []
    slots = [parse_slot(key) for key in get_string_column(table, key_column(table))]
    return ("bad_key", []) if None in slots else ("ok", list(zip(slots, array)))


def check_pairs(
    tables: str, folder: str = "img_emb", shape: tuple = (64,), first_only: bool = False
) -> dict[int, tuple[str, list[tuple]]]:
    """Run :func:`check_pair` for each file number in ascending order.

    With ``first_only``, use only the earliest-arriving embedding and metadata file for each number.
    """
    modified_at = {
        row["file_path"]: row["modified_at"] for row in rows(tables, "inference_files")
    }
    sources = get_files_by_number(tables, folder), get_files_by_number(
        tables, "metadata"
    )

    def select_contents(file_contents: dict[str, bytes]) -> list[bytes]:
        return [
            file_contents[path] for path in sorted(file_contents, key=modified_at.get)
        ][: 1 if first_only else None]

    return {
        number: check_pair(
            *(select_contents(source.get(number, {})) for source in sources), shape
        )
        for number in sorted({*sources[0], *sources[1]})
    }


def winners(pairs: dict[int, tuple[str, list[tuple]]]) -> dict[Slot, np.ndarray]:
    slot_vectors = {}
    for _, entries in pairs.values():
        for slot, vector in entries:
            slot_vectors.setdefault(slot, vector)
    return slot_vectors


def aligned(slot_vectors: dict[Slot, np.ndarray]) -> list[tuple]:
    """Return (shard, index, zero-filled flag, vector) for every slot up to each shard's highest index."""
    last_by_shard = {
        shard: (index, vector)
        for (shard, index), vector in sorted(slot_vectors.items())
    }
    return [
        (
            shard,
            i,
            (shard, i) not in slot_vectors,
            to_float32_list(slot_vectors.get((shard, i), np.zeros_like(vector))),
        )
        for shard, (index, vector) in last_by_shard.items()
        for i in range(index + 1)
    ]


def read_tar_samples(tables: str) -> dict[str, dict[str, dict[str, bytes]]]:
    """Return tar member contents keyed by archive path, sample key and file extension."""
    result = {}
    for path, data in files(tables, "image_tars").items():
        if path.endswith(".tar"):
            samples = result[path] = {}
            with suppress(tarfile.TarError), tarfile.open(
                fileobj=io.BytesIO(data), mode="r:"
            ) as archive:
                for member in archive:
                    key, _, extension = member.name.split("/")[-1].rpartition(".")
                    if member.isreg() and key and extension in ("ppm", "txt", "json"):
                        content = archive.extractfile(member).read()
                        samples.setdefault(key, {})[extension] = content
    return result


def text(content: bytes | None) -> str | None:
    return None if content is None else content.decode()


def decode(body: bytes | None) -> list[list[bytes]] | None:
    """Decode a P6 PPM image into rows of pixels, or return None if it is invalid or truncated."""
    match = re.fullmatch(rb"P6\n([0-9]+) ([0-9]+)\n255\n(.+)", body or b"", re.DOTALL)
    if match is None or len(match[3]) != 3 * int(match[1]) * int(match[2]):
        return None
    pixels = re.findall(b"...", match[3], re.DOTALL)
    width = int(match[1])
    return [pixels[start : start + width] for start in range(0, len(pixels), width)]


def rescale(image: list[list[bytes]], width: int, height: int) -> list[list[bytes]]:
    pixel_rows = [image[y * len(image) // height] for y in range(height)]
    return [[row[x * len(row) // width] for x in range(width)] for row in pixel_rows]


def size(image: list[list[bytes]]) -> tuple[int, int]:
    return len(image[0]), len(image)


def downscale_image(image: list[list[bytes]]) -> list[list[bytes]]:
    max_side = max(size(image))
    return (
        image
        if max_side <= 256
        else rescale(image, *(max(1, 256 * s // max_side) for s in size(image)))
    )


def pixel_bytes(image: list[list[bytes]]) -> bytes:
    return b"".join(pixel for row in image for pixel in row)


@cache
def _weights(tables: str) -> np.ndarray:
    by_dimension = {
        row["out_dim"]: row["weights"] for row in rows(tables, "encoder_weights")
    }
    return np.array([by_dimension[dimension] for dimension in range(64)])


def embed(tables: str, image: list[list[bytes]]) -> list[float]:
    projection = _weights(tables) @ [
        byte - 128 for byte in pixel_bytes(rescale(image, 8, 8))
    ]
    return to_float32_list(
        projection / np.sqrt((projection**2).sum()) if projection.any() else projection
    )


def embed_samples(tables: str) -> list[tuple]:
    """Return (archive path, key, caption, embedding) for every sample with a valid image."""
    return [
        (path, key, text(members.get("txt")), embed(tables, image))
        for path, samples in read_tar_samples(tables).items()
        for key, members in samples.items()
        if (image := decode(members.get("ppm")))
    ]


def read_csv_records(tables: str) -> list[tuple[str, int, list[str]]]:
    result = []
    for path, data in files(tables, "url_csv_files").items():
        _, *records = filter(
            None, csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))
        )
        result += [
            (path, record_index, fields) for record_index, fields in enumerate(records)
        ]
    return result


def get_successful_responses(tables: str) -> list[dict]:
    return [row for row in rows(tables, "web_responses") if row["http_status"] == 200]


def get_first_response_bodies(tables: str) -> dict[str, bytes | None]:
    latest_first = sorted(
        get_successful_responses(tables), key=lambda row: -row["attempt"]
    )
    return {row["url"]: row["body"] for row in latest_first}
