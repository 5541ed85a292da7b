"""Small tables in which nearly every row or file covers an edge case.

All URLs, captions, images and corrupt files here are synthetic test data.
"""

from __future__ import annotations

import io
import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import (
    npy_bytes,
    parquet_bytes,
    ppm_bytes,
    tar_bytes,
    string_array,
)

# New York's daylight saving transition skips an hour shortly after this time; it must not affect any result.
_START_TIME = datetime(2024, 3, 10, 1, 30)

_VECTOR_TYPE = pa.list_(pa.float32())
_TIMESTAMP_TYPE = pa.timestamp("us")
_FILE_FIELDS = {
    "file_path": pa.string(),
    "modified_at": _TIMESTAMP_TYPE,
    "file_bytes": pa.binary(),
}
_POSITION_FIELDS = {"file_id": pa.int64(), "row_pos": pa.int64()}

SCHEMAS = {
    "url_list": {"line_no": pa.int64(), "url": pa.string(), "caption": pa.string()},
    "url_csv_files": _FILE_FIELDS,
    "web_responses": {
        "url": pa.string(),
        **dict.fromkeys(["attempt", "http_status", "elapsed_ms"], pa.int32()),
        "body": pa.binary(),
    },
    "image_tars": _FILE_FIELDS,
    "encoder_weights": {"out_dim": pa.int64(), "weights": pa.list_(pa.int32())},
    "inference_files": _FILE_FIELDS,
    "aligned_files": _FILE_FIELDS,
    "metadata_rows": _POSITION_FIELDS
    | dict.fromkeys(["image_path", "sample_key", "caption", "url"], pa.string()),
    "embedding_rows": _POSITION_FIELDS | {"embedding": _VECTOR_TYPE},
    "stored_vectors": {
        "img_shard": pa.int64(),
        "img_index": pa.int64(),
        "embedding": _VECTOR_TYPE,
    },
    "late_embeddings": {
        "delivery_id": pa.int64(),
        "image_path": pa.string(),
        "embedding": _VECTOR_TYPE,
        "computed_at": _TIMESTAMP_TYPE,
        "arrived_at": _TIMESTAMP_TYPE,
    },
}

_BAD_KEYS = [
    None,
    "",
    "1234",
    "1" * 19,
    "-00010001",
    "+00010001",
    " 00010001",
    "000010001\n",
    "００００１０００１",
    "0001a",
]
_CAPTIONS = [
    None,
    "",
    "red kite",
    'a "quoted", word',
    "back\\slash",
    "two\r\nlines",
    "café 🙂",
    "...",
    "long " * 900,
]
_ZERO_VECTOR = [0.0] * 64


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return folder


def encoder_weights() -> list[tuple]:
    weights = np.random.default_rng(1).integers(-127, 128, (64, 192)).tolist()
    return list(enumerate(weights))[::-1]


def write_edge_case_tables(folder: Path) -> Path:
    """Write the edge-case tables, each with its rows shuffled."""
    tables = {
        **_build_row_tables(),
        **_build_download_tables(),
        "late_embeddings": _build_feed_rows(),
        "encoder_weights": encoder_weights(),
        "inference_files": _build_file_rows(_build_inference_files()),
        "aligned_files": _build_file_rows(
            _build_aligned_files(_build_inference_files())
        ),
        "image_tars": _build_file_rows(_build_image_tars()),
    }
    rng = np.random.default_rng(2)
    return write_tables(
        folder,
        {
            name: [rows[i] for i in rng.permutation(len(rows))]
            for name, rows in tables.items()
        },
    )


def _make_vector(shard: int, index: int) -> list[float]:
    return [float(shard % 1000 + 1), index / 8, *_ZERO_VECTOR[2:]]


def _get_caption(number: int) -> str | None:
    return _CAPTIONS[number % len(_CAPTIONS)]


def _build_row_tables() -> dict[str, list[tuple]]:
    def make_samples(shard: int, indexes: list[int] | range) -> list[tuple]:
        return [
            (f"{shard:05d}{index:04d}", _make_vector(shard, index)) for index in indexes
        ]

    nan_vector = [math.nan, *_ZERO_VECTOR[1:]]
    inf_vector = [-math.inf, *_ZERO_VECTOR[1:]]
    neg_zero_vector = [-0.0] * 64
    files = {
        0: make_samples(1, range(40))
        + make_samples(2, [3, 4, 10, 17])
        + [("000030002", _make_vector(3, i % 3)) for i in range(90)],
        2: make_samples(2, [0, 30])
        + make_samples(4, range(12))
        + [("000000030002", _make_vector(9, 9))],
        3: make_samples(4, [20])
        + make_samples(5, range(6))
        + make_samples(1234567, [2])
        + make_samples(10**13, [1]),
        5: [
            (f"00007000{i}", v)
            for i, v in enumerate(
                [nan_vector, inf_vector, _ZERO_VECTOR, neg_zero_vector, [1e30] * 64]
            )
        ],
        6: make_samples(5, [1, 2, 9])
        + make_samples(8, [1])
        + [(key, _make_vector(6, 0)) for key in _BAD_KEYS],
        8: [
            ("10000", _make_vector(1, 0)),
            ("000079999", _make_vector(7, 9999)),
            ("000070000", nan_vector),
            ("000070002", neg_zero_vector),
        ],
        9: make_samples(4, [15, 16, 25]),
        10: make_samples(11, range(3)),
        11: make_samples(12, range(3)),
        12: [(None, _ZERO_VECTOR)],
        **{
            20 + i: make_samples(20 + i, [0]) + make_samples(21 + i, [1])
            for i in range(9)
        },
        29: make_samples(29, [2]) + [("x", _ZERO_VECTOR)],
        19: make_samples(20, [2]) + [("y", _ZERO_VECTOR)],
    }
    metadata_rows, embedding_rows = [], []
    for file_id, rows in files.items():
        for row_index, (key, vector) in enumerate(rows):
            position = row_index * 2**33 if file_id == 3 else row_index
            keys = (
                (None, key)
                if file_id == 2
                else (key, "000999999" if key is not None and row_index % 2 else None)
            )
            if file_id != 10:
                metadata_rows.append(
                    (
                        file_id,
                        position,
                        *keys,
                        _get_caption(row_index),
                        f"https://a.example/{row_index}",
                    )
                )
            if file_id != 11:
                embedding_rows.append(
                    (
                        file_id,
                        position + (40 if (file_id, row_index) == (9, 2) else 0),
                        vector,
                    )
                )

    misaligned_vectors = [_make_vector(4, i) for i in (1, 0, 3, 4, 2, 5, 5, 7)]
    shards = {
        1: [_ZERO_VECTOR] + [_make_vector(1, i) for i in range(40)],
        2: [
            _make_vector(2, 0),
            [0.1] * 64,
            neg_zero_vector,
            [3.0, 3 / 8, *neg_zero_vector[2:]],
            _make_vector(5, 0),
        ],
        3: [_ZERO_VECTOR, neg_zero_vector, _make_vector(3, 0)],
        4: misaligned_vectors + [_ZERO_VECTOR] * 20 + [nan_vector],
        7: [nan_vector, inf_vector, neg_zero_vector, _ZERO_VECTOR, [1e30] * 64],
        99: [[65519.0, 65520.0, 1 + 2**-11, 1e-8, *_ZERO_VECTOR[4:]]]
        + [_ZERO_VECTOR] * 9998
        + [[0.5] * 64] * 2,
        100: [_ZERO_VECTOR],
        1234567: [_ZERO_VECTOR, _ZERO_VECTOR, _make_vector(1234567, 2)],
    }
    stored_rows = [
        (shard, index, vector)
        for shard, rows in shards.items()
        for index, vector in enumerate(rows)
    ]
    return {
        "metadata_rows": metadata_rows,
        "embedding_rows": embedding_rows,
        "stored_vectors": stored_rows,
    }


def _build_feed_rows() -> list[tuple]:
    keys = ["000010003"] * 20 + [
        "0000010003",
        "000020009",
        "000500004",
        "000500000",
        "000510000",
        *_BAD_KEYS,
    ]
    rows = []
    for delivery_id, key in enumerate(keys * 2):
        computed_at = _START_TIME + timedelta(minutes=30 * (delivery_id * 7 % 5))
        delay = timedelta(hours=delivery_id * 5 % 4, microseconds=delivery_id % 3)
        vector = (
            None
            if delivery_id % 6 == 5
            else [math.nan if delivery_id % 4 == 1 else float(delivery_id)] * 64
        )
        rows += [(delivery_id, key, vector, computed_at, computed_at + delay)] * (
            1 + delivery_id % 3
        )
    noop_updates = [
        (100, "000070000", [math.nan, *_ZERO_VECTOR[1:]]),
        (101, "000070002", _ZERO_VECTOR),
    ]
    return rows + [(*update, _START_TIME, _START_TIME) for update in noop_updates]


def _build_download_tables() -> dict[str, list[tuple]]:
    image = ppm_bytes(5, 7)
    responses = {
        "https://a.example/ok": [(1, 200, 5, image), (2, 200, 6, ppm_bytes(2, 2))],
        "https://A.Example:80/ok": [
            (1, 503, 1, image),
            (2, None, None, None),
            (3, 200, 9, ppm_bytes(600, 1)),
        ],
        "https://É.example?x": [(2, 429, None, None), (4, 200, 3, ppm_bytes(3, 300))],
        "https://b.example#cut": [
            (1, 200, 1, image[:-1]),
            (2, 200, 1, ppm_bytes(256, 2)),
        ],
        "https://b.example/long": [(1, 200, 1, image + b"\n")],
        "https://b.example/null": [(1, 200, None, None)],
        "https://b.example/html": [(1, 200, 1, b"<html></html>")],
        "https://b.example/huge": [(1, 200, 1, b"P6\n" + b"9" * 30 + b" 9\n255\nabc")],
        "https://b.example/flat": [(1, 200, 1, b"P6\n0 5\n255\n")],
        "https://b.example/grey": [(1, 200, 1, b"P6\n1 1\n255\n\x80\x80\x80")],
        "https://b.example/gone": [(1, 500, 2, None), (2, 404, 3, image)],
        "b.example/slow": [(1, 404, 2, None), (2, None, None, None)],
        "": [(1, 200, 1, image)],
    }
    urls = [*responses, None, " https://a.example/ok", "https://c.example/unknown"]
    input_urls = urls * 4 + ["https://a.example/ok"] * 36 + [None] * 100 + urls
    records = [
        f'{url or ""},"{(_get_caption(i) or "").replace(chr(34), chr(34) * 2)}"'
        for i, url in enumerate(input_urls)
    ]
    csv_files = {
        "lists/urls_10.csv": "url,caption\n" + "\n".join(records[:120]),
        "lists/urls_2.csv": "﻿url,caption\r\n\r\n"
        + "\r\n".join(records[200:])
        + "\r\n\r\n",
        "lists/urls_3.csv": 'url,caption\n""\n,\n \na,b,c\n"x\n\ny","\n"\r\n\n\nlast\\,"'
        + '""' * 6000
        + '"\n',
        "lists/urls_4.csv": "url,caption",
    }
    return {
        "url_list": [
            (3 * i * i, url, _get_caption(i)) for i, url in enumerate(input_urls)
        ],
        "web_responses": [
            (url, *response)
            for url, attempts in responses.items()
            for response in attempts
        ],
        "url_csv_files": _build_file_rows(
            {path: text.encode() for path, text in csv_files.items()}
        ),
    }


def _build_inference_files() -> dict[str, bytes]:
    rng, files = np.random.default_rng(3), {}

    def make_keys(shard: int, indexes: list[int] | range) -> pa.Array:
        return string_array(f"{shard:05d}{index:02d}" for index in indexes)

    def add_pair(
        number: int | str,
        columns: dict,
        dtype: str = "<f2",
        order: str = "C",
        version=None,
    ) -> None:
        n_rows = len(next(iter(columns.values())))
        for folder, shape in (("img_emb", (64,)), ("patch_emb", (3, 4))):
            array = rng.normal(size=(n_rows, *shape)).astype(dtype, order=order)
            array[2:3], array[3:4, 0] = 0, np.nan
            files[f"{folder}/{folder}_{number}.npy"] = npy_bytes(array, version)
        files[f"metadata/metadata_{number}.parquet"] = parquet_bytes(
            columns, row_group_size=9, compression=None
        )

    shuffled = rng.permutation(90)[:70].tolist()
    add_pair(
        0,
        {
            "image_path": make_keys(0, shuffled),
            "caption": string_array(map(_get_caption, shuffled)),
            "url": shuffled,
        },
    )
    add_pair(
        1,
        {"key": make_keys(1, [9, 4, 4, 7, 2]), "__index_level_0__": [5, 4, 3, 2, 1]},
        ">f4",
        "F",
    )
    add_pair(
        "002",
        {"image_path": string_array(["000000104", "0000120", "205", "1234567899"])},
        "<f8",
        version=(2, 0),
    )
    add_pair(
        3,
        {"image_path": [1, 2], "key": make_keys(3, [1, 0]).dictionary_encode()},
        version=(3, 0),
    )
    add_pair(4, {"image_path": string_array([])})
    add_pair(5, {"caption": string_array(["no key column"])})
    add_pair(
        6, {"image_path": string_array(["0000601", None]), "key": make_keys(6, [1, 2])}
    )
    add_pair(7, {"image_path": string_array(["0000701\n"])})
    for number in range(8, 22):
        add_pair(
            number,
            {
                "image_path": make_keys(number, range(30)).cast(pa.large_string()),
                "url": string_array(["mark"] * 30),
            },
        )
    add_pair(22, {"image_path": make_keys(22, shuffled)}, "<f4", "F")

    del files["metadata/metadata_8.parquet"], files["img_emb/img_emb_9.npy"]
    files["img_emb/b_010.npy"] = npy_bytes(rng.normal(size=(30, 64)))
    files["metadata/z_11.parquet"] = files["metadata/metadata_12.parquet"]
    files["img_emb/img_emb_12.npy"] = files["img_emb/img_emb_12.npy"][:-1]
    files["img_emb/img_emb_13.npy"] = b""
    files["img_emb/img_emb_14.npy"] = npy_bytes(np.ones((30, 32)))
    files["img_emb/img_emb_15.npy"] = npy_bytes(np.ones((29, 64)))
    files["metadata/metadata_16.parquet"] = files["metadata/metadata_16.parquet"][:-9]
    files["metadata/metadata_17.parquet"] = files[
        "metadata/metadata_17.parquet"
    ].replace(b"mark", b"\xff\xfe!!")
    files["metadata/metadata_18.parquet"] = (
        b"PAR1" + bytes(40) + files["metadata/metadata_18.parquet"][44:]
    )
    files["img_emb/_19.npy"] = files.pop("img_emb/img_emb_19.npy") + b"surplus"
    files["metadata/a b%20#_20.parquet"] = files.pop("metadata/metadata_20.parquet")
    files["patch_emb/patch_emb_21.npy"] = npy_bytes(np.ones((30, 4, 3)))
    return files | {
        "patch_emb/objects_30.npy": npy_bytes(np.array([{}, None])),
        "patch_emb/integers_31.npy": npy_bytes(np.ones((2, 2), np.int32)),
        "patch_emb/records_32.npy": npy_bytes(np.zeros(2, [("a", "<f4")])),
        "patch_emb/scalar_33.npy": npy_bytes(np.array(1.0)),
        "patch_emb/flat_34.npy": npy_bytes(np.array([1e300, 0.1])),
        "patch_emb/hollow_35.npy": npy_bytes(np.ones((2, 0))),
        "patch_emb/cut_36.npy": npy_bytes(np.ones(2))[:40],
        "img_emb/37.npy": npy_bytes(np.ones(2)),
        "img_emb/x_38.old.npy": b"not an array",
        "img_emb/img_emb_0.npy.bak": b"",
        "img_emb/x_39.NPY": b"",
        "img_emb/deeper/img_emb_0.npy": npy_bytes(np.ones((1, 64))),
        f"img_emb/x_{'1' * 19}.npy": b"",
        "metadata/_SUCCESS": b"",
        "loose_5.npy": b"",
    }


def _build_aligned_files(sources: dict[str, bytes]) -> dict[str, bytes]:
    def load_source(name: str) -> np.ndarray:
        return np.load(io.BytesIO(sources[f"img_emb/{name}.npy"]))

    perturbed = load_source("_19").astype(">f8", order="F")
    perturbed[5, 7] += 1e-12
    perturbed[2] = -0.0
    sparse = np.zeros((40, 64), "<f2")
    sparse[3, 0], sparse[6], sparse[9] = np.nan, -0.0, 0.1
    return {
        "aligned/00000.npy": npy_bytes(sparse),
        "aligned/img_emb_1.npy": npy_bytes(np.zeros((8, 64), np.int8)),
        "aligned/img_emb_000003.npy": npy_bytes(np.array([{}, None])),
        "aligned/img_emb_000005.npy": npy_bytes(np.ones((2, 64)))[:-1],
        "aligned/img_emb_09.npy": npy_bytes(np.ones((9, 64))),
        "aligned/9.npy": npy_bytes(np.ones((9, 64))),
        "aligned/img_emb_000010.npy": npy_bytes(np.ones((0, 64))),
        "aligned/img_emb_000019.npy": npy_bytes(perturbed[:-1]),
        "aligned/img_emb_000020.npy": npy_bytes(load_source("img_emb_20")),
        "aligned/copy_20.npy": b"",
        "aligned/img_emb_000021.npy": npy_bytes(
            load_source("img_emb_21")[:20].reshape(20, 8, 8)
        ),
        "aligned/old/img_emb_000022.npy": npy_bytes(load_source("img_emb_22")),
        "aligned/img_emb_000022.npy.tmp": b"",
    }


def _build_image_tars() -> dict[str, bytes]:
    def make_sample(key: str, seed: int, prefix: str = "") -> list[tuple[str, bytes]]:
        members = [
            (
                f"{prefix}{key}.json",
                json.dumps({"url": f"https://a.example/{key}", "key": key}).encode(),
            )
        ]
        if _get_caption(seed) is not None:
            members.append((f"{prefix}{key}.txt", _get_caption(seed).encode()))
        return [
            *members,
            (f"{prefix}{key}.ppm", ppm_bytes(3 + seed % 9, 2 + seed % 13, seed)),
        ]

    def make_shard(number: int, indexes: list[int] | range) -> list[tuple[str, bytes]]:
        return [
            member
            for i in indexes
            for member in make_sample(f"{number:05d}{i:02d}", number + i)
        ]

    edge_case_members = [
        (".", None),
        ("0000150.ppm", None),
        ("notes.md", b"notes"),
        *make_sample("0000104", 1, "./"),
        ("0000104.ppm", ppm_bytes(9, 9)),
        *make_sample("0000199", 2, "deep/" * 30),
        *make_sample("cover.v2", 3),
        *make_sample("é", 4),
        *make_sample("000000003", 5),
        ("0000107.ppm", b"broken"),
        ("0000108.txt", b"no image"),
        ("0000109.ppm", b""),
        *make_shard(0, [3]),
    ]
    valid_tar = tar_bytes([(f"000120{i}.ppm", ppm_bytes(4, 4, i)) for i in range(4)])
    return {
        "images/00000.tar": tar_bytes(
            sorted(make_shard(0, range(0, 99, 3)), key=lambda member: member[0][::-1])
        ),
        "images/00001.tar": tar_bytes(edge_case_members),
        "images/00005.tar": tar_bytes(make_shard(5, [1])),
        "images/00009.tar": tar_bytes(make_shard(9, [2, 1])),
        "images/9.tar": tar_bytes(make_shard(9, [2, 5])),
        "images/00010.tar": tar_bytes(make_shard(10, [0])),
        "images/00012.tar": valid_tar[: 2 * 1024 + 512 + 20],
        "images/00013.tar": valid_tar[: 1024 + 512 + 59],
        "images/00015.tar": valid_tar[:2048] + b"x" * 512 + valid_tar[2560:],
        "images/00016.tar": tar_bytes([]),
        "images/00040.tar": b"",
        "images/extra/more.tar": tar_bytes(make_shard(22, [1, 2])),
        "images/00041.tar.tmp": valid_tar,
    }


def _build_file_rows(files: dict[str, bytes]) -> list[tuple]:
    step = timedelta(minutes=11, microseconds=400_001)
    return [
        (path, _START_TIME + step * (i * 7 % 23), data)
        for i, (path, data) in enumerate(files.items())
    ]
