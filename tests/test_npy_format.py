"""Tests for the ``.npy`` reader and writer, using NumPy as the reference implementation."""

import io
import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from shardalign.formats import npy
from tests.support.files import npy_bytes

FLOAT_TYPES = st.sampled_from(["<f2", "<f4", "<f8", ">f2", ">f4", ">f8"])
TENSORS = arrays.arrays(
    FLOAT_TYPES, arrays.array_shapes(min_dims=1, max_dims=4, min_side=0, max_side=4)
)
MATRICES = arrays.arrays(
    st.sampled_from(["<f2", "<f4", "<f8"]), st.tuples(st.integers(1, 5), st.just(2))
)

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def parse_header(text):
    return npy.read_header(
        pa.BufferReader(
            b"\x93NUMPY\x01\x00" + len(text).to_bytes(2, "little") + text.encode()
        )
    )


@hypothesis_settings
@given(
    TENSORS, st.sampled_from("CF"), st.sampled_from([(1, 0), (2, 0), (3, 0)]), st.data()
)
def test_range_reads_match_numpy_for_any_layout(array, order, version, data):
    start = data.draw(st.integers(0, len(array)))
    stop = data.draw(st.integers(start, len(array)))
    reader = npy.ArrayReader(
        pa.BufferReader(npy_bytes(array.copy(order), version)), "test"
    )
    np.testing.assert_array_equal(
        reader.read(start, stop).reshape(array[start:stop].shape), array[start:stop]
    )


@hypothesis_settings
@given(MATRICES, st.sampled_from(["float16", "float32", "float64"]))
def test_written_rows_load_with_numpy(rows, dtype):
    stream = io.BytesIO()
    writer = npy.ArrayWriter(stream, rows.shape, dtype)
    writer.append(rows[:1])
    writer.append(rows[1:])
    with np.errstate(over="ignore", invalid="ignore"):
        expected = rows.astype(dtype)
        assert (
            writer.finish()["n_rounded"] == ((expected != rows) & ~np.isnan(rows)).sum()
        )
    np.testing.assert_array_equal(
        np.load(io.BytesIO(stream.getvalue())), expected, strict=True
    )


@hypothesis_settings
@given(MATRICES, MATRICES)
def test_digests_match_iff_rows_are_equal(left, right):
    with np.errstate(invalid="ignore"):
        float64_rows = np.concatenate([left, right, -left]).astype("<f8")
        digests, has_nan = npy.compute_row_digests(left)
        assert has_nan.tolist() == np.isnan(left).any(axis=1).tolist()
        for row, digest in zip(left, digests):
            for other_row, other_digest in zip(
                float64_rows, npy.compute_row_digests(float64_rows)[0]
            ):
                assert (digest == other_digest) == np.array_equal(
                    row, other_row, equal_nan=True
                )


@hypothesis_settings
@given(MATRICES, MATRICES)
def test_packed_rows_with_mixed_dtypes_round_trip(left, right):
    packed = pa.concat_arrays([npy.to_packed(left), npy.to_packed(right)])
    with np.errstate(invalid="ignore"):
        np.testing.assert_array_equal(
            npy.to_matrix(packed[1:], 2), np.concatenate([left, right])[1:]
        )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "[1, 2]",
        "{'descr': '<f4', 'shape': (1,)}",
        "{'descr': '<f4', 'fortran_order': 0, 'shape': (1,)}",
        "{'descr': '<f4', 'fortran_order': False, 'shape': [1]}",
        "{'descr': '<f4', 'fortran_order': False, 'shape': (-1,)}",
        "{'descr': '<f4', 'fortran_order': False, 'shape': (1.5,)}",
        "{'descr': '<f4', 'fortran_order': False, 'shape': (1,), 'more': 1}",
        "{'descr': str(1), 'fortran_order': False, 'shape': (1,)}",
        "(" * 5000,
    ],
    ids=lambda text: text[:70],
)
def test_invalid_headers_are_rejected(text):
    assert parse_header(text) is None


def test_oversized_header_shape_is_reported_as_truncated_without_allocating():
    assert (
        parse_header(
            f"{{'descr': '<f8', 'fortran_order': False, 'shape': ({2**62}, 64)}}"
        ).status()
        == "truncated"
    )


def test_reader_accepts_arbitrary_header_padding():
    header = (
        b"{'descr': '<f4', 'fortran_order': False, 'shape': (1,)}".ljust(3 << 20)
        + b"\n"
    )
    file = pa.BufferReader(
        b"\x93NUMPY\x02\x00"
        + len(header).to_bytes(4, "little")
        + header
        + np.float32(7).tobytes()
    )
    assert npy.ArrayReader(file, "test").read(0, 1).tolist() == [[7]]


def test_object_arrays_are_never_unpickled(monkeypatch):
    data = npy_bytes(np.array([{}, None]))
    monkeypatch.delattr(pickle, "load")
    with pytest.raises(ValueError, match="not a readable"):
        npy.ArrayReader(pa.BufferReader(data), "test")


def test_writer_rejects_mismatched_row_width_and_count():
    writer = npy.ArrayWriter(io.BytesIO(), (2, 3), "float32")
    with pytest.raises(ValueError, match="3 elements"):
        writer.append(np.ones((1, 4)))
    writer.append(np.ones((1, 3)))
    with pytest.raises(ValueError, match="declared 2 rows"):
        writer.finish()
