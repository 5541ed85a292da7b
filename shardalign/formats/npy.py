"""Read and write ``.npy`` files in row batches. Data is never unpickled."""

from __future__ import annotations

import ast
import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAGIC = b"\x93NUMPY"

# Format version -> (size of the header length field in bytes, header encoding).
_VERSIONS = {
    b"\x01\x00": (2, "latin-1"),
    b"\x02\x00": (4, "latin-1"),
    b"\x03\x00": (4, "utf-8"),
}

# Supported vector dtypes. The first byte of a packed row is an index into this list.
_SUPPORTED_DTYPES = [
    np.dtype(f"<{code}") for code in "f2 f4 f8 i1 i2 i4 i8 u1 u2 u4 u8".split()
]


@dataclass(frozen=True)
class Header:
    """Parsed ``.npy`` header, with the offset and size of the data section."""

    descr: str | None
    fortran_order: bool
    n_rows: int
    row_shape: tuple[int, ...]
    data_offset: int
    data_bytes: int

    @cached_property
    def dtype(self) -> np.dtype | None:
        """The dtype if it is a 16- to 64-bit float or an 8- to 64-bit integer, otherwise None."""
        try:
            dtype = np.dtype(self.descr or "O")
        except (TypeError, ValueError, SyntaxError):
            return None
        return (
            dtype
            if dtype.kind in "fiu" and dtype.newbyteorder("<") in _SUPPORTED_DTYPES
            else None
        )

    @property
    def width(self) -> int:
        """Number of elements per row."""
        return math.prod(self.row_shape)

    def status(self, integers: bool = False) -> str:
        """Return ``ok``, ``truncated`` or ``unsupported_type``. Integer dtypes require ``integers=True``."""
        if self.dtype is None or not (integers or self.dtype.kind == "f"):
            return "unsupported_type"
        expected_bytes = self.n_rows * self.width * self.dtype.itemsize
        return "truncated" if self.data_bytes < expected_bytes else "ok"


def parse_float_dtype(name: str | np.dtype) -> np.dtype:
    """Parse ``name`` as a NumPy dtype, which must be a 16, 32 or 64-bit float."""
    dtype = np.dtype(name)
    if dtype.kind != "f" or dtype.itemsize not in (2, 4, 8):
        raise ValueError(f"expected a 16, 32 or 64-bit float type, got {name!r}")
    return dtype


def read_header(file: pa.NativeFile) -> Header | None:
    """Parse the header of ``file``. Return None if it is missing, truncated, invalid or describes a 0-d array."""
    preamble = file.read_at(12, 0)
    if preamble[:6] != _MAGIC or preamble[6:8] not in _VERSIONS:
        return None
    length_bytes, encoding = _VERSIONS[preamble[6:8]]
    start = 8 + length_bytes
    end = start + int.from_bytes(preamble[8:start], "little")
    if end > file.size():
        return None
    try:
        fields = ast.literal_eval(
            file.read_at(end - start, start).strip().decode(encoding)
        )
    except (SyntaxError, TypeError, ValueError, MemoryError, RecursionError):
        return None
    match fields:
        case {
            "descr": str() | list() as descr,
            "fortran_order": bool(fortran_order),
            "shape": tuple(shape),
        } if (
            len(fields) == 3
            and shape
            and all(type(n) is int and 0 <= n < 2**63 for n in shape)
        ):
            descr = descr if isinstance(descr, str) else None
            return Header(
                descr, fortran_order, shape[0], shape[1:], end, file.size() - end
            )
    return None


class ArrayReader:
    """Reads row ranges from an open file as little-endian, C-contiguous matrices."""

    def __init__(self, file: pa.NativeFile, path: str) -> None:
        header = read_header(file)
        if header is None or header.status(integers=True) != "ok":
            raise ValueError(f"{path} is not a readable .npy file of numbers")
        self.header = header
        self.dtype = header.dtype.newbyteorder("<")
        self._file = file
        self._path = path

    def rows_in(self, n_bytes: int) -> int:
        """Return the number of rows that fit in ``n_bytes``, with a minimum of one."""
        return max(1, n_bytes // max(1, self.header.width * self.dtype.itemsize))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the rows in ``[start, stop)``."""
        header, n_rows = self.header, stop - start
        if start < 0 or stop > header.n_rows:
            raise IndexError(f"{self._path} has no rows {start} to {stop - 1}")
        if header.fortran_order and header.width > 1:
            columns = [
                self._values(c * header.n_rows + start, n_rows)
                for c in range(header.width)
            ]
            values = np.concatenate(columns).reshape(
                (n_rows, *header.row_shape), order="F"
            )
        else:
            values = self._values(start * header.width, n_rows * header.width)
        return np.ascontiguousarray(values, self.dtype).reshape(n_rows, header.width)

    def _values(self, start: int, count: int) -> np.ndarray:
        itemsize = self.dtype.itemsize
        data = self._file.read_at(
            count * itemsize, self.header.data_offset + start * itemsize
        )
        return np.frombuffer(data, self.header.dtype)


class ArrayWriter:
    """Streams rows into a little-endian file whose shape is known up front.

    NaNs are canonicalized to one bit pattern so that equal values produce equal checksums.
    """

    def __init__(
        self, stream: pa.NativeFile, shape: tuple[int, ...], dtype: str | np.dtype
    ):
        self.dtype = np.dtype(dtype).newbyteorder("<")
        self.width = math.prod(shape[1:])
        self.n_written = 0
        self._n_rows = shape[0]
        self._n_rounded = 0
        self._checksum = hashlib.sha256()
        self._stream = stream
        fields = {"descr": self.dtype.str, "fortran_order": False, "shape": shape}
        np.lib.format.write_array_header_1_0(stream, fields)

    def convert(self, rows: np.ndarray) -> np.ndarray:
        """Cast ``rows`` to the output dtype, counting the elements changed by the cast."""
        if rows.shape[1] != self.width:
            raise ValueError(
                f"expected vectors of {self.width} elements, got {rows.shape[1]}"
            )
        with np.errstate(over="ignore", invalid="ignore"):
            converted = rows.astype(self.dtype, copy=False)
            if not np.can_cast(rows.dtype, self.dtype):
                self._n_rounded += np.count_nonzero(
                    (converted != rows) & ~np.isnan(rows)
                )
        return converted

    def append(self, rows: np.ndarray) -> None:
        """Append ``rows`` to the file."""
        rows = self.convert(rows)
        if _has_nan(rows).any():
            rows = np.where(np.isnan(rows), self.dtype.type("nan"), rows)
        data = rows.reshape(-1).view(np.uint8)
        self._checksum.update(data)
        self._stream.write(data)
        self.n_written += len(rows)

    def finish(self) -> dict[str, object]:
        """Validate the row count against the header and return ``n_rounded`` and ``data_sha256``."""
        if self.n_written != self._n_rows:
            raise ValueError(f"declared {self._n_rows} rows but wrote {self.n_written}")
        return {"n_rounded": self._n_rounded, "data_sha256": self._checksum.hexdigest()}


def to_lists(rows: np.ndarray, dtype: type[np.number] = np.float32) -> pa.Array:
    """Convert a matrix to an Arrow list array."""
    with np.errstate(over="ignore", invalid="ignore"):
        values = rows.astype(dtype, copy=False).reshape(-1)
    return pa.ListArray.from_arrays(_offsets(len(rows), rows.shape[1]), values)


def to_packed(rows: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column containing each row's dtype code and raw bytes.

    Spark has no 16-bit float type, so packing lets vectors be shuffled without upcasting.
    """
    data = np.empty((len(rows), 1 + rows.shape[1] * rows.itemsize), np.uint8)
    data[:, 0], data[:, 1:] = _SUPPORTED_DTYPES.index(rows.dtype), rows.view(np.uint8)
    buffers = [None, pa.py_buffer(_offsets(*data.shape)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def compute_row_digests(
    rows: np.ndarray, row_shape: tuple[int, ...] = ()
) -> tuple[list[bytes], np.ndarray]:
    """Return a 128-bit digest of each row's values and ``row_shape``, plus a mask of rows containing NaN.

    Each row is hashed in the narrowest float dtype that represents it losslessly, so equal rows
    get equal digests regardless of dtype. 0 is treated as equal to -0, and NaN as equal to NaN.
    """
    digests = np.empty(len(rows), object)
    has_nan = _has_nan(rows)
    pending = np.arange(len(rows))
    prefix = repr(row_shape).encode()
    if rows.dtype.kind != "f":
        is_lossless = ((rows >= -(2**53)) & (rows <= 2**53)).all(axis=1)
        for i in np.flatnonzero(~is_lossless):
            is_lossless[i] = all(float(value) == value for value in rows[i].tolist())
            digests[i] = hashlib.sha256(
                b"integers" + prefix + repr(rows[i].tolist()).encode()
            ).digest()[:16]
        rows, pending = rows[is_lossless].astype("<f8"), pending[is_lossless]
    for size in (size for size in (2, 4) if size < rows.itemsize):
        with np.errstate(over="ignore", invalid="ignore"):
            downcast = rows.astype(f"<f{size}")
        is_lossless = ((downcast == rows) | np.isnan(rows)).all(axis=1)
        digests[pending[is_lossless]] = _hash_rows(downcast[is_lossless], prefix)
        rows, pending = rows[~is_lossless], pending[~is_lossless]
    digests[pending] = _hash_rows(rows, prefix)
    return digests.tolist(), has_nan


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert an Arrow array of lists, or of packed rows with ``width`` elements, to a matrix."""
    if vectors.null_count:
        raise ValueError("an embedding is null")
    if pa.types.is_list(vectors.type):
        lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
        if len(lengths) > 1:
            raise ValueError(f"embeddings differ in length: {sorted(lengths)}")
        return vectors.flatten().to_numpy().reshape(len(vectors), lengths[0])
    codes = pc.binary_slice(vectors, 0, 1)
    dtypes = {code: _SUPPORTED_DTYPES[code[0]] for code in pc.unique(codes).to_pylist()}
    rows = np.empty((len(vectors), width), np.result_type(*dtypes.values()))
    for code, dtype in dtypes.items():
        indices = np.flatnonzero(pc.equal(codes, code))
        data = np.frombuffer(
            vectors.take(indices).buffers()[2],
            np.uint8,
            len(indices) * (1 + width * dtype.itemsize),
        )
        rows[indices] = data.reshape(len(indices), -1)[:, 1:].view(dtype)
    return rows


def _has_nan(rows: np.ndarray) -> np.ndarray:
    """Flag rows containing NaN. Uses much faster integer comparisons, where NaN bit patterns exceed infinity's."""
    mask = np.zeros(len(rows), bool)
    if rows.dtype.kind != "f":
        return mask
    for kind, infinity in (("i", np.inf), ("u", -np.inf)):
        int_dtype = f"<{kind}{rows.itemsize}"
        mask |= rows.view(int_dtype).max(axis=1, initial=0) > rows.dtype.type(
            infinity
        ).view(int_dtype)
    return mask


def _hash_rows(rows: np.ndarray, prefix: bytes) -> np.ndarray:
    if _has_nan(rows).any():
        rows = np.where(np.isnan(rows), rows.dtype.type("nan"), rows)
    bits = rows.view(f"<u{rows.itemsize}")
    canonical_bits = bits * (bits != rows.dtype.type(-0.0).view(bits.dtype))
    return np.array(
        [
            hashlib.sha256(prefix + row.tobytes()).digest()[:16]
            for row in canonical_bits
        ],
        object,
    )


def _offsets(n_rows: int, stride: int) -> np.ndarray:
    return np.arange(n_rows + 1, dtype=np.int32) * stride
