"""Read and write token id files in the Zstandard seekable format, with one frame per document.

    frame ...     a document's token ids, as little-endian unsigned integers
    id frame      skippable: the bytes per token id (1 byte), the doc_ids (8 bytes each, ascending), and a
                  checksum (4 bytes) covering those fields and the documents' seek table entries
    seek table    skippable: the compressed size, decompressed size and content checksum of each frame above

Documents with a null id come first and have no entry in the id frame. Any Zstandard decoder can decompress
the file into its concatenated token ids.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from shardalign.llm.batches import to_list_array, offsets_of

# Magic numbers of the format, and the flag indicating that the seek table includes checksums.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_CHECKSUM = struct.Struct("<I")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _build_id_frame(ids: bytes, entries: bytes) -> bytes:
    return _build_skippable_frame(
        _ID_FRAME_MAGIC, ids + _CHECKSUM.pack(_checksum(ids + entries))
    )


class FrameWriter:
    """Appends documents to ``stream``, with ``id_bytes`` bytes per token id."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()
        self.doc_ids = array("q")
        self.n_documents = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Write a frame for each document."""
        for ids in token_ids.to_numpy(zero_copy_only=False):
            content = ids.astype(f"<u{self._id_bytes}").tobytes()
            self._write(self._compressor.compress(content), content)
            self.n_tokens += len(ids)
        self.doc_ids.extend(doc_ids.drop_null().to_pylist())
        self.n_documents += len(doc_ids)

    def finish(self) -> None:
        """Write the id frame and the seek table."""
        self._write(
            _build_id_frame(
                bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes(),
                self._table,
            ),
            b"",
        )
        footer = _FOOTER.pack(self.n_documents + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_FRAME_MAGIC, self._table + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Random-access reader for the documents in ``file``. Opening it reads and validates only the id frame and seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        n_frames, flags, magic = _FOOTER.unpack(footer.rjust(_FOOTER.size))
        table_start = file.size() - _FOOTER.size - n_frames * _ENTRY.size
        if (
            (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC)
            or table_start < 0
            or not n_frames
        ):
            raise CorruptFileError("no seek table at the end of the file")
        table = np.frombuffer(
            file.read_at(n_frames * _ENTRY.size, table_start), "<u4"
        ).reshape(-1, 3)
        self._offsets = offsets_of(table[:, 0])
        self._checksums = table[:, 2]
        if self._offsets[-1] != table_start - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("the seek table does not describe the file")
        id_frame = file.read_at(table[-1, 0], self._offsets[-2])
        payload = id_frame[_SKIPPABLE_HEADER.size : -_CHECKSUM.size]
        if id_frame != _build_id_frame(payload, table[:-1].tobytes()):
            raise CorruptFileError(
                "the ids and the seek table do not match their checksum"
            )
        self._id_type = np.dtype(f"<u{payload[0]}")
        self._known_ids = np.frombuffer(payload[1:], "<i8")
        self.n_tokens = table[:-1, 1].astype(np.int64) // payload[0]
        self._n_nameless = len(self.n_tokens) - len(self._known_ids)
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(self._n_nameless, pa.int64()), pa.array(self._known_ids)]
        )

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the frames whose document id is in ``doc_ids``."""
        return self._n_nameless + np.flatnonzero(np.isin(self._known_ids, doc_ids))

    def read(self, frame_indices: np.ndarray) -> pa.ListArray:
        """Return the token ids of the given frames, validating each. Contiguous frames are fetched in one request."""
        contiguous_runs = np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        )
        content = b"".join(
            part
            for run in contiguous_runs
            if len(run)
            for part in self._decompress(run[0], run[-1] + 1)
        )
        return to_list_array(
            offsets_of(self.n_tokens[frame_indices]),
            np.frombuffer(content, self._id_type).astype(np.int32),
        )

    def _decompress(self, start_frame: int, end_frame: int) -> Iterable[bytes]:
        bounds = (
            self._offsets[start_frame : end_frame + 1] - self._offsets[start_frame]
        ).tolist()
        compressed = memoryview(
            self._file.read_at(bounds[-1], self._offsets[start_frame])
        )
        for frame_index, start, stop in zip(
            range(start_frame, end_frame), bounds, bounds[1:]
        ):
            try:
                if (
                    zstandard.frame_content_size(compressed[start:stop])
                    != self.n_tokens[frame_index] * self._id_type.itemsize
                ):
                    raise CorruptFileError(
                        f"frame {frame_index} declares another size than the seek table"
                    )
                content = self._decompressor.decompress(compressed[start:stop])
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame_index} cannot be decompressed"
                ) from error
            if _checksum(content) != self._checksums[frame_index]:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            yield content
