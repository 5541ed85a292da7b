"""A synthetic ONNX model for testing against the real runtime without a pretrained model file."""

from __future__ import annotations

import numpy as np

# ONNX data type code for float32 (TensorProto.FLOAT).
_ONNX_FLOAT = 1


def build_dense_model(weights: np.ndarray) -> bytes:
    """Build a serialized ONNX ModelProto that flattens its input and multiplies it by ``weights``."""

    def encode_value_info(name: str) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, _ONNX_FLOAT)))))
        )

    graph = _encode_message(
        (1, _encode_message((1, "pixels"), (2, "flat"), (4, "Flatten"))),
        (
            1,
            _encode_message(
                (1, "flat"), (1, "weights"), (2, "embedding"), (4, "MatMul")
            ),
        ),
        (2, "image_tower"),
        (
            5,
            _encode_message(
                *((1, n) for n in weights.shape),
                (2, _ONNX_FLOAT),
                (8, "weights"),
                (9, weights.tobytes()),
            ),
        ),
        (11, encode_value_info("pixels")),
        (12, encode_value_info("embedding")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
