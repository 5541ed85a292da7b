"""Image encoders for the embedding jobs. Any picklable object implementing ``ImageEncoder`` is supported."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame

from shardalign.formats import npy
from shardalign.formats.images import PPM, ImageCodec, rescale_nearest
from shardalign.runtime import storage


class ImageEncoder(Protocol):
    """Encodes a batch of images as ``width``-dimensional vectors."""

    width: int

    def __call__(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per image. Images are ``(height, width, 3)`` uint8 arrays and may differ in size."""


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms == 0, 1, norms)


class LinearEncoder:
    """Linear projection of a zero-centered square thumbnail, with one weight row per output dimension."""

    def __init__(self, weights: np.ndarray) -> None:
        self.width, n_inputs = weights.shape
        self._side = isqrt(n_inputs // 3)
        self._weights = weights.T.astype(np.float64)
        if n_inputs != 3 * self._side**2:
            raise ValueError(
                f"{n_inputs} weights per dimension fit no square RGB image"
            )

    @classmethod
    def from_table(cls, weights: DataFrame) -> LinearEncoder:
        """Load an encoder from a DataFrame with ``out_dim`` and ``weights`` columns."""
        table = weights.select("out_dim", "weights").toArrow().sort_by("out_dim")
        if not table.num_rows:
            raise ValueError("the table holds no weights")
        return cls(npy.to_matrix(table["weights"].combine_chunks()))

    def __call__(self, images: Sequence[np.ndarray]) -> np.ndarray:
        thumbnails = np.stack(
            [rescale_nearest(image, self._side, self._side) for image in images]
        )
        return l2_normalize(
            (thumbnails.reshape(len(images), -1) - 128.0) @ self._weights
        )


@dataclass(frozen=True)
class OnnxEncoder:
    """The image tower of a pretrained image-text model, exported to ONNX at ``model_path``.

    The model takes ``(batch, 3, side, side)`` floats and its first output is the embedding. Each
    image is center-cropped, resized by ``codec`` and normalized per channel; the default ``mean``
    and ``std`` are those that most such models are trained with. Each Python worker loads the
    model once and runs it with ``threads`` intra-op threads. Requires onnxruntime on the executors.
    """

    model_path: str
    width: int
    side: int = 224
    mean: tuple[float, float, float] = (0.48145466, 0.4578275, 0.40821073)
    std: tuple[float, float, float] = (0.26862954, 0.26130258, 0.27577711)
    codec: ImageCodec = PPM
    providers: tuple[str, ...] = ("CPUExecutionProvider",)
    threads: int = 1

    def __call__(self, images: Sequence[np.ndarray]) -> np.ndarray:
        session = _load_session(self.model_path, self.providers, self.threads)
        crops = [
            self.codec.rescale(_center_crop(image), self.side, self.side)
            for image in images
        ]
        normalized = (
            np.stack(crops) / np.float32(255) - np.float32(self.mean)
        ) / np.float32(self.std)
        inputs = {
            session.get_inputs()[0].name: np.ascontiguousarray(
                normalized.transpose(0, 3, 1, 2)
            )
        }
        return l2_normalize(session.run(None, inputs)[0])


def _center_crop(image: np.ndarray) -> np.ndarray:
    side = min(image.shape[:2])
    top, left = ((length - side) // 2 for length in image.shape[:2])
    return image[top : top + side, left : left + side]


@lru_cache(maxsize=1)
def _load_session(model_path: str, providers: tuple[str, ...], threads: int) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = threads
    with storage.open_file(model_path) as file:
        return onnxruntime.InferenceSession(
            file.read(), options, providers=list(providers)
        )
