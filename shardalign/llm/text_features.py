"""Text features for the quality classifier: style metrics, character classes and a hashed bag of words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardalign.llm.batches import TokenizedTexts, find_run_starts

WORD_BUCKETS = 64

# Each group of ASCII characters is counted as one class; all other bytes fall into a final catch-all class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "#*$%&@^~",
    "|<>=_/\\",
    "()[]{}",
    "\"'`-",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_CHAR_TO_CLASS = {
    character: class_id
    for class_id, group in enumerate(_CHARACTER_CLASSES)
    for character in group
}
_BYTE_TO_CLASS = np.array(
    [_CHAR_TO_CLASS.get(chr(byte), _N_CLASSES - 1) for byte in range(256)], np.int32
)
_N_LENGTH_BUCKETS = 12
_N_STYLE_FEATURES = 7

N_FEATURES = _N_STYLE_FEATURES + _N_CLASSES + _N_LENGTH_BUCKETS + WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``N_FEATURES`` values, roughly in [0, 1], computed over each full, non-null text."""
    words = TokenizedTexts.of(texts)
    n_texts = len(texts)
    n_words = np.maximum(words.lengths, 1)

    def compute_sqrt_frequencies(
        rows: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * n_classes + classes, minlength=n_texts * n_classes
        ).reshape(n_texts, n_classes)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_duplicate_ngram_ratio(width: int) -> np.ndarray:
        starts, hashes = words.windows(width)
        keys = np.sort(words.rows[starts].astype(np.int64) << 40 | hashes >> 23)
        return (
            np.bincount(np.delete(keys, find_run_starts(keys)) >> 40, minlength=n_texts)
            / n_words
        )

    consecutive_repeat_rows = np.delete(
        words.rows, find_run_starts(words.rows, words.symbols)
    )
    style_features = [
        np.log(n_words) / 10,
        1 / np.sqrt(n_words),
        1 / n_words,
        np.bincount(consecutive_repeat_rows, minlength=n_texts) / n_words,
        *map(compute_duplicate_ngram_ratio, (1, 2, 4)),
    ]
    text_bytes = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    byte_rows = np.repeat(
        np.arange(n_texts, dtype=np.int32), pc.binary_length(texts).to_numpy()
    )
    length_buckets = (
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _N_LENGTH_BUCKETS)[
            words.symbols
        ]
        - 1
    )
    return np.column_stack(
        [
            *style_features,
            compute_sqrt_frequencies(
                byte_rows, _BYTE_TO_CLASS.take(text_bytes), _N_CLASSES
            ),
            compute_sqrt_frequencies(words.rows, length_buckets, _N_LENGTH_BUCKETS),
            compute_sqrt_frequencies(
                words.rows, (words.hashes % WORD_BUCKETS).astype(np.int32), WORD_BUCKETS
            ),
        ]
    )
