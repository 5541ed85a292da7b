"""Write a corpus as seekable token ID files, and read back all or selected documents.

Texts are range-partitioned by document ID in a single shuffle. Each task encodes its partition and writes
one file (see :mod:`shardalign.llm.frames`). The Parquet table ``manifest`` is written last and lists the files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardalign.errors import OutputExistsError
from shardalign.functions.numbers import total
from shardalign.llm.batches import (
    MAX_CHUNK_BYTES,
    ROW_BYTES,
    TokenizedTexts,
    bounded_slices,
    offsets_of,
    chunk_slices,
    concat_ranges,
)
from shardalign.llm.columns import text_or_empty
from shardalign.llm.frames import FrameReader, FrameWriter
from shardalign.llm.token_ids import (
    TOKEN_IDS_ARROW_TYPE,
    WordCache,
    to_token_ids_column,
    token_ids_sql_type,
    read_tokenizer_file,
    surround,
)
from shardalign.operators.joins import join_summary
from shardalign.operators.numbering import add_cumulative_offset
from shardalign.runtime import storage
from shardalign.runtime.tasks import (
    Columns,
    map_partitions,
    with_unknown_size,
    make_single_row,
    iter_equal_runs,
    task_count,
)
from shardalign.runtime.workspace import checkpoint, qualify_path, save_table

_FILE_STATS_SCHEMA = "part int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"

# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same IDs.
_PROBE_TEXT = " It's  a\ttest,\n\n1 2\x0b3\x0c4 .\r\nOf theé ́word-wise kind! "


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int | None = None,
    n_files: int | None = None,
    level: int = 3,
) -> DataFrame:
    """Write each text's token IDs, followed by ``end_id``, in ascending ``doc_id`` order and return the manifest.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Texts are not truncated and no special tokens
    are added. Null texts are treated as empty. Null document IDs sort first, and ties are broken by a hash
    of the text. Other columns are ignored. Empty input produces an empty manifest. By default, one file is
    written per gigabyte of text, and at least one per core.

    Raises ``OutputExistsError`` if ``folder`` already contains a manifest.
    """
    spark = documents.sparkSession
    content = read_tokenizer_file(tokenizer_path)
    folder = qualify_path(spark, folder)
    if storage.exists(storage.join(folder, "manifest")):
        raise OutputExistsError(f"{folder} already holds token files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _get_cached_encoder(content)
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:8]}.zst"
        with storage.publish(storage.join(folder, file_name)) as stream:
            writer = FrameWriter(
                stream, 2 if max(encoder.highest_id, end_id or 0) < 2**16 else 4, level
            )
            for batch in chain([first_batch], batches):
                for chunk in chunk_slices(batch["text"]):
                    writer.append(
                        batch["doc_id"][chunk],
                        surround(encoder.encode(batch["text"][chunk]), None, end_id),
                    )
            writer.finish()
        id_range = {
            "first_id": min(writer.doc_ids, default=None),
            "last_id": max(writer.doc_ids, default=None),
        }
        yield make_single_row(
            part=partition_id,
            file=file_name,
            n_documents=writer.n_documents,
            n_tokens=writer.n_tokens,
            **id_range,
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    n_files = n_files or task_count(
        spark, texts.agg(total(F.octet_length("text"))).first()[0]
    )
    sort_keys = "doc_id", F.xxhash64("text")
    partitioned = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    file_stats = checkpoint(
        map_partitions(partitioned, write_partition, _FILE_STATS_SCHEMA)
    )
    return save_table(
        add_cumulative_offset(file_stats, ["part"], "n_tokens", "start"),
        storage.join(folder, "manifest"),
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``n_tokens``, ``token_ids`` and global token offset ``start``.

    If ``requested_ids``, a table of ``doc_id``, is given, only those documents are fetched and decompressed.
    Null, duplicate and unknown IDs in it are ignored. With ``packed``, token IDs are returned as binary
    little-endian 32-bit integers. A corrupt file fails the job.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        storage.join(folder, "manifest")
    )
    requests = (
        manifest
        if requested_ids is None
        else _map_ids_to_files(requested_ids, manifest)
    )

    def read_file(rows: pa.RecordBatch) -> Iterator[Columns]:
        with storage.open_file(storage.join(folder, rows["file"][0].as_py())) as file:
            reader = FrameReader(file)
            has_id_filter = "doc_id" in rows.column_names
            frames = (
                reader.find(rows["doc_id"].to_numpy())
                if has_id_filter
                else np.arange(len(reader.n_tokens))
            )
            token_offsets = rows["start"][0].as_py() + offsets_of(reader.n_tokens)
            for chunk in bounded_slices(
                4 * reader.n_tokens[frames] + ROW_BYTES, MAX_CHUNK_BYTES
            ):
                yield {
                    "doc_id": reader.doc_ids.take(frames[chunk]),
                    "start": token_offsets[frames[chunk]],
                    "n_tokens": reader.n_tokens[frames[chunk]],
                    "token_ids": to_token_ids_column(
                        reader.read(frames[chunk]), packed
                    ),
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            chunk
            for batch in batches
            for file_slice in iter_equal_runs(batch["part"])
            for chunk in read_file(batch[file_slice])
        )

    partitioned = requests.repartition(
        max(1, manifest.count()), "part"
    ).sortWithinPartitions("part")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_sql_type(packed)}"
    return map_partitions(with_unknown_size(partitioned), read_partition, schema)


def _map_ids_to_files(requested_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Map each requested ID to the files whose ID range contains it. Tasks receive only three numbers per file."""
    file_ranges = (
        manifest.filter("first_id IS NOT NULL")
        .orderBy("part")
        .select("part", "first_id", "last_id")
        .toArrow()
    )
    parts, first_ids, last_ids = (column.to_numpy() for column in file_ranges.columns)

    def lookup_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            start_indices = np.searchsorted(last_ids, doc_ids)
            counts = np.searchsorted(first_ids, doc_ids, side="right") - start_indices
            yield {
                "doc_id": np.repeat(doc_ids, counts),
                "part": parts[concat_ranges(start_indices, counts)],
            }

    distinct_ids = (
        requested_ids.select(F.col("doc_id").cast("bigint").alias("doc_id"))
        .dropna()
        .distinct()
    )
    id_parts = map_partitions(distinct_ids, lookup_files, "doc_id bigint, part int")
    return join_summary(
        id_parts,
        manifest.select("part", "file", "start"),
        ["part"],
        "inner",
        row_id=["doc_id"],
    )


class _TextEncoder:
    """Encodes texts through a per-word cache if the tokenizer ignores whitespace, and as whole texts otherwise."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        full_text_ids, *per_word_ids = self._ids([_PROBE_TEXT, *_PROBE_TEXT.split()])
        self._cache = (
            WordCache(self._ids)
            if full_text_ids == list(chain(*per_word_ids))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(
                (self._ids([text])[0] for text in texts.to_pylist()),
                TOKEN_IDS_ARROW_TYPE,
                size=len(texts),
            )
        return self._cache.encode(TokenizedTexts.of(texts))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_cached_encoder(content: bytes) -> _TextEncoder:
    """Return this Python worker's encoder, which is reused across tasks along with its word cache."""
    return _TextEncoder(content)
