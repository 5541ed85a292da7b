from __future__ import annotations

import random
import struct
import zlib
from contextlib import suppress
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shardalign.errors import OutputExistsError
from shardalign.llm import queries
from shardalign.llm.frames import CorruptFileError, FrameReader, FrameWriter
from shardalign.llm.token_files import read_token_files, write_token_files
from shardalign.llm.token_ids import TOKEN_IDS_ARROW_TYPE, read_tokenizer_file
from tests.llm.corpora import (
    make_dataframe,
    generate_words,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support.rows import assert_rows_equal

DOCUMENTS = {None: [9], 3: [1, 2, 70_000], 5: [], 8: list(range(500))}


def make_small_token_file() -> bytearray:
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, id_bytes=4, level=3)
    writer.append(
        pa.array(DOCUMENTS), pa.array(DOCUMENTS.values(), TOKEN_IDS_ARROW_TYPE)
    )
    writer.finish()
    return bytearray(stream.getvalue())


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_file_conforms_to_zstd_seekable_format() -> None:
    content = bytes(make_small_token_file())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(DOCUMENTS.values(), [])
    assert struct.unpack("<IBI", content[-9:]) == (5, 0x80, 0x8F92EAB1)
    seek_table = list(struct.iter_unpack("<III", content[-69:-9]))
    assert struct.unpack_from(
        "<II", content, sum(entry[0] for entry in seek_table)
    ) == (0x184D2A5E, 69)
    assert seek_table[0][1:] == (4, xxhash.xxh64_intdigest(decompressed[:4]) % 2**32)


def test_detects_truncation_on_open_and_frame_corruption_on_read() -> None:
    content = make_small_token_file()
    content[struct.unpack_from("<I", content, len(content) - 69)[0] - 1] ^= 1
    reader = FrameReader(pa.BufferReader(content))
    assert reader.read(reader.find(np.array([8, 3, 4]))).to_pylist() == [
        DOCUMENTS[3],
        DOCUMENTS[8],
    ]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(np.array([0]))
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated))


def test_single_bit_flip_never_causes_silent_corruption() -> None:
    original = make_small_token_file()
    for bit in range(8 * len(original)):
        content = original.copy()
        content[bit // 8] ^= 1 << bit % 8
        with suppress(CorruptFileError):
            reader = FrameReader(pa.BufferReader(content))
            token_ids = reader.read(np.arange(len(reader.doc_ids)))
            assert (
                dict(zip(reader.doc_ids.to_pylist(), token_ids.to_pylist()))
                == DOCUMENTS
            )


@pytest.mark.parametrize("tokenizer", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(
    spark: SparkSession, tmp_path: Path, tokenizer: str
) -> None:
    rng = random.Random(0)
    rows = with_edge_case_rows([" ".join(generate_words(rng, 30)) for _ in range(40)])
    manifest_df = write_token_files(
        make_dataframe(spark, rows), tokenizer, str(tmp_path), end_id=2, n_files=5
    )
    assert manifest_df.count() == len(list(tmp_path.glob("*.zst"))) == 5
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            encode_with_reference_tokenizer(tokenizer, [text for _, text in rows]),
        )
    )

    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert_rows_equal([(row.doc_id, row.token_ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows[:-2]),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.token_ids) for row in stored[:-1]), initial=0)
    )

    lookup_ids = [rows[0][0], rows[0][0], rows[17][0], -(2**63), 10**9, None]
    filtered_df = read_token_files(
        spark,
        str(tmp_path),
        make_dataframe(spark, [(doc_id, None) for doc_id in lookup_ids]),
    )
    assert_rows_equal(
        filtered_df, [row for row in stored if row.doc_id in lookup_ids[:-1]]
    )
    with pytest.raises(OutputExistsError):
        write_token_files(make_dataframe(spark, rows), tokenizer, str(tmp_path))


def test_empty_table_round_trip(spark: SparkSession, tmp_path: Path) -> None:
    write_token_files(make_dataframe(spark, []), queries.WORD_TOKENIZER, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_documents_round_trip(spark: SparkSession, sample_tables: str) -> None:
    doc_ids, texts = zip(*sorted(load_sample_documents(sample_tables)))
    token_ids = encode_with_reference_tokenizer(queries.WORD_TOKENIZER, texts)
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows_equal(queries.token_file_round_trip(spark, sample_tables), expected)
