"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "path",
    "group",
    "shard",
    "score",
    "spans",
    "epoch",
    "n_tokens",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two words ",
    "no break and\x1cother\x85spaces are not white space",
    "nul\x00inside é é ß İ Σ 😀👍🏽 梦の世界",
    "▁ already▁marked ▁▁ <s> </s> <unk> <|endoftext|> it's 2024",
    "x" * 30_000,
    " " * 70 + "indented\n\n\n" + " " * 33,
    "same " * 3000,
]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random words replaced, deleted or duplicated."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [generate_words(rng, 1), [], [words[pos]] * 2]
        )
    return words


def with_edge_case_rows(texts: Sequence[str], seed: int = 0) -> list[Document]:
    """Assign random IDs to ``texts`` and the edge cases, then add a duplicate row, a duplicate ID and null IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts) - 2) + [
        -(2**63),
        2**63 - 2,
    ]
    rows = list(zip(ids, texts))
    return [*rows, rows[0], (ids[1], texts[2]), (None, texts[3]), (None, None)]


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, adding columns with conflicting names."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).cache()


def load_sample_documents(tables_dir: str) -> list[Document]:
    table = pq.read_table(f"{tables_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
