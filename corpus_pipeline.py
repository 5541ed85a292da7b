"""Corpus preprocessing pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes a session, the previous stage's output and the table directory. All stages except
the last preserve their input columns, and all of them accept an empty DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm import queries
from shardalign.llm.columns import text_or_empty, unpack_rows, pack_row
from shardalign.llm.jaccard import drop_near_duplicates
from shardalign.llm.mixing import mix_sources
from shardalign.llm.pii import mask_pii
from shardalign.llm.quality_ranker import classify_quality
from shardalign.llm.selection import exclude_ids
from shardalign.llm.sentence_pieces import encode_pieces
from shardalign.runtime.workspace import Workspace

# Upsampling would reintroduce duplicates, so approximate the target weights by downsampling to 80% instead.
MIXTURE = replace(queries.MIXTURE, corpus_share=0.8, max_epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for each id the quality classifier rejects. Null and empty texts are rejected."""
    return exclude_ids(
        docs,
        classify_quality(docs, queries.load_training_labels(spark, sf_dir)).filter(
            "predicted = 0"
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per group of exact or near duplicates. Null ids and empty texts are retained."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return mask_pii(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``. A null language or source forms its own group."""
    domain = queries.domain_of(F.col("source")).alias("domain")
    docs_with_domain = docs.select(
        pack_row(), "doc_id", "text", domain, "lang", "source"
    )
    return unpack_rows(mix_sources(docs_with_domain, MIXTURE).select("row"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize text into ``token_ids`` and flag lossless round trips. Null text is treated as empty."""
    encoded = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"),
        queries.SENTENCEPIECE_MODEL,
        decode=True,
    )
    return encoded.withColumn("is_lossless", F.col("decoded") == text_or_empty()).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mixture", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
