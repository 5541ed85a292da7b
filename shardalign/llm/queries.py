"""Queries that run each operator with its production settings on a directory of Parquet tables.

``documents`` contains the texts with their ``lang`` and ``source``, ``labels`` contains ``quality`` labels
for a subset of them, and ``embeddings`` contains vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardalign.llm import pii
from shardalign.llm.jaccard import cluster_near_duplicates
from shardalign.llm.licences import scan_licences
from shardalign.llm.mixing import MixtureConfig, mix_sources
from shardalign.llm.neighbours import find_nearest_neighbours
from shardalign.llm.quality_ranker import classify_quality
from shardalign.llm.quality_rules import apply_quality_rules
from shardalign.llm.sentence_pieces import encode_pieces
from shardalign.llm.substrings import remove_repeated_passages
from shardalign.llm.token_files import read_token_files, write_token_files
from shardalign.runtime import storage
from shardalign.runtime.workspace import Workspace

# Tokenizer files in the directory given by the TOKENIZER_DIR environment variable.
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Curated sources by domain. All other sources are crawled and map to the "web" domain.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "science": ("src9", "src10", "src11"),
}

MIXTURE = MixtureConfig(
    weights={
        "domain": {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2},
        "lang": {"en": 4, "de": 2, "fr": 2, "es": 2},
        "source": {"src0": 3},
    },
    max_epochs=3,
    seed=42,
)

# The DuckDB statements below are reference implementations of the queries. This CTE splits texts into words.
_WORDS_SQL = r"""split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
)"""


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(storage.join(str(sf_dir), f"{name}.parquet"))


def domain_of(source: Column) -> Column:
    """Map ``source`` to its domain, defaulting to ``web``."""
    return F.coalesce(
        *(F.when(source.isin(*sources), domain) for domain, sources in DOMAINS.items()),
        F.lit("web"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the classifier's training labels, excluding the held-out set."""
    return table(spark, sf_dir, "labels").filter(~is_held_out())


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the lowest id in its component at 80% Jaccard similarity."""
    return cluster_near_duplicates(
        table(spark, sf_dir, "documents"), shingle_words=5, percent=80
    )


SIMILARITY_CLASSES_SQL = f"""
WITH RECURSIVE {_WORDS_SQL},
shingles AS (
    SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))]) AS shingle
        FROM split WHERE len(words) > 0
    )
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM split UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        table(spark, sf_dir, "documents"), min_words=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_SQL},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM split
),
late AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM late) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a hash of each document's core PII spans, plus all ``spans`` as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]
    return pii.detect_pii(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's most restrictive licence, all detected licences and the matching sentence ids."""
    list_columns = (
        F.array_join(name, ",").alias(name) for name in ("licences", "sentence_ids")
    )
    return scan_licences(table(spark, sf_dir, "documents")).select(
        "doc_id", "licence", "category", *list_columns
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture weighted by ``MIXTURE``, with one row per document occurrence."""
    documents = table(spark, sf_dir, "documents").withColumn(
        "domain", domain_of(F.col("source"))
    )
    return mix_sources(documents, MIXTURE).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    results_df = apply_quality_rules(table(spark, sf_dir, "documents"))
    return results_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, using a ranker trained without the held-out labels."""
    scored_df = classify_quality(
        table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    encoded_df = encode_pieces(
        table(spark, sf_dir, "documents"), SENTENCEPIECE_MODEL, packed=True, decode=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = Workspace(spark, "token-files").folder
    write_token_files(
        table(spark, sf_dir, "documents"),
        WORD_TOKENIZER,
        output_dir,
        end_id=EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    embeddings = table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
