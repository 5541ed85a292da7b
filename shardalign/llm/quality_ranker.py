"""A quality classifier trained on pairwise preferences using the Bradley-Terry model.

A text's rating is a linear function of its features, and the difference between two ratings is the
log-odds that one text is preferred to the other. Ratings are only relative, so the decision threshold
is set at a quantile of the ratings across the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.llm.batches import to_list_array, map_column, offsets_of
from shardalign.llm.columns import text_or_empty
from shardalign.llm.selection import filter_by_ids
from shardalign.llm.text_features import N_FEATURES, extract_text_features
from shardalign.operators.joins import join_summary
from shardalign.runtime.tasks import Columns
from shardalign.runtime.workspace import Workspace

# The model is fitted on the driver, so training is capped at this many pairs (at most twice as many documents).
MAX_PAIRS = 10_000

# Ratings are clipped to +/-MAX_RATING and binned to bound the size of their histogram.
STEPS_PER_UNIT = 200
MAX_RATING = 100


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    min_score: float = 0.3,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``rating``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= min_score``).

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ``doc_id`` values; null and conflicting labels
    are ignored. Scores are calibrated to equal ``min_score`` at the ``reject_share`` quantile of all ratings,
    which defaults to the quantile that misclassifies the fewest labels. Identical texts get identical scores,
    and ties at the quantile are kept. Texts with no words, including null, score 0; if either label class is
    missing, all other texts are kept. Ratings depend only on the text, and other columns are ignored.
    """
    workspace = Workspace(documents.sparkSession, "quality-ranker")
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    labels = workspace.save("labels", mean_labels.filter("quality IN (0, 1)"))
    weights = fit_ranker(documents, build_preference_pairs(labels), max_pairs=max_pairs)
    ratings = workspace.save(
        "ratings",
        rate_documents(documents.select("doc_id", "text"), weights).drop("text"),
    )
    log_odds = (
        F.col("rating")
        - _compute_threshold(ratings, labels, reject_share)
        + math.log(min_score / (1 - min_score))
    )
    scored = ratings.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def build_preference_pairs(labels: DataFrame, n_rounds: int = 8) -> DataFrame:
    """Sample pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with ``quality`` 0.

    Each of ``n_rounds`` rounds hashes the labels into as many buckets as the minority class has rows. Each
    bucket containing both classes yields one pair, so the pair count is roughly proportional to the label count.
    """
    n_buckets = max(
        1,
        min(
            labels.selectExpr("count_if(quality = 0)", "count_if(quality = 1)").first()
        ),
    )
    replicated = labels.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.lit(n_rounds)))
    )
    sample_hash = F.xxhash64("doc_id", "deal")
    sampled_ids = (
        F.min_by("doc_id", F.when(F.col("quality") == quality, sample_hash))
        for quality in (1, 0)
    )
    pairs = (
        replicated.groupBy("deal", F.pmod(sample_hash, n_buckets))
        .agg(*sampled_ids)
        .toDF("deal", "hand", "winner", "loser")
    )
    return pairs.select("winner", "loser").dropna()


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-4,
) -> np.ndarray:
    """Fit feature weights so that each ``winner`` in ``preferences`` tends to be rated above its ``loser``.

    Training uses a deterministic sample of up to ``max_pairs`` pairs. Pairs with an unknown id are dropped,
    and documents are deduplicated by id, keeping the first text in sort order. With no pairs, all weights are 0.
    """
    sample = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    sample = Workspace(documents.sparkSession, "preferences").save("sample", sample)
    train_docs = filter_by_ids(
        documents.select("doc_id", "text"),
        sample.selectExpr("explode(array(winner, loser)) doc_id"),
    )
    texts = train_docs.groupBy("doc_id").agg(F.min(text_or_empty()).alias("text"))

    def compute_features(batch: pa.Array) -> Columns:
        return {
            "features": to_list_array(
                np.arange(len(batch) + 1) * N_FEATURES,
                extract_text_features(batch).ravel(),
            )
        }

    with_features = map_column(
        texts, F.make_valid_utf8("text"), compute_features, "features array<double>"
    )
    table = with_features.drop("text").toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    features = table["features"].combine_chunks().flatten().to_numpy()
    pairs = np.array(sorted(sample.collect()), np.int64).reshape(-1, 2)
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    features = features.reshape(-1, N_FEATURES)
    return _minimise_pairwise_loss(features[winners] - features[losers], penalty)


def rate_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``rating`` column computed with ``weights``. Texts with no words get a null rating."""

    def compute_ratings(texts: pa.Array) -> Columns:
        return {"rating": (extract_text_features(texts) * weights).sum(axis=1)}

    rated = map_column(
        documents, F.make_valid_utf8(text_or_empty()), compute_ratings, "rating double"
    )
    clipped = F.least(F.greatest("rating", F.lit(-MAX_RATING)), F.lit(MAX_RATING))
    return rated.withColumn("rating", F.when(F.col("text").rlike(r"\S"), clipped))


def _minimise_pairwise_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss over feature ``differences``, with an L2 ``penalty``, by Newton's method."""
    weights, ridge = np.zeros(N_FEATURES), penalty * max(1, len(differences))

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).sum()
            + ridge * candidate @ candidate / 2
        )

    for _ in range(50):
        misrank_probs = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (misrank_probs * (1 - misrank_probs))
        ) @ differences + ridge * np.eye(N_FEATURES)
        step = np.linalg.solve(hessian, misrank_probs @ differences - ridge * weights)
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(4)), key=compute_loss
        )
    return weights


def _compute_threshold(
    ratings: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return the ``reject_share`` quantile of the ratings, midway between the highest rejected and lowest kept bin."""
    rating_bin = F.floor(F.col("rating") * STEPS_PER_UNIT)
    labelled = join_summary(
        ratings.dropna(subset="rating"),
        labels,
        ["doc_id"],
        "left",
        row_id=["doc_id", "rating"],
    )
    counts = (
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    histogram = np.array(
        sorted(labelled.groupBy(rating_bin).agg(*counts).collect()), np.int64
    ).reshape(-1, 4)
    if not len(histogram):
        return 0.0
    n_below, positives_below, negatives_below = map(offsets_of, histogram.T[1:])
    cdf = n_below / n_below[-1]
    if reject_share is None:
        errors = positives_below + negatives_below[-1] - negatives_below
        reject_share = (
            np.median(cdf[errors == errors.min()])
            if positives_below[-1] and negatives_below[-1]
            else 0.0
        )
    bin_centres = (histogram[:, 0] + 0.5) / STEPS_PER_UNIT
    bin_centres = np.concatenate(
        [[bin_centres[0] - 2], bin_centres, [bin_centres[-1] + 2]]
    )
    split_index = np.searchsorted(cdf, reject_share, side="right") - 1
    return float(bin_centres[split_index : split_index + 2].mean())
