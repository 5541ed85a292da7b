"""Alignment checks that use captions instead of a reference copy of the vectors.

Both checks compare a caption with the vectors near its own row. Captions and vectors are therefore
cogrouped into blocks of adjacent rows, whose size is bounded regardless of file or shard length. Each
task processes its blocks in fold order, so only one fold of the model is in memory at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.vectors import dot, is_finite, is_zero
from shardalign.operators.caption_model import (
    CaptionModel,
    tokenize_caption,
    assign_fold,
    to_unit_vectors,
)
from shardalign.operators.placement import position_block_id, resolve_claims
from shardalign.runtime.tasks import Columns, map_cogroups, make_single_row

# A file is suspect if the fraction of captions that best match their own vector is below this. Chance is 0.5.
MIN_WIN_RATE = 0.75

# The largest offset to test in either direction.
MAX_OFFSET = 3


def filter_finite_nonzero(vectors: DataFrame) -> DataFrame:
    """Return the rows whose ``embedding`` is finite and not all zeros."""
    return vectors.filter(is_finite("embedding") & ~is_zero("embedding"))


def get_captions_by_position(metadata: DataFrame) -> DataFrame:
    """Return the tokenized ``words`` of each position that has a non-empty caption."""
    return metadata.filter(F.col("caption") != "").select(
        *POSITION_COLUMNS, tokenize_caption("caption").alias("words")
    )


def get_captions_by_slot(claims: DataFrame) -> DataFrame:
    """Return the tokenized ``words`` of the first non-empty caption for each slot."""
    first_captions = resolve_claims(claims.filter(F.col("caption") != ""), ["caption"])
    return first_captions.select(
        *SLOT_COLUMNS, tokenize_caption("caption").alias("words")
    )


def check_pairing(
    captions: DataFrame,
    vectors: DataFrame,
    model: CaptionModel,
    *,
    hold_out: bool = True,
) -> DataFrame:
    """Compute each file's ``win_rate``: the fraction of captions more similar to their own vector than the next.

    Rows are scored within their block, except for the block's last row. That row is compared with
    the first vector of the next block, wrapping around to the first block at the end of the file.
    """
    predictor = model.predictor(hold_out=hold_out)

    def score_block(
        caption_batch: pa.RecordBatch, vector_batch: pa.RecordBatch
    ) -> Columns | None:
        _, caption_indices, vector_indices = np.intersect1d(
            caption_batch["row_pos"], vector_batch["row_pos"], return_indices=True
        )
        if not len(vector_indices):
            return None
        expected = predictor.expect(
            caption_batch["words"].take(caption_indices),
            caption_batch["fold"][0].as_py(),
        )
        actual = to_unit_vectors(vector_batch["embedding"].take(vector_indices))
        margins = (expected[:-1] * (actual[:-1] - actual[1:])).sum(axis=1)
        boundary_vectors = {
            "first": actual[0],
            "last": actual[-1],
            "last_expected": expected[-1],
        }
        return make_single_row(
            n_rows=len(actual), n_wins=np.count_nonzero(margins > 0), **boundary_vectors
        )

    block_scores = map_cogroups(
        captions.select(
            "*", assign_fold("file_id"), position_block_id("row_pos").alias("block")
        ),
        filter_finite_nonzero(vectors).select(
            *POSITION_COLUMNS,
            assign_fold("file_id"),
            position_block_id("row_pos").alias("block"),
            "embedding",
        ),
        ["fold", "file_id", "block"],
        score_block,
        "n_rows bigint, n_wins bigint, first array<double>, last array<double>, last_expected array<double>",
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    block_scores = block_scores.withColumn(
        "rival",
        F.coalesce(
            F.lead("first").over(file_window), F.first("first").over(file_window)
        ),
    )
    last_row_wins = dot("last_expected", "last") > dot("last_expected", "rival")
    win_rate = (F.sum("n_wins") + F.count_if(last_row_wins)) / F.sum("n_rows")
    file_scores = block_scores.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"), win_rate.alias("win_rate")
    )
    return file_scores.filter(F.col("n_rows") > 1).withColumn(
        "is_suspect", F.col("win_rate") < MIN_WIN_RATE
    )


def estimate_offsets(
    captions: DataFrame, stored_vectors: DataFrame, model: CaptionModel
) -> DataFrame:
    """Estimate each stored shard's ``best_offset`` d, where captions at index i best match vectors at i + d.

    Ties go to the smallest absolute offset. The offset is null for shards without captions.
    """
    predictor = model.predictor()
    offsets = range(-MAX_OFFSET, MAX_OFFSET + 1)

    def score_block(
        caption_batch: pa.RecordBatch, vector_batch: pa.RecordBatch
    ) -> Columns:
        expected = predictor.expect(
            caption_batch["words"], caption_batch["fold"][0].as_py()
        )
        actual = to_unit_vectors(vector_batch["embedding"])
        scores = []
        for offset in offsets:
            shifted = caption_batch["img_index"].to_numpy() + offset
            _, caption_indices, vector_indices = np.intersect1d(
                shifted, vector_batch["img_index"], return_indices=True
            )
            scores.append((expected[caption_indices] * actual[vector_indices]).sum())
        return {"offset": offsets, "fit": scores}

    candidate_blocks = F.sequence(
        *(
            position_block_id(F.col("img_index") + offset)
            for offset in (-MAX_OFFSET, MAX_OFFSET)
        )
    )
    block_scores = map_cogroups(
        captions.select(
            "*", assign_fold("img_shard"), F.explode(candidate_blocks).alias("block")
        ),
        filter_finite_nonzero(stored_vectors).select(
            *SLOT_COLUMNS,
            assign_fold("img_shard"),
            position_block_id("img_index").alias("block"),
            "embedding",
        ),
        ["fold", "img_shard", "block"],
        score_block,
        "offset int, fit double",
    )
    best_offsets = (
        block_scores.groupBy("img_shard", "offset")
        .agg(F.sum(F.col("fit").cast("decimal(18, 6)")).alias("fit"))
        .groupBy("img_shard")
        .agg(
            F.max_by("offset", F.struct("fit", -F.abs("offset"), "offset")).alias(
                "best"
            )
        )
    )
    return (
        stored_vectors.select("img_shard")
        .distinct()
        .join(captions.groupBy("img_shard").count(), "img_shard", "left")
        .join(best_offsets, "img_shard", "left")
        .select(
            "img_shard",
            F.coalesce("count", F.lit(0)).alias("n_captions"),
            F.when(F.col("count").isNotNull(), F.coalesce("best", F.lit(0))).alias(
                "best_offset"
            ),
        )
    )
