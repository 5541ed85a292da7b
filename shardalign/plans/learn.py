"""Detect misaligned vectors from their captions when exact verification is not possible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardalign.columns import POSITION_COLUMNS, SLOT_COLUMNS
from shardalign.functions.keys import INDEX_WIDTH
from shardalign.operators import caption_checks
from shardalign.operators.addresses import get_slot_claims
from shardalign.operators.caption_model import CaptionModel
from shardalign.runtime.workspace import checkpoint, save_table


def train_pairing_model(
    metadata: DataFrame, vectors: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a caption model, then flag files whose vectors are misaligned with their captions.

    Each file is scored out-of-fold, by a model that was not trained on it.
    """
    captions = checkpoint(caption_checks.get_captions_by_position(metadata))
    training_data = captions.join(
        caption_checks.filter_finite_nonzero(vectors), POSITION_COLUMNS
    )
    model = CaptionModel(
        save_table(
            CaptionModel.fit(training_data, folds_by="file_id").table, model_path
        )
    )
    return caption_checks.check_pairing(captions, vectors, model)


def check_pairing(
    metadata: DataFrame, vectors: DataFrame, model_path: str
) -> DataFrame:
    """Check a new delivery using the model saved by :func:`train_pairing_model`."""
    model = CaptionModel(metadata.sparkSession.read.parquet(model_path))
    captions = caption_checks.get_captions_by_position(metadata)
    return caption_checks.check_pairing(captions, vectors, model, hold_out=False)


def estimate_store_offsets(
    metadata: DataFrame, stored: DataFrame, *, index_width: int = INDEX_WIDTH
) -> DataFrame:
    """Estimate the row offset of each stored shard when the source vectors are no longer available.

    Each shard is scored by a model trained on other shards. Shifted shards in the training data
    pair captions with the wrong vectors, but this label noise is random and only weakens the signal.
    """
    captions = checkpoint(
        caption_checks.get_captions_by_slot(get_slot_claims(metadata, index_width))
    )
    model = CaptionModel.fit(
        captions.join(caption_checks.filter_finite_nonzero(stored), SLOT_COLUMNS),
        folds_by="img_shard",
    )
    return caption_checks.estimate_offsets(captions, stored, model)
