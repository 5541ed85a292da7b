"""Align embedding vectors with their sharded image datasets using Spark.

The most common jobs are exported here; see :mod:`shardalign.plans` and :mod:`shardalign.streaming`
for the full set.
"""

from shardalign.encoders import LinearEncoder, OnnxEncoder
from shardalign.errors import DeliveryError, OutputExistsError
from shardalign.plans.align import align_embeddings, plan_alignment
from shardalign.plans.backfill import backfill_embeddings
from shardalign.plans.embed import Inference, embed_image_dataset, embed_unfinished_tars
from shardalign.plans.preflight import example_keys, find_index_width
from shardalign.plans.reorder import reorder_folder
from shardalign.plans.verify import verify_alignment, verify_folder
from shardalign.sources.pairs import DeliveryFormat
from shardalign.store import ShardStore

__all__ = [
    "DeliveryError",
    "DeliveryFormat",
    "Inference",
    "LinearEncoder",
    "OnnxEncoder",
    "OutputExistsError",
    "ShardStore",
    "align_embeddings",
    "backfill_embeddings",
    "embed_image_dataset",
    "embed_unfinished_tars",
    "example_keys",
    "find_index_width",
    "plan_alignment",
    "reorder_folder",
    "verify_alignment",
    "verify_folder",
]
