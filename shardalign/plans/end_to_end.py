"""End-to-end pipeline from a list of URLs to verified, aligned embedding shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shardalign.operators.images import IMAGE_SIZE
from shardalign.plans.download import SAMPLES_PER_SHARD, download_url_table
from shardalign.plans.embed import Inference, embed_unfinished_tars
from shardalign.plans.reorder import ReorderRun, reorder_folder
from shardalign.plans.verify import verify_folder
from shardalign.runtime import storage
from shardalign.sinks.pairs import delivery_folders
from shardalign.sources.web import Fetcher


def urls_to_aligned_shards(
    urls: DataFrame,
    order_by: Sequence[str],
    output: str,
    fetcher: Fetcher,
    inference: Inference,
    *,
    samples_per_shard: int = SAMPLES_PER_SHARD,
    image_size: int = IMAGE_SIZE,
) -> ReorderRun:
    """Run the download, embed, reorder and verify stages.

    Stages share state only through the ``images``, ``inference`` and ``aligned`` subfolders of
    ``output``. Rerun to resume after an interruption: shards that are already downloaded or
    embedded are skipped by those stages.
    """
    spark = urls.sparkSession
    images_dir, delivery_dir, aligned_dir, reports_dir = (
        storage.join(output, name)
        for name in ("images", "inference", "aligned", "reports")
    )
    dataset = download_url_table(
        urls,
        order_by,
        images_dir,
        fetcher,
        samples_per_shard=samples_per_shard,
        image_size=image_size,
        codec=inference.codec,
    )
    embed_unfinished_tars(
        spark, images_dir, delivery_dir, inference, reports=reports_dir
    )

    folders = (*delivery_folders(delivery_dir), aligned_dir)
    layout_options = {
        "index_width": dataset.index_width,
        "row_shape": [inference.model.width],
    }
    run = reorder_folder(
        spark, *folders, **layout_options, overwrite=True, reports=reports_dir
    )
    verification = verify_folder(
        spark, *folders, **layout_options, equal_nan=True, reports=reports_dir
    )
    if verification.n_errors or verification.n_unchecked_pairs:
        raise RuntimeError(
            f"{verification.n_errors} vectors and {verification.n_unchecked_pairs} pairs failed; see {reports_dir}"
        )
    return run
