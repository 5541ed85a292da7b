"""Command-line interface with one subcommand per file-based job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shardalign.encoders import OnnxEncoder
from shardalign.errors import DeliveryError, OutputExistsError
from shardalign.formats.images import CODECS
from shardalign.functions.keys import INDEX_WIDTH, SHARD_WIDTH
from shardalign.functions.paths import OUTPUT_SHARD_WIDTH
from shardalign.operators.images import BATCH_SIZE, IMAGE_SIZE
from shardalign.plans import download, embed, preflight
from shardalign.plans.backfill import backfill_embeddings
from shardalign.plans.reorder import reorder_folder
from shardalign.plans.verify import verify_folder
from shardalign.runtime.workspace import Workspace, qualify_path
from shardalign.session import local_session
from shardalign.sources.pairs import DeliveryFormat
from shardalign.sources.web import HttpFetcher
from shardalign.store import ShardStore

# Exit codes: success; the job ran but found errors; a precondition failed, so the job did not run.
OK, FAULTS_FOUND, REFUSED = 0, 1, 2

_FLOAT_TYPES = ("float16", "float32", "float64")
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    cores = options.pop("cores")
    spark = (
        SparkSession.builder.getOrCreate() if cores is None else local_session(cores)
    )
    try:
        return command(spark, **options)
    except (DeliveryError, OutputExistsError, FileNotFoundError) as error:
        print(f"shardalign: {error}", file=sys.stderr)
        return REFUSED


def _reorder(spark: SparkSession, **options: Any) -> int:
    """Write one .npy file per image shard, in image order."""
    result = reorder_folder(spark, form=_pop_delivery_format(options), **options)
    print(
        f"Reordered {result.n_succeeded} pairs into {result.manifest.count()} shards; {result.n_failed} pairs failed."
    )
    if result.n_failed:
        _show(result.report.filter("NOT success").select("file_id", "reason"))
    if result.n_conflicts:
        print(
            f"{result.n_conflicts} shards were not written, because their vectors differ in shape."
        )
        _show(result.conflicts)
    return (
        FAULTS_FOUND
        if result.n_failed or result.n_conflicts or not result.n_succeeded
        else OK
    )


def _verify(spark: SparkSession, **options: Any) -> int:
    """Verify that every source vector is stored at the shard and index given by its key."""
    result = verify_folder(spark, form=_pop_delivery_format(options), **options)
    print(f"{result.n_errors} of {result.n_checked_rows} rows are not in their slot.")
    if result.n_errors:
        _show(result.errors)
    if result.n_unchecked_pairs:
        print(f"{result.n_unchecked_pairs} pairs could not be checked.")
        _show(result.unchecked_pairs)
    return OK if result.passed else FAULTS_FOUND


def _sample_keys(spark: SparkSession, metadata: str, seed: int, reports: str) -> int:
    """Save a random sample of keys from each metadata file and show the inferred index width."""
    examples = preflight.example_keys(spark, metadata, seed=seed, bare_numbers=True)
    workspace = Workspace(spark, "example-keys", reports)
    sampled_keys = workspace.save("keys", examples.rows)
    _show(sampled_keys.select("file_id", "draw", "sample_key"))
    print(f"The keys of all files are in {workspace.path('keys')}")
    _show(preflight.find_index_width(spark, metadata, bare_numbers=True))
    if examples.problems.isEmpty() and not sampled_keys.isEmpty():
        return OK
    _show(workspace.save("problems", examples.problems))
    return FAULTS_FOUND


def _download(
    spark: SparkSession,
    csv: str,
    output: str,
    samples_per_shard: int,
    threads: int,
    retry: bool,
    **images: Any,
) -> int:
    """Download images from a CSV of URLs and captions into tar shards, or resume an interrupted download."""
    fetcher, images["codec"] = HttpFetcher(threads), CODECS[images["codec"]]
    dataset = download.build_image_dataset(
        spark, csv, output, fetcher, samples_per_shard=samples_per_shard, **images
    )
    if retry:
        download.retry_failed_downloads(spark, output, fetcher, **images)
    _show(download.read_statuses(spark, output).groupBy("status").count())
    print(
        f"Reorder this data set's embeddings with --index-width {dataset.index_width}."
    )
    return OK


def _embed(spark: SparkSession, resume: bool, **options: Any) -> int:
    """Run an ONNX image model over tar shards and write embedding and metadata files."""
    job = embed.embed_unfinished_tars if resume else embed.embed_image_dataset
    result = job(spark, inference=_pop_inference_config(spark, options), **options)
    n_corrupt = result.damaged_tars.count()
    n_unusable = result.unusable_samples.count()
    print(
        f"Wrote {result.manifest.count()} pairs; {n_corrupt} archives are damaged, {n_unusable} samples unusable."
    )
    if result.passed_over.isEmpty():
        return FAULTS_FOUND if n_corrupt else OK
    print("Members with these endings were passed over:")
    _show(result.passed_over.groupBy("ending").sum("n_members"))
    return FAULTS_FOUND


def _backfill(
    spark: SparkSession, aligned: str, output_shard_width: int, **options: Any
) -> int:
    """Compute missing image embeddings and write them to their slots in the aligned shards."""
    store = ShardStore(spark, aligned, output_shard_width)
    result = backfill_embeddings(
        store=store, inference=_pop_inference_config(spark, options), **options
    )
    n_corrupt = result.damaged_tars.count()
    print(
        f"Filled {result.filled.count()} slots of {result.manifest.count()} shards; {n_corrupt} archives are damaged."
    )
    return FAULTS_FOUND if n_corrupt else OK


def _pop_delivery_format(options: dict[str, Any]) -> DeliveryFormat:
    return DeliveryFormat(
        **{field.name: options.pop(field.name) for field in fields(DeliveryFormat)}
    )


def _pop_inference_config(
    spark: SparkSession, options: dict[str, Any]
) -> embed.Inference:
    codec = CODECS[options.pop("codec")]
    model = OnnxEncoder(
        qualify_path(spark, options.pop("model")),
        options.pop("width"),
        options.pop("side"),
        codec=codec,
    )
    return embed.Inference(
        model, options.pop("batch_size"), codec, options.pop("dtype")
    )


def _show(rows: DataFrame) -> None:
    """Print a sorted preview of a DataFrame. Jobs save the full results under ``--reports``."""
    rows.orderBy(*rows.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_delivery_options(add_arg: Callable[..., argparse.Action]) -> None:
    add_arg("--embeddings", required=True, help="folder of *_N.npy files")
    add_arg("--metadata", required=True, help="folder of *_N.parquet files")
    add_arg(
        "--bare-numbers",
        action="store_true",
        help="also take files named N.npy and N.parquet",
    )
    add_arg("--integers", action="store_true", help="also take vectors of integers")
    add_arg(
        "--position-column",
        help="metadata column that names each row's vector, in the files that have it",
    )
    add_arg(
        "--row-shape",
        type=int,
        nargs="*",
        help="skip the pairs whose vectors have another shape",
    )


def _add_model_options(add_arg: Callable[..., argparse.Action]) -> None:
    add_arg("--images", required=True, help="folder of tar shards")
    add_arg(
        "--codec",
        choices=CODECS,
        default="photo",
        help="image formats to read; photo needs Pillow (%(default)s)",
    )
    add_arg(
        "--model", required=True, help="ONNX file of the image model, in shared storage"
    )
    add_arg("--width", type=int, required=True, help="length of the model's vectors")
    add_arg(
        "--side",
        type=int,
        default=OnnxEncoder.side,
        help="side of the model's input (%(default)s)",
    )
    add_arg(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="images per call of the model (%(default)s)",
    )
    add_arg(
        "--dtype",
        choices=_FLOAT_TYPES,
        default="float32",
        help="type to write (%(default)s)",
    )
    add_arg("--reports", help="folder for the saved reports")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shardalign", description="Line up embeddings with their image shards."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured master",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., int]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_arg = add_command("reorder", _reorder)
    _add_delivery_options(add_arg)
    add_arg("--output", required=True, help="folder for the aligned shards")
    add_arg(
        "--index-width",
        type=int,
        default=INDEX_WIDTH,
        help="digits of a key's index (%(default)s)",
    )
    add_arg(
        "--output-shard-width",
        type=int,
        default=OUTPUT_SHARD_WIDTH,
        help="digits in file names (%(default)s)",
    )
    add_arg("--limit", type=int, help="take only the first pairs, as a trial")
    add_arg("--shard-size", type=int, help="pad every shard to this many rows")
    add_arg("--max-shard-rows", type=int, help="abort rather than write a longer shard")
    add_arg(
        "--dtype",
        choices=_FLOAT_TYPES,
        help="type to write (the widest of each shard's inputs)",
    )
    add_arg(
        "--skip-unpaired",
        action="store_true",
        help="report unpaired files instead of aborting",
    )
    add_arg(
        "--strict", action="store_true", help="abort on any failed pair or repeated key"
    )
    add_arg(
        "--overwrite",
        action="store_true",
        help="replace shards that the output already has",
    )
    add_arg("--reports", help="folder for the saved report")

    add_arg = add_command("verify", _verify)
    _add_delivery_options(add_arg)
    add_arg("--aligned", required=True, help="folder of aligned shards")
    add_arg(
        "--shard-width",
        type=int,
        default=SHARD_WIDTH,
        help="digits of a key's shard (%(default)s)",
    )
    add_arg(
        "--index-width",
        type=int,
        help="digits of a key's index, in place of --shard-width",
    )
    add_arg("--equal-nan", action="store_true", help="let NaN equal NaN")
    add_arg("--reports", help="folder for the saved errors")

    add_arg = add_command("example-keys", _sample_keys)
    add_arg(
        "--metadata", required=True, help="folder of *_N.parquet or N.parquet files"
    )
    add_arg(
        "--reports", default="reports", help="folder for the saved keys (%(default)s)"
    )
    add_arg("--seed", type=int, default=0, help="seed of the draw (%(default)s)")

    add_arg = add_command("download", _download)
    add_arg(
        "--csv",
        required=True,
        help="CSV file, or folder of them, with columns url and caption",
    )
    add_arg("--output", required=True, help="folder for the tar shards")
    add_arg(
        "--samples-per-shard",
        type=int,
        default=download.SAMPLES_PER_SHARD,
        help="rows per shard (%(default)s)",
    )
    add_arg(
        "--image-size",
        type=int,
        default=IMAGE_SIZE,
        help="longest side of a stored image (%(default)s)",
    )
    add_arg(
        "--codec",
        choices=CODECS,
        default="photo",
        help="image format; photo needs Pillow (%(default)s)",
    )
    add_arg(
        "--threads",
        type=int,
        default=HttpFetcher.threads,
        help="requests in flight per task (%(default)s)",
    )
    add_arg("--retry", action="store_true", help="also fetch the failed rows again")

    add_arg = add_command("embed", _embed)
    _add_model_options(add_arg)
    add_arg("--output", required=True, help="folder for img_emb and metadata")
    add_arg(
        "--resume",
        action="store_true",
        help="embed only shards whose pair is missing or damaged",
    )

    add_arg = add_command("backfill", _backfill)
    _add_model_options(add_arg)
    add_arg("--aligned", required=True, help="folder of aligned shards")
    add_arg(
        "--index-width",
        type=int,
        default=INDEX_WIDTH,
        help="digits of a key's index (%(default)s)",
    )
    add_arg(
        "--output-shard-width",
        type=int,
        default=OUTPUT_SHARD_WIDTH,
        help="digits in new names (%(default)s)",
    )
    return parser
