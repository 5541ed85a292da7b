"""End-to-end CLI tests, from downloading a URL list to verifying the output shards."""

import base64
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq

from shardalign import LinearEncoder, cli
from shardalign.cli import FAULTS_FOUND, OK, REFUSED
from tests.support.files import load_arrays, write_delivery, write_files


def run(command, base_dir):
    """Run a CLI command, expanding each ``@name`` argument to ``base_dir / name``."""
    return cli.main(
        [
            str(base_dir / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
    )


def make_pixel_data_uri(*rgb):
    return (
        '"data:;base64,'
        + base64.b64encode(b"P6\n1 1\n255\n" + bytes(rgb)).decode()
        + '"'
    )


def test_download_embed_reorder_and_verify(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        cli, "OnnxEncoder", Mock(side=1, return_value=LinearEncoder(np.eye(3)))
    )
    urls = [
        make_pixel_data_uri(255, 128, 128),
        "unreachable",
        make_pixel_data_uri(128, 255, 128),
        make_pixel_data_uri(128, 128, 255),
    ]
    write_files(
        tmp_path,
        {"list.csv": "".join(f"{url},caption\n" for url in ["url", *urls]).encode()},
    )
    delivery_args = "--embeddings @run/img_emb --metadata @run/metadata"

    assert (
        run(
            "download --csv @list.csv --output @images --samples-per-shard 3 --retry --codec ppm",
            tmp_path,
        )
        == OK
    )
    assert "--index-width 1" in capsys.readouterr().out
    model_args = "--images @images --codec ppm --model @model.onnx --width 3"
    assert run(f"embed {model_args} --output @run --dtype float16", tmp_path) == OK
    assert (
        run(f"reorder {delivery_args} --output @aligned --index-width 1", tmp_path)
        == OK
    )
    assert "Reordered 2 pairs into 2 shards" in capsys.readouterr().out
    assert run(f"verify {delivery_args} --aligned @aligned", tmp_path) == OK
    assert (
        run(f"backfill {model_args} --aligned @aligned --index-width 1", tmp_path) == OK
    )
    assert run("example-keys --metadata @images --reports @reports", tmp_path) == OK
    assert "000010" in capsys.readouterr().out
    assert {
        name: np.rint(rows).tolist()
        for name, rows in load_arrays(tmp_path / "aligned").items()
    } == {
        "img_emb_000000.npy": [[1, 0, 0], [0, 0, 0], [0, 1, 0]],
        "img_emb_000001.npy": [[0, 0, 1]],
    }


def test_exit_codes_distinguish_data_errors_from_failed_preconditions(
    spark, tmp_path, capsys
):
    write_delivery(tmp_path, {1: [("0000103", [1])], 2: [("oops", [2])]})
    delivery_args = "--embeddings @img_emb --metadata @metadata"

    assert run(f"verify {delivery_args} --aligned @aligned", tmp_path) == REFUSED
    assert (
        run("verify --embeddings @metadata --metadata @img_emb --aligned @.", tmp_path)
        == FAULTS_FOUND
    )
    assert (
        run(f"reorder {delivery_args} --output @aligned --index-width 2", tmp_path)
        == FAULTS_FOUND
    )
    assert "bad_key" in capsys.readouterr().out
    assert (
        run(f"reorder {delivery_args} --output @aligned --index-width 2", tmp_path)
        == REFUSED
    )
    assert "set overwrite" in capsys.readouterr().err
    assert (
        run(f"verify {delivery_args} --aligned @aligned --shard-width 4", tmp_path)
        == FAULTS_FOUND
    )
    assert "missing_shard" in capsys.readouterr().out


def test_example_keys_are_saved_for_every_file(spark, tmp_path, capsys):
    write_delivery(
        tmp_path, {file_id: [(f"{file_id:05d}03", [1])] for file_id in range(50)}
    )
    assert run("example-keys --metadata @metadata --reports @reports", tmp_path) == OK
    (report_path,) = tmp_path.glob("reports/*/keys")
    stdout = capsys.readouterr().out
    assert "0000103" in stdout and str(report_path) in stdout
    assert sorted(pq.read_table(report_path)["file_id"].to_pylist()) == list(range(50))
