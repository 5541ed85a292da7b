"""Tests for the caption model on synthetic data with known defects."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shardalign.formats import npy
from shardalign.operators import caption_model
from shardalign.plans import learn
from tests.support.rows import assert_rows_equal


def make_captioned_vectors(seed, n_rows):
    """Generate three-word captions and their embeddings (the sum of the word vectors plus noise)."""
    word_vectors = np.random.default_rng(0).normal(size=(40, 16))
    rng = np.random.default_rng(seed + 1)
    word_ids = rng.integers(40, size=(n_rows, 3))
    vectors = word_vectors[word_ids].sum(axis=1) + rng.normal(size=(n_rows, 16))
    return [" ".join(f"word{word_id}" for word_id in row) for row in word_ids], vectors


def make_input_dfs(spark, file_ids, shuffled):
    rows = []
    for file_id in file_ids:
        captions, vectors = make_captioned_vectors(file_id, 120)
        vectors = (
            np.random.default_rng(0).permutation(vectors)
            if file_id == shuffled
            else vectors
        )
        rows += [
            (file_id, row_pos, *row)
            for row_pos, row in enumerate(zip(captions, vectors.tolist()))
        ]
    df = spark.createDataFrame(
        rows, "file_id bigint, row_pos bigint, caption string, embedding array<float>"
    )
    return df.drop("embedding"), df.drop("caption")


def test_detects_shuffled_file_during_training_and_with_saved_model(
    spark, tmp_path, request
):
    scores = learn.train_pairing_model(
        *make_input_dfs(spark, range(6), shuffled=2), str(tmp_path / "model")
    ).collect()
    assert [row.file_id for row in scores if row.is_suspect] == [2]
    predictions_df = learn.check_pairing(
        *make_input_dfs(spark, [10, 11], shuffled=11), str(tmp_path / "model")
    )
    assert_rows_equal(
        predictions_df.select("file_id", "is_suspect"), [(10, False), (11, True)]
    )

    request.getfixturevalue("cramped")
    assert_rows_equal(
        learn.train_pairing_model(
            *make_input_dfs(spark, range(6), shuffled=2), str(tmp_path / "again")
        ),
        scores,
    )


def test_scored_file_is_held_out_from_training(spark, tmp_path):
    scores_df = learn.train_pairing_model(
        *make_input_dfs(spark, [0], shuffled=None), str(tmp_path / "model")
    )
    assert_rows_equal(scores_df, [(0, 120, 0.0, True)])


@pytest.mark.usefixtures("cramped")
def test_detects_offsets_across_block_boundaries(spark):
    offsets = [0, 0, 0, -3, -1, 2, 3]
    metadata_rows = []
    stored_rows = []
    for shard, offset in enumerate(offsets):
        captions, vectors = make_captioned_vectors(shard, 80)
        metadata_rows += [
            (shard, i, f"{shard:05d}{i:04d}", caption)
            for i, caption in enumerate(captions)
        ]
        stored_rows += [
            (shard, i, vector)
            for i, vector in enumerate(np.roll(vectors, offset, axis=0).tolist())
        ]
    offsets_df = learn.estimate_store_offsets(
        spark.createDataFrame(
            metadata_rows,
            "file_id bigint, row_pos bigint, image_path string, caption string",
        ),
        spark.createDataFrame(
            stored_rows, "img_shard bigint, img_index bigint, embedding array<float>"
        ),
    )
    assert_rows_equal(
        offsets_df, [(shard, 80, offset) for shard, offset in enumerate(offsets)]
    )


def test_summing_wide_vectors_over_large_vocabulary_uses_bounded_memory():
    rng = np.random.default_rng(0)
    n_rows = 2000
    n_words = 25
    batch = pa.record_batch(
        {
            "fold": rng.integers(caption_model.N_FOLDS, size=n_rows),
            "words": npy.to_lists(
                rng.integers(caption_model.N_BUCKETS, size=(n_rows, n_words)), np.int32
            ),
            "embedding": npy.to_lists(rng.normal(size=(n_rows, 768))),
        }
    )
    tracemalloc.start()
    scaled_count = sum(
        npy.to_matrix(chunk["sums"])[:, -1].sum()
        for chunk in caption_model._sum_examples(iter([batch]))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert scaled_count == n_rows * n_words * 2**20
    assert peak_bytes < 4 * caption_model.MAX_SUM_BYTES
