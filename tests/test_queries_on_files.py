"""Tests comparing queries over ``.npy``, Parquet, tar and CSV bytes with brute-force reference results."""

import re
from collections import Counter, defaultdict

import numpy as np

from shardalign.queries import embed, exports, reorder, streams
from tests.support import brute_force as plain
from tests.support.rows import assert_rows_equal
from tests.support.settings import parametrize_query


def to_expected_rows(pairs, width):
    slots = plain.aligned(plain.winners(pairs))
    return [
        (shard, index, f"img_emb_{shard:0{width}d}.npy", *rest)
        for shard, index, *rest in slots
    ]


@parametrize_query(reorder.sample_keys)
def test_sample_keys_returns_two_distinct_rows_per_file(tables, rows):
    keys_by_pos = {
        (path, pos): (file_id, key)
        for path, pos, file_id, column, key, *_ in plain.metadata_rows(tables)
        if column
    }
    row_counts = Counter(path for path, _ in keys_by_pos)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(p, n) for p, count in row_counts.items() for n in (1, 2)[:count]],
    )
    assert len({(row.file_path, row.row_pos) for row in rows}) == len(rows)
    assert all(
        keys_by_pos[row.file_path, row.row_pos] == (row.file_id, row.sample_key)
        for row in rows
    )


def test_sample_keys_depends_only_on_seed(spark, sample_tables, request):
    baseline = set(reorder.sample_keys(spark, sample_tables, seed=1).collect())
    assert set(reorder.sample_keys(spark, sample_tables, seed=2).collect()) != baseline
    request.getfixturevalue("cramped")
    assert set(reorder.sample_keys(spark, sample_tables, seed=1).collect()) == baseline


@parametrize_query(reorder.profile_key_widths)
def test_profile_key_widths(tables, rows):
    expected = []
    for width in range(1, 7):
        slots = [
            (file_id, int(key[:-width]), int(key[-width:]))
            for _, _, file_id, _, key, *_ in plain.metadata_rows(tables)
            if key and re.fullmatch(f"[0-9]{{{width + 1},18}}", key)
        ]
        _, shards, indexes = zip(*slots)
        n_matching = sum(file_id == shard for file_id, shard, _ in slots)
        expected.append(
            (width, len(slots), len(set(shards)), max(indexes), n_matching, width == 2)
        )
    assert_rows_equal(rows, expected)


@parametrize_query(reorder.reorder_folder)
def test_reorder_folder(tables, rows):
    assert_rows_equal(rows, to_expected_rows(plain.check_pairs(tables), 5))


@parametrize_query(reorder.reorder_mixed_delivery)
def test_reorder_mixed_delivery(tables, rows):
    arrays = plain.group_files_by_number(tables, "inference_files", "img_emb", "npy")
    metadata = plain.group_files_by_number(
        tables, "inference_files", "metadata", "parquet"
    )
    entries_by_shard = defaultdict(list)
    for file_id in (
        file_id
        for file_id in sorted(arrays)
        if len(arrays[file_id]) == len(metadata[file_id]) == 1
    ):
        array, table = plain.load_array(arrays[file_id][0], "fiu"), plain.load_table(
            metadata[file_id][0]
        )
        if (
            array is None
            or table is None
            or plain.key_column(table) is None
            or len(array) != len(table)
        ):
            continue
        slots = [
            plain.parse_slot(key)
            for key in plain.get_string_column(table, plain.key_column(table))
        ]
        positions = table.to_pydict().get("__index_level_0__", range(len(table)))
        if None not in slots and set(positions) <= set(range(len(array))):
            for position, (shard, index) in sorted(zip(positions, slots)):
                entries_by_shard[shard].append((index, array[position]))
    expected = []
    for shard, entries in entries_by_shard.items():
        (shape, *other_shapes), deduped = {vector.shape for _, vector in entries}, dict(
            reversed(entries)
        )
        for i in range(0 if other_shapes else max(deduped) + 1):
            expected.append(
                (
                    shard,
                    i,
                    shape,
                    i not in deduped,
                    np.ravel(deduped.get(i, np.zeros(shape))).tolist(),
                )
            )
    assert_rows_equal(rows, expected)


@parametrize_query(reorder.verify_damaged_folder)
def test_verify_damaged_folder(tables, rows):
    shards = plain.group_files_by_number(tables, "aligned_files", "aligned", "npy")

    def get_failure_reason(shard, index, vector):
        if len(shards[shard]) != 1:
            return "duplicate_shard" if shards[shard] else "missing_shard"
        if (stored := plain.load_array(shards[shard][0], "fiu")) is None:
            return "bad_shard"
        if index >= len(stored):
            return "missing_slot"
        return None if np.array_equal(stored[index], vector) else "mismatch"

    expected = [
        (file_id, position, *slot, reason)
        for file_id, (_, entries) in plain.check_pairs(tables).items()
        for position, (slot, vector) in enumerate(entries)
        if (reason := get_failure_reason(*slot, vector))
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(embed.backfill_missing_embeddings)
def test_backfill_missing_embeddings(tables, rows):
    shards = plain.group_files_by_number(tables, "aligned_files", "aligned", "npy")
    samples_by_slot = {}
    expected = []
    for path, key, _, vector in sorted(
        plain.embed_samples(tables), key=lambda sample: sample[:2]
    ):
        if slot := plain.parse_slot(key):
            samples_by_slot.setdefault(slot, (path, vector))
    for (shard, index), (path, vector) in samples_by_slot.items():
        stored = plain.load_array(shards[shard][0]) if len(shards[shard]) == 1 else None
        if stored is None or stored.shape[1:] != (64,):
            expected.append((shard, index, path, "missing_shard", vector))
        elif index >= len(stored) or not stored[index].any():
            expected.append(
                (
                    shard,
                    index,
                    path,
                    "missing_slot" if index >= len(stored) else "zero",
                    vector,
                )
            )
    assert_rows_equal(rows, expected)


@parametrize_query(reorder.reorder_run_report)
def test_reorder_run_report(tables, rows):
    expected = [
        (
            file_id,
            reason == "ok",
            reason,
            len(entries),
            len({slot[0] for slot, _ in entries}),
        )
        for file_id, (reason, entries) in plain.check_pairs(tables).items()
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(reorder.reorder_first_pairs)
def test_reorder_first_pairs(tables, rows):
    unpaired_reasons = ("duplicate_id", "no_metadata", "no_embeddings")
    pairs = [
        (file_id, pair)
        for file_id, pair in plain.check_pairs(tables).items()
        if pair[0] not in unpaired_reasons
    ]
    assert_rows_equal(rows, to_expected_rows(dict(pairs[:12]), 5))


@parametrize_query(reorder.reorder_tensor_folder)
def test_reorder_tensor_folder(tables, rows):
    pairs = plain.check_pairs(tables, "patch_emb", (3, 4))
    assert_rows_equal(rows, to_expected_rows(pairs, 6))


@parametrize_query(reorder.reorder_fixed_shard_size)
def test_reorder_fixed_shard_size(tables, rows):
    slots = plain.aligned(plain.winners(plain.check_pairs(tables)))
    expected = {
        (shard, index): ("padding", [0.0] * 64)
        for shard, *_ in slots
        for index in range(100)
    }
    expected |= {
        (shard, index): ("gap" if is_filled else "source", v)
        for shard, index, is_filled, v in slots
    }
    assert_rows_equal(rows, [slot + rest for slot, rest in expected.items()])


@parametrize_query(reorder.reorder_then_verify)
def test_reorder_then_verify(tables, rows):
    pairs = plain.check_pairs(tables)
    vectors_by_slot = plain.winners(pairs)
    expected = [
        (file_id, position, *slot)
        for file_id, (_, entries) in pairs.items()
        for position, (slot, vector) in enumerate(entries)
        if (vector != vectors_by_slot[slot]).any()
    ]
    assert expected
    assert_rows_equal(rows, expected)


@parametrize_query(streams.stream_reorder_files)
def test_stream_reorder_files(tables, rows):
    pairs = plain.check_pairs(tables, first_only=True)
    assert_rows_equal(rows, plain.aligned(plain.winners(pairs)))


@parametrize_query(reorder.images_with_embeddings)
def test_images_with_embeddings(tables, rows):
    slots = plain.aligned(plain.winners(plain.check_pairs(tables)))
    stored = {
        (shard, index): ("filled" if is_filled else "embedded", v)
        for shard, index, is_filled, v in slots
    }
    expected = [
        (
            path,
            key,
            plain.text(members.get("txt")),
            *stored.get(plain.parse_slot(key), ("missing", None)),
        )
        for path, samples in plain.read_tar_samples(tables).items()
        for key, members in samples.items()
        if "ppm" in members and plain.parse_slot(key)
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(exports.write_tar_shards)
def test_write_tar_shards(tables, rows):
    samples_by_slot, archives = {}, defaultdict(list)
    for samples in plain.read_tar_samples(tables).values():
        for key, members in sorted(samples.items()):
            if "ppm" in members and plain.parse_slot(key):
                samples_by_slot.setdefault(plain.parse_slot(key), (key, members))
    for (shard, _), (key, members) in sorted(samples_by_slot.items()):
        archives[shard] += [
            (f"{key}.{ext}", members[ext])
            for ext in ("ppm", "txt", "json")
            if ext in members
        ]
    expected = [
        (f"{shard:05d}.tar", position, name, len(data), plain.sha256(data))
        for shard, members in archives.items()
        for position, (name, data) in enumerate(members)
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(embed.embedding_coverage_by_tar)
def test_embedding_coverage_by_tar(tables, rows):
    metadata_keys = {row[4] for row in plain.metadata_rows(tables)}
    expected = []
    for path, samples in plain.read_tar_samples(tables).items():
        image_keys = {key for key, members in samples.items() if "ppm" in members}
        expected.append(
            (
                path,
                len(image_keys),
                len(image_keys & metadata_keys),
                sorted(image_keys - metadata_keys),
            )
        )
    assert_rows_equal(rows, expected)


@parametrize_query(embed.embed_batches)
def test_embed_batches(tables, rows):
    expected = []
    for row in plain.get_successful_responses(tables):
        image = plain.decode(row["body"])
        expected.append(
            (
                row["url"],
                row["attempt"],
                bool(image),
                image and plain.embed(tables, image),
            )
        )
    assert_rows_equal(rows, expected)


@parametrize_query(embed.embed_image_dataset)
def test_embed_image_dataset(tables, rows):
    assert_rows_equal([row[:4] for row in rows], plain.embed_samples(tables))
    row_counts = Counter(row.file_id for row in rows)
    assert set(row_counts) <= set(range(len(plain.read_tar_samples(tables))))
    assert_rows_equal(
        [row[4:] for row in rows],
        [(file_id, i) for file_id, n in row_counts.items() for i in range(n)],
    )


@parametrize_query(embed.embed_unfinished_tars)
def test_embed_unfinished_tars(tables, rows):
    def is_finished(file_id):
        arrays = [
            plain.load_array(data)
            for data in plain.get_files_by_number(tables, "img_emb")
            .get(file_id, {})
            .values()
        ]
        metadata = [
            plain.load_table(data)
            for data in plain.get_files_by_number(tables, "metadata")
            .get(file_id, {})
            .values()
        ]
        row_counts = [
            None if contents is None else len(contents)
            for contents in arrays + metadata
        ]
        return (
            len(arrays) == len(metadata) == 1
            and None not in row_counts
            and row_counts[0] == row_counts[1]
        )

    matches = (
        re.fullmatch(r"images/([0-9]+)\.tar", path)
        for path in plain.read_tar_samples(tables)
    )
    unfinished = {
        match[0]: int(match[1])
        for match in matches
        if match and not is_finished(int(match[1]))
    }
    expected = [
        (path, key, unfinished[path], vector)
        for path, key, _, vector in plain.embed_samples(tables)
        if path in unfinished
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(streams.stream_embed_tars)
def test_stream_embed_tars(tables, rows):
    expected = [
        (path, key, vector) for path, key, _, vector in plain.embed_samples(tables)
    ]
    assert_rows_equal(rows, expected)


@parametrize_query(embed.urls_to_aligned_shards)
def test_urls_to_aligned_shards(tables, rows):
    bodies = plain.get_first_response_bodies(tables)
    urls = [
        row["url"]
        for row in sorted(
            plain.rows(tables, "url_list"), key=lambda row: row["line_no"]
        )
    ]
    vectors_by_slot = {
        divmod(i, 100): plain.embed(tables, plain.downscale_image(image))
        for i, url in enumerate(urls)
        if (image := plain.decode(bodies.get(url)))
    }
    assert_rows_equal(rows, plain.aligned(vectors_by_slot))
