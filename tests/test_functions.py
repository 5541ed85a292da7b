"""Unit tests for column expressions, using hand-picked values."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from shardalign.functions import keys, paths, vectors


def evaluate_columns(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*columns).collect()
    ]


def test_splits_keys_by_index_or_shard_width(spark):
    cases = {
        "0000209": (2, 9, 2, 9, None),
        "12345678": (123456, 78, 12345, 678, None),
        "9" * 18: (10**16 - 1, 99, 99999, 10**13 - 1, None),
        "105": (1, 5, None, None, None),
        "12": (None, None, None, None, "too_short"),
        "9" * 19: (None, None, None, None, "too_long"),
        "": (None, None, None, None, "empty"),
        None: (None, None, None, None, "missing"),
        **dict.fromkeys(
            ["-000001", " 0000209", "0000209\n", "٠٠٠٠٢٠٩", "1e00005"],
            (*[None] * 4, "not_digits"),
        ),
    }
    columns = [
        *keys.split_by_index_width("k", 2),
        *keys.split_by_shard_width("k", 5),
        keys.invalid_key_reason("k", 2),
    ]
    assert evaluate_columns(
        spark, "k string", [(key,) for key in cases], *columns
    ) == list(cases.values())


@pytest.mark.parametrize("width", [0, 18])
def test_rejects_out_of_range_key_widths(spark, width):
    with pytest.raises(ValueError, match="key width"):
        keys.split_by_index_width("k", width)


def test_resolve_key_requires_key_column():
    with pytest.raises(ValueError, match="key columns"):
        keys.resolve_key(["caption"])


def test_index_width_fits_max_index():
    assert [keys.index_width_for(size) for size in (1, 10, 11, 100, 100_000)] == [
        1,
        1,
        2,
        2,
        5,
    ]


def test_numbers_are_zero_padded_without_truncation(spark):
    columns = (
        paths.shard_file_name("s"),
        paths.shard_file_name("s", 0),
        paths.tar_file_name("s"),
    )
    assert evaluate_columns(
        spark,
        "s bigint",
        [(7,), (1234567,)],
        *columns,
        keys.format_key("s", F.lit(3), 2),
    ) == [
        ("img_emb_000007.npy", "img_emb_7.npy", "00007.tar", "0000703"),
        ("img_emb_1234567.npy", "img_emb_1234567.npy", "1234567.tar", "123456703"),
    ]


def test_parses_file_numbers_from_paths(spark):
    cases = {
        "a_1/img_emb_07.npy": (7, 7),
        "a_1/12.npy": (12, None),
        "x_3.old.npy": (3, None),
        "x_3.npy.bak": (3, None),
        "x_3_old.npy": (None, None),
        "x_-3.npy": (None, None),
    }
    columns = paths.file_id_from_path("p"), paths.parse_file_number("p", ".npy")
    assert evaluate_columns(
        spark, "p string", [(path,) for path in cases], *columns
    ) == list(cases.values())


def test_vector_equality_is_exact(spark):
    cases = [
        ([0.0, 0.5], [-0.0, 0.5], True, True),
        ([nan, 1.0], [nan, 1.0], False, True),
        ([0.1], [0.1], False, False),
        ([1.0], [1.0, 0.0], False, False),
        ([inf], [inf], True, True),
        (None, [1.0], False, False),
    ]
    columns = vectors.vectors_equal("a", "b"), vectors.vectors_equal(
        "a", "b", equal_nan=True
    )
    rows = [case[:2] for case in cases]
    assert evaluate_columns(
        spark, "a array<float>, b array<double>", rows, *columns
    ) == [case[2:] for case in cases]


def test_digests_are_consistent_with_vector_equality(spark):
    rows = [([0.0, nan],), ([-0.0, -nan],), ([nan, 0.0],), ([0.0, nan, 0.0],)]
    original, equivalent, swapped, longer = evaluate_columns(
        spark, "v array<float>", rows, vectors.digest("v")
    )
    assert original == equivalent
    assert len({original, swapped, longer}) == 3


def test_zero_nan_and_finite_predicates(spark):
    rows = [([0.0, -0.0],), ([0.0, nan],), ([-inf, 0.0],), ([0.0, -1e-40],)]
    columns = vectors.is_zero("v"), vectors.has_nan("v"), vectors.is_finite("v")
    assert evaluate_columns(spark, "v array<float>", rows, *columns) == [
        (True, False, True),
        (False, True, False),
        (False, False, False),
        (False, False, True),
    ]
