"""Scalability tests for salted joins, row numbering, graph algorithms and query plans."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardalign import ShardStore, plan_alignment
from shardalign.operators import graph, joins, placement
from shardalign.operators.numbering import add_row_numbers
from shardalign.plans.export import rebalance_pairs
from shardalign.queries import align, keys, reorder, soundness
from shardalign.runtime import tasks
from shardalign.runtime.workspace import checkpoint
from shardalign.sinks import files
from shardalign.sources.listing import list_files, filter_numbered_files
from shardalign.sources.npy import scan_npy
from tests.support.rows import assert_rows_equal


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles_with_column(column, df, capsys):
    return len(
        re.findall(rf"\) Exchange\nInput .*\b{column}#", get_query_plan(df, capsys))
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def rows_to_write(monkeypatch):
    """Return a getter for the first DataFrame that a sink passed to ``map_partitions``."""
    map_partitions_spy = Mock(wraps=files.map_partitions)
    monkeypatch.setattr(files, "map_partitions", map_partitions_spy)
    return lambda: map_partitions_spy.call_args_list[0].args[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, cramped, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 150 THEN id % 2 WHEN id < 250 THEN id END AS key"
    )
    lookup_df = spark.range(1, 200).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        joins.join_summary(skewed_df, lookup_df, ["key"], how, row_id=["id"]),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, configure, hot_key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    skewed_df = spark.range(1_000_000).selectExpr(
        "id", f"if(id % 3 = 0, id, {hot_key}) AS key"
    )
    lookup_df = spark.range(1_000_000).toDF("key")
    assert (
        get_max_partition_fraction(
            joins.join_lookup(skewed_df, lookup_df, ["key"], "left", row_id=["id"])
        )
        < 0.2
    )


def test_highly_compressed_embeddings_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(20_000).selectExpr(
        "id", "array_repeat(0F, 512) AS embedding"
    ).write.parquet(str(tmp_path / "zeros"))
    zeros_df = spark.read.parquet(str(tmp_path / "zeros"))
    joined_df = joins.join_lookup(
        spark.range(10**6), zeros_df, ["id"], "left", row_id=["id"]
    )
    assert not re.search(
        r"BroadcastExchange\nInput .*embedding", get_query_plan(joined_df, capsys)
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in joins.apply_bloom_filter(
            spark.range(100_000), spark.range(0, 10**5, 50), ["id"], 2000
        ).collect()
    }
    assert candidate_ids >= set(range(0, 10**5, 50)) and len(candidate_ids) < 6000


def test_aligned_table_shuffles_vectors_once(spark, sample_tables, cramped, capsys):
    assert (
        count_shuffles_with_column(
            "embedding", align.aligned_table(spark, sample_tables), capsys
        )
        == 1
    )


def test_only_vectors_outside_primary_shard_are_joined_to_slots(spark, cramped):
    df = spark.range(40).selectExpr(
        "id div 10 AS file_id", "id % 10 AS row_pos", "array(float(id)) AS embedding"
    )
    df = df.selectExpr(
        "*",
        "string(if(embedding[0] = 39, 10010, 10000 * (file_id + 1) + row_pos)) AS key",
    )
    store = Mock(ShardStore)
    plan_alignment(df.drop("embedding"), df.drop("key")).write(store)
    assert_rows_equal(
        store.write.call_args.args[0].select("embedding").dropna(), [([39.0],)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_block_join_matches_plain_join_and_keeps_each_block_in_one_partition(
    spark, how
):
    left_df = spark.range(300).selectExpr("nullif(id % 200, 7) AS key", "id")
    right_df = spark.range(250).selectExpr(
        "nullif(50 + id % 200, 60) AS key", "-id AS value"
    )
    block = F.expr("key div 10")
    joined_df = joins.join_in_blocks(
        left_df, right_df, ["key"], how, block=[block], n_tasks=5
    )
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how).collect())
    block_partitions = set(joined_df.select(block, F.spark_partition_id()).collect())
    assert (
        len(block_partitions) == len(dict(block_partitions))
        and get_max_partition_fraction(joined_df) < 0.6
    )


def test_rebalance_shuffles_vectors_once_and_splits_large_file(
    spark, cramped, tmp_path, rows_to_write, capsys
):
    df = spark.range(400).selectExpr(
        "0L AS file_id", "id * 7 % 400 AS row_pos", "'1' AS key", "array(1F) embedding"
    )
    rebalance_pairs(
        checkpoint(df.drop("embedding")), checkpoint(df.drop("key")), str(tmp_path), 2
    )
    assert count_shuffles_with_column("embedding", rows_to_write(), capsys) == 1
    assert get_max_partition_fraction(rows_to_write()) < 0.5
    file_parts_df = (
        rows_to_write().filter("_file IS NULL").select("file_id", "_part").distinct()
    )
    assert file_parts_df.count() <= 400 / placement.BLOCK_ROWS


def test_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    np.save(tmp_path / "e_0.npy", np.ones((1000, 8)))
    monkeypatch.setattr(tasks, "TASK_BYTES", 1000)
    assert (
        scan_npy(
            filter_numbered_files(list_files(spark, str(tmp_path)), ".npy")
        ).rdd.getNumPartitions()
        == 65
    )


@pytest.mark.parametrize(
    ("n_files", "n_bytes", "n_tasks"),
    [
        (0, 0, 1),
        (tasks.FILES_PER_TASK + 1, 0, 2),
        (1, 2 * tasks.BATCH_BYTES + 1, 3),
        (10**6, 10**12, 4),
    ],
)
def test_task_count_is_reduced_only_for_small_workloads(
    spark, n_files, n_bytes, n_tasks
):
    with tasks.tasks_for(n_files, n_bytes):
        assert (
            tasks.task_count(spark),
            tasks.task_count(spark, 9 * tasks.TASK_BYTES),
        ) == (n_tasks, 9)
    assert tasks.task_count(spark) == 4


def test_row_numbers_follow_global_order_across_partitions(spark, cramped):
    values = [n**5 for n in range(-1000, 1000)]
    df = spark.createDataFrame(
        [(v,) for v in random.Random(0).sample(values, len(values))], "value bigint"
    )
    numbered_df = add_row_numbers(df, ["value"])
    assert_rows_equal(numbered_df, [(value, n) for n, value in enumerate(values)])
    assert get_max_partition_fraction(numbered_df) < 0.4


def test_large_file_is_read_in_parallel_and_not_auto_broadcast(
    spark, configure, tmp_path, capsys
):
    np.save(tmp_path / "e_0.npy", np.ones((4000, 8)))
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    vectors_df = scan_npy(
        filter_numbered_files(list_files(spark, str(tmp_path)), ".npy").limit(1)
    )
    assert get_max_partition_fraction(vectors_df) < 0.4
    assert "Broadcast" not in get_query_plan(
        vectors_df.join(spark.range(10**9).toDF("row_pos"), "row_pos"), capsys
    )


def test_connected_components_on_path_cycle_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 8)
    nodes = random.Random(0).sample(range(-500, 500), 400)
    path, cycle, (center, *leaves) = groups = nodes[:200], nodes[200:230], nodes[230:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((center, leaf) for leaf in leaves * 2),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert_rows_equal(
        components_df, [(node, min(group)) for group in groups for node in group]
    )


def test_find_nearest_seeds_matches_reference_bfs(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 300)
    rng = random.Random(0)
    seeds = [3, 501, 1005, 1017, 5000]
    edges = [(n, n + 1) for n in range(900)] + [
        tuple(rng.sample(range(1000, 1100), 2)) for _ in range(90)
    ]
    neighbours, expected = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for seed in seeds:
        visited, frontier, distance = set(), {seed}, 0
        while frontier:
            expected |= {
                node: min(expected.get(node, (distance, seed)), (distance, seed))
                for node in frontier
            }
            visited |= frontier
            frontier, distance = (
                set().union(*(neighbours[node] for node in frontier)) - visited,
                distance + 1,
            )
    result_df = graph.find_nearest_seeds(
        spark.createDataFrame(edges, "node bigint, neighbour bigint"),
        spark.createDataFrame([(seed,) for seed in seeds], "node bigint"),
    )
    assert_rows_equal(result_df, [(node, *label) for node, label in expected.items()])


def test_find_nearest_seeds_takes_two_passes_on_random_path_graph(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 1000)
    map_cogroups_spy = Mock(wraps=graph.map_cogroups)
    monkeypatch.setattr(graph, "map_cogroups", map_cogroups_spy)
    path = random.Random(0).sample(range(10**6), 3000)
    result_df = graph.find_nearest_seeds(
        spark.createDataFrame(zip(path, path[1:]), "node bigint, neighbour bigint"),
        spark.range(path[0], path[0] + 1).toDF("node"),
    )
    assert_rows_equal(
        result_df, [(node, distance, path[0]) for distance, node in enumerate(path)]
    )
    assert map_cogroups_spy.call_count == 2


@pytest.mark.parametrize(
    "query",
    [
        keys.find_gaps,
        keys.project_addresses,
        soundness.check_row_counts,
        soundness.split_shards,
    ],
    ids=lambda query: query.__name__,
)
def test_key_reports_prune_payload_columns_and_avoid_single_partition(
    spark, sample_tables, capsys, query
):
    plan = get_query_plan(query(spark, sample_tables), capsys)
    assert not re.search(r"ReadSchema: .*\b(embedding|caption|url):", plan)
    assert not re.search("SinglePartition|Python|MapInArrow|Cartesian|NestedLoop", plan)


def test_sampling_limits_rows_per_file_before_shuffle(spark, sample_tables, capsys):
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_query_plan(reorder.sample_keys(spark, sample_tables), capsys),
    )
