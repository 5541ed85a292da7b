"""Connected components and shortest paths for graphs with long chains and high-degree nodes.

Both algorithms alternate between Spark shuffles and a local NumPy or heap step over blocks of at most
``BLOCK_EDGES`` consecutive edges. Files and slots mostly link to nearby IDs, so the local step covers
most of a chain at once and few iterations are needed. Every iteration is saved to shared storage.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.functions.numbers import integer_divide
from shardalign.operators.joins import join_lookup
from shardalign.operators.numbering import add_row_numbers
from shardalign.runtime.tasks import (
    Columns,
    map_cogroups,
    map_partitions,
    merge_batches,
)
from shardalign.runtime.workspace import Workspace

BLOCK_EDGES = 250_000

# Contracting a node of at most this degree never increases the edge count.
_LOW_DEGREE_THRESHOLD = 3
_CONTRACTION_RATIO_THRESHOLD = 0.95

_EDGE_COLUMNS = ["node", "neighbour"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` with ``component``, the lowest node ID in its component.

    ``edges`` has the numeric columns ``node`` and ``neighbour`` and must not contain self-loops. Uses
    the large-star, small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), whose iteration count grows logarithmically with chain length.
    """
    stars = _materialise(_contract_blocks(edges))
    while not _is_star_forest(stars):
        stars = _materialise(
            _contract_blocks(_small_star(_materialise(_large_star(stars))))
        )
    roots = (
        stars.select("neighbour")
        .distinct()
        .select(F.col("neighbour").alias("node"), "neighbour")
    )
    return stars.union(roots).withColumnRenamed("neighbour", "component")


def find_nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each bigint ``node`` reachable from ``seeds`` through ``edges``, including the seeds.

    ``distance`` counts the edges to the nearest ``seed``; ties go to the lowest seed ID. While the graph exceeds
    one block, low-degree nodes are contracted into shortcut edges. Each iteration shortens every chain by about
    a third, regardless of node IDs. The remaining graph is searched, then the nodes are restored in reverse order.
    """
    seeds = seeds.select("node")
    graph, n_edges = _materialise_and_count(
        _orient_high_to_low(edges).distinct().withColumn("length", F.lit(1))
    )
    contraction_levels, prev_n_edges = [], math.inf
    while BLOCK_EDGES < n_edges <= _CONTRACTION_RATIO_THRESHOLD * prev_n_edges:
        contraction_levels.append(
            _materialise(
                _sample_low_degree_nodes(graph, seeds, len(contraction_levels))
            )
        )
        prev_n_edges = n_edges
        graph, n_edges = _materialise_and_count(
            _contract_nodes(graph, contraction_levels[-1])
        )

    labels = _search_blocks(graph, seeds)
    for nodes in reversed(contraction_levels):
        incident_edges = nodes.select("node", F.inline("ways"))
        neighbour_labels = labels.withColumnRenamed("node", "neighbour")
        candidate_label = F.struct(
            (F.col("distance") + F.col("length")).alias("distance"), "seed"
        )
        candidates = join_lookup(
            incident_edges,
            neighbour_labels,
            ["neighbour"],
            "inner",
            row_id=_EDGE_COLUMNS,
        ).groupBy("node")
        labels = _materialise(
            labels.union(
                candidates.agg(F.min(candidate_label).alias("best")).select(
                    "node", "best.*"
                )
            )
        )
    return labels


def build_star_edges(edges: pa.RecordBatch) -> Columns:
    """Return an edge from each non-root node in a batch of ``edges`` to the lowest node in its component."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return {"node": nodes.take(leaves), "neighbour": nodes.take(root[leaves])}


def _materialise(df: DataFrame) -> DataFrame:
    """Truncate lineage by saving to a table. A checkpoint would retain a size estimate that each iteration squares."""
    return Workspace(df.sparkSession, "graph").save("pass", df)


def _materialise_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    saved, counts = Workspace(df.sparkSession, "graph").save_and_count(
        "pass", df, n=F.lit(True)
    )
    return saved, counts["n"]


def _orient_high_to_low(edges: DataFrame) -> DataFrame:
    """Orient each edge from its higher to its lower node ID."""
    return edges.select(
        F.greatest(*_EDGE_COLUMNS).alias("node"),
        F.least(*_EDGE_COLUMNS).alias("neighbour"),
    )


def _sample_low_degree_nodes(
    graph: DataFrame, seeds: DataFrame, iteration: int
) -> DataFrame:
    """Sample an independent set of low-degree, non-seed nodes, each with its adjacency list in ``ways``."""
    arcs = graph.union(graph.select("neighbour", "node", "length"))
    candidates = (
        arcs.groupBy("node")
        .count()
        .filter(F.col("count") <= _LOW_DEGREE_THRESHOLD)
        .join(seeds, "node", "left_anti")
    )
    arcs = _materialise(
        join_lookup(
            arcs, candidates.select("node"), ["node"], "left_semi", row_id=_EDGE_COLUMNS
        )
    )
    node_rank, neighbour_rank = (
        F.array(F.xxhash64(name, F.lit(iteration)), name) for name in _EDGE_COLUMNS
    )
    excluded_nodes = (
        arcs.filter(node_rank < neighbour_rank)
        .select(F.col("neighbour").alias("node"))
        .distinct()
    )
    nodes = arcs.groupBy("node").agg(
        F.collect_list(F.struct("neighbour", "length")).alias("ways")
    )
    return nodes.join(excluded_nodes, "node", "left_anti")


def _contract_nodes(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace ``nodes`` in ``graph`` with shortcut edges, preserving distances between the remaining nodes."""
    incident_edges = nodes.select("*", F.inline("ways"))
    neighbour_pairs = incident_edges.select(
        "neighbour", "length", F.explode("ways").alias("other")
    )
    shortcuts = neighbour_pairs.filter(
        F.col("other.neighbour") > F.col("neighbour")
    ).select("other.neighbour", "neighbour", F.col("length") + F.col("other.length"))
    edges = graph.join(
        _orient_high_to_low(incident_edges), _EDGE_COLUMNS, "left_anti"
    ).union(shortcuts)
    return edges.groupBy(*_EDGE_COLUMNS).agg(F.min("length").alias("length"))


def _search_blocks(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """Label nodes with their nearest seed and distance, taking one iteration per block crossing on a shortest path."""
    numbered_edges = add_row_numbers(graph, _EDGE_COLUMNS)
    blocks = _materialise(
        numbered_edges.select(
            *graph.columns, integer_divide("row_no", BLOCK_EDGES).alias("block")
        )
    )
    block_nodes = blocks.select(
        "block", F.explode(F.array(*_EDGE_COLUMNS)).alias("node")
    ).distinct()
    labels = seeds.select(
        "node",
        F.lit(0).alias("distance"),
        F.col("node").alias("seed"),
        F.lit(True).alias("is_new"),
    )
    while True:
        frontier = join_lookup(
            block_nodes,
            labels.filter("is_new"),
            ["node"],
            "inner",
            row_id=block_nodes.columns,
        )
        candidates = map_cogroups(
            blocks,
            frontier,
            ["block"],
            _propagate_block_labels,
            "node bigint, distance int, seed bigint",
        )
        candidates = candidates.drop("block").withColumn("is_new", F.lit(True))
        best_label = F.min(F.struct("distance", "seed", "is_new")).alias("best")
        combined_labels = labels.withColumn("is_new", F.lit(False)).union(candidates)
        labels = _materialise(
            combined_labels.groupBy("node").agg(best_label).select("node", "best.*")
        )
        if labels.filter("is_new").isEmpty():
            return labels.drop("is_new")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(F.posexplode(F.array(*_EDGE_COLUMNS)).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("neighbour").alias("lowest")
    )
    joined = join_lookup(
        edges.toDF("node", "via"),
        min_neighbours,
        ["via"],
        "left",
        row_id=["node", "via"],
    )
    return joined.select(
        "node", F.coalesce("lowest", "via").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    source_node = F.when(
        F.col("neighbour") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    joined = join_lookup(edges, min_neighbours, ["node"], "inner", row_id=_EDGE_COLUMNS)
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _contract_blocks(edges: DataFrame) -> DataFrame:
    """Replace each block's edges with one star per local component, rooted at its lowest node."""
    block_edges = BLOCK_EDGES

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for merged in merge_batches(batches, max_rows=block_edges):
            for start in range(0, merged.num_rows, block_edges):
                yield build_star_edges(merged.slice(start, block_edges))

    sorted_edges = (
        _orient_high_to_low(edges)
        .repartitionByRange(*_EDGE_COLUMNS)
        .sortWithinPartitions(*_EDGE_COLUMNS)
    )
    return map_partitions(sorted_edges, contract_partition, sorted_edges.schema)


def _propagate_block_labels(edges: pa.RecordBatch, labels: pa.RecordBatch) -> Columns:
    """Propagate ``labels`` over one block's edges using multi-source Dijkstra."""
    fields = ["distance", "seed", "node"]
    adjacency = defaultdict(list)
    for node, neighbour, length in zip(
        *(edges[name].to_pylist() for name in (*_EDGE_COLUMNS, "length"))
    ):
        adjacency[node].append((neighbour, length))
        adjacency[neighbour].append((node, length))
    queue = sorted(zip(*(labels[name].to_pylist() for name in fields)))
    settled = []
    while queue:
        distance, seed, node = label = heapq.heappop(queue)
        if node in adjacency:
            settled.append(label)
            for neighbour, length in adjacency.pop(node):
                heapq.heappush(queue, (distance + length, seed, neighbour))
    return dict(zip(fields, zip(*settled)))
