"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Each tile pairs a query block with a candidate block. Multiplying their int8 codes estimates every score
to within a known quantisation error. Only pairs that could still be in a query's top k are rescored
from the original vectors, and the per-tile results are combined with a heap merge. The error bounds
are guaranteed, so pruning never drops a true neighbour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.llm.batches import to_list_array, find_run_starts
from shardalign.operators.joins import join_summary
from shardalign.runtime.tasks import (
    BATCH_ROWS,
    Columns,
    batch_rows_as_columns,
    map_groups,
    map_partitions,
    task_count,
)
from shardalign.runtime.workspace import Workspace

# Target number of vector components per query or candidate block. Candidate blocks are split further,
# down to MIN_BLOCK_ROWS, to use all cores.
BLOCK_VALUES = 1 << 21
MIN_BLOCK_ROWS = 1024

# Limits the number of scores a task holds in memory at once.
_MAX_WORKING_ELEMENTS = 1 << 20

_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
_RESULT_COLUMN_TYPES = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


class QuantisedVectors(NamedTuple):
    """Vectors approximated as int8 ``codes`` times ``scales``.

    ``norms`` holds the norms of the original vectors, and ``errors`` the norms of their quantisation errors.
    """

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise non-zero ``vectors``. The errors include a margin for floating-point rounding."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        scales = max_abs / 127
        norms = np.linalg.norm(scaled, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + 1e-9 * norms
        return cls(codes.astype(np.int8), scales, scales * norms, scales * errors)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, *, skip_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Scores are summed in
    double precision, ranks start at 1, and ties go to the lower id. ``skip_self`` excludes candidates with
    the query's own id. Rows with a null id are dropped, as are vectors that are null, empty, all zero or
    contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Only vectors of the same dimension are compared, and a query with fewer than ``k`` candidates
    returns fewer rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    workspace = Workspace(spark, "neighbours")
    vectors = workspace.save(
        "vectors",
        _prepare_vectors(queries, True).union(_prepare_vectors(candidates, False)),
    )
    grids = workspace.save(
        "grids", _plan_block_grids(vectors, spark.sparkContext.defaultParallelism)
    )
    n_tiles = grids.selectExpr(
        "coalesce(sum(n_query_blocks * n_candidate_blocks), 1)"
    ).first()[0]

    def assign_blocks(n_blocks_col: str, is_own_side: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("vec_id"), F.col(n_blocks_col)))
        return F.explode(
            F.when(is_own_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(n_blocks_col) - 1)
            )
        )

    tiled = (
        join_summary(vectors, grids, ["width"], "inner", row_id=["vec_id"])
        .withColumn("query_block", assign_blocks("n_query_blocks", F.col("is_query")))
        .withColumn(
            "candidate_block", assign_blocks("n_candidate_blocks", ~F.col("is_query"))
        )
        .drop("n_query_blocks", "n_candidate_blocks")
    )
    tile_keys = ["width", "query_block", "candidate_block"]
    n_tasks = max(n_tiles // 16, min(2 * n_tiles, task_count(spark)))
    tile_top_k = map_groups(
        tiled, tile_keys, partial(_search_tile, k, skip_self), _TOP_K_SCHEMA, n_tasks
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
    )
    return map_partitions(
        tile_top_k.repartition("query_id").sortWithinPartitions("query_id"),
        partial(_merge_top_k, k),
        schema,
    )


def _prepare_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumns({"width": F.size("embedding"), "is_query": F.lit(is_query)})
    )


def _plan_block_grids(vectors: DataFrame, n_cores: int) -> DataFrame:
    """Compute the number of query and candidate blocks for each vector dimension."""
    n_queries = F.count_if("is_query")
    n_candidates = F.count_if(~F.col("is_query"))
    block_rows = F.ceil(BLOCK_VALUES / F.col("width"))
    min_candidate_blocks = F.least(
        F.lit(n_cores), F.ceil(n_candidates / MIN_BLOCK_ROWS)
    )
    grids = vectors.groupBy("width").agg(
        F.ceil(n_queries / block_rows).alias("n_query_blocks"),
        F.greatest(F.ceil(n_candidates / block_rows), min_candidate_blocks).alias(
            "n_candidate_blocks"
        ),
    )
    return grids.filter("n_query_blocks > 0 AND n_candidate_blocks > 0")


def _search_tile(k: int, skip_self: bool, tile: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each query's top ``k`` candidates within a tile, in descending score order."""
    sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    if not all(side.num_rows for side in sides):
        return
    query_ids, candidate_ids = (side["vec_id"].to_numpy() for side in sides)
    queries, candidates = (
        side["embedding"].flatten().to_numpy().astype(float).reshape(len(side), -1)
        for side in sides
    )
    quant_candidates = QuantisedVectors.of(candidates)
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    codes = quant_candidates.codes.T.astype(
        np.float32 if candidates.shape[1] * 127**2 < 2**24 else np.float64
    )
    chunk_size = _MAX_WORKING_ELEMENTS // len(candidate_ids) + 1
    for start in range(0, len(queries), chunk_size):
        chunk_ids = query_ids[start : start + chunk_size]
        chunk = queries[start : start + chunk_size]
        quant_chunk = QuantisedVectors.of(chunk)
        estimates = (quant_chunk.codes.astype(codes.dtype) @ codes) * np.outer(
            quant_chunk.scales, quant_candidates.scales
        )
        errors = np.column_stack(
            [quant_chunk.norms + quant_chunk.errors, quant_chunk.errors]
        ) @ [quant_candidates.errors, quant_candidates.norms]
        is_allowed = (chunk_ids[:, None] != candidate_ids) | (not skip_self)
        lower_bounds = np.where(is_allowed, estimates - errors, -np.inf)
        thresholds = (
            np.partition(lower_bounds, -k, axis=1)[:, [-k]]
            if len(candidate_ids) > k
            else -np.inf
        )
        rows, columns = np.nonzero(is_allowed & (estimates + errors >= thresholds))

        scores = _inner_products(chunk, rows, candidates, columns)
        order = np.lexsort((candidate_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        query_starts = find_run_starts(rows[top_k])
        offsets = np.append(query_starts, len(top_k))
        yield {
            "query_id": chunk_ids[rows[top_k][query_starts]],
            "vec_ids": to_list_array(offsets, candidate_ids[columns[top_k]]),
            "scores": to_list_array(offsets, scores[top_k]),
        }


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each indexed pair, summing in a fixed order so scores match across tiles."""
    scores = np.empty(len(rows))
    chunk_size = _MAX_WORKING_ELEMENTS // left.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(left[rows[chunk]] * right[columns[chunk]], axis=1)[
            :, -1
        ]
    return scores


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge each query's sorted per-tile lists into its overall top ``k``, streaming a few lists at a time."""

    def iter_ranked_rows() -> Iterator[tuple]:
        for query_id, tiles in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("query_id"),
        ):
            tile_results, top_k = (
                zip((-score for score in tile["scores"]), tile["vec_ids"])
                for tile in tiles
            ), []
            while chunk := list(islice(tile_results, 64)):
                top_k = list(islice(heapq.merge(top_k, *chunk), k))
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            )

    return batch_rows_as_columns(iter_ranked_rows(), _RESULT_COLUMN_TYPES, BATCH_ROWS)
