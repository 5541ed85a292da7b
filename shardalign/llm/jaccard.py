"""An exact metric-space self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Unrelated texts are all at distance 1 from each other, so no pivot can separate them. The initial regions
   therefore use prefix filtering to pick nearby pivots: for each of its rarest shingles, a document is assigned
   to the lowest-id document containing it. Two similar sets must share such a shingle, and hence a region.
3. Regions are split into Voronoi cells with triangle-inequality windows (:mod:`shardalign.llm.regions`),
   first by Spark while they are too large for one task and then within a task. A large region that no longer
   shrinks is partitioned into tiles of bounded size.

When only connected components are needed, members linked to the same pivots form a cluster (``clan``) and are
not compared with each other, which avoids quadratic cost on large groups of near-duplicates. Shingles are
compared by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shardalign.llm.batches import to_list_array, find_run_starts
from shardalign.llm.census import read_duplicate_fingerprints, count_fingerprints
from shardalign.llm.regions import N_PIVOTS, SPLIT_PROGRESS_RATIO, Region, RegionJoin
from shardalign.llm.selection import filter_by_ids, exclude_ids
from shardalign.llm.shards import Shard, ShardedCorpus
from shardalign.operators.graph import connected_components
from shardalign.operators.joins import join_summary
from shardalign.runtime.tasks import Columns, map_groups
from shardalign.runtime.workspace import Workspace

# Target weight that one task processes at a time. A member's weight is its shingle count plus MEMBER_WEIGHT.
REGION_WEIGHT = 1 << 20
MEMBER_WEIGHT = 768

_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, shard bigint, row int"
)
_SEEDS_SCHEMA = "doc_id bigint, shingles array<bigint>, seats array<struct<region: bigint, is_resident: boolean, reach: int>>"
_EDGES_SCHEMA = "node bigint, neighbour bigint"
_MEMBERS_SCHEMA = (
    "doc_id bigint, clan bigint, is_resident boolean, reach int, shingles array<bigint>"
)
_CELLS_SCHEMA = f"region bigint, cell int, n_before bigint, {_MEMBERS_SCHEMA}"


class SimilarPairs(NamedTuple):
    """``members`` holds each row's ``n_shingles`` and ``representative``; ``links`` holds edges between representatives."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> SimilarPairs:
    """Return each similar pair of distinct sets once, as ``doc_id`` < ``other_id``. See :func:`cluster_near_duplicates`."""
    members, edges = _build_similarity_graph(
        documents, shingle_words, RegionJoin(percent, every_link=True)
    )
    ordered_pairs = edges.select(
        F.least(*edges.columns).alias("doc_id"),
        F.greatest(*edges.columns).alias("other_id"),
    )
    return SimilarPairs(members, ordered_pairs.distinct())


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A to Z lowercased; a shorter
    text is one shingle. Two sets share an edge if their Jaccard similarity is at least ``percent`` percent. Null and
    empty texts match nothing. Rows with the same id share a component; a null id has a null component and no edges.
    Other columns are ignored.
    """
    members, edges = _build_similarity_graph(
        documents, shingle_words, RegionJoin(percent, every_link=False)
    )
    duplicate_edges = members.filter("doc_id <> representative").select(
        "doc_id", "representative"
    )
    components = connected_components(edges.union(duplicate_edges)).toDF(
        "doc_id", "component_id"
    )
    clusters = join_summary(
        members, components, ["doc_id"], "left", row_id=["doc_id", "representative"]
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the lowest id per :func:`cluster_near_duplicates` cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, shingle_words, percent)
    id_counts = (
        clusters.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = id_counts.filter(~is_canonical | (F.col("count") > 1))
    duplicate_ids, counts = Workspace(
        documents.sparkSession, "duplicates"
    ).save_and_count("ids", duplicate_ids, repeated=is_canonical)
    deduplicated = exclude_ids(documents, duplicate_ids)
    if counts["repeated"]:
        return deduplicated.union(
            filter_by_ids(documents, duplicate_ids.filter(is_canonical)).dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated


def _build_similarity_graph(
    documents: DataFrame, width: int, join: RegionJoin
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < join.percent <= 100:
        raise ValueError(
            "shingles need at least one word, and percent must be from 1 to 100"
        )
    workspace = Workspace(documents.sparkSession, "jaccard")
    corpus = ShardedCorpus(documents, workspace, fold_case=True)
    profiles = workspace.save(
        "profiles",
        corpus.visit(
            corpus.catalogue, partial(_profile_shingle_sets, width), _PROFILES_SCHEMA
        ),
    )
    duplicate_groups = (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "shard", "row")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .filter("n_copies > 1")
    )
    members = join_summary(
        profiles, duplicate_groups, ["digest"], "left", row_id=["shard", "row"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("representative"),
        "shard",
        F.expr(
            "IF(digest IS NOT NULL AND (first IS NULL OR first = (doc_id, shard, row)), row, NULL)"
        ).alias("row"),
    )
    members = workspace.save("members", members)
    representatives = members.filter("row IS NOT NULL").select("shard", "row")

    # Short fingerprints are sufficient because collisions only overestimate shingle frequency.
    bits = min(63, corpus.n_words.bit_length() + 8)

    def extract_fingerprints(
        shard: Shard, mail: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, sets = _select_shingle_sets(width, shard, mail)
        return sets.flatten().to_numpy() >> (63 - bits), np.repeat(
            rows, sets.value_lengths().to_numpy()
        )

    messages = count_fingerprints(
        corpus, representatives, extract_fingerprints, bits
    ).unionByName(representatives, allowMissingColumns=True)
    seeds = workspace.save(
        "seeds",
        corpus.visit(
            messages,
            partial(_assign_initial_regions, width, join.percent, bits),
            _SEEDS_SCHEMA,
        ),
    )
    regions = seeds.select(
        F.inline("seats"), "doc_id", F.col("doc_id").alias("clan"), "shingles"
    )
    min_sizes = (
        regions.filter("is_resident")
        .groupBy("region")
        .agg(F.min(F.size("shingles")).alias("smallest"))
    )
    regions = join_summary(
        regions, min_sizes, ["region"], "inner", row_id=["doc_id"]
    ).filter("reach >= smallest")
    edges = reduce(
        DataFrame.union, _join_regions(regions, join, workspace, corpus.n_tasks)
    )
    return members.drop("shard", "row"), workspace.save(
        "links", edges.filter("node <> neighbour")
    )


def _build_shingle_sets(width: int, shard: Shard) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each document."""
    starts, hashes = shard.words.windows(width, keep_short=True)
    rows = shard.words.rows[starts]
    all_rows = np.arange(len(shard.words.offsets), dtype=np.int32)
    for start, end in pairwise(np.searchsorted(rows, all_rows).tolist()):
        hashes[start:end].sort()
    distinct = find_run_starts(rows, hashes)
    return to_list_array(np.searchsorted(rows[distinct], all_rows), hashes[distinct])


def _select_shingle_sets(
    width: int, shard: Shard, mail: pa.RecordBatch
) -> tuple[np.ndarray, pa.ListArray]:
    rows = np.sort(mail["row"].drop_null().to_numpy())
    return rows, _build_shingle_sets(width, shard).take(rows)


def _profile_shingle_sets(
    width: int, shard: Shard, _: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the size and digest of each shingle set. Empty sets and null ids cannot match, so their digest is null."""
    sets = _build_shingle_sets(width, shard)
    sizes = sets.value_lengths().to_numpy()
    values = sets.flatten().to_numpy()
    digests = [
        xxh3_128_digest(values[start:end])
        for start, end in pairwise(sets.offsets.to_pylist())
    ]
    is_excluded = (sizes == 0) | shard.doc_ids.is_null().to_numpy(zero_copy_only=False)
    yield {
        "doc_id": shard.doc_ids,
        "n_shingles": sizes,
        "digest": pa.array(digests, pa.binary(), mask=is_excluded),
        "shard": np.full(len(sizes), shard.number),
        "row": np.arange(len(sizes)),
    }


def _assign_initial_regions(
    width: int, percent: int, bits: int, shard: Shard, mail: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the candidate sets that pass the prefix filter, with their initial region assignments (``seats``).

    With shingles ordered by ascending frequency, the overlap of two sets lies at or after their first shared
    shingle. A set is therefore assigned to a shingle's region only if enough shingles remain to meet the threshold.
    The remaining count also bounds the largest set size it can match (``reach``), and ``is_resident`` is true
    only if it could be the smaller set of a pair.
    """
    rows, sets = _select_shingle_sets(width, shard, mail)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    duplicates = read_duplicate_fingerprints(
        sets.flatten().to_numpy() >> (63 - bits), mail
    )
    set_indices = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[
        duplicates.places
    ]
    order = np.lexsort((duplicates.first_id, duplicates.count, set_indices))
    set_indices = set_indices[order]
    regions = duplicates.first_id[order]
    n_remaining = np.cumsum(np.bincount(set_indices))[set_indices] - np.arange(
        len(set_indices)
    )

    assignments = find_run_starts(set_indices, regions)
    assignments = assignments[
        100 * n_remaining[assignments] >= percent * sizes[set_indices[assignments]]
    ]
    assignments = assignments[
        np.lexsort((regions[assignments], set_indices[assignments]))
    ]
    assignments = assignments[
        find_run_starts(set_indices[assignments], regions[assignments])
    ]
    set_indices = set_indices[assignments]
    max_match_sizes = (100 + percent) * n_remaining[assignments] // percent - sizes[
        set_indices
    ]
    run_starts = find_run_starts(set_indices)
    columns = {
        "region": regions[assignments],
        "is_resident": max_match_sizes >= sizes[set_indices],
        "reach": max_match_sizes.astype(np.int32),
    }
    yield {
        "doc_id": shard.doc_ids.take(rows[set_indices[run_starts]]),
        "shingles": sets.take(set_indices[run_starts]),
        "seats": to_list_array(
            np.append(run_starts, len(assignments)),
            pa.record_batch(columns).to_struct_array(),
        ),
    }


def _join_regions(
    members: DataFrame, join: RegionJoin, workspace: Workspace, n_tasks: int
) -> Iterator[DataFrame]:
    """Yield the similarity edges of all regions, in up to two DataFrames per split level."""
    members = members.withColumn("n_before", F.lit(None).cast("bigint"))
    for level in count():
        plans, counts = workspace.save_and_count(
            f"plans-{level}", _plan_regions(members, join), large=F.col("is_split")
        )
        members = join_summary(members, plans, ["region"], "inner", row_id=["doc_id"])
        members = members.withColumn(
            "is_resident",
            F.coalesce(F.col("clan") != F.col("guest_clan"), "is_resident"),
        )
        tiles = _tiles(members.filter("NOT is_split"))
        yield map_groups(
            tiles,
            ["region", "block", "part"],
            lambda batch: join.join(Region.of(batch)),
            _EDGES_SCHEMA,
            n_tasks,
        )
        if not counts["large"]:
            return
        cells = workspace.save(
            f"cells-{level}", _split_regions(members.filter("is_split"), join, n_tasks)
        )
        yield cells.filter("cell IS NULL").select("node", "neighbour")
        members = cells.filter("cell IS NOT NULL").withColumn(
            "region", F.xxhash64("region", "cell")
        )
        members = members.drop("cell", "node", "neighbour")


def _plan_regions(members: DataFrame, join: RegionJoin) -> DataFrame:
    """Plan each unfinished region: whether to split it, which cluster (if any) becomes probe-only, and how to tile it."""
    weight = F.size("shingles").cast("bigint") + MEMBER_WEIGHT
    cluster_stats = members.groupBy("region", "clan").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * F.col("is_resident").cast("int")).alias("residents"),
        F.max("n_before").alias("n_before"),
    )
    region_stats = cluster_stats.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in ("weight", "residents")),
        F.max("n_before").alias("n_before"),
        F.max(F.struct("weight", "clan")).alias("largest"),
    )
    other_clusters_weight = F.col("weight") - F.col("largest.weight")
    is_largest_probe_only = (other_clusters_weight < F.col("residents")) & F.lit(
        not join.every_link
    )
    build_weight = F.when(is_largest_probe_only, other_clusters_weight).otherwise(
        F.col("residents")
    )
    has_shrunk = F.coalesce(
        build_weight <= SPLIT_PROGRESS_RATIO * F.col("n_before"), F.lit(True)
    )
    return region_stats.filter(
        (F.col("residents") > 0) & (other_clusters_weight > 0)
    ).select(
        "region",
        build_weight.alias("residents"),
        F.when(is_largest_probe_only, F.col("largest.clan")).alias("guest_clan"),
        ((build_weight > REGION_WEIGHT) & has_shrunk).alias("is_split"),
        F.ceil(build_weight / REGION_WEIGHT).alias("n_blocks"),
        F.ceil(F.col("weight") / REGION_WEIGHT).alias("n_parts"),
    )


def _member_bucket(n: str) -> Column:
    """Return a member's hash bucket, where column ``n`` holds the number of buckets."""
    return F.pmod(F.xxhash64("doc_id", F.lit(n)), F.col(n))


def _explode_buckets(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(n) - 1))


def _tiles(members: DataFrame) -> DataFrame:
    """Pair each ``block`` of a region's build side (``is_resident``) with each ``part`` of its members as the probe side.

    A region that fits in one task has one block and one part, so none of its rows are replicated.
    """
    build_side = members.filter("is_resident").withColumn(
        "block", _member_bucket("n_blocks")
    )
    build_side = build_side.withColumn("part", _explode_buckets("n_parts"))
    probe_side = members.withColumn("block", _explode_buckets("n_blocks")).withColumn(
        "part", _member_bucket("n_parts")
    )
    probe_side = probe_side.filter(
        ~F.col("is_resident") | (F.col("block") < _member_bucket("n_blocks"))
    )
    tile_members = build_side.union(probe_side.withColumn("is_resident", F.lit(False)))
    return tile_members.select(
        "region", "block", "part", "doc_id", "clan", "is_resident", "reach", "shingles"
    )


def _split_regions(members: DataFrame, join: RegionJoin, n_tasks: int) -> DataFrame:
    """Split every partition of a region on the same pivots. Return cell members and edges as separate rows."""
    centrality_desc = (F.col("reach") / F.size("shingles")).desc()
    pivot_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(
            centrality_desc, F.xxhash64("region", "shingles")
        )
    )
    pivots = (
        members.filter("is_resident")
        .withColumn("pivot", pivot_rank)
        .filter(F.col("pivot") <= N_PIVOTS)
    )
    partitions = members.withColumn("part", _member_bucket("n_parts"))
    partitions = partitions.unionByName(
        pivots.withColumn("part", _explode_buckets("n_parts")), allowMissingColumns=True
    )

    def split_partition(batch: pa.RecordBatch) -> Iterator[Columns]:
        region = Region.of(batch.filter(batch["pivot"].is_null()))
        edges, cells = join.split(
            region, Region.of(batch.filter(batch["pivot"].is_valid()).sort_by("pivot"))
        )
        yield edges
        for cell_id, cell in cells:
            cell_metadata = {
                "region": batch["region"][0],
                "cell": cell_id,
                "n_before": batch["residents"][0],
            }
            yield {
                name: pa.repeat(value, len(cell.doc_id))
                for name, value in cell_metadata.items()
            } | vars(cell)

    return map_groups(
        partitions,
        ["region", "part"],
        split_partition,
        f"{_CELLS_SCHEMA}, {_EDGES_SCHEMA}",
        n_tasks,
    )
