"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

A token budget flows down a tree such as domain, language, source. Each leaf then reads its documents
in a new seeded order per epoch, until its budget is spent. Only one cut-off per leaf meets the texts.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardalign.llm.columns import (
    group_key,
    text_or_empty,
    unpack_rows,
    pack_row,
    words,
)
from shardalign.operators.joins import join_summary
from shardalign.runtime.workspace import Workspace

# A leaf's last epoch is summed in 2**BUCKET_BITS ranges, and the one where its budget ends is cut up once
# more. Only the last of those finer ranges is sorted, however large the leaf is.
BUCKET_BITS = 8


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should hold.

    ``weights`` has one entry per level of the tree, from the top: a column, and the weight of its values
    relative to their siblings. A key is a value, or the tuple of values down to one particular node. Other
    values, null included, weigh ``default_weight``; weight 0 leaves a branch out. The budget is
    ``total_tokens`` or else ``corpus_share`` of all tokens. No document is used over ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str | tuple[str, ...], float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if (
            min(
                *weights, self.default_weight, self.corpus_share, self.total_tokens or 0
            )
            < 0
        ):
            raise ValueError("weights and budgets cannot be negative")

    def weight(self, path: Column, depth: int) -> Column:
        """The weight of the node that the first ``depth`` values of ``path`` name."""
        named = list(self.weights.values())[depth - 1].items()
        nodes = [
            F.when(F.slice(path, 1, depth) == F.lit(list(key)), w)
            for key, w in named
            if isinstance(key, tuple)
        ]
        values = [
            F.when(path[depth - 1] == key, w)
            for key, w in named
            if not isinstance(key, tuple)
        ]
        return F.coalesce(*nodes, *values, F.lit(self.default_weight)).cast("double")

    def draw(self, epoch: str) -> Column:
        """What orders the documents of a leaf within ``epoch``."""
        return F.xxhash64(F.lit(self.seed), F.col(epoch).cast("int"), "doc_id")


def mix_sources(
    documents: DataFrame, recipe: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """One row for each use of a document, with its ``n_tokens``, its ``epoch`` from 0 and its ``draw`` in that.

    ``tokens`` gives a document's size and defaults to its words; null counts as 0. A leaf takes whole
    documents by epoch and draw until it has reached its budget, so it exceeds it by less than the last
    one. Rows of a leaf that share a ``doc_id``, null included, are taken or left together. A leaf
    without tokens gives nothing, nor does an empty table.
    """
    tokens = (
        F.size(words(text_or_empty()))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    path = group_key(list(recipe.weights)).alias("path")
    rows = documents.select(
        pack_row(), path, "doc_id", tokens.cast("bigint").alias("n_tokens")
    )
    workspace = Workspace(documents.sparkSession, "mixing")
    sizes = workspace.save("sizes", rows.drop("row"))
    leaves = workspace.save(
        "leaves", sizes.groupBy("path").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    epochs = plan_budgets(leaves, recipe).filter("budget > 0")
    epochs = epochs.selectExpr(
        "path", "budget div n_tokens AS whole_epochs", "budget % n_tokens AS wanted"
    )
    epochs = workspace.save("epochs", epochs)
    cut_offs = epochs.drop("wanted").join(
        _find_partial_epoch_cutoffs(sizes, epochs, recipe), "path", "left"
    )

    in_prefix = F.coalesce(
        recipe.draw("whole_epochs") <= F.col("last_draw"), F.lit(False)
    )
    uses = F.array_repeat(
        F.lit(True), F.col("whole_epochs").cast("int") + in_prefix.cast("int")
    )
    used = join_summary(rows, cut_offs, ["path"], "inner", row_id=["doc_id"])
    used = used.select("*", F.posexplode(uses).alias("epoch", "is_used"))
    return unpack_rows(
        used.select("row", "n_tokens", "epoch", recipe.draw("epoch").alias("draw"))
    )


def plan_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Add the token ``budget`` to ``leaves``, which have an array ``path`` and their ``n_tokens``.

    What a node cannot supply goes to its siblings by weight. Only when they are all exhausted does the
    shortage reach the parent's siblings. Budgets add up to the recipe's, or to all that can be supplied.
    """
    depths = range(1, len(recipe.weights) + 1)
    is_wanted = reduce(
        operator.and_, (recipe.weight(F.col("path"), depth) > 0 for depth in depths)
    )
    leaves = leaves.withColumn(
        "supply", F.when(is_wanted, F.col("n_tokens") * recipe.max_epochs).otherwise(0)
    )
    share = F.floor(F.sum("n_tokens") * recipe.corpus_share)
    total = F.coalesce(F.lit(recipe.total_tokens), share).alias("budget")
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(total)
    for depth in depths:
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("pool")
        )
        children = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("supply").alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": recipe.weight(F.col("path"), depth),
                }
            )
        )
        nodes = _allocate_child_budgets(children.join(parents, "parent"))
    return nodes


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by water-filling; whole tokens go to the largest remainders."""
    siblings = Window.partitionBy("parent")
    by_exhaustion = siblings.orderBy(F.try_divide("supply", "weight"), "path")
    so_far = by_exhaustion.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = siblings.orderBy(
        F.try_divide("supply", "weight").desc(), F.desc("path")
    )
    pool_left = F.col("pool") - F.sum("supply").over(so_far) + F.col("supply")
    levelled = children.withColumn(
        "level", F.try_divide(pool_left, F.sum("weight").over(from_here))
    )
    share = F.coalesce(F.max("level").over(siblings) * F.col("weight"), F.lit(0.0))
    floored = levelled.withColumn("share", share).withColumn(
        "whole", F.least("supply", F.floor("share"))
    )
    has_more = F.col("whole") < F.col("supply")
    turn = F.row_number().over(
        siblings.orderBy(~has_more, F.col("whole") - F.col("share"), "path")
    )
    gets_more = has_more & (turn <= F.col("pool") - F.sum("whole").over(siblings))
    return floored.select(
        "path", "n_tokens", (F.col("whole") + gets_more.cast("int")).alias("budget")
    )


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, epochs: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """For each leaf with a partial epoch, the draw at which it has the tokens ``wanted`` from that."""
    drawn = join_summary(
        sizes, epochs.filter("wanted > 0"), ["path"], "inner", row_id=["doc_id"]
    )
    drawn = drawn.withColumn("draw", recipe.draw("whole_epochs"))
    for bits in (BUCKET_BITS, 2 * BUCKET_BITS):
        drawn = drawn.withColumn("bucket", F.shiftright("draw", 64 - bits))
        last_buckets = _find_cutoff_step(drawn, "bucket")
        drawn = join_summary(
            drawn.drop("wanted"),
            last_buckets,
            ["path", "bucket"],
            "inner",
            row_id=["doc_id"],
        )
    return _find_cutoff_step(drawn, "draw").select(
        "path", F.col("draw").alias("last_draw")
    )


def _find_cutoff_step(drawn: DataFrame, step: str) -> DataFrame:
    """Each leaf's first ``step`` by whose end it has the tokens ``wanted``, and how many it wants of that step."""
    steps = drawn.groupBy("path", "wanted", step).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    before = F.sum("n_tokens").over(Window.partitionBy("path").orderBy(step)) - F.col(
        "n_tokens"
    )
    remaining = steps.withColumn("wanted", F.col("wanted") - before)
    return remaining.filter("wanted BETWEEN 1 AND n_tokens").select(
        "path", step, "wanted"
    )
