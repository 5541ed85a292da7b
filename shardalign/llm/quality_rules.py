"""Quality rules whose thresholds adapt to each language and source, with built-in functions only.

Texts are read once and reduced to a few counts. Signals made of those are summarised in quantile
sketches, each group gets fences around its own quartiles, and the fences are joined back.

The sketch is a table of counts in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches
merge by adding counts, so they do not depend on partitioning, and those of several runs can be united.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardalign.llm.columns import group_key, let, text_or_empty, words
from shardalign.operators.joins import join_summary
from shardalign.runtime.workspace import Workspace

# The floor under all adaptive rules.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Neighbouring buckets differ by this factor, so quantiles are right to 1%. Values up to _TINY share a bucket.
_BUCKET_RATIO = 1.02
_EPSILON = 1e-6


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL ``expression`` over the counts of :func:`measure`, and on which side it is suspect.

    ``min_spread`` stands in for the distance between the quartiles where a group hardly varies.
    """

    name: str
    expression: str
    min_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True


SIGNALS = (
    QualitySignal("length", "ln(1 + n_words)", 1.0, low_is_bad=True, high_is_bad=False),
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.7, low_is_bad=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, word_chars)", 0.015),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.2),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.06),
)


def apply_quality_rules(
    documents: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    signals: Sequence[QualitySignal] = SIGNALS,
    *,
    reach: float = 3.0,
    min_documents: int = 50,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """One verdict per row: the columns of :func:`measure`, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` marks texts that are too short or too repetitive for any group, null and empty ones
    among them. ``broken_rules`` names the signals outside the :func:`fences` of the row's group ``by``, in
    which null is a value like any other. A value on a fence passes. Repeated rows count as often as they
    occur, ids play no part, and other columns are ignored. ``earlier_sketches`` from :func:`sketch` count too.
    """
    workspace = Workspace(documents.sparkSession, "quality-rules")
    measured = workspace.save("counts", compute_text_stats(documents, by))
    sketches = build_quantile_sketches(measured, signals)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    limits = compute_outlier_bounds(
        workspace.save("sketches", sketches),
        signals,
        reach=reach,
        min_documents=min_documents,
    )

    def if_broken(signal: QualitySignal) -> Column:
        value = F.expr(signal.expression)
        fence = F.col("fences")[signal.name]
        return F.when((value < fence["low"]) | (value > fence["high"]), signal.name)

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        join_summary(measured, limits, ["group"], "left", row_id=["doc_id"])
        .select(
            *measured.columns,
            ((F.col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
            F.array_compact(F.array(*map(if_broken, signals))).alias("broken_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def compute_text_stats(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each row's ``doc_id``, its values of ``by`` as ``group``, and counts over its whole text.

    They are ``n_words``, their code points ``word_chars``, ``n_symbols``, ``n_capitals``, the ``n_lines``
    that hold a word, those equal to an earlier one ``n_dup_lines``, and ``n_repeat_words``: the words
    inside any run of ``REPEAT_WINDOW`` words that occurs more than once.
    """
    text = text_or_empty()

    def counts(all_words: Column, lines: Column) -> Column:
        by_name = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in by_name.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counted = let(
        words(text),
        lambda all_words: let(filled_lines, lambda lines: counts(all_words, lines)),
    )
    return documents.select(
        "doc_id", group_key(by).alias("group"), F.inline(F.array(counted))
    )


def build_quantile_sketches(
    measured: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """The ``n`` rows of each ``group`` whose ``signal`` falls in a ``bucket``. Merge sketches by ``union``."""
    values = F.create_map(
        *(
            part
            for s in signals
            for part in (F.lit(s.name), F.expr(s.expression).cast("double"))
        )
    )
    bucket = F.round(
        F.log(F.greatest("value", F.lit(_EPSILON))) / math.log(_BUCKET_RATIO)
    ).cast("int")
    return (
        measured.select("group", F.explode(values).alias("signal", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("group", "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """The count ``n`` and the quartiles ``q1`` and ``q3`` of each ``group`` and ``signal``."""
    merged = sketches.groupBy("group", "signal", "bucket").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("group", "signal")
    ranked = merged.withColumn(
        "share", F.sum("n").over(whole.orderBy("bucket")) / F.sum("n").over(whole)
    )

    def quantile(share: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_RATIO),
            F.min(F.when(F.col("share") >= share, F.col("bucket"))),
        )

    summary = (
        F.sum("n").alias("n"),
        quantile(0.25).alias("q1"),
        quantile(0.75).alias("q3"),
    )
    return ranked.groupBy("group", "signal").agg(*summary)


def compute_outlier_bounds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal],
    *,
    reach: float,
    min_documents: int,
) -> DataFrame:
    """For each ``group``, the map ``fences`` from a signal to its ``low`` and ``high`` limit.

    Limits lie ``reach`` times the spread outside the quartiles, so a uniform group loses nothing. A group
    of under ``min_documents`` borrows the merged sketch one level up: its language's, then the corpus's.
    """
    scopes = F.transform(
        F.sequence(F.lit(0), F.size("group")), lambda depth: F.slice("group", 1, depth)
    )
    widened = sketches.withColumn("scope", F.explode(scopes))

    def fence(signal: QualitySignal) -> Column:
        margin = reach * F.greatest(F.col("q3") - F.col("q1"), F.lit(signal.min_spread))
        low = F.when(F.lit(signal.low_is_bad), F.col("q1") - margin)
        high = F.when(F.lit(signal.high_is_bad), F.col("q3") + margin)
        return F.when(
            F.col("signal") == signal.name,
            F.struct(low.alias("low"), high.alias("high")),
        )

    entries = F.collect_list(F.struct("signal", F.coalesce(*map(fence, signals))))
    by_scope = (
        estimate_quartiles(widened.withColumn("group", F.col("scope")))
        .groupBy(F.col("group").alias("scope"))
        .agg(F.max("n").alias("n"), F.map_from_entries(entries).alias("fences"))
        .filter((F.col("n") >= min_documents) | (F.size("scope") == 0))
    )
    offers = join_summary(
        widened.select("group", "scope").distinct(),
        by_scope,
        ["scope"],
        "inner",
        row_id=["group"],
    )
    return offers.groupBy("group").agg(
        F.max_by("fences", F.size("scope")).alias("fences")
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Hashes clear most texts; the others have their windows sorted, which puts equal ones side by side."""
    starts = F.sequence(F.lit(1), F.size(all_words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(all_words[start + offset - 1] for offset in range(REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        fresh = F.transform(
            repeated,
            lambda start, i: F.least(
                start - F.get(repeated, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, n: total + n)

    def count(windows: Column) -> Column:
        all_differ = F.size(
            F.array_distinct(F.transform(windows, lambda w: F.xxhash64(w)))
        ) == F.size(windows)
        ordered = F.sort_array(
            F.transform(
                windows, lambda w, i: F.struct(w.alias("words"), i.alias("start"))
            )
        )
        return F.when(all_differ, 0).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    return F.when(
        F.size(all_words) > REPEAT_WINDOW, let(F.transform(starts, window), count)
    ).otherwise(0)
