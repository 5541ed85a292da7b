"""Recognising licences by their sentences, with built-in functions only and without a shuffle.

A text is cut into sentences, the legal ones are normalised and named, and the sequence of names is
matched against ordered rules (German, Manabe and Inoue, "A sentence-matching method for automatic
license identification of source code files", 2010).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.llm import licence_catalogue as catalogue
from shardalign.llm.columns import let, text_or_empty, with_struct_fields
from shardalign.llm.licence_catalogue import LicenceRule

# A full stop except in "v. 2.0", a colon that ends a line, a blank line, or the start of a licence tag.
# A single line break ends nothing, since notices are usually wrapped.
_SENTENCE_END_PATTERN = (
    r"\.(?<!\bv\.)\s|:\r?\n|\n[ \t\r#*/;-]*+(?:\n|(?=spdx-|licen[cs]e:))"
)

# One licence of a tag such as "SPDX-License-Identifier: MIT AND GPL-3.0", and the operator after it.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_OPERAND_PATTERN = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ (]*+[\w.+-]++(?: with [\w.-]++)?)[ )]++(?:and|or) "
)

_OTHER, _OTHER_GRANT = "other", "other_grant"


def scan_licences(
    documents: DataFrame,
    sentences: Mapping[str, str] = catalogue.SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = catalogue.RULES,
) -> DataFrame:
    """Add what each whole text says about its licence.

    ``sentence_ids`` names its legal sentences in order, and ``licences`` lists what the ``rules`` make of
    them, the most restrictive first. ``licence`` and ``category`` describe that first one. Without any,
    ``licence`` is null, and ``category`` is ``unknown`` if the text seems to grant one and else ``none``,
    as for null and empty texts. Every licence of an SPDX expression counts, whether it is joined by AND
    or by OR. Each row is judged alone, so ids and repeats make no difference.
    """

    def verdict(ids: Column, found: Column) -> Column:
        first = F.get(found, 0)
        fallback = F.when(F.array_contains(ids, _OTHER_GRANT), "unknown").otherwise(
            "none"
        )
        return F.struct(
            first["licence"].alias("licence"),
            F.coalesce(first["category"], fallback).alias("category"),
            found["licence"].alias("licences"),
            ids.alias("sentence_ids"),
        )

    named = let(
        F.lower(text_or_empty()), lambda text: _extract_sentence_ids(text, sentences)
    )
    return with_struct_fields(
        documents,
        let(
            named,
            lambda ids: let(
                _match_rules(ids, rules), lambda found: verdict(ids, found)
            ),
        ),
    )


def normalise(sentence: Column) -> Column:
    """A lower-case ``sentence`` as plain words in their standard spelling, without punctuation or comment marks."""
    sentence = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    for variant, standard in catalogue.NORMALISATION_RULES.items():
        sentence = F.regexp_replace(sentence, variant, standard)
    return sentence


def _extract_sentence_ids(text: Column, sentences: Mapping[str, str]) -> Column:
    def identify(sentence: Column) -> Column:
        known = {**sentences, _OTHER_GRANT: catalogue.UNRECOGNISED_GRANT_PATTERN}
        return F.coalesce(
            *(F.when(sentence.rlike(pattern), name) for name, pattern in known.items()),
            F.lit(_OTHER),
        )

    one_per_tag = F.when(
        text.contains(_SPDX_TAG),
        F.regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1\n{_SPDX_TAG} "),
    ).otherwise(text)
    legal = F.filter(
        F.split(one_per_tag, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(catalogue.LEGAL_TERMS_PATTERN),
    )
    ids = F.transform(F.transform(legal, normalise), identify)
    return F.when(text.rlike(catalogue.LEGAL_TERMS_PATTERN), ids).otherwise(
        F.array().cast("array<string>")
    )


def _match_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Each rule in turn replaces its sentences by its own number; the numbers left are the findings."""
    needles = F.lit(
        ["".join(f"<{name}>" for name in rule.sentences.split()) for rule in rules]
    )
    rewritten = F.aggregate(
        F.lit(list(range(len(rules)))),
        F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")),
        lambda rest, number: F.replace(
            rest, needles[number], F.concat(F.lit("#"), number.cast("string"))
        ),
    )
    numbers = F.regexp_extract_all(
        F.when(F.size(ids) > 0, rewritten).otherwise(""), F.lit("#([0-9]+)"), 1
    )
    outcomes = F.array(*map(_rule_to_struct, rules))
    return F.sort_array(
        F.array_distinct(
            F.transform(numbers, lambda number: outcomes[number.cast("int")])
        )
    )


def _rule_to_struct(rule: LicenceRule) -> Column:
    return F.struct(
        F.lit(catalogue.CATEGORIES.index(rule.category)).alias("freedom"),
        F.lit(rule.licence).alias("licence"),
        F.lit(rule.category).alias("category"),
    )
