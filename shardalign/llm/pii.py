"""Finding and masking personal data, with built-in functions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words near a
span raise or lower its score. All patterns take linear time and constant stack on any text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardalign.llm.columns import let, prefix_scan, text_or_empty

# How many characters on either side of a span are its context, and what that context does to the score.
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Words after which digits usually identify a thing and not a person.
NEGATIVE_CONTEXT_WORDS = "version|build|release|serial|order|invoice|isbn|sku|tracking"

_PAGE_CHARS = 1024
_SPANS_TYPE = (
    "array<struct<start: int, precedence: int, end: int, kind: string, score: double>>"
)


def passes_luhn(span: Column) -> Column:
    """Whether the digits of ``span`` end in a right Luhn check digit."""
    terms = F.transform(
        F.reverse(_extract_digits(span)),
        lambda digit, place: F.when(place % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod97(span: Column) -> Column:
    """Whether ``span`` has the ISO 7064 check digits of an international bank account number."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(span, F.lit(5)), F.left(span, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), append
        )
        == 1
    )


def _extract_digits(span: Column) -> Column:
    return F.regexp_extract_all(span, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _is_ipv4(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6(span: Column) -> Column:
    n_groups, n_elisions = (
        F.regexp_count(span, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    return n_elisions == (n_groups < 8).cast("int")


def _is_card(span: Column) -> Column:
    return F.size(_extract_digits(span)).between(14, 19) & passes_luhn(span)


def _is_phone(span: Column) -> Column:
    return F.size(_extract_digits(span)).between(10, 15)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(?:000|666|9)|-00-|-0000")


def _is_routing_number(span: Column) -> Column:
    return (
        _array_sum(
            F.zip_with(
                _extract_digits(span),
                F.lit([3, 7, 1] * 3),
                lambda digit, weight: digit * weight,
            )
        )
        % 10
        == 0
    )


# The countries that use each length of international bank account number.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


def _iban_pattern() -> str:
    layouts = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(layouts)})\b"


@dataclass(frozen=True)
class Recogniser:
    """One ``kind`` of personal data.

    ``pattern`` proposes spans, leftmost first and without overlap, in texts that hold the cheaper
    pattern ``clue``. A span that ``confirm`` rejects is dropped; the others start at ``score``, which
    a nearby word matching ``context`` raises.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = F.isnotnull
    clue: str = "[0-9]"


# Forms that speak for themselves: under the default threshold no context can dismiss them.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|write|courriel|correo|kontakt",
        clue="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|server|client|login",
        _is_ipv4,
    ),
    Recogniser(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.8,
        "card|credit|debit|visa|amex|carte|tarjeta|karte",
        _is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        "phone|tel|call|mobile|fax|telefon|teléfono",
        _is_phone,
    ),
)

# Further forms. Those that start below the default threshold count only beside a context word.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        _iban_pattern(),
        0.85,
        "iban|bank|account|transfer|konto|compte|cuenta",
        passes_mod97,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?+){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        0.6,
        "ip|ipv6|address|host|server|client|login",
        _is_ipv6,
        clue=":[0-9]",
    ),
    # A card number that runs on into its expiry date or security code, which spoil the checksum of the whole run.
    Recogniser(
        "card_number",
        r"[2-6](?<![\w-].)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9])",
        0.4,
        "card|credit|debit|visa|mastercard|cvv|cvc|carte|tarjeta|karte",
        passes_luhn,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        _is_valid_ssn,
    ),
    Recogniser(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.25,
        "routing|aba|bank",
        _is_routing_number,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        "phone|tel|call|mobile|cell|fax",
    ),
)

RECOGNISERS = CORE_RECOGNISERS + EXTENDED_RECOGNISERS


def detect_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind, start, end, score`` of all findings that reach ``min_score``.

    Offsets count code points from 0, and ``end`` is exclusive. Spans are ordered by start, then as
    their recognisers are; those of different kinds may overlap. A null or empty text has none. Each row
    is judged alone and whole, so ids, repeats and length make no difference.
    """
    return documents.withColumn(
        "spans", _detect_spans(text_or_empty(), recognisers, min_score)
    )


def mask_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span of :func:`find_personal_data` in ``text`` by its kind, as in ``[EMAIL]``.

    A span that lies inside earlier ones vanishes with them. Texts without findings stay as they are, null ones too.
    """
    text = F.col("text")
    spans = _detect_spans(text_or_empty(), recognisers, min_score)
    return documents.withColumn(
        "text",
        let(
            spans, lambda s: F.when(F.size(s) > 0, _mask_spans(text, s)).otherwise(text)
        ),
    )


def _detect_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    by_clue: dict[str, list[Column]] = {}
    for precedence, recogniser in enumerate(recognisers):
        by_clue.setdefault(recogniser.clue, []).append(
            _find_validated_spans(text, recogniser, precedence)
        )
    nothing = F.array().cast(_SPANS_TYPE)
    found = F.concat(
        *(
            F.when(text.rlike(clue), F.concat(*each)).otherwise(nothing)
            for clue, each in by_clue.items()
        )
    )
    likely = F.sort_array(F.filter(found, lambda span: span["score"] >= min_score))
    return F.transform(
        likely,
        lambda s: F.struct(
            *(s[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def _find_validated_spans(
    text: Column, recogniser: Recogniser, precedence: int
) -> Column:
    """One span per proposal, or null where it was rejected. The gaps between matches give offsets and context."""

    def describe(matches: Column, gaps: Column, ends: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            reach = F.lit(CONTEXT_CHARS)
            context = F.lower(
                F.concat_ws(" ", F.right(gaps[i], reach), F.left(gaps[i + 1], reach))
            )
            score = (
                recogniser.score
                + CONTEXT_BOOST * _context_keyword_flag(context, recogniser.context)
                - CONTEXT_PENALTY
                * _context_keyword_flag(context, NEGATIVE_CONTEXT_WORDS)
            )
            fields = [
                ends[i + 1] - F.length(match),
                F.lit(precedence),
                ends[i + 1],
                F.lit(recogniser.kind),
            ]
            return F.when(
                recogniser.confirm(match),
                F.struct(*fields, F.round(F.least(score, F.lit(1.0)), 2)),
            )

        return F.transform(matches, span).cast(_SPANS_TYPE)

    def locate(matches: Column, gaps: Column) -> Column:
        steps = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(steps, operator.add), lambda ends: describe(matches, gaps, ends)
        )

    def examine(matches: Column) -> Column:
        located = let(
            F.split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
        )
        return F.when(F.size(matches) > 0, located).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), examine)


def _context_keyword_flag(context: Column, words: str) -> Column:
    return context.rlike(rf"\b(?:{words})\b").cast("int")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Finding a code point means reading up to it, so the text is first cut into pages of equal length."""

    def assemble(pages: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            nearby = F.slice(
                pages,
                (start / _PAGE_CHARS).cast("int") + 1,
                (length / _PAGE_CHARS).cast("int") + 2,
            )
            return F.substr(F.array_join(nearby, ""), start % _PAGE_CHARS + 1, length)

        def up_to(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["end"] > covered[i],
                F.concat(between(covered[i], span["start"]), label),
            )

        return F.concat_ws(
            "",
            F.transform(spans, up_to),
            between(F.element_at(covered, -1), F.length(text)),
        )

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    covered = prefix_scan(spans["end"], F.greatest)
    return let(pages, lambda each: let(covered, lambda ends: assemble(each, ends)))
