"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import Document


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def similarity_classes(
    documents: Sequence[Document], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in documents]
    with_ids = [pair for pair in shingle_sets if pair[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(with_ids, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    component_ids = connected_components([doc_id for doc_id, _ in with_ids], edges)
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingle_sets
    ]


def without_repeats(documents: Sequence[Document], width: int = 13) -> list[tuple]:
    """Return each row's ID, word count, removed positions and text after n-gram deduplication."""
    ranked = [
        (math.inf if doc_id is None else doc_id, words(text))
        for doc_id, text in documents
    ]
    min_rank = {}
    for rank, tokens in ranked:
        for ngram in windows(tokens, width):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    result = []
    for (doc_id, _), (rank, tokens) in zip(documents, ranked):
        duplicate_starts = (
            i
            for i, ngram in enumerate(windows(tokens, width))
            if min_rank[ngram] < rank
        )
        removed = {pos for i in duplicate_starts for pos in range(i, i + width)}
        deduplicated_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        result.append((doc_id, len(tokens), sorted(removed), deduplicated_text))
    return result


def compute_text_metrics(text: str | None) -> tuple:
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    repeated = {
        pos
        for i, ngram in enumerate(windows(tokens, 5))
        if counts[ngram] > 1
        for pos in range(i, i + 5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def _extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def _is_card_number(span: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(_extract_digits(span)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 10 <= len(_extract_digits(span)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
