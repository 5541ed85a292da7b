"""Sentence patterns for common licence notices, and the rules that map them to licences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

# Keyword prefilter: a sentence is only classified if its lowercased text contains one of these terms.
LEGAL_TERMS_PATTERN = (
    "licen[cs]|copyright|rights|warrant|permission|permitted|redistribut|commons"
    r"|public\W+domain|advertising\W+materials"
)

# A text with a sentence matching this pattern but no recognised licence should be reviewed manually.
UNRECOGNISED_GRANT_PATTERN = (
    r"\b(?:licensed|spdx license identifier|under (?:\S+ ){1,8}license)\b"
)

# Maps regexes for spelling variants in lowercased text to their canonical form.
NORMALISATION_RULES = {
    "licenc(?=e)": "licens",
    r"\b(?:version |ver |v ?)(?=[0-9])": "",
    r"(?<=gpl)v?(?=[0-9])": " ",
    r"(?<=[0-9]) 0\b": "",
    "(?:lesser|library) general public license": "lgpl",
    "affero general public license": "agpl",
    "general public license": "gpl",
    "mozilla public license": "mpl",
    "creative commons": "cc",
    "cc attribution": "cc by",
    "non ?commercial": "nc",
    "share ?alike": "sa",
    "no ?deriv(?:ative)?s": "nd",
}

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!n t )(?<!never )\b(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|^license) (?:the terms of )?(?:the |an? )?(?:gnu )?"
)
_GNU_VERSION_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)? "
)

# The Creative Commons licences with their categories, and their versions in descending order.
CC_KINDS = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-NC": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC-ND": "non_commercial",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_LICENCES = list(product(CC_KINDS, CC_VERSIONS))


def _cc_sentence_id(kind: str, version: str) -> str:
    return re.sub("[-.]", "_", f"{kind.lower()}-{version.removesuffix('.0')}")


def _cc_grant_pattern(kind: str, version: str) -> str:
    return _GRANT_PATTERN + re.sub(
        "[-.]", " ", rf"{kind.lower()} (?:license )?{version.removesuffix('.0')}\b"
    )


# Maps sentence ids to regexes over normalised sentences. The first matching pattern determines the id.
SENTENCE_PATTERNS = {
    "apache_2": _GRANT_PATTERN + r"apache (?:software )?(?:license )?2\b",
    "agpl_3": _GRANT_PATTERN + "agpl" + _GNU_VERSION_PATTERN + r"3\b",
    "lgpl_3": _GRANT_PATTERN + "lgpl" + _GNU_VERSION_PATTERN + r"3\b",
    "lgpl_2_1": _GRANT_PATTERN + "lgpl" + _GNU_VERSION_PATTERN + r"2 1\b",
    "gpl_3_later": _GRANT_PATTERN
    + "gpl"
    + _GNU_VERSION_PATTERN
    + r"3 (?:\S+ ){1,9}later\b",
    "gpl_3": _GRANT_PATTERN + "gpl" + _GNU_VERSION_PATTERN + r"3\b",
    "gpl_2_later": _GRANT_PATTERN
    + "gpl"
    + _GNU_VERSION_PATTERN
    + r"2 (?:\S+ ){1,9}later\b",
    "gpl_2": _GRANT_PATTERN + "gpl" + _GNU_VERSION_PATTERN + r"2\b",
    "mpl_2": _GRANT_PATTERN + r"mpl 2\b",
    "mit": _GRANT_PATTERN + r"mit\b",
    "isc": _GRANT_PATTERN + r"isc\b",
    "bsd_3": _GRANT_PATTERN + "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_2": _GRANT_PATTERN + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    **{
        _cc_sentence_id(*licence): _cc_grant_pattern(*licence)
        for licence in _CC_LICENCES
    },
    "cc_zero": _GRANT_PATTERN + r"(?:cc ?0|cc zero)\b",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "as_is": "(?:provided|distributed) .{0,60}as is",
    "rights_reserved": "all rights reserved",
    "copyright": r"\bcopyright (?:c )?[0-9]{4}\b",
}


@dataclass(frozen=True)
class LicenceRule:
    """Assigns ``licence`` to a text whose legal sentences contain ``sentences`` as a contiguous sequence."""

    licence: str
    category: str
    sentences: str


# Ordered from most to least restrictive. A bare reservation of rights comes last, since any grant overrides it.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

# Licences use their SPDX identifiers. A rule consumes the sentences it matches, so longer rules come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"),
    LicenceRule("MIT", "permissive", "mit_permission mit_notice"),
    LicenceRule("ISC", "permissive", "isc_permission as_is"),
    LicenceRule("AGPL-3.0", "copyleft", "agpl_3"),
    LicenceRule("Apache-2.0", "permissive", "apache_2"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenceRule("BSD-3-Clause", "permissive", "bsd_3"),
    *(
        LicenceRule(f"{kind}-{version}", CC_KINDS[kind], _cc_sentence_id(kind, version))
        for kind, version in _CC_LICENCES
    ),
    LicenceRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenceRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl_2_later"),
    LicenceRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl_3_later"),
    LicenceRule("ISC", "permissive", "isc"),
    LicenceRule("LGPL-2.1", "copyleft", "lgpl_2_1"),
    LicenceRule("LGPL-3.0", "copyleft", "lgpl_3"),
    LicenceRule("MIT", "permissive", "mit"),
    LicenceRule("MPL-2.0", "copyleft", "mpl_2"),
    LicenceRule("Unlicense", "public_domain", "unlicense"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved"),
)
