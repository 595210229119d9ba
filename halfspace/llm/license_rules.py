"""Sentence patterns for the licence scanner, and rules that map pattern sequences to licences."""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A known licence sentence. ``pattern`` matches normalised text; ``cue`` is a keyword present in every match."""

    identifier: str
    cue: str
    pattern: str


class LicenseRule(NamedTuple):
    """A licence, its category, and the consecutive sentence identifiers required to match it."""

    license: str
    category: str
    sequence: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
)

_UNDER_PATTERN = "under (the )?(terms (and conditions )?of )?(the |an? )?"
_GNU_NAMES = {
    "GPL": "(gnu )?(general public license|gpl)",
    "LGPL": "(gnu )?((lesser|library) general public license|lgpl)",
    "AGPL": "(gnu )?(affero general public license|agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_PUBLISHER_PATTERN = "(as published by the free software foundation )?(either )?"
_CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(version |v ?)?{major}" + (r"(\.0)?" if minor == "0" else rf"\.{minor}")


def _cc_pattern(terms: str) -> str:
    return "(cc|creative commons)" + "".join(
        f" ({_CC_ELEMENTS[element]})" for element in terms.split("-")
    )


# Licences granted by name in a single sentence: (SPDX identifier, category, name pattern).
_LICENSE_NAME_PATTERNS = (
    ("MIT", "permissive", "mit license"),
    ("ISC", "permissive", "isc license"),
    (
        "Apache-2.0",
        "permissive",
        f"apache( software)?( license)?{_version_pattern('2.0')}",
    ),
    ("BSD-2-Clause", "permissive", "(bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("BSL-1.0", "permissive", "boost software license"),
    ("MPL-2.0", "copyleft", f"(mozilla public license|mpl){_version_pattern('2.0')}"),
    ("EPL-2.0", "copyleft", f"(eclipse public license|epl){_version_pattern('2.0')}"),
    ("CC0-1.0", "public-domain", "(cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "unlicense"),
    *(
        (
            f"{family}-{version}",
            "copyleft",
            f"{name} ?{_PUBLISHER_PATTERN}{_version_pattern(version)}",
        )
        for family, name in _GNU_NAMES.items()
        for version in _GNU_VERSIONS[family]
    ),
    *(
        (
            f"CC-{terms}-{version}",
            category,
            _cc_pattern(terms) + _version_pattern(version),
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
)

# Licences granted by a link on a web page: (SPDX identifier, category, Creative Commons URL path pattern).
_LICENSE_URL_PATTERNS = (
    ("CC0-1.0", "public-domain", "publicdomain zero" + _version_pattern("1.0")),
    *(
        (
            f"CC-{terms}-{version}",
            category,
            f"licenses {terms.lower().replace('-', ' ')}{_version_pattern(version)}",
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in _CC_VERSIONS
    ),
)

NEGATION = "denial"
RIGHTS_RESERVED = "rights-reserved"

# The name and URL patterns above, followed by distinctive phrases from the standard licence texts.
SENTENCE_PATTERNS = (
    *(
        SentencePattern(f"under-{spdx_id}", "under", _UNDER_PATTERN + name)
        for spdx_id, _, name in _LICENSE_NAME_PATTERNS
    ),
    *(
        SentencePattern(
            f"link-{spdx_id}", "creativecommons", f"creativecommons org {path}"
        )
        for spdx_id, _, path in _LICENSE_URL_PATTERNS
    ),
    SentencePattern(
        "unspecified-grant",
        "under",
        f"{_UNDER_PATTERN}(\\S+ ){{0,6}}(license|[al]?gpl)",
    ),
    SentencePattern(
        NEGATION,
        "under",
        "(not|never|no longer) (be )?(licensed|released|distributed|available) under",
    ),
    SentencePattern(RIGHTS_RESERVED, "reserved", "all rights reserved"),
    SentencePattern(
        "mit-grant",
        "permission",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    SentencePattern(
        "mit-notice",
        "permission",
        "this permission notice shall be included in all copies",
    ),
    SentencePattern(
        "isc-grant",
        "permission",
        "permission to use copy modify and (or )?distribute this software",
    ),
    SentencePattern(
        "bsd-grant",
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    SentencePattern(
        "bsd-source", "redistribution", "redistributions of source code must retain"
    ),
    SentencePattern(
        "bsd-binary", "redistribution", "redistributions in binary form must reproduce"
    ),
    SentencePattern(
        "bsd-advertising",
        "advertising",
        "all advertising materials mentioning features or use",
    ),
    SentencePattern(
        "bsd-endorsement",
        "endorse",
        "be used to endorse or promote products derived from",
    ),
    SentencePattern(
        "unlicense-grant",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    SentencePattern("as-is", "provided", "software is provided (by .{1,120} )?as is"),
)

# Order matters: each rule consumes the sentences it matches before later rules are evaluated.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")
    ),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenseRule("ISC", "permissive", ("isc-grant", "as-is")),
    LicenseRule("Unlicense", "public-domain", ("unlicense-grant",)),
    *(
        LicenseRule(spdx_id, category, (f"under-{spdx_id}",))
        for spdx_id, category, _ in _LICENSE_NAME_PATTERNS
    ),
    *(
        LicenseRule(spdx_id, category, (f"link-{spdx_id}",))
        for spdx_id, category, _ in _LICENSE_URL_PATTERNS
    ),
)
