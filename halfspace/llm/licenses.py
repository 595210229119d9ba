"""Licence scanning by sentence rules (German, Manabe and Inoue, 2010), in built-in functions and without a shuffle.

A text is split into sentences, each is normalised and mapped to the identifiers of the known licence
sentences in it, and ordered rules are matched against the resulting sequence of identifiers.
"""

import operator
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import array_literal
from halfspace.llm.batches import text_or_empty
from halfspace.llm.license_rules import (
    CATEGORIES,
    NEGATION,
    RIGHTS_RESERVED,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    SentencePattern,
)

# A stop before white space, unless it shortens "version"; or a line without letters and digits.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n[^\p{L}\p{N}\n]*\n"
# A licence in an SPDX tag: the first, or one that AND or OR joins to the one before. Exceptions are passed over.
_SPDX_TAG_PATTERN = r"(?:spdx-license-identifier:\s*|\G(?!\A)\)* +(?:and|or) +)\(*([\w.+-]+)(?: +with +[\w.-]+)?"
# Normalisation, in order: a tag reads as a sentence, one spelling, and only words and version numbers stay.
_NORMALIZATION_RULES = (
    (_SPDX_TAG_PATTERN, " under the $1 license "),
    ("licenc", "licens"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)
_SPDX_KEYWORD = "spdx"


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentences: Sequence[SentencePattern] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
) -> DataFrame:
    """Add the ``licenses`` that each whole text grants, their strictest ``category``, and the ``evidence``.

    ``licenses`` holds distinct SPDX identifiers in the order of the rules. ``evidence`` lists each
    known ``identifier`` with the number of its ``sentence``. Unknown sentences between known ones are
    passed over, and a grant that its own sentence denies does not count. Without a licence the category
    is ``proprietary`` if rights are reserved, ``unknown`` if there is other evidence, and else ``none``,
    as for null and empty texts.
    """
    require(
        all(rule.category in CATEGORIES for rule in rules),
        f"a rule's category must be one of {CATEGORIES}",
    )
    working = f"scan_{uuid.uuid4().hex}"
    found = docs.withColumn(working, F.lower(text_or_empty(text_col)))
    found = found.withColumn("evidence", _extract_evidence(F.col(working), sentences))
    identifiers = F.col("evidence.identifier")
    found = found.withColumn(working, _matching_rules(identifiers, rules))
    granted = F.col(working)

    strictest = F.get(
        array_literal(list(CATEGORIES), "array<string>"),
        F.array_max(granted["strictness"]),
    )
    unlicensed = F.when(F.array_contains(identifiers, RIGHTS_RESERVED), "proprietary")
    unlicensed = unlicensed.when(F.size(identifiers) > 0, "unknown").otherwise("none")
    results = {
        "licenses": F.array_distinct(granted["license"]),
        "category": F.coalesce(strictest, unlicensed),
    }
    return found.withColumns(results).drop(working)


def _extract_evidence(text: Column, known: Sequence[SentencePattern]) -> Column:
    """The known sentences of a lower-case text, in order. Cues spare ordinary prose the patterns."""

    def has_cue(words: Column) -> Column:
        return reduce(
            operator.or_,
            [
                words.contains(cue)
                for cue in sorted({_SPDX_KEYWORD, *(one.cue for one in known)})
            ],
        )

    def identify(sentence: Column) -> Column:
        places = [
            F.regexp_instr(sentence["text"], F.lit(f" (?:{one.pattern}) ")).alias("at")
            for one in known
        ]
        hits = F.array(
            *[
                F.struct(at, F.lit(one.identifier).alias("identifier"))
                for at, one in zip(places, known)
            ]
        )
        in_order = F.sort_array(F.filter(hits, lambda hit: hit["at"] > 0))["identifier"]
        number = sentence["number"].alias("sentence")
        return F.transform(
            in_order,
            lambda identifier: F.struct(number, identifier.alias("identifier")),
        )

    def normalized(sentence: Column, number: Column) -> Column:
        plain = reduce(
            lambda words, rewrite: F.regexp_replace(words, *rewrite),
            _NORMALIZATION_RULES,
            sentence,
        )
        padded = F.concat(F.lit(" "), plain, F.lit(" "))
        return F.when(
            has_cue(sentence), F.struct(number.alias("number"), padded.alias("text"))
        )

    parts = F.split(F.when(has_cue(text), text).otherwise(""), _SENTENCE_END)
    by_sentence = F.transform(F.array_compact(F.transform(parts, normalized)), identify)
    return F.flatten(F.transform(by_sentence, _drop_unrelated_negation))


def _drop_unrelated_negation(hits: Column) -> Column:
    """A denial that no licence follows in its sentence is about something else."""
    return F.filter(
        hits,
        lambda hit, place: (hit["identifier"] != NEGATION) | (place < F.size(hits) - 1),
    )


def _matching_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """The rules that fit, in order. Identifiers are written as ``<one><two>``, and a match leaves ``<>``."""
    rule_list = "array<struct<license string, strictness int, sequence string>>"
    records = [
        {
            "license": name,
            "strictness": CATEGORIES.index(category),
            "sequence": f"<{'><'.join(sequence)}>",
        }
        for name, category, sequence in rules
    ]

    def apply(state: Column, rule: Column) -> Column:
        rest = F.replace(state["rest"], rule["sequence"], F.lit("<>")).alias("rest")
        matched = F.struct(rest, F.array_append(state["found"], rule).alias("found"))
        return F.when(state["rest"].contains(rule["sequence"]), matched).otherwise(
            state
        )

    written = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    affirmed = F.regexp_replace(written, f"<{NEGATION}><[^>]*>", "<>")
    none = array_literal([], rule_list)
    final = F.aggregate(
        array_literal(records, rule_list),
        F.struct(affirmed.alias("rest"), none.alias("found")),
        apply,
    )
    return F.when(F.size(identifiers) > 0, final["found"]).otherwise(none)
