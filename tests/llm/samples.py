"""Synthetic test data and a reference implementation of near-duplicate grouping."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "   \t\r\n",
    "a",
    "  two  spaces   and a tail  ",
    "It's 42, isn't it?\nYES\x0b\x0cNo\x00nul\x1f.",
    "\u2581marker \u2581\u2581 inside\u2581",
    "e\u0301 \u0301 \ufb01ne \uff21\uff22 \u2167 \u00a8 \u00a0 \u3000 \u200b \u0130 \u03a3\u039f\u03a3 \uff76\uff9e",
    "\U0001f600 \U0002070e \u6f22\u5b57 \ufffd \u1100\u1161\u11a8",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y",
    "unbroken" * 500,
)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_duplicate_groups(
    rows: Sequence[tuple[int, str | None]], width: int
) -> list[tuple]:
    """Group documents with Jaccard similarity >= 0.8 by comparing all pairs.

    Return sorted (doc_id, shingle count, component ID, is representative) tuples.
    Each connected component is identified and represented by its smallest doc_id.
    """
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            right_id not in groups[left_id]
            and left
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        ):
            n_shared = len(left & right)
            if 5 * n_shared >= 4 * (len(left) + len(right) - n_shared):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    )
