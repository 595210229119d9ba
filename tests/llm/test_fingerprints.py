import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.llm.fingerprints import (
    format_signatures,
    fingerprint_texts,
    fit_lexicon,
    signature_similarity,
)
from halfspace.session import session_settings
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, make_text_df

VOCABULARY = random_words(3000, 0)
TEXTS = [
    "the of " + " ".join(random.Random(seed).sample(VOCABULARY, 80))
    for seed in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_text_df(spark, TEXTS))


def test_lexicon_keeps_terms_within_idf_range(spark):
    doc_freqs = Counter(word for text in TEXTS for word in set(text.split()))
    idfs = [
        math.log(202 / doc_freq) for doc_freq in doc_freqs.values() if doc_freq >= 2
    ]
    lexicon_df = fit_lexicon(
        make_text_df(spark, [*TEXTS, None, ""]), min_idf=3.0, max_idf=4.0
    )
    assert_same_rows(
        lexicon_df.select("idf").collect(), [(idf,) for idf in idfs if 3 <= idf <= 4]
    )


@pytest.mark.usefixtures("either_join")
def test_similarity_ignores_order_and_non_lexicon_terms_and_decreases_with_edits(
    spark, lexicon
):
    words = TEXTS[0].split()
    unrelated_words = [
        "the",
        "of",
        *(word for word in TEXTS[1].split() if word not in words),
    ]
    reworded = ", ".join(reversed(words[2:] * 2)).upper() + " neverseenbefore"
    texts = [
        TEXTS[0],
        reworded,
        " ".join(words[:-2]),
        " ".join(words[:50]),
        " ".join(unrelated_words),
    ]
    fingerprints = fingerprint_texts(make_text_df(spark, texts), lexicon)
    original, *variants = (row.signatures for row in sorted(fingerprints.collect()))
    pairs = create_small_dataframe(
        spark,
        [(original, variant) for variant in variants],
        "a array<bigint>, b array<bigint>",
    )
    identical, small_edit, large_edit, unrelated = (
        row[0]
        for row in pairs.select(signature_similarity(F.col("a"), F.col("b"))).collect()
    )
    assert 1 == identical > small_edit > large_edit > unrelated == 0
    assert not re.search("Python|Arrow", physical_plan(fingerprints))


def test_edge_case_texts_are_fingerprinted_using_all_terms(spark, lexicon):
    texts = [*EDGE_CASE_TEXTS, "x " * 300_000 + "end", "x " * 300_000 + "other"]
    fingerprints = fingerprint_texts(make_text_df(spark, texts * 2), lexicon).select(
        "doc_id", format_signatures(F.col("signatures"))
    )
    signatures = [signature for _, signature in sorted(fingerprints.collect())]
    assert signatures[: len(texts)] == signatures[len(texts) :]
    assert len(set(signatures[:4])) == 1 and len(set(signatures)) == len(texts) - 3


def test_handles_duplicate_and_null_keys_extra_columns_and_empty_input(spark, lexicon):
    rows = [
        (1, TEXTS[0], "a"),
        (1, TEXTS[0], "a"),
        (None, TEXTS[1], None),
        (None, TEXTS[2], "c"),
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id int, text string, term string"
    ).withColumn("signatures", F.lit(0))
    fingerprints = fingerprint_texts(docs, lexicon)
    assert fingerprints.columns == ["doc_id", "term", "signatures"]
    assert_same_rows(
        fingerprints.drop("signatures").collect(), [(1, "a"), (None, None), (None, "c")]
    )
    assert fingerprint_texts(docs.limit(0), fit_lexicon(docs.limit(0))).collect() == []


def test_most_frequent_terms_add_no_intermediate_rows(spark, lexicon, monkeypatch):
    def count_filter_output_rows() -> int:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            fingerprints = fingerprint_texts(make_text_df(spark, TEXTS), lexicon)
            fingerprints.collect()
        node = fingerprints._jdf.queryExecution().executedPlan()
        while node.nodeName() != "Filter":
            node = node.children().head()
        return node.metrics().apply("numOutputRows").value()

    assert count_filter_output_rows() == len(TEXTS)
    monkeypatch.setattr("halfspace.llm.fingerprints.MAX_LISTED_TERMS", 500)
    doc_freqs = sorted(
        round(len(TEXTS) / math.exp(row.idf)) for row in lexicon.collect()
    )
    assert count_filter_output_rows() == len(TEXTS) + sum(doc_freqs[:-500])


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    ("listed", "kept"), [(0, "true"), (500, "true"), (5000, "true"), (5000, "false")]
)
def test_list_and_join_lookups_give_same_signatures_for_edge_cases(
    spark, lexicon, monkeypatch, listed, kept
):
    monkeypatch.setattr("halfspace.llm.fingerprints.MAX_LISTED_TERMS", listed)
    texts = [*TEXTS[:20], *EDGE_CASE_TEXTS]
    rows = [
        (index % 7 or None, text, None if index % 2 else "web")
        for index, text in enumerate(texts)
    ]
    docs = create_small_dataframe(
        spark, rows * 2, "doc_id int, text string, common string"
    )
    edge_case_terms = create_small_dataframe(
        spark, [(None,), (-(1 << 63),), ((1 << 63) - 1,)], "term bigint"
    )
    terms = lexicon.union(lexicon).select("term").union(edge_case_terms).filter(kept)
    actual = fingerprint_texts(docs, terms, shares=[1.0], min_terms=0)

    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    matched_terms = F.sort_array(
        F.array_intersect(F.transform(words, lambda word: F.xxhash64(word)), "lexicon")
    )
    docs_with_lexicon = docs.distinct().crossJoin(
        terms.agg(F.collect_set("term").alias("lexicon"))
    )
    expected = docs_with_lexicon.select(
        "doc_id", "common", F.when(F.size(matched_terms) > 0, F.xxhash64(matched_terms))
    )
    assert_same_rows(
        actual.selectExpr("doc_id", "common", "signatures[0]").collect(),
        expected.collect(),
    )
