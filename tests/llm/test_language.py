import math
from collections import Counter

import pytest

from halfspace.frames import create_small_dataframe
from halfspace.llm.filters import drop_unidentified
from halfspace.llm.language import NgramHasher, fit_language_model, identify_language
from tests.helpers import physical_plan
from tests.llm.samples import random_words, make_text_df

SCHEMA = "lang string, text string"
ALPHABETS = {"north": "aeiknrst", "south": "aeioulmn", "east": "абвгдежз"}


def random_text(language: str, n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, random_text(language, 60, seed))
        for language in ALPHABETS
        for seed in range(20)
    ]
    return fit_language_model(
        create_small_dataframe(
            spark, [*rows, (None, "words"), ("digits", "123"), ("void", None)], SCHEMA
        )
    )


def test_scores_match_reference_naive_bayes(spark):
    rows = [("x", "ab ba"), ("x", "ab ba"), ("y", "Abb, 12 b!")]

    def extract_ngrams(text: str) -> list[str]:
        return [text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)]

    ngram_counts = {
        "x": Counter(extract_ngrams(" ab ba ") * 2),
        "y": Counter(extract_ngrams(" abb b ")),
    }
    vocabulary = ngram_counts["x"] | ngram_counts["y"]
    joint_probs = {
        language: prior
        * math.prod(
            (counts[ngram] + 0.5) / (counts.total() + len(vocabulary) / 2)
            for ngram in extract_ngrams(" bb ")
        )
        ** 0.5
        for (language, counts), prior in zip(ngram_counts.items(), (2 / 3, 1 / 3))
    }
    bigram_model = fit_language_model(
        create_small_dataframe(spark, rows, SCHEMA), ngrams=NgramHasher(longest=2)
    )
    (row,) = identify_language(make_text_df(spark, ["BB"]), bigram_model).collect()
    assert row.lang_pred == max(joint_probs, key=joint_probs.get)
    assert row.score == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-5
    )


def test_classifies_unseen_edge_case_and_long_texts(spark, model):
    cases = [
        (language, random_text(language, 12, seed))
        for language in ALPHABETS
        for seed in range(100, 120)
    ]
    cases += [("und", text) for text in (None, "", " \n", "12 + 3 = 15 ½ 😀")]
    cases += [
        ("south", random_text("north", 5_000, 0) + random_text("south", 100_000, 0))
    ] * 2
    docs = create_small_dataframe(
        spark, cases, "expected string, text string"
    ).selectExpr("*", "0 AS score")
    predictions = identify_language(docs, model)
    assert model.languages == ("east", "north", "south")
    assert predictions.filter(
        "lang_pred = expected AND (score > 0.5) = (expected != 'und')"
    ).count() == len(cases)
    assert "Exchange" not in physical_plan(predictions)
    assert identify_language(make_text_df(spark, []), model).collect() == []


def test_unknown_language_scores_low_with_single_language_model(spark):
    north_model = fit_language_model(
        create_small_dataframe(
            spark,
            [("north", random_text("north", 60, seed)) for seed in range(20)],
            SCHEMA,
        )
    )
    foreign_text = " ".join(random_words(40, 0, "αβγδεζηθ"))
    docs = make_text_df(
        spark,
        [
            random_text("north", 40, 100),
            f"{random_text('north', 100, 101)} {foreign_text}",
            foreign_text,
        ],
    )
    rows = sorted(identify_language(docs, north_model).collect())
    assert [(row.lang_pred, round(row.score, 3)) for row in rows] == [
        ("north", 1),
        ("north", 1),
        ("north", 0),
    ]
    assert sorted(drop_unidentified(docs, north_model).collect()) == docs.take(2)


def test_filter_keeps_only_selected_languages(spark, model):
    docs = make_text_df(
        spark, [random_text(language, 20, 500) for language in ALPHABETS]
    )
    assert sorted(
        drop_unidentified(docs, model, languages=["north", "south"]).collect()
    ) == docs.take(2)
    with pytest.raises(ValueError, match="west"):
        drop_unidentified(docs, model, languages=["north", "west"])


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        create_small_dataframe(spark, [("b", "same"), ("a", "same")], SCHEMA)
    )
    assert identify_language(make_text_df(spark, ["same"]), tied_model).first()[2:] == (
        "a",
        0.5,
    )


def test_filter_preserves_columns_and_drops_texts_without_letters_even_if_untrained(
    spark, model
):
    docs = make_text_df(spark, [random_text("north", 20, 500), "404", None]).selectExpr(
        "*", "'mine' AS score"
    )
    untrained = fit_language_model(create_small_dataframe(spark, [], SCHEMA))
    assert (
        identify_language(docs, untrained)
        .filter("lang_pred = 'und' AND score = 0")
        .count()
        == 3
    )
    assert (
        drop_unidentified(docs, model).collect()
        == drop_unidentified(docs, untrained).collect()
        == docs.take(1)
    )
