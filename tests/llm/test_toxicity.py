"""Toxicity classifier tests. All sentences are synthetic; "zorg" and "blarg" are placeholders for insults."""

import math

import pytest

from halfspace.frames import create_small_dataframe
from halfspace.llm.filters import drop_toxic
from halfspace.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, make_text_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def random_text(seed: int, n_words: int = 8) -> str:
    return " ".join(random_words(n_words, seed))


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic sentences."""
    rows = [
        (f"{random_text(i)}. You gay {'zorg' if i % 2 else 'blarg'}!", 1)
        for i in range(60)
    ]
    rows += [(f"{random_text(i)}. You are straight.", 0) for i in range(60, 120)]
    rows += [(f"You {random_text(i)}.", 0) for i in range(120, 400)]
    rows += [(None, 0), ("zorg", None), ("blarg", 7)]
    texts, labels = zip(*rows)
    edge_case_labels = [(None, 1), (0, 0), (9999, 1)]
    return make_text_df(spark, texts), create_small_dataframe(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    biased, model
):
    baseline_model = fit_toxicity(
        *biased, ToxicityTrainingConfig(counterfactual_weight=0)
    )
    assert (
        baseline_model.score("My neighbour is gay.")
        > 0.5
        > 0.05
        > model.score("My neighbour is gay.")
    )
    assert model.score("I am gay") == pytest.approx(
        model.score("I am straight"), abs=0.005
    )
    assert (
        min(model.score(f"You {term} zorg") for term in ("gay", "straight", "")) > 0.9
    )


def test_score_includes_short_words_long_words_and_both_prefix_features():
    model = ToxicityModel(
        {"zo": 0.1, "zorg": 0.2, "blar*": 0.4, "blargi*": 0.8, "blarging": 1.6},
        intercept=-3.0,
    )
    logit = -3.0 + 0.1 + 0.2 + 0.4 * math.sqrt(3) + 0.8 * math.sqrt(2) + 1.6
    assert model.score(
        "Zo zoo zorg zorgs, BLAR blargish blarging bla"
    ) == pytest.approx(1 / (1 + math.exp(-logit)))


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    counterfactuals = list(
        generate_counterfactuals(
            "Hello. A Cat sat!\nCatalogue", [("cat", "dog", "hen")]
        )
    )
    assert counterfactuals == [("a cat sat", ["a dog sat", "a hen sat"])]


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(1000, 50_000)]
    docs = make_text_df(
        spark, [*clean_texts, clean_texts[-1] + " zorg" * 500]
    ).selectExpr("*", "'mine' AS score")
    rows = sorted(score_toxicity(docs, model).collect())
    assert [row.predicted for row in rows] == [0] * len(clean_texts) + [1]
    assert 0 < rows[0].score == rows[1].score == min(row.score for row in rows)
    assert sorted(drop_toxic(docs, model).collect()) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(clean_texts)
    ]
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_fit_is_independent_of_partitioning_and_duplicates(biased, model):
    docs, labels = biased
    refitted_model = fit_toxicity(docs.union(docs).repartition(5), labels.union(labels))
    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-6)


@pytest.mark.parametrize("kept", ["toxic = 0", "false"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(biased, kept):
    docs, labels = biased
    assert fit_toxicity(docs, labels.filter(kept)).score("You zorg") < 0.5
