import random

import numpy as np
import pytest

from halfspace.frames import create_small_dataframe
from halfspace.llm import near_duplicates
from halfspace.llm.components import EDGE_SCHEMA, connected_components
from halfspace.llm.minhash import MinHash
from halfspace.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from halfspace.session import session_settings
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    reference_duplicate_groups,
    make_text_df,
)


def mutate_words(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"{word}{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts with similarities near the threshold, so pivot comparisons alone cannot connect them."""
    rng, word_lists = random.Random(1), []
    base = random_words(100, 1)
    for _ in range(50):
        variant = mutate_words(base, 5, rng)
        word_lists += [variant, mutate_words(variant, rng.randint(4, 7), rng)]
    word_lists += [mutate_words(base, 3, rng) for _ in range(40)]
    chain = [random_words(80, 2)]
    for _ in range(25):
        chain.append(mutate_words(chain[-1], 3, rng))
    exactly_at_threshold = random_words(11, 3)
    word_lists += [
        *chain,
        exactly_at_threshold,
        exactly_at_threshold[:9],
        *[random_words(30, 4)] * 60,
    ]
    texts = [" ".join(words) for words in word_lists]
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One\tWORD",
        "one word",
        "É",
        "é",
    ]


@pytest.mark.usefixtures("either_join")
def test_groups_match_brute_force_reference(spark):
    texts = make_near_duplicate_texts()
    actual = find_near_duplicates(
        make_text_df(spark, texts), MinHash(shingle_words=2), block_bytes=2000
    )
    assert sorted(actual.collect()) == reference_duplicate_groups(
        list(enumerate(texts)), 2
    )


def test_random_pairing_passes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MANY_PAIRS", 0)
    texts = make_near_duplicate_texts()
    actual = find_near_duplicates(
        make_text_df(spark, texts), MinHash(shingle_words=2), block_bytes=60_000
    )
    assert sorted(actual.collect()) == reference_duplicate_groups(
        list(enumerate(texts)), 2
    )


def test_handles_null_and_duplicate_ids_long_texts_and_column_collisions(spark):
    words = random_words(60_000, 5)
    shared_prefix_text = " ".join(words[:30_000] + random_words(30_000, 6))
    rows = [(1, " ".join(words)), (2, " ".join(words[100:])), (3, shared_prefix_text)]
    rows += [
        (None, "a b"),
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "other"),
        (8, "other"),
        (9, None),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id bigint, text string").selectExpr(
        "'x' AS kept", "*", "0 AS node"
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (None, None),
        (None, None),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 7),
        (9, 9),
    ]
    assert_same_rows(
        find_near_duplicates(docs).select("doc_id", "component_id").collect(), expected
    )
    expected_deduplicated = [("x", *rows[i], 0) for i in (0, 2, 3, 4, 5, 9)]
    assert_same_rows(drop_near_duplicates(docs).collect(), expected_deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_text_df(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash, rng = MinHash(), np.random.default_rng(0)

    def estimate_pass_rate(n_shared: int, n_unique: int) -> float:
        n_passed = 0
        for hashes in rng.integers(
            1 << 63, size=(2000, n_shared + 2 * n_unique), dtype=np.uint64
        ):
            left = minhash.signature(hashes[n_unique:])
            right = minhash.signature(hashes[:-n_unique])[None]
            has_collision = minhash.collide_before(minhash.n_bands, left, right)[0]
            n_passed += has_collision and len(
                minhash.survivors(left, right, np.arange(1))
            )
        return n_passed / 2000

    assert (
        estimate_pass_rate(80, 10),
        estimate_pass_rate(8, 1),
        estimate_pass_rate(50, 25),
    ) == (1, 1, 0)
    assert MinHash(miss_probability=0.05).least_matches > minhash.least_matches
    with pytest.raises(ValueError, match="so low a threshold"):
        MinHash(threshold=0.01)


@pytest.mark.usefixtures("either_join")
def test_connected_components_span_partitions(spark):
    path = random.Random(0).sample(range(-20, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(200, 300)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            connected_components(
                create_small_dataframe(spark, edges, EDGE_SCHEMA)
            ).collect()
        )
    assert actual == dict.fromkeys(path, -20) | dict.fromkeys(
        [*range(200, 300), 900], 200
    ) | {500: 500, 501: 500}
