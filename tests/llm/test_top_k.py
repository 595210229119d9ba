import math
import random

import pytest
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.llm.top_k import quantize, top_k

SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "block_values", [1 << 20, 40], ids=["one tile", "many tiles and two merge levels"]
)
def test_results_match_brute_force_reference_with_ties(spark, block_values):
    rng = random.Random(0)
    rows = [(vec_id, rng.choices(range(-2, 3), k=3)) for vec_id in range(300)] + [
        (vec_id, [2, 2, 2]) for vec_id in range(300, 450)
    ]
    vectors = create_small_dataframe(spark, rows, SCHEMA)
    actual = top_k(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, block_values=block_values
    )
    assert sorted(actual.collect()) == reference_top_k(rows[::50], rows, 5)


def test_handles_overflowing_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (0, [2**31 + 1, 1]),
        (1, [2**31 - 1, 3, 9]),
        (2, []),
        (3, [-5]),
        (4, [2**62, 2**62]),
        (5, [-(2**63)]),
    ]
    rows = [*valid_rows, valid_rows[1], (None, [1, 1]), (6, None), (7, [1, None])]
    vectors = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS shard", "3 AS id"
    )
    assert sorted(top_k(vectors, vectors).collect()) == reference_top_k(
        valid_rows, [*valid_rows, valid_rows[1]], 10
    )


def test_handles_empty_inputs_and_self_matches(spark):
    df = create_small_dataframe(spark, [(1, [3])], SCHEMA)
    assert (
        top_k(df, df).collect()
        == top_k(df, df.limit(0)).collect()
        == top_k(df.limit(0), df).collect()
        == []
    )
    assert top_k(df, df, exclude_own_id=False).collect() == [(1, 1, 1, 9)]


def test_quantize_rounds_down(spark):
    floats = create_small_dataframe(
        spark, [([0.5, -0.0001, None, math.nan, -math.inf],)], "x array<float>"
    )
    assert floats.select(quantize(F.col("x"))).first()[0] == [512, -1, None, None, None]
