from math import inf, log, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.functions.linear import cross_entropy
from halfspace.functions.numeric import all_finite
from halfspace.operators import profiling
from halfspace.operators.examples import (
    labeled_examples,
    matrix_examples,
    matrix_status,
    split_features_label,
)
from halfspace.operators.features import clip_features, polynomial_features
from halfspace.operators.inspection import boundary_lines, class_density_grid
from halfspace.session import session_settings
from halfspace.sources.synthetic import (
    add_boundary_noise,
    gaussian_classes,
    ring_classes,
)
from tests.helpers import assert_same_rows, physical_plan


def test_clipping_preserves_null_and_nan_and_is_idempotent(spark):
    df = create_small_dataframe(
        spark, enumerate([-1.0, 0.0, 1.0, None, nan, inf, -inf]), "id int, `a.b` double"
    )
    clipped = clip_features(df, ["a.b"], -0.9, 0.999)
    expected = list(enumerate([-0.9, 0.0, 0.999, None, nan, 0.999, -0.9]))
    assert_same_rows(clipped.collect(), expected, tolerance=0)
    assert_same_rows(
        clip_features(clipped, ["a.b"], -0.9, 0.999).collect(), expected, tolerance=0
    )


def test_monomials_are_ordered_by_degree_then_second_feature_exponent(spark):
    df = create_small_dataframe(
        spark, [(2, 3.0), (0, 0.0), (None, 1.0), (1, nan)], "a int, b double"
    )
    terms = [row.terms for row in polynomial_features(df, "a", "b", 3).collect()]
    assert terms == [[1, 2, 3, 4, 6, 9, 8, 12, 18, 27], [1] + [0] * 9, None, None]


@pytest.mark.parametrize("length", [2, 9])
def test_all_finite_requires_expected_length_and_finite_values(spark, length):
    prefix = [1.0] * (length - 1)
    vectors = [
        [*prefix, 1.0],
        prefix,
        [*prefix, 1.0, 1.0],
        [*prefix, None],
        [*prefix, nan],
        [*prefix, -inf],
        [],
        None,
    ]
    df = create_small_dataframe(
        spark, enumerate(vectors), "id int, values array<double>"
    )
    assert [
        row.id for row in df.where(all_finite(F.col("values"), length)).collect()
    ] == [0]


def test_split_features_label_handles_short_and_null_arrays(spark):
    df = create_small_dataframe(
        spark, [([1.0, None, 7.0],), ([1.0],), ([],), (None,)], "cells array<double>"
    )
    assert split_features_label(df).collect() == [
        ([1.0, None], 7.0),
        ([], 1.0),
        (None, None),
        (None, None),
    ]


def test_matrix_examples_returns_only_rows_with_ok_status(spark):
    cells_by_status = {
        "ok": [1.0, 2.0, -0.0],
        "missing": None,
        "ragged": [1.0, 2.0, 1.0, None],
        "null_feature": [nan, None, 1.0],
        "non_finite_feature": [1.0, inf, None],
        "unlabelled": [1.0, 2.0, None],
        "bad_label": [1.0, 2.0, nan],
    }
    df = create_small_dataframe(
        spark, cells_by_status.items(), "expected string, cells array<double>"
    )
    assert [row[0] for row in df.select(matrix_status(2)).collect()] == list(
        cells_by_status
    )
    assert matrix_examples(df, 2).collect() == [("ok", [1.0, 2.0], 0)]


def test_validation_filters_are_pushed_down_to_parquet_scan(spark, tmp_path):
    gaussian_classes(spark, 5).write.parquet(str(tmp_path / "pets"))
    examples = labeled_examples(
        spark.read.parquet(str(tmp_path / "pets")), ["whisker_length"]
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(examples.select("features", "label"))
    assert "LessThan(whisker_length,Infinity)" in plan and "EqualTo(label,1)" in plan
    assert "ReadSchema: struct<whisker_length:double,label:int>" in plan


def test_cross_entropy_is_numerically_stable_for_extreme_scores(spark):
    cases = [
        (1e3, False, 1e3),
        (-1e3, True, 1e3),
        (1e3, True, 0.0),
        (0.0, True, log(2)),
        (None, True, None),
    ]
    df = create_small_dataframe(
        spark, cases, "score double, positive boolean, loss double"
    )
    assert_same_rows(
        df.withColumn("loss", cross_entropy(df.score, df.positive)).collect(), cases
    )


def test_degenerate_boundaries_do_not_divide_by_zero(spark):
    models = create_small_dataframe(
        spark,
        [([2.0, 4.0, 4.0],), ([2.0, 4.0, 0.0],), ([2.0, 0.0, -0.0],)],
        "weights array<double>",
    )
    lines = boundary_lines(models, (-3.0, 3.0), points=2).drop("weights")
    expected = [
        ("line", 0, -3.0, 2.5),
        ("line", 1, 3.0, -3.5),
        ("vertical", 0, -0.5, None),
        ("none", 0, None, None),
    ]
    assert_same_rows(lines.collect(), expected)


def test_density_grid_handles_max_value_and_constant_feature(spark):
    df = create_small_dataframe(
        spark,
        [(0.0, 4.0, 0), (1.0, 4.0, 1), (1.0, 4.0, 1)],
        "a double, b double, label int",
    )
    assert sorted(class_density_grid(df, ["a", "b"]).collect()) == [
        (0, 0, 1, 0),
        (49, 0, 0, 2),
    ]


def test_profiling_empty_table_returns_zero_count_rows(spark):
    empty_df = create_small_dataframe(spark, [], "features array<double>, label int")
    assert profiling.class_counts(empty_df).collect() == [(True, None, 0)]
    assert sorted(profiling.feature_bounds(empty_df, 2).collect()) == [
        (pos, 0, None, None, None, None) for pos in (0, 1)
    ]
    assert profiling.approx_feature_quantiles(
        empty_df, 1, {"median": 0.5}
    ).collect() == [(0, 0, None)]
    assert profiling.approx_encoded_width(empty_df, ["label"]).collect() == [
        ("label", 0, 0)
    ]


def test_approx_encoded_width_is_within_tolerance_and_ignores_duplicates(spark):
    teams = spark.range(60_000)
    duplicated = teams.union(teams.where("id > 20000")).repartition(3)
    baseline, with_duplicates = (
        profiling.approx_encoded_width(df, ["id"]).first().categories
        for df in (teams, duplicated)
    )
    assert baseline == with_duplicates == pytest.approx(60_000, rel=0.05)


def test_small_ring_dataset_has_expected_class_counts(spark):
    points = add_boundary_noise(ring_classes(spark, 118), "row_id").toPandas()
    assert np.bincount(points.label).tolist() == [62, 60]


@pytest.mark.parametrize("generate", [gaussian_classes, ring_classes])
def test_generated_rows_depend_on_seed_but_not_on_partitioning(spark, generate):
    rows = sorted(generate(spark, 50, seed=1).collect())
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert sorted(generate(spark, 50, seed=1).collect()) == rows
    assert sorted(generate(spark, 50, seed=2).collect()) != rows
