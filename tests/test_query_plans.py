"""Check that row-wise queries run in one pass without a shuffle, and that those with few features stay in the JVM."""

import re

import pytest

from halfspace.queries.catalog import all_queries
from halfspace.session import session_settings
from tests.helpers import physical_plan

JVM_PROJECTIONS = (
    "assemble_features",
    "boundary_noise",
    "clip_features",
    "filter_class",
    "gaussian_classes",
    "kfold_assign",
    "one_hot_sparse",
    "predict_probability",
    "predict_sign",
    "read_labeled_csv",
    "split_features_label",
)
ARROW_PROJECTIONS = ("linear_score", "predict_class")


@pytest.mark.parametrize("name", JVM_PROJECTIONS + ARROW_PROJECTIONS)
def test_projections_have_no_shuffle_and_at_most_one_python_operator(
    spark, tables, name
):
    plan = physical_plan(all_queries()[name](spark, tables))
    assert not re.search(r"\bExchange\b", plan)
    assert len(re.findall("EvalPython|MapInArrow", plan)) == (name in ARROW_PROJECTIONS)


@pytest.mark.parametrize("name", ["log_loss", "misclassification_count"])
def test_multi_model_metrics_scan_once_with_column_pruning(spark, tables, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(all_queries()[name](spark, tables))
    read_schemas = re.findall(r"ReadSchema: (.*whisker.*)", plan)
    assert read_schemas == [
        "struct<whisker_length:double,ear_flappiness_index:double,label:int>"
    ]
