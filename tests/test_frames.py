import subprocess
import sys
from pathlib import Path

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from halfspace import frames
from halfspace.kernels.bases import Polynomial
from halfspace.kernels.learning import exact_curvature, group_descent, logistic_sums
from halfspace.kernels.scoring import positive_side_counts, score_lists
from halfspace.session import session_settings
from tests.helpers import physical_plan


def test_lookup_join_avoids_skew_for_matched_and_unmatched_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    skewed_df = spark.range(0, 9000, 1, 60).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = (
            frames.lookup_join(skewed_df, lookup_df, "key", table_bytes=1 << 40)
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert len(joined) == 9000 and all(
        value == (key and -key) for key, value, _ in joined
    )
    assert np.bincount([partition_id for *_, partition_id in joined]).max() < 2500


def test_repartitions_only_small_tables_of_known_size(spark):
    assert "Exchange" in physical_plan(
        frames.repartition_if_small(spark.range(0, 100, 1, 1))
    )
    assert "Exchange" not in physical_plan(
        frames.repartition_if_small(spark.range(10**10))
    )
    unknown_size_df = spark.createDataFrame([(1,)], "id int")
    assert frames.repartition_if_small(unknown_size_df) is unknown_size_df
    assert (
        frames.estimate_partitions(unknown_size_df)
        < 1000
        < frames.estimate_partitions(spark.range(10**10))
    )


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    df = spark.range(77).persist()
    with frames.cached(df):
        pass
    assert df.storageLevel.useMemory
    df.unpersist()


def test_kernels_unpickle_without_package_installed(tmp_path: Path):
    kernels = (
        Polynomial(2),
        exact_curvature,
        logistic_sums,
        group_descent,
        positive_side_counts,
        score_lists,
    )
    script = "import pickle, sys; sys.modules['halfspace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        cwd=tmp_path,
        check=True,
    )
