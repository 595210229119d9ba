"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss.

    DataFrames read these paths lazily, so cleanup is left to the checkpoint folder's retention
    policy. All paths of an application share a parent folder named after the application id.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/halfspace-{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Truncate lineage by writing ``rows`` as Parquet, so that later passes prune columns and skip shuffles."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which handles multi-megabyte rows better than Parquet."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfspace-"))
    return sc.getCheckpointDir()
