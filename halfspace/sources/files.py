"""Helpers for listing and replacing folders on any Hadoop-compatible file system configured in Spark."""

import re
import uuid
from collections.abc import Callable
from itertools import takewhile

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark readers skip names matching this glob. The metadata pattern matches entries that Spark writers create.
_HIDDEN_NAME_GLOB = "{_*,.*,*._COPYING_}"
_METADATA_FILE_PATTERN = re.compile(r"(.*/)?(_SUCCESS|_spark_metadata|\.[^/]*\.crc)")
_GLOB_CHAR_PATTERN = re.compile(r"[*?\[{]")


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else None
    )
    return [path.rpartition("/")[2] for path in _fetch_paths(spark, statuses)]


def folder_prefix_pattern(spark: SparkSession, folder: str) -> str:
    """Build a regex matching the ``folder`` prefix of a file URI, up to the first segment with a wildcard."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    segments = filter(
        None, file_system.makeQualified(hadoop_path).toUri().getPath().split("/")
    )
    depth = len(
        list(
            takewhile(lambda segment: not _GLOB_CHAR_PATTERN.search(segment), segments)
        )
    )
    return f"^[^/]*/(/[^/]*/)?([^/]*/){{0,{depth}}}"


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the relative paths under ``folder`` that Spark skips, excluding its own metadata."""
    file_system, prefix, hidden_paths = (
        _resolve_hadoop_path(spark, folder)[0],
        folder_prefix_pattern(spark, folder),
        [],
    )
    while file_system.globStatus(_resolve_hadoop_path(spark, f"{folder}/*")[1]):
        hidden_paths += _fetch_paths(
            spark,
            file_system.globStatus(
                _resolve_hadoop_path(spark, f"{folder}/{_HIDDEN_NAME_GLOB}")[1]
            ),
        )
        folder += "/[!_.]*"
    return sorted(
        re.sub(prefix, "", path)
        for path in hidden_paths
        if not _METADATA_FILE_PATTERN.fullmatch(path)
    )


def replace_folder(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging folder, rename it to ``<parent>/<name>`` and return that path.

    A failed write leaves the target unchanged. Any existing target is moved to ``<parent>/_replaced``,
    which Spark readers ignore.
    """
    attempt_id = f"{name}-{uuid.uuid4().hex[:12]}".replace("=", "-")
    target = f"{parent}/{name}"
    write(f"{parent}/_pending/{attempt_id}")
    if path_exists(spark, target):
        _rename_path(spark, target, f"{parent}/_replaced/{attempt_id}")
    _rename_path(spark, f"{parent}/_pending/{attempt_id}", target)
    return target


def _rename_path(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def _fetch_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array from the JVM in a single transfer."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
