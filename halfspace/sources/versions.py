"""Versioned folders, the storage layer for the library's persistent data."""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfspace.sources.files import list_folder, path_exists

_VERSION_NAME = re.compile(r"v(-?\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The version number and path of a committed write."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of subfolders ``v<number>-<attempt>``, each written once by a single writer.

    A version is committed only once Spark has written its ``_SUCCESS`` marker, so readers never see a
    partial write and a failed write leaves the previous version current. Nothing is ever deleted.
    Use :meth:`publish` and :meth:`read_latest` for a table that is fully overwritten, and
    :meth:`commit` and :meth:`read_all` for one that is appended to in numbered batches.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str | None = None

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Markers are checked lazily to keep long histories cheap."""
        names = list_folder(self.spark, self.folder)
        attempts = [
            (int(match[1]), name)
            for name in names
            if (match := _VERSION_NAME.fullmatch(name))
        ]
        previous_number = None
        for number, name in sorted(attempts, reverse=True):
            path = f"{self.folder}/{name}"
            if number != previous_number and path_exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                previous_number = number
                yield Version(number, path)

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def latest_path(self) -> str:
        """Return the path of the current version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(
                f"nothing has been written completely to {self.folder}"
            )
        return latest.path

    def has_reached(self, number: int) -> bool:
        """Return whether version ``number`` or a later one has been committed."""
        latest = self.latest()
        return latest is not None and latest.number >= number

    def commit(self, number: int, rows: DataFrame, **options) -> None:
        """Write version ``number``, passing ``options`` to ``DataFrameWriter.save``. The default format is Parquet.

        Version numbers must increase. Repeating one is a no-op, which makes replays idempotent.
        """
        if not self.has_reached(number):
            writer = rows.write.format("parquet").option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.save(
                f"{self.folder}/v{number:06d}-{uuid.uuid4().hex[:8]}", **options
            )

    def publish(self, rows: DataFrame, **options) -> None:
        """Replace the current version with ``rows``."""
        latest = self.latest()
        self.commit(latest.number + 1 if latest else 1, rows, **options)

    def read_latest(self) -> DataFrame:
        """Read the current version. Raises ``FileNotFoundError`` if there is none."""
        return self.read([self.latest_path()])

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read([version.path for version in self.newest_first()])

    def read(self, paths: list[str]) -> DataFrame:
        """Read the given version paths as Parquet. With a declared schema, an empty list returns an empty DataFrame."""
        if not paths and self.schema is None:
            raise FileNotFoundError(
                f"nothing has been written completely to {self.folder}"
            )
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*paths)


def publish_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Replace the Parquet table in ``folder`` with ``rows`` and read back the new version."""
    table = VersionedFolder(rows.sparkSession, folder, rows.schema)
    table.publish(rows, partitionBy=partition_by)
    return table.read_latest()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table`."""
    return VersionedFolder(spark, folder).read_latest()
