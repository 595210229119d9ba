"""A persisted table with one current row per key, upserted in numbered batches."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfspace.frames import estimate_size_bytes
from halfspace.sources.versions import Version, VersionedFolder

_COMPACTION_RATIO = 0.25


class KeyedTable:
    """A merge-on-read table stored as a Parquet snapshot plus subsequent change batches.

    An upsert writes only its own rows, so its cost scales with batch size rather than table size.
    Every ``max_pending`` batches, pending changes are compacted into a single batch, or into a new
    snapshot once they reach 25% of the current snapshot's size. Rows are deduplicated by key, keeping
    the greatest ``recency`` values (nulls sort lowest), so stale and duplicate rows have no effect.
    Without ``recency``, non-key columns are treated as counts and summed per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: str,
        recency: Sequence[str] = (),
        max_pending: int = 8,
    ):
        self._snapshots = VersionedFolder(spark, f"{folder}/snapshots", schema)
        self._folded = VersionedFolder(spark, f"{folder}/folded", schema)
        self._changes = VersionedFolder(spark, f"{folder}/changes", schema)
        self._key = key
        self._recency = list(recency)
        self._max_pending = max_pending

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or ``None`` if there is none."""
        return max((version.number for version in self._live_versions()), default=None)

    def has_reached(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch_id

    def append(self, df: DataFrame) -> None:
        """Call :meth:`upsert` with the next batch ID."""
        last_batch_id = self.last_batch()
        self.upsert(0 if last_batch_id is None else last_batch_id + 1, df)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch idempotently. Batch IDs must increase; already committed batches are skipped."""
        live_versions = self._live_versions()
        if live_versions and live_versions[0].number >= batch_id:
            return
        (self._changes if live_versions else self._snapshots).commit(
            batch_id, self._one_per_key(df)
        )
        if len(live_versions) >= self._max_pending:
            *pending, snapshot = self._live_versions()
            if estimate_size_bytes(
                self._rows(pending)
            ) < _COMPACTION_RATIO * estimate_size_bytes(self._rows([snapshot])):
                self._folded.commit(batch_id, self._one_per_key(self._rows(pending)))
            else:
                self.compact()

    def compact(self) -> None:
        """Compact pending changes into a new snapshot so that reads need no merge."""
        live_versions = self._live_versions()
        if len(live_versions) > 1:
            self._snapshots.commit(live_versions[0].number, self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_versions = self._live_versions()
        return (
            self._one_per_key(self._rows(live_versions))
            if len(live_versions) > 1
            else self._rows(live_versions)
        )

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        return self._snapshots.read([version.path for version in versions])

    def _live_versions(self) -> list[Version]:
        """Return the pending change versions, newest first, followed by their base snapshot."""
        snapshot = self._snapshots.latest()
        compacted = self._folded.latest()
        if snapshot is None:
            return []
        base_versions = (
            [compacted, snapshot]
            if compacted and compacted.number > snapshot.number
            else [snapshot]
        )
        return [
            *takewhile(
                lambda change: change.number > base_versions[0].number,
                self._changes.newest_first(),
            ),
            *base_versions,
        ]

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key. Uses an aggregate, not a window, so hot keys are combined map-side before the shuffle."""
        value_columns = [
            name for name in df.columns if name not in (self._key, *self._recency)
        ]
        if not self._recency:
            return df.groupBy(self._key).agg(
                *[F.sum(name).alias(name) for name in value_columns]
            )
        latest_df = df.groupBy(self._key).agg(
            F.max(F.struct(*self._recency, *value_columns)).alias("newest")
        )
        return latest_df.select(self._key, "newest.*").select(*df.columns)
