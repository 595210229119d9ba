from dataclasses import replace
from pathlib import Path

import pytest

from halfspace import LinearModel, ModelStore
from halfspace.frames import create_small_dataframe
from halfspace.sources.keyed_table import KeyedTable
from halfspace.sources.scratch import materialize
from halfspace.sources.versions import VersionedFolder


def test_only_complete_versions_are_read_and_replays_are_ignored(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"), "id bigint")
    assert folder.latest() is None and folder.read_all().count() == 0
    with pytest.raises(FileNotFoundError):
        folder.read_latest()
    for version in (-1, 0, 0, 10):
        folder.commit(version, spark.range(version, version + 1))
    assert sorted(folder.read_all().collect()) == [(-1,), (0,), (10,)]

    Path(folder.latest_path(), "_SUCCESS").unlink()
    assert folder.read_latest().collect() == [(0,)]
    folder.commit(10, spark.range(7, 8))
    assert sorted(folder.read_all().collect()) == [(-1,), (0,), (7,)]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    schema = "key int, at int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, "key", ["at"], max_pending=3)
    batches = [
        [(1, 5, "first"), (1, 4, "older"), (2, None, "undated")],
        [(1, 3, "late"), (3, 1, "new key")],
        [(2, 0, "dated"), (2, 0, "dated")],
        [(1, None, "undated")],
        [(3, 2, "corrected")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(batch_id, create_small_dataframe(spark, rows, schema))
    table.upsert(2, create_small_dataframe(spark, [(1, 9, "replayed number")], schema))

    expected = [(1, 5, "first"), (2, 0, "dated"), (3, 2, "corrected")]
    assert sorted(table.read().collect()) == expected
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    table.compact()
    assert (
        sorted(VersionedFolder(spark, f"{tmp_path}/snapshots").read_latest().collect())
        == expected
    )
    assert table.last_batch() == 4


def test_small_appends_are_merged_and_summed_without_rewriting_large_snapshot(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", "id", max_pending=2)
    for size in (50_000, 1, 2, 3, 1, 2):
        table.append(spark.range(size).selectExpr("id", "1L AS n"))
    assert sorted(table.read().filter("n > 1").collect()) == [(0, 6), (1, 4), (2, 2)]
    assert (table.read().count(), len(list((tmp_path / "snapshots").iterdir()))) == (
        50_000,
        1,
    )


def test_save_overwrites_only_model_with_same_name(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    original = LinearModel(
        [0.1 + 0.2, 5e-324, -1e300, 0, 1, 2], 2, "sign", 0, 1, model_name="../a/b c*[=]"
    )
    other = replace(original, model_name="other")
    updated = replace(original, weights=range(6))
    for model in (original, other, updated):
        store.save(model)
    assert (store.load(original.model_name), store.load("other")) == (updated, other)
    assert {LinearModel.from_row(row) for row in store.table().collect()} == {
        updated,
        other,
    }
    with pytest.raises(FileNotFoundError):
        store.load("absent")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
