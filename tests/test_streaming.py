"""Test that streaming results match a single-batch run across micro-batches, restarts and batch replays."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from halfspace import LinearModel
from halfspace.frames import create_small_dataframe
from halfspace.queries import equivalent_sql
from halfspace.session import session_settings
from halfspace.sources import versions
from halfspace.streaming import csv_scoring, daily_descent
from tests.helpers import assert_same_rows

# Maps each streaming query to its source table and the column its input must be ordered by, if any.
FEEDS = {
    "stream_csv_scoring": ("csv_lines", None),
    "stream_predictions": ("animal_readings", None),
    "stream_one_hot": ("new_hires", None),
    "stream_daily_metrics": ("animal_readings", None),
    "stream_random_search": ("animal_readings", None),
    "stream_daily_descent": ("animal_readings", "received_at"),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def remove_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_csv_files_are_scored_on_arrival(spark, tmp_path):
    # The last line of each file is deliberately corrupted for the test.
    files = {
        "first.csv": ["feature1,feature2,label", "0.5,0,1", "-0.5,0,1", "oops"],
        "long one.csv": [*["0.5, 0.25, 1\r"] * 300, "0.5,0,7"],
    }
    (landing_dir := tmp_path / "landing").mkdir()
    output_dir = tmp_path / "output"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for name, lines in files.items():
            (landing_dir / name).write_text("\n".join(lines))
            csv_scoring.start_file_stream(
                spark, str(landing_dir), LinearModel([0, 1, 0]), str(output_dir)
            ).awaitTermination()
            remove_last_commit(output_dir)
    totals = sorted(csv_scoring.read(spark, str(output_dir)).collect())
    assert totals == [
        ("first.csv", 4, 2, 1, 50.0),
        ("long one.csv", 301, 300, 300, 100.0),
    ]
    quarantined = sorted(csv_scoring.read_quarantine(spark, str(output_dir)).collect())
    assert quarantined == [
        ("first.csv", 4, "field_count", "oops"),
        ("long one.csv", 301, "bad_label", "0.5,0,7"),
    ]


@pytest.mark.parametrize("as_backlog", [False, True])
def test_daily_descent_fails_on_out_of_order_day(spark, tmp_path, as_backlog):
    run_daily_descent(spark, tmp_path, [(1, date(2025, 3, 2), [1.0], 1)], as_backlog)
    with pytest.raises(StreamingQueryException, match="2025-03-01 arrived after"):
        run_daily_descent(
            spark, tmp_path, [(2, date(2025, 3, 1), [1.0], 0)], as_backlog
        )


def test_backlog_is_processed_in_batches_and_deduplicated_against_open_day_only(
    spark, tmp_path
):
    rows = [(i, date(2025, 3, 1 + i // 4), [i / 10], i % 2) for i in range(28)]
    run_daily_descent(spark, tmp_path / "whole", rows, as_backlog=False)
    run_daily_descent(spark, tmp_path, rows[17::-1] * 2, as_backlog=True)
    assert len(list(tmp_path.glob("output/days/*/v*"))) == 3
    assert sorted(
        spark.read.parquet(f"{tmp_path}/output/ids/2025-03-05/*").collect()
    ) == [(16,), (17,)]
    for batch in (rows[16:18], rows[16:25], rows[24:]):
        run_daily_descent(spark, tmp_path, batch, as_backlog=False)
        remove_last_commit(tmp_path / "output")
    incremental_df, single_batch_df = (
        daily_descent.read(spark, f"{tmp_path}/{name}")
        for name in ("output", "whole/output")
    )
    assert_same_rows(incremental_df.collect(), single_batch_df.collect())


def run_daily_descent(spark, folder: Path, rows: list[tuple], as_backlog: bool) -> None:
    schema = "id int, received date, features array<double>, label int"
    create_small_dataframe(spark, rows, schema).write.mode("append").parquet(
        f"{folder}/landing"
    )
    job_args = (
        spark.readStream.schema(schema).parquet(f"{folder}/landing"),
        "id",
        F.col("received"),
        f"{folder}/output",
    )
    if as_backlog:
        daily_descent.process_backlog(*job_args, days_per_batch=2)
    else:
        daily_descent.start(*job_args).awaitTermination()


def test_path_checks_when_reading_csv_scores_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    (landing_dir := tmp_path / "landing").mkdir()
    output_dir = str(tmp_path / "output")
    model = LinearModel([0, 1, 0])
    path_exists = versions.path_exists
    calls = []
    for file_ids in (range(10), range(10, 18)):
        for file_id in file_ids:
            (landing_dir / f"{file_id}.csv").write_text("0.5,0,1\n")
        csv_scoring.start_file_stream(
            spark, str(landing_dir), model, output_dir, files_per_batch=1
        ).awaitTermination()
        calls.append([])
        with monkeypatch.context() as patch:
            patch.setattr(
                versions,
                "path_exists",
                lambda *args: calls[-1].append(args) or path_exists(*args),
            )
            assert {
                read(spark, output_dir).count()
                for read in (csv_scoring.read, csv_scoring.read_scored)
            } == {file_ids.stop}
    assert len(calls[1]) <= len(calls[0])
