import random
import struct
from math import inf, nan
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from halfspace.frames import create_small_dataframe
from halfspace.session import session_settings
from halfspace.sources import labeled_csv
from halfspace.sources.labeled_csv import (
    export_csv,
    parse_folder,
    parse_lines,
    read_export,
    read_labeled_csv,
)
from halfspace.sources.tables import SCHEMAS
from tests.awkward import CSV_LINES
from tests.helpers import physical_plan


def test_parse_lines_assigns_expected_statuses(spark):
    lines = create_small_dataframe(
        spark,
        [("f", i, text) for i, text in enumerate(CSV_LINES, start=2)],
        SCHEMAS["csv_lines"],
    )
    parsed = sorted(parse_lines(lines.repartition(2)).collect())
    assert {row.line_text: row.status for row in parsed} == CSV_LINES
    values = [row[-3:] for row in parsed if row[-3:] != (None, None, None)]
    assert values == [(0.25, -0.5, 1), (0.5, 0.5, 1), (0, 0, 0), (0.1, 0.2, 1)]


def reference_parse_line(line: str) -> tuple:
    fields = [field.strip(" \t\r") for field in line.partition("#")[0].split(",")]
    if len(fields) != 3:
        return "blank" if fields == [""] else "field_count", None, None, None
    try:
        values = [
            float(field) if set(field) <= set("0123456789+-.eE") else nan
            for field in fields
        ]
    except ValueError:
        values = [nan]
    if not np.isfinite(values).all():
        return "not_number", None, None, None
    return ("ok", *values) if values[2] in (0, 1) else ("bad_label", None, None, None)


def test_parse_lines_matches_reference_parser_on_random_input(spark):
    # Synthetic lines, most of them intentionally malformed.
    tokens = [
        *"0101010123456789....+--eE",
        "308",
        "9007199254740993",
        " ",
        " ",
        "\t",
        "\r",
        "#",
        ",",
        "d",
        "\x00",
        "_",
    ]
    rng = random.Random(0)
    texts = [
        ",".join("".join(rng.choices(tokens, k=size)) for size in (5, 2, 1))
        for _ in range(20_000)
    ]
    lines = create_small_dataframe(
        spark, [("f", i, text) for i, text in enumerate(texts)], SCHEMAS["csv_lines"]
    )
    parsed = parse_lines(lines.repartition(4)).collect()
    assert len({row.status for row in parsed}) == 5
    assert [
        row for row in parsed if row[3:] != reference_parse_line(row.line_text)
    ] == []


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [f"{i},0.5,1\r" for i in range(2000)],
        "a b+c%20é.csv": ["", "x\ry", "", "last"],
        "empty": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [("long.csv", i + 1, None, "ok", i, 0.5, 1) for i in range(2000)]
    for i, text in enumerate(files["a b+c%20é.csv"], start=1):
        expected.append(
            (
                "a b+c%20é.csv",
                i,
                text or None,
                "field_count" if text else "blank",
                None,
                None,
                None,
            )
        )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "10",
    }
    with session_settings(spark, small_split_settings):
        assert sorted(parse_folder(spark, str(tmp_path)).collect()) == sorted(expected)


def test_reads_custom_columns_and_strict_mode_reports_malformed_line(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a.1,b,c,y\n# note\n1, 2, 3, 1\n")
    columns = ["a.1", "b", "c", "y"]
    assert read_labeled_csv(spark, str(tmp_path), columns, strict=True).collect() == [
        ("good.csv", 3, "ok", 1, 2, 3, 1)
    ]
    # The second line is intentionally missing a field.
    (tmp_path / "bad.csv").write_text("1,2,3,0\n1,2,3\n")
    assert read_labeled_csv(spark, str(tmp_path), columns).count() == 3
    with pytest.raises(SparkRuntimeException, match=r"bad.csv:2 \(field_count\)"):
        read_labeled_csv(spark, str(tmp_path), columns, strict=True).count()


def test_export_is_bit_exact_and_overwrites_previous_export(spark, tmp_path):
    random_doubles = (
        np.random.default_rng(0).integers(0, 2**64, 3000, dtype=np.uint64).view(float)
    )
    values = [
        None,
        nan,
        inf,
        -inf,
        -0.0,
        5e-324,
        2e23,
        0.1 + 0.2,
        *random_doubles[np.isfinite(random_doubles)].tolist(),
    ]
    df = create_small_dataframe(
        spark, enumerate(values), "id int, value double"
    ).repartition(3)
    export_csv(df.withColumn("id", -df.id), str(tmp_path))
    path = export_csv(df, str(tmp_path))

    def pack_doubles(numbers):
        return [
            None if number is None else struct.pack("d", number) for number in numbers
        ]

    actual = sorted(read_export(spark, str(tmp_path), df.schema).collect())
    assert pack_doubles(row.value for row in actual) == pack_doubles(values)
    assert [file.read_text().splitlines()[0] for file in Path(path).glob("*.csv")] == [
        "id,value"
    ] * 3


@pytest.mark.parametrize(
    "n_splits", ["8", "200"], ids=["numbered in place", "gathered into fewer tasks"]
)
def test_line_numbers_are_correct_when_split_size_depends_on_input_size(
    spark, tmp_path, n_splits
):
    line_counts = {"long.csv": 4000, **{f"short-{i}.csv": 5 for i in range(30)}}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{i},0.5,1\n" for i in range(1, n_lines + 1))
        )
    settings = {
        "spark.sql.files.openCostInBytes": "1000",
        "spark.sql.files.minPartitionNum": n_splits,
    }
    with session_settings(spark, settings):
        df = read_labeled_csv(spark, str(tmp_path))
        assert df.filter("line_no = feature1").count() == sum(line_counts.values())


def test_preserves_relative_paths_and_reports_hidden_files(spark, tmp_path):
    visible_files = ["a.csv", "d=1/p.csv", "d=2/p.csv", "sub dir/deep/c.csv"]
    for name in [*visible_files, "_b.csv", "sub dir/.c.csv", "_old/e.csv", "_SUCCESS"]:
        (file := tmp_path / "my data" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text("feature1,feature2,label\n1,2,0\nfeature1,feature2,label\n")
    actual = (
        read_labeled_csv(spark, f"{tmp_path}/my data")
        .select("file_name", "line_no", "status")
        .collect()
    )
    expected = [
        (name, *line)
        for name in visible_files
        for line in [(2, "ok"), (3, "not_number")]
    ]
    expected += [
        (name, 0, "hidden_file") for name in ("_b.csv", "_old", "sub dir/.c.csv")
    ]
    assert sorted(actual) == sorted(expected)
    assert {
        row.file_name
        for row in read_labeled_csv(spark, f"{tmp_path}/my data/d=*").collect()
    } == set(visible_files[1:3])
    assert {
        row.file_name
        for row in read_labeled_csv(spark, f"{tmp_path}/my data/a.csv").collect()
    } == {"a.csv"}


def test_strict_mode_rejects_hidden_file_and_line_numbering_runs_in_jvm(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_materialize = labeled_csv.materialize
    monkeypatch.setattr(
        labeled_csv,
        "materialize",
        lambda df, name: captured_dfs.append(df) or original_materialize(df, name),
    )
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text("1,2,0\n")
    with pytest.raises(SparkRuntimeException, match=r"_b.csv:0 \(hidden_file\)"):
        read_labeled_csv(spark, str(tmp_path), strict=True).count()
    assert captured_dfs and not any("Arrow" in physical_plan(df) for df in captured_dfs)


def test_current_path_contains_only_latest_successful_export(spark, tmp_path):
    paths = {
        export_csv(spark.range(start, start + 3), str(tmp_path)) for start in (0, 10)
    }
    with pytest.raises(SparkRuntimeException):
        export_csv(
            spark.range(3).selectExpr("if(id < 2, id, raise_error('stop')) AS id"),
            str(tmp_path),
        )
    assert paths == {f"{tmp_path}/current"}
    assert sorted(spark.read.csv(f"{tmp_path}/current", header=True).collect()) == [
        ("10",),
        ("11",),
        ("12",),
    ]
