from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from halfspace import Descent, frames
from halfspace.errors import EncodingError
from halfspace.frames import create_small_dataframe
from halfspace.operators.encoding import (
    Vocabulary,
    encode_columns,
    encode_positions,
    fit_vocabulary,
)
from halfspace.plans.one_hot_jobs import (
    apply_saved_vocabulary,
    extend_saved_vocabulary,
    run_one_hot,
)
from halfspace.queries.encoding import one_hot_encode
from halfspace.session import session_settings
from halfspace.training.encoded_model import EncodedModel, fit_encoded_model
from tests.helpers import assert_same_rows, physical_plan


def table(spark, *rows):
    return create_small_dataframe(spark, rows, "id int, size string, colour string")


def test_passthrough_columns_precede_sorted_category_columns(spark):
    df = table(spark, (1, "S", "red"), (2, "L", None), (3, "L", "blue"))
    encoded = encode_columns(df, fit_vocabulary(df))
    assert encoded.columns == [
        "id",
        "size_L",
        "size_S",
        "colour_blue",
        "colour_red",
        "colour_nan",
    ]
    assert sorted(encoded.collect()) == [
        (1, 0, 1, 0, 1, 0),
        (2, 1, 0, 0, 0, 1),
        (3, 1, 0, 1, 0, 0),
    ]


def test_one_hot_encode_creates_one_column_per_district(spark, tables, duck):
    passthrough_columns = [
        "reading_id",
        "whisker_length",
        "ear_flappiness_index",
        "label",
    ]
    rows = duck(
        f"SELECT {', '.join(passthrough_columns)}, district FROM animal_readings LEFT JOIN shelters USING (shelter_id)"
    )
    districts = sorted(
        {row[-1] for row in rows}, key=lambda district: (district is None, district)
    )
    encoded = one_hot_encode(spark, tables)
    assert encoded.columns == passthrough_columns + [
        f"district_{'nan' if name is None else name}" for name in districts
    ]
    assert_same_rows(
        encoded.collect(),
        [(*row[:-1], *(float(row[-1] == name) for name in districts)) for row in rows],
    )


def test_output_column_names_preserve_case_and_special_characters(spark, tmp_path):
    values = ["", "A", "a", "a.b, `c`", "～", "\U0001f31f", None]
    schema = "`the.id` int, `x y.z` string, `x y.z_pos` int, indicators int, unseen_column int"
    df = create_small_dataframe(
        spark, [(i, value, 7, 8, 9) for i, value in enumerate(values)], schema
    )
    result = run_one_hot(df, str(tmp_path))
    output_table = pq.read_table(result.path)
    indicator_columns = [
        f"x y.z_{'nan' if value is None else value}" for value in values
    ]
    assert output_table.column_names == [
        "the.id",
        "x y.z_pos",
        "indicators",
        "unseen_column",
        *indicator_columns,
    ]
    for row_id, *cells in (row.values() for row in output_table.to_pylist()):
        assert cells == [
            7,
            8,
            9,
            *(float(position == row_id) for position in range(len(values))),
        ]
    assert (
        Vocabulary.load(spark, f"{tmp_path}/vocabulary").width
        == output_table.num_rows
        == len(values)
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_duplicate_output_columns_raise_before_write(spark, tmp_path):
    with pytest.raises(EncodingError, match="colour_nan"):
        run_one_hot(table(spark, (1, "S", "nan"), (2, "S", None)), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_exceeding_max_columns_raises_and_suggests_sparse_encoding(spark, tmp_path):
    df = table(spark, (1, "S", "red"))
    with pytest.raises(EncodingError, match="encode_positions"):
        encode_columns(df, fit_vocabulary(df), max_columns=1)
    with pytest.raises(EncodingError, match="max_columns"):
        run_one_hot(df, str(tmp_path), max_columns=1)


def test_input_columns_with_reserved_names_are_preserved_or_rejected(spark, tmp_path):
    df = table(spark, (1, "S", "red")).selectExpr(
        "*", "7 AS unseen_column", "8 AS _key", "9 AS _entry"
    )
    assert run_one_hot(df, str(tmp_path)).encoded.collect() == [
        (1, 7, 8, 9, [1.0, 1.0])
    ]
    with pytest.raises(EncodingError, match="unseen_column"):
        encode_positions(df, fit_vocabulary(df))
    renamed = run_one_hot(
        df.withColumnRenamed("id", "indicators"), str(tmp_path)
    ).encoded
    assert renamed.select("indicators", "indicators_").collect() == [(1, [1.0, 1.0])]


def test_unseen_categories_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    fit_vocabulary(table(spark, (1, "S", "red"), (2, "L", None))).save(
        f"{tmp_path}/vocabulary"
    )
    df = table(spark, (3, "S", None), (4, None, "green"), (5, "L", "Red"))
    paths = f"{tmp_path}/vocabulary", f"{tmp_path}/quarantine"
    result = apply_saved_vocabulary(df, *paths)
    assert sorted(result.quarantine.collect()) == [
        (4, None, "green", "size"),
        (5, "L", "Red", "colour"),
    ]
    assert [row.indicators for row in sorted(result.encoded.collect())] == [
        [0, 1, 0, 1],
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="unseen category"):
        apply_saved_vocabulary(df, *paths, strict=True)
    assert (
        apply_saved_vocabulary(df.filter("id = 3"), *paths, strict=True).encoded.count()
        == 1
    )


def test_vocabulary_merge_matches_full_refit_and_is_idempotent(spark, tmp_path):
    first = table(spark, (1, "S", "red"), (2, "L", None))
    second = table(spark, (3, "M", "red"), (4, None, "blue"))
    fit_vocabulary(first).save(str(tmp_path))
    extend_saved_vocabulary(second, str(tmp_path))
    assert all(
        row.pos == row.old_pos
        for row in extend_saved_vocabulary(second, str(tmp_path)).collect()
    )
    stored = Vocabulary.load(spark, str(tmp_path))
    assert_same_rows(
        stored.entries.collect(), fit_vocabulary(first.union(second)).entries.collect()
    )


def test_vocabulary_too_large_to_broadcast_uses_skew_join(spark, monkeypatch):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id - 300 END AS team"
    )
    vocabulary = fit_vocabulary(df.filter("id < 500"), ["team"])
    teams = [*sorted({5, *range(-299, 200, 3)}), None]
    expected = [
        (*row, teams.index(row.team) if row.team in teams else None)
        for row in df.collect()
    ]
    for n_hot_keys in (1, 2):
        monkeypatch.setattr(frames, "HOT_KEYS", n_hot_keys)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            encoded = encode_positions(
                df, replace(vocabulary, column_bytes={"team": 1 << 40})
            ).drop("unseen_column")
            assert_same_rows(encoded.collect(), expected)
            assert "SortMergeJoin" in physical_plan(encoded)


def test_encoded_model_predictions_match_after_save_and_load(spark, tmp_path):
    df = table(spark, *[(i, "SML"[i % 3], [None, "red"][i % 2]) for i in range(30)])
    labeled = df.selectExpr("*", "int(size = 'S') AS small")
    model = fit_encoded_model(
        labeled, "small", {"id": 30}, ["size", "colour"], Descent(1.0, 30)
    )
    model.save(str(tmp_path))
    predictions = EncodedModel.load(spark, str(tmp_path)).transform(df).collect()
    assert_same_rows(predictions, model.transform(df).collect(), tolerance=0)
    assert all((row.probability >= 0.5) == (row.size == "S") for row in predictions)
