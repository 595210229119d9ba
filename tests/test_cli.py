import pytest

from halfspace import ModelStore
from halfspace.cli import main
from halfspace.sources.synthetic import gaussian_classes
from halfspace.sources.versions import read_published

FEATURES = ["--features", "whisker_length", "ear_flappiness_index"]


@pytest.fixture(scope="module")
def pets(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cli") / "pets")
    gaussian_classes(spark, 10).write.partitionBy("label").parquet(path)
    return path


def test_polynomial_job_trains_on_generated_files(spark, tmp_path, capsys):
    main(["generate", f"{tmp_path}/points"])
    assert "|       122|          60|          62|" in capsys.readouterr().out
    input_dir = f"{tmp_path}/points/current"
    main(
        [
            "polynomial",
            input_dir,
            f"{tmp_path}/fit",
            "--degree",
            "4",
            "--l2",
            "0",
            "--steps",
            "20000",
            "--newton",
        ]
    )
    predictions = read_published(spark, f"{tmp_path}/fit/predictions")
    assert predictions.filter("prediction = label").count() >= 115


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("random-search {pets} {output} --positive-label 0", "boundary", 100),
        ("holdout {pets} {output} --id row_id --budgets 5 1", "budgets", 2),
        ("logistic {pets} {output} --steps 20", "report", 3),
        (
            "perceptron {pets}/label=1 {pets}/label=0 {output} --id row_id --steps 3",
            "trace",
            3,
        ),
    ],
)
def test_training_commands_save_model_and_output_table(
    spark, pets, tmp_path, command, table, n_rows
):
    name, *args = command.format(pets=pets, output=tmp_path).split()
    main([name, *args, *FEATURES])
    assert (
        ModelStore(spark, f"{tmp_path}/models").load(name.replace("-", "_")).n_features
        == 2
    )
    assert read_published(spark, f"{tmp_path}/{table}").count() == n_rows


def test_holdout_respects_x1_range_and_validate_on_options(spark, pets, tmp_path):
    options = [
        "--id",
        "row_id",
        "--budgets",
        "3",
        "--x1-range",
        "-1",
        "4",
        "--validate-on",
        "all",
    ]
    main(["holdout", pets, str(tmp_path), *options, *FEATURES])
    assert read_published(spark, f"{tmp_path}/boundary").selectExpr(
        "min(x1)", "max(x1)"
    ).first() == (-1, 4)
    assert (
        read_published(spark, f"{tmp_path}/membership").filter("fold IS NULL").isEmpty()
    )


def test_single_feature_random_search_saves_model_without_boundary(
    spark, pets, tmp_path
):
    main(["random-search", pets, str(tmp_path), *FEATURES[:2]])
    assert [path.name for path in tmp_path.iterdir()] == ["models"]


def test_cross_validation_writes_fold_assignments(spark, pets, tmp_path):
    main(
        [
            "cross-validate",
            pets,
            str(tmp_path),
            "--id",
            "row_id",
            "--budgets",
            "3",
            "--folds",
            "3",
            *FEATURES,
        ]
    )
    fold_sizes = read_published(spark, f"{tmp_path}/membership").groupBy("fold").count()
    validation_counts = read_published(spark, f"{tmp_path}/folds").select(
        "fold", "validation_rows"
    )
    assert (
        sorted(fold_sizes.collect())
        == sorted(validation_counts.collect())
        == [(0, 8), (1, 6), (2, 6)]
    )


def test_validation_writes_every_row(spark, tables, tmp_path):
    main(
        [
            "validate",
            f"{tables}/feature_rows.parquet",
            str(tmp_path),
            "--id",
            "row_id",
            "--width",
            "40",
        ]
    )
    assert (
        read_published(spark, str(tmp_path)).count()
        == spark.read.parquet(f"{tables}/feature_rows.parquet").count()
    )


def test_runs_query_by_name(spark, tables, tmp_path):
    main(["query", "class_counts", tables, "--output", str(tmp_path)])
    assert read_published(spark, str(tmp_path)).columns == [
        "is_total",
        "label",
        "n_rows",
    ]


def test_user_error_exits_with_message_instead_of_traceback(pets, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["one-hot", pets, str(tmp_path)])
    assert "no column to encode" in capsys.readouterr().err
