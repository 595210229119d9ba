"""Run a whole job on Parquet or CSV input, or a ready-made query on the project's tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from halfspace.errors import require
from halfspace.model import LinearModel
from halfspace.operators.encoding import MAX_NAMED_COLUMNS
from halfspace.plans.cross_validation_job import run_cross_validation
from halfspace.plans.export_job import run_export
from halfspace.plans.holdout_job import Holdout, run_holdout
from halfspace.plans.logistic_job import run_logistic
from halfspace.plans.one_hot_jobs import run_one_hot
from halfspace.plans.perceptron_job import run_perceptron
from halfspace.plans.polynomial_job import run_polynomial
from halfspace.plans.random_search_job import run_random_search
from halfspace.plans.validation_job import run_validation
from halfspace.queries.catalog import all_queries
from halfspace.session import build_session
from halfspace.sources.model_store import ModelStore, model_table
from halfspace.sources.synthetic import add_boundary_noise, ring_classes
from halfspace.sources.versions import publish_table
from halfspace.training.logistic import Descent
from halfspace.training.newton import Newton

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("halfspace").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options).show(
            options.show, truncate=40
        )
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def random_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the best of a number of random lines."""
    rows = spark.read.parquet(options.input)
    settings = (
        options.budget,
        options.seed,
        options.positive_label,
        tuple(options.x1_range),
    )
    result = run_random_search(rows, options.features, *settings)
    return _save_outputs(options, result.model, "boundary", result.boundary)


def holdout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split, cross-validate the search budget, refit and count train and test errors."""
    settings = Holdout(
        test_share=options.test_share,
        budgets=options.budgets,
        n_folds=options.folds,
        split_seed=options.split_seed,
        search_seed=options.seed,
        positive_label=options.positive_label,
        validate_on_test_rows=options.validate_on == "all",
        x1_range=tuple(options.x1_range),
    )
    result = run_holdout(
        spark.read.parquet(options.input),
        options.id,
        options.features,
        settings,
        options.output,
    )
    publish_table(result.choice.budgets, f"{options.output}/budgets")
    if result.boundary is not None:
        publish_table(result.boundary, f"{options.output}/boundary")
    return _save_outputs(options, result.model, "errors", result.errors)


def cross_validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate the error of each search budget by k-fold cross-validation."""
    settings = (
        options.budgets,
        options.folds,
        options.split_seed,
        options.seed,
        options.positive_label,
    )
    rows = spark.read.parquet(options.input)
    choice = run_cross_validation(
        rows, options.id, options.features, *settings, options.output
    ).choice
    publish_table(choice.folds, f"{options.output}/folds")
    return publish_table(choice.budgets, f"{options.output}/budgets").orderBy("k")


def perceptron(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Trace the perceptron over a table of positive and one of negative points."""
    positives = spark.read.parquet(options.positives)
    negatives = spark.read.parquet(options.negatives)
    result = run_perceptron(
        positives, negatives, options.id, options.features, options.steps
    )
    return _save_outputs(options, result.model, "trace", result.trace)


def logistic(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit logistic regression."""
    result = run_logistic(
        spark.read.parquet(options.input), options.features, options.rate, options.steps
    )
    return _save_outputs(options, result.model, "report", result.report)


def polynomial(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a polynomial classifier on a folder of CSV files. Running it again continues a stopped fit."""
    solver = Descent(options.rate, options.steps, options.l2)
    if options.newton:
        solver = (
            Newton(options.l2) if options.l2 else Newton.matching(solver, slack=0.001)
        )
    history = run_polynomial(
        spark, options.input, options.output, options.degree, solver
    ).history
    return history.drop("weights").orderBy(history.step.desc())


def one_hot(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace every string column of a table with one 0/1 column per category."""
    entries = run_one_hot(
        spark.read.parquet(options.input), options.output, options.max_columns
    ).vocabulary.entries
    return entries.select("pos", "column_name", "category", "output_name").orderBy(
        "pos"
    )


def validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sort a table whose cells column holds features and then a label into usable and faulty rows."""
    return run_validation(
        spark.read.parquet(options.input), options.id, options.width, options.output
    ).summary


def export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish a table of feature1, feature2 and label as clipped CSV."""
    return run_export(spark.read.parquet(options.input), options.output).summary


def generate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Generate a disc inside a ring, add mislabelled points near the boundary and publish it all as CSV."""
    require(options.rows >= 1, "generate at least one row")
    points = add_boundary_noise(
        ring_classes(spark, options.rows, seed=options.seed),
        "row_id",
        seed=options.seed,
    )
    return run_export(points, options.output).summary


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of the project's tables."""
    result = all_queries()[options.name](spark, options.tables)
    return publish_table(result, options.output) if options.output else result


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfspace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *paths: str, **defaults: float
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(path, help=f"{path} path")
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
        return subparser

    folding = {"folds": 5, "split_seed": 42, "seed": 0, "positive_label": 1}
    search_parser = add(
        random_search, "input", "output", budget=100, seed=0, positive_label=1
    )
    holdout_parser = add(holdout, "input", "output", test_share=0.2, **folding)
    folds_parser = add(cross_validate, "input", "output", **folding)
    perceptron_parser = add(perceptron, "positives", "negatives", "output", steps=10)
    logistic_parser = add(logistic, "input", "output", rate=0.01, steps=100)
    validate_parser = add(validate, "input", "output")
    validate_parser.add_argument(
        "--width", type=int, required=True, help="how many features a row must have"
    )
    for subparser in (
        search_parser,
        holdout_parser,
        folds_parser,
        perceptron_parser,
        logistic_parser,
    ):
        subparser.add_argument(
            "--features",
            nargs="+",
            required=True,
            metavar="COLUMN",
            help="the feature columns",
        )
    for subparser in (search_parser, holdout_parser):
        span = (
            "where the boundary of two features begins and ends; default: %(default)s"
        )
        subparser.add_argument(
            "--x1-range",
            type=float,
            nargs=2,
            default=Holdout.x1_range,
            metavar="X",
            help=span,
        )
    scope = "the rows that cross-validation sees; default: %(default)s"
    holdout_parser.add_argument(
        "--validate-on", choices=("train", "all"), default="train", help=scope
    )
    for subparser in (holdout_parser, folds_parser, perceptron_parser, validate_parser):
        subparser.add_argument(
            "--id",
            required=True,
            metavar="COLUMN",
            help="the column that identifies a row",
        )
    for subparser in (holdout_parser, folds_parser):
        subparser.add_argument(
            "--budgets",
            type=int,
            nargs="+",
            default=Holdout.budgets,
            help="default: %(default)s",
        )

    polynomial_parser = add(
        polynomial, "input", "output", degree=15, rate=0.6, steps=48, l2=7.0
    )
    polynomial_parser.add_argument(
        "--newton", action="store_true", help="train to the optimum instead of by steps"
    )
    add(one_hot, "input", "output", max_columns=MAX_NAMED_COLUMNS)
    add(export, "input", "output")
    add(generate, "output", rows=118, seed=42)

    query_parser = add(query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("tables", help="the folder that holds the tables")
    query_parser.add_argument("--output", help="also write the result to this folder")
    return parser


def _save_outputs(
    options: argparse.Namespace,
    model: LinearModel,
    table_name: str,
    table: DataFrame | None,
) -> DataFrame:
    """Store a job's model under the command's name, and write its main table. Without one, show the model."""
    spark = SparkSession.active()
    named = replace(model, model_name=options.command.__name__)
    ModelStore(spark, f"{options.output}/models").save(named)
    if table is None:
        return model_table(spark, [named])
    return publish_table(table, f"{options.output}/{table_name}").orderBy(
        table.columns[0]
    )
