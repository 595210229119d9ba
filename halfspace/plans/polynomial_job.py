"""Train a polynomial classifier on a folder of labelled CSV files and write its predictions and decision surface."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfspace.operators.examples import RowReport, labeled_examples, report_row_counts
from halfspace.operators.inspection import score_grid
from halfspace.sources.labeled_csv import (
    POINT_COLUMNS,
    OriginResolver,
    bad_lines,
    scan_folder,
)
from halfspace.sources.model_store import ModelStore, model_table
from halfspace.sources.versions import publish_table
from halfspace.training.logistic import Descent, fit_logistic
from halfspace.training.newton import Newton, fit_newton
from halfspace.training.progress import LogisticFit, Progress

MODEL_NAME = "polynomial"


@dataclass(frozen=True)
class PolynomialResult:
    """The training result and the job's output tables, each written under its attribute name.

    Attributes:
        fit: All training states; ``fit.final`` has the final loss and cost.
        accuracy: The percentage of valid rows that the model predicts correctly.
        history: Weights, loss and cost per step.
        predictions: Each valid row with its ``probability`` and ``prediction``.
        surface: Raw scores on a grid from each feature's minimum to its maximum.
        quarantine: The rejected lines, with file, line number and reason.
    """

    fit: LogisticFit
    accuracy: float
    history: DataFrame
    predictions: DataFrame
    surface: DataFrame
    quarantine: DataFrame
    rows: RowReport


def run_polynomial(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    degree: int,
    solver: Descent | Newton,
    grid_size: int = 50,
    origin: OriginResolver | None = None,
) -> PolynomialResult:
    """Train on all valid rows of CSV files containing two features and a 0/1 label.

    ``solver`` sets the learning rate, step count and regularisation. :class:`Descent` runs a fixed number
    of steps, while :class:`Newton` converges in far fewer. Training is checkpointed under ``output_folder``,
    so rerunning an interrupted job resumes it. The model is saved to ``models``. ``origin`` restores the
    original file names and line numbers if the files were renamed or split upstream.
    """
    features = POINT_COLUMNS[:-1]
    lines, values = scan_folder(spark, csv_folder, origin=origin)
    input_obs = Observation()
    scoring_obs = Observation()
    observed_lines = lines.observe(input_obs, F.count("*").alias("n_rows"))
    quarantine = publish_table(bad_lines(observed_lines), f"{output_folder}/quarantine")

    fit_fn, checkpoint_interval = (
        (fit_newton, 5) if isinstance(solver, Newton) else (fit_logistic, 25)
    )
    checkpoint = Progress(spark, f"{output_folder}/progress", checkpoint_interval)
    fit = fit_fn(
        labeled_examples(values, features), solver, degree, progress=checkpoint
    )
    model = replace(fit.model, model_name=MODEL_NAME)
    ModelStore(spark, f"{output_folder}/models").save(model)

    scored = model.transform(labeled_examples(lines, features))
    predicted = scored.select(
        "file_name", "line_no", *POINT_COLUMNS, "probability", "prediction"
    )
    n_correct = F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    range_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in features
        for agg_fn in (F.min, F.max)
    ]
    predictions = publish_table(
        predicted.observe(scoring_obs, n_correct, *range_aggs),
        f"{output_folder}/predictions",
    )
    metrics = scoring_obs.get
    ranges = [(metrics[f"min_{name}"], metrics[f"max_{name}"]) for name in features]
    surface = score_grid(model_table(spark, [model]), *ranges, grid_size).drop(
        "model_name"
    )
    return PolynomialResult(
        fit=fit,
        accuracy=100.0 * metrics["correct"] / fit.final.n_rows,
        history=publish_table(fit.history(spark), f"{output_folder}/history"),
        predictions=predictions,
        surface=publish_table(surface, f"{output_folder}/surface"),
        quarantine=quarantine,
        rows=report_row_counts(input_obs.get["n_rows"], fit.final.n_rows),
    )
