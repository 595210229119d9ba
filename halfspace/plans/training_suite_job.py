"""Run the logistic, perceptron, random-search and holdout jobs on one table of any number of features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from halfspace.errors import NoUsableRowsError
from halfspace.frames import repartition_if_small
from halfspace.functions.numeric import quoted
from halfspace.model import LinearModel
from halfspace.operators.examples import RowReport, labeled_examples, report_row_counts
from halfspace.plans.holdout_job import Holdout, HoldoutResult, run_holdout
from halfspace.plans.logistic_job import LogisticResult, run_logistic
from halfspace.plans.perceptron_job import PerceptronResult, run_labeled_perceptron
from halfspace.plans.random_search_job import RandomSearchResult, run_random_search
from halfspace.sources.model_store import ModelStore
from halfspace.sources.scratch import materialize
from halfspace.sources.versions import publish_table


@dataclass(frozen=True)
class SuiteResult:
    """The result of each job and the number of valid input rows."""

    logistic: LogisticResult
    perceptron: PerceptronResult
    search: RandomSearchResult
    holdout: HoldoutResult
    rows: RowReport

    @property
    def models(self) -> list[LinearModel]:
        """The four models with their decision rules, each named after its job."""
        jobs = ("logistic", "perceptron", "search", "holdout")
        return [replace(getattr(self, job).model, model_name=job) for job in jobs]


def run_training_suite(
    rows: DataFrame,
    id_column: str,
    columns: Sequence[str],
    output_folder: str,
    config: Holdout = Holdout(),
) -> SuiteResult:
    """Validate the rows once, train with each job's defaults, and write ``models`` and each job's reports.

    The random-search and holdout jobs both take their seed, positive label and boundary range from
    ``config``. Decision boundaries are written only for two features.

    Raises:
        NoUsableRowsError: If no row has a 0/1 ``label`` and finite features. Raised before training starts.
    """
    examples = labeled_examples(repartition_if_small(rows), columns)
    valid_df = materialize(
        examples.select(id_column, *map(quoted, columns), "label"), "usable"
    )
    row_report = report_row_counts(rows.count(), valid_df.count())
    if not row_report.used:
        raise NoUsableRowsError
    search_kwargs = {
        "seed": config.search_seed,
        "positive_label": config.positive_label,
        "x1_range": config.x1_range,
    }
    result = SuiteResult(
        logistic=run_logistic(valid_df, columns),
        perceptron=run_labeled_perceptron(valid_df, id_column, columns),
        search=run_random_search(valid_df, columns, **search_kwargs),
        holdout=run_holdout(
            valid_df, id_column, columns, config, f"{output_folder}/holdout"
        ),
        rows=row_report,
    )
    for model in result.models:
        ModelStore(rows.sparkSession, f"{output_folder}/models").save(model)
    reports = {
        "logistic/report": result.logistic.report,
        "perceptron/trace": result.perceptron.trace,
        "search/boundary": result.search.boundary,
        "holdout/budgets": result.holdout.choice.budgets,
        "holdout/errors": result.holdout.errors,
        "holdout/boundary": result.holdout.boundary,
    }
    for name, table in reports.items():
        if table is not None:
            publish_table(table, f"{output_folder}/{name}")
    return result
