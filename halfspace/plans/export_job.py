"""Export labelled points as CSV, clipped to the range that downstream consumers expect."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe
from halfspace.operators.examples import RowReport, labeled_examples, report_row_counts
from halfspace.operators.features import clip_features
from halfspace.sources.labeled_csv import POINT_COLUMNS, export_csv, read_export
from halfspace.sources.synthetic import FEATURE_RANGE


@dataclass(frozen=True)
class ExportResult:
    """The export path and a one-row summary of counts and min/max values, computed by reading the files back."""

    path: str
    summary: DataFrame
    rows: RowReport


def run_export(
    points: DataFrame,
    output_folder: str,
    columns: Sequence[str] = POINT_COLUMNS[:-1],
    feature_range: tuple[float, float] = FEATURE_RANGE,
) -> ExportResult:
    """Export the rows with a 0/1 ``label`` and finite features, replacing any previous export."""
    clipped = clip_features(
        labeled_examples(points, columns), columns, *feature_range
    ).select(*columns, "label")
    path = export_csv(clipped, output_folder)
    summary = read_export(points.sparkSession, output_folder, clipped.schema).agg(
        F.count("*").alias("total_rows"),
        *[
            F.count_if(F.col("label") == label).alias(f"label_{label}_rows")
            for label in (1, 0)
        ],
        *[
            agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
            for name in columns
            for agg_fn in (F.min, F.max)
        ],
    )
    summary_row = summary.first()
    report = report_row_counts(points.count(), summary_row.total_rows)
    return ExportResult(
        path,
        create_small_dataframe(points.sparkSession, [summary_row], summary.schema),
        report,
    )
