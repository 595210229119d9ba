"""Plot data for two-feature classifiers: decision boundaries, score grids and class densities."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfspace.functions.linear import boundary_kind, boundary_x2, vertical_x1
from halfspace.functions.numeric import linspace_value
from halfspace.model import LinearModel
from halfspace.operators.examples import with_features
from halfspace.operators.profiling import Range, column_ranges
from halfspace.operators.scoring import score_models
from halfspace.sources.model_store import model_table

_GRID_CELLS_PER_TASK = 100_000


def pad_range(bounds: Range, padding: float = 1.0) -> Range:
    """Pad a range on both sides so that a decision boundary extends past the outermost points."""
    low, high = bounds
    return bounds if low is None else (low - padding, high + padding)


def boundary_lines(models: DataFrame, x1_range: Range, points: int = 100) -> DataFrame:
    """Add ``point_no``, ``kind``, ``x1`` and ``x2`` along the decision boundary of each row's three ``weights``.

    A ``line`` yields ``points`` evenly spaced rows. A ``vertical`` boundary yields one row with its
    ``x1``, and a model without a boundary (``none``) yields one row with null coordinates.
    """
    weights = F.col("weights")
    is_line = F.col("kind") == "line"
    x1 = F.when(
        is_line, linspace_value(F.col("point_no"), points, *x1_range)
    ).otherwise(vertical_x1(weights))
    return (
        models.withColumn("kind", boundary_kind(weights))
        .withColumn(
            "point_no",
            F.explode(F.sequence(F.lit(0), F.when(is_line, points - 1).otherwise(0))),
        )
        .withColumn("x1", x1)
        .withColumn("x2", boundary_x2(weights, F.col("x1")))
    )


def model_boundary(
    spark: SparkSession, model: LinearModel, x1_range: Range, points: int = 100
) -> DataFrame | None:
    """Return :func:`boundary_lines` for a single model, or ``None`` unless it has exactly three weights."""
    if len(model.weights) != 3:
        return None
    return boundary_lines(model_table(spark, [model]), x1_range, points).select(
        "point_no", "kind", "x1", "x2"
    )


def decision_grid(
    points: DataFrame, columns: Sequence[str], models: DataFrame, size: int = 50
) -> DataFrame:
    """Compute each model's raw ``score`` on a uniform (``grid_a``, ``grid_b``) grid spanning two columns.

    ``i`` and ``j`` index the grid from each column's minimum to its maximum.
    """
    return score_grid(models, *column_ranges(points, columns), size)


def score_grid(
    models: DataFrame, range_a: Range, range_b: Range, size: int = 50
) -> DataFrame:
    """Compute a :func:`decision_grid` over precomputed ranges."""
    cell_ids_df = models.sparkSession.range(
        0, size * size, 1, math.ceil(size * size / _GRID_CELLS_PER_TASK)
    )
    cells_df = cell_ids_df.selectExpr(
        f"int(id div {size}) AS i", f"int(id % {size}) AS j"
    )
    grid_df = cells_df.withColumns(
        {
            "grid_a": linspace_value(F.col("i"), size, *range_a),
            "grid_b": linspace_value(F.col("j"), size, *range_b),
        }
    )
    return score_models(with_features(grid_df, ["grid_a", "grid_b"]), models).select(
        "model_name", *grid_df.columns, "score"
    )


def zero_crossings(grid_df: DataFrame, level: float = 0.0) -> DataFrame:
    """Extract points (``a``, ``b``) on each model's linear or nonlinear boundary from a :func:`decision_grid`.

    A point is linearly interpolated wherever the score changes sign between grid point (``i``, ``j``)
    and the next one ``along`` axis ``a`` or ``b``. A nonzero ``level`` returns the contour at that
    score instead.
    """
    grid_df = grid_df.withColumn("score", F.col("score") - level)

    def find_crossings(axis: str, order_col: str, partition_col: str) -> DataFrame:
        window = Window.partitionBy("model_name", partition_col).orderBy(order_col)
        pairs_df = grid_df.withColumn(
            "next", F.lead(F.struct("grid_a", "grid_b", "score")).over(window)
        )
        coord_exprs = [
            f"grid_{x} + (next.grid_{x} - grid_{x}) * score / (score - next.score) AS {x}"
            for x in "ab"
        ]
        crossings_df = pairs_df.filter("(score >= 0) != (next.score >= 0)")
        return crossings_df.selectExpr(
            "model_name", "i", "j", f"'{axis}' AS along", *coord_exprs
        )

    return find_crossings("a", order_col="i", partition_col="j").union(
        find_crossings("b", order_col="j", partition_col="i")
    )


def class_density_grid(
    examples: DataFrame, columns: Sequence[str], size: int = 50
) -> DataFrame:
    """Bin two columns into a grid and count ``label_0_rows`` and ``label_1_rows`` per non-empty cell ``(i, j)``."""

    def assign_bin(name: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.lit(0)
        return F.least(
            F.floor(size * (F.col(name) - low) / (high - low)), F.lit(size - 1)
        ).cast("int")

    i, j = (
        assign_bin(name, *bounds)
        for name, bounds in zip(columns, column_ranges(examples, columns), strict=True)
    )
    counts = [
        F.count_if(F.col("label") == label).alias(f"label_{label}_rows")
        for label in (0, 1)
    ]
    return examples.groupBy(i.alias("i"), j.alias("j")).agg(*counts)
