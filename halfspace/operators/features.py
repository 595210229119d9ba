"""Stateless feature transforms. Each is a single projection and supports streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import clip, is_finite, quoted
from halfspace.kernels.bases import monomial_exponents


def add_intercept(df: DataFrame, output_col: str = "features") -> DataFrame:
    """Prepend a constant 1 to ``features`` for tools that expect it. This package's trainers do not."""
    return df.withColumn(output_col, F.concat(F.array(F.lit(1.0)), F.col("features")))


def clip_features(
    df: DataFrame, columns: Sequence[str], low: float, high: float
) -> DataFrame:
    """Clip each column to ``[low, high]``, leaving null and NaN unchanged."""
    return df.withColumns(
        {name: clip(F.col(quoted(name)), low, high) for name in columns}
    )


def polynomial_features(
    df: DataFrame, col_a: str, col_b: str, degree: int = 2, output_col: str = "terms"
) -> DataFrame:
    """Add an array of all monomials of two columns up to ``degree``; null unless both values are finite.

    The trainers take a ``degree`` instead and expand the features inside their tasks, so that only
    the two original features are cached.
    """
    require(degree >= 0, "the degree cannot be negative")
    # Compute powers as separate non-nullable columns to keep the generated code small. A SQL string
    # is parsed in one JVM call, whereas hundreds of Column operations would each need their own.
    power_exprs = [
        f"{' * '.join([f'coalesce(double({quoted(name)}), 0D)'] * exponent) or '1D'} AS _{axis}{exponent}"
        for axis, name in (("a", col_a), ("b", col_b))
        for exponent in range(degree + 1)
    ]
    terms = F.expr(
        f"array({', '.join(f'_a{i} * _b{j}' for i, j in monomial_exponents(degree))})"
    )
    both_finite = is_finite(F.col(quoted(col_a))) & is_finite(F.col(quoted(col_b)))
    return df.selectExpr("*", *power_exprs).select(
        *map(quoted, df.columns), F.when(both_finite, terms).alias(output_col)
    )
