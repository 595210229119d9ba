"""Data profiling before training. Each summary is one aggregation, partially aggregated before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import create_small_dataframe, repartition_if_small
from halfspace.functions.numeric import is_finite, quoted

Range = tuple[float | None, float | None]

_MAX_SKETCHES = 8192


def class_counts(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``label``, including null, plus a grand total row flagged with ``is_total``."""
    per_label_df = df.groupBy("label").agg(F.count("*").alias("n_rows"))
    total_df = df.agg(F.count("*").alias("n_rows"))
    counts_df = per_label_df.select(F.lit(False).alias("is_total"), "*")
    return counts_df.unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> list[Range]:
    """Return the minimum and maximum finite value of each column, or ``(None, None)`` if it has none."""
    finite_cols = [
        F.when(is_finite(col), col).cast("double")
        for col in map(F.col, map(quoted, columns))
    ]
    return [
        tuple(bounds)
        for bounds in df.agg(
            *[F.array(F.min(col), F.max(col)) for col in finite_cols]
        ).first()
    ]


def feature_bounds(df: DataFrame, n_features: int, padding: float = 1.0) -> DataFrame:
    """Return the count, minimum, maximum and padded bounds of the finite values at each ``features`` index."""
    min_value = F.min("value")
    max_value = F.max("value")
    return (
        _finite_values(df, n_features)
        .groupBy("pos")
        .agg(
            F.count("value").alias("n_values"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            (min_value - padding).alias("padded_min"),
            (max_value + padding).alias("padded_max"),
        )
    )


def approx_feature_quantiles(
    df: DataFrame,
    n_features: int,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return ``n_values`` and one named column per quantile of the finite values at each ``features`` index.

    Each estimate is an observed value with a rank error of at most ``rank_error * n_values``.
    """
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), int(1 / rank_error)
    ).alias("estimates")
    # A single task merges all sketches for a feature, so the sketch count must not grow with the input size.
    n_sketches = max(_MAX_SKETCHES, df.sparkSession.sparkContext.defaultParallelism)
    values_df = _finite_values(
        repartition_if_small(df.select("features")).coalesce(n_sketches), n_features
    )
    stats_df = values_df.groupBy("pos").agg(
        F.count("value").alias("n_values"), estimates
    )
    return stats_df.select(
        "pos",
        "n_values",
        *[F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def approx_encoded_width(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.01
) -> DataFrame:
    """Return each column's exact ``null_rows`` and approximate cardinality (``categories``), including null.

    The HyperLogLog++ sketch has a fixed size and ignores duplicates; ``relative_error`` is its standard error.
    """
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            value.isNull().alias("is_null"),
            F.xxhash64(value).alias("hash"),
        )
        for name, value in ((name, F.col(quoted(name))) for name in columns)
    ]
    placeholders_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    values_df = df.select(F.inline(F.array(*column_structs))).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    return values_df.groupBy("column_name").agg(
        F.count_if("is_null").alias("null_rows"),
        F.approx_count_distinct("hash", relative_error).alias("categories"),
    )


def _finite_values(df: DataFrame, n_features: int) -> DataFrame:
    """Explode finite features into ``pos`` and ``value``, adding a null row per index so every feature appears."""
    values_df = df.select(F.posexplode("features").alias("pos", "value")).filter(
        is_finite(F.col("value"))
    )
    placeholders_df = df.sparkSession.range(0, n_features, 1, 1).select(
        F.col("id").cast("int").alias("pos")
    )
    return values_df.unionByName(placeholders_df, allowMissingColumns=True)
