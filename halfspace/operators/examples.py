"""Convert raw DataFrames to training examples and identify invalid rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfspace.functions.numeric import all_finite, is_binary, quoted, vector
from halfspace.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowReport:
    """Counts of the input rows a job read and used."""

    total: int
    used: int

    @property
    def left_out(self) -> int:
        return self.total - self.used


def report_row_counts(total: int, used: int) -> RowReport:
    """Log and return a job's row counts."""
    logger.info("used %d of %d rows, left out %d", used, total, total - used)
    return RowReport(total, used)


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into ``features``, preserving null, NaN and infinite values."""
    return df.withColumn("features", vector(*columns))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into ``features`` and keep the rows where every feature is finite."""
    return with_features(df, columns).filter(
        all_finite(F.col("features"), len(columns))
    )


def labeled_examples(
    df: DataFrame, columns: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Build examples from the rows with a 0/1 label and finite values in all ``columns``."""
    raw_label = F.col(quoted(label_col))
    return (
        filter_finite_rows(df, columns)
        .filter(is_binary(raw_label))
        .withColumn("label", raw_label.cast("int"))
    )


def deduplicate_examples(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`labeled_examples` with one row per id, materialised so that later scans skip the shuffle.

    Rows with the same id must be exact duplicates.
    """
    deduped_df = (
        labeled_examples(df, columns)
        .select(id_column, *map(quoted, columns), "label")
        .distinct()
    )
    return with_features(materialize(deduped_df, "examples"), columns)


def split_features_label(df: DataFrame, array_col: str = "cells") -> DataFrame:
    """Replace an array column with ``features`` (all but the last element) and ``label`` (the last).

    The input is not validated. Both outputs are null for a null or empty array.
    """
    label_idx = F.size(array_col) - 1
    new_cols = {
        "features": F.when(label_idx >= 0, F.slice(array_col, 1, label_idx)),
        "label": F.get(array_col, label_idx),
    }
    return df.withColumns(new_cols).drop(array_col)


def matrix_status(n_features: int, array_col: str = "cells") -> Column:
    """Return ``ok`` for ``n_features`` finite values followed by a 0/1 label, or the first validation error."""
    features_finite = all_finite(F.slice(array_col, 1, n_features), n_features)
    label = F.get(array_col, n_features)
    label_status = (
        F.when(label.isNull(), "unlabelled")
        .when(is_binary(label), "ok")
        .otherwise("bad_label")
    )
    return (
        F.when(F.col(array_col).isNull(), "missing")
        .when(F.size(array_col) != n_features + 1, "ragged")
        .when(features_finite, label_status)
        .when(
            F.size(F.array_compact(F.slice(array_col, 1, n_features))) < n_features,
            "null_feature",
        )
        .otherwise("non_finite_feature")
    )


def matrix_examples(
    df: DataFrame, n_features: int, array_col: str = "cells"
) -> DataFrame:
    """Build examples from the matrix rows whose :func:`matrix_status` is ``ok``."""
    valid_df = df.filter(
        all_finite(F.col(array_col), n_features + 1)
        & is_binary(F.get(array_col, n_features))
    )
    return split_features_label(valid_df, array_col).withColumn(
        "label", F.col("label").cast("int")
    )


def matrix_columns(
    df: DataFrame, names: Sequence[str], array_col: str = "cells"
) -> DataFrame:
    """Replace an array column with one column per name. All are null if the array length does not match."""
    length_matches = F.size(array_col) == len(names)
    return df.withColumns(
        {
            name: F.when(length_matches, F.get(array_col, i))
            for i, name in enumerate(names)
        }
    ).drop(array_col)


def union_classes(tables: Mapping[int, DataFrame]) -> DataFrame:
    """Union per-label DataFrames, adding ``label`` and ``class_no`` (the DataFrame's index in the mapping)."""
    labeled_dfs = [
        df.select(F.lit(class_no).alias("class_no"), F.lit(label).alias("label"), "*")
        for class_no, (label, df) in enumerate(tables.items())
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
