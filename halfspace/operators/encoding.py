"""One-hot encoding with the vocabulary stored as a DataFrame, so cardinality is not limited.

Categories are indexed from 0 across all columns, ordered by column and then by value, nulls last.
Strings sort by code point and integers numerically. No category is dropped or normalised.
"""

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from halfspace.errors import EncodingError, require
from halfspace.frames import lookup_join
from halfspace.functions.numeric import quoted
from halfspace.operators.ordering import add_row_numbers
from halfspace.sources.versions import VersionedFolder

# Default limit to avoid an excessively wide schema. Positions and indicator arrays have no limit.
MAX_NAMED_COLUMNS = 10_000

ENTRY_SCHEMA = "pos bigint, column_no int, column_name string, category string, integer_value bigint, output_name string"
_CATEGORY_COLUMNS = ("column_no", "column_name", "category", "integer_value")
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class Vocabulary:
    """A fitted one-hot encoding vocabulary.

    Attributes:
        entries: One row per category, with ``pos``, ``column_name``, ``category`` (as a string) and
            ``output_name``, which is ``<column>_<value>``, or ``<column>_nan`` for null.
        column_bytes: The estimated size in bytes of each encoded column's entries, in column order.
        width: The total number of categories across all columns.
    """

    entries: DataFrame
    column_bytes: Mapping[str, int]
    width: int

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Build a vocabulary from its entries, estimating each column's size for broadcast join decisions."""
        size_bytes = F.sum(
            _BYTES_PER_ENTRY + F.coalesce(F.octet_length("category"), F.lit(0))
        )
        stats = sorted(
            entries.groupBy("column_no", "column_name")
            .agg(size_bytes, F.count("*"))
            .collect()
        )
        if not stats:
            raise EncodingError("a vocabulary needs at least one row to be fitted on")
        return cls(
            entries,
            {name: size_bytes for _, name, size_bytes, _ in stats},
            sum(count for *_, count in stats),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest vocabulary saved in ``folder``."""
        return cls.of(VersionedFolder(spark, folder, ENTRY_SCHEMA).read_latest())

    def save(self, folder: str) -> None:
        """Save the vocabulary to ``folder``, replacing any previous version."""
        VersionedFolder(self.entries.sparkSession, folder).publish(self.entries)

    @property
    def columns(self) -> list[str]:
        return list(self.column_bytes)

    def look_up(self, df: DataFrame, field: str) -> tuple[DataFrame, dict[str, Column]]:
        """Join each encoded column to the vocabulary, adding ``field`` under a temporary column name.

        Returns the joined DataFrame and a mapping from each encoded column to its lookup value,
        which is null for an unseen category.
        """
        lookup_cols = {}
        for name, size_bytes in self.column_bytes.items():
            join_key = F.col("category").try_cast(df.schema[name].dataType)
            temp_name = f"found_{uuid.uuid4().hex}"
            lookup_df = self.entries.filter(F.col("column_name") == name)
            df = lookup_join(
                df,
                lookup_df.select(join_key.alias(name), F.col(field).alias(temp_name)),
                name,
                size_bytes,
            )
            lookup_cols[name] = F.col(temp_name)
        return df, lookup_cols


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def fit_vocabulary(df: DataFrame, columns: Sequence[str] | None = None) -> Vocabulary:
    """Fit a vocabulary on ``columns`` (all string columns by default) in a single scan."""
    return _index_categories(
        _explode_categories(df, string_columns(df) if columns is None else columns)
    )


def merge_vocabulary(vocabulary: Vocabulary, df: DataFrame) -> Vocabulary:
    """Return the vocabulary extended with the categories in ``df``, without rescanning the original data."""
    return _index_categories(
        vocabulary.entries.select(*_CATEGORY_COLUMNS).union(
            _explode_categories(df, vocabulary.columns)
        )
    )


def get_position_changes(previous: Vocabulary, merged: Vocabulary) -> DataFrame:
    """Return the merged entries with their previous position as ``old_pos`` (null for new categories)."""
    join_key = F.struct("column_name", "category").alias("_key")
    old_positions_df = previous.entries.select(join_key, F.col("pos").alias("old_pos"))
    return (
        merged.entries.select("*", join_key)
        .join(old_positions_df, "_key", "left")
        .drop("_key")
    )


def encode_positions(
    df: DataFrame, vocabulary: Vocabulary, strict: bool = False
) -> DataFrame:
    """Add a sparse encoding: the category index of each column as ``<column>_pos``. Supports streaming.

    An out-of-vocabulary value gets a null position, and ``unseen_column`` names the first such
    column in the row. With ``strict``, it fails the job instead. Raises :class:`EncodingError` if an
    output column name collides with an input column.
    """
    require_unique_names(
        [*df.columns, *(f"{name}_pos" for name in vocabulary.columns), "unseen_column"]
    )
    joined_df, positions, unseen_column = lookup_category_positions(
        df, vocabulary, strict
    )
    position_cols = [
        position.alias(f"{name}_pos") for name, position in positions.items()
    ]
    return joined_df.select(*map(quoted, df.columns), *position_cols, unseen_column)


def encode_indicators(
    df: DataFrame, vocabulary: Vocabulary, strict: bool = False
) -> DataFrame:
    """Add ``indicators``, a 0/1 array or null. This is the dense equivalent of :func:`encode_positions`."""
    require_unique_names([*df.columns, "unseen_column", "indicators"])
    joined_df, positions, unseen_column = lookup_category_positions(
        df, vocabulary, strict
    )
    return joined_df.select(
        *map(quoted, df.columns), unseen_column, indicator_array(positions, vocabulary)
    )


def encode_columns(
    df: DataFrame, vocabulary: Vocabulary, max_columns: int = MAX_NAMED_COLUMNS
) -> DataFrame:
    """Replace the encoded columns with one named 0/1 column per category, after the passthrough columns.

    An unseen category fails the job. Names may differ only in case, so selecting or writing them
    may require ``spark.sql.caseSensitive``.
    """
    passthrough_cols = [name for name in df.columns if name not in vocabulary.columns]
    joined_df, positions, _ = lookup_category_positions(df, vocabulary, strict=True)
    return joined_df.select(
        *named_indicator_columns(passthrough_cols, positions, vocabulary, max_columns)
    )


def indicator_array(positions: Mapping[str, Column], vocabulary: Vocabulary) -> Column:
    """Build the ``indicators`` array: one element per category, 1 at the given positions and 0 elsewhere."""
    segments, offset = [], F.lit(0)
    for position in positions.values():
        segments += [
            F.array_repeat(F.lit(0.0), (position - offset).cast("int")),
            F.array(F.lit(1.0)),
        ]
        offset = position + 1
    return F.concat(
        *segments, F.array_repeat(F.lit(0.0), (vocabulary.width - offset).cast("int"))
    ).alias("indicators")


def named_indicator_columns(
    passthrough_cols: Sequence[str],
    positions: Mapping[str, Column],
    vocabulary: Vocabulary,
    max_columns: int,
) -> list[Column]:
    """Return the passthrough columns, then a named 0/1 column per category. Fails above ``max_columns`` categories."""
    if vocabulary.width > max_columns:
        raise EncodingError(
            f"{vocabulary.width} categories are too many; raise max_columns or use encode_positions"
        )
    entries = sorted(
        vocabulary.entries.select("pos", "column_name", "output_name").collect()
    )
    require_unique_names([*passthrough_cols, *(entry.output_name for entry in entries)])
    indicators = [
        (positions[column] == pos).cast("double").alias(name)
        for pos, column, name in entries
    ]
    return [*(F.col(quoted(name)) for name in passthrough_cols), *indicators]


def require_unique_names(names: Sequence[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise EncodingError(
            f"the encoded table would have these column names twice: {duplicates}"
        )


def lookup_category_positions(
    df: DataFrame, vocabulary: Vocabulary, strict: bool
) -> tuple[DataFrame, dict[str, Column], Column]:
    """Return the joined DataFrame, category positions by column, and the first column name with an unseen value."""
    joined_df, positions = vocabulary.look_up(df, "pos")
    unseen_column = F.coalesce(
        *[F.when(position.isNull(), name) for name, position in positions.items()]
    )
    if strict:
        unseen_error = F.raise_error(
            F.concat(F.lit("unseen category in column "), unseen_column)
        )
        joined_df = joined_df.filter(
            F.when(unseen_column.isNull(), True).otherwise(unseen_error)
        )
    return joined_df, positions, unseen_column.alias("unseen_column")


def _explode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require(len(columns) > 0, "there is no column to encode")

    def build_category_struct(column_no: int, name: str) -> Column:
        value = F.col(quoted(name))
        integer_value = (
            value if isinstance(df.schema[name].dataType, IntegralType) else F.lit(None)
        )
        fields = (
            F.lit(column_no),
            F.lit(name),
            value.cast("string"),
            integer_value.cast("bigint"),
        )
        return F.struct(
            *[field.alias(alias) for field, alias in zip(fields, _CATEGORY_COLUMNS)]
        )

    return df.select(
        F.inline(
            F.array(*[build_category_struct(*column) for column in enumerate(columns)])
        )
    )


def _index_categories(categories_df: DataFrame) -> Vocabulary:
    order = [
        F.col("column_no"),
        F.asc_nulls_last("integer_value"),
        F.asc_nulls_last("category"),
    ]
    output_name = F.concat_ws("_", "column_name", F.coalesce("category", F.lit("nan")))
    return Vocabulary.of(
        add_row_numbers(categories_df.distinct(), order, "pos").withColumn(
            "output_name", output_name
        )
    )
