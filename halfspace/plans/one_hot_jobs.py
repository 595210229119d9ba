"""One-hot encode a table, apply the saved vocabulary to new rows, and extend it with new categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import repartition_if_small
from halfspace.functions.numeric import quoted
from halfspace.operators.encoding import (
    MAX_NAMED_COLUMNS,
    Vocabulary,
    encode_indicators,
    fit_vocabulary,
    indicator_array,
    lookup_category_positions,
    merge_vocabulary,
    named_indicator_columns,
    get_position_changes,
)
from halfspace.sources.scratch import new_scratch_path
from halfspace.sources.versions import VersionedFolder, publish_table


@dataclass(frozen=True)
class EncodingResult:
    """The fitted vocabulary and the encoded rows.

    Attributes:
        path: Path of the output table, which has one named column per category. If names differ only
            in case, Spark needs ``spark.sql.caseSensitive`` to read it.
        encoded: The same rows with the categories in a single ``indicators`` array. If an input column has
            that name, it is preserved and underscores are appended to the array's name until it is unique.
    """

    vocabulary: Vocabulary
    path: str
    encoded: DataFrame


@dataclass(frozen=True)
class AppliedEncoding:
    """All rows with ``indicators`` and ``unseen_column``, and the published quarantine table of rejected rows."""

    encoded: DataFrame
    quarantine: DataFrame


def run_one_hot(
    rows: DataFrame, output_folder: str, max_columns: int = MAX_NAMED_COLUMNS
) -> EncodingResult:
    """One-hot encode every string column and write the ``encoded`` and ``vocabulary`` tables.

    Raises:
        EncodingError: If output column names would collide or there are more than ``max_columns``
            categories. Raised before anything is written.
    """
    spark = rows.sparkSession
    vocabulary = fit_vocabulary(rows)
    passthrough = [name for name in rows.columns if name not in vocabulary.columns]
    indexed, positions, _ = lookup_category_positions(
        repartition_if_small(rows), vocabulary, strict=True
    )
    output_columns = named_indicator_columns(
        passthrough, positions, vocabulary, max_columns
    )
    sparse = indexed.drop(*vocabulary.columns)
    sparse_path = new_scratch_path(spark, "positions")
    sparse.write.parquet(sparse_path)

    # Names that differ only in case need a case-sensitive write. Use a separate session to isolate the setting.
    write_session = spark.newSession()
    write_session.conf.set("spark.sql.caseSensitive", "true")
    table = VersionedFolder(write_session, f"{output_folder}/encoded")
    table.publish(
        write_session.read.schema(sparse.schema)
        .parquet(sparse_path)
        .select(*output_columns)
    )
    vocabulary.save(f"{output_folder}/vocabulary")
    staged = spark.read.schema(sparse.schema).parquet(sparse_path)
    array_name = "indicators"
    while array_name in map(str.lower, passthrough):
        array_name += "_"
    encoded = staged.select(
        *map(quoted, passthrough),
        indicator_array(positions, vocabulary).alias(array_name),
    )
    return EncodingResult(vocabulary, table.latest_path(), encoded)


def apply_saved_vocabulary(
    rows: DataFrame,
    vocabulary_folder: str,
    quarantine_folder: str,
    strict: bool = False,
) -> AppliedEncoding:
    """Encode new rows, quarantining those with an unseen category or, with ``strict``, failing on one."""
    encoded = encode_indicators(
        rows, Vocabulary.load(rows.sparkSession, vocabulary_folder), strict
    )
    rejected = encoded.filter(F.col("unseen_column").isNotNull()).drop("indicators")
    return AppliedEncoding(encoded, publish_table(rejected, quarantine_folder))


def extend_saved_vocabulary(rows: DataFrame, vocabulary_folder: str) -> DataFrame:
    """Merge a batch's categories into a saved vocabulary and return its entries with their ``old_pos``."""
    existing = Vocabulary.load(rows.sparkSession, vocabulary_folder)
    merged = merge_vocabulary(existing, rows)
    merged.save(vocabulary_folder)
    return get_position_changes(existing, merged)
