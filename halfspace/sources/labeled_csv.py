"""Read and write numeric CSV files whose last field is a 0/1 label.

External files are read as text and parsed with built-in string functions, because Spark's CSV reader
cannot report line numbers or error reasons, keeps trailing comments and accepts ``0.25d`` as a number.
Files exported by this library are written and read with Spark's CSV data source.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from halfspace.frames import estimate_partitions, lookup_join, create_small_dataframe
from halfspace.functions.numeric import all_finite, is_binary, quoted
from halfspace.sources.files import (
    folder_prefix_pattern,
    list_hidden_entries,
    replace_folder,
)
from halfspace.sources.scratch import materialize

POINT_COLUMNS = ("feature1", "feature2", "label")

# A line's status is "ok", a skipped status (no record to parse) or an error status.
SKIPPED_STATUSES = ("blank", "header")
ERROR_STATUSES = ("field_count", "not_number", "bad_label", "hidden_file")

EXPORT_NAME = "current"

# Maps a file's relative path to the file name and starting line number reported for its lines.
OriginResolver = Callable[[Column], tuple[Column, Column]]

_PADDING_PATTERN = r"[ \t\r]*+"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

_EXPORT_OPTIONS = {
    "header": "true",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def parse_lines(lines: DataFrame, columns: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """Parse each line into a ``status`` and one double per column. Values are null unless the status is ``ok``.

    Everything from the first ``#`` is a comment. Fields are separated by commas and may be padded
    with spaces, tabs and carriage returns; quoting is not supported. A first line that lists exactly
    the column names is a header. Supports both batch and streaming DataFrames.
    """

    def build_line_pattern(*fields: str) -> str:
        return (
            r"\A"
            + ",".join(
                f"{_PADDING_PATTERN}{field}{_PADDING_PATTERN}" for field in fields
            )
            + r"\z"
        )

    content = F.col("_content")
    values = F.col("_values")
    numbers = F.when(
        content.rlike(build_line_pattern(*[_DECIMAL_PATTERN] * len(columns))),
        F.split(content, ",").cast("array<double>"),
    )
    label_status = F.when(is_binary(values[len(columns) - 1]), "ok").otherwise(
        "bad_label"
    )
    status = (
        F.when(all_finite(values, len(columns)), label_status)
        .when(content.rlike(build_line_pattern("")), "blank")
        .when(
            (F.col("line_no") == 1)
            & content.rlike(build_line_pattern(*[rf"\Q{name}\E" for name in columns])),
            "header",
        )
        .when(
            F.size(F.split(content, ",", len(columns) + 1)) != len(columns),
            "field_count",
        )
        .otherwise("not_number")
    )
    # Exploding single-element arrays stops Catalyst from inlining the parsing into every downstream filter.
    parsed_df = (
        lines.withColumn("_content", F.substring_index("line_text", "#", 1))
        .withColumn("_values", F.explode_outer(F.array(numbers)))
        .withColumn("status", F.explode_outer(F.array(status)))
    )
    typed_columns = [
        F.when(F.col("status") == "ok", values[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    return parsed_df.select(*lines.columns, "status", *typed_columns)


def read_folder_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read a folder's files as lines for :func:`parse_splits`, in batch or streaming mode.

    Large files stay split across tasks, so lines are not numbered yet. Each line is tagged with its
    input split instead: the file URI and the split's starting byte offset.
    """
    text_df = reader.schema("line_text string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    split = F.expr(
        "struct(_metadata.file_path AS uri, _metadata.file_block_start AS start)"
    )
    return text_df.select(split.alias("_split"), "line_text")


class ParsedFolder(NamedTuple):
    """Two DataFrames backed by a single scan of a folder.

    Attributes:
        lines: The result of :func:`parse_folder`.
        values: Only the typed columns of the same lines. Avoids the join that adds file names and line numbers.
    """

    lines: DataFrame
    values: DataFrame


def parse_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = POINT_COLUMNS,
    origin: OriginResolver | None = None,
) -> DataFrame:
    """Apply :func:`parse_lines` to every file under a folder, keeping ``line_text`` only for invalid lines.

    ``file_name`` is the path relative to the folder, unless ``origin`` maps renamed or split files back
    to their originals. Spark cannot read names that start with ``_`` or ``.``; each such entry is
    reported as a ``hidden_file`` at line 0.
    """
    return scan_folder(spark, folder, columns, origin).lines


def scan_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = POINT_COLUMNS,
    origin: OriginResolver | None = None,
) -> ParsedFolder:
    """Return the :func:`parse_folder` result plus a values-only view for passes that need no line numbers, such as training."""
    parsed_df = _parse_and_materialize(read_folder_lines(spark.read, folder), columns)
    lines = _add_line_numbers(parsed_df, folder, columns, origin)
    if hidden_rows := [
        (name, 0, None, "hidden_file", *[None] * len(columns))
        for name in list_hidden_entries(spark, folder)
    ]:
        lines = lines.union(create_small_dataframe(spark, hidden_rows, lines.schema))
    return ParsedFolder(lines, parsed_df.select(*map(quoted, columns)))


def parse_splits(
    split_lines: DataFrame,
    folder: str,
    columns: Sequence[str] = POINT_COLUMNS,
    origin: OriginResolver | None = None,
) -> DataFrame:
    """Parse and number :func:`read_folder_lines` output for whole files, reading it once into a scratch table."""
    return _add_line_numbers(
        _parse_and_materialize(split_lines, columns), folder, columns, origin
    )


def _parse_and_materialize(split_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index, parse and materialize lines per partition. Shuffles only to combine many small files into fewer partitions."""
    lines = split_lines.withColumn("_count", F.monotonically_increasing_id())
    n_partitions = estimate_partitions(split_lines)
    if split_lines.rdd.getNumPartitions() > 2 * n_partitions:
        lines = lines.repartition(n_partitions, "_split")
    # Line numbers are not known yet, so treat every line as a possible header.
    parsed_df = parse_lines(lines.withColumn("line_no", F.lit(1)), columns).drop(
        "line_no"
    )
    header_or_error_text = F.when(
        F.col("status").isin("header", *ERROR_STATUSES), F.col("line_text")
    )
    return materialize(
        parsed_df.withColumn("line_text", header_or_error_text), "parsed-lines"
    )


def _add_line_numbers(
    parsed_df: DataFrame,
    folder: str,
    columns: Sequence[str],
    origin: OriginResolver | None,
) -> DataFrame:
    """Add ``file_name`` and ``line_no``, the line's position in its split plus the line counts of earlier splits."""
    path = F.regexp_replace(
        "_split.uri", folder_prefix_pattern(parsed_df.sparkSession, folder), ""
    )
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    file_name, first_line = origin(path) if origin else (path, F.lit(1))
    splits_df = parsed_df.groupBy("_split").agg(
        F.min("_count").alias("first"), F.count("*").alias("length")
    )
    preceding_lines = F.sum("length").over(
        Window.partitionBy("_split.uri").orderBy("_split.start")
    ) - F.col("length")
    offset = first_line + preceding_lines - F.col("first")
    offsets_df = materialize(
        splits_df.select(
            "_split", file_name.alias("file_name"), offset.alias("_shift")
        ),
        "line-shifts",
    )
    numbered_df = lookup_join(parsed_df, offsets_df, "_split").withColumn(
        "line_no", F.expr("_count + _shift")
    )

    validated_df = numbered_df.withColumn(
        "status", F.expr("if(status = 'header' AND line_no != 1, 'not_number', status)")
    )
    error_text = F.when(F.col("status") != "header", F.col("line_text")).alias(
        "line_text"
    )
    return validated_df.select(
        "file_name", "line_no", error_text, "status", *map(quoted, columns)
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their file name, line number, ``reason`` and text."""
    invalid_df = parsed_df.filter(F.col("status").isin(*ERROR_STATUSES))
    return invalid_df.select(
        "file_name", "line_no", F.col("status").alias("reason"), "line_text"
    )


def read_labeled_csv(
    spark: SparkSession,
    source: str | DataFrame,
    columns: Sequence[str] = POINT_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Return one typed row for each line that is not blank, a comment or a header.

    Args:
        source: A folder of CSV files, or a DataFrame of ``file_name``, ``line_no`` and ``line_text``.
        strict: Fail the job with the location of an invalid line or hidden file instead of reporting it in ``status``.
    """
    parsed_df = (
        parse_folder(spark, source, columns)
        if isinstance(source, str)
        else parse_lines(source, columns)
    )
    status = F.col("status")
    should_keep = ~status.isin(*SKIPPED_STATUSES)
    if strict:
        message = F.format_string(
            "bad CSV line %s:%d (%s)", "file_name", "line_no", status
        )
        should_keep = F.when(
            status.isin(*ERROR_STATUSES), F.raise_error(message)
        ).otherwise(should_keep)
    return parsed_df.filter(should_keep).drop("line_text")


def validate_files(
    lines: DataFrame, columns: Sequence[str] = POINT_COLUMNS
) -> DataFrame:
    """Return ``has_header``, ``good_lines``, ``bad_lines``, ``first_bad_line`` and ``loadable`` for each file.

    ``loadable`` means a strict reader of headerless numeric CSV would accept the file: it has at least
    one valid record, no header and no invalid lines. Blank lines and comments are allowed.
    """
    status = F.col("status")
    file_stats_df = (
        parse_lines(lines, columns)
        .groupBy("file_name")
        .agg(
            F.bool_or(status == "header").alias("has_header"),
            F.count_if(status == "ok").alias("good_lines"),
            F.count_if(status.isin(*ERROR_STATUSES)).alias("bad_lines"),
            F.min(F.when(status.isin(*ERROR_STATUSES), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )
    return file_stats_df.withColumn(
        "loadable", F.expr("good_lines > 0 AND bad_lines = 0 AND NOT has_header")
    )


def export_csv(rows: DataFrame, folder: str) -> str:
    """Replace the CSV files in ``<folder>/current`` with ``rows`` and return that path, which any reader can use.

    Each file starts with a header. Doubles round-trip exactly, and null stays distinct from NaN. The
    previous export stays current until the new one is complete.
    """
    return replace_folder(
        rows.sparkSession,
        folder,
        EXPORT_NAME,
        rows.write.options(**_EXPORT_OPTIONS).csv,
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current export in ``folder``. A value that does not match ``schema`` fails the job."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_EXPORT_OPTIONS)
        .csv(f"{folder}/{EXPORT_NAME}")
    )
