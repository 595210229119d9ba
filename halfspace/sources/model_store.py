"""Folder-based storage for named models, using the standard model table schema."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import create_small_dataframe
from halfspace.model import MODEL_SCHEMA, LinearModel
from halfspace.sources.files import list_folder
from halfspace.sources.versions import VersionedFolder

_PREFIX = "model-"


def model_table(spark: SparkSession, models: Sequence[LinearModel]) -> DataFrame:
    """Convert models to a DataFrame for the operators that score or evaluate a table of models."""
    rows = [
        (m.model_name, m.degree, m.rule, m.positive_label, m.negative_label, m.weights)
        for m in models
    ]
    return create_small_dataframe(spark, rows, MODEL_SCHEMA)


class ModelStore:
    """Versioned model store with one subfolder per model name, so saving one model never affects another."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def save(self, model: LinearModel) -> None:
        """Save ``model`` under its name, replacing any previous model with that name."""
        self._versions(model.model_name).publish(model_table(self._spark, [model]))

    def load(self, model_name: str) -> LinearModel:
        """Load the latest model saved under this name. Raises ``FileNotFoundError`` if there is none."""
        return LinearModel.from_row(self._versions(model_name).read_latest().first())

    def table(self) -> DataFrame:
        """Return the latest version of every model as a DataFrame."""
        entries = (
            entry
            for entry in list_folder(self._spark, self._folder)
            if entry.startswith(_PREFIX)
        )
        latest_versions = (
            VersionedFolder(self._spark, f"{self._folder}/{entry}").latest()
            for entry in entries
        )
        return self._spark.read.schema(MODEL_SCHEMA).parquet(
            *[version.path for version in latest_versions if version]
        )

    def _versions(self, model_name: str) -> VersionedFolder:
        return VersionedFolder(
            self._spark,
            f"{self._folder}/{_PREFIX}{quote(model_name, safe='')}",
            MODEL_SCHEMA,
        )
