import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from halfspace.session import build_session
from halfspace.sources.tables import SCHEMAS
from tests.awkward import write_awkward_tables
from tests.brute_force import RunSql


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest dataset plus edge cases, or the unmodified ``TEST_TABLES`` subfolder if set."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if "TEST_TABLES" in os.environ:
        return str(root / os.environ["TEST_TABLES"])
    tables_dir = tmp_path_factory.mktemp("tables")
    write_awkward_tables(root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(tables: str) -> RunSql:
    """Return a function that runs SQL in DuckDB, with each table registered as a view, and fetches the rows."""

    def run_sql(statement: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'"
                )
            return connection.execute(statement).fetchall()

    return run_sql
