"""Predefined queries over the project's tables.

Each query takes ``(spark, folder)``, where ``folder`` contains the tables described in
:mod:`halfspace.sources.tables`, and returns a DataFrame. Intermediate output is written to a new
scratch folder; call the jobs in :mod:`halfspace.plans` directly to choose the output location.

Queries that can be expressed in SQL have a DuckDB equivalent in ``sql/<query>.sql``, and the tests
check that both return the same result.
"""

from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent SQL for each query that has one, keyed by query name."""
    sql_files = (
        entry
        for entry in files(__name__).joinpath("sql").iterdir()
        if entry.name.endswith(".sql")
    )
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text("utf-8"))
            for entry in sql_files
        )
    )
