"""Compare queries with their equivalent SQL in DuckDB and check their physical plans for unscalable operators."""

from pathlib import Path

import pytest

from halfspace.queries import equivalent_sql
from halfspace.queries.catalog import all_queries
from tests.helpers import assert_same_rows, physical_plan

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<double>": "DOUBLE[]"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", equivalent_sql())
def test_query_matches_equivalent_sql(spark, tables, duck, name):
    result = all_queries()[name](spark, tables)
    statement = equivalent_sql()[name]

    columns = [
        (column, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for column, dtype in result.dtypes
    ]
    assert columns == [column_info[:2] for column_info in duck(f"DESCRIBE {statement}")]
    assert_same_rows(result.collect(), duck(statement))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result)
    ]


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name
        for name, query in all_queries().items()
        if f"| {query.__doc__} |" not in docs
    ] == []
