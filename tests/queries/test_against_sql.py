"""Check that every query with a companion SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil

import pytest

from tests.support.compare import assert_rows_equal
from tidegraph import queries


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in vars(module).items():
            statement = getattr(module, f"{name.upper()}_SQL", None)
            if statement and callable(query):
                yield pytest.param(
                    statement,
                    id=f"{module_info.name}.{name}",
                    marks=pytest.mark.query(run=query),
                )


@pytest.mark.parametrize("statement", list(discover_sql_queries()))
def test_query_matches_reference_sql(result, tables, statement):
    columns, rows = tables.sql(statement)
    assert rows, "the tables should give every query something to return"
    assert_rows_equal(result, rows)
    assert list(result[0].asDict()) == columns
