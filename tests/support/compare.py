"""Helpers for order-insensitive row comparison."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats with a relative tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        field_matches = (
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(field_matches), f"{actual_row} is not {expected_row}"


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, Mapping):
        rows = rows.items()
    return sorted(map(_to_tuples, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _to_tuples(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, list | tuple) else value
