"""Compare results ignoring row order, with a tolerance for floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _to_python_tuple(row: Sequence) -> tuple:
    return tuple(value.item() if hasattr(value, "item") else value for value in row)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    relative: float = 1e-8,
    absolute: float = 1e-11,
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(_to_python_tuple, rows), key=_sort_key)
    expected_rows = sorted(map(_to_python_tuple, expected), key=_sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=relative, abs_tol=absolute)
        return left == right

    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)
