"""Compare query results with expected rows, ignoring row order."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.brute_force.basics import compact, parse_json, table_to_rows

# Formatting and wording may vary, so JSON columns are normalized and free-text columns are ignored.
_JSON_COLUMNS = {"data", "error"}
_FREE_TEXT_COLUMNS = {"reject_reason"}


def _normalize_rows(rows, columns):
    return [
        tuple(
            (
                compact(parse_json(row[name]))
                if name in _JSON_COLUMNS and row[name]
                else row[name]
            )
            for name in columns
        )
        for row in rows
    ]


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(one, other):
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order and extra columns in ``expected``."""
    actual_table, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        expected = table_to_rows(expected)
    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields if field.name not in _FREE_TEXT_COLUMNS]
    actual_counts = Counter(_normalize_rows(table_to_rows(actual_table), columns))
    expected_counts = Counter(_normalize_rows(expected, columns))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        pair for pair in zip(extra, missing) if not all(map(_is_close, *pair))
    ]
    examples = mismatches[:2] or (extra + missing)[-2:]
    assert (
        len(extra) == len(missing) and not mismatches
    ), f"{columns}: {len(extra)} unexpected and {len(missing)} missing rows, such as {examples}"
