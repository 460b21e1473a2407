"""Helpers for order-independent comparison of results."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.tables import connect


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=_nulls_first_key)


def assert_matches_sql(
    actual_df: DataFrame, source_dir: str, sql: str, has_surrogate_key: bool = False
) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB.

    If ``has_surrogate_key`` is set, the first column is excluded from the comparison and only
    checked for unique, positive values.
    """
    actual = actual_df.toArrow()
    if has_surrogate_key:
        keys = actual.column(0).to_pylist()
        assert len(set(keys)) == len(keys)
        assert all(key > 0 for key in keys)
        actual = actual.remove_column(0)
    expected = connect(source_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)

    if any(pa.types.is_floating(dtype) for dtype in actual.schema.types):
        expected_rows = sorted(_to_tuples(expected), key=_nulls_first_key)
        approx_rows = [tuple(map(_approx_if_float, row)) for row in expected_rows]
        assert sorted(_to_tuples(actual), key=_nulls_first_key) == approx_rows
    else:
        actual_counts = Counter(_to_tuples(actual))
        expected_counts = Counter(_to_tuples(expected))
        unexpected = list(actual_counts - expected_counts)[:5]
        missing = list(expected_counts - actual_counts)[:5]
        assert (unexpected, missing) == ([], [])


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
