"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def read_rows(data_dir, table_name):
    """Read the rows of an input table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, (list, tuple)):
        non_float_keys = [
            _sort_key(item) for item in value if not isinstance(item, float)
        ]
        return (
            2,
            non_float_keys,
            [f"{item:.6g}" for item in value if isinstance(item, float)],
        )
    if isinstance(value, datetime.datetime):
        value = value.timestamp()
    return (1, repr(value))


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual, expected):
    """Assert that `actual`, a DataFrame or list of tuples, matches `expected` in any order."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _type_name(data_type):
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(result, query, data_dir):
    """Assert that `result` has the same column names, types and rows as `query` run in DuckDB."""
    actual = _as_arrow(result)
    expected = run_sql(query, data_dir)
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows(actual, collect_rows(expected))
