"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(query: str, source_dir: str, **spark_results: pa.Table) -> pa.Table:
    """Run ``query`` in DuckDB, with the tables in ``source_dir`` and any ``spark_results`` registered by name."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        for name, result in spark_results.items():
            connection.register(name, result)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so that rounding errors do not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_order = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(actual: pa.Table, query: str, source_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the query result, ignoring row order."""
    expected = run_sql(query, source_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"
