"""Helpers for comparing Spark results with DuckDB reference queries and inspecting data files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type

from monthmill.jobs.raw import COLUMNS


def run_duckdb(data_dir, sql):
    """Run ``sql`` against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df, data_dir, sql, ignored_columns=()):
    """Assert that schema and rows match ``sql``, ignoring row order and ``ignored_columns``."""
    expected = run_duckdb(data_dir, sql)
    result_df = result_df.drop(*ignored_columns)
    assert result_df.dtypes == [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    actual_rows = _sorted_rows(result_df.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def list_data_files(folder):
    """Return the data files under a local folder, mapped to their modification times."""
    paths = Path(folder.removeprefix("file:")).rglob("part-*")
    return {str(path): path.stat().st_mtime_ns for path in paths}


def list_stored_months(table):
    """Return the months that have a data file anywhere under the table location."""
    return {
        Path(path).parent.name.removeprefix("anomes=")
        for path in list_data_files(table.location)
    }


def list_month_files(table, month):
    """Return one month's data files from anywhere under the table location."""
    return {
        path: mtime
        for path, mtime in list_data_files(table.location).items()
        if f"={month}/" in path
    }


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
