"""Helpers for comparing query results and running the DuckDB cross-checks."""

import math
from collections.abc import Callable
from datetime import datetime, timezone
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path
from pkgutil import iter_modules

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline import queries
from hearthline.queries.cross_check import build_sql
from hearthline.sources.snapshot import TABLE_SCHEMAS


def all_queries() -> dict[str, Callable]:
    packages = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in iter_modules(queries.__path__)
        if info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in getmembers(package, isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def by_sql(name: str, data_dir: object) -> pa.Table:
    """Run the named cross-check query against a snapshot in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
            )
        return pa.table(connection.sql(build_sql(name)))


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pandas()


def collect_dicts(rows: DataFrame | pa.Table | pd.DataFrame | list[dict]) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    records = rows.to_pylist() if isinstance(rows, pa.Table) else rows
    return [
        {
            k: v.astimezone(timezone.utc) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in records
    ]


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    records = collect_dicts(rows.select(*columns) if columns else rows)
    return [
        tuple(row.values())
        for row in sorted(
            records, key=lambda row: [(v is None, v) for v in row.values()]
        )
    ]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within the given tolerances."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        exact = [value for name, value in row.items() if name not in float_columns]
        rounded = [
            value and float(f"{value:.6g}")
            for name, value in row.items()
            if name in float_columns
        ]
        return [(value is None, value) for value in exact + rounded]

    def is_close(a: object, b: object) -> bool:
        return (
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
        )

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
