"""Test helpers for collecting and comparing results, running reference SQL and inspecting query plans."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``. Timestamps are converted to naive UTC."""

    def normalize_value(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return _sort_rows(
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    )


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by a unique key, using tuples for composite keys."""
    rows = df.collect()
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return the schema (with Spark type names) and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        dtypes = [str(dtype).lower() for dtype in result.types]
        schema = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes, strict=True)
        ]
        return schema, _sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, allowing a small tolerance for floats."""

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
            if both_floats
            else left == right
        )

    mismatches = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not all(map(values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the rows match ``expected`` in any order, rounding numbers to nine decimal places."""

    def normalize_row(row: tuple) -> tuple:
        return tuple(
            round(float(value), 9) if isinstance(value, float | Decimal) else value
            for value in row
        )

    assert Counter(map(normalize_row, df.collect())) == Counter(
        map(normalize_row, expected)
    )


def data_file_mtimes(data_dir: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``data_dir``, keyed by relative path."""
    return {
        str(path.relative_to(data_dir)): path.stat().st_mtime_ns
        for path in Path(data_dir).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the full physical plan, including all pushed filters."""
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield plans


def find_scan_nodes(plan: str, table: str) -> list[str]:
    """Return the plan nodes that scan the given source or versioned table."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location.*/{table}(\.parquet|/version=)", node)
    ]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, str(value)) for value in floats_last]

    return sorted(rows, key=sort_key)
