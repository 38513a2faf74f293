"""Helpers for comparing a job's output with the result of running its SQL definition in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmarts.sources.schemas import DECLARED_SCHEMAS


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DECLARED_SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str | Path) -> None:
    assert_tables_equal(result.toArrow(), run_sql(sql, source_dir))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(actual_value, expected_value), (
                    name,
                    actual.slice(i, 1).to_pylist(),
                    expected.slice(i, 1).to_pylist(),
                )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, type_names))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows in sorted order."""
    return values(df, *df.columns)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` across its shuffles. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
    return total


@contextmanager
def rewritten_partitions(table: Path) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the sorted values of partitions whose files changed."""
    files_before = set(table.glob("*=*/*.parquet"))
    changed = []
    yield changed
    changed += sorted(
        {
            file.parent.name.partition("=")[2]
            for file in files_before ^ set(table.glob("*=*/*.parquet"))
        }
    )
