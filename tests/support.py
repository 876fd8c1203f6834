"""Test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelstats.columns import TOTALS_COLUMNS, TOTALS_SCHEMA
from panelstats.sources.tables import create_small_df

LINE_DEFAULTS = {"season": 2020, "lg": "NBA", "player_id": "a", "team": "AAA"}


def sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parametrize_queries(*queries: Callable):
    """Parametrize a test over ``query``; the ``result`` fixture provides each query's DataFrame."""
    return pytest.mark.parametrize("query", queries)


def make_line_values(line: dict) -> list:
    """Return the 33 values of a raw stat line, filling missing fields with defaults or null."""
    return [(LINE_DEFAULTS | line).get(name) for name in TOTALS_COLUMNS]


def make_totals_df(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Build a raw totals DataFrame with rows numbered from 1 in input order."""
    rows = [
        (line_number, *make_line_values(line))
        for line_number, line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, TOTALS_SCHEMA)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, replacing NaN with null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_sorted(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, table.select(*columns or table.columns).collect()), key=_sort_key
    )


def physical_plan(table: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        table.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        t.column_names for t in tables
    ]
    assert_close(
        *(zip(*(column.to_pylist() for column in t.columns)) for t in tables), tolerance
    )


def assert_close(actual: Iterable, expected: Iterable, tolerance: float = 1e-9) -> None:
    """Assert that two row collections match in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(map(tuple, actual), key=_tolerant_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_tolerant_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _tolerant_sort_key(row: tuple) -> tuple:
    non_numeric_key = [
        (i, str(v)) for i, v in enumerate(row) if not isinstance(v, int | float | None)
    ]
    return non_numeric_key, _sort_key(
        [round(v, 5) if isinstance(v, int | float) else None for v in row]
    )
