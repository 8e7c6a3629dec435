"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sizing import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    INDEX_BROADCAST_BYTES,
    SHARD_WINDOWS,
)
from tickloom.sources.schemas import INPUT_SCHEMAS

LOW_LIMITS_CONF = {
    BLOCK_ROWS.setting: "40",
    BROADCAST_BYTES.setting: "0",
    SHARD_WINDOWS.setting: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
JOIN_SEARCH_CONF = {INDEX_BROADCAST_BYTES.setting: "0"}


@dataclass(frozen=True, eq=False)
class Inputs:
    """The input data (default or edge-case tables) and size limit overrides for a job run."""

    name: str
    odd_rows: bool
    limits: dict[str, str]


DEFAULT_SCENARIO = Inputs("given_rows", False, {})
EDGE_CASE_SCENARIO = Inputs("odd_rows_with_tight_limits", True, LOW_LIMITS_CONF)


@dataclass(frozen=True)
class Run:
    job: Callable
    rows: pa.Table
    data_dir: str
    output_dir: str


def runs(
    *jobs: Callable, on: Sequence[Inputs] = (DEFAULT_SCENARIO, EDGE_CASE_SCENARIO)
):
    """Parametrize a test's ``run`` fixture over every combination of job and input scenario."""
    cases = [
        pytest.param((job, scenario), id=f"{job.__name__}-{scenario.name}")
        for job in jobs
        for scenario in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def append_input_file(data_dir, table_name: str, rows: pa.Table | list[dict]) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are written as null."""
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def read_input_table(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows if isinstance(rows, list) else rows.to_pylist()


def index_by_key(rows, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the keys are unique."""
    rows = to_records(rows)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match within ``tolerance`` in any order, pairing them by their non-float, non-list columns."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    approx_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in sorted(row) if name not in approx_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name in actual_row:
            assert _is_close(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} differs:\n{actual_row}\n{expected_row}"
