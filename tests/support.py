"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelmart.definitions import with_shared_ctes
from reelmart.sources import raw
from reelmart.sources.tables import Table

SOURCE_TABLES = [table for table in vars(raw).values() if isinstance(table, Table)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(38,18)": pa.decimal128(38, 18),
    "timestamp_ntz": pa.timestamp("us"),
}

_written_plans: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


def make_arrow_table(table: Table, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_dataframe(
    spark: SparkSession, table: Table, records: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), table.schema)


def write_source(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, [])),
            raw.table_path(str(source_dir), table),
        )
    return str(source_dir)


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written in the block or by threads that inherit its context."""
    token = _written_plans.set(plans := [])
    try:
        yield plans
    finally:
        _written_plans.reset(token)


def recording_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer, recording the plan if capture is active. Replaces ``DataFrame.write`` in tests."""
    if (plans := _written_plans.get()) is not None:
        plans.append(get_executed_plan(rows))
    return DataFrameWriter(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(source: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.read_parquet(raw.table_path(source, table)).create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def fetch_rows(source: str, statement: str) -> list[tuple]:
    """Run a statement with the SQL definitions' shared CTEs in scope and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(source, with_shared_ctes(statement)).to_pylist()
    ]


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that rows match on the expected columns, ignoring order, with a 1e-9 relative tolerance for floats."""

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
        )

    def values_match(a, b) -> bool:
        both_float = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_float else a == b

    actual_rows = to_sorted_rows(actual_df.select(*expected.column_names).toArrow())
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"
