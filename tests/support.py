"""Test helpers for writing small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanescope import specs
from lanescope.sources.files import create_text
from lanescope.sources.schemas import SCHEMAS


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is an input table name or a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(schema) or StructType.fromDDL(schema), rows)
    )


def append_parquet_file(
    data_dir: Path | str, name: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], files: int = 1
) -> str:
    """Write tables to a data directory, distributing each table's rows round-robin across ``files`` part files."""
    for name, rows in tables.items():
        for file_index in range(files):
            append_parquet_file(data_dir, name, rows[file_index::files])
    return str(data_dir)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int):
    """Simulate a crash during a job's n-th table write, after the data is on disk but before it is committed."""
    commit_counter = count(1)

    def commit_or_fail(*args):
        if next(commit_counter) == number:
            raise Stopped
        create_text(*args)

    with mock.patch("lanescope.sources.files.create_text", commit_or_fail):
        yield


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory. Missing tables are treated as empty."""
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            path = Path(data_dir) / f"{name}.parquet"
            connection.register(
                name,
                pq.read_table(path) if path.exists() else make_arrow_table(schema, []),
            )
        return connection.sql(query).to_arrow_table()


def run_spec_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL spec query in DuckDB and return its result."""
    return run_sql(data_dir, specs.build_query(name))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by non-float columns first and floating-point columns last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance; all other values must be equal."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        _null_safe_key(None if isinstance(value, float) else value) for value in row
    ]
    return (
        *non_float_keys,
        *(_null_safe_key(value if isinstance(value, float) else None) for value in row),
    )


def _null_safe_key(value) -> tuple:
    return (
        ()
        if value is None
        else (value.timestamp() if isinstance(value, datetime) else value,)
    )
