"""Shared test helpers for building small tables and comparing results with reference SQL."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from operator import ne
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    unknown_columns = {name for row in rows for name in row} - set(arrow_schema.names)
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Build a small DataFrame. ``schema`` is an input table name or a DDL string."""
    columns = StructType.fromDDL(SCHEMAS.get(schema, schema)).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return directory


def create_unreadable_file(path: Path) -> None:
    """Create a file that reports a nonzero size but fails on read."""
    # Root bypasses file permissions, but reading the loopback device's speed fails for any user.
    unreadable_path = Path("/sys/class/net/lo/speed")
    if os.geteuid():
        path.write_text("locked")
        path.chmod(0)
    elif unreadable_path.exists():
        path.symlink_to(unreadable_path)
    else:
        pytest.skip("No file is unreadable here")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(substring: str, plans: list[str]) -> int:
    """Count FileScan nodes whose description contains ``substring``, such as a path or format."""
    return sum(
        "FileScan" in line and substring in line
        for plan in plans
        for line in plan.splitlines()
    )


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against the Parquet tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring row order and float rounding."""
    actual, expected = df.toArrow(), run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            index = next(
                n
                for n, pair in enumerate(zip(actual[name], expected[name]))
                if ne(*pair)
            )
            actual_row = actual.slice(index, 1).to_pylist()
            expected_row = expected.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{name} differs first in\n{actual_row}\ninstead of\n{expected_row}"
            )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
