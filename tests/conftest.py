"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.references import References
from tallyhouse.plans import merges
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.scale import skew
from tallyhouse.session import create_local_session
from tallyhouse.sources import csv_files
from tallyhouse.sources.tables import Tables
from tests.plain_tables import BASE_REFERENCES
from tests.support import get_executed_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_local_session(cores=4)
    session.sparkContext.setLogLevel("ERROR")
    # Use a large UTC offset to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain_dir(spark, tmp_path_factory) -> str:
    """Create a directory of base reference tables with no submitted, published or patient rows."""
    return write_tables(tmp_path_factory.mktemp("plain"), BASE_REFERENCES)


@pytest.fixture
def references(spark, plain_dir) -> References:
    return References(Tables(spark, plain_dir), RUN_DATE)


@pytest.fixture
def result(spark, tmp_path_factory) -> Callable[..., set[tuple]]:
    """Provide a helper that runs a query on the base references and the given tables, asserts that
    its rows are unique and returns them. ``columns`` is a whitespace-separated select list.
    """

    def run_query(
        query: Callable, *args: object, columns: str = "*", **tables: list[dict]
    ) -> set:
        folder = write_tables(
            tmp_path_factory.mktemp("tables"), BASE_REFERENCES | tables
        )
        rows = (
            query(spark, folder, *args).select(*columns.split()).toArrow().to_pylist()
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths: non-broadcast joins, skew handling and split file reads."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 300)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Target 100 rows per task and force a row count even for the smallest inputs."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    for module in (skew, merges):
        monkeypatch.setattr(module, "ONE_TASK_BYTES", 0)


@pytest.fixture
def plans_run(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the executed plan of every DataFrame subsequently written or collected."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_collect = df_class.collect

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_plan(df))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
