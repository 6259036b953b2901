"""Default parameters and shared helpers for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cells import get_latest_cells
from tallyhouse.operators.references import References
from tallyhouse.sources.run_folder import RunFolder
from tallyhouse.sources.storage import create_scratch_folder
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse

EXPECTED_PERIOD = "2024Q3"
RUN_DATE = date(2025, 1, 1)
RUN_STAMP = "2025-01-01 000000"
COUNTRY = "Velmora"


def load_rows_and_references(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> tuple[DataFrame, References]:
    tables = Tables(spark, data_dir)
    return tables["flat_rows"], References(tables, run_date)


def load_cells_and_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Tables]:
    tables = Tables(spark, data_dir)
    return get_latest_cells(tables["flat_rows"]), tables


def get_run_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stamp: str,
    **parameters: object,
) -> RunFolder:
    """Return a query's run folder. Fail if it was already used with other tables or parameters."""
    if output_dir is None:
        return RunFolder(spark, create_scratch_folder(spark, "run"), stamp)
    run = RunFolder(spark, output_dir, stamp)
    run.claim(input=Tables(spark, data_dir).signature(), **parameters)
    return run


def get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or create_scratch_folder(spark, "warehouse"))
