"""Tests for partition pruning of stored tables by year or period. All rows are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.plans import merges, published_load, reference_load, statements
from tallyhouse.sources import stored_exports
from tallyhouse.sources.table_folders import PartitionSpec
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tests.plain_tables import make_submitted_row
from tests.support import (
    collect_multiset,
    make_df,
    get_executed_plan,
    count_scans,
    write_files,
)


@pytest.fixture
def warehouse(spark, tmp_path, plans_run):
    return Warehouse(spark, tmp_path / "a [new] warehouse")


def get_partition_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PartitionFilters: \[(.*?)\]", get_executed_plan(df))


def test_nonstandard_partition_values_share_one_partition_and_round_trip(
    spark, warehouse
):
    years = ["FY24", "FY24", "FY23", None, "", "é/=", "x" * 300]
    df = make_df(
        spark, "year string, n int", [(year, n) for n, year in enumerate(years)]
    )
    partitioned_write = TableWrite(
        "figures", df, "append", by=PartitionSpec("year", "FY[0-9]{2}")
    )
    warehouse.write("figures", df)
    for _ in range(2):
        warehouse.commit(partitioned_write)
    assert collect_multiset(warehouse.read("figures")) == dict.fromkeys(
        collect_multiset(df), 3
    )
    assert len(warehouse.folder_counts("figures")) == 4
    assert warehouse.read("figures").where("year = 'FY24'").count() == 6
    with pytest.raises(ValueError, match="several values of year"):
        warehouse.commit(
            TableWrite("mixed", df, partition=lit("one"), by=partitioned_write.by)
        )


def test_references_are_parsed_once_and_pruned_by_year(
    spark, warehouse, tmp_path, plans_run
):
    names = [
        f"FY{year} - {kind}.csv"
        for year in (23, 24)
        for kind in ("Levels", "OU Countries")
    ]
    folder = write_files(
        tmp_path / "exports", dict.fromkeys(names, "name3,country\nLand,03.0\n")
    )
    reference_load.load_references(spark, folder, warehouse)
    parse_plans = [plan for plan in plans_run if "raw_fields" in plan]
    assert count_scans("binaryFile", parse_plans) == 1

    for df in (
        statements.run_statement(
            warehouse, "SELECT * FROM levels WHERE fiscal_year = 'FY24'"
        ),
        stored_exports.read_fiscal_year(warehouse, "levels", "FY24", ["country"]),
    ):
        (partition_filter,) = get_partition_filters(df)
        assert "= FY24" in partition_filter and df.count() == 1


def test_published_tables_are_pruned_by_fiscal_year(spark, warehouse):
    release = {"dataset": "NAT_SUBNAT", "released_at": 0, "country": "Land"}
    rows = [release | {"fiscal_year": year} for year in (2022, 2023, 2024)]
    published_load.load_published(
        make_df(spark, "structured_rows", rows), warehouse, "Land"
    )
    recent_df = warehouse.read("natsubnat").where("fiscal_year > 2022")
    assert "> 2022" in get_partition_filters(recent_df)[0] and recent_df.count() == 2


def test_cell_queries_and_upserts_are_pruned_by_quarter(spark, warehouse, plans_run):
    def upsert(period: str, file_id: int) -> None:
        period_fields = {"period": period, "expected_period": period}
        values = enumerate([str(file_id), "unusable"])
        rows = [
            make_submitted_row(file_id, line_no, value, **period_fields)
            for line_no, value in values
        ]
        merges.upsert_cells(warehouse, make_df(spark, "flat_rows", rows))

    upsert("2024Q2", 1)
    upsert("2024Q3", 2)
    plans_run.clear()
    upsert("2024Q3", 3)
    assert count_scans("unusable_rows", plans_run) == 1
    assert count_scans("2024Q2", plans_run) == 0

    plans_run.clear()
    df = statements.run_statement(
        warehouse, "SELECT value FROM cells WHERE period = '2024Q3'"
    )
    assert not plans_run
    assert [
        "= 2024Q3" in partition_filter for partition_filter in get_partition_filters(df)
    ] == [True, True]
    assert collect_multiset(df) == {(3,): 1}
