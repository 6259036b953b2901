"""Tests for releases whose columns or values differ from the declared schema. All data is synthetic."""

from __future__ import annotations

import os
from decimal import Decimal
from itertools import count, product

import pytest
from pyspark.sql.functions import unix_seconds

from tallyhouse.plans.published_load import (
    FILES_TABLE,
    PROBLEMS_TABLE,
    load_published,
    load_published_files,
    read_published,
)
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_multiset, make_df, create_unreadable_file, write_files

PATTERNS = {"PSNU_IM": "areas_(.)_", "Site_IM": "sites_(.)_", "NAT_SUBNAT": "estimates"}
HEADER = "fiscal_year,country,qtr1"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def release(tmp_path, warehouse):
    """Return a helper that writes comma-separated text as TSV files and loads the folder.

    Each call gives its files a later modification time than the previous call.
    """
    timestamps = count(1)

    def write_and_load(
        files: dict[str, str], patterns: dict[str, str] = PATTERNS
    ) -> dict:
        tsv_files = {name: text.replace(",", "\t") for name, text in files.items()}
        folder = write_files(tmp_path / "releases", tsv_files)
        mtime = next(timestamps)
        for name in files:
            os.utime(folder / name, (mtime, mtime))
        return {
            entry.file: entry
            for entry in load_published_files(folder, patterns, warehouse)
        }

    return write_and_load


def stored(warehouse: Warehouse) -> set[tuple]:
    columns = ("table_name", "country", "qtr1", unix_seconds("released_at"))
    row_counts = collect_multiset(read_published(warehouse), *columns)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def test_load_rejects_invalid_files_and_preserves_existing_rows(
    release, warehouse, tmp_path, caplog
):
    name_parts = product(("areas", "sites"), "ABC")
    first_release = {
        f"{kind}_{unit}_1": f"{HEADER}\n2024,{unit},1\n" for kind, unit in name_parts
    }
    release(first_release | {"estimates_1": f"{HEADER}\n,A,1\n"})
    create_unreadable_file(tmp_path / "releases" / "sites_C_2")
    second_release = {
        "areas_A_2": "fiscal_year,countryname,qtr1\n2024,A,2\n",
        "sites_A_2": f"{HEADER}\nFY24,A,2\nFY24,A,3\n",
        "areas_B_2": "country,qtr1\nB,2\n",
        "sites_B_2": f"{HEADER}\n2024,B,2\n2023,B,3\n",
        "areas_C_2": f"{HEADER}\n2025,C,2\n",
        "estimates_2": "",
    }
    release(second_release)
    expected = {
        ("psnuxim", "A", 1, 1),
        ("sitexim", "A", 1, 1),
        ("psnuxim", "B", 1, 1),
        ("sitexim", "B", 2, 2),
        ("psnuxim", "C", 2, 2),
        ("sitexim", "C", 1, 1),
        ("natsubnat", "A", 1, 1),
    }
    assert stored(warehouse) == expected
    assert dict(
        collect_multiset(
            warehouse.read(FILES_TABLE).select("file", "refusal").dropna()
        ).keys()
    ) == {
        "areas_A_2": "lacks country",
        "sites_A_2": "has no readable fiscal_year",
        "areas_B_2": "lacks fiscal_year",
        "sites_C_2": "cannot be read",
        "estimates_2": "lacks country",
    }
    assert "areas_A_2 lacks country and is refused" in caplog.text

    release({}, PATTERNS | {"PSNU_IM": "mistyped"})
    assert stored(warehouse) == expected and "No file matches mistyped" in caplog.text


def test_load_preserves_extra_columns_and_never_rounds_values(
    spark, release, warehouse, caplog
):
    selected_files = release(
        {
            "areas_A_1": f"Award.`No`,{HEADER},,qtr1,dataset\n007,2024,A,12.30,x,0.123456,y\n",
            "areas_B_1": f"{HEADER},share\n2024,B,12.34,1.50\n",
        }
    )
    extra_columns = ["award.`no`", "column_5", "qtr1_6", "dataset_7"]
    assert (
        selected_files["areas_A_1"].further_columns == extra_columns
        and "further columns" in caplog.text
    )
    assert (
        "targets" in selected_files["areas_B_1"].missing_columns
        and "lacks the columns" in caplog.text
    )

    table = warehouse.read("psnuxim").toArrow().sort_by("country")
    assert [
        list(row.values())
        for row in table.select(["qtr1", *extra_columns, "share"]).to_pylist()
    ] == [
        [Decimal("12.3"), "007", "x", "0.123456", "y", None],
        [None, None, None, None, None, "1.50"],
    ]
    assert "share" not in warehouse.read("sitexim").columns
    expected_problem = ("areas_B_1", 2, "an inexact qtr1", "2024\tB\t12.34\t1.50")
    assert collect_multiset(warehouse.read(PROBLEMS_TABLE)) == {expected_problem: 1}
    assert Tables(spark, warehouse.root)["structured_rows"].count() == 2

    release({}, PATTERNS | {"PSNU_IM": "areas_(A)_"})
    assert "PSNU_IM has no file for B any more" in caplog.text


def test_rejected_file_does_not_overwrite_rows_loaded_from_table(
    spark, release, warehouse
):
    row = {
        "dataset": "PSNU_IM",
        "released_at": 0,
        "fiscal_year": 2024,
        "operatingunit": "A",
    }
    load_published(
        make_df(spark, "structured_rows", [row | {"country": "A"}]), warehouse, "A"
    )
    release({"areas_A_1": "qtr1\n1\n", "sites_A_1": f"{HEADER}\n2024,A,2\n"})
    assert stored(warehouse) == {("psnuxim", "A", None, 0), ("sitexim", "A", 2, 1)}
