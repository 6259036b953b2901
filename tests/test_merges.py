"""Tests that merges are idempotent and independent of batch boundaries and order."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.cells import is_valid_row
from tallyhouse.plans import merges, patient_register
from tallyhouse.sources.storage import Location
from tallyhouse.sources.warehouse import Warehouse
from tests.plain_tables import make_submitted_row
from tests.support import collect_multiset, make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, buckets=2)


def test_upsert_writes_only_latest_valid_rows_and_recovers_from_failed_commit(
    spark, warehouse, monkeypatch
):
    def upsert(*rows: dict) -> None:
        merges.upsert_cells(warehouse, make_df(spark, "flat_rows", list(rows)))

    def fail_write(*_):
        raise OSError("stopped")

    table = merges.get_cell_table(warehouse)
    upsert(make_submitted_row(1, 1, "5", day=2))
    upsert(
        make_submitted_row(2, 1, "6", day=1), make_submitted_row(3, 1, "junk", day=9)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "create_text", fail_write)
        upsert(make_submitted_row(4, 1, "0", day=3))
    assert collect_multiset(warehouse.read(table.log), "value") == {(5,): 1}

    upsert(make_submitted_row(4, 1, "0", day=3))
    assert collect_multiset(table.read(), "value") == {(0,): 1}


def test_partition_is_compacted_when_many_rows_are_superseded(spark, warehouse):
    def upsert_and_count_log_rows(day: int, n_cells: int) -> int:
        rows = [
            make_submitted_row(day, n, "1", day, dataelement=str(n))
            for n in range(n_cells)
        ]
        merges.upsert_cells(warehouse, make_df(spark, "flat_rows", rows))
        return warehouse.read(merges.get_cell_table(warehouse).log).count()

    assert [
        upsert_and_count_log_rows(1, 10),
        upsert_and_count_log_rows(2, 2),
        upsert_and_count_log_rows(3, 2),
    ] == [10, 12, 10]


def test_out_of_range_periods_share_one_partition(spark, warehouse):
    rows = [
        make_submitted_row(1, n, "1", period=f"{n:04}Q1") for n in range(0, 2000, 50)
    ]
    merges.upsert_cells(warehouse, make_df(spark, "flat_rows", rows))
    assert len(warehouse.folder_counts(merges.get_cell_table(warehouse).log)) == 1


def test_newer_site_report_fully_replaces_older_report(spark, warehouse):
    initial_batch = [
        make_submitted_row(1, 1, "1"),
        make_submitted_row(1, 2, "2", dataelement="positive"),
        make_submitted_row(1, 3, "3", orgunit="ward"),
    ]
    corrected_batch = [make_submitted_row(2, 1, "junk", day=2)] * 2 + [
        make_submitted_row(2, 2, "junk", day=2)
    ]
    for batch in (initial_batch, corrected_batch, initial_batch, corrected_batch):
        merges.replace_site_reports(warehouse, make_df(spark, "flat_rows", batch))
    stored_df = merges.get_site_report_table(warehouse).read()
    assert collect_multiset(stored_df, "file_id", "line_no") == Counter(
        [(1, 3), (2, 1), (2, 2)]
    )


def test_register_keeps_latest_valid_record_per_patient(spark, warehouse):
    # The patient data is synthetic.
    march, june = date(2024, 3, 31), date(2024, 6, 30)
    columns = ("row_id", "list_date", "patient_id", "current_status", "age")
    rows = [
        (1, march, "a", "Active", "30"),
        (2, march, "b", "Active", "40"),
        (3, june, "a", "Active", "31"),
        (4, june, "a", "Died", None),
        (5, june, "b", "2024", "41"),
        (6, june, None, "Active", "50"),
    ]
    patients_df = make_df(
        spark, "patient_rows", [dict(zip(columns, row)) for row in rows]
    )
    for row_ids in ([3, 4, 5], [1, 2], [6], [3, 4, 5]):
        patient_register.merge_patient_lists(
            warehouse, patients_df.where(col("row_id").isin(row_ids))
        )
    register_df = patient_register.read_register(warehouse)
    assert collect_multiset(
        register_df, "patient_uuid", "age", "first_listed", "last_listed"
    ) == {
        ("a", None, march, june): 1,
        ("b", "40", march, march): 1,
    }
    invalid_df = warehouse.read(patient_register.UNUSABLE_ROWS_TABLE)
    assert collect_multiset(invalid_df, "row_id") == {(5,): 1, (6,): 1}
