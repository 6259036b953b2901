"""Tests for patient list queries against hand-computed results. All patient data is synthetic."""

from __future__ import annotations

from datetime import date

from tallyhouse.queries import patients
from tests.plain_tables import element, make_export_lines, make_submitted_row

JUNE = date(2024, 6, 30)
SEPTEMBER = date(2024, 9, 30)


def make_patient_rows(*overrides: dict) -> list[dict]:
    """Build one row per override dict, defaulting to an active patient in the September list."""
    defaults = {
        "list_date": SEPTEMBER,
        "current_status": "Active",
        "facility_id": "clinic",
    }
    return [
        {"row_id": n, "patient_id": f"p{n}"} | defaults | override
        for n, override in enumerate(overrides)
    ]


def make_patient_variants(
    column: str, *values: str | None, **shared_fields: object
) -> list[dict]:
    return make_patient_rows(*[{column: value} | shared_fields for value in values])


def test_raw_headers_are_normalized_to_column_names(result):
    lines = make_export_lines(
        "linelists/a.csv", ',patientID," Born (yyyy-mm-dd)",Age,AGE,...6,?'
    )
    actual = result(
        patients.linelist_header_map, columns="position clean_name", export_lines=lines
    )
    assert actual == set(
        enumerate([None, "patient_id", "born", "age", "age_2", None, "x"], 1)
    )


def test_profile_interpolates_quartiles_of_numeric_values(result):
    rows = make_patient_variants("age", "10", "20", "30", "ten", "", None)
    actual = result(patients.patient_profile, patient_rows=rows)
    assert len(actual) == 16
    assert (SEPTEMBER, "age", 6, 1, 1, 5, 0, 3, 3, 20, 10, 10, 15, 20, 25, 30) in actual


def test_status_values_are_counted_without_normalization(result):
    rows = make_patient_variants(
        "current_status", "Active", "Active", "active", "12", "Died ٣"
    )
    assert result(patients.patient_status_values, patient_rows=rows) == {
        ("current_status", "Active", 2, False, False),
        ("current_status", "active", 1, False, False),
        ("current_status", "12", 1, True, True),
        ("current_status", "Died ٣", 1, False, True),
        ("archived", None, 5, False, False),
    }


def test_retention_excludes_transferred_patients(result):
    statuses = (" ACTIVE ", "Died", "Transferred Out", "unheard of")
    rows = make_patient_variants(
        "current_status", *statuses, art_start_date="2020-02-29"
    )
    actual = result(patients.cohort_retention, patient_rows=rows)
    assert actual == {(SEPTEMBER, "2020Q1", 3, 1, 0, 1, 1, 0, 0.5)}


def test_viral_load_is_valid_for_one_year_and_suppressed_below_1000(result):
    sample_dates = ("2023-10-01", "2024-09-30", "2023-09-30", "2024-01-01")
    samples = zip(("<20", "1000", "5", "low"), sample_dates)
    rows = make_patient_rows(
        *[
            {"last_viral_load": viral_load, "date_of_sample_collection": sample_date}
            for viral_load, sample_date in samples
        ]
    )
    actual = result(patients.viral_suppression, patient_rows=rows)
    assert actual == {(SEPTEMBER, "clinic", 4, 2, 1, 0.5, 0.5)}


def test_counts_one_status_transition_per_patient_between_lists(result):
    rows = make_patient_rows(
        {"patient_id": "a", "list_date": JUNE},
        {"patient_id": "a", "current_status": "Died"},
        {"patient_id": "a", "facility_id": "ward"},
        {"patient_id": "b", "list_date": JUNE},
        {"patient_id": "c", "current_status": None},
    )
    assert result(patients.patient_status_flows, patient_rows=rows) == {
        (JUNE, SEPTEMBER, "active", "active", 1, 1),
        (JUNE, SEPTEMBER, "active", "absent", 1, 0),
        (JUNE, SEPTEMBER, "absent", "other", 1, 0),
    }


def test_listed_patients_are_reconciled_with_reported_in_care_count(result):
    tables = {
        "patient_rows": make_patient_rows(
            {}, {}, {"facility_id": "ward", "current_status": "Died"}
        ),
        "flat_rows": [make_submitted_row(1, 1, "8", dataelement="care_now")],
        "element_combos": [element("care_now")],
    }
    assert result(patients.patients_vs_reported, **tables) == {
        (SEPTEMBER, "clinic", "2024Q3", 2, 8, 0.25),
        (SEPTEMBER, "ward", "2024Q3", 0, None, None),
    }


def test_study_table_parses_three_date_formats_and_flags_invalid_values(result):
    rows = make_patient_rows(
        {
            "date_of_birth": "29/02/2000",
            "last_viral_load": "<20",
            "art_start_date": "36585",
        },
        {"date_of_birth": "45000", "date_of_last_refill": "2020-01-01"},
        {"date_of_birth": "1899-12-31", "last_viral_load": " 7", "age": ""},
        {"date_of_sample_collection": "2024-10-01", "last_viral_load": "007"},
        {"current_status": "Active 2"},
    )
    columns = "row_id date_of_birth last_viral_load unreadable dates_conflict"
    assert result(patients.patient_study_table, columns=columns, patient_rows=rows) == {
        (0, date(2000, 2, 29), 0, None, False),
        (1, date(2023, 3, 15), None, None, True),
        (2, None, None, "age, date_of_birth, last_viral_load", False),
        (3, None, 7, None, True),
    }
