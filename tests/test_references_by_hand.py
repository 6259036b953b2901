"""Tests for level, org unit, partner and export queries on synthetic rows with hand-computed results."""

from __future__ import annotations

from tallyhouse.queries import exports, intake, mechanisms, org_units
from tests.plain_tables import (
    BASE_REFERENCES,
    element,
    make_export_lines,
    make_mechanism,
    make_org_unit,
    make_submitted_row,
)

REGISTER = BASE_REFERENCES["mechanisms"]
LEVELS = [
    {
        "countryuid": "a",
        "name3": "Land",
        "iso3": "LND",
        "country": 3,
        "prioritization": 4,
    },
    {"countryuid": "b", "name3": "Region", "name4": "", "iso4": "ISL", "country": 4},
    {"countryuid": "c", "name3": "Nowhere"},
]


def make_rows_for_mechanisms(*uids: str | None) -> list[dict]:
    return [
        make_submitted_row(file_id, 1, "junk", attributeoptioncombo=uid)
        for file_id, uid in enumerate(uids)
    ]


def test_levels_reshape_fills_names_and_derives_snu1(result):
    columns = "operatingunit countryname country_iso label level"
    assert result(org_units.levels_reshape, columns=columns, org_levels=LEVELS) == {
        ("Land", "Land", "LND", "country", 3),
        ("Land", "Land", "LND", "snu1", 4),
        ("Land", "Land", "LND", "prioritization", 4),
        ("Region", "", "ISL", "country", 4),
    }


def test_levels_unpivot_drops_null_levels_and_preserves_names(result):
    assert result(
        org_units.levels_unpivot, columns="name4 label level", org_levels=LEVELS
    ) == {
        (None, "country", 3),
        (None, "prioritization", 4),
        ("", "country", 4),
    }


def test_org_reshape_joins_only_parents_below_top_level(result):
    units = BASE_REFERENCES["org_units"][:3]
    units += [make_org_unit("skips", 8, "area"), make_org_unit("lost", 6, "?")]
    columns = """orgunit_uid orgunit_level orgunit_label orgunit_parent_level orgunit_parent_label
                 orgunit_name_top orgunit_label_top orgunit_parent_uid_top parent_found"""
    assert result(org_units.org_reshape, columns=columns, org_units=units) == {
        ("area", "4", "psnu", "3", "country", None, None, None, False),
        ("town", "5", "community", "4", "psnu", "Area", "psnu", "land", True),
        ("skips", "8", None, "7", None, "Area", "psnu", "land", True),
        ("lost", "6", "facility", "5", "community", None, None, None, False),
    }


def test_org_level_counts_counts_each_reporting_unit_once(result):
    assert result(
        org_units.org_level_counts, flat_rows=make_rows_for_mechanisms("north", "south")
    ) == {
        ("land", "country", 3, 1, 0),
        ("land", "psnu", 4, 1, 0),
        ("land", "community", 5, 1, 0),
        ("land", "facility", 6, 2, 1),
    }


def test_org_view_wide_leaves_skipped_levels_null(result):
    units = [*BASE_REFERENCES["org_units"][:2], make_org_unit("clinic", 6, "area")]
    units.append(make_org_unit("abroad", 6, "area", countryuid="other"))
    columns = "orgunituid operatingunit snu1 psnu community facility"
    assert result(org_units.org_view_wide, columns=columns, org_units=units) == {
        ("land", "Land", None, None, None, None),
        ("area", "Land", "Area", "Area", None, None),
        ("clinic", "Land", "Area", "Area", None, "Clinic"),
        ("abroad", None, None, None, None, None),
    }


def test_subtree_total_sums_unit_and_descendants(result):
    values = {"clinic": "1", "ward": "2", "area": "-4", "unknown": "8"}
    rows = [
        make_submitted_row(1, 1, value, orgunit=unit) for unit, value in values.items()
    ]
    columns = "orgunit_uid n_cells total own_total"
    assert result(org_units.org_subtree_totals, columns=columns, flat_rows=rows) == {
        ("clinic", 1, 1, 1),
        ("ward", 1, 2, 2),
        ("town", 2, 3, 0),
        ("area", 3, -1, -4),
        ("land", 3, -1, 0),
    }


def test_reporting_status_classifies_received_missing_and_unexpected_reports(result):
    rows = make_rows_for_mechanisms("north", "north", "south", "ended")
    columns = "attributeoptioncombo mech_uid mech_shortname status"
    assert result(intake.reporting_status, columns=columns, flat_rows=rows) == {
        ("north", "north", "NORTH", "reported"),
        ("south", "south", "S&C: 2", "should not report"),
        (None, "quiet", "QUIET", "did not report"),
    }


def test_every_row_is_routed_or_rejected_with_reason(result):
    extra_mechanisms = [
        REGISTER[2],
        make_mechanism("bare", None, None),
        make_mechanism("twin", "1", "Twin"),
    ]
    rows = make_rows_for_mechanisms(
        "north", "north", "twin", " ", None, "North", "ended", "ended", "quiet", "bare"
    )
    tables = {"mechanisms": REGISTER + extra_mechanisms, "flat_rows": rows}
    assert result(intake.split_counts, **tables) == {("NORTH", 3, 2)}
    columns = "attributeoptioncombo reason n_rows"
    assert result(intake.invalid_partners, columns=columns, **tables) == {
        (" ", "missing", 1),
        (None, "missing", 1),
        ("North", "not registered", 1),
        ("ended", "inactive", 2),
        ("quiet", "ambiguous", 1),
        ("bare", "unnamed", 1),
    }


def test_timeliness_counts_days_from_quarter_end_and_ranks_ties_equally(result):
    submissions = [("north", 5), ("north", 20), ("south", 5), ("quiet", 6)]
    rows = [
        make_submitted_row(day, 1, "1", day, attributeoptioncombo=uid)
        for uid, day in submissions
    ]
    columns = "attributeoptioncombo n_files days_to_first days_correcting arrival_rank"
    assert result(
        intake.submission_timeliness, columns=columns, flat_rows=rows * 2
    ) == {
        ("north", 2, 5, 15, 1),
        ("south", 1, 5, 0, 1),
        ("quiet", 1, 6, 0, 3),
    }


def test_profile_distinguishes_null_from_blank_and_breaks_ties_by_value(result):
    values = [None, "", "  ", "9", "9", "10😀", "10😀"]
    rows = [
        make_submitted_row(1, line_no, value, period=None)
        for line_no, value in enumerate(values)
    ]
    assert result(intake.flat_rows_profile, flat_rows=rows) > {
        ("2024Q3", "value", 7, 1, 2, 4, 0, 3, "10😀", 2),
        ("2024Q3", "period", 7, 7, 0, 0, None, None, None, None),
    }


def test_short_name_directory_is_sorted_with_nulls_last(result):
    extra_mechanisms = [
        REGISTER[0],
        make_mechanism("twin", "1", "Twin"),
        make_mechanism("bare", None, None),
    ]
    assert result(
        mechanisms.short_name_directory, mechanisms=REGISTER + extra_mechanisms
    ) == {
        ("NORTH", 1, 2, "north, twin", True),
        ("QUIET", 2, 1, "quiet", False),
        ("S&C: 2", 3, 1, "south", False),
        (None, 4, 1, "bare", False),
    }


def test_targets_classification_uses_only_first_segment_of_dataset_name(result):
    dataset_names = [
        "Yearly Targets: A: B",
        "MER Results: Target Group",
        "targets:x",
        None,
    ]
    combos = [element("tested") | {"dataset": name} for name in dataset_names]
    columns = "source category type"
    assert result(
        mechanisms.element_view_classify, columns=columns, element_combos=combos
    ) == {
        ("Yearly Targets", "A", "Targets"),
        ("MER Results", "Target Group", "Results"),
        ("targets:x", None, "Results"),
        (None, None, "Results"),
    }


def test_latest_exports_selects_by_timestamp_not_file_name_year(result):
    day_by_file = {
        "FY24 Levels.csv": 1,
        "FY22 Levels.csv": 2,
        "FY23 Levels.csv": 2,
        "FY25 levels.csv": 3,
    }
    lines = [
        line
        for name, day in day_by_file.items()
        for line in make_export_lines(f"Levels/{name}", "a", day=day)
    ]
    patterns = ["Levels", "Results"]
    columns = "pattern n_files file_path"
    actual = result(
        exports.latest_exports, patterns, columns=columns, export_lines=lines
    )
    assert actual == {("Levels", 3, "Levels/FY23 Levels.csv"), ("Results", 0, None)}


def test_countries_clean_resolves_columns_by_name_and_drops_malformed_records(result):
    records = (
        "ORGUNIT_NAME,orgunit_code,orgunit_uid",
        '" Île, Nord ",NA,007',
        "too,short",
    )
    lines = make_export_lines("references/FY24 - OU Countries.csv", *records)
    actual = result(exports.countries_clean, export_lines=lines)
    assert actual == {("FY24", "Global", None, "007", "Île, Nord", None)}


def test_diff_org_units_detects_opened_closed_renamed_and_moved_units(result):
    header = "orgunit_internal_id,orgunit_name,orgunit_parent_internal_id"
    format_path = "references/{} Organisation Units.csv".format
    lines = [
        *make_export_lines(
            format_path("FY23"), header, "a,A,p", "b,B,p", "c,C,", "d,D,p"
        ),
        *make_export_lines(
            format_path("FY24"), header, "a,Z,q", "b,B,q", "c,C,", "e,E,p"
        ),
    ]
    assert result(exports.org_unit_changes, export_lines=lines) == {
        ("a", "renamed and moved", "A", "Z", "p", "q"),
        ("b", "moved", "B", "B", "p", "q"),
        ("d", "closed", "D", None, "p", None),
        ("e", "opened", None, "E", None, "p"),
    }
