"""Tests for quality, revision and report queries on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

from tallyhouse.queries import quality, reports, revisions
from tests.plain_tables import BASE_REFERENCES, element, make_submitted_row

CELL = ("tested", "2024Q3", "clinic", "all", "north")
SOUTH = {"attributeoptioncombo": "south"}


def make_time_series(
    values_by_period: dict[str, str], **overrides: object
) -> list[dict]:
    """Build one submitted row per period, with ``expected_period`` set to that period."""
    return [
        make_submitted_row(
            1, line_no, value, period=period, expected_period=period, **overrides
        )
        for line_no, (period, value) in enumerate(values_by_period.items())
    ]


def test_duplicate_cells_require_distinct_lines_in_same_file(result):
    lines = [
        (1, 1, "7"),
        (1, 1, "7"),
        (1, 4, "7.0"),
        (1, 9, None),
        (2, 1, "5"),
        (2, 1, "5"),
    ]
    actual = result(
        quality.duplicate_cells, flat_rows=[make_submitted_row(*line) for line in lines]
    )
    assert actual == {(1, *CELL, 3, 1, 9, 3, True, None)}


def test_unmatched_id_gets_suggestion_when_only_case_or_whitespace_differs(result):
    rows = [
        *[
            make_submitted_row(file_id, 1, "1", orgunit=" CLINIC ")
            for file_id in (1, 1, 2)
        ],
        make_submitted_row(3, 1, "1", dataelement=None, attributeoptioncombo="ended"),
    ]
    assert result(quality.unmatched_ids, flat_rows=rows) == {
        ("orgunit", " CLINIC ", 3, 2, "clinic"),
        ("dataelement", None, 1, 1, None),
    }


def test_element_fanout_counts_extra_rows_from_duplicate_join_keys(result):
    other_dataset_combo = element("tested", "hollow") | {"shortname": "OTHER"}
    combos = [
        element("tested"),
        element("tested"),
        other_dataset_combo,
        element("tested", "past"),
    ]
    rows = [make_submitted_row(1, 1, "1"), make_submitted_row(1, 2, "junk")]
    actual = result(quality.element_fanout, flat_rows=rows, element_combos=combos)
    assert actual == {("tested", "all", 3, 2, 2, 2, 4)}


def test_misplaced_reports_flags_wrong_operating_unit_wrong_level_and_ended_mechanism(
    result,
):
    north, *other_mechanisms = BASE_REFERENCES["mechanisms"]
    rows = [
        make_submitted_row(1, 1, "1", orgunit="town"),
        *[make_submitted_row(1, 2, "1", orgunit="area", attributeoptioncombo="ended")]
        * 2,
        make_submitted_row(1, 3, "1", **SOUTH),
    ]
    mechanisms = [north | {"ou": "Elsewhere"}, *other_mechanisms]
    assert result(quality.misplaced_reports, flat_rows=rows, mechanisms=mechanisms) == {
        ("2024Q3", "town", "north", "wrong_operating_unit", 1),
        ("2024Q3", "area", "ended", "wrong_level", 2),
        ("2024Q3", "area", "ended", "after_end", 2),
    }


def test_overlap_counts_positive_values_and_breaks_ties_by_lowest_mechanism_uid(result):
    values = {"south": "5", "north": "5", "quiet": "2", "ended": "0"}
    rows = [
        make_submitted_row(1, 1, value, attributeoptioncombo=uid)
        for uid, value in values.items()
    ]
    actual = result(quality.cross_mechanism_overlap, flat_rows=rows)
    assert actual == {(*CELL[:4], 3, 12, 5, "north", -7)}


def test_site_reporting_gaps_start_after_first_report(result):
    periods = ["2023Q1", "2023Q2", "2023Q3", "2023Q4", "2024Q1", "2024Q2"]
    rows = make_time_series(
        dict.fromkeys(periods, "1"), orgunit="ward"
    ) + make_time_series({"2023Q2": "", "2024Q1": ""})
    assert result(quality.site_reporting_gaps, flat_rows=rows) == {
        ("clinic", "north", "2023Q3", "2023Q4", 2, True),
        ("clinic", "north", "2024Q2", "2024Q2", 1, False),
    }


def test_outliers_exceed_ten_deviations_from_median(result):
    baseline = dict.fromkeys(["2023Q1", "2023Q2", "2023Q3", "2023Q4"], "10")
    rows = [
        *make_time_series(baseline | {"2024Q2": "20", "2024Q3": "20.5"}),
        *make_time_series(
            {"2023Q1": "1", "2023Q2": "1", "2023Q3": "1", "2024Q3": "900"},
            orgunit="ward",
        ),
    ]
    assert result(quality.value_outliers, flat_rows=rows) == {
        (*CELL, Decimal("20.5"), 6, 10, 0)
    }


def test_resubmission_is_compared_with_previous_submission(result):
    submissions = {
        1: {"a": "0"},
        2: {"a": "7", "b": "1", "c": None},
        3: {"a": "7.0", "c": None, "d": "2"},
    }
    rows = [
        make_submitted_row(file_id, line_no, value, day=file_id, dataelement=name)
        for file_id, values in submissions.items()
        for line_no, (name, value) in enumerate(values.items())
    ]
    assert result(revisions.resubmission_changes, flat_rows=rows) == {
        ("a", *CELL[1:], "changed", "7", "7.0", 2, 3),
        ("b", *CELL[1:], "removed", "1", None, 2, 3),
        ("d", *CELL[1:], "added", None, "2", 2, 3),
    }


def test_cell_history_adds_version_only_when_numeric_value_changes(result):
    rows = [
        make_submitted_row(day, 1, value, day)
        for day, value in enumerate(["7", "7.0", "x", "8"], 1)
    ]
    first_received_at = rows[0]["received_at"]
    changed_at = rows[3]["received_at"]
    assert result(revisions.cell_history, flat_rows=rows) == {
        (*CELL, 1, 7, 1, first_received_at, changed_at),
        (*CELL, 2, 8, 4, changed_at, None),
    }


def test_monthly_changes_sum_to_latest_total(result):
    correction = make_submitted_row(
        2, 1, "3", received_at=datetime(2024, 12, 1, tzinfo=UTC)
    )
    rows = [
        make_submitted_row(1, 1, "5", 31),
        make_submitted_row(1, 2, "1", 31, orgunit="ward"),
        correction,
    ]
    assert result(revisions.totals_as_received, flat_rows=rows * 2) == {
        ("2024Q3", "north", "tested", "2024-10", 2, 6, 6),
        ("2024Q3", "north", "tested", "2024-12", 2, 4, -2),
    }


def test_rollup_totals_are_consistent_across_levels_and_exclude_superseded_rows(result):
    rows = [
        make_submitted_row(1, 1, "9"),
        make_submitted_row(2, 1, "5"),
        make_submitted_row(2, 2, "-1", **SOUTH),
    ]
    assert result(reports.report_totals, flat_rows=rows) == {
        (3, "2024Q3", "north", "tested", 1, 1, 5),
        (3, "2024Q3", "south", "tested", 1, 1, -1),
        (2, "2024Q3", "north", None, 1, 1, 5),
        (2, "2024Q3", "south", None, 1, 1, -1),
        (1, "2024Q3", None, None, 2, 1, 4),
        (0, None, None, None, 2, 1, 4),
    }


def test_all_geographic_levels_sum_to_same_total(result):
    values = {"clinic": "1", "ward": "2", "area": "4", "land": "8"}
    rows = [
        make_submitted_row(1, 1, value, orgunit=unit) for unit, value in values.items()
    ]
    assert result(reports.report_by_geography, flat_rows=rows) == {
        ("2024Q3", "TESTED", "country", "Land", None, None, 3, 7),
        ("2024Q3", "TESTED", "psnu", "Land", "area", None, 3, 7),
        ("2024Q3", "TESTED", "community", "Land", "area", "town", 2, 3),
        ("2024Q3", "TESTED", "community", "Land", "area", "~", 1, 4),
    }


def test_fiscal_year_starts_in_calendar_q4(result):
    rows = make_time_series({"2023Q3": "1", "2023Q4": "2", "2024Q3": "4", "soon": "8"})
    combos = [element("tested") | {"categoryoptioncombo": "15-19, Female"}]
    dimensions = ("clinic", "north", "tested", "all", "TESTED", "15-19", "Female")
    assert result(
        reports.structured_quarterly, flat_rows=rows, element_combos=combos
    ) == {
        (2023, *dimensions, None, None, None, 1, 1),
        (2024, *dimensions, 2, None, None, 4, 6),
    }


def test_indicator_trends_lag_by_exactly_one_and_four_quarters(result):
    rows = make_time_series({"2023Q3": "4", "2023Q4": "6", "2024Q3": "1"})
    assert result(reports.indicator_trends, flat_rows=rows) == {
        ("north", "TESTED", "2023Q3", 4, None, None, None, 4),
        ("north", "TESTED", "2023Q4", 6, 4, None, 0.5, 6),
        ("north", "TESTED", "2024Q3", 1, None, 4, None, 7),
    }


def test_cascade_ratios_require_numerator_and_positive_denominator(result):
    values = dict(
        zip(["screen_all", "screen_pos", "care_new", "care_now", "lab_done"], "82305")
    )
    rows = [
        make_submitted_row(1, 1, value, dataelement=name)
        for name, value in values.items()
    ]
    actual = result(
        reports.cascade_ratios, flat_rows=rows, element_combos=[*map(element, values)]
    )
    assert actual == {
        ("2024Q3", "north", "all", 8, 2, 3, 0, 5, None, 0.25, 1.5, None, None)
    }


def test_top_sites_breaks_ties_by_id_and_computes_share_over_all_sites(result):
    values = {"ward": "2", "town": "4", "clinic": "1"}
    rows = [
        make_submitted_row(1, 1, value, orgunit=unit) for unit, value in values.items()
    ]
    assert result(
        reports.top_sites, 2, flat_rows=[*rows, make_submitted_row(1, 2, "1", **SOUTH)]
    ) == {
        ("land", "2024Q3", "TESTED", 1, "town", "Town", 4, 0.5),
        ("land", "2024Q3", "TESTED", 2, "clinic", "Clinic", 2, 0.25),
    }
