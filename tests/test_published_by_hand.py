"""Tests for published dataset queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from datetime import UTC, datetime

from tallyhouse.queries import published
from tests.plain_tables import make_submitted_row

OLD = datetime(2024, 8, 1, tzinfo=UTC)
NEW = datetime(2024, 11, 1, tzinfo=UTC)


def make_published_row(dataset: str, **overrides: object) -> dict:
    dimensions = {
        "fiscal_year": 2024,
        "country": "Land",
        "psnuuid": "area",
        "mech_code": "1",
    }
    return (
        {"dataset": dataset, "released_at": NEW, "indicator": "TESTED"}
        | dimensions
        | overrides
    )


def test_release_changes_lists_added_withdrawn_and_restated_values(result):
    old_row = make_published_row("PSNU_IM", released_at=OLD, targets=9, qtr1=1, qtr2=2)
    rows = [
        old_row,
        old_row,
        make_published_row("PSNU_IM", targets=9, qtr2=3, qtr3=4),
        make_published_row("Site_IM", qtr1=1),
    ]
    columns = "measure old_value new_value change"
    assert result(
        published.structured_release_changes, columns=columns, structured_rows=rows
    ) == {
        ("qtr1", 1, None, "withdrawn"),
        ("qtr2", 2, 3, "restated"),
        ("qtr3", None, 4, "added"),
    }


def test_reconcile_submitted_with_published_returns_only_mismatches(result):
    published_rows = [
        make_published_row("Site_IM", orgunituid="clinic", qtr1=7, qtr2=1, qtr4=4)
    ] * 2
    submitted_rows = [
        make_submitted_row(1, 1, "5"),
        make_submitted_row(1, 2, "7", period="2023Q4"),
    ]
    assert result(
        published.submitted_vs_published,
        structured_rows=published_rows,
        flat_rows=submitted_rows,
    ) == {
        (2024, 4, "clinic", "1", "TESTED", 5, 4, 1),
        (2024, 2, "clinic", "1", "TESTED", None, 1, -1),
    }


def test_site_vs_psnu_totals_returns_only_mismatches(result):
    rows = [
        make_published_row("Site_IM", orgunituid="clinic", qtr1=1, qtr2=2),
        make_published_row("Site_IM", orgunituid="ward", qtr1=4),
        make_published_row("PSNU_IM", qtr4=10),
        *[
            make_published_row(dataset, psnuuid="even", qtr1=3)
            for dataset in ("Site_IM", "PSNU_IM")
        ],
    ]
    actual = result(published.site_vs_psnu_totals, structured_rows=rows)
    assert actual == {(2024, "area", "1", "TESTED", 2, 7, 10, -3)}


def test_target_achievement_counts_psnus_with_targets_set_and_met(result):
    rows = [
        make_published_row("PSNU_IM", targets=4, qtr1=1, qtr2=3),
        make_published_row("PSNU_IM", psnuuid=None, targets=12, qtr1=2),
        make_published_row("PSNU_IM", psnuuid="untargeted", targets=0, qtr4=2),
        make_published_row("PSNU_IM", released_at=OLD, targets=99),
    ]
    actual = result(published.target_achievement, structured_rows=rows)
    assert actual == {(2024, "Land", "1", "TESTED", 16, 8, 0.5, 2, 1)}


def test_unmet_need_is_clamped_at_zero_and_null_without_results(result):
    need_rows = [
        make_published_row("NAT_SUBNAT", psnuuid=psnu, indicator="NEED_EST", targets=8)
        for psnu in "abc"
    ]
    in_care_rows = [
        make_published_row(
            "PSNU_IM", psnuuid=psnu, indicator="CARE_NOW", qtr1=99, qtr4=count
        )
        for psnu, count in (("a", 2), ("b", 10))
    ]
    assert result(
        published.need_coverage, structured_rows=need_rows + in_care_rows
    ) == {
        (2024, "a", 8, 2, 0.25, 6),
        (2024, "b", 8, 10, 1.25, 0),
        (2024, "c", 8, None, None, None),
    }
