"""Tests for row checks, rules, feedback, enrichment and ID schemes against hand-computed results."""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.layout import FLAT_COLUMNS
from tallyhouse.operators import id_schemes, import_checks, rules, validation
from tallyhouse.operators.enrichment import to_structured
from tallyhouse.operators.id_schemes import IdSchemes
from tallyhouse.queries.validation import (
    FILE_VERDICTS_SQL,
    file_findings,
    import_rows_with_errors,
)
from tests.plain_tables import make_submitted_row
from tests.support import collect_multiset, make_df

CODED_IDENTIFIERS = {
    "dataelement": "TESTED",
    "orgunit": "CLINIC",
    "categoryoptioncombo": "ALL",
    "attributeoptioncombo": "1",
}


def test_row_checks_are_evaluated_independently(spark, references):
    rows = [
        make_submitted_row(1, 1, "5"),
        make_submitted_row(2, 1, "-0"),
        make_submitted_row(3, 1, "-1", period="2024Q2"),
        make_submitted_row(
            4, 1, "5", dataelement="retired", attributeoptioncombo="ended"
        ),
        make_submitted_row(5, 1, "5 ", orgunit=None),
        make_submitted_row(5, 2, "5", orgunit=None),
    ]
    validated_df = validation.validate_rows(
        make_df(spark, "flat_rows", rows), references
    )
    valid_df = validation.get_valid_rows(validated_df)
    assert collect_multiset(valid_df, "file_id", "im") == {
        (1, "NORTH"): 1,
        (2, "NORTH"): 1,
    }
    assert collect_multiset(
        validation.explode_findings(validated_df), "file_id", "test"
    ) == {
        (3, "bad_period"): 1,
        (3, "negative_value"): 1,
        (4, "unknown_element_combo"): 1,
        (4, "unknown_mechanism"): 1,
        (5, "bad_value"): 1,
        (5, "missing_key"): 2,
        (5, "unknown_orgunit"): 2,
        (5, "duplicate_row"): 2,
    }
    assert (
        4,
        "unrouted",
        "unknown_mechanism, unknown_element_combo",
    ) in collect_multiset(
        validation.get_rejected_rows(validated_df), "file_id", "im", "errors"
    )


def test_feedback_includes_file_name_and_findings(spark, references):
    rows = [
        make_submitted_row(1, 1, "5"),
        make_submitted_row(2, 1, "3", dataelement="positive"),
        make_submitted_row(3, 1, "many"),
    ]
    validated_df = validation.validate_rows(
        make_df(spark, "flat_rows", rows), references
    )
    valid_df = validation.get_valid_rows(validated_df)
    violations_df = rules.find_violations(
        valid_df, references.tables["validation_rules"]
    )
    assert collect_multiset(
        violations_df, "file_id", "rule_id", "left_total", "right_total"
    ) == {(2, 1, 3, 0): 1}

    notices = dict(
        collect_multiset(
            validation.build_file_feedback(validated_df, violations_df),
            "verdict",
            "notice",
        ).elements()
    )
    assert notices == {
        "confirmed": "We received 1.csv with 1 row(s). All rows were accepted.",
        "review": "We received 2.csv with 1 row(s). "
        "Site reports break a validation rule 1 time(s).",
        "errors": "We received 3.csv with 1 row(s). "
        "Please correct 1 rejected row(s), mostly bad_value.",
    }


def test_enrichment_keeps_rows_with_unknown_ids_and_ignores_header_case(
    spark, references
):
    submitted_df = make_df(
        spark,
        "flat_rows",
        [make_submitted_row(1, 1, "5"), make_submitted_row(1, 2, "6", orgunit="?")],
    )
    uppercase_df = submitted_df.select(*FLAT_COLUMNS).toDF(
        *[name.upper() for name in FLAT_COLUMNS]
    )
    structured_df = to_structured(uppercase_df, references)
    assert structured_df.columns[:3] == ["period", "orgunituid", "operatingunit"]
    assert structured_df.columns[-3:] == ["dataelement", "categoryoptioncombo", "value"]
    assert set(
        collect_multiset(structured_df, "psnu", "mech_code", "dataelement", "value")
    ) == {
        ("Area", "1", "TESTED (N)", "5"),
        (None, "1", "TESTED (N)", "6"),
    }


def test_keep_errors_controls_whether_rejected_rows_are_included(result):
    rows = [
        make_submitted_row(1, 1, "-5"),
        make_submitted_row(2, 1, " NA", period=""),
        make_submitted_row(3, 1, "5", attributeoptioncombo="ended"),
    ]
    columns = "im period value errors negative_value"
    accepted_row = ("NORTH", "2024Q3", "-5", None, True)
    assert result(import_rows_with_errors, columns=columns, flat_rows=rows) == {
        accepted_row,
        ("NORTH", None, " NA", "bad_period, bad_value, missing_key", False),
        ("unrouted", "2024Q3", "5", "unknown_mechanism", False),
    }
    import_without_errors = partial(import_rows_with_errors, keep_errors=False)
    assert result(import_without_errors, columns=columns, flat_rows=rows) == {
        accepted_row
    }


def test_file_is_clean_only_when_it_has_no_findings(spark, references):
    submitted_df = make_df(
        spark,
        "flat_rows",
        [make_submitted_row(1, 1, "5"), make_submitted_row(2, 1, "-5", orgunit="area")],
    )
    assert collect_multiset(
        import_checks.summarise_file_findings(submitted_df, references),
        "failed_checks",
        "clean",
    ) == {
        (None, True): 1,
        ("negative_value, wrong_level, rule_violation", False): 1,
    }


def test_id_schemes_apply_per_file_and_column(spark, references):
    org_units_df = references.tables["org_units"].replace("WARD", "CLINIC")
    tables = {**references.tables, "org_units": org_units_df}
    rows = [
        make_submitted_row(1, 1, "5", **CODED_IDENTIFIERS),
        make_submitted_row(2, 1, "5", dataelement="RETIRED", orgunit="Ward"),
        make_submitted_row(2, 2, "5", dataelement=None, orgunit="ward"),
        make_submitted_row(3, 1, "5"),
    ]
    file_schemes = [("2.csv", None, "name", "id"), ("3.csv", "id", "local", "id")]
    translation_args = (
        make_df(spark, "flat_rows", rows),
        tables,
        IdSchemes("code", "code", "code"),
        make_df(spark, "coded_inbox_schemes", file_schemes),
    )
    translated_df = id_schemes.translate(*translation_args)
    assert collect_multiset(
        translated_df, "dataelement", "orgunit", "attributeoptioncombo"
    ) == {
        ("tested", "code:CLINIC", "north"): 1,
        ("retired", "ward", "north"): 1,
        (None, "name:ward", "north"): 1,
        ("tested", "local:clinic", "north"): 1,
    }
    assert set(
        collect_multiset(id_schemes.find_unresolved_identifiers(*translation_args))
    ) == {
        ("1.csv", "orgunit", "CLINIC", "code", "ambiguous", 2, 1),
        ("2.csv", "dataelement", None, "code", "unknown", 0, 1),
        ("2.csv", "orgunit", "ward", "name", "unknown", 0, 1),
        ("3.csv", "orgunit", "clinic", "local", "unknown", 0, 1),
    }
    with pytest.raises(ValueError, match="id scheme"):
        IdSchemes("nickname")
