"""Tests for mechanism short names, output routing and name cleaning."""

from __future__ import annotations

from datetime import date

from tallyhouse.operators import mechanisms
from tests.plain_tables import make_mechanism
from tests.support import collect_multiset, make_df

TODAY = date(2025, 1, 1)


def get_active_mechanisms(spark, references, *rows: dict, run_date: date = TODAY):
    register_df = make_df(spark, "mechanisms", list(rows))
    return mechanisms.active_mechanisms(
        register_df, references.tables["partner_roster"], run_date
    )


def test_short_names_use_first_matching_rule(spark, references):
    cases = {
        ("1", "On the roster (ignored)"): "NORTH",
        ("7", None): "7",
        ("7", "A (b (c) d) e"): "b (c) d",
        ("7", "Open (only\n) then () here"): "",
        ("7", "just three words"): "just three words",
        ("7", "now there are four"): "7 - now there...",
        ("7", "two  spaces come first"): "7 - two ...",
        (None, "now there are four"): None,
    }
    active_df = get_active_mechanisms(
        spark,
        references,
        *[make_mechanism("uid", *code_and_name) for code_and_name in cases],
    )
    assert {
        (r.mech_code, r.mech_name): r.mech_shortname for r in active_df.collect()
    } == cases


def test_short_names_are_null_when_code_column_is_missing(references):
    tables = references.tables
    register_df = tables["mechanisms"].drop("code")
    active_df = mechanisms.active_mechanisms(
        register_df, tables["partner_roster"], TODAY
    )
    assert collect_multiset(active_df, "mech_shortname") == {(None,): 3}


def test_mechanism_end_date_is_exclusive(spark, references):
    row = make_mechanism("uid", "7", "Name", enddate="20250102")
    assert get_active_mechanisms(spark, references, row).count() == 1
    assert (
        get_active_mechanisms(spark, references, row, run_date=date(2025, 1, 2)).count()
        == 0
    )


def test_only_ids_with_one_named_active_row_are_routed(spark, references):
    rows = [
        make_mechanism("once", "7", "(a&b: c&d: e)"),
        make_mechanism("once", "7", "Placeholder", partner="TBD"),
        *[make_mechanism("twice", "8", "Same")] * 2,
        make_mechanism("unnamed", None, None),
    ]
    assert collect_multiset(
        mechanisms.build_output_routes(get_active_mechanisms(spark, references, *rows))
    ) == {("once", "aandb c&d: e"): 1}


def test_clean_register_extracts_award_number_and_name(spark):
    rows = [
        make_mechanism("award", "12", "12 - AW1 - Care 12\nProject"),
        make_mechanism("none", "1.", "12 1. - Two words"),
        make_mechanism(
            "undecided", "12", "12 - TBDaward7 - x - Later", partner="TBD (new)"
        ),
        make_mechanism("no code", None, "Title"),
    ]
    cleaned_df = mechanisms.clean_register(make_df(spark, "mechanisms", rows))
    assert set(collect_multiset(cleaned_df, "uid", "award_number", "mech_name")) == {
        ("award", "AW1", "Care 12Project"),
        ("none", "", "12  - Two words"),
        ("undecided", None, "Later"),
        ("no code", None, None),
    }
