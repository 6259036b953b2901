"""Synthetic reference tables, small enough to compute expected results by hand."""

from __future__ import annotations

from datetime import UTC, datetime

HEADER = "dataelement,period,orgunit,categoryoptioncombo,attributeoptioncombo,value"


def make_org_unit(
    uid: str, level: int | None, parent: str | None, **overrides: object
) -> dict:
    return {
        "orgunit_internal_id": uid,
        "orgunit_name": uid.title(),
        "orgunit_level": level,
        "orgunit_parent_internal_id": parent,
        "orgunit_parent": parent and parent.title(),
        "countryuid": "land",
        "regionorcountry_name": "Land",
        "orgunit_code": uid.upper(),
    } | overrides


def make_mechanism(
    uid: str, code: str | None, title: str | None, **overrides: object
) -> dict:
    defaults = {"partner": "Partner", "ou": "Land", "enddate": "2030-09-30"}
    return {"uid": uid, "code": code, "mechanism": title} | defaults | overrides


def element(uid: str, form: str = "current") -> dict:
    return {
        "datasetuid": form,
        "dataelementuid": uid,
        "code": uid.upper(),
        "dataelement": f"People {uid}",
        "shortname": f"{uid.upper()} (N)",
        "categoryoptioncombouid": "all",
        "categoryoptioncombocode": "ALL",
        "categoryoptioncombo": "default",
    }


def make_submitted_row(
    file_id: int, line_no: int, value: str | None, day: int = 1, **overrides: object
) -> dict:
    """Build a submitted row from valid defaults and the given overrides."""
    return {
        "file_id": file_id,
        "line_no": line_no,
        "file_name": f"{file_id}.csv",
        "received_at": datetime(2024, 10, day, 23, 30, tzinfo=UTC),
        "expected_period": "2024Q3",
        "dataelement": "tested",
        "period": "2024Q3",
        "orgunit": "clinic",
        "categoryoptioncombo": "all",
        "attributeoptioncombo": "north",
        "value": value,
    } | overrides


def make_export_lines(path: str, *lines: str, day: int = 1) -> list[dict]:
    """Build the export lines table rows for one file."""
    metadata = {"file_path": path, "modified_at": datetime(2024, 10, day, tzinfo=UTC)}
    return [
        metadata | {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]


_RULE_OPERANDS = {"left_elements": ["positive"], "right_elements": ["tested"]}

BASE_REFERENCES = {
    "org_units": [
        make_org_unit("land", 3, None),
        make_org_unit("area", 4, "land"),
        make_org_unit("town", 5, "area"),
        make_org_unit("clinic", 6, "town"),
        make_org_unit("ward", 6, "town"),
    ],
    "org_levels": [
        {
            "countryuid": "land",
            "name3": "Land",
            "country": 3,
            "prioritization": 4,
            "community": 5,
            "facility": 6,
        }
    ],
    "mechanisms": [
        make_mechanism("north", "1", "1 - AW1 - Northern Care Project"),
        make_mechanism("south", "2", "2 - AW2 - Southern Care Project (S&C: 2)"),
        make_mechanism("quiet", "3", "3 - AW3 - Quiet Care Project"),
        make_mechanism(
            "ended", "4", "4 - AW4 - Former Care Project", enddate="2020-09-30"
        ),
    ],
    "partner_roster": [
        {"mech_code": "1", "short_name": "NORTH", "expected": True},
        {"mech_code": "3", "short_name": "QUIET", "expected": True},
    ],
    "data_sets": [
        {"uid": "current", "name": "MER Results: Clinic"},
        {"uid": "past", "name": "MER Results: Clinic FY2020"},
        {"uid": "hollow", "name": "MER Results: No Elements"},
    ],
    "element_combos": [
        element("tested"),
        element("positive"),
        element("retired", "past"),
    ],
    "validation_rules": [
        {"rule_id": 1, "operator": "<="} | _RULE_OPERANDS,
        {"rule_id": 2, "operator": "~"} | _RULE_OPERANDS,
    ],
}
