"""Generators for a small edge-case dataset covering all input tables.

All data is synthetic, including the patient records. Values are sampled from short lists of edge
cases, so nulls, duplicates, ties and conflicts occur in many combinations.
"""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import cycle, product
from random import Random

from tallyhouse.layout import FLAT_COLUMNS

PERIODS = ["2023Q1", "2023Q2", "2023Q4", "2024Q1", "2024Q2", "2024Q3"]
INDICATORS = ["SCREEN_ALL", "SCREEN_POS", "CARE_NEW", "CARE_NOW", "LAB_DONE", "LAB_LOW"]
UNITS = [f"u{number}" for number in range(30)]
MECHANISMS = [f"m{number}" for number in range(16)]
ELEMENTS = [f"e{number}" for number in range(7)]
COMBOS = {"c0": "15-19, Female", "c1": "default", "c2": "50+, Male, Other", "c3": None}
# Timestamps at and around midnight on month boundaries, to expose time zone bugs.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999_000, UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC),
    datetime(2024, 4, 30, 23, 30, tzinfo=UTC),
    datetime(2024, 10, 9, 2, 0, tzinfo=UTC),
]
NUMBERS = [
    "0",
    "-0",
    "1",
    "7",
    "7.0",
    "007",
    "12.3456",
    "-3",
    "900",
    "999999999999.9999",
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "NA",
    " 7",
    "7\n",
    "1e3",
    "1,200",
    'a "b"',
    "٣",
    "x\r\ny",
    "\\",
    "#",
    "😀",
]
DATE_STRINGS = [
    "2024-01-15",
    "2023-06-30",
    "2020-02-29",
    "2023-02-29",
    "20240115",
    "15/01/2024",
    None,
]


def _sample_with_edge_cases(
    rng: Random, values: list, edge_cases: list = MALFORMED_VALUES, share: float = 0.06
) -> object:
    return rng.choice(edge_cases if rng.random() < share else values)


def _sample_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_data_value(rng: Random, period: str) -> dict:
    use_hot_keys = rng.random() < 0.6
    return {
        "dataelement": _sample_with_edge_cases(
            rng, ELEMENTS[2:4] if use_hot_keys else [*ELEMENTS, "E1", " e1 "]
        ),
        "period": _sample_with_edge_cases(
            rng, [period], [*PERIODS, None, "", "2024q3", "2024Q5"]
        ),
        "orgunit": _sample_with_edge_cases(
            rng, UNITS[3:5] if use_hot_keys else [*UNITS, "U3"]
        ),
        "categoryoptioncombo": _sample_with_edge_cases(
            rng, ["c0"] if use_hot_keys else list(COMBOS)
        ),
        "attributeoptioncombo": _sample_with_edge_cases(
            rng, MECHANISMS[:2] if use_hot_keys else MECHANISMS
        ),
        "value": _sample_with_edge_cases(rng, NUMBERS, share=0.15),
    }


def _generate_flat_rows(rng: Random) -> list[dict]:
    rows = []
    for file_id in [-(2**62), *range(24), 2**62]:
        period = _sample_with_edge_cases(rng, PERIODS, ["later"])
        received_at = rng.choice(TIMESTAMPS)
        for line_no in range(rng.choice([1, 20, 70])):
            metadata = {
                "file_id": file_id,
                "line_no": line_no,
                "file_name": _sample_with_edge_cases(
                    rng, [f"{file_id}.csv"], ["another name.csv"]
                ),
                "received_at": _sample_with_edge_cases(rng, [received_at], TIMESTAMPS),
                "expected_period": _sample_with_edge_cases(rng, [period], PERIODS),
            }
            rows.append(metadata | _generate_data_value(rng, period))
    return rows + rng.sample(rows, 40) + [rows[-1]] * 100


def _format_csv_line(rng: Random, fields: list) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_file_lines(
    rng: Random, metadata: dict, header: list[str], records: list[list]
) -> list[dict]:
    lines = [
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + _format_csv_line(rng, header)
    ]
    for fields in records:
        lines.append(
            _format_csv_line(
                rng,
                _sample_with_edge_cases(rng, [fields], [[], fields[1:], [*fields, ""]]),
            )
        )
    modified_at = rng.choice(TIMESTAMPS)
    return [
        metadata | {"line_no": 5 + 2 * i, "modified_at": modified_at, "line": line}
        for i, line in enumerate(lines)
    ]


def _generate_inbox_lines(rng: Random) -> list[dict]:
    header_aliases = {
        "orgunit": "Org Unit",
        "dataelement": "\tDataElementID ",
        "value": "VALUE",
    }
    file_names = [
        *(
            f"FY24Q4 {label}.csv"
            for label in ("a", "b+c", "100%20", "é", "[x]*{y}", "k=v", "d'e")
        ),
        "old/FY24Q4 moved.csv",
        "._FY24Q4 a.csv",
        "FY24Q3 late.csv",
        "FY24Q4 shouted.CSV",
    ]
    rows = []
    for name in file_names:
        columns = rng.sample(FLAT_COLUMNS, _sample_with_edge_cases(rng, [6], [5], 0.15))
        columns += rng.sample(["", "comment", "value"], rng.randrange(3))
        header = [
            rng.choice([column, header_aliases.get(column, column)])
            for column in columns
        ]
        records = [
            [
                _generate_data_value(rng, "2024Q3").get(column, '\n"two"\n\nlines\n')
                for column in columns
            ]
            for _ in range(40)
        ]
        rows += _generate_file_lines(rng, {"file_name": name}, header, records)
    for name, header, records in [
        ("FY24Q4 empty.csv", [], []),
        ("FY24Q4 no header.csv", [], [["a"], ["b", "c"]]),
        ("FY24Q4 only header.csv", list(FLAT_COLUMNS), []),
        ("FY24Q4 semicolons.csv", [";".join(FLAT_COLUMNS)], [["a;b;c;d;e;1"]]),
    ]:
        rows += _generate_file_lines(rng, {"file_name": name}, header, records)
    return rows


def _generate_coded_inbox(rng: Random) -> dict[str, list[dict]]:
    """Generate files that mostly follow their declared ID schemes, and some with none declared."""
    orgunits = {
        "id": UNITS,
        "code": ["code-1", "code-14"],
        "name": ["Place u3", "Place u4", "u5"],
    }
    mechanisms = {
        "id": MECHANISMS[:3],
        "code": ["100", "102"],
        "name": ["three short words"],
    }
    combos = {"id": ["c0"], "code": ["C0"], "name": [COMBOS["c0"]]}
    lines = []
    declared_schemes = [{"file_name": "never sent.csv", "id_scheme": "code"}]
    choices = product([None, "code", "name", "local"], [None, "id", "code", "name"])
    for number, (orgunit_scheme, id_scheme) in enumerate(choices):
        metadata = {"file_name": f"FY24Q4 é{number}.csv"}
        identifiers = {
            "orgunit": orgunits.get(orgunit_scheme, UNITS),
            "attributeoptioncombo": mechanisms[id_scheme or "id"],
            "categoryoptioncombo": combos[id_scheme or "id"],
        }
        rows = [
            _generate_data_value(rng, "2024Q3") | _sample_fields(rng, **identifiers)
            for _ in range(12)
        ]
        lines += _generate_file_lines(
            rng, metadata, list(FLAT_COLUMNS), [[*row.values()] for row in rows]
        )
        if number:
            declared_schemes.append(
                metadata | {"orgunit_scheme": orgunit_scheme, "id_scheme": id_scheme}
            )
    return {"coded_inbox_lines": lines, "coded_inbox_schemes": declared_schemes}


def _generate_export_lines(rng: Random) -> list[dict]:
    level_values = ["3", "10", "007", "1234567890", "x"]
    level_columns = {
        "name3": ["Velmora", "Region"],
        "Name4": [None, "NA", "Velmora"],
        "iso3": ["XVM"],
        "country": level_values,
        "facility": level_values,
    }
    org_unit_columns = {
        "orgunit_internal_id": UNITS[:12],
        "orgunit_name": ["North", "South"],
        " ORGUNIT_PARENT_INTERNAL_ID ": UNITS[:2],
    }
    element_columns = {
        "dataelementuid": ELEMENTS,
        "dataset": ["own"],
        "fiscal_year": ["FY01"],
    }
    mechanism_columns = {
        "uid": MECHANISMS,
        "Code": ["100", "007"],
        "mechanism": ["A long title (ALT)", "Short"],
        "partner": ["Partner", "TBD"],
        "enddate": ["2030-09-30", "20200930"],
    }
    type_inference_columns = {
        "flag": ["TRUE", "false"],
        "count": ["1", "-20"],
        "share": ["1", "0.5"],
        "precise": ["0.12345678901234567890"],
        "opened": ["2024-02-29"],
        "code": ["1", "01"],
        "unused": [None],
        "": ["x"],
        "a.b `c`": ["1"],
        "file": ["f"],
        "ragged": ["true"],
        "dataset": ["kept"],
    }
    patient_columns = {
        "": ["1"],
        "...2": ["2"],
        "PatientID": ["p1", "p2"],
        "Date of Birth\n(yyyy-mm-dd)": DATE_STRINGS,
        " AGE ": ["30", "NA"],
        "Age": ["see left"],
        "Current  Status?": ["Active", " Died ", "2024", "Active ٣", None],
        "Größe": ["1"],
        "???": ["1"],
    }
    files = {
        "references/FY24 - Levels.csv": level_columns,
        "references/older/FY23 - organisation units LEVELS.csv": level_columns,
        "references/FY24 - Levels.txt": level_columns,
        "references/FY23 - A - B - Data Exchange Organisation Units.csv": org_unit_columns,
        "references/FY24 - Data Exchange Organisation Units.csv": org_unit_columns,
        "references/FY24 - OU Countries.csv": {
            "orgunit_uid": UNITS,
            "orgunit_name": ["Île"],
        },
        "references/FY23 - Results - Clinic - Annex - 2023.csv": element_columns,
        "references/FY24 - Results -  - 2024.csv": element_columns
        | {"code": ["01", "x"]},
        "references/FY24 results.csv": element_columns,
        "references/FY24 - X - Data Exchange Organisation Unit Attributes.csv": type_inference_columns,
        "references/FY23 - Mechanisms Partners Agencies.csv": mechanism_columns,
        "references/FY24 - Mechanisms partners agencies.csv": mechanism_columns,
        "references/x.csv": {"": ["1"]},
        "linelists/A_FY24Q3 Patient List.csv": patient_columns,
        "linelists/A_FY24Q3 v2 Patient List.csv": patient_columns,
        "linelists/B_x_FY24Q3 Patient List.csv": patient_columns,
        "linelists/C_FY24Q2 Patient List.csv": patient_columns,
    }
    rows = []
    for path, columns in files.items():
        share = 0 if columns is type_inference_columns else 0.1
        records = [
            [_sample_with_edge_cases(rng, v, share=share) for v in columns.values()]
            for _ in range(15)
        ]
        rows += _generate_file_lines(rng, {"file_path": path}, list(columns), records)
    return rows + _generate_file_lines(
        rng, {"file_path": "linelists/D_FY24Q3 Patient List.csv"}, [], []
    )


def _generate_org_units(rng: Random) -> list[dict]:
    """Generate a 14-level hierarchy, a cycle, a self-referencing unit and random other units."""
    parents = {f"u{n}": f"u{n - 1}" for n in range(14)} | {
        "u14": "u15",
        "u15": "u14",
        "u16": "u16",
    }
    rows = []
    for number, uid in enumerate(UNITS):
        parent = parents.get(uid) or _sample_with_edge_cases(
            rng, UNITS, [None, "gone"], 0.2
        )
        level = 3 + number if number < 14 else rng.choice([None, 3, 4, 5, 6, 9, 10])
        country = (
            "u0" if number < 14 else rng.choice(["u0", "u14", "u14", "u20", "x", None])
        )
        rows.append(
            {
                "orgunit_internal_id": uid,
                "orgunit_name": _sample_with_edge_cases(rng, [f"Place {uid}"], [""]),
                "orgunit_level": level,
                "orgunit_parent_internal_id": parent,
                "orgunit_parent": _sample_with_edge_cases(
                    rng, [f"Place {parent}"], [None, "Old name"], 0.2
                ),
                "countryuid": country,
                "regionorcountry_name": _sample_with_edge_cases(
                    rng, [f"Land {country}"], [None], 0.2
                ),
                "orgunit_code": f"code-{number // 2}",
            }
        )
    return rows


def _generate_org_levels() -> list[dict]:
    columns = (
        "countryuid",
        "name3",
        "name4",
        "country",
        "prioritization",
        "community",
        "facility",
    )
    rows = [
        ("u0", "Velmora", None, 3, 4, 6, 7),
        ("u14", "Region", "", 4, 5, 5, 5),
        ("u20", "Region", "Kelduna", None, 9, None, 10),
        ("nowhere", "Empty", None, None, None, None, None),
    ]
    return [
        dict(zip(columns, row), fiscal_year="FY24", geolevel="Global") for row in rows
    ]


def _generate_mechanisms(rng: Random) -> list[dict]:
    titles = [
        "100 - AW1 - Plain long title here",
        "101 - AW2 - Shares a name with the first",
        "102 - TBDaward1 - x - R&D: lab & more: (A&B: c/d: e & f)",
        "103 - Empty () brackets here",
        "104 - AW4 - Open (bracket\nclosed) later (Né+1 100%)",
        f"105 - AW5 - Very long ({'é/' * 150})",
        "106\N{NO-BREAK SPACE}a\tb\nc",
        " 107  doubled spaces in here",
        "three short words",
        None,
        "- - - - - AW9 - 110 and 110 again",
        "Quoted (unrouted)",
        "Dots (..)",
    ]
    rows = []
    for number, uid in enumerate(MECHANISMS + rng.sample(MECHANISMS[9:], 3)):
        always_active = number < 13
        end_dates = ["2025-01-02", "20300930"] + (
            [] if always_active else ["2025-01-01", "2030-02-30", None]
        )
        sampled_fields = _sample_fields(
            rng,
            partner=(
                ["Partner"]
                if always_active
                else ["Partner", "TBD", "x Dedupe", "dedupe", None]
            ),
            code=[str(100 + number)] if always_active else ["1.0", "", None],
            mechanism=[titles[number]] if always_active else titles,
            agency=["Fund", "État", None],
            ou=["Velmora", "Region", None],
            startdate=["2019-10-01", None],
            enddate=end_dates,
        )
        rows.append(
            {"uid": uid, "fiscal_year": "FY24", "geolevel": "Global"} | sampled_fields
        )
    return [*rows, rows[8], rows[2] | {"uid": "undecided", "partner": "TBD later"}]


def _generate_partner_roster() -> list[dict]:
    rows = [
        ("100", "ONE", True),
        ("101", "ONE", False),
        ("108", "NA", True),
        ("999", "109", True),
    ]
    return [dict(zip(("mech_code", "short_name", "expected"), row)) for row in rows]


def _generate_data_sets() -> list[dict]:
    names = [
        "MER Results: A",
        "MER Results",
        "MER Results: A FY22",
        "MER Targets: B: C",
        None,
    ]
    return [{"uid": f"d{number}", "name": name} for number, name in enumerate(names)]


def _generate_element_combos(rng: Random) -> list[dict]:
    rows = []
    for element, indicator in zip(ELEMENTS, [*INDICATORS, None]):
        for combo, combo_name in COMBOS.items():
            data_sets = rng.sample(_generate_data_sets(), 2) + (
                _generate_data_sets()[:1] if combo == "c0" else []
            )
            rows += [
                {
                    "datasetuid": data_set["uid"],
                    "dataset": data_set["name"],
                    "dataelementuid": element,
                    "shortname": indicator
                    and _sample_with_edge_cases(rng, [f"{indicator} (N)"], [None], 0.2),
                    "categoryoptioncombouid": combo,
                    "categoryoptioncombocode": combo.upper(),
                    "categoryoptioncombo": combo_name,
                }
                for data_set in data_sets
            ]
    return rows


def _generate_validation_rules(rng: Random) -> list[dict]:
    operands = [None, [], ["e2"], ["e3"], ["e2", "e2", "e3"], ["e0", None, "e1"]]
    operators = ["<", "<=", ">", ">=", "==", "!=", "=", "pair"] * 2
    return [
        {"rule_id": number, "operator": operator}
        | _sample_fields(rng, left_elements=operands, right_elements=operands)
        for number, operator in enumerate(operators)
    ]


def _generate_structured_rows(rng: Random) -> list[dict]:
    measure_values = [None, None, *map(Decimal, ("0", "1.5", "-2", "40"))]
    rows = [
        _sample_fields(
            rng,
            dataset=["Site_IM", "PSNU_IM", "NAT_SUBNAT", "Other"],
            released_at=TIMESTAMPS[:3],
            fiscal_year=[2023, 2024, 2024, None],
            country=["Velmora", "Velmora", "velmora", None],
            psnuuid=["u1", "u1", None],
            orgunituid=["u3", "u4", None],
            mech_code=["100", "100", None],
            indicator=["CARE_NOW", "NEED_EST", None],
            **dict.fromkeys(
                ("targets", "qtr1", "qtr2", "qtr3", "qtr4"), measure_values
            ),
        )
        for _ in range(400)
    ]
    units = cycle(["Velmora", 'A/B_"é"\t', "", None])
    rows = [
        row | {"operatingunit": unit, "psnu": " NA"} for row, unit in zip(rows, units)
    ]
    return [*rows, *rng.sample(rows, 60), rows[0] | {"dataset": "Released once"}]
