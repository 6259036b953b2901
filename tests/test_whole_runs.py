"""End-to-end tests for the quarterly submission job.

Covers identifier schemes, warehouse reference data, a large org hierarchy and published targets.
All file contents are synthetic.
"""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, sha1

from tallyhouse import cli
from tallyhouse.operators import performance
from tallyhouse.operators.enrichment import to_structured
from tallyhouse.operators.references import References
from tallyhouse.plans.reference_load import load_references
from tallyhouse.plans.submission import SubmissionRun, find_unresolved_in_folder
from tallyhouse.plans.warehouse_run import run_on_warehouse
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.sources.run_folder import fingerprint
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tests.plain_tables import HEADER, make_submitted_row
from tests.support import (
    collect_multiset,
    make_df,
    get_executed_plan,
    settings,
    write_files,
)

RUN_ARGS = ("2024Q3", RUN_DATE, "first")
CODED_INBOX = {
    "FY24Q4 codes.csv": f"{HEADER}\n"
    "TESTED,2024Q3,TOWN,ALL,1,1\n"
    "TESTED,2024Q3,CLINIC,ALL,1,2\n"
    "tested,2024Q3,CLINIC,,1,junk\n"
    "RAGGED,2024Q3\n",
    "FY24Q4 names.csv": f"{HEADER}\n"
    "tested,2024Q3,Ward,all,north,3\n"
    "wrong,2024Q3,ward,all,north,4\n",
    "FY24Q4 ids.csv": f"{HEADER}\ntested,2024Q3,clinic,all,north,5\ntested,2024Q3,x,all,north,6\n",
}
SCHEMES = [
    ("FY24Q4 codes.csv", "code", "code", "code"),
    ("FY24Q4 names.csv", None, "name", "id"),
]


@pytest.fixture
def tables(spark, plain_dir) -> dict:
    """Return the hand-written reference tables, with two facilities sharing the code CLINIC."""
    base_tables = dict(Tables(spark, plain_dir))
    return base_tables | {
        "org_units": base_tables["org_units"].replace("WARD", "CLINIC")
    }


@pytest.fixture
def large_tree(spark, tables):
    """Yield reference tables with 20,000 extra facilities to exceed the broadcast threshold."""
    overrides = {
        "orgunit_internal_id": col("n").cast("string"),
        "orgunit_name": sha1(F.hex("n")),
    }
    ward_df = tables["org_units"].where("orgunit_name = 'Ward'")
    extra_units_df = ward_df.withColumn(
        "n", explode(sequence(lit(1), lit(20_000)))
    ).withColumns(overrides)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        yield tables | {
            "org_units": materialize(
                tables["org_units"].union(extra_units_df.drop("n"))
            )
        }


def test_reports_unknown_and_ambiguous_identifiers_per_file_and_column(
    spark, tables, tmp_path
):
    schemes_df = make_df(spark, "coded_inbox_schemes", SCHEMES)
    inbox_dir = write_files(tmp_path, CODED_INBOX)
    unresolved_df = find_unresolved_in_folder(
        spark, inbox_dir, tables, "2024Q3", file_schemes=schemes_df
    )
    assert set(collect_multiset(unresolved_df)) == {
        ("FY24Q4 codes.csv", "orgunit", "CLINIC", "code", "ambiguous", 2, 2),
        ("FY24Q4 codes.csv", "dataelement", "tested", "code", "unknown", 0, 1),
        ("FY24Q4 codes.csv", "categoryoptioncombo", None, "code", "unknown", 0, 1),
        ("FY24Q4 names.csv", "orgunit", "ward", "name", "unknown", 0, 1),
    }


def test_resumed_run_requires_same_file_schemes(spark, tables, tmp_path):
    def make_job(scheme_rows: list[tuple]) -> SubmissionRun:
        schemes_df = make_df(spark, "coded_inbox_schemes", scheme_rows)
        return SubmissionRun(
            spark, inbox_dir, tmp_path, tables, *RUN_ARGS, file_schemes=schemes_df
        )

    inbox_dir = write_files(tmp_path / "in", CODED_INBOX)
    make_job(SCHEMES).run(until="ingest")
    with pytest.raises(ValueError, match="another file_schemes"):
        make_job([SCHEMES[0], ("FY24Q4 names.csv", "name", None, "id")]).run()
    resumed_job = make_job(SCHEMES[::-1])
    resumed_job.run()
    imported_rows = collect_multiset(
        resumed_job.structured_output(), "orgunituid", "value"
    )
    assert set(imported_rows) == {("town", "1"), ("ward", "3"), ("clinic", "5")}


def test_fingerprint_ignores_order_but_detects_duplicates_and_null_position(spark):
    def make_two_column_df(*rows: tuple):
        return make_df(spark, "a string, b string", list(rows))

    baseline = fingerprint(make_two_column_df(("x", None), ("y", "z")))
    assert (
        fingerprint(
            make_two_column_df(("y", "z"), ("x", None)).repartition(3).select("b", "a")
        )
        == baseline
    )
    variant_dfs = [
        make_two_column_df((None, "x"), ("y", "z")),
        make_two_column_df(*[("x", None)] * 3, ("y", "z")),
        make_two_column_df(),
    ]
    assert len({baseline, *map(fingerprint, variant_dfs)}) == 4


def test_large_org_view_is_filtered_to_batch_units_and_broadcast(spark, large_tree):
    batch_df = make_df(
        spark,
        "flat_rows",
        [make_submitted_row(1, 1, "5"), make_submitted_row(1, 2, "6", orgunit="7")],
    )
    references = References(large_tree, RUN_DATE)
    assert "SortMergeJoin" in get_executed_plan(to_structured(batch_df, references))
    structured_df = to_structured(batch_df, references.for_units_of(batch_df))
    assert "SortMergeJoin" not in get_executed_plan(structured_df)
    assert set(collect_multiset(structured_df, "facilityuid", "psnu")) == {
        ("clinic", "Area"),
        ("7", "Area"),
    }


def test_run_shuffles_rows_by_org_unit_once_above_broadcast_threshold(
    spark, large_tree, tmp_path, plans_run
):
    lines = "".join(f"tested,2024Q3,{unit},all,north,1\n" for unit in range(20_000))
    inbox_dir = write_files(tmp_path / "in", {"FY24Q4.csv": f"{HEADER}\n{lines}"})
    job = SubmissionRun(spark, inbox_dir, tmp_path, large_tree, *RUN_ARGS)
    job.run(until="deliver")
    org_shuffle_plans = [
        plan
        for plan in plans_run
        if re.search(r"hashpartitioning\(orgunit#\d+, \d", plan)
    ]
    (validation_plan,) = [plan for plan in org_shuffle_plans if "value" in plan]
    assert "SortMergeJoin" in validation_plan
    # Expect one shuffle for the submitted rows and one for the org view.
    assert validation_plan.count("Exchange hashpartitioning(orgunit") == 2

    plans_run.clear()
    job.run()
    enrichment_plans = [plan for plan in plans_run if "prime_partner_name" in plan]
    assert len(enrichment_plans) == 2 and not re.search(
        "Exchange hash|SortMergeJoin", "".join(enrichment_plans)
    )
    assert collect_multiset(job.structured_output(), "psnu", "mech_code") == {
        ("Area", "1"): 19_999
    }


def test_warehouse_run_uses_latest_year_per_reference_type(spark, tables, tmp_path):
    org_units_header = (
        "orgunit_internal_id,orgunit_name,orgunit_level,regionorcountry_code"
    )
    mechanisms_header = "uid,code,mechanism,partner,enddate"
    exports = {
        "FY24 - Levels.csv": "name3,name4,iso3,iso4,prioritization,facility\n"
        "West,Land,W,LND,4,+6\n",
        "FY23 - Organisation Units.csv": f"{org_units_header}\nclosed,Closed,4,LND\n",
        "FY24 - Organisation Units.csv": f"{org_units_header}\narea,Area,4,LND\narea,Area,4,LND\n"
        "clinic,Clinic,6,LND\nabroad,Abroad,4,XYZ\n",
        "FY24 - Mechanisms partners agencies.csv": f"{mechanisms_header}\nnorth,1,Old,P,2030-01-01\n",
        "FY25 - Mechanisms partners agencies.csv": f"{mechanisms_header}\nnorth,1,Renewed,P,2030-01-01\n",
        "Past Mechanisms partners agencies.csv": f"{mechanisms_header}\nnorth,1,Undated,P,2030-01-01\n",
        "FY25 - Results - FY Form - x.csv": "dataelementuid,categoryoptioncombouid\ntested,all\n",
    }
    warehouse = Warehouse(spark, tmp_path / "stored")
    load_references(spark, write_files(tmp_path / "exports", exports), warehouse)
    org_unit_ids = ("area", "clinic", "abroad", "closed", "ward")
    lines = [f"tested,2024Q3,{unit},all,north,1" for unit in org_unit_ids]
    inbox_dir = write_files(
        tmp_path / "in", {"FY24Q4.csv": "\n".join([HEADER, *lines])}
    )

    result_df = run_on_warehouse(
        spark, inbox_dir, tmp_path, tables, *RUN_ARGS, warehouse
    )
    assert collect_multiset(
        result_df, "orgunituid", "operatingunit", "country", "psnu", "mech_name"
    ) == {
        ("area", "West", "Land", "Area", "Renewed"): 1,
        ("clinic", "West", "Land", None, "Renewed"): 1,
        ("abroad", None, None, None, "Renewed"): 1,
    }
    years = json.loads((tmp_path / "first/checks/reference_years.json").read_text())
    assert years == {
        "mechanisms": "FY25",
        "levels": "FY24",
        "orgunits": "FY24",
        "datasets": "FY25",
    }
    with pytest.raises(ValueError, match="another reference_source"):
        SubmissionRun(spark, inbox_dir, tmp_path, tables, *RUN_ARGS).run()


def test_performance_report_adds_latest_values_to_published_quarters(
    spark, plain_dir, tmp_path, monkeypatch
):
    inbox_files = {
        "FY24Q4 b early.csv": f"{HEADER}\n"
        "tested,2024Q3,clinic,all,north,900\n"
        "tested,2024Q3,ward,all,north,-2\n"
        "positive,2024Q3,land,all,north,7\n",
        "FY24Q4 a late.csv": f"{HEADER}\n"
        "tested,2024Q3,clinic,all,north,800\n"
        "tested,2024Q3,clinic,all,north,12.5\n"
        "tested,2024Q3,clinic,all,north,junk\n",
    }
    published_lines = [
        "fiscal_year country psnuuid mech_code indicator targets qtr1 qtr2 qtr3 qtr4",
        *["2024 Land area 1 TESTED 50 10  4.5 999"] * 2,
        "2023 Land area 1 TESTED 1 1 1 1 1",
        "2024 Land area 3 TESTED 0    ",
    ]
    os.utime(write_files(tmp_path / "in", inbox_files) / "FY24Q4 b early.csv", (0, 0))
    write_files(
        tmp_path / "releases",
        {"PSNU_IM.txt": "\n".join(published_lines).replace(" ", "\t")},
    )
    folders = {
        "input": "in",
        "output": "out",
        "releases": "releases",
        "warehouse": "stored",
    }
    options = [f"--{option}={tmp_path / name}" for option, name in folders.items()]
    options += [f"--tables={plain_dir}", "--period=2024Q3", "--stamp=20250101"]
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["performance", *options])

    report_df = spark.read.csv(f"{tmp_path}/out/20250101/performance", header=True)
    assert set(collect_multiset(report_df)) == {
        ("area", "1", "TESTED", "50.0000", "14.5000", "10.5000", "25.0000", "0.5"),
        (None, "1", "POSITIVE", None, None, "7.0000", "7.0000", None),
        ("area", "3", "TESTED", "0.0000", None, None, "0.0000", None),
    }


def test_first_fiscal_quarter_maps_to_next_year_with_no_prior_quarters(spark):
    base_row = {"indicator": "TESTED", "targets": Decimal(8), "qtr1": Decimal(99)}
    published_df = make_df(
        spark, "structured_rows", [base_row | {"fiscal_year": y} for y in (2024, 2025)]
    )
    key_schema = ", ".join(f"{key} string" for key in performance.REPORT_KEYS)
    submitted_df = make_df(
        spark,
        f"{key_schema}, submitted decimal(28,4)",
        [(None, None, "TESTED", Decimal(2))],
    )
    report_df = performance.compare_to_targets(submitted_df, published_df, "2024Q4")
    assert collect_multiset(report_df) == {
        (None, None, "TESTED", 8, None, 2, 2, 0.25): 1
    }
