"""Tests that large runs avoid unnecessary shuffles and writes without changing results.

All rows and file contents are synthetic.
"""

from __future__ import annotations

import re
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators import performance
from tallyhouse.operators.org_views import org_view
from tallyhouse.plans.performance_run import report_performance
from tallyhouse.plans.published_load import load_published_files
from tallyhouse.plans.submission import SubmissionRun
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.scale import skew
from tallyhouse.sources.run_folder import RunFolder
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tests.plain_tables import HEADER, BASE_REFERENCES, make_org_unit
from tests.support import (
    collect_multiset,
    make_df,
    get_executed_plan,
    settings,
    write_files,
    write_tables,
)
from tests.test_task_sizes import (
    MAX_ROWS_PER_FILE,
    assert_in_small_gzipped_parts,
    get_max_rows_per_file,
)

pytestmark = pytest.mark.usefixtures("small_tasks")

PATTERNS = {"PSNU_IM": "areas (.*)", "Site_IM": "sites (.*)", "NAT_SUBNAT": "estimates"}
RELEASE_HEADER = "fiscal_year\tcountry\tpsnuuid\ttargets"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    """Return the base reference tables with 5,000 extra facilities in one town."""
    sites = [make_org_unit(f"site {number}", 6, "town") for number in range(5_000)]
    rows_by_table = BASE_REFERENCES | {
        "org_units": [*BASE_REFERENCES["org_units"], *sites]
    }
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tree"), rows_by_table))


def make_large_run(spark, tables: Tables, folder: Path) -> SubmissionRun:
    """Build a run of 300 sites and two mechanisms, with one valid and one invalid row per pair."""
    cells = product(range(300), ("north", "south"), ("2", "junk"))
    lines = ["tested,2024Q3,site {},all,{},{}".format(*cell) for cell in cells]
    input_folder = write_files(
        folder / "in", {"FY24Q4.csv": "\n".join([HEADER, *lines])}
    )
    return SubmissionRun(
        spark, input_folder, folder, tables, "2024Q3", RUN_DATE, "first"
    )


def make_release_text(year: int) -> str:
    return "\n".join(
        [RELEASE_HEADER, *[f"{year}\tLand\tarea {n}\t{n}" for n in range(500)]]
    )


@pytest.mark.parametrize("threshold", ["10m", "4k"])
def test_range_partitioning_runs_once_for_all_outputs(
    spark, tables, tmp_path, plans_run, threshold
):
    job = make_large_run(spark, tables, tmp_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        job.run()
    partitioning_pattern = r"rangepartitioning\(im#\d+ [A-Z ]+, xxhash64\(orgunit"
    (validation_plan,) = [
        plan for plan in plans_run if re.search(partitioning_pattern, plan)
    ]
    # Above the broadcast threshold, rows include org unit names but are joined only to the
    # part of the hierarchy they reference.
    assert ("orgunit_name" in validation_plan) == (threshold == "4k")
    assert "references/org_view" not in validation_plan
    for output in ("split", "import", "structured"):
        assert_in_small_gzipped_parts(tmp_path / "first" / output)
    assert collect_multiset(job.reconcile().drop("im")) == {(600, 300, 300): 2}
    facility_counts = collect_multiset(job.structured_output(), "facility", "psnu")
    assert facility_counts == {(f"Site {number}", "Area"): 2 for number in range(300)}


def test_duplicate_rows_of_invalid_file_are_spread_across_partitions(
    spark, tables, tmp_path
):
    lines = [HEADER, *["tested,2024Q3,clinic,all,north,1"] * 1_200]
    input_folder = write_files(
        tmp_path / "in", {"FY24Q4.csv": "\n".join(lines).replace(",", ";")}
    )
    job = SubmissionRun(
        spark, input_folder, tmp_path, tables, "2024Q3", RUN_DATE, "first"
    )
    job.run(until="check")
    assert collect_multiset(job.folder.read_slices("checked"), "im", "orgunit") == {
        ("unrouted", None): 1_200
    }
    assert get_max_rows_per_file(tmp_path / "first" / "checked") <= MAX_ROWS_PER_FILE


def test_stored_partitions_are_not_coalesced_on_read(spark, tmp_path):
    run_folder = RunFolder(spark, tmp_path / "100% [new]", "first run")
    written_df = run_folder.write_table(
        "numbers", spark.range(1_000, 4_000, numPartitions=30)
    )
    reloaded_df = run_folder.read_slices("numbers")
    assert collect_multiset(reloaded_df) == collect_multiset(written_df)
    assert set(collect_multiset(reloaded_df.select(spark_partition_id())).values()) == {
        100
    }


def test_parent_join_avoids_shuffle_for_tree_with_many_leaves(spark, tables):
    expected = collect_multiset(org_view(tables["org_units"], tables["org_levels"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        view_df = org_view(tables["org_units"], tables["org_levels"])
        assert "Exchange hashpartitioning" not in get_executed_plan(view_df)
        assert collect_multiset(view_df) == expected


@pytest.mark.parametrize("years", [(2024, 2024), (2023, 2024)])
def test_results_are_range_partitioned_only_when_years_differ(
    spark, tmp_path, plans_run, years
):
    files = {
        f"areas {unit}": make_release_text(year) for unit, year in enumerate(years)
    }
    warehouse = Warehouse(spark, tmp_path / "stored")
    load_published_files(write_files(tmp_path / "releases", files), PATTERNS, warehouse)
    assert ("rangepartitioning" in "".join(plans_run)) == (len(set(years)) > 1)
    for year in years:
        year_df = warehouse.read("psnuxim").where(col("fiscal_year") == year)
        assert collect_multiset(year_df, "targets") == {
            (number,): years.count(year) for number in range(500)
        }


@pytest.mark.parametrize(("min_hot_rows", "n_shuffles"), [(100, 1), (1, 2)])
def test_published_rows_shuffle_once_unless_a_key_is_skewed(
    spark, monkeypatch, min_hot_rows, n_shuffles
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    base_row = {"fiscal_year": 2024, "indicator": "TESTED", "targets": Decimal(8)}
    df = make_df(
        spark,
        "structured_rows",
        [base_row | {"psnu": note} for note in ("a", "a", None)],
    )
    # Extra columns can have any name and are part of the deduplication key like any other column.
    published_df = df.withColumnsRenamed(
        {"psnu": "note.1", "country": "submitted", "dataset": "rest"}
    )
    key_schema = ", ".join(f"{key} string" for key in performance.REPORT_KEYS)
    totals = [(None, None, "TESTED", Decimal(2))] * 2
    submitted_df = make_df(spark, f"{key_schema}, submitted decimal(28,4)", totals)
    report_df = performance.compare_to_targets(submitted_df, published_df, "2024Q3")
    assert get_executed_plan(report_df).count("Exchange") == n_shuffles
    assert collect_multiset(report_df) == {
        (None, None, "TESTED", 16, None, 4, 4, 0.25): 1
    }


def test_large_report_and_rejected_outputs_are_gzipped(spark, tables, tmp_path):
    releases = write_files(
        tmp_path / "releases", {"areas Land": make_release_text(2024)}
    )
    job = make_large_run(spark, tables, tmp_path)
    warehouse = Warehouse(spark, tmp_path / "stored")
    report_df = report_performance(job, releases, PATTERNS, warehouse)
    assert collect_multiset(report_df, "submitted") == {(None,): 500, (600,): 2}
    run_folder = tmp_path / "first"
    for output in ("performance", "rejected"):
        assert {part.suffix for part in (run_folder / output).glob("part-*")} == {".gz"}
    assert collect_multiset(
        spark.read.csv(str(run_folder / "performance"), report_df.schema, header=True)
    ) == collect_multiset(report_df)
    rejected_df = spark.read.csv(str(run_folder / "rejected"), header=True)
    assert collect_multiset(rejected_df, "errors") == {("bad_value",): 600}
