"""Tests that large inputs use more partitions and compressed outputs without changing results.

All data is synthetic.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.cells import get_latest_cells, select_valid_rows
from tallyhouse.plans import merges
from tallyhouse.plans.published_load import load_published_files, read_published
from tallyhouse.queries import validation
from tallyhouse.queries.defaults import RUN_STAMP
from tallyhouse.scale import sizing, skew
from tallyhouse.sources.run_folder import merge_outputs
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import labelled_rows, runner
from tests.plain_tables import BASE_REFERENCES, make_org_unit, make_submitted_row
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_executed_plan,
    settings,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("small_tasks")

SITES = [f"site {site_index}" for site_index in range(100)]
CELLS = [
    {"orgunit": site, "dataelement": element, "attributeoptioncombo": mechanism}
    for site, element, mechanism in product(
        SITES, ("tested", "positive"), ("north", "south")
    )
]
ROWS = [
    make_submitted_row(
        file_id,
        line_no,
        str(line_no % 7 - 1) if line_no % 50 else "junk",
        file_id,
        **cell,
    )
    for file_id in (1, 2, 3)
    for line_no, cell in enumerate(CELLS)
    if line_no >= 8 * file_id
]
# Simulate duplicate delivery of some rows.
ROWS += ROWS[::24]
# Range partition boundaries are sampled, so a task may exceed its 100-row target.
MAX_ROWS_PER_FILE = 200


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write 1,200 submitted rows for 100 sites, omitting the last site from the org hierarchy."""
    org_units = [
        *BASE_REFERENCES["org_units"],
        *[make_org_unit(site, 6, "town") for site in SITES[:-1]],
    ]
    tables = BASE_REFERENCES | {"org_units": org_units, "flat_rows": ROWS}
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


def assert_in_small_gzipped_parts(output_dir: Path) -> None:
    part_files = list(output_dir.rglob("part-*"))
    assert {path.suffix for path in part_files} == {".gz"}
    assert (
        max(gzip.decompress(path.read_bytes()).count(b"\n") for path in part_files)
        <= MAX_ROWS_PER_FILE
    )


@pytest.mark.parametrize("n_rows", [101, 10**4, 10**5, 10**9])
def test_rows_per_partition_are_bounded_at_any_input_size(spark, n_rows):
    assert (
        n_rows / skew.compute_num_partitions(spark, n_rows)
        <= skew.MAX_TASK_GROWTH * skew.ROWS_PER_TASK
    )


def test_lookup_uses_hash_join_only_for_small_partitions(spark):
    for threshold, join_strategy in (
        ("1m", "BroadcastHash"),
        ("20k", "ShuffledHash"),
        ("1k", "SortMerge"),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            lookup_df = sizing.hashed_lookup(spark.range(10_000))
            assert f"{join_strategy}Join" in get_executed_plan(
                spark.range(10**9).join(lookup_df, "id", "left")
            )


@pytest.mark.parametrize("threshold", ["10m", "1"])
def test_large_structured_outputs_are_gzipped_and_complete(
    spark, busy_dir, tmp_path, threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        structured_df = validation.structured_output(spark, busy_dir, str(tmp_path))
    assert_matches_sql(structured_df, busy_dir, validation.STRUCTURED_OUTPUT_SQL)
    run_dir = tmp_path / RUN_STAMP
    assert {path.suffix for path in run_dir.rglob("part-*")} == {".gz"}
    assert_in_small_gzipped_parts(run_dir / "import")
    assert collect_multiset(
        spark.read.csv(str(run_dir / "structured_overall"), header=True)
    ) == collect_multiset(structured_df)
    merged_df = merge_outputs(spark, run_dir / "structured", RUN_STAMP, "structured")
    assert collect_multiset(merged_df.drop("im")) == collect_multiset(
        structured_df.drop("filename")
    )


def get_org_unit_partition_counts(plans: list[str]) -> set[int]:
    """Return the partition counts of org unit shuffles that AQE cannot coalesce."""
    repartition_pattern = r"hashpartitioning\(orgunit#\d+, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(repartition_pattern, "".join(plans))))


def test_rule_tests_scale_partitions_with_row_count(spark, busy_dir, plans_run):
    summary_df = validation.merge_rule_tests(spark, busy_dir)
    assert_matches_sql(summary_df, busy_dir, validation.MERGE_RULE_TESTS_SQL)
    assert get_org_unit_partition_counts(plans_run) == {12}


def get_max_rows_per_file(warehouse_dir: Path) -> int:
    return max(
        pq.read_metadata(path).num_rows
        for path in warehouse_dir.rglob("part-*.parquet")
    )


@pytest.mark.parametrize("threshold", ["10m", "1"])
def test_site_report_replacement_limits_rows_per_file(
    spark, busy_dir, tmp_path, threshold
):
    submitted_df = Tables(spark, busy_dir)["flat_rows"]
    warehouse = Warehouse(spark, tmp_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        merges.replace_site_reports(warehouse, submitted_df.where("file_id = 2"))
        assert get_max_rows_per_file(tmp_path) <= MAX_ROWS_PER_FILE
        merges.replace_site_reports(warehouse, submitted_df)
    latest_keys = [(min(line_no // 8, 3), line_no) for line_no in range(8, len(CELLS))]
    stored_df = merges.get_site_report_table(warehouse).read()
    assert collect_multiset(stored_df, "file_id", "line_no") == dict.fromkeys(
        latest_keys, 1
    )


def test_duplicate_counts_scale_partitions_with_row_count(spark, busy_dir):
    delta_df = validation.validation_delta(spark, busy_dir)
    assert get_org_unit_partition_counts([get_executed_plan(delta_df)]) == {12}
    assert_matches_sql(delta_df, busy_dir, validation.VALIDATION_DELTA_SQL)


def test_large_cell_upsert_shuffles_rows_once(spark, busy_dir, tmp_path):
    submitted_df = Tables(spark, busy_dir)["flat_rows"]
    warehouse = Warehouse(spark, tmp_path)
    table = merges.get_cell_table(warehouse)
    merges.upsert_cells(warehouse, submitted_df.where("file_id = 2"))
    assert get_max_rows_per_file(tmp_path) <= MAX_ROWS_PER_FILE
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        upsert = merges.build_cell_upsert(table, select_valid_rows(submitted_df))
        shuffles = re.findall(r"\bExchange (\w+)\((.*)", get_executed_plan(upsert.rows))
    # The hash-partitioned shuffle only counts the batch's site reports.
    assert [partitioning for partitioning, _ in shuffles] == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert not upsert.shuffle and "dataelement" not in shuffles[1][1]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        merges.upsert_cells(warehouse, submitted_df.where("file_id = 3"))
    merges.upsert_cells(warehouse, submitted_df)
    assert collect_multiset(table.read()) == collect_multiset(
        get_latest_cells(submitted_df)
    )


def test_feedback_site_report_aggregation_scales_partitions_with_row_count(
    spark, busy_dir, plans_run
):
    feedback_df = validation.partner_feedback(spark, busy_dir)
    assert_matches_sql(
        feedback_df.drop("notice"), busy_dir, validation.FILE_VERDICTS_SQL
    )
    assert get_org_unit_partition_counts(
        [plan for plan in plans_run if "rule_id" in plan]
    ) == {12}


def test_large_batch_labelling_deduplicates_and_limits_rows_per_file(
    spark, busy_dir, tmp_path
):
    tables = Tables(spark, busy_dir)
    warehouse = Warehouse(spark, tmp_path / "stored")
    tables["flat_rows"].write.parquet(str(tmp_path / "landed"))
    stream_df = runner.read_submitted_rows_stream(spark, tmp_path / "landed")
    labelled_rows.label_rows(stream_df, warehouse, tables).awaitTermination()
    site_names = {site: site.title() for site in SITES[:-1]}
    expected_rows = [
        (row["file_id"], row["line_no"], site_names.get(row["orgunit"])) for row in ROWS
    ]
    stored_df = labelled_rows.read_labelled_rows(warehouse)
    assert collect_multiset(
        stored_df, "file_id", "line_no", "orgunit_name"
    ) == dict.fromkeys(expected_rows, 1)
    assert get_max_rows_per_file(tmp_path / "stored") <= MAX_ROWS_PER_FILE


def test_file_findings_scale_partitions_without_changing_results(
    spark, busy_dir, monkeypatch
):
    findings_df = validation.file_findings(spark, busy_dir)
    assert get_org_unit_partition_counts([get_executed_plan(findings_df)]) == {12}
    assert "at_site_level" not in get_executed_plan(findings_df)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", len(ROWS))
    assert collect_multiset(findings_df) == collect_multiset(
        validation.file_findings(spark, busy_dir)
    )


def test_large_marked_imports_are_gzipped_and_complete(spark, busy_dir, tmp_path):
    import_df = validation.import_rows_with_errors(spark, busy_dir, str(tmp_path))
    assert_matches_sql(import_df, busy_dir, validation.IMPORT_ROWS_WITH_ERRORS_SQL)
    assert_in_small_gzipped_parts(tmp_path / RUN_STAMP / "marked_import")


def test_submission_validation_scales_partitions_and_limits_rows_per_file(
    spark, busy_dir, tmp_path, plans_run
):
    import_df = validation.validate_submissions(spark, busy_dir, str(tmp_path))
    assert_matches_sql(import_df, busy_dir, validation.VALIDATE_SUBMISSIONS_SQL)
    assert get_org_unit_partition_counts(plans_run) == {12}
    assert_in_small_gzipped_parts(tmp_path / RUN_STAMP / "import")


def test_validation_findings_scale_partitions_with_row_count(
    spark, busy_dir, plans_run
):
    findings_df = validation.validation_tests(spark, busy_dir)
    assert_matches_sql(findings_df, busy_dir, validation.VALIDATION_TESTS_SQL)
    assert get_org_unit_partition_counts(plans_run) == {12}


def test_findings_output_limits_rows_per_file_when_all_rows_fail(spark, tmp_path):
    rows = [make_submitted_row(1, line_no, "junk", 1) for line_no in range(1_200)]
    data_dir = write_tables(tmp_path, BASE_REFERENCES | {"flat_rows": rows})
    findings_df = validation.validation_tests(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(findings_df, data_dir, validation.VALIDATION_TESTS_SQL)
    part_files = (tmp_path / "out" / RUN_STAMP / "tests").rglob("part-*")
    rows_per_file = [len(path.read_text().splitlines()) - 1 for path in part_files]
    assert sum(rows_per_file) == findings_df.count() >= len(rows)
    assert max(rows_per_file) <= MAX_ROWS_PER_FILE


def test_message_counts_scale_partitions_with_row_count(spark, busy_dir, plans_run):
    summary_df = validation.merge_messages(spark, busy_dir)
    assert_matches_sql(
        summary_df.drop("example"), busy_dir, validation.MESSAGE_COUNTS_SQL
    )
    assert get_org_unit_partition_counts(plans_run) == {12}


def load_estimates(
    warehouse: Warehouse, release_dir: Path, header: str, record_template: str
) -> None:
    """Load a release of 1,000 records, formatting the template with each record's index."""
    lines = [header, *[record_template.format(index) for index in range(1_000)]]
    patterns = {"PSNU_IM": "areas", "Site_IM": "sites", "NAT_SUBNAT": "estimates"}
    load_published_files(
        write_files(release_dir, {"estimates": "\n".join(lines)}), patterns, warehouse
    )


def test_large_release_load_limits_rows_per_file(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "stored")
    load_estimates(
        warehouse, tmp_path / "first", "fiscal_year\tcountry\tqtr1", "2024\tLand\t{}"
    )
    stored_rows = collect_multiset(read_published(warehouse), "fiscal_year", "qtr1")
    assert stored_rows == {(2024, index): 1 for index in range(1_000)}
    assert get_max_rows_per_file(tmp_path / "stored") <= MAX_ROWS_PER_FILE


def test_load_with_rejected_schema_retains_existing_rows_and_limits_rows_per_file(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "stored")
    load_estimates(
        warehouse, tmp_path / "first", "country\tqtr1\taward", "Land\t{0}\tA{0}"
    )
    load_estimates(warehouse, tmp_path / "second", "countryname\tqtr1", "Elsewhere\t{}")
    stored_rows = collect_multiset(
        read_published(warehouse), "country", "qtr1", "award"
    )
    assert stored_rows == {("Land", index, f"A{index}"): 1 for index in range(1_000)}
    assert get_max_rows_per_file(tmp_path / "stored") <= MAX_ROWS_PER_FILE


@pytest.fixture
def large_tree_dir(spark, busy_dir) -> Iterator[str]:
    """Yield `busy_dir` with the broadcast threshold below the size of the org IDs (about 1 KB)."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "512"}):
        yield busy_dir


def get_org_unit_join_strategies(plans: list[str]) -> set[str]:
    return set(re.findall(r"(\w+)Join \[orgunit#\d+\]", "".join(plans)))


def test_import_rows_use_shuffled_hash_join_for_large_org_hierarchy(
    spark, large_tree_dir, plans_run
):
    import_df = validation.validate_submissions(spark, large_tree_dir)
    assert_matches_sql(import_df, large_tree_dir, validation.VALIDATE_SUBMISSIONS_SQL)
    assert get_org_unit_join_strategies(plans_run) == {"ShuffledHash"}


def test_findings_use_shuffled_hash_join_for_large_org_hierarchy(
    spark, large_tree_dir, plans_run
):
    findings_df = validation.validation_tests(spark, large_tree_dir)
    assert_matches_sql(findings_df, large_tree_dir, validation.VALIDATION_TESTS_SQL)
    assert get_org_unit_join_strategies(plans_run) == {"ShuffledHash"}


def test_messages_use_shuffled_hash_join_for_large_org_hierarchy(
    spark, large_tree_dir, plans_run
):
    summary_df = validation.merge_messages(spark, large_tree_dir)
    assert_matches_sql(
        summary_df.drop("example"), large_tree_dir, validation.MESSAGE_COUNTS_SQL
    )
    assert get_org_unit_join_strategies(plans_run) == {"ShuffledHash"}
