"""Check each built-in query that has an SQL equivalent against that statement's DuckDB result."""

from __future__ import annotations

import inspect

import pytest

from tallyhouse.queries import validation
from tallyhouse.queries.index import discover_queries
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = discover_queries()
FREE_TEXT_COLUMNS = ("example", "notice")
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {
    "merge_messages": validation.MESSAGE_COUNTS_SQL,
    "partner_feedback": validation.FILE_VERDICTS_SQL,
}

# Together, these queries cover every code path specific to large or skewed data.
SIZE_DEPENDENT = (
    "cell_history",
    "duplicate_cells",
    "mechanism_clean",
    "merge_messages",
    "org_subtree_totals",
    "patient_profile",
    "reference_column_types",
    "short_name_directory",
    "structured_output",
    "submission_timeliness",
    "top_sites",
    "totals_as_received",
    "validate_submissions",
)
# These queries inspect the data before building their plan.
DATA_DEPENDENT = (
    "datasets_table_append",
    "patient_status_flows",
    "pending_partners",
    "site_reporting_gaps",
    "split_by_mechanism",
    "structured_datasets_load",
    "target_achievement",
)


def assert_query_matches_sql(spark, query_name: str, data_dir: str) -> None:
    df = QUERIES[query_name](spark, data_dir)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_executed_plan(df)
    assert_matches_sql(
        df.drop(*FREE_TEXT_COLUMNS), data_dir, SQL_STATEMENTS[query_name]
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'b' AS word, 0.5::DOUBLE AS share",
        "SELECT 'a' AS word, 0.6::DOUBLE AS share",
        "SELECT 'a' AS word, NULL::DOUBLE AS share",
        "SELECT 'a' AS word, 0.5 AS share",
        "SELECT 'a' AS word, 0.5::DOUBLE AS share FROM range(2)",
    ],
)
def test_assert_matches_sql_fails_on_mismatch(spark, plain_dir, statement):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.sql("SELECT 'a' AS word, 0.5D AS share"), plain_dir, statement
        )


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, str(data_root / "sf0.001"))


@pytest.mark.parametrize("name", DATA_DEPENDENT)
def test_query_matches_sql_with_no_submissions(spark, plain_dir, name):
    assert_query_matches_sql(spark, name, plain_dir)
