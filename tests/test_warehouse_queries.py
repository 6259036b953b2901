"""Tests for views, SQL statements and jobs over loaded exports, using synthetic data."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators import validation
from tallyhouse.operators.enrichment import to_structured
from tallyhouse.operators.references import References
from tallyhouse.plans import reference_load, reference_views, statements
from tallyhouse.queries import mechanisms, org_units
from tallyhouse.queries.defaults import RUN_DATE
from tallyhouse.sources.tables import Tables
from tallyhouse.sources.warehouse import Warehouse
from tests.plain_tables import make_submitted_row
from tests.support import collect_multiset, make_df, write_files

UNIT_HEADER = "orgunit_internal_id,orgunit_name,orgunit_level,regionorcountry_code"
EXPORTS = {
    "FY23 - Levels.csv": "name3,iso3,country\nLand,LND,2\n",
    "FY24 - Levels.csv": "name3,iso3,country,community,facility\nLand,LND,3,4,4\n",
    "FY24 - OU Countries.csv": "orgunit_code,orgunit_uid,orgunit_name\nLND,land,Land\n",
    "FY23 - Organisation Units.csv": f"{UNIT_HEADER}\nward,Ward,x,LND\n",
    "FY24 - Organisation Units.csv": f"{UNIT_HEADER}\nland,Land,3,LND\n"
    + "clinic,C,4,LND\n" * 2,
    "FY23 - Mechanisms partners agencies.csv": "uid,code,agency\nended,1.50,TRUE\n",
    "FY24 - Mechanisms partners agencies.csv": "uid,code,mechanism,partner,enddate\n"
    "north,1,1 - AW1 - Northern Care,Partner,2030-09-30\n",
    "FY24 - Results - Clinic - 2024.csv": "dataelementuid,categoryoptioncombouid\ntested,all\n",
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    exports_dir = tmp_path_factory.mktemp("exports")
    warehouse_dir = tmp_path_factory.mktemp("stored")
    reference_load.run_references(
        spark, write_files(exports_dir, EXPORTS), Warehouse(spark, warehouse_dir)
    )
    write_files(exports_dir, dict.fromkeys(EXPORTS, "no longer what was loaded"))
    return Warehouse(spark, warehouse_dir)


def test_views_preserve_raw_export_values_regardless_of_inferred_type(warehouse):
    column_types = dict(warehouse.read("mechanisms").dtypes)
    assert (column_types["code"], column_types["agency"], column_types["enddate"]) == (
        "double",
        "boolean",
        "date",
    )
    cleaned_df = reference_views.read_view(warehouse, "mechanism_clean")
    columns = ("mech_code", "mech_name", "funding_agency", "enddate", "sort_rank")
    assert set(collect_multiset(cleaned_df, *columns)) == {
        ("1.50", None, "TRUE", None, 1),
        ("1", "Northern Care", None, "2030-09-30", 2),
    }
    row_counts = [
        warehouse.read(name).count() for name in reference_views.MATERIALIZED_VIEWS
    ]
    assert row_counts == [4, 4, 1, 2]


def test_views_are_empty_without_source_exports(spark, tmp_path):
    for name in reference_views.VIEWS:
        assert reference_views.read_view(Warehouse(spark, tmp_path), name).isEmpty()


def test_builtin_queries_read_latest_fiscal_year_from_warehouse(spark, warehouse):
    warehouse_dir = warehouse.root.path
    reshaped_df = org_units.levels_reshape(spark, warehouse_dir)
    assert collect_multiset(reshaped_df, "countryuid", "level") == {
        ("land", 3): 1,
        ("land", 4): 2,
    }
    assert collect_multiset(
        mechanisms.mechanism_clean(spark, warehouse_dir), "award_number"
    ) == {("AW1",): 1}


def test_submissions_are_validated_and_enriched_from_warehouse(
    spark, warehouse, tmp_path
):
    roster_files = {
        "partner_roster.csv": "mech_code,short_name,expected\n1,NORTH,true\n"
    }
    references = References(
        Tables(spark, write_files(tmp_path, roster_files), warehouse.root), RUN_DATE
    )
    submitted_df = make_df(
        spark,
        "flat_rows",
        [make_submitted_row(1, 1, "5"), make_submitted_row(1, 2, "6", orgunit="ward")],
    )
    valid_df = validation.get_valid_rows(
        validation.with_errors(submitted_df, references)
    )
    structured_df = to_structured(valid_df, references)
    assert collect_multiset(
        structured_df, "im", "operatingunit", "country", "facility", "value"
    ) == {("NORTH", "Land", "Land", "C", "5"): 1}


def test_org_directory_has_one_row_per_unit_year_and_label(spark, warehouse, tmp_path):
    directory_df = statements.run_statement(
        warehouse, "org_directory", tmp_path / "csv"
    )
    assert collect_multiset(
        directory_df,
        "fiscal_year",
        "countryuid",
        "orgunit_uid",
        "orgunit_level",
        "label",
    ) == {
        ("FY23", None, "ward", None, None): 1,
        ("FY24", "land", "land", 3, "country"): 1,
        ("FY24", "land", "clinic", 4, "community"): 1,
        ("FY24", "land", "clinic", 4, "facility"): 1,
    }
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 4


def test_saved_statement_persists_and_leaves_no_temp_views(spark, warehouse):
    query = "SELECT '{' || name3 || '}' FROM Levels WHERE country = 3 -- the newest;"
    statements.save_statement(warehouse, "braced", query)
    with pytest.raises(AnalysisException):
        statements.save_statement(warehouse, "broken", "SELECT nothing FROM levels")
    reopened = Warehouse(spark, warehouse.root)
    assert sorted(statements.get_named_statements(reopened)) == [
        "braced",
        "org_directory",
    ]
    assert collect_multiset(statements.run_statement(reopened, "braced")) == {
        ("{Land}",): 1
    }
    assert not spark.catalog.tableExists("levels")


def test_ids_are_checked_against_references_for_their_fiscal_year(spark, warehouse):
    rows = [
        make_submitted_row(1, 1, "1", expected_period="2023Q4"),
        make_submitted_row(
            1, 2, "1", expected_period="2023Q4", orgunit="ward", dataelement=None
        ),
        make_submitted_row(2, 1, "1", expected_period="soon"),
    ]
    counts_df = reference_views.check_ids_by_year(
        make_df(spark, "flat_rows", rows), warehouse
    )
    assert set(collect_multiset(counts_df)) == {
        ("2023Q4", 1, "orgunits", "FY24", 2, 1, 1, 0),
        ("2023Q4", 1, "mechanisms", "FY24", 2, 2, 0, 0),
        ("2023Q4", 1, "datasets", "FY24", 2, 1, 0, 1),
        *[
            ("soon", 2, table, None, 1, 0, 1, 0)
            for table in ("orgunits", "mechanisms", "datasets")
        ],
    }
