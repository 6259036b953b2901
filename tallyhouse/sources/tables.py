"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions import csv
from tallyhouse.functions.casts import lossless_cast
from tallyhouse.notices import log_row_warnings
from tallyhouse.sources import stored_exports
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.listing import Listing
from tallyhouse.sources.storage import Location, materialize
from tallyhouse.sources.typed_files import find_schema_differences, parse_typed_records
from tallyhouse.sources.warehouse import Warehouse

TEXT_FORMATS = {"csv": csv.COMMAS, "txt": csv.TABS}

SCHEMAS = {
    "flat_rows": """
        file_id bigint, line_no int, file_name string, received_at timestamp,
        expected_period string, dataelement string, period string, orgunit string,
        categoryoptioncombo string, attributeoptioncombo string, value string""",
    "inbox_lines": "file_name string, line_no int, modified_at timestamp, line string",
    "coded_inbox_lines": "file_name string, line_no int, modified_at timestamp, line string",
    "coded_inbox_schemes": """
        file_name string, element_scheme string, orgunit_scheme string, id_scheme string""",
    "export_lines": "file_path string, line_no int, modified_at timestamp, line string",
    "later_export_lines": "file_path string, line_no int, modified_at timestamp, line string",
    "org_units": """
        orgunit_internal_id string, orgunit_name string, orgunit_level int,
        orgunit_parent_internal_id string, orgunit_parent string, countryuid string,
        regionorcountry_code string, regionorcountry_name string, orgunit_code string,
        moh_id string""",
    "org_levels": """
        countryuid string, fiscal_year string, geolevel string, name3 string, name4 string,
        iso3 string, iso4 string, country int, prioritization int, community int, facility int""",
    "mechanisms": """
        uid string, fiscal_year string, geolevel string, mechanism string, code string,
        partner string, primeid string, agency string, ou string, startdate string,
        enddate string""",
    "partner_roster": "mech_code string, short_name string, expected boolean",
    "data_sets": "uid string, name string",
    "element_combos": """
        datasetuid string, dataset string, dataelementuid string, code string, dataelement string,
        shortname string, dataelementdesc string, categoryoptioncombouid string,
        categoryoptioncombocode string, categoryoptioncombo string""",
    "validation_rules": """
        rule_id bigint, description string, left_elements array<string>, operator string,
        right_elements array<string>""",
    "structured_rows": """
        dataset string, released_at timestamp, fiscal_year int, operatingunit string,
        country string, psnuuid string, psnu string, orgunituid string, mech_code string,
        indicator string, targets decimal(18,1), qtr1 decimal(18,1), qtr2 decimal(18,1),
        qtr3 decimal(18,1), qtr4 decimal(18,1)""",
    "patient_rows": """
        row_id bigint, list_date date, patient_id string, date_of_birth string, age string,
        gender string, facility_id string, date_of_confirmed_hiv_test string,
        art_start_date string, current_regimen string, date_of_last_refill string,
        last_refill_duration_days string, current_status string, dsd_type string,
        date_of_sample_collection string, last_viral_load string, viral_load_indication string,
        archived string""",
}


class Tables(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame for the input tables in a folder.

    Each table is a file or directory named ``<name>.parquet``, ``<name>.csv`` or ``<name>.txt``
    (tab-delimited, like published datasets). Text tables are rejected if a record has the wrong
    field count or a value cannot be cast losslessly. Their missing columns are filled with nulls
    and logged as a warning. Tables are loaded lazily, so the folder need not contain all of them.

    Tables missing from the folder fall back to the exports and datasets loaded into ``warehouse``,
    which defaults to the folder itself.
    """

    def __init__(self, spark: SparkSession, folder: object, warehouse: object = None):
        self._folder = Location(spark, folder)
        self._warehouse = Location(spark, warehouse or folder)
        self._parsed: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        spark = self._folder.spark
        if (parquet_path := self._folder / f"{name}.parquet").exists():
            return spark.read.schema(SCHEMAS[name]).parquet(parquet_path.literal)
        if name not in self._parsed:
            self._parsed[name] = self._parse(name, StructType.fromDDL(SCHEMAS[name]))
        return self._parsed[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def signature(self) -> dict[str, list[int]]:
        """Return each table's size in bytes and modification time by URI, for change detection."""
        locations = [self._folder / name for name in self._folder.children()]
        locations = [
            loc for loc in locations if PurePosixPath(loc.path).stem in SCHEMAS
        ]
        locations += filter(Location.exists, [self._warehouse / "commits"])
        return {
            loc.uri: [
                loc.file_system.getContentSummary(loc.hadoop_path).getLength(),
                loc.file_system.getFileStatus(loc.hadoop_path).getModificationTime(),
            ]
            for loc in locations
        }

    def _parse(self, name: str, schema: StructType) -> DataFrame:
        spark = self._folder.spark
        for extension, dialect in TEXT_FORMATS.items():
            if (self._folder / f"{name}.{extension}").exists():
                listing = Listing(
                    spark, self._folder, [f"{name}.{extension}"], complete=False
                )
                return _read_strict(
                    CsvFiles.from_listing(listing, dialect=dialect), schema
                )

        df = stored_exports.read_input_table(
            Warehouse(spark, self._warehouse), name, schema.names
        )
        if df is None:
            raise FileNotFoundError(f"There is no table {name} in {self._folder}")
        string_fields = [
            field for field in schema if df.schema[field.name].dataType == StringType()
        ]
        casts = {
            field.name: lossless_cast(col(field.name), field.dataType)
            for field in string_fields
        }
        return df.withColumns(casts).select(schema.names)


def _read_strict(files: CsvFiles, schema: StructType) -> DataFrame:
    records_df = parse_typed_records(files, schema).select(
        "file", "line_no", "problem", "fields"
    )
    records_df = materialize(records_df)
    if bad_record := records_df.where("problem is not null").drop("fields").first():
        raise ValueError(
            f"Line {bad_record.line_no} of {bad_record.file} has {bad_record.problem}"
        )
    missing_df = find_schema_differences(files, schema.names).where(
        size("missing_columns") > 0
    )
    log_row_warnings(
        missing_df, "{file} lacks the columns {missing_columns}, which are null"
    )
    return records_df.select("fields.*")
