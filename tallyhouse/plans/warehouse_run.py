"""Run the quarterly job against the reference exports stored in a warehouse."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import parse_count
from tallyhouse.operators import org_views
from tallyhouse.operators.levels import LEVEL_LABELS
from tallyhouse.operators.references import References
from tallyhouse.plans.submission import RunOptions, SubmissionRun
from tallyhouse.scale.sizing import lookup
from tallyhouse.sources import stored_exports
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.stored_exports import EXPORT_BY_TABLE, deduplicate_by_key
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StoredReferences(References):
    """The register, elements, org units and levels, each from its latest stored fiscal year.

    Older years are ignored, and a missing export is treated as empty. ``tables`` supplies only the
    manually maintained roster and rules. Exports identify a country by ISO code, and its name comes
    from the levels export. Every exported results form is considered current. An export may start
    at any level of the hierarchy, so its top-level units are included in the org view too.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Mapping[str, DataFrame],
        run_date: date,
        repeat_pairs: bool = True,
    ):
        self._warehouse = warehouse
        self.fiscal_years = stored_exports.get_latest_fiscal_years(
            warehouse, *EXPORT_BY_TABLE.values()
        )
        levels = self._levels()
        stored_tables = {
            "mechanisms": self._newest("mechanisms"),
            "element_combos": self._newest("element_combos"),
            "org_levels": levels,
            "org_units": self._units(levels),
        }
        super().__init__(ChainMap(stored_tables, tables), run_date, repeat_pairs)

    @cached_property
    def current_combos(self) -> DataFrame:
        return self.tables["element_combos"]

    @property
    def org_view(self) -> DataFrame:
        units = self.tables["org_units"]
        levels = self.tables["org_levels"]
        return org_views.org_view(units, levels, keep_top=True)

    def _newest(self, name: str) -> DataFrame:
        table = EXPORT_BY_TABLE[name]
        columns = StructType.fromDDL(SCHEMAS[name]).names
        return stored_exports.read_fiscal_year(
            self._warehouse, table, self.fiscal_years[table], columns
        )

    def _levels(self) -> DataFrame:
        level_numbers = {name: parse_count(name) for name in LEVEL_LABELS}
        levels = self._newest("org_levels").withColumns(level_numbers)
        with_country_uid = levels.withColumn("countryuid", coalesce("iso4", "iso3"))
        return materialize(deduplicate_by_key(with_country_uid, "countryuid"))

    def _units(self, levels: DataFrame) -> DataFrame:
        country_name = coalesce("name4", "name3").alias("regionorcountry_name")
        return materialize(
            deduplicate_by_key(self._newest("org_units"), "orgunit_internal_id")
            .withColumn("countryuid", col("regionorcountry_code"))
            .withColumn("orgunit_level", parse_count("orgunit_level"))
            .drop("regionorcountry_name")
            .join(
                lookup(levels.select("countryuid", country_name)), "countryuid", "left"
            )
        )


def use_warehouse(job: SubmissionRun, warehouse: Warehouse) -> None:
    """Configure a run to read its references from a warehouse, and report their fiscal years.

    The run is pinned to these fiscal years and cannot be resumed once newer ones have been loaded.
    """
    original = job.references
    job.references = StoredReferences(
        warehouse, original.tables, original.run_date, original.repeat_pairs
    )
    years = job.references.fiscal_years
    job.reference_source = {"warehouse": warehouse.root.uri, "fiscal_years": years}
    job.claim()
    job.folder.write_json("checks/reference_years.json", years)
    for table, year in years.items():
        if year is None:
            logger.warning("The warehouse has no %s of any fiscal year", table)
        else:
            logger.info("Taking the %s of %s", table, year)


def run_on_warehouse(
    spark: SparkSession,
    input_folder: object,
    output_folder: object,
    tables: Mapping[str, DataFrame],
    expected_period: str,
    run_date: date,
    stamp: str,
    warehouse: Warehouse,
    options: RunOptions = RunOptions(),
    file_schemes: DataFrame | None = None,
) -> DataFrame:
    """Run or resume the quarterly job on :class:`StoredReferences`; return its overall output."""
    run_args = (expected_period, run_date, stamp, options, file_schemes)
    job = SubmissionRun(spark, input_folder, output_folder, tables, *run_args)
    use_warehouse(job, warehouse)
    job.run()
    return job.structured_output()
