"""Release selection, reconciliation and metrics for the published structured datasets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import (
    fiscal_quarter,
    fiscal_year,
    is_quarter,
    quarter_index,
)
from tallyhouse.functions.numbers import cast_to_total_type, safe_divide, total
from tallyhouse.operators.elements import with_indicator
from tallyhouse.scale.sizing import lookup

BY_SITE = "Site_IM"
BY_AREA = "PSNU_IM"
ESTIMATES = "NAT_SUBNAT"
QUARTERS = ("qtr1", "qtr2", "qtr3", "qtr4")
MEASURES = ("targets", *QUARTERS)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Release:
    """A dataset release and the latest fiscal year it contains."""

    dataset: str
    released_at: datetime
    fiscal_year: int | None

    @property
    def condition(self) -> Column:
        return (col("dataset") == self.dataset) & (
            col("released_at") == self.released_at
        )


def get_latest_releases(
    structured_rows: DataFrame, *datasets: str
) -> dict[str, Release]:
    """Return the latest release of each given dataset, omitting datasets with no release."""
    latest_release = F.max(
        struct(unix_micros("released_at").alias("micros"), "fiscal_year")
    )
    release_rows = (
        structured_rows.where(col("dataset").isin(*datasets))
        .groupBy("dataset", "released_at")
        .agg(F.max("fiscal_year").alias("fiscal_year"))
        .groupBy("dataset")
        .agg(latest_release)
        .collect()
    )
    return {
        dataset: Release(dataset, _EPOCH + timedelta(microseconds=micros), year)
        for dataset, (micros, year) in release_rows
    }


def get_latest_release_rows(structured_rows: DataFrame, *datasets: str) -> DataFrame:
    """Return the distinct rows from the latest release of each given dataset.

    Filtering on literals lets predicate pushdown skip the files and row groups of other releases.
    """
    conditions = [
        r.condition for r in get_latest_releases(structured_rows, *datasets).values()
    ]
    return structured_rows.where(reduce(or_, conditions, lit(False))).distinct()


def _sum_quarters() -> Column:
    return reduce(add, map(zeroifnull, QUARTERS))


def diff_releases(structured_rows: DataFrame) -> DataFrame:
    """Return the values added, withdrawn or restated between each dataset's last two releases."""
    recency_window = Window.partitionBy("dataset").orderBy(desc("released_at"))
    last_two_releases = (
        structured_rows.select("dataset", "released_at")
        .distinct()
        .withColumn("recency", row_number().over(recency_window))
        .where("recency <= 2")
        .withColumn("n_releases", count("*").over(Window.partitionBy("dataset")))
        .where("n_releases = 2")
    )

    def aggregate_old_and_new(measure: str) -> Column:
        old, new = (
            total(when(col("recency") == rank, col(measure))) for rank in (2, 1)
        )
        return struct(old.alias("old_value"), new.alias("new_value")).alias(measure)

    group_keys = [
        "dataset",
        "fiscal_year",
        "psnuuid",
        "orgunituid",
        "mech_code",
        "indicator",
    ]
    change_type = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "withdrawn")
        .otherwise("restated")
    )
    return (
        structured_rows.join(lookup(last_two_releases), ["dataset", "released_at"])
        .distinct()
        .groupBy(*group_keys)
        .agg(*map(aggregate_old_and_new, MEASURES))
        .unpivot(group_keys, list(MEASURES), "measure", "values")
        .select(*group_keys, "measure", "values.*")
        .where(~equal_null("old_value", "new_value"))
        .withColumn("change", change_type)
    )


def reconcile_submitted_with_published(
    cells: DataFrame,
    structured_rows: DataFrame,
    mechanisms: DataFrame,
    element_combos: DataFrame,
) -> DataFrame:
    """Return site totals per fiscal quarter where submissions differ from the latest release."""
    mechanism_codes = (
        mechanisms.where("code is not null")
        .groupBy(col("uid").alias("attributeoptioncombo"))
        .agg(F.min("code").alias("mech_code"))
    )
    submitted = (
        with_indicator(cells.where(is_quarter("period")), element_combos)
        .join(lookup(mechanism_codes), "attributeoptioncombo")
        .groupBy("period", "orgunit", "mech_code", "indicator")
        .agg(F.sum("value").alias("submitted"))
        .withColumn("index", quarter_index("period"))
        .select(
            fiscal_year("index").alias("fiscal_year"),
            fiscal_quarter("index").alias("fiscal_quarter"),
            col("orgunit").alias("orgunituid"),
            "mech_code",
            "indicator",
            "submitted",
        )
    )
    site_keys = ["orgunituid", "mech_code", "indicator"]
    published = (
        get_latest_release_rows(structured_rows, BY_SITE)
        .dropna(subset=["fiscal_year", *site_keys])
        .select(
            "fiscal_year",
            *site_keys,
            posexplode(array(*QUARTERS)).alias("at", "published"),
        )
        .where("published is not null")
        .withColumn("fiscal_quarter", col("at") + 1)
    )
    return (
        submitted.unionByName(published, allowMissingColumns=True)
        .groupBy("fiscal_year", "fiscal_quarter", *site_keys)
        .agg(
            total("submitted").alias("submitted"), total("published").alias("published")
        )
        .where(~equal_null("submitted", "published"))
        .withColumn(
            "difference",
            cast_to_total_type(zeroifnull("submitted") - zeroifnull("published")),
        )
    )


def reconcile_site_and_area_totals(structured_rows: DataFrame) -> DataFrame:
    """Return planning area results that differ from the sum of their published site results."""
    is_site_row = col("dataset") == BY_SITE
    return (
        get_latest_release_rows(structured_rows, BY_SITE, BY_AREA)
        .groupBy("fiscal_year", "psnuuid", "mech_code", "indicator")
        .agg(
            count_distinct(when(is_site_row, col("orgunituid"))).alias("n_sites"),
            total(when(is_site_row, _sum_quarters()).otherwise(0)).alias("site_total"),
            total(when(~is_site_row, _sum_quarters()).otherwise(0)).alias("psnu_total"),
        )
        .withColumn(
            "difference", cast_to_total_type(col("site_total") - col("psnu_total"))
        )
        .where("difference != 0")
    )


def target_achievement(structured_rows: DataFrame) -> DataFrame:
    """Compare each mechanism's results to its annual targets and count the areas that met them."""
    group_keys = ("fiscal_year", "country", "mech_code", "indicator")
    return (
        get_latest_release_rows(structured_rows, BY_AREA)
        .groupBy(*group_keys, "psnuuid")
        .agg(total("targets").alias("targets"), total(_sum_quarters()).alias("results"))
        .groupBy(*group_keys)
        .agg(
            total("targets").alias("targets"),
            total("results").alias("results"),
            safe_divide(F.sum("results"), F.sum("targets")).alias("achievement"),
            count_if(expr("targets > 0")).alias("n_areas_targeted"),
            count_if(expr("targets > 0 and results >= targets")).alias("n_areas_met"),
        )
    )


def compute_need_coverage(structured_rows: DataFrame) -> DataFrame:
    """Compare the number of people in care at year end to each planning area's estimated need."""
    is_need = (col("dataset") == ESTIMATES) & (col("indicator") == "NEED_EST")
    is_care = (col("dataset") == BY_AREA) & (col("indicator") == "CARE_NOW")
    shortfall = col("need") - col("in_care")
    return (
        get_latest_release_rows(structured_rows, ESTIMATES, BY_AREA)
        .where(is_need | is_care)
        .dropna(subset=["fiscal_year", "psnuuid"])
        .groupBy("fiscal_year", "psnuuid")
        .agg(
            bool_or(is_need).alias("has_estimate"),
            total(when(is_need, col("targets"))).alias("need"),
            total(when(is_care, col("qtr4"))).alias("in_care"),
        )
        .where("has_estimate")
        .drop("has_estimate")
        .withColumn("coverage", safe_divide("in_care", "need"))
        .withColumn(
            "unmet", cast_to_total_type(when(shortfall < 0, 0).otherwise(shortfall))
        )
    )
