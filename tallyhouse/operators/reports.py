"""Performance reports on submitted results. Each computes exact sums over the current cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    first,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.dates import (
    fiscal_quarter,
    fiscal_year,
    is_quarter,
    quarter_index,
)
from tallyhouse.functions.numbers import cast_to_total_type, safe_divide, total
from tallyhouse.operators.elements import parse_age_and_sex, with_indicator
from tallyhouse.operators.org_views import resolve_org_unit_geography
from tallyhouse.scale.sizing import broadcast_if_small, lookup

# The service cascade indicators, and each ratio's numerator and denominator.
CASCADE_INDICATORS = (
    "SCREEN_ALL",
    "SCREEN_POS",
    "CARE_NEW",
    "CARE_NOW",
    "LAB_DONE",
    "LAB_LOW",
)
CASCADE_RATIOS = {
    "positivity": ("screen_pos", "screen_all"),
    "linkage": ("care_new", "screen_pos"),
    "coverage": ("lab_done", "care_now"),
    "suppression": ("lab_low", "lab_done"),
}


def compute_rollup_totals(cells: DataFrame) -> DataFrame:
    """Roll up totals by period, mechanism and element. ``depth`` 0 is the grand total."""
    keys = ("period", "attributeoptioncombo", "dataelement")
    site_totals = cells.groupBy(*keys, "orgunit").agg(
        count("*").alias("n_cells"), F.sum("value").alias("value")
    )
    return (
        site_totals.rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_cells").alias("n_cells"),
            count_distinct("orgunit").alias("n_sites"),
            total("value").alias("total"),
        )
        .select("depth", *keys, "n_cells", "n_sites", "total")
    )


def compute_site_totals(cells: DataFrame, element_combos: DataFrame) -> DataFrame:
    """Compute ``total`` per org unit, period and indicator, across all mechanisms and combos."""
    return (
        with_indicator(cells, element_combos)
        .groupBy("orgunit", "period", "indicator")
        .agg(total("value").alias("total"))
    )


def aggregate_by_geography(
    cells: DataFrame,
    element_combos: DataFrame,
    org_units: DataFrame,
    org_levels: DataFrame,
) -> DataFrame:
    """Aggregate each indicator by country, planning area and community.

    Values reported above a level are included at that level under the id ``~``, so all three levels
    add up to the same total.
    """
    country_keys = ["period", "indicator", "country"]
    keys_by_level = {
        "community": [*country_keys, "psnuuid", "communityuid"],
        "psnu": [*country_keys, "psnuuid"],
        "country": country_keys,
    }
    geography = (
        resolve_org_unit_geography(org_units, org_levels)
        .where("placed")
        .select("orgunit_uid", "regionorcountry_name", "psnuuid", "communityuid")
        .toDF("orgunit", "country", "psnuuid", "communityuid")
    )
    return (
        compute_site_totals(cells, element_combos)
        .join(lookup(geography), "orgunit")
        .groupingSets(list(keys_by_level.values()), *keys_by_level["community"])
        .agg(
            get(lit(list(keys_by_level)), bit_count(grouping_id())).alias("geo_level"),
            count("*").alias("n_sites"),
            total("total").alias("total"),
        )
        .select(
            "period",
            "indicator",
            "geo_level",
            *keys_by_level["community"][2:],
            "n_sites",
            "total",
        )
    )


def pivot_by_quarter(cells: DataFrame, element_combos: DataFrame) -> DataFrame:
    """Pivot cells to the published dataset layout: a row per fiscal year, a column per quarter."""
    keys = (
        "fiscal_year",
        "orgunit",
        "attributeoptioncombo",
        "dataelement",
        "categoryoptioncombo",
    )
    quarter_aggs = {
        f"qtr{quarter}": F.max(when(fiscal_quarter("index") == quarter, col("value")))
        for quarter in (1, 2, 3, 4)
    }
    pivoted = (
        cells.where(is_quarter("period"))
        .withColumn("index", quarter_index("period"))
        .withColumn("fiscal_year", fiscal_year("index"))
        .groupBy(*keys)
        .agg(
            *[expr.alias(name) for name, expr in quarter_aggs.items()],
            total("value").alias("cumulative"),
        )
    )
    return (
        with_indicator(pivoted, element_combos, "left")
        .join(lookup(parse_age_and_sex(element_combos)), "categoryoptioncombo", "left")
        .select(*keys, "indicator", "age_band", "sex", *quarter_aggs, "cumulative")
    )


def compute_indicator_trends(cells: DataFrame, element_combos: DataFrame) -> DataFrame:
    """Compare each mechanism's indicators with prior-quarter, year-ago and year-to-date totals."""
    series_keys = ("attributeoptioncombo", "indicator")
    series_window = Window.partitionBy(*series_keys).orderBy("index")
    ytd_window = Window.partitionBy(*series_keys, fiscal_year("index")).orderBy("index")

    def lag_total(n_quarters: int) -> Column:
        return F.max("total").over(series_window.rangeBetween(-n_quarters, -n_quarters))

    return (
        with_indicator(cells.where(is_quarter("period")), element_combos)
        .groupBy(*series_keys, "period")
        .agg(total("value").alias("total"))
        .withColumn("index", quarter_index("period"))
        .withColumns({"previous_total": lag_total(1), "year_ago_total": lag_total(4)})
        .withColumn(
            "growth",
            safe_divide(col("total") - col("previous_total"), "previous_total"),
        )
        .withColumn("year_to_date", cast_to_total_type(F.sum("total").over(ytd_window)))
        .drop("index")
    )


def compute_cascade_ratios(cells: DataFrame, element_combos: DataFrame) -> DataFrame:
    """Compute the service cascade and its four ratios per period, mechanism and age/sex combo."""
    indicator = col("indicator")
    value = col("value")
    aggs = [
        total(when(indicator == name, value)).alias(name.lower())
        for name in CASCADE_INDICATORS
    ]
    return (
        with_indicator(cells, element_combos)
        .where(indicator.isin(*CASCADE_INDICATORS))
        .groupBy("period", "attributeoptioncombo", "categoryoptioncombo")
        .agg(*aggs)
        .withColumns(
            {name: safe_divide(*operands) for name, operands in CASCADE_RATIOS.items()}
        )
    )


def top_sites(
    cells: DataFrame, element_combos: DataFrame, org_units: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sites by total for each country, period and indicator.

    The group's subtotal row is ranked in the same window, ahead of the sites. Spark applies the
    rank limit in every task before the shuffle, so no task ever holds a whole country.
    """
    units = org_units.withColumnRenamed("orgunit_internal_id", "orgunit")
    countries = units.select("orgunit", "countryuid").dropna()
    group_keys = ["countryuid", "period", "indicator"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        isnotnull("orgunit"), desc("total"), "orgunit"
    )
    return (
        compute_site_totals(cells, element_combos)
        .join(lookup(countries), "orgunit")
        .groupingSets([[*group_keys, "orgunit"], group_keys], *group_keys, "orgunit")
        .agg(total("total").alias("total"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n + 1)
        .withColumn("share", safe_divide("total", first("total").over(rank_window)))
        .join(broadcast_if_small(units.select("orgunit", "orgunit_name")), "orgunit")
        .withColumn("site_rank", col("place") - 1)
        .select(*group_keys, "site_rank", "orgunit", "orgunit_name", "total", "share")
    )
