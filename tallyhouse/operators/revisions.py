"""Change history of submitted values across corrections and resubmissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_format,
    desc,
    equal_null,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import cast_to_total_type, total
from tallyhouse.layout import (
    ARRIVAL_ORDER,
    CELL_IDS,
    DELIVERY_ORDER,
    FLAT_COLUMNS,
    REPORT_IDS,
)
from tallyhouse.operators.cells import has_all_ids, select_valid_rows
from tallyhouse.scale.sequences import WindowFunctions, RangePartitionedWindowFunctions
from tallyhouse.scale.sizing import lookup
from tallyhouse.scale.skew import (
    colocate,
    build_hot_key_condition,
    newest,
    optimize_sort_keys,
)


def filter_site_report_rows(flat_rows: DataFrame) -> DataFrame:
    """Keep rows that have a complete site report key and match their file's expected period."""
    return flat_rows.where(
        "period = expected_period and orgunit is not null and attributeoptioncombo is not null"
    ).select("file_id", "line_no", "received_at", *FLAT_COLUMNS)


def diff_resubmissions(flat_rows: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed by each site report's latest delivery."""
    rows = filter_site_report_rows(flat_rows).where(has_all_ids())
    recency_window = Window.partitionBy(*REPORT_IDS).orderBy(*map(desc, DELIVERY_ORDER))
    last_two_deliveries = (
        rows.select(*REPORT_IDS, *DELIVERY_ORDER)
        .distinct()
        .withColumn("recency", row_number().over(recency_window))
        .where("recency <= 2")
        .withColumn(
            "other_file_id",
            coalesce(
                lead("file_id").over(recency_window),
                lag("file_id").over(recency_window),
            ),
        )
        .where("other_file_id is not null")
    )
    is_latest = col("recency") == 1

    def get_last_entry(in_delivery: Column) -> Column:
        return F.max(when(in_delivery, struct("line_no", "value")))

    def get_file_id(in_delivery: Column) -> Column:
        return when(in_delivery, col("file_id")).otherwise(col("other_file_id"))

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~equal_null("old.value", "new.value"), "changed")
    )
    return (
        rows.join(lookup(last_two_deliveries), [*REPORT_IDS, *DELIVERY_ORDER])
        .withColumns(
            {
                "old_file_id": get_file_id(~is_latest),
                "new_file_id": get_file_id(is_latest),
            }
        )
        .groupBy(*CELL_IDS, "old_file_id", "new_file_id")
        .agg(
            get_last_entry(~is_latest).alias("old"),
            get_last_entry(is_latest).alias("new"),
        )
        .select(
            *CELL_IDS,
            change_type.alias("change"),
            col("old.value").alias("old_value"),
            col("new.value").alias("new_value"),
            "old_file_id",
            "new_file_id",
        )
        .where("change is not null")
    )


def cell_history(flat_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cell values, with version numbers and validity intervals."""
    rows = select_valid_rows(flat_rows)
    is_hot_key = build_hot_key_condition(flat_rows, REPORT_IDS)
    non_skewed_rows = rows if is_hot_key is None else rows.where(~is_hot_key)
    history = _versions(non_skewed_rows.repartition(*REPORT_IDS), WindowFunctions)
    if is_hot_key is None:
        return history
    return history.unionByName(
        _versions(rows.where(is_hot_key).distinct(), RangePartitionedWindowFunctions)
    )


def _versions(rows: DataFrame, window_cls: type[WindowFunctions]) -> DataFrame:
    cell_hash, *_ = optimize_sort_keys(CELL_IDS, REPORT_IDS)
    cell_window = window_cls(["cell_hash", *CELL_IDS], ARRIVAL_ORDER)
    rows = cell_window.previous(
        rows.withColumn("cell_hash", cell_hash), "before", "value"
    )
    changes = cell_window.rank(rows.where(~equal_null("before", "value")), "version")
    return cell_window.next(changes, "valid_to", "received_at").select(
        *CELL_IDS,
        col("version").cast("int").alias("version"),
        "value",
        "file_id",
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def totals_as_received(flat_rows: DataFrame) -> DataFrame:
    """Compute month-end totals per mechanism and element, for each month their rows arrived in.

    Each cell contributes one delta per month, and the totals are running sums of those deltas.
    This avoids rescanning rows from earlier months.
    """
    rows = colocate(select_valid_rows(flat_rows), "orgunit")
    rows_with_month = rows.withColumn("month", trunc(utc_date("received_at"), "month"))
    cell_window = Window.partitionBy(*optimize_sort_keys(CELL_IDS, REPORT_IDS)).orderBy(
        "month"
    )
    group_keys = ("period", "attributeoptioncombo", "dataelement")
    cumulative_window = Window.partitionBy(*group_keys).orderBy("month")
    return (
        newest(
            rows_with_month, [*CELL_IDS, "month"], ARRIVAL_ORDER, together=REPORT_IDS
        )
        .withColumn("earlier", lag("value").over(cell_window))
        .groupBy(*group_keys, "month")
        .agg(
            count_if(isnull("earlier")).alias("n_new"),
            total(col("value") - zeroifnull("earlier")).alias("net_change"),
        )
        .select(
            *group_keys,
            date_format("month", "yyyy-MM").alias("received_month"),
            F.sum("n_new").over(cumulative_window).alias("n_cells"),
            cast_to_total_type(F.sum("net_change").over(cumulative_window)).alias(
                "total"
            ),
            "net_change",
        )
    )
