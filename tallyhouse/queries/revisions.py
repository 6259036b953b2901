"""Queries for the revision history of submitted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import revisions
from tallyhouse.queries.defaults import get_warehouse
from tallyhouse.queries.shared_sql import HAS_IDS_SQL, ID_COLUMNS_SQL, USABLE_ROWS_CTE
from tallyhouse.sources.tables import Tables


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells added, removed or changed in each site report's latest resubmission."""
    return revisions.diff_resubmissions(Tables(spark, data_dir)["flat_rows"])


RESUBMISSION_CHANGES_SQL = f"""
WITH entries AS (
    SELECT *, dense_rank() OVER (PARTITION BY period, orgunit, attributeoptioncombo
                                 ORDER BY received_at DESC, file_id DESC) AS recency
    FROM flat_rows WHERE {HAS_IDS_SQL} AND period = expected_period
    QUALIFY row_number() OVER (PARTITION BY {ID_COLUMNS_SQL}, received_at, file_id ORDER BY line_no DESC) = 1),
resubmitted AS (
    SELECT period, orgunit, attributeoptioncombo, max(file_id) FILTER (recency = 2) AS old_file_id,
           max(file_id) FILTER (recency = 1) AS new_file_id
    FROM entries GROUP BY ALL HAVING max(recency) > 1),
compared AS (
    SELECT {ID_COLUMNS_SQL},
           CASE WHEN o.recency IS NULL THEN 'added' WHEN n.recency IS NULL THEN 'removed'
                WHEN o.value IS DISTINCT FROM n.value THEN 'changed' END AS change,
           o.value AS old_value, n.value AS new_value
    FROM (FROM entries WHERE recency = 2) o
    FULL JOIN (FROM entries WHERE recency = 1) n USING ({ID_COLUMNS_SQL}))
SELECT * FROM compared JOIN resubmitted USING (period, orgunit, attributeoptioncombo)
WHERE change IS NOT NULL"""


def cell_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each cell's values."""
    warehouse = get_warehouse(spark, output_dir)
    history = revisions.cell_history(Tables(spark, data_dir)["flat_rows"])
    warehouse.write("cell_history", history, "overwrite")
    return warehouse.read("cell_history")


CELL_HISTORY_SQL = f"""
WITH {USABLE_ROWS_CTE},
starts AS (
    SELECT * FROM usable QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY {ID_COLUMNS_SQL} ORDER BY received_at, file_id, line_no))
SELECT {ID_COLUMNS_SQL}, (row_number() OVER arrival)::INT AS version, value, file_id,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM starts WINDOW arrival AS (PARTITION BY {ID_COLUMNS_SQL} ORDER BY received_at, file_id, line_no)"""


def totals_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mechanism's totals as of the end of each month in which rows were received."""
    return revisions.totals_as_received(Tables(spark, data_dir)["flat_rows"])


TOTALS_AS_RECEIVED_SQL = f"""
WITH {USABLE_ROWS_CTE},
dated AS (SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS came FROM usable),
known_by_then AS (
    SELECT received_month, dated.*
    FROM (SELECT DISTINCT period, attributeoptioncombo, dataelement, came AS received_month
          FROM dated)
    JOIN dated USING (period, attributeoptioncombo, dataelement) WHERE came <= received_month
    QUALIFY row_number() OVER (PARTITION BY {ID_COLUMNS_SQL}, received_month
                               ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1),
totals AS (
    SELECT period, attributeoptioncombo, dataelement, received_month, count(*) AS n_cells,
           sum(value)::DECIMAL(28, 4) AS total
    FROM known_by_then GROUP BY ALL)
SELECT *, (total - lag(total, 1, 0) OVER (PARTITION BY period, attributeoptioncombo, dataelement
                                          ORDER BY received_month))::DECIMAL(28, 4) AS net_change
FROM totals"""
