"""A persisted register of each patient's latest valid record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from tallyhouse.functions.dates import date_to_quarter
from tallyhouse.operators import cohort
from tallyhouse.plans.merges import build_quarter_key_partition, quarantine
from tallyhouse.sources.warehouse import Warehouse, TableWrite

REGISTER_TABLE = "patients"
UNUSABLE_ROWS_TABLE = "unusable_patient_rows"


def merge_patient_lists(warehouse: Warehouse, patient_rows: DataFrame) -> None:
    """Merge complete lists into the register in one idempotent, order-independent commit.

    Each list repeats most patients, so the register is overwritten rather than updated
    incrementally. Rows without an id or a valid status are deduplicated and quarantined.
    """
    is_valid = isnotnull("patient_id") & cohort.has_study_status()
    records = (
        cohort.study_cohort(patient_rows.where(is_valid), "list_date", "row_id")
        .withColumn("first_listed", col("list_date"))
        .withColumnRenamed("list_date", "last_listed")
    )
    if REGISTER_TABLE in warehouse:
        records = warehouse.read(REGISTER_TABLE).unionByName(records)

    attribute_cols = [
        name for name in cohort.COHORT_NAMES.values() if name != "patient_uuid"
    ]
    register = (
        records.groupBy("patient_uuid")
        .agg(
            F.max(struct("last_listed", "row_id", *attribute_cols)).alias("newest"),
            F.min("first_listed").alias("first_listed"),
        )
        .select("patient_uuid", "first_listed", "newest.*")
    )
    invalid_rows = patient_rows.where(~is_valid)
    partition = build_quarter_key_partition(
        warehouse, date_to_quarter("list_date"), "row_id"
    )
    warehouse.commit(
        TableWrite(REGISTER_TABLE, register, "overwrite"),
        quarantine(
            warehouse,
            UNUSABLE_ROWS_TABLE,
            invalid_rows,
            invalid_rows.columns,
            partition,
        ),
    )


def read_register(warehouse: Warehouse) -> DataFrame:
    """Read each patient's study columns and the dates they were first and last listed."""
    columns = (*cohort.COHORT_NAMES.values(), "first_listed", "last_listed")
    return warehouse.read(REGISTER_TABLE).select(*columns)
