"""Load a folder of reference exports into the warehouse, one table per export type."""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators import exports
from tallyhouse.plans.reference_views import MATERIALIZED_VIEWS, VIEWS
from tallyhouse.scale.sizing import collect_bounded, distinct_labels
from tallyhouse.sources.csv_files import CsvFiles, quarantined
from tallyhouse.sources.storage import create_empty_df, run_concurrently
from tallyhouse.sources.stored_exports import (
    RAW_VALUES_COLUMN,
    FISCAL_YEAR_PARTITIONING,
)
from tallyhouse.sources.warehouse import Warehouse, TableWrite

logger = logging.getLogger(__name__)

DATASETS_TABLE = "datasets"
QUARANTINE_TABLE = "ragged_records"
EXPORT_TABLES = (*exports.TABLE_BY_FILENAME_PHRASE.values(), exports.UNKNOWN_TABLE)

# Maximum precision, in digits, of a double and a decimal.
_DOUBLE_DIGITS, _DECIMAL_DIGITS = 15, 38
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "date": DateType(),
    "string": StringType(),
}

_MANIFEST_SCHEMA = """
    tablename string, fiscal_year string, geolevel string, dataset string, column_name string,
    n_rows bigint, n_filled bigint"""


def load_references(
    spark: SparkSession, source_folder: object, warehouse: Warehouse, reset: bool = True
) -> None:
    """Load the CSV files in a folder, overwriting their target tables in one commit.

    With ``reset``, previously loaded tables of other export types are also dropped; tables owned by
    other jobs never are. Column types are inferred from all values in all files of an export type.
    If casting changes a value's string representation, the raw text is kept in ``_as_written``.
    Ragged records are quarantined in the ``ragged_records`` table. Each export is parsed once, and
    each table is partitioned by fiscal year.
    """
    files = CsvFiles.from_folder(spark, source_folder, where=exports.is_csv())
    classified_files = exports.classify_files(files).stored("tablename")
    table_col = col("tablename")
    quarantine_write = TableWrite(
        QUARANTINE_TABLE, quarantined(classified_files.raw_records()), "overwrite"
    )
    types_by_table, tables, quarantine_write = run_concurrently(
        spark,
        partial(_infer_storage_types, classified_files),
        partial(distinct_labels, classified_files.headers, table_col),
        partial(warehouse.stage, quarantine_write),
    )
    if not tables:
        if reset and any(table in warehouse for table in EXPORT_TABLES):
            raise FileNotFoundError(
                f"There are no exports in {source_folder} to reset with"
            )
        logger.warning(
            "There are no exports in %s; the warehouse is unchanged", source_folder
        )
        return

    def stage_table(table: str) -> TableWrite:
        typed_df = _cast_records(
            classified_files.where(table_col == table), table, types_by_table[table]
        )
        return warehouse.stage(
            _build_year_partitioned_write(table, typed_df, "overwrite")
        )

    writes = run_concurrently(spark, *[partial(stage_table, table) for table in tables])
    warehouse.commit(
        *writes,
        quarantine_write,
        drop=[*MATERIALIZED_VIEWS, *(EXPORT_TABLES if reset else ())],
    )
    if exports.UNKNOWN_TABLE in tables:
        logger.warning("Some exports could not be classified; see the table 'unknown'")


def run_references(
    spark: SparkSession, source_folder: object, warehouse: Warehouse, reset: bool = True
) -> None:
    """Run the reference job: call :func:`load_references`, then materialize the levels, country
    and mechanism views of the loaded data as tables with the same names."""
    load_references(spark, source_folder, warehouse, reset)
    view_writes = [
        _build_year_partitioned_write(name, VIEWS[name](warehouse), "overwrite")
        for name in MATERIALIZED_VIEWS
    ]
    warehouse.commit(*view_writes)


def append_results(files: CsvFiles, warehouse: Warehouse, mode: str = "append") -> None:
    """Write results exports of any schema to the ``datasets`` table, with all columns as strings."""
    result_files = exports.classify_files(
        files.where(exports.parse_table_from_filename() == DATASETS_TABLE)
    )
    column_types = dict.fromkeys(result_files.column_names(), StringType())
    warehouse.commit(
        _build_year_partitioned_write(
            DATASETS_TABLE,
            _cast_records(result_files, DATASETS_TABLE, column_types),
            mode,
        )
    )


def load_results_by_year(files: CsvFiles, warehouse: Warehouse) -> None:
    """Rebuild the ``datasets`` table one fiscal year at a time: overwrite once, then append."""
    result_files = files.where(exports.parse_table_from_filename() == DATASETS_TABLE)
    year_col = exports.parse_fiscal_year_from_filename()
    first_year, *remaining_years = distinct_labels(result_files.headers, year_col) or [
        None
    ]
    append_results(result_files.where(year_col == first_year), warehouse, "overwrite")
    for year in remaining_years:
        append_results(result_files.where(year_col == year), warehouse, "append")


def build_manifest(warehouse: Warehouse) -> DataFrame:
    """Return row counts and non-null counts per origin and column for the stored export tables."""
    tables = [table for table in EXPORT_TABLES if table in warehouse]
    manifest_dfs = [
        _build_table_manifest(table, warehouse.read(table).drop(RAW_VALUES_COLUMN))
        for table in tables
    ]
    return reduce(
        DataFrame.unionByName,
        manifest_dfs,
        create_empty_df(warehouse.spark, _MANIFEST_SCHEMA),
    )


def _build_year_partitioned_write(table: str, df: DataFrame, mode: str) -> TableWrite:
    """Build a write partitioned by fiscal year. Each export covers one year, so no shuffle is needed."""
    return TableWrite(table, df, mode, by=FISCAL_YEAR_PARTITIONING, shuffle=False)


def _get_origin_columns(table: str) -> list[str]:
    return [
        "fiscal_year",
        "geolevel",
        *(["dataset"] if table == DATASETS_TABLE else []),
    ]


def _infer_storage_types(files: CsvFiles) -> dict[str, dict[str, DataType]]:
    """Infer the storage types of each table's columns, listed in file order."""
    types_by_table: dict[str, dict[str, DataType]] = defaultdict(dict)
    column_profiles = collect_bounded(exports.infer_column_types(files))
    for profile in sorted(
        column_profiles, key=lambda row: (row.position, row.column_name)
    ):
        types_by_table[profile.tablename][profile.column_name] = _choose_storage_type(
            profile
        )
    return types_by_table


def _choose_storage_type(profile: Row) -> DataType:
    """Choose a column's Spark type, widening double to decimal, then string, to preserve precision."""
    if profile.column_type != "double":
        return _SPARK_TYPES[profile.column_type]
    precision = profile.whole_digits + profile.decimals
    if precision <= _DOUBLE_DIGITS:
        return DoubleType()
    if precision <= _DECIMAL_DIGITS:
        return DecimalType(precision, profile.decimals)
    logger.warning(
        "%s.%s needs %d digits, and is stored as text", *profile[:2], precision
    )
    return StringType()


def _cast_records(
    files: CsvFiles, table: str, column_types: dict[str, DataType]
) -> DataFrame:
    origin_columns = _get_origin_columns(table)
    data_columns = [
        name
        for name in column_types
        if name not in (*origin_columns, RAW_VALUES_COLUMN)
    ]
    schema = StructType(
        [StructField(name, column_types[name]) for name in data_columns]
    )
    records_df = files.records(data_columns).where("not ragged")
    records_df = records_df.withColumn("typed", col("fields").cast(schema))
    # Strings and dates round-trip unchanged, so only other types need their raw text preserved.
    lossy_columns = [
        name
        for name in data_columns
        if column_types[name] not in (StringType(), DateType())
    ]
    if not lossy_columns:
        return records_df.select(*origin_columns, "typed.*")
    raw_values = [
        nullif(col("fields")[name], col("typed")[name].cast("string"))
        for name in lossy_columns
    ]
    raw_value_map = map_from_arrays(lit(lossy_columns), array(*raw_values))
    differing_raw_values = map_filter(raw_value_map, lambda _, value: value.isNotNull())
    return records_df.select(
        *origin_columns, "typed.*", differing_raw_values.alias(RAW_VALUES_COLUMN)
    )


def _build_table_manifest(table: str, df: DataFrame) -> DataFrame:
    origin_columns = _get_origin_columns(table)
    data_columns = df.columns[len(origin_columns) :]
    # Source columns can have arbitrary names, so reference them by position.
    aliases = [f"column_{i}" for i in range(len(data_columns))]
    non_null_counts: Column = map_from_arrays(
        lit(data_columns).cast("array<string>"),
        array(*map(count, aliases)).cast("array<bigint>"),
    )
    return (
        df.toDF(*origin_columns, *aliases)
        .groupBy(*origin_columns)
        .agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
        .select(
            lit(table).alias("tablename"),
            "fiscal_year",
            "geolevel",
            (
                "dataset"
                if "dataset" in origin_columns
                else lit(None).cast("string").alias("dataset")
            ),
            "n_rows",
            explode("filled").alias("column_name", "n_filled"),
        )
        .where("n_filled > 0")
    )
