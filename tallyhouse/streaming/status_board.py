"""A streaming status board showing which mechanisms have reported for a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.intake import derive_reporting_status
from tallyhouse.operators.references import References
from tallyhouse.scale.sizing import lookup
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse, TableWrite
from tallyhouse.streaming import runner

BOARD_TABLE = "status_board"
# An append-only log of each mechanism's files, and per-mechanism file counts and received times.
FILES_TABLE = "files_received"
RECEIVED_TABLE = "mechanisms_received"

_FILE_KEYS = ["mech_uid", "file_id"]
_FILES_SCHEMA = "mech_uid string, file_id bigint"
_RECEIVED_SCHEMA = """
    mech_uid string, n_files bigint, first_received timestamp, last_received timestamp"""


def keep_board(
    stream: DataFrame,
    warehouse: Warehouse,
    references: References,
    expected_period: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that overwrites the status board after each micro-batch.

    Every expected mechanism is initially pending. A warehouse stores the board for only one period.
    """
    mechanisms_df = references.expectations.select(
        col("uid").alias("mech_uid"), "mech_shortname", "expected"
    ).distinct()

    def read_received_summary() -> DataFrame:
        return warehouse.read_or_empty(RECEIVED_TABLE, _RECEIVED_SCHEMA)

    def build_writes(batch_df: DataFrame) -> list[TableWrite]:
        incoming_df = materialize(
            batch_df.groupBy(*_FILE_KEYS).agg(*_build_received_time_aggs())
        )
        existing_df = warehouse.read_or_empty(FILES_TABLE, _FILES_SCHEMA)
        matched_df = existing_df.join(
            lookup(incoming_df), _FILE_KEYS, "left_semi"
        ).withColumn("n_files", lit(0))
        files_df = incoming_df.join(matched_df, _FILE_KEYS, "left").fillna(
            {"n_files": 1}
        )
        received_df = (
            read_received_summary()
            .unionByName(files_df.drop("file_id"))
            .groupBy("mech_uid")
            .agg(F.sum("n_files").alias("n_files"), *_build_received_time_aggs())
        )
        summary_write = warehouse.stage(
            TableWrite(RECEIVED_TABLE, received_df, "overwrite")
        )
        return [
            summary_write,
            TableWrite(
                FILES_TABLE, files_df.where("n_files = 1").select(*_FILE_KEYS), "append"
            ),
            TableWrite(
                BOARD_TABLE,
                _build_status_board(mechanisms_df, summary_write.rows),
                "overwrite",
            ),
        ]

    if BOARD_TABLE not in warehouse:
        initial_write = TableWrite(
            BOARD_TABLE, _build_status_board(mechanisms_df, read_received_summary())
        )
        warehouse.commit(initial_write, board_period=expected_period)
    elif (stored_period := warehouse.properties()["board_period"]) != expected_period:
        raise ValueError(f"{warehouse.root} holds the board of {stored_period}")

    input_stream = stream.where(col("expected_period") == expected_period).select(
        col("attributeoptioncombo").alias("mech_uid"),
        "file_id",
        col("received_at").alias("first_received"),
        col("received_at").alias("last_received"),
    )
    return runner.start(
        BOARD_TABLE, input_stream.dropna(), warehouse, build_writes, interval
    )


def _build_received_time_aggs() -> list[Column]:
    return [
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ]


def _build_status_board(mechanisms_df: DataFrame, received_df: DataFrame) -> DataFrame:
    return (
        mechanisms_df.join(received_df, "mech_uid", "left")
        .select(
            "mech_uid",
            "mech_shortname",
            derive_reporting_status(isnotnull("n_files"), col("expected")).alias(
                "status"
            ),
            zeroifnull("n_files").alias("n_files"),
            "first_received",
            "last_received",
        )
        .where("status is not null")
    )
