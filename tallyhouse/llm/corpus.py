"""Helpers for reading a corpus and filtering its rows by an operator's keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.text import ascii_lower
from tallyhouse.llm.sieve import split_by_bloom_filter, temp_column_name
from tallyhouse.sources.storage import Location, materialize

# Parquet is split by row group, and a file below this size rarely has more than one.
ROW_GROUP_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet((Location(spark, folder) / f"{name}.parquet").literal)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism only if the input is a single small file."""
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if size_bytes > ROW_GROUP_BYTES or len(df.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text so that rows sharing a ``doc_id`` each get the decision for their own text."""
    return xxhash64(text_or_empty()).alias("text_hash")


def hash_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns as a non-null string join key."""
    return concat_ws("-", *[F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2)])


def fast_ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using Spark's much faster ``lower`` for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def sample_by_hash(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key_cols``; keep all rows if within the limit.

    Rows are pre-filtered so that the task applying the limit receives only about ``max_rows``.
    """
    sample_key = uniform_hash(*key_cols)
    return (
        df.where(sample_key * df.count() < max_rows).orderBy(sample_key).limit(max_rows)
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by ``doc_id``. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally."""
    return f"`{name.replace('`', '``')}`"


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``text_hash``.

    Only candidate rows that match a Bloom filter may be shuffled; the rest bypass the join.
    """
    key_col = temp_column_name()
    keys = materialize(
        exclusions.select(struct("doc_id", "text_hash").alias(key_col)).distinct()
    )
    candidates, unmatched = _split_candidate_documents(docs, keys, key_col)
    return unmatched.union(candidates.join(keys, key_col, "anti").drop(key_col))


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` and ``text_hash`` marked as ``kept``.

    ``decisions`` must have one row per input row. Rows with the same id and text are deduplicated
    by keeping the one whose other columns sort first. As in :func:`exclude_documents`, rows that
    do not match the Bloom filter are kept without a shuffle.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    flagged_keys = materialize(
        decisions.groupBy(struct("doc_id", "text_hash").alias(key_col))
        .agg(count("*").alias("n_rows"), bool_or("kept").alias("kept"))
        .where("n_rows > 1 or not kept")
    )
    candidates, unmatched = _split_candidate_documents(docs, flagged_keys, key_col)
    sort_cols = [quote_identifier(name) for name in docs.columns if name != "text"]
    window = Window.partitionBy(key_col).orderBy(to_json(struct(*sort_cols)))
    deduped = candidates.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) == 1
    )
    return unmatched.union(
        deduped.join(flagged_keys.where("not kept"), key_col, "anti").drop(
            key_col, rank_col
        )
    )


def _split_candidate_documents(
    docs: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``keys``, with ``key_col`` added, and the rest."""
    doc_key = struct(doc_id(), text_hash())
    candidates, unmatched = split_by_bloom_filter(
        docs, xxhash64(doc_key), keys.select(xxhash64(key_col).alias("hash"))
    )
    return candidates.withColumn(key_col, doc_key), unmatched
