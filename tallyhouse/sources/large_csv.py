"""Read records from CSV files that are too large for a single task.

Quoted fields can contain line breaks, so Spark's multi-line CSV source reads each file in one task.
This module reads files in splits instead. A first pass computes one summary per split, from which
later scans derive line numbers without copying the file.

Only files with a line that ends inside quotes are materialized, and only the lines of multi-line
records are shuffled and merged. The resulting records match those of a whole-file read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions import csv
from tallyhouse.scale.sequences import choose_window_functions
from tallyhouse.scale.sizing import broadcast_if_small, lookup
from tallyhouse.sources.storage import materialize, pin_scan_partitions

_LINE_KEYS = ["file", "line_no"]


def assemble_records_from_splits(
    splits: DataFrame, dialect: csv.Dialect
) -> tuple[DataFrame, DataFrame]:
    """Return all records of a text scan, and each file's first record with its ``modified_at``.

    ``line_no`` is the line on which a record starts.
    """
    scanned_lines = pin_scan_partitions(
        splits.drop("size").withColumn("serial", monotonically_increasing_id())
    )
    split_stats = materialize(_summarise_splits(scanned_lines, dialect))
    split_key = xxhash64("file", "split_start").alias("split")
    offsets = lookup(split_stats.select(split_key, "shift", "has_open_quote"))
    lines = scanned_lines.select("*", split_key).join(offsets, "split")
    lines = lines.withColumn("line_no", col("serial") + col("shift"))

    columns = [*_LINE_KEYS, "text", "modified_at"]
    records = lines.where("not has_open_quote").select(columns)
    first_records = split_stats.where("not has_open_quote and line_no = 1").select(
        columns
    )
    if not split_stats.where("has_open_quote").isEmpty():
        candidate_lines = lines.where("has_open_quote").select(columns)
        candidate_lines = materialize(
            candidate_lines.withColumn("quoting", dialect.quoting_of("text"))
        )
        merged_records = _merge_multiline_records(candidate_lines)
        all_have_open_quote = split_stats.where("not has_open_quote").isEmpty()
        records = (
            merged_records
            if all_have_open_quote
            else records.unionByName(merged_records)
        )
        first_records = first_records.unionByName(merged_records.where("line_no = 1"))
    line = csv.strip_line_ending("text").alias("line")
    return records.select(*_LINE_KEYS, line), first_records.select(
        *_LINE_KEYS, line, "modified_at"
    )


def _summarise_splits(scanned_lines: DataFrame, dialect: csv.Dialect) -> DataFrame:
    """Return each split's first line and ``shift``, the offset from ``serial`` to line number."""
    file_window = Window.partitionBy("file")
    lines_before = F.sum("n_lines").over(file_window.orderBy("split_start")) - col(
        "n_lines"
    )
    return (
        scanned_lines.groupBy("file", "split_start")
        .agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            min_by("text", "serial").alias("text"),
            count_if(dialect.quoting_of("text")["opens"]).alias("n_opening"),
            # Including collect_set lets Spark aggregate a string without sorting all the lines.
            collect_set("modified_at")[0].alias("modified_at"),
        )
        .withColumn("line_no", lines_before + 1)
        .withColumn("shift", col("line_no") - col("first_serial"))
        .withColumn("has_open_quote", F.sum("n_opening").over(file_window) > 0)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multi-line record into its first line. Other lines are unchanged."""
    multiline_keys = broadcast_if_small(
        materialize(_find_multiline_record_lines(lines))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    multiline_records = (
        lines.join(multiline_keys, _LINE_KEYS)
        .groupBy("file", "modified_at", "first_line")
        .agg(array_join(sorted_lines["text"], "\n"))
        .toDF("file", "modified_at", "line_no", "text")
    )
    single_line_records = lines.join(multiline_keys, _LINE_KEYS, "left_anti").select(
        *multiline_records.columns
    )
    return single_line_records.union(materialize(multiline_records))


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Map each line of a multi-line record to that record's ``first_line``.

    A quoted field continues past a line only if the next line with an unescaped quote closes it.
    The quote state after a line can depend on whether the line started inside a field. Each line
    therefore resets, preserves or toggles the state, so running sums are enough to compute it.
    """
    quote_lines = materialize(
        lines.where("quoting is not null").select(*_LINE_KEYS, "quoting.*")
    )
    file_window = choose_window_functions(quote_lines, ["file"], ["line_no"])
    quote_lines = file_window.next(
        quote_lines, "last_line", when(col("closes"), col("line_no"))
    )
    resets_state = expr("last_line is null or opens = reopens")
    quote_lines = file_window.running_sum(
        quote_lines, "stretch", resets_state.cast("int")
    )
    quote_lines = materialize(
        quote_lines.where("last_line is not null and (opens or reopens)")
    )

    segment_window = choose_window_functions(
        quote_lines, ["file", "stretch"], ["line_no"]
    )
    fields = segment_window.running_sum(quote_lines, "turns", col("opens").cast("int"))
    fields = materialize(fields.where("turns % 2 = 1").select(*_LINE_KEYS, "last_line"))

    # A field that starts on the line where the previous field ends belongs to the same record.
    file_window = choose_window_functions(fields, ["file"], ["line_no"])
    fields = file_window.previous(fields, "previous_end", "last_line")
    continues_record = equal_null("previous_end", "line_no")
    return (
        file_window.running_sum(fields, "record", (~continues_record).cast("int"))
        .groupBy("file", "record")
        .agg(
            F.min("line_no").alias("first_line"), F.max("last_line").alias("last_line")
        )
        .withColumn("line_no", explode(sequence("first_line", "last_line")))
        .select(*_LINE_KEYS, "first_line")
    )
