"""Line-level deduplication across documents, using only built-in DataFrame functions.

Boilerplate such as menus, signatures and disclaimers recurs across a corpus, and a model would
memorise it. Texts are scanned twice. The first scan explodes them into a narrow table of line
hashes for counting and matching. The second rebuilds each text from its remaining lines.

Full texts are shuffled at most once, to join with the line positions. To avoid skew, very common
lines are pre-aggregated within each task and joined by broadcast, as are heavily duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.hot_keys import skew_aware_join, hot_among, find_hot_keys
from tallyhouse.llm.sieve import split_by_bloom_filter, temp_column_name
from tallyhouse.sources.storage import materialize, run_concurrently

MIN_DOCUMENTS = 10
MIN_LENGTH = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs_df: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line ASCII-lowercased and trimmed of ASCII
    whitespace. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` rows, every occurrence is dropped, even the first. Other lines are unchanged.

    A null or empty text counts as one empty line and is returned as an empty string. Long texts
    are not truncated. Every row counts as a document and is preserved, including duplicates and
    null IDs. Empty input gives an empty result. Other columns pass through regardless of name,
    except ``n_lines`` and ``n_dropped``, which are overwritten.
    """
    lines_df = materialize(hash_lines(docs_df, min_length))
    drop_positions_df, hot_row_keys = run_concurrently(
        docs_df.sparkSession,
        lambda: materialize(_positions_to_drop(lines_df, min_documents)),
        lambda: find_hot_keys(lines_df.where("opens_row"), "row_name"),
    )

    key_col = temp_column_name()
    dropped_col = temp_column_name()
    lines_col = temp_column_name()
    keyed_df = docs_df.withColumn(key_col, _row_key())
    joined_df = skew_aware_join(
        keyed_df,
        drop_positions_df.toDF(key_col, dropped_col),
        key_col,
        "left",
        hot_row_keys,
    )
    n_lines = size(lines_col)
    keep_positions = array_except(sequence(lit(0), n_lines - 1), dropped_col)
    cleaned_text = array_join(
        transform(keep_positions, lambda position: get(lines_col, position)), "\n"
    )
    output_columns = {
        "text": when(isnull(dropped_col), corpus.text_or_empty()).otherwise(
            cleaned_text
        ),
        "n_lines": n_lines.cast("long"),
        "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
    }
    return (
        joined_df.withColumn(lines_col, split(corpus.text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(key_col, dropped_col, lines_col)
    )


def find_common_lines(
    docs_df: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each ``key`` :func:`drop_common_lines` would drop, with ``n_documents`` and ``n_lines``.

    Use this to preview the effect of a threshold. Only hashes are aggregated, and each key's text
    is then fetched from one row containing it. Edge cases match :func:`drop_common_lines`.
    """
    locations_df = (
        _select_common_lines(
            materialize(hash_lines(docs_df, min_length)), min_documents
        )
        .groupBy("high", "low", "n_documents", col("count").alias("n_lines"))
        .agg(F.min(struct("row_name", "position")).alias("first"))
        .groupBy("first.row_name")
        .agg(
            collect_list(struct("first.position", "n_documents", "n_lines")).alias(
                "places"
            )
        )
    )
    locations_df = materialize(locations_df)
    texts_df = docs_df.select(_row_key().alias("row_name"), "text")
    key_hash = xxhash64("row_name")
    candidates_df, _ = split_by_bloom_filter(
        texts_df, key_hash, locations_df.select(key_hash.alias("hash"))
    )
    return (
        candidates_df.distinct()
        .join(locations_df, "row_name")
        .withColumn("keys", _line_keys())
        .select("keys", inline("places"))
        .select(get("keys", "position").alias("key"), "n_documents", "n_lines")
    )


def hash_lines(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``row_name``, ``position`` and a 128-bit hash for each line key meeting ``min_length``.

    ``first_in_row`` flags one line per distinct key in a document, and ``opens_row`` flags one line
    per document. A document with no qualifying lines still yields one row, with null line fields.
    """

    def build_entry(key: Column, position: Column) -> Column:
        # At a trillion lines, a single 64-bit hash would produce collisions with common lines.
        hashes = [xxhash64(lit(salt), key).alias(salt) for salt in ("high", "low")]
        return when(
            length(key) >= min_length, struct(*hashes, position.alias("position"))
        )

    # Sort by hash so that duplicate lines within a document are adjacent.
    entries = sort_array(array_compact(transform(_line_keys(), build_entry)))
    line = col("line")
    previous = get("entries", col("rank") - 1)
    is_duplicate = previous["high"].eqNullSafe(line["high"]) & previous[
        "low"
    ].eqNullSafe(line["low"])
    return (
        docs_df.select(_row_key().alias("row_name"), entries.alias("entries"))
        .select("*", posexplode_outer("entries").alias("rank", "line"))
        .select(
            "row_name",
            "line.*",
            (~is_duplicate).alias("first_in_row"),
            (zeroifnull("rank") == 0).alias("opens_row"),
        )
    )


def _line_keys() -> Column:
    """Return each line's deduplication key: the line ASCII-lowercased and trimmed."""
    lowered = split(corpus.fast_ascii_lower(corpus.text_or_empty()), "\n")
    return transform(lowered, lambda line: btrim(line, lit(WHITE_SPACE)))


def _positions_to_drop(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the positions of common lines for each ``row_name`` that has any."""
    return (
        _select_common_lines(lines_df, min_documents)
        .groupBy("row_name")
        .agg(collect_set("position"))
    )


def _select_common_lines(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the lines with common keys, plus each key's ``n_documents`` and line ``count``."""
    common_keys_df = materialize(
        lines_df.where("position is not null")
        .groupBy("high", col("low").alias("common_low"))
        .agg(count_if("first_in_row").alias("n_documents"), count("*").alias("count"))
        .where(col("n_documents") >= min_documents)
    )
    return skew_aware_join(
        lines_df, common_keys_df, "high", hot=hot_among(common_keys_df, "high")
    ).where("low = common_low")


def _row_key() -> Column:
    """Build the row's join key. Including the ID spreads duplicate texts across partitions."""
    return corpus.hash_key(corpus.doc_id(), corpus.text_hash())
