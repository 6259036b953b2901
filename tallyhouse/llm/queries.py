"""Predefined queries that each apply one operator to the corpus in a directory.

Each takes a SparkSession and a directory containing the Parquet tables ``documents``, ``pages``,
``labels``, ``embeddings`` and ``benchmark``. Where a result can be expressed in SQL, a constant
next to the query holds the DuckDB equivalent.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from tallyhouse.llm import (
    bpe,
    corpus,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    language_model,
    lexical_search,
    licenses,
    line_dedup,
    quality,
    sharding,
    simhash,
    whitening,
)
from tallyhouse.sources.storage import create_scratch_folder

N_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
# Fold counts for language ID and the language model, and the fold held out from training.
LANGUAGE_FOLDS = 4
MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
# Scale and zero point used to quantise embeddings to integers for comparison.
STEPS_PER_UNIT, ZERO_STEP = 64, 1_000_000


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.repartition_if_small(corpus.read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained for that group."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "text_hash"
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(tidy) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy
      FROM documents)
WINDOW copies AS (PARTITION BY tidy)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its connected component's smallest id."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return components.select("doc_id", fingerprint_hex, "component_id")


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = N_SHARDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and list each shard's contents.

    ``slot`` is a document's position within its shard. Virtual slots are rebalanced across shards
    by byte size, so ``grown_shard`` cannot be derived from the id alone and is always null.
    """
    base_dir = output_dir or create_scratch_folder(spark, "shards")
    sharder = sharding.Sharder(spark, f"{base_dir}/slot_map")
    version_dir = f"{base_dir}/version-{sharder.slot_map().version + 1}"
    return sharder.write(
        _read_documents(spark, data_dir), n_shards, version_dir
    ).select(
        corpus.doc_id(),
        sharding.record_size(),
        crc32(corpus.text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document.

    The base columns count only exact matches of the three plain licence names. ``labels`` lists
    every detected notice, ``score`` is the highest similarity (0 if there is no match), and
    ``spans`` holds the match positions.
    """

    def join_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    names = [notice.phrase for notice in licenses.LICENSE_NAMES]
    spans = col("spans")
    base_spans = F.filter(
        spans, lambda span: span.phrase.isin(names) & (span.edits == 0)
    )
    return licenses.find_notices(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        join_labels(base_spans).alias("base_labels"),
        join_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
        to_json(spans).alias("spans"),
    )


EXACT_LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM worded),
places AS (
    SELECT doc_id, word_no, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
             AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY word_no) QUALIFY label IS NOT NULL)
SELECT doc_id, len(any_value(words)) AS n_words, count(label) AS n_base,
       min(word_no) AS first_word, max(word_no) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not ``held_out``."""
    held_out = corpus.assign_fold(LANGUAGE_FOLDS).eqNullSafe(HELD_OUT_FOLD)
    predictions = language_id.identify_languages(
        _read_documents(spark, data_dir), ~held_out
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, training on those that are not ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = corpus.assign_fold(MODEL_FOLDS).eqNullSafe(HELD_OUT_FOLD)
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a benchmark passage."""
    benchmark = corpus.read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark
    )


def load_word_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_codec(spark, f"{base_dir}/{TOKENIZER_FILE}")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``ids_sha256``, and replace ``decoded`` with ``decoded_sha256``."""
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_word_codec(spark, tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, data_dir), codec, decoded=True)
    return with_token_digests(encoded).drop("token_ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = corpus.repartition_if_small(corpus.read_table(spark, data_dir, "pages"))
    texts = html_text.extract_main_text(pages.select("page_id", "url", "html"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality scores and its ``kept`` and ``toxic`` flags."""
    labels = corpus.read_table(spark, data_dir, "labels")
    return quality.score_quality(_read_documents(spark, data_dir), labels).drop(
        "text_hash"
    )


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines from each document.

    Returns the total and dropped line counts and a digest of the remaining text.
    """
    cleaned = line_dedup.drop_common_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


WITHOUT_COMMON_LINES_SQL = r"""
WITH cut AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM cut)),
verdicts AS (
    SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), ''))
           AS kept_sha256
FROM keyed JOIN verdicts USING (key) GROUP BY doc_id
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's ``whitened`` value for each principal ``component`` (1-based).

    Values are first quantised by rounding down, and the model is fitted on the ``n`` distinct
    quantised vectors. Rows that cannot be whitened, or whose quantised values overflow a long, are
    dropped. ``deviation`` is exactly ``(n * distance from the mean) ** 2``, or null if that
    overflows a long. ``explained`` is the component's explained variance ratio, and
    ``identity_error`` measures how far the output covariance is from the identity matrix.
    """

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * STEPS_PER_UNIT
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + ZERO_STEP)

    embeddings = corpus.read_table(spark, data_dir, "embeddings")
    quantised = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("steps")
    )
    result = whitening.whiten(quantised, "steps")
    moments = result.model.moments
    n = lit(moments.n).cast("long")
    sums = from_json(lit(json.dumps(moments.sums)), "array<long>")
    diffs = zip_with(
        "steps", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    variance_ratios = lit(result.model.explained.tolist()).cast("array<double>")
    return (
        result.rows.select("vec_id", "whitened", deviation.alias("deviation"))
        .select("vec_id", "deviation", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(variance_ratios, "pos").alias("explained"),
            lit(result.identity_error()).alias("identity_error"),
        )
    )


SQUARED_DEVIATIONS_SQL = """
WITH stepped AS (
    SELECT vec_id, list_transform(embedding, lambda c: floor(64 * c::DOUBLE)::BIGINT + 1000000) AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)),
entries AS (SELECT vec_id, x, unnest(x) AS entry, unnest(range(len(x))) AS dimension FROM stepped),
sums AS (
    SELECT dimension, count(*) AS n, sum(entry) AS total
    FROM (SELECT DISTINCT x, dimension, entry FROM entries) GROUP BY dimension)
SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
FROM entries JOIN sums USING (dimension) GROUP BY vec_id, n
"""


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, using the item as a search query."""
    benchmark = corpus.read_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(_read_documents(spark, data_dir), benchmark)


_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""
BEST_DOCUMENTS_PER_ITEM_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL),
whole AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM counts),
parts AS (
    SELECT doc_id, term, tf,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
           10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * n_docs // n_terms AS m
    FROM counts, whole),
scores AS (
    SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m))) AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} FROM benchmark) JOIN parts USING (term) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
