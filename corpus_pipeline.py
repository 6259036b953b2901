"""Training corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of its input rows
and preserves all columns, regardless of their names.

Null text is treated as empty and a null ``doc_id`` sorts last. The deduplication stages keep one
copy of duplicate rows; the other stages give each copy the same result. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    bpe,
    corpus,
    decontamination,
    exact_dedup,
    quality,
    queries,
    simhash,
)
from tallyhouse.sources.storage import (
    create_scratch_folder,
    short_lived_scratch,
    write_table,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on the documents and labels."""
    return quality.drop_low_quality(docs, corpus.read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return queries.with_token_digests(
        bpe.encode(docs, queries.load_word_codec(spark), decoded=True)
    )


STAGES = [
    ("quality_filter", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    scratch_dir = create_scratch_folder(spark, "pipeline")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_scratch():
            docs = write_table(
                stage(spark, corpus.repartition_if_small(docs), sf_dir),
                scratch_dir / name,
            )
    return docs
