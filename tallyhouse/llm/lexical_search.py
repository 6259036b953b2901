"""Exact BM25 ranking of all documents for a set of queries.

Queries are sent to the tasks in size-limited blocks, so the corpus is never shuffled. For each
block, one scan computes document lengths and term frequencies, from which corpus statistics are
derived. Each task then builds FP-trees over its partition and searches them for every query. Tasks
emit only their local top-k, so frequent terms and heavily duplicated texts do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    row_number,
    size,
    spark_partition_id,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_utf8_bytes,
    to_list_array,
    map_arrow_batches,
    map_text_column,
)
from tallyhouse.llm.document_tree import DocumentTree, TopKRanking, BM25Scoring
from tallyhouse.scale.sequences import choose_window_functions
from tallyhouse.scale.sizing import distinct_labels
from tallyhouse.sources.storage import materialize, create_empty_df, run_concurrently

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
N_RESULTS = 10

# Size limit of a query block, held by the driver and every task. May be exceeded by one query.
BLOCK_BYTES = 8 * 1024 * 1024
# Queries share trees until they reach TREE_TERMS distinct terms. TREE_CELLS caps the
# (document, term) pairs per tree, which determines how many documents it holds.
TREE_TERMS = 8_192
TREE_CELLS = 16_000_000
# Number of groups in the first merge stage, so that no task receives the results of all tasks.
MERGE_GROUPS = 64

_HIT_SCHEMA = "item_no long, doc_id long, score long"
# Translation table that lowercases term bytes and maps all other bytes to a space.
_TERM_BYTES = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()


@dataclass(frozen=True)
class _Query:
    """A query's terms, stored as indices into its block's vocabulary."""

    item_no: int
    terms: np.ndarray


def rank_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    n_results: int = N_RESULTS,
    scoring: BM25Scoring = BM25Scoring(),
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top documents.

    Queries have an ``item_id`` and a ``text``. Terms are ASCII-lowercased runs of ASCII
    alphanumeric or non-ASCII characters. Query terms are deduplicated. Only positive scores are
    returned, and ties are broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms: such a query matches nothing, and such a document is
    excluded from corpus statistics. Long texts are not truncated. Duplicate documents are counted
    and ranked separately, and each query row gets its own ranking, even with a null or duplicate
    ID. If either input is empty, so is the result. Other columns are ignored regardless of name.
    """
    if n_results < 1:
        raise ValueError("n_results must be positive")
    terms = regexp_extract_all(
        corpus.fast_ascii_lower(corpus.text_or_empty()), lit(TERM), 0
    )
    query_terms_df = queries_df.select("item_id", array_distinct(terms).alias("terms"))
    query_terms_df = materialize(
        query_terms_df.withColumn("item_no", monotonically_increasing_id())
    )
    texts_df = docs_df.select(corpus.doc_id(), corpus.text_or_empty())
    block_hits = [
        _search_block(texts_df, block, n_results, scoring)
        for block in _iter_query_blocks(query_terms_df)
    ]
    hits_df = reduce(
        DataFrame.union,
        block_hits,
        create_empty_df(docs_df.sparkSession, f"{_HIT_SCHEMA}, part int"),
    )

    for partition_columns in (["item_no", "part"], ["item_no"]):
        rank_window = Window.partitionBy(*partition_columns).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        ranked_df = hits_df.withColumn("rank", row_number().over(rank_window))
        hits_df = ranked_df.where(col("rank") <= n_results)
    return hits_df.join(query_terms_df, "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def with_term_vectors(texts_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``text`` with its length ``n_terms``, in-vocabulary ``terms`` and their ``counts``."""

    def vectorise(texts: pa.Array) -> dict:
        normalised = [text.translate(_TERM_BYTES) for text in to_utf8_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(
            pa.array(normalised, pa.large_binary()).view("large_string")
        )
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        is_term = pc.binary_length(words).to_numpy() > 0
        term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        pairs = (text_indices * len(vocabulary) + term_ids)[term_ids >= 0]
        pairs, counts = np.unique(pairs, return_counts=True)
        n_distinct = np.bincount(pairs // len(vocabulary), minlength=len(texts))
        return {
            "n_terms": np.bincount(text_indices[is_term], minlength=len(texts)),
            "terms": to_list_array(
                (pairs % len(vocabulary)).astype(np.int32), n_distinct
            ),
            "counts": to_list_array(counts.astype(np.int32), n_distinct),
        }

    return map_text_column(
        texts_df, vectorise, "n_terms long, terms array<int>, counts array<int>"
    )


def _iter_query_blocks(query_terms_df: DataFrame) -> Iterator[pa.Table]:
    """Yield the non-empty queries in size-limited blocks."""
    n_bytes = (octet_length(array_join("terms", " ")) + 8).alias("n_bytes")
    sized_df = query_terms_df.where(size("terms") > 0).select(
        "item_no", "terms", n_bytes
    )
    if (total_bytes := sized_df.agg(F.sum("n_bytes")).first()[0]) is None:
        return
    if total_bytes <= BLOCK_BYTES:
        yield sized_df.toArrow()
        return
    offsets_df = choose_window_functions(sized_df, [], ["item_no"]).running_sum(
        sized_df, "end", "n_bytes"
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", expr(f"(end - n_bytes) div {BLOCK_BYTES}"))
    )
    for block_id in distinct_labels(blocks_df, "block"):
        yield blocks_df.where(col("block") == block_id).toArrow()


def _search_block(
    texts_df: DataFrame, block: pa.Table, n_results: int, scoring: BM25Scoring
) -> DataFrame:
    """Return each partition's top documents for every query in a block."""
    term_lists = block["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.large_string()).dictionary_encode()
    vectors_df = materialize(with_term_vectors(texts_df, encoded.dictionary))
    (n_docs, total_terms), (term_ids, doc_freqs) = run_concurrently(
        texts_df.sparkSession,
        vectors_df.agg(count_if(col("n_terms") > 0), F.sum("n_terms")).first,
        lambda: vectors_df.select(explode("terms"))
        .groupBy("col")
        .count()
        .toArrow()
        .columns,
    )
    weights = np.zeros(len(encoded.dictionary), np.int64)
    weights[term_ids.to_numpy()] = [
        scoring.weight(n, n_docs) for n in doc_freqs.to_pylist()
    ]
    query_terms = np.split(
        encoded.indices.to_numpy(), term_lists.value_lengths().to_numpy().cumsum()[:-1]
    )
    # Skip terms that have zero weight or appear in no document, as they cannot affect scores.
    scoring_terms = [terms[weights[terms] > 0] for terms in query_terms]
    queries = [
        _Query(*pair)
        for pair in zip(block["item_no"].to_pylist(), scoring_terms)
        if len(pair[1])
    ]
    groups = list(_group_queries_by_tree(queries, weights))

    def search_partition(batches: Batches) -> Batches:
        rankings = {query.item_no: TopKRanking(n_results) for query in queries}
        for batch in batches:
            lengths = batch["n_terms"].to_pylist()
            norms = np.array(
                [scoring.length_norm(n, n_docs, total_terms) for n in lengths]
            )
            for group_queries, sorted_terms in groups:
                term_ranks = np.full(len(weights), -1)
                term_ranks[sorted_terms] = np.arange(len(sorted_terms))
                docs_per_tree = max(TREE_CELLS // len(sorted_terms), 1)
                for start in range(0, len(batch), docs_per_tree):
                    tree = DocumentTree(
                        batch.slice(start, docs_per_tree),
                        norms[start : start + docs_per_tree],
                        term_ranks,
                    )
                    for query in group_queries:
                        ranking = rankings[query.item_no]
                        tree.search(
                            term_ranks[query.terms],
                            weights[query.terms],
                            scoring,
                            ranking,
                        )
        if hits := [
            (item_no, *doc)
            for item_no, ranking in rankings.items()
            for doc in ranking.documents()
        ]:
            columns = [pa.array(column, pa.int64()) for column in zip(*hits)]
            yield pa.record_batch(columns, ["item_no", "doc_id", "score"])

    hits_df = map_arrow_batches(
        vectors_df.where(size("terms") > 0), search_partition, _HIT_SCHEMA
    )
    return hits_df.withColumn("part", spark_partition_id() % MERGE_GROUPS)


def _group_queries_by_tree(
    queries: Sequence[_Query], weights: np.ndarray
) -> Iterator[tuple[list[_Query], np.ndarray]]:
    """Yield groups of consecutive queries with their terms by ascending weight (most frequent first)."""
    group_queries: list[_Query] = []
    terms: set[int] = set()
    for query in queries:
        group_queries.append(query)
        terms.update(query.terms.tolist())
        if len(terms) >= TREE_TERMS or query is queries[-1]:
            yield group_queries, np.array(
                sorted(terms, key=lambda term: (weights[term], term))
            )
            group_queries, terms = [], set()
