"""Score texts with a log-bilinear language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. All
token counts are exact. The most frequent words get their own symbols in the neural model. Other
words map to a suffix bucket, whose probability is divided among its words by add-one smoothed
counts, with one count reserved for unseen words.

Training runs for one epoch, split into a few rounds. In each round, every shard trains a local
copy of the weights and the updates are averaged (McDonald, Hall and Mann, 2010). Rounds, shards,
ordering and seeds depend only on the data, so partitioning does not affect the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    map_arrow_batches,
    map_text_column,
    lengths_to_offsets,
    split_batches,
)
from tallyhouse.llm.hot_keys import (
    skew_aware_join,
    find_hot_keys,
    with_group_row_number,
)
from tallyhouse.llm.log_bilinear import END_OF_TEXT, LogBilinear
from tallyhouse.scale.skew import build_hot_key_condition, get_shuffle_partitions
from tallyhouse.sources.storage import materialize

DIMENSIONS = 16
MAX_MODELLED_WORDS = 12_000
N_SUFFIX_BUCKETS = 509
# Maximum number of word counts sent to every task. Other counts are looked up with a join.
MAX_VOCABULARY_SIZE = 200_000
# Cumulative fraction of texts after each round. Short early rounds give shards a common warm start.
ROUND_END_FRACTIONS = (0.05, 0.3, 1.0)
# Maximum average tokens per shard, which determines the number of shards in a round.
SHARD_TOKENS = 400_000


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into a flat array of words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's last two bytes, which capture punctuation and hint at the language."""
    suffixes = pc.binary_slice(words.cast(pa.large_binary()), -2).dictionary_encode()
    hashes = [
        int.from_bytes(suffix) % N_SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(hashes, np.int32)[suffixes.indices.to_numpy()]


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words, counts = _words(batch["text"])[0].value_counts().flatten()
        yield pa.RecordBatch.from_pydict(
            {"word": words, "ending": _hash_suffixes(words), "n": counts}
        )


@dataclass(frozen=True)
class Vocabulary:
    """The top words in descending frequency order, with their counts and symbol IDs.

    Symbol IDs cover end-of-text, then the modelled words, then suffix buckets from ``first_ending``.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    first_ending: int

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.first_ending + N_SUFFIX_BUCKETS)

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary (OOV).

        Each lookup builds a hash table of its value set. Most words match the small modelled set,
        so the second lookup is reversed to hash the unmatched words, not the long vocabulary tail.
        """
        n_modelled = self.first_ending - 1
        ranks = np.array(pc.index_in(words, self.words[:n_modelled]).fill_null(-1))
        if len(self.words) > n_modelled:
            unmatched = words.filter(ranks < 0).dictionary_encode()
            match_indices = pc.index_in(self.words[n_modelled:], unmatched.dictionary)
            tail_ranks = np.full(len(unmatched.dictionary), -1)
            tail_ranks[match_indices.drop_null().to_numpy()] = (
                n_modelled + np.flatnonzero(match_indices.is_valid())
            )
            ranks[ranks < 0] = tail_ranks[unmatched.indices.to_numpy()]
        return ranks

    def spell(
        self, words: pa.Array, ranks: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Encode words as symbol IDs, inserting end-of-text after each text's ``n_words`` words."""
        symbols = np.empty(len(words), np.int32)
        in_vocab = ranks >= 0
        symbols[in_vocab] = self.symbols[ranks[in_vocab]]
        symbols[~in_vocab] = self.first_ending + _hash_suffixes(words.filter(~in_vocab))
        return np.insert(symbols, n_words.cumsum(), END_OF_TEXT)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` is materialized; ``masses`` has add-one counts per symbol."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    masses: np.ndarray
    network: LogBilinear


def train(
    docs_df: DataFrame,
    dimensions: int = DIMENSIONS,
    modelled_words: int = MAX_MODELLED_WORDS,
    listed_words: int = MAX_VOCABULARY_SIZE,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count words and train the model on every token of every row, including duplicate rows.

    Frequency ties are broken lexicographically. Empty input gives a model with no known tokens.
    """
    texts_df = docs_df.select(corpus.doc_id(), corpus.text_or_empty())
    partial_counts_df = map_arrow_batches(
        texts_df.select("text"), _count_words, "word string, ending int, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    n_texts = texts_df.count()
    suffix_stats = counts_df.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    suffixes, n_tokens, n_distinct = np.array(suffix_stats, np.int64).reshape(-1, 3).T
    top_words = _get_top_words(counts_df, listed_words)

    top_counts = top_words["n"].to_numpy()
    top_suffixes = top_words["ending"].to_numpy()
    word_masses = top_counts[:modelled_words] + 1
    suffix_masses = np.bincount(suffixes, n_tokens + n_distinct, N_SUFFIX_BUCKETS) + 1
    suffix_masses -= np.bincount(
        top_suffixes[: len(word_masses)], word_masses, N_SUFFIX_BUCKETS
    )
    masses = np.concatenate([[n_texts + 1], word_masses, suffix_masses])
    symbols = 1 + len(word_masses) + top_suffixes
    symbols[: len(word_masses)] = 1 + np.arange(len(word_masses))
    vocabulary = Vocabulary(
        top_words["word"].combine_chunks(), top_counts, symbols, 1 + len(word_masses)
    )

    network = LogBilinear.untrained(masses, dimensions)
    # Training does not need counts, and hashing a suffix is as fast as looking it up.
    training_vocab = replace(
        vocabulary, words=vocabulary.words.take(np.arange(len(word_masses)))
    )
    encoded_df = _encode_texts(texts_df, training_vocab)
    sample_key = col("lot")
    total_tokens = int(n_tokens.sum()) + n_texts
    total_distinct = int(n_distinct.sum()) + (n_texts > 0)
    for round_index, (low, high) in enumerate(pairwise((0, *ROUND_END_FRACTIONS))):
        n_shards = max(math.ceil(total_tokens * (high - low) / shard_tokens), 1)
        shard_id = floor((sample_key - low) / (high - low) * n_shards).cast("int")
        round_df = encoded_df.where(
            (sample_key >= low) & (sample_key < high)
        ).withColumn("shard", shard_id)
        n_partitions = min(n_shards, get_shuffle_partitions(docs_df.sparkSession))
        sharded_df = round_df.repartitionById(n_partitions, "shard")
        network = _train_round(
            sharded_df, training_vocab.symbol_type, network, round_index
        )
    return LanguageModel(
        counts_df, n_texts, total_tokens, total_distinct, vocabulary, masses, network
    )


def _get_top_words(counts_df: DataFrame, n_words: int) -> pa.Table:
    """Return the ``n_words`` most frequent words. A histogram prunes the long tail first; otherwise
    every partition would send its full local top N to the single task that merges them.
    """
    histogram = counts_df.groupBy(floor(log2("n"))).count().collect()
    min_bucket, n_candidates = 1, 0
    for bucket, size in sorted(histogram, reverse=True):
        if n_candidates < n_words:
            min_bucket = bucket
            n_candidates = n_candidates + size
    candidates_df = counts_df.where(floor(log2("n")) >= min_bucket)
    return candidates_df.orderBy(desc("n"), "word").limit(n_words).toArrow()


def _encode_texts(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return packed ``symbols`` and a pseudo-random key ``lot`` that differs even for duplicates."""

    def encode_batch(texts: pa.Array) -> dict:
        words, text_indices = _words(texts)
        n_words = np.bincount(text_indices, minlength=len(texts))
        symbols = vocabulary.spell(words, vocabulary.ranks(words), n_words)
        sequences = np.split(
            symbols.astype(vocabulary.symbol_type), (n_words + 1).cumsum()[:-1]
        )
        return {"symbols": [sequence.tobytes() for sequence in sequences]}

    keyed_df = texts_df.select(xxhash64("doc_id", "text").alias("name"), "text")
    encoded_df = materialize(map_text_column(keyed_df, encode_batch, "symbols binary"))
    if encoded_df.groupBy("name").count().where("count > 1").isEmpty():
        numbered_df = encoded_df.withColumn("copy_no", lit(0).cast("long"))
    else:
        numbered_df = materialize(
            with_group_row_number(encoded_df, "copy_no", col("name"), col("name"))
        )
    return numbered_df.select(
        corpus.uniform_hash("name", "copy_no").alias("lot"), "symbols"
    )


def _train_round(
    sharded_df: DataFrame, symbol_type: np.dtype, network: LogBilinear, round_index: int
) -> LogBilinear:
    """Train each shard and average the updates, weighted per weight row by squared gradients."""
    delta_columns = [f"change_{n}" for n in range(network.weights.shape[1])]

    def train_shard(shard: pa.Table) -> pa.Table:
        local_network = replace(network, weights=network.weights.copy())
        squared_grads = np.zeros(len(local_network.weights), np.float32)
        rng = np.random.default_rng([round_index, shard["shard"][0].as_py()])
        packed = b"".join(shard.sort_by("lot")["symbols"].to_pylist())
        local_network.learn(
            np.frombuffer(packed, symbol_type).astype(np.int32), squared_grads, rng
        )
        rows = np.flatnonzero(squared_grads)
        deltas = dict(
            zip(delta_columns, (local_network.weights[rows] - network.weights[rows]).T)
        )
        return pa.table({"row": rows, "say": squared_grads[rows], **deltas})

    schema = "row long, say float, " + ", ".join(
        f"{name} float" for name in delta_columns
    )
    weighted_means = [
        F.sum(col(name) * col("say")) / F.sum("say") for name in delta_columns
    ]
    updates_df = sharded_df.groupBy("shard").applyInArrow(train_shard, schema)
    rows, *deltas = updates_df.groupBy("row").agg(*weighted_means).toArrow().columns
    weights = network.weights.copy()
    weights[rows.to_numpy()] += np.column_stack(deltas)
    return replace(network, weights=weights)


def score(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` under an add-one
    smoothed unigram model. A token is known if it was seen in training. A null or empty text is a
    single end-of-text token, and long texts are not truncated. Duplicate rows and null IDs are all
    scored. Empty input gives an empty result, and other columns are ignored regardless of name.
    """
    vocabulary = model.vocabulary
    network = model.network
    masses = model.masses

    def score_batch(texts: pa.Array) -> dict:
        words, text_indices = _words(texts)
        ranks = vocabulary.ranks(words)
        in_vocab = ranks >= 0
        n_words = np.bincount(text_indices, minlength=len(texts))
        n_in_vocab = np.bincount(text_indices[in_vocab], minlength=len(texts))
        symbols = vocabulary.spell(words, ranks, n_words)
        log_prob_per_count = (
            network.log10_probabilities(symbols) - np.log10(masses)[symbols]
        )
        log_counts = np.log10(vocabulary.counts[ranks[in_vocab]] + 1)
        return {
            "n_tokens": n_words + 1,
            "n_known": n_in_vocab,
            "log_counts": np.bincount(text_indices[in_vocab], log_counts, len(texts)),
            "per_count": np.add.reduceat(
                log_prob_per_count, lengths_to_offsets(n_words + 1)[:-1]
            ),
            "unlisted": to_list_array(words.filter(~in_vocab), n_words - n_in_vocab),
        }

    result_schema = """n_tokens long, n_known long, log_counts double, per_count double,
                 unlisted array<string>"""
    scored_df = map_text_column(
        docs_df.select(corpus.doc_id(), corpus.text_or_empty()),
        score_batch,
        result_schema,
    )
    scored_df = materialize(
        scored_df.withColumn("row_no", monotonically_increasing_id())
    )
    # OOV words were rare in training, but may be frequent enough here to skew the join.
    oov_df = scored_df.select("row_no", explode("unlisted").alias("word"))
    may_be_hot = build_hot_key_condition(oov_df, ["word"])
    hot_keys = (
        {} if may_be_hot is None else find_hot_keys(oov_df.where(may_be_hot), "word")
    )
    rare_stats_df = (
        skew_aware_join(oov_df, model.word_counts, "word", hot=hot_keys)
        .groupBy("row_no")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
    )
    log_counts = col("log_counts") + col("log_rare") + math.log10(model.n_texts + 1)
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        scored_df.join(rare_stats_df, "row_no", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_rare") + int(model.n_texts > 0)).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("per_count")).alias("score"),
        )
    )
