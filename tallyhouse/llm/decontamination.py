"""Benchmark contamination detection with spaced seeds, using only built-in DataFrame functions.

A document overlaps a benchmark item when an aligned window of their tokens differs in only a few
positions. A seed is the hash of the tokens selected by a mask. The masks of an
:class:`OverlapRule` guarantee that every overlap shares a seed with its item.

The corpus is scanned once and never shuffled. Its seeds are pre-filtered with a Bloom filter of the
benchmark's seeds, whose size is capped regardless of benchmark size. The few remaining candidates
are joined to the benchmark's seeds, and the tokens around each hit are compared. Each passage is
verified once, no matter how many documents and items share it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    getbit,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.hot_keys import skew_aware_join, find_hot_keys, salted_join
from tallyhouse.llm.overlap_rule import OverlapRule, mask_offsets
from tallyhouse.llm.sieve import bitwise_or_all, split_by_bloom_filter
from tallyhouse.scale.sizing import lookup
from tallyhouse.sources.storage import materialize

logger = logging.getLogger(__name__)

# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
# Listing a-z explicitly lets most letters skip the slower Unicode class checks.
TOKEN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"


@dataclass(frozen=True)
class _SeedMasks:
    """The seed masks for each window length found among the benchmark items."""

    rule: OverlapRule
    masks_of_length: dict[int, tuple[str, ...]]

    @property
    def lead(self) -> int:
        """The maximum number of tokens by which a window can start before its seed."""
        return max(
            n - len(mask) for n, masks in self.masks_of_length.items() for mask in masks
        )

    @property
    def reach(self) -> int:
        """The number of context tokens compared around a seed."""
        return self.lead + self.rule.window

    def seeds(self, texts: DataFrame, of_items: bool) -> DataFrame:
        """Return one row per token position and mask, with its ``seed`` and context (``around``).

        Tokens are hashed and padded, with different padding values for items and documents. If
        ``of_items`` is set, each item uses only the masks for its ``length``.
        """
        passthrough_cols = [name for name in texts.columns if name != "text"]
        pad = lit(int(of_items)).cast("long")
        left_pad = array_repeat(pad, self.lead)
        right_pad = array_repeat(pad, self.rule.window)
        padded = concat(
            left_pad, transform(_tokenize(), lambda token: xxhash64(token)), right_pad
        )

        def build_seed(mask_idx: int, mask: str) -> Column:
            seed_tokens = [
                get("tokens", col("at") + (self.lead + n)) for n in mask_offsets(mask)
            ]
            seed_hash = xxhash64(lit(mask_idx), *seed_tokens)
            lengths = [
                n
                for n, window_masks in self.masks_of_length.items()
                if mask in window_masks
            ]
            return (
                when(col("length").isin(lengths), seed_hash) if of_items else seed_hash
            )

        masks = sorted(
            {
                mask
                for window_masks in self.masks_of_length.values()
                for mask in window_masks
            }
        )
        context = F.slice("tokens", col("at") + 1, self.reach).alias("around")
        return (
            texts.select(*passthrough_cols, padded.alias("tokens"))
            .withColumn("at", explode(sequence(lit(0), size("tokens") - self.reach)))
            .withColumn(
                "seed", explode(array(*map(build_seed, range(len(masks)), masks)))
            )
            .where("seed is not null")
            .select(*passthrough_cols, "at", "seed", context)
        )


class _SearchResult(NamedTuple):
    """Document ``hits`` by ``passage``, item seeds by ``variant``, and their verified matches."""

    seeding: _SeedMasks
    hits: DataFrame
    item_seeds: DataFrame
    verified: DataFrame


def item_coverage(benchmark: DataFrame, rule: OverlapRule = OverlapRule()) -> DataFrame:
    """Return ``n_tokens``, the required token matches (``needed``) and ``status`` per ``item_id``.

    The status is ``searched``, ``only listed`` (overlaps are reported but do not count as
    contamination) or ``no tokens``.
    """
    n_tokens = col("n_tokens")
    status = when(n_tokens == 0, "no tokens").when(
        n_tokens < rule.least_telling, "only listed"
    )
    items = _with_window_requirements(benchmark, rule).withColumn(
        "status", status.otherwise("searched")
    )
    return items.select("item_id", "n_tokens", "needed", "status")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the document spans that overlap an item in ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash``, ``item_id``, the span's ``first_token`` and
    ``last_token`` in the document, its start position in the item (``item_token``), and its number
    of ``substitutions``. A passage shared by several items yields one row per item. Tokens are
    lowercased runs of letters and digits, or single characters in scripts without spaces. Token
    positions are zero-based.

    Every item with at least one token is searched for, and long texts are not truncated. Null and
    empty texts never match, and the result is empty if either input is. Duplicate rows share their
    spans, null ids are preserved, and other columns are ignored regardless of their names.
    """
    search = _search_seeds(docs, benchmark, rule, shortest=1)
    doc_keys = materialize(search.hits.select("doc_id", "text_hash").distinct())
    spans = _get_overlap_spans(search).drop("telling")
    overlaps = salted_join(
        doc_keys, spans, "text_hash", "doc_id", find_hot_keys(doc_keys, "text_hash")
    )
    return overlaps.select("doc_id", *spans.columns)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``longest_overlap`` for each row.

    Overlap length is in tokens. See :func:`find_overlaps` for overlap semantics and edge cases.
    """
    search = _search_seeds(docs, benchmark, rule, shortest=1)
    text_stats = (
        _get_overlap_spans(search)
        .groupBy("text_hash")
        .agg(
            bool_or("telling").alias("contaminated"),
            count("*").alias("n_overlaps"),
            F.max(col("last_token") - col("first_token") + 1).alias("longest_overlap"),
        )
    )
    doc_keys = search.hits.select("doc_id", "text_hash").distinct()
    doc_stats = skew_aware_join(
        doc_keys, text_stats, "text_hash", hot=find_hot_keys(search.hits, "text_hash")
    )
    join_key = struct("doc_id", "text_hash").alias("name")
    stat_cols = text_stats.columns[1:]
    return (
        docs.select(corpus.doc_id(), corpus.text_hash())
        .select("doc_id", join_key)
        .join(lookup(doc_stats.select(join_key, *stat_cols)), "name", "left")
        .fillna(dict(zip(stat_cols, (False, 0, 0))))
        .drop("name")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the uncontaminated rows, preserving duplicates and all columns."""
    search = _search_seeds(docs, benchmark, rule, shortest=max(rule.least_telling, 1))
    leaked_passages = materialize(search.verified.select("passage").distinct())
    return corpus.exclude_documents(
        docs, skew_aware_join(search.hits, leaked_passages, "passage")
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(TOKEN), 0)


def _with_window_requirements(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add each item's ``n_tokens``, window ``length`` and required token matches (``needed``)."""
    min_matches_by_length = lit([rule.needed(n) for n in range(rule.window + 1)])
    return (
        benchmark.select(
            "item_id", corpus.text_hash().alias("item_hash"), corpus.text_or_empty()
        )
        .withColumn("n_tokens", size(_tokenize()))
        .withColumn("length", least("n_tokens", lit(rule.window)))
        .withColumn("needed", get(min_matches_by_length, "length"))
    )


def _search_seeds(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, shortest: int
) -> _SearchResult:
    items = _with_window_requirements(benchmark, rule)
    item_counts = dict(items.groupBy("length").count().collect())
    if n_short := sum(
        n for length, n in item_counts.items() if length < max(rule.least_telling, 1)
    ):
        logger.warning(
            "%d items are too short to contaminate a text; see item_coverage", n_short
        )
    lengths = [length for length in item_counts if length >= shortest]
    seed_masks = _SeedMasks(
        rule, {n: rule.masks_for(n) for n in (rule.window, *lengths)}
    )

    item_seeds = seed_masks.seeds(
        items.where(col("n_tokens") >= shortest), of_items=True
    )
    variant_hash = xxhash64("seed", "around", "needed")
    item_seeds = materialize(item_seeds.withColumn("variant", variant_hash))
    texts = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty())
    doc_seeds = seed_masks.seeds(texts, of_items=False)
    hits, _ = split_by_bloom_filter(
        doc_seeds, col("seed"), item_seeds.select("seed"), item_seeds.count()
    )
    hits = materialize(hits.withColumn("passage", xxhash64("seed", "around")))
    return _SearchResult(
        seed_masks, hits, item_seeds, _verify_seed_hits(hits, item_seeds, seed_masks)
    )


def _verify_seed_hits(
    hits: DataFrame, item_seeds: DataFrame, seed_masks: _SeedMasks
) -> DataFrame:
    """Return the ``passage`` and ``variant`` pairs that share a seed and satisfy the overlap rule.

    ``agreeing`` is a bitmask of the matching tokens that fall in a window with enough matches.
    """
    passages = hits.select("passage", "seed", "around").distinct()
    expected = col("around").alias("expected")
    variants = item_seeds.select("variant", "seed", expected, "needed").distinct()

    def bits_if(condition: Column, bits: Column | int) -> Column:
        return when(condition, bits).otherwise(0).cast("long")

    positions = range(seed_masks.reach)
    window_mask = (1 << seed_masks.rule.window) - 1
    equal_bits = bitwise_or_all(
        [bits_if(get("around", n) == get("expected", n), 1 << n) for n in positions]
    )
    windows = [
        col("equal").bitwiseAND(window_mask << n) for n in range(seed_masks.lead + 1)
    ]
    verified_bits = bitwise_or_all(
        [bits_if(bit_count(bits) >= col("needed"), bits) for bits in windows]
    )
    return (
        salted_join(passages, variants, "seed", "passage", find_hot_keys(hits, "seed"))
        .withColumn("equal", equal_bits)
        # explode blocks predicate pushdown, which would inline the token comparisons in the filter.
        .select("passage", "variant", explode(array(verified_bits)).alias("agreeing"))
        .where("agreeing != 0")
    )


def _get_overlap_spans(search: _SearchResult) -> DataFrame:
    """Return the overlap spans of each distinct text. Duplicate texts are counted once."""
    seed_masks = search.seeding
    rule = search.seeding.rule
    can_contaminate = (col("n_tokens") >= rule.least_telling).alias("telling")
    item_pos = col("at").alias("item_at")
    variant_items = search.item_seeds.select(
        "variant", "item_id", "item_hash", can_contaminate, item_pos
    )
    passage_items = materialize(search.verified.join(variant_items, "variant"))
    hit_positions = search.hits.select("text_hash", "at", "passage").distinct()

    offsets = sequence(lit(0), lit(seed_masks.reach - 1))
    matched_offsets = F.filter(offsets, lambda n: getbit("agreeing", n) == 1)
    alignment_cols = ["text_hash", "item_id", "item_hash", "telling", "shift"]
    matched_tokens = (
        salted_join(
            hit_positions,
            passage_items,
            "passage",
            "text_hash",
            find_hot_keys(search.hits, "passage"),
        )
        .withColumn("shift", col("at") - col("item_at"))
        .withColumn("offset", explode(matched_offsets))
        .select(
            *alignment_cols,
            (col("at") + col("offset") - seed_masks.lead).alias("token"),
        )
        .distinct()
    )

    token_window = Window.partitionBy(*alignment_cols).orderBy("token")
    gap = col("token") - lag("token").over(token_window) - 1
    first, last = F.min("token"), F.max("token")
    return (
        matched_tokens.withColumn("breaks", gap > rule.substitutions)
        .withColumn("span", count_if("breaks").over(token_window))
        .groupBy(*alignment_cols, "span")
        .agg(
            first.alias("first_token"),
            last.alias("last_token"),
            (first - col("shift")).alias("item_token"),
            (last - first + 1 - count("*")).alias("substitutions"),
        )
        .drop("item_hash", "shift", "span")
    )
