"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Each segment is therefore indexed as is and with each of its
bits as a wildcard. Fingerprints that share a signature are joined, and their distance is verified.

Oversized signature buckets are not self-joined. Their members already match on that segment, so
the remaining bits are split and indexed in the same way until every bucket is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import to_utf8_bytes, map_text_column
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hot_keys import skew_aware_join, hot_among, with_group_size
from tallyhouse.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# A bucket with more fingerprints than this is split again instead of being self-joined.
BUCKET_SIZE = 256
SHINGLE_BATCH_SIZE = 65_536
ALL_BITS = (1 << 64) - 1


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    A text with too few words is treated as one shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` for each row."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                compute_fingerprint(text, shingle_words)
                for text in to_utf8_bytes(texts)
            ]
        }

    texts = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty())
    return map_text_column(texts, fingerprint_batch, "fingerprint long")


def signature_variants(
    remaining_mask: int, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the (segment mask, wildcard bit or 0) pairs to index for a bit mask.

    For an even distance the last segment needs no wildcards: if every other segment differs in two
    bits, the last must match exactly.
    """
    bits = [1 << n for n in range(64) if remaining_mask >> n & 1]
    n_segments = max_distance // 2 + 1
    for n in range(n_segments):
        segment = bits[len(bits) * n // n_segments : len(bits) * (n + 1) // n_segments]
        wildcards = segment if 2 * n < max_distance else []
        yield from ((sum(segment), wildcard) for wildcard in [0, *wildcards])


def find_near_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair has the smaller value in ``fingerprint`` and the larger in ``other``.
    """
    zero = lit(0).cast("long")
    members = distinct_fingerprints.select("fingerprint").withColumns(
        {"signature": zero, "wildcards": zero, "open_bits": bitwise_not(zero)}
    )
    remaining_masks, pair_dfs = {ALL_BITS}, []
    while True:
        variants = {
            mask: list(signature_variants(mask, max_distance))
            for mask in remaining_masks
        }
        remaining_masks = {
            mask ^ segment for mask in variants for segment, _ in variants[mask]
        }
        candidates = _extend_shared_signatures(members, variants)
        # Once at most max_distance bits remain, further splitting cannot separate the members.
        needs_split = (col("count") > bucket_size) & (
            bit_count("open_bits") > max_distance
        )
        pair_dfs.append(
            _verify_candidate_pairs(candidates.where(~needs_split), max_distance)
        )
        members = candidates.where(needs_split)
        if members.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()


def _extend_shared_signatures(
    members: DataFrame, variants: dict[int, list[tuple[int, int]]]
) -> DataFrame:
    """Extend each signature with every variant of its remaining bits and drop singleton buckets."""

    def to_long_literal(bits: int) -> str:
        return f"{bits - (bits >> 63 << 64)}L"

    def build_when_clause(mask: int) -> str:
        structs = (
            f"struct({', '.join(map(to_long_literal, variant))})"
            for variant in variants[mask]
        )
        return f"WHEN {to_long_literal(mask)} THEN array({', '.join(structs)})"

    exploded_variants = inline(
        expr(f"CASE open_bits {' '.join(map(build_when_clause, variants))} END")
    )
    masked_bits = expr("fingerprint & (segment ^ wildcard)")
    extended = members.select(
        "*", exploded_variants.alias("segment", "wildcard")
    ).select(
        "fingerprint",
        xxhash64("signature", "segment", "wildcard", masked_bits).alias("signature"),
        expr("wildcards | wildcard").alias("wildcards"),
        expr("open_bits ^ segment").alias("open_bits"),
    )
    return materialize(with_group_size(extended, "signature").where("count > 1"))


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket and keep the pairs within ``max_distance``. A pair that matches on a
    wildcard bit is left to the variant without that wildcard, to avoid emitting it once per bit.
    """
    others = members.select("signature", col("fingerprint").alias("other"))
    differing_bits = expr("fingerprint ^ other")
    return (
        members.join(others, "signature")
        .where(col("fingerprint") < col("other"))
        .where(differing_bits.bitwiseAND(col("wildcards")) == col("wildcards"))
        .where(bit_count(differing_bits) <= max_distance)
        .select("fingerprint", "other")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` per row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the row
    with that id and any exact duplicates of it. Null ids sort last, and ties are broken by
    ``text_hash``. Null and empty texts have fingerprint zero and are matched like any other.
    Fingerprints are deduplicated before comparison. Long texts are not truncated or sampled. Empty
    input gives empty output, and other columns are ignored regardless of their names.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("count")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = connected_components(
        find_near_pairs(distinct_fingerprints, max_distance)
    )
    members = materialize(
        components.toDF("fingerprint", "component").join(
            distinct_fingerprints, "fingerprint"
        )
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("head"))
    canonical_by_member = skew_aware_join(members, canonical_docs, "component").select(
        "fingerprint", "head"
    )
    clusters = distinct_fingerprints.join(
        canonical_by_member, "fingerprint", "left"
    ).select("fingerprint", coalesce("head", "first").alias("head"))
    hot_keys = hot_among(distinct_fingerprints, "fingerprint")
    return skew_aware_join(
        fingerprints,
        materialize(clusters) if hot_keys else clusters,
        "fingerprint",
        hot=hot_keys,
    ).select(
        "doc_id",
        "fingerprint",
        col("head.doc_id").alias("component_id"),
        (sort_key == col("head")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest ``doc_id``."""
    return corpus.select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
