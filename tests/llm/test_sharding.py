"""Tests for shard balance, completeness and minimal data movement during rebalancing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.llm import corpus, queries, sharding
from tallyhouse.llm.sharding import UNASSIGNED, Sharder, rebalance_slots
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset


def assert_contiguous_positions(positions: Counter) -> None:
    sizes = Counter(shard for shard, _ in positions.elements())
    assert positions == Counter(
        (shard, n) for shard, size in sizes.items() for n in range(size)
    )


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir):
    texts = dict(
        collect_multiset(
            corpus.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        ).keys()
    )
    shards_df = queries.balanced_shards(spark, sample_dir)
    assert collect_multiset(shards_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert_contiguous_positions(collect_multiset(shards_df, "shard", "slot"))

    shard_bytes = np.zeros(16)
    shards_by_text = defaultdict(set)
    for doc_id, shard, size in collect_multiset(shards_df, "doc_id", "shard", "size"):
        shard_bytes[shard] += size
        shards_by_text[texts[doc_id]].add(shard)
    assert shard_bytes.max() < 1.01 * shard_bytes.min()
    assert max(map(len, shards_by_text.values())) == 1


def test_adding_or_removing_a_shard_moves_minimal_data():
    sizes = np.random.default_rng(0).integers(500, 1_500, 4_096)
    before = np.array(rebalance_slots([UNASSIGNED] * len(sizes), sizes, 16))
    assert rebalance_slots(before, sizes, 16) == before.tolist()

    scaled_up = np.array(rebalance_slots(before, sizes, 17))
    assert sizes[scaled_up != before].sum() < 1.02 * sizes.sum() / 17
    assert np.ptp(np.bincount(scaled_up, sizes)) < 0.01 * sizes.sum() / 17
    scaled_down = np.array(rebalance_slots(before, sizes, 15))
    assert set(before[scaled_down != before]) == {15}


def test_slot_maps_are_versioned_and_hot_key_is_split_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "FILE_BYTES", 10_000)
    rng = Random(5)
    texts = [prose(rng, 30)] * 300 + [prose(rng, 30) for _ in range(600)]
    docs = documents(spark, list(enumerate(texts)))
    sharder = Sharder(spark, tmp_path / "map")
    written_df = sharder.write(docs, 6, tmp_path / "first")
    assert_contiguous_positions(collect_multiset(written_df, "shard", "position"))
    assert len(list((tmp_path / "first" / "shard=0").glob("*.parquet"))) > 1
    shard_bytes = dict(
        written_df.groupBy("shard").agg(F.sum(sharding.record_size())).collect()
    )
    assert max(shard_bytes.values()) < 1.02 * min(shard_bytes.values())

    rewritten_df = sharder.write(docs.coalesce(1), 6, tmp_path / "second")
    assert collect_multiset(rewritten_df) == collect_multiset(written_df)
    assert Sharder(spark, tmp_path / "map", n_slots=9).rebalance(docs, 7).version == 3
    assert len(sharder.slot_map().shard_of_slot) == sharding.N_SLOTS
    assert sharder.slot_map(1).shard_bytes.tolist() == [
        shard_bytes[shard] for shard in range(6)
    ]


def test_file_size_increases_to_respect_max_files(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(n, f"text {n}") for n in range(300)])
    sharder = Sharder(spark, tmp_path / "map")
    baseline_rows = collect_multiset(sharder.write(docs, 2, tmp_path / "first"))
    monkeypatch.setattr(sharding, "FILE_BYTES", 10)
    monkeypatch.setattr(sharding, "MAX_FILES", 6)
    assert (
        collect_multiset(sharder.write(docs, 2, tmp_path / "second")) == baseline_rows
    )
    assert len(list(tmp_path.glob("second/*/*.parquet"))) == 6


def test_writes_all_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark).withColumns(
        {"shard": lit("old"), "position": lit("old")}
    )
    written_df = Sharder(spark, tmp_path / "map").write(docs, 16, tmp_path / "shards")
    assert collect_multiset(written_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert collect_multiset(written_df, "size", "text_hash") == {
        ("extra", "extra"): len(EDGE_CASE_ROWS)
    }
    assert_contiguous_positions(collect_multiset(written_df, "shard", "position"))


def test_empty_corpus_produces_balanced_slot_map_and_no_rows(spark, tmp_path):
    sharder = Sharder(spark, tmp_path / "map")
    empty_df = documents(spark, [])
    assert sharder.write(empty_df, 16, tmp_path / "shards").isEmpty()
    assert set(Counter(sharder.slot_map().shard_of_slot).values()) == {256}
    with pytest.raises(ValueError, match="number of shards"):
        sharder.rebalance(empty_df, 0)


def test_slots_match_reference_hash_and_duplicates_span_fewest_shards(spark, tmp_path):
    texts = [f"text {n:04}" for n in range(4_000)] + ["the same."] * 275
    sharder = Sharder(spark, tmp_path / "map")
    written_df = sharder.write(
        documents(spark, list(enumerate(texts))), 16, tmp_path / "shards"
    )

    # The target shard size is 267.2 rows, so the last seven duplicates overflow into the next slot.
    expected_slots = [
        (xxhash.xxh64_intdigest(text.encode(), 42) + (doc_id >= 4_268))
        % sharding.N_SLOTS
        for doc_id, text in enumerate(texts)
    ]
    slot_map = sharder.slot_map()
    assert (
        slot_map.slot_bytes
        == (10 * np.bincount(expected_slots, minlength=sharding.N_SLOTS)).tolist()
    )
    assert collect_multiset(written_df, "doc_id", "virtual_slot", "shard") == Counter(
        (doc_id, slot, slot_map.shard_of_slot[slot])
        for doc_id, slot in enumerate(expected_slots)
    )
    assert np.ptp(slot_map.shard_bytes) <= 20


def test_shards_stay_balanced_with_heavily_duplicated_row(spark, tmp_path, as_if_large):
    rows = [(n, f"text {n:04}") for n in range(4_000)] + [(None, "the same.")] * 4_000
    docs = with_conflicting_columns(documents(spark, rows))
    written_df = Sharder(spark, tmp_path / "map").write(docs, 16, tmp_path / "shards")
    assert np.ptp(list(collect_multiset(written_df, "shard").values())) <= 3
    assert len(collect_multiset(written_df.where("doc_id is null"), "shard")) == 8
    assert_contiguous_positions(collect_multiset(written_df, "shard", "position"))
