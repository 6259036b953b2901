"""Tests for Arrow batching, skew handling, Bloom filters, connected components and versioning."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.llm import batches, corpus, sieve
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hot_keys import (
    skew_aware_join,
    find_hot_keys,
    salted_join,
    with_group_size,
)
from tallyhouse.llm.versions import VersionStore
from tallyhouse.sources.storage import Location
from tests.llm.samples import documents
from tests.support import collect_multiset, make_df, settings


def test_split_batches_bounds_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 4)
    texts = ["ab", None, "cd", "", "longer than a piece", "e"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in batches.split_batches([batch, batch[:0]])
    ]
    assert chunks == [["ab", None, "cd"], ["", "longer than a piece"], ["e"]]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_keeps_hot_key_spread_across_partitions(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 9_000, 1, 6).select(key)
    lookup_df = spark.range(0, 9_000, 2).select(col("id").alias("key"), lit("found"))
    assert find_hot_keys(skewed_df, "key") == {0: 3}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = skew_aware_join(skewed_df, lookup_df, "key", how)
        assert collect_multiset(joined) == collect_multiset(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_counts = collect_multiset(joined.select("key", spark_partition_id()))
    assert max(partition_counts.values()) == 500


def test_salted_join_distributes_hot_key_and_returns_all_matches(spark):
    skewed_df = spark.range(9_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    right_df = make_df(spark, "key long, n int", [(0, 1), (0, 2), (1, 3), (-1, 4)])
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined = salted_join(
            skewed_df, right_df, "key", "id", find_hot_keys(skewed_df, "key")
        )
        assert collect_multiset(joined) == collect_multiset(
            skewed_df.join(right_df, "key")
        )
        partition_counts = collect_multiset(joined.select("key", spark_partition_id()))
    assert max(partition_counts.values()) < 6_000


def test_with_group_size_counts_hot_and_regular_keys(spark, as_if_large, as_if_skewed):
    df = spark.range(300).select(greatest(col("id") % 150, lit(49)).alias("key"))
    expected = {(49, 100): 100} | {(key, 2): 2 for key in range(50, 150)}
    assert collect_multiset(with_group_size(df, "key")) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(0, 20_000, 10).select(xxhash64("id").alias("hash"))
    candidates, rejected = sieve.split_by_bloom_filter(
        spark.range(20_000), xxhash64("id"), hashes
    )
    assert candidates.where("id % 10 = 0").count() == 2_000
    assert 20_000 - rejected.count() == candidates.count() < 2_010


@pytest.mark.parametrize("sieve_bits", [1, sieve.SIEVE_BITS])
def test_filtering_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    docs = documents(
        spark, [(n, "text", "en") for n in range(400)] + [(0, "text", "de")]
    )
    decisions = docs.select(
        "doc_id", corpus.text_hash(), (col("doc_id") % 2 == 0).alias("kept")
    )
    expected = {(n, "en"): 1 for n in range(0, 400, 2)} | {(0, "de"): 1}
    assert (
        collect_multiset(
            corpus.exclude_documents(docs, decisions.where("not kept")),
            "doc_id",
            "lang",
        )
        == expected
    )
    del expected[0, "en"]
    assert (
        collect_multiset(
            corpus.select_kept_documents(docs, decisions), "doc_id", "lang"
        )
        == expected
    )


def test_connected_components_of_chain_star_and_pair(spark, as_if_skewed):
    chain, star = range(100), range(200, 300)
    edges = (
        [(n, n + 1) for n in chain[:-1]]
        + [(250, n) for n in star]
        + [(-1, -2), (-2, -1)]
    )
    members = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges)
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [[-2, -1], list(chain), list(star)]


def test_version_store_rejects_overwrite(spark, tmp_path):
    store = VersionStore(Location(spark, tmp_path / "new"))
    assert store.latest() == 0
    store.write(1, {"a": [1]})
    with pytest.raises(FileExistsError):
        store.write(1, {"a": [2]})
    assert (store.latest(), store.read(1)) == (1, {"a": [1]})
