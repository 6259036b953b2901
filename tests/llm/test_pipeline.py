"""Tests for each pipeline stage on the sample corpus with injected rows and on edge-case tables."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tallyhouse.llm import corpus, simhash
from tallyhouse.sources.storage import materialize
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_multiset, make_df


def test_each_filter_stage_drops_its_injected_document(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs, labels, benchmark = (
        corpus.read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_texts = sorted(
        text
        for (text,) in collect_multiset(
            docs.join(labels.where("quality = 1"), "doc_id"), "text"
        )
    )
    words = " ".join(high_quality_texts).split(" ")
    original, other_text = (
        " ".join(Random(seed).sample(words, 1_500)) for seed in (1, 2)
    )
    near_duplicate = f"{original} the"
    differing_bits = simhash.compute_fingerprint(
        original.encode()
    ) ^ simhash.compute_fingerprint(near_duplicate.encode())
    assert differing_bits.bit_count() <= simhash.MAX_DISTANCE
    # Synthetic texts, in order: original, low quality, duplicate, near-duplicate, benchmark leak.
    injected_texts = [
        original,
        other_text.replace(" ", "$$$ "),
        original.replace(" ", "  ", 3),
        near_duplicate,
        f"{other_text} {benchmark.first().text}",
    ]
    injected_df = documents(
        spark,
        [(1_000 + n, text, "en", "src1") for n, text in enumerate(injected_texts)],
    )
    docs = materialize(docs.unionByName(injected_df, allowMissingColumns=True))

    dtypes, ids = docs.dtypes, {
        doc_id for (doc_id,) in collect_multiset(docs, "doc_id")
    }
    *filters, (_, encode) = corpus_pipeline.STAGES
    for stage_number, (_, stage) in enumerate(filters, 1):
        docs = materialize(stage(spark, docs, data_dir))
        prev_ids, ids = ids, {doc_id for (doc_id,) in collect_multiset(docs, "doc_id")}
        assert docs.dtypes == dtypes and len(ids) > 0.8 * len(prev_ids)
        assert {doc_id for doc_id in prev_ids - ids if doc_id >= 1_000} == {
            1_000 + stage_number
        }
    encoded = encode(spark, docs, data_dir).where(
        "n_tokens = size(token_ids) and n_tokens > 0"
    )
    assert collect_multiset(encoded, "doc_id") == {(doc_id,): 1 for doc_id in ids}


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (EDGE_CASE_ROWS, [1, 4, 5, 5, None, -6, 7])]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows, kept):
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": make_df(spark, "doc_id long, quality int", [(4, 1), (5, None)]),
        "benchmark": make_df(spark, "item_id long, text string", [(None, None)]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    actual_ids = [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual_ids, key=str) == sorted(kept, key=str)
