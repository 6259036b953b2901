"""Tests for size checks, skew handling and query plan properties that matter at scale."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators import validation
from tallyhouse.operators.cells import get_latest_cells
from tallyhouse.operators.enrichment import to_structured
from tallyhouse.plans import merges
from tallyhouse.queries.validation import partner_feedback, structured_output
from tallyhouse.scale import sizing, skew
from tallyhouse.scale.sequences import (
    WindowFunctions,
    RangePartitionedWindowFunctions,
    choose_window_functions,
)
from tallyhouse.sources.storage import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    short_lived_scratch,
)
from tests.plain_tables import make_submitted_row
from tests.support import collect_multiset, make_df, get_executed_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on the key "hot" and the rest across many keys."""
    rng = Random(1)
    keys = ["hot"] * 100 + [
        rng.choice([None, *map(str, range(90))]) for _ in range(200)
    ]
    rows = [
        (key, position, rng.choice([None, 1, 2, 3]))
        for position, key in enumerate(keys)
    ]
    return make_df(
        spark, "key string, place int, amount int", rng.sample(rows, len(rows))
    )


def test_lookup_is_broadcast_only_below_threshold(spark, skewed):
    def get_join_plan() -> str:
        return get_executed_plan(
            spark.range(10**9).join(sizing.lookup(skewed.toDF("a", "id", "b")), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_join_plan()


def test_lookup_is_not_broadcast_when_too_large_uncompressed(spark):
    padded_df = materialize(
        spark.range(100_000).withColumn("text", repeat(lit("x"), 2_000))
    )
    wide_df = materialize(padded_df.withColumn("noise", xxhash64("id")))
    assert sizing.is_small(wide_df) and not sizing.fits_broadcast(wide_df)
    assert "Broadcast" not in get_executed_plan(
        spark.range(10**9).join(sizing.lookup(wide_df), "id")
    )


def test_small_aggregate_of_large_input_is_measured_and_broadcast(spark):
    large_df = spark.range(5_000_000)
    summary_df = large_df.groupBy((col("id") % 3).alias("id")).count()
    assert not sizing.is_small(summary_df)
    assert "BroadcastHashJoin" in get_executed_plan(
        large_df.join(sizing.lookup(summary_df), "id")
    )


def test_collect_over_row_limit_raises_instead_of_truncating(skewed, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_COLLECTED_ROWS", 3)
    assert sizing.distinct_labels(skewed, "amount") == [1, 2, 3]
    with pytest.raises(ValueError, match="at most 3"):
        sizing.distinct_labels(skewed, "key")


def test_hot_key_is_detected_and_not_shuffled_to_one_task(skewed, as_if_large):
    assert collect_multiset(
        skewed.where(skew.build_hot_key_condition(skewed, ["key"])), "key"
    ) == {("hot",): 100}
    assert skew.build_hot_key_condition(skewed, ["place"]) is None
    assert "Exchange" not in get_executed_plan(skew.colocate(skewed, "key"))
    assert isinstance(
        choose_window_functions(skewed, ["key"], ["place"]),
        RangePartitionedWindowFunctions,
    )


def test_large_outputs_are_rebalanced_only_with_many_shuffle_partitions(
    spark, skewed, as_if_large
):
    assert "Exchange" not in get_executed_plan(
        skew.cluster_bulk_for_write(skewed, "key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert "REBALANCE" in get_executed_plan(
            skew.cluster_bulk_for_write(skewed, "key")
        )


def test_duplicates_are_flagged_consistently_for_hot_and_regular_keys(
    skewed, as_if_large
):
    counts = collect_multiset(skewed, "key", "amount")
    expected = Counter(
        (*row, counts[row.key, row.amount] > 1) for row in skewed.collect()
    )
    assert (
        collect_multiset(
            skew.flag_duplicates(skewed, "again", ["key", "amount"], ["key"])
        )
        == expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_windows_match_standard_windows(skewed, keys):
    def collect_window_results(window_cls: type[WindowFunctions]) -> Counter:
        window = window_cls(keys, ["place"])
        df = window_cls(keys, [desc_nulls_last("amount")]).rank(skewed, "rank")
        df = window.running_sum(df, "sum", "place")
        return collect_multiset(
            window.next(window.previous(df, "before", "amount"), "after", "amount")
        )

    assert collect_window_results(
        RangePartitionedWindowFunctions
    ) == collect_window_results(WindowFunctions)


def test_scratch_uses_checkpoint_dir_and_materialize_truncates_lineage(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "/")
    assert create_scratch_folder(spark, "test").path.startswith(checkpoint_dir)
    materialized_df = materialize(skewed.groupBy("key").count())
    assert "Aggregate" not in get_executed_plan(materialized_df)


def test_short_lived_scratch_removes_only_folders_created_in_context(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with short_lived_scratch():
        inner_folder = create_scratch_folder(spark, "test")
        assert inner_folder.exists()
    assert outer_folder.exists() and not inner_folder.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("job", [validation.with_errors, to_structured])
def test_skewed_org_unit_is_split_across_tasks_above_broadcast_threshold(
    spark, references, job
):
    row = make_submitted_row(1, 1, "5")
    org_unit_col = when(col("id") % 3 == 0, "clinic").otherwise(
        col("id").cast("string")
    )
    columns = {name: lit(value) for name, value in row.items()} | {
        "orgunit": org_unit_col
    }
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for fixed_size_lookup in (
        "routes",
        "known_pairs",
        "mechanism_view",
        "element_view",
    ):
        references.lookup(fixed_size_lookup)
    with settings(spark, spark_conf):
        joined_df = job(spark.range(0, 60_000, 1, 8).withColumns(columns), references)
        joined_pdf = (
            joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    assert joined_pdf[joined_pdf.id % 3 == 0].task.value_counts().max() <= 20_000 / 4


def test_null_org_unit_is_not_treated_as_hot_key(spark, as_if_large):
    units = [None] * 100 + list(map(str, range(100)))
    df = make_df(
        spark,
        "flat_rows",
        [make_submitted_row(1, i, "1", orgunit=unit) for i, unit in enumerate(units)],
    )
    assert "REPARTITION_BY_COL" in get_executed_plan(get_latest_cells(df))
