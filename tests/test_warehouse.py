"""Tests for warehouse write modes and atomic commits."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error

from tallyhouse.sources.warehouse import TableExistsError, Warehouse, TableWrite
from tests.support import collect_multiset, make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, tmp_path / "a [new] warehouse")
    seeded_warehouse.write("numbers", spark.range(1))
    return seeded_warehouse


def test_create_rejects_existing_table_and_overwrite_replaces_it(spark, warehouse):
    with pytest.raises(TableExistsError):
        warehouse.write("numbers", spark.range(5), "create")
    assert collect_multiset(warehouse.read("numbers")) == {(0,): 1}
    assert warehouse.unused_folders() == []

    warehouse.write("numbers", make_df(spark, "word string", [("x",)]), "overwrite")
    assert collect_multiset(Warehouse(spark, warehouse.root).read("numbers")) == {
        ("x",): 1
    }
    assert len(warehouse.unused_folders()) == 1


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, warehouse):
    warehouse.write(
        "numbers", make_df(spark, "word string, id bigint", [("x", 1)]), "append"
    )
    warehouse.write("numbers", make_df(spark, "word string", [("y",)]), "append")
    with pytest.raises(TypeError, match="bigint"):
        warehouse.write("numbers", make_df(spark, "id string", [("z",)]), "append")
    assert collect_multiset(warehouse.read("numbers")) == {
        (0, None): 1,
        (1, "x"): 1,
        (None, "y"): 1,
    }


def test_replace_partitions_overwrites_only_written_partitions(spark, warehouse):
    def replace_partitions(*rows: tuple) -> None:
        df = make_df(spark, "part string, n int", list(rows))
        warehouse.commit(TableWrite("parts", df, "replace_partitions", col("part")))

    replace_partitions(("a/1", 1), ("b", 1))
    replace_partitions(("a/1", 2), ("c", 2))
    assert collect_multiset(warehouse.read("parts")) == {
        ("a/1", 2): 1,
        ("b", 1): 1,
        ("c", 2): 1,
    }
    assert collect_multiset(warehouse.read("parts", ["a/1", "z"])) == {("a/1", 2): 1}
    assert warehouse.read("parts", []).isEmpty()


def test_failed_commit_leaves_warehouse_unchanged(spark, warehouse):
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("n"))
    writes = TableWrite("numbers", spark.range(9), "overwrite"), TableWrite(
        "other", failing_df
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.commit(*writes, drop=["numbers"], note="done")
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.table_names(), reopened.properties()) == (["numbers"], {})
    assert reopened.read("numbers").count() == 1


def test_staged_rows_are_readable_but_not_in_table_until_commit(spark, warehouse):
    staged = warehouse.stage(TableWrite("numbers", spark.range(5, 7), "append"))
    assert (staged.rows.count(), warehouse.read("numbers").count()) == (2, 1)
    warehouse.commit(staged)
    assert warehouse.read("numbers").count() == 3


def test_commit_drops_specified_tables(spark, warehouse):
    warehouse.commit(TableWrite("fresh", spark.range(1)), drop=["numbers", "absent"])
    assert warehouse.table_names() == ["fresh"]
    with pytest.raises(KeyError, match="numbers"):
        warehouse.read("numbers")


def test_bucket_count_is_fixed_by_first_commit(spark, tmp_path):
    Warehouse(spark, tmp_path, buckets=5).write("numbers", spark.range(1))
    assert Warehouse(spark, tmp_path, buckets=9).buckets == 5
