"""Validation rules: comparisons between sums of elements that every site report should satisfy."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    explode,
    when,
)

from tallyhouse.functions.numbers import VALUE_TYPE, total
from tallyhouse.layout import REPORT_IDS
from tallyhouse.scale.sizing import lookup

COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
}


def find_unsupported_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that cannot be evaluated because their operator is unsupported."""
    is_unsupported = ~col("operator").isin(*COMPARISON_OPERATORS)
    return rules.where(is_unsupported).select("rule_id", "description", "operator")


def explode_rule_terms(rules: DataFrame) -> DataFrame:
    """Explode each supported rule to one row per distinct element, flagging the sides it is on."""
    left, right = (
        coalesce(side, array()) for side in ("left_elements", "right_elements")
    )
    element = col("dataelement")
    return (
        rules.where(col("operator").isin(*COMPARISON_OPERATORS))
        .withColumn("dataelement", explode(array_union(left, right)))
        .select(
            "rule_id",
            "operator",
            "dataelement",
            array_contains(left, element).alias("on_left"),
            array_contains(right, element).alias("on_right"),
        )
    )


def find_violations(imported_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per file, site report and violated rule, with the report's ``im``.

    Each element's sum is joined only to the rules that reference it, avoiding a cross join of
    reports and rules. A rule is skipped if the report has no rows for it. Input that is already
    partitioned by org unit needs no further shuffle.
    """

    def sum_side(side_flag: str) -> Column:
        return total(when(col(side_flag), col("value")).otherwise(0))

    left = col("left_total")
    right = col("right_total")
    rule_op = col("operator")
    is_satisfied = coalesce(
        *[
            when(rule_op == op, compare(left, right))
            for op, compare in COMPARISON_OPERATORS.items()
        ]
    )
    report_keys = ("im", "file_id", *REPORT_IDS)
    return (
        imported_rows.groupBy(*report_keys, "dataelement")
        .agg(F.sum(col("value").try_cast(VALUE_TYPE)).alias("value"))
        .join(lookup(explode_rule_terms(rules)), "dataelement")
        .groupBy(*report_keys, "rule_id", "operator")
        .agg(
            sum_side("on_left").alias("left_total"),
            sum_side("on_right").alias("right_total"),
        )
        .where(~is_satisfied)
        .select(*report_keys, "rule_id", "left_total", "operator", "right_total")
    )
