"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each round rehashes the nodes, and every node picks the lowest hash among itself and its neighbours
as its leader. Edges are then rewritten to connect the leaders. The graph shrinks by a constant
factor per round regardless of topology, so even a long chain converges in O(log n) rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.hot_keys import skew_aware_join, find_hot_keys
from tallyhouse.sources.storage import materialize, create_empty_df

LINKS_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in an edge list.

    The input must have two non-null long columns. Each component is labelled with the id of one of
    its nodes. Every round is materialised to shared scratch storage.
    """
    both_directions = array(
        _edge_struct("node", "other"), _edge_struct("other", "node")
    )
    edges = materialize(
        input_edges.toDF("node", "other").select(inline(both_directions))
    )
    rounds: list[tuple[DataFrame, dict]] = []
    while n_edges := edges.count():
        n_partitions = -(-n_edges // LINKS_PER_TASK)
        hot_keys = find_hot_keys(edges, "node") if n_partitions > 1 else {}
        min_node = F.min(
            least(_ranked_node("node", len(rounds)), _ranked_node("other", len(rounds)))
        )
        leaders = edges.groupBy("node").agg(min_node["id"].alias("leader"))
        leaders = materialize(leaders.coalesce(n_partitions))
        for _ in ("one end", "the other"):
            edges = skew_aware_join(edges, leaders, "node", hot=hot_keys).select(
                "other", "leader"
            )
            edges = edges.toDF("node", "other")
        edges = materialize(
            edges.where("node != other").distinct().coalesce(n_partitions)
        )
        rounds.append((leaders, hot_keys))

    labels = create_empty_df(input_edges.sparkSession, "node long, component long")
    for leaders, hot_keys in reversed(rounds):
        leader_labels = (materialize(labels) if hot_keys else labels).toDF(
            "leader", "component"
        )
        labels = skew_aware_join(
            leaders, leader_labels, "leader", "left", hot_keys
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _edge_struct(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("other"))


def _ranked_node(end: str, round_idx: int) -> Column:
    return struct(xxhash64(end, lit(round_idx)).alias("rank"), col(end).alias("id"))
