"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its
leader. The graph shrinks by a constant factor on average, so even a long chain converges in a
logarithmic number of progressively smaller iterations. High-degree nodes need only aggregations
and joins, so adjacency lists are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from tillstar.operators.joins import lookup, lookup_all
from tillstar.storage.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``."""
    directed_edges = df.select(
        col(src_col).alias("node"), col(dst_col).alias("neighbour")
    )
    edges = _deduplicate_edges(
        directed_edges.union(directed_edges.select("neighbour", "node"))
    )
    empty_labels = edges.select("node", col("neighbour").alias("component")).limit(0)

    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        neighbour_leaders = leaders.toDF("neighbour", "far_leader")
        contracted = lookup_all(
            edges,
            [(leaders, ["node"]), (neighbour_leaders, ["neighbour"])],
            spread=edges.columns,
        )
        edges = _deduplicate_edges(contracted.select("leader", "far_leader"))

    labels = (
        leader_mappings.pop().toDF("node", "component")
        if leader_mappings
        else empty_labels
    )
    for leaders in reversed(leader_mappings):
        joined = lookup(
            leaders, labels.toDF("leader", "component"), ["leader"], spread=["node"]
        )
        labels = materialize(
            joined.selectExpr("node", "nvl(component, leader) AS component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("node", "neighbour").filter("node != neighbour").distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("holder")
        )

    min_key = least(F.min(build_sort_key("neighbour")), build_sort_key("node"))
    return materialize(edges.groupBy("node").agg(min_key["holder"].alias("leader")))
