"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count and repeatedly halves long paths. Each step is implemented as an
aggregation and a salted join, so high-degree nodes and giant components need not fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.functions.columns import explode_structs, record
from cartpath.plans.scratch import materialize
from cartpath.plans.skew import HotKeys, find_hot_keys, lookup_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node of its component.

    ``edges`` has the columns ``node`` and ``neighbour`` with ``node > neighbour``. The result has
    the columns ``node`` and ``root``, and omits the root nodes themselves.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), ["node"])
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges.select("node", F.col("neighbour").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = record(node=F.col("neighbour"), neighbour=F.col("node"))
    return edges.select(explode_structs([F.struct("node", "neighbour"), reverse_edge]))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
        .where((F.col("smallest") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )


def _min_node_per_neighbourhood(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its closed neighbourhood."""
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("larger")
    )
    joined = lookup_join(
        reversed_edges,
        _min_node_per_neighbourhood(_symmetrize_edges(edges)),
        ["node"],
        hot=hot_keys,
    )
    return joined.select(
        F.col("larger").alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _min_node_per_neighbourhood(edges), ["node"], hot=hot_keys
    )
    is_smallest = F.col("neighbour") == F.col("smallest")
    source_node = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbour"))
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()
