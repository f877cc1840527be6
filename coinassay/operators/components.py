"""Connected components that scale to graphs with long paths and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinassay.operators.skew import with_group_aggregate
from coinassay.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `parent`, the minimum node in its component.

    The minimum nodes themselves get no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    grows, and each iteration roughly halves the length of a path.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    neighbours = with_group_aggregate(
        symmetric_edges, "least", F.min, F.col("other"), ["centre"], "other"
    )
    return neighbours.filter(F.col("other") > F.col("centre")).select(
        F.col("other").alias("node"), F.least("centre", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and connect its other parents to that minimum."""
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    return with_group_aggregate(
        edges, "least", F.min, parent, ["node"], "parent"
    ).select(
        F.when(parent == min_parent, node).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("centre")) & (F.col("links") > 1)
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("centre", "other")
