"""Connected components for highly skewed graphs, where one node may have a third of all edges."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulbook.sources.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum connected node ID. Those root nodes are omitted.

    ``edges`` holds undirected (``node``, ``neighbour``) pairs. In each iteration, every node selects the minimum of
    its lower-ID neighbours as its parent. The edge to the parent is then shortcut to the grandparent, and every
    other edge is moved to the parents of its endpoints, following Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). The edge count never grows, path lengths shrink geometrically, and
    a node's edges are aggregated map-side or joined, never collected.
    """
    edges = scratch.store(_orient_edges(edges.select("node", "neighbour")).distinct())
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        observation = Observation()
        relinked_edges = (
            _relink_to_parents(edges, parents)
            .groupBy("node", "neighbour")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges = scratch.store(
            relinked_edges.observe(
                observation, F.count_if("moved").alias("count")
            ).drop("moved")
        )
        if edges.isEmpty() or not observation.get["count"]:
            return parents.withColumnRenamed("parent", "component")


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    neighbour_parents = parents.select(
        F.col("node").alias("neighbour"), F.col("parent").alias("beyond")
    )
    is_parent_edge = F.col("neighbour") == F.col("parent")
    return _orient_edges(
        edges.join(parents, "node")
        .join(neighbour_parents, "neighbour", "left")
        .select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("beyond", "neighbour").alias("neighbour"),
            (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the higher to the lower node ID and drop self-loops."""
    endpoints = {
        "node": F.greatest("node", "neighbour"),
        "neighbour": F.least("node", "neighbour"),
    }
    return edges.filter("node <> neighbour").withColumns(endpoints)
