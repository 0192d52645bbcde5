"""Reachability and connected components over edge tables, converging in few iterations even for long chains.

Each iteration is materialized to the shared folder to truncate lineage, so executor loss recomputes at most one.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from haulbook.sources.workspace import materialize


def _materialize_iteration(
    df: DataFrame, continue_condition: str
) -> tuple[DataFrame, bool]:
    """Materialize one iteration and observe, in the same job, whether any row matches ``continue_condition``."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.expr(f"count_if({continue_condition}) AS unsettled")),
        "graph",
    )
    return materialized, observation.get["unsettled"] > 0


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for each pair connected by one or more directed edges.

    Each iteration self-joins the known paths, doubling the maximum path length covered.
    """
    paths = edges.select("source", "target", F.lit(1).alias("hops")).distinct()
    max_hops, should_continue = 1, True
    while should_continue:
        # Any shortest path longer than max_hops has a prefix that is a shortest path of exactly max_hops.
        prefixes = paths.filter(F.col("hops") == max_hops).selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        candidate_paths = paths.unionByName(prefixes.join(suffixes, "via").drop("via"))
        max_hops *= 2
        shortest_paths = candidate_paths.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        paths, should_continue = _materialize_iteration(
            shortest_paths, f"hops = {max_hops}"
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node connected to it. Minimum nodes get no row.

    Edges are undirected pairs of ``source`` and ``target``. They are rewired until each component is a star
    around its minimum node, using the alternating large-star/small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    current_edges = edges.filter("source <> target").selectExpr(
        "source AS node", "target AS neighbour"
    )
    has_changed = True
    while has_changed:
        current_edges, has_changed = _materialize_iteration(
            _small_star(_large_star(current_edges)), "rewired"
        )
    return current_edges.selectExpr("node", "neighbour AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    min_node = F.least("node", F.min("neighbour").over(Window.partitionBy("node")))
    return (
        symmetric_edges.withColumn("least", min_node)
        .filter("neighbour > node")
        .selectExpr(
            "least <> node AS rewired", "neighbour AS node", "least AS neighbour"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges must point to the smaller node."""
    return (
        edges.withColumn("least", F.min("neighbour").over(Window.partitionBy("node")))
        .selectExpr(
            "rewired OR neighbour <> least AS rewired",
            "IF(neighbour = least, node, neighbour) AS node",
            "least AS neighbour",
        )
        .groupBy("node", "neighbour")
        .agg(F.bool_or("rewired").alias("rewired"))
    )
