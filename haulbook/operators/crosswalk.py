"""Group legacy and current product groups into families connected by shared products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.measures import unit_sum
from haulbook.operators.graphs import connected_components
from haulbook.operators.hierarchy import CURRENT_MODEL, LEGACY_MODEL
from haulbook.operators.summaries import stack_metrics
from haulbook.sources.workspace import materialize


def _build_group_edges(assignments: DataFrame) -> DataFrame:
    """Build an edge from each of a product's groups to its minimum group label, with a product count per edge.

    This is the only step that reads the catalog. A product's set of groups is bounded by the group
    definitions, and yields one edge per group rather than one per pair. Assignments with a null product ID
    are aggregated separately, so their groups appear as nodes without being connected to each other.
    """
    label = F.concat("model", F.lit(":"), "product_group")
    labels_by_product = assignments.groupBy(
        "product_id", F.when(F.isnull("product_id"), label)
    ).agg(F.collect_set(label).alias("labels"))
    return (
        labels_by_product.select(
            "product_id",
            F.array_min("labels").alias("target"),
            F.explode("labels").alias("source"),
        )
        .groupBy("source", "target")
        .agg(F.count("product_id").alias("products"))
    )


def group_crosswalk_families(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Assign each group in either hierarchy to a family: the connected component of groups that share products.

    Products only move within a family, so family totals are comparable between the two hierarchies.
    """
    assignments = stack_metrics({LEGACY_MODEL: legacy, CURRENT_MODEL: current}, "model")
    edges = materialize(_build_group_edges(assignments), "group-links")
    # Count each product once, on the self-loop of its minimum group.
    groups = edges.groupBy(F.col("source").alias("node")).agg(
        unit_sum("products", where="source = target")
    )
    family_window = Window.partitionBy("family_label")
    model_and_group = F.split("node", ":", 2)
    return (
        groups.join(connected_components(edges), "node", "left")
        .withColumn("family_label", F.coalesce("component", "node"))
        .select(
            model_and_group[0].alias("model"),
            model_and_group[1].alias("product_group"),
            "family_label",
            F.count("*").over(family_window).alias("family_groups"),
            F.sum("products").over(family_window).alias("family_products"),
        )
    )
