"""Approximate data profiling in a single scan, shuffling fixed-size sketches instead of rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.measures import safe_divide, unit_sum
from haulbook.layout import QUARTER
from haulbook.operators.summaries import union_by_name

# A distinct-count sketch retains 2^14 hashes. It is exact up to that cardinality, with about 0.8% error above it.
LOG2_DISTINCT_ENTRIES = 14
# A quantile sketch is exact up to this many values, with about 0.1% rank error above that.
QUANTILE_ENTRIES = 3000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of products each top-k sketch tracks and returns. These sizes keep the count error below 0.07% of all rows.
TRACKED_PRODUCTS = 12_000
TOP_PRODUCTS = 2500
# Sketches of the input splits are merged in this many tasks first, so that no single task merges them all.
MERGE_FAN_IN = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_FAN_IN)


def approx_distinct_shipments(charges: DataFrame) -> DataFrame:
    """Estimate distinct counts of deliveries, delivery lines and products, per quarter and overall.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect it.
    The overall counts are computed by merging the quarterly sketches.
    """
    key_exprs = {
        "deliveries": "xxhash64(delivery_id)",
        "item_count": "xxhash64(delivery_id, item_nr)",
        "products": "IF(product_id IS NULL, NULL, xxhash64(product_id))",
    }
    merge_aggregates = [
        unit_sum("charge_rows"),
        *(
            F.theta_union_agg(name, LOG2_DISTINCT_ENTRIES).alias(name)
            for name in key_exprs
        ),
    ]
    quarterly = (
        _with_merge_group(charges)
        .groupBy(QUARTER, "merge_group")
        .agg(
            F.count("*").alias("charge_rows"),
            *(
                F.theta_sketch_agg(F.expr(key), LOG2_DISTINCT_ENTRIES).alias(name)
                for name, key in key_exprs.items()
            ),
        )
        .groupBy(QUARTER)
        .agg(*merge_aggregates)
    )
    overall = quarterly.agg(*merge_aggregates).withColumn("is_total", F.lit(True))
    sketches = union_by_name([quarterly.withColumn("is_total", F.lit(False)), overall])
    estimates = (F.theta_sketch_estimate(name).alias(name) for name in key_exprs)
    return sketches.select("is_total", QUARTER, "charge_rows", *estimates)


def approx_cost_per_kg_quantiles(
    charges: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of the contracted cost per kilogram for each leg and carrier using KLL sketches."""
    keys = ("leg_type", "carrier_code")
    sketch = F.kll_sketch_agg_double(
        safe_divide("rated_cost_usd", "rated_wt_kg"), QUANTILE_ENTRIES
    )
    merged = (
        _with_merge_group(
            charges.filter("rated_cost_usd IS NOT NULL AND rated_wt_kg > 0")
        )
        .groupBy(*keys, "merge_group")
        .agg(F.count("*").alias("charge_rows"), sketch.alias("rates"))
        .groupBy(*keys)
        .agg(
            unit_sum("charge_rows"),
            F.kll_merge_agg_double("rates", QUANTILE_ENTRIES).alias("rates"),
        )
    )
    estimates = (
        F.kll_sketch_get_quantile_double("rates", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    return merged.select(*keys, "charge_rows", *estimates)


def approx_frequent_products(
    charges: DataFrame, min_share: float = 0.01, margin: float = 0.001
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of charge rows, with estimated row counts.

    To avoid false negatives, products estimated up to ``margin`` below that share are also included. The
    margin must exceed the sketches' error.
    """
    top_products = (
        _with_merge_group(charges.filter("product_id IS NOT NULL"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("group_rows"),
            F.expr(
                f"approx_top_k(product_id, {TOP_PRODUCTS}, {TRACKED_PRODUCTS}) AS leaders"
            ),
        )
        .select("group_rows", F.posexplode_outer("leaders").alias("place", "leader"))
    )
    # Count each merge group's rows once, on its first top-k entry. The window only sees the bounded top-k results.
    products = top_products.groupBy(F.col("leader.item").alias("product_id")).agg(
        unit_sum("leader.count", "estimated_rows"),
        unit_sum("group_rows", where="coalesce(place, 0) = 0"),
    )
    return (
        products.withColumn(
            "total_rows", F.sum("group_rows").over(Window.partitionBy())
        )
        .filter(F.col("estimated_rows") >= (min_share - margin) * F.col("total_rows"))
        .drop("group_rows")
    )
