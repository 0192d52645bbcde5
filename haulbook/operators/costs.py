"""Cost analyses that depend only on charges, which the caller has already filtered to the reporting scope.

All window functions run over aggregated rows (one per carrier, lane or deal type), never over raw charges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.config import LEGS, Legs
from haulbook.functions.measures import amount_sum, safe_divide, unit_sum
from haulbook.layout import QUARTER
from haulbook.operators import pivot
from haulbook.operators.scope import filter_legs

LANE_KEY = ("source_country", "dest_country")


def leg_cost_by_quarter(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Return quarterly item counts, units and accrued cost per leg family. Each item belongs to exactly one quarter."""
    items = pivot.aggregate_by_item(
        charges,
        pivot.collapse_attributes([QUARTER]),
        pivot.item_quantity(),
        pivot.pivot_accrual_cost(legs),
        pivot.total_accrual_cost(),
    )
    cost_cols = (name for name in items.columns if name.startswith("accrual_cost_"))
    return items.groupBy(QUARTER).agg(
        F.count("*").alias("item_count"),
        unit_sum("delivery_units"),
        *map(amount_sum, cost_cols),
    )


def carrier_scorecard(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Return cost, accrued-to-contracted cost ratio and share of spend per quarter, leg family and carrier.

    The ratio includes only charges that have both costs, so pending accruals do not bias it downward.
    """
    leg_family = F.coalesce(
        *(F.when(F.col("leg_type").isin(*leg.codes), leg.suffix) for leg in legs),
        F.lit("other"),
    )
    settled_accrual = F.expr(
        "sum(accrual_cost_usd) FILTER (WHERE rated_cost_usd IS NOT NULL)"
    )
    settled_rated = F.expr(
        "sum(rated_cost_usd) FILTER (WHERE accrual_cost_usd IS NOT NULL)"
    )
    carrier_totals = charges.groupBy(
        QUARTER, leg_family.alias("leg_family"), "carrier_code"
    ).agg(
        F.count("*").alias("charge_rows"),
        amount_sum("rated_cost_usd"),
        amount_sum("accrual_cost_usd"),
        safe_divide(settled_accrual, settled_rated).alias("accrual_ratio"),
    )
    family_spend = F.sum("rated_cost_usd").over(
        Window.partitionBy(QUARTER, "leg_family")
    )
    return carrier_totals.withColumn(
        "spend_share", safe_divide("rated_cost_usd", family_spend)
    )


def top_lanes(charges: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each quarter's most expensive country-to-country lanes, with their contracted cost per kilogram."""
    rank_window = Window.partitionBy(QUARTER).orderBy(
        F.desc("rated_cost_usd"), *map(F.asc_nulls_last, LANE_KEY)
    )
    return (
        charges.groupBy(QUARTER, *LANE_KEY)
        .agg(amount_sum("rated_cost_usd"), amount_sum("rated_wt_kg"))
        .select(
            QUARTER,
            F.row_number().over(rank_window).alias("lane_rank"),
            *LANE_KEY,
            "rated_cost_usd",
            "rated_wt_kg",
        )
        .filter(F.col("lane_rank") <= top_n)
        .withColumn("cost_per_kg", safe_divide("rated_cost_usd", "rated_wt_kg"))
    )


def freight_rollup(charges: DataFrame) -> DataFrame:
    """Roll up deliveries, units and costs by quarter, region and country, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotal nulls from missing values.
    """
    rollup_cols = (QUARTER, "dest_region", "dest_country")
    cost_exprs = [amount_sum("rated_cost_usd"), amount_sum("accrual_cost_usd")]
    items = pivot.aggregate_by_item(
        charges,
        pivot.collapse_attributes(rollup_cols),
        pivot.item_quantity(),
        cost_exprs,
    )
    depth = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        items.withColumn("dest_region", F.trim("dest_region"))
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.count_distinct("delivery_id").alias("deliveries"),
            unit_sum("delivery_units"),
            *cost_exprs,
        )
        .select(
            "depth",
            *rollup_cols,
            "deliveries",
            "delivery_units",
            "rated_cost_usd",
            "accrual_cost_usd",
        )
    )


def charter_premium(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Compare the cost per kilogram of chartered and regular line haul for each lane and deal type."""
    is_chartered = F.upper("charter_flag").eqNullSafe("Y")
    line_haul = filter_legs(charges, legs.line_haul.codes).filter(
        "rated_cost_usd IS NOT NULL AND rated_wt_kg > 0"
    )
    deal_costs = (
        line_haul.withColumns(
            {
                "chartered": is_chartered,
                "charter_deal_type": F.when(is_chartered, F.upper("charter_deal_type")),
            }
        )
        .groupBy(*LANE_KEY, "chartered", "charter_deal_type")
        .agg(
            F.count("*").alias("charter_rows"),
            safe_divide(F.sum("rated_cost_usd"), F.sum("rated_wt_kg")).alias(
                "cost_per_kg"
            ),
        )
    )
    regular_cost_per_kg = F.max(F.when(~F.col("chartered"), F.col("cost_per_kg"))).over(
        Window.partitionBy(*LANE_KEY)
    )
    return (
        deal_costs.withColumn("regular_cost_per_kg", regular_cost_per_kg)
        .filter("chartered")
        .drop("chartered")
        .withColumnRenamed("cost_per_kg", "charter_cost_per_kg")
        .withColumn(
            "premium_ratio", safe_divide("charter_cost_per_kg", "regular_cost_per_kg")
        )
    )
