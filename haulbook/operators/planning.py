"""Planning views over delivery items: route mix, unit costs, stores, stock transfers and proxies.

These views aggregate items directly rather than report rows, which gives the same totals without the report's
wide grouping key. All window functions run over aggregated rows, one per route label or quarter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions.measures import (
    TOTAL_RATED_COST_SQL,
    amount_sum,
    safe_divide,
    unit_sum,
)
from haulbook.functions.routing import RETAIL_STORE
from haulbook.layout import QUARTER
from haulbook.operators.graphs import shortest_hops
from haulbook.operators.joins import join_lookup
from haulbook.operators.report import (
    filter_mix_prefix,
    join_proxy_countries,
    retail_pickup_units,
)


def _sum_units_and_accrual(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys).agg(
        unit_sum("delivery_units"), amount_sum("accrual_cost_total_usd")
    )


def deployment_mix_shares(classified: DataFrame) -> DataFrame:
    """Compute each route label's share of units within its quarter, program and forecast region."""
    market_keys = ("fiscal_quarter", "program_code", "country_fcst")
    market_units = F.sum("delivery_units").over(Window.partitionBy(*market_keys))
    route_totals = _sum_units_and_accrual(classified, *market_keys, "deployment_mix")
    return route_totals.withColumn(
        "unit_share", safe_divide("delivery_units", market_units)
    )


def program_unit_cost_trend(classified: DataFrame) -> DataFrame:
    """Compute contracted cost per unit by program and quarter, with lags of exactly one and four quarters."""
    quarter_window = Window.partitionBy("program_code").orderBy("rolling_quarter")
    lagged_costs = {
        name: F.max("cost_per_unit").over(quarter_window.rangeBetween(-lag, -lag))
        for name, lag in (
            ("prior_quarter_cost_per_unit", 1),
            ("prior_year_cost_per_unit", 4),
        )
    }
    return (
        classified.groupBy("program_code", "rolling_quarter")
        .agg(
            unit_sum("delivery_units"),
            amount_sum(TOTAL_RATED_COST_SQL, "rated_cost_usd"),
        )
        .withColumn("cost_per_unit", safe_divide("rated_cost_usd", "delivery_units"))
        .withColumns(lagged_costs)
    )


def cost_change_bridge(
    classified: DataFrame, before_offset: int = -5, after_offset: int = -1
) -> DataFrame:
    """Decompose each route label's contracted cost change between two quarter offsets into volume, mix and rate.

    *Volume* is the effect of overall unit growth at the baseline mix and rates, *mix* is the change in the label's
    share at its baseline rate, and *rate* is the remainder. With no baseline units, the entire change counts as mix.
    """
    period_filters = {
        "before": f"rolling_quarter = {before_offset:d}",
        "after": f"rolling_quarter = {after_offset:d}",
    }
    route_totals = (
        classified.filter(F.col("rolling_quarter").isin(before_offset, after_offset))
        .groupBy("deployment_mix")
        .agg(
            *(
                unit_sum("delivery_units", f"units_{name}", predicate)
                for name, predicate in period_filters.items()
            ),
            *(
                amount_sum(TOTAL_RATED_COST_SQL, f"cost_{name}_usd", predicate)
                for name, predicate in period_filters.items()
            ),
        )
    )
    units_before = F.col("units_before")
    units_after = F.col("units_after")
    cost_before = F.col("cost_before_usd")
    cost_after = F.col("cost_after_usd")
    global_window = Window.partitionBy()
    growth = safe_divide(
        F.sum(units_after).over(global_window), F.sum(units_before).over(global_window)
    )
    baseline_rate = safe_divide(cost_before, units_before)
    effects = {
        "volume_effect_usd": ((growth - 1) * cost_before, F.lit(0.0)),
        "mix_effect_usd": (
            (units_after - growth * units_before) * baseline_rate,
            cost_after - cost_before,
        ),
        "rate_effect_usd": (cost_after - units_after * baseline_rate, F.lit(0.0)),
    }
    has_baseline = growth.isNotNull() & baseline_rate.isNotNull()
    return route_totals.withColumns(
        {
            name: F.when(has_baseline, effect).otherwise(fallback)
            for name, (effect, fallback) in effects.items()
        }
    )


def store_pickup_units(items: DataFrame) -> DataFrame:
    """Compute in-store pickup units and their share of total units per quarter and retail store."""
    return (
        items.filter(F.col("ship_point_type") == RETAIL_STORE)
        .groupBy(QUARTER, "ship_point")
        .agg(unit_sum("delivery_units"), retail_pickup_units())
        .withColumn(
            "pickup_share", safe_divide("retail_pickup_units", "delivery_units")
        )
    )


def stock_transfer_flows(classified: DataFrame) -> DataFrame:
    """Aggregate stock transfers by quarter, origin hub and forecast distribution centre."""
    return (
        classified.filter("sto_type = 'STO'")
        .groupBy(QUARTER, "ship_point", "dc_fcst")
        .agg(
            unit_sum("delivery_units"),
            amount_sum("accrual_wt_kg"),
            amount_sum(TOTAL_RATED_COST_SQL, "rated_cost_usd"),
            amount_sum("accrual_cost_total_usd"),
        )
    )


def proxy_reattribution(
    classified: DataFrame, proxies: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the freight that the report copies from each actual destination to each proxy country, per quarter."""
    proxy_rows = join_proxy_countries(
        filter_mix_prefix(classified, config.proxy_prefix), proxies
    )
    return _sum_units_and_accrual(
        proxy_rows, QUARTER, "from_country", "to_country", "to_region"
    )


def proxy_chain_reach(
    classified: DataFrame, proxies: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every country that a destination's bulk freight can reach through transitive proxy mappings."""
    edges = proxies.selectExpr(
        "from_country AS source", "to_country AS target"
    ).dropna()
    reachable = shortest_hops(edges).selectExpr(
        "source AS dest_country", "target AS reached_country", "hops"
    )
    freight = _sum_units_and_accrual(
        filter_mix_prefix(classified, config.proxy_prefix), "dest_country"
    )
    return join_lookup(freight, reachable, ["dest_country"], "inner").select(
        *reachable.columns, "delivery_units", "accrual_cost_total_usd"
    )


def proxy_cost_allocation(
    classified: DataFrame, proxies: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate accrual by quarter, program and country, splitting proxied freight evenly across its proxy countries.

    Unlike the report's proxy rows, this does not double-count. Costs are aggregated before joining the mappings.
    """
    targets = (
        proxies.dropna(subset=["from_country", "to_country"])
        .groupBy(
            F.col("from_country").alias("dest_country"),
            F.lit(True).alias("is_candidate"),
        )
        .agg(F.collect_set("to_country").alias("targets"))
    )
    is_candidate = (
        F.col("deployment_mix").startswith(config.proxy_prefix).alias("is_candidate")
    )
    shipped_costs = classified.groupBy(
        QUARTER, "program_code", "dest_country", is_candidate
    )
    shipped_costs = shipped_costs.agg(amount_sum("accrual_cost_total_usd", "cost"))
    return (
        join_lookup(shipped_costs, targets, ["dest_country", "is_candidate"])
        .selectExpr(
            "*",
            "posexplode(array(dest_country) || coalesce(targets, array())) AS (target_nr, country)",
        )
        .groupBy(QUARTER, "program_code", "country")
        .agg(
            amount_sum("cost", "shipped_usd", "target_nr = 0"),
            amount_sum(
                "cost", "moved_out_usd", "target_nr = 0 AND targets IS NOT NULL"
            ),
            F.expr(
                "sum(IF(target_nr > 0, double(cost) / size(targets), 0)) AS moved_in_usd"
            ),
        )
        .withColumn(
            "allocated_usd",
            F.expr("double(shipped_usd - moved_out_usd) + moved_in_usd"),
        )
    )
