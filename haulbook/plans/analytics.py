"""Cost and planning analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import BOTH_DIRECTIONS, DEFAULT_CONFIG, ReportConfig
from haulbook.operators import costs, planning
from haulbook.plans.inputs import (
    CLASSIFICATION_TABLES,
    REPORT_TABLES,
    Inputs,
    scoped_charges,
)
from haulbook.plans.items import delivery_items
from haulbook.sources.readers import DataLocation


def _load_classified_totals(
    spark: SparkSession, data: DataLocation, config: ReportConfig
) -> DataFrame:
    return Inputs(spark, data, config, *CLASSIFICATION_TABLES).classified_totals()


def leg_cost_by_quarter(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the freight cost per leg for each quarter in the reporting window."""
    return costs.leg_cost_by_quarter(
        scoped_charges(spark, data, config.scope), config.legs
    )


def carrier_scorecard(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each carrier's accrued versus contracted cost and share of spend, per quarter and leg family."""
    return costs.carrier_scorecard(
        scoped_charges(spark, data, config.scope), config.legs
    )


def top_lanes(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each quarter's top ten country-to-country lanes by cost, with their cost per kilogram."""
    return costs.top_lanes(scoped_charges(spark, data, config.scope))


def freight_rollup(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up deliveries, units and costs by quarter, region and country, with subtotals and a grand total."""
    return costs.freight_rollup(scoped_charges(spark, data, config.scope))


def charter_premium(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the per-kilogram premium of chartered over regular line haul on the same lane."""
    return costs.charter_premium(scoped_charges(spark, data, config.scope), config.legs)


def store_pickup_units(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each retail store's in-store pickup units and their share of its total units, per quarter."""
    return planning.store_pickup_units(delivery_items(spark, data, config))


def deployment_mix_shares(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each route label's share of units, per quarter, program and forecast region."""
    return planning.deployment_mix_shares(_load_classified_totals(spark, data, config))


def program_unit_cost_trend(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each program's contracted cost per unit quarter over quarter and year over year."""
    return planning.program_unit_cost_trend(
        _load_classified_totals(spark, data, config)
    )


def cost_change_bridge(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decompose the last full quarter's year-over-year cost change into volume, mix and rate effects."""
    return planning.cost_change_bridge(_load_classified_totals(spark, data, config))


def stock_transfer_flows(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate inbound stock transfers from each hub to each forecast distribution centre, per quarter."""
    return planning.stock_transfer_flows(
        _load_classified_totals(
            spark, data, config.with_scope(directions=BOTH_DIRECTIONS)
        )
    )


def proxy_reattribution(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the bulk freight that the report copies from each actual destination to each proxy country."""
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    return planning.proxy_reattribution(
        inputs.classified_totals(), inputs["proxy_countries"], config
    )


def proxy_chain_reach(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the countries bulk freight could reach by following proxy mappings transitively, including cycles."""
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    return planning.proxy_chain_reach(
        inputs.classified_totals(), inputs["proxy_countries"], config
    )


def proxy_cost_allocation(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each country's cost after allocating international bulk freight evenly across its proxy countries."""
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    return planning.proxy_cost_allocation(
        inputs.classified_totals(), inputs["proxy_countries"], config
    )
