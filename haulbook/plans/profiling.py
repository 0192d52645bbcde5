"""Data profiling jobs for the charge source."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.operators import profiles, sketches
from haulbook.plans.inputs import scoped_charges
from haulbook.sources.readers import (
    DataLocation,
    resolve_table_location,
    open_location,
    read_table,
    scan_charges,
)
from haulbook.sources.schemas import CHARGES

FUEL_COLUMNS = ("fuel_rate", "fuel_charge_type")


def leg_type_domain(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the distinct leg types in recent charges to confirm that the pivot covers them all."""
    return profiles.leg_type_domain(scoped_charges(spark, data, config.scope.recent()))


def charge_profile(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count recent charge rows by charge name and category, most frequent first."""
    return profiles.charge_profile(
        scoped_charges(
            spark, data, config.scope.recent(), "charge_name", "charge_category"
        )
    )


def ship_point_classes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List every ship point and raw type in the charges with its ship-point type and deployment."""
    return profiles.ship_point_classes(scan_charges(spark, data))


def spot_check_item(
    spark: SparkSession, data: DataLocation, line: tuple[str, int] | None = None
) -> DataFrame:
    """Return all charges for one delivery line by leg, defaulting to the first line in the source."""
    charges = read_table(spark, data, CHARGES.only(*profiles.SPOT_CHECK_COLUMNS))
    return profiles.spot_check_item(
        charges, *(line or profiles.first_delivery_line(charges))
    )


def spot_check_sample(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of delivery lines, stratified by quarter and region, for manual review."""
    return profiles.spot_check_sample(
        scoped_charges(spark, data, config.scope), seed=seed
    )


def completeness_by_leg(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the charges missing an accrual, a carrier type or fuel detail for each leg."""
    return profiles.completeness_by_leg(
        scoped_charges(spark, data, config.scope, *FUEL_COLUMNS)
    )


def fuel_detail_profile(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile the completeness of the fuel columns to assess whether they could replace the zero surcharge."""
    return profiles.fuel_detail_profile(
        scoped_charges(spark, data, config.scope, *FUEL_COLUMNS)
    )


def scope_funnel(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize all charges by quarter and by the report filter that excludes them, if any."""
    return profiles.scope_funnel(scan_charges(spark, data), config.scope)


def column_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile missing values, padding and length for every string column in the source, including undeclared ones."""
    return profiles.column_profile(
        open_location(spark, resolve_table_location(data, CHARGES))
    )


def pending_accrual_aging(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize unaccrued charges and their rated cost by carrier and age. The report shows their accrual as 0."""
    return profiles.pending_accrual_aging(
        scoped_charges(spark, data, config.scope, "ship_date"), config.as_of_date
    )


def accrual_outliers(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find charges whose ratio of accrued to contracted cost is far above the median for their carrier and leg."""
    return profiles.accrual_outliers(
        scoped_charges(spark, data, config.scope, "charge_name")
    )


def approx_distinct_shipments(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate distinct counts of deliveries, delivery lines and products, per quarter and over all history."""
    return sketches.approx_distinct_shipments(
        scoped_charges(spark, data, config.scope.over_all_time())
    )


def approx_cost_per_kg_quantiles(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the median and upper quantiles of contracted cost per kilogram for each leg and carrier."""
    return sketches.approx_cost_per_kg_quantiles(
        scoped_charges(spark, data, config.scope)
    )


def approx_frequent_products(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate which products account for at least 1% of all charges, as their classification matters most."""
    return sketches.approx_frequent_products(
        read_table(spark, data, CHARGES.only("product_id"))
    )
