"""Jobs that impute missing values, estimate costs and forecast delivery volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import LINE_KEY
from haulbook.models import fuel, gaps, volume
from haulbook.plans.inputs import scoped_charges
from haulbook.plans.items import delivery_items
from haulbook.sources.readers import DataLocation, read_table
from haulbook.sources.schemas import LEGACY_RECORDS

# First day of fiscal 2026 Q1, the latest quarter with complete actuals.
FORECAST_START = date(2026, 2, 1)


def pending_accrual_estimate(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each pending accrual so that costs for recent quarters are not understated."""
    return gaps.pending_accrual_estimate(
        scoped_charges(spark, data, config.scope, "charge_name")
    )


def expected_cost_by_quarter(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each quarter's total cost once its pending accruals are posted."""
    return gaps.expected_cost_by_quarter(scoped_charges(spark, data, config.scope))


def ship_point_type_inference(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Infer missing ship-point types from the shipping patterns of items with a known type."""
    return gaps.ship_point_type_inference(delivery_items(spark, data, config))


def final_carrier_type_inference(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Infer final-leg carrier types where a missing value makes the report classify a parcel as bulk."""
    return gaps.final_carrier_type_inference(
        scoped_charges(spark, data, config.scope, "charge_name"), config.legs
    )


def fuel_surcharge_estimate(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the fuel portion (reported as zero) of each item's contracted cost, alongside the legacy surcharge."""
    legacy_records = read_table(
        spark, data, LEGACY_RECORDS.only(*LINE_KEY, "record_type", "fuel_surcharge_usd")
    )
    return fuel.fuel_surcharge_estimate(
        scoped_charges(spark, data, config.scope, "fuel_rate"),
        legacy_records,
        config.legs,
    )


def weekly_volume_forecast(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    first_week: date = FORECAST_START,
) -> DataFrame:
    """Forecast weekly deliveries per region for one quarter from historical shipments, alongside actuals."""
    charges = scoped_charges(spark, data, config.scope.over_all_time(), "ship_date")
    return volume.weekly_volume_forecast(charges, first_week)
