"""Jobs that build the item-level tables used by the freight report."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import CLASSIFIED_ITEM_COLUMNS, ITEM_KEY
from haulbook.operators import enrich, pivot
from haulbook.plans.inputs import CLASSIFICATION_TABLES, Inputs
from haulbook.sources.readers import DataLocation, scan_charges
from haulbook.sources.schemas import HIERARCHY_TABLES, MASTER_CODES, REPORT_CHARGES


def item_attributes(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate and normalize the attributes repeated across charges, returning one row per delivery item."""
    return pivot.item_attributes(scan_charges(spark, data), config)


def item_leg_measures(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot carriers, weights and costs by leg for each delivery item, counting its units once."""
    return pivot.item_leg_measures(scan_charges(spark, data), config)


def delivery_items(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the wide delivery-item table used by the report and the item audits."""
    return pivot.delivery_items(scan_charges(spark, data), config)


def product_groups(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each product to its finance group in the current hierarchy."""
    return Inputs(spark, data, config, *HIERARCHY_TABLES).product_groups()


def enriched_items(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich each delivery item with its product group, carrier flag, program, forecast labels and origin."""
    inputs = Inputs(spark, data, config, *CLASSIFICATION_TABLES)
    enriched = enrich.enrich_items(
        inputs.delivery_items(), inputs.lookups(), config, inputs["charges"]
    )
    return enriched.select(
        *ITEM_KEY,
        "product_group",
        "known_carrier_flag",
        "program_code",
        "country_fcst",
        "dc_fcst",
        "origin_fcst",
        "origin",
    )


def item_routes(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Derive each delivery item's shipment mode, sales channel, bulk/parcel class and stock-transfer type."""
    routed = enrich.route_items(delivery_items(spark, data, config))
    return routed.select(
        *ITEM_KEY, "shipment_mode", "channel", "bulk_parcel", "sto_type"
    )


def classified_items(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the report's item-level detail, including the deployment mix label used for planning."""
    return (
        Inputs(spark, data, config, *CLASSIFICATION_TABLES)
        .classified_items()
        .select(*CLASSIFIED_ITEM_COLUMNS)
    )


def backfill_ship_point_type(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill missing ship-point types from the site master, returning each item's old and new values."""
    inputs = Inputs(spark, data, config, REPORT_CHARGES, MASTER_CODES)
    sites = enrich.site_master(inputs["master_codes"])
    return enrich.backfill_ship_point_type(
        inputs.delivery_items(), sites, config
    ).select(
        *ITEM_KEY,
        "ship_point",
        "ship_point_type",
        "deployment",
        "filled_type_raw",
        "new_ship_point_type",
        "new_deployment",
    )
