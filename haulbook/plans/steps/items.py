"""Steps that pivot, enrich and classify delivery items. Each returns an item's inputs alongside the result."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from haulbook.config import BOTH_DIRECTIONS, DEFAULT_CONFIG, REPORT_SCOPE
from haulbook.layout import ITEM_KEY
from haulbook.operators import enrich, hierarchy, lookup_checks, pivot
from haulbook.plans.inputs import CLASSIFICATION_TABLES, Inputs, scoped_charges
from haulbook.plans.items import classified_items, delivery_items
from haulbook.sources.readers import DataLocation, read_tables, scan_lookup
from haulbook.sources.schemas import HIERARCHY_TABLES, REPORT_CHARGES


def _aggregate_scoped_items(
    spark: SparkSession, data: DataLocation, part: Iterable[Column]
) -> DataFrame:
    return pivot.aggregate_by_item(scoped_charges(spark, data, REPORT_SCOPE), part)


def collapse_attributes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate each item's charges to one value per attribute, before normalization."""
    return _aggregate_scoped_items(spark, data, pivot.collapse_attributes())


def normalize_codes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Normalize each item's region, city, channel and charter columns to their published format."""
    code_columns = [
        "dest_region",
        "source_city",
        "channel_desc",
        "charter_deal_type",
        "charter_flag",
    ]
    return pivot.normalize_codes(
        _aggregate_scoped_items(spark, data, pivot.collapse_attributes(code_columns))
    )


def pivot_leg_carriers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's carriers by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_leg_carriers())


def pivot_leg_carrier_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's carrier types by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_leg_carrier_types())


def item_quantity(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each item's units without double counting across its charges."""
    return _aggregate_scoped_items(spark, data, pivot.item_quantity())


def item_accrual_weight(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each item's accrual weight without double counting across its charges."""
    return _aggregate_scoped_items(spark, data, pivot.item_accrual_weight())


def pivot_billed_weight(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's billed weight by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_billed_weight())


def pivot_accrual_cost(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's accrued cost by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_accrual_cost())


def total_accrual_cost(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sum each item's accrued cost across all legs, including unknown leg types."""
    return _aggregate_scoped_items(spark, data, pivot.total_accrual_cost())


def pivot_rated_weight(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's rated weight by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_rated_weight())


def pivot_rated_cost(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Pivot each item's contracted cost by leg family."""
    return _aggregate_scoped_items(spark, data, pivot.pivot_rated_cost())


def classify_ship_point(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify each item by ship-point type."""
    return delivery_items(spark, data).select(
        *ITEM_KEY, "ship_point", "ship_point_type_raw", "ship_point_type"
    )


def classify_deployment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify each item by deployment."""
    return delivery_items(spark, data).select(
        *ITEM_KEY, "ship_point", "ship_point_type_raw", "deployment"
    )


def classify_shipment_mode(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify each item by shipment mode."""
    return enrich.route_items(delivery_items(spark, data)).select(
        *ITEM_KEY,
        "dest_region",
        "deployment",
        "source_country",
        "dest_country",
        "source_city",
        "shipment_mode",
    )


def map_channel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Map each item to its sales channel."""
    return enrich.route_items(delivery_items(spark, data)).select(
        *ITEM_KEY, "channel_desc", "channel"
    )


def classify_bulk_parcel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Classify each item as bulk or parcel."""
    routed_items = enrich.route_items(delivery_items(spark, data))
    return routed_items.select(
        *ITEM_KEY, "dest_region", "carrier_type_fl", "channel", "bulk_parcel"
    )


def classify_stock_transfer(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Determine whether each inbound or outbound item is a stock transfer."""
    items = delivery_items(
        spark, data, DEFAULT_CONFIG.with_scope(directions=BOTH_DIRECTIONS)
    )
    return enrich.route_items(items).select(
        *ITEM_KEY, "direction", "ship_point_type", "sto_type"
    )


def resolve_origin(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve each item's origin from the mapping or from the default for sites that ship from stock."""
    items = Inputs(
        spark, data, DEFAULT_CONFIG, *CLASSIFICATION_TABLES
    ).classified_items()
    return items.select(*ITEM_KEY, "ship_point_type", "origin_fcst", "origin")


def deployment_mix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Derive each item's deployment mix (route label)."""
    return classified_items(spark, data).select(
        *ITEM_KEY,
        "origin",
        "shipment_mode",
        "source_country",
        "dest_country",
        "deployment",
        "bulk_parcel",
        "channel",
        "deployment_mix",
    )


def filter_group_scope(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter the current memberships to finance product groups."""
    memberships = hierarchy.enrich_memberships(
        *read_tables(spark, data, *HIERARCHY_TABLES).values()
    )
    return hierarchy.filter_group_scope(memberships).select(
        "product_id", "group_code", "scope_id", "group_name"
    )


def matched_products(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the products shipped in any quarter that have a match in the legacy hierarchy."""
    members = hierarchy.legacy_members(scan_lookup(spark, data, "group_members"))
    return lookup_checks.matched_products(
        scoped_charges(spark, data, REPORT_SCOPE.over_all_time()), members
    )


def attach_product_group(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up each item's product group."""
    inputs = Inputs(spark, data, DEFAULT_CONFIG, REPORT_CHARGES, *HIERARCHY_TABLES)
    items = enrich.attach_product_group(
        inputs.delivery_items(), inputs.product_groups(), inputs["charges"]
    )
    return items.select(*ITEM_KEY, "product_group")


def exclude_product_group(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter out items in the excluded product group, using a case-insensitive match."""
    items = attach_product_group(spark, data)
    return enrich.exclude_product_group(
        items, DEFAULT_CONFIG.excluded_group, ignore_case=True
    )


def attach_program(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up each item's program."""
    items = enrich.attach_program(
        attach_product_group(spark, data), scan_lookup(spark, data, "product_programs")
    )
    return items.select(*ITEM_KEY, "product_group", "program_code")


def flag_known_carrier(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flag whether each item's first-leg carrier is in the carrier master list."""
    carriers = enrich.known_carriers(scan_lookup(spark, data, "master_codes"))
    items = enrich.flag_known_carrier(delivery_items(spark, data), carriers)
    return items.select(*ITEM_KEY, "carrier_sg", "known_carrier_flag")


def attach_country_forecast(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up each item's forecast region and distribution centre."""
    items = enrich.attach_country_forecast(
        delivery_items(spark, data), scan_lookup(spark, data, "country_forecast")
    )
    return items.select(*ITEM_KEY, "dest_country", "country_fcst", "dc_fcst")


def attach_origin_forecast(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up each item's forecast origin."""
    items = enrich.attach_origin_forecast(
        delivery_items(spark, data), scan_lookup(spark, data, "origin_forecast")
    )
    return items.select(*ITEM_KEY, "source_city", "ship_point_type", "origin_fcst")
