"""Steps that transform classified items or legacy records into report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.config import DEFAULT_CONFIG
from haulbook.functions.measures import unit_sum
from haulbook.layout import (
    CLASSIFIED_ITEM_COLUMNS,
    ITEM_KEY,
    ITEM_MEASURES,
    LINE_KEY,
    QUARTER,
    REPORT_SCHEMA,
)
from haulbook.operators import enrich, legacy, reconcile, report
from haulbook.plans.inputs import (
    CLASSIFICATION_TABLES,
    LEGACY_ITEM_TABLES,
    REPORT_TABLES,
    Inputs,
)
from haulbook.plans.items import classified_items, delivery_items
from haulbook.sources import conform, views
from haulbook.sources.readers import DataLocation, read_table, scan_lookup
from haulbook.sources.schemas import LEGACY_RECORDS, REPORT_CHARGES


def publish_view(
    spark: SparkSession, data: DataLocation, view: str = "report_detail"
) -> DataFrame:
    """Publish classified items as a view with a fixed column list, for SQL drill-down into report rows."""
    classified = Inputs(
        spark, data, DEFAULT_CONFIG, *CLASSIFICATION_TABLES
    ).classified_items()
    return views.publish_view(classified, view, CLASSIFIED_ITEM_COLUMNS)


def add_constant_columns(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each item with the constant columns shared by all base rows."""
    tagged = report.add_constant_columns(delivery_items(spark, data))
    return tagged.select(
        *ITEM_KEY, "fuel_surcharge_usd", "source_dataset", "proxy_flag"
    )


def filter_mix_prefix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return proxy candidates: items whose deployment mix starts with the proxy prefix."""
    candidates = report.filter_mix_prefix(
        classified_items(spark, data), DEFAULT_CONFIG.proxy_prefix
    )
    return candidates.select(
        *ITEM_KEY, "deployment_mix", "dest_country", "country_fcst"
    )


def join_proxy_countries(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join each proxy candidate to every proxy mapping for its destination country."""
    candidates = filter_mix_prefix(spark, data)
    proxies = scan_lookup(spark, data, "proxy_countries")
    return report.join_proxy_countries(candidates, proxies).select(
        *candidates.columns, *proxies.columns
    )


def override_destination(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Replace each proxy row's destination country and forecast region with the mapped values."""
    return report.override_destination(join_proxy_countries(spark, data))


def sum_measures(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sum item units, weights and costs by quarter and region, before lookup joins can duplicate rows."""
    return report.sum_measures(delivery_items(spark, data), [QUARTER, "dest_region"])


def retail_pickup_units(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sum retail pickup units by quarter and country."""
    return (
        delivery_items(spark, data)
        .groupBy(QUARTER, "dest_country")
        .agg(report.retail_pickup_units())
    )


def base_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the report's base rows, whose totals count all freight once."""
    return report.base_report(
        Inputs(spark, data, DEFAULT_CONFIG, *CLASSIFICATION_TABLES).classified_totals()
    )


def proxy_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the report's proxy rows."""
    inputs = Inputs(spark, data, DEFAULT_CONFIG, *REPORT_TABLES)
    return report.proxy_report(inputs.classified_totals(), inputs["proxy_countries"])


def append_proxy_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build base and proxy rows separately and union them, to cross-check the single-pass report."""
    inputs = Inputs(spark, data, DEFAULT_CONFIG, *REPORT_TABLES)
    classified = inputs.classified_totals()
    proxy_rows = report.proxy_report(classified, inputs["proxy_countries"])
    return report.append_proxy_rows(report.base_report(classified), proxy_rows)


def assemble_legacy_items(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Combine legacy records into item-level measures, before any lookup joins."""
    records = read_table(spark, data, LEGACY_RECORDS)
    items = legacy.assemble_legacy_items(
        legacy.attribute_records(records), *legacy.measure_records(records)
    )
    return items.select(*ITEM_KEY, *ITEM_MEASURES)


def attach_channel_desc(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up the channel description for each legacy item."""
    attributes = legacy.attribute_records(read_table(spark, data, LEGACY_RECORDS))
    enriched = legacy.attach_channel_desc(
        attributes, enrich.channel_codes(scan_lookup(spark, data, "master_codes"))
    )
    return enriched.select(*ITEM_KEY, "channel_code", "channel_desc")


def conform_schema(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Conform legacy cost records to the report's column names and types, and tag their source dataset."""
    costs = read_table(spark, data, LEGACY_RECORDS).filter("record_type = 'COST'")
    report_fields = (
        REPORT_SCHEMA[name]
        for name in (*legacy.MEASURES_BY_RECORD["COST"], "source_dataset")
    )
    schema = StructType([*LEGACY_RECORDS.only(*LINE_KEY).fields, *report_fields])
    return conform.conform_schema(
        costs, schema, {"qty": "delivery_units"}, legacy.LEGACY_REPORT_DEFAULTS
    )


def align_versions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Join per-product unit totals from the legacy and new models for comparison."""
    inputs = Inputs(spark, data, DEFAULT_CONFIG, *LEGACY_ITEM_TABLES, REPORT_CHARGES)
    legacy_totals, new_totals = (
        items.groupBy("product_id").agg(unit_sum("delivery_units", "units"))
        for items in (inputs.reported_legacy_totals(), inputs.delivery_items())
    )
    return reconcile.align_versions(legacy_totals, new_totals, ["product_id"])
