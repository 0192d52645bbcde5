"""Steps that read, filter, label and summarize charge rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, LEGS, REPORT_SCOPE
from haulbook.functions import fiscal, text
from haulbook.layout import LINE_KEY, QUARTER
from haulbook.operators import feed, scope, summaries
from haulbook.plans.audits import grain_check
from haulbook.sources import readers, views
from haulbook.sources.readers import DataLocation
from haulbook.sources.schemas import (
    CHARGE_FEED,
    CHARGES,
    FISCAL_CALENDAR,
    LEGACY_RECORDS,
)


def scan_charges(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the charge source columns used by the report."""
    return readers.scan_charges(spark, data)


def scan_lookup(
    spark: SparkSession, data: DataLocation, name: str = "group_members"
) -> DataFrame:
    """Read a lookup table as the report does, defaulting to the product memberships."""
    return readers.scan_lookup(spark, data, name)


def passthrough_view(
    spark: SparkSession, data: DataLocation, view: str = "raw_charges"
) -> DataFrame:
    """Expose the charge source as a view with all of its current columns."""
    return views.passthrough_view(
        readers.open_location(spark, readers.resolve_table_location(data, CHARGES)),
        view,
    )


def filter_costed(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter to costed charges."""
    return scope.filter_costed(scan_charges(spark, data))


def exclude_delivery_types(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter charges to the delivery types covered by the report."""
    return scope.exclude_delivery_types(
        scan_charges(spark, data), REPORT_SCOPE.excluded_delivery_types
    )


def filter_direction(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter to outbound charges."""
    return scope.filter_direction(scan_charges(spark, data), REPORT_SCOPE.directions)


def filter_rolling_quarters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter charges to the six quarters covered by the report."""
    return scope.filter_rolling_quarters(
        scan_charges(spark, data), REPORT_SCOPE.quarters
    )


def scope_charges(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Apply all of the report's scope filters to the charges."""
    return scope.scope_charges(scan_charges(spark, data))


def filter_legs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Filter to line-haul charges."""
    return scope.filter_legs(scan_charges(spark, data), LEGS.line_haul.codes)


def drop_soft_deleted(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop soft-deleted records from the change feed."""
    return feed.drop_soft_deleted(readers.read_table(spark, data, CHARGE_FEED))


def attach_fiscal_calendar(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Look up the corporate fiscal labels for each change record's ship date."""
    changes, calendar = readers.read_tables(
        spark, data, CHARGE_FEED, FISCAL_CALENDAR
    ).values()
    enriched_changes = feed.attach_fiscal_calendar(
        changes, calendar, DEFAULT_CONFIG.calendar_region
    )
    return enriched_changes.select("change_id", "ship_date", *feed.FISCAL_LABELS)


def fiscal_quarter_label(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count charge rows by raw fiscal year and quarter, and add the report's quarter label."""
    periods = summaries.count_rows(
        scan_charges(spark, data), ["fiscal_year", "fiscal_quarter"], "charge_rows"
    )
    return periods.withColumn(
        "label",
        fiscal.fiscal_quarter_label(F.col("fiscal_year"), F.col("fiscal_quarter")),
    )


def rolling_quarter_offset(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return stored quarter offsets alongside those derived from the fiscal labels to reveal stale values."""
    keys = ["fiscal_year", "fiscal_quarter", "rolling_quarter"]
    offset = fiscal.rolling_quarter_offset(
        F.col("fiscal_year"), F.col("fiscal_quarter"), DEFAULT_CONFIG.as_of
    )
    return summaries.count_rows(
        scan_charges(spark, data), keys, "charge_rows"
    ).withColumn("derived_offset", offset)


def normalize_city(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count charge rows by raw source city, and add the normalized city name."""
    cities = summaries.count_rows(
        scan_charges(spark, data), ["source_city"], "charge_rows"
    )
    return cities.withColumn("cleaned_city", text.normalize_city(F.col("source_city")))


def distinct_values(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the distinct country-to-country lanes in each carrier's charges."""
    return summaries.distinct_values(
        scan_charges(spark, data), ["carrier_code", "source_country", "dest_country"]
    )


def count_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count charge rows by quarter and direction."""
    return summaries.count_rows(scan_charges(spark, data), [QUARTER, "direction"])


def count_distinct_values(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the exact count of distinct deliveries for each carrier."""
    return summaries.count_distinct_values(
        scan_charges(spark, data), ["carrier_code"], "delivery_id", "deliveries"
    )


def groups_having(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find deliveries whose charges span multiple quarters, with their minimum and maximum quarter offsets."""
    aggs = [
        F.min("rolling_quarter").alias("first_quarter"),
        F.max("rolling_quarter").alias("last_quarter"),
    ]
    return summaries.groups_having(
        scan_charges(spark, data), ["delivery_id"], aggs, "first_quarter < last_quarter"
    )


def list_distinct(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Concatenate each delivery line's distinct leg types into a delimited string."""
    return (
        scan_charges(spark, data)
        .groupBy(*LINE_KEY)
        .agg(summaries.list_distinct("leg_type", "; ").alias("legs"))
    )


def repeated_value_conflicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find delivery lines with conflicting quantities across their charges."""
    return summaries.repeated_value_conflicts(
        scan_charges(spark, data), LINE_KEY, "qty"
    )


def sort_by_key(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the distinct shipped products sorted by ID, nulls last."""
    return summaries.sort_by_key(
        summaries.distinct_values(scan_charges(spark, data), ["product_id"]),
        ["product_id"],
    )


def sort_by_frequency(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count charge rows by product, most frequent first."""
    return summaries.sort_by_frequency(
        summaries.count_rows(scan_charges(spark, data), ["product_id"])
    )


def limit_violations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the first 100 delivery lines, in key order, that the pivot splits into multiple items."""
    return summaries.limit_violations(
        grain_check(spark, data), LINE_KEY, DEFAULT_CONFIG.sample_limit
    )


def stack_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the row count of each shipment fact table."""
    tables = readers.read_tables(spark, data, CHARGES, CHARGE_FEED, LEGACY_RECORDS)
    return summaries.stack_metrics(
        {name: summaries.count_rows(df) for name, df in tables.items()}
    )
