"""Jobs that rebuild the legacy report and reconcile it with the current report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import LEGACY_REPORT_COLUMNS, LEGACY_REPORT_KEY, REPORT_SCHEMA
from haulbook.operators import crosswalk, enrich, legacy, reconcile, root_causes
from haulbook.operators.scope import scope_charges
from haulbook.plans.inputs import (
    CLASSIFICATION_TABLES,
    LEGACY_ITEM_TABLES,
    LEGACY_REPORT_TABLES,
    REPORT_TABLES,
    Inputs,
)
from haulbook.sources.conform import conform_schema
from haulbook.sources.readers import DataLocation
from haulbook.sources.schemas import (
    GROUP_DEFS,
    GROUP_MEMBERS,
    HIERARCHY_TABLES,
    LEGACY_RECORDS,
    MASTER_CODES,
    REPORT_CHARGES,
)
from haulbook.sources.views import publish_view


def legacy_product_groups(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each product's group in the legacy hierarchy."""
    return Inputs(
        spark, data, config, GROUP_MEMBERS, GROUP_DEFS
    ).legacy_product_groups()


def legacy_items(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build wide delivery items from legacy records, enriched with channel, site and calendar lookups."""
    return Inputs(spark, data, config, *LEGACY_ITEM_TABLES).legacy_items()


def legacy_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "legacy_report",
) -> DataFrame:
    """Publish the 42-column legacy report as a view, covering the window that ends at the as-of quarter."""
    return publish_view(
        Inputs(spark, data, config, *LEGACY_REPORT_TABLES).legacy_report(),
        view,
        LEGACY_REPORT_COLUMNS,
    )


def conform_legacy_report(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Conform the legacy report to the current 54-column schema so both versions can be queried together."""
    legacy_df = Inputs(spark, data, config, *LEGACY_REPORT_TABLES).legacy_report()
    return conform_schema(
        legacy_df, REPORT_SCHEMA, defaults=legacy.LEGACY_REPORT_DEFAULTS
    )


def legacy_to_charges(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Unpivot the legacy per-leg columns into leg rows to preserve history at the new grain."""
    return legacy.legacy_to_charges(legacy_items(spark, data, config), config.legs)


def compare_row_counts(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the row counts of the legacy and current reports."""
    inputs = Inputs(spark, data, config, *LEGACY_REPORT_TABLES, *REPORT_TABLES)
    return reconcile.compare_row_counts(
        {"legacy": inputs.legacy_report(), "current": inputs.freight_report()}
    )


def compare_by_quarter(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare quarterly units and total accrual between the legacy report and the current non-proxy rows."""
    inputs = Inputs(spark, data, config, *LEGACY_REPORT_TABLES, *CLASSIFICATION_TABLES)
    return reconcile.compare_by_quarter(
        inputs.legacy_lines(), inputs.classified_totals()
    )


def compare_product_groups(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the product group assignments that differ between the legacy and current hierarchies."""
    inputs = Inputs(spark, data, config, *HIERARCHY_TABLES)
    return reconcile.compare_product_groups(
        inputs.legacy_product_groups(), inputs.product_groups()
    )


def group_crosswalk_families(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the connected components (families) of legacy and current product groups linked by shared products."""
    inputs = Inputs(spark, data, config, *HIERARCHY_TABLES)
    return crosswalk.group_crosswalk_families(
        inputs.legacy_product_groups(), inputs.product_groups()
    )


def item_reconciliation(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return legacy and current units and accruals, with a match status, for every delivery line in either model."""
    inputs = Inputs(spark, data, config, *LEGACY_ITEM_TABLES, REPORT_CHARGES)
    return reconcile.item_reconciliation(
        inputs.reported_legacy_totals(), inputs.delivery_items(), config.tolerance
    )


def classification_changes(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare ship-point type and deployment for the delivery lines present in both models."""
    inputs = Inputs(spark, data, config, LEGACY_RECORDS, MASTER_CODES, REPORT_CHARGES)
    attributes = legacy.attribute_records(inputs["legacy_records"])
    old_items = legacy.attach_ship_point_class(
        attributes, enrich.site_master(inputs["master_codes"]), config
    )
    return reconcile.classification_changes(old_items, inputs.delivery_items())


def fuel_inclusion_check(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check whether current accruals match legacy accruals with or without the legacy fuel surcharge."""
    inputs = Inputs(spark, data, config, LEGACY_RECORDS, REPORT_CHARGES)
    charges = scope_charges(inputs["charges"], config.scope.over_all_deliveries())
    return reconcile.fuel_inclusion_check(
        charges, inputs["legacy_records"], config.tolerance
    )


def column_map_parity(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the delivery lines with mismatched values for each of the 42 columns shared by both reports."""
    inputs = Inputs(spark, data, config, *LEGACY_REPORT_TABLES, *CLASSIFICATION_TABLES)
    return reconcile.column_map_parity(
        inputs.legacy_lines(), inputs.classified_totals(), config.tolerance
    )


def reconciliation_root_causes(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    dimensions: Sequence[str] = LEGACY_REPORT_KEY,
    max_causes: int = 8,
) -> DataFrame:
    """Find the top dimension combinations that explain most of the accrual difference between the reports."""
    inputs = Inputs(spark, data, config, *LEGACY_REPORT_TABLES, *CLASSIFICATION_TABLES)
    legacy_df = inputs.legacy_lines()
    current_df = inputs.classified_totals()
    return root_causes.reconciliation_root_causes(
        legacy_df, current_df, dimensions, max_causes=max_causes
    )
