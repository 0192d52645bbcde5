"""Data quality jobs that validate the source data, the lookup tables and the freight report.

Report audits recompute the report unless a ``stored_report`` path is provided.
"""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.maintenance.report import read_report
from haulbook.operators import (
    hierarchy,
    lookup_checks,
    pivot,
    report_checks,
    source_checks,
)
from haulbook.operators.scope import scope_charges
from haulbook.plans.inputs import (
    CLASSIFICATION_TABLES,
    REPORT_TABLES,
    Inputs,
    scoped_charges,
)
from haulbook.sources.readers import DataLocation, scan_charges
from haulbook.sources.schemas import (
    ENRICHMENT_TABLES,
    GROUP_MEMBERS,
    HIERARCHY_TABLES,
    NAMED_CHARGES,
    REPORT_CHARGES,
)
from haulbook.sources.stored import StoredTable
from haulbook.sources.workspace import create_scratch_folder


def charge_name_check(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count in-scope charges by charge name; only base freight is expected."""
    return source_checks.charge_name_check(
        scoped_charges(spark, data, config.scope, "charge_name"), config
    )


def linehaul_carrier_conflicts(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find delivery lines with multiple line-haul carriers; the report shows only the first."""
    charges = scoped_charges(spark, data, config.scope.over_all_deliveries())
    return source_checks.linehaul_carrier_conflicts(charges, config.legs)


def accrual_weight_conflicts(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find delivery lines with inconsistent accrual weights across their charges."""
    return source_checks.accrual_weight_conflicts(
        scoped_charges(spark, data, config.scope.over_all_deliveries())
    )


def grain_check(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find delivery lines that are duplicated after the pivot, which double-counts their units."""
    return source_checks.grain_check(scoped_charges(spark, data, config.scope))


def violation_samples(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a deterministic sample of violations and their total count for each item-level check."""
    return report_checks.violation_samples(
        scan_charges(spark, data, "charge_name"), config
    )


def reporting_flag_loss(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find items whose units would be dropped or double-counted by filtering on the reporting flag."""
    return source_checks.reporting_flag_loss(
        scoped_charges(spark, data, config.scope, "reporting_flag")
    )


def attribute_conflicts(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """For each attribute, count the items with conflicting or partially null values across their charges."""
    return source_checks.attribute_conflicts(scoped_charges(spark, data, config.scope))


def duplicate_charges(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find duplicate charges, which violate the source grain and inflate weight and cost."""
    return source_checks.duplicate_charges(
        scan_charges(spark, data, "charge_name", "loaded_at")
    )


def leg_sequence_check(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find delivery lines with a leg count mismatch, a line-haul gap or an unknown leg type."""
    charges = scoped_charges(
        spark, data, config.scope.over_all_deliveries(), "leg_count"
    )
    return source_checks.leg_sequence_check(charges, config.legs)


def final_leg_weight_check(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check whether the final-leg billed weight is pre-aggregated, in which case the report overstates it."""
    return source_checks.final_leg_weight_check(
        scoped_charges(spark, data, config.scope), config.legs
    )


def untyped_ship_points(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count items with a null ship-point type, grouped by ship-point code pattern."""
    return source_checks.untyped_ship_points(
        pivot.delivery_items(scan_charges(spark, data), config)
    )


def product_match_rate(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the distinct products ever shipped and how many of them match the legacy hierarchy."""
    inputs = Inputs(spark, data, config, REPORT_CHARGES, GROUP_MEMBERS)
    charges = scope_charges(inputs["charges"], config.scope.over_all_time())
    return lookup_checks.product_match_rate(
        charges, hierarchy.legacy_members(inputs["group_members"], config)
    )


def unclassified_products(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return item counts and freight costs for shipped products that have no finance group."""
    inputs = Inputs(spark, data, config, REPORT_CHARGES, *HIERARCHY_TABLES)
    return lookup_checks.unclassified_products(
        scope_charges(inputs["charges"], config.scope), inputs.product_groups()
    )


def lookup_key_conflicts(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find duplicate lookup keys whose join fan-out would inflate units and costs in the next report run."""
    return lookup_checks.lookup_key_conflicts(
        Inputs(spark, data, config, *ENRICHMENT_TABLES).lookups()
    )


def lookup_conflict_costs(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the excess units and cost caused by each duplicate lookup key, to help prioritize fixes."""
    inputs = Inputs(spark, data, config, *CLASSIFICATION_TABLES)
    return lookup_checks.lookup_conflict_costs(
        inputs.delivery_items(), inputs.lookups()
    )


def unmapped_lookup_values(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find values missing from the lookup tables, with the item count and accrual cost for each."""
    inputs = Inputs(spark, data, config, *CLASSIFICATION_TABLES)
    return lookup_checks.unmapped_lookup_values(
        inputs.delivery_items(), inputs.lookups()
    )


def _report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig,
    stored_report: str | None,
) -> DataFrame:
    if stored_report:
        return read_report(spark, stored_report)
    return Inputs(spark, data, config, *REPORT_TABLES).freight_report()


def null_audit(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    stored_report: str | None = None,
) -> DataFrame:
    """Count nulls in the report's ship-point type, shipment mode and channel columns."""
    return report_checks.null_audit(_report(spark, data, config, stored_report))


def additivity_check(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    stored_report: str | None = None,
) -> DataFrame:
    """Count report rows whose leg accruals do not sum to the total within the configured tolerance."""
    return report_checks.additivity_check(
        _report(spark, data, config, stored_report), tolerance=config.tolerance
    )


def report_conservation(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    stored_report: str | None = None,
) -> DataFrame:
    """Reconcile report and item totals by quarter, showing the excess from duplicate lookup keys and proxy rows."""
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    report_lines = (
        read_report(spark, stored_report) if stored_report else inputs.report_lines()
    )
    return report_checks.report_conservation(
        inputs.delivery_items(), report_lines, config.tolerance
    )


def report_validation(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    stored_report: str | None = None,
) -> DataFrame:
    """Run the seven source and report validations, then write and return one result row per check."""
    inputs = Inputs(spark, data, config, NAMED_CHARGES, GROUP_MEMBERS)
    report = _report(spark, data, config, stored_report)
    results_table = StoredTable(
        spark, output or create_scratch_folder(spark, "verdicts")
    )
    results_table.replace(
        report_checks.report_validation(
            inputs["charges"], inputs["group_members"], report, config
        )
    )
    return results_table.read()
