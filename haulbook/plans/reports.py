"""Jobs that publish the freight report and its variants."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import BOTH_DIRECTIONS, DEFAULT_CONFIG, ReportConfig
from haulbook.layout import REPORT_COLUMNS
from haulbook.operators.report_query import report_query
from haulbook.plans.inputs import REPORT_TABLES, Inputs
from haulbook.sources.readers import DataLocation, resolve_table_location, read_tables
from haulbook.sources.views import create_catalog_view, publish_view, sql_relation


def freight_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "freight_report",
) -> DataFrame:
    """Publish the 54-column report of units, weights and costs per leg as a view, including proxy rows."""
    return publish_view(
        Inputs(spark, data, config, *REPORT_TABLES).freight_report(),
        view,
        REPORT_COLUMNS,
    )


def combined_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "combined_report",
) -> DataFrame:
    """Publish the freight report for both directions, classifying inbound hub shipments as stock transfers."""
    return freight_report(
        spark, data, config.with_scope(directions=BOTH_DIRECTIONS), view
    )


def full_scope_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "full_scope_report",
) -> DataFrame:
    """Publish the freight report for costed and uncosted freight in both directions."""
    return combined_report(spark, data, config.with_scope(costed_only=False), view)


def report_without_excluded_group(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "report_without_excluded_group",
) -> DataFrame:
    """Publish the freight report with the excluded product group filtered out by a case-insensitive match."""
    return freight_report(spark, data, replace(config, exclude_ignore_case=True), view)


def backfilled_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "backfilled_report",
) -> DataFrame:
    """Publish the freight report, using the site master to backfill missing ship-point types and identify stores."""
    return freight_report(spark, data, replace(config, backfill_ship_points=True), view)


def deploy_report_view(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    database: str = "freight",
    view: str = "freight_report",
) -> DataFrame:
    """Deploy the freight report as a permanent catalog view and query it by name from a new session.

    Each input gets a ``VIEW_TABLE`` view in the same database that reads the source in place. No data is copied, so
    queries always see current data. All inputs are validated first, so a missing column leaves any existing
    deployment unchanged.
    """
    read_tables(spark, data, *REPORT_TABLES)
    input_views = {
        table.name: f"{database}.{view}_{table.name}" for table in REPORT_TABLES
    }
    query = report_query(spark, input_views, config)
    for table in REPORT_TABLES:
        casts = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.fields
        )
        source = sql_relation(spark, resolve_table_location(data, table))
        create_catalog_view(
            spark, input_views[table.name], f"SELECT {', '.join(casts)} FROM {source}"
        )
    create_catalog_view(spark, f"{database}.{view}", query)
    return spark.newSession().sql(f"SELECT * FROM {database}.{view}")
