"""Jobs that materialize and incrementally maintain the charge and report tables.

Jobs that write a table return its resulting contents. If ``output`` is omitted, the table is written to a scratch
directory that is deleted when the application exits. Passing ``name`` also registers the stored report in the
catalog, and later jobs with the same ``output`` keep that entry up to date.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, FiscalQuarter, ReportConfig
from haulbook.maintenance.charges import ChargeStore, require_matching_as_of
from haulbook.maintenance.report import StoredReport
from haulbook.operators.enrich import Lookups
from haulbook.operators.feed import deciding_changes, prepare_charges
from haulbook.operators.reconcile import restatement_by_quarter
from haulbook.plans.inputs import REPORT_TABLES, Inputs
from haulbook.sources.readers import DataLocation, compute_file_fingerprint
from haulbook.sources.schemas import (
    CHARGE_FEED,
    CHARGES,
    FISCAL_CALENDAR,
    LOOKUP_TABLES,
    NAMED_CHARGES,
    NAMED_FEED,
)
from haulbook.sources.views import passthrough_view
from haulbook.sources.workspace import create_scratch_folder

# Subdirectory of a refreshed report's location, with one working copy for each charge source the report has used.
REPORT_CHARGES_FOLDER = "_charges"


def prepared_charges(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    view: str = "prepared_charges",
) -> DataFrame:
    """Add fiscal labels and quarter offsets to active feed rows and publish them as a source view for the report."""
    inputs = Inputs(spark, data, config, CHARGE_FEED, FISCAL_CALENDAR)
    return passthrough_view(
        prepare_charges(inputs["charge_feed"], inputs["fiscal_calendar"], config), view
    )


def feed_restatement(
    spark: SparkSession, data: DataLocation, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Preview how the feed would change each quarter's units and accrual, without applying it."""
    inputs = Inputs(spark, data, config, NAMED_CHARGES, NAMED_FEED, *LOOKUP_TABLES)
    latest_changes = deciding_changes(
        inputs["charge_feed"], inputs["fiscal_calendar"], config, NAMED_CHARGES.columns
    )
    return restatement_by_quarter(
        inputs["charges"], latest_changes, inputs.lookups(), config
    )


def merge_charge_feed(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Merge the feed's accruals, corrections, inserts and deletes into a stored copy of the charges.

    The first run creates the copy; each later run with the same ``output`` merges another batch of the feed.
    """
    inputs = Inputs(spark, data, config, CHARGES, CHARGE_FEED, FISCAL_CALENDAR)
    store = ChargeStore(spark, output or create_scratch_folder(spark, "charges"))
    store.initialize(inputs["charges"], config)
    store.merge(inputs["charge_feed"], inputs["fiscal_calendar"], config)
    return store.read()


def materialize_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Write the freight report as a table partitioned by fiscal quarter, overwriting any existing data."""
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    stored = _open_stored_report(
        spark, inputs, config, output or create_scratch_folder(spark, "report"), name
    )
    stored.rebuild(inputs["charges"])
    stored.publish()
    return stored.read()


def refresh_report(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored report from the feed, restating only the affected quarters.

    The first run copies the charge columns the report needs and builds the report from that copy if none exists.
    Later runs only apply the feed. The as-of quarter must match that of the stored charges.
    """
    output = output or create_scratch_folder(spark, "report")
    inputs = Inputs(spark, data, config, NAMED_CHARGES, NAMED_FEED, *LOOKUP_TABLES)
    stored = _open_stored_report(
        spark, inputs, config, output, name, inputs.lookups().resolved()
    )
    provenance, store = stored.provenance(), None
    if provenance:
        require_matching_as_of(provenance.as_of, config, output)
        store = _open_working_store(spark, output, provenance.source)
    if store is None or not store.exists():
        fingerprint = compute_file_fingerprint(inputs["charges"])
        store = _open_working_store(spark, output, fingerprint)
        store.initialize(inputs["charges"], config, fingerprint)
    if not provenance:
        stored.rebuild(store)
    store.merge(inputs["charge_feed"], inputs["fiscal_calendar"], config)
    stored.refresh(store)
    stored.publish()
    return stored.read()


def roll_report_window(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    to_quarter: FiscalQuarter | None = None,
    name: str | None = None,
) -> DataFrame:
    """Advance the stored report's window, by default to the quarter after the as-of quarter.

    A report maintained by ``refresh_report`` uses its own merged charges as the source.
    """
    output = output or create_scratch_folder(spark, "report")
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    stored = _open_stored_report(spark, inputs, config, output, name)
    if not stored.provenance():
        stored.rebuild(inputs["charges"])
    stored.roll(
        _resolve_charge_source(spark, inputs, output, stored),
        to_quarter or config.as_of.shift(1),
    )
    stored.publish()
    return stored.read()


def mapping_restatement(
    spark: SparkSession,
    data: DataLocation,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Restate the stored report with the given hierarchy and mapping tables and return the changed rows.

    If no report is stored yet, the result is the difference between the legacy and current product hierarchies.
    """
    output = output or create_scratch_folder(spark, "report")
    inputs = Inputs(spark, data, config, *REPORT_TABLES)
    stored = _open_stored_report(spark, inputs, config, output, name)
    if not stored.provenance():
        legacy_lookups = replace(
            inputs.lookups(), product_groups=inputs.legacy_product_groups()
        )
        StoredReport(
            spark, output, legacy_lookups, inputs["proxy_countries"], config, name
        ).rebuild(inputs["charges"])
    changes = stored.remap(_resolve_charge_source(spark, inputs, output, stored))
    stored.publish()
    return changes


def _resolve_charge_source(
    spark: SparkSession, inputs: Inputs, output: str, stored: StoredReport
) -> DataFrame | ChargeStore:
    store = _open_working_store(spark, output, stored.provenance().source)
    return store if store.exists() else inputs["charges"]


def _open_stored_report(
    spark: SparkSession,
    inputs: Inputs,
    config: ReportConfig,
    output: str,
    name: str | None,
    lookups: Lookups | None = None,
) -> StoredReport:
    return StoredReport(
        spark,
        output,
        lookups or inputs.lookups(),
        inputs["proxy_countries"],
        config,
        name,
    )


def _open_working_store(spark: SparkSession, output: str, origin: str) -> ChargeStore:
    return ChargeStore(spark, f"{output}/{REPORT_CHARGES_FOLDER}/{origin}")
