"""Transform the raw change feed into charge records for the report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import CHARGE_KEY
from haulbook.operators.groups import latest_per_key
from haulbook.operators.joins import SizeEstimate, filter_scan, join_lookup
from haulbook.operators.scope import with_rolling_quarter
from haulbook.sources.schemas import CHARGES

FISCAL_LABELS = ("fiscal_year", "fiscal_quarter", "fiscal_qtr_year")


def is_deleted() -> Column:
    """Return whether a change is a soft delete. Upstream treats a null ``delete_ind`` as a delete."""
    return F.coalesce(F.col("delete_ind") == "D", F.lit(True))


def drop_soft_deleted(changes: DataFrame) -> DataFrame:
    """Filter out soft deletes, including changes with a null ``delete_ind``."""
    return changes.filter(F.col("delete_ind") != "D")


def attach_fiscal_calendar(
    df: DataFrame, calendar: DataFrame, region: str
) -> DataFrame:
    """Add fiscal labels for ``ship_date`` from the given region's calendar, regardless of the shipment's region."""
    date_lookup = calendar.filter(F.col("calendar_region") == region).selectExpr(
        "cal_date AS ship_date", *FISCAL_LABELS
    )
    return join_lookup(df, date_lookup, ["ship_date"])


def with_fiscal_period(
    changes: DataFrame, calendar: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the charge table's four fiscal columns, which are missing from the feed."""
    return with_rolling_quarter(
        attach_fiscal_calendar(changes, calendar, config.calendar_region), config.as_of
    )


def prepare_charges(
    feed: DataFrame, calendar: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Conform non-deleted changes to the charge table schema, keeping ``change_id``."""
    return with_fiscal_period(drop_soft_deleted(feed), calendar, config).select(
        "change_id", *CHARGES.columns
    )


def deciding_changes(
    feed: DataFrame,
    calendar: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    columns: Sequence[str] = CHARGES.columns,
) -> DataFrame:
    """Return ``change_id``, ``delete_ind`` and ``columns`` of each charge's latest change by ID, not arrival order."""
    latest_changes = with_fiscal_period(
        latest_per_key(feed, CHARGE_KEY, "change_id"), calendar, config
    )
    return latest_changes.select("change_id", "delete_ind", *columns)


def apply_changes(
    charges: DataFrame,
    latest_changes: DataFrame,
    is_scan: bool = False,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Apply upserts and deletes, replacing or removing all existing rows of each changed charge.

    Args:
        is_scan: Whether ``charges`` is a direct Parquet scan, in which case only its keys need to be shuffled.
        size: The size estimate of the change keys, if already known.
    """
    join_fn = filter_scan if is_scan else join_lookup
    unchanged = join_fn(
        charges,
        latest_changes.select(*CHARGE_KEY),
        CHARGE_KEY,
        "left_anti",
        null_safe=True,
        size=size,
    )
    return unchanged.unionByName(
        drop_soft_deleted(latest_changes).select(*charges.columns)
    )
