"""Operators for the legacy data model, where an item has up to four record types with one column per leg family.

An item's ``ATTR`` record is joined to each of its ``COST``, ``ACCRUAL`` and ``WEIGHT`` records, so duplicate
records fan out. The item key and the calendar date key are assumed to match those of the charges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, LEGS, LegFamily, Legs, ReportConfig
from haulbook.functions.fiscal import fiscal_quarter_label
from haulbook.layout import (
    ACCRUED_AMOUNTS,
    CARRIER_TYPES,
    ITEM_KEY,
    ITEM_MEASURES,
    LEGACY_ITEM_COLUMNS,
    LEGACY_REPORT_COLUMNS,
    LEGACY_REPORT_KEY,
    LINE_KEY,
    NON_LEGACY_REPORT_COLUMNS,
    RATED_COSTS,
    RATED_WEIGHTS,
)
from haulbook.operators.enrich import (
    attach_weighted_product_group,
    channel_codes,
    ship_point_class_with_master,
    site_master,
    with_mode_and_channel,
)
from haulbook.operators.feed import attach_fiscal_calendar
from haulbook.operators.joins import skew_join, join_lookup
from haulbook.operators.pivot import normalize_codes
from haulbook.operators.report import sum_measures
from haulbook.operators.scope import in_scope
from haulbook.sources.splits import limit_shuffled_rows_per_task

# Measure columns for each record type.
MEASURES_BY_RECORD = {
    "COST": ("delivery_units", *RATED_COSTS, "fuel_surcharge_usd"),
    "ACCRUAL": ACCRUED_AMOUNTS,
    "WEIGHT": RATED_WEIGHTS,
}
# Default values on legacy rows for columns that exist only in the new report.
LEGACY_REPORT_DEFAULTS = {
    **dict.fromkeys(NON_LEGACY_REPORT_COLUMNS),
    "source_dataset": "V1",
    "retail_pickup_units": 0,
    "proxy_flag": 0,
}


def _filter_record_types(records: DataFrame, *record_types: str) -> DataFrame:
    return records.filter(F.col("record_type").isin(*record_types)).withColumnRenamed(
        "qty", "delivery_units"
    )


def attribute_records(records: DataFrame) -> DataFrame:
    """Return the ``ATTR`` records without the columns of other record types."""
    return _filter_record_types(records, "ATTR").drop("record_type", *ITEM_MEASURES)


def measure_records(records: DataFrame) -> list[DataFrame]:
    """Split the cost, accrual and weight records into three DataFrames, each with the line key and its measures."""
    return [
        _filter_record_types(records, record_type).select(*LINE_KEY, *measures)
        for record_type, measures in MEASURES_BY_RECORD.items()
    ]


def assemble_legacy_items(
    attributes: DataFrame, costs: DataFrame, accruals: DataFrame, weights: DataFrame
) -> DataFrame:
    """Left join attributes to their cost, accrual and weight records, producing one wide row per combination."""
    return skew_join(attributes, [costs, accruals, weights], LINE_KEY)


def attach_item_totals(attributes: DataFrame, records: DataFrame) -> DataFrame:
    """Add measure totals to each attribute row, equal to summing its rows from ``assemble_legacy_items``.

    This avoids the join fan-out: a measure's total is its sum multiplied by the record counts of the other
    two types. The totals therefore need one row per item, regardless of duplicate records.
    """
    limit_shuffled_rows_per_task(records)
    record_types = list(MEASURES_BY_RECORD)
    agg_exprs = []
    for record_type, measures in MEASURES_BY_RECORD.items():
        fan_out = " * ".join(
            f"greatest(count_if(record_type = '{other}'), 1)"
            for other in record_types
            if other != record_type
        )
        agg_exprs += [
            F.expr(
                f"sum({measure}) FILTER (WHERE record_type = '{record_type}') * ({fan_out}) AS {measure}"
            )
            for measure in measures
        ]
    line_totals = (
        _filter_record_types(records, *record_types).groupBy(*LINE_KEY).agg(*agg_exprs)
    )
    return skew_join(attributes, [line_totals], LINE_KEY, unique_rights=True)


def attach_channel_desc(items: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the ``channel_desc`` of the item's channel code."""
    return join_lookup(items, channels, ["channel_code"])


def attach_ship_point_class(
    items: DataFrame, ship_points: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``ship_point_type`` and ``deployment``, which the legacy model derives from the site master."""
    ship_point_type, deployment = ship_point_class_with_master(
        F.col("master_type"), config
    )
    return (
        join_lookup(items, ship_points, ["ship_point"])
        .withColumns({"ship_point_type": ship_point_type, "deployment": deployment})
        .drop("master_type", "origin_kind")
    )


def _enrich_legacy_items(
    items: DataFrame, master_codes: DataFrame, calendar: DataFrame, config: ReportConfig
) -> DataFrame:
    items = attach_fiscal_calendar(items, calendar, config.calendar_region)
    items = items.withColumn(
        "fiscal_quarter",
        fiscal_quarter_label(F.col("fiscal_year"), F.col("fiscal_quarter")),
    )
    items = attach_channel_desc(items, channel_codes(master_codes))
    return attach_ship_point_class(items, site_master(master_codes), config)


def legacy_items(
    records: DataFrame,
    master_codes: DataFrame,
    calendar: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build wide legacy items with channel, site and fiscal labels, without cleaning or scope filtering."""
    items = assemble_legacy_items(attribute_records(records), *measure_records(records))
    return _enrich_legacy_items(items, master_codes, calendar, config).select(
        *LEGACY_ITEM_COLUMNS
    )


def reported_legacy_totals(
    records: DataFrame,
    master_codes: DataFrame,
    calendar: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return pre-aggregated rows whose totals match the in-scope ``legacy_items`` under any grouping.

    The legacy model holds only outbound freight and has no quarter offset, so quarters are filtered by label.
    """
    scope = config.scope
    attributes = _enrich_legacy_items(
        attribute_records(records), master_codes, calendar, config
    )
    attributes = attributes.withColumn("direction", F.lit("OB")).filter(
        in_scope(scope.over_all_time())
    )
    if scope.quarters is not None:
        quarter_labels = [
            str((scope.last_quarter or config.as_of).shift(-offset))
            for offset in range(scope.quarters)
        ]
        attributes = attributes.filter(F.col("fiscal_quarter").isin(quarter_labels))
    return attach_item_totals(attributes, records)


def legacy_lines(
    records: DataFrame,
    master_codes: DataFrame,
    calendar: DataFrame,
    groups: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the cleaned and classified detail rows for the legacy report."""
    totals = reported_legacy_totals(records, master_codes, calendar, config)
    enriched = attach_weighted_product_group(
        totals, groups, key_source=attribute_records(records), row_key=()
    )
    cleaned = normalize_codes(enriched).withColumns(
        {
            "po_type": F.lit(None).cast("string"),
            **{name: F.upper(name) for name in CARRIER_TYPES},
        }
    )
    return with_mode_and_channel(cleaned)


def legacy_report(lines: DataFrame) -> DataFrame:
    """Aggregate detail rows into the 42-column legacy report, which has actual fuel surcharges and no proxy rows."""
    return sum_measures(lines, LEGACY_REPORT_KEY).select(*LEGACY_REPORT_COLUMNS)


def legacy_to_charges(items: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Unpivot to one row per legacy item and non-empty leg family. The fuel surcharge has no leg and is omitted."""
    column_templates = {
        "carrier_code": "carrier_{}",
        "carrier_type": "carrier_type_{}",
        "billed_wt_kg": "billed_wt_{}_kg",
        "rated_wt_kg": "rated_wt_{}_kg",
        "accrual_cost_usd": "accrual_cost_{}_usd",
        "rated_cost_usd": "rated_cost_{}_usd",
    }

    def build_leg_struct(family: LegFamily) -> Column:
        fields = (
            F.expr(f"{template.format(family.suffix)} AS {name}")
            for name, template in column_templates.items()
        )
        return F.struct(F.lit(family.identity_code).alias("leg_type"), *fields)

    is_final_leg = F.col("leg_type") == legs.final_leg.identity_code
    return (
        items.select("*", F.inline(F.array(*map(build_leg_struct, legs))))
        .dropna(how="all", subset=list(column_templates))
        .select(
            *ITEM_KEY,
            "ship_date",
            "leg_type",
            "carrier_code",
            "carrier_type",
            F.col("delivery_units").alias("qty"),
            "accrual_wt_kg",
            "billed_wt_kg",
            F.when(is_final_leg, F.col("billed_wt_kg")).alias("billed_final_wt_kg"),
            "rated_wt_kg",
            "accrual_cost_usd",
            "rated_cost_usd",
        )
    )
