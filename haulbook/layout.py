"""Keys, column lists and schemas of the library's output tables.

A *delivery line* is keyed by delivery ID and item number. An *item* adds the product to that key, because
the source sometimes charges one line under two products. A *charge* is one named cost on one leg.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LINE_KEY = ("delivery_id", "item_nr")
ITEM_KEY = (*LINE_KEY, "product_id")
CHARGE_KEY = (*LINE_KEY, "leg_type", "charge_name")

QUARTER = "fiscal_qtr_year"

ITEM_ATTRIBUTES = (
    "direction",
    "costed_flag",
    "fiscal_qtr_year",
    "fiscal_quarter",
    "po_type",
    "delivery_type",
    "dest_region",
    "dest_country",
    "source_country",
    "source_city",
    "ship_point",
    "ship_point_type_raw",
    "channel_desc",
    "pickup_category",
    "charter_deal_type",
    "charter_flag",
    "rate_type",
    "rolling_quarter",
)
CARRIERS = ("carrier_sg", "carrier_lh", "carrier_fl")
CARRIER_TYPES = ("carrier_type_sg", "carrier_type_lh", "carrier_type_fl")

BILLED_WEIGHTS = ("billed_wt_sg_kg", "billed_wt_lh_kg", "billed_wt_fl_kg")
LEG_ACCRUALS = ("accrual_cost_fl_usd", "accrual_cost_lh_usd", "accrual_cost_sg_usd")
RATED_WEIGHTS = ("rated_wt_sg_kg", "rated_wt_lh_kg", "rated_wt_fl_kg")
RATED_COSTS = ("rated_cost_sg_usd", "rated_cost_lh_usd", "rated_cost_fl_usd")
ACCRUED_AMOUNTS = (
    *BILLED_WEIGHTS,
    "accrual_wt_kg",
    *LEG_ACCRUALS,
    "accrual_cost_total_usd",
)
CHARGED_AMOUNTS = (*ACCRUED_AMOUNTS, *RATED_WEIGHTS, *RATED_COSTS)
AMOUNTS = (*CHARGED_AMOUNTS, "fuel_surcharge_usd")
ITEM_MEASURES = ("delivery_units", *AMOUNTS)
REPORT_MEASURES = (*ITEM_MEASURES, "retail_pickup_units")

LEG_MEASURE_COLUMNS = (
    *ITEM_KEY,
    *CARRIERS,
    *CARRIER_TYPES,
    "delivery_units",
    *CHARGED_AMOUNTS,
)
ITEM_COLUMNS = (
    *ITEM_KEY,
    *ITEM_ATTRIBUTES,
    "ship_point_type",
    "deployment",
    *CARRIERS,
    *CARRIER_TYPES,
    *ITEM_MEASURES,
)

REPORT_COLUMNS = (
    "direction",
    "costed_flag",
    "fiscal_qtr_year",
    "fiscal_quarter",
    "po_type",
    "delivery_type",
    "product_group",
    "dest_region",
    "dest_country",
    "source_country",
    "source_city",
    "ship_point",
    "ship_point_type",
    "deployment",
    "shipment_mode",
    "rate_type",
    "channel_desc",
    "channel",
    *CARRIERS,
    *CARRIER_TYPES,
    "charter_deal_type",
    "charter_flag",
    "pickup_category",
    "sto_type",
    *ITEM_MEASURES,
    "source_dataset",
    "known_carrier_flag",
    "program_code",
    "country_fcst",
    "dc_fcst",
    "origin",
    "bulk_parcel",
    "deployment_mix",
    "retail_pickup_units",
    "proxy_flag",
)
NON_LEGACY_REPORT_COLUMNS = (
    "rate_type",
    "sto_type",
    "source_dataset",
    "known_carrier_flag",
    "program_code",
    "country_fcst",
    "dc_fcst",
    "origin",
    "bulk_parcel",
    "deployment_mix",
    "retail_pickup_units",
    "proxy_flag",
)


def exclude_columns(columns: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return ``columns`` without the excluded names, preserving order."""
    return tuple(column for column in columns if column not in excluded)


REPORT_KEY = exclude_columns(REPORT_COLUMNS, *REPORT_MEASURES)
CLASSIFIED_ITEM_COLUMNS = (
    *ITEM_KEY,
    "rolling_quarter",
    *exclude_columns(
        REPORT_COLUMNS, "source_dataset", "retail_pickup_units", "proxy_flag"
    ),
)
LEGACY_REPORT_COLUMNS = exclude_columns(REPORT_COLUMNS, *NON_LEGACY_REPORT_COLUMNS)
LEGACY_REPORT_KEY = exclude_columns(LEGACY_REPORT_COLUMNS, *ITEM_MEASURES)
LEGACY_ITEM_COLUMNS = (
    *ITEM_KEY,
    "costed_flag",
    "ship_date",
    "fiscal_qtr_year",
    "fiscal_quarter",
    "delivery_type",
    "dest_region",
    "dest_country",
    "source_country",
    "source_city",
    "ship_point",
    "ship_point_type",
    "deployment",
    "channel_desc",
    "pickup_category",
    "charter_deal_type",
    "charter_flag",
    *CARRIERS,
    *CARRIER_TYPES,
    *ITEM_MEASURES,
)

AMOUNT_TYPE = DecimalType(38, 6)
_NUMERIC_REPORT_TYPES: dict[str, DataType] = {
    **dict.fromkeys(AMOUNTS, AMOUNT_TYPE),
    **dict.fromkeys(("delivery_units", "retail_pickup_units"), LongType()),
    **dict.fromkeys(("known_carrier_flag", "proxy_flag"), IntegerType()),
}
REPORT_SCHEMA = StructType(
    [
        StructField(name, _NUMERIC_REPORT_TYPES.get(name, StringType()))
        for name in REPORT_COLUMNS
    ]
)
