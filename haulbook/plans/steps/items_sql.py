"""DuckDB queries for the delivery item transformation steps."""

from haulbook.layout import (
    BILLED_WEIGHTS,
    CARRIER_TYPES,
    CARRIERS,
    ITEM_ATTRIBUTES,
    RATED_COSTS,
    RATED_WEIGHTS,
)
from haulbook.plans import audits_sql
from haulbook.plans.items_sql import (
    INBOUND_OUTBOUND_CHARGES,
    CLASSIFIED_ITEMS_SQL,
    DELIVERY_ITEMS_SQL,
    FINANCE_MEMBERSHIPS_SQL,
    ITEM_KEY_COLUMNS,
    PRODUCT_GROUPS_SQL,
    REPORTED_CHARGES,
    build_enriched_items_sql,
    build_items_sql,
    build_routed_items_sql,
)


def _select_item_columns(*columns: str, of: str = DELIVERY_ITEMS_SQL) -> str:
    return f"SELECT {ITEM_KEY_COLUMNS}, {', '.join(columns)} FROM ({of}) i"


_ROUTED_ITEMS_SQL = build_routed_items_sql(DELIVERY_ITEMS_SQL)

COLLAPSE_ATTRIBUTES_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, {", ".join(f"max({name}) AS {name}" for name in ITEM_ATTRIBUTES)} FROM {REPORTED_CHARGES} GROUP BY {ITEM_KEY_COLUMNS}"""

NORMALIZE_CODES_SQL = _select_item_columns(
    "dest_region", "source_city", "channel_desc", "charter_deal_type", "charter_flag"
)

PIVOT_LEG_CARRIERS_SQL = _select_item_columns(*CARRIERS)

PIVOT_LEG_CARRIER_TYPES_SQL = _select_item_columns(*CARRIER_TYPES)

ITEM_QUANTITY_SQL = _select_item_columns("delivery_units")

ITEM_ACCRUAL_WEIGHT_SQL = _select_item_columns("accrual_wt_kg")

PIVOT_BILLED_WEIGHT_SQL = _select_item_columns(*BILLED_WEIGHTS)

PIVOT_ACCRUAL_COST_SQL = _select_item_columns(
    "accrual_cost_sg_usd", "accrual_cost_lh_usd", "accrual_cost_fl_usd"
)

TOTAL_ACCRUAL_COST_SQL = _select_item_columns("accrual_cost_total_usd")

PIVOT_RATED_WEIGHT_SQL = _select_item_columns(*RATED_WEIGHTS)

PIVOT_RATED_COST_SQL = _select_item_columns(*RATED_COSTS)

CLASSIFY_SHIP_POINT_SQL = _select_item_columns(
    "ship_point", "ship_point_type_raw", "ship_point_type"
)

CLASSIFY_DEPLOYMENT_SQL = _select_item_columns(
    "ship_point", "ship_point_type_raw", "deployment"
)

CLASSIFY_SHIPMENT_MODE_SQL = _select_item_columns(
    "dest_region",
    "deployment",
    "source_country",
    "dest_country",
    "source_city",
    "shipment_mode",
    of=_ROUTED_ITEMS_SQL,
)

MAP_CHANNEL_SQL = _select_item_columns("channel_desc", "channel", of=_ROUTED_ITEMS_SQL)

CLASSIFY_BULK_PARCEL_SQL = _select_item_columns(
    "dest_region", "carrier_type_fl", "channel", "bulk_parcel", of=_ROUTED_ITEMS_SQL
)

CLASSIFY_STOCK_TRANSFER_SQL = _select_item_columns(
    "direction",
    "ship_point_type",
    "sto_type",
    of=build_routed_items_sql(build_items_sql(INBOUND_OUTBOUND_CHARGES)),
)

RESOLVE_ORIGIN_SQL = _select_item_columns(
    "ship_point_type",
    "origin_fcst",
    "origin",
    of=build_enriched_items_sql(DELIVERY_ITEMS_SQL),
)

DEPLOYMENT_MIX_SQL = _select_item_columns(
    "origin",
    "shipment_mode",
    "source_country",
    "dest_country",
    "deployment",
    "bulk_parcel",
    "channel",
    "deployment_mix",
    of=CLASSIFIED_ITEMS_SQL,
)

FILTER_GROUP_SCOPE_SQL = FINANCE_MEMBERSHIPS_SQL

MATCHED_PRODUCTS_SQL = audits_sql.MATCHED_PRODUCTS_SQL

ATTACH_PRODUCT_GROUP_SQL = f"{_select_item_columns('product_group')} LEFT JOIN ({PRODUCT_GROUPS_SQL}) USING (product_id)"

EXCLUDE_PRODUCT_GROUP_SQL = f"{ATTACH_PRODUCT_GROUP_SQL} WHERE product_group IS DISTINCT FROM 'PRD_SOFTWARE_OTHER'"

ATTACH_PROGRAM_SQL = f"""
{_select_item_columns("product_group", "program_code", of=ATTACH_PRODUCT_GROUP_SQL)}
LEFT JOIN product_programs USING (product_group)"""

FLAG_KNOWN_CARRIER_SQL = f"""
{_select_item_columns("carrier_sg", "(code IS NOT NULL)::INTEGER AS known_carrier_flag")}
LEFT JOIN master_codes ON code = carrier_sg AND code_set = 'CARRIER'"""

ATTACH_COUNTRY_FORECAST_SQL = f"""
{_select_item_columns("dest_country", "country_fcst", "dc_fcst")} LEFT JOIN country_forecast ON country = dest_country"""

ATTACH_ORIGIN_FORECAST_SQL = f"""
{_select_item_columns("i.source_city", "i.ship_point_type", "origin_fcst")}
LEFT JOIN origin_forecast o
    ON o.source_city = i.source_city AND ifnull(o.ship_point_type, 'NULL') = ifnull(i.ship_point_type, 'NULL')"""
