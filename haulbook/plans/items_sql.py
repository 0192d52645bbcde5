"""DuckDB SQL queries for the item-level tables, plus SQL fragments shared with other queries."""

from haulbook.layout import CLASSIFIED_ITEM_COLUMNS, ITEM_COLUMNS

IS_INCLUDED_DELIVERY_TYPE = "delivery_type NOT IN ('NL', 'NLCC', 'LR')"
IN_WINDOW = "rolling_quarter BETWEEN -5 AND 0"
COSTED_OUTBOUND = "costed_flag = 'Y' AND direction = 'OB'"
REPORT_FILTER = f"{COSTED_OUTBOUND} AND {IS_INCLUDED_DELIVERY_TYPE} AND {IN_WINDOW}"

REPORTED_CHARGES = f"(FROM charges WHERE {REPORT_FILTER})"
COSTED_CHARGES = f"(FROM charges WHERE {COSTED_OUTBOUND})"
ALL_TIME_CHARGES = (
    f"(FROM charges WHERE {COSTED_OUTBOUND} AND {IS_INCLUDED_DELIVERY_TYPE})"
)
RECENT_CHARGES = (
    "(FROM charges WHERE direction = 'OB' AND rolling_quarter BETWEEN -1 AND 0)"
)
FULL_SCOPE_CHARGES = f"(FROM charges WHERE direction IN ('OB', 'IB') AND {IS_INCLUDED_DELIVERY_TYPE} AND {IN_WINDOW})"
INBOUND_OUTBOUND_CHARGES = f"(FROM {FULL_SCOPE_CHARGES} WHERE costed_flag = 'Y')"

ITEM_KEY_COLUMNS = "delivery_id, item_nr, product_id"
CHARGE_KEY_COLUMNS = "delivery_id, item_nr, leg_type, charge_name"
KNOWN_LEG = "leg_type IN ('SEG1', 'LH1', 'LH2', 'LH3', 'FL')"
LINE_HAUL = "leg_type IN ('LH1', 'LH2', 'LH3')"
LEG_FAMILY = f"CASE WHEN leg_type = 'SEG1' THEN 'sg' WHEN {LINE_HAUL} THEN 'lh' WHEN leg_type = 'FL' THEN 'fl' END"
QUARTER_LABEL = "trim(fiscal_year, ' ') || trim(fiscal_quarter, ' ')"
CLEAN_CITY = "upper(trim(trim(source_city, chr(160)), ' '))"
CLEAN_CODES = f"""
    trim(dest_region, ' ') AS dest_region, {CLEAN_CITY} AS source_city, upper(channel_desc) AS channel_desc,
    upper(charter_deal_type) AS charter_deal_type, upper(charter_flag) AS charter_flag"""
MODE_AND_CHANNEL = """
    CASE
        WHEN NOT coalesce(dest_region IN ('AMR', 'EURO', 'PAC'), false) THEN NULL
        WHEN dest_region = 'EURO' AND source_country = 'IE' THEN 'LOCAL'
        WHEN deployment = 'FD' THEN 'DC_Outbound'
        WHEN source_country = dest_country
            OR dest_region = 'PAC' AND source_city = 'SHENZHEN' AND dest_country = 'HK'
            OR dest_region = 'AMR' AND source_country = 'BR' AND dest_country = 'US' THEN 'LOCAL'
        ELSE 'AIR'
    END AS shipment_mode,
    (MAP {
        'ONLINE:ONLINE': 'ONLINE', 'RETAIL:RETAIL': 'RETAIL', 'RETAIL RPLN:RETAIL REPLENISH': 'RETAIL',
        'INTRCO:INTERCOMPANY': 'RESELLER', 'RSLR:RESELLER': 'RESELLER', 'EDU:EDUCATION': 'EDUCATION'
    })[channel_desc] AS channel"""


def amount(value: str, name: str | None = None, where: str = "true") -> str:
    """Build an aliased DECIMAL sum expression that defaults to 0 when there are no values."""
    return (
        f"coalesce(sum({value}) FILTER ({where}), 0)::DECIMAL(38, 6) AS {name or value}"
    )


def units(value: str, name: str | None = None, where: str = "true") -> str:
    """Build an aliased BIGINT sum expression that defaults to 0 when there are no values."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT AS {name or value}"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def site_type(raw_type: str, is_store: str = "false") -> str:
    return f"""
    CASE
        WHEN upper({raw_type}) = 'DIRECT' THEN if({is_store}, 'RETAIL STORE', 'OEM')
        WHEN {raw_type} IS NOT NULL THEN upper({raw_type})
        WHEN regexp_full_match(ship_point, 'R[0-9]{{1,4}}') THEN 'RETAIL STORE'
    END"""


def site_deployment(raw_type: str) -> str:
    is_direct = f"starts_with({raw_type}, 'OEM') OR starts_with(ship_point, 'V') OR upper({raw_type}) = 'DIRECT'"
    return f"if(({is_direct}) AND NOT coalesce(starts_with({raw_type}, 'HUB'), false), 'DS', 'FD')"


def build_attributes_sql(charges_sql: str) -> str:
    return f"""
SELECT * REPLACE ({CLEAN_CODES})
FROM (
    SELECT {ITEM_KEY_COLUMNS}, max(COLUMNS(* EXCLUDE ({ITEM_KEY_COLUMNS})))
    FROM (
        SELECT {ITEM_KEY_COLUMNS}, direction, costed_flag, fiscal_qtr_year, {QUARTER_LABEL} AS fiscal_quarter, po_type,
            delivery_type, dest_region, dest_country, source_country, source_city, ship_point,
            ship_point_type_raw, channel_desc, pickup_category, charter_deal_type, charter_flag, rate_type,
            rolling_quarter
        FROM {charges_sql}
    )
    GROUP BY {ITEM_KEY_COLUMNS}
)"""


def build_measures_sql(charges_sql: str) -> str:
    carrier_legs = {"sg": "SEG1", "lh": "LH1", "fl": "FL"}

    def sum_by_family(
        value: str, alias_template: str, families=("sg", "lh", "fl")
    ) -> str:
        return ", ".join(
            amount(value, alias_template.format(family), f"family = '{family}'")
            for family in families
        )

    def max_by_leg(value: str, prefix: str) -> str:
        return ", ".join(
            f"max({value}) FILTER (leg_type = '{leg}') AS {prefix}_{family}"
            for family, leg in carrier_legs.items()
        )

    return f"""
SELECT {ITEM_KEY_COLUMNS},
    {max_by_leg("carrier_code", "carrier")},
    {max_by_leg("upper(carrier_type)", "carrier_type")},
    max(qty) AS delivery_units,
    {sum_by_family("if(family = 'fl', billed_final_wt_kg, billed_wt_kg)", "billed_wt_{}_kg")},
    coalesce(max(accrual_wt_kg), 0)::DECIMAL(38, 6) AS accrual_wt_kg,
    {sum_by_family("accrual_cost_usd", "accrual_cost_{}_usd", ("fl", "lh", "sg"))},
    {amount("accrual_cost_usd", "accrual_cost_total_usd")},
    {sum_by_family("rated_wt_kg", "rated_wt_{}_kg")},
    {sum_by_family("rated_cost_usd", "rated_cost_{}_usd")}
FROM (SELECT *, {LEG_FAMILY} AS family FROM {charges_sql})
GROUP BY {ITEM_KEY_COLUMNS}"""


def build_items_sql(charges_sql: str) -> str:
    return f"""
SELECT {", ".join(ITEM_COLUMNS)}
FROM (
    SELECT a.*, m.* EXCLUDE ({ITEM_KEY_COLUMNS}), 0::DECIMAL(38, 6) AS fuel_surcharge_usd,
        {site_type("ship_point_type_raw")} AS ship_point_type,
        {site_deployment("ship_point_type_raw")} AS deployment
    FROM ({build_attributes_sql(charges_sql)}) a
    JOIN ({build_measures_sql(charges_sql)}) m
        ON a.delivery_id = m.delivery_id AND a.item_nr = m.item_nr AND a.product_id IS NOT DISTINCT FROM m.product_id
)"""


FINANCE_MEMBERSHIPS_SQL = """
SELECT product_id, group_code, scope_id, group_name
FROM group_members m
JOIN group_scopes USING (group_code, scope_id)
JOIN group_defs d USING (group_code)
WHERE m.model = 'CURRENT' AND d.model = 'CURRENT'
    AND scope_type = 'PRD' AND group_owner = 'finance' AND starts_with(group_name, 'PRD')"""

PRODUCT_GROUPS_SQL = f"SELECT product_id, upper(group_name) AS product_group FROM ({FINANCE_MEMBERSHIPS_SQL})"


def build_enriched_items_sql(
    items_sql: str, groups_sql: str = PRODUCT_GROUPS_SQL
) -> str:
    return f"""
SELECT i.*, g.product_group, (k.code IS NOT NULL)::INTEGER AS known_carrier_flag, program_code, country_fcst,
    dc_fcst, origin_fcst,
    coalesce(origin_fcst, if(i.ship_point_type IN ('RETAIL STORE', 'HUB', 'HUB-RETURN'), 'DC_OUTBOUND', NULL)) AS origin
FROM ({items_sql}) i
LEFT JOIN ({groups_sql}) g ON g.product_id = i.product_id
LEFT JOIN product_programs p ON p.product_group = g.product_group
LEFT JOIN (FROM master_codes WHERE code_set = 'CARRIER') k ON k.code = i.carrier_sg
LEFT JOIN country_forecast c ON c.country = i.dest_country
LEFT JOIN origin_forecast o
    ON o.source_city = i.source_city AND ifnull(o.ship_point_type, 'NULL') = ifnull(i.ship_point_type, 'NULL')"""


def build_routed_items_sql(items_sql: str) -> str:
    return f"""
SELECT *,
    if(if(dest_region = 'AMR', carrier_type_fl IN ('PARCEL', 'POSTAL'), channel = 'ONLINE'), 'PARCEL', 'BULK')
        AS bulk_parcel,
    if(direction = 'IB' AND ship_point_type = 'HUB', 'STO', 'NON-STO') AS sto_type
FROM (SELECT *, {MODE_AND_CHANNEL} FROM ({items_sql}))"""


def build_classified_items_sql(charges_sql: str) -> str:
    return build_classification_sql(
        build_enriched_items_sql(build_items_sql(charges_sql))
    )


def build_classification_sql(enriched_items_sql: str) -> str:
    return f"""
SELECT {", ".join(CLASSIFIED_ITEM_COLUMNS)}
FROM (
    SELECT *,
        CASE
            WHEN costed_flag IS DISTINCT FROM 'Y' THEN NULL
            WHEN origin = 'DC_OUTBOUND' THEN 'OUTBOUND'
            WHEN shipment_mode = 'LOCAL' OR source_country = dest_country THEN 'LOCAL_' || deployment
            WHEN source_country <> dest_country THEN 'INTERNATIONAL_' || deployment
        END || '_' || bulk_parcel || '_' || channel AS deployment_mix
    FROM ({build_routed_items_sql(enriched_items_sql)})
)"""


ITEM_ATTRIBUTES_SQL = build_attributes_sql(REPORTED_CHARGES)

ITEM_LEG_MEASURES_SQL = build_measures_sql(REPORTED_CHARGES)

DELIVERY_ITEMS_SQL = build_items_sql(REPORTED_CHARGES)

ENRICHED_ITEMS_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, product_group, known_carrier_flag, program_code, country_fcst, dc_fcst, origin_fcst, origin
FROM ({build_enriched_items_sql(DELIVERY_ITEMS_SQL)})"""

ITEM_ROUTES_SQL = f"SELECT {ITEM_KEY_COLUMNS}, shipment_mode, channel, bulk_parcel, sto_type FROM ({build_routed_items_sql(DELIVERY_ITEMS_SQL)})"

CLASSIFIED_ITEMS_SQL = build_classified_items_sql(REPORTED_CHARGES)

BACKFILL_SHIP_POINT_TYPE_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, ship_point, ship_point_type, deployment, filled_type_raw,
    {site_type("filled_type_raw", "origin_kind = 'STORE'")} AS new_ship_point_type,
    {site_deployment("filled_type_raw")} AS new_deployment
FROM (
    SELECT i.*, origin_kind, ifnull(ship_point_type_raw, master_type) AS filled_type_raw
    FROM ({DELIVERY_ITEMS_SQL}) i
    LEFT JOIN (FROM master_codes WHERE code_set = 'SHIP_POINT') ON code = ship_point
)"""
