"""DuckDB queries for the legacy report and its reconciliation with the current report."""

from haulbook.layout import (
    ACCRUED_AMOUNTS,
    AMOUNTS,
    ITEM_MEASURES,
    LEGACY_ITEM_COLUMNS,
    LEGACY_REPORT_KEY,
    RATED_COSTS,
    RATED_WEIGHTS,
    REPORT_COLUMNS,
)
from haulbook.plans.items_sql import (
    CLASSIFIED_ITEMS_SQL,
    CLEAN_CODES,
    COSTED_CHARGES,
    IS_INCLUDED_DELIVERY_TYPE,
    DELIVERY_ITEMS_SQL,
    ITEM_KEY_COLUMNS,
    MODE_AND_CHANNEL,
    PRODUCT_GROUPS_SQL,
    QUARTER_LABEL,
    amount,
    site_deployment,
    site_type,
    units,
)
from haulbook.plans.reports_sql import FREIGHT_REPORT_SQL, MEASURE_SUMS


def _build_records_sql(record_type: str, *columns: str) -> str:
    return f"(SELECT delivery_id, item_nr, {', '.join(columns)} FROM legacy_records WHERE record_type = '{record_type}')"


def _build_totals_sql(side: str, keys: str, source_sql: str) -> str:
    sums = f"{units('delivery_units', f'{side}_units')}, {amount('accrual_cost_total_usd', f'{side}_accrual_usd')}"
    return f"(SELECT {keys}, {sums} FROM ({source_sql}) GROUP BY {keys})"


LEGACY_PRODUCT_GROUPS_SQL = """
SELECT product_id, upper(group_name) AS product_group
FROM group_members JOIN group_defs USING (model, group_code, hierarchy)
WHERE model = 'LEGACY' AND hierarchy = 'PRD' AND category = 'all' AND starts_with(group_name, 'PRD')"""

COMBINED_LEGACY_RECORDS_SQL = f"""
SELECT *
FROM (SELECT * EXCLUDE (qty, {", ".join(AMOUNTS)}) FROM legacy_records WHERE record_type = 'ATTR')
LEFT JOIN {_build_records_sql("COST", "qty AS delivery_units", *RATED_COSTS, "fuel_surcharge_usd")} USING (delivery_id, item_nr)
LEFT JOIN {_build_records_sql("ACCRUAL", *ACCRUED_AMOUNTS)} USING (delivery_id, item_nr)
LEFT JOIN {_build_records_sql("WEIGHT", *RATED_WEIGHTS)} USING (delivery_id, item_nr)"""

LEGACY_ITEMS_SQL = f"""
SELECT {", ".join(LEGACY_ITEM_COLUMNS)}
FROM (
    SELECT i.*, channel.channel_desc, fiscal_qtr_year, {QUARTER_LABEL} AS fiscal_quarter,
        {site_type("site.master_type", "site.origin_kind = 'STORE'")} AS ship_point_type,
        {site_deployment("site.master_type")} AS deployment
    FROM ({COMBINED_LEGACY_RECORDS_SQL}) i
    LEFT JOIN (FROM master_codes WHERE code_set = 'CHANNEL') channel ON channel.code = channel_code
    LEFT JOIN (FROM master_codes WHERE code_set = 'SHIP_POINT') site ON site.code = ship_point
    LEFT JOIN (FROM fiscal_calendar WHERE calendar_region = 'AMR') ON cal_date = ship_date
)"""

REPORTED_LEGACY_ITEMS_SQL = f"""
SELECT * FROM ({LEGACY_ITEMS_SQL})
WHERE costed_flag = 'Y' AND {IS_INCLUDED_DELIVERY_TYPE}
    AND fiscal_quarter IN ('2025Q1', '2025Q2', '2025Q3', '2025Q4', '2026Q1', '2026Q2')"""

_LEGACY_LINES = f"""
SELECT *, 'OB' AS direction, NULL::VARCHAR AS po_type, {MODE_AND_CHANNEL}
FROM (
    SELECT * REPLACE (
        {CLEAN_CODES}, upper(carrier_type_sg) AS carrier_type_sg, upper(carrier_type_lh) AS carrier_type_lh,
        upper(carrier_type_fl) AS carrier_type_fl
    )
    FROM ({REPORTED_LEGACY_ITEMS_SQL})
)
LEFT JOIN ({LEGACY_PRODUCT_GROUPS_SQL}) USING (product_id)"""

LEGACY_REPORT_SQL = f"SELECT {', '.join(LEGACY_REPORT_KEY)}, {MEASURE_SUMS} FROM ({_LEGACY_LINES}) GROUP BY ALL"


def _build_line_column_values_sql(lines_sql: str) -> str:
    structs = [
        f"{{name: '{name}', code: {name}, amount: NULL::DECIMAL(38, 6)}}"
        for name in LEGACY_REPORT_KEY
    ]
    structs += [
        f"{{name: '{name}', code: NULL, amount: ifnull({name}, 0)::DECIMAL(38, 6)}}"
        for name in ITEM_MEASURES
    ]
    return f"""(
    SELECT delivery_id, item_nr, cell.name AS column_name, list_sort(list(DISTINCT cell.code)) AS codes,
        max(ifnull(cell.code, '')) = '' AND ifnull(sum(cell.amount), 0) = 0 AS is_empty, sum(cell.amount) AS total
    FROM (SELECT delivery_id, item_nr, unnest([{", ".join(structs)}]) AS cell FROM ({lines_sql})) GROUP BY ALL
)"""


COLUMN_MAP_PARITY_SQL = f"""
SELECT column_name, count(delivery_id) AS compared_items, count(*) FILTER (differs) AS differing_items,
    count(*) FILTER (differs AND is_empty) AS lost_items,
    if(column_name IN {list(ITEM_MEASURES)}, ifnull(sum(old_total), 0), NULL) AS old_total,
    if(column_name IN {list(ITEM_MEASURES)}, ifnull(sum(new_total), 0), NULL) AS new_total
FROM (SELECT unnest({[*LEGACY_REPORT_KEY, *ITEM_MEASURES]}) AS column_name)
LEFT JOIN (
    SELECT delivery_id, column_name, n.is_empty, o.total AS old_total, n.total AS new_total,
        o.codes IS DISTINCT FROM n.codes OR abs(o.total - n.total) > 0.01 AS differs
    FROM {_build_line_column_values_sql(_LEGACY_LINES)} o
    JOIN {_build_line_column_values_sql(CLASSIFIED_ITEMS_SQL)} n USING (delivery_id, item_nr, column_name)
) USING (column_name)
GROUP BY column_name"""

CONFORM_LEGACY_REPORT_SQL = f"""
SELECT {", ".join(REPORT_COLUMNS)}
FROM (
    SELECT *, 'V1' AS source_dataset, 0 AS proxy_flag, 0::BIGINT AS retail_pickup_units FROM ({LEGACY_REPORT_SQL})
    UNION ALL BY NAME
    SELECT * FROM ({FREIGHT_REPORT_SQL}) WHERE false
)"""

LEGACY_TO_CHARGES_SQL = " UNION ALL ".join(
    f"""
SELECT {ITEM_KEY_COLUMNS}, ship_date, '{leg}' AS leg_type, carrier_{key} AS carrier_code, carrier_type_{key} AS carrier_type,
    delivery_units AS qty, accrual_wt_kg, billed_wt_{key}_kg AS billed_wt_kg,
    if('{leg}' = 'FL', billed_wt_fl_kg, NULL) AS billed_final_wt_kg, rated_wt_{key}_kg AS rated_wt_kg,
    accrual_cost_{key}_usd AS accrual_cost_usd, rated_cost_{key}_usd AS rated_cost_usd
FROM ({LEGACY_ITEMS_SQL})
WHERE coalesce(carrier_code, carrier_type) IS NOT NULL
    OR coalesce(billed_wt_kg, rated_wt_kg, accrual_cost_usd, rated_cost_usd) IS NOT NULL"""
    for key, leg in (("sg", "SEG1"), ("lh", "LH1"), ("fl", "FL"))
)

COMPARE_ROW_COUNTS_SQL = f"""
SELECT 'legacy' AS report_version, count(*) AS cnt FROM ({LEGACY_REPORT_SQL})
UNION ALL SELECT 'current', count(*) FROM ({FREIGHT_REPORT_SQL})"""

COMPARE_BY_QUARTER_SQL = f"""
SELECT ifnull(o.fiscal_qtr_year, n.fiscal_qtr_year) AS fiscal_qtr_year,
    old_units, new_units, old_accrual_usd, new_accrual_usd
FROM {_build_totals_sql("old", "fiscal_qtr_year", LEGACY_REPORT_SQL)} o
FULL JOIN {_build_totals_sql("new", "fiscal_qtr_year", f"FROM ({FREIGHT_REPORT_SQL}) WHERE proxy_flag = 0")} n
    ON o.fiscal_qtr_year IS NOT DISTINCT FROM n.fiscal_qtr_year"""

COMPARE_PRODUCT_GROUPS_SQL = f"""
WITH retired AS ({LEGACY_PRODUCT_GROUPS_SQL}), present AS ({PRODUCT_GROUPS_SQL})
SELECT 'legacy_only' AS side, * FROM (FROM retired EXCEPT ALL FROM present)
UNION ALL SELECT 'current_only', * FROM (FROM present EXCEPT ALL FROM retired)"""

GROUP_CROSSWALK_FAMILIES_SQL = f"""
WITH RECURSIVE members AS (
    SELECT *, model || ':' || product_group AS label
    FROM (
        SELECT 'LEGACY' AS model, * FROM ({LEGACY_PRODUCT_GROUPS_SQL})
        UNION ALL SELECT 'CURRENT', * FROM ({PRODUCT_GROUPS_SQL})
    )
),
links AS (SELECT DISTINCT a.label AS one, b.label AS other FROM members a JOIN members b USING (product_id)),
kin(label, relative) AS (
    SELECT label, label FROM members
    UNION SELECT label, other FROM kin JOIN links ON one = relative
),
placed AS (FROM members JOIN (SELECT label, min(relative) AS family_label FROM kin GROUP BY label) USING (label))
SELECT DISTINCT model, product_group, family_label, family_groups, family_products
FROM placed
JOIN (
    SELECT family_label, count(DISTINCT label) AS family_groups, count(DISTINCT product_id) AS family_products
    FROM placed GROUP BY family_label
) USING (family_label)"""

ITEM_RECONCILIATION_SQL = f"""
SELECT delivery_id, item_nr, old_units, new_units, old_accrual_usd, new_accrual_usd,
    CASE
        WHEN new_units IS NULL THEN 'old_only'
        WHEN old_units IS NULL THEN 'new_only'
        WHEN old_units <> new_units THEN 'units_differ'
        WHEN abs(old_accrual_usd - new_accrual_usd) > 0.01 THEN 'cost_differs'
        ELSE 'match'
    END AS status
FROM {_build_totals_sql("old", "delivery_id, item_nr", REPORTED_LEGACY_ITEMS_SQL)}
FULL JOIN {_build_totals_sql("new", "delivery_id, item_nr", DELIVERY_ITEMS_SQL)} USING (delivery_id, item_nr)"""

CLASSIFICATION_CHANGES_SQL = f"""
SELECT *, old_type IS DISTINCT FROM new_type OR old_deployment IS DISTINCT FROM new_deployment AS changed
FROM (
    SELECT o.ship_point_type AS old_type, o.deployment AS old_deployment, n.ship_point_type AS new_type,
        n.deployment AS new_deployment, count(DISTINCT (delivery_id, item_nr)) AS item_count
    FROM ({LEGACY_ITEMS_SQL}) o JOIN ({DELIVERY_ITEMS_SQL}) n USING (delivery_id, item_nr)
    GROUP BY ALL
)"""

FUEL_INCLUSION_CHECK_SQL = f"""
SELECT
    CASE
        WHEN abs(accrued - before) <= 0.01 THEN 'same'
        WHEN abs(accrued - before - fuel) <= 0.01 THEN 'plus_fuel'
        ELSE 'other'
    END AS verdict,
    count(*) AS item_count, {amount("accrued", "new_accrual_usd")}, {amount("before", "old_accrual_usd")},
    {amount("fuel", "old_fuel_usd")}
FROM (SELECT delivery_id, item_nr, sum(accrual_cost_usd) AS accrued FROM {COSTED_CHARGES} GROUP BY ALL)
JOIN (
    SELECT delivery_id, item_nr, sum(accrual_cost_total_usd) FILTER (record_type = 'ACCRUAL') AS before,
        sum(fuel_surcharge_usd) FILTER (record_type = 'COST') AS fuel
    FROM legacy_records GROUP BY ALL
) USING (delivery_id, item_nr)
WHERE accrued IS NOT NULL AND before IS NOT NULL AND fuel > 0.02
GROUP BY verdict"""
