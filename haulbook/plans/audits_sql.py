"""DuckDB SQL queries for the audit jobs."""

from haulbook.operators.source_checks import REPEATED_COLUMNS
from haulbook.plans.items_sql import (
    ALL_TIME_CHARGES,
    CHARGE_KEY_COLUMNS,
    COSTED_CHARGES,
    DELIVERY_ITEMS_SQL,
    ITEM_KEY_COLUMNS,
    KNOWN_LEG,
    LINE_HAUL,
    PRODUCT_GROUPS_SQL,
    REPORTED_CHARGES,
    amount,
    units,
)
from haulbook.plans.reports_sql import FREIGHT_REPORT_SQL

CHARGE_NAME_CHECK_SQL = f"""
SELECT charge_name, count(*) AS cnt, charge_name IS NOT DISTINCT FROM 'BASE FREIGHT' AS expected
FROM {REPORTED_CHARGES} GROUP BY charge_name"""

LINEHAUL_CARRIER_CONFLICTS_SQL = f"""
SELECT delivery_id, item_nr,
    array_to_string(list_sort(list_distinct(list(leg_type || ':' || carrier_code))), '; ') AS leg_carriers
FROM {COSTED_CHARGES} WHERE {LINE_HAUL}
GROUP BY delivery_id, item_nr HAVING count(DISTINCT carrier_code) > 1"""

ACCRUAL_WEIGHT_CONFLICTS_SQL = f"""
SELECT delivery_id, item_nr, count(DISTINCT accrual_wt_kg) AS weight_variants
FROM {COSTED_CHARGES} GROUP BY ALL HAVING weight_variants > 1"""

GRAIN_CHECK_SQL = f"""
SELECT delivery_id, item_nr, count(*) AS row_count FROM ({DELIVERY_ITEMS_SQL}) GROUP BY ALL HAVING row_count > 1"""

VIOLATION_SAMPLES_SQL = f"""
SELECT check_name, (row_number() OVER (PARTITION BY check_name ORDER BY delivery_id, item_nr))::INTEGER AS sample_nr,
    delivery_id, item_nr, count(*) OVER (PARTITION BY check_name) AS offenders
FROM (
    SELECT 'linehaul_carrier' AS check_name, delivery_id, item_nr FROM ({LINEHAUL_CARRIER_CONFLICTS_SQL})
    UNION ALL SELECT 'accrual_weight', delivery_id, item_nr FROM ({ACCRUAL_WEIGHT_CONFLICTS_SQL})
    UNION ALL SELECT 'grain', delivery_id, item_nr FROM ({GRAIN_CHECK_SQL})
)
QUALIFY sample_nr <= 100"""

REPORTING_FLAG_LOSS_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, coalesce(max(qty), 0) AS delivery_units, count(*) FILTER (reporting_flag = 'Y') AS flagged_rows,
    {units("qty", "flagged_units", "reporting_flag = 'Y'")}
FROM {REPORTED_CHARGES} GROUP BY ALL HAVING flagged_units <> delivery_units"""

ATTRIBUTE_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (variants > 1) AS conflicting_items,
    count(*) FILTER (variants > 0 AND has_null) AS partly_null_items
FROM (SELECT count(DISTINCT {name}) AS variants, bool_or({name} IS NULL) AS has_null FROM {REPORTED_CHARGES} GROUP BY {ITEM_KEY_COLUMNS})"""
    for name in REPEATED_COLUMNS
)

DUPLICATE_CHARGES_SQL = f"""
SELECT {CHARGE_KEY_COLUMNS}, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
    count(DISTINCT rated_cost_usd) AS cost_variants,
    coalesce(sum(rated_cost_usd) - max(rated_cost_usd), 0)::DECIMAL(38, 6) AS excess_rated_cost_usd
FROM charges GROUP BY ALL HAVING row_count > 1"""

LEG_SEQUENCE_CHECK_SQL = f"""
SELECT delivery_id, item_nr, declared_legs, found_legs,
    declared_legs IS NOT NULL AND declared_legs <> found_legs AS count_differs,
    (lh2 > 0 AND lh1 = 0) OR (lh3 > 0 AND lh2 = 0) AS linehaul_gap, unknown_leg
FROM (
    SELECT delivery_id, item_nr, max(leg_count) AS declared_legs,
        (count(DISTINCT leg_type) FILTER ({KNOWN_LEG}))::INTEGER AS found_legs,
        count(*) FILTER (leg_type = 'LH1') AS lh1, count(*) FILTER (leg_type = 'LH2') AS lh2,
        count(*) FILTER (leg_type = 'LH3') AS lh3, count(*) FILTER ({KNOWN_LEG}) < count(*) AS unknown_leg
    FROM {COSTED_CHARGES} GROUP BY ALL
)
WHERE count_differs OR linehaul_gap OR unknown_leg"""

FINAL_LEG_WEIGHT_CHECK_SQL = f"""
SELECT verdict, count(*) AS charge_rows, {amount("billed_wt_kg")}, {amount("billed_final_wt_kg")}
FROM (
    SELECT *,
        CASE
            WHEN billed_final_wt_kg IS NULL THEN 'missing'
            WHEN billed_final_wt_kg = billed_wt_kg THEN 'own'
            WHEN billed_final_wt_kg = sum(billed_wt_kg) OVER (PARTITION BY delivery_id, item_nr) THEN 'item_sum'
            WHEN billed_final_wt_kg = sum(billed_wt_kg) OVER (PARTITION BY delivery_id) THEN 'delivery_sum'
            ELSE 'other'
        END AS verdict
    FROM {REPORTED_CHARGES} WHERE leg_type = 'FL'
)
GROUP BY verdict"""

UNTYPED_SHIP_POINTS_SQL = f"""
WITH items AS ({DELIVERY_ITEMS_SQL})
SELECT
    CASE
        WHEN ship_point LIKE 'V%' THEN 'v_prefix'
        WHEN ship_point LIKE 'H%' THEN 'hub_prefix'
        WHEN ship_point LIKE 'FAC%' THEN 'facility_prefix'
        WHEN regexp_full_match(ship_point, '[0-9]+') THEN 'numeric'
        ELSE 'other'
    END AS code_pattern,
    count(*) AS item_count, count(DISTINCT ship_point) AS ship_points,
    count(*) / (SELECT count(*) FROM items) AS item_share
FROM items WHERE ship_point_type IS NULL GROUP BY code_pattern"""

MATCHED_PRODUCTS_SQL = f"""
SELECT DISTINCT product_id FROM {ALL_TIME_CHARGES}
WHERE product_id IN (SELECT product_id FROM group_members WHERE model = 'LEGACY' AND hierarchy = 'PRD')"""

PRODUCT_MATCH_RATE_SQL = f"""
SELECT 'in_source' AS label, count(DISTINCT product_id) AS cnt FROM {ALL_TIME_CHARGES}
UNION ALL SELECT 'matched', count(*) FROM ({MATCHED_PRODUCTS_SQL})"""

UNCLASSIFIED_PRODUCTS_SQL = f"""
SELECT product_id, count(DISTINCT (delivery_id, item_nr)) AS item_count,
    {amount("rated_cost_usd")}, {amount("accrual_cost_usd")}
FROM {REPORTED_CHARGES} ANTI JOIN ({PRODUCT_GROUPS_SQL}) USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id"""

_MAPPING_KEYS = """
SELECT 'carriers' AS lookup_name, code AS key_value, NULL::VARCHAR AS key_type
FROM master_codes WHERE code_set = 'CARRIER'
UNION ALL SELECT 'product_programs', product_group, NULL FROM product_programs
UNION ALL SELECT 'country_forecast', country, NULL FROM country_forecast
UNION ALL SELECT 'origin_forecast', source_city, ifnull(ship_point_type, 'NULL') FROM origin_forecast"""

LOOKUP_KEY_CONFLICTS_SQL = f"""
SELECT *, count(*) AS row_count
FROM ({_MAPPING_KEYS} UNION ALL SELECT 'product_groups', product_id, NULL FROM ({PRODUCT_GROUPS_SQL}))
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

_ITEM_LOOKUP_KEYS = f"""
WITH items AS ({DELIVERY_ITEMS_SQL})
SELECT 'carriers' AS lookup_name, carrier_sg AS key_value, NULL::VARCHAR AS key_type, * FROM items
UNION ALL SELECT 'country_forecast', dest_country, NULL, * FROM items
UNION ALL SELECT 'origin_forecast', source_city, ifnull(ship_point_type, 'NULL'), * FROM items
UNION ALL SELECT 'product_groups', product_id, NULL, * FROM items
UNION ALL SELECT 'product_programs', product_group, NULL, items.*
FROM items JOIN (SELECT DISTINCT * FROM ({PRODUCT_GROUPS_SQL})) USING (product_id)"""

_LOOKUP_JOIN_CONDITION = "m.lookup_name = s.lookup_name AND m.key_value = s.key_value AND m.key_type IS NOT DISTINCT FROM s.key_type"

UNMAPPED_LOOKUP_VALUES_SQL = f"""
SELECT lookup_name, key_value, key_type, count(*) AS item_count, {amount("accrual_cost_total_usd")}
FROM ({_ITEM_LOOKUP_KEYS}) s
WHERE key_value IS NOT NULL AND lookup_name <> 'product_groups'
    AND NOT EXISTS (FROM ({_MAPPING_KEYS}) m WHERE {_LOOKUP_JOIN_CONDITION})
GROUP BY ALL"""

LOOKUP_CONFLICT_COSTS_SQL = f"""
WITH met AS (
    SELECT s.*, row_count,
        list_position(['carriers', 'country_forecast', 'origin_forecast'], m.lookup_name) AS turn,
        (
            SELECT greatest(count(*), 1) FROM ({PRODUCT_GROUPS_SQL}) g
            WHERE s.lookup_name = 'product_programs' AND g.product_id = s.product_id AND product_group = s.key_value
        ) AS memberships
    FROM ({_ITEM_LOOKUP_KEYS}) s JOIN ({LOOKUP_KEY_CONFLICTS_SQL}) m ON {_LOOKUP_JOIN_CONDITION}
)
SELECT lookup_name, key_value, key_type, row_count, count(*) AS item_count,
    {units("added * delivery_units", "excess_units")}, {amount("added * accrual_cost_total_usd", "excess_accrual_usd")}
FROM (
    SELECT *,
        (row_count - 1) * memberships * coalesce(product(row_count) FILTER (turn > 0) OVER earlier, 1)::BIGINT AS added
    FROM met
    WINDOW earlier AS (PARTITION BY {ITEM_KEY_COLUMNS} ORDER BY turn NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL"""

NULL_AUDIT_SQL = f"""
SELECT count(*) - count(ship_point_type) AS null_ship_point_type, count(*) - count(shipment_mode) AS null_shipment_mode,
    count(*) - count(channel) AS null_channel, count(*) AS total_rows
FROM ({FREIGHT_REPORT_SQL})"""

ADDITIVITY_CHECK_SQL = f"""
SELECT count(*) AS mismatches FROM ({FREIGHT_REPORT_SQL})
WHERE accrual_cost_total_usd - accrual_cost_sg_usd - accrual_cost_lh_usd - accrual_cost_fl_usd
    NOT BETWEEN -0.01 AND 0.01"""

REPORT_CONSERVATION_SQL = f"""
SELECT i.fiscal_qtr_year, item_units, base_units, proxy_units, item_accrual_usd, base_accrual_usd, proxy_accrual_usd,
    item_units = base_units AND abs(item_accrual_usd - base_accrual_usd) <= 0.01 AS conserved
FROM (
    SELECT fiscal_qtr_year, {units("delivery_units", "item_units")},
        {amount("accrual_cost_total_usd", "item_accrual_usd")}
    FROM ({DELIVERY_ITEMS_SQL}) GROUP BY ALL
) i
JOIN (
    SELECT fiscal_qtr_year,
        {units("delivery_units", "base_units", "proxy_flag = 0")},
        {units("delivery_units", "proxy_units", "proxy_flag = 1")},
        {amount("accrual_cost_total_usd", "base_accrual_usd", "proxy_flag = 0")},
        {amount("accrual_cost_total_usd", "proxy_accrual_usd", "proxy_flag = 1")}
    FROM ({FREIGHT_REPORT_SQL}) GROUP BY ALL
) r ON i.fiscal_qtr_year IS NOT DISTINCT FROM r.fiscal_qtr_year"""

REPORT_VALIDATION_SQL = f"""
SELECT check_name, offenders, offenders = 0 AS passed
FROM (
    SELECT 'charge_name' AS check_name, {units("cnt", "offenders", "NOT expected")} FROM ({CHARGE_NAME_CHECK_SQL})
    UNION ALL SELECT 'linehaul_carrier', count(*) FROM ({LINEHAUL_CARRIER_CONFLICTS_SQL})
    UNION ALL SELECT 'accrual_weight', count(*) FROM ({ACCRUAL_WEIGHT_CONFLICTS_SQL})
    UNION ALL SELECT 'product_match', max(cnt) - min(cnt) FROM ({PRODUCT_MATCH_RATE_SQL})
    UNION ALL SELECT 'null_dimensions', count(*) - count(ship_point_type || shipment_mode || channel)
    FROM ({FREIGHT_REPORT_SQL})
    UNION ALL SELECT 'additivity', mismatches FROM ({ADDITIVITY_CHECK_SQL})
    UNION ALL SELECT 'grain', count(*) FROM ({GRAIN_CHECK_SQL})
)"""
