"""DuckDB queries for the exact profiles. Sketches and samples have no SQL equivalent."""

from haulbook.operators.profiles import SPOT_CHECK_COLUMNS
from haulbook.plans.items_sql import (
    CHARGE_KEY_COLUMNS,
    IS_INCLUDED_DELIVERY_TYPE,
    IN_WINDOW,
    RECENT_CHARGES,
    REPORTED_CHARGES,
    amount,
    safe_divide,
    site_deployment,
    site_type,
)
from haulbook.sources.schemas import CHARGES

LEG_TYPE_DOMAIN_SQL = f"SELECT DISTINCT leg_type FROM {RECENT_CHARGES}"

CHARGE_PROFILE_SQL = f"SELECT charge_name, charge_category, count(*) AS cnt FROM {RECENT_CHARGES} GROUP BY ALL"

SHIP_POINT_CLASSES_SQL = f"""
SELECT ship_point, ship_point_type_raw, {site_type("ship_point_type_raw")} AS ship_point_type,
    {site_deployment("ship_point_type_raw")} AS deployment, count(*) AS charge_rows
FROM charges GROUP BY ship_point, ship_point_type_raw"""

SPOT_CHECK_ITEM_SQL = f"""
SELECT {", ".join(SPOT_CHECK_COLUMNS)} FROM charges QUALIFY rank() OVER (ORDER BY delivery_id, item_nr) = 1"""

COMPLETENESS_BY_LEG_SQL = f"""
SELECT leg_type, count(*) AS charge_rows, count(*) - count(accrual_cost_usd) AS no_accrual,
    count(*) FILTER (regexp_full_match(ifnull(carrier_type, ''), ' *')) AS blank_carrier_type,
    count(*) FILTER (fuel_rate IS NULL AND fuel_charge_type IS NULL) AS no_fuel_detail
FROM {REPORTED_CHARGES} GROUP BY leg_type"""

FUEL_DETAIL_PROFILE_SQL = f"""
SELECT fiscal_qtr_year, fuel_charge_type, count(*) AS charge_rows, count(fuel_rate) AS rows_with_rate,
    min(fuel_rate) AS min_fuel_rate, max(fuel_rate) AS max_fuel_rate, {amount("rated_cost_usd")},
    {amount("rated_cost_usd", "covered_cost_usd", "fuel_rate IS NOT NULL")}
FROM {REPORTED_CHARGES} GROUP BY ALL"""

SCOPE_FUNNEL_SQL = f"""
SELECT fiscal_qtr_year,
    CASE
        WHEN costed_flag IS DISTINCT FROM 'Y' THEN 'not_costed'
        WHEN ({IS_INCLUDED_DELIVERY_TYPE}) IS NOT TRUE THEN 'delivery_type'
        WHEN direction IS DISTINCT FROM 'OB' THEN 'direction'
        WHEN ({IN_WINDOW}) IS NOT TRUE THEN 'quarter'
        ELSE 'kept'
    END AS outcome,
    count(*) AS charge_rows, {amount("rated_cost_usd")}, {amount("accrual_cost_usd")}
FROM charges GROUP BY ALL"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{field.name}' AS column_name, count(*) - count(v) AS null_rows,
    count(*) FILTER (regexp_full_match(v, ' *')) AS blank_rows, count(*) FILTER (v = '$NA') AS na_rows,
    count(*) FILTER (left(v, 1) IN (' ', chr(160)) OR right(v, 1) IN (' ', chr(160))) AS padded_rows,
    count(DISTINCT v) AS distinct_values, max(length(v))::INTEGER AS max_length
FROM (SELECT {field.name} AS v FROM charges)"""
    for field in CHARGES.fields
    if field.dataType.typeName() == "string"
)

PENDING_ACCRUAL_AGING_SQL = f"""
SELECT carrier_code,
    CASE
        WHEN age > 180 THEN 'over_180' WHEN age > 90 THEN '91_180' WHEN age > 30 THEN '31_90'
        WHEN age >= 0 THEN '0_30' WHEN age < 0 THEN 'future' ELSE 'undated'
    END AS age_band,
    count(*) AS charge_rows, count(DISTINCT delivery_id) AS deliveries, {amount("rated_cost_usd")},
    min(ship_date) AS oldest_ship_date
FROM (SELECT *, DATE '2026-07-19' - ship_date AS age FROM {REPORTED_CHARGES} WHERE accrual_cost_usd IS NULL)
GROUP BY ALL"""

ACCRUAL_OUTLIERS_SQL = f"""
SELECT *, median(accrual_ratio) OVER (PARTITION BY carrier_code, leg_type) AS median_ratio
FROM (
    SELECT {CHARGE_KEY_COLUMNS}, carrier_code, rated_cost_usd, accrual_cost_usd,
        {safe_divide("accrual_cost_usd", "rated_cost_usd")} AS accrual_ratio
    FROM {REPORTED_CHARGES} WHERE accrual_cost_usd IS NOT NULL AND rated_cost_usd > 0
)
QUALIFY accrual_ratio > 3 * median_ratio"""
