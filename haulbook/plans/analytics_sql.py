"""DuckDB SQL queries for the cost and planning analytics jobs."""

from haulbook.plans.items_sql import (
    CLASSIFIED_ITEMS_SQL,
    DELIVERY_ITEMS_SQL,
    ITEM_KEY_COLUMNS,
    LEG_FAMILY,
    LINE_HAUL,
    REPORTED_CHARGES,
    amount,
    safe_divide,
    units,
)
from haulbook.plans.reports_sql import (
    COMBINED_REPORT_SQL,
    FREIGHT_REPORT_SQL,
    IS_PROXY_CANDIDATE,
    PICKUP_SUM,
)

_RATED_COST = "rated_cost_sg_usd + rated_cost_lh_usd + rated_cost_fl_usd"
_UNITS_AND_ACCRUAL = f"{units('delivery_units')}, {amount('accrual_cost_total_usd')}"
_COST_PER_KG = safe_divide("sum(rated_cost_usd)", "sum(rated_wt_kg)")
_HAS_ACCRUAL_AND_RATED_COST = (
    "accrual_cost_usd IS NOT NULL AND rated_cost_usd IS NOT NULL"
)

LEG_COST_BY_QUARTER_SQL = f"""
SELECT fiscal_qtr_year, count(*) AS item_count, {units("delivery_units")}, {amount("accrual_cost_sg_usd")},
    {amount("accrual_cost_lh_usd")}, {amount("accrual_cost_fl_usd")}, {amount("accrual_cost_total_usd")}
FROM ({DELIVERY_ITEMS_SQL}) GROUP BY fiscal_qtr_year"""

CARRIER_SCORECARD_SQL = f"""
SELECT *, {safe_divide("rated_cost_usd", "sum(rated_cost_usd) OVER family")} AS spend_share
FROM (
    SELECT fiscal_qtr_year, ifnull({LEG_FAMILY}, 'other') AS leg_family, carrier_code, count(*) AS charge_rows,
        {amount("rated_cost_usd")}, {amount("accrual_cost_usd")},
        {safe_divide(f"sum(accrual_cost_usd) FILTER ({_HAS_ACCRUAL_AND_RATED_COST})", f"sum(rated_cost_usd) FILTER ({_HAS_ACCRUAL_AND_RATED_COST})")}
            AS accrual_ratio
    FROM {REPORTED_CHARGES} GROUP BY ALL
)
WINDOW family AS (PARTITION BY fiscal_qtr_year, leg_family)"""

TOP_LANES_SQL = f"""
SELECT fiscal_qtr_year, (row_number() OVER by_cost)::INTEGER AS lane_rank, source_country, dest_country,
    rated_cost_usd, rated_wt_kg, {safe_divide("rated_cost_usd", "rated_wt_kg")} AS cost_per_kg
FROM (
    SELECT fiscal_qtr_year, source_country, dest_country, {amount("rated_cost_usd")}, {amount("rated_wt_kg")}
    FROM {REPORTED_CHARGES} GROUP BY ALL
)
WINDOW by_cost AS (
    PARTITION BY fiscal_qtr_year ORDER BY rated_cost_usd DESC, source_country NULLS LAST, dest_country NULLS LAST
)
QUALIFY lane_rank <= 10"""

FREIGHT_ROLLUP_SQL = f"""
SELECT (3 - grouping(fiscal_qtr_year) - grouping(dest_region) - grouping(dest_country))::INTEGER AS depth,
    fiscal_qtr_year, dest_region, dest_country, count(DISTINCT delivery_id) AS deliveries,
    {units("qty", "delivery_units")}, {amount("rated", "rated_cost_usd")}, {amount("accrued", "accrual_cost_usd")}
FROM (
    SELECT {ITEM_KEY_COLUMNS}, max(fiscal_qtr_year) AS fiscal_qtr_year, trim(max(dest_region), ' ') AS dest_region,
        max(dest_country) AS dest_country, max(qty) AS qty, sum(rated_cost_usd) AS rated,
        sum(accrual_cost_usd) AS accrued
    FROM {REPORTED_CHARGES} GROUP BY ALL
)
GROUP BY ROLLUP (fiscal_qtr_year, dest_region, dest_country) HAVING count(*) > 0"""

CHARTER_PREMIUM_SQL = f"""
WITH hauls AS (
    SELECT *, upper(charter_flag) IS NOT DISTINCT FROM 'Y' AS chartered
    FROM {REPORTED_CHARGES} WHERE {LINE_HAUL} AND rated_cost_usd IS NOT NULL AND rated_wt_kg > 0
)
SELECT c.*, regular_cost_per_kg, {safe_divide("charter_cost_per_kg", "regular_cost_per_kg")} AS premium_ratio
FROM (
    SELECT source_country, dest_country, upper(charter_deal_type) AS charter_deal_type, count(*) AS charter_rows,
        {_COST_PER_KG} AS charter_cost_per_kg
    FROM hauls WHERE chartered GROUP BY ALL
) c
LEFT JOIN (
    SELECT source_country, dest_country, {_COST_PER_KG} AS regular_cost_per_kg
    FROM hauls WHERE NOT chartered GROUP BY ALL
) r ON c.source_country IS NOT DISTINCT FROM r.source_country AND c.dest_country IS NOT DISTINCT FROM r.dest_country"""

STORE_PICKUP_UNITS_SQL = f"""
SELECT *, {safe_divide("retail_pickup_units", "delivery_units")} AS pickup_share
FROM (
    SELECT fiscal_qtr_year, ship_point, {units("delivery_units")}, {PICKUP_SUM}
    FROM ({DELIVERY_ITEMS_SQL}) WHERE ship_point_type = 'RETAIL STORE' GROUP BY ALL
)"""

DEPLOYMENT_MIX_SHARES_SQL = f"""
SELECT *, {safe_divide("delivery_units", "sum(delivery_units) OVER market")} AS unit_share
FROM (
    SELECT fiscal_quarter, program_code, country_fcst, deployment_mix, {_UNITS_AND_ACCRUAL}
    FROM ({FREIGHT_REPORT_SQL}) WHERE proxy_flag = 0 GROUP BY ALL
)
WINDOW market AS (PARTITION BY fiscal_quarter, program_code, country_fcst)"""

PROGRAM_UNIT_COST_TREND_SQL = f"""
WITH costs AS (
    SELECT *, {safe_divide("rated_cost_usd", "delivery_units")} AS cost_per_unit
    FROM (
        SELECT program_code, rolling_quarter, {units("delivery_units")}, {amount(_RATED_COST, "rated_cost_usd")}
        FROM ({CLASSIFIED_ITEMS_SQL}) GROUP BY ALL
    )
)
SELECT c.*, q.cost_per_unit AS prior_quarter_cost_per_unit, y.cost_per_unit AS prior_year_cost_per_unit
FROM costs c
LEFT JOIN costs q ON q.program_code IS NOT DISTINCT FROM c.program_code AND q.rolling_quarter = c.rolling_quarter - 1
LEFT JOIN costs y ON y.program_code IS NOT DISTINCT FROM c.program_code AND y.rolling_quarter = c.rolling_quarter - 4"""

COST_CHANGE_BRIDGE_SQL = f"""
SELECT * EXCLUDE (g, p),
    if(g * p IS NULL, 0, (g - 1) * cost_before_usd) AS volume_effect_usd,
    if(g * p IS NULL, cost_after_usd - cost_before_usd, (units_after - g * units_before) * p) AS mix_effect_usd,
    if(g * p IS NULL, 0, cost_after_usd - units_after * p) AS rate_effect_usd
FROM (
    SELECT *, {safe_divide("sum(units_after) OVER ()", "sum(units_before) OVER ()")} AS g,
        {safe_divide("cost_before_usd", "units_before")} AS p
    FROM (
        SELECT deployment_mix,
            {units("delivery_units", "units_before", "rolling_quarter = -5")},
            {units("delivery_units", "units_after", "rolling_quarter = -1")},
            {amount(_RATED_COST, "cost_before_usd", "rolling_quarter = -5")},
            {amount(_RATED_COST, "cost_after_usd", "rolling_quarter = -1")}
        FROM ({CLASSIFIED_ITEMS_SQL}) WHERE rolling_quarter IN (-5, -1) GROUP BY deployment_mix
    )
)"""

STOCK_TRANSFER_FLOWS_SQL = f"""
SELECT fiscal_qtr_year, ship_point, dc_fcst, {units("delivery_units")}, {amount("accrual_wt_kg")},
    {amount(_RATED_COST, "rated_cost_usd")}, {amount("accrual_cost_total_usd")}
FROM ({COMBINED_REPORT_SQL}) WHERE proxy_flag = 0 AND sto_type = 'STO' GROUP BY ALL"""

PROXY_REATTRIBUTION_SQL = f"""
SELECT fiscal_qtr_year, from_country, to_country, to_region, {_UNITS_AND_ACCRUAL}
FROM ({CLASSIFIED_ITEMS_SQL}) JOIN proxy_countries ON from_country = dest_country
WHERE {IS_PROXY_CANDIDATE} GROUP BY ALL"""

PROXY_CHAIN_REACH_SQL = f"""
WITH RECURSIVE walks(dest_country, reached_country, hops) AS (
    SELECT from_country, to_country, 1 FROM proxy_countries
    UNION
    SELECT dest_country, to_country, hops + 1 FROM walks JOIN proxy_countries ON from_country = reached_country
    WHERE hops < (SELECT count(*) FROM proxy_countries)
)
SELECT *
FROM (SELECT dest_country, reached_country, min(hops) AS hops FROM walks WHERE reached_country IS NOT NULL GROUP BY ALL)
JOIN (
    SELECT dest_country, {_UNITS_AND_ACCRUAL} FROM ({CLASSIFIED_ITEMS_SQL}) WHERE {IS_PROXY_CANDIDATE} GROUP BY ALL
) USING (dest_country)"""

PROXY_COST_ALLOCATION_SQL = f"""
WITH detail AS ({CLASSIFIED_ITEMS_SQL}),
targets AS (
    SELECT *, count(*) OVER (PARTITION BY from_country) AS shares
    FROM (SELECT DISTINCT from_country, to_country FROM proxy_countries WHERE to_country IS NOT NULL)
),
postings AS (
    SELECT fiscal_qtr_year, program_code, dest_country AS country, accrual_cost_total_usd AS shipped,
        {IS_PROXY_CANDIDATE} AND dest_country IN (SELECT from_country FROM targets) AS moves, 0::DOUBLE AS received
    FROM detail
    UNION ALL
    SELECT fiscal_qtr_year, program_code, to_country, 0, false, accrual_cost_total_usd::DOUBLE / shares
    FROM detail JOIN targets ON from_country = dest_country WHERE {IS_PROXY_CANDIDATE}
)
SELECT fiscal_qtr_year, program_code, country, {amount("shipped", "shipped_usd")},
    {amount("shipped", "moved_out_usd", "moves")}, sum(received) AS moved_in_usd,
    (shipped_usd - moved_out_usd)::DOUBLE + moved_in_usd AS allocated_usd
FROM postings GROUP BY fiscal_qtr_year, program_code, country"""
