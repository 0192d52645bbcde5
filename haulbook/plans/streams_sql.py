"""DuckDB queries for the expected output of each streaming job after all input is processed."""

from haulbook.plans.items_sql import CHARGE_KEY_COLUMNS, DELIVERY_ITEMS_SQL, KNOWN_LEG
from haulbook.plans.reports_sql import FREIGHT_REPORT_SQL
from haulbook.plans.upkeep_sql import LATEST_CHANGES

STREAM_DELIVERY_ITEMS_SQL = DELIVERY_ITEMS_SQL

STREAM_FREIGHT_REPORT_SQL = FREIGHT_REPORT_SQL

STREAM_LATEST_CHANGES_SQL = f"""
SELECT {CHARGE_KEY_COLUMNS}, change_id, ifnull(delete_ind, 'D') = 'D' AS deleted, carrier_code, rated_cost_usd, accrual_cost_usd
FROM {LATEST_CHANGES}"""

STREAM_FEED_QUALITY_SQL = f"""
SELECT changed_at::DATE AS change_day, count(*) AS changes, count(*) FILTER (NOT active) AS deletes,
    count(*) FILTER (active AND ({KNOWN_LEG}) IS NOT TRUE) AS unknown_leg,
    count(*) FILTER (active AND charge_name IS DISTINCT FROM 'BASE FREIGHT') AS other_charge,
    count(*) FILTER (active AND accrual_cost_usd IS NULL) AS no_accrual,
    count(*) FILTER (epoch_us(loaded_at) - epoch_us(changed_at) > 86_400_000_000) AS late_changes
FROM (SELECT DISTINCT *, ifnull(delete_ind, 'D') <> 'D' AS active FROM charge_feed)
GROUP BY change_day"""

STREAM_ACCRUAL_LATENCY_SQL = f"""
SELECT *, (epoch_us(accrued_at) - epoch_us(first_seen_at)) // 1_000_000 AS wait_seconds
FROM (
    SELECT {CHARGE_KEY_COLUMNS}, min(changed_at) AS first_seen_at,
        min(changed_at) FILTER (accrual_cost_usd IS NOT NULL) AS accrued_at
    FROM charge_feed WHERE delete_ind <> 'D'
    GROUP BY ALL HAVING count(accrual_cost_usd) < count(*)
)"""
