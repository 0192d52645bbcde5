"""DuckDB queries for the charge-level steps."""

from haulbook.plans.audits_sql import GRAIN_CHECK_SQL
from haulbook.plans.items_sql import (
    CLEAN_CITY,
    IS_INCLUDED_DELIVERY_TYPE,
    IN_WINDOW,
    LINE_HAUL,
    QUARTER_LABEL,
    REPORT_FILTER,
)
from haulbook.plans.upkeep_sql import quarter_offset_sql
from haulbook.sources.schemas import REPORT_CHARGES

SCAN_CHARGES_SQL = f"SELECT {', '.join(REPORT_CHARGES.columns)} FROM charges"

SCAN_LOOKUP_SQL = (
    "SELECT product_id, model, group_code, scope_id, hierarchy FROM group_members"
)

PASSTHROUGH_VIEW_SQL = "SELECT * FROM charges"

FILTER_COSTED_SQL = f"{SCAN_CHARGES_SQL} WHERE costed_flag = 'Y'"

EXCLUDE_DELIVERY_TYPES_SQL = f"{SCAN_CHARGES_SQL} WHERE {IS_INCLUDED_DELIVERY_TYPE}"

FILTER_DIRECTION_SQL = f"{SCAN_CHARGES_SQL} WHERE direction = 'OB'"

FILTER_ROLLING_QUARTERS_SQL = f"{SCAN_CHARGES_SQL} WHERE {IN_WINDOW}"

SCOPE_CHARGES_SQL = f"{SCAN_CHARGES_SQL} WHERE {REPORT_FILTER}"

FILTER_LEGS_SQL = f"{SCAN_CHARGES_SQL} WHERE {LINE_HAUL}"

DROP_SOFT_DELETED_SQL = "SELECT * FROM charge_feed WHERE delete_ind <> 'D'"

ATTACH_FISCAL_CALENDAR_SQL = """
SELECT change_id, ship_date, fiscal_year, fiscal_quarter, fiscal_qtr_year
FROM charge_feed LEFT JOIN fiscal_calendar ON cal_date = ship_date AND calendar_region = 'AMR'"""

FISCAL_QUARTER_LABEL_SQL = f"""
SELECT fiscal_year, fiscal_quarter, count(*) AS charge_rows, {QUARTER_LABEL} AS label FROM charges GROUP BY ALL"""

ROLLING_QUARTER_OFFSET_SQL = f"""
SELECT fiscal_year, fiscal_quarter, rolling_quarter, count(*) AS charge_rows, {quarter_offset_sql(2026, 2)} AS derived_offset
FROM charges GROUP BY ALL"""

NORMALIZE_CITY_SQL = f"""
SELECT source_city, count(*) AS charge_rows, {CLEAN_CITY} AS cleaned_city FROM charges GROUP BY source_city"""

DISTINCT_VALUES_SQL = (
    "SELECT DISTINCT carrier_code, source_country, dest_country FROM charges"
)

COUNT_ROWS_SQL = (
    "SELECT fiscal_qtr_year, direction, count(*) AS cnt FROM charges GROUP BY ALL"
)

COUNT_DISTINCT_VALUES_SQL = "SELECT carrier_code, count(DISTINCT delivery_id) AS deliveries FROM charges GROUP BY ALL"

GROUPS_HAVING_SQL = """
SELECT delivery_id, min(rolling_quarter) AS first_quarter, max(rolling_quarter) AS last_quarter
FROM charges GROUP BY delivery_id HAVING count(DISTINCT rolling_quarter) > 1"""

LIST_DISTINCT_SQL = """
SELECT delivery_id, item_nr, string_agg(DISTINCT leg_type, '; ' ORDER BY leg_type) AS legs FROM charges GROUP BY ALL"""

REPEATED_VALUE_CONFLICTS_SQL = """
SELECT delivery_id, item_nr, count(DISTINCT qty) AS variants FROM charges GROUP BY ALL HAVING variants > 1"""

SORT_BY_KEY_SQL = (
    "SELECT DISTINCT product_id FROM charges ORDER BY product_id NULLS LAST"
)

SORT_BY_FREQUENCY_SQL = """
SELECT product_id, count(*) AS cnt FROM charges GROUP BY product_id ORDER BY cnt DESC, product_id NULLS LAST"""

LIMIT_VIOLATIONS_SQL = (
    f"SELECT * FROM ({GRAIN_CHECK_SQL}) ORDER BY delivery_id, item_nr LIMIT 100"
)

STACK_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS label, count(*) AS cnt FROM {table}"
    for table in ("charges", "charge_feed", "legacy_records")
)
