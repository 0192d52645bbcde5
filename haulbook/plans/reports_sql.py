"""DuckDB queries for the freight report and its variants."""

from haulbook.layout import AMOUNTS, REPORT_COLUMNS, REPORT_KEY
from haulbook.plans.items_sql import (
    FULL_SCOPE_CHARGES,
    BACKFILL_SHIP_POINT_TYPE_SQL,
    INBOUND_OUTBOUND_CHARGES,
    DELIVERY_ITEMS_SQL,
    REPORTED_CHARGES,
    amount,
    build_classified_items_sql,
    build_classification_sql,
    build_enriched_items_sql,
    units,
)

IS_PROXY_CANDIDATE = "starts_with(deployment_mix, 'INTERNATIONAL_FD_BULK')"
MEASURE_SUMS = ", ".join([units("delivery_units"), *map(amount, AMOUNTS)])
IS_PICKUP = "ship_point_type = 'RETAIL STORE' AND pickup_category <> '$NA'"
PICKUP_SUM = units("delivery_units", "retail_pickup_units", IS_PICKUP)


def build_report_sql(charges_sql: str) -> str:
    return build_report_from_items_sql(build_classified_items_sql(charges_sql))


def build_report_from_items_sql(classified_items_sql: str) -> str:
    return f"""
WITH detail AS ({classified_items_sql}),
lines AS (
    SELECT *, 0 AS proxy_flag FROM detail
    UNION ALL
    SELECT detail.* REPLACE (to_country AS dest_country, to_region AS country_fcst), 1
    FROM detail JOIN proxy_countries ON from_country = detail.dest_country
    WHERE {IS_PROXY_CANDIDATE}
)
SELECT {", ".join(REPORT_COLUMNS)}
FROM (
    SELECT {", ".join(REPORT_KEY)}, {MEASURE_SUMS}, {PICKUP_SUM}
    FROM (SELECT *, 'V2' AS source_dataset FROM lines)
    GROUP BY ALL
)"""


FREIGHT_REPORT_SQL = build_report_sql(REPORTED_CHARGES)

COMBINED_REPORT_SQL = build_report_sql(INBOUND_OUTBOUND_CHARGES)

FULL_SCOPE_REPORT_SQL = build_report_sql(FULL_SCOPE_CHARGES)

REPORT_WITHOUT_EXCLUDED_GROUP_SQL = f"""
SELECT * FROM ({FREIGHT_REPORT_SQL}) WHERE product_group IS DISTINCT FROM 'PRD_SOFTWARE_OTHER'"""

_BACKFILLED_ITEMS = f"""
SELECT i.* REPLACE (new_ship_point_type AS ship_point_type, new_deployment AS deployment)
FROM ({DELIVERY_ITEMS_SQL}) i
JOIN ({BACKFILL_SHIP_POINT_TYPE_SQL}) b
    ON i.delivery_id = b.delivery_id AND i.item_nr = b.item_nr AND i.product_id IS NOT DISTINCT FROM b.product_id"""

BACKFILLED_REPORT_SQL = build_report_from_items_sql(
    build_classification_sql(build_enriched_items_sql(_BACKFILLED_ITEMS))
)

DEPLOY_REPORT_VIEW_SQL = FREIGHT_REPORT_SQL
