"""DuckDB queries that fully recompute the expected contents of the stored tables."""

from haulbook.layout import REPORT_COLUMNS, REPORT_KEY, REPORT_MEASURES
from haulbook.plans.items_sql import (
    CHARGE_KEY_COLUMNS,
    CLASSIFIED_ITEMS_SQL,
    DELIVERY_ITEMS_SQL,
    REPORT_FILTER,
    amount,
    build_classified_items_sql,
    build_classification_sql,
    build_enriched_items_sql,
    units,
)
from haulbook.plans.migration_sql import LEGACY_PRODUCT_GROUPS_SQL
from haulbook.plans.reports_sql import (
    FREIGHT_REPORT_SQL,
    build_report_from_items_sql,
    build_report_sql,
)


def quarter_offset_sql(year: int, quarter: int) -> str:
    return f"""
    CASE WHEN regexp_full_match(fiscal_year, ' *[0-9]{{4}} *') AND regexp_full_match(fiscal_quarter, ' *Q[1-4] *')
        THEN 4 * (try_cast(fiscal_year AS INTEGER) - {year})
            + try_cast(trim(fiscal_quarter, ' Q') AS INTEGER) - {quarter}
    END"""


def _prepared_feed_sql(feed: str) -> str:
    return f"""
SELECT f.* EXCLUDE (changed_at, delete_ind), fiscal_year, fiscal_quarter, fiscal_qtr_year,
    {quarter_offset_sql(2026, 2)} AS rolling_quarter
FROM {feed} f LEFT JOIN (FROM fiscal_calendar WHERE calendar_region = 'AMR') ON cal_date = ship_date
WHERE delete_ind <> 'D'"""


LATEST_CHANGES = f"(FROM charge_feed QUALIFY row_number() OVER (PARTITION BY {CHARGE_KEY_COLUMNS} ORDER BY change_id DESC) = 1)"

PREPARED_CHARGES_SQL = _prepared_feed_sql("charge_feed")

MERGE_CHARGE_FEED_SQL = f"""
SELECT * FROM charges c
WHERE NOT EXISTS (
    FROM charge_feed f
    WHERE f.delivery_id = c.delivery_id AND f.item_nr = c.item_nr
        AND f.leg_type IS NOT DISTINCT FROM c.leg_type AND f.charge_name IS NOT DISTINCT FROM c.charge_name
)
UNION ALL SELECT * EXCLUDE (change_id) FROM ({_prepared_feed_sql(LATEST_CHANGES)})"""

MATERIALIZE_REPORT_SQL = FREIGHT_REPORT_SQL

_MERGED_REPORT_CHARGES = f"(FROM ({MERGE_CHARGE_FEED_SQL}) WHERE {REPORT_FILTER})"

FEED_RESTATEMENT_SQL = f"""
SELECT fiscal_qtr_year, {units("sign * delivery_units", "units_change")},
    {amount("sign * accrual_cost_total_usd", "accrual_change_usd")}
FROM (
    SELECT -1 AS sign, * FROM ({CLASSIFIED_ITEMS_SQL}) UNION ALL SELECT 1, * FROM ({build_classified_items_sql(_MERGED_REPORT_CHARGES)})
)
GROUP BY fiscal_qtr_year HAVING units_change <> 0 OR accrual_change_usd <> 0"""

REFRESH_REPORT_SQL = build_report_sql(_MERGED_REPORT_CHARGES)

ROLL_REPORT_WINDOW_SQL = build_report_sql(
    f"(FROM (SELECT * REPLACE ({quarter_offset_sql(2026, 3)} AS rolling_quarter) FROM charges) WHERE {REPORT_FILTER})"
)

_RESTATED_COLUMNS = ", ".join(
    (
        f"ifnull(n.{name}, 0) - ifnull(o.{name}, 0) AS {name}"
        if name in REPORT_MEASURES
        else f"ifnull(n.{name}, o.{name}) AS {name}"
    )
    for name in REPORT_COLUMNS
)

MAPPING_RESTATEMENT_SQL = f"""
SELECT if(o.proxy_flag IS NULL, 'added', if(n.proxy_flag IS NULL, 'removed', 'changed')) AS change_kind,
    {_RESTATED_COLUMNS}
FROM ({build_report_from_items_sql(build_classification_sql(build_enriched_items_sql(DELIVERY_ITEMS_SQL, LEGACY_PRODUCT_GROUPS_SQL)))}) o
FULL JOIN ({FREIGHT_REPORT_SQL}) n ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in REPORT_KEY)}
WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in REPORT_MEASURES)}"""
