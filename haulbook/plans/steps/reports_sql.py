"""DuckDB queries for the report-building steps."""

from haulbook.layout import ITEM_MEASURES, RATED_COSTS
from haulbook.plans.items_sql import (
    CLASSIFIED_ITEMS_SQL,
    DELIVERY_ITEMS_SQL,
    ITEM_KEY_COLUMNS,
    units,
)
from haulbook.plans.migration_sql import (
    COMBINED_LEGACY_RECORDS_SQL,
    REPORTED_LEGACY_ITEMS_SQL,
)
from haulbook.plans.reports_sql import (
    FREIGHT_REPORT_SQL,
    IS_PROXY_CANDIDATE,
    MEASURE_SUMS,
    PICKUP_SUM,
)

PUBLISH_VIEW_SQL = CLASSIFIED_ITEMS_SQL

ADD_CONSTANT_COLUMNS_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, fuel_surcharge_usd, 'V2' AS source_dataset, 0 AS proxy_flag FROM ({DELIVERY_ITEMS_SQL})"""

FILTER_MIX_PREFIX_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, deployment_mix, dest_country, country_fcst FROM ({CLASSIFIED_ITEMS_SQL}) WHERE {IS_PROXY_CANDIDATE}"""

JOIN_PROXY_COUNTRIES_SQL = f"""
SELECT * FROM ({FILTER_MIX_PREFIX_SQL}) JOIN proxy_countries ON from_country = dest_country"""

OVERRIDE_DESTINATION_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, deployment_mix, to_country AS dest_country, to_region AS country_fcst, 1 AS proxy_flag
FROM ({JOIN_PROXY_COUNTRIES_SQL})"""

SUM_MEASURES_SQL = f"SELECT fiscal_qtr_year, dest_region, {MEASURE_SUMS} FROM ({DELIVERY_ITEMS_SQL}) GROUP BY ALL"

RETAIL_PICKUP_UNITS_SQL = f"SELECT fiscal_qtr_year, dest_country, {PICKUP_SUM} FROM ({DELIVERY_ITEMS_SQL}) GROUP BY ALL"

BASE_REPORT_SQL = f"SELECT * FROM ({FREIGHT_REPORT_SQL}) WHERE proxy_flag = 0"

PROXY_REPORT_SQL = f"SELECT * FROM ({FREIGHT_REPORT_SQL}) WHERE proxy_flag = 1"

APPEND_PROXY_ROWS_SQL = FREIGHT_REPORT_SQL

ASSEMBLE_LEGACY_ITEMS_SQL = f"SELECT {ITEM_KEY_COLUMNS}, {', '.join(ITEM_MEASURES)} FROM ({COMBINED_LEGACY_RECORDS_SQL})"

ATTACH_CHANNEL_DESC_SQL = f"""
SELECT {ITEM_KEY_COLUMNS}, channel_code, channel_desc
FROM legacy_records LEFT JOIN master_codes ON code = channel_code AND code_set = 'CHANNEL'
WHERE record_type = 'ATTR'"""

CONFORM_SCHEMA_SQL = f"""
SELECT delivery_id, item_nr, qty AS delivery_units,
    {", ".join(f"{name}::DECIMAL(38, 6) AS {name}" for name in (*RATED_COSTS, "fuel_surcharge_usd"))},
    'V1' AS source_dataset
FROM legacy_records WHERE record_type = 'COST'"""

ALIGN_VERSIONS_SQL = f"""
SELECT ifnull(o.product_id, n.product_id) AS product_id, old_units, new_units
FROM (SELECT product_id, {units("delivery_units", "old_units")} FROM ({REPORTED_LEGACY_ITEMS_SQL}) GROUP BY ALL) o
FULL JOIN (SELECT product_id, {units("delivery_units", "new_units")} FROM ({DELIVERY_ITEMS_SQL}) GROUP BY ALL) n
    ON o.product_id IS NOT DISTINCT FROM n.product_id"""
