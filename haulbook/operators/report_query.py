"""Generate the freight report as a single Spark SQL query that can be stored as a catalog view.

Catalog views are stored as SQL text. Only the joins are handwritten: filters, rules and aggregates are rendered from
the DataFrame report's expressions to keep the two in sync. Spark chooses the join strategies each time the view is read.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import ITEM_KEY, REPORT_COLUMNS, REPORT_KEY, REPORT_SCHEMA
from haulbook.operators import enrich, hierarchy, pivot, report
from haulbook.operators.scope import in_scope
from haulbook.sources.schemas import ALL_TABLES


class _SqlRenderer:
    """Render column expressions as SQL, resolving them against the input and report schemas."""

    def __init__(self, spark: SparkSession) -> None:
        fields = (
            *(field for table in ALL_TABLES for field in table.fields),
            *REPORT_SCHEMA,
        )
        typed_nulls = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        }
        self._columns = spark.sql(f"SELECT {', '.join(typed_nulls.values())}")

    def __call__(
        self, columns: Column | Iterable[Column] | Mapping[str, Column]
    ) -> str:
        if isinstance(columns, Column):
            return self({"_bare": columns}).removesuffix(" AS _bare")
        if isinstance(columns, Mapping):
            columns = (value.alias(name) for name, value in columns.items())
        resolved = (
            self._columns.select(*columns)
            ._jdf.queryExecution()
            .analyzed()
            .expressions()
        )
        return ", ".join(
            resolved.apply(index).sql() for index in range(resolved.size())
        )

    def replacing(self, columns: Mapping[str, Column]) -> str:
        return f"* EXCEPT ({', '.join(columns)}), {self(columns)}"


def report_query(
    spark: SparkSession,
    inputs: Mapping[str, str],
    config: ReportConfig = DEFAULT_CONFIG,
) -> str:
    """Build the report SQL. ``inputs`` maps each table to a relation, which must have exactly the declared columns."""
    sql = _SqlRenderer(spark)
    items_relation = "items"
    if config.backfill_ship_points:
        class_exprs = enrich.ship_point_class_with_master(
            F.coalesce("ship_point_type_raw", "master_type"), config
        )
        items_relation = f"""(
        SELECT {sql.replacing(dict(zip(("ship_point_type", "deployment"), class_exprs)))}
        FROM items LEFT JOIN sites USING (ship_point)
    )"""
    return f"""
WITH scoped AS (
    SELECT {sql.replacing(pivot.concat_quarter_label())} FROM {inputs["charges"]} WHERE {sql(in_scope(config.scope))}
), pivoted AS (
    SELECT {", ".join(ITEM_KEY)}, {sql([*pivot.collapse_attributes(), *pivot.leg_measures(config.legs)])}
    FROM scoped GROUP BY {", ".join(ITEM_KEY)}
), items AS (
    SELECT {sql.replacing(pivot.published_codes())}, {sql(pivot.ship_point_class() | pivot.zero_fuel_surcharge())} FROM pivoted
), assignments AS (
    SELECT product_id, upper(group_name) AS product_group
    FROM {inputs["group_members"]}
    JOIN {inputs["group_scopes"]} USING (group_code, scope_id)
    JOIN {inputs["group_defs"]} USING (group_code, model)
    WHERE model = '{hierarchy.CURRENT_MODEL}' AND {sql(hierarchy.is_reported_group(config))}
), carriers AS (
    SELECT code AS carrier_sg, 1 AS listed FROM {inputs["master_codes"]} WHERE code_set = 'CARRIER'
), sites AS (
    SELECT code AS ship_point, master_type, origin_kind FROM {inputs["master_codes"]} WHERE code_set = 'SHIP_POINT'
), origins AS (
    SELECT source_city, {sql(enrich.origin_type_key())} AS type_key, origin_fcst FROM {inputs["origin_forecast"]}
), enriched AS (
    SELECT *, coalesce(listed, 0) AS known_carrier_flag, {sql(enrich.origin() | enrich.mode_and_channel())}
    FROM (SELECT *, {sql(enrich.origin_type_key())} AS type_key FROM {items_relation})
    LEFT JOIN assignments USING (product_id)
    LEFT JOIN carriers USING (carrier_sg)
    LEFT JOIN {inputs["product_programs"]} USING (product_group)
    LEFT JOIN {inputs["country_forecast"]} ON country = dest_country
    LEFT JOIN origins USING (source_city, type_key)
    WHERE NOT {sql(enrich.is_in_group(config.excluded_group, config.exclude_ignore_case))}
), classified AS (
    SELECT *, {sql(enrich.route_label() | report.constant_columns(config))}
    FROM (SELECT *, {sql(enrich.route_classes())} FROM enriched)
), lines AS (
    SELECT {sql.replacing(report.proxy_destination())}
    FROM (SELECT *, explode({sql(report.proxy_copy_flags(config))}) AS is_copy FROM classified)
    LEFT JOIN {inputs["proxy_countries"]} ON is_copy AND from_country = dest_country
    WHERE NOT is_copy OR from_country IS NOT NULL
)
SELECT {", ".join(REPORT_COLUMNS)}
FROM (
    SELECT {", ".join(REPORT_KEY)}, {sql([*report.measure_sums(), report.retail_pickup_units()])}
    FROM lines GROUP BY {", ".join(REPORT_KEY)}
)"""
