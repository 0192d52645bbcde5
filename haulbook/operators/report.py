"""Aggregate classified items into the freight report, including rows for proxy countries.

Some international bulk freight is delivered to one country but must be accounted for in another. The report
includes it under both. Proxy rows (``proxy_flag = 1``) are full copies, so summing across both flags double-counts it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions.measures import amount_sum, unit_sum
from haulbook.functions.routing import RETAIL_STORE
from haulbook.functions.text import NOT_APPLICABLE
from haulbook.layout import AMOUNTS, REPORT_COLUMNS, REPORT_KEY
from haulbook.operators.enrich import Lookups, classify_charges
from haulbook.operators.joins import join_lookup


def constant_columns(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Return literal columns for the source dataset and the default proxy flag of 0."""
    return {"source_dataset": F.lit(config.source_dataset), "proxy_flag": F.lit(0)}


def add_constant_columns(
    items: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Tag items with their source dataset and flag them as base lines."""
    return items.withColumns(constant_columns(config))


def _has_mix_prefix(prefix: str) -> Column:
    return F.col("deployment_mix").startswith(prefix)


def filter_mix_prefix(items: DataFrame, prefix: str) -> DataFrame:
    """Keep the items whose route label starts with the prefix."""
    return items.filter(_has_mix_prefix(prefix))


def _with_destination_key(proxies: DataFrame) -> DataFrame:
    return proxies.withColumn("dest_country", F.col("from_country"))


def join_proxy_countries(items: DataFrame, proxies: DataFrame) -> DataFrame:
    """Inner-join items to proxy mappings on destination country, returning one row per item and mapping."""
    return join_lookup(items, _with_destination_key(proxies), ["dest_country"], "inner")


def proxy_destination() -> dict[str, Column]:
    """Return country, forecast region and proxy flag expressions that apply a line's proxy mapping, if any."""
    is_proxy = F.col("from_country").isNotNull()
    return {
        "dest_country": F.when(is_proxy, F.col("to_country")).otherwise(
            F.col("dest_country")
        ),
        "country_fcst": F.when(is_proxy, F.col("to_region")).otherwise(
            F.col("country_fcst")
        ),
        "proxy_flag": is_proxy.cast("int"),
    }


def override_destination(lines: DataFrame) -> DataFrame:
    """Override the country and forecast region of each line with a proxy mapping, and set its proxy flag.

    Lines are not reclassified: region, mode, route label and distribution centre still describe the actual shipment.
    """
    return lines.withColumns(proxy_destination()).drop(
        "from_country", "to_country", "to_region"
    )


def proxy_copy_flags(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Return the ``is_copy`` flags to explode: ``[False, True]`` for proxy candidates, otherwise ``[False]``."""
    return F.when(_has_mix_prefix(config.proxy_prefix), F.lit([False, True])).otherwise(
        F.lit([False])
    )


def report_lines(
    classified: DataFrame, proxies: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build each item's base and proxy lines in a single pass.

    A union of base and proxy lines would scan and pivot the charges twice. Instead, each candidate is exploded
    into an original and a copy, and only the copy can match a proxy mapping.
    """
    exploded = add_constant_columns(classified, config).withColumn(
        "is_copy", F.explode(proxy_copy_flags(config))
    )
    mappings = _with_destination_key(proxies).withColumn("is_copy", F.lit(True))
    joined = join_lookup(exploded, mappings, ["dest_country", "is_copy"])
    return override_destination(
        joined.filter("NOT is_copy OR from_country IS NOT NULL")
    ).drop("is_copy")


def retail_pickup_units() -> Column:
    """Sum the units that customers picked up in a retail store."""
    is_store_pickup = (
        f"ship_point_type = '{RETAIL_STORE}' AND pickup_category <> '{NOT_APPLICABLE}'"
    )
    return unit_sum("delivery_units", "retail_pickup_units", where=is_store_pickup)


def measure_sums() -> list[Column]:
    """Return sum expressions for units, weights and costs."""
    return [unit_sum("delivery_units"), *map(amount_sum, AMOUNTS)]


def sum_measures(
    items: DataFrame, dimensions: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum units, weights and costs by the given dimensions, and compute any extra aggregates."""
    return items.groupBy(*dimensions).agg(*measure_sums(), *extra_aggregates)


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Aggregate lines by the 37 key columns and return the 54 report columns."""
    return sum_measures(lines, REPORT_KEY, retail_pickup_units()).select(
        *REPORT_COLUMNS
    )


def base_report(
    classified: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the report rows that attribute freight to its actual destination."""
    return summarize_lines(add_constant_columns(classified, config))


def proxy_report(
    classified: DataFrame, proxies: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the report rows that attribute freight to its proxy countries."""
    candidates = add_constant_columns(
        filter_mix_prefix(classified, config.proxy_prefix), config
    )
    return summarize_lines(
        override_destination(join_proxy_countries(candidates, proxies))
    )


def append_proxy_rows(base: DataFrame, proxy: DataFrame) -> DataFrame:
    """Union separately built or stored base and proxy rows into a complete report."""
    return base.unionByName(proxy)


def freight_report(
    charges: DataFrame,
    lookups: Lookups,
    proxies: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the report's base and proxy rows with one scan of the charges and two shuffles."""
    classified = classify_charges(charges, lookups, config, for_totals=True)
    return summarize_lines(report_lines(classified, proxies, config))
