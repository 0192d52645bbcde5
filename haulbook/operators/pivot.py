"""Pivot from one row per charge to one row per delivery item.

Each part of the pivot is a list of aggregate expressions, so any combination runs as a single ``groupBy``. All
support map-side partial aggregation: even an item with many charges shuffles only one row per input split.
They also work on streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, LEGS, LegFamily, Legs, ReportConfig
from haulbook.functions.fiscal import fiscal_quarter_label
from haulbook.functions.measures import amount_sum, max_value
from haulbook.functions.routing import classify_deployment, classify_ship_point
from haulbook.functions.text import normalize_city, to_sql_list
from haulbook.layout import (
    AMOUNT_TYPE,
    ITEM_ATTRIBUTES,
    ITEM_COLUMNS,
    ITEM_KEY,
    LEG_MEASURE_COLUMNS,
)
from haulbook.operators.scope import scope_charges
from haulbook.sources.splits import limit_shuffled_rows_per_task


def aggregate_by_item(charges: DataFrame, *agg_lists: Iterable[Column]) -> DataFrame:
    """Group charges by delivery, item number and product, and apply the given aggregate expressions."""
    limit_shuffled_rows_per_task(charges)
    return charges.groupBy(*ITEM_KEY).agg(
        *(aggregate for agg_list in agg_lists for aggregate in agg_list)
    )


def collapse_attributes(columns: Iterable[str] = ITEM_ATTRIBUTES) -> list[Column]:
    """Take the maximum of each attribute. If an item's rows conflict, the values may come from different rows."""
    return [max_value(column) for column in columns]


def _family_predicate(family: LegFamily) -> str:
    return f"leg_type IN {to_sql_list(family.codes)}"


def _identity_leg_predicate(family: LegFamily) -> str:
    return f"leg_type IN {to_sql_list([family.identity_code])}"


def pivot_leg_carriers(legs: Legs = LEGS) -> list[Column]:
    """Pivot the carrier by leg family; null when the family's identity leg is missing."""
    return [
        max_value("carrier_code", f"carrier_{leg.suffix}", _identity_leg_predicate(leg))
        for leg in legs
    ]


def pivot_leg_carrier_types(legs: Legs = LEGS) -> list[Column]:
    """Pivot the uppercased carrier type by leg family."""
    return [
        max_value(
            "upper(carrier_type)",
            f"carrier_type_{leg.suffix}",
            _identity_leg_predicate(leg),
        )
        for leg in legs
    ]


def item_quantity() -> list[Column]:
    """Take the maximum quantity to count units once. The reporting flag is unusable, as some items never set it."""
    return [max_value("qty", "delivery_units")]


def item_accrual_weight() -> list[Column]:
    """Take the maximum accrual weight to count it once per item, defaulting to 0 until it is known."""
    return [
        F.coalesce(F.max("accrual_wt_kg"), F.lit(0))
        .cast(AMOUNT_TYPE)
        .alias("accrual_wt_kg")
    ]


def pivot_billed_weight(legs: Legs = LEGS) -> list[Column]:
    """Sum billed weight per leg family. The final leg uses a separate source column."""
    return [
        amount_sum(
            leg.billed_weight_column,
            f"billed_wt_{leg.suffix}_kg",
            _family_predicate(leg),
        )
        for leg in legs
    ]


def pivot_accrual_cost(legs: Legs = LEGS) -> list[Column]:
    """Sum accrued cost per leg family, treating unposted accruals as 0."""
    return [
        amount_sum(
            "accrual_cost_usd", f"accrual_cost_{leg.suffix}_usd", _family_predicate(leg)
        )
        for leg in legs
    ]


def total_accrual_cost() -> list[Column]:
    """Sum accrued cost over all charges, including those on legs that belong to no family."""
    return [amount_sum("accrual_cost_usd", "accrual_cost_total_usd")]


def pivot_rated_weight(legs: Legs = LEGS) -> list[Column]:
    """Sum rated weight per leg family."""
    return [
        amount_sum("rated_wt_kg", f"rated_wt_{leg.suffix}_kg", _family_predicate(leg))
        for leg in legs
    ]


def pivot_rated_cost(legs: Legs = LEGS) -> list[Column]:
    """Sum contracted cost per leg family."""
    return [
        amount_sum(
            "rated_cost_usd", f"rated_cost_{leg.suffix}_usd", _family_predicate(leg)
        )
        for leg in legs
    ]


def leg_measures(legs: Legs = LEGS) -> list[Column]:
    """Return the aggregate expressions for all of an item's carriers, quantities, weights and costs."""
    return [
        *pivot_leg_carriers(legs),
        *pivot_leg_carrier_types(legs),
        *item_quantity(),
        *pivot_billed_weight(legs),
        *item_accrual_weight(),
        *pivot_accrual_cost(legs),
        *total_accrual_cost(),
        *pivot_rated_weight(legs),
        *pivot_rated_cost(legs),
    ]


def published_codes() -> dict[str, Column]:
    """Return expressions that normalize the region, city, channel and charter columns for output."""
    return {
        "dest_region": F.trim("dest_region"),
        "source_city": normalize_city(F.col("source_city")),
        **{
            name: F.upper(name)
            for name in ("channel_desc", "charter_deal_type", "charter_flag")
        },
    }


def ship_point_class() -> dict[str, Column]:
    """Derive ``ship_point_type`` and ``deployment`` from the ship point's code and raw type."""
    raw_type = F.col("ship_point_type_raw")
    code = F.col("ship_point")
    return {
        "ship_point_type": classify_ship_point(raw_type, code),
        "deployment": classify_deployment(raw_type, code),
    }


def concat_quarter_label() -> dict[str, Column]:
    """Concatenate year and quarter before aggregation, so an item always takes both from the same charge."""
    return {
        "fiscal_quarter": fiscal_quarter_label(
            F.col("fiscal_year"), F.col("fiscal_quarter")
        )
    }


def zero_fuel_surcharge() -> dict[str, Column]:
    """Return a zero fuel surcharge column for backward compatibility. Fuel is included in the base charge."""
    return {"fuel_surcharge_usd": F.lit(0).cast(AMOUNT_TYPE)}


def normalize_codes(items: DataFrame) -> DataFrame:
    """Normalize item codes to their published format."""
    return items.withColumns(published_codes())


def with_ship_point_class(df: DataFrame) -> DataFrame:
    """Add the columns derived by ``ship_point_class``."""
    return df.withColumns(ship_point_class())


def _scope_and_label_charges(charges: DataFrame, config: ReportConfig) -> DataFrame:
    return scope_charges(charges, config.scope).withColumns(concat_quarter_label())


def item_attributes(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row of attributes per in-scope item. Values are normalized after aggregation."""
    return normalize_codes(
        aggregate_by_item(
            _scope_and_label_charges(charges, config), collapse_attributes()
        )
    )


def item_leg_measures(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return carriers, weights and costs per leg family for each in-scope item."""
    return aggregate_by_item(
        scope_charges(charges, config.scope), leg_measures(config.legs)
    ).select(*LEG_MEASURE_COLUMNS)


def delivery_items(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the wide item table (attributes, ship-point class and leg measures) in one scan and one shuffle."""
    items = aggregate_by_item(
        _scope_and_label_charges(charges, config),
        collapse_attributes(),
        leg_measures(config.legs),
    )
    return items.withColumns(
        published_codes() | ship_point_class() | zero_fuel_surcharge()
    ).select(*ITEM_COLUMNS)
