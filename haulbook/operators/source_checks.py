"""Data quality checks for the assumptions that the pivot makes about the source charges.

Each check expects charges that the caller has already scoped, and returns all violations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, LEGS, Legs, ReportConfig
from haulbook.functions.measures import amount_sum, safe_divide, unit_sum
from haulbook.functions.text import is_in_allowed_values
from haulbook.layout import AMOUNT_TYPE, CHARGE_KEY, ITEM_KEY, LINE_KEY
from haulbook.operators.joins import join_lookup
from haulbook.operators.pivot import aggregate_by_item
from haulbook.operators.scope import filter_legs
from haulbook.operators.summaries import (
    count_rows,
    distinct_values,
    groups_having,
    list_distinct,
    repeated_keys,
    repeated_value_conflicts,
    sort_by_frequency,
)
from haulbook.sources.workspace import materialize

# Columns that should be the same on every charge of an item.
REPEATED_COLUMNS = (
    "fiscal_qtr_year",
    "po_type",
    "delivery_type",
    "dest_region",
    "dest_country",
    "source_country",
    "source_city",
    "ship_point",
    "ship_point_type_raw",
    "channel_desc",
    "pickup_category",
    "charter_deal_type",
    "charter_flag",
    "rate_type",
    "qty",
)
# Ship-point code patterns, each suggesting a ship-point type. The first matching pattern takes precedence.
CODE_PATTERNS = {
    "v_prefix": r"\AV",
    "hub_prefix": r"\AH",
    "facility_prefix": r"\AFAC",
    "numeric": r"\A[0-9]+\z",
}


def charge_name_check(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count rows per charge name and flag whether it is ``expected``. Unexpected charges double-count weight."""
    is_expected = is_in_allowed_values(F.col("charge_name"), [config.base_charge])
    return sort_by_frequency(
        count_rows(charges, ["charge_name"]).withColumn("expected", is_expected)
    )


def linehaul_carrier_conflicts(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Return delivery lines with multiple line-haul carriers, along with their ``leg:carrier`` pairs."""
    leg_carrier = F.concat("leg_type", F.lit(":"), "carrier_code")
    aggregates = [
        list_distinct(leg_carrier, "; ").alias("leg_carriers"),
        (F.min("carrier_code") != F.max("carrier_code")).alias("carriers_differ"),
    ]
    line_haul = filter_legs(charges, legs.line_haul.codes)
    return groups_having(line_haul, LINE_KEY, aggregates, "carriers_differ").drop(
        "carriers_differ"
    )


def accrual_weight_conflicts(charges: DataFrame) -> DataFrame:
    """Return delivery lines whose accrual weight differs between charges, which makes taking the max unsafe."""
    return repeated_value_conflicts(
        charges, LINE_KEY, "accrual_wt_kg", "weight_variants"
    )


def grain_check(charges: DataFrame) -> DataFrame:
    """Return delivery lines that the pivot splits into multiple items, which double-counts their units."""
    return repeated_keys(distinct_values(charges, ITEM_KEY), LINE_KEY)


def reporting_flag_loss(charges: DataFrame) -> DataFrame:
    """Return items whose units would be lost or double-counted by summing quantity over rows with the reporting flag."""
    is_flagged = "reporting_flag = 'Y'"
    aggregates = [
        F.expr("coalesce(max(qty), 0) AS delivery_units"),
        F.expr(f"count_if({is_flagged}) AS flagged_rows"),
        unit_sum("qty", "flagged_units", where=is_flagged),
    ]
    return groups_having(
        charges, ITEM_KEY, aggregates, "flagged_units <> delivery_units"
    )


def attribute_conflicts(
    charges: DataFrame, columns: Sequence[str] = REPEATED_COLUMNS
) -> DataFrame:
    """For each column, count the items with conflicting values and those with a mix of null and non-null values."""
    conflict_flags = [
        F.expr(f"min({name}) <> max({name}) AS {name}_differs") for name in columns
    ]
    partial_null_flags = [
        F.expr(f"count({name}) BETWEEN 1 AND count(*) - 1 AS {name}_has_gaps")
        for name in columns
    ]
    counts = (
        F.expr(
            f"struct('{name}' AS column_name, count_if({name}_differs) AS conflicting_items,"
            f" count_if({name}_has_gaps) AS partly_null_items)"
        )
        for name in columns
    )
    return (
        aggregate_by_item(charges, conflict_flags, partial_null_flags)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )


def duplicate_charges(charges: DataFrame) -> DataFrame:
    """Return duplicate charge keys with their row count, distinct load and rated cost counts, and excess cost.

    Duplicate keys are found first with a plain count, so the expensive distinct counts only run on their rows.
    """
    charge_rows = charges.select(*CHARGE_KEY, "loaded_at", "rated_cost_usd")
    duplicate_keys = repeated_keys(charge_rows, CHARGE_KEY).select(*CHARGE_KEY)
    excess_cost = F.coalesce(
        F.sum("rated_cost_usd") - F.max("rated_cost_usd"), F.lit(0)
    )
    return (
        join_lookup(
            charge_rows,
            materialize(duplicate_keys, "repeated-keys"),
            CHARGE_KEY,
            "left_semi",
            null_safe=True,
        )
        .groupBy(*CHARGE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("load_count"),
            F.count_distinct("rated_cost_usd").alias("cost_variants"),
            excess_cost.cast(AMOUNT_TYPE).alias("excess_rated_cost_usd"),
        )
    )


def leg_sequence_check(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Return delivery lines with fewer or more legs than declared, a gap in the line haul or an unknown leg."""
    leg = F.col("leg_type")
    has_leg = {code: F.bool_or(leg.eqNullSafe(code)) for code in legs.codes}
    actual_count = sum(present.cast("int") for present in has_leg.values())
    declared_count = F.max("leg_count")
    has_gap = F.lit(False)
    for previous_leg, next_leg in zip(legs.line_haul.codes, legs.line_haul.codes[1:]):
        has_gap |= has_leg[next_leg] & ~has_leg[previous_leg]
    aggregates = [
        declared_count.alias("declared_legs"),
        actual_count.alias("found_legs"),
        F.coalesce(declared_count != actual_count, F.lit(False)).alias("count_differs"),
        has_gap.alias("linehaul_gap"),
        F.bool_or(~is_in_allowed_values(leg, legs.codes)).alias("unknown_leg"),
    ]
    return groups_having(
        charges, LINE_KEY, aggregates, "count_differs OR linehaul_gap OR unknown_leg"
    )


def final_leg_weight_check(charges: DataFrame, legs: Legs = LEGS) -> DataFrame:
    """Count final-leg weights by whether they match the row's weight, the line total, the delivery total or none.

    Rows with the same outcome are pre-aggregated before each comparison, and the weight is part of the
    join key used to match totals. This avoids skew, regardless of how many charges a delivery has.
    """
    aggregates = [
        unit_sum("charge_rows"),
        F.expr("sum(billed_wt_kg) AS billed_wt_kg"),
        amount_sum("billed_final_wt_kg"),
    ]
    final_legs = filter_legs(charges, legs.final_leg.codes)
    classified = final_legs.selectExpr(
        *LINE_KEY,
        "billed_wt_kg",
        "billed_final_wt_kg",
        "1L AS charge_rows",
        "CASE WHEN billed_final_wt_kg IS NULL THEN 'missing'"
        " WHEN billed_final_wt_kg = billed_wt_kg THEN 'own' END AS verdict",
        "nullif(billed_final_wt_kg, billed_wt_kg) AS open_weight",
    )
    # Line keys are never null. The explicit filter gives both joins the same line-total subplan, which Spark reuses.
    keyed_charges = final_legs.filter("delivery_id IS NOT NULL AND item_nr IS NOT NULL")
    weight_totals = keyed_charges.withColumnRenamed("billed_wt_kg", "open_weight")
    for match_type, keys in (
        ("item_sum", LINE_KEY),
        ("delivery_sum", ("delivery_id",)),
    ):
        # Null out the keys of rows already classified, so map-side aggregation collapses them before the shuffle.
        masked_keys = [
            F.expr(f"IF(verdict IS NULL, {key}, NULL) AS {key}")
            for key in (*keys, "open_weight")
        ]
        weight_totals = weight_totals.groupBy(*keys).agg(
            F.sum("open_weight").alias("open_weight")
        )
        classified = (
            classified.groupBy("verdict", *masked_keys)
            .agg(*aggregates)
            .join(
                weight_totals.withColumn("matched", F.lit(match_type)),
                [*keys, "open_weight"],
                "left",
            )
            .withColumn("verdict", F.coalesce("verdict", "matched"))
        )
    return classified.groupBy(
        F.coalesce("verdict", F.lit("other")).alias("verdict")
    ).agg(
        unit_sum("charge_rows"),
        amount_sum("billed_wt_kg"),
        amount_sum("billed_final_wt_kg"),
    )


def untyped_ship_points(
    items: DataFrame, patterns: Mapping[str, str] = CODE_PATTERNS
) -> DataFrame:
    """Count items with a null ship-point type by code pattern, along with their share of all items."""
    code = F.col("ship_point")
    is_untyped = F.col("ship_point_type").isNull()
    pattern = F.coalesce(
        *(F.when(code.rlike(regex), name) for name, regex in patterns.items()),
        F.lit("other"),
    )
    counts = items.groupBy(F.when(is_untyped, pattern).alias("code_pattern")).agg(
        F.count("*").alias("item_count"),
        F.count_distinct(F.when(is_untyped, code)).alias("ship_points"),
    )
    # The unpartitioned window is small: one row per pattern, plus one for all typed items.
    total_items = F.sum("item_count").over(Window.partitionBy())
    return counts.withColumn(
        "item_share", safe_divide("item_count", total_items)
    ).filter("code_pattern IS NOT NULL")
