"""Estimate the fuel component of each item's contracted cost.

Fuel is a percentage, set quarterly, on top of the base rate, and only a few charges record it. A missing rate is
imputed with the carrier's mean for the quarter, falling back to the quarter's overall mean. If a quarter has no
rates at all, the ratio of legacy surcharge to cost in the training items is used instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.config import LEGS, Legs
from haulbook.functions.measures import amount_sum, max_value
from haulbook.functions.text import to_sql_list
from haulbook.layout import AMOUNT_TYPE, ITEM_KEY, LINE_KEY, QUARTER
from haulbook.operators.joins import skew_join, join_lookup
from haulbook.sources.workspace import materialize

# Items at or after this quarter offset are held out from training.
FIRST_HELD_OUT_QUARTER = -1


def fuel_surcharge_estimate(
    charges: DataFrame, legacy_records: DataFrame, legs: Legs = LEGS
) -> DataFrame:
    """Return each item's rated cost and estimated fuel cost, with the legacy surcharge for its delivery line."""
    costs_by_line = legacy_records.filter("record_type = 'COST'").groupBy(*LINE_KEY)
    surcharges = costs_by_line.agg(
        F.sum("fuel_surcharge_usd").cast(AMOUNT_TYPE).alias("legacy_fuel_usd")
    )
    row_kind = (
        F.when(F.isnull("legacy_fuel_usd"), "unknown")
        .when(F.col("rolling_quarter") < FIRST_HELD_OUT_QUARTER, "training")
        .otherwise("held_out")
    )
    items = skew_join(
        _items_with_stated_fuel(charges, legs),
        [surcharges],
        LINE_KEY,
        unique_rights=True,
    )
    items = materialize(items.withColumn("row_kind", row_kind), "fuel-items")

    training_df = items.filter("row_kind = 'training'")
    total_fuel, total_cost = training_df.agg(
        amount_sum("legacy_fuel_usd"), amount_sum("rated_cost_usd")
    ).first()
    estimate = F.col("fuel_usd").cast("double") + F.col("unrated_usd") * (
        float(total_fuel / total_cost) if total_cost else 0.0
    )
    estimate = F.when(F.col("rated_cost_usd") != 0, estimate).otherwise(0.0)
    comparison_cols = ("row_kind", "rated_cost_usd", "legacy_fuel_usd")
    return items.select(
        *ITEM_KEY, *comparison_cols, estimate.alias("estimated_fuel_usd")
    )


def _items_with_stated_fuel(charges: DataFrame, legs: Legs) -> DataFrame:
    """Sum ``fuel_usd`` per item over charges with a recorded or imputed rate, and ``unrated_usd`` over the rest."""
    charges = charges.withColumn(
        "fuel_rate", F.when(F.col("fuel_rate") >= 0, F.col("fuel_rate"))
    )
    rates = (
        charges.filter("fuel_rate IS NOT NULL")
        .groupingSets([[QUARTER, "carrier_code"], [QUARTER]], QUARTER, "carrier_code")
        .agg(
            F.grouping("carrier_code").alias("of_quarter"),
            F.avg("fuel_rate").alias("rate"),
        )
    )
    rates = materialize(rates, "fuel-rates")
    carrier_rates = rates.filter("of_quarter = 0").selectExpr(
        QUARTER, "carrier_code", "rate AS carrier_rate"
    )
    quarter_rates = rates.filter("of_quarter = 1").selectExpr(
        QUARTER, "rate AS quarter_rate"
    )
    charges_with_rates = join_lookup(
        join_lookup(charges, carrier_rates, [QUARTER, "carrier_code"]),
        quarter_rates,
        [QUARTER],
    )
    leg_filter = f"leg_type IN {to_sql_list(legs.codes)}"
    return (
        charges_with_rates.withColumn(
            "rate", F.coalesce("fuel_rate", "carrier_rate", "quarter_rate")
        )
        .groupBy(*ITEM_KEY)
        .agg(
            max_value("rolling_quarter"),
            amount_sum("rated_cost_usd", where=leg_filter),
            amount_sum("rated_cost_usd * rate / (1 + rate)", "fuel_usd", leg_filter),
            amount_sum(
                "rated_cost_usd", "unrated_usd", f"{leg_filter} AND rate IS NULL"
            ),
        )
    )
