"""Data profiling for the charge source: value domains, completeness, outliers and samples.

Callers are expected to apply the scope filter to the charges first.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haulbook.config import REPORT_SCOPE, Scope
from haulbook.functions.measures import amount_sum, safe_divide, unit_sum
from haulbook.functions.text import NO_BREAK_SPACE, NOT_APPLICABLE
from haulbook.layout import CHARGE_KEY, LINE_KEY, QUARTER
from haulbook.operators.groups import top_n_per_group
from haulbook.operators.joins import join_lookup
from haulbook.operators.medians import exact_medians
from haulbook.operators.pivot import with_ship_point_class
from haulbook.operators.scope import scope_predicates
from haulbook.operators.summaries import (
    count_rows,
    distinct_values,
    sort_by_frequency,
    sort_by_key,
    union_by_name,
)
from haulbook.sources.workspace import materialize

SPOT_CHECK_COLUMNS = (
    *LINE_KEY,
    "leg_type",
    "leg_count",
    "charge_name",
    "carrier_code",
    "carrier_type",
    "qty",
    "accrual_cost_usd",
    "rated_cost_usd",
    "rated_wt_kg",
    "billed_wt_kg",
    "billed_final_wt_kg",
    "accrual_wt_kg",
    "fuel_rate",
    "fuel_charge_type",
    "reporting_flag",
)
# Inclusive upper bound, in days, of each age band for open accruals; anything older is overdue.
AGE_BANDS = {"future": -1, "0_30": 30, "31_90": 90, "91_180": 180}
OLDEST_AGE_BAND = "over_180"


def leg_type_domain(charges: DataFrame) -> DataFrame:
    """Return the distinct leg types in sorted order."""
    return sort_by_key(distinct_values(charges, ["leg_type"]), ["leg_type"])


def charge_profile(charges: DataFrame) -> DataFrame:
    """Count rows per charge name and category, most frequent first."""
    return sort_by_frequency(count_rows(charges, ["charge_name", "charge_category"]))


def ship_point_classes(charges: DataFrame) -> DataFrame:
    """Count charges per ship point and raw type, and add the derived type and deployment."""
    site_keys = ("ship_point", "ship_point_type_raw")
    classified_sites = with_ship_point_class(
        count_rows(charges, site_keys, "charge_rows")
    )
    return classified_sites.select(
        *site_keys, "ship_point_type", "deployment", "charge_rows"
    )


def first_delivery_line(charges: DataFrame) -> tuple[str | None, int | None]:
    """Return the lowest delivery ID and its lowest item number, or ``(None, None)`` if there are no charges."""
    first_row = charges.select(*LINE_KEY).orderBy(*LINE_KEY).first()
    return tuple(first_row) if first_row else (None, None)


def spot_check_item(
    charges: DataFrame, delivery_id: str | None, item_nr: int | None
) -> DataFrame:
    """Return all charges for one delivery line, sorted by leg type."""
    line_charges = charges.filter(
        (F.col("delivery_id") == delivery_id) & (F.col("item_nr") == item_nr)
    )
    # Break ties by input partition ID so that a heavily skewed leg type is still sorted across many tasks.
    salted = line_charges.select(
        *SPOT_CHECK_COLUMNS, F.spark_partition_id().alias("split")
    )
    return sort_by_key(salted, ["leg_type", "split"]).drop("split")


def spot_check_sample(
    charges: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of delivery lines, stratified by quarter and region.

    Lines are ranked by a seeded hash of their key, so the same seed gives the same sample regardless of input order.
    """
    stratum_keys = (QUARTER, "dest_region")
    lines = charges.groupBy(*LINE_KEY).agg(
        F.max(QUARTER).alias(QUARTER),
        F.trim(F.max("dest_region")).alias("dest_region"),
        F.count("*").alias("charge_rows"),
        F.xxhash64(F.lit(seed), *LINE_KEY).alias("draw"),
    )
    sample = top_n_per_group(
        lines,
        stratum_keys,
        ["draw", *LINE_KEY],
        sample_size,
        rank="draw_nr",
        size="stratum_items",
    )
    return sample.select(*LINE_KEY, *stratum_keys, "charge_rows", "stratum_items")


def completeness_by_leg(charges: DataFrame) -> DataFrame:
    """Count the rows missing an accrual, a carrier type or all fuel details, per leg type."""
    return charges.groupBy("leg_type").agg(
        F.count("*").alias("charge_rows"),
        F.expr("count_if(accrual_cost_usd IS NULL) AS no_accrual"),
        F.expr(
            "count_if(carrier_type IS NULL OR trim(carrier_type) = '') AS blank_carrier_type"
        ),
        F.expr(
            "count_if(fuel_rate IS NULL AND fuel_charge_type IS NULL) AS no_fuel_detail"
        ),
    )


def fuel_detail_profile(charges: DataFrame) -> DataFrame:
    """Summarize fuel rate coverage by row count and cost, per quarter and fuel charge type."""
    return charges.groupBy(QUARTER, "fuel_charge_type").agg(
        F.count("*").alias("charge_rows"),
        F.count("fuel_rate").alias("rows_with_rate"),
        F.min("fuel_rate").alias("min_fuel_rate"),
        F.max("fuel_rate").alias("max_fuel_rate"),
        amount_sum("rated_cost_usd"),
        amount_sum("rated_cost_usd", "covered_cost_usd", where="fuel_rate IS NOT NULL"),
    )


def scope_funnel(all_charges: DataFrame, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Aggregate row counts and costs by quarter and first failed scope predicate, or ``kept`` if all pass."""
    failures = (
        F.when(~predicate.eqNullSafe(True), reason)
        for reason, predicate in scope_predicates(scope).items()
    )
    return all_charges.groupBy(
        QUARTER, F.coalesce(*failures, F.lit("kept")).alias("outcome")
    ).agg(
        F.count("*").alias("charge_rows"),
        amount_sum("rated_cost_usd"),
        amount_sum("accrual_cost_usd"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile the string columns of any DataFrame: missing values by kind, padding, distinct count and max length.

    Value counts for all columns are computed in one scan, so the checks run per distinct value instead of per row.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.unpivot(
        [], [f"`{name}`" for name in string_cols], "column_name", "value"
    )
    # Add a zero-weight placeholder row per column so that every column is listed even if the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(string_cols)).alias("column_name")
    )
    value_counts = union_by_name(
        [count_rows(unpivoted, ["column_name", "value"], "copies"), placeholders]
    )
    return value_counts.groupBy("column_name").agg(
        unit_sum("copies", "null_rows", where="value IS NULL"),
        unit_sum("copies", "blank_rows", where="trim(value) = ''"),
        unit_sum("copies", "na_rows", where=f"value = '{NOT_APPLICABLE}'"),
        unit_sum(
            "copies", "padded_rows", where=f"value <> btrim(value, ' {NO_BREAK_SPACE}')"
        ),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def pending_accrual_aging(charges: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize the charges still missing an accrual, and their contracted cost, by carrier and age band."""
    age_days = F.datediff(F.lit(as_of_date), "ship_date")
    age_band = F.when(age_days.isNull(), "undated")
    for name, max_age_days in AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_age_days, name)
    return (
        charges.filter("accrual_cost_usd IS NULL")
        .groupBy("carrier_code", age_band.otherwise(OLDEST_AGE_BAND).alias("age_band"))
        .agg(
            F.count("*").alias("charge_rows"),
            F.count_distinct("delivery_id").alias("deliveries"),
            amount_sum("rated_cost_usd"),
            F.min("ship_date").alias("oldest_ship_date"),
        )
    )


def accrual_outliers(charges: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return charges whose accrued-to-contracted ratio exceeds ``factor`` times their carrier and leg's median."""
    group_keys = ["carrier_code", "leg_type"]
    output_cols = [*CHARGE_KEY, "carrier_code", "rated_cost_usd", "accrual_cost_usd"]
    accrued = charges.filter(
        "accrual_cost_usd IS NOT NULL AND rated_cost_usd > 0"
    ).select(
        *output_cols,
        safe_divide("accrual_cost_usd", "rated_cost_usd").alias("accrual_ratio"),
    )
    medians = exact_medians(accrued, group_keys, "accrual_ratio", "median_ratio")
    return (
        join_lookup(
            accrued,
            materialize(medians, "medians"),
            group_keys,
            "inner",
            null_safe=True,
        )
        .filter(F.col("accrual_ratio") > factor * F.col("median_ratio"))
        .select(*output_cols, "accrual_ratio", "median_ratio")
    )
