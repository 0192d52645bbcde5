"""Data quality checks that validate the product hierarchy and manually maintained mappings against freight data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.functions.measures import amount_sum, unit_sum
from haulbook.layout import ITEM_KEY, LINE_KEY
from haulbook.operators.enrich import Lookups, origin_type_key
from haulbook.operators.joins import join_lookup
from haulbook.operators.summaries import (
    count_rows,
    distinct_values,
    repeated_keys,
    stack_metrics,
)
from haulbook.sources.workspace import materialize

LOOKUP_KEY = ("lookup_name", "key_value", "key_type")


def _distinct_products(df: DataFrame) -> DataFrame:
    return distinct_values(df.filter("product_id IS NOT NULL"), ["product_id"])


def matched_products(charges: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the distinct shipped products that exist in the hierarchy."""
    return _distinct_products(charges).join(_distinct_products(hierarchy), "product_id")


def product_match_rate(charges: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Count the distinct shipped products (``in_source``) and those found in the hierarchy (``matched``)."""
    return stack_metrics(
        {
            "in_source": count_rows(_distinct_products(charges)),
            "matched": count_rows(matched_products(charges, hierarchy)),
        }
    )


def unknown_products(charges: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the distinct shipped products that are missing from the hierarchy."""
    return _distinct_products(charges).join(
        _distinct_products(hierarchy), "product_id", "left_anti"
    )


def unclassified_products(charges: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Aggregate freight for products without a group. These are rare, so charges are filtered before the shuffle."""
    freight = charges.select(*ITEM_KEY, "rated_cost_usd", "accrual_cost_usd")
    unmatched_products = materialize(
        unknown_products(charges, product_groups), "unknown-products"
    )
    return (
        join_lookup(freight, unmatched_products, ["product_id"], "left_semi")
        .groupBy("product_id")
        .agg(
            F.count_distinct(*LINE_KEY).alias("item_count"),
            amount_sum("rated_cost_usd"),
            amount_sum("accrual_cost_usd"),
        )
    )


def _mapping_keys(lookups: Lookups) -> dict[str, DataFrame]:
    return {
        "carriers": lookups.carriers.selectExpr("carrier_code AS key_value"),
        "product_programs": lookups.programs.selectExpr("product_group AS key_value"),
        "country_forecast": lookups.countries.selectExpr("country AS key_value"),
        "origin_forecast": lookups.origins.select(
            F.col("source_city").alias("key_value"), origin_type_key().alias("key_type")
        ),
    }


def _find_duplicate_keys(keys: Mapping[str, DataFrame]) -> DataFrame:
    typed_keys = {
        name: df.to(StructType.fromDDL("key_value string, key_type string"))
        for name, df in keys.items()
    }
    return repeated_keys(
        stack_metrics(typed_keys, "lookup_name").filter("key_value IS NOT NULL"),
        LOOKUP_KEY,
    )


def lookup_key_conflicts(lookups: Lookups) -> DataFrame:
    """Return the duplicate keys in each lookup. These cause join fan-out, which inflates units and costs."""
    products = lookups.product_groups.selectExpr("product_id AS key_value")
    return _find_duplicate_keys({**_mapping_keys(lookups), "product_groups": products})


def _lookup_key_columns() -> dict[str, Column]:
    """Build an item's join key for each lookup. Programs use the product ID, which is later resolved to its groups."""
    null_key_type = F.lit(None).cast("string")
    join_keys = {
        "carriers": ("carrier_sg", null_key_type),
        "country_forecast": ("dest_country", null_key_type),
        "origin_forecast": ("source_city", origin_type_key()),
        "product_groups": ("product_id", null_key_type),
        "product_programs": ("product_id", null_key_type),
    }
    return {
        name: F.struct(
            F.lit(name).alias("lookup_name"),
            F.col(key_col).alias("key_value"),
            key_type.alias("key_type"),
        )
        for name, (key_col, key_type) in join_keys.items()
    }


def _freight_by_lookup_key(
    items: DataFrame, memberships: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """Count items per lookup key and sum their units and accrual, scaled by each lookup's entry in ``weights``.

    Items are scanned once. Program totals are pre-aggregated by product, so a high-volume product is a single
    row when it is joined to its groups. Each group membership is then weighted by its ``times`` column.
    """
    join_keys = F.array(
        *(
            key.withField("copies", weights[name])
            for name, key in _lookup_key_columns().items()
            if name in weights
        )
    )

    def build_weighted_sums(weight: str) -> list[Column]:
        units = unit_sum(f"{weight} * delivery_units", "delivery_units")
        accrual = amount_sum(
            f"{weight} * accrual_cost_total_usd", "accrual_cost_total_usd"
        )
        return [unit_sum("item_count"), units, accrual]

    memberships = memberships.selectExpr(
        "'product_programs' AS lookup_name",
        "product_id AS key_value",
        "product_group",
        "times",
    )
    return (
        items.select(
            F.inline(join_keys),
            F.lit(1).alias("item_count"),
            "delivery_units",
            "accrual_cost_total_usd",
        )
        .groupBy(*LOOKUP_KEY)
        .agg(*build_weighted_sums("copies"))
        .join(memberships, ["lookup_name", "key_value"], "left")
        .withColumn(
            "key_value",
            F.expr("IF(lookup_name = 'product_programs', product_group, key_value)"),
        )
        .filter("key_value IS NOT NULL")
        .groupBy(*LOOKUP_KEY)
        .agg(*build_weighted_sums("coalesce(times, 1)"))
    )


def unmapped_lookup_values(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the join keys that have no match in their lookup, with the item count and accrued cost of each."""
    mapping_keys = _mapping_keys(lookups)
    memberships = lookups.product_groups.distinct().withColumn("times", F.lit(1))
    freight = _freight_by_lookup_key(
        items, memberships, dict.fromkeys(mapping_keys, F.lit(1))
    ).drop("delivery_units")
    return join_lookup(
        freight,
        stack_metrics(mapping_keys, "lookup_name"),
        LOOKUP_KEY,
        "left_anti",
        null_safe=True,
    )


def lookup_conflict_costs(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the duplicate keys that match items, with the units and accrual each adds to the report's base rows.

    Fan-out compounds across joins, in the order carriers, countries, origins, groups and programs. Each key's
    excess is weighted by the cumulative fan-out of the preceding lookups, so the results sum to the total excess.
    """
    join_keys = _lookup_key_columns()
    mapping_keys = _mapping_keys(lookups)
    weights = {}
    cumulative_fanout = F.lit(1).cast("long")
    for name in ("carriers", "country_forecast", "origin_forecast"):
        duplicates = (
            _find_duplicate_keys({name: mapping_keys[name]})
            .select(F.struct(*LOOKUP_KEY), "row_count")
            .toDF("key", name)
        )
        items = join_lookup(
            items.withColumn("key", join_keys[name]), duplicates, ["key"]
        )
        weights[name], cumulative_fanout = (
            cumulative_fanout,
            cumulative_fanout * F.coalesce(name, F.lit(1)),
        )
    memberships = count_rows(
        lookups.product_groups, ["product_id", "product_group"], "times"
    )
    freight = _freight_by_lookup_key(
        items, memberships, dict.fromkeys(join_keys, cumulative_fanout) | weights
    )
    return join_lookup(
        freight, lookup_key_conflicts(lookups), LOOKUP_KEY, "inner", null_safe=True
    ).selectExpr(
        *LOOKUP_KEY,
        "row_count",
        "item_count",
        "(row_count - 1) * delivery_units AS excess_units",
        "(row_count - 1) * accrual_cost_total_usd AS excess_accrual_usd",
    )
