"""Validate sketch estimates and samples against exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulbook.operators import profiles, sketches
from haulbook.plans import profiling
from haulbook.plans.items_sql import ALL_TIME_CHARGES, REPORTED_CHARGES, safe_divide
from tests.builders import make_charge, make_charges_df
from tests.comparisons import plan_nodes, collect_sorted_rows, sql_rows


@pytest.fixture(params=["large_sample_data", "rough_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    count_exprs = "count(*), count(DISTINCT delivery_id), count(DISTINCT (delivery_id, item_nr)), count(DISTINCT product_id)"
    exact_rows = sql_rows(
        data,
        f"SELECT false, fiscal_qtr_year, {count_exprs} FROM {ALL_TIME_CHARGES} GROUP BY fiscal_qtr_year"
        f" UNION ALL SELECT true, NULL, {count_exprs} FROM {ALL_TIME_CHARGES}",
    )
    approx_rows = collect_sorted_rows(profiling.approx_distinct_shipments(spark, data))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    charges_df = spark.range(60_000, numPartitions=1).selectExpr(
        "CAST(id DIV 2 AS STRING) AS delivery_id",
        "id % 2 AS item_nr",
        "CAST(id AS STRING) AS product_id",
        "IF(id % 3 = 0, NULL, 'Q1') AS fiscal_qtr_year",
    )
    baseline, with_duplicates = (
        collect_sorted_rows(sketches.approx_distinct_shipments(df).drop("charge_rows"))
        for df in (charges_df, charges_df.union(charges_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data):
    rate_expr = safe_divide("rated_cost_usd", "rated_wt_kg")
    exact_rows = sql_rows(
        data,
        f"SELECT leg_type, carrier_code, list_sort(list({rate_expr})) FROM {REPORTED_CHARGES}"
        " WHERE rated_cost_usd IS NOT NULL AND rated_wt_kg > 0 GROUP BY ALL",
    )
    approx_rows = collect_sorted_rows(
        profiling.approx_cost_per_kg_quantiles(spark, data)
    )
    assert [row[:3] for row in approx_rows] == [
        (leg, carrier, len(rates)) for leg, carrier, rates in exact_rows
    ]
    for row, (_, _, rates) in zip(approx_rows, exact_rows):
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(rates))
            max_rank = math.ceil((quantile + 0.005) * len(rates))
            assert (
                rates[max(min_rank, 1) - 1]
                <= estimate
                <= rates[min(max_rank, len(rates)) - 1]
            )


def test_quantile_sketches_for_skewed_carrier_merge_in_two_stages(spark):
    charges_df = spark.range(1, 300_001, numPartitions=12).selectExpr(
        "'FL' AS leg_type",
        "IF(id > 0, 'C1', NULL) AS carrier_code",
        "id AS rated_cost_usd",
        "1 AS rated_wt_kg",
    )
    quantiles_df = sketches.approx_cost_per_kg_quantiles(charges_df)
    assert [
        "merge_group" in exchange for exchange in plan_nodes(quantiles_df, "Exchange")
    ] == [True, False]
    (row,) = collect_sorted_rows(quantiles_df)
    assert row[:3] == ("FL", "C1", 300_000)
    assert row[3:] == pytest.approx((150_000, 270_000, 297_000), abs=0.003 * 300_000)


def check_frequent_products(frequent_df, exact_counts: dict[str, int]) -> None:
    expected_total = sum(exact_counts.values())
    estimates = {
        product: (row_count, total_rows)
        for product, row_count, total_rows in frequent_df.collect()
    }
    assert {
        product
        for product, row_count in exact_counts.items()
        if row_count >= 0.01 * expected_total
    } <= set(estimates)
    for product, (row_count, total_rows) in estimates.items():
        assert total_rows == expected_total
        assert exact_counts[product] >= 0.008 * expected_total
        assert abs(row_count - exact_counts[product]) <= 0.001 * expected_total


def test_finds_all_frequent_products(spark, data):
    exact_counts = sql_rows(
        data,
        "SELECT product_id, count(*) FROM charges WHERE product_id IS NOT NULL GROUP BY ALL",
    )
    check_frequent_products(
        profiling.approx_frequent_products(spark, data), dict(exact_counts)
    )


def test_every_product_is_frequent_in_small_input(spark):
    exact_counts = {"P1": 2, "p1": 1, "": 1, "東京": 1}
    rows = [
        make_charge(product_id=product)
        for product in (*Counter(exact_counts).elements(), None)
    ]
    check_frequent_products(
        sketches.approx_frequent_products(make_charges_df(spark, rows)), exact_counts
    )


def test_finds_products_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = F.expr(
        "CASE WHEN id % 100 < 60 THEN id % 100 WHEN id % 1000 BETWEEN 60 AND 66 THEN -1 ELSE id END"
    )
    charges_df = spark.range(400_000, numPartitions=5).select(
        product_expr.cast("string").alias("product_id")
    )
    frequent_df = sketches.approx_frequent_products(charges_df)
    assert len(plan_nodes(frequent_df, "Range")) == 1
    check_frequent_products(
        frequent_df, dict(charges_df.groupBy("product_id").count().collect())
    )


def test_stratified_sample_has_exact_sizes_and_counts(spark, data):
    population = sql_rows(
        data,
        "SELECT *, count(*) OVER (PARTITION BY quarter, region) FROM ("
        " SELECT delivery_id, item_nr, max(fiscal_qtr_year) AS quarter, trim(max(dest_region), ' ') AS region, count(*)"
        f" FROM {REPORTED_CHARGES} GROUP BY ALL)",
    )
    sample = collect_sorted_rows(profiling.spot_check_sample(spark, data))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: min(row[5], 20) for row in population
    }


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    """Each of the 100 strata has 40 delivery items; the first 20 have five times as many charges as the rest."""
    rows = [
        make_charge(
            delivery_id=f"D{stratum}", item_nr=item_nr, dest_region=str(stratum)
        )
        for stratum in range(100)
        for item_nr in range(40)
        for _ in range(5 if item_nr < 20 else 1)
    ]

    def draw_sample(seed: int) -> list[tuple]:
        random.shuffle(rows)
        return collect_sorted_rows(
            profiles.spot_check_sample(make_charges_df(spark, rows), seed=seed),
            "delivery_id",
            "item_nr",
        )

    first_sample = draw_sample(seed=1)
    assert draw_sample(seed=1) == first_sample
    assert 900 < len(set(first_sample) & set(draw_sample(seed=2))) < 1100
    assert 900 < sum(item_nr < 20 for _, item_nr in first_sample) < 1100
    assert all(
        30 <= count <= 70
        for count in Counter(item_nr for _, item_nr in first_sample).values()
    )
