"""Test that the models beat naive baselines on held-out rows without target leakage."""

import math
import statistics
from datetime import timedelta

import pytest

from haulbook.plans import estimates
from haulbook.plans.estimates import FORECAST_START
from haulbook.plans.items_sql import (
    ALL_TIME_CHARGES,
    DELIVERY_ITEMS_SQL,
    ITEM_KEY_COLUMNS,
    REPORTED_CHARGES,
)
from tests.builders import make_charge, in_quarter
from tests.comparisons import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    sql_rows,
)

KNOWN_TYPE = "nullif(upper(trim(carrier_type, ' ')), '')"
FINAL_LEGS = f"(SELECT *, {KNOWN_TYPE} AS known_type FROM {REPORTED_CHARGES} WHERE leg_type = 'FL')"
CLOSED_QUARTER = in_quarter(-1)


def held_out(predictions_df) -> list:
    rows = predictions_df.filter("row_kind = 'held_out'").collect()
    assert len(rows) >= 400
    return rows


def accuracy_gain_over_baseline(rows, label_col: str, baseline_label: str) -> float:
    return statistics.mean(
        (row.predicted_type == row[label_col]) - (baseline_label == row[label_col])
        for row in rows
    )


def test_accrual_estimate_halves_error_of_rated_cost_baseline(spark, sample_data):
    rows = held_out(estimates.pending_accrual_estimate(spark, sample_data))
    error = statistics.median(
        abs(row.estimated_accrual_usd - float(row.accrual_cost_usd)) for row in rows
    )
    assert error <= 0.5 * float(
        statistics.median(
            abs(row.rated_cost_usd - row.accrual_cost_usd) for row in rows
        )
    )


def test_carrier_type_inference_beats_majority_class(spark, sample_data):
    ((majority_class,),) = sql_rows(
        sample_data,
        f"SELECT mode(known_type) FROM {FINAL_LEGS} WHERE rolling_quarter < 0",
    )
    rows = held_out(estimates.final_carrier_type_inference(spark, sample_data))
    assert accuracy_gain_over_baseline(rows, "known_type", majority_class) >= 0.25


def test_ship_point_inference_beats_majority_class_with_lower_confidence_on_errors(
    spark, sample_data
):
    training_sql = (
        f"({DELIVERY_ITEMS_SQL}) WHERE rolling_quarter < 0 AND ship_point_type <> ''"
    )
    ((majority_class,),) = sql_rows(
        sample_data, f"SELECT mode(ship_point_type) FROM {training_sql}"
    )
    rows = held_out(estimates.ship_point_type_inference(spark, sample_data))
    assert accuracy_gain_over_baseline(rows, "ship_point_type", majority_class) >= 0.25
    correct_confidence, incorrect_confidence = (
        statistics.mean(
            row.confidence
            for row in rows
            if (row.predicted_type == row.ship_point_type) == is_correct
        )
        for is_correct in (True, False)
    )
    assert 0 <= incorrect_confidence < correct_confidence <= 1


def test_every_non_training_row_is_scored_once(spark, rough_data):
    accruals_df = estimates.pending_accrual_estimate(spark, rough_data)
    assert all(
        math.isfinite(row.estimated_accrual_usd) for row in accruals_df.collect()
    )
    assert_matches_sql(
        accruals_df.drop("estimated_accrual_usd"),
        rough_data,
        "SELECT delivery_id, item_nr, leg_type, charge_name,"
        " if(accrual_cost_usd IS NULL, 'pending', 'held_out') AS row_kind, rated_cost_usd, accrual_cost_usd"
        f" FROM {REPORTED_CHARGES} WHERE rated_cost_usd IS NOT NULL AND (accrual_cost_usd IS NULL OR rolling_quarter = 0)",
    )
    assert_matches_sql(
        estimates.final_carrier_type_inference(spark, rough_data)
        .filter("predicted_type <> ''")
        .drop("predicted_type"),
        rough_data,
        "SELECT delivery_id, item_nr, charge_name, carrier_code,"
        " if(known_type IS NULL, 'blank', 'held_out') AS row_kind,"
        f" known_type FROM {FINAL_LEGS} WHERE known_type IS NULL OR rolling_quarter = 0",
    )
    sites_df = estimates.ship_point_type_inference(spark, rough_data)
    assert_matches_sql(
        sites_df.filter("predicted_type <> '' AND confidence BETWEEN 0 AND 1").drop(
            "predicted_type", "confidence"
        ),
        rough_data,
        f"SELECT {ITEM_KEY_COLUMNS}, if(ship_point_type <> '', 'held_out', 'untyped') AS row_kind, ship_point, ship_point_type"
        f" FROM ({DELIVERY_ITEMS_SQL}) WHERE row_kind = 'untyped' OR rolling_quarter = 0",
    )


def test_per_carrier_accrual_estimate_is_robust_to_outliers_and_unseen_carriers(
    spark, tables
):
    costs_by_carrier = {"C1": [12] * 20 + [9000], None: [5] * 10}
    training_rows = [
        make_charge(
            carrier_code=carrier,
            rated_cost_usd=10,
            accrual_cost_usd=cost,
            **CLOSED_QUARTER,
        )
        for carrier, costs in costs_by_carrier.items()
        for cost in costs
    ]
    scoring_rows = [
        make_charge(item_nr=n, carrier_code=code, rated_cost_usd=100)
        for n, code in enumerate(("C1", None, "NEW"))
    ]
    result = estimates.pending_accrual_estimate(
        spark, tables(charges=[*training_rows, *scoring_rows * 50])
    ).distinct()
    costs = [
        cost
        for _, cost in collect_sorted_rows(result, "item_nr", "estimated_accrual_usd")
    ]
    assert costs == pytest.approx([120, 50, 120], rel=0.002)


def test_expected_quarterly_cost_adds_estimates_for_pending_accruals_only(
    spark, tables
):
    costs = [
        (10, 15, CLOSED_QUARTER),
        (100, None, CLOSED_QUARTER),
        (10, 70, {}),
        (20, None, {}),
        (None, None, {}),
        (None, 1, {}),
    ]
    rows = [
        make_charge(rated_cost_usd=rated, accrual_cost_usd=accrued, **quarter)
        for rated, accrued, quarter in costs
    ]
    result = estimates.expected_cost_by_quarter(spark, tables(charges=rows))
    assert collect_sorted_rows(
        result, "fiscal_qtr_year", "posted_usd", "pending_charges", "expected_usd"
    ) == [
        ("Q1-2026", 15, 1, pytest.approx(165, rel=0.002)),
        ("Q2-2026", 71, 1, pytest.approx(101, rel=0.002)),
    ]


def test_held_out_labels_and_site_codes_do_not_leak_into_training(spark, tables):
    training_rows = [
        make_charge(item_nr=item_nr, **CLOSED_QUARTER) for item_nr in range(2)
    ]
    store_attributes = {
        "carrier_type": "parcel ",
        "ship_point": "R1",
        "ship_point_type_raw": None,
    }
    scoring_rows = [
        make_charge(item_nr=item_nr, **store_attributes) for item_nr in range(10, 19)
    ]
    data = tables(charges=training_rows + scoring_rows)
    carriers_df = estimates.final_carrier_type_inference(spark, data)
    assert set(collect_sorted_rows(carriers_df, "known_type", "predicted_type")) == {
        ("PARCEL", "BULK")
    }
    sites_df = estimates.ship_point_type_inference(spark, data)
    assert set(
        collect_sorted_rows(sites_df, "ship_point_type", "predicted_type", "confidence")
    ) == {("RETAIL STORE", "HUB", 0.75)}


def test_empty_training_set_falls_back_to_rated_cost_and_null_types(spark, tables):
    data = tables(charges=[make_charge()])
    assert collect_sorted_rows(
        estimates.pending_accrual_estimate(spark, data), "estimated_accrual_usd"
    ) == [(8.0,)]
    assert collect_sorted_rows(
        estimates.final_carrier_type_inference(spark, data), "predicted_type"
    ) == [(None,)]
    assert collect_sorted_rows(
        estimates.ship_point_type_inference(spark, data), "predicted_type", "confidence"
    ) == [(None, None)]


def test_forecast_beats_last_quarter_mean_baseline(spark, sample_data):
    last_quarter_means = sql_rows(
        sample_data,
        f"SELECT trim(dest_region, ' '), count(DISTINCT (delivery_id, (DATE '2026-01-31' - ship_date) // 7)) / 13"
        f" FROM {ALL_TIME_CHARGES} WHERE ship_date BETWEEN DATE '2025-11-02' AND DATE '2026-01-31' GROUP BY ALL",
    )
    rows = estimates.weekly_volume_forecast(spark, sample_data).collect()
    baseline_error = sum(
        abs(dict(last_quarter_means)[row.dest_region] - row.actual_deliveries)
        for row in rows
    )
    assert (
        sum(abs(row.forecast_deliveries - row.actual_deliveries) for row in rows)
        <= 0.8 * baseline_error
    )


def make_weekly_shipments(
    deliveries_by_week: dict[int, int], region: str = "AMR "
) -> list[dict]:
    """Build two charges per delivery, dated the first and last day of its week."""
    return [
        make_charge(
            delivery_id=f"{week}/{n}",
            dest_region=region,
            ship_date=FORECAST_START + timedelta(7 * week + day),
        )
        for week, count in deliveries_by_week.items()
        for n in range(count)
        for day in (0, 6)
    ]


def test_forecast_scales_prior_year_seasonality_by_growth_and_ignores_actuals(
    spark, tables
):
    history = {
        week: 10 if week < -52 else 4 if week < -39 else 20 for week in range(-91, 0)
    }
    out_of_scope_rows = [
        make_charge(ship_date=None),
        *make_weekly_shipments({0: 50}, region="MEA"),
    ]
    result = estimates.weekly_volume_forecast(
        spark,
        tables(
            charges=[
                *make_weekly_shipments({**history, 0: 99, 13: 7}),
                *out_of_scope_rows,
            ]
        ),
    )
    assert collect_sorted_rows(result) == [
        (
            region,
            FORECAST_START + timedelta(weeks=week),
            99 * (region == "AMR" and week == 0),
            8.0 * (region == "AMR"),
        )
        for region in ("AMR", "EURO", "PAC")
        for week in range(13)
    ]


@pytest.mark.parametrize(
    "history, expected", [({}, 0.0), (dict.fromkeys(range(-20, 0), 3), 3.0)]
)
def test_forecast_falls_back_to_recent_mean_for_short_history(
    spark, tables, history, expected
):
    result = estimates.weekly_volume_forecast(
        spark, tables(charges=make_weekly_shipments(history))
    )
    assert (
        collect_sorted_rows(result.filter("dest_region = 'AMR'"), "forecast_deliveries")
        == [(expected,)] * 13
    )


def test_forecast_seasonality_uses_third_year_of_history(spark, tables):
    """The oldest year has three times the usual 50 deliveries in its first week and none in its second."""
    two_years = dict.fromkeys(range(-104, 0), 50)
    third_year = dict.fromkeys(range(-154, -104), 50) | {-156: 150, -130: 0}

    def forecast(history: dict[int, int]) -> list[float]:
        result = estimates.weekly_volume_forecast(
            spark, tables(charges=make_weekly_shipments(history))
        )
        return [
            value
            for _, value in collect_sorted_rows(
                result.filter("dest_region = 'AMR'"),
                "week_start",
                "forecast_deliveries",
            )
        ]

    assert forecast(two_years) == [50.0] * 13
    first_week, second_week, *remaining_weeks = forecast(two_years | third_year)
    assert (
        first_week > 70
        and second_week < 40
        and remaining_weeks == pytest.approx([50] * 11, abs=1)
    )


def test_fuel_estimate_beats_flat_rate_baseline(spark, sample_data):
    rows = estimates.fuel_surcharge_estimate(spark, sample_data).collect()
    training_rows, held_out_rows = (
        [row for row in rows if row.row_kind == kind]
        for kind in ("training", "held_out")
    )
    flat_rate = sum(row.legacy_fuel_usd for row in training_rows) / sum(
        row.rated_cost_usd for row in training_rows
    )
    baseline_error = statistics.median(
        abs(flat_rate * row.rated_cost_usd - row.legacy_fuel_usd)
        for row in held_out_rows
    )
    error = statistics.median(
        abs(row.estimated_fuel_usd - float(row.legacy_fuel_usd))
        for row in held_out_rows
    )
    assert len(held_out_rows) >= 400 and error <= baseline_error / 2
    items_sql = f"SELECT {ITEM_KEY_COLUMNS}, rated_cost_sg_usd + rated_cost_lh_usd + rated_cost_fl_usd FROM ({DELIVERY_ITEMS_SQL})"
    assert sort_rows((*row[:3], row.rated_cost_usd) for row in rows) == sql_rows(
        sample_data, items_sql
    )


def test_fuel_rate_uses_most_specific_source_and_ignores_held_out_surcharges(
    spark, tables
):
    cases = [
        {"fuel_rate": "0.25"},
        {},
        {"carrier_code": "C2", "fuel_rate": "0.75"},
        {"carrier_code": "C3"},
    ]
    cases += [in_quarter(-1), in_quarter(-2), {"leg_type": "XX"}]
    rows = [
        make_charge(item_nr=n, rated_cost_usd=105, **case)
        for n, case in enumerate(cases)
    ]
    fuel_records = [
        {
            "delivery_id": "D1",
            "item_nr": n,
            "record_type": "COST",
            "fuel_surcharge_usd": amount,
        }
        for n, amount in ((0, None), (4, 99), (5, 5), (5, "5.5"))
    ]
    result = estimates.fuel_surcharge_estimate(
        spark, tables(charges=rows, legacy_records=fuel_records)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "item_nr", "row_kind", "estimated_fuel_usd"
        )
    ] == [
        *(("unknown", amount) for amount in (21, 21, 45, 35)),
        ("held_out", 10.5),
        ("training", 10.5),
        ("unknown", 0),
    ]
