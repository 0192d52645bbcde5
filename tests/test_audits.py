"""Tests that each audit passes on clean charges and detects its injected data quality issue."""

from datetime import date, datetime, timedelta

import pytest

from haulbook import ReportConfig
from haulbook.operators.report_checks import failed_checks
from haulbook.plans import audits, profiling, upkeep
from haulbook.sources.stored import StoredTable
from tests.builders import make_charge, hierarchy, in_quarter
from tests.comparisons import collect_sorted_rows

KNOWN_PRODUCTS = [
    {"product_id": name, "model": "LEGACY", "hierarchy": "PRD"} for name in ("P1", "P2")
]
FAULTS = {
    "charge_name": [make_charge(delivery_id="name", charge_name=None)],
    "linehaul_carrier": [
        make_charge(delivery_id="haul", leg_type="LH1", carrier_code=code)
        for code in ("C1", "")
    ],
    "accrual_weight": [
        make_charge(delivery_id="weight", accrual_wt_kg=weight, **in_quarter(-8))
        for weight in (1, 2)
    ],
    "product_match": [make_charge(delivery_id="product", product_id="P9")],
    "null_dimensions": [
        make_charge(delivery_id="null", dest_region="MEA", channel_desc=None)
    ],
    "additivity": [make_charge(delivery_id="sum", leg_type="XX")],
    "grain": [
        make_charge(delivery_id="grain", product_id=product) for product in ("P1", None)
    ],
}


def test_clean_charges_pass_every_validation(spark, tables):
    rows = [
        make_charge(leg_type=leg, accrual_wt_kg=weight)
        for leg, weight in (("LH1", 2), ("LH2", None), ("FL", 2))
    ]
    validation_df = audits.report_validation(
        spark, tables(charges=rows, group_members=KNOWN_PRODUCTS)
    )
    assert collect_sorted_rows(validation_df) == [
        (name, 0, True) for name in sorted(FAULTS)
    ]
    assert failed_checks(validation_df) == []


def test_each_validation_detects_its_violation_and_results_are_stored(
    spark, tables, tmp_path
):
    data = tables(
        charges=[row for rows in FAULTS.values() for row in rows],
        group_members=KNOWN_PRODUCTS,
    )
    assert failed_checks(
        audits.report_validation(spark, data, output=str(tmp_path))
    ) == sorted(FAULTS)
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        (name, 1, False) for name in sorted(FAULTS)
    ]


def test_additivity_tolerates_exactly_one_cent(spark, tables):
    costs = ("0.01", "-0.0101")
    rows = [
        make_charge(
            delivery_id=cost, po_type=cost, leg_type="XX", accrual_cost_usd=cost
        )
        for cost in costs
    ]
    assert collect_sorted_rows(
        audits.additivity_check(spark, tables(charges=rows))
    ) == [(1,)]


def test_stale_stored_report_fails_reconciliation(spark, tables, tmp_path):
    upkeep.materialize_report(
        spark,
        tables(charges=[make_charge(qty=5, channel_desc=None)]),
        output=str(tmp_path),
    )
    updated_data = tables(charges=[make_charge(qty=6)])
    reconciliation_df = audits.report_conservation(
        spark, updated_data, stored_report=str(tmp_path)
    )
    assert collect_sorted_rows(
        reconciliation_df, "item_units", "base_units", "conserved"
    ) == [(6, 5, False)]
    assert collect_sorted_rows(
        audits.null_audit(spark, updated_data, stored_report=str(tmp_path)),
        "null_channel",
    ) == [(1,)]


def test_violation_samples_are_limited_in_key_order_and_report_total_count(
    spark, tables
):
    rows = [
        make_charge(item_nr=item_nr, product_id=product)
        for item_nr in range(300, 0, -1)
        for product in ("P1", "P2")
    ]
    samples_df = audits.violation_samples(
        spark, tables(charges=rows), ReportConfig(sample_limit=2)
    )
    assert collect_sorted_rows(samples_df) == [
        ("grain", 1, "D1", 1, 300),
        ("grain", 2, "D1", 2, 300),
    ]


def test_final_leg_weight_classification(spark, tables):
    weights = [(1, 2, 2), (1, 3, 5), (2, 4, 9), (3, None, 0), (3, None, None)]
    rows = [
        make_charge(
            item_nr=item_nr, billed_wt_kg=billed_wt, billed_final_wt_kg=final_wt
        )
        for item_nr, billed_wt, final_wt in weights
    ]
    assert collect_sorted_rows(
        audits.final_leg_weight_check(spark, tables(charges=rows))
    ) == [
        ("delivery_sum", 1, 4, 9),
        ("item_sum", 1, 3, 5),
        ("missing", 1, 0, 0),
        ("other", 1, 0, 0),
        ("own", 1, 2, 2),
    ]


def test_age_band_bounds_are_inclusive(spark, tables):
    expected = {
        -1: "future",
        0: "0_30",
        30: "0_30",
        31: "31_90",
        90: "31_90",
        91: "91_180",
        180: "91_180",
        181: "over_180",
    }
    rows = [
        make_charge(
            carrier_code=str(age),
            ship_date=date(2026, 7, 19) - timedelta(age),
            accrual_cost_usd=None,
        )
        for age in expected
    ]
    aging_df = profiling.pending_accrual_aging(
        spark, tables(charges=[*rows, make_charge(accrual_cost_usd=0)])
    )
    assert {
        int(row.carrier_code): row.age_band for row in aging_df.collect()
    } == expected


def test_outliers_are_strictly_above_three_times_median(spark, tables):
    rows = [
        make_charge(carrier_code=None, rated_cost_usd=1, accrual_cost_usd=cost)
        for cost in (1, 1, 1, 3, 6, 7)
    ]
    assert collect_sorted_rows(
        profiling.accrual_outliers(spark, tables(charges=rows)),
        "accrual_ratio",
        "median_ratio",
    ) == [(7, 2)]


def test_leg_types_are_sorted_by_code_point_nulls_last(spark, tables):
    data = tables(
        charges=[make_charge(leg_type=leg) for leg in (None, "fl", "SEG1", "", "FL")]
    )
    for job in (profiling.leg_type_domain, profiling.spot_check_item):
        assert [row.leg_type for row in job(spark, data).collect()] == [
            "",
            "FL",
            "SEG1",
            "fl",
            None,
        ]


@pytest.mark.parametrize("job", [profiling.charge_profile, audits.charge_name_check])
def test_counts_are_sorted_descending(spark, rough_data, job):
    counts = [row.cnt for row in job(spark, rough_data).collect()]
    assert counts == sorted(counts, reverse=True)


def test_spot_check_accepts_any_delivery_line(spark, tables):
    data = tables(
        charges=[make_charge(), make_charge(delivery_id="D2", costed_flag="N", qty=9)]
    )
    assert collect_sorted_rows(
        profiling.spot_check_item(spark, data, ("D2", 10)), "qty"
    ) == [(9,)]
    assert collect_sorted_rows(profiling.spot_check_item(spark, data, ("D2", 20))) == []


def test_duplicate_charges_count_all_but_highest_cost_row_as_excess(spark, tables):
    rerated_charge = make_charge(
        product_id="P2", rated_cost_usd=9, loaded_at=datetime(2026, 6, 1)
    )
    rows = [
        make_charge(),
        make_charge(),
        rerated_charge,
        make_charge(leg_type="fl"),
        *[make_charge(leg_type=None, rated_cost_usd=None)] * 2,
    ]
    assert collect_sorted_rows(
        audits.duplicate_charges(spark, tables(charges=rows))
    ) == [
        ("D1", 10, "FL", "BASE FREIGHT", 3, 2, 2, 16),
        ("D1", 10, None, "BASE FREIGHT", 2, 1, 0, 0),
    ]


def test_leg_sequence_check_flags_each_violation_separately(spark, tables):
    lines = {
        1: (2, ["LH1", "FL", "FL"]),
        2: (3, ["SEG1", "FL"]),
        3: (None, ["LH1", "LH3"]),
        4: (1, ["FL", None]),
    }
    rows = [
        make_charge(item_nr=n, leg_count=count, leg_type=leg)
        for n, (count, legs) in lines.items()
        for leg in legs
    ]
    assert collect_sorted_rows(
        audits.leg_sequence_check(spark, tables(charges=rows))
    ) == [
        ("D1", 2, 3, 2, True, False, False),
        ("D1", 3, None, 2, False, True, False),
        ("D1", 4, 1, 1, False, False, True),
    ]


def test_attribute_conflicts_are_case_sensitive_and_count_partial_nulls_separately(
    spark, tables
):
    rows = [
        make_charge(),
        make_charge(dest_country="us", qty=None),
        make_charge(dest_country=None),
        make_charge(product_id="P2", qty=1),
    ]
    conflicts_df = audits.attribute_conflicts(spark, tables(charges=rows))
    assert len(collect_sorted_rows(conflicts_df)) == 15
    assert [row for row in collect_sorted_rows(conflicts_df) if any(row[1:])] == [
        ("dest_country", 1, 1),
        ("qty", 0, 1),
    ]


def test_reporting_flag_loss_detects_dropped_and_double_counted_items(spark, tables):
    flags = {1: ["Y", "N"], 2: ["y", None], 3: ["Y", "Y"]}
    rows = [
        make_charge(item_nr=n, reporting_flag=flag) for n in flags for flag in flags[n]
    ] + [make_charge(qty=None)]
    miscounted_df = audits.reporting_flag_loss(spark, tables(charges=rows))
    assert collect_sorted_rows(miscounted_df) == [
        ("D1", 2, "P1", 5, 0, 0),
        ("D1", 3, "P1", 5, 2, 10),
    ]


def test_untyped_ship_points_report_share_of_all_items_by_code_pattern(spark, tables):
    codes = ["V1", "V1", "V2", "H9", "FAC1", "123", "v1", None, "R12"]
    rows = [
        make_charge(item_nr=n, ship_point=code, ship_point_type_raw=None)
        for n, code in enumerate(codes)
    ]
    assert collect_sorted_rows(
        audits.untyped_ship_points(
            spark, tables(charges=[*rows, rows[0], make_charge()])
        )
    ) == [
        ("facility_prefix", 1, 1, 0.1),
        ("hub_prefix", 1, 1, 0.1),
        ("numeric", 1, 1, 0.1),
        ("other", 2, 1, 0.2),
        ("v_prefix", 3, 2, 0.3),
    ]


def test_lookup_key_with_null_labels_counts_as_mapped(spark, tables):
    data = tables(
        charges=[
            make_charge(leg_type="SEG1"),
            make_charge(item_nr=20, dest_country="DE", ship_point_type_raw=None),
        ],
        country_forecast=[{"country": "US"}],
        origin_forecast=[{"source_city": "SHENZHEN", "ship_point_type": "HUB"}],
        **hierarchy(("P1", "PRD_A"), ("P1", "PRD_A")),
    )
    assert collect_sorted_rows(audits.unmapped_lookup_values(spark, data)) == [
        ("carriers", "C1", None, 1, 10),
        ("country_forecast", "DE", None, 1, 10),
        ("origin_forecast", "SHENZHEN", "NULL", 1, 10),
        ("product_programs", "PRD_A", None, 2, 20),
    ]


def test_lookup_conflict_costs_include_compounded_join_fanout(spark, tables):
    """One item of 5 units and 10 dollars fans out to 2, then 6, then 12 rows."""
    data = tables(
        charges=[make_charge()],
        country_forecast=[{"country": "US"}] * 2,
        product_programs=[{"product_group": "PRD_A"}] * 2,
        **hierarchy(*[("P1", "PRD_A")] * 3),
    )
    assert collect_sorted_rows(audits.lookup_conflict_costs(spark, data)) == [
        ("country_forecast", "US", None, 2, 1, 5, 10),
        ("product_groups", "P1", None, 3, 1, 20, 40),
        ("product_programs", "PRD_A", None, 2, 1, 30, 60),
    ]


@pytest.mark.parametrize("data", ["rough_data", "sample_data"])
def test_lookup_conflict_costs_sum_to_report_excess(spark, request, data):
    data_dir = request.getfixturevalue(data)
    costs_df = audits.lookup_conflict_costs(spark, data_dir).selectExpr(
        "sum(excess_units)", "sum(excess_accrual_usd)"
    )
    excess_exprs = (
        "sum(base_units - item_units)",
        "sum(base_accrual_usd - item_accrual_usd)",
    )
    assert (
        costs_df.first()
        == audits.report_conservation(spark, data_dir).selectExpr(*excess_exprs).first()
        != (0, 0)
    )
