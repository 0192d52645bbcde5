"""Tests for the cost and planning analyses, using hand-calculated expected values."""

from haulbook.plans import analytics
from tests.builders import make_charge, hierarchy, in_quarter
from tests.comparisons import collect_sorted_rows

# With its origin mapped, the default charge is international bulk freight and therefore eligible for proxy mapping.
MAPPED_HUB = [
    {"source_city": "SHENZHEN", "ship_point_type": "HUB", "origin_fcst": "CN_HUB"}
]
ONLINE = {"channel_desc": "Online:Online"}


def proxies(*edges: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"from_country": source, "to_country": target, "to_region": "R"}
        for source, target in edges
    ]


def test_leg_costs_use_max_quarter_label_per_item_and_count_units_once(spark, tables):
    leg_charges = [
        make_charge(leg_type=leg) for leg in ("LH1", "LH3", "FL", "FL", "XX", None)
    ]
    prior_quarter_charges = [
        make_charge(leg_type="SEG1", qty=7, **in_quarter(-1)),
        make_charge(item_nr=20, qty=None, **in_quarter(-1)),
    ]
    assert collect_sorted_rows(
        analytics.leg_cost_by_quarter(
            spark, tables(charges=leg_charges + prior_quarter_charges)
        )
    ) == [
        ("Q1-2026", 1, 0, 0, 0, 10, 10),
        ("Q2-2026", 1, 7, 10, 20, 20, 70),
    ]


def test_scorecard_compares_only_charges_with_both_costs(spark, tables):
    rows = [
        make_charge(),
        make_charge(accrual_cost_usd=None, rated_cost_usd=22),
        make_charge(carrier_code="C2", accrual_cost_usd=None, rated_cost_usd=10),
        make_charge(leg_type=None, rated_cost_usd=0),
    ]
    assert collect_sorted_rows(
        analytics.carrier_scorecard(spark, tables(charges=rows))
    ) == [
        ("Q2-2026", "fl", "C1", 2, 30, 10, 1.25, 0.75),
        ("Q2-2026", "fl", "C2", 1, 10, 0, None, 0.25),
        ("Q2-2026", "other", "C1", 1, 0, 10, None, None),
    ]


def test_top_lanes_returns_ten_and_breaks_ties_by_country_nulls_last(spark, tables):
    rows = [make_charge(dest_country=country) for country in (None, *"ABCDEFGHI")]
    rows += [make_charge(dest_country="Z", rated_wt_kg=0)] * 2
    assert collect_sorted_rows(analytics.top_lanes(spark, tables(charges=rows))) == [
        ("Q2-2026", 1, "CN", "Z", 16, 0, None),
        *(
            ("Q2-2026", rank, "CN", country, 8, 2, 4.0)
            for rank, country in enumerate("ABCDEFGHI", start=2)
        ),
    ]


def test_rollup_counts_distinct_deliveries_at_each_level(spark, tables):
    rows = [
        make_charge(),
        make_charge(),
        make_charge(item_nr=20, dest_region=" AMR", dest_country=None),
    ]
    assert collect_sorted_rows(
        analytics.freight_rollup(spark, tables(charges=rows))
    ) == [
        (0, None, None, None, 1, 10, 24, 30),
        (1, "Q2-2026", None, None, 1, 10, 24, 30),
        (2, "Q2-2026", "AMR", None, 1, 10, 24, 30),
        (3, "Q2-2026", "AMR", "US", 1, 5, 16, 20),
        (3, "Q2-2026", "AMR", None, 1, 5, 8, 10),
    ]


def test_charter_premium_is_relative_to_regular_linehaul_on_same_lane(spark, tables):
    charter_fields = {
        "leg_type": "LH1",
        "charter_flag": "y",
        "charter_deal_type": "spot",
        "rated_cost_usd": 24,
    }
    rows = [
        make_charge(**charter_fields),
        make_charge(**charter_fields, rated_wt_kg=0),
        make_charge(**charter_fields, dest_country="DE"),
        make_charge(leg_type="LH2"),
        make_charge(rated_cost_usd=1000),
    ]
    assert collect_sorted_rows(
        analytics.charter_premium(spark, tables(charges=rows))
    ) == [
        ("CN", "DE", "SPOT", 1, 12.0, None, None),
        ("CN", "US", "SPOT", 1, 12.0, 4.0, 3.0),
    ]


def test_store_pickups_include_empty_category_but_exclude_null_and_na(spark, tables):
    store_fields = {"ship_point": "R12", "ship_point_type_raw": None}
    rows = [
        make_charge(item_nr=n, pickup_category=category, **store_fields)
        for n, category in enumerate(("", "DESK", "$NA", None))
    ]
    rows += [
        make_charge(item_nr=9, ship_point="R12345", ship_point_type_raw=None),
        make_charge(pickup_category="DESK"),
        rows[0],
    ]
    assert collect_sorted_rows(
        analytics.store_pickup_units(spark, tables(charges=rows))
    ) == [("Q2-2026", "R12", 20, 10, 0.5)]


def test_mix_shares_include_null_route_label(spark, tables):
    rows = [make_charge(qty=3), make_charge(item_nr=20, qty=1, channel_desc="unknown")]
    assert collect_sorted_rows(
        analytics.deployment_mix_shares(spark, tables(charges=rows))
    ) == [
        ("2026Q2", None, None, "OUTBOUND_BULK_RESELLER", 3, 10, 0.75),
        ("2026Q2", None, None, None, 1, 10, 0.25),
    ]


def test_unit_cost_trend_does_not_compare_across_missing_quarters(spark, tables):
    rows = [
        make_charge(item_nr=offset, rated_cost_usd=cost, **in_quarter(offset))
        for offset, cost in ((-4, 5), (-1, 10), (0, 20))
    ]
    programs = [{"product_group": "PRD_A", "program_code": "X"}]
    data = tables(charges=rows, product_programs=programs, **hierarchy(("P1", "PRD_A")))
    assert collect_sorted_rows(analytics.program_unit_cost_trend(spark, data)) == [
        ("X", -4, 5, 5, 1.0, None, None),
        ("X", -1, 5, 10, 2.0, None, None),
        ("X", 0, 5, 20, 4.0, 2.0, 1.0),
    ]


def test_cost_bridge_splits_change_into_volume_mix_and_rate(spark, tables):
    """Units double from 20 to 40. All growth is online, where unit cost also rises from 3 to 4 dollars."""
    cases = [
        (-5, 10, 10, {}),
        (-5, 10, 30, ONLINE),
        (-1, 10, 10, {}),
        (-1, 30, 120, ONLINE),
        (0, 99, 99, {}),
    ]
    rows = [
        make_charge(
            item_nr=n, qty=units, rated_cost_usd=cost, **in_quarter(offset), **channel
        )
        for n, (offset, units, cost, channel) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        analytics.cost_change_bridge(spark, tables(charges=rows))
    ) == [
        ("OUTBOUND_BULK_ONLINE", 10, 30, 30, 120, 30.0, 30.0, 30.0),
        ("OUTBOUND_BULK_RESELLER", 10, 10, 10, 10, 10.0, -10.0, 0.0),
    ]


def test_stock_transfers_require_inbound_direction_and_exact_hub_type(spark, tables):
    rows = [
        make_charge(direction="IB", accrual_wt_kg=3),
        make_charge(direction="IB", accrual_wt_kg=3, leg_type="XX"),
        make_charge(item_nr=20, direction="IB", ship_point_type_raw="HUB-RETURN"),
        make_charge(item_nr=30),
    ]
    data = tables(charges=rows, country_forecast=[{"country": "US", "dc_fcst": "DC1"}])
    assert collect_sorted_rows(analytics.stock_transfer_flows(spark, data)) == [
        ("Q2-2026", "H1", "DC1", 5, 3, 8, 20)
    ]


def test_reattribution_follows_one_hop_and_counts_duplicate_mappings(spark, tables):
    rows = [
        make_charge(),
        make_charge(item_nr=20, carrier_type="Parcel"),
        make_charge(item_nr=30, dest_country="BR"),
    ]
    mappings = proxies(("US", "CA"), ("US", "CA"), ("US", None), ("CA", "MX"))
    data = tables(charges=rows, origin_forecast=MAPPED_HUB, proxy_countries=mappings)
    assert collect_sorted_rows(analytics.proxy_reattribution(spark, data)) == [
        ("Q2-2026", "US", "CA", "R", 10, 20),
        ("Q2-2026", "US", None, "R", 5, 10),
    ]


def test_proxy_chain_reach_finds_shortest_paths_in_cyclic_graph(spark, tables):
    mappings = proxies(
        ("US", "CA"),
        ("US", "CA"),
        ("CA", "MX"),
        ("MX", "BR"),
        ("CA", "BR"),
        ("BR", "US"),
        ("US", None),
    )
    data = tables(
        charges=[make_charge()], origin_forecast=MAPPED_HUB, proxy_countries=mappings
    )
    assert collect_sorted_rows(analytics.proxy_chain_reach(spark, data)) == [
        ("US", country, hops, 5, 10)
        for country, hops in (("BR", 2), ("CA", 1), ("MX", 2), ("US", 3))
    ]


def test_allocation_splits_cost_evenly_across_distinct_proxies(spark, tables):
    rows = [
        make_charge(accrual_cost_usd=30),
        make_charge(item_nr=20, carrier_type="Parcel"),
    ]
    mappings = proxies(
        ("US", "CA"),
        ("US", "CA"),
        ("US", "US"),
        ("US", "MX"),
        ("US", None),
        ("CA", "BR"),
    )
    data = tables(charges=rows, origin_forecast=MAPPED_HUB, proxy_countries=mappings)
    assert collect_sorted_rows(analytics.proxy_cost_allocation(spark, data)) == [
        ("Q2-2026", None, "CA", 0, 0, 10.0, 10.0),
        ("Q2-2026", None, "MX", 0, 0, 10.0, 10.0),
        ("Q2-2026", None, "US", 40, 30, 10.0, 20.0),
    ]
