"""Hand-computed test cases and invariants for the item pivot and the freight report."""

from decimal import Decimal
from pathlib import Path

import pytest

from haulbook import FiscalQuarter, Locations, ReportConfig
from haulbook.config import LEGS
from haulbook.layout import REPORT_KEY, REPORT_SCHEMA
from haulbook.plans import items, reports, upkeep
from haulbook.plans.reports_sql import FREIGHT_REPORT_SQL
from haulbook.sources.conform import MissingColumnsError
from haulbook.sources.schemas import CHARGES, GROUP_MEMBERS
from tests.builders import (
    make_calendar,
    make_change,
    make_charge,
    hierarchy,
    in_quarter,
    write_file,
)
from tests.comparisons import assert_matches_sql, collect_sorted_rows
from tests.conftest import LARGE_DATA_SETTINGS

MAPPED_HUB = [
    {"source_city": "SHENZHEN", "ship_point_type": "HUB", "origin_fcst": "CN_HUB"}
]


def test_two_legs_without_reporting_flag_or_accrual_pivot_to_one_item(spark, tables):
    common = {"qty": 1, "accrual_cost_usd": None, "reporting_flag": "N"}
    legs = [
        make_charge(
            leg_type="FL",
            carrier_code="C2",
            carrier_type="",
            rated_cost_usd=0,
            billed_wt_kg=2.5,
            **common,
        ),
        make_charge(
            leg_type="SEG1",
            carrier_code="C0",
            rated_cost_usd=0.75,
            billed_wt_kg=3.25,
            **common,
        ),
    ]
    (item,) = items.delivery_items(spark, tables(charges=legs)).collect()
    assert (item.delivery_units, item.accrual_wt_kg, item.accrual_cost_total_usd) == (
        1,
        0,
        0,
    )
    assert (item.carrier_sg, item.carrier_lh, item.carrier_fl) == ("C0", None, "C2")
    assert (item.carrier_type_sg, item.carrier_type_lh, item.carrier_type_fl) == (
        "BULK",
        None,
        "",
    )
    assert (item.billed_wt_sg_kg, item.billed_wt_lh_kg, item.billed_wt_fl_kg) == (
        Decimal("3.25"),
        0,
        0,
    )
    assert (item.rated_cost_sg_usd, item.rated_cost_fl_usd) == (Decimal("0.75"), 0)


def test_duplicate_charge_adds_rated_weight_and_cost_but_not_units(spark, tables):
    result = items.delivery_items(
        spark, tables(charges=[make_charge(accrual_wt_kg=3)] * 2)
    )
    columns = (
        "delivery_units",
        "accrual_wt_kg",
        "rated_wt_fl_kg",
        "accrual_cost_fl_usd",
    )
    assert collect_sorted_rows(result, *columns) == [(5, 3, 4, 20)]


def test_later_line_haul_has_cost_but_no_carrier_and_unknown_legs_count_only_in_total(
    spark, tables
):
    result = items.delivery_items(
        spark,
        tables(charges=[make_charge(leg_type=leg) for leg in ("LH2", "LH4", None)]),
    )
    assert collect_sorted_rows(
        result, "carrier_lh", "accrual_cost_lh_usd", "accrual_cost_total_usd"
    ) == [(None, 10, 30)]


def test_leg_families_are_configurable(spark, tables):
    line_haul = LEGS.line_haul._replace(codes=("LH2", "LH4"), identity_code="LH4")
    data = tables(charges=[make_charge(leg_type=leg) for leg in ("LH2", "LH4")])
    result = items.delivery_items(
        spark, data, ReportConfig(legs=LEGS._replace(line_haul=line_haul))
    )
    assert collect_sorted_rows(result, "carrier_lh", "accrual_cost_lh_usd") == [
        ("C1", 20)
    ]


def test_attributes_are_normalized_after_aggregation_but_carrier_types_and_quarters_before(
    spark, tables
):
    rows = [
        make_charge(charter_deal_type="a", carrier_type="a", **in_quarter(-2)),
        make_charge(charter_deal_type="B", carrier_type="B", **in_quarter(-1)),
    ]
    result = items.delivery_items(spark, tables(charges=rows))
    columns = (
        "charter_deal_type",
        "carrier_type_fl",
        "fiscal_quarter",
        "fiscal_qtr_year",
    )
    assert collect_sorted_rows(result, *columns) == [("A", "B", "2026Q1", "Q4-2025")]


def test_scope_filters_drop_nulls_and_empty_report_preserves_schema(spark, tables):
    rows = [
        make_charge(**{name: None})
        for name in ("costed_flag", "direction", "delivery_type", "rolling_quarter")
    ]
    report = reports.freight_report(
        spark,
        tables(
            charges=[*rows, make_charge(**in_quarter(1)), make_charge(**in_quarter(-6))]
        ),
    )
    assert report.dtypes == [
        (field.name, field.dataType.simpleString()) for field in REPORT_SCHEMA
    ]
    assert (len(report.columns), len(REPORT_KEY), report.count()) == (54, 37, 0)


def test_duplicate_lookup_key_doubles_measures(spark, tables):
    data = tables(
        charges=[make_charge(leg_type="SEG1")],
        master_codes=[{"code": "C1", "code_set": "CARRIER"}] * 2,
    )
    assert collect_sorted_rows(
        reports.freight_report(spark, data), "known_carrier_flag", "delivery_units"
    ) == [(1, 10)]


def test_skewed_product_with_duplicate_memberships_avoids_join_fanout(spark, tables):
    """A row-level join would produce four hundred million rows."""
    copies = 20_000
    rows = [
        make_charge(item_nr=item_nr, accrual_cost_usd="0.000001")
        for item_nr in range(copies)
    ]
    report = reports.freight_report(
        spark, tables(charges=rows, **hierarchy(*[("P1", "PRD_Lamps")] * copies))
    )
    assert collect_sorted_rows(report, "delivery_units", "accrual_cost_total_usd") == [
        (5 * copies**2, 400)
    ]


def test_proxy_lines_copy_full_measures_and_aggregate_by_report_key(spark, tables):
    data = tables(
        charges=[
            make_charge(delivery_id=country, dest_region="EURO", dest_country=country)
            for country in ("DE", "FR", "SE")
        ],
        origin_forecast=MAPPED_HUB,
        proxy_countries=[
            {"from_country": "DE", "to_country": "CH", "to_region": "ALPS"},
            {"from_country": "FR", "to_country": "CH", "to_region": "ALPS"},
            {"from_country": "FR", "to_country": None, "to_region": None},
            {"from_country": "CH", "to_country": "LI", "to_region": "ALPS"},
        ],
        country_forecast=[
            {"country": country, "country_fcst": country, "dc_fcst": "DC_EU"}
            for country in ("DE", "FR")
        ],
    )
    columns = (
        "proxy_flag",
        "dest_country",
        "country_fcst",
        "dc_fcst",
        "delivery_units",
    )
    assert collect_sorted_rows(reports.freight_report(spark, data), *columns) == [
        (0, "DE", "DE", "DC_EU", 5),
        (0, "FR", "FR", "DC_EU", 5),
        (0, "SE", None, None, 5),
        (1, "CH", "ALPS", "DC_EU", 10),
        (1, None, None, "DC_EU", 5),
    ]


def test_excluded_group_is_dropped_only_with_case_insensitive_match(spark, tables):
    data = tables(
        charges=[make_charge(product_id=product) for product in ("P1", "P2", "P3")],
        **hierarchy(
            ("P1", "PRD_Software_Other"),
            ("P2", "PRD_Software_Other"),
            ("P2", "PRD_Lamps"),
        ),
    )
    columns = ("product_group", "delivery_units")
    report = reports.freight_report(spark, data)
    assert collect_sorted_rows(report, *columns) == [
        ("PRD_LAMPS", 5),
        ("PRD_SOFTWARE_OTHER", 10),
        (None, 5),
    ]
    assert collect_sorted_rows(
        reports.report_without_excluded_group(spark, data), *columns
    ) == [("PRD_LAMPS", 5), (None, 5)]


def test_pickup_units_require_store_and_exclude_null_or_placeholder_category(
    spark, tables
):
    rows = [
        make_charge(
            item_nr=item_nr,
            ship_point="R1",
            ship_point_type_raw=None,
            pickup_category=category,
        )
        for item_nr, category in enumerate(("PICKUP", "", "$NA", None))
    ]
    report = reports.freight_report(
        spark, tables(charges=[*rows, make_charge(pickup_category="LOCKER")])
    )
    expected = [("", 5), ("$NA", 0), ("LOCKER", 0), ("PICKUP", 5), (None, 0)]
    assert (
        collect_sorted_rows(report, "pickup_category", "retail_pickup_units")
        == expected
    )


def test_wider_scopes_include_stock_transfers_and_uncosted_freight(spark, tables):
    data = tables(
        charges=[
            make_charge(item_nr=1, direction="IB"),
            make_charge(item_nr=2, costed_flag=None),
        ]
    )
    columns = ("direction", "sto_type", "deployment_mix")
    inbound = ("IB", "STO", "OUTBOUND_BULK_RESELLER")
    assert collect_sorted_rows(reports.combined_report(spark, data), *columns) == [
        inbound
    ]
    assert collect_sorted_rows(reports.full_scope_report(spark, data), *columns) == [
        inbound,
        ("OB", "NON-STO", None),
    ]


def test_custom_reporting_window_ignores_stored_quarter_offsets(spark, tables):
    rows = [
        make_charge(item_nr=n, **{**in_quarter(n), "rolling_quarter": None})
        for n in (-8, -7, -2, -1)
    ]
    config = ReportConfig().with_scope(last_quarter=FiscalQuarter(2025, 4))
    result = items.delivery_items(spark, tables(charges=rows), config)
    assert collect_sorted_rows(result, "fiscal_quarter", "rolling_quarter") == [
        ("2024Q3", -5),
        ("2025Q4", 0),
    ]


def test_ship_point_backfill_from_site_master_is_opt_in(spark, tables):
    sites = [
        ("A", None, "OEM", "PLANT"),
        ("B", "Direct", None, "STORE"),
        ("C", "", "HUB", "DC"),
    ]
    data = tables(
        charges=[
            make_charge(delivery_id=code, ship_point=code, ship_point_type_raw=raw_type)
            for code, raw_type, _, _ in sites
        ],
        master_codes=[
            {
                "code": code,
                "code_set": "SHIP_POINT",
                "master_type": master_type,
                "origin_kind": origin_kind,
            }
            for code, _, master_type, origin_kind in sites
        ],
    )
    columns = ("ship_point", "ship_point_type", "deployment")
    default_report = reports.freight_report(spark, data)
    assert collect_sorted_rows(default_report, *columns) == [
        ("A", None, "FD"),
        ("B", "OEM", "DS"),
        ("C", "", "FD"),
    ]
    backfilled_report = reports.freight_report(
        spark, data, ReportConfig(backfill_ship_points=True)
    )
    assert collect_sorted_rows(backfilled_report, *columns) == [
        ("A", "OEM", "DS"),
        ("B", "RETAIL STORE", "DS"),
        ("C", "", "FD"),
    ]


def test_republishing_replaces_view(spark, tables):
    for units in (1, 2):
        reports.freight_report(
            spark, tables(charges=[make_charge(qty=units)]), view="published"
        )
        assert collect_sorted_rows(
            spark.sql("SELECT delivery_units FROM published")
        ) == [(units,)]


def test_report_reads_prepared_feed_from_view(spark, tables):
    data = tables(
        charge_feed=[make_change(1, qty=7), make_change(2, item_nr=20, delete_ind="D")],
        fiscal_calendar=make_calendar(),
    )
    upkeep.prepared_charges(spark, data, view="prepared")
    report = reports.freight_report(
        spark, Locations(data, {"charges": "table:prepared"})
    )
    assert collect_sorted_rows(report, "fiscal_quarter", "delivery_units") == [
        ("2026Q2", 7)
    ]


def test_report_is_independent_of_row_order_and_partitioning(spark, rough_data):
    spark.read.parquet(f"{rough_data}/charges.parquet").repartition(
        13
    ).createOrReplaceTempView("scattered")
    report = reports.freight_report(
        spark, Locations(rough_data, {"charges": "table:scattered"})
    )
    assert_matches_sql(report, rough_data, FREIGHT_REPORT_SQL)


@pytest.mark.parametrize(
    "limits",
    [{}, {"spark.sql.autoBroadcastJoinThreshold": -1}, LARGE_DATA_SETTINGS],
    ids=["small", "measured and broadcast", "shuffled"],
)
def test_published_view_reflects_newly_inserted_group_members(
    spark, tables, settings, limits
):
    settings(limits)
    data_dir = tables(
        charges=[make_charge(item_nr=n) for n in range(30)],
        **hierarchy(("P2", "PRD_A")),
    )
    spark.read.parquet(f"{data_dir}/group_members.parquet").write.mode(
        "overwrite"
    ).saveAsTable("live_members")
    reports.freight_report(
        spark,
        Locations(data_dir, {"group_members": "table:live_members"}),
        view="live_report",
    )
    assert collect_sorted_rows(
        spark.table("live_report"), "product_group", "delivery_units"
    ) == [(None, 150)]
    spark.sql(
        "INSERT INTO live_members (product_id, model, group_code, scope_id) VALUES ('P1', 'CURRENT', 'PRD_A', 1)"
    )
    assert collect_sorted_rows(
        spark.table("live_report"), "product_group", "delivery_units"
    ) == [("PRD_A", 150)]


def test_deployed_view_reflects_source_updates_and_survives_failed_deployment(
    spark, tables, tmp_path
):
    def query_from_new_session() -> list[tuple]:
        return collect_sorted_rows(
            spark.newSession().sql(
                "SELECT product_group, delivery_units FROM deployed.report"
            )
        )

    data_dir = tables(charges=[make_charge()], **hierarchy(("P2", "PRD_A")))
    for _ in range(2):
        reports.deploy_report_view(spark, data_dir, database="deployed", view="report")
    assert query_from_new_session() == [(None, 5)]

    invalid_file = write_file(
        tmp_path / "broken.parquet", CHARGES.only("delivery_id").schema, []
    )
    with pytest.raises(MissingColumnsError, match="item_nr"):
        reports.deploy_report_view(
            spark,
            Locations(data_dir, {"charges": invalid_file}),
            database="deployed",
            view="report",
        )
    write_file(
        Path(data_dir, "group_members.parquet"),
        GROUP_MEMBERS.schema,
        hierarchy(("P1", "PRD_A"))["group_members"],
    )
    write_file(Path(data_dir, "charges.parquet"), CHARGES.schema, [make_charge(qty=6)])
    assert query_from_new_session() == [("PRD_A", 6)]


def test_deployed_view_matches_report_with_custom_config(spark, rough_data):
    config = ReportConfig(
        backfill_ship_points=True,
        exclude_ignore_case=True,
        source_dataset="it's \\ new",
    ).with_scope(
        directions=("OB", "IB"),
        costed_only=False,
        quarters=3,
        last_quarter=FiscalQuarter(2026, 1),
    )
    deployed_rows = collect_sorted_rows(
        reports.deploy_report_view(spark, rough_data, config, view="wide")
    )
    assert deployed_rows and deployed_rows == collect_sorted_rows(
        reports.freight_report(spark, rough_data, config)
    )
