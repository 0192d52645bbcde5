"""Hand-computed test cases for the legacy model and its reconciliation with the new model."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from haulbook import FiscalQuarter, ReportConfig
from haulbook.layout import ITEM_MEASURES, LEGACY_REPORT_KEY, REPORT_SCHEMA
from haulbook.operators import reconcile
from haulbook.operators.crosswalk import group_crosswalk_families
from haulbook.operators.legacy import LEGACY_REPORT_DEFAULTS
from haulbook.operators.root_causes import reconciliation_root_causes
from haulbook.plans import migration
from haulbook.plans.migration_sql import COMPARE_BY_QUARTER_SQL
from haulbook.sources.conform import conform_schema
from tests.builders import (
    make_calendar,
    make_charge,
    quarter_start_date,
    make_df,
    hierarchy,
    with_legacy_hierarchy,
)
from tests.comparisons import get_formatted_plan, collect_sorted_rows, sql_rows

COSTED_LINES_SCHEMA = "delivery_id string, item_nr long, country string, channel string, cost decimal(38,6)"


def make_legacy_record(record_type: str, **values) -> dict:
    return {"delivery_id": "D1", "item_nr": 10, "record_type": record_type, **values}


def make_attribute_record(offset: int = 0, **values) -> dict:
    return make_legacy_record(
        "ATTR",
        costed_flag="Y",
        delivery_type="STD",
        ship_date=quarter_start_date(offset),
        **values,
    )


def test_duplicate_records_multiply_report_totals_without_join_fanout(spark, tables):
    """Materializing the Cartesian product would produce eight billion rows."""
    copies = 2000
    measures = [
        make_legacy_record("COST", qty=1),
        make_legacy_record("ACCRUAL", accrual_cost_total_usd="0.000001"),
        make_legacy_record("WEIGHT", rated_wt_fl_kg=1000),
    ]
    data = tables(
        legacy_records=[make_attribute_record(), *measures * copies],
        fiscal_calendar=make_calendar(),
    )
    totals = collect_sorted_rows(
        migration.legacy_report(spark, data),
        "delivery_units",
        "accrual_cost_total_usd",
        "rated_wt_fl_kg",
    )
    assert totals == [(copies**3, copies**3 * Decimal("0.000001"), copies**3 * 1000)]


def test_legacy_report_window_ends_at_as_of_quarter(spark, tables):
    data = tables(
        legacy_records=[make_attribute_record(offset) for offset in (-6, -5, 0, 1)],
        fiscal_calendar=make_calendar(),
    )
    assert collect_sorted_rows(
        migration.legacy_report(spark, data), "fiscal_quarter"
    ) == [("2025Q1",), ("2026Q2",)]
    migration.legacy_report(
        spark, data, ReportConfig(as_of=FiscalQuarter(2026, 3)), view="later"
    )
    assert collect_sorted_rows(spark.table("later"), "fiscal_quarter") == [
        ("2026Q2",),
        ("2026Q3",),
    ]
    assert len(spark.table("later").columns) == 42


def test_conform_schema_is_idempotent(spark, rough_data):
    conformed_df = migration.conform_legacy_report(spark, rough_data)
    assert collect_sorted_rows(
        conform_schema(conformed_df, REPORT_SCHEMA, defaults=LEGACY_REPORT_DEFAULTS)
    ) == collect_sorted_rows(conformed_df)


def test_compare_by_quarter_avoids_join_fanout(spark):
    schema = "fiscal_qtr_year string, delivery_units long, accrual_cost_total_usd decimal(38,6)"
    old_df = make_df(spark, schema, [("Q1", 1, 1), ("Q1", 2, 1), (None, 7, 0)])
    new_df = make_df(spark, schema, [(None, 8, 0), ("Q2", 4, 2), *[("Q1", 1, 1)] * 3])
    comparison = [
        tuple(row) for row in reconcile.compare_by_quarter(old_df, new_df).collect()
    ]
    assert comparison == [
        ("Q1", 3, 3, 2, 3),
        ("Q2", None, 4, None, 2),
        (None, 7, 8, 0, 0),
    ]


def test_fuel_check_tolerances_are_inclusive(spark, tables):
    cases = {
        "same": ("10.01", 1),
        "plus_fuel": ("10.99", 1),
        "other": ("10.011", 1),
        "too_little_fuel": (10, "0.02"),
    }
    data = tables(
        charges=[
            make_charge(delivery_id=name, accrual_cost_usd=new_accrual)
            for name, (new_accrual, _) in cases.items()
        ],
        legacy_records=[
            make_legacy_record(
                record_type,
                delivery_id=name,
                accrual_cost_total_usd=10,
                fuel_surcharge_usd=fuel,
            )
            for name, (_, fuel) in cases.items()
            for record_type in ("ACCRUAL", "COST")
        ],
    )
    verdicts = collect_sorted_rows(
        migration.fuel_inclusion_check(spark, data), "verdict", "new_accrual_usd"
    )
    assert verdicts == [
        (name, Decimal(cases[name][0])) for name in ("other", "plus_fuel", "same")
    ]


def test_crosswalk_links_groups_only_by_non_null_product_id(spark):
    schema = "product_id string, product_group string"
    legacy_df = make_df(
        spark, schema, [("P1", "A"), ("P2", "B"), (None, "C"), ("P3", "D:x")]
    )
    current_df = make_df(
        spark, schema, [("P1", "Z"), ("P2", "Z"), ("P2", "Z"), (None, "C")]
    )
    assert collect_sorted_rows(group_crosswalk_families(legacy_df, current_df)) == [
        ("CURRENT", "C", "CURRENT:C", 1, 0),
        ("CURRENT", "Z", "CURRENT:Z", 3, 2),
        ("LEGACY", "A", "CURRENT:Z", 3, 2),
        ("LEGACY", "B", "CURRENT:Z", 3, 2),
        ("LEGACY", "C", "LEGACY:C", 1, 0),
        ("LEGACY", "D:x", "LEGACY:D:x", 1, 1),
    ]


def make_country_channel_lines() -> list[tuple]:
    segments = product(("US", "DE", "JP", "BR", None), ("ONLINE", "RETAIL", "RESELLER"))
    return [
        ("D1", item_nr, country, channel, 100)
        for item_nr, (country, channel) in enumerate(segments)
    ]


def find_root_causes(spark, old_rows: list[tuple], new_rows: list[tuple]):
    return reconciliation_root_causes(
        make_df(spark, COSTED_LINES_SCHEMA, old_rows),
        make_df(spark, COSTED_LINES_SCHEMA, new_rows),
        ["country", "channel"],
        "cost",
    )


def test_root_causes_detect_injected_gaps_and_ignore_renamed_values(spark):
    old_rows = make_country_channel_lines()
    renamed = [
        (*key, "XX" if country == "US" else country, channel, cost)
        for *key, country, channel, cost in old_rows
    ]
    duplicates = [row for row in old_rows if row[2] is None]
    new_rows = [*renamed, *duplicates, ("D2", 1, "DE", "RETAIL", 700)]
    assert collect_sorted_rows(
        find_root_causes(spark, old_rows, new_rows),
        "cause_nr",
        "cause",
        "gap_usd",
        "cumulative_share",
    ) == [
        (1, "country = 'DE' and channel = 'RETAIL'", 700, 0.7),
        (2, "country is null", 300, 1.0),
        (3, "everything else", 0, 1.0),
    ]


@pytest.mark.parametrize(
    "planted",
    [
        ["carrier_fl"],
        ["delivery_type"],
        ["charter_flag", "ship_point", "shipment_mode"],
    ],
    ids="+".join,
)
def test_root_cause_is_detected_on_any_shared_dimensions(spark, planted):
    dimension_cols = (
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(3)).cast("string").alias(name)
        for name in LEGACY_REPORT_KEY
    )
    lines_df = spark.range(1500).select(
        F.lit("D1").alias("delivery_id"), F.col("id").alias("item_nr"), *dimension_cols
    )
    conditions = [f"{name} = '1'" for name in planted]
    old_df, new_df = (
        lines_df.selectExpr(
            "*", f"IF({' AND '.join(conditions)}, {cost}, 10) AS accrual_cost_total_usd"
        )
        for cost in (10, 30)
    )
    cause, remainder = (
        reconciliation_root_causes(old_df, new_df).orderBy("cause_nr").collect()
    )
    assert sorted(cause.cause.split(" and ")) == conditions and remainder.gap_usd == 0


def test_skewed_item_fanout_is_distributed_across_partitions(spark, tables):
    duplicates = [
        make_legacy_record("COST", qty=1),
        make_legacy_record("ACCRUAL", accrual_wt_kg=1),
        make_legacy_record("WEIGHT", rated_wt_fl_kg=1),
    ] * 200
    items_df = migration.legacy_items(
        spark, tables(legacy_records=[make_attribute_record(), *duplicates])
    )
    partition_counts = [
        row["count"]
        for row in items_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 200**3 and max(partition_counts) <= 0.3 * sum(
        partition_counts
    )


def test_root_causes_explain_negative_gaps(spark):
    old_rows = make_country_channel_lines()
    causes_df = find_root_causes(
        spark, old_rows, [row for row in old_rows if row[3] != "ONLINE"]
    )
    assert collect_sorted_rows(causes_df, "cause", "gap_usd", "gap_share")[0] == (
        "channel = 'ONLINE'",
        -500,
        1.0,
    )


def test_identical_or_empty_inputs_have_no_root_causes(spark):
    causes_df = find_root_causes(
        spark, make_country_channel_lines(), make_country_channel_lines()
    )
    assert collect_sorted_rows(causes_df, "cause", "gap_share") == [
        ("everything else", None)
    ]
    assert collect_sorted_rows(find_root_causes(spark, [], [])) == []


def test_root_causes_explain_most_of_the_gap_between_reports(spark, sample_data):
    *causes, remainder = (
        migration.reconciliation_root_causes(spark, sample_data)
        .orderBy("cause_nr")
        .collect()
    )
    total_gap_sql = f"SELECT sum(new_accrual_usd) - sum(old_accrual_usd) FROM ({COMPARE_BY_QUARTER_SQL})"
    ((total_gap,),) = sql_rows(sample_data, total_gap_sql)
    assert sum(row.gap_usd for row in causes) + remainder.gap_usd == total_gap
    assert remainder.cumulative_share == pytest.approx(1)
    assert abs(remainder.gap_share) < 0.25


def test_item_reconciliation_assigns_first_matching_status(spark, tables):
    def make_item_records(item_nr: int, qty: int, accrual: str) -> list[dict]:
        measures = [
            make_legacy_record("COST", qty=qty),
            make_legacy_record("ACCRUAL", accrual_cost_total_usd=accrual),
        ]
        return [
            row | {"item_nr": item_nr} for row in (make_attribute_record(), *measures)
        ]

    records = [
        *make_item_records(1, 5, "10.01"),
        *make_item_records(2, 5, "10.02"),
        *make_item_records(3, 4, "99"),
        make_attribute_record(item_nr=4),
    ]
    charges = [make_charge(item_nr=n) for n in (1, 2, 3, 5)]
    data = tables(
        charges=charges, legacy_records=records, fiscal_calendar=make_calendar()
    )
    assert collect_sorted_rows(migration.item_reconciliation(spark, data)) == [
        ("D1", 1, 5, 5, Decimal("10.01"), 10, "match"),
        ("D1", 2, 5, 5, Decimal("10.02"), 10, "cost_differs"),
        ("D1", 3, 4, 5, 99, 10, "units_differ"),
        ("D1", 4, 0, None, 0, None, "old_only"),
        ("D1", 5, None, 5, None, 10, "new_only"),
    ]


def test_store_defined_only_in_site_master_is_flagged_as_reclassified(spark, tables):
    sites = [("H1", "HUB", "DC"), ("S1", "DIRECT", "STORE")]
    data = tables(
        charges=[
            make_charge(),
            make_charge(item_nr=20, ship_point="S1", ship_point_type_raw="DIRECT"),
            make_charge(item_nr=30),
        ],
        legacy_records=[make_attribute_record(ship_point="H1")] * 2
        + [make_attribute_record(item_nr=20, ship_point="S1")],
        master_codes=[
            {
                "code": code,
                "code_set": "SHIP_POINT",
                "master_type": master_type,
                "origin_kind": origin_kind,
            }
            for code, master_type, origin_kind in sites
        ],
    )
    assert collect_sorted_rows(migration.classification_changes(spark, data)) == [
        ("HUB", "FD", "HUB", "FD", 1, False),
        ("RETAIL STORE", "DS", "OEM", "DS", 1, True),
    ]


def test_hierarchy_comparison_preserves_duplicates(spark, tables):
    current = hierarchy(*[("P1", "PRD_A")] * 3, (None, "PRD_A"))
    data = tables(
        **with_legacy_hierarchy(
            current, ("P1", "PRD_a"), (None, "PRD_a"), ("P2", "PRD_B")
        )
    )
    assert collect_sorted_rows(migration.compare_product_groups(spark, data)) == [
        *[("current_only", "P1", "PRD_A")] * 2,
        ("legacy_only", "P2", "PRD_B"),
    ]


def test_leg_family_becomes_charge_for_any_non_null_value_including_zero(spark, tables):
    records = [
        make_attribute_record(carrier_fl="C1"),
        make_legacy_record("COST", qty=5, rated_cost_sg_usd=0, fuel_surcharge_usd=1),
        make_legacy_record("ACCRUAL", billed_wt_sg_kg=3, billed_wt_fl_kg=2),
    ]
    columns = (
        "leg_type",
        "carrier_code",
        "qty",
        "billed_wt_kg",
        "billed_final_wt_kg",
        "rated_cost_usd",
    )
    charges_df = migration.legacy_to_charges(spark, tables(legacy_records=records))
    assert collect_sorted_rows(charges_df, *columns) == [
        ("FL", "C1", 5, 2, 2, None),
        ("SEG1", None, 5, 3, None, 0),
    ]


def test_parity_compares_code_sets_and_sums_on_matched_lines(spark, tables):
    records = [
        make_attribute_record(
            dest_country=country, source_country="CN", charter_flag="Y"
        )
        for country in ("US", None)
    ]
    records += [
        make_legacy_record(
            "COST", qty=3, rated_cost_fl_usd="4.005", fuel_surcharge_usd=1
        ),
        make_attribute_record(item_nr=99),
    ]
    data = tables(
        charges=[make_charge(po_type=""), make_charge(item_nr=20)],
        legacy_records=records,
        fiscal_calendar=make_calendar(),
    )
    parity_by_column = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_rows(
            migration.column_map_parity(spark, data)
        )
    }
    assert len(parity_by_column) == 42
    assert parity_by_column["source_country"] == (1, 0, 0, None, None)
    assert parity_by_column["dest_country"] == (1, 1, 0, None, None)
    assert (
        parity_by_column["charter_flag"]
        == parity_by_column["po_type"]
        == (1, 1, 1, None, None)
    )
    assert parity_by_column["delivery_units"] == (1, 1, 0, 6, 5)
    assert parity_by_column["rated_cost_fl_usd"] == (1, 0, 0, Decimal("8.01"), 8)
    assert parity_by_column["fuel_surcharge_usd"] == (1, 1, 1, 2, 0)


def make_parity_lines(spark, *rows):
    """Build report lines from (delivery ID, country, units) tuples, with nulls in the other report columns."""
    base_df = make_df(
        spark,
        "delivery_id string, dest_country string, delivery_units long",
        list(rows),
    )
    null_dimensions = {
        name: F.lit(None).cast("string")
        for name in LEGACY_REPORT_KEY
        if name not in base_df.columns
    }
    null_measures = {
        name: F.lit(None).cast("decimal(38,6)")
        for name in ITEM_MEASURES
        if name not in base_df.columns
    }
    return base_df.withColumns(
        {"item_nr": F.lit(10), **null_dimensions, **null_measures}
    )


def test_parity_plan_has_one_collect_set_per_dimension_after_sums(spark):
    lines_df = make_parity_lines(spark, ("D1", "US", 1))
    plan = get_formatted_plan(reconcile.column_map_parity(lines_df, lines_df))
    partial_agg = next(
        line for line in plan.splitlines() if "partial_collect_set(" in line
    )
    assert partial_agg.count("partial_collect_set(") == len(LEGACY_REPORT_KEY)
    assert partial_agg.rindex("partial_sum(") < partial_agg.index(
        "partial_collect_set("
    )


def test_parity_distinguishes_sides_and_handles_nulls_blanks_and_duplicates(spark):
    countries = {
        "same": (["US", "CA", "MX", "US"], ["MX", "US", "CA"]),
        "middle": (["CA", "MX", "US"], ["CA", "US"]),
        "side names": (["new", "old"], ["old", "new"]),
        "swapped": (["new"], ["old"]),
        "blanked": ([None], [""]),
        "mark": ([""], ["="]),
        "old only": (["US"], []),
        None: (["US"], [None, None]),
    }
    old_df, new_df = (
        make_parity_lines(
            spark,
            *(
                (delivery_id, code, 1)
                for delivery_id, codes in countries.items()
                for code in codes[side]
            ),
        )
        for side in (0, 1)
    )
    parity_by_column = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_rows(
            reconcile.column_map_parity(old_df, new_df)
        )
    }
    assert parity_by_column["dest_country"] == (7, 5, 2, None, None)
    assert parity_by_column["po_type"] == (7, 0, 0, None, None)
    assert parity_by_column["delivery_units"] == (7, 3, 0, 13, 12)
    assert set(
        collect_sorted_rows(
            reconcile.column_map_parity(old_df, new_df.limit(0)), "compared_items"
        )
    ) == {(0,)}
