"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from haulbook import FiscalQuarter, Locations, ReportConfig
from haulbook.plans import analytics, items, migration, profiling, reports
from haulbook.sources.schemas import REPORT_CHARGES
from tests.builders import make_charge, make_charges_df
from tests.comparisons import plan_nodes


def find_table_scans(df, table: str) -> list[str]:
    return [
        scan for scan in plan_nodes(df, "Scan parquet") if f"/{table}.parquet" in scan
    ]


def find_shuffles_by_column(df, column: str) -> list[str]:
    return [
        exchange
        for exchange in plan_nodes(df, "Exchange")
        if f"hashpartitioning({column}#" in exchange
    ]


def columns_read(scan: str) -> set[str]:
    return set(re.findall(r"(\w+)#", re.search(r"Output .*", scan)[0]))


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )


def test_report_scans_charges_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_data
):
    (scan,) = find_table_scans(reports.freight_report(spark, sample_data), "charges")
    assert columns_read(scan) == set(REPORT_CHARGES.columns)
    pushed_filters = re.search(r"PushedFilters: .*", scan)[0]
    assert (
        "EqualTo(costed_flag,Y)" in pushed_filters
        and "EqualTo(direction,OB)" in pushed_filters
    )
    assert (
        "Not(In(delivery_type" in pushed_filters
        and "GreaterThanOrEqual(rolling_quarter,-5)" in pushed_filters
    )


def test_large_report_shuffles_freight_only_for_pivot_and_aggregation(
    spark, sample_data, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    report = reports.freight_report(spark, sample_data)
    pivot_shuffle, membership_shuffle, agg_shuffle = plan_nodes(report, "Exchange")
    assert (
        find_shuffles_by_column(report, "delivery_id"),
        find_shuffles_by_column(report, "direction"),
    ) == ([pivot_shuffle], [agg_shuffle])
    assert re.search(
        r"Input \[3\]: \[product_id\S+ product_group\S+ count", membership_shuffle
    )
    assert not plan_nodes(report, "SortMergeJoin")


def test_narrow_query_on_item_table_prunes_unused_columns(spark, sample_data):
    (scan,) = find_table_scans(
        analytics.store_pickup_units(spark, sample_data), "charges"
    )
    assert not [
        name
        for name in columns_read(scan)
        if name.endswith(("_kg", "_usd")) or name.startswith("carrier")
    ]


def test_pivot_partially_aggregates_before_its_only_shuffle(spark, sample_data):
    pivot_df = items.delivery_items(spark, sample_data)
    assert len(plan_nodes(pivot_df, "Exchange")) == 1
    assert "partial_max" in plan_nodes(pivot_df, r"\w*Aggregate")[0]


def test_charges_bucketed_by_delivery_are_pivoted_without_a_shuffle(spark):
    make_charges_df(spark, [make_charge()]).write.bucketBy(
        4, "delivery_id"
    ).saveAsTable("bucketed_charges")
    pivot_df = items.delivery_items(
        spark, Locations(tables={"charges": "table:bucketed_charges"})
    )
    assert not plan_nodes(pivot_df, "Exchange")


def test_custom_reporting_window_is_pushed_down_to_scan(spark, sample_data):
    config = ReportConfig().with_scope(last_quarter=FiscalQuarter(2026, 3))
    (scan,) = find_table_scans(
        items.delivery_items(spark, sample_data, config), "charges"
    )
    assert (
        "Or(StringContains(fiscal_year,2025),StringContains(fiscal_year,2026))" in scan
    )


def test_legacy_records_are_shuffled_once_per_type(spark, sample_data, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert len(plan_nodes(migration.legacy_items(spark, sample_data), "Exchange")) == 4


def test_all_string_columns_are_profiled_in_one_scan(spark, sample_data):
    assert (
        len(find_table_scans(profiling.column_profile(spark, sample_data), "charges"))
        == 1
    )
