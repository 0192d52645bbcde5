"""Validate every job that has an exact result against its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.plans import (
    analytics,
    audits,
    migration,
    profiling,
    reports,
    streams,
    upkeep,
)
from haulbook.plans.catalog import JOBS, MAIN_MODULES, discover_jobs
from tests.comparisons import assert_matches_sql, get_formatted_plan, sql_rows

JOBS_WITHOUT_SQL = {
    "approx_cost_per_kg_quantiles",
    "approx_distinct_shipments",
    "approx_frequent_products",
    "spot_check_sample",
    "reconciliation_root_causes",
    "pending_accrual_estimate",
    "ship_point_type_inference",
    "final_carrier_type_inference",
    "weekly_volume_forecast",
    "expected_cost_by_quarter",
    "fuel_surcharge_estimate",
}
JOBS_BY_DATA = {
    "rough_data": JOBS,
    "sample_data": discover_jobs(*MAIN_MODULES),
    "empty_data": discover_jobs(
        audits, profiling, migration, analytics, upkeep, streams
    ),
}
CASES = [
    (data, name)
    for data, jobs in JOBS_BY_DATA.items()
    for name in jobs
    if name not in JOBS_WITHOUT_SQL
]
FORBIDDEN_IN_PLANS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), f"{name.upper()}_SQL"
    )


def check_job(spark, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    plan = get_formatted_plan(result_df)
    assert not [operator for operator in FORBIDDEN_IN_PLANS if operator in plan]
    assert_matches_sql(result_df, folder, get_reference_sql(name))


@pytest.fixture(scope="class")
def outcomes(spark, request):
    """Run the selected cases concurrently in separate Spark sessions and yield their futures.

    Running one case at a time would leave most cores idle.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (data, name): pool.submit(
            check_job, spark.newSession(), name, request.getfixturevalue(data)
        )
        for data, name in ((case["data"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


class TestAgainstStatements:
    @pytest.mark.parametrize("data, name", CASES)
    def test_job(self, outcomes, data, name):
        outcomes[data, name].result()


def test_every_reference_query_returns_rows_on_rough_data(rough_data):
    assert [
        name
        for name in JOBS.keys() - JOBS_WITHOUT_SQL
        if not sql_rows(rough_data, get_reference_sql(name))
    ] == []


@pytest.mark.parametrize(
    "job",
    [
        reports.freight_report,
        migration.legacy_items,
        migration.legacy_report,
        audits.duplicate_charges,
        profiling.accrual_outliers,
        upkeep.merge_charge_feed,
    ],
)
def test_job_matches_reference_sql_without_broadcast_lookups(
    spark, rough_data, as_if_huge, job
):
    assert_matches_sql(
        job(spark, rough_data), rough_data, get_reference_sql(job.__name__)
    )


def test_sql_comparison_fails_on_mismatched_result(spark, rough_data):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            reports.combined_report(spark, rough_data),
            rough_data,
            get_reference_sql("freight_report"),
        )
