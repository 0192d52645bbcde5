"""Test that scan and post-shuffle tasks process a bounded number of rows regardless of table size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulbook import Locations
from haulbook.operators import pivot
from haulbook.plans import items, items_sql, migration, migration_sql
from haulbook.sources import splits
from haulbook.sources.sizes import input_bytes
from tests.comparisons import assert_matches_sql, assert_same_rows, sort_rows, sql_rows

FILE_COUNT = 16
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(autouse=True)
def usual_shuffles(spark, settings):
    """Start each test with Spark's default AQE partition sizing and revert any changes a job makes to it."""
    settings(
        {
            INITIAL_PARTITIONS_SETTING: spark.conf.get("spark.sql.shuffle.partitions"),
            ADVISORY_BYTES_SETTING: "64m",
        }
    )
    spark.conf.unset(INITIAL_PARTITIONS_SETTING)


def assert_read_in_small_tasks(
    spark, settings, data_dir: str, tmp_dir, table_name: str, job, sql: str
) -> None:
    """Assert that the job matches its reference SQL and has a stage with at least one task per input file.

    On a single core, Spark would otherwise pack all files into one task, although each already holds
    the target number of rows per task.
    """
    source_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    table_path = str(tmp_dir / table_name)
    source_df.repartition(FILE_COUNT).write.parquet(table_path)
    settings(
        {"spark.sql.files.minPartitionNum": 1, "spark.sql.files.openCostInBytes": "4k"}
    )
    settings({"spark.haulbook.scan.rowsPerTask": source_df.count() // FILE_COUNT})
    result_df = job(spark, Locations(data_dir, {table_name: table_path}))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", table_path)
    try:
        assert_matches_sql(result_df, data_dir, sql)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(table_path)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        >= FILE_COUNT
    )


def assert_aggregated_in_small_tasks(
    spark,
    settings,
    data_dir: str,
    tmp_dir,
    table_name: str,
    job,
    sql: str,
    shuffle_partitions: int,
):
    """Assert that the job matches its reference SQL and produces no oversized output partition.

    Spark would otherwise send all shuffled rows to one task, either because there are too few shuffle
    partitions or because AQE coalesces them.
    """
    source_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    table_path = str(tmp_dir / table_name)
    source_df.repartition(FILE_COUNT).write.parquet(table_path)
    settings(
        {"spark.sql.files.minPartitionNum": 1, "spark.sql.files.openCostInBytes": "4k"}
    )
    settings(
        {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.parallelismFirst": False})
    settings(
        {
            "spark.haulbook.scan.rowsPerTask": source_df.count() // FILE_COUNT,
            "spark.haulbook.shuffle.bytesPerTask": "1k",
        }
    )
    result_rows = (
        job(spark, Locations(data_dir, {table_name: table_path}))
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        sort_rows(row[:-1] for row in result_rows), sql_rows(data_dir, sql)
    )
    assert (
        max(Counter(row[-1] for row in result_rows).values())
        <= 3 * len(result_rows) / FILE_COUNT
    )


def test_conform_legacy_report_limits_rows_per_scan_task(
    spark, settings, rough_data, tmp_path
):
    job = migration.conform_legacy_report
    sql = migration_sql.CONFORM_LEGACY_REPORT_SQL
    assert_read_in_small_tasks(
        spark, settings, rough_data, tmp_path, "legacy_records", job, sql
    )


def test_legacy_report_limits_rows_per_scan_task(spark, settings, rough_data, tmp_path):
    job = migration.legacy_report
    sql = migration_sql.LEGACY_REPORT_SQL
    assert_read_in_small_tasks(
        spark, settings, rough_data, tmp_path, "legacy_records", job, sql
    )


def test_pivot_limits_rows_per_scan_task(spark, settings, rough_data, tmp_path):
    job = items.delivery_items
    sql = items_sql.DELIVERY_ITEMS_SQL
    assert_read_in_small_tasks(
        spark, settings, rough_data, tmp_path, "charges", job, sql
    )


@pytest.mark.parametrize("partitions", [1, 2 * FILE_COUNT])
def test_legacy_report_limits_rows_per_shuffle_partition(
    spark, settings, rough_data, tmp_path, partitions
):
    job = migration.legacy_report
    sql = migration_sql.LEGACY_REPORT_SQL
    assert_aggregated_in_small_tasks(
        spark, settings, rough_data, tmp_path, "legacy_records", job, sql, partitions
    )


@pytest.mark.parametrize("partitions", [1, 2 * FILE_COUNT])
def test_pivot_limits_rows_per_shuffle_partition(
    spark, settings, rough_data, tmp_path, partitions
):
    job = items.delivery_items
    sql = items_sql.DELIVERY_ITEMS_SQL
    assert_aggregated_in_small_tasks(
        spark, settings, rough_data, tmp_path, "charges", job, sql, partitions
    )


def test_pivot_partition_count_scales_with_catalog_table_size(
    spark, settings, rough_data
):
    spark.read.parquet(f"{rough_data}/charges.parquet").write.saveAsTable(
        "growing_charges"
    )
    settings(
        {
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.maxPartitionBytes": "4k",
        }
    )
    settings(
        {"spark.sql.shuffle.partitions": 1, "spark.haulbook.shuffle.bytesPerTask": "1k"}
    )
    charges_df = spark.table("growing_charges")
    pivot.delivery_items(charges_df)
    baseline_partitions = int(spark.conf.get(INITIAL_PARTITIONS_SETTING))
    pivot.delivery_items(charges_df.union(charges_df))
    assert baseline_partitions > 1 and int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING)
    ) in (2 * baseline_partitions - 1, 2 * baseline_partitions)


def test_pivot_ignores_size_estimate_of_checkpointed_join(spark, settings, rough_data):
    settings({"spark.sql.shuffle.partitions": 1})
    charges_df = spark.read.parquet(f"{rough_data}/charges.parquet")
    joined_df = charges_df.join(
        charges_df.select("delivery_id"), "delivery_id"
    ).localCheckpoint(eager=False)
    assert input_bytes(joined_df) > 100 * input_bytes(charges_df)
    settings({"spark.haulbook.shuffle.bytesPerTask": input_bytes(charges_df)})
    pivot.delivery_items(joined_df)
    assert (
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None),
        spark.conf.get(ADVISORY_BYTES_SETTING),
    ) == (None, "64m")


def test_shuffle_settings_are_unchanged_for_small_unknown_size_or_streaming_inputs(
    spark, settings, rough_data
):
    settings({"spark.sql.shuffle.partitions": 1})
    small_df = spark.read.parquet(f"{rough_data}/charges.parquet")
    for df in (
        small_df,
        spark.createDataFrame(small_df.rdd, small_df.schema),
        spark.readStream.format("rate").load(),
    ):
        splits.limit_shuffled_rows_per_task(df)
    assert (
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None),
        spark.conf.get(ADVISORY_BYTES_SETTING),
    ) == (None, "64m")


def test_existing_finer_shuffle_partitioning_is_preserved(spark, settings, rough_data):
    settings(
        {
            INITIAL_PARTITIONS_SETTING: 5000,
            ADVISORY_BYTES_SETTING: 100,
            "spark.haulbook.shuffle.bytesPerTask": "1k",
        }
    )
    splits.limit_shuffled_rows_per_task(
        spark.read.parquet(f"{rough_data}/charges.parquet")
    )
    assert (
        spark.conf.get(INITIAL_PARTITIONS_SETTING),
        spark.conf.get(ADVISORY_BYTES_SETTING),
    ) == ("5000", "100")
