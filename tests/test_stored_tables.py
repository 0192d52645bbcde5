"""Test that stored tables commit atomically, keep edge-case values distinct and never delete files."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from haulbook.maintenance import keyed as keyed_tables
from haulbook.maintenance.keyed import KeyedTable
from haulbook.maintenance.quarters import (
    QuarterPartitionedTable,
    materialize_with_quarters,
)
from haulbook.sources.filesystem import Folder
from haulbook.sources.workspace import Scratch
from tests.builders import make_df
from tests.comparisons import (
    sort_rows,
    plan_nodes,
    collect_sorted_rows,
    sum_scan_metric,
    shuffled_columns,
)

QUARTER_SCHEMA = "fiscal_qtr_year string, value int"
KEYED_SCHEMA = "key string, value int"
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "$NA",
    "NULL",
    "null",
    "007",
    "~",
    "~41",
    "a/b=c%",
    "Ü",
    "__HIVE_DEFAULT_PARTITION__",
]


@pytest.fixture
def table(spark, tmp_path):
    return QuarterPartitionedTable(spark, str(tmp_path))


def test_edge_case_partitions_round_trip_and_can_be_overwritten_independently(
    spark, table
):
    table.restate(
        make_df(spark, QUARTER_SCHEMA, [(value, 1) for value in EDGE_CASE_VALUES])
    )
    assert table.read().dtypes == [("fiscal_qtr_year", "string"), ("value", "int")]
    expected = dict.fromkeys(EDGE_CASE_VALUES, 1)
    for partition_values in (EDGE_CASE_VALUES[::2], EDGE_CASE_VALUES[1::2]):
        table.restate(
            make_df(spark, QUARTER_SCHEMA, [(value, 2) for value in partition_values]),
            partition_values,
        )
        expected.update(dict.fromkeys(partition_values, 2))
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())


def test_filter_on_partition_column_prunes_partitions(spark, table):
    table.restate(make_df(spark, QUARTER_SCHEMA, [("a", 1), ("b", 2)]))
    table.publish("by_quarter", ["fiscal_qtr_year", "value"])
    for df in (table.read(), spark.newSession().table("by_quarter")):
        filtered_df = df.filter("fiscal_qtr_year = 'a'")
        assert collect_sorted_rows(filtered_df) == [("a", 1)]
        assert (
            sum_scan_metric(filtered_df, "numFiles"),
            sum_scan_metric(df, "numFiles"),
        ) == (1, 2)


@pytest.mark.parametrize(
    "labels", [[*EDGE_CASE_VALUES, "it's \\ `${x}`"], []], ids=["odd", "none"]
)
def test_publishing_to_catalog_preserves_partition_values(spark, table, labels):
    table.restate(make_df(spark, QUARTER_SCHEMA, [(label, 1) for label in labels]))
    table.publish("published.by_quarter", ["fiscal_qtr_year", "value"])
    published_df = spark.newSession().table("published.by_quarter")
    assert published_df.dtypes == table.read().dtypes and collect_sorted_rows(
        published_df
    ) == sort_rows((label, 1) for label in labels)


def test_restate_drops_old_partitions_without_deleting_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    table.restate(make_df(spark, QUARTER_SCHEMA, [("a", 1), ("b", 1)]))
    initial_partition_dirs = table.folders().values()
    table.restate(make_df(spark, QUARTER_SCHEMA, []), ["a"])
    assert collect_sorted_rows(table.read()) == [("b", 1)]
    assert [
        partition_dir in table.superseded() for partition_dir in initial_partition_dirs
    ] == [True, False]
    table.restate(make_df(spark, QUARTER_SCHEMA, []))
    assert collect_sorted_rows(table.read()) == [] and table.read().columns == [
        "fiscal_qtr_year",
        "value",
    ]
    assert collect_sorted_rows(table.read(table.version(1).parts)) == [
        ("a", 1),
        ("b", 1),
    ]
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.restate(make_df(spark, QUARTER_SCHEMA, [("a", 1)]))
    failing_expr = F.when(F.col("id") < 7, 2).otherwise(F.raise_error(F.lit("stopped")))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.restate(
            spark.range(8, numPartitions=8)
            .select(F.lit("a"), failing_expr)
            .toDF("fiscal_qtr_year", "value")
        )
    assert collect_sorted_rows(
        QuarterPartitionedTable(spark, table.location).read()
    ) == [("a", 1)]
    table.restate(table.read().withColumn("value", F.lit(3)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_committed_version_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first", "draft-a")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second", "draft-b")
    assert Path(tmp_path, "1.json").read_text() == "first"


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError, match="no table is stored"):
        table.read()


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], "value")
    for batch in (
        [("a", 2), (None, 1)],
        [("a", 1), ("b", 1)],
        [(None, 5)],
        [],
        [(None, 5)],
    ):
        keyed_table.upsert(make_df(spark, KEYED_SCHEMA, batch))
    assert collect_sorted_rows(keyed_table.read()) == [("a", 2), ("b", 1), (None, 5)]
    assert collect_sorted_rows(keyed_table.superseded_since(2)) == [(None, 1)]
    assert collect_sorted_rows(keyed_table.upserted_since(2)) == [(None, 5)]
    assert collect_sorted_rows(keyed_table.upserted_since(3)) == []


def test_upsert_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MAX_SMALL_FILES", 1)
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], "value")
    for key in "abc":
        keyed_table.upsert(make_df(spark, KEYED_SCHEMA, [(key, 1)]))
    assert len(keyed_table.read().inputFiles()) == 1 and collect_sorted_rows(
        keyed_table.read()
    ) == [("a", 1), ("b", 1), ("c", 1)]


def test_upsert_shuffles_once_and_superseded_rows_are_not_reshuffled(
    spark, tmp_path, as_if_many_keys, rewritten
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], "value")
    for batch in ([("a", 2), ("b", 1), (None, 1)], [("a", 1), ("c", 1), (None, 5)]):
        keyed_table.upsert(make_df(spark, KEYED_SCHEMA, batch))
    assert [len(plan_nodes(df, "Exchange")) for df in rewritten] == [1, 1]
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        (None, 5),
    ]
    superseded_df = keyed_table.superseded_since(1)
    assert "value" not in shuffled_columns(superseded_df)
    assert collect_sorted_rows(superseded_df) == [(None, 1)]


@pytest.mark.parametrize("limit", [3, 4])
def test_batch_statistics_are_collected_during_write(
    spark, tmp_path, as_if_many_keys, settings, collected, limit
):
    settings({"spark.haulbook.join.broadcastRows": limit})
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], "value")
    keyed_table.upsert(make_df(spark, KEYED_SCHEMA, [("a", 2), ("", 1), (None, 1)]))
    collected.clear()
    keyed_table.upsert(
        make_df(spark, KEYED_SCHEMA, [("a", 1), ("", 3), ("c", 1), (None, 5)])
    )
    superseded_df = keyed_table.superseded_since(1)
    # Expect only two collects: one finds the files to rewrite, the other lists the newly written files.
    assert [df.columns[0] for df in collected] == ["_file", "_file"]
    assert bool(plan_nodes(superseded_df, "SortMergeJoin")) == (limit < 4)
    assert collect_sorted_rows(superseded_df) == [("", 1), (None, 1)]


@pytest.mark.parametrize("labels", [[], [None], ["Q1-2026"], EDGE_CASE_VALUES])
def test_materialize_with_quarters_finds_quarters_without_rescanning(
    spark, collected, labels
):
    rows = [(label, 1) for label in labels] * 2
    with Scratch(spark, "test") as scratch:
        quarters, materialized_df = materialize_with_quarters(
            make_df(spark, QUARTER_SCHEMA, rows), scratch
        )
        assert not collected
        assert sort_rows(zip(quarters)) == sort_rows(
            zip(labels)
        ) and collect_sorted_rows(materialized_df) == sort_rows(rows)
