"""Tests that skew joins match regular joins and distribute hot keys across partitions."""

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from haulbook.operators.joins import skew_join, equi_join, filter_scan, join_lookup
from tests.builders import make_df
from tests.comparisons import (
    plan_nodes,
    get_formatted_plan,
    collect_sorted_rows,
    shuffled_columns,
)

JOIN_KEYS = ["a", "b"]


def make_skewed_df(
    spark, value_col: str, key_counts: dict[tuple, int], key_type: str = "long"
):
    """Build a DataFrame with the given row count per key, including many duplicates, plus random rare keys."""
    rng = random.Random(value_col)
    rare_key_rows = [(rng.choice("xyz"), rng.randrange(30), 0) for _ in range(60)]
    rows = [(*key, i % 2) for key, count in key_counts.items() for i in range(count)]
    return make_df(
        spark, f"a string, b {key_type}, {value_col} int", rows + rare_key_rows
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_equi_join_with_hot_keys_on_either_side(
    spark, as_if_huge, how, null_safe
):
    left = make_skewed_df(
        spark,
        "l",
        {
            ("left", 1): 90,
            ("right", 1): 2,
            ("both", 1): 25,
            ("alone", 1): 40,
            (None, 1): 30,
        },
    )
    right_counts = {
        ("left", 1): 2,
        ("right", 1): 90,
        ("both", 1): 30,
        ("unused", 1): 40,
        (None, 1): 35,
    }
    right = make_skewed_df(spark, "r", right_counts, key_type="int")
    joined_df = skew_join(left, [right], JOIN_KEYS, how, null_safe=null_safe)
    expected_df = equi_join(left, right, JOIN_KEYS, how, null_safe)
    assert "_salt" in get_formatted_plan(joined_df)
    assert joined_df.columns == expected_df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_skew_join_handles_different_hot_key_per_input(spark, as_if_huge):
    dfs = [
        make_skewed_df(
            spark, "first", {("one", 1): 50, ("two", 1): 2, ("three", 1): 1}
        ),
        make_skewed_df(spark, "second", {("one", 1): 2, ("two", 1): 50}),
        make_skewed_df(spark, "third", {("two", 1): 3, ("three", 1): 50}),
    ]
    expected_df = reduce(lambda left, right: left.join(right, JOIN_KEYS, "left"), dfs)
    assert collect_sorted_rows(
        skew_join(dfs[0], dfs[1:], JOIN_KEYS)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skew_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_huge, settings, hot_side
):
    settings({"spark.sql.adaptive.enabled": False})
    left, right = (
        make_skewed_df(spark, f"v{side}", {("hot", 1): 6000 if side == hot_side else 1})
        for side in (0, 1)
    )
    assert largest_task_share(left.join(right, JOIN_KEYS, "left")) > 0.9
    assert largest_task_share(skew_join(left, [right], JOIN_KEYS)) < 0.3


def test_salted_partitioning_is_independent_of_input_order(spark, as_if_huge, settings):
    """A task retried after executor loss may receive its input in a different order."""
    settings({"spark.sql.adaptive.enabled": False})
    rows = [("hot", 1, number % 50) for number in range(300)]

    def get_partition_assignments(input_rows: list[tuple]) -> list[tuple]:
        left = make_df(spark, "a string, b long, value int", input_rows).coalesce(1)
        joined_df = skew_join(
            left, [make_skewed_df(spark, "r", {("hot", 1): 1})], JOIN_KEYS
        )
        return collect_sorted_rows(joined_df.select("value", F.spark_partition_id()))

    assert get_partition_assignments(rows) == get_partition_assignments(
        random.Random(0).sample(rows, len(rows))
    )


def test_rows_with_unique_key_are_salted_without_sorting(spark, as_if_huge, settings):
    settings({"spark.sql.adaptive.enabled": False})
    facts_df = make_df(
        spark,
        "a string, b long, id int",
        [("hot", 1, number) for number in range(6000)],
    )
    joined_df = join_lookup(
        facts_df, make_skewed_df(spark, "r", {("hot", 1): 1}), JOIN_KEYS, row_key=["id"]
    )
    assert "monotonically_increasing_id" not in get_formatted_plan(joined_df)
    assert joined_df.count() == 6000
    assert largest_task_share(joined_df) < 0.3


def test_skew_join_handles_same_hot_key_in_three_inputs(spark, as_if_huge):
    counts_by_side = [
        {("hot", 1): 2},
        {("hot", 1): 9, ("part", 1): 30},
        {("hot", 1): 7},
        {("hot", 1): 5, ("part", 1): 30},
    ]
    dfs = [
        make_skewed_df(spark, f"v{side}", {("part", 1): side == 0} | key_counts)
        for side, key_counts in enumerate(counts_by_side)
    ]
    expected_df = reduce(lambda left, right: left.join(right, JOIN_KEYS, "left"), dfs)
    assert collect_sorted_rows(
        skew_join(dfs[0], dfs[1:], JOIN_KEYS)
    ) == collect_sorted_rows(expected_df)


def test_view_remains_correct_after_hot_key_is_removed_from_lookup(spark, as_if_huge):
    make_skewed_df(spark, "r", {("hot", 1): 90}).write.saveAsTable("changing_lookup")
    facts_df = make_skewed_df(spark, "l", {("hot", 1): 2})
    join_lookup(
        facts_df, spark.table("changing_lookup"), JOIN_KEYS
    ).createOrReplaceTempView("looked_up")
    spark.sql("INSERT OVERWRITE changing_lookup VALUES ('other', 1, 0)")
    assert collect_sorted_rows(spark.table("looked_up").filter("a = 'hot'")) == [
        ("hot", 1, 0, None),
        ("hot", 1, 1, None),
    ]


def test_skew_join_skips_salting_without_hot_keys(spark, as_if_huge):
    assert "_salt" not in get_formatted_plan(
        skew_join(
            make_skewed_df(spark, "l", {}), [make_skewed_df(spark, "r", {})], JOIN_KEYS
        )
    )


def test_lookup_is_broadcast_only_within_thresholds(spark, settings):
    facts_df = make_skewed_df(spark, "l", {})
    lookup_df = make_skewed_df(spark, "r", {})
    derived_lookup_df = lookup_df.join(make_skewed_df(spark, "s", {}), JOIN_KEYS)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def is_broadcast(df) -> bool:
        return bool(
            plan_nodes(join_lookup(facts_df, df, JOIN_KEYS), "BroadcastHashJoin")
        )

    settings({"spark.haulbook.join.broadcastBytes": "50k"})
    assert is_broadcast(lookup_df) and is_broadcast(derived_lookup_df)
    settings({"spark.haulbook.join.broadcastRows": 5})
    assert not is_broadcast(derived_lookup_df)
    settings({"spark.haulbook.join.broadcastBytes": 10})
    assert not is_broadcast(lookup_df)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_handle_lookup_too_large_to_broadcast(
    spark, as_if_huge, how, null_safe
):
    facts_df = make_skewed_df(
        spark,
        "l",
        {
            ("hot", 1): 90,
            (None, 1): 2,
            (None, None): 2,
            **{("x", n): 1 for n in range(500)},
        },
    )
    lookup_df = make_skewed_df(spark, "r", {("hot", 1): 1, (None, 1): 1})
    filtered_df = join_lookup(facts_df, lookup_df, JOIN_KEYS, how, null_safe=null_safe)
    assert "_salt" in get_formatted_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        equi_join(facts_df, lookup_df, JOIN_KEYS, how, null_safe)
    )


@pytest.mark.parametrize("how, null_safe", [("left_semi", False), ("left_anti", True)])
def test_filter_scan_with_many_keys_does_not_shuffle_value_columns(
    spark, tmp_path, as_if_many_keys, how, null_safe
):
    source_df = spark.range(10_000, numPartitions=2).selectExpr(
        "IF(id % 5 = 0, NULL, 'x') AS a", "id % 997 AS b", "id AS v"
    )
    source_df.write.option("parquet.page.row.count.limit", 100).parquet(
        str(tmp_path / "rows")
    )
    scan_df = spark.read.parquet(str(tmp_path / "rows"))
    keys_df = make_df(
        spark,
        "a string, b long",
        [(a, b) for a in ("x", "x", None) for b in range(0, 1200, 3)],
    )
    filtered_df = filter_scan(scan_df, keys_df, JOIN_KEYS, how, null_safe=null_safe)
    expected_df = equi_join(scan_df, keys_df, JOIN_KEYS, how, null_safe)
    assert "v" in shuffled_columns(expected_df) - shuffled_columns(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(filtered_df.filter("v > 3000")) == collect_sorted_rows(
        expected_df.filter("v > 3000")
    )


def test_int_and_long_join_keys_match(spark, as_if_huge):
    facts_df = make_skewed_df(spark, "l", {})
    lookup_df = make_skewed_df(spark, "r", {}, key_type="int")
    assert collect_sorted_rows(
        join_lookup(facts_df, lookup_df, JOIN_KEYS, "left_semi")
    ) == collect_sorted_rows(facts_df.join(lookup_df, JOIN_KEYS, "left_semi"))


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(
            make_skewed_df(spark, "l", {}),
            [make_skewed_df(spark, "r", {})],
            JOIN_KEYS,
            "full",
        )
