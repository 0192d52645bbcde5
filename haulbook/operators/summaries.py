"""Generic DataFrame helpers for data quality checks and profiling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns, including nulls."""
    return df.select(*columns).distinct()


def count_rows(df: DataFrame, keys: Sequence[str] = (), name: str = "cnt") -> DataFrame:
    """Count rows per key, or overall if no keys are given."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_distinct_values(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "cnt"
) -> DataFrame:
    """Return the exact count of distinct non-null values per key, or overall if no keys are given."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def groups_having(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    predicate: Column | str,
) -> DataFrame:
    """Aggregate by key and keep the groups that satisfy the predicate, like SQL ``HAVING``."""
    return df.groupBy(*keys).agg(*aggregates).filter(predicate)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``."""
    return groups_having(df, keys, [F.count("*").alias("row_count")], "row_count > 1")


def repeated_value_conflicts(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "variants"
) -> DataFrame:
    """Return the keys with conflicting values in a column that should be constant per key. Nulls are ignored."""
    return count_distinct_values(df, keys, column, name).filter(F.col(name) > 1)


def list_distinct(column: Column | str, separator: str) -> Column:
    """Aggregate a group's distinct values into a sorted, delimited string, or null if there are none.

    The values are held in memory, so use this only on low-cardinality columns, such as legs or carriers.
    """
    values = F.array_sort(F.collect_set(column))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def sort_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by the given columns in ascending order, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, columns))


def sort_by_frequency(df: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Sort by count in descending order, breaking ties by the remaining columns."""
    return df.orderBy(
        F.desc(count_col),
        *(F.asc_nulls_last(name) for name in df.columns if name != count_col)
    )


def limit_violations(
    violations: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` violations, sorted by key so the result is deterministic."""
    return sort_by_key(violations, keys).limit(limit)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_metrics(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "label"
) -> DataFrame:
    """Union the DataFrames, adding a leading column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
