"""Helpers for comparing results, checking them against DuckDB and inspecting query plans."""

import math
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from haulbook.sources.schemas import ALL_TABLES

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sql_relation(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection.sql(sql)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return sort_rows(sql_relation(folder, sql).fetchall())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` matches a DuckDB query: same column names and types in order, same rows in any order."""
    expected = sql_relation(folder, sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_sorted_rows(df), sort_rows(expected.fetchall()))


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``, fetched from the JVM because threads share stdout."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def plan_nodes(df: DataFrame, prefix: str) -> list[str]:
    """Return the details of each physical plan node whose name starts with ``prefix``."""
    return re.findall(
        rf"^\(\d+\) {prefix}.*?(?=\n\n)",
        get_formatted_plan(df),
        re.MULTILINE | re.DOTALL,
    )


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that pass through any shuffle in the plan."""
    return {
        name
        for exchange in plan_nodes(df, "Exchange")
        for name in re.findall(r"(\w+)#", exchange)
    }


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a shuffle-free plan and sum a metric, such as ``numFiles`` or ``numOutputRows``, across its scans."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scans = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply(metric).value()
        for index in range(scans.size())
    )
