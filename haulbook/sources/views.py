"""Temporary and catalog views for SQL consumers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.conform import require_columns
from haulbook.sources.filesystem import Folder
from haulbook.sources.readers import CATALOG_PREFIX, open_location, read_location
from haulbook.sources.schemas import REPORT_CHARGES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaDrift:
    """Columns added and removed between the two latest generations of a source."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"added: {', '.join(self.added) or 'none'}; removed: {', '.join(self.removed) or 'none'}"


def passthrough_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view with no fixed column list, and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_view(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Create or replace a temporary view with exactly ``columns``, in order, and return it as a DataFrame."""
    require_columns(df, columns, name)
    return passthrough_view(
        df if df.columns == list(columns) else df.select(*columns), name
    )


def sql_relation(spark: SparkSession, location: str) -> str:
    """Return a session-independent SQL table reference for a catalog table or Parquet path."""
    if location.startswith(CATALOG_PREFIX):
        return location.removeprefix(CATALOG_PREFIX)
    return f"parquet.`{Folder(spark, location).uri().replace('`', '``')}`"


def create_catalog_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view. If the name is qualified, also create its database if needed."""
    if database := name.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def recreate_source_view(
    spark: SparkSession,
    name: str,
    locations: Sequence[str],
    required_schema: Table = REPORT_CHARGES,
    permanent: bool = False,
) -> SchemaDrift:
    """Union all generations of a source by column name into one view, and return the latest schema drift.

    Columns missing from a generation are filled with nulls. The latest generation must contain all columns of
    ``required_schema``, since older files would otherwise mask a dropped column. If validation fails, the
    existing view is left unchanged.

    Args:
        locations: The location of each generation of files, oldest first.
        permanent: Register the view in the catalog so that other sessions can use it.
    """
    if not locations:
        raise ValueError("a source view needs at least one generation of files")
    read_location(spark, locations[-1], Table(locations[-1], required_schema.fields))
    dfs = [open_location(spark, location) for location in locations]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

    def build_select_sql(location: str, df: DataFrame) -> str:
        missing = _extra_columns(combined_df, df)
        select_exprs = (
            f"NULL AS `{column}`" if column in missing else f"`{column}`"
            for column in combined_df.columns
        )
        options = (
            "" if location.startswith(CATALOG_PREFIX) else " WITH (mergeSchema = true)"
        )
        return f"SELECT {', '.join(select_exprs)} FROM {sql_relation(spark, location)}{options}"

    if permanent:
        create_catalog_view(
            spark, name, " UNION ALL ".join(map(build_select_sql, locations, dfs))
        )
    else:
        passthrough_view(combined_df, name)
    if len(dfs) == 1:
        return SchemaDrift()
    previous_df, latest_df = dfs[-2:]
    drift = SchemaDrift(
        added=_extra_columns(latest_df, previous_df),
        removed=_extra_columns(previous_df, latest_df),
    )
    if drift != SchemaDrift():
        log.warning("the columns of %s have changed (%s)", name, drift)
    return drift


def _extra_columns(df: DataFrame, other_df: DataFrame) -> tuple[str, ...]:
    other_columns = {name.lower() for name in other_df.columns}
    return tuple(name for name in df.columns if name.lower() not in other_columns)
