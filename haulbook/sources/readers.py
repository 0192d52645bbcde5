"""Read input tables from Parquet or the catalog."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.conform import require_columns
from haulbook.sources.file_columns import require_columns_in_every_file
from haulbook.sources.filesystem import Folder
from haulbook.sources.schemas import CHARGES, LOOKUP_TABLES, REPORT_CHARGES, Table
from haulbook.sources.splits import limit_rows_per_task

CATALOG_PREFIX = "table:"


@dataclass(frozen=True)
class Locations:
    """Input table locations. Each defaults to ``NAME.parquet`` in ``folder`` unless overridden in ``tables``.

    A location is a Parquet file or directory, or ``table:NAME`` for a catalog table or view.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)


DataLocation = str | os.PathLike | Locations


def resolve_table_location(data: DataLocation, table: Table) -> str:
    """Return the location of an input table. A plain path is treated as the base directory for all tables."""
    locations = data if isinstance(data, Locations) else Locations(os.fspath(data))
    if table.name in locations.tables:
        return locations.tables[table.name]
    if locations.folder is None:
        raise ValueError(f"no location is given for the input table {table.name}")
    return f"{locations.folder.rstrip('/')}/{table.name}.parquet"


def open_location(
    spark: SparkSession, location: str, merge_schemas: bool = True
) -> DataFrame:
    """Read a location as is. Parquet schemas are merged across files, or taken from one file if merging is off."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.option("mergeSchema", merge_schemas).parquet(location)


def read_location(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read the table's declared columns by name, ignoring extra columns and failing if any file is missing one."""
    df = open_location(spark, location, merge_schemas=False)
    if (
        not location.startswith(CATALOG_PREFIX)
        and not Folder(spark, location).is_file()
    ):
        require_columns_in_every_file(df, location, table)
    require_columns(df, table.columns, table.name)
    if not location.startswith(CATALOG_PREFIX):
        limit_rows_per_task(df)
    return df.to(table.schema)


def read_table(spark: SparkSession, data: DataLocation, table: Table) -> DataFrame:
    """Resolve an input table's location and read it with ``read_location``."""
    return read_location(spark, resolve_table_location(data, table), table)


def compute_file_fingerprint(table: DataFrame) -> str:
    """Hash a table's Parquet file paths, sizes and modification times. Without file metadata, return a random ID."""
    try:
        files = table.select("_metadata").select("_metadata.*").filter("row_index = 0")
    except AnalysisException:
        return uuid.uuid4().hex
    digest = "hex(coalesce(bit_xor(xxhash64(file_path, file_size, file_modification_time)), 0))"
    return files.selectExpr(digest).first()[0]


def read_tables(
    spark: SparkSession, data: DataLocation, *tables: Table
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name, read concurrently because each blocks on file listing and footer I/O."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            table.name: pool.submit(
                inheritable_thread_target(spark)(read_table), spark, data, table
            )
            for table in tables
        }
    return {name: future.result() for name, future in futures.items()}


def scan_charges(
    spark: SparkSession, data: DataLocation, *extra_columns: str
) -> DataFrame:
    """Read the wide charge table, pruned to the 32 columns the report needs plus any ``extra_columns``."""
    return read_table(
        spark, data, CHARGES.only(*REPORT_CHARGES.columns, *extra_columns)
    )


def scan_lookup(spark: SparkSession, data: DataLocation, name: str) -> DataFrame:
    """Read a hierarchy, mapping or calendar lookup table by name."""
    lookups = {table.name: table for table in LOOKUP_TABLES}
    if name not in lookups:
        raise ValueError(
            f"unknown lookup table {name!r}; choose from {', '.join(lookups)}"
        )
    return read_table(spark, data, lookups[name])
