"""Detect columns missing from individual Parquet files, which Spark would silently read as nulls.

Each column gets a sentinel default value that never occurs in real data, and Spark fills it in only for files that
are missing the column. The scan for sentinels runs on the executors and reads little more than footers, because
Parquet statistics let it skip complete files.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from haulbook.sources.conform import MissingColumnsError
from haulbook.sources.schemas import Table
from haulbook.sources.sizes import first_file

# SQL literals for an unlikely value near the top of each type's range.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010fffd absent'",
    "integer": "2147483629",
    "long": "9223372036854775783L",
    "float": "3.4027E38F",
    "double": "1.7975E308D",
    "date": "DATE '9999-11-29'",
    "timestamp": "TIMESTAMP '9999-11-29 01:02:03Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-29 01:02:03'",
}
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


def build_sentinel_schema(fields: Iterable[StructField]) -> StructType:
    """Build a schema of the given string, numeric, date and timestamp fields, each with a sentinel default."""
    schema = StructType()
    for field in fields:
        data_type = (
            IntegerType()
            if isinstance(field.dataType, ByteType | ShortType)
            else field.dataType
        )
        if isinstance(data_type, DecimalType):
            sentinel = f"{10**data_type.precision - 17}E-{data_type.scale}BD"
        else:
            sentinel = _MISSING_COLUMN_SENTINELS.get(data_type.typeName())
        if sentinel:
            schema.add(field.name, data_type, metadata={_EXISTS_DEFAULT_KEY: sentinel})
    return schema


def find_incomplete_files(df: DataFrame, folder: str, table: Table) -> DataFrame:
    """Return the path (``file``) and missing columns (``absent``) for each row of a file missing required columns.

    Args:
        df: The directory read with Spark's inferred schema, which provides the stored column types.
    """
    stored_fields = {field.name.lower(): field for field in df.schema}
    sample_path = first_file(df).lower()
    # Skip partition columns: they are not stored in the files, and filtering on them would block predicate pushdown.
    data_fields = [
        field
        for field in table.fields
        if f"/{field.name}=" not in sample_path or field.name not in stored_fields
    ]
    schema = build_sentinel_schema(
        stored_fields.get(field.name, field) for field in data_fields
    )
    sentinel_df = df.sparkSession.read.schema(schema).parquet(folder)
    # Check TIMESTAMP_NTZ columns separately: their filters are not pushed down and would block pushdown of the rest.
    ntz_fields = [
        field for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    incomplete_dfs = (
        sentinel_df.filter(_any_column_missing(group)).select(
            F.col("_metadata.file_path").alias("file"),
            _missing_column_names(group).alias("absent"),
        )
        for group in (
            [field for field in schema if field not in ntz_fields],
            ntz_fields,
        )
    )
    return reduce(DataFrame.union, incomplete_dfs)


def require_columns_in_every_file(df: DataFrame, folder: str, table: Table) -> None:
    """Raise ``MissingColumnsError`` for the first file, by path, that ``find_incomplete_files`` reports."""
    first_incomplete = (
        find_incomplete_files(df, folder, table)
        .agg(F.min(F.struct("file", "absent")))
        .first()[0]
    )
    if first_incomplete:
        raise MissingColumnsError(
            table.name, first_incomplete.absent, first_incomplete.file
        )


def fail_on_incomplete_file(df: DataFrame, table: Table) -> DataFrame:
    """Fail any micro-batch that reads an incomplete file. The stream must be read with ``build_sentinel_schema``."""
    schema = build_sentinel_schema(table.fields)
    # Spark treats input_file_name() as non-deterministic, so later filters cannot be pushed below this check.
    missing_columns = F.array_join(_missing_column_names(schema), ", ")
    file_path = F.input_file_name()
    error = F.raise_error(
        F.format_string(
            f"{table.name} lacks required column(s): %s (in %s)",
            missing_columns,
            file_path,
        )
    )
    return df.filter(F.when(_any_column_missing(schema), error).otherwise(True))


def _is_column_missing(field: StructField) -> Column:
    return F.expr(f"`{field.name}` = {field.metadata[_EXISTS_DEFAULT_KEY]}")


def _any_column_missing(fields: Iterable[StructField]) -> Column:
    return reduce(or_, map(_is_column_missing, fields), F.lit(False))


def _missing_column_names(fields: Iterable[StructField]) -> Column:
    return F.array_compact(
        F.array(*(F.when(_is_column_missing(field), field.name) for field in fields))
    )
