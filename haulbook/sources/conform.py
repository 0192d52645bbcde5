"""Validate DataFrames and conform them to a declared schema by column name."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(
        self, table: str, columns: Iterable[str], file: str | None = None
    ) -> None:
        self.columns = tuple(columns)
        file_note = f" (in {file})" if file else ""
        super().__init__(
            f"{table} lacks required column(s): {', '.join(self.columns)}{file_note}"
        )


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {name.lower() for name in df.columns}


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise ``MissingColumnsError`` listing any missing columns. Matching is case-insensitive, as in Spark."""
    present = _lowercase_column_names(df)
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(table, missing)


def conform_schema(
    df: DataFrame,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Rename, cast and reorder columns to match the target schema, dropping extra columns.

    Args:
        schema: Target column names, types and order.
        renames: Mapping from source to target column names, where they differ.
        defaults: Default values, possibly ``None``, for target columns that may be missing from the source.
            All other target columns are required.
    """
    defaults = defaults or {}
    renamed = df.withColumnsRenamed(dict(renames or {}))
    require_columns(
        renamed, (name for name in schema.names if name not in defaults), "the source"
    )
    present = _lowercase_column_names(renamed)

    def conform_column(field: StructField) -> Column:
        value = (
            renamed[field.name]
            if field.name.lower() in present
            else F.lit(defaults[field.name])
        )
        return value.cast(field.dataType.simpleString()).alias(field.name)

    return renamed.select(*map(conform_column, schema))
