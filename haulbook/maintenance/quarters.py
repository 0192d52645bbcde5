"""A stored table partitioned by fiscal quarter that can be queried by name from plain SQL."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.layout import QUARTER
from haulbook.sources.stored import StoredTable
from haulbook.sources.views import create_catalog_view, sql_relation
from haulbook.sources.workspace import Scratch

# Spark writes empty strings and nulls to the same partition, so labels that don't match this pattern are hex-encoded.
_PLAIN_LABEL_PATTERN = "[A-Za-z0-9-]+"
_HEX_PREFIX = "~"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def materialize_with_quarters(
    df: DataFrame, scratch: Scratch
) -> tuple[list[str | None], DataFrame]:
    """Return the distinct quarter labels (one short string per partition) and a materialized copy of ``df``.

    The labels are collected during the write, which avoids recomputing an expensive DataFrame or reading it back.
    """
    label = F.col(QUARTER)
    materialized_df, (labels, has_null_label) = scratch.store_observed(
        df, F.collect_set(label), F.bool_or(label.isNull())
    )
    quarters = [*labels, None] if has_null_label else [*labels]
    return quarters, materialized_df


class QuarterPartitionedTable(StoredTable):
    """A table with one partition directory per quarter label. Filtering on the label prunes the other partitions."""

    def folders(self) -> dict[str | None, str]:
        """Return the current partition directory for each quarter."""
        return {label: self.path(part) for part, label in self.version().parts.items()}

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        raw_label = F.col(QUARTER)
        decoded_label = F.unhex(F.substr(raw_label, F.lit(2))).cast("string")
        return (
            super()
            .read(parts)
            .withColumn(
                QUARTER,
                F.when(raw_label.startswith(_HEX_PREFIX), decoded_label).otherwise(
                    raw_label
                ),
            )
        )

    def read_quarters(self, quarters: Collection[str | None]) -> DataFrame:
        """Read the partitions for the given quarters."""
        return self.read(
            [part for part, label in self.version().parts.items() if label in quarters]
        )

    def restate(
        self,
        df: DataFrame,
        quarters: Collection[str | None] | None = None,
        metadata: Mapping | None = None,
    ) -> None:
        """Overwrite the given quarters (all by default) with ``df``.

        Every row must belong to one of those quarters. Partitions left empty are dropped.
        """
        existing_parts = {} if quarters is None else self.version().parts
        retained_parts = {
            part: label
            for part, label in existing_parts.items()
            if label not in quarters
        }
        output_dir = self._write(
            df.withColumn(
                QUARTER, _encode_partition_value(df[QUARTER])
            ).write.partitionBy(QUARTER)
        )
        new_parts = {
            part: _decode_partition_value(part.rpartition("=")[2])
            for part in self._entries(output_dir)
        }
        self._commit(df.schema, retained_parts | new_parts, metadata)

    def publish(self, view_name: str, columns: Sequence[str]) -> None:
        """Atomically point a catalog view at the current partitions. Querying it does not require this library."""
        schema = StructType.fromJson(self.version().schema)

        def build_partition_query(label: str | None, path: str) -> str:
            quarter_expr = f"CAST({_to_sql_literal(label)} AS STRING) AS {QUARTER}"
            select_list = ", ".join(
                quarter_expr if column == QUARTER else column for column in columns
            )
            return f"SELECT {select_list} FROM {sql_relation(self.spark, path)}"

        typed_nulls = ", ".join(
            f"CAST(NULL AS {schema[column].dataType.simpleString()}) AS {column}"
            for column in columns
        )
        queries = [
            build_partition_query(*partition) for partition in self.folders().items()
        ] or [f"SELECT {typed_nulls} WHERE false"]
        create_catalog_view(self.spark, view_name, " UNION ALL ".join(queries))


def _encode_partition_value(label: Column) -> Column:
    return F.when(label.rlike(rf"\A{_PLAIN_LABEL_PATTERN}\z"), label).otherwise(
        F.concat(F.lit(_HEX_PREFIX), F.hex(label))
    )


def _to_sql_literal(label: str | None) -> str:
    if label is None:
        return "NULL"
    return (
        f"'{label}'"
        if re.fullmatch(_PLAIN_LABEL_PATTERN, label)
        else f"X'{label.encode().hex()}'"
    )


def _decode_partition_value(value: str) -> str | None:
    if value == _NULL_PARTITION:
        return None
    return bytes.fromhex(value[1:]).decode() if value.startswith(_HEX_PREFIX) else value
