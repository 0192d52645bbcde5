"""Stored tables with copy-on-write upserts that rewrite only the files containing a changed key.

Reads are plain scans. Min/max statistics for the leading key are recorded per file, and delivery IDs are assigned
in shipping order, so a batch of recent changes skips the files that hold older history.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.groups import latest_per_key
from haulbook.operators.joins import (
    SizeEstimate,
    filter_scan,
    join_lookup,
    size_aggregates,
)
from haulbook.sources.stored import StoredTable, TableVersion
from haulbook.sources.workspace import Scratch

# The next upsert compacts files under SMALL_FILE_BYTES once there are more than MAX_SMALL_FILES of them.
MAX_SMALL_FILES = 32
SMALL_FILE_BYTES = 1 << 20
_UPSERT = "upsert_nr"


def _file() -> Column:
    """Return each row's relative file path, as listed in the table metadata."""
    return F.substring_index("_metadata.file_path", "/", -2).alias("_file")


class KeySummary(NamedTuple):
    """Key statistics: the min and max of the leading key (null for empty input) and the total size of the keys."""

    least: str | None
    greatest: str | None
    rows: int
    value_bytes: int

    @property
    def size(self) -> SizeEstimate:
        return SizeEstimate(self.rows, self.value_bytes)


class RangedTable(StoredTable):
    """A table whose parts are files, each tracked with its min and max leading key and its size."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]) -> None:
        super().__init__(spark, location)
        self.keys = tuple(keys)

    def key_aggregates(self) -> tuple[Column, ...]:
        """Return the aggregate expressions for the fields of a ``KeySummary``."""
        return *self._key_range(), *size_aggregates(self.keys)

    def summarize_keys(self, rows: DataFrame) -> KeySummary:
        """Compute the statistics needed for file pruning and join selection in one scan of the key columns."""
        return KeySummary(*rows.agg(*self.key_aggregates()).first())

    def files_in_range(self, summary: KeySummary, version: TableVersion) -> list[str]:
        """Return the files in a version whose leading key range overlaps the summary's."""
        min_key, max_key = summary.least, summary.greatest
        file_stats = {} if min_key is None else version.parts
        return [
            file
            for file, (file_min, file_max, _) in file_stats.items()
            if file_min <= max_key and min_key <= file_max
        ]

    def files_holding(
        self, changes_df: DataFrame, summary: KeySummary, is_unique: bool = False
    ) -> list[str]:
        """Return the files containing a changed key, scanning only the key columns of files with an overlapping range.

        Args:
            summary: Key statistics for ``changes_df``.
            is_unique: Whether this table has one row per key, in which case hot key detection is skipped.
        """
        candidate_files = self.files_in_range(summary, self.version())
        if not candidate_files:
            return []
        stored_keys = self.read(candidate_files).select(*self.keys, _file())
        changed_keys = changes_df.select(*self.keys)
        matched_keys = join_lookup(
            stored_keys,
            changed_keys,
            self.keys,
            "left_semi",
            null_safe=True,
            size=summary.size,
            unique_left=is_unique,
        )
        return [row[0] for row in matched_keys.select("_file").distinct().collect()]

    def small_files(self) -> list[str]:
        return [
            file
            for file, (_, _, size) in self.version().parts.items()
            if size < SMALL_FILE_BYTES
        ]

    def rewrite(
        self, files: Collection[str], rows: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Replace the given files with ``rows`` and commit a new version."""
        existing_parts = self.version().parts if self.writes() else {}
        replaced_files = set(files)
        written_df = self.spark.read.schema(rows.schema).parquet(
            self.path(self._write(rows.write))
        )
        new_file_stats = (
            written_df.groupBy(_file())
            .agg(*self._key_range(), F.max("_metadata.file_size"))
            .collect()
        )
        retained_parts = {
            file: stats
            for file, stats in existing_parts.items()
            if file not in replaced_files
        }
        self._commit(
            rows.schema,
            retained_parts | {file: stats for file, *stats in new_file_stats},
            metadata,
        )

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed and of the files added since a version. Version 0 is the empty table."""
        old_parts = self.version(version).parts if version else {}
        current_parts = self.version().parts
        return self.read(old_parts.keys() - current_parts), self.read(
            current_parts.keys() - old_parts
        )

    def _key_range(self) -> tuple[Column, Column]:
        leading_key = F.coalesce(F.col(self.keys[0]).cast("string"), F.lit(""))
        return F.min(leading_key), F.max(leading_key)


class KeyedTable:
    """Keeps the row with the highest ``order`` value per key, so upserts are idempotent and may arrive out of order."""

    def __init__(
        self, spark: SparkSession, location: str, keys: Sequence[str], order: str
    ) -> None:
        self.table = RangedTable(spark, location, keys)
        self._order = order

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every upsert."""
        return self.table.writes()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows and range-partition them by key. The input must have at most one row per key."""
        keys, files_to_rewrite = self.table.keys, set()
        with Scratch(self.table.spark, "upsert") as scratch:
            versioned_df = rows.withColumn(_UPSERT, F.lit(self.version() + 1))
            rows, key_metrics = scratch.store_observed(
                versioned_df, *self.table.key_aggregates()
            )
            summary = KeySummary(*key_metrics)
            if self.version():
                small_files = self.table.small_files()
                matched_files = self.table.files_holding(rows, summary, is_unique=True)
                files_to_rewrite = {
                    *matched_files,
                    *(small_files if len(small_files) > MAX_SMALL_FILES else ()),
                }
            if files_to_rewrite:
                # Negate the upsert number so the stored row wins ties and a replayed row is not counted as a change.
                negated_version = {_UPSERT: -F.col(_UPSERT)}
                combined_df = (
                    self.table.read(files_to_rewrite)
                    .unionByName(rows)
                    .withColumns(negated_version)
                )
                # Each key has at most two rows, so deduplication can reuse the range-partitioning shuffle.
                rows = latest_per_key(
                    combined_df.repartitionByRange(*keys), keys, self._order
                ).withColumns(negated_version)
            else:
                rows = rows.repartitionByRange(*keys)
            self.table.rewrite(files_to_rewrite, rows, {"upserted_keys": summary.size})

    def read(self) -> DataFrame:
        return self.table.read().drop(_UPSERT)

    def upserted_since(self, version: int) -> DataFrame:
        """Return the rows inserted or updated since the given version."""
        return (
            self.table.rewritten_since(version)[1]
            .filter(F.col(_UPSERT) > version)
            .drop(_UPSERT)
        )

    def superseded_since(self, version: int) -> DataFrame:
        """Return the rows of the given version that later upserts have replaced."""
        removed_df = self.table.rewritten_since(version)[0].drop(_UPSERT)
        keys = self.table.keys
        upserted_keys = self.upserted_since(version).select(*keys)
        size = self._keys_size_since(version)
        return filter_scan(
            removed_df,
            upserted_keys,
            keys,
            "left_semi",
            null_safe=True,
            size=size,
            unique_left=True,
        )

    def _keys_size_since(self, version: int) -> SizeEstimate | None:
        """Return the size of the keys upserted since a version, if exactly one upsert followed and recorded it."""
        recorded_size = self.table.version().notes.get("upserted_keys")
        return (
            SizeEstimate(*recorded_size)
            if recorded_size and self.version() == version + 1
            else None
        )
