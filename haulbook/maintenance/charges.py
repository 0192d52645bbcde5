"""Incremental maintenance of the stored charge table from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.layout import CHARGE_KEY, LINE_KEY
from haulbook.maintenance.keyed import KeyedTable, RangedTable
from haulbook.operators.feed import apply_changes, deciding_changes
from haulbook.operators.joins import filter_scan
from haulbook.sources.stored import TableVersion
from haulbook.sources.workspace import materialize


def require_matching_as_of(
    stored_as_of: str, config: ReportConfig, location: str
) -> None:
    """Raise on an ``as_of`` mismatch, since offsets from different quarters would mix two windows in one report."""
    if stored_as_of != str(config.as_of):
        raise ValueError(
            f"the charges behind {location} count their quarters from {stored_as_of}, not from {config.as_of}; "
            "roll the report to move its window, or store it anew from the later charges"
        )


class ChargeStore:
    """A working copy of the charges, plus a change table with the latest change for each charge modified since.

    A merge records its changes before rewriting the affected files of the copy, so an interrupted merge is
    completed by the next one. Deletes are retained permanently as tombstones, which prevents an older change
    from restoring a deleted charge.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._copy = RangedTable(spark, f"{location}/copy", CHARGE_KEY)
        self._changes = KeyedTable(
            spark, f"{location}/changes", CHARGE_KEY, "change_id"
        )

    def exists(self) -> bool:
        return self._copy.writes() > 0

    def initialize(
        self,
        charges: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
        origin: str | None = None,
    ) -> None:
        """Write the working copy with the given columns, unless it already exists."""
        if not self.exists():
            metadata = {
                "origin": origin or self._location,
                "as_of": str(config.as_of),
                "changes_version": 0,
            }
            self._copy.rewrite((), charges, metadata)

    def origin(self) -> str:
        """Return the identifier of the source the charges were copied from."""
        return self._copy.version().notes["origin"]

    def version(self) -> int:
        """Return the current version: 0 after the initial load, increasing with each merge that changes data."""
        return self._copy.writes() - 1

    def merge(
        self,
        change_feed: DataFrame,
        calendar: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
    ) -> None:
        """Merge a batch of changes. Batches may overlap, be replayed or arrive out of order."""
        metadata = self._copy.version().notes
        require_matching_as_of(metadata["as_of"], config, self._location)
        self._changes.upsert(
            deciding_changes(change_feed, calendar, config, self.read().columns)
        )
        pending = self._changes.upserted_since(metadata["changes_version"])
        key_summary = self._copy.summarize_keys(pending)
        if key_summary.rows:
            affected_files = self._copy.files_holding(pending, key_summary)
            merged = apply_changes(
                self._copy.read(affected_files),
                pending,
                is_scan=True,
                size=key_summary.size,
            )
            self._copy.rewrite(
                affected_files,
                merged,
                metadata | {"changes_version": self._changes.version()},
            )

    def read(self) -> DataFrame:
        """Return the charges with all changes applied, as a plain scan."""
        return self._copy.read()

    def changes_since(self, version: int) -> DataFrame:
        """Return the latest change for each charge modified since ``version``."""
        return self._changes.upserted_since(
            self._copy.version(version + 1).notes["changes_version"]
        )

    def changed_lines(self, since_version: int) -> tuple[DataFrame, DataFrame]:
        """Return before and after snapshots of all charges on delivery lines changed since ``since_version``.

        The copy is scanned once: the after snapshot is derived by applying the changes to the before snapshot.
        """
        changes = self.changes_since(since_version).dropna(subset=list(LINE_KEY))
        latest_version = self._copy.version()
        line_keys = changes.select(*LINE_KEY).distinct()
        key_summary = self._copy.summarize_keys(changes)

        def read_affected_charges(version: TableVersion) -> DataFrame:
            candidates = self._copy.read(
                self._copy.files_in_range(key_summary, version)
            )
            return filter_scan(candidates, line_keys, LINE_KEY, "left_semi")

        before = read_affected_charges(self._copy.version(since_version + 1))
        if latest_version.notes["changes_version"] != self._changes.version():
            # A merge may have been interrupted between recording its changes and applying them.
            return before, read_affected_charges(latest_version)
        before = materialize(before, "changed-lines")
        return before, apply_changes(
            before, changes, is_scan=True, size=key_summary.size
        )
