"""The stored freight report, partitioned by fiscal quarter and updated incrementally."""

from __future__ import annotations

import hashlib
from dataclasses import fields, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, FiscalQuarter, ReportConfig, Scope
from haulbook.functions.measures import unit_sum
from haulbook.functions.text import is_in_allowed_values
from haulbook.layout import (
    ITEM_MEASURES,
    LINE_KEY,
    QUARTER,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_MEASURES,
)
from haulbook.maintenance.charges import ChargeStore
from haulbook.maintenance.keyed import KeyedTable
from haulbook.maintenance.quarters import (
    QuarterPartitionedTable,
    materialize_with_quarters,
)
from haulbook.operators.enrich import Lookups, classify_items, enrich_items
from haulbook.operators.joins import join_lookup
from haulbook.operators.pivot import delivery_items
from haulbook.operators.reconcile import changed_report_rows
from haulbook.operators.report import report_lines, retail_pickup_units, sum_measures
from haulbook.operators.scope import in_scope
from haulbook.operators.summaries import union_by_name, stack_metrics
from haulbook.sources.readers import compute_file_fingerprint
from haulbook.sources.stored import StoredTable
from haulbook.sources.workspace import Scratch

# Subdirectory of the report location that stores the rows affected by each lookup change.
RESTATEMENTS_FOLDER = "_restatements"


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """Read the 54 columns of a stored report. Filtering on the quarter label prunes the other partitions."""
    return QuarterPartitionedTable(spark, location).read().select(*REPORT_COLUMNS)


class Provenance(NamedTuple):
    """The inputs a stored report was computed from, committed together with its rows.

    At version 0, a working copy of the charges has the same ``source`` as the files it was copied from.
    """

    lookups_and_settings: str
    source: str
    source_version: int
    as_of: str
    rolled_to: str | None


class StoredReport:
    """A stored report that is incrementally maintained from its source.

    Every measure is a sum over items, so a change is applied by retracting the changed items' old
    contributions and adding their new ones. Each row also stores a ``line_count``, which reaches zero
    when its last item is removed.

    A delta is only valid against a report of exactly the prior state, so a ``Provenance`` mismatch triggers
    a full rebuild. The provenance also makes every update idempotent.

    Args:
        name: The catalog view name used by ``publish``. Once set, it is persisted with the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lookups: Lookups,
        proxies: DataFrame,
        config: ReportConfig = DEFAULT_CONFIG,
        name: str | None = None,
    ) -> None:
        self._spark = spark
        self._table = QuarterPartitionedTable(spark, location)
        self._lookups = lookups
        self._proxies = proxies
        self._config = config
        self._name = name or self._notes().get("name")

    def provenance(self) -> Provenance | None:
        """Return the provenance of the stored report, or ``None`` before the first write."""
        metadata = self._notes()
        return Provenance(**metadata["provenance"]) if metadata else None

    def read(self) -> DataFrame:
        """Read the 54 report columns."""
        return self._table.read().select(*REPORT_COLUMNS)

    def publish(self) -> None:
        """Point the catalog view at the current version, if the report has a view name."""
        if self._name:
            self._table.publish(self._name, REPORT_COLUMNS)

    def rebuild(self, source: DataFrame | ChargeStore) -> None:
        """Rebuild the full report from the charges, using the configured reporting window."""
        charges = source.read() if isinstance(source, ChargeStore) else source
        self._rebuild(
            charges,
            self._target(source)._replace(
                as_of=str(self._config.as_of), rolled_to=None
            ),
        )

    def refresh(self, store: ChargeStore) -> None:
        """Apply the changes merged into the store, rewriting only the affected quarters."""
        target = self._target(store)
        base_version = self._reflected_version(target)
        if base_version is None:
            self._rebuild(store.read(), target)
        elif base_version != target.source_version:
            old_items, new_items = (
                delivery_items(df, self._config_of(target))
                for df in store.changed_lines(base_version)
            )
            self._apply(old_items, new_items, target, store.changes_since(base_version))

    def follow(self, items: KeyedTable) -> None:
        """Sync the report with a table of delivery items in which later upserts supersede earlier ones."""
        target = self._target(items)
        base_version = self._reflected_version(target)
        if base_version is None:
            self._write(self._summarize(_as_additions(items.read())), target)
        elif base_version != target.source_version:
            upserted_items = items.upserted_since(base_version)
            self._apply(
                items.superseded_since(base_version),
                upserted_items,
                target,
                upserted_items,
            )

    def roll(
        self, source: DataFrame | ChargeStore, last_quarter: FiscalQuarter
    ) -> None:
        """Move the reporting window to end at ``last_quarter``, using fiscal labels rather than stored offsets.

        Only delivery lines with a charge that leaves or enters the window are pivoted.
        """
        current = self.provenance()
        target = self._target(source)._replace(rolled_to=str(last_quarter))
        if current == target:
            return
        charges = source.read() if isinstance(source, ChargeStore) else source
        if self._reflected_version(target) != target.source_version:
            self._rebuild(charges, target)
            return
        old_config = self._config_of(current)
        new_config = self._config_of(target)
        with Scratch(self._spark, "roll") as scratch:
            affected_df = find_scope_crossing_lines(
                charges, old_config.scope, new_config.scope, scratch
            )
            self._apply(
                delivery_items(affected_df, old_config),
                delivery_items(affected_df, new_config),
                target,
                affected_df,
            )

    def remap(self, source: DataFrame | ChargeStore) -> DataFrame:
        """Rebuild the report if its lookups or settings have changed, and return the changed rows.

        The diff between the two report versions is stored with the report, so repeated calls return
        the same rows until the next write.
        """
        if self.provenance().lookups_and_settings != self._fingerprint:
            self._rebuild(
                source.read() if isinstance(source, ChargeStore) else source,
                self._target(source),
            )
        latest_version = self._table.writes()
        changes_table = StoredTable(
            self._spark,
            f"{self._table.location}/{RESTATEMENTS_FOLDER}/{latest_version}",
        )
        if not changes_table.writes():
            previous_snapshot = self._table.version(max(latest_version - 1, 1))
            was_remapped = (
                Provenance(**previous_snapshot.notes["provenance"]).lookups_and_settings
                != self._fingerprint
            )
            diff_df = changed_report_rows(
                self._table.read(previous_snapshot.parts), self._table.read()
            )
            changes_table.replace(diff_df if was_remapped else diff_df.limit(0))
        return changes_table.read()

    def _rebuild(self, charges: DataFrame, target: Provenance) -> None:
        items = delivery_items(charges, self._config_of(target))
        self._write(self._summarize(_as_additions(items), charges), target)

    def _apply(
        self,
        old_items: DataFrame,
        new_items: DataFrame,
        target: Provenance,
        charges: DataFrame | None = None,
    ) -> None:
        is_nonzero = " OR ".join(
            f"{name} <> 0" for name in (*REPORT_MEASURES, "line_count")
        )
        delta_df = self._summarize(
            union_by_name([_as_retractions(old_items), _as_additions(new_items)]),
            charges,
        ).filter(is_nonzero)
        with Scratch(self._spark, "report-changes") as scratch:
            quarters, delta_df = materialize_with_quarters(delta_df, scratch)
            # For a quarter with no stored rows the delta is already the result, so skip the extra shuffle.
            is_new_quarter = is_in_allowed_values(
                F.col(QUARTER), set(quarters) - {None, *self._table.folders()}
            )
            combined_df = union_by_name(
                [self._table.read_quarters(quarters), delta_df.filter(~is_new_quarter)]
            )
            aggregated_df = sum_measures(
                combined_df,
                REPORT_KEY,
                unit_sum("retail_pickup_units"),
                unit_sum("line_count"),
            )
            restated_df = union_by_name(
                [aggregated_df, delta_df.filter(is_new_quarter)]
            )
            self._write(restated_df.filter("line_count > 0"), target, quarters)

    def _summarize(
        self, signed_items: DataFrame, charges: DataFrame | None = None
    ) -> DataFrame:
        enriched_items = enrich_items(
            signed_items, self._lookups, self._config, charges, for_totals=True
        )
        lines = report_lines(
            classify_items(enriched_items), self._proxies, self._config
        )
        return sum_measures(
            lines, REPORT_KEY, retail_pickup_units(), unit_sum("line_count")
        )

    def _write(
        self,
        df: DataFrame,
        target: Provenance,
        quarters: list[str | None] | None = None,
    ) -> None:
        self._table.restate(
            df, quarters, {"provenance": target._asdict(), "name": self._name}
        )

    def _notes(self) -> dict:
        return self._table.version().notes if self._table.writes() else {}

    def _config_of(self, provenance: Provenance) -> ReportConfig:
        if provenance.rolled_to is None:
            return self._config
        return self._config.with_scope(
            last_quarter=FiscalQuarter.parse(provenance.rolled_to)
        )

    def _target(self, source: DataFrame | ChargeStore | KeyedTable) -> Provenance:
        """Build the target provenance from the source's current state and the stored report's window."""
        current = self.provenance()
        window = (
            (current.as_of, current.rolled_to)
            if current
            else (str(self._config.as_of), None)
        )
        if isinstance(source, DataFrame):
            return Provenance(
                self._fingerprint, compute_file_fingerprint(source), 0, *window
            )
        origin = (
            source.origin()
            if isinstance(source, ChargeStore)
            else source.table.location
        )
        return Provenance(self._fingerprint, origin, source.version(), *window)

    def _reflected_version(self, target: Provenance) -> int | None:
        """Return the source version to update incrementally from, or ``None`` if a full rebuild is required."""
        current = self.provenance()
        is_compatible = (
            current is not None
            and current.lookups_and_settings == target.lookups_and_settings
            and current.source == target.source
            and current.source_version <= target.source_version
        )
        return current.source_version if is_compatible else None

    @cached_property
    def _fingerprint(self) -> str:
        """A hash of the lookup contents and settings, excluding the as-of values because they keep advancing."""
        tables = {
            field.name: getattr(self._lookups, field.name)
            for field in fields(self._lookups)
        }
        row_hashes = {
            name: df.selectExpr(
                "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20, 0)) AS row_hash"
            )
            for name, df in {**tables, "proxies": self._proxies}.items()
        }
        checksums = stack_metrics(row_hashes).agg(
            *(unit_sum("row_hash", name, f"label = '{name}'") for name in row_hashes)
        )
        settings = replace(
            self._config,
            as_of=DEFAULT_CONFIG.as_of,
            as_of_date=DEFAULT_CONFIG.as_of_date,
        )
        return hashlib.sha256(
            repr((settings, tuple(checksums.first()))).encode()
        ).hexdigest()


def find_scope_crossing_lines(
    charges: DataFrame, old_scope: Scope, new_scope: Scope, scratch: Scratch
) -> DataFrame:
    """Return the charges in either scope for delivery lines that have a charge in exactly one of the scopes.

    Nearly all such lines enter or leave the scope entirely and are found with a filter. The few that span the
    boundary are found using only the keys, so the other quarters' charges are never shuffled.
    """
    in_old_scope = in_scope(old_scope)
    in_new_scope = in_scope(new_scope)
    scope_changed = in_old_scope.eqNullSafe(True) != in_new_scope.eqNullSafe(True)
    scoped_charges = charges.filter(in_old_scope | in_new_scope)
    lines = scoped_charges.groupBy(*LINE_KEY).agg(
        (F.bool_or(scope_changed) & F.bool_or(~scope_changed)).alias("straddles")
    )
    boundary_keys = scratch.store(lines.filter("straddles").drop("straddles"))
    retained_charges = scratch.store(
        join_lookup(
            charges.filter(in_old_scope & in_new_scope),
            boundary_keys,
            LINE_KEY,
            "left_semi",
        )
    )
    return scoped_charges.filter(scope_changed).unionByName(retained_charges)


def _as_additions(items: DataFrame) -> DataFrame:
    return items.withColumn("line_count", F.lit(1))


def _as_retractions(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {
            "line_count": F.lit(-1),
            **{name: F.expr(f"-{name}") for name in ITEM_MEASURES},
        }
    )
