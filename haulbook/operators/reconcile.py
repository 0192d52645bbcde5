"""Reconcile two versions of the data: the legacy and new models, or before and after applying the change feed.

Each side is aggregated to the comparison grain before the join. Joining first would fan out, multiplying each
side's totals by the other side's row count.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions.measures import amount_sum, unit_sum
from haulbook.layout import (
    AMOUNT_TYPE,
    ITEM_MEASURES,
    LEGACY_REPORT_COLUMNS,
    LEGACY_REPORT_KEY,
    LINE_KEY,
    QUARTER,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_MEASURES,
    exclude_columns,
)
from haulbook.operators.enrich import Lookups, classify_charges
from haulbook.operators.feed import apply_changes
from haulbook.operators.groups import repeat_rows
from haulbook.operators.joins import join_lookup
from haulbook.operators.report import sum_measures
from haulbook.operators.summaries import (
    count_rows,
    sort_by_key,
    union_by_name,
    stack_metrics,
)
from haulbook.sources.workspace import materialize


def align_versions(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two versions of a table, each with one row per key, into ``old_*`` and ``new_*`` columns.

    The join is null-safe, and keys present in only one version keep their values.
    """
    prefixed = [
        df.withColumnsRenamed({name: f"{side}_{name}" for name in df.columns})
        for side, df in (("old", old), ("new", new))
    ]
    join_condition = F.expr(" AND ".join(f"old_{key} <=> new_{key}" for key in keys))
    return (
        prefixed[0]
        .join(prefixed[1], join_condition, "full")
        .selectExpr(
            *(f"coalesce(old_{key}, new_{key}) AS {key}" for key in keys),
            *(
                f"{side}_{name}"
                for name in exclude_columns(old.columns, *keys)
                for side in ("old", "new")
            ),
        )
    )


def compare_totals(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return both versions' units and total accrual per key, with nulls where a version is missing the key."""
    totals = [
        unit_sum("delivery_units", "units"),
        amount_sum("accrual_cost_total_usd", "accrual_usd"),
    ]
    return align_versions(
        old.groupBy(*keys).agg(*totals), new.groupBy(*keys).agg(*totals), keys
    )


def compare_by_quarter(old: DataFrame, new: DataFrame) -> DataFrame:
    """Run ``compare_totals`` per fiscal quarter and sort by quarter label."""
    return sort_by_key(compare_totals(old, new, [QUARTER]), [QUARTER])


def compare_row_counts(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named report version."""
    return stack_metrics(
        {name: count_rows(report) for name, report in versions.items()},
        "report_version",
    )


def changed_report_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports, returning ``removed``, ``added`` and ``changed`` rows with deltas (after minus before)."""
    negated = before.withColumns(
        {"side": F.lit(-1), **{name: F.expr(f"-{name}") for name in REPORT_MEASURES}}
    )
    combined = union_by_name([negated, after.withColumn("side", F.lit(1))])
    change_kind = (
        F.when(F.col("side") < 0, "removed")
        .when(F.col("side") > 0, "added")
        .otherwise("changed")
    )
    return (
        sum_measures(
            combined, REPORT_KEY, unit_sum("retail_pickup_units"), unit_sum("side")
        )
        .filter(" OR ".join(f"{name} <> 0" for name in ("side", *REPORT_MEASURES)))
        .select(change_kind.alias("change_kind"), *REPORT_COLUMNS)
    )


def column_map_parity(
    old: DataFrame, new: DataFrame, tolerance: Decimal = DEFAULT_CONFIG.tolerance
) -> DataFrame:
    """Count mismatches per shared column across the delivery lines present in both reports.

    Key columns are compared as sets of values, and measures as sums within ``tolerance``. A mismatch also counts as
    lost if the new value is null, empty or zero. Each line's sums and distinct codes are aggregated in one pass.
    Both sides share one set per column during the shuffle, since separate sets would leave half of them empty.
    """

    def collect_tagged_codes(name: str) -> Column:
        # Tag each value with its side. Non-null values get an '=' marker, so null is distinctly encoded as ''.
        return F.expr(
            f"sort_array(collect_set(side || coalesce('=' || {name}, ''))) AS {name}"
        )

    def extract_side_codes(name: str, side: str) -> Column:
        side_codes = f"filter({name}, code -> startswith(code, '{side}'))"
        return F.expr(f"transform({side_codes}, code -> substr(code, {len(side) + 1}))")

    def build_parity_stats(name: str) -> Column:
        if name in LEGACY_REPORT_KEY:
            is_mismatch = f"old_{name} <> new_{name}"
            is_empty = f"array_max(new_{name}) <= '='"
            totals = [
                F.lit(None).cast(AMOUNT_TYPE).alias(f"{side}_total") for side in sides
            ]
        else:
            is_mismatch = (
                f"old_{name} - new_{name} NOT BETWEEN -{tolerance} AND {tolerance}"
            )
            is_empty = f"new_{name} = 0"
            totals = [amount_sum(f"{side}_{name}", f"{side}_total") for side in sides]
        predicates = {
            "compared": "true",
            "differing": is_mismatch,
            "lost": f"{is_mismatch} AND {is_empty}",
        }
        counts = (
            F.expr(f"count_if({predicate}) AS {label}_items")
            for label, predicate in predicates.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *counts, *totals)

    sides = {
        side: lines.select(*LINE_KEY, *LEGACY_REPORT_COLUMNS)
        for side, lines in (("old", old), ("new", new))
    }
    sums = (
        amount_sum(name, f"{side}_{name}", f"side = '{side}'")
        for side in sides
        for name in ITEM_MEASURES
    )
    # Put the sums before the variable-length sets: at fixed offsets in every shuffled row, they compress far better.
    aggregates = (*sums, *map(collect_tagged_codes, LEGACY_REPORT_KEY))
    return (
        stack_metrics(sides, "side")
        .groupBy(*LINE_KEY)
        .agg(F.expr("min(side) <> max(side) AS in_both"), *aggregates)
        .filter("in_both")
        .withColumns(
            {
                f"{side}_{name}": extract_side_codes(name, side)
                for name in LEGACY_REPORT_KEY
                for side in sides
            }
        )
        .agg(F.array(*map(build_parity_stats, LEGACY_REPORT_COLUMNS)).alias("verdicts"))
        .select(F.inline("verdicts"))
    )


def restatement_by_quarter(
    charges: DataFrame,
    resolved_changes: DataFrame,
    lookups: Lookups,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the base-row unit and accrual deltas from ``resolved_changes`` per quarter, omitting unchanged quarters.

    Only the affected delivery lines are pivoted and enriched, once before and once after applying the changes.
    """
    resolved_changes = materialize(resolved_changes, "deciding-changes")
    affected = join_lookup(
        charges, resolved_changes.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi"
    )
    affected = materialize(affected, "changed-charges")
    before, after = (
        classify_charges(df, lookups, config, for_totals=True)
        for df in (affected, apply_changes(affected, resolved_changes))
    )
    return (
        compare_totals(before, after, [QUARTER])
        .fillna(0)
        .selectExpr(
            QUARTER,
            "new_units - old_units AS units_change",
            "new_accrual_usd - old_accrual_usd AS accrual_change_usd",
        )
        .filter("units_change <> 0 OR accrual_change_usd <> 0")
    )


def item_reconciliation(
    old: DataFrame, new: DataFrame, tolerance: Decimal = DEFAULT_CONFIG.tolerance
) -> DataFrame:
    """Run ``compare_totals`` per delivery line and add a ``status`` identifying the first type of mismatch found."""
    status = (
        F.when(F.isnull("new_units"), "old_only")
        .when(F.isnull("old_units"), "new_only")
        .when(F.expr("old_units <> new_units"), "units_differ")
        .when(
            F.expr("abs(old_accrual_usd - new_accrual_usd)") > tolerance, "cost_differs"
        )
        .otherwise("match")
    )
    return compare_totals(old, new, LINE_KEY).withColumn("status", status)


def compare_product_groups(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Return the symmetric difference of two hierarchies' group assignments, with one row per extra occurrence."""
    count_diffs = (
        union_by_name(
            [
                legacy.withColumn("surplus", F.lit(1)),
                current.withColumn("surplus", F.lit(-1)),
            ]
        )
        .groupBy("product_id", "product_group")
        .agg(unit_sum("surplus"))
        .selectExpr(
            "IF(surplus > 0, 'legacy_only', 'current_only') AS side",
            "product_id",
            "product_group",
            "abs(surplus) AS copies",
        )
    )
    return repeat_rows(count_diffs, "copies")


def classification_changes(old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Count delivery lines for each combination of old and new ship-point type and deployment.

    Each side is deduplicated by line and class before the join. There are few site types, so fan-out stays small.
    """
    old, new = (
        items.selectExpr(
            *LINE_KEY,
            f"ship_point_type AS {side}_type",
            f"deployment AS {side}_deployment",
        ).distinct()
        for side, items in (("old", old_items), ("new", new_items))
    )
    transition_counts = count_rows(
        old.join(new, list(LINE_KEY)),
        ["old_type", "old_deployment", "new_type", "new_deployment"],
        "item_count",
    )
    return transition_counts.withColumn(
        "changed",
        F.expr("NOT (old_type <=> new_type AND old_deployment <=> new_deployment)"),
    )


def fuel_inclusion_check(
    charges: DataFrame,
    legacy_records: DataFrame,
    tolerance: Decimal = DEFAULT_CONFIG.tolerance,
) -> DataFrame:
    """Count delivery lines by how the new accrual compares to the legacy one: ``same``, ``plus_fuel`` or ``other``.

    Only lines whose legacy surcharge exceeds twice the tolerance are counted, so the outcomes are mutually exclusive.
    """
    amount_cols = ("new_accrual_usd", "old_accrual_usd", "old_fuel_usd")
    new = charges.selectExpr(*LINE_KEY, "accrual_cost_usd AS new_accrual_usd")
    old = legacy_records.filter("record_type IN ('ACCRUAL', 'COST')").selectExpr(
        *LINE_KEY,
        "IF(record_type = 'ACCRUAL', accrual_cost_total_usd, NULL) AS old_accrual_usd",
        "IF(record_type = 'COST', fuel_surcharge_usd, NULL) AS old_fuel_usd",
    )
    line_totals = (
        union_by_name([new, old])
        .groupBy(*LINE_KEY)
        .agg(*(F.sum(name).alias(name) for name in amount_cols))
        .dropna(subset=list(amount_cols))
        .filter(F.col("old_fuel_usd") > 2 * tolerance)
    )
    outcome = (
        F.when(F.expr("abs(new_accrual_usd - old_accrual_usd)") <= tolerance, "same")
        .when(
            F.expr("abs(new_accrual_usd - old_accrual_usd - old_fuel_usd)")
            <= tolerance,
            "plus_fuel",
        )
        .otherwise("other")
    )
    return line_totals.groupBy(outcome.alias("verdict")).agg(
        F.count("*").alias("item_count"), *map(amount_sum, amount_cols)
    )
