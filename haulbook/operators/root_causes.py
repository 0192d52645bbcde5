"""Root cause analysis: find the few report slices that explain the cost gap between two versions."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from haulbook.functions.measures import amount_sum, safe_divide
from haulbook.layout import LEGACY_REPORT_KEY, LINE_KEY, exclude_columns
from haulbook.operators.summaries import union_by_name
from haulbook.sources.workspace import materialize

REMAINDER = "everything else"

Slice = Mapping[str, str | None]


def reconciliation_root_causes(
    old: DataFrame,
    new: DataFrame,
    dimensions: Sequence[str] = LEGACY_REPORT_KEY,
    measure: str = "accrual_cost_total_usd",
    max_causes: int = 8,
    min_share: float = 0.02,
    min_gain: float = 0.05,
) -> DataFrame:
    """Break down the gap between two versions' item totals into its top causes and a remainder.

    A cause is a slice defined by one or more dimension values. A slice's score is its contribution to the
    unexplained gap, weighted by that contribution relative to its own cost. This favours a slice that differs
    throughout over a broader one that contains it. Each iteration starts from the top-scoring dimension value and
    greedily adds values of other dimensions while the relative score gain exceeds ``min_gain``. The slice is then
    excluded, so causes never overlap and the output rows sum to the total gap. The search stops after ``max_causes``,
    or when the unexplained gap, or every slice's gap, is below ``min_share`` of the total.

    Returns one row per cause in the order found, then the remainder: ``cause_nr``, ``cause``, both
    versions' cost, ``gap_usd``, and its ``gap_share`` and ``cumulative_share`` of the total gap.
    """
    cells = materialize(_build_cost_cells(old, new, dimensions, measure), "gap-cells")
    total_gap: Decimal = cells.agg(amount_sum("gap_usd")).first().gap_usd
    remaining_cents = round(100 * total_gap)
    threshold_cents = max(abs(remaining_cents) * min_share, 1)

    causes: list[Slice] = []
    unexplained = cells
    while len(causes) < max_causes and abs(remaining_cents) >= threshold_cents:
        top_slice = _find_top_slice(
            unexplained,
            dimensions,
            math.copysign(threshold_cents, remaining_cents),
            min_gain,
        )
        if top_slice is None:
            break
        cause, gap_cents = top_slice
        causes.append(cause)
        unexplained = unexplained.filter(~_in_slice(cause))
        remaining_cents = remaining_cents - gap_cents

    cause_numbers = (
        F.when(_in_slice(cause), number) for number, cause in enumerate(causes, start=1)
    )
    cause_labels = F.lit([*map(_describe_slice, causes), REMAINDER])
    amount_cols = ("old_cost_usd", "new_cost_usd", "gap_usd")
    return (
        cells.groupBy(
            F.coalesce(*cause_numbers, F.lit(len(causes) + 1)).alias("cause_nr")
        )
        .agg(*map(amount_sum, amount_cols))
        .select(
            "cause_nr",
            F.element_at(cause_labels, F.col("cause_nr")).alias("cause"),
            *amount_cols,
            safe_divide("gap_usd", F.lit(total_gap)).alias("gap_share"),
            safe_divide(
                F.sum("gap_usd").over(Window.orderBy("cause_nr")), F.lit(total_gap)
            ).alias("cumulative_share"),
        )
    )


def _build_cost_cells(
    old: DataFrame, new: DataFrame, dimensions: Sequence[str], measure: str
) -> DataFrame:
    """Aggregate the old and new costs by the given dimensions.

    Each delivery line is assigned to a single cell, using its new dimension values if available. Otherwise, a renamed
    group or a reclassified site would appear as two large offsetting gaps.
    """
    cost_sums = [amount_sum("old_cost_usd"), amount_sum("new_cost_usd")]
    version_dfs = (
        items.select(
            *LINE_KEY,
            F.struct(F.lit(precedence).alias("precedence"), *dimensions).alias("place"),
            F.col(measure).alias(f"{version}_cost_usd"),
        )
        for precedence, (version, items) in enumerate((("old", old), ("new", new)))
    )
    return (
        union_by_name(version_dfs)
        .groupBy(*LINE_KEY)
        .agg(F.max("place").alias("place"), *cost_sums)
        .groupBy(
            *(F.col(f"place.{name}").cast("string").alias(name) for name in dimensions)
        )
        .agg(*cost_sums, amount_sum("new_cost_usd - old_cost_usd", "gap_usd"))
    )


def _find_top_slice(
    cells: DataFrame, dimensions: Sequence[str], threshold_cents: float, min_gain: float
) -> tuple[Slice, int] | None:
    """Return the best slice and its gap in cents, or None if no slice's gap reaches the signed threshold."""
    values, best = {}, None
    while unused_dimensions := exclude_columns(dimensions, *values):
        candidate = _find_top_dimension_value(
            cells.filter(_in_slice(values)), unused_dimensions, threshold_cents
        )
        if candidate is None or (
            best and candidate.score <= best.score * (1 + min_gain)
        ):
            break
        values[unused_dimensions[candidate.dimension]], best = (
            candidate.value,
            candidate,
        )
    return (values, best.gap_cents) if best else None


def _find_top_dimension_value(
    cells: DataFrame, dimensions: Sequence[str], threshold_cents: float
) -> Row | None:
    """Score all dimension values in one pass and return the best. Uses integer cents so equal slices tie exactly."""
    return (
        cells.selectExpr(
            f"posexplode(array({', '.join(dimensions)})) AS (dimension, value)",
            "CAST(rint(100D * gap_usd) AS BIGINT) AS gap_cents",
            "ceil(100D * abs(new_cost_usd) + 100D * abs(old_cost_usd)) AS size_cents",
        )
        .groupBy("dimension", "value")
        .agg(
            F.sum("gap_cents").alias("gap_cents"),
            safe_divide(F.pow(F.sum("gap_cents"), 2), F.sum("size_cents")).alias(
                "score"
            ),
        )
        .filter(F.col("gap_cents") / threshold_cents >= 1)
        .orderBy(F.desc("score"), "dimension", "value")
        .first()
    )


def _in_slice(values: Slice) -> Column:
    return reduce(
        and_,
        (F.col(name).eqNullSafe(value) for name, value in values.items()),
        F.lit(True),
    )


def _describe_slice(values: Slice) -> str:
    return " and ".join(
        f"{name} is null" if value is None else f"{name} = {value!r}"
        for name, value in values.items()
    )
