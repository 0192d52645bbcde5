"""Data quality checks for the final report, and combined validation of the source and the report."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions.measures import amount_sum, unit_sum
from haulbook.functions.text import is_in_allowed_values
from haulbook.layout import LEG_ACCRUALS, LINE_KEY, QUARTER
from haulbook.operators.groups import top_n_per_group
from haulbook.operators.hierarchy import legacy_members
from haulbook.operators.lookup_checks import unknown_products
from haulbook.operators.scope import in_scope, scope_charges
from haulbook.operators.summaries import count_rows, union_by_name

# Report dimensions that the rules should always be able to derive.
DERIVED_DIMENSIONS = ("ship_point_type", "shipment_mode", "channel")
TOTAL_ACCRUAL = "accrual_cost_total_usd"
# A delivery line should have one line-haul carrier, one accrual weight and one product.
LINE_CHECKS = ("linehaul_carrier", "accrual_weight", "grain")


def null_audit(
    report: DataFrame, columns: Sequence[str] = DERIVED_DIMENSIONS
) -> DataFrame:
    """Return a single row with each column's null count and the total row count."""
    null_counts = (F.count_if(F.isnull(name)).alias(f"null_{name}") for name in columns)
    return report.agg(*null_counts, F.count("*").alias("total_rows"))


def _has_total_mismatch(
    component_cols: Sequence[str], total_col: str, tolerance: Decimal
) -> Column:
    return F.abs(reduce(add, map(F.col, component_cols)) - F.col(total_col)) > tolerance


def additivity_check(
    report: DataFrame,
    component_cols: Sequence[str] = LEG_ACCRUALS,
    total_col: str = TOTAL_ACCRUAL,
    tolerance: Decimal = DEFAULT_CONFIG.tolerance,
) -> DataFrame:
    """Count the rows whose components do not sum to their total, e.g. because of charges on unknown legs."""
    return report.agg(
        F.count_if(_has_total_mismatch(component_cols, total_col, tolerance)).alias(
            "mismatches"
        )
    )


def report_conservation(
    items: DataFrame, lines: DataFrame, tolerance: Decimal = DEFAULT_CONFIG.tolerance
) -> DataFrame:
    """Reconcile item units and accruals against the report's base and proxy rows, per quarter.

    ``lines`` may be the report or its unaggregated lines. ``conserved`` is true when the base totals match
    the item totals. Only duplicate lookup keys or an excluded group can cause a mismatch.
    """
    columns = (QUARTER, "delivery_units", TOTAL_ACCRUAL)
    predicates = {
        "item": "proxy_flag IS NULL",
        "base": "proxy_flag = 0",
        "proxy": "proxy_flag = 1",
    }
    totals = (
        union_by_name([items.select(*columns), lines.select(*columns, "proxy_flag")])
        .groupBy(QUARTER)
        .agg(
            *(
                unit_sum("delivery_units", f"{side}_units", predicate)
                for side, predicate in predicates.items()
            ),
            *(
                amount_sum(TOTAL_ACCRUAL, f"{side}_accrual_usd", predicate)
                for side, predicate in predicates.items()
            ),
        )
    )
    costs_match = F.expr("abs(base_accrual_usd - item_accrual_usd)") <= tolerance
    return totals.withColumn(
        "conserved", F.expr("base_units = item_units") & costs_match
    )


def evaluate_line_checks(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a failure flag for each line check and an ``unexpected_charges`` count per delivery line.

    Expects unscoped charges, as each check applies its own scope. Conflicting values are detected by comparing
    min and max, so all checks share one scan and one shuffle.
    """
    in_report_scope = in_scope(config.scope)
    linehaul_carrier = F.when(
        F.col("leg_type").isin(*config.legs.line_haul.codes), F.col("carrier_code")
    )
    # The prefix keeps a null product distinct from every other value, consistent with the pivot.
    product = F.when(
        in_report_scope, F.coalesce(F.concat(F.lit("="), "product_id"), F.lit(""))
    )
    check_values = zip(LINE_CHECKS, (linehaul_carrier, F.col("accrual_wt_kg"), product))
    is_unexpected = in_report_scope & ~is_in_allowed_values(
        F.col("charge_name"), [config.base_charge]
    )
    return (
        scope_charges(charges, config.scope.over_all_deliveries())
        .groupBy(*LINE_KEY)
        .agg(
            *(
                (F.min(value) != F.max(value)).alias(check)
                for check, value in check_values
            ),
            F.count_if(is_unexpected).alias("unexpected_charges"),
        )
    )


def violation_samples(
    charges: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the first failing delivery lines for each line check, with the check's total violation count."""
    violations = (
        evaluate_line_checks(charges, config)
        .unpivot(LINE_KEY, LINE_CHECKS, "check_name", "fails")
        .filter("fails")
    )
    samples = top_n_per_group(
        violations,
        ["check_name"],
        LINE_KEY,
        config.sample_limit,
        rank="sample_nr",
        size="offenders",
    )
    return samples.select("check_name", "sample_nr", *LINE_KEY, "offenders")


def report_validation(
    charges: DataFrame,
    members: DataFrame,
    report: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run seven checks on unscoped charges and their report, returning ``check_name``, ``offenders`` and ``passed``.

    Failures are returned as rows, so a failed check never prevents the others from running.
    """
    line_counts = evaluate_line_checks(charges, config).agg(
        unit_sum("unexpected_charges", "charge_name"),
        *(F.count_if(check).alias(check) for check in LINE_CHECKS),
    )
    unmatched = unknown_products(
        scope_charges(charges, config.scope.over_all_time()),
        legacy_members(members, config),
    )
    report_counts = report.agg(
        F.count_if(reduce(or_, map(F.isnull, DERIVED_DIMENSIONS))).alias(
            "null_dimensions"
        ),
        F.count_if(
            _has_total_mismatch(LEG_ACCRUALS, TOTAL_ACCRUAL, config.tolerance)
        ).alias("additivity"),
    )
    violation_counts = (
        line_counts,
        count_rows(unmatched, name="product_match"),
        report_counts,
    )
    check_results = union_by_name(
        df.unpivot([], None, "check_name", "offenders") for df in violation_counts
    )
    return check_results.withColumn("passed", F.col("offenders") == 0)


def failed_checks(check_results: DataFrame) -> list[str]:
    """Return the sorted names of the failed checks, or an empty list if all passed."""
    return sorted(
        row.check_name for row in check_results.filter("NOT passed").collect()
    )
