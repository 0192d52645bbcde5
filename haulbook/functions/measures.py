"""Aggregate and ratio expressions using the report's conventions: exact decimal sums, and 0 for an empty sum.

The aggregates take SQL expression strings. A report uses well over a hundred of them, and building each from
a string takes one JVM call instead of a dozen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.layout import AMOUNT_TYPE, RATED_COSTS

TOTAL_RATED_COST_SQL = " + ".join(RATED_COSTS)


def _build_aggregate_sql(agg_func: str, value: str, where: str | None) -> str:
    return f"{agg_func}({value})" + (f" FILTER (WHERE {where})" if where else "")


def amount_sum(value: str, name: str | None = None, where: str | None = None) -> Column:
    """Sum a weight or cost as an exact decimal over the rows matching ``where``."""
    sum_sql = f"coalesce({_build_aggregate_sql('sum', value, where)}, 0)"
    return F.expr(f"CAST({sum_sql} AS {AMOUNT_TYPE.simpleString()}) AS {name or value}")


def unit_sum(value: str, name: str | None = None, where: str | None = None) -> Column:
    """Sum an integer measure, such as a unit or row count, over the rows matching ``where``."""
    return F.expr(
        f"coalesce({_build_aggregate_sql('sum', value, where)}, 0) AS {name or value}"
    )


def max_value(value: str, name: str | None = None, where: str | None = None) -> Column:
    """Return the maximum over the rows matching ``where``. The result is independent of row order."""
    return F.expr(f"{_build_aggregate_sql('max', value, where)} AS {name or value}")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding; return null when the divisor is 0 or null."""
    dividend, divisor = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
