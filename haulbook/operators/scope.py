"""Filters on charge rows. All predicates reject nulls and are pushed down to the Parquet scan."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import REPORT_SCOPE, FiscalQuarter, Scope
from haulbook.functions.fiscal import rolling_quarter_offset


def _is_costed() -> Column:
    return F.col("costed_flag") == "Y"


def _is_included_delivery_type(excluded_types: Iterable[str]) -> Column:
    return ~F.col("delivery_type").isin(*excluded_types)


def _has_direction(directions: Iterable[str]) -> Column:
    return F.col("direction").isin(*directions)


def _in_window(num_quarters: int, last_quarter: FiscalQuarter | None = None) -> Column:
    if last_quarter is None:
        return F.col("rolling_quarter").between(1 - num_quarters, 0)
    window = [last_quarter.shift(offset) for offset in range(1 - num_quarters, 1)]
    label = F.concat(F.trim("fiscal_year"), F.lit("/"), F.trim("fiscal_quarter"))
    # A filter on the concatenated label cannot be pushed down, so also filter by year to let the scan skip row groups.
    years = range(window[0].year, last_quarter.year + 1)
    in_years = reduce(or_, (F.col("fiscal_year").contains(str(year)) for year in years))
    return in_years & label.isin(
        [f"{quarter.year:04d}/Q{quarter.number}" for quarter in window]
    )


def with_rolling_quarter(charges: DataFrame, as_of: FiscalQuarter) -> DataFrame:
    """Set ``rolling_quarter`` to the offset in quarters from ``as_of``, overwriting any stored value."""
    offset = rolling_quarter_offset(
        F.col("fiscal_year"), F.col("fiscal_quarter"), as_of
    )
    return charges.withColumn("rolling_quarter", offset)


def filter_costed(charges: DataFrame) -> DataFrame:
    """Keep the charges that have been costed."""
    return charges.filter(_is_costed())


def exclude_delivery_types(
    charges: DataFrame, excluded_types: Iterable[str]
) -> DataFrame:
    """Drop the charges whose delivery type is excluded or null."""
    return charges.filter(_is_included_delivery_type(excluded_types))


def filter_direction(charges: DataFrame, directions: Iterable[str]) -> DataFrame:
    """Filter charges by direction: outbound, inbound or both."""
    return charges.filter(_has_direction(directions))


def filter_rolling_quarters(charges: DataFrame, num_quarters: int) -> DataFrame:
    """Keep the latest fiscal quarters through the current one, excluding shipments planned for future quarters."""
    return charges.filter(_in_window(num_quarters))


def filter_legs(charges: DataFrame, leg_types: Iterable[str]) -> DataFrame:
    """Keep the charges with the given leg types."""
    return charges.filter(F.col("leg_type").isin(*leg_types))


def scope_predicates(scope: Scope) -> dict[str, Column]:
    """Return the ordered predicates that a charge must satisfy, keyed by rejection reason."""
    predicates = {}
    if scope.costed_only:
        predicates["not_costed"] = _is_costed()
    if scope.excluded_delivery_types:
        predicates["delivery_type"] = _is_included_delivery_type(
            scope.excluded_delivery_types
        )
    predicates["direction"] = _has_direction(scope.directions)
    if scope.quarters is not None:
        predicates["quarter"] = _in_window(scope.quarters, scope.last_quarter)
    return predicates


def in_scope(scope: Scope) -> Column:
    """Return a condition that is true when a charge satisfies every scope predicate."""
    return reduce(and_, scope_predicates(scope).values())


def scope_charges(charges: DataFrame, scope: Scope = REPORT_SCOPE) -> DataFrame:
    """Return the in-scope charges, with quarter offsets relative to the end of the scope's window."""
    scoped = charges.filter(in_scope(scope))
    return (
        with_rolling_quarter(scoped, scope.last_quarter)
        if scope.last_quarter
        else scoped
    )
