"""Fiscal quarter labels and offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.config import FiscalQuarter


def fiscal_quarter_label(year: Column, quarter: Column) -> Column:
    """Build a sortable label such as ``2026Q2`` from the trimmed year and quarter; null if either is null."""
    return F.concat(F.trim(year), F.trim(quarter))


def rolling_quarter_offset(
    year: Column, quarter: Column, as_of: FiscalQuarter
) -> Column:
    """Return the offset in quarters from ``as_of``; null unless the inputs are formatted like ``2026`` and ``Q2``."""
    year, quarter = F.trim(year), F.trim(quarter)
    is_valid = year.rlike(r"\A[0-9]{4}\z") & quarter.isin("Q1", "Q2", "Q3", "Q4")
    year_diff = year.try_cast("int") - as_of.year
    quarter_diff = quarter.substr(2, 1).try_cast("int") - as_of.number
    return F.when(is_valid, 4 * year_diff + quarter_diff)
