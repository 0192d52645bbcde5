"""Cleaning helpers for free-form codes and names in the source data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
NOT_APPLICABLE = "$NA"


def normalize_city(city: Column) -> Column:
    """Trim non-breaking spaces, then trim regular spaces, then convert to uppercase.

    This must match the origin mapping's join key exactly. Non-breaking spaces exposed by the second trim are kept.
    """
    return F.upper(F.trim(F.btrim(city, F.lit(NO_BREAK_SPACE))))


def is_in_allowed_values(value: Column, allowed: Iterable[str]) -> Column:
    """Check whether ``value`` is in ``allowed``, returning false rather than null for null input."""
    return F.coalesce(value.isin(*allowed), F.lit(False))


def to_sql_list(values: Iterable[str]) -> str:
    """Format the values as a parenthesized list of SQL string literals for an ``IN`` clause."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"
