"""Shared column expressions for text and arrays."""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, since Java's \S is not Unicode-aware.
NON_WHITESPACE_PATTERN = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def extract_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    return extract_all_matches(text, NON_WHITESPACE_PATTERN)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Both branches are several times faster than ``translate``."""
    replaced = reduce(
        lambda acc, c: F.replace(acc, F.lit(c), F.lit(c.lower())),
        string.ascii_uppercase,
        text,
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        replaced
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``.

    The optimizer may inline a named column into a lambda, where it would be recomputed for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent. Each has a ``start`` and an exclusive ``end``."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        starts = F.filter(
            ordered["start"],
            lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == F.size(max_ends) - 1)
            | (F.get(ordered, i + 1)["start"] > end),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def merge_sorted(ordered: Column) -> Column:
        return let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: merge(ordered, max_ends),
        )

    return let(F.sort_array(spans), merge_sorted)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans are structs of ``start`` and exclusive ``end``."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            max_end.alias("reach"), (acc["covered"] + added_length).alias("covered")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("reach"), zero.alias("covered")),
        add_span,
    )["covered"]
