"""Match well-known PII formats and other identifier-like tokens using built-in Spark functions.

All positions are zero-based code point offsets with exclusive ends. The regexes use possessive quantifiers and match
only from the start of a character run, so they take linear time and constant stack space on any input.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.llm.expressions import extract_all_matches, let, prefix_scan

# Maximum number of context characters kept on each side of a match.
CONTEXT_CHARS = 80
# Every format match and identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@_]"
# A token of six or more characters with a digit, an at sign or an underscore, such as an account or a handle.
IDENTIFIER_PATTERN = r"(?<![\w.@/+-])(?=[A-Za-z./+-]*+[0-9@_])[\w@+][\w.@/+-]{4,}\w"


@dataclass(frozen=True)
class PiiFormat:
    """A kind of PII, defined by a regex and a validator applied to its leftmost non-overlapping matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(
        F.transform(extract_all_matches(F.reverse(value), "[0-9]"), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each match, and the unmatched text ``before`` and ``after`` it."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def build_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(extract_all_matches(text, pattern), build_matches)


def find_format_matches(text: Column) -> Column:
    """Return the valid matches of all formats, with offsets. ``rank`` is the format's index in ``PII_FORMATS``."""

    def find_valid_matches(rank: int, fmt: PiiFormat) -> Column:
        matches = F.filter(
            find_matches_with_offsets(text, fmt.pattern),
            lambda match: fmt.is_valid(match["value"]),
        )
        return F.transform(matches, lambda match: match.withField("rank", F.lit(rank)))

    return F.concat(
        *(find_valid_matches(rank, fmt) for rank, fmt in enumerate(PII_FORMATS))
    )
