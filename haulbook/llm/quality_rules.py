"""Evaluate heuristic quality rules, recording metrics and a failure bitmask for each document.

Metrics are computed once, with built-in Spark functions and no shuffle. The results are a few numbers per document.
Policies and ablations read only the bitmask, so evaluating another policy never rescans the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    covered_length,
    let,
    split_on_whitespace,
    text_or_empty,
)
from haulbook.sources.workspace import materialize

REPEAT_WINDOW_WORDS = 3

# Failure condition for each rule. A rule's position is its bit index in stored results, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "too_many_words": "n_words > 100000",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    if unknown := [rule for rule in rules if rule not in RULES]:
        raise ValueError(
            f"unknown rule(s) {', '.join(unknown)}; choose from {', '.join(RULES)}"
        )
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A filter that keeps documents failing no ``fatal`` rule and at most ``tolerated`` of the ``warning`` rules."""

    version: int
    fatal: int
    warning: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = F.bit_count(failures.bitwiseAND(self.warning))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


BASE_POLICY = QualityPolicy(
    version=1, fatal=rule_mask("too_few_words", "repeated_words")
)
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_mask("many_symbols", "mostly_capitals", "few_letters"),
    warning=rule_mask("duplicate_lines", "odd_word_length", "too_many_words"),
    tolerated=1,
)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failures``, a bitmask of failed rules, for every row.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    A null or blank text has all-zero metrics and fails only ``too_few_words``. Duplicate rows get the same metrics,
    and other columns are dropped.
    """
    text, words, lines, unspaced = map(F.col, ("text", "words", "lines", "unspaced"))
    tokenized = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", split_on_whitespace(text))
        .withColumn(
            "lines",
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
        )
        .withColumn("unspaced", F.concat_ws("", words))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(unspaced),
        "n_symbols": F.regexp_count(unspaced, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_windows),
        "n_lines": F.size(lines),
        "n_letters": F.length(unspaced)
        - F.regexp_count(unspaced, F.lit(r"\P{IsAlphabetic}")),
        "n_capitals": F.regexp_count(unspaced, F.lit(r"\p{Lu}")),
    }
    doc_metrics = tokenized.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {rule_mask(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    return doc_metrics.withColumn("failures", F.expr(bitmask_sql))


def write_rule_results(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the rule results as Parquet to a new directory (in scratch space by default) and read them back."""
    if output_dir is None:
        return materialize(rule_ledger(docs), "rule-ledger")
    rule_ledger(docs).write.parquet(output_dir)
    return docs.sparkSession.read.parquet(output_dir)


def apply_policy(
    results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, which flags documents that pass the policy, and ``policy_version``."""
    return results.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and how many more the policy would keep without it.

    ``always_with`` and ``ever_with`` are bitmasks of the rules failed by all, or any, of the documents that fail the
    rule. The results are first aggregated to one row per distinct bitmask. Empty input produces zeros.
    """
    failures = F.col("failures")
    count = F.col("count")

    def ablate_rule(rule: str) -> Column:
        fails_rule = failures.bitwiseAND(rule_mask(rule)) != 0
        is_regained = ~policy.keeps(failures) & policy.keeps(
            failures.bitwiseAND(~rule_mask(rule))
        )
        totals = {
            "n_failed": F.sum(F.when(fails_rule, count)),
            "n_regained": F.sum(F.when(is_regained, count)),
            "always_with": F.bit_and(F.when(fails_rule, failures)),
            "ever_with": F.bit_or(F.when(fails_rule, failures)),
        }
        return F.struct(
            F.lit(rule).alias("rule"),
            *(F.zeroifnull(total).alias(name) for name, total in totals.items()),
        )

    return (
        results.groupBy(failures)
        .count()
        .agg(F.array(*map(ablate_rule, RULES)).alias("rules"))
        .select(F.inline("rules"))
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Truncated hashes are faster to sort, and the few windows whose hashes
    collide are then compared exactly.
    """
    n_windows = F.size(words) - REPEAT_WINDOW_WORDS + 1
    offset_mask = (1 << 32) - 1

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW_WORDS)))

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(offset_mask).cast("int")
        span = F.struct(
            start.alias("start"), (start + REPEAT_WINDOW_WORDS).alias("end")
        )
        return F.struct(get_window_text(start).alias("text"), span.alias("span"))

    starts = F.sequence(F.lit(0), n_windows - 1)
    hashed = F.transform(
        starts,
        lambda start: F.xxhash64(get_window_text(start)).bitwiseAND(~offset_mask)
        + start,
    )
    candidates = F.transform(
        _find_duplicates(hashed, lambda packed: F.shiftright(packed, 32)), unpack_window
    )
    return F.when(
        n_windows > 1,
        covered_length(
            _find_duplicates(candidates, lambda window: window["text"])["span"]
        ),
    ).otherwise(0)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. The key must be a prefix of the elements' sort order."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
