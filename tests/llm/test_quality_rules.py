import re
from collections import Counter

import pytest

from haulbook.llm import jobs, quality_rules
from haulbook.llm.quality_rules import (
    BASE_POLICY,
    QualityPolicy,
    apply_policy,
    compute_rule_ablations,
    rule_ledger,
    rule_mask,
)
from tests.comparisons import sort_rows, get_formatted_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_corpus,
    prose,
    read_table_rows,
)

MEASUREMENTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measure_document(doc_id: int | None, text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_reference_metrics(spark, sample_data):
    result = jobs.rule_verdicts(spark, sample_data)
    metrics = [
        measure_document(*row)
        for row in read_table_rows(sample_data, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    assert collect_sorted_rows(result, *MEASUREMENTS, "base_failed") == expected

    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled = [
        (label, rows_by_id[doc_id])
        for doc_id, label in read_table_rows(sample_data, "labels", "doc_id", "quality")
    ]
    agreement = [
        row.kept == bool(label) for label, row in labelled if not row.base_failed
    ]
    assert sum(agreement) >= 0.98 * len(agreement)


def test_edge_case_rows_match_reference_metrics(spark):
    rows = EDGE_CASE_ROWS + [
        (1, "a a a"),
        (2, "a a a a"),
        (2, "a a a a"),
        (3, "a b c x a b c"),
        (4, "x\n\n \nx\nx\r\n \nx"),
        (5, "<a> & #b \x1c\u2028 c"),
        (6, f"{prose(1, 100_000)} {'same old words ' * 30_000}"),
    ]
    rule_results = rule_ledger(
        add_clashing_columns(make_corpus(spark, rows), "n_words", "failures", "lines")
    )
    assert collect_sorted_rows(rule_results, *MEASUREMENTS) == sort_rows(
        measure_document(*row) for row in rows
    )
    assert (
        collect_sorted_rows(
            rule_results.where("doc_id BETWEEN 9001 AND 9003"), "failures"
        )
        == [(rule_mask("too_few_words"),)] * 3
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_formatted_plan(rule_results)
    )


def test_each_rule_sets_its_own_bit(spark, tmp_path):
    valid_text = prose(1, 100)
    texts_by_rule = {
        "too_few_words": prose(1, 49),
        "repeated_words": f"{valid_text} {valid_text}",
        "many_symbols": valid_text.replace(" ", "# ", 11),
        "duplicate_lines": f"{valid_text}\nmenu\nmenu",
        "odd_word_length": valid_text.replace(" ", "abcdefghij "),
        "few_letters": valid_text.replace(" ", "12345 "),
        "mostly_capitals": valid_text.upper(),
        "too_many_words": prose(1, 100_001),
    }
    rule_results = quality_rules.write_rule_results(
        make_corpus(spark, enumerate([*texts_by_rule.values(), valid_text])),
        str(tmp_path / "ledger"),
    )
    assert collect_sorted_rows(rule_results, "doc_id", "failures") == list(
        enumerate([*map(rule_mask, texts_by_rule), 0])
    )


def test_policies_and_ablations_require_only_failure_bitmask(spark):
    few_words, repeated, symbols = map(
        rule_mask, ("too_few_words", "repeated_words", "many_symbols")
    )
    failure_masks = [
        0,
        few_words,
        few_words,
        repeated,
        repeated | symbols,
        few_words | repeated | symbols,
    ]
    rule_results = spark.createDataFrame(
        list(enumerate(failure_masks)), "doc_id long, failures long"
    )
    lenient_policy = QualityPolicy(
        version=7, fatal=few_words, warning=repeated | symbols, tolerated=1
    )
    assert collect_sorted_rows(
        apply_policy(rule_results, BASE_POLICY).where("kept"),
        "doc_id",
        "policy_version",
    ) == [(0, 1)]
    assert collect_sorted_rows(
        apply_policy(rule_results, lenient_policy).where("kept"),
        "doc_id",
        "policy_version",
    ) == [(0, 7), (3, 7)]
    assert collect_sorted_rows(
        compute_rule_ablations(rule_results, lenient_policy).where("n_failed > 0")
    ) == [
        ("many_symbols", 2, 1, repeated | symbols, 7),
        ("repeated_words", 3, 1, repeated, 7),
        ("too_few_words", 3, 2, few_words, 7),
    ]
    with pytest.raises(ValueError, match="no_such_rule"):
        rule_mask("no_such_rule")


def test_empty_corpus(spark):
    rule_results = quality_rules.write_rule_results(make_corpus(spark, []))
    assert rule_results.count() == 0
    assert collect_sorted_rows(compute_rule_ablations(rule_results)) == sorted(
        (rule, 0, 0, 0, 0) for rule in quality_rules.RULES
    )
