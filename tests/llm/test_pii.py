"""All addresses, numbers and account names in this module are synthetic test data."""

import hashlib
import random
import re

from haulbook.llm import jobs, pii
from tests.comparisons import sort_rows, get_formatted_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    add_clashing_columns,
    make_corpus,
    read_table_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(d * (1 + pos % 2), 10))
            for pos, d in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def identifiers(result) -> set[str]:
    rows = result.collect()
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.pii_spans
        if kind == "identifier"
    }


def test_job_matches_reference_regexes(spark, sample_data):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_FORMATS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = jobs.personal_data(spark, sample_data)
    assert collect_sorted_rows(result) == [
        build_expected_row(*row)
        for row in read_table_rows(sample_data, "documents", "doc_id", "text")
    ]
    assert not re.search("Python|Arrow|Pandas", get_formatted_plan(result))


def test_detects_pii_formats_in_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        *".- +_(😀\n0",
        "1.2",
        "255",
        "256",
        "4111 1111",
        "11",
    ]
    rows = (
        list(enumerate("".join(rng.choices(fragments, k=60)) for _ in range(400)))
        + EDGE_CASE_ROWS
        + [
            (
                500,
                "a@b.c_d@e.f 1.2.3.4.5.6.7.8 001.002.003.0000000000004 1.2.3.99999999999999999999 +378282246310005",
            ),
            (500, "4111-1111-1111-1111 and 4111 1111 1111 1112 and +1 (555) 010-0199."),
        ]
        * 2
    )
    result = pii.find_personal_data(
        add_clashing_columns(make_corpus(spark, rows), "pii_spans")
    ).collect()
    assert_clashing_columns_preserved(result)
    actual = [
        (
            row.doc_id,
            [tuple(span) for span in row.pii_spans if span.kind != "identifier"],
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_redaction_handles_overlaps_nulls_and_very_long_texts(spark):
    long_prefix = f"{'a' * 300_000} {'1' * 300_000} {'1 ' * 100_000}"
    cases = [
        ("😀 a@b.example\ufeff, 10.0.0.1", "😀 [EMAIL]\ufeff, [IP]"),
        ("call +378282246310005 now", "call [PHONE] now"),
        ("x10.0.0.1y@b.example!", "[EMAIL]!"),
        ("é 10.0.0.1 " * 30_000, "é [IP] " * 30_000),
        (f"{long_prefix}a@{'b.' * 100_000}c", f"{long_prefix}[EMAIL]"),
        ("version 2.0", "version 2.0"),
        ("", ""),
        (None, None),
    ]
    docs = add_clashing_columns(
        make_corpus(spark, enumerate(text for text, _ in cases))
    )
    redacted = pii.redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )


CHAINED = [
    *(f"Reach me: user{n}@mail.example" for n in range(30)),
    *(f"Reach me: @handle{n}" for n in range(8)),
    *(f"Follow @handle{n}" for n in range(8)),
    "Follow player_one",
    *(f"the user{n}@mail.example" for n in range(30)),
    *["the weather of the day"] * 40,
    "the model X-2000b",
    *["copied line 10.0.0.1"] * 30,
    "copied line ABC-123",
    "copied line ABC-124",
]


def test_bootstrapping_learns_new_patterns_but_ignores_common_words_and_duplicates(
    spark,
):
    docs = make_corpus(spark, enumerate(CHAINED))
    handles = {f"@handle{n}" for n in range(8)}
    assert (
        identifiers(
            pii.find_personal_data(docs, settings=pii.BootstrapConfig(rounds=1))
        )
        == handles
    )
    small_block_config = pii.BootstrapConfig(block_bytes=400)
    assert identifiers(
        pii.find_personal_data(docs, settings=small_block_config)
    ) == handles | {"player_one"}


def test_accepts_custom_seeds(spark):
    docs = make_corpus(spark, [(n, f"AB-100{n} is my badge") for n in range(10)])
    seeds = spark.createDataFrame(
        [(f"AB-100{n}",) for n in range(4)] + [(None,)], "value string"
    )
    assert identifiers(pii.find_personal_data(docs, seeds)) == {
        f"AB-100{n}" for n in range(10)
    }


def test_empty_corpus(spark):
    assert pii.find_personal_data(make_corpus(spark, [])).count() == 0
