import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.llm import jobs
from haulbook.llm.language import PhraseAutomaton, fit_languages, identify_languages
from tests.comparisons import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    add_clashing_columns,
    make_corpus,
    read_table_rows,
)

ENGLISH = (
    "The freight arrived in the morning and the carrier sent the bill that evening. "
)
RUSSIAN = "Груз прибыл утром, и перевозчик прислал счёт тем же вечером. "


def reference_phrase_count(text: str, reference: str) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@given(st.text("abcd", max_size=40), st.text("abc", min_size=1, max_size=60))
def test_automaton_counts_greedy_longest_matches(text, reference):
    block = np.frombuffer(text.encode().ljust(48, b"\0"), np.uint8)[:, None]
    assert PhraseAutomaton.of(reference.encode()).count_phrases(block).tolist() == [
        reference_phrase_count(text, reference)
    ]


def test_held_out_accuracy(spark, sample_data):
    ground_truth = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    result = jobs.languages(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows_and_ties(spark):
    examples = [
        (ENGLISH, "en"),
        (ENGLISH, "en-twin"),
        (RUSSIAN, "ru"),
        (RUSSIAN, None),
        (None, "xx"),
        ("123", "yy"),
    ]
    automata = fit_languages(
        add_clashing_columns(
            spark.createDataFrame(examples, "text string, lang string")
        )
    )
    assert list(automata) == ["en", "en-twin", "ru"]

    cases = [
        ("THE BILL ARRIVED", "en"),
        ("счёт прибыл", "ru"),
        ("счёт прибыл", "ru"),
        (ENGLISH * 100 + RUSSIAN * 40_000, "ru"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 \u0301\0😀", "und"),
    ]
    docs = add_clashing_columns(
        make_corpus(spark, [(None, text) for text, _ in cases]), "lang_pred"
    )
    result = identify_languages(docs, automata).collect()
    assert_clashing_columns_preserved(result)
    assert [(row.text, row.lang_pred) for row in result] == cases
    assert (
        0.49 < result[0].lang_score <= 0.5
        and result[1].lang_score > 0.99
        and result[-1].lang_score == 0
    )


def test_empty_corpus(spark):
    empty_docs = make_corpus(spark, []).withColumn("lang", F.lit("en"))
    automata = fit_languages(empty_docs)
    assert identify_languages(empty_docs, automata).collect() == []
    assert collect_sorted_rows(
        identify_languages(make_corpus(spark, [(1, "word")]), automata)
    ) == [(1, "word", "und", 0.0)]
