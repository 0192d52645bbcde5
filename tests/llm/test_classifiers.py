"""The toxic and low-quality texts in this module are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulbook.llm import compression_quality, jobs, toxicity, training
from haulbook.llm.training import Sample, SampleLimit, sample_texts
from tests.comparisons import plan_nodes, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    add_clashing_columns,
    make_corpus,
    prose,
    read_table_rows,
)


def insulting(seed: int, words: int) -> str:
    return f"{prose(seed, words)} you wretched nitwit"


def junk(seed: int, words: int) -> str:
    return prose(seed, words).replace(" ", "$$$ ")


# Label column -> (fit function, scoring function, text generators for labels 0 and 1).
CLASSIFIERS = {
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity, (prose, insulting)),
    "quality": (
        compression_quality.fit_quality,
        compression_quality.score_quality,
        (junk, prose),
    ),
}


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.toxicity_scores, "toxic", 0.5), (jobs.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy(spark, large_sample_data, job, label, threshold):
    result = job(spark, large_sample_data)
    scored = {row.doc_id: row for row in result.collect()}
    assert not plan_nodes(result, "Exchange")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored.values()
    )
    labels = read_table_rows(large_sample_data, "labels", "doc_id", label)
    held_out = [
        (actual, scored[doc_id].predicted)
        for doc_id, actual in labels
        if scored[doc_id].held_out
    ]
    recalls = [
        np.mean(
            [predicted == actual for actual, predicted in held_out if actual == value]
        )
        for value in (0, 1)
    ]
    assert min(recalls) > 0.9 and max(recalls) > 0.98


def test_held_out_labels_are_excluded_from_training(spark, sample_data):
    training_ids = {
        row.doc_id for row in jobs.read_training_labels(spark, sample_data).collect()
    }
    labelled = read_table_rows(sample_data, "labels", "doc_id")
    assert training_ids == {
        doc_id for (doc_id,) in labelled if zlib.crc32(str(doc_id).encode()) % 5
    }


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_edge_case_rows_and_very_long_texts(spark, label):
    fit, score, generators = CLASSIFIERS[label]
    rows = [(n, generators[n % 2](n, 150)) for n in range(100)] + EDGE_CASE_ROWS
    rows += [
        (201, f"{generators[0](201, 2000)} {generators[1](202, 100_000)}"),
        (200, generators[0](200, 100)),
        rows[0],
    ]
    labels = [(n, n % 2) for n in range(100)] + [
        (0, 0),
        (9001, 1),
        (9002, 0),
        (9004, None),
        (None, 1),
        (777, 1),
    ]
    docs = add_clashing_columns(make_corpus(spark, rows), "score", label)
    model = fit(
        docs,
        add_clashing_columns(
            spark.createDataFrame(labels, f"doc_id long, {label} int"), "text"
        ),
    )
    result = score(docs, model, "score").collect()
    assert_clashing_columns_preserved(result)
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    scores = {row.doc_id: row.score for row in result}
    assert scores[200] < 0.3 and scores[201] > 0.7
    assert scores[9001] == scores[9002]
    assert len({row.score for row in result if row.doc_id == 0}) == 1


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize(
    "given", [[], [0, 0, 0, 0], [0, 1, 0, 1]], ids=["none", "one class", "few"]
)
def test_returns_scores_with_insufficient_labels(spark, label, given):
    fit, score, _ = CLASSIFIERS[label]
    docs = make_corpus(spark, enumerate("abcd"))
    model = fit(
        docs, spark.createDataFrame(list(enumerate(given)), f"doc_id long, {label} int")
    )
    assert all(
        0 < value < 0.51
        for (value,) in collect_sorted_rows(score(docs, model, "score"), "score")
    )
    assert score(make_corpus(spark, []), model).collect() == []


def test_word_seen_in_clean_texts_is_toxic_only_when_repeated(monkeypatch):
    def make_text(seed: int, occurrences: int) -> str:
        return " nitwit ".join(
            prose(10 * seed + part, 20) for part in range(occurrences + 1)
        )

    toxic = [make_text(n, 4) for n in range(60)]
    clean = [make_text(n, n % 3 == 0) for n in range(100, 220)]
    model = toxicity.fit_on_samples(
        *(Sample(tuple(texts), len(texts)) for texts in (toxic, clean)), 1000, penalty=5
    )
    unseen = pa.array([make_text(300, 1), make_text(301, 4)])
    single_score, repeated_score = toxicity.score_texts(model, unseen)
    assert single_score < 0.2 and repeated_score > 0.8
    monkeypatch.setattr(toxicity, "_STRETCH_CHARS", 5)
    assert toxicity.score_texts(model, unseen).tolist() == [
        single_score,
        repeated_score,
    ]


def test_toxicity_is_robust_to_text_length():
    samples = (
        Sample(tuple(make_text(n, 80) for n in range(40)), 40)
        for make_text in (insulting, prose)
    )
    model = toxicity.fit_on_samples(*samples, 1000, penalty=5)
    words = prose(100, 100_000).split()
    toxic_variants = [
        [*words[:pos], "you wretched nitwit", *words[pos:]]
        for pos in (0, 2520, 50_000, len(words))
    ]
    clean_score, *toxic_scores = toxicity.score_texts(
        model, pa.array(map(" ".join, [words, *toxic_variants]))
    )
    assert clean_score < 0.2 and min(toxic_scores) > 0.8


def test_samples_are_bounded_untruncated_distinct_and_deterministic(spark):
    rows = [(n, prose(n % 150, 10 + n % 150)) for n in range(450)]
    docs = make_corpus(spark, rows).withColumn(
        "kind", F.when(F.col("doc_id") % 150 < 5, "rare").otherwise("common")
    )
    row_limited = sample_texts(docs, "kind", SampleLimit(rows=20, text_bytes=1 << 20))
    assert {
        kind: (len(set(sample.texts)), sample.population)
        for kind, sample in row_limited.items()
    } == {
        "common": (20, 145),
        "rare": (5, 5),
    }
    assert set(row_limited["common"].texts) <= {text for _, text in rows}
    assert (
        sample_texts(
            docs.repartition(5), "kind", SampleLimit(rows=20, text_bytes=1 << 20)
        )
        == row_limited
    )
    assert (
        0
        < len(
            "".join(
                sample_texts(docs, "kind", SampleLimit(rows=20, text_bytes=2000))[
                    "common"
                ].texts
            )
        )
        <= 2000
    )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    targets = (rng.random(20_000) < training.sigmoid(features @ [2, -1] + 0.5)).astype(
        int
    )
    weights, bias = training.fit_logistic(
        training.SparseMatrix.of(features), targets, penalty=0.1
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)
